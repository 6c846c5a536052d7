"""Removal of token passages that occur more than once in a corpus.

Every window of a fixed number of tokens gets a Rabin-Karp hash from prefix
sums. Windows are counted in partitions chosen by their *anchor*, the smallest
hash among the short token runs inside the window: equal windows have equal
anchors, and neighbouring windows mostly share theirs, so a stretch of windows
travels as one packed run instead of one row per window. Equality is decided
on the 64-bit anchor together with 48 bits of the window's hash.

A passage that a third of all documents share does not load one task: each map
task sends a window once, however often it has seen it, and settles those
repeats itself. A short phrase that anchors many different windows does not
either: windows with such a common anchor are dealt by their own hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.tables import sampled, stored

WINDOW = 35
CHUNK_BYTES = 4 << 20
#: Bytes of text whose windows are counted together, in one task's memory.
PART_BYTES = 128 << 20
#: Documents looked at to find common anchors, and the fewest windows that make one common.
SAMPLE_DOCS = 20_000
MIN_COMMON = 100

BYTE_BASE = 0x9E3779B97F4A7C15
TOKEN_BASE = 0xC2B2AE3D27D4EB4F
U64 = np.uint64

JOB = "substring-dedup"
RUNS = "part int, docs binary, starts binary, lengths binary, anchors binary, hashes binary"
SPANS = "doc_key long, first int, past int"


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int) -> None:
        self.bases = (base, pow(base, -1, 1 << 64))
        self.tables = [np.ones(1, U64), np.ones(1, U64)]

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.tables[0]) < n:
            for k, base in enumerate(self.bases):
                steps = np.full(n, base, U64)
                steps[0] = 1
                self.tables[k] = np.cumprod(steps, dtype=U64)
        return self.tables[0][:n], self.tables[1][:n]


def _prefix(values: np.ndarray, powers: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, U64)
    np.cumsum(values * powers, dtype=U64, out=sums[1:])
    return sums


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    span = 1
    while span * 2 <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    rest = width - span
    return np.minimum(x[: len(x) - rest], x[rest:]) if rest else x


class _Hasher:
    """Hashes of all token windows of a few texts at a time."""

    def __init__(self, window: int) -> None:
        self.window, self.gram = window, max(1, window // 4)
        self.bytes, self.tokens = _Powers(BYTE_BASE), _Powers(TOKEN_BASE)

    def windows(self, texts: list[bytes]) -> tuple[np.ndarray, ...]:
        """Text number, first token within the text, anchor and hash of each window."""
        data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
        blank = (data == 32) | ((data >= 9) & (data <= 13))
        edges = np.flatnonzero(np.diff(blank, prepend=True))
        begins, ends = edges[0::2], edges[1::2]
        if len(begins) < self.window:
            return tuple(np.zeros(0, t) for t in (np.int64, np.int64, U64, U64))
        up, down = self.bytes.upto(len(data))
        sums = _prefix(data.astype(U64) + U64(1), up)
        words = _mix((sums[ends] - sums[begins]) * down[begins])
        del sums
        text_ends = np.cumsum([len(t) + 1 for t in texts])
        owner = np.searchsorted(text_ends, begins, side="right")
        up, down = self.tokens.upto(len(words) + 1)
        sums = _prefix(words, up[:-1])

        def rolling(width: int) -> np.ndarray:
            return _mix((sums[width:] - sums[:-width]) * down[: len(sums) - width])

        anchors = _sliding_min(rolling(self.gram), self.window - self.gram + 1)
        hashes = rolling(self.window)
        inside = np.flatnonzero(owner[: len(hashes)] == owner[self.window - 1 :])
        first_token = np.searchsorted(owner, np.arange(len(texts)))
        return owner[inside], inside - first_token[owner[inside]], anchors[inside], hashes[inside]


def _repeats(anchors: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which windows equal another one, and which come first among their equals."""
    order = np.argsort(anchors * U64(3) + hashes, kind="stable")
    a, h = anchors[order], hashes[order]
    same = (a[1:] == a[:-1]) & (h[1:] == h[:-1])
    repeated, leading = np.zeros(len(a), bool), np.ones(len(a), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    leading[order[1:][same]] = False
    return repeated, leading


def _stretches(*breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and length of the stretches between the marked breaks."""
    marks = np.logical_or.reduce(breaks)
    begins = np.flatnonzero(np.concatenate([[True], marks])) if len(marks) or len(breaks[0]) == 0 else np.zeros(1, int)
    return begins, np.diff(begins, append=len(marks) + 1)


def _pack48(hashes: np.ndarray) -> bytes:
    return np.ascontiguousarray(hashes).view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def _unpack48(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, 2:] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.view(U64).ravel()


HIGH48 = U64(0xFFFFFFFFFFFF0000)


def _runs_of(keys: np.ndarray, texts: list[bytes], hasher: _Hasher, parts: int, common: np.ndarray) -> list[dict]:
    """Packed rows of one chunk: a run table for each partition, and settled repeats."""
    owner, start, anchors, hashes = hasher.windows(texts)
    if not len(owner):
        return []
    hashes = hashes & HIGH48
    repeated, leading = _repeats(anchors, hashes)
    rows = []

    def follows(at: np.ndarray) -> np.ndarray:
        return (np.diff(at) != 1) | (np.diff(owner[at]) != 0)

    if repeated.any():
        at = np.flatnonzero(repeated)
        begins, lengths = _stretches(follows(at))
        rows.append(
            {
                "part": int(hashes[at[0]] >> U64(16)) % parts,
                "docs": keys[owner[at[begins]]].tobytes(),
                "starts": start[at[begins]].astype(np.int32).tobytes(),
                "lengths": lengths.astype(np.int32).tobytes(),
                "anchors": b"",
                "hashes": b"",
            }
        )
    at = np.flatnonzero(leading)
    dealt_by = np.where(np.isin(anchors[at], common), hashes[at], anchors[at])
    begins, lengths = _stretches(follows(at), np.diff(anchors[at]) != 0, np.diff(dealt_by) != 0)
    part = (_mix(dealt_by[begins]) % U64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    part, begins, lengths = part[order], begins[order], lengths[order]
    moved = np.repeat(begins - (np.cumsum(lengths) - lengths), lengths) + np.arange(len(at))
    sent, run_at = hashes[at[moved]], at[begins]
    run_ends = np.cumsum(lengths)
    bounds = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
    for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
        runs = run_at[lo:hi]
        rows.append(
            {
                "part": int(part[lo]),
                "docs": keys[owner[runs]].tobytes(),
                "starts": start[runs].astype(np.int32).tobytes(),
                "lengths": lengths[lo:hi].astype(np.int32).tobytes(),
                "anchors": anchors[runs].tobytes(),
                "hashes": _pack48(sent[run_ends[lo] - lengths[lo] : run_ends[hi - 1]]),
            }
        )
    return rows


RUNS_ARROW = pa.schema(
    [("part", pa.int32())] + [(c, pa.binary()) for c in ("docs", "starts", "lengths", "anchors", "hashes")]
)
SPANS_ARROW = pa.schema([("doc_key", pa.int64()), ("first", pa.int32()), ("past", pa.int32())])


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Keys and texts of a batch, a few megabytes at a time."""
    keys, texts = batch.column(0).to_numpy(), batch.column(1)
    sizes = np.cumsum([len(t) for t in texts.cast(pa.binary()).to_pylist()])
    cuts = np.flatnonzero(np.diff(sizes // CHUNK_BYTES, prepend=0, append=-1))
    begin = 0
    for end in [*(cuts[cuts > 0]).tolist(), batch.num_rows]:
        if end > begin:
            yield keys[begin:end], texts.slice(begin, end - begin).cast(pa.binary()).to_pylist()
            begin = end


def _anchor_counts(window: int):
    """Count the different windows of each anchor, chunk by chunk."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = _Hasher(window)
        for batch in batches:
            for _, texts in _chunks(batch):
                _, _, anchors, hashes = hasher.windows(texts)
                if len(anchors):
                    _, leading = _repeats(anchors, hashes & HIGH48)
                    values, counts = np.unique(anchors[leading], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(values.view(np.int64)), pa.array(counts, pa.int64())], names=["anchor", "n"]
                    )

    return run


def _window_runs(window: int, parts: int, common: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = _Hasher(window)
        for batch in batches:
            for keys, texts in _chunks(batch):
                if rows := _runs_of(keys, texts, hasher, parts, common):
                    yield pa.RecordBatch.from_pylist(rows, RUNS_ARROW)

    return run


def _repeated_spans(window: int):
    """Count the windows of one partition and return the token spans of repeated ones."""

    def joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), kind)

    def run(table: pa.Table) -> pa.Table:
        sent = pa.compute.greater(pa.compute.binary_length(table["hashes"]), 0)
        settled, table = table.filter(pa.compute.invert(sent)), table.filter(sent)
        docs, first = [joined(settled["docs"], np.int64)], [joined(settled["starts"], np.int32)]
        past = [first[0] + joined(settled["lengths"], np.int32) + np.int32(window - 1)]
        if table.num_rows:
            lengths = joined(table["lengths"], np.int32)
            run_of = np.repeat(np.arange(len(lengths)), lengths)
            hashes = _unpack48(b"".join(table["hashes"].to_pylist()))
            repeated, _ = _repeats(joined(table["anchors"], U64)[run_of], hashes)
            at = np.flatnonzero(repeated)
            if len(at):
                begins, spans = _stretches((np.diff(at) != 1) | (np.diff(run_of[at]) != 0))
                runs = run_of[at[begins]]
                within = at[begins] - (np.cumsum(lengths) - lengths)[runs]
                docs.append(joined(table["docs"], np.int64)[runs])
                first.append((joined(table["starts"], np.int32)[runs] + within).astype(np.int32))
                past.append((first[-1] + spans + window - 1).astype(np.int32))
        return pa.table([np.concatenate(x) for x in (docs, first, past)], schema=SPANS_ARROW)

    return run


def common_anchors(texts: DataFrame, window: int, parts: int, min_windows: int = MIN_COMMON) -> np.ndarray:
    """Anchors with more than a quarter of a partition's share of the windows in ``texts``.

    There can be no more than four for each partition. They only steer where
    windows are counted, so a sample of the texts will do.
    """
    counts = texts.mapInArrow(_anchor_counts(window), "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    counts = stored(counts, JOB)
    total = counts.agg(F.sum("n")).first()[0] or 0
    found = counts.where(F.col("n") > max(total / (4 * parts), min_windows)).select("anchor").collect()
    return np.array([r["anchor"] for r in found], np.int64).view(U64)


def repeated_spans(docs: DataFrame, key: Column, text: Column, window: int = WINDOW) -> DataFrame:
    """Token spans covered by windows that occur more than once: (doc_key, first, past).

    ``key`` is a long that names a document's row. Spans of one document may
    touch or overlap; ``past`` is exclusive.
    """
    texts = docs.select(key.alias("doc_key"), text.alias("text")).where("text IS NOT NULL")
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_bytes // PART_BYTES)
    common = common_anchors(sampled(texts, "doc_key", SAMPLE_DOCS), window, parts)
    runs = texts.mapInArrow(_window_runs(window, parts, common), RUNS)
    return runs.groupBy("part").applyInArrow(_repeated_spans(window), SPANS)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the words outside the removal intervals and report the merged intervals."""
    for batch in batches:
        ids, texts, firsts, pasts = batch.columns
        out: dict[str, list] = {"n_words": [], "n_removed": [], "kept_text": [], "removed": []}
        for text, first, past in zip(
            texts.cast(pa.binary()).to_pylist(), firsts.to_pylist(), pasts.to_pylist(), strict=True
        ):
            words = (text or b"").split()
            kept, spans, done = [], [], 0
            for lo, hi in sorted(zip(first or (), past or (), strict=True)):
                if lo > done or not spans:
                    kept += words[done:lo]
                    spans.append([lo, hi])
                else:
                    spans[-1][1] = max(hi, done)
                done = max(done, hi)
            kept += words[done:]
            out["n_words"].append(len(words))
            out["n_removed"].append(len(words) - len(kept))
            out["kept_text"].append(b" ".join(kept))
            out["removed"].append([{"first": lo, "past": hi} for lo, hi in spans])
        interval = pa.struct([("first", pa.int32()), ("past", pa.int32())])
        yield pa.RecordBatch.from_arrays(
            [
                ids,
                pa.array(out["n_words"], pa.int64()),
                pa.array(out["n_removed"], pa.int64()),
                pa.array(out["kept_text"], pa.binary()).cast(pa.string()),
                pa.array(out["removed"], pa.list_(interval)),
            ],
            names=["doc_id", *out],
        )


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW
) -> DataFrame:
    """Cut every passage of ``window`` or more words that occurs elsewhere in the corpus.

    Words are runs of characters other than ASCII white space. A word goes if a
    window that covers it also starts at any other place, in the same document
    or another; all places are cut, and windows are judged on the input texts.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (the other words
    joined by single spaces) and ``removed`` (merged word intervals, end
    exclusive), one row for each input row. A null text has no words. Rows
    repeated with the same id and text are separate places, so each cuts the
    other. Other columns are ignored.
    """
    key = F.xxhash64(id_col, text_col)
    spans = (
        repeated_spans(docs, key, F.col(text_col), window)
        .groupBy("doc_key")
        .agg(F.collect_set(F.struct("first", "past")).alias("spans"))
        .select("doc_key", F.col("spans.first").alias("first"), F.col("spans.past").alias("past"))
    )
    rows = docs.select(key.alias("doc_key"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return (
        rows.join(spans, "doc_key", "left")
        .select("doc_id", "text", "first", "past")
        .mapInArrow(
            _cut,
            f"doc_id {id_type}, n_words long, n_removed long, kept_text string, "
            "removed array<struct<first: int, past: int>>",
        )
    )
