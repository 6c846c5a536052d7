"""Fingerprints of texts that survive insertions, from content-defined chunks.

A gear hash of the last 16 bytes decides where a chunk ends, so an edit moves only the boundaries around
it. Boundaries are rare in short chunks and frequent in long ones, which keeps lengths near
the normal one. A fingerprint is the set of the chunks' digests with their
lengths; the share of a text's length whose chunks another text has too measures how much of it the other contains.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Least, normal and largest length of a chunk in bytes. The hash looks back no further than the least.
LEAST, NORMAL, LARGEST = 16, 32, 128
#: Bits that must be zero at the end of a chunk: six up to the normal length, then three.
RARE, FREQUENT = np.uint16(0xFC00), np.uint16(0xE000)
GEAR = np.random.default_rng(11).integers(0, 1 << 16, 256, np.uint16)
#: Hex digits of a chunk's digest and of its length.
DIGEST_DIGITS, LENGTH_DIGITS = 8, 2
ENTRY = DIGEST_DIGITS + LENGTH_DIGITS


def chunk_ends(data: bytes) -> list[int]:
    """Where each chunk of a text ends."""
    size = len(data)
    if size <= LEAST:
        return [size] if size else []
    hashes = GEAR[np.frombuffer(data, np.uint8)]
    for span in (1, 2, 4, 8):
        longer = hashes.copy()
        longer[span:] += hashes[:-span] << np.uint16(span)
        hashes = longer
    frequent = np.flatnonzero((hashes & FREQUENT) == 0)
    rare = (frequent[(hashes[frequent] & RARE) == 0] + 1).tolist()
    frequent = (frequent + 1).tolist()
    ends, begin = [], 0
    while size - begin > LEAST:
        k = bisect_left(rare, begin + LEAST)
        if k < len(rare) and rare[k] < begin + NORMAL:
            end = rare[k]
        else:
            k = bisect_left(frequent, begin + NORMAL)
            end = min(size, begin + LARGEST, frequent[k] if k < len(frequent) else size)
        ends.append(end)
        begin = end
    return ends if begin == size else [*ends, size]


def fingerprint(data: bytes | None) -> str:
    """The distinct chunks of a text, sorted: eight hex digits of XXH32 and two of the length each."""
    data = data or b""
    ends = chunk_ends(data)
    chunks = {data[a:b] for a, b in zip([0, *ends], ends, strict=False)}
    return "".join(sorted(f"{xxhash.xxh32_intdigest(c):08x}{len(c):02x}" for c in chunks))


def containment(own: str, other: str) -> float:
    """How much of one fingerprint's text is in the other's, from 0 to 1; an empty text is only in another empty one."""
    if own == other or not own:
        return float(own == other)
    entries = {own[k : k + ENTRY] for k in range(0, len(own), ENTRY)}
    shared = entries.intersection(other[k : k + ENTRY] for k in range(0, len(other), ENTRY))

    def length(found: set[str]) -> int:
        return sum(int(e[DIGEST_DIGITS:], 16) for e in found)

    return length(shared) / length(entries)


def compare_texts(
    rows: DataFrame, id_col: str = "doc_id", text_col: str = "text", other_cols: Sequence[str] = ()
) -> DataFrame:
    """Fingerprint each whole text and measure how much of it other texts of its row contain.

    Returns ``doc_id`` and ``fingerprint``, and for each place k in ``other_cols``, ``other_<k>`` (its
    fingerprint) and ``contained_<k>``. There is one row for each input row; a null text counts as
    empty, and equal texts have equal fingerprints. Texts are compared as UTF-8 bytes. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Neighbouring rows often hold the same texts.
            known: dict[bytes | None, str] = {}
            prints = []
            for column in batch.columns[1:]:
                texts = column.cast(pa.binary()).to_pylist()
                prints.append([known[t] if t in known else known.setdefault(t, fingerprint(t)) for t in texts])
            columns = [batch.column(0), pa.array(prints[0], pa.string())]
            for other in prints[1:]:
                shares = [containment(a, b) for a, b in zip(prints[0], other, strict=True)]
                columns += [pa.array(other, pa.string()), pa.array(shares, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["doc_id", "fingerprint", *(f"{n}_{k}" for k in range(len(other_cols)) for n in ("other", "contained"))]
    texts = rows.select(F.col(id_col).alias("doc_id"), *(F.col(c).alias(f"t{k}") for k, c in enumerate([text_col, *other_cols])))
    kinds = (f"{n} {'double' if n.startswith('contained') else 'string'}" for n in names[1:])
    return texts.mapInArrow(run, ", ".join([f"doc_id {texts.schema['doc_id'].dataType.simpleString()}", *kinds]))
