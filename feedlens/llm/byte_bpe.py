"""Byte-level BPE encoding and decoding with a local rank file."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How a text is split before merging, as the published vocabulary expects.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A pattern that keeps a text in one piece.
ONE_PIECE = r"[\s\S]+"
RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_CHARS = 100_000
ROWS_AT_A_TIME = 1000
Encodings = Callable[..., tiktoken.Encoding]
#: A split always ends between a visible character and the blank after it.
SAFE_BOUNDARY = re.compile(r"(?<=\S)(?= )")
#: White space as the split pattern sees it, in runs that would exhaust its matcher.
LONG_BLANKS = re.compile(
    r"(?<![{0}])[{0}]{{10000,}}+".format(r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000")
)


def default_rank_file() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


@lru_cache(maxsize=4)
def _encoding(rank_file: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    pairs = (line.split() for line in rank_file.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("local-ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a long text where the split pattern cuts it anyway, about every ``size`` characters."""
    begin = 0
    while len(text) - begin > size and (cut := SAFE_BOUNDARY.search(text, begin + size)):
        yield text[begin : cut.start()]
        begin = cut.start()
    yield text[begin:]


def _matches(text: str) -> Iterator[tuple[str, bool]]:
    """The text in pieces; true marks a piece that is one match of the split pattern.

    A long run of white space is such a match, less its last character if text follows.
    """
    begin = 0
    for run in LONG_BLANKS.finditer(text):
        yield from ((piece, False) for piece in pieces(text[begin : run.start()]))
        begin = run.end() - (run.end() < len(text))
        yield text[run.start() : begin], True
    yield from ((piece, False) for piece in pieces(text[begin:]))


def _run(docs: DataFrame, id_col: str, value_col: str, schema: str, rank_path: str | None, work) -> DataFrame:
    """Map one column with ``work(encoding, value)``, which gives the values of the new columns.

    ``encoding`` returns the encoding for a split pattern, the vocabulary's own by default.
    """
    with open(rank_path or default_rank_file(), "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = partial(_encoding, ranks.value)
        for batch in batches:
            for begin in range(0, batch.num_rows, ROWS_AT_A_TIME):
                part = batch.slice(begin, ROWS_AT_A_TIME)
                done = zip(*(work(encoding, value) for value in part.column(1).to_pylist()), strict=True)
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, done)], names=["doc_id", *names])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(value_col).alias("value"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {id_type}, {schema}")


def _encode(encoding: Encodings, text: str | None) -> tuple[int, bytes]:
    parts = [
        (encoding(ONE_PIECE) if whole else encoding()).encode_to_numpy(piece, disallowed_special=())
        for piece, whole in _matches(text or "")
    ]
    ids = np.concatenate(parts).astype("<u4")
    return len(ids), ids.tobytes()


def _decode(encoding: Encodings, ids: bytes | None) -> tuple[int, bytes]:
    data = encoding().decode_bytes(np.frombuffer(ids or b"", "<u4").tolist())
    return len(data), data


def _both(encoding: Encodings, text: str | None) -> tuple[int, bytes, bytes]:
    n_tokens, ids = _encode(encoding, text)
    return n_tokens, ids, _decode(encoding, ids)[1]


def encode(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rank_path: str | None = None) -> DataFrame:
    """Token ids of every whole text: ``doc_id``, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, the layout of token
    shards. Strings that look like special tokens are ordinary text. A null
    or empty text has no tokens. Long texts are encoded piece by piece, cut only
    where the split pattern cuts anyway, so the ids are those of the whole
    text. There is one output row for each input row; other columns are ignored.
    The rank file is read once and sent to the executors.
    """
    return _run(docs, id_col, text_col, "n_tokens long, ids binary", rank_path, _encode)


def decode(tokens: DataFrame, id_col: str = "doc_id", ids_col: str = "ids", rank_path: str | None = None) -> DataFrame:
    """The raw bytes behind packed token ids: ``doc_id``, ``n_bytes`` and ``data``.

    Bytes are not forced into characters, so ids cut from the middle of a text
    decode too. Null ids give no bytes.
    """
    return _run(tokens, id_col, ids_col, "n_bytes long, data binary", rank_path, _decode)


def round_trip(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rank_path: str | None = None
) -> DataFrame:
    """``encode`` with the decoded bytes beside the ids: ``doc_id``, ``n_tokens``, ``ids`` and ``data``."""
    return _run(docs, id_col, text_col, "n_tokens long, ids binary, data binary", rank_path, _both)
