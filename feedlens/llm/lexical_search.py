"""Ranked word search over an index with one stratum for each document length.

Documents whose lengths give the same normaliser form a stratum. Its postings list, for each
term and each number of occurrences, the documents that hold the term so often: all of them
have the same impact, which is computed once. The largest number of occurrences bounds what
a term can add in the stratum. Strata with high bounds are searched first, and an item skips
those that can't reach its ranking any more.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from feedlens.llm.tables import stored

TOP = 10
#: About how many postings and documents of a stratum a row of the index holds.
ROW_POSTINGS, ROW_DOCS = 100_000, 2000
#: Items and terms that are searched in one pass over the index.
BLOCK_ITEMS, BLOCK_TERMS = 256, 20_000
#: Terms and index rows scored at a time.
COLUMNS, ROWS = 2048, 32
#: Texts whose terms are counted at a time; the counts take many times the room of the texts.
TEXTS = 200
JOB = "lexical-search"

#: A-Z in lower case, and a blank for every ASCII character that is no letter or digit.
TERM_BYTES = bytes(ord(chr(c).lower()) if c > 127 or chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))
#: Distinct terms are joined by blanks, which takes half the room of an array.
COUNTS = "doc_id long, n long, terms string, tfs array<int>"
STRATA = "m long, docs array<long>, terms array<string>, tfs array<int>, sizes array<int>, members array<int>"


@dataclass(frozen=True)
class LengthIndex:
    """An index: its strata, one or more rows each, the documents with each term (term, df), and those with any."""

    strata: DataFrame
    terms: DataFrame
    n_docs: int


def terms_of(text: str | bytes | None) -> list[bytes]:
    """The terms of a text in order: runs of ASCII letters, digits and all other characters beyond ASCII."""
    data = text.encode() if isinstance(text, str) else text or b""
    return data.translate(TERM_BYTES).split()


def _lists(values: pa.Array, sizes) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), values)


def _parts(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    return (b.slice(k, rows) for b in batches for k in range(0, b.num_rows, rows))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _parts(batches, TEXTS):
        counts = [Counter(terms_of(text)) for text in batch.column(1).cast(pa.binary()).to_pylist()]
        sizes = [len(c) for c in counts]
        terms = pa.array([b" ".join(c) for c in counts], pa.binary()).cast(pa.string())
        tfs = pa.array(np.fromiter(chain.from_iterable(c.values() for c in counts), np.int32, sum(sizes)))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([c.total() for c in counts], pa.int64()), terms, _lists(tfs, sizes)],
            names=["doc_id", "n", "terms", "tfs"],
        )


def _inverted(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    """One row of the index from documents with the same normaliser."""
    m, docs, terms, tfs = (pa.concat_arrays(columns) for columns in zip(*(p.columns[:4] for p in parts), strict=True))
    lengths = pa.compute.list_value_length(tfs).to_numpy()
    coded = pa.compute.split_pattern(terms, " ").flatten().dictionary_encode()
    code, tf = coded.indices.to_numpy(), tfs.flatten().to_numpy()
    member = np.repeat(np.arange(len(docs), dtype=np.int32), lengths)
    order = np.lexsort((member, -tf, code))
    code, tf = code[order], tf[order]
    begins = np.flatnonzero(np.diff(code, prepend=-1) | np.diff(tf, prepend=-1))
    sizes = np.diff(begins, append=len(code)).astype(np.int32)
    columns = [docs, coded.dictionary.take(pa.array(code[begins])), pa.array(tf[begins]), pa.array(sizes), pa.array(member[order])]
    return pa.RecordBatch.from_arrays(
        [m[:1], *(_lists(c, [len(c)]) for c in columns)], names=["m", "docs", "terms", "tfs", "sizes", "members"]
    )


def _strata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Invert documents that come sorted by normaliser and slice, each slice into a row."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        m, part = batch.column(0).to_numpy(), batch.column(4).to_numpy()
        cuts = np.flatnonzero(np.diff(m, append=-1) | np.diff(part, append=-1)) + 1
        for begin, end in zip([0, *cuts[:-1]], cuts, strict=True):
            if held and [held[0].column(c)[0].as_py() for c in (0, 4)] != [m[begin], part[begin]]:
                yield _inverted(held)
                held = []
            held.append(batch.slice(begin, end - begin))
    if held:
        yield _inverted(held)


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LengthIndex:
    """Index the whole text of every document that has a term.

    Documents without an id are left out, and an id that occurs twice names two documents. The
    normaliser is 10 plus 90 times the document's length over the mean length, rounded down.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    counted = stored(texts.where("doc_id IS NOT NULL AND text IS NOT NULL").mapInArrow(_count_terms, COUNTS).where("n > 0"), JOB)
    n_docs, n_terms = counted.agg(F.count(F.lit(1)), F.sum("n")).first()
    m = F.expr(f"10 + (90 * n * {n_docs}L) div {n_terms or 1}L")
    normed = counted.select(m.alias("m"), "doc_id", "terms", "tfs")
    filled = F.sum(F.size("tfs") / ROW_POSTINGS + 1 / ROW_DOCS)
    slices = stored(normed.groupBy("m").agg(F.ceil(filled).alias("slices")), JOB)
    placed = normed.join(slices, "m").withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.col("slices")))
    placed = placed.select("m", "doc_id", "terms", "tfs", "slice").repartition("m", "slice").sortWithinPartitions("m", "slice")
    strata = stored(placed.mapInArrow(_strata, STRATA), JOB)
    held = strata.select(F.explode(F.arrays_zip("terms", "sizes")).alias("p")).groupBy(F.col("p.terms").alias("term"))
    return LengthIndex(strata, stored(held.agg(F.sum("p.sizes").alias("df")), JOB), n_docs)


class _Ranking:
    """The best documents of each item so far."""

    def __init__(self, n_items: int, top: int) -> None:
        self.top = top
        self.scores = [np.zeros(0, np.int64)] * n_items
        self.docs = [np.zeros(0, np.int64)] * n_items
        #: What a document must score at least to enter.
        self.least = np.ones(n_items)

    def add(self, item: int, scores: np.ndarray, docs: np.ndarray) -> None:
        scores, docs = np.concatenate([self.scores[item], scores]), np.concatenate([self.docs[item], docs])
        best = np.lexsort((docs, -scores))[: self.top]
        self.scores[item], self.docs[item] = scores[best], docs[best]
        if len(best) == self.top:
            self.least[item] = scores[best[-1]]


def _best_in(vocabulary: pa.Array, weights: np.ndarray, top: int):
    """The best documents of each item among a task's strata; ``weights`` has a row for each term.

    Scores are whole numbers far below 2**53, so floating-point sums are exact.
    """

    def scored(n_docs: int, column: np.ndarray, impact: np.ndarray, members: np.ndarray, items: np.ndarray) -> np.ndarray:
        used, place = np.unique(column, return_inverse=True)
        scores = np.zeros((n_docs, len(items)))
        for begin in range(0, len(used), COLUMNS):
            at = (place >= begin) & (place < begin + COLUMNS)
            table = np.zeros((n_docs, min(COLUMNS, len(used) - begin)))
            table[members[at], place[at] - begin] = impact[at]
            scores += table @ weights[np.ix_(used[begin : begin + COLUMNS], items)]
        return scores

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = _Ranking(weights.shape[1], top)
        for batch in _parts(batches, ROWS):
            strata, bounds = [], []
            for k in range(batch.num_rows):
                m, docs, terms, tfs, sizes, members = (c[k].values if c[k].type != pa.int64() else c[k].as_py() for c in batch.columns)
                column = pa.compute.index_in(terms, vocabulary).fill_null(-1).to_numpy()
                tf, sizes = tfs.to_numpy().astype(np.int64), sizes.to_numpy()
                impact = (1_000_000_000 * tf) // (1000 * tf + 8 * m)
                # A term's postings begin with its highest impact.
                first = (column >= 0) & (np.diff(column, prepend=-2) != 0)
                bounds.append(impact[first] @ weights[column[first]])
                column = np.repeat(column, sizes)
                known = column >= 0
                strata.append((docs.to_numpy(), column[known], np.repeat(impact, sizes)[known], members.to_numpy()[known]))
            for k in np.argsort([-b.max() for b in bounds], kind="stable"):
                items = np.flatnonzero(bounds[k] >= ranking.least)
                if len(items):
                    docs, *postings = strata[k]
                    for item, scores in zip(items, scored(len(docs), *postings, items).T, strict=True):
                        found = np.flatnonzero(scores >= ranking.least[item])
                        if len(found):
                            ranking.add(item, scores[found].astype(np.int64), docs[found])
        item = np.repeat(np.arange(len(ranking.docs)), [len(d) for d in ranking.docs])
        columns = [item.astype(np.int32), np.concatenate(ranking.docs), np.concatenate(ranking.scores)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["item", "doc_id", "score"])

    return run


def search(index: LengthIndex, items: DataFrame, id_col: str = "item_id", text_col: str = "text", top: int = TOP) -> DataFrame:
    """The ``top`` documents for each item: (item_id, rank, doc_id, score), scores above zero only.

    A term weighs 1000 times the logarithm of how rare it is, rounded down, and counts once
    for each item. Equal scores rank by ``doc_id``. Rows with the same id, null included, are
    one item with the terms of all; items without a known term have no rows. Items are
    searched in blocks of limited size, each in one pass over the index.
    """
    spark = items.sparkSession
    texts = items.select(F.lit(0).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.col(id_col).alias("item_id"))
    ids = stored(texts.groupBy("item_id").agg(F.concat_ws(" ", F.collect_list("text")).alias("text")), JOB)
    named = ids.select(F.xxhash64("item_id").alias("doc_id"), "text").mapInArrow(_count_terms, COUNTS)
    wanted = named.where("n > 0").select(F.col("doc_id").alias("item"), F.explode(F.split("terms", " ")).alias("term"))
    weight = F.floor(1000 * F.log((2 * F.lit(index.n_docs) + 2) / (2 * F.col("df") + 1)))
    weighted = stored(wanted.join(index.terms, "term").select("item", "term", weight.alias("weight")), JOB)
    n_items, n_terms = weighted.agg(F.count_distinct("item"), F.count(F.lit(1))).first()
    blocks = max(1, math.ceil(n_items / BLOCK_ITEMS), math.ceil(n_terms / BLOCK_TERMS))
    found = None
    for block in range(blocks):
        rows = weighted.where(F.pmod("item", F.lit(blocks)) == block).toArrow()
        if not rows.num_rows:
            continue
        item, term = (rows[c].combine_chunks().dictionary_encode() for c in ("item", "term"))
        weights = np.zeros((len(term.dictionary), len(item.dictionary)))
        weights[term.indices.to_numpy(), item.indices.to_numpy()] = rows["weight"].to_numpy()
        names = F.array(*map(F.lit, item.dictionary.to_pylist()))
        best = index.strata.mapInArrow(_best_in(term.dictionary, weights, top), "item int, doc_id long, score long")
        best = best.select(F.get(names, F.col("item")).alias("item"), "doc_id", "score")
        found = best if found is None else found.unionAll(best)
    if found is None:
        found = spark.createDataFrame([], "item long, doc_id long, score long")
    rank = F.row_number().over(W.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= top)
    return ranked.join(ids.select(F.xxhash64("item_id").alias("item"), "item_id"), "item").select("item_id", "rank", "doc_id", "score")
