"""Ranked word search against scores worked out document by document."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from feedlens.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _terms(text):
    return TERM.findall((text or "").translate(ASCII_LOWER))


def _ranked(docs, items, top=10):
    counts = [(d, Counter(_terms(t))) for d, t in docs if d is not None and _terms(t)]
    n_docs, total = len(counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    found = []
    for item in {i for i, _ in items}:
        wanted = {t for i, text in items if i == item for t in _terms(text)}
        scores = []
        for doc, c in counts:
            m = 10 + (90 * c.total() * n_docs) // total
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 8 * m))
                for t in wanted & c.keys()
            )
            scores += [(-score, doc)] if score > 0 else []
        found += [(item, k, doc, -score) for k, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found, key=str)


def _tables(spark, docs, items):
    return (
        spark.createDataFrame([(d, t, "x", 1) for d, t in docs], "doc_id long, text string, term string, n int"),
        spark.createDataFrame([(i, t, "y") for i, t in items], "item_id long, text string, item string"),
    )


@pytest.mark.parametrize("row_docs", [3, 2000])
def test_every_ranking_is_exact(spark, monkeypatch, row_docs):
    monkeypatch.setattr(lexical_search, "ROW_DOCS", row_docs)
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", 7)
    monkeypatch.setattr(lexical_search, "COLUMNS", 5)
    rng = random.Random(3)
    words = [f"W{k}é" if k % 3 else f"w{k}" for k in range(60)]
    weights = [1 / (k + 1) for k in range(60)]
    docs = [(k, ", ".join(rng.choices(words, weights, k=rng.choice([1, 5, 5, 5, 40])))) for k in range(300)]
    docs += [(500 + k, docs[7][1]) for k in range(30)]
    docs += [(900, None), (901, ""), (902, " .,- "), (None, "w0"), (903, "w0 " * 20_000), (903, "w3"), (904, "ÀÉ àé W0\x00w3")]
    items = [(k, " ".join(rng.choices(words, k=6))) for k in range(20)]
    items += [(30, None), (31, ""), (32, "unseen"), (33, docs[7][1]), (33, "w3"), (33, "w3"), (None, "w0 w3")]
    corpus, asked = _tables(spark, docs, items)
    found = lexical_search.search(lexical_search.build_index(corpus), asked)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == _ranked(docs, items)


def test_empty_corpus_and_no_items(spark):
    none, some = _tables(spark, [], [(1, "a b")])
    assert lexical_search.search(lexical_search.build_index(none), some).count() == 0
    some, none = _tables(spark, [(1, "a b")], [])
    assert lexical_search.search(lexical_search.build_index(some), none).count() == 0


def test_counting_terms_takes_little_memory():
    texts = [" ".join(f"w{(k * j) % 9973}" for j in range(1, 201)) for k in range(1, 5001)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(5000)), pa.array(texts)], names=["doc_id", "text"])
    tracemalloc.start()
    try:
        counted = sum(part.num_rows for part in lexical_search._count_terms(iter([batch])))
        _, most = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert counted == 5000 and most < 2 * sum(map(len, texts))
