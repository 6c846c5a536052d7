"""Chunk fingerprints: boundaries, insertions, and how much of a text another contains."""

from __future__ import annotations

import random

from feedlens.llm import chunk_fingerprints as C


def _text(seed, n_words=400):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgé", k=rng.randint(2, 9))) for _ in range(n_words))


def test_chunks_cover_the_text_within_their_limits():
    for text in ("", "short", "a" * 5000, _text(1), _text(2, 4)):
        data = text.encode()
        ends = C.chunk_ends(data)
        sizes = [b - a for a, b in zip([0, *ends], ends, strict=False)]
        assert sum(sizes) == len(data)
        assert all(C.LEAST <= s <= C.LARGEST for s in sizes[:-1])
        assert all(0 < s <= C.LARGEST for s in sizes)


def test_boundaries_depend_on_nearby_bytes_only():
    data = _text(3).encode()
    ends = set(C.chunk_ends(data))
    for cut in (1, 777):
        moved = {e - cut for e in ends if e > cut + 300}
        assert moved <= set(C.chunk_ends(data[cut:]))


def test_containment_follows_what_texts_share(spark):
    one, other = _text(4), _text(5)
    half = one[: len(one) // 2]
    pairs = [
        (one, one, 1.0, 0.0),
        (one, "New first line. " + one, 1.0, 0.03),
        (one, one[:500] + " put in " + one[500:], 1.0, 0.05),
        (one, half + other, 0.5, 0.03),
        (half, one, 1.0, 0.05),
        (one, other, 0.0, 0.0),
        ("", None, 1.0, 0.0),
        ("", one, 0.0, 0.0),
        (one, "", 0.0, 0.0),
        ("short", "short", 1.0, 0.0),
        (one * 200, one, 1.0, 0.05),
    ]
    rows = [(k, a, b, "extra") for k, (a, b, _, _) in enumerate(pairs)]
    table = spark.createDataFrame(rows, "id long, fingerprint string, t0 string, doc_id string")
    found = {r.doc_id: r for r in C.compare_texts(table, "id", "fingerprint", ["t0", "fingerprint"]).collect()}
    assert len(found) == len(pairs)
    for k, (a, b, share, slack) in enumerate(pairs):
        assert abs(found[k].contained_0 - share) <= slack, (k, found[k].contained_0)
        assert found[k].contained_1 == 1
        assert (found[k].fingerprint == found[k].other_0) == ((a or "") == (b or ""))
    assert C.compare_texts(table.limit(0), "id", "t0").count() == 0
