"""As-of counts, shared posters, related tags and near places against plain Python on small made-up tables."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from feedlens.operators.ordering import with_row_numbers
from feedlens.plans import audience as Au
from feedlens.plans import follower_summaries as Fs
from feedlens.plans import nearby as Nb

START = dt.datetime(2020, 1, 1)
PIN = "ind long, poster_name string, follower_count long, tag_list string"
GEO = "ind long, country string, timestamp timestamp"


@pytest.fixture(scope="module")
def posts():
    """Posts and places with NULLs, repeated keys and a poster with most rows."""
    rng = random.Random(2)
    names = ["ann"] * 12 + ["Ann", "bob", "cy", None]
    tags = ["Art", " art ", "diy", "food", "", "travel,home", None, "art,food , DIY"]
    pin = [
        (k % 250, rng.choice(names), rng.choice([None, 5, 70, 900, 25_000]), ",".join(filter(None, rng.choices(tags, k=2))) or None)
        for k in range(400)
    ]
    when = [START + dt.timedelta(days=rng.choice([0, 0, 1, 40, 41, 400]), seconds=rng.randint(0, 2)) for _ in range(400)]
    geo = [(k % 240, rng.choice(["Chile", "Peru", "Åland", None]), rng.choice([w, w, w, None])) for k, w in enumerate(when)]
    return pin, geo


def test_posts_know_the_followers_of_their_time(spark, posts):
    pin, geo = posts
    joined = {(i, name, t, n) for i, name, n, _ in pin for j, _, t in geo if i == j and name and t}
    known = defaultdict(dict)
    for _, name, t, n in joined:
        if n is not None:
            known[name][t] = max(n, known[name].get(t, 0))
    expected = set()
    for i, name, t, _ in joined:
        upto = max((s for s in known[name] if s <= t), default=None)
        until = max((s for s in known[name] if s < t), default=None)
        expected.add((i, name, t, known[name].get(upto), upto, known[name].get(until)))
    found = Au.posts_with_followers_when_made(spark.createDataFrame(pin, PIN), spark.createDataFrame(geo, GEO)).collect()
    assert len(found) == len(expected)
    assert set(map(tuple, found)) == expected


def test_rows_are_numbered_across_tasks(spark):
    rows = [("a", k) for k in random.Random(1).sample(range(5000), 3000)] + [("b", 7), ("c", 1), ("c", 0)]
    numbered = with_row_numbers(spark.createDataFrame(rows, "shard string, seq long"), ["shard"], ["seq"], "place")
    places = defaultdict(list)
    for shard, seq in sorted(rows):
        places[shard].append(seq)
    assert {tuple(r) for r in numbered.collect()} == {(s, q, k) for s, seqs in places.items() for k, q in enumerate(seqs, 1)}


def test_countries_share_posters(spark, posts):
    pin, geo = posts
    by_country = defaultdict(set)
    for i, name, *_ in pin:
        for j, country, _ in geo:
            if i == j and name and country:
                by_country[country].add(name)
    expected = {(a, b, len(by_country[a] | by_country[b]), len(by_country[a] & by_country[b])) for a, b in combinations(sorted(by_country), 2)}
    got = Au.posters_shared_between_countries(spark.createDataFrame(pin, PIN), spark.createDataFrame(geo, GEO))
    assert {tuple(r) for r in got.collect()} == expected


def test_many_shared_posters_are_estimated_closely(spark):
    pin = spark.range(40_000).selectExpr("id AS ind", "concat('p', id % 30000) AS poster_name")
    geo = spark.range(40_000).selectExpr("id AS ind", "IF(id < 20000, 'a', 'b') AS country")
    ((_, _, either, both),) = Au.posters_shared_between_countries(pin, geo).collect()
    assert abs(either - 30_000) < 1500 and abs(both - 10_000) < 1500


def test_related_tags(spark, posts):
    pin, _ = posts
    tags = defaultdict(set)
    for i, _, _, text in pin:
        tags[i] |= {t.strip(" ").lower() for t in (text or "").split(",")} - {""}
    posts_of = Counter(t for found in tags.values() for t in found)
    together = defaultdict(Counter)
    for found in tags.values():
        for a in found:
            together[a].update(found - {a})
    expected = {
        (a, k, b, n, n / posts_of[a])
        for a, others in together.items()
        for k, (b, n) in enumerate(sorted(others.items(), key=lambda x: (-x[1], x[0]))[:3], 1)
    }
    assert {tuple(r) for r in Au.related_tags(spark.createDataFrame(pin, PIN), k=3).collect()} == expected


def _km(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_posts_near_each_other_anywhere_on_the_globe(spark):
    rng = random.Random(6)
    centres = [(0, 0), (45.3, 180), (-60.01, -179.99), (90, 12), (-89.95, 77), (89.9, -100), (51.5, 0)]
    rows = []
    for k in range(260):
        lat, lon = rng.choice(centres)
        lat += rng.uniform(-0.08, 0.08)
        lon += rng.uniform(-0.12, 0.12) if abs(lat) < 80 else rng.uniform(-180, 180)
        rows.append((k, max(-90.0, min(90.0, lat)), (lon + 180) % 360 - 180))
    rows += [(300, 90.0, 5.0), (301, 90.0, -170.0), (302, 10.0, 180.0), (303, 10.0, -180.0), (304, -33.0, 7.0)]
    rows += [(k, *rows[5][1:]) for k in (5, 5, 310, 311)] + [(312, *rows[5][1:]), (312, *rows[9][1:]), (9, *rows[40][1:])]
    rows += [(320, None, 1.0), (321, 91.0, 0.0), (322, 0.0, 180.5), (323, float("nan"), 0.0), (324, 0.0, float("nan"))]
    places = defaultdict(set)
    for k, lat, lon in rows:
        if k < 320:
            places[k].add((lat, lon))
    expected = {}
    for a, spots in places.items():
        away = [d for b, others in places.items() if a != b and (d := min(_km(p, q) for p in spots for q in others)) <= 10]
        expected[a] = (len(away), min(away, default=None))
    got = {r.ind: (r.nearby_posts, r.nearest_km) for r in Nb.nearby_posts(spark.createDataFrame(rows, "ind long, latitude double, longitude double")).collect()}
    assert got.keys() == expected.keys()
    for k, (n, km) in expected.items():
        assert got[k][0] == n and (km is None) == (got[k][1] is None), k
        assert km is None or abs(got[k][1] - km) < 1e-6


def test_posts_in_a_busy_area_are_not_stored_pair_by_pair(spark, tmp_path):
    """600 posts within 10 km of each other make 360,000 pairs."""
    before = spark.sparkContext.getCheckpointDir()
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    rng = random.Random(8)
    rows = [(k, 48 + rng.uniform(0, 0.05), 2 + rng.uniform(0, 0.07)) for k in range(600)]
    rows += [(7, 48.01, 2.01), (8, 48.02, 2.02), (8, 48.03, 2.03)]
    try:
        found = Nb.nearby_posts(spark.createDataFrame(rows, "ind long, latitude double, longitude double")).collect()
    finally:
        if before:
            spark.sparkContext.setCheckpointDir(before)
    assert len(found) == 600 and {(r.nearby_posts, r.nearest_km < 2) for r in found} == {(599, True)}
    assert 0 < sum(p.stat().st_size for p in tmp_path.rglob("part-*")) < 1000 * len(rows)


def test_medians_come_from_stored_summaries(spark, posts, scratch):
    pin, geo = posts
    cut = START + dt.timedelta(days=41)
    tables = [spark.createDataFrame([g for g in geo if g[2] is None or (g[2] < cut) == early], GEO) for early in (True, False)]
    for part in tables:
        Fs.append_daily_summaries(spark.createDataFrame(pin, PIN), part, scratch)
    counts = defaultdict(list)
    for i, _, n, _ in pin:
        for j, _, t in geo:
            if i == j and t:
                for period, month in (("month", t.month), ("quarter", (t.month - 1) // 3 * 3 + 1), ("year", 1)):
                    counts[period, dt.date(t.year, month, 1)] += [n] if n is not None else []
    expected = {(*k, len(v), sorted(v)[(len(v) + 1) // 2 - 1] if v else None) for k, v in counts.items()}
    summaries = Fs.read_daily_summaries(spark, scratch)
    assert {tuple(r) for r in Fs.medians_by_period(summaries).collect()} == expected
    days = sorted(n for i, _, n, _ in pin for j, _, t in geo if i == j and t and n is not None and t < START + dt.timedelta(days=2))
    ((_, posts, median),) = Fs.median_between(summaries, "2020-01-01", "2020-01-02").collect()
    assert (posts, median) == (len(days), days[(len(days) + 1) // 2 - 1])
