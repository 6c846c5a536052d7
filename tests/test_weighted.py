"""Factorized (weighted) answers equal brute-force answers over the explicit bag join.

Random feeds with heavily repeated keys, NULLs and ties are generated in
Python; the expected answers are computed by enumerating every joined row.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlens import queries as Q
from feedlens.plans import analytics as A
from feedlens.operators.joins import weighted_posts_with_geo
from feedlens.operators.weighted import rows_with_max, unit_weight, weighted_lower_median, weighted_quantile_disc

from .fixtures import geo_frame, pin_frame, user_frame, write_tables

CATEGORIES = ["art", "diy", "Art", "art ", None, "User Info Error"]
COUNTRIES = ["Chile", "Peru", "São Tomé and Príncipe", None, "User Info Error"]
FOLLOWERS = ["5", "25k", "1.5k", "2M", "", None, "7", "300", " 12 ", "User Info Error"]


def random_feeds(seed: int):
    rnd = random.Random(seed)
    keys = list(range(1, 40)) + [1000] * 1  # key 1000 is hot below
    pins, geos, users = [], [], []
    for k in keys:
        copies = rnd.choice([0, 1, 1, 2, 3])
        if k == 1000:
            copies = 25
        for _ in range(copies):
            pins.append((k, rnd.choice(["p1", "p2", "P1", None]), rnd.choice(FOLLOWERS), rnd.choice(CATEGORIES)))
        for _ in range(rnd.choice([0, 1, 2]) if k != 1000 else 12):
            year = rnd.choice([2015, 2017, 2018, 2020, 2022, 2023])
            ts = rnd.choice([f"{year}-0{rnd.randint(1, 9)}-1{rnd.randint(0, 9)} 0{rnd.randint(0, 9)}:00:00", None, "unknown"])
            geos.append((k, rnd.choice(COUNTRIES), ts, 1.5, -2.25))
        for _ in range(rnd.choice([0, 1, 2]) if k != 1000 else 9):
            year = rnd.choice([2014, 2015, 2016, 2019, 2020, 2021])
            users.append(
                (k, rnd.choice(["Ann", None, "User Info Error"]), "X", rnd.choice([17, 18, 30, 50, 51, None]), f"{year}-05-05 05:05:05")
            )
    return pins, geos, users


def lenient(fc):
    if fc is None or fc == "User Info Error":
        return None
    m = re.match(r"^([+-]?[0-9]+)([.][0-9]*)?$", fc.replace("k", "000").strip(" "))
    return int(m.group(1)) if m else None


def clean(v):
    return None if v == "User Info Error" else v


def band(age):
    if age is None:
        return "50+"
    for label, lo, hi in (("18-24", 18, 24), ("25-35", 25, 35), ("36-50", 36, 50)):
        if lo <= age <= hi:
            return label
    return "50+"


def year_of(ts):
    if ts is None or not ts[:4].isdigit() or ts == "unknown":
        return None
    return int(ts[:4])


def bag_j2(pins, geos, users):
    out = []
    for p in pins:
        for g in geos:
            if g[0] != p[0]:
                continue
            for u in users:
                if u[0] != p[0]:
                    continue
                out.append(
                    {
                        "fc": lenient(p[2]),
                        "category": clean(p[3]),
                        "poster": clean(p[1]),
                        "country": clean(g[1]),
                        "age_group": band(u[3]),
                        "join_year": year_of(u[4]),
                        "named": clean(u[1]) is not None and clean(u[2]) is not None,
                    }
                )
    return out


def lower_median(values):
    vals = sorted(v for v in values if v is not None)
    return vals[math.ceil(len(vals) / 2) - 1] if vals else None


@pytest.fixture(scope="module", params=[1, 2])
def feeds(request, tmp_path_factory):
    pins, geos, users = random_feeds(request.param)
    folder = str(tmp_path_factory.mktemp(f"feeds{request.param}"))
    write_tables(folder, pin_frame(pins), geo_frame(geos), user_frame(users))
    return folder, bag_j2(pins, geos, users)


def test_top_category_by_age_group(spark, feeds):
    folder, j2 = feeds
    counts = Counter()
    groups = set()
    for r in j2:
        groups.add((r["age_group"], r["category"]))
        counts[(r["age_group"], r["category"])] += r["category"] is not None
    best = {}
    for (g, c) in groups:
        key = (-counts[(g, c)], (1, "") if c is None else (0, c))
        if g not in best or key < best[g][0]:
            best[g] = (key, c, counts[(g, c)])
    expected = Counter((g, c, n) for g, (_, c, n) in best.items())
    got = Counter(tuple(r) for r in Q.top_category_by_age_group(spark, folder).collect())
    assert got == expected


def test_medians(spark, feeds):
    folder, j2 = feeds
    by_group = defaultdict(list)
    for r in j2:
        by_group[r["age_group"]].append(r["fc"])
    expected = Counter((g, lower_median(v)) for g, v in by_group.items())
    assert Counter(tuple(r) for r in Q.median_followers_by_age_group(spark, folder).collect()) == expected

    by_year = defaultdict(list)
    for r in j2:
        if r["join_year"] is not None and 2015 <= r["join_year"] <= 2020:
            by_year[(r["age_group"], r["join_year"])].append(r["fc"])
    expected = Counter((g, y, lower_median(v)) for (g, y), v in by_year.items())
    assert Counter(tuple(r) for r in Q.median_followers_by_age_and_join_year(spark, folder).collect()) == expected


def test_users_joined_and_top_posters(spark, feeds):
    folder, j2 = feeds
    joined = Counter()
    for r in j2:
        if r["join_year"] is not None and 2015 <= r["join_year"] <= 2020:
            joined[r["join_year"]] += r["named"]
    years = {r["join_year"] for r in j2 if r["join_year"] is not None and 2015 <= r["join_year"] <= 2020}
    assert Counter(tuple(r) for r in Q.users_joined_by_year(spark, folder).collect()) == Counter(
        (y, joined[y]) for y in years
    )
    best = {}
    for r in j2:
        if r["fc"] is not None:
            best[r["country"]] = max(best.get(r["country"], r["fc"]), r["fc"])
    expected = Counter({(r["country"], r["poster"], r["fc"]) for r in j2 if r["fc"] is not None and r["fc"] == best[r["country"]]})
    assert Counter(tuple(r) for r in Q.top_posters_by_country(spark, folder).collect()) == expected


def test_weighted_quantile_matches_expanded_list(spark):
    rnd = random.Random(7)
    rows = []
    for g in ["a", "b", None]:
        for _ in range(60):
            rows.append((g, rnd.choice([-70000, -3, 0, 1, 2, 65535, 65536, 65537, 131072, 2**31 - 1, None]), rnd.randint(1, 5)))
    rows.append(("empty", None, 3))
    df = spark.createDataFrame(rows, "g string, v int, w long")
    for q in (0.1, 0.5, 0.9):
        got = {r.g: r.quantile for r in weighted_quantile_disc(df, ["g"], "v", q).collect()}
        for g in ["a", "b", None, "empty"]:
            expanded = sorted(v for gg, v, w in rows if gg == g and v is not None for _ in range(w))
            want = expanded[max(1, math.ceil(q * len(expanded))) - 1] if expanded else None
            assert got[g] == want, (q, g)


def test_weighted_median_on_longs_and_small_lists(spark):
    df = spark.createDataFrame(
        [("x", 1, 1), ("x", 2, 1), ("x", 3, 1), ("x", 10, 1), ("y", 5_000_000_000, 2), ("y", -(2**40), 1)],
        "g string, v long, w long",
    )
    got = {r.g: r.median for r in weighted_lower_median(df, ["g"], "v").collect()}
    assert got == {"x": 2, "y": 5_000_000_000}


def test_unit_weight_materialized_join_gives_same_counts(spark, feeds):
    folder, _ = feeds
    j1 = unit_weight(Q.posts_with_geo(spark, folder))
    plain = Counter(tuple(r) for r in A.category_counts_by_country(j1).collect())
    assert plain == Counter(tuple(r) for r in Q.category_counts_by_country(spark, folder).collect())


def test_hot_key_is_never_expanded(spark, tmp_path):
    """One key delivered 3,000 times in every feed stands for 2.7e10 joined rows; answers stay exact."""
    n = 3000
    pin = spark.range(n).select(
        F.lit(1).cast("long").alias("index"),
        F.lit("id").alias("unique_id"),
        F.lit("t").alias("title"),
        F.lit("d").alias("description"),
        F.when(F.col("id") % 2 == 0, F.lit("hot_poster")).otherwise(F.lit("other")).alias("poster_name"),
        F.when(F.col("id") < 1000, F.lit("10")).otherwise(F.lit("20")).alias("follower_count"),
        F.lit("a").alias("tag_list"),
        F.lit("image").alias("is_image_or_video"),
        F.lit("u").alias("image_src"),
        F.lit(1).cast("long").alias("downloaded"),
        F.lit("Local save in /data/art").alias("save_location"),
        F.lit("art").alias("category"),
    )
    geo = spark.range(n).select(
        F.lit(1).cast("long").alias("ind"),
        F.lit("2019-05-05 00:00:00").alias("timestamp"),
        F.lit(1.0).alias("latitude"),
        F.lit(2.0).alias("longitude"),
        F.lit("Chile").alias("country"),
    )
    user = spark.range(n).select(
        F.lit(1).cast("long").alias("ind"),
        F.lit("Ann").alias("first_name"),
        F.lit("B").alias("last_name"),
        F.lit(30).cast("long").alias("age"),
        F.lit("2016-01-01 00:00:00").alias("date_joined"),
    )
    folder = str(tmp_path)
    for name, df in (("pin_posts", pin), ("geo_points", geo), ("user_profiles", user)):
        df.write.parquet(f"{folder}/{name}.parquet")
    cube = n * n * n
    assert Q.users_joined_by_year(spark, folder).collect() == [(2016, cube)]
    assert [tuple(r) for r in Q.category_counts_by_country(spark, folder).collect()] == [("Chile", "art", n * n)]
    # 1,000 of 3,000 posts have 10 followers: the lower median of the joined rows is 20.
    assert [tuple(r) for r in Q.median_followers_by_age_group(spark, folder).collect()] == [("25-35", 20)]
    assert Counter(tuple(r) for r in Q.top_posters_by_country(spark, folder).collect()) == Counter(
        {("Chile", "hot_poster", 20): 1, ("Chile", "other", 20): 1}
    )


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(st.integers(1, 4), st.sampled_from(["a", "b", None])), min_size=1, max_size=12),
    st.lists(st.tuples(st.integers(1, 4), st.sampled_from(["X", "Y", None])), min_size=1, max_size=12),
)
def test_join_sizes_are_products_of_multiplicities(spark, left, right):
    lhs = spark.createDataFrame(left, "ind bigint, category string")
    rhs = spark.createDataFrame(right, "ind bigint, country string")
    weighted = weighted_posts_with_geo(lhs, rhs, ["category"], ["country"])
    total = weighted.agg(F.sum("w")).first()[0] or 0
    mult_l, mult_r = Counter(k for k, _ in left), Counter(k for k, _ in right)
    assert total == sum(mult_l[k] * mult_r[k] for k in mult_l)
    assert total == lhs.join(rhs, "ind").count()


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["g", "h", None]), st.one_of(st.none(), st.integers(-5, 5))), min_size=1, max_size=15))
def test_rows_with_max_equals_max_then_filter(spark, values):
    df = spark.createDataFrame(values, "g string, v int")
    got = Counter(tuple(r) for r in rows_with_max(df, ["g"], "v").collect())
    best = {}
    for g, v in values:
        if v is not None:
            best[g] = max(best.get(g, v), v)
    expected = Counter((g, v) for g, v in values if v is not None and v == best[g])
    assert got == expected


def test_median_position_is_exact_beyond_double_precision(spark):
    half = 2**53
    # Weights this large stand for keys delivered millions of times in every feed.
    df = spark.createDataFrame([("g", 1, half), ("g", 2, half + 1)], "g string, v int, w long")
    # n = 2**54 + 1, so the lower median is at position 2**53 + 1: just past the first value.
    # Double arithmetic rounds n to 2**54 and would answer 1.
    assert weighted_lower_median(df, ["g"], "v").first().median == 2


def test_global_quantile_without_groups(spark):
    df = spark.createDataFrame([(v, 1) for v in (5, 1, 4, 2, 3)], "v int, w long")
    assert weighted_quantile_disc(df, [], "v", 0.5).first().quantile == 3
