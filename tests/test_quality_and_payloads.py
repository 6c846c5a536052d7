"""Data-quality reports and payload decoding against plain-Python brute force.

The brute force reads the same Parquet tables with pandas and applies the rules
row by row, so it shares no code with the Spark plans.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pandas as pd
import pytest

from feedlens import queries as Q
from feedlens.sources.payloads import decode_entity, flagged_topic_lines, infer_topic_schemas, parse_topic_lines

from .conftest import scale_dir

ERR = "User Info Error"
TS = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request):
    return scale_dir(request.param)


def table(folder, name):
    df = pd.read_parquet(f"{folder}/{name}.parquet")
    return df.astype(object).where(df.notna(), None)


def got(df):
    return Counter(tuple(r) for r in df.collect())


def parse_ts(s):
    if s is None or not TS.match(s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def lenient(fc):
    if fc is None or fc == ERR:
        return None
    m = re.match(r"^([+-]?[0-9]+)([.][0-9]*)?$", fc.replace("k", "000").strip(" "))
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**31) <= v < 2**31 else None


def scaled(fc):
    if fc is None or fc == ERR:
        return None
    m = re.match(r"^([0-9]+(?:[.][0-9]+)?)([kKmM]?)$", fc.strip(" "))
    if not m:
        return None
    mult = {"": 1, "k": 1000, "K": 1000, "m": 1000000, "M": 1000000}[m.group(2)]
    v = math.floor(Decimal(m.group(1)) * mult)
    return v if -(2**63) <= v < 2**63 else None


def is_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except (ValueError, TypeError):
        return False


def test_key_coverage_summary(spark, folder):
    p = {k for k in table(folder, "pin_posts")["index"] if k is not None}
    g = {k for k in table(folder, "geo_points")["ind"] if k is not None}
    u = {k for k in table(folder, "user_profiles")["ind"] if k is not None}
    expected = Counter((k in p, k in g, k in u) for k in p | g | u)
    assert got(Q.key_coverage_summary(spark, folder)) == Counter({(*flags, n): 1 for flags, n in expected.items()})


def test_posts_without_geo(spark, folder):
    pins = table(folder, "pin_posts")
    geo_keys = set(table(folder, "geo_points")["ind"])
    names = defaultdict(set)
    deliveries = Counter()
    for k, name in zip(pins["index"], pins["poster_name"]):
        if k not in geo_keys:
            deliveries[k] += 1
            names[k].add(None if name == ERR else name)
    rows = Q.posts_without_geo(spark, folder).collect()
    assert {r.ind: r.deliveries for r in rows} == dict(deliveries)
    assert all(r.poster_name in names[r.ind] for r in rows)


def test_sentinel_counts_by_column(spark, folder):
    expected = Counter()
    for name in ("pin_posts", "geo_points", "user_profiles"):
        t = table(folder, name)
        for col in t.columns:
            values = list(t[col])
            if not any(isinstance(v, str) for v in values):
                continue
            expected[
                (
                    name,
                    col,
                    len(values),
                    sum(v == ERR for v in values),
                    sum(v is None for v in values),
                    sum(isinstance(v, str) and v.strip(" ") == "" for v in values),
                )
            ] += 1
    assert got(Q.sentinel_counts_by_column(spark, folder)) == expected


def test_unparseable_timestamps(spark, folder):
    expected = Counter()
    for name, col in (("geo_points", "timestamp"), ("user_profiles", "date_joined")):
        t = table(folder, name)
        for k, v in zip(t["ind"], t[col]):
            if v is not None and v != ERR and parse_ts(v) is None:
                expected[(name, k, v)] += 1
    assert got(Q.unparseable_timestamps(spark, folder)) == Counter({(*k, n): 1 for k, n in expected.items()})


def test_follower_count_rules(spark, folder):
    pins = table(folder, "pin_posts")
    rejected = Counter(fc for fc in pins["follower_count"] if fc is not None and fc != ERR and lenient(fc) is None)
    assert got(Q.follower_count_unparsed(spark, folder)) == Counter({(fc, n, scaled(fc)): 1 for fc, n in rejected.items()})
    expected = Counter((k, fc, scaled(fc), lenient(fc)) for k, fc in zip(pins["index"], pins["follower_count"]))
    assert got(Q.follower_count_scaled(spark, folder)) == expected


def test_coordinates_out_of_range(spark, folder):
    geo = table(folder, "geo_points")
    expected = Counter(
        (k, lat, lon, None if c == ERR else c)
        for k, lat, lon, c in zip(geo["ind"], geo["latitude"], geo["longitude"], geo["country"])
        if (lat is not None and not -90 <= lat <= 90) or (lon is not None and not -180 <= lon <= 180)
    )
    assert got(Q.coordinates_out_of_range(spark, folder)) == expected


def test_malformed_payloads_and_redeliveries(spark, folder):
    recs = table(folder, "stream_records")
    topics = table(folder, "topic_messages")
    expected = Counter()
    for s, shard, seq, data in zip(recs["stream"], recs["shard_id"], recs["sequence_number"], recs["data"]):
        text = bytes(data).decode("utf-8", errors="replace")
        if not is_object(text):
            expected[("stream", s, shard, seq, text)] += 1
    for t, part, off, value in zip(topics["topic"], topics["topic_partition"], topics["msg_offset"], topics["value"]):
        if not is_object(value):
            expected[("topic", t, str(part), off, value)] += 1
    assert got(Q.malformed_payloads(spark, folder)) == expected

    per_stream = defaultdict(list)
    for s, data in zip(recs["stream"], recs["data"]):
        per_stream[s].append(bytes(data))
    expected = Counter()
    for s, payloads in per_stream.items():
        distinct = len(set(payloads))
        bad = sum(not is_object(p.decode("utf-8", errors="replace")) for p in payloads)
        expected[(s, len(payloads), distinct, len(payloads) - distinct, bad)] += 1
    assert got(Q.stream_redelivery_report(spark, folder)) == expected


def test_duplicate_key_report(spark, folder):
    expected = Counter()
    for entity, name, key in (("pin", "pin_posts", "index"), ("geo", "geo_points", "ind"), ("user", "user_profiles", "ind")):
        t = table(folder, name)
        rows = defaultdict(list)
        for rec in t.itertuples(index=False):
            rows[getattr(rec, key)].append(tuple(rec))
        for k, rs in rows.items():
            if len(rs) >= 2:
                expected[(entity, k, len(rs), len(set(rs)))] += 1
    assert got(Q.duplicate_key_report(spark, folder)) == expected


def test_decode_stream_payloads(spark, folder):
    recs = table(folder, "stream_records")
    entity_of = {"posts-feed": "pin", "places-feed": "geo", "users-feed": "user"}
    expected = Counter()
    for seq, shard, s, data in zip(recs["sequence_number"], recs["shard_id"], recs["stream"], recs["data"]):
        e = entity_of.get(s)
        try:
            obj = json.loads(bytes(data).decode("utf-8", errors="replace"))
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            obj = {}

        def typed(name, kind):
            v = obj.get(name)
            if kind == "int":
                return v if isinstance(v, int) and not isinstance(v, bool) else None
            return v if isinstance(v, str) else None

        key = typed("index", "int") if e == "pin" else typed("ind", "int")
        when = None
        if e == "geo":
            when = parse_ts(typed("timestamp", "str"))
        elif e == "user":
            when = parse_ts(typed("date_joined", "str"))
        expected[
            (
                seq,
                shard,
                e,
                key,
                typed("country", "str") if e == "geo" else None,
                typed("follower_count", "str") if e == "pin" else None,
                typed("category", "str") if e == "pin" else None,
                typed("age", "int") if e == "user" else None,
                when,
            )
        ] += 1
    rows = Q.decode_stream_payloads(spark, folder).collect()
    actual = Counter(tuple(r[:-1]) + (r[-1].replace(tzinfo=None) if r[-1] else None,) for r in rows)
    assert actual == expected


def test_read_topic_partition_zero(spark, folder):
    topics = table(folder, "topic_messages")
    fields = ["index", "unique_id", "title", "description", "poster_name", "follower_count", "tag_list",
              "is_image_or_video", "image_src", "downloaded", "save_location", "category"]
    ints = {"index", "downloaded"}
    expected = Counter()
    for t, part, value in zip(topics["topic"], topics["topic_partition"], topics["value"]):
        if t != "7f3e9a.pin" or part != 0 or not is_object(value):
            continue
        obj = json.loads(value)
        row = []
        for f in fields:
            v = obj.get(f)
            ok = isinstance(v, int) and not isinstance(v, bool) if f in ints else isinstance(v, str)
            row.append(v if ok else None)
        expected[tuple(row)] += 1
    assert got(Q.read_topic_partition_zero(spark, folder)) == expected


def test_topic_schema_inference(spark, folder):
    topics = table(folder, "topic_messages")
    kinds = defaultdict(set)
    for t, value in zip(topics["topic"], topics["value"]):
        if not is_object(value):
            continue
        for k, v in json.loads(value).items():
            if v is None:
                kinds[(t, k)]
            elif isinstance(v, bool):
                kinds[(t, k)].add("bool")
            elif isinstance(v, int):
                kinds[(t, k)].add("int")
            elif isinstance(v, float):
                kinds[(t, k)].add("frac")
            else:
                kinds[(t, k)].add("string")

    def widest(ks):
        if "string" in ks or ("bool" in ks and ks & {"int", "frac"}):
            return "STRING"
        if "bool" in ks:
            return "BOOLEAN"
        if "frac" in ks:
            return "DOUBLE"
        if "int" in ks:
            return "BIGINT"
        return "STRING"

    expected = Counter((t, k, widest(ks)) for (t, k), ks in kinds.items())
    assert got(Q.topic_schema_inference(spark, folder)) == expected


def test_stream_late_arrivals(spark, folder):
    recs = table(folder, "stream_records")
    expected = Counter()
    by_stream = defaultdict(list)
    for s, shard, seq, at in zip(recs["stream"], recs["shard_id"], recs["sequence_number"], recs["arrival_time"]):
        by_stream[s].append((seq, shard, pd.Timestamp(at).to_pydatetime()))
    for s, rs in by_stream.items():
        rs.sort()
        suffix_min = {}
        best = None
        i = len(rs) - 1
        while i >= 0:
            j = i
            while j >= 0 and rs[j][0] == rs[i][0]:
                j -= 1
            for r in rs[j + 1 : i + 1]:
                suffix_min[(r[0], r[1])] = best
            for r in rs[j + 1 : i + 1]:
                best = r[2] if best is None or r[2] < best else best
            i = j
        for seq, shard, at in rs:
            nxt = suffix_min[(seq, shard)]
            if nxt is not None and (at - nxt).total_seconds() > 1800:
                expected[(s, shard, seq, at.replace(tzinfo=None), math.floor((at - nxt).total_seconds()))] += 1
    rows = Q.stream_late_arrivals(spark, folder).collect()
    actual = Counter((r[0], r[1], r[2], r[3].replace(tzinfo=None), r[4]) for r in rows)
    assert actual == expected


def test_approx_distinct_posters_within_tolerance(spark, folder):
    pins = table(folder, "pin_posts")
    geo = table(folder, "geo_points")
    countries = set()
    geo_by_key = defaultdict(set)
    for k, c in zip(geo["ind"], geo["country"]):
        geo_by_key[k].add(None if c == ERR else c)
    posters = defaultdict(set)
    for k, p in zip(pins["index"], pins["poster_name"]):
        for c in geo_by_key.get(k, ()):
            countries.add(c)
            if p is not None and p != ERR:
                posters[c].add(p)
    got = {r.country: r.posters for r in Q.approx_distinct_posters_by_country(spark, folder).collect()}
    assert set(got) == countries
    for c in countries:
        d = len(posters[c])
        if d < 100:
            assert got[c] == d, c
        else:
            assert abs(got[c] - d) <= 0.1 * d, c


def test_approx_follower_quantiles_within_rank_tolerance(spark, folder):
    pins = table(folder, "pin_posts")
    values = {}
    for cat, fc in zip(pins["category"], pins["follower_count"]):
        vals = values.setdefault(None if cat == ERR else cat, [])
        v = lenient(fc)
        if v is not None:
            vals.append(v)
    got = {r.category: (r.p10, r.p50, r.p90) for r in Q.approx_follower_quantiles_by_category(spark, folder).collect()}
    assert set(got) == set(values)
    for cat, vals in values.items():
        vals.sort()
        n = len(vals)
        if n == 0:
            assert got[cat] == (None, None, None)
            continue
        tolerance = math.ceil(n / 100)
        for q, answer in zip((0.1, 0.5, 0.9), got[cat]):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(vals) if v == answer]
            assert positions and min(abs(p - target) for p in positions) <= tolerance, (cat, q)
        assert got[cat][0] <= got[cat][1] <= got[cat][2]


def test_schema_inference_ignores_lines_that_are_not_objects(spark):
    # Made-up landed lines: only the two objects contribute fields.
    lines = spark.createDataFrame(
        [("t", v) for v in ['[1, 2]', "5", '"text"', "null", '{"a": 1', '{"a": 1, "b": null}', '{"a": 2.5, "c": true}']],
        "topic string, value string",
    )
    got = {(r.field_name, r.data_type) for r in infer_topic_schemas(lines).collect()}
    assert got == {("a", "DOUBLE"), ("b", "STRING"), ("c", "BOOLEAN")}


def test_schema_inference_reads_numbers_as_written(spark):
    # Made-up landed lines: whole values written with a fraction are not integers.
    values = ['{"a": 10.0, "b": 7, "c": "10.0", "d": 123456789012345678901}', '{"a": 20.0, "b": 8, "c": null, "d": {"x": 1, "x": 2}}', '{"z": 1} {"y": 1}']
    lines = spark.createDataFrame([("t", v) for v in values], "topic string, value string")
    got = dict((r.field_name, r.data_type) for r in infer_topic_schemas(lines).collect())
    assert got == {"a": "DOUBLE", "b": "BIGINT", "c": "STRING", "d": "STRING"}


def test_mistyped_and_surrounded_payloads_decode_the_same_everywhere(spark):
    # Made-up payloads: text fields holding other kinds of values, and texts that are not one object.
    good = '{"index": 1, "title": "5", "category": "art"}'
    values = [good, '{"index": 2, "title": 5, "category": {"a": 1}}', '{"index": 3, "title": true}', good + " x", good + good, "", None]
    lines = spark.createDataFrame([(v,) for v in values], "value string")
    fields = ["index", "title", "category"]
    objects = [(1, "5", "art"), (2, None, None), (3, None, None)]
    assert [tuple(r) for r in parse_topic_lines(lines, "pin").select(*fields).collect()] == objects
    broken = [(None, None, None)] * 4
    assert [tuple(r) for r in flagged_topic_lines(lines, "pin").select(*fields).collect()] == objects + broken
    assert [tuple(r) for r in decode_entity(lines, "pin", "value").select(*fields).collect()] == objects + broken
