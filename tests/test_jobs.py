"""Batch jobs: topic ingestion, the daily refresh and record round trips."""

from __future__ import annotations

import json
import os
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from feedlens.operators.weighted import unit_weight
from feedlens.plans import analytics as A
from feedlens.plans import jobs as Jb
from feedlens.sources import payloads as P
from feedlens.sources.records import encode_json, landed_lines, read_json
from feedlens.sources.schemas import ENTITY_SCHEMAS
from feedlens.sources.tables import FeedTables
from feedlens.streaming import feeds as Fd

from .conftest import scale_dir

ERR = "User Info Error"


@pytest.fixture(scope="module")
def root():
    return scale_dir("sf0.01")


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def is_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def test_topic_ingest_geo_matches_brute_force_and_reruns_identically(spark, scratch, root):
    lines = FeedTables(spark, root).topic_messages
    out = Jb.topic_ingest(spark, lines, "geo", scratch)
    topics = pd.read_parquet(f"{root}/topic_messages.parquet")
    mine = topics[topics.topic == "7f3e9a.geo"]
    expected = Counter()
    bad = Counter()
    for part, off, value in zip(mine.topic_partition, mine.msg_offset, mine.value):
        if not is_object(value):
            bad[(int(part), int(off))] += 1
            continue
        obj = json.loads(value)
        ind = obj.get("ind") if isinstance(obj.get("ind"), int) else None
        lat, lon = obj.get("latitude"), obj.get("longitude")
        lat = float(lat) if isinstance(lat, (int, float)) and not isinstance(lat, bool) else None
        lon = float(lon) if isinstance(lon, (int, float)) and not isinstance(lon, bool) else None
        country = obj.get("country") if isinstance(obj.get("country"), str) else None
        coords = f"{lat!r} , {lon!r}" if lat is not None and lon is not None else None
        expected[(ind, None if country == ERR else country, coords)] += 1
    assert rows(out.select("ind", "country", "coordinates")) == expected
    quarantine = Jb.read_quarantine(spark, scratch, "geo")
    assert rows(quarantine.select("topic_partition", "msg_offset")) == bad
    first = rows(out)
    assert rows(Jb.topic_ingest(spark, lines, "geo", scratch)) == first
    assert rows(Jb.read_ingested(spark, scratch, "geo")) == first
    # The rerun published a second run; the first one is still there, untouched.
    runs = [d for d in os.listdir(f"{scratch}/geo") if d.startswith("run=")]
    assert len(runs) == 2


def test_topic_ingest_parses_each_line_once(spark, scratch, root):
    lines = P.topic_lines(FeedTables(spark, root).topic_messages, "pin")
    flagged = P.flagged_topic_lines(lines, "pin")
    assert flagged._jdf.queryExecution().executedPlan().toString().count("from_json(") == 1


def test_topic_ingest_reads_every_partition(spark, scratch, root):
    lines = FeedTables(spark, root).topic_messages
    out = Jb.topic_ingest(spark, lines, "pin", scratch)
    topics = pd.read_parquet(f"{root}/topic_messages.parquet")
    mine = topics[topics.topic == "7f3e9a.pin"]
    assert out.count() == sum(is_object(v) for v in mine.value)
    assert mine.topic_partition.nunique() > 1


def test_topic_records_round_trip_and_keep_keys_together(spark, scratch, root):
    t = FeedTables(spark, root)
    sources = {"pin": t.pin_raw, "geo": t.geo_raw, "user": t.user_raw}
    landed = Jb.source_to_topic_records(spark, sources, scratch)
    assert landed.count() == sum(df.count() for df in sources.values())
    for entity, df in sources.items():
        mine = landed.where(F.col("topic") == f"7f3e9a.{entity}")
        back = P.decode_records(mine, ENTITY_SCHEMAS[entity], "value")
        assert rows(back) == rows(df), entity
        key = "index" if entity == "pin" else "ind"
        keyed = mine.select(F.get_json_object("value", f"$.{key}").alias("k"), "topic_partition")
        assert keyed.groupBy("k").agg(F.count_distinct("topic_partition").alias("n")).where("n > 1").count() == 0


def test_stream_records_round_trip(spark, root):
    t = FeedTables(spark, root)
    sources = {"pin": t.pin_raw, "geo": t.geo_raw, "user": t.user_raw}
    records = Jb.source_to_stream_records(sources)
    names = {"pin": "posts-feed", "geo": "places-feed", "user": "users-feed"}
    for entity, df in sources.items():
        mine = records.where(F.col("stream") == names[entity])
        assert rows(P.decode_records(mine, ENTITY_SCHEMAS[entity], "data")) == rows(df), entity
        key = "index" if entity == "pin" else "ind"
        mismatched = mine.select("partition_key", F.get_json_object(F.col("data").cast("string"), f"$.{key}").alias("k"))
        assert mismatched.where(~F.col("partition_key").eqNullSafe(F.col("k"))).count() == 0


def test_payload_keeps_nulls_as_json_null(spark):
    df = spark.createDataFrame([(1, None, None)], "ind bigint, country string, latitude double")
    text = df.select(encode_json(df).alias("j")).first().j
    assert json.loads(text) == {"ind": 1, "country": None, "latitude": None}


def test_lower_median_rule_on_small_lists(spark):
    df = spark.createDataFrame([("g", v) for v in (1, 2, 3, 10)] + [("h", 7)], "age_group string, follower_count int")
    got = {r.age_group: r.median_follower_count for r in A.median_followers_by_age_group(unit_weight(df)).collect()}
    assert got == {"g": 2, "h": 7}


def test_top_category_tie_goes_to_smallest_name(spark):
    df = spark.createDataFrame([("X", "b"), ("X", "a"), ("X", None), ("Y", None)], "country string, category string")
    got = rows(A.top_category_by_country(unit_weight(df)))
    assert got == Counter({("X", "a", 1): 1, ("Y", None, 0): 1})


def test_groups_of_inferred_batch_types(spark, root):
    # Cleaners leave integer widths alone: inferred JSON loads give BIGINT keys and ages.
    t = FeedTables(spark, root)
    assert dict(t.pin.dtypes)["ind"] == "bigint"
    assert dict(t.user.dtypes)["age"] == "bigint"
    assert dict(t.pin.dtypes)["follower_count"] == "int"


def test_daily_refresh_from_landed_files_matches_the_table_path(spark, scratch, root):
    t = FeedTables(spark, root)
    Jb.source_to_topic_records(spark, {"pin": t.pin_raw, "geo": t.geo_raw, "user": t.user_raw}, f"{scratch}/landing")
    lines = landed_lines(spark, f"{scratch}/landing", ["7f3e9a.pin", "7f3e9a.geo", "7f3e9a.user"])
    from_files = rows(Jb.daily_report_refresh(spark, lines, f"{scratch}/out"))
    # The landed lines hold the source rows themselves, so the reports equal the direct answers.
    assert rows(Jb.read_report(spark, f"{scratch}/out", "top_category_by_country")) == rows(
        A.top_category_by_country(unit_weight(t.pin.join(t.geo, "ind")))
    )
    assert len(from_files) == len(Jb.REPORTS)


def test_append_stream_to_a_catalog_table(spark, scratch):
    src = f"{scratch}/src"
    spark.read.parquet(f"{scale_dir('sf0.001')}/stream_records.parquet").write.parquet(src)
    records = Fd.read_record_stream(spark, src)
    q = Fd.append_stream(Fd.cleaned_feed(records, "geo"), f"{scratch}/cp", table="geo_sink_for_test")
    Fd.await_all([q])
    q = Fd.append_stream(Fd.cleaned_feed(Fd.read_record_stream(spark, src), "geo"), f"{scratch}/cp", table="geo_sink_for_test")
    Fd.await_all([q])
    expected = spark.read.parquet(src).where("stream = 'places-feed'").count()
    assert spark.table("geo_sink_for_test").count() == expected


def test_constant_partition_key_and_partition_pruned_reads(spark, scratch, root):
    t = FeedTables(spark, root)
    keyed = Jb.R.to_keyed_records(t.geo_raw, "geo", key=F.lit("places-0"))
    assert {r.partition_key for r in keyed.select("partition_key").distinct().collect()} == {"places-0"}
    Jb.source_to_topic_records(spark, {"geo": t.geo_raw}, scratch)
    zero = landed_lines(spark, scratch, ["7f3e9a.geo"], partitions=[0])
    assert {r.topic_partition for r in zero.select("topic_partition").distinct().collect()} == {0}
    plan = zero._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(partition" in plan
    everything = landed_lines(spark, scratch, ["7f3e9a.geo"])
    assert zero.count() < everything.count() == t.geo_raw.count()


def test_json_lines_are_read_with_and_without_a_schema(spark, scratch):
    spark.createDataFrame([('{"ind": 1, "country": "Chile"}',), ('{"ind": 2.5}',)], "value string").write.text(f"{scratch}/lines")
    declared = read_json(spark, f"{scratch}/lines", "country string, ind long")
    assert sorted(declared.collect(), key=str) == [("Chile", 1), (None, None)]
    inferred = read_json(spark, f"{scratch}/lines")
    assert dict(inferred.dtypes) == {"country": "string", "ind": "double"}
    assert sorted(r.ind for r in inferred.collect()) == [1.0, 2.5]
