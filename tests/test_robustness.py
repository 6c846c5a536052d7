"""Inputs in the forms that large or interrupted jobs leave: folders, half-written batches, odd lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedlens import queries as Q
from feedlens.functions import scalars as S
from feedlens.plans.stream_reports import stream_late_arrivals
from feedlens.sources.payloads import flagged_topic_lines

from .conftest import scale_dir


@pytest.mark.parametrize("query", ["stream_ingest_pin", "upsert_posts_by_key"])
def test_stream_reads_a_table_of_many_files(spark, scratch, query):
    source = scale_dir("sf0.001")
    spark.read.parquet(f"{source}/stream_records.parquet").repartition(3).write.parquet(f"{scratch}/stream_records.parquet")
    run = getattr(Q, query)
    assert run(spark, scratch).count() == run(spark, source).count() > 0


def test_one_rule_for_json_objects(spark):
    lines = {
        '{"ind": 1}': True,
        ' {"ind": 1, "ind": 1} ': True,
        '{"ind": 1, "age": "x"}': True,
        "{}": True,
        "": False,
        "  ": False,
        '{"ind": 1} x': False,
        '{"ind": 1}{"ind": 2}': False,
        '{"ind": 1}, {"ind": 2}': False,
        "{'ind': 1}": False,
        "[1]": False,
        '{"ind": 1': False,
    }
    df = spark.createDataFrame(list(lines), "string")
    flagged = flagged_topic_lines(df, "user")
    assert {r["value"]: r["is_object"] for r in flagged.collect()} == lines
    assert {r[0]: r[1] for r in df.select("value", S.is_json_object("value")).collect()} == lines
    assert flagged.where("ind = 1").count() == 3


def test_counts_and_times_are_read_to_their_end(spark):
    row = spark.range(1).select(
        S.lenient_int(F.lit("7\n")), S.follower_count_scaled(F.lit("7k\n")), S.parse_wire_timestamp(F.lit("+12021-01-01 00:00:00"))
    )
    assert row.first()[:] == (None, None, None)


def test_late_arrivals_of_one_long_stream(spark):
    records = spark.range(60_000).select(
        F.lit("s").alias("stream"),
        F.lit("0").alias("shard_id"),
        F.col("id").alias("sequence_number"),
        F.timestamp_seconds(F.col("id") + F.when(F.col("id") == 100, 5000).otherwise(0)).alias("arrival_time"),
    )
    assert [r["sequence_number"] for r in stream_late_arrivals(records).collect()] == [100]
