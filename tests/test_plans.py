"""Physical-plan properties: built-in expressions only, early group limits, pushdown and pruning."""

from __future__ import annotations

import datetime as dt

import pytest

from feedlens import queries as Q
from feedlens.functions import scalars as S

from .conftest import scale_dir

ROOT = scale_dir("sf0.001")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_QUERIES = [
    Q.clean_pin_records,
    Q.posts_with_geo_and_users,
    Q.category_counts_by_country,
    Q.top_category_by_country,
    Q.category_counts_by_year,
    Q.top_posters_by_country,
    Q.top_category_by_age_group,
    Q.users_joined_by_year,
    Q.decode_stream_payloads,
    Q.topic_schema_inference,
    Q.malformed_payloads,
    Q.stream_late_arrivals,
    Q.approx_distinct_posters_by_country,
]


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=[q.__name__ for q in BATCH_QUERIES])
def test_no_python_evaluation(spark, query):
    text = plan_text(query(spark, ROOT))
    assert "EvalPython" not in text and "PythonUDF" not in text and "InPandas" not in text


@pytest.mark.parametrize("query", [Q.top_category_by_country, Q.top_posters_by_country, Q.top_category_by_age_group])
def test_top_k_is_limited_before_the_shuffle(spark, query):
    df = query(spark, ROOT)
    df.collect()
    assert "WindowGroupLimit" in plan_text(df)


def test_year_range_reaches_the_parquet_scan(spark, scratch):
    path = f"{scratch}/ts.parquet"
    spark.createDataFrame(
        [(dt.datetime(2017, 6, 1),), (dt.datetime(2019, 6, 1),)], "ts timestamp"
    ).write.parquet(path)
    df = spark.read.parquet(path).where(S.in_years("ts", 2018, 2022))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts," in text
    assert df.count() == 1


def test_scans_read_only_needed_columns(spark):
    df = Q.category_counts_by_country(spark, ROOT)
    text = plan_text(df)
    assert "ReadSchema: struct<index:bigint,category:string>" in text
    assert "ReadSchema: struct<ind:bigint,country:string>" in text


def test_weighted_join_never_materializes_the_bag_join(spark):
    df = Q.category_counts_by_country(spark, ROOT)
    text = plan_text(df)
    # Both sides are aggregated per key before they meet.
    assert text.count("HashAggregate(keys=[ind") >= 2


def test_landed_lines_are_parsed_once(spark):
    text = plan_text(Q.read_topic_partition_zero(spark, ROOT))
    assert text.count("from_json(") == 1


def test_year_questions_push_a_text_range_to_the_scan(spark):
    text = plan_text(Q.category_counts_by_year(spark, ROOT))
    assert "GreaterThanOrEqual(timestamp,2018)" in text and "LessThan(timestamp,2023)" in text
    text = plan_text(Q.users_joined_by_year(spark, ROOT))
    assert "GreaterThanOrEqual(date_joined,2015)" in text and "LessThan(date_joined,2021)" in text
