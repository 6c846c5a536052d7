"""Scalar rules: follower counts, text stripping, names, coordinates, times, age bands, JSON checks."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlens.functions import scalars as S
from feedlens.operators.cleaning import clean_geo, clean_pin, clean_user


def one_column(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_lenient_follower_count(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        cases = {
            "25": 25,
            "25k": 25000,
            " 7 ": 7,
            "-3": -3,
            "+4": 4,
            "1.5k": 1,
            "2.5k": 2,
            "10.1k": 10,
            "870.0k": 870,
            "2M": None,
            "5K": None,
            "1e3": None,
            "3000000k": None,
            "": None,
            "   ": None,
            ".5": None,
            None: None,
        }
        df = one_column(spark, list(cases))
        got = dict(df.select("v", S.follower_count_lenient("v").alias("n")).collect())
        assert got == cases
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_scaled_follower_count(spark):
    cases = {
        "476": 476,
        "1.5k": 1500,
        "10.1k": 10100,
        "3M": 3000000,
        "2.5m": 2500000,
        "25K": 25000,
        " 7 ": 7,
        "1.0005k": 1000,
        "1.9999999k": 1999,
        "0.9999999M": 999999,
        "7.99": 7,
        "12.3456789m": 12345678,
        "9999999999999999k": None,
        "1e3": None,
        "-3": None,
        "+3": None,
        "": None,
        "k": None,
        "1.k": None,
        None: None,
    }
    df = one_column(spark, list(cases))
    got = dict(df.select("v", S.follower_count_scaled("v").alias("n")).collect())
    assert got == cases


def test_strip_full_name_coordinates(spark):
    row = spark.createDataFrame(
        [("Local save in /data/art", "Ann", None, 0.0001, 10.0)], "s string, a string, b string, x double, y double"
    ).select(
        S.strip_text("s").alias("s"),
        S.full_name("a", "a").alias("both"),
        S.full_name("a", "b").alias("half"),
        S.coordinates("x", "y").alias("c"),
        S.coordinates("x", "b").alias("c_null"),
    ).first()
    assert row.s == "/data/art"
    assert row.both == "Ann Ann"
    assert row.half is None
    assert row.c == "1.0E-4 , 10.0"
    assert row.c_null is None


def test_parse_wire_timestamp_is_utc_whatever_the_session_zone(spark):
    values = [
        "2021-02-28 10:00:00",
        "2021-02-30 10:00:00",
        "0000-00-00 00:00:00",
        "31/12/2020 08:00",
        "",
        "unknown",
        "2021-2-3 10:00:00",
        None,
    ]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = one_column(spark, values).select(
            "v", F.unix_seconds(S.parse_wire_timestamp("v")).alias("secs"), S.utc_year(S.parse_wire_timestamp("v")).alias("y")
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = {r.v: (r.secs, r.y) for r in rows}
    expected_secs = int(dt.datetime(2021, 2, 28, 10, tzinfo=dt.timezone.utc).timestamp())
    assert got["2021-02-28 10:00:00"] == (expected_secs, 2021)
    for bad in values[1:]:
        assert got[bad] == (None, None)


def test_utc_year_at_year_boundary(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        row = one_column(spark, ["2017-12-31 23:59:59", "2018-01-01 00:00:00"]).select(
            F.collect_list(S.utc_year(S.parse_wire_timestamp("v"))).alias("ys")
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(row.ys) == [2017, 2018]


def test_format_wire_timestamp_round_trip(spark):
    values = ["2018-01-01 00:00:00", "2022-12-31 23:59:59", "1999-07-04 12:34:56"]
    got = [r.f for r in one_column(spark, values).select(S.format_wire_timestamp(S.parse_wire_timestamp("v")).alias("f")).collect()]
    assert got == values


def test_age_group_bands(spark):
    cases = {18: "18-24", 24: "18-24", 25: "25-35", 35: "25-35", 36: "36-50", 50: "36-50", 51: "50+", 17: "50+", None: "50+"}
    df = spark.createDataFrame([(k,) for k in cases], "age bigint")
    got = dict(df.select("age", S.age_group("age").alias("g")).collect())
    assert got == cases


def test_is_json_object(spark):
    cases = {
        '{"a": 1}': True,
        ' {"a": 1} ': True,
        "{}": True,
        '{"a": 1': False,
        "[1, 2]": False,
        "5": False,
        '"text"': False,
        "null": False,
        "": False,
        None: False,
        '{"a": 1}]': False,
        '{"a": 1}] x': False,
        '{"a": 1}, {}': False,
        '{"a": 1}, {}]': False,
        '{"a": 1}, {}] {}': False,
        '{"a": 1} {}': False,
        '{"a": NaN}': False,
        "{'a': 1}": False,
        '{"a": [{}, {"b": "]"}]}': True,
    }
    got = dict(one_column(spark, list(cases)).select("v", S.is_json_object("v").alias("ok")).collect())
    assert got == cases


# Arbitrary text, the sentinel and near-misses of it, all made up for the test.
TEXT = st.one_of(st.none(), st.text(max_size=12), st.sampled_from(["User Info Error", "user info error", " 25k ", "1.5k", "2M"]))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(-3, 3), TEXT, TEXT, TEXT), min_size=0, max_size=20))
def test_cleaners_keep_one_row_per_input_row(spark, rows):
    pin = spark.createDataFrame(
        [(k, a, b, c, a, b, c, a, b, 1, c, a) for k, a, b, c in rows],
        "index bigint, unique_id string, title string, description string, poster_name string, follower_count string, "
        "tag_list string, is_image_or_video string, image_src string, downloaded bigint, save_location string, category string",
    )
    geo = spark.createDataFrame([(k, a, 1.0, None, b) for k, a, b, _ in rows], "ind bigint, timestamp string, latitude double, longitude double, country string")
    user = spark.createDataFrame([(k, a, b, None, c) for k, a, b, c in rows], "ind bigint, first_name string, last_name string, age bigint, date_joined string")
    assert clean_pin(pin).count() == len(rows)
    assert clean_geo(geo).count() == len(rows)
    assert clean_user(user).count() == len(rows)
    sentinels = clean_pin(pin).where(F.col("title") == "User Info Error").count()
    assert sentinels == 0
