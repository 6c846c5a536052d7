"""Merged posts, incremental loads, republished records and poster histories on small made-up records."""

from __future__ import annotations

import datetime as dt
import json
from feedlens.plans import growth as Gr
from feedlens.plans import incremental as Inc
from feedlens.sources.schemas import STREAM_RECORD_SCHEMA
from feedlens.streaming import feeds as Fd
from feedlens.streaming import stateful as St

NOON = dt.datetime(2026, 3, 2, 12)
LINES = "topic string, topic_partition int, msg_offset bigint, file_name string, value string"
PIN, GEO, USER = "7f3e9a.pin", "7f3e9a.geo", "7f3e9a.user"


def record(seq, value, stream="posts-feed", shard="s0"):
    data = value if isinstance(value, str) else json.dumps(value)
    return (seq, stream, shard, "k", NOON, bytearray(data, "utf-8"))


def test_loads_take_in_each_file_once(spark, scratch, monkeypatch):
    first = [(PIN, 0, 1, "f1", '{"index": 1}'), (PIN, 0, 2, "f1", "broken"), (USER, 0, 1, "f1", '{"ind": 1, "age": 5}')]
    second = [(PIN, 0, 3, "f2", '{"index": 3}'), (GEO, 1, 1, "f1", '{"ind": 3}')]
    early, later = spark.createDataFrame(first, LINES), spark.createDataFrame(first + second, LINES)
    assert Inc.load_new_files(spark, early, scratch).count() == 2

    # A load that breaks off before its ledger is written leaves nothing that readers see.
    write = Inc.V.write_run

    def broken(df, table, run):
        if table.endswith("ledger"):
            raise OSError("made-up failure")
        return write(df, table, run)

    with monkeypatch.context() as m:
        m.setattr(Inc.V, "write_run", broken)
        try:
            Inc.load_new_files(spark, later, scratch)
        except OSError:
            pass
    assert Inc.read_loaded(spark, scratch, "pin").count() == 1

    for _ in range(2):
        ledger = {tuple(r) for r in Inc.load_new_files(spark, later, scratch).collect()}
        assert ledger == {
            (PIN, 0, "f1", 2, 1, 1, 1, 2),
            (PIN, 0, "f2", 1, 1, 0, 3, 3),
            (GEO, 1, "f1", 1, 1, 0, 1, 1),
            (USER, 0, "f1", 1, 1, 0, 1, 1),
        }
        assert sorted(r.ind for r in Inc.read_loaded(spark, scratch, "pin").collect()) == [1, 3]
        assert [tuple(r) for r in Inc.read_rejected(spark, scratch, "pin").collect()] == [(PIN, 0, "f1", 2, "broken")]


def test_published_records_hold_the_cleaned_row(spark, scratch):
    records = spark.createDataFrame(
        [
            record(1, {"ind": 1, "country": "Perú", "latitude": 1, "longitude": 2.5, "timestamp": "2020-01-02 03:04:05"}, "places-feed"),
            record(2, "{}", "places-feed"),
            record(3, "{} x", "places-feed"),
            record(4, {"ind": 1}, "users-feed"),
        ],
        STREAM_RECORD_SCHEMA,
    )
    records.write.parquet(f"{scratch}/in")
    for _ in range(2):
        source = Fd.read_record_stream(spark, f"{scratch}/in")
        Fd.await_all([St.start_publish_cleaned(source, "geo", f"{scratch}/out", f"{scratch}/cp")])
    rows = {r.sequence_number: r for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert len(rows) == spark.read.parquet(f"{scratch}/out").count() == 3
    assert rows[1].event_time == "2020-01-02 03:04:05"
    assert json.loads(rows[1].value) == {"ind": 1, "country": "Perú", "coordinates": "1.0 , 2.5", "timestamp": "2020-01-02 03:04:05"}
    assert json.loads(rows[2].value) == {"ind": None, "country": None, "coordinates": None, "timestamp": None}
    assert (rows[3].kind, rows[3].value) == ("rejected", None)


def test_audience_report_leaves_views_of_the_caller_alone(spark):
    spark.range(3).createOrReplaceTempView("audience")
    pin = spark.createDataFrame([(1, "ann"), (1, "ann")], "ind bigint, poster_name string")
    geo = spark.createDataFrame([(1, None)], "ind bigint, country string")
    user = spark.createDataFrame([(1, 20), (1, None)], "ind bigint, age bigint")
    got = {tuple(r) for r in Gr.audience_report(spark, pin, geo, user).collect()}
    assert ("total", None, None, 4, 1, 1) in got and ("country", None, None, 4, 1, 1) in got
    assert ("age", None, "18-24", 2, 1, 1) in got and len(got) == 6
    assert spark.table("audience").count() == 3
    spark.catalog.dropTempView("audience")
