"""Payload audit, erasure and shard reads on small made-up records."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

from feedlens.plans import erasure as Er
from feedlens.plans import quality as Qy
from feedlens.sources.schemas import GEO_SCHEMA, PIN_SCHEMA, STREAM_RECORD_SCHEMA, TOPIC_MESSAGE_SCHEMA, USER_SCHEMA
from feedlens.sources.tables import FeedTables
from feedlens.streaming import shards as Sh

NOON = dt.datetime(2026, 3, 2, 12)
PIN, GEO, USER = "7f3e9a.pin", "7f3e9a.geo", "7f3e9a.user"


def record(seq, value, stream="posts-feed", shard="s0"):
    data = value if isinstance(value, str) else json.dumps(value)
    return (seq, stream, shard, "k", NOON, bytearray(data, "utf-8"))


def test_fields_are_audited_as_written(spark):
    # Made-up payloads with fields of every kind.
    users = [
        '{"ind": 1, "age": 20, "first_name": "A", "last_name": null, "date_joined": ""}',
        '{"ind": 1.0, "age": "20", "first_name": 5, "extra": {"a": 1}, "extra": 2}',
        '{"ind": 99999999999999999999, "age": 2e1, "first_name": {"a": "b"}, "Age": null}',
        '{"ind": "1", "age": true, "last_name": "null"}',
        '{"ind": 1}]',
        "[1]",
    ]
    places = ['{"ind": -0, "latitude": 1, "longitude": 2.5e3, "country": "5"}', '{"latitude": "1", "longitude": null}']
    records = [record(k, u, "users-feed") for k, u in enumerate(users)] + [record(9, "{}", "other-feed")]
    lines = [(GEO, 0, k, "f", p) for k, p in enumerate(places)]
    got = Qy.payload_field_audit(
        spark.createDataFrame(records, STREAM_RECORD_SCHEMA), spark.createDataFrame(lines, TOPIC_MESSAGE_SCHEMA)
    ).collect()
    assert {tuple(r) for r in got} == {
        ("stream", "user", "ind", True, 4, 0, 0, 3),
        ("stream", "user", "age", True, 4, 0, 0, 3),
        ("stream", "user", "first_name", True, 3, 1, 0, 2),
        ("stream", "user", "last_name", True, 2, 2, 1, 0),
        ("stream", "user", "date_joined", True, 1, 3, 0, 0),
        ("stream", "user", "extra", False, 1, 3, 0, 0),
        ("stream", "user", "Age", False, 1, 3, 1, 0),
        ("topic", "geo", "ind", True, 1, 1, 0, 0),
        ("topic", "geo", "latitude", True, 2, 0, 0, 1),
        ("topic", "geo", "longitude", True, 2, 0, 1, 0),
        ("topic", "geo", "country", True, 1, 1, 0, 0),
        ("topic", "geo", "timestamp", True, 0, 2, 0, 0),
    }


def test_underage_users_are_erased_everywhere(spark, scratch):
    # Made-up people: 1 is under age in the table, 2 in a stream record, 3 in a landed line.
    root, out, again = (f"{scratch}/{n}" for n in ("in", "out", "again"))
    tables = {
        "pin_posts": ([(k, "id", *[None] * 10) for k in (1, 2, 3, 4, 4)], PIN_SCHEMA),
        "geo_points": ([(k, None, None, None, None) for k in (1, 1, 4, 5)], GEO_SCHEMA),
        "user_profiles": ([(1, "A", "B", 17, None), (1, "A", "B", 40, None), (2, "C", "D", 18, None), (4, None, None, None, None)], USER_SCHEMA),
        "stream_records": (
            [record(1, {"ind": 2, "age": 12}, "users-feed"), record(2, {"index": 3}), record(3, {"index": 4}), record(4, {"ind": 4}), record(5, "{")],
            STREAM_RECORD_SCHEMA,
        ),
        "topic_messages": (
            [(USER, 0, 1, "f", '{"ind": 3, "age": 0}'), (PIN, 0, 1, "f", '{"index": 5}'), (GEO, 0, 1, "f", '{"ind": 5}]'), (GEO, 0, 2, "f", '{"ind": 1}')],
            TOPIC_MESSAGE_SCHEMA,
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    log = {tuple(r) for r in Er.erase_underage_users(spark, root, out).collect()}
    assert log == {
        ("pin_posts", 1, 1),
        ("pin_posts", 2, 1),
        ("pin_posts", 3, 1),
        ("geo_points", 1, 2),
        ("user_profiles", 1, 2),
        ("user_profiles", 2, 1),
        ("stream_records", 2, 1),
        ("stream_records", 3, 1),
        ("stream_records", None, 2),
        ("topic_messages", 3, 1),
        ("topic_messages", 1, 1),
        ("topic_messages", None, 1),
    }
    left = FeedTables(spark, out)
    assert Counter(r["index"] for r in left.pin_raw.collect()) == {4: 2}
    assert [r.sequence_number for r in left.stream_records.collect()] == [3]
    assert left.stream_records.columns == STREAM_RECORD_SCHEMA.names
    assert Er.erase_underage_users(spark, out, again).count() == 0


def test_shards_are_read_on_from_their_own_positions(spark, scratch, monkeypatch):
    records = [record(7 * k, str(k), s, h) for s in ("a", "b") for h in ("s0", "s1") for k in range(40)]
    late = [record(k, "new", "b", "s2") for k in (3, 1, 2)]
    table = spark.createDataFrame(records[::-1], STREAM_RECORD_SCHEMA)
    assert Sh.read_new_records(spark, table, scratch, up_to=70)

    # A read that breaks off before its positions are written is done again.
    write = Sh.V.write_run

    def broken(df, table_dir, run):
        if table_dir.endswith("positions"):
            raise OSError("made-up failure")
        return write(df, table_dir, run)

    with monkeypatch.context() as m:
        m.setattr(Sh.V, "write_run", broken)
        try:
            Sh.read_new_records(spark, table, scratch, up_to=140)
        except OSError:
            pass
    assert Sh.read_records(spark, scratch).count() == 4 * 11
    grown = table.unionAll(spark.createDataFrame(late, STREAM_RECORD_SCHEMA))
    assert Sh.read_new_records(spark, grown, scratch)
    assert not Sh.read_new_records(spark, grown, scratch)
    found = Sh.read_records(spark, scratch).collect()
    expected = defaultdict(list)
    for seq, stream, shard, _, _, data in sorted(records + late, key=lambda r: r[:3]):
        expected[stream, shard].append((seq, bytes(data)))
    assert {(r.stream, r.shard_id, r.sequence_number, bytes(r.data), r.shard_position) for r in found} == {
        (*shard, seq, data, k) for shard, rows in expected.items() for k, (seq, data) in enumerate(rows, 1)
    }
    assert len(found) == len(records) + len(late)
