"""Streaming jobs: batch parity, restarts without loss or repeats, and merges against brute force.

Each test splits a stream records table into several files written into a
fresh source folder, so micro-batches, restarts and out-of-order arrivals can
be played back.
"""

from __future__ import annotations

import json
import os
import time
from collections import Counter, defaultdict

import pandas as pd
import pytest

from feedlens.operators.cleaning import clean_geo, clean_pin, clean_user
from feedlens.plans.analytics import category_counts_by_country
from feedlens.operators.weighted import unit_weight
from feedlens.plans.stream_reports import downloaded_share_by_category
from feedlens.sources.payloads import decode_entity
from feedlens.sources.records import RECORD_END, read_topic
from feedlens.streaming import feeds as Fd
from feedlens.streaming import stateful as St

from .conftest import scale_dir

RECORDS = os.path.join(scale_dir("sf0.01"), "stream_records.parquet")


def split_into(folder: str, parts: list[pd.DataFrame], start: int = 0) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, part in enumerate(parts, start):
        part.to_parquet(os.path.join(folder, f"part-{i:03d}.parquet"), index=False)


@pytest.fixture(scope="module")
def record_parts():
    df = pd.read_parquet(RECORDS)
    df = df.sample(frac=1.0, random_state=3).reset_index(drop=True)
    n = len(df)
    return [df.iloc[i * n // 4 : (i + 1) * n // 4] for i in range(4)]


def one_file_per_batch(spark, folder):
    return Fd.read_record_stream(spark, folder, options={"maxFilesPerTrigger": "1"})


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def batch_clean(spark, entity):
    records = spark.read.parquet(RECORDS)
    decoded = decode_entity(Fd.entity_records(records, entity), entity)
    return {"pin": lambda d: clean_pin(d, keep_downloaded=True), "geo": clean_geo, "user": clean_user}[entity](decoded)


@pytest.mark.parametrize("entity", ["pin", "geo", "user"])
def test_stream_ingest_equals_batch_and_resumes(spark, scratch, record_parts, entity):
    src, sink, cp = f"{scratch}/src", f"{scratch}/sink", f"{scratch}/cp"
    split_into(src, record_parts[:2])
    Fd.await_all([Fd.ingest(one_file_per_batch(spark, src), entity, sink, cp)])
    first = spark.read.parquet(sink).count()
    # Restart with nothing new: nothing is appended.
    Fd.await_all([Fd.ingest(one_file_per_batch(spark, src), entity, sink, cp)])
    assert spark.read.parquet(sink).count() == first
    # New files arrive while stopped: the restart appends exactly their rows.
    split_into(src, record_parts[2:], start=2)
    Fd.await_all([Fd.ingest(one_file_per_batch(spark, src), entity, sink, cp)])
    assert rows(spark.read.parquet(sink)) == rows(batch_clean(spark, entity))


def test_ingest_all_uses_one_checkpoint_per_sink(spark, scratch, record_parts):
    src = f"{scratch}/src"
    split_into(src, record_parts)
    queries = Fd.ingest_all(spark, src, f"{scratch}/sink", f"{scratch}/cp", options={"maxFilesPerTrigger": "2"})
    Fd.await_all(queries)
    assert sorted(os.listdir(f"{scratch}/cp")) == ["geo", "pin", "user"]
    counts = pd.read_parquet(RECORDS).groupby("stream").size().to_dict()
    names = {"pin": "posts-feed", "geo": "places-feed", "user": "users-feed"}
    for entity, stream in names.items():
        assert spark.read.parquet(f"{scratch}/sink/{entity}").count() == counts[stream]


def test_replay_dedup_keeps_first_copies_across_restarts(spark, scratch, record_parts):
    src = f"{scratch}/src"
    fc, dl, cp = f"{scratch}/first", f"{scratch}/deliveries", f"{scratch}/cp"
    for start, chunk in ((0, record_parts[:2]), (2, record_parts[2:])):
        split_into(src, chunk, start=start)
        Fd.await_all(St.start_replay_dedup(one_file_per_batch(spark, src), one_file_per_batch(spark, src), fc, dl, cp))
    df = pd.read_parquet(RECORDS)
    expected = Counter()
    groups = defaultdict(list)
    for s, shard, seq, data in zip(df.stream, df.shard_id, df.sequence_number, df.data):
        groups[(s, bytes(data))].append((seq, shard))
    for (s, data), deliveries in groups.items():
        seq, shard = min(deliveries)
        try:
            obj = json.loads(data.decode("utf-8"))
        except ValueError:
            obj = None
        key = None
        if isinstance(obj, dict):
            v = obj.get("index" if s == "posts-feed" else "ind")
            key = v if isinstance(v, int) and not isinstance(v, bool) else None
        expected[(s, shard, seq, key, len(deliveries))] += 1
    assert rows(St.replay_report(spark, fc, dl)) == expected
    # The deduplicated sink holds every distinct payload exactly once.
    assert spark.read.parquet(fc).count() == len(groups)


def test_upsert_and_poster_latest_match_brute_force(spark, scratch, record_parts):
    src = f"{scratch}/src"
    # Later-sent records arrive first: the newest file holds the oldest sequence numbers.
    ordered = pd.concat(record_parts).sort_values("sequence_number", ascending=False)
    n = len(ordered)
    split_into(src, [ordered.iloc[i * n // 3 : (i + 1) * n // 3] for i in range(3)])
    Fd.await_all([St.start_upsert_posts(one_file_per_batch(spark, src), f"{scratch}/up", f"{scratch}/cp1")])
    Fd.await_all([St.start_poster_latest(one_file_per_batch(spark, src), f"{scratch}/pl", f"{scratch}/cp2")])

    records = spark.read.parquet(RECORDS)
    posts = Fd.cleaned_feed(records, "pin", keep=("sequence_number", "shard_id")).toPandas()
    posts = posts.astype(object).where(posts.notna(), None)
    latest = {}
    for r in posts.to_dict("records"):
        if r["ind"] is None:
            continue
        k = (r["sequence_number"], r["shard_id"])
        if r["ind"] not in latest or k > latest[r["ind"]][0]:
            latest[r["ind"]] = (k, r)
    cols = list(St.UPSERT_COLUMNS)
    expected = Counter(tuple(r[c] for c in cols) for _, r in latest.values())
    assert rows(St.upserted_posts_table(spark, f"{scratch}/up")) == expected

    best, count = {}, Counter()
    for r in posts.to_dict("records"):
        if r["poster_name"] is None or r["follower_count"] is None:
            continue
        count[r["poster_name"]] += 1
        k = (r["sequence_number"], r["shard_id"])
        if r["poster_name"] not in best or k > best[r["poster_name"]][0]:
            best[r["poster_name"]] = (k, r["follower_count"])
    expected = Counter((p, fc, k[0], count[p]) for p, (k, fc) in best.items())
    assert rows(St.poster_latest_table(spark, f"{scratch}/pl")) == expected


def test_stream_join_and_counts_equal_batch(spark, scratch, record_parts):
    src = f"{scratch}/src"
    # Places are sent before posts, so most matches wait in the join state.
    df = pd.concat(record_parts)
    places = df[df.stream == "places-feed"]
    others = df[df.stream != "places-feed"]
    split_into(src, [places, others.iloc[: len(others) // 2], others.iloc[len(others) // 2 :]])
    q = St.start_pin_geo_join(one_file_per_batch(spark, src), one_file_per_batch(spark, src), f"{scratch}/join", f"{scratch}/cp1")
    Fd.await_all([q])
    joined = St.pin_geo_join(one_file_per_batch(spark, src), one_file_per_batch(spark, src))
    Fd.await_all([St.start_category_counts(joined, f"{scratch}/counts", f"{scratch}/cp2")])

    records = spark.read.parquet(RECORDS)
    pins = clean_pin(decode_entity(Fd.entity_records(records, "pin"), "pin"))
    geos = clean_geo(decode_entity(Fd.entity_records(records, "geo"), "geo"))
    batch = pins.join(geos, "ind")
    assert rows(spark.read.parquet(f"{scratch}/join")) == rows(batch)
    expected = category_counts_by_country(unit_weight(batch))
    assert rows(St.category_counts_table(spark, f"{scratch}/counts")) == rows(expected)


def test_records_per_hour_counts_late_records(spark, scratch, record_parts):
    src = f"{scratch}/src"
    split_into(src, record_parts)
    q = St.start_records_per_hour(one_file_per_batch(spark, src), f"{scratch}/log", f"{scratch}/cp")
    Fd.await_all([q])
    df = pd.read_parquet(RECORDS)
    expected = Counter()
    for s, at, data in zip(df.stream, df.arrival_time, df.data):
        hour = pd.Timestamp(at).tz_convert("UTC").floor("h").tz_localize(None).to_pydatetime()
        try:
            bad = not isinstance(json.loads(bytes(data).decode("utf-8")), dict)
        except ValueError:
            bad = True
        expected[(s, hour)] += 0
        expected[(s, hour, "n")] += 1
        expected[(s, hour, "bad")] += bad
    got = {(r.stream, r.window_start): (r.records, r.malformed, r.window_end - r.window_start) for r in St.records_per_hour_table(spark, f"{scratch}/log").collect()}
    keys = {k for k in expected if len(k) == 2}
    assert set(got) == keys
    for s, h in keys:
        assert got[(s, h)][:2] == (expected[(s, h, "n")], expected[(s, h, "bad")])
        assert got[(s, h)][2].total_seconds() == 3600


def test_land_to_topics_lands_each_record_once(spark, scratch, record_parts):
    src = f"{scratch}/src"
    # Made-up payloads with line ends of their own, one of them broken.
    lines = record_parts[0].head(2).assign(data=[b'{\r\n"index": 1\n}', b'{"index":\n'])
    split_into(src, record_parts[:2])
    for rnd in range(2):
        if rnd == 1:
            split_into(src, [*record_parts[2:], lines], start=2)
        streams = {e: one_file_per_batch(spark, src) for e in ("pin", "geo", "user")}
        Fd.await_all(St.start_land_to_topics(streams, f"{scratch}/landing", f"{scratch}/cp"))
    landed = Counter()
    for e in ("pin", "geo", "user"):
        for r in read_topic(spark, f"{scratch}/landing", f"7f3e9a.{e}", line_end=RECORD_END).select("topic", "value").collect():
            landed[(r.topic, r.value)] += 1
    topic_of = {"posts-feed": "7f3e9a.pin", "places-feed": "7f3e9a.geo", "users-feed": "7f3e9a.user"}
    df = pd.concat([pd.read_parquet(RECORDS), lines])
    expected = Counter((topic_of[s], bytes(d).decode("utf-8", errors="replace")) for s, d in zip(df.stream, df.data))
    assert landed == expected


def test_downloaded_share_matches_counts(spark):
    records = spark.read.parquet(RECORDS)
    pins = Fd.cleaned_feed(records, "pin")
    out = {r.category: r for r in downloaded_share_by_category(pins).collect()}
    pdf = pins.toPandas()
    for cat, grp in pdf.groupby("category", dropna=False):
        key = None if pd.isna(cat) else cat
        r = out[key]
        known = grp.downloaded.notna().sum()
        assert r.posts == len(grp)
        assert r.downloaded_posts == (grp.downloaded == 1).sum()
        assert (r.downloaded_share is None) == (known == 0)
        if known:
            assert abs(r.downloaded_share - (grp.downloaded == 1).sum() / known) < 1e-12


def test_stateful_session_leaves_the_caller_untouched(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    derived = Fd.stateful_session(spark, partitions=3)
    assert derived.conf.get("spark.sql.shuffle.partitions") == "3"
    assert derived.conf.get("spark.sql.session.timeZone") == spark.conf.get("spark.sql.session.timeZone")
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_ingest_stopped_mid_stream_resumes_without_loss_or_repeats(spark, scratch, record_parts):
    src, sink, cp = f"{scratch}/src", f"{scratch}/sink", f"{scratch}/cp"
    split_into(src, record_parts)
    query = Fd.ingest(one_file_per_batch(spark, src), "user", sink, cp, available_now=False)
    deadline = time.time() + 120
    while (query.lastProgress is None or query.lastProgress["batchId"] < 0) and time.time() < deadline:
        time.sleep(0.2)
    query.stop()
    assert query.lastProgress is not None
    Fd.await_all([Fd.ingest(one_file_per_batch(spark, src), "user", sink, cp)])
    assert rows(spark.read.parquet(sink)) == rows(batch_clean(spark, "user"))
