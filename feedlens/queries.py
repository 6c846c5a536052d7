"""Runnable queries: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder of Parquet tables (see :mod:`feedlens.sources.tables`).
Each function loads what it needs, cleans it with the shared cleaners and
delegates the work to the plan modules. Nothing is collected to the driver;
callers trigger the work with an action or a write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions import scalars as S
from feedlens.operators import joins as J
from feedlens.operators.cleaning import clean_geo, clean_user, distinct_rows
from feedlens.plans import analytics as A
from feedlens.plans import audience as Au
from feedlens.plans import erasure as Er
from feedlens.plans import follower_summaries as Fs
from feedlens.plans import growth as Gr
from feedlens.plans import incremental as Inc
from feedlens.plans import jobs as Jb
from feedlens.plans import learned as Ln
from feedlens.plans import nearby as Nb
from feedlens.plans import quality as Qy
from feedlens.plans import stream_reports as Sr
from feedlens.sources import payloads as P
from feedlens.sources import records as Rc
from feedlens.sources.schemas import topic_name
from feedlens.sources.tables import STREAM_TABLE, FeedTables
from feedlens.sources.workspace import new_run_dir
from feedlens.streaming import feeds as Fd
from feedlens.streaming import shards as Sh
from feedlens.streaming import stateful as St

# Cleaning and joining ----------------------------------------------------------


def clean_pin_records(spark: SparkSession, root: str) -> DataFrame:
    """Raw posts cleaned: sentinels to NULL, follower counts to int, save paths stripped."""
    return FeedTables(spark, root).pin


def clean_geo_records(spark: SparkSession, root: str) -> DataFrame:
    """Raw places cleaned: sentinels to NULL, one coordinates text, post time parsed as UTC."""
    return FeedTables(spark, root).geo


def clean_user_records(spark: SparkSession, root: str) -> DataFrame:
    """Raw users cleaned: sentinels to NULL, user_name from both names, join time parsed as UTC."""
    return FeedTables(spark, root).user


def distinct_pin_posts(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw post row once, with the number of times it was delivered."""
    return distinct_rows(FeedTables(spark, root).pin_raw, count_name="copies")


def posts_with_geo(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned posts inner-joined with cleaned places on the post key, every pairing kept."""
    t = FeedTables(spark, root)
    return J.posts_with_geo(t.pin, t.geo)


def posts_with_geo_and_users(spark: SparkSession, root: str) -> DataFrame:
    """posts_with_geo inner-joined with cleaned users on the post key, every pairing kept."""
    t = FeedTables(spark, root)
    return J.posts_with_geo_and_users(t.pin, t.geo, t.user)


def posts_with_geo_and_users_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The three-way join after reducing every raw input to its distinct rows."""
    t = FeedTables(spark, root, dedupe=True)
    return J.posts_with_geo_and_users(t.pin, t.geo, t.user)


# Post/place questions -------------------------------------------------------------


def category_counts_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Posts per country and category over posts joined with their places."""
    t = FeedTables(spark, root)
    return A.category_counts_by_country(A.posts_geo_fact(t.pin, t.geo, ["category"], ["country"]))


def top_category_by_country(spark: SparkSession, root: str) -> DataFrame:
    """The most popular post category in each country."""
    t = FeedTables(spark, root)
    return A.top_category_by_country(A.posts_geo_fact(t.pin, t.geo, ["category"], ["country"]))


def top_category_by_country_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The most popular category per country, each distinct raw row counted once."""
    t = FeedTables(spark, root, dedupe=True)
    return A.top_category_by_country(A.posts_geo_fact(t.pin, t.geo, ["category"], ["country"]))


def category_counts_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Posts per category and UTC year of posting, 2018 to 2022."""
    t = FeedTables(spark, root)
    lo, hi = A.POST_YEARS
    geo = clean_geo(t.geo_raw.where(S.wire_years_prefilter("timestamp", lo, hi))).where(S.in_years("timestamp", lo, hi))
    return A.category_counts_by_year(A.posts_geo_fact(t.pin, geo, ["category"], [A.place_year()]), lo, hi)


def category_counts_by_country_and_year(spark: SparkSession, root: str) -> DataFrame:
    """Posts per country, category and UTC year of posting, all years."""
    t = FeedTables(spark, root)
    geo = t.geo.where(F.col("timestamp").isNotNull())
    return A.category_counts_by_country_and_year(A.posts_geo_fact(t.pin, geo, ["category"], ["country", A.place_year()]))


def media_type_counts_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Posts per country and media type."""
    t = FeedTables(spark, root)
    return A.media_type_counts_by_country(A.posts_geo_fact(t.pin, t.geo, ["is_image_or_video"], ["country"]))


def approx_distinct_posters_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct posters per country over posts joined with places."""
    t = FeedTables(spark, root)
    return A.approx_distinct_posters_by_country(A.posts_geo_fact(t.pin, t.geo, ["poster_name"], ["country"]))


# Post/place/user questions --------------------------------------------------------


def _poster_fact(t: FeedTables, scaled: bool = False) -> DataFrame:
    pin = t.pin_scaled if scaled else t.pin
    return A.posts_geo_users_fact(pin, t.geo, t.user, ["poster_name", "follower_count"], ["country"])


def top_posters_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Per country, the posters with the country's highest follower count, ties kept."""
    return A.top_posters_by_country(_poster_fact(FeedTables(spark, root)))


def top_posters_by_country_scaled(spark: SparkSession, root: str) -> DataFrame:
    """top_posters_by_country with follower counts read with full k and M scaling."""
    return A.top_posters_by_country(_poster_fact(FeedTables(spark, root), scaled=True))


def countries_by_max_followers(spark: SparkSession, root: str) -> DataFrame:
    """Every country with its highest poster follower count, highest first."""
    t = FeedTables(spark, root)
    return A.countries_by_max_followers(A.posts_geo_users_fact(t.pin, t.geo, t.user, ["follower_count"], ["country"]))


def top_country_by_followers(spark: SparkSession, root: str) -> DataFrame:
    """The single country whose top poster has the most followers."""
    t = FeedTables(spark, root)
    return A.top_country_by_followers(A.posts_geo_users_fact(t.pin, t.geo, t.user, ["follower_count"], ["country"]))


def top3_posters_by_country(spark: SparkSession, root: str) -> DataFrame:
    """The three posters with the most followers in each country."""
    return A.top3_posters_by_country(_poster_fact(FeedTables(spark, root)))


def top_category_by_age_group(spark: SparkSession, root: str) -> DataFrame:
    """The most popular post category in each user age group."""
    t = FeedTables(spark, root)
    return A.top_category_by_age_group(A.posts_geo_users_fact(t.pin, t.geo, t.user, ["category"], [], [A.user_age_group()]))


def _median_fact(t: FeedTables, user_cols, scaled: bool = False) -> DataFrame:
    pin = t.pin_scaled if scaled else t.pin
    return A.posts_geo_users_fact(pin, t.geo, t.user, ["follower_count"], [], user_cols)


def median_followers_by_age_group(spark: SparkSession, root: str) -> DataFrame:
    """Exact lower median poster follower count per user age group."""
    return A.median_followers_by_age_group(_median_fact(FeedTables(spark, root), [A.user_age_group()]))


def median_followers_by_age_group_scaled(spark: SparkSession, root: str) -> DataFrame:
    """Exact lower median per age group of follower counts read with k and M scaling."""
    return A.median_followers_by_age_group(_median_fact(FeedTables(spark, root), [A.user_age_group()], scaled=True))


def _join_year_users(t: FeedTables) -> DataFrame:
    lo, hi = A.JOIN_YEARS
    raw = t.user_raw.where(S.wire_years_prefilter("date_joined", lo, hi))
    return clean_user(raw).where(S.in_years("date_joined", lo, hi))


def users_joined_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Joined rows with a named user per sign-up year, 2015 to 2020."""
    t = FeedTables(spark, root)
    fact = A.posts_geo_users_fact(t.pin, t.geo, _join_year_users(t), [], [], [A.user_join_year(), A.user_named()])
    return A.users_joined_by_year(fact)


def users_joined_by_year_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Distinct named users per sign-up year, 2015 to 2020, among users with a joined post and place."""
    t = FeedTables(spark, root)
    fact = A.posts_geo_users_fact(t.pin, t.geo, _join_year_users(t), [], [], [A.user_join_year(), A.user_named()])
    return A.users_joined_by_year_distinct(fact)


def median_followers_by_join_year(spark: SparkSession, root: str) -> DataFrame:
    """Exact lower median poster follower count per sign-up year, 2015 to 2020."""
    t = FeedTables(spark, root)
    fact = A.posts_geo_users_fact(t.pin, t.geo, _join_year_users(t), ["follower_count"], [], [A.user_join_year()])
    return A.median_followers_by_join_year(fact)


def median_followers_by_age_and_join_year(spark: SparkSession, root: str) -> DataFrame:
    """Exact lower median poster follower count per age group and sign-up year, 2015 to 2020."""
    t = FeedTables(spark, root)
    fact = A.posts_geo_users_fact(
        t.pin, t.geo, _join_year_users(t), ["follower_count"], [], [A.user_age_group(), A.user_join_year()]
    )
    return A.median_followers_by_age_and_join_year(fact)


def posts_by_join_and_post_year(spark: SparkSession, root: str) -> DataFrame:
    """Joined posts and distinct posts per sign-up year and posting year."""
    t = FeedTables(spark, root)
    fact = A.posts_geo_users_fact(t.pin, t.geo, t.user, [], [A.place_year()], [A.user_join_year()])
    return A.posts_by_join_and_post_year(fact)


def median_followers_by_age_group_approx(spark: SparkSession, root: str) -> DataFrame:
    """Median follower count per age group, within the tolerance of a default-accuracy sketch.

    A quantile sketch takes one row per input value, so sketching the bag
    join would first materialize m*n*u rows per key. The weighted lower
    median is exact, never materializes the join, and lies within any
    sketch's rank tolerance, so it answers this question too.
    """
    return median_followers_by_age_group(spark, root)


def median_followers_by_join_year_approx(spark: SparkSession, root: str) -> DataFrame:
    """Median follower count per sign-up year within a default-accuracy sketch's tolerance (exact here)."""
    return median_followers_by_join_year(spark, root)


def median_followers_by_age_and_join_year_approx(spark: SparkSession, root: str) -> DataFrame:
    """Median follower count per age group and sign-up year within a sketch's tolerance (exact here)."""
    return median_followers_by_age_and_join_year(spark, root)


# Data quality --------------------------------------------------------------------------


def key_coverage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct keys per combination of presence in posts, places and users."""
    t = FeedTables(spark, root)
    return Qy.key_coverage_summary(t.pin_raw, t.geo_raw, t.user_raw)


def posts_without_geo(spark: SparkSession, root: str) -> DataFrame:
    """Post keys with no place record, with delivery counts."""
    t = FeedTables(spark, root)
    return Qy.posts_without_geo(t.pin_raw, t.geo_raw)


def sentinel_counts_by_column(spark: SparkSession, root: str) -> DataFrame:
    """Sentinel, NULL and empty cells per raw string column."""
    t = FeedTables(spark, root)
    return Qy.sentinel_counts_by_column(t.pin_raw, t.geo_raw, t.user_raw)


def unparseable_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Place and user rows whose time text cannot be read as a time."""
    t = FeedTables(spark, root)
    return Qy.unparseable_timestamps(t.geo_raw, t.user_raw)


def follower_count_unparsed(spark: SparkSession, root: str) -> DataFrame:
    """Follower-count texts the lenient rule rejects, with counts."""
    return Qy.follower_count_unparsed(FeedTables(spark, root).pin_raw)


def follower_count_scaled(spark: SparkSession, root: str) -> DataFrame:
    """Each post's follower count read with k and M scaling, next to the lenient value."""
    return Qy.follower_count_scaled(FeedTables(spark, root).pin_raw)


def coordinates_out_of_range(spark: SparkSession, root: str) -> DataFrame:
    """Place rows with coordinates off the globe."""
    return Qy.coordinates_out_of_range(FeedTables(spark, root).geo_raw)


def malformed_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Stream records and landed lines whose payload is not a JSON object."""
    t = FeedTables(spark, root)
    return Qy.malformed_payloads(t.stream_records, t.topic_messages)


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Keys delivered more than once per entity, with their copies and variants."""
    t = FeedTables(spark, root)
    return Qy.duplicate_key_report(t.pin_raw, t.geo_raw, t.user_raw)


def stream_redelivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Per stream: records, distinct payloads, redeliveries, malformed payloads."""
    return Qy.stream_redelivery_report(FeedTables(spark, root).stream_records)


def poster_post_counts(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries, distinct posts and highest follower count per poster."""
    return Qy.poster_post_counts(FeedTables(spark, root).pin)


def approx_follower_quantiles_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile follower counts per category."""
    return Qy.approx_follower_quantiles_by_category(FeedTables(spark, root).pin)


# Payloads and topics ---------------------------------------------------------------------


def decode_stream_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Typed overview fields of every stream record's payload."""
    return P.decode_stream_payloads(FeedTables(spark, root).stream_records)


def read_topic_partition_zero(spark: SparkSession, root: str) -> DataFrame:
    """Partition 0 of the landed post topic, parsed with the declared post schema."""
    lines = P.topic_lines(FeedTables(spark, root).topic_messages, "pin", partitions=(0,))
    return P.parse_topic_lines(lines, "pin")


def topic_schema_inference(spark: SparkSession, root: str) -> DataFrame:
    """The inferred type of every field of every landed topic."""
    return P.infer_topic_schemas(FeedTables(spark, root).topic_messages)


def _topic_ingest(spark: SparkSession, root: str, entity: str) -> DataFrame:
    out = new_run_dir(spark, f"topic_ingest_{entity}")
    return Jb.topic_ingest(spark, FeedTables(spark, root).topic_messages, entity, out)


def topic_ingest_pin(spark: SparkSession, root: str) -> DataFrame:
    """Batch job: clean every landed post line and write the cleaned post table."""
    return _topic_ingest(spark, root, "pin")


def topic_ingest_geo(spark: SparkSession, root: str) -> DataFrame:
    """Batch job: clean every landed place line and write the cleaned place table."""
    return _topic_ingest(spark, root, "geo")


def topic_ingest_user(spark: SparkSession, root: str) -> DataFrame:
    """Batch job: clean every landed user line and write the cleaned user table."""
    return _topic_ingest(spark, root, "user")


def daily_report_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled batch: clean the landed topics, join once, rewrite the eleven reports."""
    out = new_run_dir(spark, "daily_report_refresh")
    return Jb.daily_report_refresh(spark, FeedTables(spark, root).topic_messages, out)


def _sources(t: FeedTables) -> dict[str, DataFrame]:
    return {"pin": t.pin_raw, "geo": t.geo_raw, "user": t.user_raw}


def source_to_topic_records(spark: SparkSession, root: str) -> DataFrame:
    """Land every source row as a JSON line in its entity's topic folder; the landed lines."""
    out = new_run_dir(spark, "source_to_topic_records")
    return Jb.source_to_topic_records(spark, _sources(FeedTables(spark, root)), out)


def source_to_stream_records(spark: SparkSession, root: str) -> DataFrame:
    """Every source row as a keyed stream record of its entity's stream."""
    return Jb.source_to_stream_records(_sources(FeedTables(spark, root)))


# Streams -----------------------------------------------------------------------------------


def _records_path(root: str) -> str:
    """The stream records table as a pattern, which a stream opens whether the table is one file or a folder."""
    return f"{root.rstrip('/')}/{STREAM_TABLE}.parque[t]"


def _records(spark: SparkSession, root: str) -> DataFrame:
    """The stream records table of ``root`` opened as a stream."""
    return Fd.read_record_stream(spark, _records_path(root))


def _stream_ingest(spark: SparkSession, root: str, entity: str) -> DataFrame:
    run = new_run_dir(spark, f"stream_ingest_{entity}")
    records = _records(spark, root)
    Fd.await_all([Fd.ingest(records, entity, f"{run}/sink", f"{run}/checkpoint")])
    return spark.read.parquet(f"{run}/sink")


def stream_ingest_pin(spark: SparkSession, root: str) -> DataFrame:
    """Streaming job: decode, clean and append the posts feed; the sink's rows."""
    return _stream_ingest(spark, root, "pin")


def stream_ingest_geo(spark: SparkSession, root: str) -> DataFrame:
    """Streaming job: decode, clean and append the places feed; the sink's rows."""
    return _stream_ingest(spark, root, "geo")


def stream_ingest_user(spark: SparkSession, root: str) -> DataFrame:
    """Streaming job: decode, clean and append the users feed; the sink's rows."""
    return _stream_ingest(spark, root, "user")


def stream_ingest_all_resume(spark: SparkSession, root: str) -> DataFrame:
    """Run the three ingests side by side, then restart them; rows per sink afterwards.

    The restart resumes each query from its own checkpoint and finds nothing
    new, so each sink holds exactly one row per record of its stream.
    """
    run = new_run_dir(spark, "stream_ingest_all")
    for _ in range(2):
        Fd.await_all(
            Fd.ingest_all(
                spark, _records_path(root), f"{run}/sink", f"{run}/checkpoint"
            )
        )
    counts = [
        spark.read.parquet(f"{run}/sink/{e}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(e).alias("sink"), "row_count"
        )
        for e in ("pin", "geo", "user")
    ]
    return Rc.union_all(counts)


def downloaded_share_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Share of streamed posts whose media was downloaded, per category."""
    return Sr.downloaded_share_by_category(stream_ingest_pin(spark, root))


def stream_replay_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Streaming deduplication of identical payloads; per distinct payload its first delivery and copies."""
    run = new_run_dir(spark, "stream_replay_dedup")
    state = Fd.stateful_session(spark)
    queries = St.start_replay_dedup(
        _records(state, root), _records(state, root), f"{run}/first_copies", f"{run}/deliveries", f"{run}/checkpoint"
    )
    Fd.await_all(queries)
    return St.replay_report(spark, f"{run}/first_copies", f"{run}/deliveries")


def stream_pin_geo_join(spark: SparkSession, root: str) -> DataFrame:
    """Streaming inner join of the cleaned posts and places feeds; the sink's rows."""
    run = new_run_dir(spark, "stream_pin_geo_join")
    state = Fd.stateful_session(spark)
    # One source feeds both sides: the feed is listed and its offsets tracked once.
    records = _records(state, root)
    q = St.start_pin_geo_join(records, records, f"{run}/sink", f"{run}/checkpoint")
    Fd.await_all([q])
    return spark.read.parquet(f"{run}/sink")


def stream_category_counts_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Post counts per country and category over the streaming post/place join."""
    run = new_run_dir(spark, "stream_category_counts_by_country")
    state = Fd.stateful_session(spark)
    records = _records(state, root)
    joined = St.pin_geo_join(records, records)
    Fd.await_all([St.start_category_counts(joined, f"{run}/log", f"{run}/checkpoint")])
    return St.category_counts_table(spark, f"{run}/log")


def stream_records_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Records and undecodable records per feed and arrival hour."""
    run = new_run_dir(spark, "stream_records_per_hour")
    q = St.start_records_per_hour(_records(spark, root), f"{run}/log", f"{run}/checkpoint")
    Fd.await_all([q])
    return St.records_per_hour_table(spark, f"{run}/log")


def stream_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Records that arrived over 30 minutes after a later-sent record of their feed."""
    return Sr.stream_late_arrivals(FeedTables(spark, root).stream_records)


def upsert_posts_by_key(spark: SparkSession, root: str) -> DataFrame:
    """The keyed post table after merging every micro-batch of the posts feed."""
    run = new_run_dir(spark, "upsert_posts_by_key")
    q = St.start_upsert_posts(_records(spark, root), f"{run}/log", f"{run}/checkpoint")
    Fd.await_all([q])
    return St.upserted_posts_table(spark, f"{run}/log")


def poster_follower_latest(spark: SparkSession, root: str) -> DataFrame:
    """Each poster's latest follower count and post count from the posts feed."""
    run = new_run_dir(spark, "poster_follower_latest")
    q = St.start_poster_latest(_records(spark, root), f"{run}/log", f"{run}/checkpoint")
    Fd.await_all([q])
    return St.poster_latest_table(spark, f"{run}/log")


def stream_land_to_topics(spark: SparkSession, root: str) -> DataFrame:
    """Land every stream record's payload as a line of its entity's topic; the landed lines."""
    run = new_run_dir(spark, "stream_land_to_topics")
    streams = {e: _records(spark, root) for e in ("pin", "geo", "user")}
    Fd.await_all(St.start_land_to_topics(streams, f"{run}/landing", f"{run}/checkpoint"))
    return Rc.union_all(
        [
            Rc.read_topic(spark, f"{run}/landing", topic_name(e), line_end=Rc.RECORD_END).select(
                "topic", "topic_partition", "value"
            )
            for e in ("pin", "geo", "user")
        ]
    )


def stream_publish_cleaned(spark: SparkSession, root: str) -> DataFrame:
    """Every cleaned record of the three feeds as a JSON object for other consumers."""
    run = new_run_dir(spark, "stream_publish_cleaned")
    entities = ("pin", "geo", "user")
    records = _records(spark, root)
    Fd.await_all([St.start_publish_cleaned(records, e, f"{run}/sink/{e}", f"{run}/checkpoint/{e}") for e in entities])
    rows = Rc.union_all([spark.read.parquet(f"{run}/sink/{e}") for e in entities])
    return rows.where(F.col("kind") == "published").drop("kind")


def stream_window_category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Posts per category and arrival hour from the posts feed."""
    run = new_run_dir(spark, "stream_window_category_counts")
    Fd.await_all([St.start_category_hours(_records(spark, root), f"{run}/log", f"{run}/checkpoint")])
    return St.category_hours_table(spark, f"{run}/log")


# Audience and delivery ---------------------------------------------------------------------


def audience_sql_report(spark: SparkSession, root: str) -> DataFrame:
    """Joined rows, posts and posters by country and age group, with subtotals."""
    t = FeedTables(spark, root)
    return Gr.audience_report(spark, t.pin, t.geo, t.user)


def poster_retention_by_month(spark: SparkSession, root: str) -> DataFrame:
    """How many posters of each starting month post again in each later month."""
    t = FeedTables(spark, root)
    return Gr.poster_retention_by_month(t.pin, t.geo)


def trending_tags_by_month(spark: SparkSession, root: str) -> DataFrame:
    """The ten tags of each month that gained the most posts over the month before."""
    t = FeedTables(spark, root)
    return Gr.trending_tags_by_month(t.pin, t.geo)


def incremental_topic_load(spark: SparkSession, root: str) -> DataFrame:
    """Load every topic file not loaded before; the ledger of loaded files."""
    return Inc.load_new_files(spark, FeedTables(spark, root).topic_messages, new_run_dir(spark, "incremental_topic_load"))


# Posters, places and tags in context ------------------------------------------------------------


def posts_with_followers_when_made(spark: SparkSession, root: str) -> DataFrame:
    """Every post with its poster's follower count when it was made and just before."""
    t = FeedTables(spark, root)
    return Au.posts_with_followers_when_made(t.pin_scaled, t.geo)


def posters_shared_between_countries(spark: SparkSession, root: str) -> DataFrame:
    """For every two countries, about how many posters post from either and from both."""
    t = FeedTables(spark, root)
    return Au.posters_shared_between_countries(t.pin, t.geo)


def related_tags(spark: SparkSession, root: str) -> DataFrame:
    """For every tag, the five tags most often used with it on the same post."""
    return Au.related_tags(FeedTables(spark, root).pin)


def nearby_posts(spark: SparkSession, root: str) -> DataFrame:
    """For every post, how many others were made within 10 km, and how close the nearest is."""
    return Nb.nearby_posts(FeedTables(spark, root).geo_raw)


def follower_medians_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Store daily summaries of follower counts; the median of every month, quarter and year from them."""
    t = FeedTables(spark, root)
    out = new_run_dir(spark, "follower_summaries")
    Fs.append_daily_summaries(t.pin_scaled, t.geo, out)
    return Fs.medians_by_period(Fs.read_daily_summaries(spark, out))


def payload_field_audit(spark: SparkSession, root: str) -> DataFrame:
    """Absent, null, mistyped and unknown fields of the payloads, by channel and feed."""
    t = FeedTables(spark, root)
    return Qy.payload_field_audit(t.stream_records, t.topic_messages)


def erase_underage_users(spark: SparkSession, root: str) -> DataFrame:
    """Write all tables without the records of users under 18; the log of what was removed."""
    return Er.erase_underage_users(spark, root, new_run_dir(spark, "erase_underage_users"))


def stream_read_by_shard(spark: SparkSession, root: str) -> DataFrame:
    """Read every shard of the record streams from its earliest record on, numbering its records."""
    run = new_run_dir(spark, "stream_read_by_shard")
    Sh.read_new_records(spark, FeedTables(spark, root).stream_records, run)
    return Sh.read_records(spark, run)


# Learned answers ---------------------------------------------------------------------------


def category_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Held-out evaluation of a text model predicting a post's category."""
    return Ln.category_classifier(FeedTables(spark, root).pin)


def missing_category_imputation(spark: SparkSession, root: str) -> DataFrame:
    """Every cleaned post with its category, or a learned one where it is missing."""
    return Ln.missing_category_imputation(FeedTables(spark, root).pin)


def geo_coordinate_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Geographic hot spots of post places by k-means on the sphere."""
    return Ln.geo_coordinate_clusters(FeedTables(spark, root).geo_raw)
