"""Batch jobs that write tables: topic ingestion, the daily report refresh, record landing.

Every job writes below an output folder it is given. Tables are replaced by
versions (:mod:`feedlens.sources.versions`): each run publishes a new complete
run folder and readers see the newest, so a rerun on the same input leaves
identical current tables, a failed run can simply be run again, and no job
deletes anything. Jobs return a lazy DataFrame over what they wrote; nothing
is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.cleaning import clean_geo, clean_pin, clean_user
from feedlens.operators.joins import weighted_posts_with_geo
from feedlens.operators.weighted import summarize, weighted_join
from feedlens.plans import analytics as A
from feedlens.sources import payloads as P
from feedlens.sources import records as R
from feedlens.sources import versions as V
from feedlens.sources.schemas import ENTITIES, topic_name
from feedlens.sources.workspace import ensure_checkpoint_dir

CLEANERS: dict[str, Callable[[DataFrame], DataFrame]] = {"pin": clean_pin, "geo": clean_geo, "user": clean_user}


def clean_topic(lines: DataFrame, entity: str) -> DataFrame:
    """Clean rows of every line of ``entity``'s topic that is a JSON object, all partitions."""
    return CLEANERS[entity](P.parse_topic_lines(P.topic_lines(lines, entity), entity))


LINE_COLUMNS = ("topic", "topic_partition", "msg_offset", "file_name", "value")


def topic_ingest(spark: SparkSession, lines: DataFrame, entity: str, out_dir: str) -> DataFrame:
    """Read one entity's landed topic lines once, clean the JSON objects, quarantine the rest.

    Publishes a new run of ``<out_dir>/<entity>``, partitioned by ``kind``:
    ``kind=clean`` holds the cleaned rows, ``kind=quarantine`` the lines that
    are not JSON objects with their topic, partition, offset and text. Every
    line is read and parsed once, with the declared schema (no inference
    pass). Read the parts with :func:`read_ingested` and
    :func:`read_quarantine`; returns the cleaned rows of this run.
    """
    mine = P.topic_lines(lines, entity)
    line_cols = [c for c in LINE_COLUMNS if c in mine.columns]
    flagged = P.flagged_topic_lines(mine, entity)
    packed = flagged.withColumn("_line", F.struct(*line_cols)).drop(*line_cols)
    cleaned = CLEANERS[entity](packed, carry=("_line", "is_object"))
    rows = cleaned.select(
        *[c for c in cleaned.columns if c not in ("_line", "is_object")],
        # The line itself is kept only where it is quarantined.
        *[F.when(~F.col("is_object"), F.col(f"_line.{c}")).alias(f"line_{c}") for c in line_cols],
        F.when(F.col("is_object"), F.lit("clean")).otherwise(F.lit("quarantine")).alias("kind"),
    )
    table = f"{out_dir.rstrip('/')}/{entity}"
    path = V.write_run(rows, table, partition_by=("kind",))
    return _clean_part(spark.read.schema(rows.schema).parquet(path))


def _clean_part(run: DataFrame) -> DataFrame:
    return run.where(F.col("kind") == "clean").select(*[c for c in run.columns if c != "kind" and not c.startswith("line_")])


def read_ingested(spark: SparkSession, out_dir: str, entity: str) -> DataFrame:
    """The cleaned rows of the newest ingest run of ``entity``."""
    return _clean_part(V.read_latest(spark, f"{out_dir.rstrip('/')}/{entity}"))


def read_quarantine(spark: SparkSession, out_dir: str, entity: str) -> DataFrame:
    """The quarantined lines of the newest ingest run of ``entity``, with where they were found."""
    run = V.read_latest(spark, f"{out_dir.rstrip('/')}/{entity}").where(F.col("kind") == "quarantine")
    return run.select(*[F.col(c).alias(c[len("line_") :]) for c in run.columns if c.startswith("line_")])


# Report jobs submitted at the same time by the daily refresh.
REPORT_THREADS = 4

# Folder of the refresh markers: one run per finished refresh, holding its row counts.
REFRESH_MARKERS = "_refreshes"

# The eleven result tables of the daily refresh, in report order.
REPORTS = (
    "category_counts_by_country",
    "top_category_by_country",
    "category_counts_by_year",
    "top_posters_by_country",
    "countries_by_max_followers",
    "top_country_by_followers",
    "top_category_by_age_group",
    "median_followers_by_age_group",
    "users_joined_by_year",
    "median_followers_by_join_year",
    "median_followers_by_age_and_join_year",
)


def report_facts(pin: DataFrame, geo: DataFrame, user: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The two joins every report reads, in weighted form.

    The post/place fact carries category, poster, follower count, country and
    posting year; the post/place/user fact adds age group, sign-up year and
    whether the user is named.
    """
    j1 = weighted_posts_with_geo(pin, geo, ["category", "poster_name", "follower_count"], ["country", A.place_year()])
    users = summarize(user, "ind", [A.user_age_group(), A.user_join_year(), A.user_named()])
    return j1, users


def report_builders(j1: DataFrame, j2: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """How to compute each report of :data:`REPORTS` from the two weighted facts."""
    return {
        "category_counts_by_country": lambda: A.category_counts_by_country(j1),
        "top_category_by_country": lambda: A.top_category_by_country(j1),
        "category_counts_by_year": lambda: A.category_counts_by_year(j1),
        "top_posters_by_country": lambda: A.top_posters_by_country(j2),
        "countries_by_max_followers": lambda: A.countries_by_max_followers(j2),
        "top_country_by_followers": lambda: A.top_country_by_followers(j2),
        "top_category_by_age_group": lambda: A.top_category_by_age_group(j2),
        "median_followers_by_age_group": lambda: A.median_followers_by_age_group(j2),
        "users_joined_by_year": lambda: A.users_joined_by_year(j2),
        "median_followers_by_join_year": lambda: A.median_followers_by_join_year(j2),
        "median_followers_by_age_and_join_year": lambda: A.median_followers_by_age_and_join_year(j2),
    }


def build_reports(j1: DataFrame, j2: DataFrame) -> dict[str, DataFrame]:
    """Each report of :data:`REPORTS` computed from the two weighted facts."""
    return {name: build() for name, build in report_builders(j1, j2).items()}


def daily_report_refresh(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Load and clean the three landed topics, join them once, rewrite the eleven reports.

    Both weighted joins are checkpointed to the shared checkpoint folder, so
    the eleven report writes reuse them instead of re-reading and re-joining
    the topics, and a lost executor costs a recompute of one stage, not of
    the whole lineage. Each report publishes a new run of ``<out_dir>/<report>``;
    once all of them are written, the row counts are written as the run's
    marker under ``<out_dir>/_refreshes``. Readers use :func:`read_report`,
    which takes every report from the newest refresh with a marker, so a
    refresh that failed halfway is never half visible. Returns
    ``(result_name, row_count)`` per report for this refresh.
    """
    ensure_checkpoint_dir(spark)
    pin, geo, user = (clean_topic(lines, e) for e in ENTITIES)
    j1, users = report_facts(pin, geo, user)
    j1 = j1.checkpoint()
    j2 = weighted_join(j1, users, "ind").checkpoint()
    base = out_dir.rstrip("/")
    run = V.new_run_id()

    def write(item: tuple[str, Callable[[], DataFrame]]) -> None:
        name, build = item
        V.write_run(build(), f"{base}/{name}", run)

    # The reports are independent jobs over the checkpointed facts; submitting
    # them from a few threads lets their small stages share the executors.
    with ThreadPoolExecutor(max_workers=REPORT_THREADS) as pool:
        list(pool.map(write, report_builders(j1, j2).items()))
    counts = [
        spark.read.parquet(f"{base}/{name}/{V.RUN_PREFIX}{run}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("result_name"), "row_count"
        )
        for name in REPORTS
    ]
    marker = V.write_run(R.union_all(counts).coalesce(1), f"{base}/{REFRESH_MARKERS}", run)
    return spark.read.parquet(marker)


def read_report(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """One report as of the newest refresh that finished writing all of them."""
    base = out_dir.rstrip("/")
    marker = V.latest_run(spark, f"{base}/{REFRESH_MARKERS}")
    if marker is None:
        raise FileNotFoundError(f"no finished refresh under {out_dir}")
    return spark.read.parquet(f"{base}/{name}/{marker.rsplit('/', 1)[1]}")


def source_to_topic_records(
    spark: SparkSession, sources: dict[str, DataFrame], root: str, partitions: int = R.DEFAULT_TOPIC_PARTITIONS
) -> DataFrame:
    """Land every source row as a JSON line in its entity's topic; return the landed lines.

    ``sources`` maps entity names to their source tables (read in parallel by
    Spark, for example with :func:`feedlens.sources.records.read_jdbc`).
    """
    topics = []
    for entity, df in sources.items():
        records = R.to_topic_records(df, entity, partitions=partitions)
        topic = topic_name(entity)
        R.land_topics(records, root, [topic])
        topics.append(topic)
    return R.union_all([R.read_topic(spark, root, t).select("topic", "topic_partition", "value") for t in topics])


def source_to_stream_records(sources: dict[str, DataFrame]) -> DataFrame:
    """Every source row as a keyed stream record of its entity's stream."""
    return R.union_all([R.to_keyed_records(df, entity) for entity, df in sources.items()])
