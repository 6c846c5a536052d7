"""Batch loads that take in only the topic files not loaded before.

A load writes the rows of each entity's new files as a run of its table and, last of
all, the files it read as a run of the ledger. A run counts once its ledger is
complete: a load that broke off left nothing readers see, and the next one
takes the same files again. Loads of one folder must not overlap in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.cleaning import clean_geo, clean_pin, clean_user
from feedlens.sources import payloads as P
from feedlens.sources import versions as V
from feedlens.sources.records import union_all
from feedlens.sources.schemas import ENTITIES, topic_name

CLEANERS = {"pin": clean_pin, "geo": clean_geo, "user": clean_user}
FILE = ("topic", "topic_partition", "file_name")
LEDGER_SCHEMA = (
    "topic string, topic_partition int, file_name string, line_count bigint, loaded bigint, "
    "quarantined bigint, first_offset bigint, last_offset bigint"
)


def read_ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every file loaded so far, with its lines, loaded and quarantined counts and offsets."""
    runs = V.complete_runs(spark, f"{out_dir}/ledger")
    return spark.read.schema(LEDGER_SCHEMA).parquet(*runs) if runs else spark.createDataFrame([], LEDGER_SCHEMA)


def _loaded_rows(spark: SparkSession, out_dir: str, entity: str, is_object: bool) -> DataFrame:
    runs = [r.rsplit("/", 1)[1] for r in V.complete_runs(spark, f"{out_dir}/ledger")]
    if not runs:
        raise FileNotFoundError(f"no finished load under {out_dir}")
    rows = spark.read.parquet(*[f"{out_dir}/{entity}/{r}" for r in runs])
    return rows.where(F.col("is_object") == is_object)


def read_loaded(spark: SparkSession, out_dir: str, entity: str) -> DataFrame:
    """The cleaned rows of every finished load."""
    rows = _loaded_rows(spark, out_dir, entity, True)
    return rows.drop(*FILE, "msg_offset", "line", "is_object")


def read_rejected(spark: SparkSession, out_dir: str, entity: str) -> DataFrame:
    """The lines that are not JSON objects, with where they were found."""
    return _loaded_rows(spark, out_dir, entity, False).select(*FILE, "msg_offset", F.col("line").alias("value"))


def load_new_files(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Load the files that no finished load has taken in; returns the ledger afterwards.

    The ledger's counts come from the rows just written, so they say what was
    loaded. Without new files nothing is written.
    """
    topics = [topic_name(e) for e in ENTITIES]
    new = lines.where(F.col("topic").isin(topics)).join(read_ledger(spark, out_dir).select(*FILE), list(FILE), "left_anti")
    if new.isEmpty():
        return read_ledger(spark, out_dir)
    run = V.new_run_id()
    written = []
    carry = (*FILE, "msg_offset", "line", "is_object")
    for entity in ENTITIES:
        flagged = P.flagged_topic_lines(P.topic_lines(new, entity), entity)
        # The text itself is kept only where it is quarantined.
        marked = flagged.withColumn("line", F.when(~F.col("is_object"), F.col("value"))).drop("value")
        path = V.write_run(CLEANERS[entity](marked, carry=carry), f"{out_dir}/{entity}", run)
        written.append(spark.read.parquet(path).select(*FILE, "msg_offset", "is_object"))
    files = union_all(written).groupBy(*FILE).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if("is_object").alias("loaded"),
        F.count_if(~F.col("is_object")).alias("quarantined"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )
    V.write_run(files, f"{out_dir}/ledger", run)
    return read_ledger(spark, out_dir)
