"""Reading keyed streams shard by shard, each from its own saved position.

A shard's sequence numbers give the order of its records. Every read takes the records after
the shard's last finished one, numbers them on, and writes them together with the new
positions as one run. A run counts once it is complete, so a read that was stopped is done
again from the same positions, and a shard that appears later starts at its earliest record.
Reads into one folder must not overlap in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.ordering import with_row_numbers
from feedlens.sources import versions as V

SHARD = ["stream", "shard_id"]
COLUMNS = (*SHARD, "sequence_number", "partition_key", "arrival_time", "data", "shard_position")
POSITION_SCHEMA = "stream string, shard_id string, last_sequence_number bigint, last_position bigint"


def shard_positions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The last finished record of each shard and how many were read up to it."""
    runs = V.complete_runs(spark, f"{out_dir}/positions")
    return spark.read.schema(POSITION_SCHEMA).parquet(runs[-1]) if runs else spark.createDataFrame([], POSITION_SCHEMA)


def read_new_records(spark: SparkSession, records: DataFrame, out_dir: str, up_to: int | None = None) -> bool:
    """Read on from every shard's position, at most up to a sequence number; false if nothing was new."""
    saved = shard_positions(spark, out_dir)
    new = records if up_to is None else records.where(F.col("sequence_number") <= up_to)
    after = F.coalesce("last_position", F.lit(0))
    # A shard's position is a small row; numbers below it are skipped before anything is sorted.
    new = new.join(saved, SHARD, "left").where(
        F.col("last_position").isNull() | (F.col("sequence_number") > F.col("last_sequence_number"))
    )
    if new.isEmpty():
        return False
    numbered = with_row_numbers(new, SHARD, ["sequence_number"], "place").withColumn("shard_position", after + F.col("place"))
    run = V.new_run_id()
    written = spark.read.parquet(V.write_run(numbered.select(*COLUMNS), f"{out_dir}/records", run))
    latest = written.groupBy(*SHARD).agg(
        F.max("sequence_number").alias("last_sequence_number"), F.max("shard_position").alias("last_position")
    )
    idle = saved.join(latest, SHARD, "left_anti")
    # The positions are written last: they make the run count.
    V.write_run(latest.unionByName(idle), f"{out_dir}/positions", run)
    return True


def read_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """All records of finished reads, each with its place in its shard."""
    runs = [r.rsplit("/", 1)[1] for r in V.complete_runs(spark, f"{out_dir}/positions")]
    if not runs:
        raise FileNotFoundError(f"no finished read under {out_dir}")
    return spark.read.parquet(*[f"{out_dir}/records/{r}" for r in runs])
