"""Intermediate tables in the shared folder of the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.sources.workspace import new_run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh Parquet folder below the shared folder and read it back.

    This cuts lineage on storage that outlives any executor, and later joins
    see the table's real size and can split its hot keys.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sampled(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` rows, picked by a hash of ``key``; all rows if there are no more.

    Picking needs a count but no sort or shuffle, and repeated runs agree.
    """
    scale = 1 << 30
    share = min(1.0, max_rows / max(df.count(), 1))
    return df if share == 1 else df.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(scale)) < int(share * scale))
