"""Small relational building blocks: SQL over DataFrames, per-group counts and maxima, year filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions import scalars as S


def sql_over(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Run a SQL query over DataFrames that it names in braces, as in ``FROM {posts}``.

    Spark gives each frame a view name of its own for the analysis, so a view of
    the caller's called ``posts`` stays as it is. The query is optimized together
    with the DataFrames behind it (pushdown and pruning reach their scans).
    """
    return spark.sql(query, **frames)


def count_by(df: DataFrame, keys: Sequence[str], col: str, out: str = "count") -> DataFrame:
    """``count(col)`` per group: NULLs in ``col`` count 0, NULL keys form their own group."""
    return df.groupBy(*keys).agg(F.count(col).alias(out))


def max_by_group(df: DataFrame, keys: Sequence[str], col: str, out: str = "max") -> DataFrame:
    """Maximum of ``col`` per group, combined map-side before the shuffle."""
    return df.groupBy(*keys).agg(F.max(col).alias(out))


def filter_years(df: DataFrame, col: str, lo: int, hi: int) -> DataFrame:
    """Rows whose timestamp ``col`` falls in UTC years lo..hi inclusive; NULL times drop out.

    The filter is a half-open timestamp range, which reaches a Parquet scan of
    a stored timestamp column as a pushed filter.
    """
    return df.where(S.in_years(col, lo, hi))
