"""Operators that need rows in order, for groups that may hold a large share of all rows.

A plain window sorts each group in one task. These split a group into ranges of its order,
work within the ranges, and pass on one small row from each range to the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.sources.workspace import ensure_checkpoint_dir

#: Times are split into ranges of 2**20 seconds, about twelve days.
RANGE_BITS = 20


def with_latest_values(rows: DataFrame, by: str, at: str, value: str) -> DataFrame:
    """The latest known ``value`` of each group at every time and before it.

    ``rows`` has one row for each group and time, ``value`` being NULL where nothing was observed. Adds ``latest`` and
    ``before``, each a struct of ``at`` and ``value``: the last observation up to that
    time, and strictly before it. Both are NULL if there is none.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    seen = F.when(F.col(value).isNotNull(), F.struct(at, value))
    timed = rows.withColumns({"_seen": seen, "_range": F.shiftright(F.unix_seconds(at), RANGE_BITS)}).checkpoint()
    ranges = timed.groupBy(by, "_range").agg(F.max("_seen").alias("_last"))
    earlier = Window.partitionBy(by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.select(by, "_range", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    inside = Window.partitionBy(by, "_range").orderBy(at)

    def last_seen(upto: int):
        return F.last("_seen", ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, upto))

    found = timed.withColumns({"_upto": last_seen(0), "_until": last_seen(-1)}).join(carried, [by, "_range"])
    return found.select(
        *rows.columns, F.coalesce("_upto", "_carried").alias("latest"), F.coalesce("_until", "_carried").alias("before")
    )


def with_row_numbers(rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """Number the rows of each group from 1 in the given order, which must tell all rows of a group apart."""
    ensure_checkpoint_dir(rows.sparkSession)
    dealt = rows.repartitionByRange(*keys, *order).withColumn("_slice", F.spark_partition_id()).checkpoint()
    slices = dealt.groupBy(*keys, "_slice").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(*keys).orderBy("_slice")
    before = slices.select(*keys, "_slice", (F.sum("_size").over(earlier) - F.col("_size")).alias("_before"))
    place = F.row_number().over(Window.partitionBy(*keys, "_slice").orderBy(*order))
    return dealt.withColumn("_place", place).join(before, [*keys, "_slice"]).select(
        *rows.columns, (F.col("_before") + F.col("_place")).alias(name)
    )
