"""Weighted (factorized) relational operators.

The feeds repeat keys, and the analytics are defined over bag joins: a key with
m posts, n places and u users stands for m*n*u joined rows. Materializing that
product is quadratic or cubic in a hot key. These operators instead collapse
each side to ``(key, attributes..., w)`` where ``w`` counts the rows sharing
those values, join the collapsed sides on the key and multiply the weights.
Every count, maximum, top-k or quantile of the bag join can be read off the
weighted rows exactly, while a hot key shrinks to a handful of rows during the
map-side (partial) aggregation, before any shuffle.

A materialized join can be fed to the same aggregates with :func:`unit_weight`,
which is how the tests check the factorized plans against the plain ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, LongType, ShortType

from feedlens.sources.workspace import ensure_checkpoint_dir

WEIGHT = "w"


def summarize(df: DataFrame, key: str | Column, cols: Sequence[str | Column] = (), weight: str = WEIGHT) -> DataFrame:
    """Collapse rows to ``(key, *cols, weight)``; ``weight`` counts the rows of each combination."""
    return df.groupBy(key, *cols).agg(F.count(F.lit(1)).alias(weight))


def unit_weight(df: DataFrame, weight: str = WEIGHT) -> DataFrame:
    """Give every row weight 1, so a materialized join can use the weighted aggregates."""
    return df.withColumn(weight, F.lit(1).cast("long"))


def weighted_join(left: DataFrame, right: DataFrame, key: str = "ind", weight: str = WEIGHT) -> DataFrame:
    """Inner equi-join of two weighted tables; the result weight is the product.

    A key with weight a on the left and b on the right stands for a*b rows of
    the bag join. NULL keys never match. No broadcast hint is given: both sides
    grow with the data, and adaptive execution switches to a broadcast join at
    run time only when a side is measured to be small.
    """
    lw, rw = f"_{weight}_l", f"_{weight}_r"
    joined = left.withColumnRenamed(weight, lw).join(right.withColumnRenamed(weight, rw), key, "inner")
    return joined.withColumn(weight, F.col(lw) * F.col(rw)).drop(lw, rw)


def weighted_count(col: str | Column, weight: str = WEIGHT) -> Column:
    """``count(col)`` over the rows a weighted row stands for: NULLs count 0."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(F.when(c.isNotNull(), F.col(weight)).otherwise(F.lit(0))).cast("long")


def weighted_rows(weight: str = WEIGHT) -> Column:
    """``count(*)`` over the rows the weighted rows stand for."""
    return F.sum(F.col(weight)).cast("long")


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` with NULL equal to NULL, keeping one copy of each key column."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys])
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int = 1) -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order`` (one row per rank position).

    ``row_number() <= k`` is planned with a partial group limit before the
    shuffle, so even a group holding a third of all rows sends at most k rows
    per map task to the exchange.
    """
    win = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_row", F.row_number().over(win)).where(F.col("_row") <= k).drop("_row")


def rows_with_max(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """All rows tying for the group maximum of ``col``; rows with NULL ``col`` are dropped first.

    ``rank() = 1`` gets the same partial group limit as :func:`top_per_group`,
    so only each task's current leaders cross the shuffle.
    """
    win = Window.partitionBy(*keys).orderBy(F.col(col).desc())
    return (
        df.where(F.col(col).isNotNull())
        .withColumn("_rank", F.rank().over(win))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def median_by(df: DataFrame, keys: Sequence[str], col: str, accuracy: int = 10000, out: str = "median") -> DataFrame:
    """Approximate lower median per group with Spark's mergeable quantile sketch.

    NULLs are ignored. The sketch has a bounded size per group and merges
    map-side, so it is safe under skew; its rank error is at most n/accuracy.
    """
    return df.groupBy(*keys).agg(F.percentile_approx(col, 0.5, accuracy).alias(out))


def _shifts_for(dtype) -> tuple[int, ...]:
    if isinstance(dtype, (IntegerType, ShortType, ByteType)):
        return (16, 0)
    if isinstance(dtype, LongType):
        return (48, 32, 16, 0)
    raise TypeError(f"weighted quantiles need an integer column, not {dtype}")


def weighted_quantile_disc(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    q: float = 0.5,
    weight: str = WEIGHT,
    out: str = "quantile",
) -> DataFrame:
    """Exact discrete quantile of weighted integer values, per group.

    For each group, the answer is the smallest value whose cumulative weight
    reaches ``ceil(q * n)``, n being the total weight of non-NULL values. With
    q = 0.5 this is the lower median: position ceil(n/2) of the ascending list.
    Every group of the input appears; its answer is NULL when it has no
    non-NULL value.

    The search is a radix descent over 16-bit digits of the value. At each
    level the candidates of a group (those sharing the digits chosen so far)
    are summed per next digit, and one window per group gives every bucket the
    weight of the buckets before it; the bucket whose range of positions holds
    the target is kept. A window never holds more than 65,536 buckets of one
    group, whatever the group's size or skew, and every level works on
    pre-aggregated rows.

    The per-(group, value) weights are checkpointed (an eager job) so that the
    levels read them instead of recomputing the input.
    """
    if not keys:
        grouped = weighted_quantile_disc(df.withColumn("_all", F.lit(0)), ["_all"], value, q, weight, out)
        return grouped.drop("_all")
    shifts = _shifts_for(df.schema[value].dataType)
    # The per-(group, value) weights are read once per level; checkpointing them
    # to the shared folder computes the input plan once and cuts its lineage.
    ensure_checkpoint_dir(df.sparkSession)
    vals = df.groupBy(*keys, value).agg(F.sum(weight).cast("long").alias("_w")).checkpoint()
    present = vals.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("long").alias("_v"), "_w")
    chosen = None
    prev = None
    for shift in shifts:
        if chosen is None:
            cand = present.withColumn("_below", F.lit(0).cast("long"))
        else:
            cand = join_on_keys(present, chosen, keys).where(F.shiftright("_v", prev) == F.col("_prefix"))
        carried = ["_below"] if chosen is None else ["_below", "_target"]
        buckets = cand.groupBy(*keys, *carried, F.shiftright("_v", shift).alias("_bucket")).agg(F.sum("_w").alias("_bw"))
        ordered = Window.partitionBy(*keys).orderBy("_bucket")
        before = F.coalesce(
            F.sum("_bw").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0).cast("long")
        ) + F.col("_below")
        if chosen is None:
            # Weights are products of multiplicities and can pass 2**53, so the
            # target position is computed in exact decimal arithmetic.
            total = F.sum("_bw").over(Window.partitionBy(*keys)).cast("decimal(38,0)")
            position = F.ceil(total * F.lit(Decimal(repr(q))).cast("decimal(20,18)")).cast("long")
            buckets = buckets.withColumn("_target", F.greatest(F.lit(1).cast("long"), position))
        buckets = buckets.withColumn("_before", before)
        chosen = buckets.where(
            (F.col("_before") < F.col("_target")) & (F.col("_target") <= F.col("_before") + F.col("_bw"))
        ).select(*keys, "_target", F.col("_before").alias("_below"), F.col("_bucket").alias("_prefix"))
        prev = shift
    answer = chosen.select(*keys, F.col("_prefix").cast(df.schema[value].dataType).alias(out))
    groups = vals.select(*keys).distinct()
    return join_on_keys(groups, answer, keys, "left")


def weighted_lower_median(df: DataFrame, keys: Sequence[str], value: str, weight: str = WEIGHT, out: str = "median") -> DataFrame:
    """Exact lower median (position ceil(n/2)) of weighted integer values per group."""
    return weighted_quantile_disc(df, keys, value, 0.5, weight, out)
