"""Daily summaries of follower counts, from which any period's median is answered.

A day's summary says how many posts showed each follower count. Shown counts are short texts such as
``25k``, so a day has few different ones however many posts it has, and the summaries of a
period add up to an exact answer. Each load appends the rows of its posts: other days'
summaries are not touched, and late posts of an old day just add to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.joins import weighted_posts_with_geo
from feedlens.operators.weighted import WEIGHT, weighted_lower_median
from feedlens.sources import versions as V

SUMMARY_SCHEMA = f"day date, follower_count bigint, {WEIGHT} bigint"
PERIODS = ("month", "quarter", "year")


def append_daily_summaries(pin: DataFrame, geo: DataFrame, table_dir: str) -> str:
    """Summarise the joined posts by UTC day and append the summaries to a table; returns the new part's folder."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / F.lit(86400)).cast("int")).alias("day")
    timed = geo.where(F.col("timestamp").isNotNull())
    joined = weighted_posts_with_geo(pin, timed, ["follower_count"], [day])
    return V.write_run(joined.groupBy("day", "follower_count").agg(F.sum(WEIGHT).alias(WEIGHT)), table_dir)


def read_daily_summaries(spark: SparkSession, table_dir: str) -> DataFrame:
    """The summaries of all finished loads."""
    parts = V.complete_runs(spark, table_dir)
    return spark.read.schema(SUMMARY_SCHEMA).parquet(*parts) if parts else spark.createDataFrame([], SUMMARY_SCHEMA)


def median_between(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """Posts with a follower count and their lower median from the day ``first`` to ``last``: one row."""
    days = summaries.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return _medians(days.select(F.lit(first).cast("date").alias("period_start"), "follower_count", WEIGHT), ["period_start"])


def _medians(rows: DataFrame, keys: list[str]) -> DataFrame:
    posts = F.coalesce(F.sum(F.when(F.col("follower_count").isNotNull(), F.col(WEIGHT))), F.lit(0)).alias("posts")
    medians = weighted_lower_median(rows, keys, "follower_count", out="median_follower_count")
    return rows.groupBy(*keys).agg(posts).join(medians, keys).select(*keys, "posts", "median_follower_count")


def medians_by_period(summaries: DataFrame) -> DataFrame:
    """Posts and lower median follower count of every calendar month, quarter and year with a post."""
    starts = F.array(*(F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("period_start")) for p in PERIODS))
    rows = summaries.select(F.inline(starts), "follower_count", WEIGHT)
    return _medians(rows, ["period", "period_start"])
