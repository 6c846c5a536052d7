"""Audience and growth reports over posts joined with their places and users.

Each report reduces its inputs per post key before joining them, so a post
delivered many times costs no more than one delivered once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedlens.operators.joins import weighted_posts_with_geo_and_users
from feedlens.operators.relational import sql_over
from feedlens.plans.analytics import user_age_group

AUDIENCE_REPORT = """
SELECT CASE WHEN GROUPING(country) = 0 AND GROUPING(age_group) = 0 THEN 'country_age'
            WHEN GROUPING(country) = 0 THEN 'country'
            WHEN GROUPING(age_group) = 0 THEN 'age'
            ELSE 'total' END AS level,
       country,
       age_group,
       CAST(SUM(w) AS BIGINT) AS joined_rows,
       COUNT(DISTINCT ind) AS posts,
       COUNT(DISTINCT poster_name) AS posters
FROM {audience}
GROUP BY GROUPING SETS ((country, age_group), (country), (age_group), ())
"""


def audience_report(spark: SparkSession, pin: DataFrame, geo: DataFrame, user: DataFrame) -> DataFrame:
    """Joined rows, posts and posters by country and age group, with subtotals and a total.

    ``w`` in the SQL is the number of joined rows that a row of ``audience``
    stands for. ``level`` tells a subtotal from the group of unknown countries.
    """
    audience = weighted_posts_with_geo_and_users(pin, geo, user, ["poster_name"], ["country"], [user_age_group()])
    return sql_over(spark, AUDIENCE_REPORT, audience=audience)


def utc_month(c: str) -> Column:
    """First day of a timestamp's calendar month in UTC."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int"))
    return F.trunc(day, "month")


def _post_months(geo: DataFrame) -> DataFrame:
    """Each post key with every month it was posted in."""
    return geo.where(F.col("timestamp").isNotNull()).select("ind", utc_month("timestamp").alias("month")).distinct()


def poster_retention_by_month(pin: DataFrame, geo: DataFrame) -> DataFrame:
    """How many posters of each starting month post again in each later month.

    A poster belongs to the month of its first post; windows hold one poster's
    months or one cohort's months, never its posts.
    """
    posters = pin.where(F.col("poster_name").isNotNull()).select("ind", "poster_name").distinct()
    active = posters.join(_post_months(geo), "ind").select("poster_name", "month").distinct()
    cohort = F.min("month").over(Window.partitionBy("poster_name")).alias("cohort_month")
    months = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = (
        active.select("month", cohort)
        .groupBy("cohort_month", months.cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_posters"))
    )
    # Every poster is active in its own first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_posters"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size)


def trending_tags_by_month(pin: DataFrame, geo: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` tags of each month that gained the most posts over the month before.

    Tags are compared trimmed and in lower case. A month's posts also enter the
    next month as its earlier count, so growth is a sum and needs no window per tag.
    """
    tags = F.transform(F.split("tag_list", ","), lambda t: F.lower(F.trim(t)))
    tagged = pin.select("ind", F.explode(tags).alias("tag")).where(F.col("tag") != "").distinct()
    posts = tagged.join(_post_months(geo), "ind").groupBy("tag", "month").agg(F.count(F.lit(1)).alias("posts"))
    this_and_next = F.array(
        F.struct("month", F.col("posts"), F.col("posts").alias("growth")),
        F.struct(F.add_months("month", 1).alias("month"), F.lit(0).cast("long").alias("posts"), (-F.col("posts")).alias("growth")),
    )
    growth = (
        posts.select("tag", F.inline(this_and_next))
        .groupBy("tag", "month")
        .agg(F.sum("posts").alias("posts"), F.sum("growth").alias("growth"))
        .where(F.col("growth") > 0)
    )
    order = Window.partitionBy("month").orderBy(F.desc("growth"), F.desc("posts"), "tag")
    ranked = growth.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("month", "rank", "tag", "posts", "growth")
