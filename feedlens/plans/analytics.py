"""The analytics questions, answered over weighted joined facts.

Every function here takes a *weighted fact*: rows of the post/place join (or the
post/place/user join) collapsed to the columns a question needs plus a weight
``w`` saying how many joined rows they stand for (see
:mod:`feedlens.operators.weighted`). Build facts with :func:`posts_geo_fact` and
:func:`posts_geo_users_fact`, or pass a materialized join through
:func:`feedlens.operators.weighted.unit_weight`; both give the same answers.

Column names of the facts:

* from posts: ``category``, ``poster_name``, ``follower_count``, ``is_image_or_video``
* from places: ``country`` and ``year`` (UTC calendar year of the place time)
* from users: ``age_group``, ``join_year`` (UTC year of ``date_joined``) and
  ``named`` (the user has a ``user_name``)

Semantics kept on purpose: counts of a column skip NULLs while NULL group keys
stay, so a NULL category has count 0; ``users_joined`` counts joined rows, not
users; ``post_year`` in the sign-up questions is the sign-up year; age bands
send ages under 18 and NULL to ``50+``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions import scalars as S
from feedlens.operators.joins import weighted_posts_with_geo, weighted_posts_with_geo_and_users
from feedlens.operators.weighted import (
    WEIGHT,
    rows_with_max,
    top_per_group,
    weighted_count,
    weighted_lower_median,
    weighted_rows,
)

POST_YEARS = (2018, 2022)
JOIN_YEARS = (2015, 2020)


# Derived fact columns ---------------------------------------------------------

def place_year() -> Column:
    """UTC calendar year of the place time, as ``year``."""
    return S.utc_year("timestamp").alias("year")


def user_age_group() -> Column:
    """The user's age band, as ``age_group``."""
    return S.age_group("age").alias("age_group")


def user_join_year() -> Column:
    """UTC calendar year of the user's sign-up, as ``join_year``."""
    return S.utc_year("date_joined").alias("join_year")


def user_named() -> Column:
    """Whether the user has a ``user_name``, as ``named``."""
    return F.col("user_name").isNotNull().alias("named")


def posts_geo_fact(pin: DataFrame, geo: DataFrame, pin_cols: Sequence[str | Column], geo_cols: Sequence[str | Column]) -> DataFrame:
    """Weighted post/place fact over cleaned inputs."""
    return weighted_posts_with_geo(pin, geo, pin_cols, geo_cols)


def posts_geo_users_fact(
    pin: DataFrame,
    geo: DataFrame,
    user: DataFrame,
    pin_cols: Sequence[str | Column],
    geo_cols: Sequence[str | Column] = (),
    user_cols: Sequence[str | Column] = (),
) -> DataFrame:
    """Weighted post/place/user fact over cleaned inputs."""
    return weighted_posts_with_geo_and_users(pin, geo, user, pin_cols, geo_cols, user_cols)


# Post/place questions -----------------------------------------------------------

def category_counts_by_country(fact: DataFrame) -> DataFrame:
    """Posts per (country, category); NULL is a group of its own and counts 0 as a category.

    Sorted by country ascending, NULL first. Needs ``country``, ``category``.
    """
    return (
        fact.groupBy("country", "category")
        .agg(weighted_count("category").alias("category_count"))
        .orderBy(F.col("country").asc_nulls_first())
    )


def top_category_by_country(fact: DataFrame) -> DataFrame:
    """The most popular category per country; ties go to the smallest category, NULL last."""
    counts = fact.groupBy("country", "category").agg(weighted_count("category").alias("category_count"))
    return top_per_group(
        counts, ["country"], [F.col("category_count").desc(), F.col("category").asc_nulls_last()]
    ).select("country", "category", "category_count")


def category_counts_by_year(fact: DataFrame, lo: int = POST_YEARS[0], hi: int = POST_YEARS[1]) -> DataFrame:
    """Posts per (category, year of the place time) for years lo..hi, sorted by year.

    Needs ``category`` and ``year``.
    """
    return (
        fact.where(F.col("year").between(lo, hi))
        .groupBy("category", "year")
        .agg(weighted_count("category").alias("category_count"))
        .select("category", F.col("year").cast("int").alias("year"), "category_count")
        .orderBy("year")
    )


def category_counts_by_country_and_year(fact: DataFrame) -> DataFrame:
    """Posts per (country, category, year of posting), every year kept; NULL times dropped."""
    return (
        fact.where(F.col("year").isNotNull())
        .groupBy("country", "category", "year")
        .agg(weighted_count("category").alias("category_count"))
        .select("country", "category", F.col("year").cast("int").alias("year"), "category_count")
    )


def media_type_counts_by_country(fact: DataFrame) -> DataFrame:
    """Posts per (country, media type). Needs ``country``, ``is_image_or_video``."""
    return fact.groupBy("country", "is_image_or_video").agg(weighted_rows().alias("posts"))


def approx_distinct_posters_by_country(fact: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct non-NULL posters per country from mergeable HLL sketches.

    Sketches combine map-side, so a country holding most posts costs no more
    than any other. At lgConfigK 12 small counts are exact and large ones
    stay within a few percent. Needs ``country``, ``poster_name``.
    """
    # A sketch passes over empty strings, so names get a first letter.
    est = F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("v"), "poster_name"), lg_config_k))
    return fact.groupBy("country").agg(F.coalesce(est, F.lit(0)).cast("long").alias("posters"))


# Post/place/user questions ------------------------------------------------------

def top_posters_by_country(fact: DataFrame, value: str = "follower_count") -> DataFrame:
    """Per country, the distinct (poster, count) pairs at the country's highest count, ties kept.

    Countries whose counts are all NULL do not appear. Needs ``country``,
    ``poster_name`` and the count column.
    """
    triples = fact.where(F.col(value).isNotNull()).select("country", "poster_name", value).distinct()
    return rows_with_max(triples, ["country"], value).select(
        "country", "poster_name", F.col(value).alias("follower_count")
    )


def countries_by_max_followers(fact: DataFrame) -> DataFrame:
    """Every country with a known count and its highest count, highest first."""
    return (
        fact.where(F.col("follower_count").isNotNull())
        .groupBy("country")
        .agg(F.max("follower_count").alias("max_follower_count"))
        .orderBy(F.col("max_follower_count").desc())
    )


def top_country_by_followers(fact: DataFrame) -> DataFrame:
    """The single country with the highest count; ties go to the smallest name, NULL first."""
    return (
        fact.where(F.col("follower_count").isNotNull())
        .groupBy("country")
        .agg(F.max("follower_count").alias("max_follower_count"))
        .orderBy(F.col("max_follower_count").desc(), F.col("country").asc_nulls_first())
        .limit(1)
    )


def top_category_by_age_group(fact: DataFrame) -> DataFrame:
    """The most popular category per age group; ties to the smallest category, NULL last."""
    counts = fact.groupBy("age_group", "category").agg(weighted_count("category").alias("category_count"))
    return top_per_group(
        counts, ["age_group"], [F.col("category_count").desc(), F.col("category").asc_nulls_last()]
    ).select("age_group", "category", "category_count")


def median_followers_by_age_group(fact: DataFrame, value: str = "follower_count") -> DataFrame:
    """Exact lower median of the follower count per age group, sorted by age group."""
    return (
        weighted_lower_median(fact.select("age_group", value, WEIGHT), ["age_group"], value, out="median_follower_count")
        .orderBy("age_group")
    )


def users_joined_by_year(fact: DataFrame, lo: int = JOIN_YEARS[0], hi: int = JOIN_YEARS[1]) -> DataFrame:
    """Joined rows with a named user per sign-up year lo..hi (column ``post_year``).

    Counts joined rows, not distinct users. Needs ``join_year`` and ``named``.
    """
    return (
        fact.where(F.col("join_year").between(lo, hi))
        .groupBy(F.col("join_year").cast("int").alias("post_year"))
        .agg(F.sum(F.when(F.col("named"), F.col(WEIGHT)).otherwise(F.lit(0))).cast("long").alias("users_joined"))
    )


def users_joined_by_year_distinct(fact: DataFrame, lo: int = JOIN_YEARS[0], hi: int = JOIN_YEARS[1]) -> DataFrame:
    """Distinct named users (keys) per sign-up year lo..hi. Needs ``ind``, ``join_year``, ``named``."""
    return (
        fact.where(F.col("join_year").between(lo, hi))
        .groupBy(F.col("join_year").cast("int").alias("post_year"))
        .agg(F.count_distinct(F.when(F.col("named"), F.col("ind"))).cast("long").alias("users_joined"))
    )


def median_followers_by_join_year(fact: DataFrame, lo: int = JOIN_YEARS[0], hi: int = JOIN_YEARS[1]) -> DataFrame:
    """Exact lower median follower count per sign-up year lo..hi (column ``post_year``)."""
    rows = fact.where(F.col("join_year").between(lo, hi)).select(
        F.col("join_year").cast("int").alias("post_year"), "follower_count", WEIGHT
    )
    return weighted_lower_median(rows, ["post_year"], "follower_count", out="median_follower_count")


def median_followers_by_age_and_join_year(fact: DataFrame, lo: int = JOIN_YEARS[0], hi: int = JOIN_YEARS[1]) -> DataFrame:
    """Exact lower median follower count per (age group, sign-up year), sorted by both."""
    rows = fact.where(F.col("join_year").between(lo, hi)).select(
        "age_group", F.col("join_year").cast("int").alias("post_year"), "follower_count", WEIGHT
    )
    return weighted_lower_median(rows, ["age_group", "post_year"], "follower_count", out="median_follower_count").orderBy(
        "age_group", "post_year"
    )


def top3_posters_by_country(fact: DataFrame, k: int = 3) -> DataFrame:
    """Leaderboard: per country the k posters with the highest count, ties to the smaller name."""
    best = (
        fact.where(F.col("follower_count").isNotNull() & F.col("poster_name").isNotNull())
        .groupBy("country", "poster_name")
        .agg(F.max("follower_count").alias("max_follower_count"))
    )
    win = Window.partitionBy("country").orderBy(F.col("max_follower_count").desc(), F.col("poster_name").asc())
    return (
        best.withColumn("poster_rank", F.row_number().over(win))
        .where(F.col("poster_rank") <= k)
        .select("country", F.col("poster_rank").cast("int").alias("poster_rank"), "poster_name", "max_follower_count")
    )


def posts_by_join_and_post_year(fact: DataFrame) -> DataFrame:
    """Cohort counts: joined rows and distinct posts per (sign-up year, posting year)."""
    return (
        fact.where(F.col("join_year").isNotNull() & F.col("year").isNotNull())
        .groupBy(F.col("join_year").cast("int").alias("join_year"), F.col("year").cast("int").alias("post_year"))
        .agg(weighted_rows().alias("posts"), F.count_distinct("ind").cast("long").alias("distinct_posts"))
    )
