"""What posters, their followers and their tags have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.operators.ordering import with_latest_values

#: Hashes that a sketch of posters keeps, as a power of two. Up to so many posters are counted exactly.
SKETCH_BITS = 13


def posts_with_followers_when_made(pin: DataFrame, geo: DataFrame) -> DataFrame:
    """Every post with its poster's follower count when it was made and just before.

    A poster's posts say what the count was at their times, the largest count where several
    were made at once. Later counts are never used. The lookup goes through times in order
    and pairs no post with the changes of its poster.
    """
    posts = pin.where(F.col("poster_name").isNotNull()).select("ind", "poster_name", "follower_count").distinct()
    times = geo.where(F.col("timestamp").isNotNull()).select("ind", "timestamp").distinct()
    made = posts.join(times, "ind").groupBy("ind", "poster_name", "timestamp").agg(F.max("follower_count").alias("followers"))
    moments = made.groupBy("poster_name", "timestamp").agg(F.max("followers").alias("followers"))
    known = with_latest_values(moments, "poster_name", "timestamp", "followers").drop("followers")
    return made.join(known, ["poster_name", "timestamp"]).select(
        "ind",
        "poster_name",
        "timestamp",
        F.col("latest.followers").alias("followers_when_made"),
        F.col("latest.timestamp").alias("observed_at"),
        F.col("before.followers").alias("followers_before"),
    )


def posters_shared_between_countries(pin: DataFrame, geo: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """For every two countries, about how many posters post from either and from both.

    Each country's posters become one theta sketch, built before the shuffle; countries are
    then compared by their sketches alone, so the comparison takes as long for few posts as for many.
    """
    posts = pin.where(F.col("poster_name").isNotNull()).select("ind", "poster_name").distinct()
    places = geo.where(F.col("country").isNotNull()).select("ind", "country").distinct()
    sketches = posts.join(places, "ind").groupBy("country").agg(F.theta_sketch_agg("poster_name", sketch_bits).alias("posters"))
    a, b = (sketches.select(F.col("country").alias(f"country_{k}"), F.col("posters").alias(k)) for k in "ab")
    either = F.theta_sketch_estimate(F.theta_union("a", "b", sketch_bits))
    both = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return a.join(b, F.col("country_a") < F.col("country_b")).select(
        "country_a", "country_b", either.alias("posters_either"), F.least(both, either).alias("posters_both")
    )


def related_tags(pin: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` tags most often used with each tag on the same post.

    Tags are compared trimmed and in lower case, and a post has the tags of all its rows.
    Pairs are formed by a join on the post, which splits posts with very many tags.
    """
    tags = F.transform(F.split("tag_list", ","), lambda t: F.lower(F.trim(t)))
    tagged = pin.select("ind", F.explode(tags).alias("tag")).where(F.col("tag") != "").distinct()
    posts = tagged.groupBy("tag").agg(F.count(F.lit(1)).alias("posts"))
    others = tagged.withColumnRenamed("tag", "related_tag")
    pairs = tagged.join(others, "ind").where(F.col("tag") != F.col("related_tag"))
    together = pairs.groupBy("tag", "related_tag").agg(F.count(F.lit(1)).alias("posts_together"))
    order = Window.partitionBy("tag").orderBy(F.desc("posts_together"), "related_tag")
    best = together.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    share = F.col("posts_together") / F.col("posts")
    return best.join(posts, "tag").select("tag", "rank", "related_tag", "posts_together", share.alias("share"))
