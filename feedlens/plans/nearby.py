"""Posts near each other on the globe.

Places are dealt to cells of a grid: bands of latitude, each cut into cells at least as wide as
the distance asked for. A place can only be near places of a few cells around it, found by an
equi-join. Posts made at the same spot are counted once for the spot, not compared with each other.
Places found near each other are summed up where they meet and never stored or sent on one by one,
since their number grows with the square of the posts in an area.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.sources.workspace import ensure_checkpoint_dir

EARTH_KM = 6371.0
NEAR_KM = 10.0
SPOT = ["latitude", "longitude"]


def _closeness(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """The haversine of the angle between two places: it grows with their distance, and is cheaper."""
    lat = F.sin(F.radians(lat_b - lat_a) / 2)
    lon = F.sin(F.radians(lon_b - lon_a) / 2)
    return F.least(lat * lat + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon * lon, F.lit(1.0))


def _km(closeness: Column) -> Column:
    """Great-circle distance, accurate for near and far places."""
    return 2 * EARTH_KM * F.asin(F.sqrt(closeness))


def _near(spots: DataFrame, places: DataFrame, km: float) -> DataFrame:
    """Every spot with every place within ``km`` of it, a spot being near itself.

    The rows have the columns of both sides, the place's coordinates as ``lat`` and ``lon``, their
    ``closeness`` and the spot's ``band`` and ``cell``. All rows of a spot meet in one cell.
    """
    reach = math.degrees(km / EARTH_KM) * 1.001

    def cells(band: Column) -> Column:
        """How many cells a band has; its side nearer to a pole is the shorter one."""
        side = F.greatest(F.abs(band * reach - 90), F.abs((band + 1) * reach - 90))
        return F.greatest(F.floor(360 * F.cos(F.radians(F.least(side, F.lit(90.0)))) / reach), F.lit(1)).cast("int")

    def cell(longitude: Column, n: Column) -> Column:
        return F.floor((longitude + 180) * n / 360).cast("int")

    n = cells(F.col("band"))
    home = spots.withColumn("band", F.floor((F.col("latitude") + 90) / reach).cast("int"))
    home = home.withColumn("cell", F.pmod(cell(F.col("longitude"), n), n))
    # How far east and west places within reach can lie; all around near a pole.
    ratio = math.sin(math.radians(reach)) / F.cos(F.radians("lat"))
    wide = F.when(F.abs("lat") + reach < 90, F.degrees(F.asin(F.least(ratio, F.lit(1.0))))).otherwise(180.0)
    first, last = cell(F.col("lon") - wide, n), cell(F.col("lon") + wide, n)
    band = F.floor((F.col("lat") + 90) / reach).cast("int")
    around = places.withColumnsRenamed({"latitude": "lat", "longitude": "lon"}).withColumn("band", F.explode(F.array(band - 1, band, band + 1)))
    reached = around.withColumn("cell", F.explode(F.sequence(first, F.least(last, first + n - 1)))).withColumn("cell", F.pmod("cell", n))
    closeness = _closeness(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
    met = home.join(reached, ["band", "cell"]).withColumn("closeness", closeness)
    return met.where(F.col("closeness") <= math.sin(min(km / EARTH_KM, math.pi) / 2) ** 2)


def nearby_posts(geo: DataFrame, km: float = NEAR_KM) -> DataFrame:
    """For every post, how many other posts were made within ``km``, and how close the nearest is.

    Rows with missing coordinates or some off the globe are left out. A post with several
    places is as near as its nearest one. Posts with one place share the counts of their
    spot; only posts with several places are followed one by one.
    """
    ensure_checkpoint_dir(geo.sparkSession)
    valid = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    places = geo.where(valid).select("ind", *SPOT).distinct()
    single = places.groupBy("ind").agg((F.count(F.lit(1)) == 1).alias("single"))
    placed = places.join(single, "ind").checkpoint()
    spots = placed.groupBy(*SPOT).agg(
        F.count_if("single").alias("singles"), F.count(F.lit(1)).alias("posts"), F.min("ind").alias("one"), F.max("ind").alias("another")
    )
    spots = spots.checkpoint()
    moved = placed.where("NOT single").select("ind", *SPOT)

    # Spots where only single posts are counted: all but the post itself are others.
    here = (F.col("lat") == F.col("latitude")) & (F.col("lon") == F.col("longitude"))
    elsewhere = F.min(F.when(~here, F.col("closeness")).when(F.col("posts") > 1, 0.0))
    by_spot = _near(spots.select(*SPOT, "posts"), spots.select(*SPOT, "singles"), km).groupBy(*SPOT)
    by_spot = by_spot.agg(F.sum("singles").alias("singles"), elsewhere.alias("closeness"))

    # Each spot with each post of several places near it, once; a spot's rows are already together.
    others = F.when((F.col("one") != F.col("ind")) | (F.col("another") != F.col("ind")), F.col("closeness"))
    met = _near(spots.drop("posts"), moved, km).groupBy("band", "cell", *SPOT, "ind")
    met = met.agg(F.max("singles").alias("singles"), F.min(others).alias("closeness"))
    counted = by_spot.join(met.groupBy(*SPOT).agg(F.count(F.lit(1)).alias("moved")), SPOT, "left")
    ones = placed.where("single").join(counted, SPOT).select(
        "ind", (F.col("singles") - 1 + F.coalesce("moved", F.lit(0))).alias("nearby_posts"), _km(F.col("closeness")).alias("nearest_km")
    )

    sums = met.groupBy("ind").agg(F.sum("singles").alias("singles"), F.min("closeness").alias("closeness"))
    # Two posts of several places can meet in many cells, so these pairs alone are told apart one by one.
    pairs = _near(moved.withColumnRenamed("ind", "other"), moved, km).select("ind", "other").distinct()
    several = sums.join(pairs.groupBy("ind").agg(F.count(F.lit(1)).alias("moved")), "ind").select(
        "ind", (F.col("singles") + F.col("moved") - 1).alias("nearby_posts"), _km(F.col("closeness")).alias("nearest_km")
    )
    return ones.unionByName(several)
