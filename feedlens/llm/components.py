"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.tables import stored

JOB = "components"


def _digest(links: DataFrame) -> tuple:
    return tuple(
        links.agg(
            F.count(F.lit(1)),
            F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")),
        ).first()
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours on the smallest node around it."""
    sides = links.selectExpr("high AS node", "low AS other").unionAll(links.selectExpr("low AS node", "high AS other"))
    lowest = stored(sides.groupBy("node").agg(F.min("other").alias("lowest")), JOB)
    return (
        sides.where("other > node")
        .join(lowest, "node")
        .select(F.col("other").alias("high"), F.least("node", "lowest").alias("low"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Hang every node and its smaller neighbours on the smallest of them."""
    lowest = stored(links.groupBy("high").agg(F.min("low").alias("lowest")), JOB)
    moved = links.join(lowest, "high").where("low > lowest").selectExpr("low AS high", "lowest AS low")
    return moved.unionAll(lowest.selectExpr("high", "lowest AS low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: rows (node, component_id).

    ``links`` holds node pairs in its first two columns, in any order, with
    repeats and self-links allowed; pairs with a null are ignored. Nodes that
    are linked to no other node do not appear. Alternating large and small
    stars turn every component into a star around its smallest node in a
    logarithmic number of passes. Each pass only joins stored tables, so a hub
    with very many links is split by adaptive execution.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    stars = stored(
        links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), JOB
    )
    before = _digest(stars)
    while before[0]:
        stars = stored(_small_star(stored(_large_star(stars), JOB)), JOB)
        after = _digest(stars)
        if after == before:
            break
        before = after
    members = stars.selectExpr("high AS node", "low AS component_id")
    return members.unionAll(stars.selectExpr("low AS node", "low AS component_id").distinct())
