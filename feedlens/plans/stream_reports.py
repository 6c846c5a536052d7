"""Batch reports over stream records and stream sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Sequence numbers are split into 16-bit digits; each window of the suffix
# minimum spans at most 65,536 units inside one parent unit.
_DIGIT = 16


def _later_min(df: DataFrame, part: list[str], unit: str, out: str) -> DataFrame:
    """Per unit, the minimum ``_m`` over later units of the same parent (NULL if none)."""
    win = Window.partitionBy(*part).orderBy(F.desc(unit)).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn(out, F.min("_m").over(win))


def next_arrival(records: DataFrame) -> DataFrame:
    """Records with ``next_arrival``: the earliest arrival among later sequence numbers of the stream.

    A running minimum from the end of each stream would put a whole stream in
    one task. Instead the sequence numbers are cut into 16-bit digits: the
    minimum over later records is the least of (a) later records in the same
    block of 65,536 numbers, (b) later blocks in the same group of 65,536
    blocks, (c) later groups in the same group of groups, and (d) later top
    units of the stream. Every window involved holds at most 65,536 units
    (times the shards sharing a sequence number), whatever the stream's size
    or skew; the unit tables are tiny next to the records.
    """
    seq = F.col("sequence_number")
    with_block = records.withColumn("_u16", F.shiftright(seq, _DIGIT))
    # Frames grow from the end of the stream, so that each row extends the minimum of the row before.
    from_end = Window.partitionBy("stream", "_u16").orderBy(F.desc("sequence_number"))
    within = from_end.rangeBetween(Window.unboundedPreceding, -1)
    with_block = with_block.withColumn("_in_block", F.min("arrival_time").over(within))

    b1 = records.groupBy("stream", F.shiftright(seq, _DIGIT).alias("_u16")).agg(F.min("arrival_time").alias("_m"))
    b1 = b1.withColumn("_u32", F.shiftright("_u16", _DIGIT))
    l1 = _later_min(b1, ["stream", "_u32"], "_u16", "_l1")
    b2 = b1.groupBy("stream", "_u32").agg(F.min("_m").alias("_m")).withColumn("_u48", F.shiftright("_u32", _DIGIT))
    l2 = _later_min(b2, ["stream", "_u48"], "_u32", "_l2").select("stream", "_u32", "_l2")
    b3 = b2.groupBy("stream", "_u48").agg(F.min("_m").alias("_m"))
    l3 = _later_min(b3, ["stream"], "_u48", "_l3").select("stream", "_u48", "_l3")
    after = (
        l1.withColumn("_u48", F.shiftright("_u32", _DIGIT))
        .join(l2, ["stream", "_u32"], "left")
        .join(l3, ["stream", "_u48"], "left")
        .select("stream", "_u16", F.least("_l1", "_l2", "_l3").alias("_after_block"))
    )
    joined = with_block.join(after, ["stream", "_u16"], "left")
    return joined.withColumn("next_arrival", F.least("_in_block", "_after_block")).drop("_u16", "_in_block", "_after_block")


def stream_late_arrivals(records: DataFrame, threshold_seconds: int = 1800) -> DataFrame:
    """Records that arrived more than ``threshold_seconds`` after some later-sent record of their stream."""
    with_next = next_arrival(records.select("stream", "shard_id", "sequence_number", "arrival_time"))
    gap = F.unix_micros("arrival_time") - F.unix_micros("next_arrival")
    return with_next.where(F.col("next_arrival").isNotNull() & (gap > F.lit(threshold_seconds * 1_000_000))).select(
        "stream",
        "shard_id",
        "sequence_number",
        "arrival_time",
        F.floor(gap / F.lit(1_000_000)).cast("long").alias("delay_seconds"),
    )


def downloaded_share_by_category(pin_rows: DataFrame) -> DataFrame:
    """Per category: posts, downloaded posts and the downloaded share among posts with a known flag."""
    known = F.count("downloaded")
    return pin_rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(F.col("downloaded") == 1, 1)).alias("downloaded_posts"),
        known.alias("_known"),
    ).select(
        "category",
        "posts",
        "downloaded_posts",
        F.when(F.col("_known") > 0, F.col("downloaded_posts") / F.col("_known")).alias("downloaded_share"),
    )
