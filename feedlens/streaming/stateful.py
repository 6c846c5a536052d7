"""Streaming jobs that keep state across micro-batches.

* :func:`start_replay_dedup` drops repeated deliveries of identical payloads
  with Structured Streaming's deduplication state, so only first copies reach
  the sink, and logs every delivery so copies and first positions can be
  reported whatever the arrival order.
* :func:`pin_geo_join` is a stream-stream inner join: each side's rows wait in
  the join state until their partners arrive, so matches are found whichever
  feed delivers first.
* The merge jobs (:func:`start_upsert_posts`, :func:`start_poster_latest`,
  :func:`start_category_counts`, :func:`start_records_per_hour`) reduce each
  micro-batch per key and append it to a keyed table (see
  :mod:`feedlens.streaming.keyed_tables`); readers merge the batches per key.
* :func:`start_land_to_topics` writes payloads as topic files through the file
  sink, whose commit log makes each landed line appear exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import TimestampType

from feedlens.functions import scalars as S
from feedlens.sources.schemas import CLEAN_PIN_COLUMNS, STREAM_NAMES, topic_name
from feedlens.sources.records import RECORD_END, partition_for_key
from feedlens.streaming import keyed_tables as L
from feedlens.streaming.feeds import cleaned_feed


def _start(df: DataFrame, checkpoint: str, available_now: bool, mode: str = "append") -> DataStreamWriter:
    """A stream writer with its own checkpoint, processing what is present and stopping if asked."""
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if available_now else w


# Replay deduplication ---------------------------------------------------------------


def payload_key(records: DataFrame) -> DataFrame:
    """Records with ``digest``: SHA-256 of the payload bytes, the identity of a delivery."""
    return records.withColumn("digest", F.sha2(F.col("data"), 256))


def record_key(stream: Column, text: Column) -> Column:
    """The payload's key: ``index`` on the posts feed, ``ind`` on the others; NULL if unreadable."""
    items = S.json_objects(text, "array<struct<`index`: bigint, ind: bigint>>")
    parsed = F.when(S.is_one_object(items), F.get(items, F.lit(0)))
    return F.when(stream == STREAM_NAMES["pin"], parsed["index"]).otherwise(parsed["ind"])


def start_replay_dedup(
    records: DataFrame,
    deliveries: DataFrame,
    first_copies_path: str,
    deliveries_path: str,
    checkpoint_root: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the deduplicating sink and the delivery log.

    ``records`` and ``deliveries`` are two streaming reads of the same feed.
    The first query keeps one state entry per (stream, digest) and appends a
    payload only the first time it is seen; the second appends one small row
    (stream, digest, sequence number, shard) per delivery.

    The dedup state keeps every digest, so a copy arriving at any delay is
    caught; the RocksDB state store holds it off the heap.
    """
    unique = payload_key(records).dropDuplicates(["stream", "digest"])
    firsts = (
        unique
        .select(
            "stream",
            "digest",
            record_key(F.col("stream"), S.payload_text("data")).alias("record_key"),
            "data",
        )
    )
    log = payload_key(deliveries).select("stream", "digest", "sequence_number", "shard_id")
    q1 = _start(firsts, f"{checkpoint_root}/first_copies", available_now).format("parquet").start(first_copies_path)
    q2 = _start(log, f"{checkpoint_root}/deliveries", available_now).format("parquet").start(deliveries_path)
    return [q1, q2]


def replay_report(spark: SparkSession, first_copies_path: str, deliveries_path: str) -> DataFrame:
    """Per distinct (stream, payload): first sequence number and shard, copies and record key."""
    firsts = spark.read.parquet(first_copies_path).select("stream", "digest", "record_key")
    per_payload = spark.read.parquet(deliveries_path).groupBy("stream", "digest").agg(
        F.min(F.struct("sequence_number", "shard_id")).alias("_first"), F.count(F.lit(1)).alias("copies")
    )
    return per_payload.join(firsts, ["stream", "digest"], "left").select(
        "stream",
        F.col("_first.shard_id").alias("first_shard_id"),
        F.col("_first.sequence_number").alias("first_sequence_number"),
        "record_key",
        "copies",
    )


# Stream-stream join ----------------------------------------------------------------------


def pin_geo_join(pin_records: DataFrame, geo_records: DataFrame) -> DataFrame:
    """Streaming inner join of cleaned posts with cleaned places on ``ind``, bag semantics.

    Both sides stay in the join state for good, so a partner arriving at any
    delay still matches; the state grows with the number of records.
    """
    pins = cleaned_feed(pin_records, "pin", keep_downloaded=False)
    return pins.join(cleaned_feed(geo_records, "geo"), "ind", "inner")


def start_pin_geo_join(
    pin_records: DataFrame,
    geo_records: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append the streaming post/place join to a sink folder."""
    joined = pin_geo_join(pin_records, geo_records)
    return _start(joined, checkpoint, available_now).format("parquet").start(sink)


def category_counts_of(root: str) -> L.KeyedTable:
    """Per (country, category) post counts, kept as partial counts per batch."""
    return L.KeyedTable(
        root,
        "country string, category string, category_count long",
        ["country", "category"],
        lambda df: L.summed_per_key(df, ["country", "category"], {"category_count": "category_count"}),
    )


def start_category_counts(
    joined: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep per (country, category) post counts of a streaming join up to date after every micro-batch."""

    def partial(batch: DataFrame) -> DataFrame:
        return batch.groupBy("country", "category").agg(F.count("category").alias("category_count"))

    table = category_counts_of(table_path)
    return _start(joined, checkpoint, available_now).foreachBatch(table.writer(joined.sparkSession, partial)).start()


def category_counts_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current per (country, category) counts: the sum of every batch's partial counts."""
    return category_counts_of(table_path).read(spark)


# Per-hour arrival counts ------------------------------------------------------------------


def records_per_hour_of(root: str) -> L.KeyedTable:
    """Records and malformed records per (stream, arrival hour), kept as partial counts per batch."""
    keys = ["stream", "window_start", "window_end"]
    return L.KeyedTable(
        root,
        "stream string, window_start timestamp, window_end timestamp, records long, malformed long",
        keys,
        lambda df: L.summed_per_key(df, keys, {"records": "records", "malformed": "malformed"}),
    )


def start_records_per_hour(
    records: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Count records and undecodable records per feed and arrival hour, batch by batch.

    Counts are additive, so no record is ever dropped as late: a record for an
    old hour adds to that hour's total in the batch it arrives in.
    """

    def partial(batch: DataFrame) -> DataFrame:
        bad = ~S.is_json_object(S.payload_text("data"))
        return batch.groupBy("stream", F.window("arrival_time", "1 hour").alias("w")).agg(
            F.count(F.lit(1)).alias("records"), F.count(F.when(bad, 1)).alias("malformed")
        ).select("stream", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "records", "malformed")

    table = records_per_hour_of(table_path)
    return _start(records, checkpoint, available_now).foreachBatch(table.writer(records.sparkSession, partial)).start()


def records_per_hour_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current per (stream, hour) counts."""
    return records_per_hour_of(table_path).read(spark)


# Keyed upserts ------------------------------------------------------------------------------

UPSERT_COLUMNS = (*CLEAN_PIN_COLUMNS, "downloaded", "sequence_number")
UPSERT_LOG_SCHEMA = (
    "ind bigint, unique_id string, title string, description string, follower_count int, poster_name string, "
    "tag_list string, is_image_or_video string, image_src string, save_location string, category string, "
    "downloaded int, sequence_number bigint, shard_id string"
)


def current_posts_of(root: str) -> L.KeyedTable:
    """The keyed post table: per key the row with the largest (sequence number, shard)."""
    columns = [*UPSERT_COLUMNS[1:], "shard_id"]
    return L.KeyedTable(
        root,
        UPSERT_LOG_SCHEMA,
        ["ind"],
        lambda df: L.latest_per_key(df, ["ind"], ["sequence_number", "shard_id"], columns),
    )


def start_upsert_posts(
    records: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Merge each micro-batch of the posts feed into a table with one current row per post key.

    The current row of a key is the one with the largest (sequence number,
    shard); records without a key are not merged.
    """
    posts = cleaned_feed(records, "pin", keep=("sequence_number", "shard_id"))

    table = current_posts_of(table_path)

    def partial(batch: DataFrame) -> DataFrame:
        return table.reduce(batch.where(F.col("ind").isNotNull()))

    return _start(posts, checkpoint, available_now).foreachBatch(table.writer(posts.sparkSession, partial)).start()


def upserted_posts_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The keyed post table: per key, the row with the largest (sequence number, shard)."""
    return current_posts_of(table_path).read(spark).select(*UPSERT_COLUMNS)


def _latest_poster_rows(df: DataFrame, posts: Column) -> DataFrame:
    newest = F.max_by(F.struct("follower_count", "sequence_number", "shard_id"), F.struct("sequence_number", "shard_id"))
    return df.groupBy("poster_name").agg(newest.alias("_l"), posts.cast("long").alias("posts")).select(
        "poster_name", "_l.follower_count", "_l.sequence_number", "_l.shard_id", "posts"
    )


def latest_posters_of(root: str) -> L.KeyedTable:
    """Per poster: the newest follower count, its position, and the number of counted posts."""
    return L.KeyedTable(
        root,
        "poster_name string, follower_count int, sequence_number long, shard_id string, posts long",
        ["poster_name"],
        lambda df: _latest_poster_rows(df, F.sum("posts")),
    )


def start_poster_latest(
    records: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep each poster's latest follower count and post count, merged per micro-batch."""
    posts = cleaned_feed(records, "pin", keep=("sequence_number", "shard_id"))

    def partial(batch: DataFrame) -> DataFrame:
        counted = batch.where(F.col("poster_name").isNotNull() & F.col("follower_count").isNotNull())
        return _latest_poster_rows(counted, F.count(F.lit(1)))

    table = latest_posters_of(table_path)
    return _start(posts, checkpoint, available_now).foreachBatch(table.writer(posts.sparkSession, partial)).start()


def poster_latest_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The keyed poster table."""
    return latest_posters_of(table_path).read(spark).drop("shard_id")


# Landing to topic files -----------------------------------------------------------------


def start_land_to_topics(
    spark_records: dict[str, DataFrame], root: str, checkpoint_root: str, partitions: int = 3, available_now: bool = True
) -> list[StreamingQuery]:
    """Land each record's payload as a JSON line under ``root/topics/<topic>/partition=<n>/``.

    ``spark_records`` maps each entity to its own streaming read of the feed.
    One file-sink query per topic; the partition comes from the record's
    partition key, so a key's records stay in one partition. Payloads stay as they
    are, line ends included: each record ends with :data:`~feedlens.sources.records.RECORD_END`.
    """
    queries = []
    for entity, records in spark_records.items():
        topic = topic_name(entity)
        lines = records.where(F.col("stream") == STREAM_NAMES[entity]).select(
            S.payload_text("data").alias("value"),
            partition_for_key(F.col("partition_key"), partitions).alias("partition"),
        )
        q = (
            _start(lines, f"{checkpoint_root}/{entity}", available_now)
            .format("text")
            .option("lineSep", RECORD_END)
            .partitionBy("partition")
            .start(f"{root.rstrip('/')}/topics/{topic}")
        )
        queries.append(q)
    return queries


# Cleaned records for other consumers ------------------------------------------------------


def start_publish_cleaned(
    records: DataFrame, entity: str, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append one entity's cleaned records as JSON objects, with times as UTC text.

    ``kind=published`` holds the objects and ``kind=rejected`` the positions of
    payloads that are not JSON objects. The sink's commit log makes each record
    appear once, restarts included.
    """
    position = ("stream", "shard_id", "sequence_number")
    flagged = records.withColumn("is_object", S.is_json_object(S.payload_text("data")))
    cleaned = cleaned_feed(flagged, entity, keep=(*position, "is_object"))
    fields, event_time = [], F.lit(None).cast("string")
    for f in cleaned.schema:
        if f.name in (*position, "is_object"):
            continue
        if isinstance(f.dataType, TimestampType):
            event_time = S.format_wire_timestamp(f.name)
            fields.append(event_time.alias(f.name))
        else:
            fields.append(F.col(f.name))
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    rows = cleaned.select(
        *position,
        event_time.alias("event_time"),
        F.when(F.col("is_object"), value).alias("value"),
        F.when(F.col("is_object"), "published").otherwise("rejected").alias("kind"),
    )
    return _start(rows, checkpoint, available_now).format("parquet").partitionBy("kind").start(sink)


# Hourly category counts --------------------------------------------------------------------


def category_hours_of(root: str) -> L.KeyedTable:
    """Posts per (arrival hour, category), kept as partial counts per batch."""
    keys = ["window_start", "window_end", "category"]
    return L.KeyedTable(
        root,
        "window_start timestamp, window_end timestamp, category string, category_count long",
        keys,
        lambda df: L.summed_per_key(df, keys, {"category_count": "category_count"}),
    )


def start_category_hours(
    records: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Count posts per category and arrival hour, updating the stored counts after every micro-batch.

    Counts add up, so the stream keeps no state for any hour, open or closed,
    and a record that arrives long after its hour still joins that hour's count.
    """
    posts = cleaned_feed(records, "pin", keep=("arrival_time",))

    def partial(batch: DataFrame) -> DataFrame:
        hours = batch.groupBy(F.window("arrival_time", "1 hour").alias("w"), "category")
        return hours.agg(F.count("category").alias("category_count")).select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "category", "category_count"
        )

    table = category_hours_of(table_path)
    return _start(posts, checkpoint, available_now).foreachBatch(table.writer(posts.sparkSession, partial)).start()


def category_hours_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current counts per (hour, category)."""
    return category_hours_of(table_path).read(spark)
