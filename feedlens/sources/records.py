"""Producing records from source tables, landing them as topic files, reading them back.

A source row becomes one flat JSON object holding every column under its own
name, NULLs written as JSON null and times kept as the text they are. Rows go
to their entity's topic (a folder of JSON-lines files per topic partition) or
to its keyed stream (payload bytes plus a partition key). Rows of one key
always land in the same topic partition, so per-key order is kept downstream.

Extraction from a relational source is a partitioned JDBC scan: executors read
disjoint key ranges in parallel instead of one row per request.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.sources.schemas import ENTITY_KEYS, STREAM_NAMES, topic_name

DEFAULT_TOPIC_PARTITIONS = 3

#: End of a landed record whose text may hold line ends of its own: a record separator and a line end.
RECORD_END = "\x1e\n"


def encode_json(df: DataFrame, fields: list[str] | None = None) -> Column:
    """The row's fields as one JSON object, NULL fields written as JSON null."""
    names = fields if fields is not None else df.columns
    return F.to_json(F.struct(*[F.col(n) for n in names]), {"ignoreNullFields": "false"})


def partition_for_key(key: Column, partitions: int = DEFAULT_TOPIC_PARTITIONS) -> Column:
    """Topic partition of a key: a stable hash of its decimal text, modulo ``partitions``."""
    return F.pmod(F.xxhash64(key.cast("string")), F.lit(partitions)).cast("int")


def to_topic_records(
    df: DataFrame, entity: str, prefix: str | None = None, partitions: int = DEFAULT_TOPIC_PARTITIONS
) -> DataFrame:
    """Rows of one entity's source table as ``(topic, topic_partition, value)`` records."""
    topic = topic_name(entity) if prefix is None else topic_name(entity, prefix)
    return df.select(
        F.lit(topic).alias("topic"),
        partition_for_key(F.col(ENTITY_KEYS[entity]), partitions).alias("topic_partition"),
        encode_json(df).alias("value"),
    )


def to_keyed_records(df: DataFrame, entity: str, key: Column | None = None) -> DataFrame:
    """Rows of one entity's source table as ``(stream, partition_key, data)`` stream records.

    The partition key is the decimal text of the row's key unless ``key`` is
    given; ``data`` is the UTF-8 bytes of the JSON payload.
    """
    k = F.col(ENTITY_KEYS[entity]).cast("string") if key is None else key
    return df.select(
        F.lit(STREAM_NAMES[entity]).alias("stream"),
        k.alias("partition_key"),
        F.encode(encode_json(df), "UTF-8").alias("data"),
    )


def topic_dir(root: str, topic: str) -> str:
    """Folder of one topic's landed files below ``root``."""
    return f"{root.rstrip('/')}/topics/{topic}"


def land_topics(records: DataFrame, root: str, topics: list[str]) -> None:
    """Append records as JSON lines under ``root/topics/<topic>/partition=<n>/``.

    One write per topic; each write is partitioned by topic partition, so the
    executors write their files in parallel and a topic's partitions never mix.
    """
    for topic in topics:
        (
            records.where(F.col("topic") == topic)
            .select("value", F.col("topic_partition").alias("partition"))
            .write.mode("append")
            .partitionBy("partition")
            .text(topic_dir(root, topic))
        )


def read_topic(
    spark: SparkSession, root: str, topic: str, partitions: list[int] | None = None, line_end: str = "\n"
) -> DataFrame:
    """Landed lines of one topic as ``(topic, topic_partition, file_name, value)``.

    ``line_end`` is what ends a record: a line end after batch landing, :data:`RECORD_END`
    where a stream has landed payloads as they came.

    Partition folders are discovered, and a ``partitions`` selection is a
    filter on the partition column that prunes whole folders before any file
    is opened.
    """
    lines = spark.read.text(topic_dir(root, topic), lineSep=line_end)
    if "partition" not in lines.columns:  # a topic without lines has no partition folders
        lines = lines.withColumn("partition", F.lit(None).cast("int"))
    if partitions is not None:
        lines = lines.where(F.col("partition").isin(*partitions))
    return lines.select(
        F.lit(topic).alias("topic"),
        F.col("partition").cast("int").alias("topic_partition"),
        F.input_file_name().alias("file_name"),
        F.col("value"),
    )


def landed_lines(spark: SparkSession, root: str, topics: list[str], partitions: list[int] | None = None) -> DataFrame:
    """Landed lines of several topics as one table of ``(topic, topic_partition, file_name, value)``."""
    return union_all([read_topic(spark, root, t, partitions) for t in topics])


def read_json(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """JSON-lines files with a declared schema, or an inferred one when none is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Extract a relational table in parallel: ``num_partitions`` range scans on ``partition_column``.

    Rows outside the bounds are still read (by the first and last ranges); the
    bounds only decide the split.
    """
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Union of DataFrames with the same columns, matched by name."""
    return reduce(lambda a, b: a.unionByName(b), frames)
