"""Declared schemas of the three entities and of their transport tables.

One declared schema per entity serves both the batch and the streaming path,
so no job pays for a schema-inference pass. Keys are 64-bit; times travel as
``yyyy-MM-dd HH:mm:ss`` text without a zone and are read as UTC.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The exact cell text that stands for a missing value in every string column.
SENTINEL = "User Info Error"

# Wire format of times inside payloads.
WIRE_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

ENTITIES = ("pin", "geo", "user")

# Raw post fields, in payload order. The key is called ``index`` on the wire.
PIN_FIELDS = (
    "index",
    "unique_id",
    "title",
    "description",
    "poster_name",
    "follower_count",
    "tag_list",
    "is_image_or_video",
    "image_src",
    "downloaded",
    "save_location",
    "category",
)
GEO_FIELDS = ("ind", "timestamp", "latitude", "longitude", "country")
USER_FIELDS = ("ind", "first_name", "last_name", "age", "date_joined")

PIN_SCHEMA = StructType(
    [StructField("index", LongType())]
    + [StructField(n, StringType()) for n in PIN_FIELDS[1:9]]
    + [
        StructField("downloaded", LongType()),
        StructField("save_location", StringType()),
        StructField("category", StringType()),
    ]
)
GEO_SCHEMA = StructType(
    [
        StructField("ind", LongType()),
        StructField("timestamp", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("country", StringType()),
    ]
)
USER_SCHEMA = StructType(
    [
        StructField("ind", LongType()),
        StructField("first_name", StringType()),
        StructField("last_name", StringType()),
        StructField("age", LongType()),
        StructField("date_joined", StringType()),
    ]
)

ENTITY_SCHEMAS = {"pin": PIN_SCHEMA, "geo": GEO_SCHEMA, "user": USER_SCHEMA}
ENTITY_KEYS = {"pin": "index", "geo": "ind", "user": "ind"}

# Cleaned column orders.
CLEAN_PIN_COLUMNS = (
    "ind",
    "unique_id",
    "title",
    "description",
    "follower_count",
    "poster_name",
    "tag_list",
    "is_image_or_video",
    "image_src",
    "save_location",
    "category",
)
CLEAN_GEO_COLUMNS = ("ind", "country", "coordinates", "timestamp")
CLEAN_USER_COLUMNS = ("ind", "user_name", "age", "date_joined")

# Stream and topic naming of the three entities.
STREAM_NAMES = {"pin": "posts-feed", "geo": "places-feed", "user": "users-feed"}
DEFAULT_TOPIC_PREFIX = "7f3e9a"


def topic_name(entity: str, prefix: str = DEFAULT_TOPIC_PREFIX) -> str:
    """Topic that carries one entity's records, such as ``7f3e9a.pin``."""
    return f"{prefix}.{entity}"


# A record feed as landed from a keyed stream.
STREAM_RECORD_SCHEMA = StructType(
    [
        StructField("sequence_number", LongType()),
        StructField("stream", StringType()),
        StructField("shard_id", StringType()),
        StructField("partition_key", StringType()),
        StructField("arrival_time", TimestampType()),
        StructField("data", BinaryType()),
    ]
)

# Lines of landed topic files, one JSON value per line.
TOPIC_MESSAGE_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("topic_partition", IntegerType()),
        StructField("msg_offset", LongType()),
        StructField("file_name", StringType()),
        StructField("value", StringType()),
    ]
)
