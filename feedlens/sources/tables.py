"""Loading the feed tables from a folder of Parquet tables.

A folder holds one Parquet table per name: ``pin_posts``, ``geo_points`` and
``user_profiles`` (the raw entity feeds, integers as BIGINT and times as text,
as an inferred load of landed JSON gives them), ``stream_records`` (a keyed
stream's records) and ``topic_messages`` (lines of landed topic files).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators.cleaning import clean_geo, clean_pin, clean_user, distinct_rows

PIN_TABLE = "pin_posts"
GEO_TABLE = "geo_points"
USER_TABLE = "user_profiles"
STREAM_TABLE = "stream_records"
TOPIC_TABLE = "topic_messages"

ENTITY_TABLES = {"pin": PIN_TABLE, "geo": GEO_TABLE, "user": USER_TABLE}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one Parquet table of the folder."""
    return spark.read.parquet(table_path(root, name))


def read_stored(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan a stored table (a job's output or a stream's sink) by path and format."""
    return spark.read.format(fmt).load(path)


@dataclass
class FeedTables:
    """The raw and cleaned entity tables of one folder, built lazily.

    ``dedupe=True`` reduces each raw table to its distinct rows before cleaning,
    so a record delivered several times identically counts once.
    """

    spark: SparkSession
    root: str
    dedupe: bool = False
    _cache: dict = field(default_factory=dict, repr=False)

    def raw(self, entity: str) -> DataFrame:
        df = read_table(self.spark, self.root, ENTITY_TABLES[entity])
        return distinct_rows(df) if self.dedupe else df

    @property
    def pin_raw(self) -> DataFrame:
        return self.raw("pin")

    @property
    def geo_raw(self) -> DataFrame:
        return self.raw("geo")

    @property
    def user_raw(self) -> DataFrame:
        return self.raw("user")

    @property
    def pin(self) -> DataFrame:
        return clean_pin(self.pin_raw)

    @property
    def pin_scaled(self) -> DataFrame:
        return clean_pin(self.pin_raw, scaled=True)

    @property
    def geo(self) -> DataFrame:
        return clean_geo(self.geo_raw)

    @property
    def user(self) -> DataFrame:
        return clean_user(self.user_raw)

    @property
    def stream_records(self) -> DataFrame:
        return read_table(self.spark, self.root, STREAM_TABLE)

    @property
    def topic_messages(self) -> DataFrame:
        return read_table(self.spark, self.root, TOPIC_TABLE)
