"""Erasing people's records from everything that is stored about them.

All records with the same key belong together: a post, where it was made and who made it, in the
tables, the streams and the landed topics. A key is erased everywhere as soon as one user record says so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions import scalars as S
from feedlens.sources import payloads as P
from feedlens.sources.records import union_all
from feedlens.sources.schemas import ENTITY_KEYS, topic_name
from feedlens.sources.tables import ENTITY_TABLES, STREAM_TABLE, TOPIC_TABLE, FeedTables, table_path
from feedlens.streaming.feeds import entity_records

ADULT_AGE = 18


def underage_keys(t: FeedTables) -> DataFrame:
    """Every key with a user record under 18 in the user table, the users' stream or the users' topic."""
    users = [
        t.user_raw,
        P.decode_entity(entity_records(t.stream_records, "user"), "user"),
        P.parse_topic_lines(P.topic_lines(t.topic_messages, "user"), "user"),
    ]
    young = union_all([u.select("ind", "age") for u in users]).where((F.col("age") < ADULT_AGE) & F.col("ind").isNotNull())
    return young.select(F.col("ind").alias("record_key")).distinct()


def _payload_key(is_post: Column, text: Column) -> Column:
    """The key of a payload, NULL if it is not one JSON object or has no valid key."""
    items = S.json_objects(text, "array<struct<`index`: bigint, ind: bigint>>")
    record = F.when(S.is_one_object(items), F.get(items, F.lit(0)))
    return F.when(is_post, record["index"]).otherwise(record["ind"])


def erase_underage_users(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write a copy of each table without the records of users under 18; returns the log of what was removed.

    Payloads whose key can't be read are removed too, since nobody can tell whose they are. The
    copies lie under ``out_dir`` by the tables' own names, beside ``erasure_log``: (table_name, record_key, removed_rows).
    """
    t = FeedTables(spark, root)
    keys_path = f"{out_dir}/erased_keys"
    underage_keys(t).write.parquet(keys_path)
    erased = spark.read.parquet(keys_path)
    keyed = {table: (t.raw(e), F.col(ENTITY_KEYS[e]), False) for e, table in ENTITY_TABLES.items()}
    is_post = F.col("stream") == P.STREAM_NAMES["pin"]
    keyed[STREAM_TABLE] = (t.stream_records, _payload_key(is_post, S.payload_text("data")), True)
    keyed[TOPIC_TABLE] = (t.topic_messages, _payload_key(F.col("topic") == topic_name("pin"), F.col("value")), True)
    removed = []
    for table, (rows, key, is_payload) in keyed.items():
        named = rows.withColumn("record_key", key)
        kept = named.join(erased, "record_key", "left_anti")
        gone = named.select("record_key").join(erased, "record_key", "left_semi")
        if is_payload:
            kept = kept.where(F.col("record_key").isNotNull())
            gone = gone.unionAll(named.select("record_key").where(F.col("record_key").isNull()))
        kept.select(*rows.columns).write.parquet(table_path(out_dir, table))
        removed.append(gone.groupBy("record_key").agg(F.count(F.lit(1)).alias("removed_rows")).withColumn("table_name", F.lit(table)))
    log_path = f"{out_dir}/erasure_log"
    union_all(removed).select("table_name", "record_key", "removed_rows").write.parquet(log_path)
    return spark.read.parquet(log_path)
