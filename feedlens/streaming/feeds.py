"""Stateless stream ingestion: decode, clean and append each entity's feed.

A record feed is any streaming DataFrame with the columns of
:data:`feedlens.sources.schemas.STREAM_RECORD_SCHEMA`; here it is read from
Parquet files with the file stream source, and a Kafka or Kinesis source with
the same columns plugs in through ``fmt`` and ``options``. Each sink has its
own checkpoint folder, never shared, so each query resumes from its own
offsets: a stopped and restarted query neither loses nor repeats records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.operators.cleaning import clean_geo, clean_pin, clean_user
from feedlens.sources.payloads import decode_entity
from feedlens.sources.schemas import ENTITIES, STREAM_NAMES, STREAM_RECORD_SCHEMA


def stateful_session(spark: SparkSession, partitions: int | None = None) -> SparkSession:
    """A session on the same cluster for starting a stateful streaming query.

    A stateful query (deduplication, stream-stream join) keeps its state in as
    many partitions as ``spark.sql.shuffle.partitions`` says when it first
    starts, for the life of its checkpoint, and adaptive execution cannot
    coalesce them. The derived session copies the caller's SQL settings and
    sets that count to ``partitions`` if given, leaving the caller's session
    untouched.
    """
    derived = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key.startswith("spark.sql.") and derived.conf.isModifiable(key):
            derived.conf.set(key, value)
    if partitions:
        derived.conf.set("spark.sql.shuffle.partitions", str(partitions))
    return derived


def read_record_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    schema=STREAM_RECORD_SCHEMA,
) -> DataFrame:
    """Open a record feed from its earliest record.

    File sources need a declared schema and pick up files in arrival order;
    ``options`` such as ``maxFilesPerTrigger`` bound a micro-batch.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if fmt in ("parquet", "json", "orc", "csv", "text"):
        reader = reader.schema(schema)
    return reader.load(path)


def entity_records(records: DataFrame, entity: str) -> DataFrame:
    """Records of one entity's stream."""
    return records.where(F.col("stream") == STREAM_NAMES[entity])


def cleaned_feed(records: DataFrame, entity: str, keep: tuple[str, ...] = (), keep_downloaded: bool = True) -> DataFrame:
    """Decode and clean one entity's records; one row per record, broken payloads all NULL.

    ``keep`` carries record columns (such as ``sequence_number``) after the
    cleaned columns. Posts keep ``downloaded`` last unless told otherwise.
    """
    decoded = decode_entity(entity_records(records, entity), entity, "data", keep=keep)
    if entity == "pin":
        return clean_pin(decoded, keep_downloaded=keep_downloaded, carry=keep)
    if entity == "geo":
        return clean_geo(decoded, carry=keep)
    return clean_user(decoded, carry=keep)


def append_stream(
    df: DataFrame,
    checkpoint: str,
    path: str | None = None,
    table: str | None = None,
    fmt: str = "parquet",
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append a stream to a table (by catalog name) or a folder, under its own checkpoint.

    ``available_now`` processes everything present and stops; without it the
    query runs with the default trigger until stopped.
    """
    writer = df.writeStream.outputMode("append").format(fmt).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    if table is not None:
        return writer.toTable(table)
    return writer.start(path)


def ingest(
    records: DataFrame, entity: str, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Decode, clean and append one entity's feed to its sink folder."""
    return append_stream(cleaned_feed(records, entity), checkpoint, path=sink, available_now=available_now)


def ingest_all(
    spark: SparkSession,
    source: str,
    sink_root: str,
    checkpoint_root: str,
    available_now: bool = True,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> dict[str, StreamingQuery]:
    """Run the three entity ingests side by side, each with its own source, sink and checkpoint."""
    queries = {}
    for entity in ENTITIES:
        records = read_record_stream(spark, source, fmt, options)
        queries[entity] = ingest(
            records, entity, f"{sink_root}/{entity}", f"{checkpoint_root}/{entity}", available_now=available_now
        )
    return queries


def await_all(queries: dict[str, StreamingQuery] | list[StreamingQuery]) -> None:
    """Wait for every query to finish, raising the first failure."""
    for q in queries.values() if isinstance(queries, dict) else queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
