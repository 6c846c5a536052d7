"""Decoding JSON payloads of stream records and landed topic lines.

Payloads are parsed with the declared entity schema: a mistyped field becomes
NULL on its own, unknown fields are ignored, and a payload that is not exactly
one JSON object gives an all-NULL row. Text fields are parsed as VARIANT first,
because ``from_json`` would turn a number or an object into text.
Jobs that must tell broken payloads apart use :func:`is_json_object`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType, VariantType

from feedlens.functions import scalars as S
from feedlens.sources.schemas import ENTITY_SCHEMAS, STREAM_NAMES, topic_name

is_json_object = S.is_json_object

# Fields that the payload overview extracts from any of the three entities.
PAYLOAD_OVERVIEW_SCHEMA = StructType(
    [
        StructField("index", LongType()),
        StructField("ind", LongType()),
        StructField("country", StringType()),
        StructField("follower_count", StringType()),
        StructField("category", StringType()),
        StructField("age", LongType()),
        StructField("timestamp", StringType()),
        StructField("date_joined", StringType()),
    ]
)


def _parsed_items(text: Column | str, schema: StructType) -> Column:
    """The text's JSON objects with the fields of ``schema``, text fields still as VARIANT."""
    fields = [StructField(f.name, VariantType() if isinstance(f.dataType, StringType) else f.dataType) for f in schema]
    return S.json_objects(text, ArrayType(StructType(fields)))


def _text_value(value: Column) -> Column:
    """The text of a VARIANT that holds a JSON string; NULL for every other kind of value."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def _typed_fields(schema: StructType, record: Column | None = None) -> list[Column]:
    """The fields of one parsed object (top-level columns without ``record``) in the types of ``schema``."""
    found = []
    for f in schema:
        value = F.col(f.name) if record is None else record[f.name]
        found.append((_text_value(value) if isinstance(f.dataType, StringType) else value).alias(f.name))
    return found


def payload_column(df: DataFrame, column: str = "data") -> Column:
    """The payload as text: bytes are read as UTF-8, text passes through."""
    if isinstance(df.schema[column].dataType, BinaryType):
        return S.payload_text(column)
    return F.col(column)


def decode_records(df: DataFrame, schema: StructType, column: str = "data", keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse each payload with ``schema`` and flatten it to top-level columns.

    ``keep`` names columns of ``df`` carried in front of the decoded fields.
    One output row per input row, broken payloads included (all NULL).
    """
    staged = df.select(*keep, _parsed_items(payload_column(df, column), schema).alias("_r"))
    record = F.when(S.is_one_object(F.col("_r")), F.get("_r", F.lit(0)))
    return staged.select(*keep, *_typed_fields(schema, record))


def decode_entity(df: DataFrame, entity: str, column: str = "data", keep: tuple[str, ...] = ()) -> DataFrame:
    """:func:`decode_records` with the declared schema of ``entity``."""
    return decode_records(df, ENTITY_SCHEMAS[entity], column, keep)


def entity_of_stream(stream: Column) -> Column:
    """Entity name (``pin``, ``geo``, ``user``) of a stream name; NULL for other streams."""
    expr = None
    for entity, name in STREAM_NAMES.items():
        expr = F.when(stream == name, F.lit(entity)) if expr is None else expr.when(stream == name, F.lit(entity))
    return expr


def decode_stream_payloads(records: DataFrame) -> DataFrame:
    """One typed overview row per stream record, whatever its entity.

    ``record_key`` is the post ``index`` or the ``ind`` of places and users;
    ``event_time`` is the place time or the user's sign-up time, read as UTC.
    Fields that do not belong to the record's entity are NULL. Nothing is
    cleaned here: sentinels stay as text.
    """
    located = records.select("sequence_number", "shard_id", entity_of_stream(F.col("stream")).alias("entity"), "data")
    staged = decode_records(located, PAYLOAD_OVERVIEW_SCHEMA, keep=("sequence_number", "shard_id", "entity"))
    is_pin, is_geo, is_user = (F.col("entity") == e for e in ("pin", "geo", "user"))
    return staged.select(
        "sequence_number",
        "shard_id",
        "entity",
        F.when(is_pin, F.col("index")).when(is_geo | is_user, F.col("ind")).alias("record_key"),
        F.when(is_geo, F.col("country")).alias("country"),
        F.when(is_pin, F.col("follower_count")).alias("follower_count"),
        F.when(is_pin, F.col("category")).alias("category"),
        F.when(is_user, F.col("age")).alias("age"),
        F.when(is_geo, S.parse_wire_timestamp(F.col("timestamp")))
        .when(is_user, S.parse_wire_timestamp(F.col("date_joined")))
        .alias("event_time"),
    )


def topic_lines(lines: DataFrame, entity: str, partitions: tuple[int, ...] | None = None, prefix: str | None = None) -> DataFrame:
    """Lines of one entity's topic, optionally only some topic partitions."""
    topic = topic_name(entity) if prefix is None else topic_name(entity, prefix)
    out = lines.where(F.col("topic") == topic)
    if partitions is not None:
        out = out.where(F.col("topic_partition").isin(*partitions))
    return out


def _objects_only(lines: DataFrame, entity: str) -> DataFrame:
    """Lines parsed once with ``entity``'s schema, keeping only those that are one JSON object.

    The filter works inside an array that ``inline`` expands: the generator
    stops the optimizer from copying the parse into a separate filter, so each
    line is parsed once.
    """
    schema = ENTITY_SCHEMAS[entity]
    parsed = F.array(_parsed_items("value", schema))
    objects = F.transform(F.filter(parsed, S.is_one_object), lambda items: F.get(items, F.lit(0)))
    return lines.select(F.inline(objects)).select(*_typed_fields(schema))


def flagged_topic_lines(lines: DataFrame, entity: str) -> DataFrame:
    """Every line with its parsed fields and ``is_object``, from one parse per line.

    Lines that are not one JSON object have NULL fields; the line's own columns
    are kept so that those lines can be quarantined with their location.
    """
    schema = ENTITY_SCHEMAS[entity]
    staged = lines.withColumn("_r", _parsed_items("value", schema))
    is_object = S.is_one_object(F.col("_r"))
    record = F.when(is_object, F.get("_r", F.lit(0)))
    return staged.select(*lines.columns, *_typed_fields(schema, record), is_object.alias("is_object"))


def parse_topic_lines(lines: DataFrame, entity: str) -> DataFrame:
    """Lines that are JSON objects, parsed with the declared schema of ``entity``."""
    return _objects_only(lines, entity)


def _value_kind(value: Column, written: Column) -> Column:
    """Kind of one JSON value: int, frac, bool, string or NULL for JSON null.

    A VARIANT drops the zeros of ``10.0``, so whether a number is whole is read
    from how it was written.
    """
    t = F.schema_of_variant(value)
    is_number = t.startswith("DECIMAL") | t.isin("BIGINT", "DOUBLE", "FLOAT")
    return (
        F.when(written.rlike(r"^[\[{]"), F.lit("string"))
        .when(t == "VOID", F.lit(None))
        .when(is_number & written.rlike("^-?[0-9]+$"), F.lit("int"))
        .when(is_number, F.lit("frac"))
        .when(t == "BOOLEAN", F.lit("bool"))
        .when(t.isNotNull(), F.lit("string"))
    )


def infer_topic_schemas(lines: DataFrame) -> DataFrame:
    """The inferred type of every top-level field of every topic, as (topic, field_name, data_type).

    Lines that are JSON objects are exploded into their fields, each with its
    typed value and its text as written; the kinds of values seen per
    (topic, field) are combined map-side. A field is BIGINT if all its values are
    integers, DOUBLE if they are numbers and one has a fraction or exponent,
    BOOLEAN if all are booleans, and STRING otherwise, including fields that
    only hold nulls.
    """
    written = S.json_objects("value", "array<map<string,string>>")
    typed = S.json_objects("value", "array<map<string,variant>>")

    def entries(items: Column) -> Column:
        return F.map_entries(F.get(items, F.lit(0)))

    # Text that is not one object has no first item, so it explodes to no rows.
    # An object that a VARIANT cannot hold (a repeated key deeper down) still names its fields.
    pairs = F.arrays_zip(
        entries(F.when(S.is_one_object(F.col("_w")), F.col("_w"))).alias("w"),
        F.coalesce(entries(F.col("_t")), F.array().cast("array<struct<key:string,value:variant>>")).alias("t"),
    )
    fields = (
        lines.select("topic", written.alias("_w"), typed.alias("_t"))
        .select("topic", F.explode(pairs).alias("_f"))
        .select(
            "topic",
            F.col("_f.w.key").alias("field_name"),
            _value_kind(F.col("_f.t.value"), F.col("_f.w.value")).alias("_kind"),
        )
    )
    kinds = fields.groupBy("topic", "field_name").agg(
        F.max(F.col("_kind") == "int").alias("_int"),
        F.max(F.col("_kind") == "frac").alias("_frac"),
        F.max(F.col("_kind") == "bool").alias("_bool"),
        F.max(F.col("_kind") == "string").alias("_str"),
    )
    def has(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(False))

    numeric = has("_int") | has("_frac")
    data_type = (
        F.when(has("_str") | (has("_bool") & numeric), F.lit("STRING"))
        .when(has("_bool"), F.lit("BOOLEAN"))
        .when(has("_frac"), F.lit("DOUBLE"))
        .when(has("_int"), F.lit("BIGINT"))
        .otherwise(F.lit("STRING"))
    )
    return kinds.select("topic", "field_name", data_type.alias("data_type"))
