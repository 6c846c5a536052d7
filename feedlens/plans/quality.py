"""Data-quality reports over the raw feeds.

These reports measure what the cleaners and joins silently absorb: missing-value
sentinels, unparseable times and counts, out-of-range coordinates, broken
payloads, repeated deliveries and keys that do not line up across the feeds.
All of them are single-pass aggregations or anti-joins that combine map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from feedlens.functions import scalars as S
from feedlens.operators.cleaning import sentinel_to_null
from feedlens.sources.payloads import entity_of_stream
from feedlens.sources.schemas import ENTITIES, ENTITY_SCHEMAS, SENTINEL, topic_name
from feedlens.sources.workspace import ensure_checkpoint_dir


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of a row's values, NULL told apart from every text: equal rows, equal digests."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"}), 256)


def key_coverage_summary(pin_raw: DataFrame, geo_raw: DataFrame, user_raw: DataFrame) -> DataFrame:
    """How many distinct keys appear in each combination of the three feeds.

    Keys from the three feeds are tagged, unioned and reduced per key; the
    per-key reduction combines map-side, so a key delivered millions of times
    costs one row per task before the shuffle.
    """
    tagged = (
        pin_raw.select(F.col("index").alias("k"), F.lit(1).alias("p"), F.lit(0).alias("g"), F.lit(0).alias("u"))
        .unionByName(geo_raw.select(F.col("ind").alias("k"), F.lit(0).alias("p"), F.lit(1).alias("g"), F.lit(0).alias("u")))
        .unionByName(user_raw.select(F.col("ind").alias("k"), F.lit(0).alias("p"), F.lit(0).alias("g"), F.lit(1).alias("u")))
        .where(F.col("k").isNotNull())
    )
    per_key = tagged.groupBy("k").agg(F.max("p").alias("p"), F.max("g").alias("g"), F.max("u").alias("u"))
    return per_key.groupBy(
        (F.col("p") == 1).alias("in_pin"), (F.col("g") == 1).alias("in_geo"), (F.col("u") == 1).alias("in_user")
    ).agg(F.count(F.lit(1)).alias("keys"))


def posts_without_geo(pin_raw: DataFrame, geo_raw: DataFrame) -> DataFrame:
    """Post keys that no place row carries, with their delivery count and a poster name."""
    per_key = pin_raw.groupBy(F.col("index").alias("ind")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.max(sentinel_to_null(F.col("poster_name"))).alias("poster_name"),
    )
    return per_key.join(geo_raw.select("ind").distinct(), "ind", "left_anti")


def sentinel_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Per string column: rows, sentinel cells, NULL cells and empty or all-space cells.

    One aggregation pass over the table computes every column's counts; the
    result is then unpivoted to one row per column.
    """
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for n in names:
        c = F.col(n)
        aggs += [
            F.count(F.when(c == SENTINEL, 1)).alias(f"{n}__s"),
            F.count(F.when(c.isNull(), 1)).alias(f"{n}__n"),
            F.count(F.when(F.trim(c) == "", 1)).alias(f"{n}__e"),
        ]
    wide = df.agg(*aggs)
    stacked = ", ".join(f"'{n}', `{n}__s`, `{n}__n`, `{n}__e`" for n in names)
    return wide.selectExpr(
        f"stack({len(names)}, {stacked}) AS (column_name, sentinel_cells, null_cells, empty_cells)", "_rows"
    ).select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("_rows").cast("long").alias("rows"),
        F.col("sentinel_cells").cast("long").alias("sentinel_cells"),
        F.col("null_cells").cast("long").alias("null_cells"),
        F.col("empty_cells").cast("long").alias("empty_cells"),
    )


def sentinel_counts_by_column(pin_raw: DataFrame, geo_raw: DataFrame, user_raw: DataFrame) -> DataFrame:
    """:func:`sentinel_counts` of the three raw feeds together."""
    return (
        sentinel_counts(pin_raw, "pin_posts")
        .unionByName(sentinel_counts(geo_raw, "geo_points"))
        .unionByName(sentinel_counts(user_raw, "user_profiles"))
    )


def unparseable_timestamps(geo_raw: DataFrame, user_raw: DataFrame) -> DataFrame:
    """Place and user rows whose time text is present, not the sentinel, and not a valid time."""

    def bad(df: DataFrame, col: str, table: str) -> DataFrame:
        raw = F.col(col)
        return df.where(raw.isNotNull() & (raw != SENTINEL) & S.parse_wire_timestamp(raw).isNull()).select(
            F.lit(table).alias("table_name"), F.col("ind"), raw.alias("raw_value")
        )

    rows = bad(geo_raw, "timestamp", "geo_points").unionByName(bad(user_raw, "date_joined", "user_profiles"))
    return rows.groupBy("table_name", "ind", "raw_value").agg(F.count(F.lit(1)).alias("rows"))


def follower_count_unparsed(pin_raw: DataFrame) -> DataFrame:
    """Distinct follower-count texts the lenient rule turns into NULL, with counts and scaled values."""
    raw = F.col("follower_count")
    rejected = pin_raw.where(raw.isNotNull() & (raw != SENTINEL) & S.follower_count_lenient(raw).isNull())
    return rejected.groupBy(raw.alias("raw_value")).agg(F.count(F.lit(1)).alias("rows")).select(
        "raw_value", "rows", S.follower_count_scaled("raw_value").alias("scaled")
    )


def follower_count_scaled(pin_raw: DataFrame) -> DataFrame:
    """Each post's follower count under the scaled rule next to the lenient one."""
    raw = sentinel_to_null(F.col("follower_count"))
    return pin_raw.select(
        F.col("index").alias("ind"),
        F.col("follower_count").alias("raw"),
        S.follower_count_scaled(raw).alias("scaled"),
        S.follower_count_lenient(raw).alias("lenient"),
    )


def coordinates_out_of_range(geo_raw: DataFrame) -> DataFrame:
    """Place rows with a latitude outside [-90, 90] or a longitude outside [-180, 180]."""
    lat, lon = F.col("latitude"), F.col("longitude")
    bad = (lat.isNotNull() & ~lat.between(-90.0, 90.0)) | (lon.isNotNull() & ~lon.between(-180.0, 180.0))
    return geo_raw.where(bad).select("ind", "latitude", "longitude", sentinel_to_null(F.col("country")).alias("country"))


def malformed_payloads(stream_records: DataFrame, topic_messages: DataFrame) -> DataFrame:
    """Stream records and landed lines whose payload is not one JSON object."""
    stream_text = S.payload_text("data")
    from_stream = stream_records.where(~S.is_json_object(stream_text)).select(
        F.lit("stream").alias("source"),
        F.col("stream").alias("channel"),
        F.col("shard_id").alias("section"),
        F.col("sequence_number").alias("position"),
        stream_text.alias("raw_text"),
    )
    from_topic = topic_messages.where(~S.is_json_object(F.col("value"))).select(
        F.lit("topic").alias("source"),
        F.col("topic").alias("channel"),
        F.col("topic_partition").cast("string").alias("section"),
        F.col("msg_offset").alias("position"),
        F.col("value").alias("raw_text"),
    )
    return from_stream.unionByName(from_topic)


def duplicate_key_report(pin_raw: DataFrame, geo_raw: DataFrame, user_raw: DataFrame) -> DataFrame:
    """Keys delivered more than once per entity, with copies and distinct full-row variants.

    Each row is reduced to a SHA-256 digest of all its columns, so the shuffle
    carries 32 bytes per row instead of the row's text. Rows are first counted
    per (key, digest) map-side, then summed per key, so a hot key never
    gathers its raw rows in one task.
    """

    def report(df: DataFrame, key: str, entity: str) -> DataFrame:
        variants = df.groupBy(F.col(key), row_digest(df).alias("_row")).agg(F.count(F.lit(1)).alias("_copies"))
        per_key = variants.groupBy(F.col(key).alias("record_key")).agg(
            F.sum("_copies").cast("long").alias("copies"), F.count(F.lit(1)).alias("variants")
        )
        return per_key.where(F.col("copies") >= 2).select(
            F.lit(entity).alias("entity"), "record_key", "copies", "variants"
        )

    return (
        report(pin_raw, "index", "pin")
        .unionByName(report(geo_raw, "ind", "geo"))
        .unionByName(report(user_raw, "ind", "user"))
    )


def stream_redelivery_report(stream_records: DataFrame) -> DataFrame:
    """Per stream: records, distinct payloads, redeliveries and malformed payloads.

    Payloads are compared by their SHA-256 digest, so the shuffle carries the
    digest and a validity flag rather than the payload bytes.
    """
    per_payload = (
        stream_records.select("stream", F.sha2("data", 256).alias("_digest"), (~S.is_json_object(S.payload_text("data"))).alias("_bad"))
        .groupBy("stream", "_digest")
        .agg(F.count(F.lit(1)).alias("_n"), F.max("_bad").alias("_bad"))
    )
    return per_payload.groupBy("stream").agg(
        F.sum("_n").cast("long").alias("records"),
        F.count(F.lit(1)).alias("distinct_payloads"),
        (F.sum("_n") - F.count(F.lit(1))).cast("long").alias("redeliveries"),
        F.sum(F.when(F.col("_bad"), F.col("_n")).otherwise(F.lit(0))).cast("long").alias("malformed"),
    )


def poster_post_counts(pin: DataFrame) -> DataFrame:
    """Per cleaned poster name: deliveries, distinct post keys and the highest follower count."""
    return pin.groupBy("poster_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("ind").alias("distinct_posts"),
        F.max("follower_count").alias("max_follower_count"),
    )


def approx_follower_quantiles_by_category(pin: DataFrame, accuracy: int = 10000) -> DataFrame:
    """10th, 50th and 90th percentile follower counts per category from a mergeable sketch."""
    q = F.percentile_approx("follower_count", [0.1, 0.5, 0.9], accuracy)
    return pin.groupBy("category").agg(q.alias("_q")).select(
        "category", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90")
    )


def payload_field_audit(records: DataFrame, lines: DataFrame) -> DataFrame:
    """How often each field of each feed is absent, null or of another type than declared, and which are unknown.

    Typed decoding turns such values into NULL or drops them, so this looks at the payloads
    as written. One row per channel, entity and field that is declared or found; payloads that
    are not JSON objects are ignored.
    """
    ensure_checkpoint_dir(records.sparkSession)
    entity_of_topic = F.coalesce(*(F.when(F.col("topic") == topic_name(e), e) for e in ENTITIES))
    payloads = records.select(
        F.lit("stream").alias("channel"), entity_of_stream(F.col("stream")).alias("entity"), S.payload_text("data").alias("text")
    ).unionAll(lines.select(F.lit("topic"), entity_of_topic, "value"))
    written, typed = (S.json_objects("text", f"array<map<string,{kind}>>").alias(kind) for kind in ("string", "variant"))
    objects = payloads.where("entity IS NOT NULL").select("channel", "entity", written, typed).where(S.is_one_object(F.col("string")))
    as_text, as_value = (F.get(kind, F.lit(0)) for kind in ("string", "variant"))
    fields = F.transform(
        # The entry without a name counts the payload itself.
        F.concat(F.array(F.lit(None).cast("string")), F.array_distinct(F.map_keys(as_text))),
        lambda name: F.struct(
            name.alias("field_name"),
            F.when(name.isNotNull(), as_text[name]).alias("text"),
            F.schema_of_variant(F.when(name.isNotNull(), as_value[name])).alias("type"),
        ),
    )
    number = F.col("type").rlike("^(DECIMAL|BIGINT|DOUBLE|FLOAT)")
    whole = number & F.col("text").rlike("^-?[0-9]+$") & F.col("text").try_cast("bigint").isNotNull()
    right = {"bigint": whole, "double": number, "string": F.col("type") == "STRING"}
    key = ["channel", "entity", "field_name"]
    counts = (
        objects.select("channel", "entity", F.inline(fields))
        .groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("present"),
            F.count_if(F.col("text").isNull()).alias("nulls"),
            *(F.count_if(c).alias(name) for name, c in right.items()),
        )
        .checkpoint()
    )
    payloads = counts.where("field_name IS NULL").selectExpr("channel", "entity", "present AS payloads")
    declared = records.sparkSession.createDataFrame(
        [(e, f.name, f.dataType.simpleString()) for e in ENTITIES for f in ENTITY_SCHEMAS[e]], "entity string, field_name string, kind string"
    )
    all_fields = (
        payloads.join(declared, "entity").select(*key).unionAll(counts.where("field_name IS NOT NULL").select(*key)).distinct()
    )
    present, nulls = (F.coalesce(c, F.lit(0)) for c in ("present", "nulls"))
    as_declared = F.coalesce(*(F.when(F.col("kind") == name, F.col(name)) for name in right), F.lit(0))
    return (
        all_fields.join(counts, key, "left")
        .join(declared, ["entity", "field_name"], "left")
        .join(payloads, ["channel", "entity"])
        .select(
            *key,
            F.col("kind").isNotNull().alias("declared"),
            present.alias("present"),
            (F.col("payloads") - present).alias("absent"),
            nulls.alias("nulls"),
            F.when(F.col("kind").isNotNull(), present - nulls - as_declared).otherwise(0).cast("long").alias("mistyped"),
        )
    )
