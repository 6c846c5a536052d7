"""Cleaners shared by the batch and the streaming path.

Each cleaner is one ``DataFrame -> DataFrame`` projection, so Catalyst folds it
into the scan or the stream decoder and prunes every column a query does not
use. Rows are never dropped or merged: one output row per input row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

from feedlens.functions import scalars as S
from feedlens.sources.schemas import SENTINEL


def sentinel_to_null(c: Column, values: Iterable[str] = (SENTINEL,)) -> Column:
    """NULL where the whole cell equals one of ``values`` (case and spaces count)."""
    vals = list(values)
    cond = c == vals[0] if len(vals) == 1 else c.isin(*vals)
    return F.when(cond, F.lit(None)).otherwise(c)


def nullify_sentinels(df: DataFrame, values: Iterable[str] = (SENTINEL,), skip: Iterable[str] = ()) -> DataFrame:
    """Set every string cell equal to a sentinel to NULL, in every string column but ``skip``."""
    vals = tuple(values)
    skipped = set(skip)
    cols = [
        sentinel_to_null(F.col(f.name), vals).alias(f.name)
        if isinstance(f.dataType, StringType) and f.name not in skipped
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def _as_timestamp(df: DataFrame, name: str) -> Column:
    """A time column as a timestamp: text is parsed as UTC, timestamps pass through."""
    if isinstance(df.schema[name].dataType, TimestampType):
        return F.col(name)
    return S.parse_wire_timestamp(F.col(name))


def clean_pin(
    df: DataFrame, keep_downloaded: bool = False, scaled: bool = False, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Clean raw posts.

    Sentinels become NULL; ``follower_count`` becomes an int by the lenient rule
    (or a BIGINT with ``scaled=True``); ``Local save in `` is removed from
    ``save_location``; ``index`` is renamed ``ind``. ``downloaded`` is dropped
    unless ``keep_downloaded`` is set, in which case it is kept last as an int.
    ``carry`` names extra columns passed through unchanged at the end.
    """
    df = nullify_sentinels(df, skip=carry)
    fc = S.follower_count_scaled("follower_count") if scaled else S.follower_count_lenient("follower_count")
    cols = [
        F.col("index").alias("ind"),
        F.col("unique_id"),
        F.col("title"),
        F.col("description"),
        fc.alias("follower_count"),
        F.col("poster_name"),
        F.col("tag_list"),
        F.col("is_image_or_video"),
        F.col("image_src"),
        S.strip_text("save_location").alias("save_location"),
        F.col("category"),
    ]
    if keep_downloaded:
        cols.append(F.col("downloaded").try_cast("int").alias("downloaded"))
    return df.select(*cols, *carry)


def clean_geo(df: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Clean raw places: sentinels to NULL, one ``coordinates`` text, UTC ``timestamp``."""
    df = nullify_sentinels(df, skip=carry)
    return df.select(
        F.col("ind"),
        F.col("country"),
        S.coordinates("latitude", "longitude").alias("coordinates"),
        _as_timestamp(df, "timestamp").alias("timestamp"),
        *carry,
    )


def clean_user(df: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Clean raw users: sentinels to NULL, ``user_name`` from both names, UTC ``date_joined``."""
    df = nullify_sentinels(df, skip=carry)
    return df.select(
        F.col("ind"),
        S.full_name("first_name", "last_name").alias("user_name"),
        F.col("age"),
        _as_timestamp(df, "date_joined").alias("date_joined"),
        *carry,
    )


def distinct_rows(df: DataFrame, count_name: str | None = None) -> DataFrame:
    """Distinct rows over all columns, NULL equal to NULL.

    With ``count_name`` the result also says how many times each row occurred.
    The aggregation combines map-side first, so a row delivered many times is
    collapsed before any shuffle.
    """
    if count_name is None:
        return df.distinct()
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_name))
