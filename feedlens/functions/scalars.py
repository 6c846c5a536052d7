"""Column expressions used by the cleaners, reports and queries.

Every function returns a Spark ``Column`` built from built-in expressions, so the
work stays inside whole-stage code generation. All of them behave the same with
ANSI mode on or off: parsing never throws, it yields NULL.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from feedlens.sources.schemas import WIRE_TIMESTAMP_FORMAT

# Whole-number part of a signed decimal text: group 1 is what the lenient rule keeps.
LENIENT_INT_PATTERN = r"^([+-]?[0-9]+)([.][0-9]*)?\z"

# Unsigned decimal with an optional k/K (thousands) or m/M (millions) suffix:
# group 1 is the whole part, group 2 the fraction digits, group 3 the suffix.
SCALED_COUNT_PATTERN = r"^([0-9]+)(?:[.]([0-9]+))?([kKmM]?)\z"

# Text removed from save locations.
SAVE_LOCATION_PREFIX = "Local save in "

# Age bands (inclusive bounds) and the label of every other age, NULL included.
AGE_BANDS = (("18-24", 18, 24), ("25-35", 25, 35), ("36-50", 36, 50))
AGE_OTHERWISE = "50+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def expand_thousands(c: Column | str) -> Column:
    """Replace every lower-case ``k`` with ``000`` (``25k`` -> ``25000``)."""
    return F.regexp_replace(_col(c), "k", "000")


def lenient_int(c: Column | str) -> Column:
    """Text to a 32-bit int the lenient way: trim spaces, keep the whole-number part.

    ``' 7 '`` gives 7, ``1.5`` gives 1; anything else, or a value outside the
    32-bit range, gives NULL.
    """
    whole = F.regexp_extract(F.trim(_col(c)), LENIENT_INT_PATTERN, 1)
    return whole.try_cast("int")


def follower_count_lenient(c: Column | str) -> Column:
    """The cleaned follower count: ``k`` expanded to ``000``, then :func:`lenient_int`.

    ``25k`` gives 25000, ``1.5k`` gives 1 (the text ``1.5000``), ``2M`` gives NULL.
    """
    return lenient_int(expand_thousands(c))


def follower_count_scaled(c: Column | str) -> Column:
    """Follower count text read with its decimal part and k/M multiplier, as BIGINT.

    ``1.5k`` gives 1500, ``10.1k`` 10100, ``3M`` 3000000; the result is rounded
    down. Signs, exponents, empty text and anything else give NULL.
    """
    text = F.trim(_col(c))
    whole = F.regexp_extract(text, SCALED_COUNT_PATTERN, 1).try_cast("bigint")
    fraction = F.regexp_extract(text, SCALED_COUNT_PATTERN, 2)
    suffix = F.lower(F.regexp_extract(text, SCALED_COUNT_PATTERN, 3))
    multiplier = (
        F.when(suffix == "k", F.lit(1000))
        .when(suffix == "m", F.lit(1000000))
        .otherwise(F.lit(1))
        .cast("bigint")
    )
    # With a multiplier of at most 10^6, only the first six fraction digits can
    # change the whole-number result, so integer arithmetic is exact.
    micro = F.rpad(F.substring(fraction, 1, 6), 6, "0").cast("bigint")
    fraction_part = F.floor((micro * multiplier) / F.lit(1000000)).cast("bigint")
    return F.try_add(F.try_multiply(whole, multiplier), fraction_part)


def strip_text(c: Column | str, text: str = SAVE_LOCATION_PREFIX) -> Column:
    """Remove every occurrence of ``text``, wherever it appears."""
    return F.replace(_col(c), F.lit(text), F.lit(""))


def full_name(first: Column | str, last: Column | str) -> Column:
    """``first`` + one space + ``last``; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def coordinates(lat: Column | str, lon: Column | str) -> Column:
    """``'<lat> , <lon>'`` with Spark's double-to-text rule; NULL if either is NULL."""
    return F.concat(_col(lat).cast("string"), F.lit(" , "), _col(lon).cast("string"))


def parse_wire_timestamp(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text as a UTC instant, whatever the session zone.

    Text in another layout, or naming no real calendar time (``2021-02-30``),
    gives NULL. The zone is appended to the text so that the session time zone
    plays no part in the result.
    """
    t = _col(c)
    # The parser alone would also take signed years of more than four digits.
    plain = F.when((F.length(t) == len(WIRE_TIMESTAMP_FORMAT)) & F.substring(t, 1, 1).between("0", "9"), t)
    return F.try_to_timestamp(F.concat(plain, F.lit(" +0000")), F.lit(WIRE_TIMESTAMP_FORMAT + " Z"))


def format_wire_timestamp(c: Column | str) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` text in UTC, at whole seconds; NULL stays NULL."""
    ts = _col(c)
    day = F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
    seconds = F.pmod(F.unix_seconds(ts), F.lit(86400))
    text = F.format_string(
        "%s %02d:%02d:%02d",
        F.date_format(day, "yyyy-MM-dd"),
        (seconds / 3600).cast("int"),
        (F.pmod(seconds, F.lit(3600)) / 60).cast("int"),
        F.pmod(seconds, F.lit(60)).cast("int"),
    )
    return F.when(ts.isNotNull(), text)


def utc_year(c: Column | str) -> Column:
    """Calendar year of a timestamp in UTC, independent of the session time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / F.lit(86400)).cast("int"))
    return F.year(day)


def year_start(year: int) -> datetime:
    """First instant of a UTC calendar year."""
    return datetime(year, 1, 1, tzinfo=timezone.utc)


def in_years(c: Column | str, lo: int, hi: int) -> Column:
    """True when a timestamp lies in UTC years ``lo`` to ``hi`` inclusive; NULL drops out.

    Written as a half-open timestamp range so that it can reach a Parquet scan
    of a stored timestamp column as a pushed filter.
    """
    ts = _col(c)
    return (ts >= F.lit(year_start(lo))) & (ts < F.lit(year_start(hi + 1)))


def wire_years_prefilter(c: Column | str, lo: int, hi: int) -> Column:
    """A filter on raw time text that keeps every row whose time can fall in years lo..hi.

    Valid wire times start with a four-digit year, so they sort as text by
    year; the text range ``'lo' <= t < 'hi+1'`` drops only rows that the
    parsed-year filter would drop too. Being a plain comparison on a stored
    column, it reaches a Parquet scan as a pushed filter and lets row groups
    outside the range be skipped before any text is parsed.
    """
    t = _col(c)
    return (t >= F.lit(f"{lo:04d}")) & (t < F.lit(f"{hi + 1:04d}"))


def age_group(
    c: Column | str,
    bands: tuple[tuple[str, int, int], ...] = AGE_BANDS,
    otherwise: str = AGE_OTHERWISE,
) -> Column:
    """Label an age by inclusive bands; every other age, NULL included, gets ``otherwise``."""
    age = _col(c)
    expr = None
    for label, lo, hi in bands:
        cond = age.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise)) if expr is not None else F.lit(otherwise)


def is_json_object(text: Column | str) -> Column:
    """True when the text is exactly one well-formed JSON object, false otherwise (never NULL)."""
    return is_one_object(json_objects(text, "array<map<string,string>>"))


def json_objects(text: Column | str, schema: DataType | str) -> Column:
    """The text parsed as the only item of a JSON array, and again with an empty object after it.

    Parsing stops where the array ends. If the text is one item, the first array has one
    and the second has two; a text that ends the array itself gives both the same number.
    """
    t = _col(text)
    alone = F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1
    items = F.when(alone, F.concat(F.lit("["), t, F.lit(",{}]")))
    return F.from_json(items, schema, {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def is_one_object(items: Column) -> Column:
    """Whether :func:`json_objects` found one object, its first item, and nothing else."""
    return F.coalesce((F.size(items) == 2) & F.get(items, F.lit(0)).isNotNull(), F.lit(False))


def payload_text(data: Column | str) -> Column:
    """Payload bytes as UTF-8 text, invalid byte sequences replaced by U+FFFD."""
    return F.make_valid_utf8(_col(data).cast("string"))
