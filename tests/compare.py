"""Order-insensitive comparison of Spark results with plain Python rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal


def norm_value(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def norm_rows(rows) -> Counter:
    return Counter(tuple(norm_value(v) for v in r) for r in rows)


def assert_same_rows(spark_rows, other_rows, context: str = "") -> None:
    a, b = norm_rows(spark_rows), norm_rows(other_rows)
    if a != b:
        only_a = list((a - b).items())[:5]
        only_b = list((b - a).items())[:5]
        raise AssertionError(
            f"{context}: {sum(a.values())} vs {sum(b.values())} rows; only in Spark {only_a}; only in other {only_b}"
        )
