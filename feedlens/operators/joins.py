"""The two fact joins, materialized, and their weighted (factorized) forms.

``posts_with_geo`` and ``posts_with_geo_and_users`` return every pairing of
repeated keys, as plain inner joins do. The analytics never need those rows
one by one, so they use :func:`weighted_posts_with_geo` and
:func:`weighted_posts_with_geo_and_users`, which join per-key summaries and
carry the pairing count as a weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from feedlens.operators.cleaning import distinct_rows
from feedlens.operators.weighted import summarize, weighted_join

KEY = "ind"


def posts_with_geo(pin: DataFrame, geo: DataFrame) -> DataFrame:
    """Inner join of cleaned posts and places on ``ind``; m posts and n places give m*n rows.

    Output: the eleven cleaned post columns, then ``country``, ``coordinates``
    and ``timestamp``, with a single ``ind``. Adaptive execution splits a
    skewed key's partition across tasks.
    """
    return pin.join(geo, KEY, "inner")


def posts_with_geo_and_users(pin: DataFrame, geo: DataFrame, user: DataFrame) -> DataFrame:
    """:func:`posts_with_geo` joined with cleaned users on ``ind``, bag semantics."""
    return posts_with_geo(pin, geo).join(user, KEY, "inner")


def dedupe_inputs(*frames: DataFrame) -> tuple[DataFrame, ...]:
    """Each raw input reduced to its distinct rows (all columns, NULL equal to NULL)."""
    return tuple(distinct_rows(f) for f in frames)


def weighted_posts_with_geo(
    pin: DataFrame,
    geo: DataFrame,
    pin_cols: Sequence[str | Column] = (),
    geo_cols: Sequence[str | Column] = (),
) -> DataFrame:
    """Factorized :func:`posts_with_geo`: ``(ind, pin_cols..., geo_cols..., w)``.

    ``w`` is the number of joined rows with those values. Only the named
    columns are carried, so Catalyst prunes the rest down to the scan.
    """
    return weighted_join(summarize(pin, KEY, pin_cols), summarize(geo, KEY, geo_cols), KEY)


def weighted_posts_with_geo_and_users(
    pin: DataFrame,
    geo: DataFrame,
    user: DataFrame,
    pin_cols: Sequence[str | Column] = (),
    geo_cols: Sequence[str | Column] = (),
    user_cols: Sequence[str | Column] = (),
) -> DataFrame:
    """Factorized :func:`posts_with_geo_and_users`: ``(ind, cols..., w)`` with w = m*n*u per value set."""
    j1 = weighted_posts_with_geo(pin, geo, pin_cols, geo_cols)
    return weighted_join(j1, summarize(user, KEY, user_cols), KEY)
