"""Deduplication by key, using partial aggregation to reduce hot keys before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct


def last_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Return the last row per key according to ``order_by``, plus any named aggregates over the key's rows."""
    return _select_row_per_key(df, key, max_by, order_by, aggregates)


def first_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Return the first row per key according to ``order_by``, plus any named aggregates over the key's rows."""
    return _select_row_per_key(df, key, min_by, order_by, aggregates)


def _select_row_per_key(
    df: DataFrame,
    key: Sequence[str],
    select_fn: Callable[[Column, Column], Column],
    order_by: Sequence[Column | str],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in key]
    selected_row = select_fn(struct(*value_columns), struct(*order_by)).alias("_picked")
    grouped = df.groupBy(*key).agg(
        selected_row, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return grouped.select(*key, "_picked.*", *aggregates)
