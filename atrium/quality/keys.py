"""Primary key validation. Parquet has no key constraints, so keys are checked explicitly."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, lit, when, zeroifnull
from pyspark.sql.types import StructField

from atrium.functions.reuse import built_once
from atrium.operators.frames import (
    is_gathered,
    is_known_distinct,
    coalesce_if_small,
    union_all,
)
from atrium.operators.merge import get_merge_candidates

SUSPECT_KEY_FLAG = "_has_doubtful_key"


class KeyViolation(ValueError):
    """Raised when a write would violate the table's primary key. The write is not committed."""


def flag_suspect_keys(
    df: DataFrame, key: Sequence[StructField], nullable: bool = False
) -> DataFrame:
    """Add ``SUSPECT_KEY_FLAG`` without a shuffle. If no row is flagged, there are no key violations within ``df``.

    This check requires that ``df`` is grouped by the key or in a single partition, and that the key columns have
    their target types. Otherwise every row is flagged and must be validated with :func:`key_faults`.
    """
    key_cols = [field.name for field in key]
    types = {field.name: field.dataType for field in df.schema}
    types_match = all(types.get(field.name) == field.dataType for field in key)
    if types_match and is_known_distinct(df, key_cols):
        maybe_duplicate = lit(False)
    elif types_match and is_gathered(df):
        maybe_duplicate = count("*").over(Window.partitionBy(*key_cols)) > 1
    else:
        maybe_duplicate = lit(True)
    return df.withColumn(
        SUSPECT_KEY_FLAG,
        maybe_duplicate if nullable else maybe_duplicate | ~_is_key_non_null(key_cols),
    )


def key_faults(
    incoming: DataFrame, existing: DataFrame, key: Sequence[str], nullable: bool = False
) -> dict[str, int]:
    """Count incoming rows with a null key column, and non-null keys that are duplicated or already in ``existing``.

    If ``nullable`` is set, nulls are treated as ordinary key values.
    """
    incoming = incoming.select(*key)
    candidates = get_merge_candidates(existing, incoming, key).select(*key)
    all_keys = incoming.withColumn("_offered", lit(1)).union(
        candidates.withColumn("_offered", lit(0))
    )
    per_key_exprs, violation_exprs = _violation_count_exprs(tuple(key), nullable)
    return (
        coalesce_if_small(all_keys)
        .groupBy(*key)
        .agg(*per_key_exprs)
        .agg(*violation_exprs)
        .first()
        .asDict()
    )


@built_once
def _violation_count_exprs(
    key: tuple[str, ...], nullable: bool
) -> tuple[list[Column], list[Column]]:
    n_incoming = col("_n")
    is_valid_key = lit(True) if nullable else _is_key_non_null(key)
    violation_exprs = [
        zeroifnull(F.sum(when(~is_valid_key, n_incoming))).alias("null_key_rows"),
        count_if(is_valid_key & (n_incoming > 1)).alias("repeated_keys"),
        count_if(is_valid_key & (n_incoming > 0) & col("_stored")).alias("stored_keys"),
    ]
    return [
        F.sum("_offered").alias("_n"),
        (F.min("_offered") == 0).alias("_stored"),
    ], violation_exprs


def _is_key_non_null(key: Sequence[str]) -> Column:
    return least(lit(True), *(col(name).isNotNull() for name in key))


def audit_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return a one-row summary of null and duplicate keys, with ``passed`` true if there are none."""
    rows_per_key = col("count")
    is_non_null = _is_key_non_null(key)
    audit = (
        df.groupBy(*key)
        .count()
        .agg(
            zeroifnull(F.sum(rows_per_key)).alias("n_rows"),
            zeroifnull(F.sum(when(~is_non_null, rows_per_key))).alias("null_key_rows"),
            count_if(is_non_null).alias("n_keys"),
            count_if(is_non_null & (rows_per_key > 1)).alias("repeated_keys"),
            zeroifnull(F.max(when(is_non_null, rows_per_key))).alias(
                "max_rows_per_key"
            ),
        )
    )
    return audit.withColumn(
        "passed", (col("null_key_rows") == 0) & (col("repeated_keys") == 0)
    )


def audit_table_keys(
    tables: Mapping[str, tuple[DataFrame, Sequence[str]]],
) -> DataFrame:
    """Run :func:`audit_key` on each table in a mapping of table name to DataFrame and key columns."""
    if not tables:
        raise ValueError("there is no table with a key to audit")
    return union_all(
        audit_key(df, key).select(lit(name).alias("table_name"), "*")
        for name, (df, key) in tables.items()
    )
