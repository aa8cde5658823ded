"""MERGE and keyed UPDATE implemented as joins, for tables backed by immutable files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from atrium.operators.frames import fits_broadcast
from atrium.operators.seek import prefilter_by_keys
from atrium.scratch import materialize

ACTION_COLUMN = "merge_action"


def merge(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    newer_by: Sequence[str | Column] = (),
    add_up: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``source`` into ``target``; both must have the same columns and one row per key.

    Matched rows take every column from the source row, including nulls, except that the ``add_up``
    columns are summed. With ``newer_by``, a source row older than its target row is ignored.
    No rows are deleted, and key comparison is null-safe. The added column
    ``merge_action`` is ``inserted``, ``updated`` or ``kept``.
    """

    def pack_rows(df: DataFrame, name: str) -> DataFrame:
        version = struct(*newer_by).alias(f"{name}_version")
        return df.select(
            struct(*key).alias("_key"), struct(*target.columns).alias(name), version
        )

    old, new = col("_old"), col("_new")
    should_update = new.isNotNull()
    if newer_by:
        should_update &= col("_new_version") >= col("_old_version")
    updated = new
    for name in add_up:
        updated = updated.withField(name, old[name] + new[name])

    row = when(old.isNull(), new).when(should_update, updated).otherwise(old)
    action = (
        when(old.isNull(), "inserted").when(should_update, "updated").otherwise("kept")
    )
    affected, unaffected = split_by_keys(target, source, key)
    joined = pack_rows(affected, "_old").join(
        pack_rows(source, "_new"), "_key", "full_outer"
    )
    merged = joined.select(row.alias("_row"), action.alias(ACTION_COLUMN)).select(
        "_row.*", ACTION_COLUMN
    )
    return merged.union(unaffected.withColumn(ACTION_COLUMN, lit("kept")))


def get_retained_rows(
    target: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the target rows whose key is absent from a large source. Key comparison is null-safe.

    The key columns are compared first. If few keys remain, as when a period is reloaded, they are broadcast
    and no other columns are shuffled. Otherwise full target rows are shuffled, but never full source rows.
    """
    retained_keys = materialize(
        anti_join_on_keys(target.select(*key), source, key), "staying-keys"
    )
    if fits_broadcast(retained_keys):
        return _join_keys(target, retained_keys, key, "left_semi")
    return anti_join_on_keys(target, source, key)


def get_new_rows(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the source rows whose key is absent from the target. Key comparison is null-safe."""
    return anti_join_on_keys(source, get_merge_candidates(target, source, key), key)


def semi_join_on_keys(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` whose key is in ``right``. A small key set is pushed down to the scan."""
    return _join_keys(
        prefilter_by_keys(left, right, key),
        right.select(*key).distinct(),
        key,
        "left_semi",
    )


def anti_join_on_keys(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    return _join_keys(left, right, key, "left_anti")


def get_merge_candidates(
    target: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the affected rows from :func:`split_by_keys`, pushing down a small key set to avoid a full scan."""
    return split_by_keys(prefilter_by_keys(target, source, key), source, key)[0]


def split_by_keys(
    target: DataFrame, source: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split the target into rows that may match a source key and rows that cannot.

    For a small source and a large target, the source keys are broadcast so that the target is never
    shuffled. Otherwise all target rows are treated as affected.
    """
    if fits_broadcast(target) or not fits_broadcast(source):
        return target, target.limit(0)
    return _join_keys(target, source, key, "left_semi"), anti_join_on_keys(
        target, source, key
    )


def _join_keys(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    return left.join(
        right.select(struct(*key).alias("_key")), struct(*key) == col("_key"), how
    )


def update(
    target: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    assignments: Mapping[str, Column],
) -> DataFrame:
    """Apply ``UPDATE target SET assignments FROM changes``; ``changes`` must have one row per key.

    Assignments may reference columns of both DataFrames. Unmatched rows are left unchanged.
    """
    joined = target.join(changes.withColumn("_changed", lit(True)), list(key), "left")
    updated_columns = {
        name: when(col("_changed"), value).otherwise(col(name))
        for name, value in assignments.items()
    }
    return joined.withColumns(updated_columns).select(*target.columns)
