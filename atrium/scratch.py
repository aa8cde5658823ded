"""Materialize intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from atrium.filesystem import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Keep row groups small: a single row can be a megabyte or more, and readers buffer a whole row group.
_PARQUET_OPTIONS = {
    "parquet.block.size": 32 << 20,
    "parquet.page.size.row.check.min": 4,
}
_SCAN_PLAN_NODES = {
    "Relation",
    "LocalRelation",
    "Range",
    "Filter",
    "Project",
    "Generate",
    "Union",
}

_app_scratch_folders: dict[str, str] = {}
_innermost_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_cleanup_lock = threading.Lock()
_cleanup_ref_counts: Counter[SparkSession] = Counter()
_previous_cleanup_settings: dict[SparkSession, str] = {}


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="atrium-")


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be accessible to all executors.

    It is optional only in local mode, which falls back to a temporary directory.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _local_temp_folder()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage, deleted when the application or :func:`scratch_scope` exits."""
    shared_dir = shared_folder(spark)
    if shared_dir not in _app_scratch_folders:
        _app_scratch_folders[shared_dir] = Folder(spark, shared_dir).child_until_exit(
            "atrium"
        )
    return f"{_innermost_scope.get() or _app_scratch_folders[shared_dir]}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's intermediate results on exit, so they don't accumulate in a long-running stream."""
    with Folder(spark, shared_folder(spark)).child_for_now("atrium") as path:
        token = _innermost_scope.set(path)
        try:
            yield
        finally:
            _innermost_scope.reset(token)


def materialize(
    rows: DataFrame, label: str = "rows", partition_by: str | None = None
) -> DataFrame:
    """Eagerly write ``rows`` to scratch storage and return a DataFrame backed by those files.

    This truncates the lineage like a checkpoint. Using Parquet also provides size statistics and
    enables column and partition pruning downstream.
    """
    return written(rows, scratch_path(rows.sparkSession, label), partition_by)


def materialize_blocks(
    rows: DataFrame, label: str = "blocks", partition_by: str | None = None
) -> DataFrame:
    """Like :func:`materialize`, but store large file blocks uncompressed so split size bounds task memory."""
    return written(
        rows, scratch_path(rows.sparkSession, label), partition_by, "uncompressed"
    )


def materialize_unless_scan(rows: DataFrame, label: str = "rows") -> DataFrame:
    """Return a DataFrame that is cheap to read repeatedly and has a deterministic row order.

    A scan, even with filters and projections, is returned unchanged. Any other plan is materialized.
    """
    plan = rows._jdf.queryExecution().optimizedPlan().treeString()
    return (
        rows
        if set(re.findall(r"(?m)^[ :+-]*(\w+)", plan)) <= _SCAN_PLAN_NODES
        else materialize(rows, label)
    )


def written(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    compression: str = "zstd",
) -> DataFrame:
    """Write ``rows`` as Parquet and read them back. ``path`` must not already exist."""
    rows.write.options(**_PARQUET_OPTIONS).parquet(
        path, partitionBy=partition_by, compression=compression
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_steps(
    spark: SparkSession, pipeline: Callable[[], DataFrame], label: str = "rows"
) -> DataFrame:
    """Materialize the result of a multi-step pipeline and clean up its intermediate and shuffle files."""
    path = scratch_path(spark, label)
    with scratch_scope(spark), short_lived_shuffles(spark):
        return written(pipeline(), path)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query, so a job only needs disk space for one step at a time."""
    with _cleanup_lock:
        if not _cleanup_ref_counts[spark]:
            _previous_cleanup_settings[spark] = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
        _cleanup_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _cleanup_lock:
            _cleanup_ref_counts[spark] -= 1
            if not _cleanup_ref_counts[spark]:
                del _cleanup_ref_counts[spark]
                spark.conf.set(
                    SHUFFLE_CLEANUP_SETTING, _previous_cleanup_settings.pop(spark)
                )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across writes and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
