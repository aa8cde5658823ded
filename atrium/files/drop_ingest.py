"""Incrementally ingest file drops into one table per category, storing all values as strings.

A manifest tracks the latest load attempt for each path. It is committed atomically with the loaded rows,
so an interrupted run has either both loaded and recorded a file, or done neither.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, floor, when

from atrium.files import category_tables, drop_files
from atrium.files.drop_audits import find_unloaded_files
from atrium.functions.readable import count_text, size_text
from atrium.functions.times import moment
from atrium.operators.frames import conform_to_schema, empty_frame
from atrium.operators.joins import join_dimension
from atrium.operators.merge import ACTION_COLUMN, merge
from atrium.operators.ordered import with_position
from atrium.operators.totals import with_grand_total
from atrium.runs import RunReport, log_report, run_concurrently
from atrium.scratch import materialize, materialize_blocks
from atrium.sinks.warehouse import Table, Warehouse
from atrium.sources.uploads import get_latest_uploads, filter_arrived_by

LOOKBACK_DAYS = 15
FILES_PER_CHUNK = 50

MANIFEST = Table(
    "manifest_drop",
    """categoria string, file_path string, filename string, etag string, file_start_ts timestamp_ntz,
    file_end_ts timestamp_ntz, last_modified timestamp_ntz, rows_read bigint, status string,
    processed_at timestamp_ntz, size_bytes bigint, content_sha256 string""",
    key=("categoria", "file_path"),
    bucket_by=("file_path",),
)


def _with_file_timestamps(files: DataFrame) -> DataFrame:
    """Default ``file_end_ts`` to the upload time when the filename has no timestamp."""
    return files.withColumn("file_end_ts", coalesce("file_end_ts", "modified_at"))


def filter_recent_uploads(
    uploads: DataFrame, run_at: datetime, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return file drop uploads whose end timestamp is within the lookback window."""
    files_df = drop_files.with_name_parts(
        drop_files.dropped(filter_arrived_by(uploads, run_at))
    )
    return _with_file_timestamps(files_df).filter(
        col("file_end_ts") >= moment(run_at - timedelta(days=lookback_days))
    )


def get_pending_files(recent_uploads: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the latest recent upload for each unloaded path, with ``reason`` set to ``new`` or ``retry``."""
    joined_df = get_latest_uploads(recent_uploads).join(
        manifest.select("file_path", "status"), "file_path", "left"
    )
    reason = when(col("status").isNull(), "new").when(
        col("status") != "success", "retry"
    )
    return (
        joined_df.withColumn("reason", reason).filter(reason.isNotNull()).drop("status")
    )


def assign_chunks(
    pending_files: DataFrame, files_per_chunk: int = FILES_PER_CHUNK
) -> DataFrame:
    """Add a 1-based ``chunk_no`` within each category, ordered by file path."""
    numbered_df = with_position(pending_files, ["categoria"], ["file_path"])
    chunk_no = floor(col("n_before") / files_per_chunk).cast("int") + 1
    return numbered_df.select(*pending_files.columns, chunk_no.alias("chunk_no"))


def read_pending_files(
    uploads: DataFrame,
    manifest: DataFrame,
    run_at: datetime,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    recent_df = filter_recent_uploads(uploads, run_at, lookback_days)
    return drop_files.read_files(get_pending_files(recent_df, manifest), recent_df)


def build_manifest_rows(parsed_blocks: DataFrame, run_at: datetime) -> DataFrame:
    """Build one manifest row per parsed file. A readable file counts as a success even if it has no records."""
    is_readable = col("fault").isNull()
    attempts_df = drop_files.whole_files(parsed_blocks).withColumns(
        {
            "last_modified": col("modified_at"),
            "rows_read": when(is_readable, col("rows_kept")).otherwise(0),
            "status": when(is_readable, "success").otherwise("failed"),
            "processed_at": moment(run_at),
        }
    )
    return conform_to_schema(attempts_df, MANIFEST.schema)


def dry_run(
    uploads: DataFrame,
    run_times: Iterable[datetime],
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Simulate runs at the given times and return the resulting manifest without loading any data."""
    manifest_df = empty_frame(uploads.sparkSession, MANIFEST.schema)
    for run_at in run_times:
        attempts_df = build_manifest_rows(
            read_pending_files(uploads, manifest_df, run_at, lookback_days), run_at
        )
        manifest_df = materialize(
            merge(manifest_df, attempts_df, MANIFEST.key).drop(ACTION_COLUMN),
            "manifest",
        )
    return manifest_df


def category_summary(
    uploads: DataFrame, attempts: DataFrame, run_at: datetime
) -> DataFrame:
    """Summarize a run's file, row and byte counts per category, plus a grand total row with a null category."""
    paths_df = (
        drop_files.dropped(filter_arrived_by(uploads, run_at))
        .select("file_path")
        .distinct()
    )
    listed_df = drop_files.with_name_parts(paths_df).select("categoria")
    status = col("status")
    totals_df = with_grand_total(
        listed_df.unionByName(attempts, allowMissingColumns=True),
        "categoria",
        files_listed=count_if(status.isNull()),
        files_due=count(status),
        files_failed=count_if(status == "failed"),
        rows_loaded=F.sum("rows_read"),
        bytes_loaded=F.sum(when(status == "success", col("size_bytes"))),
    )
    return totals_df.withColumns(
        {
            "rows_text": count_text(col("rows_loaded")),
            "size_text": size_text(col("bytes_loaded")),
        }
    )


def ingest_file_drops(
    warehouse: Warehouse,
    uploads: DataFrame,
    run_at: datetime,
    lookback_days: int = LOOKBACK_DAYS,
) -> RunReport:
    """Load recent files that are new or previously failed. Loaded paths are skipped even if their content changed."""
    return _ingest(
        warehouse,
        uploads,
        filter_recent_uploads(uploads, run_at, lookback_days),
        run_at,
    )


def backfill(warehouse: Warehouse, uploads: DataFrame, run_at: datetime) -> RunReport:
    """Load pending files like :func:`ingest_file_drops`, regardless of their age."""
    return _ingest(
        warehouse,
        uploads,
        _with_file_timestamps(drop_files.with_name_parts(drop_files.dropped(uploads))),
        run_at,
    )


def _ingest(
    warehouse: Warehouse, uploads: DataFrame, candidates: DataFrame, run_at: datetime
) -> RunReport:
    with warehouse.transaction() as transaction:
        pending_df = get_pending_files(candidates, transaction.read(MANIFEST))
        staged_df = materialize_blocks(drop_files.read_files(pending_df, candidates))
        attempts_df = build_manifest_rows(staged_df, run_at)
        (rows_loaded, failed_tables), quarantined_count, upsert_counts = (
            run_concurrently(
                warehouse.spark,
                partial(category_tables.load, transaction, staged_df),
                partial(drop_files.quarantine, transaction, staged_df),
                partial(transaction.upsert, MANIFEST, attempts_df),
            )
        )
        if failed_tables:
            attempts_df = build_manifest_rows(
                _with_load_failures(staged_df, failed_tables), run_at
            )
            transaction.upsert(MANIFEST, attempts_df)
    metrics = {
        "files_new": upsert_counts["inserted"],
        "files_retried": upsert_counts["updated"],
        "rows_loaded": rows_loaded,
        "quarantined": quarantined_count,
    }
    return log_report(
        "file drop",
        RunReport(
            metrics,
            failed_tables,
            partial(category_summary, uploads, attempts_df, run_at),
        ),
    )


def rebuild_categories(
    warehouse: Warehouse,
    uploads: DataFrame,
    run_at: datetime,
    categories: Collection[str] | None = None,
) -> RunReport:
    """Fully refresh the given category tables, defaulting to those that are out of date.

    Reads the latest upload for each path, regardless of age. If a category's files have no records or its
    table cannot be written, the table and its manifest rows are left unchanged.
    """
    with warehouse.transaction() as transaction:
        files_df = _with_file_timestamps(drop_files.listing(uploads))
        if categories is None:
            outdated_df = (
                find_unloaded_files(uploads, transaction.read(MANIFEST))
                .select("categoria")
                .distinct()
            )
            files_df = join_dimension(
                files_df,
                materialize(outdated_df),
                ["categoria"],
                ["file_path"],
                "inner",
            )
        else:
            files_df = files_df.filter(col("categoria").isin(*categories))
        parsed_df = materialize_blocks(drop_files.read_files(files_df, uploads))
        nonempty_categories_df = materialize(
            parsed_df.filter(col("rows_kept") > 0).select("categoria").distinct()
        )
        staged_df = join_dimension(
            parsed_df,
            nonempty_categories_df,
            ["categoria"],
            ["upload_id", "block_no"],
            "inner",
        )

        rows_loaded, failed_tables = category_tables.load(
            transaction, staged_df, replacing=True
        )
        rebuilt_df = staged_df.filter(
            ~category_tables.table_name(col("categoria")).isin(*failed_tables)
        )
        attempts_df = build_manifest_rows(rebuilt_df, run_at)
        upsert_counts, quarantined_count = run_concurrently(
            warehouse.spark,
            partial(transaction.upsert, MANIFEST, attempts_df),
            partial(drop_files.quarantine, transaction, parsed_df),
        )
    metrics = {
        "files_read": sum(upsert_counts.values()),
        "rows_loaded": rows_loaded,
        "quarantined": quarantined_count,
    }
    return log_report(
        "file drop rebuild",
        RunReport(
            metrics,
            failed_tables,
            partial(category_summary, uploads, attempts_df, run_at),
        ),
    )


def _with_load_failures(
    staged_blocks: DataFrame, failed_tables: Iterable[str]
) -> DataFrame:
    """Mark files as failed when their target table could not be written, so that they are retried."""
    load_error = when(
        category_tables.table_name(col("categoria")).isin(*failed_tables), "load_failed"
    )
    return staged_blocks.withColumn("fault", coalesce("fault", load_error))
