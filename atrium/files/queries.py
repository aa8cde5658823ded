"""Predefined queries over the uploaded files in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bround, col

from atrium.business_day import (
    FILE_DROP_RUN,
    PREVIOUS_FILE_DROP_RUN,
    PREVIOUS_MAILING_LIST_RUN,
    MAILING_LIST_RUN,
    MONTH_START,
    REBUILD_RUN,
)
from atrium.files import drop_audits, drop_ingest, inspection, mailing_lists, receipts
from atrium.files.audience import build_audience
from atrium.files.members import MEMBERS, refresh_members
from atrium.files.subscriber_changes import CHANGES, update_change_log
from atrium.functions.readable import count_text, duration_text
from atrium.operators.frames import as_struct_type, literal_frame
from atrium.scratch import materialize, materialize_blocks
from atrium.sinks.warehouse import Warehouse
from atrium.sources.tables import split_by_arrival_time
from atrium.sources.uploads import (
    get_latest_uploads,
    filter_arrived_by,
    read_uploads_table,
)


def latest_file_per_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest CSV file in each folder and whether it is valid for loading."""
    return inspection.get_latest_files(read_uploads_table(spark, data_dir))


def file_encoding_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's detected encoding, with the length and hash of its text."""
    return inspection.detect_encodings(read_uploads_table(spark, data_dir))


def header_name_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each CSV header field to its snake_case and sanitized uppercase names."""
    return inspection.map_header_names(read_uploads_table(spark, data_dir))


def csv_strict_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each mailing-list upload can be loaded in full and report its first error, if any."""
    validated = mailing_lists.validate_uploads(read_uploads_table(spark, data_dir))
    return validated.select(
        "upload_id", "file_path", "verdict", "n_records", "first_bad_record"
    )


def marketing_list_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of all mailing-list tables after last week's and today's syncs."""
    return mailing_lists.all_list_rows(_build_list_warehouse(spark, data_dir))


def marketing_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status, row count and byte count per account and stream for today's sync."""
    uploads = read_uploads_table(spark, data_dir)
    snapshots = mailing_lists.verdicts(
        mailing_lists.read_latest_snapshots(uploads, MAILING_LIST_RUN)
    )
    return mailing_lists.folder_summary(snapshots, uploads, MAILING_LIST_RUN).drop(
        "verdict"
    )


def marketing_sync_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, byte count, duration and throughput reported by last week's and today's syncs."""
    warehouse = Warehouse.temporary(spark)
    uploads = read_uploads_table(spark, data_dir)
    metrics_schema = as_struct_type(
        "rows_loaded long, bytes_processed long, duration_seconds double, rows_per_second double"
    )
    run_metrics = [
        (
            run_at,
            *map(
                mailing_lists.sync_lists(warehouse, uploads, run_at).figures.get,
                metrics_schema.names,
            ),
        )
        for run_at in (PREVIOUS_MAILING_LIST_RUN, MAILING_LIST_RUN)
    ]
    return literal_frame(
        spark, run_metrics, f"run_at timestamp_ntz, {metrics_schema.toDDL()}"
    ).select(
        "*",
        count_text(bround("rows_per_second")).alias("rate_text"),
        duration_text(col("duration_seconds")).alias("duration_text"),
    )


def subscriber_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subscribers added, removed or changed between consecutive snapshots, logged in two incremental runs."""
    warehouse = Warehouse.temporary(spark)
    uploads = read_uploads_table(spark, data_dir)
    for available_uploads in (
        filter_arrived_by(uploads, PREVIOUS_MAILING_LIST_RUN),
        uploads,
    ):
        update_change_log(warehouse, available_uploads)
    return warehouse.read(CHANGES)


def mailable_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's state and mailing eligibility after today's sync."""
    warehouse = _build_list_warehouse(spark, data_dir)
    return build_audience(
        subscribers=warehouse.read(mailing_lists.get_stream_table("SUBSCRIBERS")),
        unsubscribes=warehouse.read(mailing_lists.get_stream_table("UNSUBSCRIBES")),
        resubscribes=warehouse.read(mailing_lists.get_stream_table("RESUBSCRIBES")),
    )


def _build_list_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    uploads = read_uploads_table(spark, data_dir)
    for run_at in (PREVIOUS_MAILING_LIST_RUN, MAILING_LIST_RUN):
        mailing_lists.sync_lists(warehouse, uploads, run_at)
    return warehouse


def file_drop_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest after the file-drop ingestion runs of ten days ago and today."""
    return (
        _build_file_drop_warehouse(spark, data_dir)
        .read(drop_ingest.MANIFEST)
        .drop("size_bytes", "content_sha256")
    )


def _build_file_drop_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    uploads = read_uploads_table(spark, data_dir)
    for run_at in (PREVIOUS_FILE_DROP_RUN, FILE_DROP_RUN):
        drop_ingest.ingest_file_drops(warehouse, uploads, run_at)
    return warehouse


def manifest_todo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files pending for today's load, in chunks of 50 per category."""
    uploads = read_uploads_table(spark, data_dir)
    manifest = drop_ingest.dry_run(uploads, [PREVIOUS_FILE_DROP_RUN])
    pending_files = drop_ingest.get_pending_files(
        drop_ingest.filter_recent_uploads(uploads, FILE_DROP_RUN), manifest
    )
    return drop_ingest.assign_chunks(
        pending_files.select("categoria", "file_path", "reason", "file_end_ts")
    )


def file_drop_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return file, row and byte counts for today's load, per category and in total."""
    uploads = read_uploads_table(spark, data_dir)
    parsed = drop_ingest.read_pending_files(
        uploads, drop_ingest.dry_run(uploads, [PREVIOUS_FILE_DROP_RUN]), FILE_DROP_RUN
    )
    return drop_ingest.category_summary(
        uploads, drop_ingest.build_manifest_rows(parsed, FILE_DROP_RUN), FILE_DROP_RUN
    )


def file_drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file drops whose current content is still not loaded after today's run."""
    uploads = read_uploads_table(spark, data_dir)
    manifest = drop_ingest.dry_run(uploads, [PREVIOUS_FILE_DROP_RUN, FILE_DROP_RUN])
    return drop_audits.find_unloaded_files(uploads, manifest).drop("categoria")
