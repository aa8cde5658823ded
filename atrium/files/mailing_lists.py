"""Ingest mailing lists delivered as full snapshots under ``lists/ACCOUNT/STREAM/``.

A snapshot overwrites existing data, so a corrupt one must not be partially loaded. Each file is fully
validated first, and a folder's existing rows are retained if its latest file fails validation.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Collection
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    array_position,
    coalesce,
    count,
    count_if,
    exists,
    explode,
    isnull,
    lit,
    regexp_extract,
    size,
    transform,
    when,
    zeroifnull,
)

from atrium.functions.reuse import built_once
from atrium.functions.text import null_if_token, snake_case
from atrium.functions.times import moment, parse_timestamp
from atrium.operators.frames import (
    union_all,
    repartition_if_small,
    with_expensive_columns,
)
from atrium.operators.joins import join_dimension
from atrium.runs import (
    RunReport,
    failures,
    log_report,
    run_isolated,
    successful_results,
)
from atrium.scratch import materialize, materialize_blocks
from atrium.sinks.warehouse import Table, Transaction, Warehouse
from atrium.sources.csv_text import (
    explode_records,
    get_field_by_name,
    fields,
    n_fields,
    aggregate_per_file,
    read_blocks,
)
from atrium.sources.uploads import (
    MAX_FILE_BYTES,
    is_csv,
    is_visible_csv,
    get_latest_uploads,
    filter_arrived_by,
    with_content,
)

# Columns for each stream. All are strings except the resubscription timestamp.
STREAM_COLUMNS = {
    "SUBSCRIBERS": (
        "subscriber_id",
        "date_undeliverable",
        "date_joined",
        "date_unsubscribed",
        "domain",
        "email_address",
        "bounce_count",
        "subscriber_key",
        "subscriber_type",
        "status",
        "locale",
    ),
    "UNSUBSCRIBES": ("subscriber_id", "date_unsubscribed"),
    "RESUBSCRIBES": ("id_lead", "dt_registro"),
}
TIME_COLUMN = "dt_registro"
STREAMS = tuple(STREAM_COLUMNS)

_LIST_PATH_PATTERN = r"\Alists/([^/]+)/([^/]+)/[^/]*\z"


def get_stream_table(stream: str) -> Table:
    columns_ddl = ", ".join(
        f"{name} {'timestamp_ntz' if name == TIME_COLUMN else 'string'}"
        for name in STREAM_COLUMNS[stream]
    )
    return Table(
        f"list_{stream.lower()}",
        f"account string, row_no bigint, file_path string, {columns_ddl}, loaded_at timestamp_ntz",
        key=("account", "row_no"),
        bucket_by=("account",),
    )


def filter_list_uploads(uploads: DataFrame) -> DataFrame:
    """Return uploads directly under a stream folder, with ``account`` and ``stream`` extracted from the path."""
    path = F.col("file_path")
    return uploads.filter(
        path.startswith("lists/") & path.rlike(_LIST_PATH_PATTERN)
    ).withColumns(
        {
            "account": regexp_extract(path, _LIST_PATH_PATTERN, 1),
            "stream": regexp_extract(path, _LIST_PATH_PATTERN, 2),
        }
    )


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Validate all CSV uploads for the known streams. See :func:`verdicts` for the possible results."""
    files_df = filter_list_uploads(uploads).filter(
        is_csv() & F.col("stream").isin(*STREAMS)
    )
    return verdicts(parse(repartition_if_small(files_df, "upload_id")))


def parse(files: DataFrame, max_bytes: int = MAX_FILE_BYTES) -> DataFrame:
    """Parse list files into record blocks, with any ``file_fault`` and each block's first invalid row numbers."""
    blocks_df = read_blocks(files, max_bytes=max_bytes).withColumn(
        "is_too_large", F.col("size_bytes") > max_bytes
    )
    validated_df = with_expensive_columns(blocks_df, **_file_checks())
    parsed_df = validated_df.withColumn(
        "n_records", when(~F.col("unclosed_quote"), F.col("n_records"))
    )
    return parsed_df.drop(
        "header", "unclosed_quote", "is_too_large", "content_sha256"
    ).withColumns(_record_checks())


@built_once
def _file_checks() -> dict[str, Column]:
    allowed_cols = coalesce(
        *(
            when(F.col("stream") == stream, lit(list(names)))
            for stream, names in STREAM_COLUMNS.items()
        )
    )
    file_error = (
        when(F.col("is_too_large"), "too_large")
        .when(F.col("content_sha256").isNull(), "unreadable")
        .when(F.col("records").isNull(), "undecodable")
        .when(F.col("unclosed_quote"), "unclosed_quote")
        .when(F.col("n_records") == 0, "empty")
        .when(
            size(array_intersect("columns", allowed_cols)) < size("columns"),
            "bad_header",
        )
    )
    return {"columns": transform("header", snake_case), "file_fault": file_error}


@built_once
def _record_checks() -> dict[str, Column]:
    timestamp_position = array_position("columns", TIME_COLUMN).cast("int")

    def has_invalid_timestamp(record: Column) -> Column:
        timestamp_slice = F.slice(fields(record), timestamp_position, 1)
        return exists(
            timestamp_slice,
            lambda text: null_if_token(text).isNotNull()
            & parse_timestamp(text).isNull(),
        )

    return {
        "first_bad_width": _first_invalid_row_number(
            lambda record: n_fields(record) != size("columns")
        ),
        "first_bad_value": when(
            timestamp_position > 0, _first_invalid_row_number(has_invalid_timestamp)
        ),
    }


def _first_invalid_row_number(is_invalid: Callable[[Column], Column]) -> Column:
    invalid_indices = transform(
        "records", lambda record, index: when(is_invalid(record), index)
    )
    return when(
        F.col("file_fault").isNull(),
        F.col("rows_before") + array_min(invalid_indices) + 1,
    )


def verdicts(parsed_blocks: DataFrame) -> DataFrame:
    """Return one row per file with its load ``status`` and its first validation error (or ``ok``) as ``verdict``.

    Errors in order of precedence: ``too_large``, ``unreadable``, ``undecodable``, ``unclosed_quote``, ``empty``,
    ``bad_header`` (an unknown or duplicate column), ``bad_width`` and ``bad_value``. The last two also set
    ``first_bad_record``.
    """
    files_df = aggregate_per_file(
        parsed_blocks,
        first_bad_width=F.min("first_bad_width"),
        first_bad_value=F.min("first_bad_value"),
    )
    result = coalesce(
        "file_fault",
        when(F.col("first_bad_width").isNotNull(), "bad_width"),
        when(F.col("first_bad_value").isNotNull(), "bad_value"),
        lit("ok"),
    )
    return files_df.withColumns(
        {
            "verdict": result,
            "first_bad_record": coalesce("first_bad_width", "first_bad_value"),
            "status": when(result == "ok", "success")
            .when(result == "empty", "empty")
            .otherwise("failed"),
        }
    )


def read_latest_snapshots(
    uploads: DataFrame,
    run_at: datetime,
    streams: Collection[str] = STREAMS,
    max_bytes: int = MAX_FILE_BYTES,
) -> DataFrame:
    """Read and parse the latest non-hidden CSV file in each folder as of ``run_at``."""
    visible_df = filter_list_uploads(filter_arrived_by(uploads, run_at)).filter(
        is_visible_csv() & F.col("stream").isin(*streams)
    )
    return parse(
        with_content(
            get_latest_uploads(visible_df, per=("account", "stream")), visible_df
        ),
        max_bytes,
    )


def folder_summary(
    snapshots: DataFrame,
    uploads: DataFrame,
    run_at: datetime,
    streams: Collection[str] = STREAMS,
) -> DataFrame:
    """Summarize status, rows and bytes per account and stream, using ``no_data`` where no snapshot was found."""
    accounts_df = (
        filter_list_uploads(filter_arrived_by(uploads, run_at))
        .select("account")
        .distinct()
    )
    folders_df = accounts_df.withColumn("stream", explode(lit(list(streams))))
    is_loaded = F.col("status") == "success"
    return folders_df.join(snapshots, ["account", "stream"], "left").select(
        "account",
        "stream",
        "file_path",
        coalesce("status", lit("no_data")).alias("status"),
        when(is_loaded, F.col("n_records")).otherwise(0).alias("rows_loaded"),
        when(is_loaded, F.col("size_bytes")).otherwise(0).alias("bytes_processed"),
        "verdict",
    )


def sync_lists(
    warehouse: Warehouse,
    uploads: DataFrame,
    run_at: datetime,
    streams: Collection[str] = STREAMS,
    max_bytes: int = MAX_FILE_BYTES,
) -> RunReport:
    """Overwrite the rows of each folder whose latest snapshot is valid, and report on all folders."""
    if unknown_streams := set(streams) - set(STREAMS):
        raise ValueError(
            f"unknown streams {sorted(unknown_streams)}; the streams are {', '.join(STREAMS)}"
        )
    start_time = time.monotonic()
    blocks_df = materialize_blocks(
        read_latest_snapshots(uploads, run_at, streams, max_bytes),
        "snapshots",
        "stream",
    )
    observation = Observation()
    status_counts = (
        count_if(F.col("status") == name).alias(f"folders_{name}")
        for name in ("success", "empty", "failed")
    )
    bytes_processed = zeroifnull(
        F.sum(when(F.col("status") == "success", F.col("size_bytes")))
    ).alias("bytes_processed")
    snapshots_df = materialize(
        verdicts(blocks_df).observe(observation, *status_counts, bytes_processed),
        "verdicts",
    )
    with warehouse.transaction() as transaction:
        load_tasks = {
            stream: partial(
                _overwrite_account_rows,
                transaction,
                stream,
                blocks_df,
                snapshots_df,
                run_at,
            )
            for stream in streams
        }
        results = run_isolated(warehouse.spark, load_tasks)

    failed_streams = failures(results)
    status = when(F.col("stream").isin(*failed_streams), "failed").otherwise(
        F.col("status")
    )
    build_summary = partial(
        folder_summary,
        snapshots_df.withColumn("status", status),
        uploads,
        run_at,
        streams,
    )
    n_rows = sum(successful_results(results).values())
    elapsed = time.monotonic() - start_time
    timing_metrics = {
        "duration_seconds": elapsed,
        "rows_per_second": n_rows / elapsed if elapsed else 0.0,
    }
    metrics = {**observation.get, "rows_loaded": n_rows, **timing_metrics}
    return log_report(
        "mailing lists", RunReport(metrics, failed_streams, build_summary)
    )


def _overwrite_account_rows(
    transaction: Transaction,
    stream: str,
    blocks: DataFrame,
    snapshots: DataFrame,
    run_at: datetime,
) -> int:
    """Overwrite the stream's rows for each account with a valid snapshot, and return the number of rows loaded."""
    table = get_stream_table(stream)
    in_stream = F.col("stream") == stream
    accounts_df = snapshots.filter(in_stream & (F.col("status") == "success")).select(
        "account"
    )
    valid_df = join_dimension(
        blocks.filter(in_stream),
        accounts_df,
        ["account"],
        spread_by=["rows_before"],
        how="inner",
    )
    incoming_df = explode_records(valid_df, "account", "file_path", "columns").select(
        "account",
        "row_no",
        "file_path",
        *values(stream),
        moment(run_at).alias("loaded_at"),
    )
    replaced_accounts_df = accounts_df.withColumn("is_replaced", lit(True))
    affected_partitions = transaction.partitions_of(table, accounts_df)
    existing_df = join_dimension(
        transaction.read(table, affected_partitions),
        replaced_accounts_df,
        ["account"],
        ["row_no"],
    )
    merged_df = union_all(
        [
            existing_df.filter(isnull("is_replaced")),
            incoming_df.withColumn("is_fresh", lit(True)),
        ]
    )
    return transaction.replace(
        table, merged_df, affected_partitions, loaded=count("is_fresh")
    )["loaded"]


@built_once
def values(stream: str) -> list[Column]:
    """Build the expressions that extract the stream's columns from a record."""
    string_cols = {
        name: null_if_token(get_field_by_name(name)) for name in STREAM_COLUMNS[stream]
    }
    return [
        (parse_timestamp(col) if name == TIME_COLUMN else col).alias(name)
        for name, col in string_cols.items()
    ]


def all_list_rows(warehouse: Warehouse) -> DataFrame:
    """Union the three mailing list tables, tagging each row with its ``stream``."""
    combined_df = union_all(
        warehouse.read(get_stream_table(stream)).withColumn("stream", lit(stream))
        for stream in STREAMS
    )
    value_cols = dict.fromkeys(
        name for names in STREAM_COLUMNS.values() for name in names
    )
    return combined_df.select(
        "account", "stream", "row_no", "file_path", *value_cols, "loaded_at"
    )
