"""Uploaded files as rows of ``upload_id, file_path, modified_at, etag, size_bytes`` plus the content or its location.

Table sources store the content in ``file_bytes``; folder sources have a ``folder_uri`` that paths are relative to.
A path may be uploaded several times. Jobs select uploads using only their metadata and then fetch the
content of the selected ones, so old versions are never opened.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    convert_timezone,
    left,
    length,
    lit,
    octet_length,
    substring_index,
    timestamp_micros,
    xxhash64,
)

from atrium.filesystem import Folder
from atrium.functions.times import moment
from atrium.operators.frames import fits_broadcast, repartition_if_small
from atrium.operators.latest import last_per_key
from atrium.scratch import materialize
from atrium.sources.folders import list_files_from_inventory, list_files
from atrium.sources.tables import read_table

UPLOAD_ORDER = ("modified_at", "upload_id")
MAX_FILE_BYTES = 5000 * 1024 * 1024
_CONTENT_COLUMNS = ("file_bytes", "folder_uri")


def read_uploads_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read uploads from the raw ``landed_files`` table."""
    return with_size(read_table(spark, data_dir, "landed_files"))


def with_size(uploads: DataFrame) -> DataFrame:
    return uploads.withColumn("size_bytes", octet_length("file_bytes").cast("bigint"))


def list_folder_uploads(
    spark: SparkSession, base_folder: str, inventory_path: str | None = None
) -> DataFrame:
    """List all files under a folder by relative path, including empty and hidden ones, without opening them.

    If ``inventory_path`` points to the store's Parquet inventory report, only files in that report are listed.
    """
    uri = Folder(spark, base_folder).uri()
    modified_at = timestamp_micros("modified_micros")
    files = (
        list_files_from_inventory(spark.read.parquet(inventory_path), uri)
        if inventory_path
        else list_files(spark, uri)
    )
    return files.select(
        xxhash64("file_path", modified_at, "size_bytes").alias("upload_id"),
        "file_path",
        convert_timezone(None, lit("UTC"), modified_at).alias("modified_at"),
        F.hex(xxhash64("size_bytes", modified_at)).alias("etag"),
        "size_bytes",
        lit(uri).alias("folder_uri"),
    )


def file_name() -> Column:
    return substring_index("file_path", "/", -1)


def folder_name() -> Column:
    """Return ``file_path`` up to and including its last slash."""
    return left("file_path", length("file_path") - length(file_name()))


def is_csv() -> Column:
    return col("file_path").endswith(".csv")


def is_visible_csv() -> Column:
    return is_csv() & ~file_name().startswith(".")


def filter_arrived_by(uploads: DataFrame, run_at: datetime) -> DataFrame:
    """Keep uploads modified at or before ``run_at``. Both timestamps are in UTC."""
    return uploads.filter(col("modified_at") <= moment(run_at))


def get_latest_uploads(
    uploads: DataFrame, per: Sequence[str] = ("file_path",), sized: bool = False
) -> DataFrame:
    """Return the latest upload for each ``per`` key (the path by default), without its content.

    ``size_bytes`` is only included if ``sized`` is set, because table sources must read the content to compute it.
    """
    return last_per_key(
        uploads.drop(*_CONTENT_COLUMNS) if sized else without_content(uploads),
        per,
        UPLOAD_ORDER,
    )


def without_content(uploads: DataFrame) -> DataFrame:
    return uploads.drop("size_bytes", *_CONTENT_COLUMNS)


def with_content(selected: DataFrame, uploads: DataFrame) -> DataFrame:
    """Join ``size_bytes`` and the content, or its location, onto the selected uploads."""
    if not fits_broadcast(selected):
        # Spark's size estimate includes the file content. Materializing corrects it and avoids shuffling the files.
        selected = materialize(selected, "chosen-uploads")
    content_columns = (name for name in _CONTENT_COLUMNS if name in uploads.columns)
    joined = uploads.select("upload_id", "size_bytes", *content_columns).join(
        selected, "upload_id"
    )
    return repartition_if_small(joined, "upload_id", source=uploads)
