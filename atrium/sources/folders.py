"""List folders and read byte ranges of their files on the executors.

Spark's built-in file source skips empty files and names starting with ``.`` or ``_``, and can only read
binary files in full. This module uses Arrow's file systems instead: local, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import cache, partial
from itertools import batched
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, substr
from pyspark.sql.types import BinaryType, StructField, StructType

from atrium.operators.frames import literal_frame, shuffle_partitions, union_all
from atrium.scratch import materialize
from atrium.shipping import ship_package
from atrium.sources.paged_listing import key_prefix, list_by_ranges, get_page_fetcher

_ENTRY_SCHEMA = (
    "file_path string, is_folder boolean, size_bytes long, modified_micros long"
)
_ENTRIES_PER_BATCH = 10_000
_PARTS_PER_BATCH = 16
# The object key column in S3 and GCS inventory reports, respectively.
_INVENTORY_NAME_COLUMNS = ("key", "name")


def list_files(spark: SparkSession, folder_uri: str) -> DataFrame:
    """List files recursively, with relative ``file_path``, ``size_bytes`` and ``modified_micros`` since the epoch.

    If boto3 is installed, S3 is listed by key range; see :mod:`atrium.sources.paged_listing`. Otherwise, the
    folders at each depth are listed in parallel. Mounted folders stream their file names in batches, and the
    metadata is then fetched by tasks range-partitioned on path. Other stores return all of a folder's entries
    in one call, because Arrow does not support pagination; for very large folders in those stores, use
    :func:`list_files_from_inventory`.
    """
    if fetch_page := get_page_fetcher(folder_uri):
        return _filter_valid_paths(list_by_ranges(spark, fetch_page))
    ship_package(spark)
    folders = literal_frame(spark, [("",)], "file_path string")
    levels = []
    while n_folders := folders.count():
        partitioned = folders.repartition(
            min(n_folders, shuffle_partitions(spark)), "file_path"
        )
        levels.append(
            materialize(
                partitioned.mapInArrow(
                    partial(_list_folders, folder_uri), _ENTRY_SCHEMA
                ),
                "listing",
            )
        )
        folders = (
            levels[-1]
            .filter("is_folder")
            .select(concat("file_path", lit("/")).alias("file_path"))
        )
    files = union_all(levels).filter(~col("is_folder"))
    return (
        _with_file_metadata(files, folder_uri)
        if _is_mounted(folder_uri)
        else files.drop("is_folder")
    )


def list_files_from_inventory(inventory: DataFrame, folder_uri: str) -> DataFrame:
    """List files like :func:`list_files`, using the bucket's inventory report to avoid listing any folders.

    Only object keys are taken from the report, which may be a day old and contain one row per object version.
    Sizes and modification times are fetched live, and deleted files are dropped. Files created after the report
    are picked up by the next one. Keys with an empty, ``.`` or ``..`` path segment are excluded as invalid.
    """
    key_column = next(
        (name for name in _INVENTORY_NAME_COLUMNS if name in inventory.columns), None
    )
    if key_column is None:
        raise ValueError(
            f"an inventory report needs a column {' or '.join(_INVENTORY_NAME_COLUMNS)}"
        )
    prefix = key_prefix(folder_uri)
    folder_objects = inventory.filter(col(key_column).startswith(prefix))
    paths = folder_objects.select(
        substr(key_column, lit(len(prefix) + 1)).alias("file_path")
    )
    ship_package(inventory.sparkSession)
    return _with_file_metadata(_filter_valid_paths(paths), folder_uri)


def read_parts(parts: DataFrame) -> DataFrame:
    """Replace ``folder_uri``, ``start`` and ``length`` with the ``content`` of that byte range of ``file_path``.

    ``content`` is null if ``length`` is null, or if the file is missing, locked or no longer matches ``size_bytes``.
    """
    spark = parts.sparkSession
    ship_package(spark)
    # Parts are small and streamed through each task, so one task per core is enough for any number of parts.
    partitioned = parts.repartition(
        spark.sparkContext.defaultParallelism, "file_path", "start"
    )
    schema = StructType([*parts.schema, StructField("content", BinaryType())])
    return partitioned.mapInArrow(_read_parts, schema).drop(
        "folder_uri", "start", "length"
    )


@cache
def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a folder URI to its Arrow file system and path."""
    if _is_mounted(uri):
        return fs.LocalFileSystem(), unquote(re.sub(r"\Afile:(//)?", "", uri))
    return fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))


def _is_mounted(uri: str) -> bool:
    return uri.startswith("file:")


def _filter_valid_paths(names: DataFrame) -> DataFrame:
    """Drop directory markers and paths that could escape the folder (empty, ``.`` or ``..`` segments)."""
    return names.filter(~col("file_path").rlike(r"(\A|/)\.{0,2}(/|\z)"))


def _with_file_metadata(names: DataFrame, folder_uri: str) -> DataFrame:
    """Range-partition and deduplicate the paths, then fetch each file's size and modification time."""
    paths = names.select("file_path").repartitionByRange("file_path").distinct()
    return materialize(
        paths.mapInArrow(partial(_stat_files, folder_uri), _ENTRY_SCHEMA), "listing"
    ).drop("is_folder")


def _list_folders(
    folder_uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = open_folder(folder_uri)
    for folder in _iter_paths(batches):
        if _is_mounted(folder_uri):
            with os.scandir(f"{root}/{folder}") as entries:
                yield from _to_record_batches(
                    (folder + entry.name, entry.is_dir(), 0, 0) for entry in entries
                )
        else:
            entries = filesystem.get_file_info(fs.FileSelector(f"{root}/{folder}"))
            yield from _to_record_batches(
                _to_entry_row(folder + entry.base_name, entry) for entry in entries
            )


def _stat_files(
    folder_uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield entries with their size and modification time, skipping paths that are missing or are not files."""
    filesystem, root = open_folder(folder_uri)
    entries = (
        (path, filesystem.get_file_info(f"{root}/{path}"))
        for path in _iter_paths(batches)
    )
    yield from _to_record_batches(
        _to_entry_row(path, entry) for path, entry in entries if entry.is_file
    )


def _iter_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[str]:
    return (path for batch in batches for path in batch["file_path"].to_pylist())


def _to_entry_row(path: str, entry: fs.FileInfo) -> tuple[str, bool, int, int]:
    return (
        path,
        entry.type == fs.FileType.Directory,
        entry.size or 0,
        (entry.mtime_ns or 0) // 1000,
    )


def _to_record_batches(
    entries: Iterable[tuple[str, bool, int, int]],
) -> Iterator[pa.RecordBatch]:
    for batch in batched(entries, _ENTRIES_PER_BATCH):
        columns = list(map(pa.array, zip(*batch, strict=True)))
        yield pa.record_batch(
            columns, names=["file_path", "is_folder", "size_bytes", "modified_micros"]
        )


def _read_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), _PARTS_PER_BATCH):
            parts = batch.slice(offset, _PARTS_PER_BATCH)
            ranges = parts.select(
                ["folder_uri", "file_path", "size_bytes", "start", "length"]
            ).to_pylist()
            yield parts.append_column(
                "content",
                pa.array([_read_byte_range(**part) for part in ranges], pa.binary()),
            )


def _read_byte_range(
    folder_uri: str, file_path: str, size_bytes: int, start: int, length: int | None
) -> bytes | None:
    if length is None:
        return None
    filesystem, root = open_folder(folder_uri)
    try:
        with filesystem.open_input_file(f"{root}/{file_path}") as file:
            content = file.read_at(length, start)
            actual_size = file.size()
    except OSError:
        return None
    return content if (len(content), actual_size) == (length, size_bytes) else None
