"""Inspect uploads before ingestion: latest files, encodings and headers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    length,
    posexplode,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from atrium.functions.text import safe_name, snake_case
from atrium.operators.frames import repartition_if_small
from atrium.shipping import ship_package
from atrium.sources.csv_text import read_blocks
from atrium.sources.ranges import read_texts
from atrium.sources.uploads import (
    MAX_FILE_BYTES,
    UPLOAD_ORDER,
    file_name,
    folder_name,
    is_csv,
    is_visible_csv,
    get_latest_uploads,
)

_TEXT_DIGEST_SCHEMA = pa.schema(
    {
        "upload_id": pa.int64(),
        "encoding": pa.string(),
        "n_chars": pa.int64(),
        "text_sha256": pa.string(),
    }
)


def get_latest_files(uploads: DataFrame, max_bytes: int = MAX_FILE_BYTES) -> DataFrame:
    """Return the latest non-hidden CSV file per folder, with ``guard`` indicating whether it can be loaded."""
    csv_metadata = when(
        is_visible_csv(),
        struct(*UPLOAD_ORDER, file_name().alias("filename"), "size_bytes"),
    )
    folders_df = (
        get_latest_uploads(uploads, sized=True)
        .groupBy(folder_name().alias("folder"))
        .agg(
            count_if(is_visible_csv()).alias("csv_files"),
            F.max(csv_metadata).alias("latest"),
        )
    )
    size = col("latest.size_bytes")
    size_check = (
        when(size.isNull(), "no_data")
        .when(size == 0, "empty")
        .when(size > max_bytes, "too_large")
        .otherwise("ok")
    )
    return folders_df.select(
        "folder",
        "csv_files",
        "latest.upload_id",
        "latest.filename",
        "latest.modified_at",
        size,
        size_check.alias("guard"),
    )


def detect_encodings(uploads: DataFrame) -> DataFrame:
    """Detect each upload's encoding and compute an encoding-independent hash of its text.

    Large files, whether from a table or a folder, are split into ranges and decoded in parallel. Hashing is
    sequential, so a file's decoded ranges are then streamed through a single task without holding them all
    in memory. Unreadable files have a null encoding.
    """
    whole_files_df, ranges_df = read_texts(repartition_if_small(uploads, "upload_id"))
    encoding = when(isnotnull("content_sha256"), col("encoding")).alias("encoding")
    metadata_cols = (
        "upload_id",
        encoding,
        length("text").cast("bigint").alias("n_chars"),
    )
    digests_df = whole_files_df.select(
        *metadata_cols, sha2("text", 256).alias("text_sha256")
    )
    if ranges_df is not None:
        ship_package(uploads.sparkSession)
        partitioned_df = ranges_df.select(
            *metadata_cols, "range_no", col("text").cast("binary")
        ).repartition("upload_id")
        sorted_df = partitioned_df.sortWithinPartitions("upload_id", "range_no")
        digests_df = digests_df.union(
            sorted_df.mapInArrow(_digest_ranges, from_arrow_schema(_TEXT_DIGEST_SCHEMA))
        )
    return digests_df.select(
        "upload_id",
        "encoding",
        isnotnull("n_chars").alias("decodable"),
        "n_chars",
        "text_sha256",
    )


def _digest_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    for (upload_id, encoding), upload_rows in groupby(
        rows, itemgetter("upload_id", "encoding")
    ):
        digest = sha256()
        n_chars = 0
        result = {"upload_id": upload_id, "encoding": encoding}
        for row in upload_rows:
            if row["text"] is None:
                break
            digest.update(row["text"])
            n_chars += row["n_chars"]
        else:
            result |= {"n_chars": n_chars, "text_sha256": digest.hexdigest()}
        yield pa.RecordBatch.from_pylist([result], _TEXT_DIGEST_SCHEMA)


def map_header_names(uploads: DataFrame) -> DataFrame:
    """Map each header field of every readable CSV upload to its snake_case and sanitized column names."""
    first_blocks_df = read_blocks(
        repartition_if_small(uploads.where(is_csv()), "upload_id")
    ).where(col("block_no") == 0)
    header_fields_df = first_blocks_df.where(~col("unclosed_quote")).select(
        "upload_id", posexplode("header").alias("place", "raw_name")
    )
    return header_fields_df.select(
        "upload_id",
        (col("place") + 1).alias("column_no"),
        "raw_name",
        snake_case(col("raw_name")).alias("snake_name"),
        safe_name(col("raw_name")).alias("safe_name"),
    )
