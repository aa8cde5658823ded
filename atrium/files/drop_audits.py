"""Audit file drops for unloaded files and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    posexplode,
    trim,
    when,
)

from atrium.files import drop_files
from atrium.sources.uploads import with_content


def find_unloaded_files(uploads: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return paths whose latest upload is not loaded, classified as ``missed``, ``failed`` or ``changed``.

    Content is compared by hash because an object store may assign different ETags to identical bytes.
    """
    drop_uploads_df = drop_files.dropped(uploads)
    load_status_df = manifest.select(
        "file_path", "status", "rows_read", col("content_sha256").alias("loaded_sha256")
    )
    latest_df = with_content(
        drop_files.listing(uploads).join(load_status_df, "file_path", "left"),
        drop_uploads_df,
    )
    finding = (
        when(col("status").isNull(), "missed")
        .when(col("status") == "failed", "failed")
        .when(~col("content_sha256").eqNullSafe(col("loaded_sha256")), "changed")
    )
    unloaded_df = (
        drop_files.parse(latest_df)
        .withColumn("finding", finding)
        .filter(finding.isNotNull())
    )
    return drop_files.whole_files(unloaded_df).select(
        "categoria",
        "file_path",
        "finding",
        "upload_id",
        coalesce("rows_read", lit(0)).alias("rows_loaded"),
        col("rows_kept").alias("rows_available"),
    )


def audit_schema_drift(parsed_blocks: DataFrame) -> DataFrame:
    """Report file coverage, distinct positions and non-empty value counts per category and column.

    ``in_sample`` indicates whether a schema inferred from the category's first non-empty file includes the column.
    """
    # Prepend an empty record so that header-only files still contribute their columns.
    padded_df = parsed_blocks.withColumn("records", array_prepend("records", ""))
    file_cols = ["categoria", "file_path", "modified_at"]
    exploded_df = drop_files.kept_records(padded_df, *file_cols).select(
        *file_cols,
        "record",
        "fields",
        posexplode("columns").alias("place", "column_name"),
    )
    file_stats_df = (
        exploded_df.filter(col("column_name").isNotNull())
        .groupBy(*file_cols, "column_name", "place")
        .agg(
            count_if(trim(get("fields", "place")) != "").alias("filled_cells"),
            bool_or(col("record") != "").alias("has_records"),
        )
    )
    column_stats_df = file_stats_df.groupBy("categoria", "column_name").agg(
        count("*").alias("files_with"),
        count_if(col("place") == 0).alias("files_led"),
        count_distinct("place").alias("n_positions"),
        F.min("modified_at").alias("first_seen"),
        F.max("modified_at").alias("last_seen"),
        F.sum("filled_cells").alias("filled_cells"),
        F.min(when(col("has_records"), col("file_path"))).alias("first_file"),
    )
    # Each file has exactly one first column, so summing files_led gives the file count.
    # Window partitions stay small because each category has only one row per column.
    category_window = Window.partitionBy("categoria")
    return column_stats_df.select(
        "categoria",
        "column_name",
        "files_with",
        (F.sum("files_led").over(category_window) - col("files_with")).alias(
            "files_without"
        ),
        "n_positions",
        "first_seen",
        "last_seen",
        "filled_cells",
        coalesce(
            col("first_file") == F.min("first_file").over(category_window), lit(False)
        ).alias("in_sample"),
    )
