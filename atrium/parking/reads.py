"""Shared filters and cleanup for the gate reads used by the parking analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from atrium.functions.plates import clean_plate, is_valid_plate

ENTRY, EXIT = "in", "out"


def with_plate(reads: DataFrame) -> DataFrame:
    """Add the normalized plate as ``ds_placa``, without validating it."""
    return reads.withColumn("ds_placa", clean_plate(col("placa")))


def filter_valid_reads(reads: DataFrame) -> DataFrame:
    """Return the reads with a non-null mall code and a valid plate."""
    return with_plate(reads).filter(
        col("ds_sigla").isNotNull() & is_valid_plate(col("ds_placa"))
    )


def timed(reads: DataFrame) -> DataFrame:
    return reads.filter(col("read_at").isNotNull())


def entries(reads: DataFrame) -> DataFrame:
    return reads.filter(col("direction") == ENTRY)


def deduplicate_reads(reads: DataFrame, *columns: str) -> DataFrame:
    """Select ``read_id`` and ``columns``, one row per read. Duplicates are identical, so DISTINCT is enough."""
    return reads.select("read_id", *columns).distinct()
