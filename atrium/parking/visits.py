"""Sessionize gate reads into visits by pairing each entry with the following exit.

A gate's default plate is read all day, making it a hot key, so a plate's reads are never sorted in a single
window partition. They are first resolved within short time buckets. A second pass then groups only the
boundary reads, at most four per bucket, to resolve the cases that span buckets.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    struct,
    when,
)

from atrium.functions.times import to_interval, time_bucket
from atrium.parking.reads import (
    ENTRY,
    EXIT,
    filter_valid_reads,
    entries,
    timed,
    deduplicate_reads,
)

DOUBLE_READ_GAP = timedelta(seconds=60)
MAX_STAY = timedelta(hours=24)

_CAR_KEY = ("ds_placa", "ds_sigla")
_SLICE_WIDTH = timedelta(minutes=5)


def visits(reads: DataFrame) -> DataFrame:
    """Return one row per entry, with the exit and stay duration if the car left within a day.

    Gates often re-read a waiting car. A read in the same direction as the previous one and within a minute
    of it is treated as a duplicate, and is dropped before entries and exits are paired.
    """
    entry_exit_reads = timed(filter_valid_reads(reads)).filter(
        col("direction").isin(ENTRY, EXIT)
    )
    bucketed = deduplicate_reads(
        entry_exit_reads, *_CAR_KEY, "read_at", "direction"
    ).withColumns(
        {
            "part": time_bucket(col("read_at"), _SLICE_WIDTH),
            "is_double": lit(None).cast("boolean"),
            "after": lit(None),
        }
    )
    resolved = _resolve_within_parts(
        _group_boundary_reads(_resolve_within_parts(bucketed))
    )

    stay_duration = col("after.read_at") - col("read_at")
    has_exit = (col("after.direction") == EXIT) & (
        stay_duration <= to_interval(MAX_STAY)
    )
    return entries(resolved.filter(~col("is_double").eqNullSafe(True))).select(
        col("read_id").alias("entry_read_id"),
        "ds_sigla",
        "ds_placa",
        col("read_at").alias("entered_at"),
        when(has_exit, col("after.read_id")).alias("exit_read_id"),
        when(has_exit, col("after.read_at")).alias("left_at"),
        when(has_exit, stay_duration.cast("bigint")).alias("stay_seconds"),
    )


def _part_window() -> WindowSpec:
    return Window.partitionBy(*_CAR_KEY, "part").orderBy("read_at", "read_id")


def _resolve_within_parts(reads: DataFrame) -> DataFrame:
    """Fill in ``is_double`` and ``after`` (the next non-duplicate read) where possible within each window partition."""
    direction = col("direction")
    read_at = col("read_at")
    window = _part_window()
    within_gap = read_at - lag(read_at).over(window) <= to_interval(DOUBLE_READ_GAP)
    return (
        reads.withColumn(
            "is_double",
            coalesce(
                "is_double", (lag(direction).over(window) == direction) & within_gap
            ),
        )
        .withColumn(
            "single", when(~col("is_double"), struct("read_id", "read_at", "direction"))
        )
        .withColumn(
            "after", coalesce("after", expr("lead(single) IGNORE NULLS").over(window))
        )
    )


def _group_boundary_reads(reads: DataFrame) -> DataFrame:
    """Move each bucket's first and last read, and first and last non-duplicate, into a shared window partition."""
    window = _part_window()
    is_boundary_read = col("is_double").isNull() | lead("read_id").over(window).isNull()
    is_boundary_non_duplicate = ~col("is_double") & (
        col("after").isNull() | (count("single").over(window) == 1)
    )
    return reads.withColumn(
        "part", when(~(is_boundary_read | is_boundary_non_duplicate), col("part"))
    )
