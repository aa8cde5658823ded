"""Human-readable number formatting for run reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    coalesce,
    concat,
    floor,
    format_number,
    format_string,
    lit,
    translate,
    try_divide,
    when,
)

# Size units in descending order: name, bytes, decimal places.
SIZE_UNITS = (("GB", 1024**3, 1), ("MB", 1024**2, 1), ("kB", 1024, 0))


def count_text(count: Column) -> Column:
    """Format ``1234567`` as ``1.234.567``."""
    return translate(format_number(count, 0), ",", ".")


def size_text(size: Column) -> Column:
    """Format a byte count in the largest applicable unit (``37 kB``, ``2.0 MB``), rounding half to even."""
    unit_cases = [
        when(
            size >= unit_bytes,
            format_string(f"%.{decimals}f {name}", bround(size / unit_bytes, decimals)),
        )
        for name, unit_bytes, decimals in SIZE_UNITS
    ]
    return coalesce(*unit_cases, concat(size.cast("string"), lit(" B")))


def duration_text(seconds: Column) -> Column:
    """Format a duration as ``45 sec``, ``1 min 39 sec`` or ``2h 5min``."""
    whole_seconds = floor(seconds)
    minutes = floor(seconds / 60)
    hours = floor(seconds / 3600)
    return (
        when(hours > 0, format_string("%dh %dmin", hours, minutes % 60))
        .when(minutes > 0, format_string("%d min %d sec", minutes, whole_seconds % 60))
        .otherwise(concat(whole_seconds.cast("string"), lit(" sec")))
    )


def format_percent(part: Column, total: Column) -> Column:
    """Format a ratio as a percentage (``12.0%``), rounded half up; ``0%`` if ``total`` is zero."""
    percent = try_divide(
        (part * 100).cast("decimal(20,0)"), total.cast("decimal(18,0)")
    )
    return concat(
        coalesce(percent.cast("decimal(21,1)").cast("string"), lit("0")), lit("%")
    )
