"""Timezone-naive timestamps. Nothing here depends on the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    expr,
    floor,
    hour,
    lit,
    make_dt_interval,
    substring,
    when,
)

from atrium.functions.text import matches

# Local time is a fixed UTC offset, with no daylight saving.
LOCAL_UTC_OFFSET = timedelta(hours=-3)

_YEAR_PATTERN = r"(?!0000)\d{4}"
_DATE_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None, microsecond=0)


def local_now() -> datetime:
    return utc_now() + LOCAL_UTC_OFFSET


def moment(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. ``F.lit`` would interpret the datetime in the system time zone."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def to_interval(value: timedelta) -> Column:
    return expr(f"INTERVAL '{value.total_seconds():f}' SECOND")


def parse_timestamp(text: Column) -> Column:
    """Strictly parse a ``yyyy-MM-dd HH:mm:ss`` timestamp; null if invalid."""
    return when(
        matches(text, f"{_DATE_PATTERN} {_TIME_PATTERN}"),
        text.try_cast("timestamp_ntz"),
    )


def parse_iso_utc(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss``, dropping any fractional seconds and ``Z`` suffix; null if invalid."""
    well_formed = matches(text, rf"{_DATE_PATTERN}T{_TIME_PATTERN}(?:\.\d+)?Z?")
    return when(well_formed, substring(text, 1, 19).try_cast("timestamp_ntz"))


def parse_day_first_date(text: Column) -> Column:
    """Strictly parse a ``dd/MM/yyyy`` date; null if invalid."""
    iso = concat_ws(
        "-", substring(text, 7, 4), substring(text, 4, 2), substring(text, 1, 2)
    )
    return when(matches(text, rf"\d\d/\d\d/{_YEAR_PATTERN}"), iso.try_cast("date"))


def to_local(utc_timestamp: Column) -> Column:
    return utc_timestamp + to_interval(LOCAL_UTC_OFFSET)


def day_start(timestamp: Column) -> Column:
    return timestamp.cast("date").cast("timestamp_ntz")


def hour_start(timestamp: Column) -> Column:
    return day_start(timestamp) + make_dt_interval(hours=hour(timestamp))


def interval_since_epoch(timestamp: Column) -> Column:
    """Return the exact interval since the Unix epoch. Negate it to sort timestamps in descending order."""
    return timestamp - moment(datetime(1970, 1, 1))


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp; monotonically non-decreasing over time."""
    return floor(interval_since_epoch(timestamp).cast("bigint") / width.total_seconds())
