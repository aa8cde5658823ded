"""Monthly accounting periods, formatted as ``YYYYMM`` so that they sort correctly as strings."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_position,
    concat,
    concat_ws,
    date_format,
    dayofmonth,
    get,
    least,
    lit,
    lower,
    nullif,
    sequence,
    size,
    split,
    substring,
    transform,
    trim,
    trunc,
    when,
)

from atrium.functions.text import matches

# An accounting period closes after this day of the following month.
CLOSING_DAY = 10
REPORTING_WINDOW_MONTHS = 12

# Month names as they appear in the price catalogue.
MONTH_NAMES = (
    "janeiro",
    "fevereiro",
    "março",
    "abril",
    "maio",
    "junho",
    "julho",
    "agosto",
    "setembro",
    "outubro",
    "novembro",
    "dezembro",
)


def period_of(day: Column) -> Column:
    return date_format(day, "yyyyMM")


def period_start(period: Column) -> Column:
    """Return the first day of a period, or null if it is not a valid month."""
    iso = concat_ws("-", substring(period, 1, 4), substring(period, 5, 2))
    return when(matches(period, r"\d{6}"), iso.try_cast("date"))


def format_period(period: Column) -> Column:
    """Format ``202510`` as ``10/2025``."""
    return concat(substring(period, 5, 2), lit("/"), substring(period, 1, 4))


def month_index(day: Column) -> Column:
    """Return a month index counted from year 0, for computing differences in calendar months."""
    return F.year(day) * 12 + F.month(day)


def parse_month_text(text: Column) -> tuple[Column, Column]:
    """Month and year of a text such as ``outubro de 2025``, each null where it is not recognised."""
    parts = split(lower(text), " de ")
    month_name, year = (
        when(size(parts) == 2, trim(get(parts, index))) for index in (0, 1)
    )
    month = nullif(array_position(lit(list(MONTH_NAMES)), month_name), lit(0))
    return month.cast("int"), when(matches(year, r"\d{1,9}"), year.try_cast("int"))


@dataclass(frozen=True, eq=False)
class ReportingWindow:
    """The trailing twelve months ending with the last closed month.

    When built from a date, all expressions are constant-folded by Spark and pushed down to the scans.
    """

    last_month: Column

    @classmethod
    def as_of(cls, day: date | Column) -> ReportingWindow:
        day = lit(day)
        months_back = when(dayofmonth(day) <= CLOSING_DAY, 2).otherwise(1)
        return cls(add_months(trunc(day, "month"), -months_back))

    @property
    def period(self) -> Column:
        return period_of(self.last_month)

    @property
    def first_period(self) -> Column:
        return period_of(self.first_day)

    @property
    def first_day(self) -> Column:
        return add_months(self.last_month, 1 - REPORTING_WINDOW_MONTHS)

    @property
    def last_day(self) -> Column:
        return F.last_day(self.last_month)

    def months_from(self, day: Column) -> Column:
        """Return the window's month start dates from the month of ``day`` on; ``day`` must not be after the window."""
        months_back = least(
            month_index(self.last_month) - month_index(day),
            lit(REPORTING_WINDOW_MONTHS - 1),
        )
        return transform(
            sequence(-months_back, lit(0)), lambda n: add_months(self.last_month, n)
        )
