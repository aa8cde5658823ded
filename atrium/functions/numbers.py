"""Amounts, years and ratios. Monetary values use decimal types and round half away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    regexp_replace,
    translate,
    trim,
    try_divide,
    when,
)

from atrium.functions.text import matches

AMOUNT_TYPE = "decimal(15,2)"
TOTAL_TYPE = "decimal(25,2)"

# Years outside this range are typos or placeholders.
FIRST_YEAR, LAST_YEAR = 1900, 2100


def parse_amount(text: Column) -> Column:
    """Parse an amount such as ``-1234.565``, rounded to cents; null for any other format."""
    return when(matches(text, r"-?\d{1,12}(?:\.\d+)?"), text.try_cast(AMOUNT_TYPE))


def parse_reais(text: Column) -> Column:
    """Parse a BRL amount such as ``R$ 48.250,00``; null for non-numeric text such as ``sob consulta``."""
    stripped = trim(regexp_replace(text, r"R\$|\.", ""))
    return when(
        matches(stripped, r"[+-]?\d{1,12}(?:,\d+)?"),
        translate(stripped, ",", ".").try_cast(AMOUNT_TYPE),
    )


def parse_year(text: Column) -> Column:
    """Parse a year such as ``2020`` or ``2020.0``; null for masked or out-of-range values."""
    year = regexp_extract(trim(text), r"\A0*(\d{4})(?:\.\d+)?\z", 1).try_cast("int")
    return when(year.between(FIRST_YEAR, LAST_YEAR), year)


def divide_to_cents(amount: Column, divisor: Column) -> Column:
    """Return the quotient rounded to cents, or null if the divisor is zero.

    The casts give the intermediate quotient a scale of 13, which avoids double rounding.
    """
    return try_divide(amount.cast(TOTAL_TYPE), divisor.cast(TOTAL_TYPE)).cast(
        TOTAL_TYPE
    )


def per_square_metre(total: Column, area: Column, periods: Column | int = 1) -> Column:
    """Return the average of ``total`` per period and square metre, rounded once; 0 if the area is 0."""
    return when(area == 0, lit(0).cast(TOTAL_TYPE)).otherwise(
        divide_to_cents(total, area * periods)
    )
