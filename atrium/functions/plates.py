"""Licence plates: the old format ``ABC1234`` and the new format ``ABC1D23``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, overlay, replace, trim, upper, when

from atrium.functions.text import matches

PLATE_LENGTH = 7
OLD_FORMAT = "[A-Z]{3}[0-9]{4}"
NEW_FORMAT = "[A-Z]{3}[0-9][A-Z][0-9]{2}"


def queue_plate(text: Column) -> Column:
    """Normalize a plate for the queue: remove hyphens, trim spaces and convert to upper case."""
    return upper(trim(replace(text, lit("-"))))


def clean_plate(text: Column) -> Column:
    """Normalize for the registry: like :func:`queue_plate`, but also drop inner spaces and trim tabs and newlines."""
    compact = replace(replace(text, lit("-")), lit(" "))
    return upper(btrim(compact, lit("\t\r\n")))


def is_valid_plate(cleaned_plate: Column) -> Column:
    return matches(cleaned_plate, f"{OLD_FORMAT}|{NEW_FORMAT}")


def plate_format(cleaned_plate: Column) -> Column:
    """Classify a plate as ``old``, ``new`` or ``invalid``."""
    return (
        when(matches(cleaned_plate, OLD_FORMAT), "old")
        .when(matches(cleaned_plate, NEW_FORMAT), "new")
        .otherwise("invalid")
    )


def display_plate(cleaned_plate: Column) -> Column:
    """Format a plate as ``ABC-1234``; null if it is invalid."""
    return when(is_valid_plate(cleaned_plate), overlay(cleaned_plate, lit("-"), 4, 0))
