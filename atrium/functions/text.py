"""Text cleaning and normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    initcap,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    transform,
    translate,
    trim,
    upper,
    when,
)

# Tokens that represent a missing value in CSV exports.
NULL_TOKENS = ("NULL", "null", "")


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"(?s)\A(?:{pattern})\z")


def null_if_empty(text: Column) -> Column:
    return when(text != "", text)


def null_if_token(text: Column) -> Column:
    return when(~text.isin(*NULL_TOKENS), text)


def trimmed_or_null(text: Column) -> Column:
    return null_if_empty(trim(text))


def normalize_name(text: Column | str) -> Column:
    """Trim and uppercase a name for case-insensitive comparison."""
    return upper(trim(text))


def words(text: Column) -> Column:
    """Split text into non-empty tokens on ASCII whitespace."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def title_case(text: Column) -> Column:
    """Capitalise every run of letters, including after a digit or an apostrophe: ``Rt4S``, ``D'Oro``."""
    runs = regexp_extract_all(text, lit(r"\p{L}+|\P{L}+"), 0)
    capitalised = transform(
        runs, lambda run: when(run.rlike(r"\A\p{L}"), initcap(run)).otherwise(run)
    )
    return array_join(capitalised, "")


def snake_case(name: Column) -> Column:
    """``SubscriberID`` becomes ``subscriber_id`` and ``HTMLOptIn`` becomes ``html_opt_in``."""
    word_boundary = r"(?<=[a-z0-9])(?=[A-Z])|(?!\A)(?=[A-Z][a-z])"
    return lower(regexp_replace(name, word_boundary, "_"))


def safe_name(name: Column) -> Column:
    """Convert a header field to a warehouse column name: ``Valor.Total`` becomes ``VALOR_TOTAL``."""
    return translate(upper(name), " -.", "___")
