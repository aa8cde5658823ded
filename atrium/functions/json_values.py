"""Strict JSON parsing.

Given a typed schema, ``from_json`` coerces the number 5 to the string "5" and the string "5" to null,
and cannot distinguish a type mismatch from a malformed document. Each document is therefore parsed once into a
VARIANT, which preserves value types. The ``as_*`` functions take a VARIANT and return null on a type mismatch.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    create_map,
    is_variant_null,
    lit,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    to_json,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
    xxhash64,
)

from atrium.functions.reuse import built_once, let
from atrium.functions.text import matches
from atrium.operators.frames import with_expensive_columns

_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
_JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "list",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}
_JSON_TYPES |= dict.fromkeys(["BIGINT", "DECIMAL", "DOUBLE"], "number")


def with_parsed_json(df: DataFrame, text: Column) -> DataFrame:
    """Add ``document``: the text as a VARIANT if it is exactly one well-formed JSON object, else null.

    Duplicate keys resolve to the last value. Spark only supports this through a session config, which is set here.

    Spark's parser stops after the first value and ignores trailing content. To detect it, the text is
    parsed as the first element of an array whose second element must be the text's own hash.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return with_expensive_columns(df, _text=text, **_parsing_steps()).drop(
        "_text", "_pair"
    )


@built_once
def _parsing_steps() -> dict[str, Column]:
    body = col("_text")
    checksum = xxhash64("_text")
    wrapped = when(
        body.rlike(r"\A\s*\{"),
        concat(lit("["), body, lit(","), checksum.cast("string"), lit("]")),
    )
    document = when(
        try_variant_get("_pair", "$[1]", "bigint") == checksum,
        variant_get("_pair", "$[0]", "variant"),
    )
    return {"_pair": try_parse_json(wrapped), "document": document}


def quote_numbers(text: Column, fields: Iterable[str]) -> Column:
    """Quote the numeric values of ``fields`` in JSON text to preserve their original formatting (``1.50``)."""
    return regexp_replace(
        text, rf'("(?:{"|".join(fields)})"\s*:\s*)({_NUMBER_PATTERN})', '$1"$2"'
    )


def as_struct(value: Column, fields: Iterable[str]) -> Column:
    """Extract ``fields`` from a JSON object as a struct of VARIANT values."""
    return try_variant_get(value, "$", _variant_struct_schema(fields))


def as_struct_array(value: Column, fields: Iterable[str]) -> Column:
    """Convert each element of a JSON array to a struct, as in :func:`as_struct`."""
    return try_variant_get(value, "$", f"array<{_variant_struct_schema(fields)}>")


def json_type(value: Column) -> Column:
    """Return the JSON type: ``object``, ``list``, ``string``, ``number``, ``boolean`` or ``null``."""
    type_map = create_map(
        *(lit(type_name) for pair in _JSON_TYPES.items() for type_name in pair)
    )
    return type_map[regexp_extract(schema_of_variant(value), r"\A\w+", 0)]


def is_present(value: Column) -> Column:
    """Check whether a field exists and is not JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def is_true(value: Column) -> Column:
    return (to_json(value) == "true").eqNullSafe(True)


def as_text(value: Column) -> Column:
    return when(_is_string(value), as_written(value))


def as_written(value: Column) -> Column:
    """Return strings unquoted and any other value as compact JSON; see also :func:`quote_numbers`."""
    return value.cast("string")


def as_number(value: Column) -> Column:
    """Cast a JSON number, or a string of digits with optional sign and fraction, to double."""
    text = as_written(value)
    return when(
        ~_is_string(value) | matches(text, r"-?\d+(?:\.\d+)?"), text.try_cast("double")
    )


def as_integer(value: Column) -> Column:
    """Cast a whole number (``25``, ``25.0`` or ``"25"``) to int if it fits in 32 bits."""
    return let(
        as_number(value), lambda number: when(number % 1 == 0, number.try_cast("int"))
    )


def _is_string(value: Column) -> Column:
    return schema_of_variant(value) == "STRING"


def _variant_struct_schema(fields: Iterable[str]) -> str:
    return "struct<" + ", ".join(f"`{name}`: variant" for name in fields) + ">"
