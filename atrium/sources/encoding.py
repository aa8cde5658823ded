"""Finding the encoding of a file's bytes and decoding them, without leaving the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    is_valid_utf8,
    lit,
    struct,
    substr,
    substring,
    translate,
    try_validate_utf8,
    when,
)

from atrium.functions.reuse import built_once
from atrium.functions.text import matches
from atrium.operators.frames import with_expensive_columns

BYTE_ORDER_MARKS = {
    "utf-16le": b"\xff\xfe",
    "utf-16be": b"\xfe\xff",
    "utf-8-sig": b"\xef\xbb\xbf",
}
ENCODING_FLAGS = ("not_utf8", "has_signs", "has_undefined")

# windows-1252 is ISO-8859-1 with signs in place of the control codes 80 to 9F, except for five of them.
_UNDEFINED_IN_1252 = b"\x81\x8d\x8f\x90\x9d"
_PRINTABLE_IN_1252 = bytes(
    code for code in range(0x80, 0xA0) if code not in _UNDEFINED_IN_1252
)

# Whole code units in which every surrogate is paired, as patterns over one character per byte.
_WELL_FORMED_UTF16 = {
    "utf-16le": r"(?:.[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF])*+",
    "utf-16be": r"(?:[^\xD8-\xDF].|[\xD8-\xDB].[\xDC-\xDF].)*+",
}


def compute_encoding_flags(content: Column) -> Column:
    """What decides between the encodings without a mark. Each fact holds of a file if it holds of any part."""
    not_utf8 = ~is_valid_utf8(content.cast("string"))
    facts = (
        not_utf8,
        _contains_any_byte(content, _PRINTABLE_IN_1252),
        _contains_any_byte(content, _UNDEFINED_IN_1252),
    )
    return struct(
        *(fact.alias(name) for name, fact in zip(ENCODING_FLAGS, facts, strict=True))
    )


def choose_encoding(head: Column, facts: Column) -> Column:
    """The encoding that fits a file with these first bytes and :func:`byte_facts`.

    UTF-16 needs its byte order mark: almost any text of even length would pass for it otherwise.
    """
    marked = (when(_has_bom(head, name), name) for name in BYTE_ORDER_MARKS)
    unmarked = (
        when(~facts["not_utf8"], "utf-8")
        .when(facts["has_signs"] & ~facts["has_undefined"], "windows-1252")
        .otherwise("iso-8859-1")
    )
    return coalesce(*marked, unmarked)


def utf8_variant(head: Column) -> Column:
    """The encoding of a file with these first bytes that has to be UTF-8."""
    return when(_has_bom(head, "utf-8-sig"), "utf-8-sig").otherwise("utf-8")


def bytes_to_next_character(content: Column, place: int, head: Column) -> Column:
    """How many bytes from the even ``place`` on still belong to the character before, in a file with this head."""

    def byte_between(distance: int, low: bytes, high: bytes) -> Column:
        return substring(content, place + distance + 1, 1).between(lit(low), lit(high))

    in_utf8 = coalesce(
        *(when(~byte_between(n, b"\x80", b"\xbf"), n) for n in range(3)), lit(3)
    )
    return (
        when(
            _has_bom(head, "utf-16le"),
            2 * byte_between(1, b"\xdc", b"\xdf").cast("int"),
        )
        .when(
            _has_bom(head, "utf-16be"),
            2 * byte_between(0, b"\xdc", b"\xdf").cast("int"),
        )
        .otherwise(in_utf8)
    )


def strip_bom(content: Column, encoding: Column) -> Column:
    lengths = (
        when(encoding == name, len(mark)) for name, mark in BYTE_ORDER_MARKS.items()
    )
    return substr(content, coalesce(*lengths, lit(0)) + 1)


def decode(body: Column, encoding: Column) -> Column:
    """The text of bytes without a byte order mark; null if they are not valid in the encoding."""
    controls = _PRINTABLE_IN_1252.decode("iso-8859-1")
    signs = _PRINTABLE_IN_1252.decode("windows-1252")
    text = when(encoding == "iso-8859-1", _decode_latin1(body)).when(
        encoding == "windows-1252", translate(_decode_latin1(body), controls, signs)
    )
    for name, well_formed in _WELL_FORMED_UTF16.items():
        text = text.when(
            encoding == name,
            when(matches(_decode_latin1(body), well_formed), F.decode(body, name)),
        )
    return text.otherwise(try_validate_utf8(body.cast("string")))


def with_decoded_text(files: DataFrame, utf8_only: bool = False) -> DataFrame:
    """Replace ``file_bytes`` with its ``encoding`` and its ``text``, which is null if undecodable."""
    return with_expensive_columns(files, **_decoded_columns(utf8_only)).drop(
        "file_bytes"
    )


@built_once
def _decoded_columns(utf8_only: bool) -> dict[str, Column]:
    content = col("file_bytes")
    encoding = col("encoding")
    chosen = (
        utf8_variant(content)
        if utf8_only
        else choose_encoding(content, compute_encoding_flags(content))
    )
    return {"encoding": chosen, "text": decode(strip_bom(content, encoding), encoding)}


def _decode_latin1(content: Column) -> Column:
    return F.decode(content, "ISO-8859-1")


def _contains_any_byte(content: Column, codes: bytes) -> Column:
    return _decode_latin1(content).rlike(
        "[" + "".join(f"\\x{code:02X}" for code in codes) + "]"
    )


def _has_bom(content: Column, encoding: str) -> Column:
    mark = BYTE_ORDER_MARKS[encoding]
    return substring(content, 1, len(mark)) == lit(mark)
