"""Parse delivered CSV files into records and fields using Spark expressions.

``spark.read.csv`` applies one header and one encoding to all files, cannot number a file's records
and cannot distinguish missing fields from empty ones. Delivered files vary in all of these respects,
so each is parsed independently, with thousands processed in parallel in one job.

A large file is split into ranges read by separate tasks. Whether a line break ends a record depends on
all preceding quotes, so each range is scanned once per possible initial parser state. Chaining these
transitions gives the actual states, and each range's leading partial record joins the previous block.

Commas separate fields and LF or CRLF ends a record; empty lines are skipped. A field that starts with
a quote runs to its closing quote and may contain commas, line breaks and doubled quotes; text after the
closing quote is appended to the field. Any other quote, a backslash and a lone CR are literal text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    every,
    first,
    get,
    greatest,
    inline,
    left,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    when,
)

from atrium.functions.reuse import built_once, let
from atrium.functions.text import matches
from atrium.operators.frames import with_expensive_columns
from atrium.scratch import materialize, materialize_blocks
from atrium.sources.ranges import read_texts

BLOCK_COLUMNS = ("block_no", "rows_before", "records")

# All quantifiers are possessive, so matching never backtracks or overflows the stack on long fields.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_LINE_WITHOUT_QUOTES = r'[^"\r\n]*+'
_RECORD = rf"({_LINE_WITHOUT_QUOTES}|{_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
_UNCLOSED_RECORD = rf'(?:{_FIELD},)*+"{_INSIDE_QUOTES}'

# Parser states, each represented by a prefix that produces it: a quote can open, in unquoted text, inside quotes.
_STATES = ("", "x", '"')
_QUOTE_OPENS, _PLAIN, _QUOTED = range(3)
# A CR can be treated as text when only locating field and record boundaries.
_LENIENT_FIELD = rf'(?:"{_INSIDE_QUOTES}"?+)?+[^,\n]*+'


def read_blocks(
    files: DataFrame, utf8_only: bool = False, max_bytes: int | None = None
) -> DataFrame:
    """Read uploads as blocks of ``records``, each with a zero-based ``block_no`` and a ``rows_before`` offset.

    Every block carries its file's other columns, the file metadata from :func:`with_records` and
    :func:`atrium.sources.ranges.read_texts`, and the file's ``n_records``. A file that is not
    decoded or has an unclosed quote yields a single block.
    """
    whole_files, ranges = read_texts(files, utf8_only, max_bytes)
    whole_files = whole_files.drop("encoding")
    if ranges is None:
        return _to_single_block(whole_files)
    resolved_ranges = ranges.drop("encoding").join(
        materialize(_resolve_range_boundaries(ranges), "seams"),
        ["upload_id", "range_no"],
    )
    placeholder = when(col("decodable"), _STATES[_QUOTED])
    invalid_files = resolved_ranges.filter(
        ~col("is_sound") & (col("range_no") == 0)
    ).withColumn("text", placeholder)
    valid_blocks = _ranges_to_blocks(
        resolved_ranges.filter("is_sound"), whole_files.drop("text").columns
    )
    return _to_single_block(
        whole_files.union(invalid_files.select(whole_files.columns))
    ).unionByName(valid_blocks)


def with_records(files: DataFrame, text: Column) -> DataFrame:
    """Add ``header`` (the header fields), ``records`` (the unsplit data records) and ``unclosed_quote``.

    ``header`` is null for a file with no records; all three are null if ``text`` is null.
    """
    return (
        with_expensive_columns(files, _lines=_lines(text))
        .withColumns(_header_and_record_columns())
        .drop("_lines")
    )


@built_once
def _header_and_record_columns() -> dict[str, Column]:
    lines = col("_lines")
    return {
        "header": fields(get(lines, 0)),
        "records": F.slice(lines, 2, array_size(lines)),
        "unclosed_quote": (array_size(lines) > 0)
        & matches(try_element_at(lines, lit(-1)), _UNCLOSED_RECORD),
    }


def _to_single_block(files: DataFrame) -> DataFrame:
    zero = lit(0).cast("bigint")
    counts = {
        "n_records": array_size("records").cast("bigint"),
        "block_no": zero,
        "rows_before": zero,
    }
    return with_records(files, col("text")).drop("text").withColumns(counts)


def _resolve_range_boundaries(ranges: DataFrame) -> DataFrame:
    """Compute each range's ``head`` (characters up to its first record boundary, if any) and the block it belongs to."""

    def scan(state_prefix: str) -> Column:
        text = concat(lit(state_prefix), coalesce("text", lit("")))
        last_field = regexp_extract(text, rf"(?s)\A(?:{_LENIENT_FIELD}[,\n])*+(.*)", 1)
        head_length = length(
            regexp_substr(text, lit(rf"\A{_LENIENT_FIELD}(?:,{_LENIENT_FIELD})*+\n"))
        ) - len(state_prefix)
        return struct(
            let(last_field, get_next_state).alias("next_state"),
            head_length.alias("head"),
        )

    def get_next_state(field: Column) -> Column:
        is_closed = matches(field, f'(?:"{_INSIDE_QUOTES}")?')
        is_open = matches(field, f'"{_INSIDE_QUOTES}')
        return (
            when(is_closed, _QUOTE_OPENS)
            .when(is_open, _QUOTED)
            .otherwise(_PLAIN)
            .cast("string")
        )

    def get_scan_for_state(scans: Column, state: Column) -> Column:
        return get(scans, state.cast("int"))

    # One digit for each range's initial state plus one for the final state, in reverse order.
    reversed_states = aggregate(
        "scans",
        lit(str(_QUOTE_OPENS)),
        lambda states, scans: concat(
            get_scan_for_state(scans, substring(states, 1, 1))["next_state"], states
        ),
    )
    range_scans = struct("range_no", array(*map(scan, _STATES)).alias("scans"))
    files = (
        ranges.select(
            "upload_id",
            range_scans.alias("scanned"),
            col("text").isNotNull().alias("decodable"),
        )
        .groupBy("upload_id")
        .agg(
            sort_array(collect_list("scanned"))["scans"].alias("scans"),
            every("decodable").alias("decodable"),
        )
    )
    head_lengths = transform(
        "scans", lambda scans, i: get_scan_for_state(scans, get("states", i))["head"]
    )
    boundaries = with_expensive_columns(
        files, states=split(reverse(reversed_states), "")
    ).select(
        "upload_id",
        "decodable",
        (col("decodable") & (element_at("states", -1) != str(_QUOTED))).alias(
            "is_sound"
        ),
        posexplode(head_lengths).alias("range_no", "head"),
    )
    preceding_window = (
        Window.partitionBy("upload_id")
        .orderBy("range_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return boundaries.withColumn("block_no", count("head").over(preceding_window))


def _ranges_to_blocks(resolved_ranges: DataFrame, file_columns: list[str]) -> DataFrame:
    """Reassemble ranges into blocks aligned to record boundaries, adding the file's header and counts to each."""
    head_length = coalesce("head", length("text"))
    parts = array(
        struct("block_no", left("text", head_length).alias("text")),
        struct(
            (col("block_no") + 1).alias("block_no"),
            substr("text", head_length + 1).alias("text"),
        ),
    )
    text = array_join(sort_array(collect_list(struct("range_no", "text")))["text"], "")
    parts_by_block = resolved_ranges.select(
        *file_columns, "range_no", inline(parts)
    ).groupBy(*file_columns, "block_no")
    block_lines = parts_by_block.agg(_lines(text).alias("lines"))
    blocks = materialize_blocks(
        block_lines.withColumns(
            {"n_lines": size("lines"), "first_line": get("lines", 0)}
        )
    )

    running_window = Window.partitionBy("upload_id").orderBy("block_no")
    file_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counts = blocks.select(
        "upload_id",
        "block_no",
        (F.sum("n_lines").over(running_window) - col("n_lines")).alias("lines_before"),
        greatest(F.sum("n_lines").over(file_window) - 1, lit(0)).alias("n_records"),
        first("first_line", ignorenulls=True).over(file_window).alias("header"),
    )
    return blocks.join(
        materialize(counts, "line-counts"), ["upload_id", "block_no"]
    ).select(
        *file_columns,
        fields(col("header")).alias("header"),
        F.slice(
            "lines", when(col("lines_before") == 0, 2).otherwise(1), col("n_lines")
        ).alias("records"),
        lit(False).alias("unclosed_quote"),
        "n_records",
        "block_no",
        greatest(col("lines_before") - 1, lit(0)).alias("rows_before"),
    )


def _lines(text: Column) -> Column:
    return array_remove(regexp_extract_all(text, lit(_RECORD), 1), "")


def aggregate_per_file(blocks: DataFrame, **aggregates: Column) -> DataFrame:
    """Aggregate blocks to one row per file, without content; ``aggregates`` replace block columns of the same name."""
    file_columns = [
        name
        for name in blocks.columns
        if name not in (*BLOCK_COLUMNS, "columns", *aggregates)
    ]
    return blocks.groupBy(*file_columns).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )


def fields(record: Column) -> Column:
    """Split a record into fields, unquoting them but preserving whitespace."""
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def n_fields(record: Column) -> Column:
    """Count a record's fields. Records with no quotes are counted by their commas, without splitting."""
    n_commas = octet_length(record) - octet_length(replace(record, lit(",")))
    n_field_matches = regexp_count(concat(record, lit(",")), lit(f"{_FIELD},"))
    return when(record.contains('"'), n_field_matches).otherwise(n_commas + 1)


def explode_records(blocks: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode blocks to one row per ``record``, with ``keep_columns``, its one-based ``row_no`` in the file and ``fields``."""
    exploded = blocks.select(
        *keep_columns, "rows_before", posexplode("records").alias("place", "record")
    )
    row_no = (col("rows_before") + col("place") + 1).alias("row_no")
    return with_expensive_columns(
        exploded.select(*keep_columns, row_no, "record"), fields=_record_fields()
    )


@built_once
def _record_fields() -> Column:
    return fields(col("record"))


def get_field_by_name(name: str) -> Column:
    """Return the ``fields`` entry at the position of ``name`` in ``columns``, or null if the file or record lacks it."""
    return get("fields", array_position("columns", name).cast("int") - 1)


def _unquote(field: Column) -> Column:
    quoted_prefix_pattern = rf'\A"({_INSIDE_QUOTES})"'
    unescaped = replace(
        regexp_extract(field, quoted_prefix_pattern, 1), lit('""'), lit('"')
    )
    suffix = regexp_replace(field, quoted_prefix_pattern, "")
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)
