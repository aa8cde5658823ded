"""Point lookups in large Parquet tables using Bloom filters and predicate pushdown.

The table is written with a Bloom filter on its key columns. The keys are pushed down to the scan, and the
reader skips row groups excluded by their Bloom filter and pages excluded by their min/max statistics.
Bloom filters have no false negatives, so no matching row is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.types import IntegralType, StringType, StructType

from atrium.operators.frames import estimated_bytes

# More keys than this would match nearly every row group anyway.
MAX_SEEK_KEYS = 1000
# Below this size, a full scan is faster than collecting the keys.
SMALLEST_TABLE_BYTES = 1 << 20

# Each key adds planning and codegen overhead. This many keys cost as much as scanning SMALLEST_TABLE_BYTES.
_KEYS_PER_SMALLEST_TABLE = 40
_MAX_SOURCE_BYTES = 16 << 20
# Up to this IN-list length, Parquet checks each value against a page's range; above it, only the list's min and max.
_VALUES_PER_LIST = 10
_ROWS_PER_GROUP = 1_000_000


def bloom_filter_options(
    schema: StructType, columns: Iterable[str]
) -> dict[str, object]:
    """Return writer options that add a Bloom filter to each supported column, sized adaptively per row group."""
    options = {
        "parquet.block.row.count.limit": _ROWS_PER_GROUP,
        "parquet.bloom.filter.adaptive.enabled": True,
        "parquet.bloom.filter.max.bytes": 4 << 20,
    }
    column_options = {"enabled": True, "fpp": 0.00001, "candidates.number": 13}
    for name in _seekable_columns(schema, columns):
        options |= {
            f"parquet.bloom.filter.{setting}#{name}": value
            for setting, value in column_options.items()
        }
    return options


def prefilter_by_keys(
    target: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return a superset of the target rows whose key is in ``source``. Key comparison is null-safe.

    The target is returned unfiltered if it is small, or if the keys are too many or too expensive to compute.
    """
    key_columns = _seekable_columns(target.schema, key)
    if (
        not key_columns
        or estimated_bytes(target) < SMALLEST_TABLE_BYTES
        or estimated_bytes(source) > _MAX_SOURCE_BYTES
    ):
        return target
    keys = source.select(*key_columns).distinct().take(MAX_SEEK_KEYS + 1)
    if (
        len(keys) > MAX_SEEK_KEYS
        or estimated_bytes(target)
        < len(keys) // _KEYS_PER_SMALLEST_TABLE * SMALLEST_TABLE_BYTES
    ):
        return target
    for index, name in enumerate(key_columns):
        values = {row[index] for row in keys}
        # Invalid UTF-8 bytes are replaced when collected to the driver, so such values would no longer match.
        if not any("\N{REPLACEMENT CHARACTER}" in str(value) for value in values):
            non_null_values = sorted(values - {None})
            in_filters = (
                col(name).isin(*batch)
                for batch in batched(non_null_values, _VALUES_PER_LIST)
            )
            # Check the full set first so that most scanned rows are rejected without evaluating every IN list.
            is_match = col(name).isin(non_null_values) & reduce(
                or_, in_filters, lit(False)
            )
            target = target.filter(
                is_match | isnull(name) if None in values else is_match
            )
    return target


def _seekable_columns(schema: StructType, columns: Iterable[str]) -> list[str]:
    return [
        name
        for name in columns
        if isinstance(schema[name].dataType, (StringType, IntegralType))
    ]
