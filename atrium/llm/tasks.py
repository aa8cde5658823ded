"""Helpers for running vectorized code over documents in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8, struct, xxhash64

from atrium.llm.arrays import sizes_to_offsets
from atrium.shipping import ship_package

BLOCK_BYTES = 1 << 20
ROW_KEY = ["id_key", "text_key"]
# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
_ROW_BYTES = 256

Batches = Iterable[pa.RecordBatch]


def row_key() -> list[Column]:
    """Return non-null join keys that distinguish documents unless both ``doc_id`` and ``text`` are equal."""
    return [xxhash64("doc_id").alias("id_key"), xxhash64("text").alias("text_key")]


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add the row key and nest the original columns in the struct ``row`` to avoid name collisions."""
    return docs.select(*row_key(), struct("*").alias("row"))


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to per-document results.

    These grow with the corpus and expand to many times their stored size, so they must not be broadcast.
    Unlike a sort-merge join, a hash join doesn't sort the documents.
    """
    return df.hint("shuffle_hash")


def block_bounds(texts: pa.Array, block_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``block_bytes``. An oversized text gets its own slice."""
    offsets = sizes_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + block_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def blocks(
    batches: Batches, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks that each hold a bounded amount of ``text``."""
    for batch in batches:
        for rows in block_bounds(batch["text"], block_bytes):
            yield batch[rows]
        # Arrow would otherwise retain the blocks' memory, even while the worker is idle or runs another operator.
        pa.default_memory_pool().release_unused()


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def map_groups(
    df: DataFrame, key: str, function: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply a function to each group. The caller must bound the group size."""
    ship_package(df.sparkSession)

    def apply(group: pa.Table) -> pa.Table:
        return function(group)

    return df.groupBy(key).applyInArrow(apply, schema)


def map_group_pairs(
    left: DataFrame,
    right: DataFrame,
    key: str,
    function: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by key and apply a function to each pair. The caller must bound the group sizes."""
    ship_package(left.sparkSession)
    return (
        left.groupBy(key)
        .cogroup(right.groupBy(key))
        .applyInArrow(lambda a, b: function(a, b), schema)
    )


def make_text_udf(
    spark: SparkSession,
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[[Column], Column]:
    """Wrap a function over blocks of texts as an Arrow UDF. Invalid UTF-8 input is replaced with U+FFFD."""
    ship_package(spark)

    @arrow_udf(result_type)
    def apply_in_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[rows]) for rows in block_bounds(texts, block_bytes)]
        )

    # Mark the UDF nondeterministic so that the optimizer never copies it into a filter and evaluates it twice.
    nondeterministic_udf = apply_in_blocks.asNondeterministic()
    return lambda text: nondeterministic_udf(make_valid_utf8(text))
