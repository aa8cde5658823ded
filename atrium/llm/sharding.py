"""Shuffle a table into shards with a seeded two-pass external shuffle in pure Spark SQL.

The first pass distributes rows uniformly over buckets that fit in memory, by a seeded hash of their key. In the
second, each task shuffles and writes one bucket: the same hash splits the bucket into small sub-buckets
(cells), and each is shuffled with Fisher-Yates. The concatenated cells form a uniformly random permutation,
which is split into shards whose row counts differ by at most one. Each task therefore writes consecutive
slots, and full rows cross the network only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    count_distinct,
    first,
    lit,
    map_keys,
    map_values,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from atrium.operators.frames import quoted
from atrium.operators.ordered import with_position
from atrium.scratch import materialize, materialize_unless_scan, written

BUCKET_BYTES = 32 << 20
# The per-row cost of Fisher-Yates grows with the cell size.
CELL_ROWS = 256


def shuffle_into_shards(
    rows: DataFrame,
    n_shards: int,
    key: Sequence[str] = ("doc_id",),
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's contiguous position within the shard.

    With a unique key, the result depends only on the rows and the seed, not on input partitioning or order.
    Null is a valid key. If there are duplicate keys, all rows are first materialized with a unique id, so that
    duplicates are distributed independently. No rows are dropped; with fewer rows than shards, some shards are
    empty. Existing ``shard`` or ``slot`` columns are replaced. A very large row only needs to fit in task memory.
    """
    if min(n_shards, bucket_bytes, cell_rows) < 1:
        raise ValueError("n_shards, bucket_bytes and cell_rows must be positive")
    data_columns = map(quoted, rows.drop("shard", "slot").columns)
    keyed_df = materialize_unless_scan(
        rows.select(
            struct(*map(quoted, key)).alias("identity"),
            struct(*data_columns).alias("row"),
        )
    )
    row_bytes = _estimate_value_bytes(col("row"), keyed_df.schema["row"].dataType)
    n_rows, n_keys, n_bytes = keyed_df.agg(
        count("*"), count_distinct("identity"), F.sum(row_bytes)
    ).first()
    if n_keys < n_rows:
        unique_key = struct("identity", monotonically_increasing_id().alias("serial"))
        keyed_df = materialize(keyed_df.withColumn("identity", unique_key), "numbered")

    min_buckets = (n_bytes or 0) // bucket_bytes + 1
    n_cells = max(min_buckets, -(-n_rows // cell_rows))
    n_buckets = min(
        n_cells, max(min_buckets, rows.sparkSession.sparkContext.defaultParallelism)
    )
    hashed_df = keyed_df.withColumn(
        "cell", pmod(xxhash64(lit(seed), "identity"), lit(n_cells))
    )
    cell_sizes_df = with_position(
        hashed_df.groupBy("cell").count(), [], ["cell"], col("count")
    )
    # Each cell's size and start offset are shuffled as a header row, whose null identity sorts first.
    cell_headers_df = materialize(
        cell_sizes_df.select("cell", "count", "n_before"), "cells"
    )
    combined_df = hashed_df.unionByName(cell_headers_df, allowMissingColumns=True)
    bucketed_df = combined_df.withColumn(
        "bucket", F.expr(f"CAST(cell * {n_buckets} DIV {n_cells} AS INT)")
    )

    cell_window = (
        Window.partitionBy("bucket", "cell")
        .orderBy("identity")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cell_size, cell_start, row_number = (
        expr.over(cell_window)
        for expr in (first("count"), first("n_before"), F.row_number())
    )
    shuffled_df = (
        bucketed_df.repartitionById(n_buckets, "bucket")
        .withColumns(
            {"count": cell_size, "n_before": cell_start, "arrival": row_number - 2}
        )
        .filter(col("arrival") >= 0)
        .withColumn(
            "place",
            col("n_before")
            + _fisher_yates_position(col("arrival"), col("count"), col("cell"), seed),
        )
        .withColumn(
            "shard", F.expr(f"CAST(place * {n_shards} DIV {max(1, n_rows)} AS INT)")
        )
    )
    return shuffled_df.selectExpr(
        "row.*",
        "shard",
        f"place - (shard * {n_rows}L + {n_shards - 1}) DIV {n_shards} AS slot",
    )


def write_shards(
    rows: DataFrame,
    path: str,
    n_shards: int,
    key: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Write the output of :func:`shuffle_into_shards` to new ``path/shard=N`` directories, and read it back.

    Reading a shard's files in filename order yields its rows in slot order.
    """
    return written(
        shuffle_into_shards(rows, n_shards, key, seed).sortWithinPartitions(
            "shard", "slot"
        ),
        path,
        "shard",
    )


def swap_index(step: Column, cell: Column, seed: int) -> Column:
    """Return the index in ``0 .. step`` that Fisher-Yates swaps with index ``step``."""
    return pmod(xxhash64(lit(seed), cell, step), step + 1)


def _fisher_yates_position(
    initial_position: Column, cell_size: Column, cell: Column, seed: int
) -> Column:
    """Return the shuffled position, within its cell, of the row at ``initial_position``.

    Spark arrays are immutable, so each row replays the swaps to track its own position: it first
    moves at its own step, and then whenever a later step selects its current position.
    """
    first_step = initial_position.cast("long")
    return aggregate(
        sequence(first_step, cell_size - 1),
        swap_index(first_step, cell, seed),
        lambda position, step: when(
            (swap_index(step, cell, seed) == position) & (step > first_step), step
        ).otherwise(position),
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's in-memory size in bytes."""
    if isinstance(data_type, StructType):
        content_bytes = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            lit(0),
        )
    elif isinstance(data_type, MapType):
        keys_and_values = (map_keys(value), data_type.keyType), (
            map_values(value),
            data_type.valueType,
        )
        content_bytes = sum(
            _estimate_value_bytes(array, ArrayType(element_type))
            for array, element_type in keys_and_values
        )
    elif isinstance(data_type, ArrayType):
        content_bytes = aggregate(
            value,
            lit(0).cast("long"),
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
    else:
        content_bytes = (
            octet_length(value)
            if isinstance(data_type, (StringType, BinaryType))
            else lit(0)
        )
    return coalesce(content_bytes.cast("long"), lit(0)) + 8
