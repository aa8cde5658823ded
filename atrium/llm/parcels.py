"""Pack many small records with the same target partition into a single shuffle row.

Each shuffled row costs Spark dozens of bytes and a microsecond, which is too expensive per corpus
token. A payload stores a batch of records in columnar form, one binary value per column: ``int64``
values, which must be non-negative, as LEB128 varints, and hashes and floats as raw bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa

from atrium.llm.arrays import sizes_to_offsets, run_start_mask
from atrium.llm.words import binary_array, flatten


def payload_schema(column_names: Iterable[str]) -> str:
    return ", ".join(["part int", *(f"{name} binary" for name in column_names)])


def pack(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Encode each slice between ``offsets`` as one binary value. Defaults to a single slice of all values."""
    offsets = np.array([0, len(values)]) if offsets is None else offsets
    if values.dtype != np.int64:
        return binary_array(values.tobytes(), offsets * values.itemsize)
    max_width = max(1, -(-int(values.max(initial=0)).bit_length() // 7))
    if max_width == 1:
        return binary_array(values.astype(np.uint8), offsets)
    encoded = np.empty((len(values), max_width), np.uint8)
    is_used = np.ones((len(values), max_width), bool)
    sizes = np.ones(len(values), np.uint8)
    for byte_index in range(max_width - 1):
        low_bits = values.astype(np.uint8) & 127
        values = values >> 7
        is_used[:, byte_index + 1] = has_more = values > 0
        encoded[:, byte_index] = low_bits | (has_more.view(np.uint8) << 7)
        sizes += has_more
    encoded[:, -1] = values
    return binary_array(
        np.compress(is_used.ravel(), encoded.ravel()), sizes_to_offsets(sizes)[offsets]
    )


def unpack(column: pa.Array | pa.ChunkedArray, dtype: type = np.int64) -> np.ndarray:
    """Decode all payloads in the column into one concatenated array."""
    data, _ = flatten(
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    if dtype != np.int64:
        return np.frombuffer(data, dtype)
    encoded = np.frombuffer(data, np.uint8)
    positions = np.flatnonzero(encoded < 128)
    values = encoded[positions].astype(np.int64)
    has_more = np.ones(len(positions), bool)
    while True:
        positions -= 1
        prev_bytes = encoded.take(positions, mode="wrap")
        has_more &= prev_bytes > 127
        if not has_more.any():
            return values
        values <<= has_more * np.uint8(7)
        values |= (prev_bytes & 127) * has_more


def argsort_by_partition(partition_ids: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort records by partition, the order used by :func:`pack_by_partition`."""
    return np.argsort(
        partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0))),
        kind="stable",
    )


def pack_by_partition(
    partition_ids: np.ndarray, columns: Mapping[str, np.ndarray]
) -> pa.RecordBatch:
    """Pack the records into one payload row per distinct partition in ``partition_ids``."""
    order = argsort_by_partition(partition_ids)
    partition_starts = np.flatnonzero(run_start_mask(partition_ids[order]))
    offsets = np.append(partition_starts, len(partition_ids))
    packed = {name: pack(values[order], offsets) for name, values in columns.items()}
    return pa.record_batch(
        {"part": partition_ids[order[partition_starts]].astype(np.int32), **packed}
    )
