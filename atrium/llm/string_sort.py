"""Multikey quicksort (Bentley and Sedgewick, 1997) over slices of a shared buffer."""

from __future__ import annotations

import numpy as np

from atrium.llm.arrays import lanes, sizes_to_offsets, sizes_to_run_ids, ranges

# A token holds up to seven string bytes, with the number of valid bytes in its lowest byte.
TOKEN_BYTES = 7
_HIGH_BYTE_MASKS = np.array(
    [256**8 - 256 ** (8 - n) for n in range(TOKEN_BYTES + 1)], np.uint64
)


def multikey_quicksort(
    data: bytes, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and longest common prefix (LCP) array of the strings ``data[start : start + size]``.

    Each segment is partitioned three ways around a pivot token, and only the equal partition advances
    to the next token. Each step is vectorized across all active segments.
    """
    words = lanes(data, ">")

    def read_tokens(string_ids: np.ndarray, depths: np.ndarray) -> np.ndarray:
        n_valid_bytes = np.minimum(sizes[string_ids] - depths, TOKEN_BYTES)
        return words[starts[string_ids] + depths] & _HIGH_BYTE_MASKS[
            n_valid_bytes
        ] | n_valid_bytes.astype(np.uint64)

    order = np.arange(len(starts))
    lcp = np.zeros(len(starts), np.int64)
    if len(starts) < 2:
        return order, lcp
    rng = np.random.default_rng(0)
    segment_starts, segment_sizes, depths = (
        np.array([0]),
        np.array([len(starts)]),
        np.array([0]),
    )
    while len(segment_starts):
        segment_ids = sizes_to_run_ids(segment_sizes)
        positions = ranges(segment_starts, segment_sizes)
        string_ids = order[positions]
        tokens = read_tokens(string_ids, depths[segment_ids])
        pivots = tokens[
            sizes_to_offsets(segment_sizes)[:-1] + rng.integers(segment_sizes)
        ]
        partition_ids = (
            3 * segment_ids
            + (tokens >= pivots[segment_ids])
            + (tokens > pivots[segment_ids])
        )
        order[positions] = string_ids[np.argsort(partition_ids, kind="stable")]
        has_predecessor = positions > segment_starts[segment_ids]
        lcp[positions[has_predecessor]] = depths[segment_ids[has_predecessor]]

        partition_sizes = np.bincount(
            partition_ids, minlength=3 * len(segment_starts)
        ).reshape(-1, 3)
        is_active = partition_sizes > 1
        is_active[:, 1] &= pivots & 0xFF == TOKEN_BYTES
        segment_starts = (
            segment_starts[:, None] + partition_sizes.cumsum(axis=1) - partition_sizes
        )[is_active]
        depths = (depths[:, None] + [0, TOKEN_BYTES, 0])[is_active]
        segment_sizes = partition_sizes[is_active]

    # Adjacent strings diverge, or both end, within the token at which they last shared a segment.
    prev_tokens = read_tokens(order[:-1], lcp[1:])
    next_tokens = read_tokens(order[1:], lcp[1:])
    n_equal_bytes = (
        (prev_tokens ^ next_tokens)[:, None] & _HIGH_BYTE_MASKS[1:] == 0
    ).sum(axis=1)
    lcp[1:] += np.minimum(
        n_equal_bytes,
        np.minimum(prev_tokens & 0xFF, next_tokens & 0xFF).astype(np.int64),
    )
    return order, lcp
