"""Union and difference of posting lists, using galloping search (Bentley and Yao, 1976).

Merging ``m`` ids into ``n`` takes about ``m log(n / m)`` comparisons, so a short list is cheap to merge
even into a very long one. All lists must be sorted in ascending order and free of duplicates.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

import numpy as np

_STRIDE = 16


def galloping_search(ids: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return each target's left insertion point in ``ids``, i.e. the number of smaller ids.

    Every sixteenth target is located first. The rest start from the nearest preceding one, double their
    step until they overshoot, and then halve it. Each step is vectorized across all targets.
    """
    if len(targets) > 1:
        positions = np.repeat(galloping_search(ids, targets[::_STRIDE]), _STRIDE)[
            : len(targets)
        ]
    else:
        positions = np.zeros(len(targets), np.int64)

    def advance(active: np.ndarray, step: int) -> np.ndarray:
        active = active[positions[active] + step <= len(ids)]
        active = active[ids[positions[active] + step - 1] < targets[active]]
        positions[active] += step
        return active

    # Entry i holds the indices of the searches that advanced by 2 ** i.
    active_by_level = [advance(np.arange(len(targets)), 1)]
    while len(active_by_level[-1]):
        active_by_level.append(advance(active_by_level[-1], 1 << len(active_by_level)))
    for level in reversed(range(len(active_by_level))):
        advance(active_by_level[level], 1 << level)
    return positions


def difference(ids: np.ndarray, excluded_ids: np.ndarray) -> np.ndarray:
    """Return the ids that are not in ``excluded_ids``."""
    return ids[_absent_mask(excluded_ids, ids, galloping_search(excluded_ids, ids))]


def union(posting_lists: Iterable[np.ndarray]) -> np.ndarray:
    """Return the union by a k-way merge in Huffman order, repeatedly merging the shortest list into the second shortest."""
    heap = [(len(ids), list_index, ids) for list_index, ids in enumerate(posting_lists)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, _, shorter), (_, list_index, longer) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        positions = galloping_search(longer, shorter)
        is_new = _absent_mask(longer, shorter, positions)
        merged = np.insert(longer, positions[is_new], shorter[is_new])
        heapq.heappush(heap, (len(merged), list_index, merged))
    return heap[0][2] if heap else np.empty(0, np.int64)


def _absent_mask(
    ids: np.ndarray, targets: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    return (
        ids.take(positions, mode="clip") != targets
        if len(ids)
        else np.ones(len(targets), bool)
    )
