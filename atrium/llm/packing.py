"""Bin packing of document pieces into training sequences, with a lower bound on the sequence count.

Pieces are hashed into partitions of bounded size, and each is packed by best-fit decreasing. Dual
feasible functions (Fekete and Schepers, 2001) give a lower bound per partition; one that meets its bound
is optimal and final. Partitions with an optimality gap move the pieces of their least-filled sequences to a
shared pool, where best-fit decreasing runs again and is accepted if it uses fewer sequences. Pools are
checked and merged the same way, so the number of shuffle rounds is logarithmic in the input size.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from atrium.llm.arrays import sizes_to_offsets, run_start_mask
from atrium.llm.tasks import map_groups, hint_shuffle_hash
from atrium.operators.frames import union_all
from atrium.scratch import materialize, materialize_steps

PIECES_PER_PARTITION = 50_000
PARTITIONS_PER_POOL = 4
PLACEMENT_COLUMNS = ["sequence_id", "offset", "group_id", "group_bound"]

# Highest order of staircase function evaluated for the lower bound, starting from 1.
_NUM_DUAL_FEASIBLE_FUNCTIONS = 20
_PLACEMENT_SCHEMA = "serial long, length long, part long, sequence_id long, offset long, group_id long, group_bound long"


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    pieces_per_partition: int = PIECES_PER_PARTITION,
) -> DataFrame:
    """Pack rows by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset`` in that sequence.

    ``group_id`` identifies the partition or pool where the sequence was finalized, and ``group_bound`` is a
    lower bound on the number of sequences for that group's pieces. Every row is placed, including duplicates.
    A null length is treated as 0, and one outside ``0 .. capacity`` raises an error. Input columns are
    preserved unless named like one of the four output columns; the packing step only processes lengths.
    """
    indexed_df = pieces.drop(*PLACEMENT_COLUMNS).select(
        monotonically_increasing_id().alias("serial"), struct("*").alias("row")
    )
    indexed_df = materialize(indexed_df, "pieces")
    lengths = indexed_df.select(
        "serial", coalesce(col("row.length").cast("long"), lit(0)).alias("length")
    )
    placements_df = materialize_steps(
        pieces.sparkSession,
        partial(_assign_placements, lengths, capacity, pieces_per_partition),
        "placed",
    )
    return indexed_df.join(hint_shuffle_hash(placements_df), "serial").select(
        "row.*", *PLACEMENT_COLUMNS
    )


def build_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with ``ids``, ``doc_ids`` and ``lengths`` in offset order."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's zero-based bin index, placing items longest first into the fullest bin that fits."""
    order = np.argsort(-lengths, kind="stable")
    bins_by_free_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    # Bit r of the mask is set while some bin has a remaining capacity of exactly r.
    free_space_mask, n_bins, assignments = 0, 0, []
    for length in lengths[order].tolist():
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            target_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            target_bin = n_bins
            n_bins = n_bins + 1
        bins_by_free_space[free_space - length].append(target_bin)
        free_space_mask |= 1 << (free_space - length)
        assignments.append(target_bin)
    bins = np.empty(len(lengths), np.int64)
    bins[order] = assignments
    return bins


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins in any valid packing.

    A dual feasible function rescales pieces so that any set that fit in a bin still fits; the rescaled total
    then gives a bound. This evaluates the identity and staircase functions, each composed with every threshold
    function, which drops pieces below a threshold and counts a full bin for those leaving less free space than that.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    functions = [(sizes, capacity)]
    for k in range(1, _NUM_DUAL_FEASIBLE_FUNCTIONS + 1):
        steps, remainders = np.divmod((k + 1) * sizes, capacity)
        functions.append(
            (np.where(remainders == 0, k * sizes, steps * capacity), k * capacity)
        )

    thresholds = np.arange(capacity // 2 + 1)
    n_below = sizes_to_offsets(counts)
    n_large = len(lengths) - n_below[capacity - thresholds + 1]
    bound = min(1, len(lengths))
    for scaled_sizes, scaled_capacity in functions:
        prefix_sums = sizes_to_offsets(counts * scaled_sizes)
        medium_totals = prefix_sums[capacity - thresholds + 1] - prefix_sums[thresholds]
        bound = max(bound, int((n_large - (-medium_totals // scaled_capacity)).max()))
    return bound


def _assign_placements(
    lengths: DataFrame, capacity: int, pieces_per_partition: int
) -> DataFrame:
    n_partitions = max(1, -(-lengths.count() // pieces_per_partition))
    # Start with one sequence per piece.
    pending_df = lengths.withColumns(
        {
            "part": pmod(xxhash64("serial"), lit(n_partitions)),
            "sequence_id": col("serial"),
        }
    )
    finalized_dfs = []
    while True:
        quota = pieces_per_partition // PARTITIONS_PER_POOL if n_partitions > 1 else 0
        placements_df = materialize(
            map_groups(
                pending_df,
                "part",
                partial(_repack_partition, capacity, quota),
                _PLACEMENT_SCHEMA,
            ),
            "packing",
        )
        finalized_dfs.append(
            placements_df.filter(col("group_id").isNotNull()).select(
                "serial", *PLACEMENT_COLUMNS
            )
        )
        pool_id = floor(col("part") / PARTITIONS_PER_POOL).alias("part")
        pending_df = placements_df.filter(col("group_id").isNull()).select(
            "serial", "length", "sequence_id", pool_id
        )
        if not quota or pending_df.isEmpty():
            return union_all(finalized_dfs)
        n_partitions = -(-n_partitions // PARTITIONS_PER_POOL)


def _repack_partition(capacity: int, quota: int, pieces: pa.Table) -> pa.Table:
    """Pack one partition. If it exceeds its lower bound, up to ``quota`` pieces get a null ``group_id`` for repacking."""
    pieces = pieces.sort_by("serial")
    row_ids = pieces["serial"].to_numpy()
    lengths = pieces["length"].to_numpy()
    if lengths.min() < 0 or lengths.max() > capacity:
        raise ValueError(f"lengths must lie between 0 and {capacity}")
    current_bins = np.unique(pieces["sequence_id"].to_numpy(), return_inverse=True)[1]
    bins = min(current_bins, best_fit_decreasing(lengths, capacity), key=np.max)

    loads = np.bincount(bins, lengths)
    is_pooled_bin = np.zeros(len(loads), bool)
    if len(loads) > bin_count_lower_bound(lengths, capacity):
        load_order = np.argsort(loads, kind="stable")
        is_pooled_bin[load_order] = (
            np.cumsum(np.bincount(bins)[load_order]) <= quota
        ) & (loads[load_order] < capacity)
    is_pooled_piece = is_pooled_bin[bins]

    order = np.argsort(bins, kind="stable")
    bin_starts = np.flatnonzero(run_start_mask(bins[order]))
    prefix_sums = sizes_to_offsets(lengths[order])
    offsets = np.empty(len(bins), np.int64)
    offsets[order] = prefix_sums[:-1] - prefix_sums[bin_starts][bins[order]]
    placement = {
        "sequence_id": row_ids[order[bin_starts]][bins],
        "offset": offsets,
        "group_id": pa.array(
            np.full(len(bins), row_ids[is_pooled_piece.argmin()]), mask=is_pooled_piece
        ),
        "group_bound": np.full(
            len(bins), bin_count_lower_bound(lengths[~is_pooled_piece], capacity)
        ),
    }
    return pa.table(
        {"serial": row_ids, "length": lengths, "part": pieces["part"], **placement}
    )
