"""Measure the overlap between corpus filters and how many rows each removes under every execution order.

1. Evaluate each filter once per row, and assign dense row ids.
2. For each corpus part and id range, build a posting list per filter: the sorted ids of the rows that fail it.
   Ranges are bounded in size, so a large part is distributed across many tasks.
3. The rows a filter removes depend only on the *set* of preceding filters: its list minus the union of theirs.
   Compute these differences once per set using galloping merges, and emit only their counts from each task.
4. Sum the counts across ranges, and join them to the steps of each order.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    count,
    expr,
    lit,
    max_by,
    monotonically_increasing_id,
    sort_array,
    when,
)

from atrium.llm.arrays import sizes_to_offsets, sizes_to_run_ids, runs
from atrium.llm.postings import difference, union
from atrium.llm.tasks import Batches, map_batches
from atrium.operators.frames import literal_frame, quoted
from atrium.scratch import materialize

IDS_PER_RANGE = 1 << 16
_IDS_PER_BATCH = 1 << 19

# (filter index, bitmask of the preceding filters)
FilterState = tuple[int, int]


def audit_filters(
    rows: DataFrame,
    fail_conditions: Mapping[str, Column],
    part: Column,
    losses: Mapping[str, Column] | None = None,
    orders: Iterable[Sequence[str]] | None = None,
    ids_per_range: int = IDS_PER_RANGE,
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` (array of names) and 1-based ``step``, with its ``filter``.

    ``fail_conditions`` maps each filter name to the condition under which a row fails it. ``orders`` defaults to
    all permutations; pass a subset when there are many filters. The metrics are row counts within each part:

    * ``kept`` and ``removed``: rows remaining after the step, and rows removed by it;
    * ``redundant``: rows that fail the filter but were removed by an earlier step;
    * ``unique_fails``: rows that fail only this filter;
    * one column per key of ``losses``: rows removed by the step despite meeting that condition;
    * ``shapley``: the filter's ``removed`` summed over all orders. Divide by the order count for its Shapley value.

    Null conditions are treated as false, and a null part as an empty string. Duplicate rows are counted
    individually. Empty input produces an empty result. Only the columns used by the conditions are read.
    """
    names, losses = list(fail_conditions), dict(losses or {})
    orders = list(
        dict.fromkeys(map(tuple, permutations(names) if orders is None else orders))
    )
    if not names or any(sorted(order) != sorted(names) for order in orders):
        raise ValueError(
            "there must be a filter, and every order must name each filter once"
        )
    steps = [
        (list(order), step, name, *_encode_filter_state(names, name, order[: step - 1]))
        for order in orders
        for step, name in enumerate(order, 1)
    ]
    last_step_states = [
        _encode_filter_state(names, name, set(names) - {name}) for name in names
    ]
    states = sorted(
        {*(step[-2:] for step in steps), *last_step_states},
        key=lambda state: state[::-1],
    )

    postings_df = build_posting_lists(
        rows, [*fail_conditions.values(), *losses.values()], part, ids_per_range
    )
    count_cols = [
        "kept",
        "removed",
        "redundant",
        *(f"lost_{loss_idx}" for loss_idx in range(len(losses))),
    ]
    schema = ", ".join(
        [
            "part string, number long, earlier long",
            *(f"{col} long" for col in count_cols),
        ]
    )
    counts_df = map_batches(
        postings_df, partial(_sizes, states, len(names), ids_per_range), schema
    )
    totals_df = counts_df.groupBy("part", "number", "earlier").agg(
        *(F.sum(col).alias(col) for col in count_cols)
    )

    # Each window partition holds one row per filter state or order, regardless of the size of the part.
    filter_window = Window.partitionBy("part", "number")
    steps_schema = (
        "filter_order array<string>, step int, filter string, number long, earlier long"
    )
    return (
        totals_df.withColumn(
            "unique_fails", max_by("removed", "earlier").over(filter_window)
        )
        .join(
            literal_frame(rows.sparkSession, steps, steps_schema), ["number", "earlier"]
        )
        .select(
            *(
                "part",
                "filter_order",
                "step",
                "filter",
                "kept",
                "removed",
                "redundant",
                "unique_fails",
            ),
            *(
                expr(f"lost_{loss_idx} AS {quoted(name)}")
                for loss_idx, name in enumerate(losses)
            ),
            F.sum("removed").over(filter_window).alias("shapley"),
        )
    )


def build_posting_lists(
    rows: DataFrame,
    conditions: Sequence[Column],
    part: Column,
    ids_per_range: int = IDS_PER_RANGE,
) -> DataFrame:
    """Return ``n_rows`` and ``lists`` (the sorted ids matching each condition) per ``part`` and ``id_range``.

    Row ids are generated, so the input needs no key. They are materialized before use to keep them stable.
    """
    flags_df = rows.select(
        coalesce(part.cast("string"), lit("")).alias("part"),
        array(*conditions).alias("meets"),
    )
    indexed_df = materialize(
        flags_df.withColumn("id", monotonically_increasing_id()), "verdicts"
    )
    postings = (
        sort_array(collect_list(when(F.col("meets")[n], F.col("id"))))
        for n in range(len(conditions))
    )
    grouped = indexed_df.groupBy(
        "part", expr(f"id DIV {ids_per_range:d}").alias("id_range")
    )
    return grouped.agg(count("*").alias("n_rows"), array(*postings).alias("lists"))


def _encode_filter_state(
    names: Sequence[str], name: str, preceding_names: Iterable[str]
) -> FilterState:
    return names.index(name), sum(1 << names.index(other) for other in preceding_names)


def _sizes(
    states: Sequence[FilterState], n_filters: int, ids_per_range: int, batches: Batches
) -> Batches:
    for batch in batches:
        for rows in runs(
            sizes_to_offsets(batch["n_rows"].to_numpy())[:-1] // _IDS_PER_BATCH
        ):
            yield from _compute_range_counts(
                batch.take(rows), states, n_filters, ids_per_range
            )


def _compute_range_counts(
    ranges: pa.RecordBatch,
    states: Sequence[FilterState],
    n_filters: int,
    ids_per_range: int,
) -> Batches:
    """Yield per-range counts for each filter state. Ranges are concatenated to avoid many small merges."""
    flat_lists = ranges["lists"].flatten()
    n_lists = len(flat_lists) // len(ranges)

    def concat_postings(condition_idx: int) -> np.ndarray:
        lists = flat_lists.take(np.arange(condition_idx, len(flat_lists), n_lists))
        return (
            sizes_to_run_ids(lists.value_lengths().to_numpy()) * ids_per_range
            + lists.flatten().to_numpy() % ids_per_range
        )

    def count_by_range(ids: np.ndarray) -> np.ndarray:
        return np.bincount(ids // ids_per_range, minlength=len(ranges))

    postings = list(map(concat_postings, range(n_lists)))
    cached_mask, already_removed = 0, union([])
    for filter_idx, preceding_mask in states:
        if preceding_mask != cached_mask:
            cached_mask = preceding_mask
            already_removed = union(
                postings[i] for i in range(n_filters) if preceding_mask >> i & 1
            )
        removed = difference(postings[filter_idx], already_removed)
        n_removed = count_by_range(removed)
        yield pa.record_batch(
            {
                "part": ranges["part"],
                "number": np.full(len(ranges), filter_idx),
                "earlier": np.full(len(ranges), preceding_mask),
                "kept": ranges["n_rows"].to_numpy()
                - count_by_range(already_removed)
                - n_removed,
                "removed": n_removed,
                "redundant": count_by_range(postings[filter_idx]) - n_removed,
                **{
                    f"lost_{n}": n_removed - count_by_range(difference(removed, ids))
                    for n, ids in enumerate(postings[n_filters:])
                },
            }
        )
