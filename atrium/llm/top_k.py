"""Exact top-k inner product search using the threshold algorithm (Fagin, Lotem and Naor, 2001).

Candidates are hash-partitioned into blocks, and each block is sorted once per dimension. A query scans each
sorted list from the top or bottom, depending on the sign of its component, and scores the candidates it
encounters. The values at the current depth give an upper bound on the scores of unseen candidates, and the
query stops once that bound cannot beat its k-th result. Queries are also processed in blocks, so scoring is
a matrix multiplication.

Candidate blocks are searched in waves of increasing size. A query starts each wave with its current k-th
score as a lower bound, so it terminates earlier and tasks emit only the few rows that reach that score.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from atrium.llm.arrays import sizes_to_run_ids, ranges
from atrium.llm.parcels import pack, unpack
from atrium.llm.tasks import map_group_pairs, map_groups
from atrium.operators.frames import empty_frame
from atrium.scratch import materialize, materialize_blocks

CANDIDATES_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 8192
# Blocks of high-dimensional vectors have fewer rows, so that task memory doesn't grow with the dimension.
COMPONENTS_PER_BLOCK = 1 << 21
WAVE_GROWTH = 32

_SCORES_PER_BATCH = 1 << 21
_INT64_INFO = np.iinfo(np.int64)
_MATCH_SCHEMA = pa.schema(
    dict.fromkeys(["query_id", "query_key", "vec_id", "score"], pa.int64())
)
_MATCH_DDL = ", ".join(f"{name} long" for name in _MATCH_SCHEMA.names)
_SORTED_BLOCK_SCHEMA = "block long, ids binary, vectors binary, lists binary"


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite component."""
    doubles = vector.cast("array<double>")
    is_finite = forall(doubles, lambda x: F.abs(x) < float("inf"))
    return when(is_finite, transform(doubles, lambda x: floor(x * scale)))


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, exclude_own: bool = True
) -> DataFrame:
    """Return each query's top ``k`` candidates: ``query_id``, ``rank`` (one-based), ``vec_id`` and the exact ``score``.

    Both DataFrames need ``vec_id`` and ``vector``, an array of integers; other columns are not read. Ties are
    broken by the smaller ``vec_id``. With ``exclude_own``, a query skips candidates with its own id. Rows with
    a null id, vector or component are dropped, and identical rows are deduplicated. An id with several vectors
    is treated as several queries or candidates. Shorter vectors are zero-padded. Scores are clamped to the
    int64 range.
    """
    if k < 1:
        raise ValueError("k must be positive")
    query_vectors = _prepare_vectors(queries)
    candidate_vectors = _prepare_vectors(candidates)
    n_query_blocks, n_candidate_blocks = _block_counts(query_vectors, candidate_vectors)
    partitioned_candidates = candidate_vectors.withColumn(
        "block", pmod("key", lit(n_candidate_blocks))
    )
    blocks = materialize_blocks(
        map_groups(partitioned_candidates, "block", _sort_block, _SORTED_BLOCK_SCHEMA),
        "lists",
    )
    query_block = pmod("key", lit(n_query_blocks))
    first_tile = col("block") * n_query_blocks
    tiled_blocks = blocks.withColumn(
        "tile", explode(sequence(first_tile, first_tile + n_query_blocks - 1))
    )
    rank = row_number().over(
        Window.partitionBy("query_id", "query_key").orderBy(desc("score"), "vec_id")
    )

    top_k, first_block = empty_frame(queries.sparkSession, f"{_MATCH_DDL}, rank int"), 0
    while first_block < n_candidate_blocks:
        last_block = min(n_candidate_blocks - 1, first_block * WAVE_GROWTH)
        min_scores = top_k.filter(col("rank") == k).selectExpr(
            "query_id AS vec_id", "query_key AS key", "score AS floor"
        )
        tiles = sequence(
            *(
                block * n_query_blocks + query_block
                for block in (first_block, last_block)
            ),
            lit(n_query_blocks),
        )
        matches = map_group_pairs(
            query_vectors.join(min_scores, ["vec_id", "key"], "left").withColumn(
                "tile", explode(tiles)
            ),
            tiled_blocks.filter(col("block").between(first_block, last_block)),
            "tile",
            partial(_search_tile, k, exclude_own),
            _MATCH_DDL,
        )
        ranked = matches.union(top_k.drop("rank")).withColumn("rank", rank)
        top_k, first_block = (
            materialize(ranked.filter(col("rank") <= k), "best"),
            last_block + 1,
        )
    return top_k.select("query_id", "rank", "vec_id", "score")


def argsort_by_dimension(candidates: np.ndarray) -> np.ndarray:
    """Return one column per dimension, holding the candidate row indices in ascending order of value."""
    return np.argsort(candidates, axis=0, kind="stable")


def threshold_search(
    queries: np.ndarray,
    candidates: np.ndarray,
    lists: np.ndarray,
    k: int,
    excluded_ranges: tuple[np.ndarray, np.ndarray],
    floors: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Return the query row, candidate row and score of each top-k match, plus the number of scores computed.

    Ties are broken by the earlier row. Query ``i`` skips rows ``excluded_ranges[0][i] : excluded_ranges[1][i]``
    and ignores scores below ``floors[i]``. A floor equal to the int64 minimum means no lower bound.
    """
    n, n_dims = candidates.shape
    # A sort key orders by score and then by row. Doubles represent it exactly unless the components are very large.
    key_bound = (n_dims * _max_abs_value(queries) * _max_abs_value(candidates) + 2) * n
    dtype = (
        np.float64 if key_bound < 2**53 else np.int64 if key_bound < 2**63 else object
    )
    queries, candidates = queries.astype(dtype), candidates.astype(dtype)
    tie_breakers = np.arange(n)[::-1].astype(dtype)

    cutoff_keys = np.full(len(queries), -key_bound, dtype)
    if floors is not None:
        has_floor = floors > _INT64_INFO.min
        cutoff_keys[has_floor] = (
            floors[has_floor].astype(dtype).clip(1 - key_bound // n, key_bound // n) * n
            - 1
        )
    top_keys = np.repeat(cutoff_keys[:, None], k, axis=1)
    active = np.arange(len(queries))
    unseen = np.ones(n, bool)
    depth = 0
    n_scored = 0
    while len(active) and unseen.any():
        weights = queries[active]
        next_depth = min(n, depth + 1 + depth // 2)
        from_top, from_bottom = lists[::-1][depth:next_depth], lists[depth:next_depth]
        scanned_rows = np.append(
            from_top[:, (weights >= 0).any(axis=0)],
            from_bottom[:, (weights < 0).any(axis=0)],
        )
        new_rows = np.unique(scanned_rows[unseen[scanned_rows]])
        unseen[new_rows], depth, n_scored = (
            False,
            next_depth,
            n_scored + len(new_rows) * len(active),
        )
        for rows in np.array_split(
            new_rows, len(new_rows) * len(active) // _SCORES_PER_BATCH + 1
        ):
            sort_keys = weights @ candidates[rows].T * n + tie_breakers[rows]
            sort_keys[
                (excluded_ranges[0][active, None] <= rows)
                & (rows < excluded_ranges[1][active, None])
            ] = -key_bound
            improved = np.flatnonzero(
                (sort_keys > top_keys[active].min(axis=1, keepdims=True)).any(axis=1)
            )
            top_keys[active[improved]] = np.partition(
                np.hstack([top_keys[active[improved]], sort_keys[improved]]), -k, axis=1
            )[:, -k:]

        upper_bounds, lower_bounds = (
            candidates[rows[-1], np.arange(n_dims)] for rows in (from_top, from_bottom)
        )
        threshold = (
            np.maximum(weights * upper_bounds, weights * lower_bounds).sum(axis=1) * n
            + tie_breakers[unseen.argmax()]
        )
        active = active[threshold > top_keys[active].min(axis=1)]

    query_rows, columns = np.nonzero(top_keys > cutoff_keys[:, None])
    sort_keys = top_keys[query_rows, columns]
    return (
        query_rows,
        n - 1 - (sort_keys % n).astype(np.int64),
        sort_keys // n,
        n_scored,
    )


def _max_abs_value(matrix: np.ndarray) -> int:
    return max(1, int(matrix.max()), -int(matrix.min()))


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("long"), explode(array(col("vector").cast("array<long>")))
    )
    valid = typed.toDF("vec_id", "vector").filter(
        col("vec_id").isNotNull() & forall("vector", isnotnull)
    )
    return materialize(
        valid.distinct().withColumn("key", xxhash64("vec_id", "vector")), "vectors"
    )


def _block_counts(queries: DataFrame, candidates: DataFrame) -> list[int]:
    """Return the query and candidate block counts, sized for the longest vector because shorter ones are padded."""
    shapes = [
        df.agg(count("*"), zeroifnull(F.max(size("vector")))).first()
        for df in (queries, candidates)
    ]
    max_rows = max(1, COMPONENTS_PER_BLOCK // max(1, *(width for _, width in shapes)))
    limits = QUERIES_PER_BLOCK, CANDIDATES_PER_BLOCK
    return [
        max(1, -(-n_rows // min(limit, max_rows)))
        for (n_rows, _), limit in zip(shapes, limits, strict=True)
    ]


def _to_padded_matrix(table: pa.Table, min_width: int = 1) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to a common width."""
    column = table["vector"].combine_chunks()
    sizes = column.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), max(min_width, sizes.max())), np.int64)
    matrix[sizes_to_run_ids(sizes), ranges(0, sizes)] = column.flatten().to_numpy()
    return matrix


def _sort_block(candidates: pa.Table) -> pa.Table:
    candidates = candidates.sort_by("vec_id")
    ids = candidates["vec_id"].to_numpy()
    vectors = _to_padded_matrix(candidates)
    columns = {
        "ids": [ids.tobytes()],
        "vectors": [vectors.tobytes()],
        "lists": pack(argsort_by_dimension(vectors).ravel()),
    }
    return pa.table({"block": candidates["block"][:1], **columns})


def _search_tile(
    k: int, exclude_own: bool, queries: pa.Table, block: pa.Table
) -> pa.Table:
    if not len(queries) or not len(block):
        return _MATCH_SCHEMA.empty_table()
    ids, components = (
        np.frombuffer(block[name][0].as_py(), np.int64) for name in ("ids", "vectors")
    )
    vectors = components.reshape(len(ids), -1)
    lists = unpack(block["lists"]).reshape(len(ids), -1)
    query_ids = queries["vec_id"].to_numpy()
    min_scores = queries["floor"].fill_null(_INT64_INFO.min).to_numpy()
    excluded_ranges = np.searchsorted(ids, query_ids), np.searchsorted(
        ids, query_ids, "right" if exclude_own else "left"
    )
    weights = _to_padded_matrix(queries, vectors.shape[1])[:, : vectors.shape[1]]
    query_rows, candidate_rows, scores, _ = threshold_search(
        weights, vectors, lists, min(k, len(ids)), excluded_ranges, min_scores
    )
    if scores.dtype == object:
        scores = scores.clip(_INT64_INFO.min, _INT64_INFO.max)
    return pa.table(
        [
            query_ids[query_rows],
            queries["key"].take(query_rows),
            ids[candidate_rows],
            scores.astype(np.int64),
        ],
        schema=_MATCH_SCHEMA,
    )
