import random
from functools import partial
from unittest import mock

import duckdb
import numpy as np
import pytest

from atrium.llm import queries, top_k
from atrium.llm.top_k import (
    quantize,
    argsort_by_dimension,
    threshold_search,
    top_inner_products,
)
from atrium.operators.frames import literal_frame
from atrium.sql_checks import load_check_sql
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_same_rows, evaluate


def vectors(spark, rows):
    return with_clashing_columns(
        literal_frame(spark, rows, "vec_id long, vector array<long>"),
        "key",
        "block",
        "tile",
    )


def brute_force_top_k(query_rows, candidate_rows, k, exclude_self=True):
    def get_distinct_valid_rows(rows):
        return {
            (i, tuple(vector))
            for i, vector in rows
            if None not in (i, vector) and None not in vector
        }

    for query_id, query in get_distinct_valid_rows(query_rows):
        candidates = [
            (i, vector)
            for i, vector in get_distinct_valid_rows(candidate_rows)
            if not exclude_self or i != query_id
        ]
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector, strict=False)), i)
            for i, vector in candidates
        )
        for rank, (negated_score, i) in enumerate(ranked[:k], 1):
            yield query_id, rank, i, min(-negated_score, 2**63 - 1)


@pytest.mark.parametrize(
    ("largest", "k", "exclude_own"), [(1, 5, True), (200, 5, False), (2**29, 400, True)]
)
def test_top_k_matches_brute_force(spark, largest, k, exclude_own):
    rng = random.Random(12)
    rows = [
        (i, [rng.randint(-largest, largest) for _ in range(4)]) for i in range(-20, 200)
    ]
    rows += [(i, rows[0][1]) for i in range(300, 400)]
    edge_cases = [
        (500, None),
        (501, [1, None]),
        (None, [1, 2]),
        (502, []),
        (503, [0] * 4),
        (504, [3] * 6),
        (7, [9]),
        rows[5],
    ]
    query_rows = rows[::9] + edge_cases
    candidate_rows = rows + edge_cases
    with mock.patch.multiple(
        top_k, CANDIDATES_PER_BLOCK=90, QUERIES_PER_BLOCK=15, WAVE_GROWTH=2
    ):
        result_df = top_inner_products(
            vectors(spark, query_rows), vectors(spark, candidate_rows), k, exclude_own
        )
    assert_same_rows(
        result_df, brute_force_top_k(query_rows, candidate_rows, k, exclude_own)
    )


def test_high_dimensional_vectors_use_smaller_blocks(spark):
    rng = random.Random(13)
    low_dim, high_dim = (
        [(i, [rng.randint(-9, 9) for _ in range(n_dims)]) for i in range(40)]
        for n_dims in (2, 100)
    )
    with mock.patch.object(top_k, "COMPONENTS_PER_BLOCK", 1000):
        assert top_k._block_counts(
            vectors(spark, low_dim[:20]), vectors(spark, low_dim)
        ) == [1, 1]
        assert top_k._block_counts(
            vectors(spark, low_dim[:20]), vectors(spark, high_dim)
        ) == [2, 4]
        result_df = top_inner_products(
            vectors(spark, high_dim[:20]), vectors(spark, high_dim), 3
        )
    assert_same_rows(result_df, brute_force_top_k(high_dim[:20], high_dim, 3))


def test_threshold_search_terminates_early():
    rng = np.random.default_rng(0)
    query_vectors = rng.integers(-99, 99, (20, 3))
    candidates = rng.normal(0, 99, (8000, 3)).astype(np.int64)
    search = partial(
        threshold_search,
        query_vectors,
        candidates,
        argsort_by_dimension(candidates),
        5,
        (np.zeros(20), np.zeros(20)),
    )
    query_idx, candidate_idx, scores, n_scored = search()
    exact = query_vectors @ candidates.T
    assert n_scored < 0.2 * exact.size
    assert np.array_equal(scores, exact[query_idx, candidate_idx])
    assert np.array_equal(
        np.sort(candidate_idx.reshape(20, 5)),
        np.sort(np.argsort(-exact, kind="stable")[:, :5]),
    )

    query_idx, _, scores, n_scored_with_bounds = search(floors=exact.max(axis=1))
    assert (
        set(zip(query_idx, scores, strict=True)) == set(enumerate(exact.max(axis=1)))
        and n_scored_with_bounds < n_scored
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, [1])], [(1, [2**62, 2**62]), (2, [2**62, 1])]]
)
def test_handles_small_inputs_and_score_overflow(spark, rows):
    assert_same_rows(
        top_inner_products(vectors(spark, rows), vectors(spark, rows), 3),
        brute_force_top_k(rows, rows, 3),
    )


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    values = [
        [0.5, -0.001, 0.0],
        [],
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
    ]
    assert evaluate(spark, lambda v: quantize(v, 256), values, "array<float>") == [
        [128, -1, 0],
        [],
        *[None] * 4,
    ]


def test_query_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(load_check_sql("nearest_embeddings")).fetchall()
    assert_same_rows(queries.nearest_embeddings(spark, medium_dir), expected)
