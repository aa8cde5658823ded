import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array_join, col, lit

from atrium.llm import queries
from atrium.llm.filter_audit import audit_filters, build_posting_lists
from atrium.llm.postings import difference, galloping_search, union
from atrium.llm.text_measures import compute_text_metrics
from atrium.operators.frames import literal_frame
from tests.llm.corpus import (
    assert_matches_corpus_sql,
    documents,
    preserves_clashing_columns,
    write_edge_case_data_dir,
    make_edge_case_documents,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_dicts

VERDICT_SCHEMA = "site string, x boolean, y boolean, z boolean, good boolean"
ID_SETS = st.sets(st.integers(-300, 300), max_size=200)


def as_list(ids) -> np.ndarray:
    return np.array(sorted(ids), np.int64)


def run_audit(df, **options):
    failures = {name: col(name) for name in "xyz"}
    audit_df = audit_filters(
        df, failures, col("site"), {"lost": col("good")}, **options
    )
    return audit_df.withColumn("filter_order", array_join("filter_order", ""))


def brute_force_audit(rows: list[tuple], orders: list[str]) -> list[tuple]:
    steps, shapley = [], Counter()
    for group_key in {row[0] or "" for row in rows}:
        members = [
            ({n for n, v in zip("xyz", row[1:4]) if v}, row[4])
            for row in rows
            if (row[0] or "") == group_key
        ]
        for order in orders:
            remaining = members
            for step, name in enumerate(order, 1):
                removed = [is_good for failed, is_good in remaining if name in failed]
                remaining = [member for member in remaining if name not in member[0]]
                n_redundant = sum(name in failed for failed, _ in members) - len(
                    removed
                )
                n_unique = sum(failed == {name} for failed, _ in members)
                steps.append(
                    (
                        group_key,
                        order,
                        step,
                        name,
                        len(remaining),
                        len(removed),
                        n_redundant,
                        n_unique,
                        removed.count(True),
                    )
                )
                shapley[group_key, name] += len(removed)
    return [(*step, shapley[step[0], step[3]]) for step in steps]


@given(st.lists(ID_SETS, max_size=6), ID_SETS)
def test_union_and_difference_match_set_operations(sets, ids):
    merged = union(map(as_list, sets))
    assert merged.tolist() == sorted(set().union(*sets))
    assert difference(as_list(ids), merged).tolist() == sorted(ids.difference(*sets))


@pytest.mark.parametrize(
    ("n_ids", "n_sought"), [(100_000, 3), (3, 100_000), (5000, 5000), (0, 4), (4, 0)]
)
def test_galloping_search_matches_binary_search(n_ids, n_sought):
    ids, targets = (
        as_list(random.Random(n).sample(range(200_000), n))
        for n in (n_ids, n_sought + 1)
    )
    assert (
        galloping_search(ids, targets[1:]).tolist()
        == np.searchsorted(ids, targets[1:]).tolist()
    )


@pytest.mark.parametrize("orders", [None, ["zxy"]])
def test_audit_counts_match_sequential_filtering(spark, no_broadcast, orders):
    rng = random.Random(22)
    rows = [
        (
            rng.choice(["hot"] * 5 + ["", None, "b"]),
            *rng.choices([True, False, None], k=4),
        )
        for _ in range(900)
    ]
    rows += [("spotless", False, False, False, True)] * 2
    flags_df = with_clashing_columns(
        literal_frame(spark, rows, VERDICT_SCHEMA).repartition(5), "id", "meets", "kept"
    )
    expected = brute_force_audit(
        rows, orders or list(map("".join, permutations("xyz")))
    )
    assert_same_rows(run_audit(flags_df, orders=orders, ids_per_range=37), expected)


def test_splits_large_group_into_bounded_sorted_posting_lists(spark):
    ranges = collect_dicts(
        build_posting_lists(
            spark.range(5000), [col("id") % 3 == 0], lit("all"), ids_per_range=64
        )
    )
    assert max(row["n_rows"] for row in ranges) == 64
    assert sum(len(row["lists"][0]) for row in ranges) == 1667
    assert all(row["lists"][0] == sorted(row["lists"][0]) for row in ranges)


def test_handles_empty_table_and_rejects_incomplete_filter_order(spark):
    assert (
        collect_dicts(run_audit(literal_frame(spark, [], VERDICT_SCHEMA)))
        == []
        == collect_dicts(compute_text_metrics(documents(spark, [])))
    )
    with pytest.raises(ValueError, match="each filter once"):
        run_audit(literal_frame(spark, [], VERDICT_SCHEMA), orders=["xy"])


def test_computes_text_metrics_for_edge_case_documents(spark, no_broadcast):
    rows = [
        *make_edge_case_documents(),
        (1, "Up up UP up\xa0up"),
        (2, "Up up UP up\xa0up"),
    ]
    metrics_df = compute_text_metrics(
        with_clashing_columns(documents(spark, rows), "n_words", "digest", "id")
    )
    assert preserves_clashing_columns(collect_dicts(metrics_df))

    def compute_expected_metrics(doc_id: int | None, text: str) -> tuple:
        words = text.encode().split()
        is_duplicate = any(
            None not in (doc_id, other_id)
            and other_id < doc_id
            and (other_text or "") == text
            for other_id, other_text in rows
        )
        return (
            doc_id,
            len(words),
            len(set(words)),
            len(re.findall("[A-Z]", text)),
            len(text),
            is_duplicate,
        )

    columns = (
        "doc_id",
        "n_words",
        "n_distinct_words",
        "n_capitals",
        "n_code_points",
        "is_copy",
    )
    assert_same_rows(
        metrics_df.select(*columns),
        [compute_expected_metrics(doc_id, text or "") for doc_id, text in rows],
    )


def test_query_matches_sql(spark, medium_dir, tmp_path):
    for data_dir in (medium_dir, write_edge_case_data_dir(tmp_path)):
        assert_matches_corpus_sql(
            queries.filter_interactions(spark, data_dir),
            "filter_interactions",
            data_dir,
        )
