import random
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, count, floor, lead, lit, when

from atrium.operators.components import connected_components
from atrium.operators.frames import empty_frame, literal_frame, repartition_if_small
from atrium.operators.joins import anchor, extract_anchors, as_of_join, join_dimension
from atrium.operators.latest import first_per_key, last_per_key
from atrium.operators.merge import merge, split_by_keys, get_new_rows, update
from atrium.operators.ordered import with_lead, with_position
from atrium.operators.totals import with_grand_total
from tests.support import (
    assert_same_rows,
    at,
    evaluate,
    max_partition_share,
    get_executed_plan,
    session_settings,
    collect_sorted_tuples,
    count_unbounded_broadcasts,
)


def create_skewed_df(spark, n_rows: int):
    """Return a skewed DataFrame in which a third of the rows have key 0 and a few have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 50 != 1, col("id") % 997)
    return spark.range(n_rows).withColumn("key", key)


def test_deduplication_by_key_preserves_nulls(spark):
    df = literal_frame(
        spark,
        [("a", 1, "old"), ("a", 2, None), (None, 1, "x")],
        "key string, version int, value string",
    )
    assert collect_sorted_tuples(
        last_per_key(df, ["key"], ["version"], n=count("*"))
    ) == [(None, 1, "x", 1), ("a", 2, None, 2)]
    assert collect_sorted_tuples(first_per_key(df, ["key"], ["version"]), "value") == [
        ("old",),
        ("x",),
    ]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_plain_join(spark, no_broadcast, how):
    fact_df = create_skewed_df(spark, 5000)
    dim_df = spark.range(0, 997, 2).selectExpr(
        "CAST(id AS INT) AS key", "id * 7 AS value"
    )
    assert_same_rows(
        join_dimension(fact_df, dim_df, ["key"], ["id"], how),
        collect_sorted_tuples(fact_df.join(dim_df, "key", how)),
    )


def test_salted_join_reduces_partition_skew(spark, no_broadcast):
    fact_df = create_skewed_df(spark, 60_000)
    dim_df = spark.range(997).select(col("id").alias("key"))
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert max_partition_share(fact_df.join(dim_df, "key")) > 0.35
        assert (
            max_partition_share(
                join_dimension(fact_df, dim_df, ["key"], ["id"], "inner")
            )
            < 0.2
        )


def test_join_dimension_broadcasts_only_small_dimensions(spark):
    def count_broadcasts(n_dim_rows: int) -> int:
        dim_df = spark.range(n_dim_rows).select(col("id").alias("key"))
        return count_unbounded_broadcasts(
            get_executed_plan(
                join_dimension(create_skewed_df(spark, 10**9), dim_df, ["key"], ["id"])
            )
        )

    assert (count_broadcasts(100), count_broadcasts(10**9)) == (1, 0)


def test_repartition_if_small_skips_large_input(spark):
    large_df = spark.range(10**9)
    assert repartition_if_small(large_df, "id") is large_df


def test_extract_anchors_includes_anchor_of_every_substring(spark):
    text = "a🙂\nbé a"
    substrings = [
        text[start:end]
        for start in range(len(text))
        for end in range(start + 1, len(text) + 1)
    ]
    assert all(
        evaluate(
            spark,
            lambda substring: array_contains(
                extract_anchors(lit(text)), anchor(substring)
            ),
            substrings,
        )
    )


def test_as_of_join_matches_brute_force(spark):
    rng = random.Random(3)
    start = at("2025-09-27")
    max_age = timedelta(hours=5)

    def make_random_rows(n: int) -> list:
        return [
            (
                rng.choice([1, 2, None]),
                start + timedelta(minutes=20 * rng.randrange(400)),
            )
            for _ in range(n)
        ]

    def get_latest_reading_time(key, event_time):
        return max(
            (
                t
                for k, t in readings
                if k == key is not None and event_time - max_age <= t <= event_time
            ),
            default=None,
        )

    events = make_random_rows(600)
    readings = set(make_random_rows(90))
    joined_df = as_of_join(
        literal_frame(spark, events, "key int, at timestamp_ntz"),
        literal_frame(spark, readings, "key int, taken timestamp_ntz"),
        ["key"],
        "at",
        "taken",
        max_age,
    )
    assert_same_rows(
        joined_df,
        [
            (key, event_time, get_latest_reading_time(key, event_time))
            for key, event_time in events
        ],
    )


@pytest.mark.parametrize("slice_width", [1, 7, 10_000])
def test_with_lead_matches_window_lead(spark, slice_width):
    df = create_skewed_df(spark, 3000)
    actual_df = with_lead(
        df, "following", col("id"), ["key"], ["id"], floor(col("id") / slice_width)
    )
    expected_df = df.withColumn(
        "following", lead("id").over(Window.partitionBy("key").orderBy("id"))
    )
    assert_same_rows(actual_df, collect_sorted_tuples(expected_df))


def test_with_position_matches_window_sum_across_partitions(spark):
    df = create_skewed_df(spark, 3000)
    weight = col("id") % 5
    window = Window.partitionBy("key")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual_df = with_position(df, ["key"], ["id"], weight)
    expected_df = df.select(
        "*",
        F.sum(weight).over(window.orderBy("id")) - weight,
        F.sum(weight).over(window),
    )
    assert_same_rows(actual_df, collect_sorted_tuples(expected_df))


def test_merge_overwrites_with_nulls_and_matches_null_keys(spark):
    schema = "key string, version int, value string, n bigint"
    target_df = literal_frame(
        spark,
        [("a", 1, "x", 1), ("b", 5, "x", 1), ("c", 1, "x", 1), (None, 1, "x", 1)],
        schema,
    )
    source_df = literal_frame(
        spark,
        [("a", 1, None, 2), ("b", 4, "late", 2), ("d", 1, "y", 2), (None, 2, "y", 2)],
        schema,
    )
    assert collect_sorted_tuples(
        merge(target_df, source_df, ["key"], newer_by=["version"], add_up=["n"])
    ) == [
        (None, 2, "y", 3, "updated"),
        ("a", 1, None, 3, "updated"),
        ("b", 5, "x", 1, "kept"),
        ("c", 1, "x", 1, "kept"),
        ("d", 1, "y", 2, "inserted"),
    ]


def test_small_merge_into_large_table_shuffles_only_affected_rows(spark):
    target_df = spark.range(2_000_000).withColumn("n", lit(0))
    source_df = literal_frame(spark, [(5, 1), (-5, 1)], "id bigint, n int")
    affected_df, unaffected_df = split_by_keys(target_df, source_df, ["id"])
    assert collect_sorted_tuples(affected_df) == [
        (5, 0)
    ] and "Exchange hashpartitioning" not in get_executed_plan(unaffected_df)
    action_counts_df = (
        merge(target_df, source_df, ["id"]).groupBy("merge_action", "n").count()
    )
    assert collect_sorted_tuples(action_counts_df) == [
        ("inserted", 1, 1),
        ("kept", 0, 1_999_999),
        ("updated", 1, 1),
    ]
    assert collect_sorted_tuples(get_new_rows(target_df, source_df, ["id"])) == [
        (-5, 1)
    ]


def test_update_modifies_only_matched_rows(spark):
    target_df = literal_frame(
        spark, [("a", 1), ("a", 2), ("b", 3)], "key string, n int"
    )
    updates_df = literal_frame(spark, [("a", 10), ("z", 20)], "key string, step int")
    assert collect_sorted_tuples(
        update(target_df, updates_df, ["key"], {"n": col("n") + col("step")})
    ) == [("a", 11), ("a", 12), ("b", 3)]


def test_with_grand_total_returns_total_row_for_empty_input(spark):
    assert collect_sorted_tuples(
        with_grand_total(empty_frame(spark, "kind string"), "kind", n=count("*"))
    ) == [(None, 0)]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    chain = rng.sample(range(1000), 1000)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((1500, leaf) for leaf in range(1000, 2000)),
        (9999, 9999),
    ]
    edges += [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(250)
    ]

    components = {}
    for src, dst in edges:
        if src != dst and (
            src not in components or components[src] is not components.get(dst)
        ):
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components.update(dict.fromkeys(merged, merged))
    actual_df = connected_components(literal_frame(spark, edges, "a int, b int"))
    assert_same_rows(
        actual_df, [(node, min(component)) for node, component in components.items()]
    )
