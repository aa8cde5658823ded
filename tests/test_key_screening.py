"""Tests for validating key constraints during a write, without a separate pass over the data."""

import uuid
from collections.abc import Callable
from unittest import mock

import pytest
from pyspark.sql.functions import explode, expr, lit, lower

from atrium.operators.frames import is_gathered, is_known_distinct, literal_frame
from atrium.operators.latest import last_per_key
from atrium.quality.keys import KeyViolation
from atrium.sinks.warehouse import Table
from atrium.weather.load import FORECAST, HISTORY, load_weather
from tests.support import at, make_raw_df, collect_sorted_tuples, make_weather_response

COUNTS = Table(
    "counts", "day int, gate string, n int", key=("day", "gate"), partition_by="day"
)
PARTITION_LAYOUTS = {
    "in one task": lambda df: df.coalesce(1),
    "in two single tasks": lambda df: df.filter("n = 1")
    .coalesce(1)
    .union(df.filter("n > 1").coalesce(1)),
    "spread again": lambda df: df.coalesce(1).repartition(4),
    "grouped by more": lambda df: df.groupBy("day", "gate", "n").count(),
    "distinct before a cast": lambda df: last_per_key(
        df.withColumn("day", expr("lpad(day, n, '0')")), COUNTS.key, ["n"]
    ),
}


def count_spark_jobs(spark, action: Callable[[], object]) -> int:
    tag = uuid.uuid4().hex
    spark.sparkContext.addJobTag(tag)
    try:
        action()
    finally:
        spark.sparkContext.removeJobTag(tag)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    return len(spark._jsc.sc().statusTracker().getJobIdsForTag(tag))


def test_is_known_distinct_requires_grouping_by_key_or_key_subset(spark):
    df = literal_frame(spark, [(1, "a", 1), (1, "a", 2)], COUNTS.columns)
    deduped_df = last_per_key(df, COUNTS.key, ["n"])
    distinct_dfs = (
        deduped_df,
        deduped_df.filter("n > 0"),
        last_per_key(df, ["day"], ["n"]),
        deduped_df.join(df, "day", "anti"),
    )
    modified_key_dfs = deduped_df.withColumn(
        "gate", lower("gate")
    ), deduped_df.selectExpr("day", "n AS gate", "gate AS n")
    duplicated_dfs = deduped_df.union(deduped_df), deduped_df.join(
        df.select("day"), "day"
    )
    exploded_df = deduped_df.withColumn("n", explode(lit([1, 2])))
    assert all(is_known_distinct(case_df, COUNTS.key) for case_df in distinct_dfs)
    assert not any(
        is_known_distinct(case_df, COUNTS.key)
        for case_df in (df, *modified_key_dfs, *duplicated_dfs, exploded_df)
    )


def test_is_gathered_requires_all_inputs_to_be_single_partition(spark):
    coalesced_df = spark.range(9).coalesce(1)
    partitioned_df = spark.range(9)
    assert is_gathered(coalesced_df.groupBy("id").count().join(coalesced_df, "id"))
    assert not any(
        map(
            is_gathered,
            (
                partitioned_df,
                coalesced_df.union(partitioned_df),
                coalesced_df.join(partitioned_df, "id"),
                coalesced_df.repartition("id"),
            ),
        )
    )


@pytest.mark.parametrize("shape", PARTITION_LAYOUTS)
def test_writes_reject_duplicate_and_null_keys(spark, warehouse, shape):
    with warehouse.transaction() as transaction:
        transaction.append(
            COUNTS, literal_frame(spark, [(0, "a", 1)], COUNTS.columns).coalesce(1)
        )
        for expected_error, rows in {
            "repeated keys: 1": [(1, "a", 1), (1, "a", 2)],
            "null key rows: 1": [(1, None, 1)],
        }.items():
            for write in (
                transaction.append,
                transaction.upsert,
                transaction.append_new,
            ):
                with pytest.raises(KeyViolation, match=expected_error):
                    write(
                        COUNTS,
                        PARTITION_LAYOUTS[shape](
                            literal_frame(spark, rows, COUNTS.columns)
                        ),
                    )
    assert collect_sorted_tuples(warehouse.read(COUNTS)) == [(0, "a", 1)]


def test_deduplicated_input_skips_in_batch_duplicate_check(spark, warehouse):
    def make_deduped_df(*rows):
        return last_per_key(
            literal_frame(spark, rows, COUNTS.columns), COUNTS.key, ["n"]
        )

    with warehouse.transaction() as transaction:
        with mock.patch(
            "atrium.sinks.warehouse.key_faults", side_effect=AssertionError
        ):
            assert transaction.append(
                COUNTS, make_deduped_df((1, "a", 1), (1, "a", 2))
            ) == {"rows": 1}
            transaction.upsert(COUNTS, make_deduped_df((1, "a", 3), (2, "b", 1)))
        for expected_error, row in {
            "stored keys: 1": (1, "a", 9),
            "null key rows: 1": (3, None, 9),
        }.items():
            with pytest.raises(KeyViolation, match=expected_error):
                transaction.append(COUNTS, make_deduped_df(row))
    assert collect_sorted_tuples(warehouse.read(COUNTS)) == [(1, "a", 3), (2, "b", 1)]


def test_small_replace_runs_one_job_and_small_upsert_runs_two(spark, warehouse):
    df = literal_frame(spark, [(1, "a", 1), (2, "a", 1)], COUNTS.columns).coalesce(1)
    with warehouse.transaction() as transaction:
        assert count_spark_jobs(spark, lambda: transaction.replace(COUNTS, df)) == 1
        assert count_spark_jobs(spark, lambda: transaction.upsert(COUNTS, df)) == 2


def test_weather_backfill_preserves_latest_forecast(spark, warehouse):
    runs = {"2025-11-11": 2, "2025-10-01": 3, "2025-11-17": 0}
    for index, (run_at, n_days) in enumerate(runs.items()):
        load_weather(
            warehouse,
            make_raw_df(
                spark,
                "api_responses",
                [make_weather_response(index, at(run_at), n_days)],
            ),
        )
        assert (
            collect_sorted_tuples(warehouse.read(FORECAST), "dt_coleta_api")
            == [(at("2025-11-11"),)] * 2
        )
    assert warehouse.read(HISTORY).count() == 2
