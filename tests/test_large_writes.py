"""Tests for keyed writes whose input is too large to broadcast."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import rand

from atrium.operators.frames import is_large_scan, literal_frame
from atrium.quality.keys import KeyViolation
from atrium.scratch import materialize
from atrium.sinks.checked_writes import Write, try_writes
from atrium.sinks.warehouse import Table, Transaction
from tests.support import count_rows_on_disk, session_settings, collect_sorted_tuples

VISITS = Table(
    "visits",
    "id int, week int, n int",
    key=("id",),
    partition_by="week",
    nullable_key=True,
)
LAYOUTS = {
    "indexed": VISITS,
    "sought": replace(VISITS, bucket_by=("id",), rows_move=True),
    "placed by key": replace(VISITS, partition_by="id % 2"),
    "unpartitioned": replace(VISITS, partition_by=None),
}


def materialize_rows(spark, *rows):
    return materialize(literal_frame(spark, rows, VISITS.columns).coalesce(1))


def test_is_large_scan_accepts_only_deterministic_scans(spark, no_broadcast):
    df = materialize_rows(spark, (1, 1, 0))
    nondeterministic_dfs = (
        df.filter(rand() < 0.5),
        df.filter("n < second(now())"),
        df.withColumn("id", rand()),
    )
    assert is_large_scan(df.filter("n = 0").select("id"))
    assert not any(map(is_large_scan, (*nondeterministic_dfs, df.distinct())))


def test_key_violation_is_raised_before_any_row_is_written(
    spark, warehouse, no_broadcast
):
    with warehouse.transaction() as transaction:
        initial_df = materialize_rows(spark, (1, 1, 0))
        transaction.append(VISITS, initial_df)
        initial_row_count = count_rows_on_disk(warehouse.folder.path)
        with pytest.raises(KeyViolation, match="stored keys: 1"):
            transaction.append(VISITS, initial_df)
        with pytest.raises(KeyViolation, match="repeated keys: 1"):
            transaction.upsert(VISITS, materialize_rows(spark, (2, 1, 0), (2, 2, 0)))
    assert count_rows_on_disk(warehouse.folder.path) == initial_row_count


@pytest.mark.parametrize("layout", LAYOUTS)
def test_upsert_moves_matched_rows_and_preserves_unmatched_rows(
    spark, warehouse, no_broadcast, layout
):
    table = LAYOUTS[layout]
    updates_df = materialize_rows(spark, (None, 3, 1), (1, 3, None), (4, 2, 1))
    with warehouse.transaction() as transaction:
        transaction.append(
            table,
            materialize_rows(spark, (None, 1, 0), (1, 1, 0), (2, 2, 0), (3, 1, 0)),
        )
        assert transaction.upsert(table, updates_df) == {"inserted": 1, "updated": 2}
    assert collect_sorted_tuples(warehouse.read(table)) == [
        (None, 3, 1),
        (1, 3, None),
        (2, 2, 0),
        (3, 1, 0),
        (4, 2, 1),
    ]


def test_upsert_of_nearly_all_rows_preserves_unmatched_rows(spark, warehouse):
    def make_visits_df(start_id: int, n: int):
        return materialize(
            spark.range(start_id, start_id + 20_000).selectExpr(
                "id", "id % 3 AS week", f"{n} AS n"
            )
        )

    low_broadcast_threshold = session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}
    )
    with low_broadcast_threshold, warehouse.transaction() as transaction:
        transaction.append(VISITS, make_visits_df(0, 0))
        assert is_large_scan(updates_df := make_visits_df(2, 1))
        assert transaction.upsert(VISITS, updates_df) == {
            "inserted": 2,
            "updated": 19_998,
        }
    assert collect_sorted_tuples(warehouse.read(VISITS).groupBy("n").count()) == [
        (0, 2),
        (1, 20_000),
    ]


def test_large_key_index_is_written_once(spark, warehouse, monkeypatch):
    monkeypatch.setattr("atrium.sinks.warehouse.ROWS_PER_BUCKET", 10)
    with warehouse.transaction() as transaction:
        transaction.append(
            VISITS, spark.range(40).selectExpr("id", "1 AS week", "0 AS n")
        )
        assert transaction.buckets(VISITS.key_index) == 4
    assert count_rows_on_disk(warehouse.folder.child(VISITS.key_index.name)) == 40


def test_try_writes_evaluates_input_once(spark, warehouse):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    df = materialize_rows(spark, (1, 1, 0), (2, 2, 0)).mapInArrow(
        count_rows, VISITS.columns
    )
    report_df = try_writes(warehouse, [Write(Transaction.append, VISITS, df)])
    assert (
        collect_sorted_tuples(report_df) == [(1, 2, 0, 0, 0, "published", 2, None)]
        and row_counter.value == 2
    )
