"""Tests for key uniqueness across partitions, Bloom filter lookups, change logs and bucketed joins."""

import random
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import lit

from atrium.footfall import people_flow
from atrium.operators import seek
from atrium.operators.frames import conform_to_schema, literal_frame
from atrium.operators.merge import semi_join_on_keys
from atrium.parking.last_seen import LAST_SEEN, load_sightings, rows_before_last_move
from atrium.quality.keys import KeyViolation
from atrium.scratch import materialize
from atrium.sinks.warehouse import ConcurrentModificationError, Table, Transaction
from atrium.vehicles.fact import build_fact_rows, stored_fact_rows
from atrium.vehicles.tables import DETAILS, PLATE_QUEUE, PLATES, PRICES
from atrium.weather import load as weather
from tests.support import (
    at,
    max_partition_share,
    get_executed_plan,
    make_raw_df,
    count_rows_on_disk,
    count_scanned_rows,
    session_settings,
    corrupt_input_files,
    collect_sorted_tuples,
)

NOW = at("2025-11-17 02:00")
VISITS = Table("visits", "id int, week int, n int", key=("id",), partition_by="week")
TASKS = replace(
    VISITS, name="tasks", bucket_by=("id",), rows_move=True, logged_with="note string"
)


def write(warehouse, how: str, table: Table, *rows, **options):
    df = literal_frame(warehouse.spark, rows, VISITS.columns).withColumn(
        "note", lit("test")
    )
    with warehouse.transaction() as transaction:
        return getattr(transaction, how)(table, df, **options)


@pytest.mark.parametrize("table", [VISITS, TASKS], ids=["indexed", "sought"])
def test_keys_are_unique_across_partitions(warehouse, table):
    write(warehouse, "append", table, (1, 1, 0), (2, 1, 0))
    for how, options in (("append", {}), ("replace", {"partitions": ["2"]})):
        with pytest.raises(KeyViolation, match="stored keys: 1"):
            write(warehouse, how, table, (1, 2, 1), **options)
    assert write(warehouse, "append_new", table, (1, 2, 2), (3, 2, 2)) == {
        "inserted": 1
    }
    assert write(warehouse, "upsert", table, (1, 3, 3), (4, 1, 3)) == {
        "inserted": 1,
        "updated": 1,
    }
    assert collect_sorted_tuples(warehouse.read(table)) == [
        (1, 3, 3),
        (2, 1, 0),
        (3, 2, 2),
        (4, 1, 3),
    ]


def test_key_index_lookup_does_not_scan_other_partitions(warehouse):
    write(warehouse, "append", VISITS, *((week, week, 0) for week in range(1, 6)))
    corrupt_input_files(warehouse.read(VISITS, ["2", "3", "4", "5"]))
    with pytest.raises(KeyViolation):
        write(warehouse, "append", VISITS, (4, 6, 0))
    write(warehouse, "upsert", VISITS, (1, 6, 1))
    assert collect_sorted_tuples(warehouse.read(VISITS, ["1", "6"])) == [(1, 6, 1)]
    assert collect_sorted_tuples(warehouse.read("visits_keys")) == [
        (1, 6),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 5),
    ]


def test_adding_key_backfills_index(warehouse):
    write(warehouse, "append", replace(VISITS, key=()), (1, 1, 0), (2, 2, 0))
    write(warehouse, "upsert", VISITS, (1, 3, 1))
    assert collect_sorted_tuples(warehouse.read(VISITS.key_index)) == [(1, 3), (2, 2)]


def test_layout_change_requires_full_overwrite(warehouse):
    write(warehouse, "append", replace(VISITS, partition_by=None), (1, 1, 0))
    with pytest.raises(ValueError, match="another layout"):
        write(warehouse, "upsert", VISITS, (1, 2, 1))
    with warehouse.transaction() as transaction:
        transaction.replace(VISITS, transaction.read(VISITS))
    assert write(warehouse, "upsert", VISITS, (1, 2, 1)) == {
        "inserted": 0,
        "updated": 1,
    }


def test_random_writes_match_dict_reference_model(warehouse, monkeypatch):
    monkeypatch.setattr("atrium.sinks.warehouse.ROWS_PER_BUCKET", 4)
    monkeypatch.setattr(seek, "SMALLEST_TABLE_BYTES", 0)
    table, rng, model = (
        replace(TASKS, rows_move=False, nullable_key=True),
        random.Random(31),
        {},
    )
    for step, how in enumerate(
        [
            "upsert",
            "amend",
            "append_new",
            "amend",
            "upsert",
            "amend",
            "replace",
            "append_new",
        ]
    ):
        keys = rng.sample(list(model) if how == "amend" else [None, *range(20)], 6)
        rows, options = {key: (key, rng.randrange(3), step) for key in keys}, {}
        if how == "replace":
            model, options = {key: row for key, row in model.items() if row[1] != 0}, {
                "partitions": ["0"]
            }
            rows = {key: row for key, row in rows.items() if key not in model}
        write(warehouse, how, table, *rows.values(), **options)
        model = rows | model if how == "append_new" else model | rows
        assert sorted(collect_sorted_tuples(warehouse.read(table)), key=str) == sorted(
            model.values(), key=str
        ), how
        assert set(collect_sorted_tuples(warehouse.read(table, ["1"]))) == {
            row for row in model.values() if row[1] == 1
        }
    assert collect_sorted_tuples(
        warehouse.read(table.key_index)
    ) == collect_sorted_tuples(warehouse.read(table), "id", "week")


def test_repeated_small_appends_increase_bucket_count(warehouse, monkeypatch):
    monkeypatch.setattr("atrium.sinks.warehouse.ROWS_PER_BUCKET", 10)
    table = replace(VISITS, partition_by=None, bucket_by=("id",))
    bucket_counts = []
    for start_key in range(0, 90, 15):
        write(
            warehouse,
            "append",
            table,
            *((key, 0, 0) for key in range(start_key, start_key + 15)),
        )
        bucket_counts.append(Transaction(warehouse).buckets(table))
    assert bucket_counts == [1, 3, 3, 6, 6, 6] and warehouse.read(table).count() == 90


def test_small_upsert_into_large_bucket_writes_only_changed_rows(spark, warehouse):
    table = replace(VISITS, partition_by=None, bucket_by=("id",))
    with warehouse.transaction() as transaction:
        transaction.append(
            table, spark.range(50_000).selectExpr("id", "5 AS week", "1 AS n")
        )
    changes = [(7, 6, 10), (8, 4, 10), (-1, 0, 10)]
    merge_options = {"newer_by": ["week"], "add_up": ["n"]}
    assert write(warehouse, "upsert", table, *changes, **merge_options) == {
        "inserted": 1,
        "updated": 1,
    }
    assert write(warehouse, "upsert", table, *changes, **merge_options) == {
        "inserted": 0,
        "updated": 2,
    }
    with pytest.raises(KeyViolation, match="repeated keys: 1"):
        write(warehouse, "upsert", table, (9, 6, 0), (9, 7, 0))
    assert count_rows_on_disk(warehouse.folder.path) == 50_004

    uncompacted_df = warehouse.read(table)
    with warehouse.transaction() as transaction:
        transaction.fold(table)
    for df in (uncompacted_df, warehouse.read(table)):
        assert (
            collect_sorted_tuples(df.filter("id IN (-1, 7, 8)"))
            == [(-1, 0, 20), (7, 6, 21), (8, 5, 1)]
            and df.count() == 50_001
        )
    assert warehouse.read(table.change_log).isEmpty()


def test_change_log_write_conflicts_with_concurrent_rewrite(spark, warehouse):
    write(warehouse, "append", TASKS, (1, 1, 0))
    with (
        pytest.raises(ConcurrentModificationError),
        warehouse.transaction() as stale_transaction,
    ):
        stale_transaction.upsert(
            TASKS, literal_frame(spark, [(1, 1, 5)], TASKS.columns)
        )
        write(warehouse, "amend", TASKS, (1, 2, 1))
    assert collect_sorted_tuples(warehouse.read("tasks")) == [(1, 2, 1)]


def test_small_enqueue_prunes_large_queue_scan_and_returns_exact_counts(
    spark, warehouse
):
    queue = spark.range(400_000).selectExpr(
        "hex(xxhash64(id)) AS ds_placa", "IF(id % 9 = 0, 'N', 'S') AS ds_status"
    )
    PLATE_QUEUE.take_over(
        warehouse, conform_to_schema(queue, PLATES.schema, fill_missing=True)
    )
    new_rows = [(f"{n:X}0X",) for n in range(16, 216)]
    new_df, incoming_df = (
        literal_frame(spark, rows, "ds_placa string")
        for rows in (new_rows, [*new_rows, queue.first()[:1]])
    )
    with (
        warehouse.transaction() as transaction,
        session_settings(spark, {"spark.sql.adaptive.enabled": "false"}),
    ):
        assert count_scanned_rows(transaction.near(PLATES, new_df, PLATES.key)) == 0
        assert (
            0
            < count_scanned_rows(
                transaction.near(PLATES, incoming_df.subtract(new_df), PLATES.key)
            )
            <= 20_000
        )
        assert "hashpartitioning" not in get_executed_plan(
            transaction.near(PLATES, incoming_df, PLATES.key)
        )
        assert PLATE_QUEUE.enqueue(transaction, incoming_df, NOW) == {
            "distinct": 201,
            "new": 200,
            "existing": 1,
        }


def test_semi_join_matches_null_and_special_character_keys(spark, monkeypatch):
    monkeypatch.setattr(seek, "SMALLEST_TABLE_BYTES", 0)
    keys_expr = "array(NULL, '', 'a\\'b', '😀\\n', CAST(X'FF' AS STRING))"
    df = materialize(
        spark.range(900).selectExpr(
            f"{keys_expr}[id % 5] AS text", "nullif(id DIV 5, 0) AS n"
        )
    )
    for predicate in (
        "n IS NULL OR n < 150",
        "text IS NULL",
        "length(text) > 1",
        "false",
    ):
        assert (
            semi_join_on_keys(df, df.filter(predicate), ["text", "n"]).count()
            == df.filter(predicate).count()
        )


def store_vehicles(warehouse, model_expr: str) -> None:
    """Write details for 6,000 plates in two appends, plus prices for most of their models."""
    cars = warehouse.spark.range(6000).selectExpr(
        "id",
        "string(id) AS ds_placa",
        "' alfa' AS ds_marca",
        f"string({model_expr}) AS ds_modelo",
        "2020 AS nr_ano_modelo",
    )
    prices = (
        cars.filter("id % 10 < 9")
        .selectExpr("'ALFA' AS ds_marca", "ds_modelo", "nr_ano_modelo")
        .distinct()
    )
    with warehouse.transaction() as transaction:
        for table, df in (
            (DETAILS, cars.filter("id < 5000")),
            (DETAILS, cars.filter("id >= 5000")),
            (PRICES, prices),
        ):
            transaction.append(
                table, conform_to_schema(df, table.schema, fill_missing=True)
            )


def test_bucketed_fact_join_avoids_shuffle(spark, warehouse, no_broadcast, monkeypatch):
    monkeypatch.setattr("atrium.sinks.warehouse.ROWS_PER_BUCKET", 500)
    store_vehicles(warehouse, "id % 1000")
    with (
        warehouse.transaction() as transaction,
        stored_fact_rows(transaction, NOW) as fact_df,
    ):
        plan = get_executed_plan(fact_df)
        assert (
            "Exchange" not in plan
            and plan.count("SelectedBucketsCount: 10 out of 10") == 2
        )
        assert collect_sorted_tuples(fact_df) == collect_sorted_tuples(
            build_fact_rows(warehouse.read(DETAILS), warehouse.read(PRICES), NOW)
        )
    assert warehouse.read(PRICES).count() == 900 and not spark.catalog.listTables(
        pattern="atrium*"
    )


def test_fact_join_spreads_skewed_model_across_partitions(
    spark, warehouse, no_broadcast, monkeypatch
):
    monkeypatch.setattr("atrium.sinks.warehouse.ROWS_PER_BUCKET", 500)
    store_vehicles(warehouse, "IF(id % 2 = 0, 0, id % 1000)")
    with (
        session_settings(spark, {"spark.sql.adaptive.enabled": "false"}),
        stored_fact_rows(Transaction(warehouse), NOW) as fact_df,
    ):
        assert fact_df.count() == 5400 and max_partition_share(fact_df) < 0.2


def test_plate_moves_to_latest_sighting_partition_and_load_is_idempotent(
    spark, warehouse
):
    def load(**read_times):
        reads = (
            {"read_id": 1, "placa": plate, "read_at": at(time)}
            for plate, time in read_times.items()
        )
        return tuple(
            load_sightings(
                warehouse, make_raw_df(spark, "gate_reads", reads)
            ).figures.values()
        )

    second_batch = {
        "AAA0001": "2025-10-20",
        "AAA0002": "2025-10-05",
        "AAA0003": "2025-09-01",
        "AAA0004": "2025-10-20",
    }
    assert load(
        AAA0001="2025-10-01",
        AAA0002="2025-10-01",
        AAA0003="2025-10-01",
        BAD="2025-10-01",
    ) == (1, 3, 0, 0)
    assert [load(**second_batch) for _ in range(2)] == [(2, 1, 2, 1), (3, 0, 0, 0)]
    with (
        pytest.raises(KeyViolation, match="stored keys: 1"),
        warehouse.transaction() as transaction,
    ):
        transaction.append(LAST_SEEN, rows_before_last_move(warehouse))
    assert collect_sorted_tuples(
        warehouse.read(LAST_SEEN, ["2025-10-20"]),
        "ds_placa",
        "first_load",
        "previous_week",
    ) == [
        ("AAA0001", 1, date(2025, 9, 29)),
        ("AAA0004", 2, None),
    ]


def test_load_reads_only_quarantine_partitions_for_run_week(spark, warehouse):
    for record_id, run_at in enumerate([at("2025-10-01"), at("2025-10-08")]):
        page = {
            "page_id": record_id,
            "run_at": run_at,
            "days_back": 3,
            "report_items": [None],
        }
        response = {"response_id": record_id, "endpoint": "weather", "run_at": run_at}
        flow_report = people_flow.load_people_flow(
            warehouse, make_raw_df(spark, "flow_pages", [page])
        )
        weather_report = weather.load_weather(
            warehouse, make_raw_df(spark, "api_responses", [response])
        )
        assert (
            flow_report.figures["quarantined"]
            == weather_report.figures["quarantined"]
            == 1
        )
        for table in (people_flow.REJECTS, weather.REJECTS):
            corrupt_input_files(warehouse.read(table))
