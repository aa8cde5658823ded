"""Tests for the physical plan properties that the queries need in order to scale."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import char, col, concat, expr, lit

from atrium import scratch
from atrium.cli import discover_queries
from atrium.parking.misreads import find_misread_links
from atrium.parking.visits import visits
from atrium.sources.tables import read_tables
from atrium.vehicles.plate_cycle import compute_drain_results
from atrium.weather.documents import validate_responses
from tests.support import (
    max_partition_share,
    get_executed_plan,
    session_settings,
    count_unbounded_broadcasts,
)

QUERIES = discover_queries()


@pytest.mark.parametrize(
    "name",
    [
        "unit_mall_match",
        "catalog_year_fallback",
        "unit_price_bands",
        "footfall_with_weather",
        "csv_strict_check",
    ],
)
def test_matching_and_parsing_avoid_nested_loops_unbounded_broadcasts_and_udfs(
    spark, small_dir, no_broadcast, name
):
    plan = get_executed_plan(QUERIES[name](spark, small_dir))
    assert not [
        node
        for node in ("Cartesian", "NestedLoop", "Python", "SinglePartition")
        if node in plan
    ]
    assert count_unbounded_broadcasts(plan) == 0


def test_weather_document_is_parsed_once(spark, small_dir):
    plan = get_executed_plan(
        validate_responses(*read_tables(spark, small_dir, "api_responses")).filter(
            "verdict = 'ok'"
        )
    )
    assert plan.count("parseJson") == 1 and "from_json" not in plan


def test_ledger_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    (scan,) = (
        line
        for line in get_executed_plan(
            QUERIES["store_sales_average"](spark, small_dir)
        ).split("\n")
        if "Scan" in line
    )
    assert (
        "GreaterThanOrEqual(dt_movimento,2024-11-01)" in scan
        and "EqualTo(entry_kind,venda)" in scan
    )
    assert "id_conta" not in scan


def test_occupied_stores_scans_ledger_once(spark, small_dir):
    assert (
        get_executed_plan(QUERIES["occupied_stores"](spark, small_dir)).count(
            "store_ledger.parquet"
        )
        == 1
    )


@pytest.mark.parametrize(
    ("name", "most_scans", "most_shuffles"),
    [
        ("occupied_stores", {"store_occupancy": 2, "store_ledger": 1}, 20),
        ("footfall_with_weather", {"flow_pages": 1, "api_responses": 4}, 20),
        (
            "vehicle_value_estimate",
            {"plate_lookups": 1, "/details-": 6, "/cars-": 4},
            34,
        ),
    ],
)
def test_lookups_without_broadcast_stay_within_scan_and_shuffle_limits(
    spark, small_dir, no_broadcast, monkeypatch, name, most_scans, most_shuffles
):
    plans, original_written = [], scratch.written

    def record_plan_and_write(df, *args):
        plans.append(get_executed_plan(df))
        return original_written(df, *args)

    monkeypatch.setattr(scratch, "written", record_plan_and_write)
    plans.append(get_executed_plan(QUERIES[name](spark, small_dir)))
    plan_lines = "\n".join(plans).split("\n")
    scans = {
        table: sum("FileScan" in line and table in line for line in plan_lines)
        for table in most_scans
    }
    shuffles = sum("Exchange hashpartitioning" in line for line in plan_lines)
    assert all(0 < scans[table] <= limit for table, limit in most_scans.items()), (
        scans,
        shuffles,
    )
    assert shuffles <= most_shuffles


def test_batch_selection_avoids_full_queue_sort(spark, small_dir):
    assert "TakeOrderedAndProject" in get_executed_plan(
        QUERIES["plate_queue_pick"](spark, small_dir)
    )


def test_lookups_per_plate_are_limited_before_shuffle(spark, small_dir):
    assert "row_number(), 5, Partial" in get_executed_plan(
        compute_drain_results(
            *read_tables(spark, small_dir, "plate_queue", "plate_lookups")
        )
    )


def create_single_plate_reads(spark, n_reads: int) -> DataFrame:
    return spark.range(n_reads).selectExpr(
        "id AS read_id",
        "'AA' AS ds_sigla",
        "'AAA0000' AS placa",
        "IF(id % 2 = 0, 'in', 'out') AS direction",
        "TIMESTAMP_NTZ '2025-10-01' + make_dt_interval(0, 0, 0, id) AS read_at",
    )


def test_single_plate_visits_do_not_skew_partitions(spark):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        visits_df = visits(create_single_plate_reads(spark, 100_000)).filter(
            "stay_seconds = 1"
        )
        assert visits_df.count() == 50_000
        assert max_partition_share(visits_df) < 0.2


def test_misread_burst_links_only_consecutive_reads(spark):
    plate = concat(lit("AAA000"), char(col("read_id") + 40))
    burst_df = create_single_plate_reads(spark, 80).withColumns(
        {
            "ds_placa": plate,
            "gate_code": lit("G"),
            "direction": lit("in"),
            "read_at": expr("TIMESTAMP_NTZ '2025'"),
        }
    )
    assert find_misread_links(burst_df).count() == 79
