"""Validate every built-in query that has an exact result against its reference SQL or the file model."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from unittest import mock

import pytest

from atrium.cli import discover_queries
from atrium.operators import frames, joins
from atrium.sinks import warehouse
from atrium.sources import ranges
from atrium.sql_checks import load_check_sql
from tests import file_model
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    read_records,
    run_sql,
    session_settings,
    collect_sorted_tuples,
)

QUERIES = discover_queries()
APPROXIMATE_QUERIES = {
    "approx_distinct_cars",
    "approx_frequent_plates",
    "approx_vehicle_value_quantiles",
    "footfall_forecast",
    "tenant_exit_risk",
    "vehicle_value_estimate",
}
SEPARATELY_TESTED_QUERIES = {
    "daily_loads_run",
    "marketing_sync_throughput",
    "vehicle_data_dictionary",
}
EXACT_QUERIES = [
    name
    for name in QUERIES
    if name not in APPROXIMATE_QUERIES | SEPARATELY_TESTED_QUERIES
]


@pytest.fixture(scope="module", params=["delivered", "awkward"])
def data_dir(request, spark, medium_dir, awkward_dir) -> Iterator[str]:
    """Yield the standard dataset, then the edge-case one with salted joins, file splitting and bucketing forced on."""
    if request.param == "delivered":
        yield medium_dir
        return
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "3",
    }
    with (
        session_settings(spark, settings),
        mock.patch.object(frames, "_BYTES_FOR_ONE_TASK", -1),
        mock.patch.object(joins, "ROWS_PER_PART", 2),
        mock.patch.object(ranges, "RANGE_BYTES", 64),
        mock.patch.object(warehouse, "ROWS_PER_BUCKET", 12),
    ):
        yield awkward_dir


@pytest.fixture(scope="module")
def results(request, spark, data_dir) -> Iterator[dict[str, Future]]:
    """Yield a future per selected query. Queries run concurrently because on small data they mostly wait for Spark."""
    selected = {
        item.callspec.params.get("name")
        for item in request.session.items
        if hasattr(item, "callspec")
    }
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(
                lambda query=QUERIES[name]: query(spark, data_dir).toArrow()
            )
            for name in EXACT_QUERIES
            if name in selected
        }
        pool.shutdown(cancel_futures=True)


def expected_row_count(name: str, data_dir: str) -> int:
    if hasattr(file_model, name):
        return len(
            list(getattr(file_model, name)(read_records(data_dir, "landed_files")))
        )
    return run_sql(data_dir, load_check_sql(name)).num_rows


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_returns_expected_rows(name, results, data_dir):
    result = results[name].result()
    assert result.num_rows > 0
    if hasattr(file_model, name):
        assert_same_rows(
            result, getattr(file_model, name)(read_records(data_dir, "landed_files"))
        )
    else:
        assert_matches_sql(result, name, data_dir)


def test_daily_loads_report_row_count_per_job(spark, data_dir):
    summary = QUERIES["daily_loads_run"](spark, data_dir).collect()
    assert len(summary) == 6
    for job, status, result_rows, error_text, seconds in summary:
        assert (status, error_text, result_rows) == (
            "success",
            None,
            expected_row_count(job, data_dir),
        )
        assert seconds >= 0


def test_each_sync_reports_totals_and_throughput(spark, data_dir):
    runs = collect_sorted_tuples(QUERIES["marketing_sync_throughput"](spark, data_dir))
    assert [run[:3] for run in runs] == list(
        file_model.sync_totals(read_records(data_dir, "landed_files"))
    )
    for _, n_rows, _, seconds, rate, rate_text, duration_text in runs:
        assert seconds > 0 and rate == n_rows / seconds
        assert rate_text == f"{round(rate):,}".replace(
            ",", "."
        ) and duration_text.endswith(f"{int(seconds) % 60} sec")


def test_data_dictionary_describes_every_stored_column(spark, data_dir):
    columns = collect_dicts(QUERIES["vehicle_data_dictionary"](spark, data_dir))
    columns_by_name = {
        (column["table_name"], column["column_name"]): column for column in columns
    }
    expected = run_sql(data_dir, load_check_sql("vehicle_chain_run"))
    plate = columns_by_name["plates", "ds_placa"]
    price = columns_by_name["fact", "vl_numerico"]
    assert (plate["in_key"], plate["n_rows"], plate["n_nulls"]) == (
        True,
        expected.num_rows,
        0,
    )
    assert (price["in_key"], price["data_type"]) == (False, "decimal(15,2)")
    assert (
        price["n_rows"] - price["n_nulls"]
        == expected.num_rows - expected["vl_numerico"].null_count
    )
    assert all(
        column["table_description"] and column["column_description"]
        for column in columns
    )
    assert len(
        {(column["table_name"], column["column_description"]) for column in columns}
    ) == len(columns)
    assert (
        len({(column["table_name"], column["table_description"]) for column in columns})
        == 5
    )
