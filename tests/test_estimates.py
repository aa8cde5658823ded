"""Test sketches against exact counts and model predictions against holdout data."""

import dataclasses
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from atrium.footfall.forecast import forecast_entries
from atrium.footfall.queries import footfall_forecast
from atrium.functions.periods import ReportingWindow
from atrium.operators.frames import empty_frame, literal_frame
from atrium.parking import estimates
from atrium.parking import queries as parking
from atrium.sql_checks import load_check_sql
from atrium.stores.estate import Estate
from atrium.stores.exit_risk import predict_exit_risk
from atrium.stores.queries import tenant_exit_risk
from atrium.vehicles.queries import vehicle_value_estimate
from atrium.vehicles.today import build_details_and_prices
from atrium.vehicles.valuation import estimate_values
from tests.support import (
    assert_same_rows,
    at,
    run_sql,
    collect_sorted_tuples,
    write_data_dir,
)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_car_counts_are_within_five_percent(spark, data_dir):
    reference_sql = f"""
        SELECT ds_sigla, span, count(DISTINCT ds_placa) AS n
        FROM (SELECT *, unnest([strftime(read_at, '%Y-%m-%d'), strftime(read_at, '%Y-%m'), 'all']) AS span
              FROM ({load_check_sql("cleaned_reads")}) WHERE is_valid AND ds_sigla IS NOT NULL AND read_at IS NOT NULL)
        GROUP BY span, ROLLUP (ds_sigla)"""
    expected = {
        (row["ds_sigla"], row["span"]): row["n"]
        for row in run_sql(data_dir, reference_sql).to_pylist()
    }
    actual = {
        (mall, period): n
        for mall, period, n in collect_sorted_tuples(
            parking.approx_distinct_cars(spark, data_dir)
        )
    }
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


def test_finds_frequent_plates_when_cardinality_exceeds_sketch_capacity(spark):
    n_rows, row_id = 400_000, col("id")
    plate_col = (
        when(row_id % 3 == 0, "aaa-0000")
        .when(row_id % 660 == 1, " ")
        .when((row_id % 3 == 2) & (row_id < 1200), "EARLY")
        .when((row_id % 3 == 2) & (row_id > n_rows - 590), "RARE")
        .otherwise(row_id.cast("string"))
    )
    reads_df = spark.range(n_rows).select(
        lit("db").alias("source_db"), plate_col.alias("placa")
    )
    actual = {
        plate: n
        for plate, n in collect_sorted_tuples(
            estimates.find_frequent_plates(reads_df), "ds_placa", "approx_rows"
        )
    }
    assert actual == pytest.approx(
        {"AAA0000": 133_334, "": 607, "EARLY": 400}, abs=0.0005 * n_rows
    )


def test_frequent_plates_per_source_are_within_error_bounds(spark, data_dir):
    reference_sql = f"SELECT source_db, ds_placa FROM gate_reads JOIN ({load_check_sql('plate_format_validation')}) USING (placa)"
    counts = Counter(
        tuple(row.values()) for row in run_sql(data_dir, reference_sql).to_pylist()
    )
    source_totals = Counter(source for source, _ in counts.elements())
    actual = collect_sorted_tuples(parking.approx_frequent_plates(spark, data_dir))
    assert {row[:2] for row in actual} >= {
        key for key, n in counts.items() if n * 1000 >= source_totals[key[0]]
    }
    for source, plate, approx_rows, source_rows in actual:
        assert source_rows == source_totals[source]
        assert (
            counts[source, plate] * 2000
            >= source_rows
            >= abs(approx_rows - counts[source, plate]) * 2000
        )


def test_vehicle_value_quantiles_match_exact_quantiles_over_entries(spark, data_dir):
    reference_sql = f"""
        SELECT ds_sigla, list(vl_numerico ORDER BY vl_numerico) AS prices
        FROM ({load_check_sql("cleaned_reads")}) JOIN ({load_check_sql("vehicle_fact_refresh")}) USING (ds_placa)
        WHERE is_valid AND direction = 'in' AND ds_sigla IS NOT NULL AND vl_numerico > 0
        GROUP BY ds_sigla"""
    expected = [
        (mall, percentile, len(prices), prices[(percentile * len(prices) - 1) // 100])
        for mall, prices in map(
            dict.values, run_sql(data_dir, reference_sql).to_pylist()
        )
        for percentile in estimates.PERCENTILES
    ]
    assert_same_rows(parking.approx_vehicle_value_quantiles(spark, data_dir), expected)


def test_footfall_forecast_outperforms_mean_baseline(spark, medium_dir):
    forecast_df = footfall_forecast(spark, medium_dir)
    reference_sql = f"""
        SELECT id_camera, flow_date, total::BIGINT, avg(known) OVER camera
        FROM (SELECT id_camera, dt_fluxo::DATE AS flow_date, sum(nr_entrada) AS total,
                     CASE WHEN flow_date < '2025-11-03' THEN total END AS known
              FROM ({load_check_sql("people_flow_upsert")}) GROUP BY 1, 2)
        WINDOW camera AS (PARTITION BY id_camera)
        QUALIFY known IS NULL AND count(known) OVER camera >= 14"""
    assert_same_rows(
        forecast_df.drop("predicted_entrada"),
        (tuple(row.values()) for row in run_sql(medium_dir, reference_sql).to_pylist()),
    )
    actual, baseline, predicted = np.array(
        collect_sorted_tuples(
            forecast_df, "actual_entrada", "baseline", "predicted_entrada"
        )
    ).T
    assert len(actual) >= 50 and predicted.min() >= 0
    assert abs(predicted - actual).sum() <= 0.75 * abs(baseline - actual).sum()


@pytest.mark.parametrize("weekend_extra", [0, 60])
def test_footfall_forecast_does_not_leak_future_data(spark, weekend_extra):
    start = date(2025, 11, 3)
    timestamps = [at("2025-10-06 12:00") + timedelta(days=n) for n in range(35)]

    def get_typical_entries(ts) -> int:
        return 100 + weekend_extra * (ts.weekday() >= 5)

    rows = [
        ("busy", None, ts, get_typical_entries(ts) if ts.date() < start else 10**6)
        for ts in timestamps
    ]
    rows += [("idle", None, ts, 0) for ts in timestamps]
    flow_df = literal_frame(
        spark,
        rows,
        "id_camera string, ds_sigla string, dt_fluxo timestamp_ntz, nr_entrada int",
    )
    forecast_df = forecast_entries(
        flow_df,
        empty_frame(spark, "ds_sigla string, day date, nr_chuva_mm double"),
        start,
    )
    predicted = [
        value
        for *_, value in collect_sorted_tuples(
            forecast_df, "id_camera", "flow_date", "predicted_entrada"
        )
    ]
    assert predicted == pytest.approx(
        [*map(get_typical_entries, timestamps[28:]), *[0] * 7], abs=1
    )


def test_vehicle_value_model_uses_only_training_years(spark, medium_dir):
    cars_pdf = (
        vehicle_value_estimate(spark, medium_dir).toPandas().sort_values("ds_placa")
    )
    log_actual = np.log(cars_pdf.known_value.astype(float))
    is_test = cars_pdf.data_role == "test"
    assert is_test.sum() >= 200 and np.isfinite(np.log(cars_pdf.estimated_value)).all()
    baseline_mae = (
        (log_actual[cars_pdf.data_role == "train"].mean() - log_actual[is_test])
        .abs()
        .mean()
    )
    assert (np.log(cars_pdf.estimated_value) - log_actual)[
        is_test
    ].abs().mean() <= 0.6 * baseline_mae

    details_df, prices_df = build_details_and_prices(spark, medium_dir)
    is_held_out = col("nr_ano_modelo") % 5 == 0
    no_holdout_pdf = (
        estimate_values(details_df, prices_df.where(~is_held_out))
        .toPandas()
        .sort_values("ds_placa")
    )
    assert list(no_holdout_pdf.estimated_value) == pytest.approx(
        list(cars_pdf.estimated_value)
    )
    assert (
        estimate_values(details_df, prices_df.where(is_held_out))
        .where("estimated_value IS NOT NULL")
        .isEmpty()
    )


def test_exit_risk_meets_minimum_auc(spark, data_root):
    tenants_pdf = tenant_exit_risk(spark, str(data_root / "sf0.1")).toPandas()
    n_exited = tenants_pdf.has_left.sum()
    n_retained = (~tenants_pdf.has_left).sum()
    assert min(n_exited, n_retained) >= 50 and tenants_pdf.risk.between(0, 1).all()
    assert (
        tenants_pdf.risk.rank()[tenants_pdf.has_left].sum()
        - n_exited * (n_exited + 1) / 2
    ) / (n_exited * n_retained) >= 0.7


def test_exit_risk_does_not_leak_future_data(spark, data_dir):
    store_tables = Estate.read(spark, data_dir)
    july_window = ReportingWindow.as_of(date(2025, 8, 15))
    tables_through_july = dataclasses.replace(
        store_tables,
        occupancy=store_tables.occupancy.where("dt_competencia <= '202507'"),
        ledger=store_tables.ledger.where("dt_movimento <= DATE '2025-07-31'"),
    )
    assert_same_rows(
        predict_exit_risk(tables_through_july, july_window),
        collect_sorted_tuples(predict_exit_risk(store_tables, july_window)),
    )


@pytest.mark.parametrize(
    "query", [footfall_forecast, vehicle_value_estimate, tenant_exit_risk]
)
def test_empty_input_returns_no_predictions(spark, tmp_path, query):
    assert query(spark, write_data_dir(tmp_path)).isEmpty()
