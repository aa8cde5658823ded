"""Tests for incremental loads of API responses into warehouse tables."""

import json

import pytest

from atrium.footfall import cameras, people_flow
from atrium.sources.tables import read_table, read_tables
from atrium.sql_checks import load_check_sql
from atrium.weather import load as weather
from tests.support import (
    assert_matches_sql,
    at,
    make_raw_df,
    run_sql,
    collect_sorted_tuples,
    make_weather_response,
)


def test_replaying_old_camera_run_does_not_overwrite_newer_data(
    spark, warehouse, awkward_dir
):
    responses, malls = read_tables(spark, awkward_dir, "api_responses", "malls")
    runs = (
        run_sql(awkward_dir, load_check_sql("camera_merge_counts"))
        .sort_by("run_at")
        .to_pylist()
    )
    for run in runs:
        metrics = cameras.load_cameras(
            warehouse, responses, malls, [run["run_at"]]
        ).figures
        assert (metrics["inserted"], metrics["updated"]) == (
            run["rows_inserted"],
            run["rows_updated"],
        )
    assert (
        cameras.load_cameras(warehouse, responses, malls, [runs[0]["run_at"]]).figures[
            "inserted"
        ]
        == 0
    )
    assert_matches_sql(
        warehouse.read(cameras.CAMERAS), "camera_dimension_upsert", awkward_dir
    )


def test_unmapped_units_are_reported(spark, warehouse):
    page = {
        "items": [{"id": "u1", "name": "Shopping BOTO"}, {"id": "u2", "name": "Galpão"}]
    }
    response = {
        "response_id": 1,
        "endpoint": "units",
        "run_at": at("2025-11-01"),
        "body_json": json.dumps(page),
    }
    malls = make_raw_df(
        spark, "malls", [{"ds_sigla": "BB", "mall_no": 1, "name_keys": ["boto"]}]
    )
    report = cameras.load_cameras(
        warehouse, make_raw_df(spark, "api_responses", [response]), malls
    )
    assert report.figures["unmapped_units"] == 1
    assert collect_sorted_tuples(report.breakdown()) == [("u2", "Galpão")]


def test_weather_load_is_idempotent_and_quarantines_invalid_documents(spark, warehouse):
    valid_run = at("2025-11-01")
    invalid_run = at("2025-11-02")
    # The truncated document is synthetic test data.
    truncated = make_weather_response(2, invalid_run, n_days=3) | {
        "body_json": '{"valid_key": true, "resu'
    }
    responses = make_raw_df(
        spark,
        "api_responses",
        [make_weather_response(1, valid_run, n_days=2), truncated],
    )
    for _ in range(2):
        assert not weather.load_weather(warehouse, responses, [valid_run]).failures
    assert weather.load_weather(warehouse, responses, [invalid_run]).failures == {
        "run 2025-11-02 00:00:00": "no valid document"
    }
    assert collect_sorted_tuples(
        weather.history_and_forecast(warehouse), "target", "dt_coleta_api", "day_no"
    ) == [
        ("forecast", valid_run, 1),
        ("forecast", valid_run, 2),
        ("history", valid_run, 1),
    ]
    assert collect_sorted_tuples(
        warehouse.read(weather.REJECTS), "verdict", "body_json"
    ) == [("bad_json", truncated["body_json"])]
