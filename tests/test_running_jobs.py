"""Tests for the job entry points: the run summary and the CLI."""

import json

import pytest
from pyspark.sql import functions as F

from atrium.cli import main, discover_queries
from atrium.plans.loads import RUN_SUMMARY, Setup, run_loads
from atrium.plans.streams import STREAMS, open_stream
from atrium.runs import describe
from atrium.vehicles.tables import FACT
from tests.support import (
    assert_matches_sql,
    at,
    collect_dicts,
    fail_writes_to,
    collect_sorted_tuples,
    write_data_dir,
)

NOW = at("2025-11-17 01:00")


def test_failed_job_is_recorded_and_other_jobs_still_run(warehouse, small_dir):
    metrics = {"plate_consolidation": {"most_attempts": F.max("nr_tentativas")}}
    with fail_writes_to("fact_people_flow"):
        run_loads(
            Setup(warehouse, small_dir),
            {"people_flow_upsert": [NOW], "plate_consolidation": [NOW]},
            metrics,
        )
    flow_run, plate_run = collect_dicts(warehouse.read(RUN_SUMMARY).orderBy("job"))
    assert (flow_run["status"], flow_run["result_rows"], flow_run["error_text"]) == (
        "failed",
        None,
        "OSError: cannot write fact_people_flow",
    )
    assert (plate_run["status"], plate_run["run_at"]) == ("success", NOW)
    assert dict(plate_run["metrics"])["most_attempts"] == "0"
    assert dict(collect_sorted_tuples(warehouse.read("report_plate_consolidation")))[
        "inserted"
    ] == str(plate_run["result_rows"])


def test_rejects_unknown_jobs(warehouse, small_dir):
    with pytest.raises(ValueError, match="unknown jobs"):
        run_loads(Setup(warehouse, small_dir), {"nap": [NOW]})


def test_failed_job_exits_nonzero(spark, warehouse, small_dir):
    path_args = ["--data", small_dir, "--warehouse", warehouse.folder.path]
    assert main(["run", "store_report", *path_args, "--malls", "??"]) == 1


def test_vehicle_chain_reports_source_error_and_can_be_resumed(
    warehouse, small_dir, tmp_path
):
    # The URL and password are dummy test values.
    database = {
        "url": "jdbc:nothing://db.example/plates?password=hunter2",
        "query": "SELECT 1",
    }
    (tmp_path / "databases.json").write_text(json.dumps({"north": database}))
    command = [
        "run",
        "vehicle_chain",
        "--at",
        str(NOW),
        "--data",
        small_dir,
        "--warehouse",
        warehouse.folder.path,
    ]
    assert main([*command, "--databases", str(tmp_path / "databases.json")]) == 1
    ((status, error),) = collect_sorted_tuples(
        warehouse.read(RUN_SUMMARY), "status", "error_text"
    )
    assert (
        status == "failed"
        and "java.sql.SQLException: No suitable" in error
        and "hunter2" not in error
    )
    assert main(command) == 0 and not warehouse.read(FACT).isEmpty()


def test_error_descriptions_redact_credentials():
    # The credentials are dummy test values.
    error = OSError(
        "cannot reach db://ana:s3cret@host/x?Password=abc&user=ana;pwd={a;b}\nmore"
    )
    assert (
        describe(error)
        == "OSError: cannot reach db://ana:***@host/x?Password=***&user=ana;pwd=***"
    )


def test_weather_load_fails_without_valid_document(warehouse, tmp_path):
    invalid_response = {
        "response_id": 1,
        "endpoint": "weather",
        "run_at": NOW,
        "id_cidade": 1,
        "body_json": "{}",
    }
    data_dir = write_data_dir(tmp_path / "raw", api_responses=[invalid_response])
    assert (
        main(
            [
                "run",
                "weather_load",
                "--data",
                data_dir,
                "--warehouse",
                warehouse.folder.path,
            ]
        )
        == 1
    )
    assert collect_sorted_tuples(
        warehouse.read(RUN_SUMMARY), "status", "error_text"
    ) == [("failed", f"run {NOW}: no valid document")]


def test_partial_failure_exits_nonzero_but_job_succeeds(warehouse, small_dir):
    with fail_writes_to("list_unsubscribes"):
        assert (
            main(
                [
                    "run",
                    "marketing_list_sync",
                    "--data",
                    small_dir,
                    "--warehouse",
                    warehouse.folder.path,
                ]
            )
            == 1
        )
    assert collect_sorted_tuples(warehouse.read(RUN_SUMMARY), "status") == [
        ("success",)
    ]


@pytest.mark.parametrize("name", STREAMS)
def test_every_stream_can_be_opened(warehouse, small_dir, name):
    assert open_stream(name, warehouse, small_dir).stream.isStreaming


def test_query_command_writes_parquet_output(spark, small_dir, tmp_path):
    main(
        [
            "query",
            "queue_backlog",
            "--data",
            small_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")), "queue_backlog", small_dir
    )


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in discover_queries().values())
