import pytest
from pyspark.sql.functions import raise_error

from atrium.plans.vehicle_chain import plate_progress, run_vehicle_chain
from atrium.sinks import upkeep
from atrium.sources.jdbc import DatabaseSource
from atrium.sources.tables import read_tables
from atrium.vehicles import fact, plate_cycle, plates, pricing
from atrium.vehicles.lookups import get_latest_details
from atrium.vehicles.tables import DETAILS, FACT, PLATE_QUEUE, PLATES, PRICES, VEHICLES
from tests.support import (
    assert_matches_sql,
    at,
    fail_writes_to,
    make_raw_df,
    count_rows_on_disk,
    collect_sorted_tuples,
)

NOW = at("2025-11-17 02:00")
LATER = at("2025-11-17 03:00")


def create_plate_queue(spark, **statuses):
    defaults = {"nr_tentativas": 0, "dt_insercao": NOW}
    rows = [
        {"ds_placa": plate, "ds_status": status, **defaults}
        for plate, status in statuses.items()
    ]
    return make_raw_df(spark, "plate_queue", rows)


def answers(spark, *rows):
    defaults = {
        "fetched_at": NOW,
        "http_status": 200,
        "encontrado": True,
        "marca": "alfa",
        "modelo": "sol",
    }
    years = {"ano_fabricacao": "2019", "ano_modelo": "2020"}
    return make_raw_df(
        spark,
        "plate_lookups",
        ({"lookup_id": n, **defaults, **years, **row} for n, row in enumerate(rows)),
    )


def create_single_model_catalog(spark):
    model = {
        "model_code": "1",
        "brand_code": "7",
        "brand_names": ["ALFA"],
        "model_label": "Sol 1.0",
        "model_pos": 1,
    }
    return make_raw_df(
        spark,
        "price_catalog",
        [{**model, "model_years": [{"year_code": "2020-5", "valor": "R$ 9,00"}]}],
    )


def test_consolidate_plates_reports_failed_sources_and_queues_the_rest(
    spark, warehouse
):
    reads_df = make_raw_df(
        spark,
        "gate_reads",
        (
            {"source_db": "a", "placa": p}
            for p in ("abc-1234", "ABC1234", "X" * 11, "AB")
        ),
    )
    sources = {
        "sound": lambda: reads_df,
        "unreachable": lambda: spark.read.parquet(warehouse.folder.child("nowhere")),
        "breaks off": lambda: reads_df.withColumn(
            "placa", raise_error("connection lost").cast("string")
        ),
    }
    report = plates.consolidate_plates(warehouse, sources, NOW)
    assert sorted(report.failures) == ["breaks off", "unreachable"]
    assert report.figures == {"distinct": 1, "new": 1, "existing": 0, "quarantined": 1}
    assert dict(collect_sorted_tuples(report.breakdown()))["new_rate"] == "100.0%"
    rerun_report = plates.consolidate_plates(warehouse, sources, LATER)
    assert rerun_report.figures == {
        "distinct": 1,
        "new": 0,
        "existing": 1,
        "quarantined": 0,
    }
    assert collect_sorted_tuples(warehouse.read(PLATES)) == [
        ("ABC1234", "N", None, 0, None, NOW)
    ]


@pytest.mark.parametrize("splits", [1, 3])
def test_jdbc_extract_is_independent_of_partition_count(spark, tmp_path, splits):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = f"jdbc:derby:memory:plates{splits};create=true"
    long_plate = "ô🙂" * 300
    rows = [
        (1, "abc-1234"),
        (1, "abc-1234"),
        (50, "ABC1234"),
        (99, long_plate),
        (100, None),
    ]
    reads_df = make_raw_df(
        spark,
        "gate_reads",
        ({"read_id": read_id, "placa": plate} for read_id, plate in rows),
    )
    reads_df.select("read_id", "placa").coalesce(1).write.jdbc(url, "barrier")

    databases = {
        "north": DatabaseSource(url, "SELECT * FROM barrier", '"read_id"', splits),
        "south": DatabaseSource(url, "SELECT * FROM no_such_table"),
    }
    counts_df, failures = plates.extract(
        spark, plates.database_sources(spark, databases), plates.read_counts
    )
    assert collect_sorted_tuples(counts_df) == [
        ("north", "ABC1234", 2),
        ("north", long_plate.upper(), 1),
    ]
    assert list(failures) == ["south"] and "NO_SUCH_TABLE" in failures["south"]


def test_plate_cycle_processes_one_batch_in_priority_order(spark, warehouse):
    plates.import_queue(
        warehouse,
        create_plate_queue(spark, AAA0001="N", AAA0002="E", AAA0003="P", AAA0004="S"),
    )
    report = plate_cycle.run_plate_cycle(
        warehouse, answers(spark, {"ds_placa": "AAA0003"}), NOW, batch_size=2
    )
    assert report.figures == {"success": 1, "invalid": 0, "retry": 1}
    assert collect_sorted_tuples(
        warehouse.read(PLATES), "ds_placa", "ds_status", "nr_tentativas"
    ) == [
        ("AAA0001", "N", 0),
        ("AAA0002", "E", 1),
        ("AAA0003", "S", 1),
        ("AAA0004", "S", 0),
    ]


def test_small_batch_writes_only_changed_rows(spark, warehouse, monkeypatch):
    monkeypatch.setattr("atrium.sinks.warehouse.ROWS_PER_BUCKET", 10)
    plates.import_queue(
        warehouse,
        create_plate_queue(spark, **{f"AAA{n:04d}": "NS"[n % 2] for n in range(150)}),
    )
    initial_row_count = count_rows_on_disk(warehouse.folder.path)
    plate_cycle.run_plate_cycle(
        warehouse, answers(spark, {"ds_placa": "AAA0000"}), NOW, batch_size=2
    )
    assert count_rows_on_disk(warehouse.folder.path) - initial_row_count == 2 + 2 + 1
    status_counts_df = warehouse.query(
        "SELECT ds_status, count(*) FROM plate_queue GROUP BY 1"
    )
    assert collect_sorted_tuples(status_counts_df) == [("E", 1), ("N", 73), ("S", 76)]


@pytest.mark.parametrize("open_bytes", [0, 1 << 20])
def test_plate_cycle_rerun_does_not_duplicate_status_log_entries(
    spark, warehouse, monkeypatch, open_bytes
):
    monkeypatch.setattr("atrium.sinks.warehouse.OPEN_CHANGE_BYTES", open_bytes)
    plates.import_queue(
        warehouse, create_plate_queue(spark, AAA0001="N", AAA0002="N", AAA0003="N")
    )
    lookups_df = answers(spark, {"ds_placa": "AAA0001"})
    with fail_writes_to(DETAILS.name), pytest.raises(OSError):
        plate_cycle.run_plate_cycle(warehouse, lookups_df, NOW, batch_size=1)
    reports = [
        plate_cycle.run_plate_cycle(warehouse, lookups_df, run_at, batch_size=1)
        for run_at in (NOW, LATER, NOW)
    ]
    upkeep.compact(warehouse, max_folders=1)

    assert [sum(report.figures.values()) for report in reports] == [1, 1, 0]
    status_log_df = PLATE_QUEUE.status_log(warehouse)
    assert collect_sorted_tuples(
        status_log_df, "change_no", "cycle_at", "stage", "status_before", "ds_status"
    ) == [
        (1, NOW, "picked", "N", "P"),
        (2, NOW, "resolved", "P", "S"),
        (3, LATER, "picked", "N", "P"),
        (4, LATER, "resolved", "P", "E"),
    ]
    assert collect_sorted_tuples(
        warehouse.read(PLATES), "ds_status", "nr_tentativas"
    ) == [("E", 1), ("N", 0), ("S", 1)]


def test_drain_queue_resumes_from_logged_statuses(spark, warehouse):
    plates.import_queue(warehouse, create_plate_queue(spark, AAA0001="N", AAA0002="N"))
    plate_cycle.run_plate_cycle(warehouse, answers(spark, {"ds_placa": "AAA0001"}), NOW)
    plate_cycle.drain_queue(
        warehouse, answers(spark, {"ds_placa": "AAA0002", "http_status": 404})
    )
    assert collect_sorted_tuples(
        warehouse.read(PLATES), "ds_placa", "ds_status", "nr_tentativas"
    ) == [
        ("AAA0001", "S", 1),
        ("AAA0002", "I", 2),
    ]


def test_failed_cycle_leaves_batch_in_progress_and_retry_appends_once(spark, warehouse):
    plates.import_queue(warehouse, create_plate_queue(spark, AAA0001="N"))
    lookups_df = answers(spark, {"ds_placa": "AAA0001"})
    with fail_writes_to(DETAILS.name), pytest.raises(OSError):
        plate_cycle.run_plate_cycle(warehouse, lookups_df, NOW)
    assert collect_sorted_tuples(
        warehouse.read(PLATES), "ds_status", "nr_tentativas"
    ) == [("P", 1)]
    plate_cycle.run_plate_cycle(warehouse, lookups_df, LATER)
    assert collect_sorted_tuples(
        warehouse.read(PLATES), "ds_status", "nr_tentativas"
    ) == [("S", 2)]
    assert collect_sorted_tuples(
        warehouse.read(DETAILS), "ds_placa", "dt_coleta_api"
    ) == [("AAA0001", LATER)]


def test_drain_queue_reports_status_counts_per_attempt(spark, warehouse):
    plates.import_queue(
        warehouse, create_plate_queue(spark, AAA0001="N", AAA0002="N", BAD="E")
    )
    lookups_df = answers(
        spark, {"ds_placa": "AAA0001", "http_status": 429}, {"ds_placa": "AAA0001"}
    )
    report = plate_cycle.drain_queue(warehouse, lookups_df, max_tries=3)
    assert collect_sorted_tuples(report.breakdown()) == [
        (1, "E", 2),
        (1, "I", 1),
        (2, "E", 1),
        (2, "S", 1),
        (3, "E", 1),
    ]


def test_vehicle_is_priced_once_across_manufacture_years(spark, warehouse):
    vehicles = [
        {"ds_placa": f"AAA{year}", "ano_fabricacao": str(year)}
        for year in (2018, 2019, 2020)
    ]
    catalog_df = create_single_model_catalog(spark)
    pricing.consolidate_vehicles(
        warehouse, get_latest_details(answers(spark, *vehicles[:2])), NOW
    )
    pricing.run_price_cycle(warehouse, catalog_df, NOW, batch_size=1)
    assert collect_sorted_tuples(warehouse.read(VEHICLES), "ds_status") == [("S",)] * 2

    details_df = get_latest_details(answers(spark, *vehicles))
    assert pricing.consolidate_vehicles(warehouse, details_df, LATER).figures == {
        "distinct": 3,
        "new": 1,
        "existing": 2,
    }
    pricing.run_price_cycle(warehouse, catalog_df, LATER)
    assert collect_sorted_tuples(warehouse.read(VEHICLES), "ds_status") == [("S",)] * 3
    assert collect_sorted_tuples(warehouse.read(PRICES), "dt_consulta") == [(NOW,)]

    for run_at, snapshot_df in (
        (NOW, details_df),
        (LATER, details_df.filter("ds_placa <> 'AAA2018'")),
    ):
        with warehouse.transaction() as transaction:
            transaction.replace(DETAILS, snapshot_df)
        report = fact.refresh_fact(warehouse, run_at)
    assert collect_sorted_tuples(warehouse.read(FACT), "ds_placa") == [
        ("AAA2019",),
        ("AAA2020",),
    ]
    assert collect_sorted_tuples(report.breakdown())[0] == (None, 2, 2, 1, 1, 0)


def test_vehicle_chain_resumes_after_last_completed_job(spark, warehouse, small_dir):
    queue_df, lookups_df, catalog_df = read_tables(
        spark, small_dir, "plate_queue", "plate_lookups", "price_catalog"
    )
    plates.import_queue(warehouse, queue_df)
    chain_args = (
        warehouse,
        plates.table_source(spark, small_dir),
        lookups_df,
        catalog_df,
        NOW,
    )
    with fail_writes_to(PRICES.name), pytest.raises(OSError):
        run_vehicle_chain(*chain_args)
    assert list(run_vehicle_chain(*chain_args)) == [pricing.PRICE_JOB, fact.JOB]
    assert run_vehicle_chain(*chain_args) == {}
    assert_matches_sql(
        plate_progress(warehouse, queue_df), "vehicle_chain_run", small_dir
    )
