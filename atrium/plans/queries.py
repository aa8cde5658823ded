"""Predefined queries that run several jobs against a data directory and report the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from atrium import business_day as day
from atrium.plans.loads import Setup, run_loads
from atrium.plans.vehicle_chain import plate_progress, run_vehicle_chain
from atrium.sinks.upkeep import build_data_dictionary
from atrium.sinks.warehouse import Warehouse
from atrium.sources.tables import read_table, read_tables
from atrium.vehicles.plates import table_source
from atrium.vehicles.tables import DETAILS, FACT, PLATES, PRICES, VEHICLES
from atrium.vehicles.today import create_warehouse_with_queue

DAILY_RUNS = {
    "camera_dimension_upsert": [day.PEOPLE_COUNTER_RUN],
    "people_flow_upsert": [day.PEOPLE_COUNTER_RUN],
    "plate_consolidation": [day.PLATE_RUN],
    "file_drop_ingest": [day.PREVIOUS_FILE_DROP_RUN, day.FILE_DROP_RUN],
    "marketing_list_sync": [day.PREVIOUS_MAILING_LIST_RUN, day.MAILING_LIST_RUN],
    "store_report": [day.REPORT_RUN],
}


def vehicle_chain_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five vehicle jobs once, from gate reads to the fact table, and return each plate's processing status."""
    return plate_progress(
        _build_vehicle_warehouse(spark, data_dir),
        read_table(spark, data_dir, "plate_queue"),
    )


def vehicle_data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the vehicle pipeline and list each column of its five tables with its stored description, type and nulls."""
    tables = {
        "plates": PLATES,
        "details": DETAILS,
        "vehicles": VEHICLES,
        "prices": PRICES,
        "fact": FACT,
    }
    return build_data_dictionary(
        _build_vehicle_warehouse(spark, data_dir),
        {name: table.name for name, table in tables.items()},
    )


def _build_vehicle_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    lookups, catalog = read_tables(spark, data_dir, "plate_lookups", "price_catalog")
    warehouse = create_warehouse_with_queue(spark, data_dir)
    run_vehicle_chain(
        warehouse, table_source(spark, data_dir), lookups, catalog, day.PLATE_RUN
    )
    return warehouse


def daily_loads_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled daily loads and return one summary row per job."""
    summary = run_loads(
        Setup(create_warehouse_with_queue(spark, data_dir), data_dir),
        DAILY_RUNS,
        store_breakdowns=False,
    )
    return summary.select(
        "job", "status", "result_rows", "error_text", "duration_seconds"
    )
