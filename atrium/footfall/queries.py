"""Predefined queries over the camera directory and people counts in a data directory."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from atrium.business_day import TODAY
from atrium.footfall import audits, camera_history, cameras, malls, people_flow
from atrium.footfall.forecast import forecast_entries
from atrium.sinks.warehouse import Warehouse
from atrium.sources.tables import split_latest_run, read_table, read_tables
from atrium.weather.documents import history

FORECAST_START = TODAY - timedelta(days=14)


def unit_mall_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each camera unit and name to the first mall whose name appears in the unit name."""
    responses, malls_df = read_tables(spark, data_dir, "api_responses", "malls")
    return cameras.with_mall(
        cameras.parse_units(responses).select("id_unit", "ds_shopping"), malls_df
    )


def camera_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the camera dimension after loading the earlier runs and upserting the latest."""
    warehouse = Warehouse.temporary(spark)
    for runs in _split_directory_runs(spark, data_dir):
        cameras.load_cameras(warehouse, runs, read_table(spark, data_dir, "malls"))
    return warehouse.read(cameras.CAMERAS)


def camera_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each camera's name, unit and mall, with its validity period (SCD Type 2)."""
    warehouse = Warehouse.temporary(spark)
    for runs in _split_directory_runs(spark, data_dir):
        camera_history.load_history(
            warehouse, runs, read_table(spark, data_dir, "malls")
        )
    return warehouse.read(camera_history.CAMERA_HISTORY)


def _split_directory_runs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    responses = read_table(spark, data_dir, "api_responses")
    return split_latest_run(
        responses.filter(col("endpoint").isin(*cameras.PAYLOAD_FIELDS))
    )


def camera_merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cameras each directory run inserted, updated, actually changed, or could not match to a mall."""
    responses, malls_df = read_tables(spark, data_dir, "api_responses", "malls")
    return cameras.merge_counts(
        cameras.get_cameras_per_run(
            responses, cameras.get_units_per_run(responses, malls_df)
        )
    )


def people_flow_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly people counts after loading the earlier runs and upserting the latest."""
    warehouse = Warehouse.temporary(spark)
    for runs in split_latest_run(read_table(spark, data_dir, "flow_pages")):
        people_flow.load_people_flow(warehouse, runs)
    return warehouse.read(people_flow.FLOW).drop("page_id", "item_no")


def flow_item_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined count items with their rejection reasons."""
    warehouse = Warehouse.temporary(spark)
    with warehouse.transaction() as transaction:
        people_flow.quarantine(transaction, read_table(spark, data_dir, "flow_pages"))
    return warehouse.read(people_flow.REJECTS).drop("dt_criacao")


def flow_merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each run inserted, updated and actually corrected, to evaluate the lookback window."""
    return audits.compute_merge_metrics(read_table(spark, data_dir, "flow_pages"))


def flow_page_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each paginated extract is complete."""
    return audits.check_page_completeness(read_table(spark, data_dir, "flow_pages"))


def camera_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges in which a camera reported no data."""
    return audits.find_outages(
        people_flow.get_valid_items(read_table(spark, data_dir, "flow_pages"))
    )


def mall_daily_footfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mall's daily visitor count and peak hour."""
    return malls.aggregate_daily_footfall(_read_mall_flow(spark, data_dir))


def mall_hourly_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mall's occupancy at the end of every hour."""
    return malls.compute_hourly_occupancy(_read_mall_flow(spark, data_dir))


def footfall_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each hourly count to the latest weather reading for its mall's city."""
    pages, responses, malls_df = read_tables(
        spark, data_dir, "flow_pages", "api_responses", "malls"
    )
    flow = people_flow.get_latest_counts(pages)
    return malls.with_weather(
        flow, _read_camera_malls(spark, data_dir), malls_df, history(responses)
    )


def mall_daily_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visitors, cars, sales and rainfall per mall and day."""
    gate_reads, ledger, malls_df, responses = read_tables(
        spark, data_dir, "gate_reads", "store_ledger", "malls", "api_responses"
    )
    return malls.build_daily_overview(
        _read_mall_flow(spark, data_dir),
        gate_reads,
        ledger,
        malls_df,
        history(responses),
    )


def footfall_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each camera's daily visitors for the last two weeks from earlier data."""
    responses, malls_df = read_tables(spark, data_dir, "api_responses", "malls")
    rainfall = malls.get_daily_rainfall(malls_df, history(responses))
    return forecast_entries(_read_mall_flow(spark, data_dir), rainfall, FORECAST_START)


def _read_camera_malls(spark: SparkSession, data_dir: str) -> DataFrame:
    responses, malls_df = read_tables(spark, data_dir, "api_responses", "malls")
    return cameras.map_cameras_to_malls(
        cameras.get_cameras_per_run(
            responses, cameras.get_units_per_run(responses, malls_df)
        )
    )


def _read_mall_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    flow = people_flow.get_latest_counts(read_table(spark, data_dir, "flow_pages"))
    return malls.with_mall(flow, _read_camera_malls(spark, data_dir))
