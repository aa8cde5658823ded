"""Predefined queries over the weather documents in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size, when

from atrium.scratch import materialize
from atrium.sinks.warehouse import Warehouse
from atrium.sources.tables import split_latest_run, read_table
from atrium.weather import documents, load
from atrium.weather.accuracy import compute_forecast_errors


def weather_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each weather document and quarantine the invalid ones."""
    validated_df = documents.validate_responses(
        read_table(spark, data_dir, "api_responses")
    )
    n_days = when(documents.is_valid(), size("days")).alias("n_days")
    verdicts_df = materialize(
        validated_df.select(*load.REJECTS.schema.names, n_days), "verdicts"
    )
    with Warehouse.temporary(spark).transaction() as transaction:
        load.quarantine(transaction, verdicts_df)
    return verdicts_df.drop("body_json")


def weather_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earlier runs, then the latest run, and return the weather history and current forecast."""
    warehouse = Warehouse.temporary(spark)
    for batch_df in split_latest_run(
        read_table(spark, data_dir, "api_responses").filter("endpoint = 'weather'")
    ):
        load.load_weather(warehouse, batch_df)
    return load.history_and_forecast(warehouse)


def weather_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each weather run with counts of rejected documents and loaded cities."""
    return load.run_summary(
        documents.validate_responses(read_table(spark, data_dir, "api_responses"))
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature and rain forecast errors by city and lead time in days."""
    readings_df = documents.readings(
        documents.validate_responses(read_table(spark, data_dir, "api_responses"))
    )
    return compute_forecast_errors(documents.explode_forecast_days(readings_df))
