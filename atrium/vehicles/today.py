"""Initial states of the vehicle tables, shared by several predefined queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from atrium.business_day import FACT_RUN, PRICE_RUN
from atrium.scratch import materialize
from atrium.sinks.warehouse import Warehouse
from atrium.sources.tables import read_table, read_tables
from atrium.vehicles import pricing
from atrium.vehicles.fact import build_fact_rows
from atrium.vehicles.lookups import get_latest_details
from atrium.vehicles.plates import import_queue
from atrium.vehicles.tables import DETAILS, PRICES


def create_warehouse_with_queue(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse seeded with the plate queue from before today's runs."""
    warehouse = Warehouse.temporary(spark)
    import_queue(warehouse, read_table(spark, data_dir, "plate_queue"))
    return warehouse


def create_warehouse_with_prices(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse seeded with the same data that :func:`build_details_and_prices` returns."""
    lookups, catalog = read_tables(spark, data_dir, "plate_lookups", "price_catalog")
    warehouse = Warehouse.temporary(spark)
    with warehouse.transaction() as transaction:
        transaction.append(DETAILS, get_latest_details(lookups))
        transaction.append(PRICES, _compute_prices(transaction.read(DETAILS), catalog))
    return warehouse


def store_details_and_prices(
    warehouse: Warehouse, details: DataFrame, catalog: DataFrame
) -> None:
    """Append a batch of plate details and insert prices for its vehicles that are not yet priced."""
    with warehouse.transaction() as transaction:
        transaction.append(DETAILS, details)
        transaction.append_new(PRICES, _compute_prices(details, catalog))


def build_details_and_prices(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the details of all plates found in the registry and the prices matched to their vehicles."""
    lookups, catalog = read_tables(spark, data_dir, "plate_lookups", "price_catalog")
    details = materialize(get_latest_details(lookups), "details")
    return details, materialize(_compute_prices(details, catalog), "prices")


def compute_current_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute today's fact rows without storing them, for queries that need only a few columns."""
    return build_fact_rows(*build_details_and_prices(spark, data_dir), FACT_RUN)


def _compute_prices(details: DataFrame, catalog: DataFrame) -> DataFrame:
    return pricing.select_successful_prices(
        pricing.price_vehicles(
            pricing.select_complete_vehicles(details), catalog, PRICE_RUN
        )
    )
