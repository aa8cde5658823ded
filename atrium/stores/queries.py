"""Predefined queries over the store tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from atrium.business_day import PREVIOUS_REPORT_RUN, REPORT_RUN, TODAY
from atrium.functions.periods import ReportingWindow, format_period
from atrium.scratch import scratch_path
from atrium.sinks.warehouse import Warehouse
from atrium.sources.tables import read_table
from atrium.stores import (
    audits,
    ledger,
    payloads,
    publishing,
    report,
    user_sql,
    vacancy,
)
from atrium.stores.benchmark import rank_stores_by_segment
from atrium.stores.estate import Estate, compute_contract_areas
from atrium.stores.exit_risk import backtest_exit_risk
from atrium.stores.linked_units import unit_groups

ORGANIZATION_ID = 1


def reporting_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting period and twelve-month window for each distinct ledger date."""
    dates = read_table(spark, data_dir, "store_ledger").select(
        col("dt_movimento").alias("as_of")
    )
    window = ReportingWindow.as_of(col("as_of"))
    return (
        dates.filter(col("as_of").isNotNull())
        .distinct()
        .withColumns(
            {
                "competencia_atual": window.period,
                "competencia": format_period(window.period),
                "data_inicial": window.first_day,
                "data_final": window.last_day,
            }
        )
    )


def store_sales_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each store's sales over its reported periods in the last twelve months."""
    return ledger.compute_sales_averages(
        read_table(spark, data_dir, "store_ledger"), ReportingWindow.as_of(TODAY)
    )


def store_billing_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's average monthly billing for six overlapping account groups."""
    return ledger.compute_billing_averages(
        read_table(spark, data_dir, "store_ledger"), ReportingWindow.as_of(TODAY)
    )


def rolling_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's rolling twelve-month sales average for every period of the past year."""
    return ledger.compute_rolling_sales(
        read_table(spark, data_dir, "store_ledger"), ReportingWindow.as_of(TODAY)
    )


def contract_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the area of all leased units per contract and period."""
    return compute_contract_areas(read_table(spark, data_dir, "store_occupancy"))


def unit_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's asking prices from the bands matching its mall, subtype, floor and area."""
    return Estate.read(spark, data_dir).asking_prices()


def occupied_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leased stores with their tenant, area, average sales and charges."""
    return report.get_occupied_stores(
        Estate.read(spark, data_dir), ReportingWindow.as_of(TODAY)
    )


def vacant_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return previously leased stores that are now vacant, with their last tenant and asking prices."""
    return report.vacant(Estate.read(spark, data_dir), ReportingWindow.as_of(TODAY))


def shell_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stores that have never been leased, with their asking prices."""
    return report.never_leased(Estate.read(spark, data_dir))


def store_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish today's store report for all malls and read it back from the warehouse."""
    warehouse = Warehouse.temporary(spark)
    publishing.publish_store_report(
        warehouse, Estate.read(spark, data_dir), REPORT_RUN, ORGANIZATION_ID
    )
    return warehouse.read(publishing.REPORT_TABLE)


def store_report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stores in today's report by status, with one row per mall."""
    tables = Estate.read(spark, data_dir)
    return report.mall_summary(
        report.build_store_report(tables, ReportingWindow.as_of(TODAY)), tables.malls
    )


def store_report_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish last week's and today's reports, then return the items of the latest export."""
    warehouse = Warehouse.temporary(spark)
    tables = Estate.read(spark, data_dir)
    for run_at in (PREVIOUS_REPORT_RUN, REPORT_RUN):
        publishing.publish_store_report(warehouse, tables, run_at, ORGANIZATION_ID)
    return publishing.get_store_exports(warehouse, ORGANIZATION_ID).latest().items


def store_report_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish today's single-file JSON payloads (one per mall and one combined) and summarize them by mall."""
    tables = Estate.read(spark, data_dir)
    folder = scratch_path(spark, "payloads")
    payloads.publish_payloads(tables, REPORT_RUN, ORGANIZATION_ID, folder)
    return payloads.describe_payloads(tables, folder)


def sql_template_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the last twelve months of the ledger by mall, entry kind and period using parameterized SQL."""
    return user_sql.run_report(
        Estate.read(spark, data_dir),
        user_sql.LEDGER_SUMMARY_REPORT,
        parameters=publishing.build_span_parameters(spark, TODAY),
        tables={"table": "store_ledger"},
    )


def user_sql_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a user-defined SQL report of tenant sales in the last twelve months and return the exported items."""
    warehouse = Warehouse.temporary(spark)
    tables = Estate.read(spark, data_dir)
    publishing.publish_store_report(
        warehouse, tables, REPORT_RUN, ORGANIZATION_ID, sql=user_sql.TENANT_SALES_REPORT
    )
    return publishing.get_store_exports(warehouse, ORGANIZATION_ID).latest().items


def lease_ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile occupancy with sales and billing for each month."""
    return audits.reconcile_leases_with_ledger(
        Estate.read(spark, data_dir), ReportingWindow.as_of(TODAY)
    )


def store_orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the store fact rows that reference an unknown mall, unit or contract."""
    return audits.count_orphan_rows(Estate.read(spark, data_dir))


def mall_vacancy_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each mall's vacant unit count and vacancy rate by area for each of the last twelve months."""
    return vacancy.compute_monthly_vacancy(
        Estate.read(spark, data_dir), ReportingWindow.as_of(TODAY)
    )


def vacancy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's vacancy intervals and their durations, including ongoing vacancies."""
    return vacancy.find_vacancy_spells(
        read_table(spark, data_dir, "store_occupancy"), ReportingWindow.as_of(TODAY)
    )


def segment_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank leased stores by sales per square metre within their mall and segment."""
    return rank_stores_by_segment(occupied_stores(spark, data_dir))


def linked_unit_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group units that are connected through shared contracts."""
    return unit_groups(read_table(spark, data_dir, "store_occupancy"))


def tenant_exit_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tenant's predicted exit risk as of three months ago, with the actual outcome."""
    return backtest_exit_risk(
        Estate.read(spark, data_dir), ReportingWindow.as_of(TODAY)
    )
