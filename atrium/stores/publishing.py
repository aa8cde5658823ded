"""Publish the store report, or the result of a user-defined SQL query, as JSON."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from atrium.functions.periods import ReportingWindow
from atrium.operators.frames import union_all
from atrium.runs import (
    RunReport,
    try_run,
    failures,
    log_report,
    run_isolated,
    successful_results,
)
from atrium.scratch import materialize
from atrium.sinks.json_export import JsonExports
from atrium.sinks.warehouse import Table, Warehouse
from atrium.stores.estate import Estate
from atrium.stores.report import mall_summary, build_store_report
from atrium.stores.user_sql import run_report

REPORT_TABLE = "store_report"
SCHEMA_NAME = "stores"


def get_store_exports(warehouse: Warehouse, organization_id: int) -> JsonExports:
    return JsonExports(
        warehouse.spark,
        warehouse.folder.child("exports/stores"),
        organization_id,
        SCHEMA_NAME,
    )


def build_span_parameters(spark: SparkSession, as_of: date) -> dict[str, Any]:
    """Build the reporting window parameters available to a published SQL report in addition to ``:malls``."""
    window = ReportingWindow.as_of(as_of)
    columns = {
        "period": window.period,
        "first_date": window.first_day,
        "last_date": window.last_day,
    }
    return {
        "as_of": as_of,
        **spark.sql("VALUES (0)")
        .withColumns(columns)
        .select(*columns)
        .first()
        .asDict(),
    }


def publish_store_report(
    warehouse: Warehouse,
    tables: Estate,
    run_at: datetime,
    organization_id: int,
    mall_codes: Collection[str] | None = None,
    sql: str | None = None,
) -> RunReport:
    """Write the report, or the result of ``sql``, to the warehouse as of the run date and export it.

    The given malls (default: all) are computed in a single query plan. If that fails, each mall is
    retried separately to isolate the failures and publish the rest. If every mall fails, the previous
    report is left unchanged.
    """
    spark = warehouse.spark
    codes = tables.listed_codes(mall_codes)

    def build_report(batch_codes: list[str]) -> DataFrame:
        if sql is None:
            return build_store_report(
                tables.only(batch_codes), ReportingWindow.as_of(run_at.date())
            )
        return run_report(
            tables, sql, batch_codes, build_span_parameters(spark, run_at.date())
        )

    def write_report(df: DataFrame) -> None:
        with warehouse.transaction() as transaction:
            transaction.replace(Table(REPORT_TABLE, df.schema), df)

    def materialize_mall_report(code: str) -> DataFrame:
        return materialize(build_report([code]), "mall-report")

    failed_malls = {}
    # Invalid SQL would fail for every mall, so analyze it up front, outside the retry logic.
    sql_df = None if sql is None else build_report(codes)
    if error := try_run(
        lambda: write_report(build_report(codes) if sql_df is None else sql_df)
    ).error:
        outcomes = run_isolated(
            spark, {code: partial(materialize_mall_report, code) for code in codes}
        )
        if not successful_results(outcomes):
            raise RuntimeError(f"the store report failed for every mall: {error}")
        write_report(union_all(successful_results(outcomes).values()))
        failed_malls = failures(outcomes)

    report_df = warehouse.read(REPORT_TABLE)
    export = get_store_exports(warehouse, organization_id).publish(report_df, run_at)
    metrics = {
        "malls": len(codes) - len(failed_malls),
        "rows": export.header["items"]["count"],
    }
    breakdown = (
        partial(
            mall_summary, report_df, tables.malls.filter(col("ds_sigla").isin(codes))
        )
        if sql is None
        else None
    )
    return log_report("store report", RunReport(metrics, failed_malls, breakdown))
