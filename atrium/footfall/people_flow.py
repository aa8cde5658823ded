"""Hourly people counts per camera. Each run re-ingests a lookback window and overwrites older counts."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    to_date,
    when,
)

from atrium.functions.times import parse_iso_utc, to_local
from atrium.operators.frames import repartition_if_small, with_expensive_columns
from atrium.operators.latest import last_per_key
from atrium.operators.totals import count_outcomes
from atrium.runs import RunReport, log_report, run_concurrently
from atrium.scratch import materialize
from atrium.sinks.warehouse import Table, Transaction, Warehouse, weekly_partition_expr
from atrium.sources.tables import filter_by_runs

# Deduplication order: the record that sorts last is kept for each camera and hour.
VERSION_ORDER = ("dt_criacao", "page_id", "item_no")

FLOW = Table(
    "fact_people_flow",
    """id_camera string, dt_fluxo timestamp_ntz, nr_entrada int, nr_saida int, dt_criacao timestamp_ntz,
    page_id bigint, item_no int""",
    key=("id_camera", "dt_fluxo"),
    partition_by=weekly_partition_expr("dt_fluxo"),
)
REJECTS = Table(
    "quarantine_people_flow",
    "page_id bigint, item_no int, id_camera string, created_at string, reason string, dt_criacao timestamp_ntz",
    key=VERSION_ORDER,
    partition_by=weekly_partition_expr("dt_criacao"),
)


def get_lookback_window(run_at: Column, days_back: Column) -> tuple[Column, Column]:
    """Return the inclusive local date range a run requests: from yesterday minus ``days_back`` to yesterday."""
    yesterday = date_sub(to_date(run_at), 1)
    return date_sub(yesterday, days_back), yesterday


def items(pages: DataFrame) -> DataFrame:
    """Explode the pages into one row per item, in local time. Invalid items have a rejection ``reason``."""
    exploded = repartition_if_small(pages, "page_id").select(
        "page_id",
        "id_camera",
        "run_at",
        "days_back",
        posexplode("report_items").alias("place", "item"),
    )
    with_local_time = with_expensive_columns(
        exploded, dt_fluxo=to_local(parse_iso_utc(col("item.created_at")))
    )
    reason = (
        when(col("id_camera").isNull() | (col("id_camera") == ""), "no_camera")
        .when(col("dt_fluxo").isNull(), "bad_time")
        .when(
            ~to_date("dt_fluxo").between(
                *get_lookback_window(col("run_at"), col("days_back"))
            ),
            "out_of_range",
        )
    )
    return with_local_time.select(
        "id_camera",
        "dt_fluxo",
        coalesce("item.direction_in.total", lit(0)).alias("nr_entrada"),
        coalesce("item.direction_out.total", lit(0)).alias("nr_saida"),
        col("run_at").alias("dt_criacao"),
        "page_id",
        (col("place") + 1).alias("item_no"),
        "item.created_at",
        reason.alias("reason"),
    )


def get_valid_items(pages: DataFrame) -> DataFrame:
    return items(pages).filter(col("reason").isNull()).drop("created_at", "reason")


def get_latest_counts(pages: DataFrame) -> DataFrame:
    """Return the latest valid count per camera and hour, equivalent to upserting all runs in order."""
    return last_per_key(get_valid_items(pages), FLOW.key, VERSION_ORDER)


def quarantine(transaction: Transaction, pages: DataFrame) -> int:
    """Append invalid items that are not already quarantined and return the number inserted."""
    return transaction.append_new(
        REJECTS, items(pages).filter(col("reason").isNotNull())
    )["inserted"]


def apply_pages(transaction: Transaction, pages: DataFrame) -> RunReport:
    """Upsert the pages' counts, rewriting only the affected weekly partitions. Pages can arrive out of order."""
    # To parse the pages only once, each rejected item passes through the aggregation as its own group.
    reject_struct = when(col("reason").isNotNull(), struct(*REJECTS.schema.names))
    flagged = items(pages).select(*FLOW.schema.names, reject_struct.alias("rejected"))
    deduplicated = materialize(
        last_per_key(flagged, [*FLOW.key, "rejected"], VERSION_ORDER), "counts"
    )
    rejects = deduplicated.filter(isnotnull("rejected")).select("rejected.*")
    upsert_metrics, quarantine_metrics = run_concurrently(
        pages.sparkSession,
        lambda: transaction.upsert(
            FLOW, deduplicated.filter(isnull("rejected")), newer_by=VERSION_ORDER
        ),
        lambda: transaction.append_new(REJECTS, rejects),
    )
    return RunReport(
        {**upsert_metrics, "quarantined": quarantine_metrics["inserted"]},
        outcomes=_count_item_outcomes(pages, rejects),
    )


def _count_item_outcomes(pages: DataFrame, rejects: DataFrame) -> DataFrame:
    """Count items per run and outcome, deriving the valid count as total minus rejected to avoid reparsing."""
    counts = (
        pages.selectExpr("run_at", "'ok' AS outcome", "array_size(report_items) AS n")
        .union(rejects.selectExpr("dt_criacao", "'ok'", "-1"))
        .union(rejects.selectExpr("dt_criacao", "reason", "1"))
    )
    return count_outcomes(counts, col("run_at"), col("outcome"), col("n"))


def load_people_flow(
    warehouse: Warehouse, pages: DataFrame, runs: Collection[datetime] | None = None
) -> RunReport:
    """Load the pages from the given runs (all runs by default)."""
    with warehouse.transaction() as transaction:
        report = apply_pages(transaction, filter_by_runs(pages, runs))
    return log_report("people flow", report)
