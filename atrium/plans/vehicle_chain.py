"""Resumable pipeline of the five vehicle jobs, from gate reads to the fact table."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from atrium.operators.joins import join_dimension
from atrium.runs import RunReport
from atrium.sinks.warehouse import Warehouse
from atrium.vehicles import fact, plate_cycle, plates, pricing
from atrium.vehicles.tables import DETAILS, FACT, PLATES, VEHICLE_KEY


def run_vehicle_chain(
    warehouse: Warehouse,
    sources: plates.Sources,
    lookups: DataFrame,
    catalog: DataFrame,
    run_at: datetime,
    quotes: DataFrame | None = None,
) -> dict[str, RunReport]:
    """Run the jobs in order, each reading upstream output, and return the reports of those that ran.

    A rerun with the same ``run_at`` resumes after the last committed job.
    """
    jobs: dict[str, Callable[[], RunReport]] = {
        plates.JOB: lambda: plates.consolidate_plates(warehouse, sources, run_at),
        plate_cycle.JOB: lambda: plate_cycle.run_plate_cycle(
            warehouse, lookups, run_at
        ),
        pricing.CONSOLIDATION_JOB: lambda: pricing.consolidate_vehicles(
            warehouse, warehouse.read(DETAILS), run_at
        ),
        pricing.PRICE_JOB: lambda: pricing.run_price_cycle(
            warehouse, catalog, run_at, quotes=quotes
        ),
        fact.JOB: lambda: fact.refresh_fact(warehouse, run_at),
    }
    return {
        name: run()
        for name, run in jobs.items()
        if not warehouse.has_completed(name, run_at)
    }


def plate_progress(warehouse: Warehouse, previous_queue: DataFrame) -> DataFrame:
    """Return each queued plate's processing status and whether it is new since ``previous_queue``."""
    states = pricing.get_vehicle_states(warehouse).select(
        *VEHICLE_KEY, col("ds_status").alias("vehicle_status")
    )
    vehicles = join_dimension(
        pricing.with_match_keys(warehouse.read(DETAILS)),
        states,
        VEHICLE_KEY,
        ["ds_placa"],
        "inner",
    )
    return (
        warehouse.read(PLATES)
        .join(
            previous_queue.select("ds_placa", lit(True).alias("was_queued")),
            "ds_placa",
            "left",
        )
        .join(vehicles.select("ds_placa", "vehicle_status"), "ds_placa", "left")
        .join(
            warehouse.read(FACT).select("ds_placa", "cd_modelo", "vl_numerico"),
            "ds_placa",
            "left",
        )
        .select(
            "ds_placa",
            col("was_queued").isNull().alias("is_new"),
            col("ds_status").alias("plate_status"),
            "vehicle_status",
            "cd_modelo",
            "vl_numerico",
        )
    )
