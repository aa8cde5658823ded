"""Vehicle pricing queue: each distinct vehicle is enqueued and priced once, regardless of its plate count."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from atrium.functions.text import normalize_name, title_case
from atrium.functions.times import moment
from atrium.operators.joins import join_dimension
from atrium.operators.latest import first_per_key
from atrium.runs import RunReport, log_report, run_concurrently
from atrium.scratch import cached, materialize
from atrium.sinks.warehouse import Warehouse
from atrium.vehicles.catalog import match_years, parse_prices
from atrium.vehicles.tables import (
    MODEL_KEY,
    PRICES,
    VEHICLE_KEY,
    VEHICLE_QUEUE,
    VEHICLES,
)
from atrium.vehicles.work_queue import (
    INVALID,
    RETRY,
    SUCCESS,
    WorkQueue,
    outcome_counts,
)

CONSOLIDATION_JOB = "vehicle_consolidation"
PRICE_JOB = "vehicle_price_cycle"
BATCH_SIZE = 50

# Catalog vehicle type code for cars, as opposed to motorcycles and trucks.
CAR_TYPE = 1


def with_match_keys(details: DataFrame) -> DataFrame:
    return details.withColumns({name: normalize_name(name) for name in MODEL_KEY})


def select_complete_vehicles(details: DataFrame) -> DataFrame:
    """Select the normalized brand and model and both years, dropping rows that lack any of the four."""
    vehicles = with_match_keys(details).select(*VEHICLES.key).dropna()
    return vehicles.filter((col("ds_marca") != "") & (col("ds_modelo") != ""))


def consolidate_vehicles(
    warehouse: Warehouse, details: DataFrame, run_at: datetime
) -> RunReport:
    """Enqueue the vehicles in ``details`` that are not already in the queue."""
    with warehouse.transaction(completes=(CONSOLIDATION_JOB, run_at)) as transaction:
        metrics = VEHICLE_QUEUE.enqueue(
            transaction, select_complete_vehicles(details).distinct(), run_at
        )
    return log_report(CONSOLIDATION_JOB, RunReport(metrics))


def price_vehicles(
    vehicles: DataFrame,
    catalog: DataFrame,
    run_at: datetime,
    quotes: DataFrame | None = None,
) -> DataFrame:
    """Return each distinct vehicle's ``outcome`` and ``reason``, plus price columns that are valid on success.

    A vehicle with no candidate match is invalid. A missing year or price is retried, because next month's
    catalog may include it. If ``quotes`` is given, it supplies the prices and the catalog is only used for matching.
    """
    prices = (
        parse_prices(catalog)
        if quotes is None
        else materialize(parse_prices(catalog, quotes), "quotes")
    )
    priced = join_dimension(
        match_years(vehicles, catalog), prices, ["cd_modelo", "entry_no"], VEHICLE_KEY
    )
    no_entry = col("entry_no").isNull()
    no_candidate = no_entry & col("original_label").isNull()
    no_price = col("vl_texto").isNull()
    return priced.withColumns(
        {
            "outcome": when(no_candidate, INVALID)
            .when(no_price, RETRY)
            .otherwise(SUCCESS),
            "reason": when(no_candidate, "NO_MATCH")
            .when(no_entry, "YEAR_NOT_FOUND")
            .when(no_price, "API_ERROR"),
            "ds_modelo_original": title_case(col("original_label")),
            "nr_tipo_veiculo": lit(CAR_TYPE),
            "dt_consulta": moment(run_at),
        }
    ).select(*PRICES.schema.names, "outcome", "reason")


def select_successful_prices(priced: DataFrame) -> DataFrame:
    return priced.filter(col("outcome") == SUCCESS).select(*PRICES.schema.names)


def summarize_outcomes(plate_vehicles: DataFrame, priced: DataFrame) -> DataFrame:
    """Count vehicles, plates and prices that fell back to a model variant, by outcome and reason."""
    return (
        priced.join(plate_vehicles.groupBy(*VEHICLE_KEY).count(), list(VEHICLE_KEY))
        .groupBy(
            col("outcome").alias("ds_status"), col("reason").alias("ds_motivo_erro")
        )
        .agg(
            count("*").alias("n_vehicles"),
            F.sum("count").alias("n_plates"),
            count_if((col("outcome") == SUCCESS) & col("fl_busca_alternativa")).alias(
                "n_alternatives"
            ),
        )
    )


def run_price_cycle(
    warehouse: Warehouse,
    catalog: DataFrame,
    run_at: datetime,
    batch_size: int | None = None,
    quotes: DataFrame | None = None,
    queue: WorkQueue = VEHICLE_QUEUE,
) -> RunReport:
    """Price a batch of vehicles (all pending by default), committing prices and statuses atomically."""
    batch = queue.claim(warehouse, batch_size, run_at)
    with (
        warehouse.transaction(
            completes=(PRICE_JOB, run_at) if queue is VEHICLE_QUEUE else None
        ) as transaction,
        cached(price_vehicles(queue.items(batch), catalog, run_at, quotes)) as priced,
    ):
        counts, *_ = run_concurrently(
            warehouse.spark,
            priced.agg(*outcome_counts()).first,
            lambda: transaction.append_new(PRICES, select_successful_prices(priced)),
            lambda: queue.settle(transaction, batch, priced, col("reason"), run_at),
        )
    return log_report(PRICE_JOB, RunReport(counts.asDict()))


def get_vehicle_states(warehouse: Warehouse) -> DataFrame:
    """Return each queued vehicle's status and error reason, taken from its earliest-enqueued fabrication year."""
    queue = warehouse.read(VEHICLES)
    return first_per_key(
        queue, VEHICLE_KEY, ["dt_insercao", "nr_ano_fabricacao"]
    ).select(*VEHICLE_KEY, "ds_status", "ds_motivo_erro")
