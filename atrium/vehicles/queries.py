"""Predefined queries over the plates, registry responses and price catalog in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from atrium.business_day import (
    DETAILS_RUN,
    PREVIOUS_PLATE_RUNS,
    PREVIOUS_VEHICLE_RUN,
    FACT_RUN,
    LAST_WEEK,
    LOOKUP_CYCLES,
    MONTH_START,
    PLATE_RUN,
    PRICE_RUN,
    VEHICLE_RUN,
)
from atrium.functions.times import moment
from atrium.scratch import materialize, scratch_path
from atrium.sinks.pipe_csv import hand_over
from atrium.sinks.warehouse import Warehouse
from atrium.sources.tables import split_by_arrival_time, read_table
from atrium.vehicles import catalog, fact, plate_cycle, plates, pricing
from atrium.vehicles.fact_increment import update_fact
from atrium.vehicles.lookups import get_latest_details, with_outcome
from atrium.vehicles.tables import (
    DETAILS,
    FACT,
    IMPORTED_QUEUE,
    PLATE_QUEUE,
    PLATES,
    PRICES,
    VEHICLE_KEY,
    VEHICLES,
)
from atrium.vehicles.today import (
    build_details_and_prices,
    store_details_and_prices,
    compute_current_fact,
    create_warehouse_with_prices,
    create_warehouse_with_queue,
)
from atrium.vehicles.valuation import estimate_values
from atrium.vehicles.work_queue import get_numbered_batch


def plate_format_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each plate spelling in the gate reads against the old and new plate formats."""
    return plates.summarize_plate_spellings(read_table(spark, data_dir, "gate_reads"))


def plate_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plate queue after today's run has appended the new plates."""
    warehouse = create_warehouse_with_queue(spark, data_dir)
    plates.consolidate_plates(
        warehouse, plates.table_source(spark, data_dir), PLATE_RUN
    )
    return warehouse.read(PLATES)


def plate_incremental_enqueue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plates enqueued by four incremental nightly runs, with their insertion timestamps."""
    warehouse = create_warehouse_with_queue(spark, data_dir)
    run_times = [*PREVIOUS_PLATE_RUNS, PLATE_RUN]
    batches = split_by_arrival_time(
        read_table(spark, data_dir, "gate_reads"), "received_at", PREVIOUS_PLATE_RUNS
    )
    initial_queue = warehouse.read(PLATES)
    for run_at, reads in zip(run_times, batches, strict=True):
        plates.consolidate_plates(
            warehouse, {"gate_reads": lambda reads=reads: reads}, run_at
        )
    return (
        warehouse.read(PLATES)
        .join(initial_queue, "ds_placa", "left_anti")
        .select("ds_placa", "dt_insercao")
    )


def plate_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize today's plate consolidation as metric/value rows."""
    sightings = plates.sightings(read_table(spark, data_dir, "gate_reads"))
    return plates.run_summary(sightings, read_table(spark, data_dir, "plate_queue"))


def plate_queue_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next batch from the plate queue: interrupted rows, then retries, then new plates."""
    queue = read_table(spark, data_dir, "plate_queue").drop(
        "ds_motivo_erro", "dt_coleta"
    )
    return get_numbered_batch(queue, PLATES.key, plate_cycle.BATCH_SIZE)


def vehicle_queue_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next batch from the vehicle queue: interrupted rows, then retries, then new vehicles."""
    queue = read_table(spark, data_dir, "vehicle_queue").drop("ds_motivo_erro")
    return get_numbered_batch(queue, IMPORTED_QUEUE.tie_breakers, pricing.BATCH_SIZE)


def queue_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the plate queue by status and reason, with attempt counts and age."""
    return plate_cycle.summarize_backlog(read_table(spark, data_dir, "plate_queue"))


def lookup_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each registry response as success, invalid (with a reason) or retry."""
    responses = with_outcome(read_table(spark, data_dir, "plate_lookups"))
    return responses.select("lookup_id", "ds_placa", "outcome", "reason")


def vehicle_details_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per plate found in the registry."""
    return get_latest_details(read_table(spark, data_dir, "plate_lookups"))


def plate_details_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plate queue after one cycle over all pending plates, joined to the appended details."""
    warehouse = create_warehouse_with_queue(spark, data_dir)
    plate_cycle.run_plate_cycle(
        warehouse, read_table(spark, data_dir, "plate_lookups"), DETAILS_RUN
    )
    return warehouse.read(PLATES).join(warehouse.read(DETAILS), "ds_placa", "left")


def queue_status_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plate queue's change log for three ten-plate cycles, three minutes apart, and one for the rest."""
    return PLATE_QUEUE.status_log(
        _build_warehouse_after_lookups(spark, data_dir)
    ).select(
        "cycle_at",
        "ds_placa",
        "stage",
        "status_before",
        "ds_status",
        "ds_motivo_erro",
        "nr_tentativas",
    )


def queue_cycle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the plates claimed, resolved and left pending by each of four lookup cycles, using the change log."""
    return PLATE_QUEUE.cycle_summary(_build_warehouse_after_lookups(spark, data_dir))


def _build_warehouse_after_lookups(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_warehouse_with_queue(spark, data_dir)
    lookups = read_table(spark, data_dir, "plate_lookups")
    *batched_cycles, last_cycle = LOOKUP_CYCLES
    for run_at in batched_cycles:
        plate_cycle.run_plate_cycle(warehouse, lookups, run_at, plate_cycle.BATCH_SIZE)
    plate_cycle.run_plate_cycle(warehouse, lookups, last_cycle)
    return warehouse


def plate_queue_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plate queue after draining it with up to five attempts per pending plate."""
    warehouse = create_warehouse_with_queue(spark, data_dir)
    plate_cycle.drain_queue(warehouse, read_table(spark, data_dir, "plate_lookups"))
    attempts = warehouse.read(plate_cycle.LAST_DRAIN).select(
        "ds_placa", "n_rounds", "lookup_id"
    )
    queue = warehouse.read(PLATES).drop("dt_coleta", "dt_insercao")
    return queue.join(attempts, "ds_placa", "left").fillna({"n_rounds": 0})


def pipe_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text fields of the registry responses after a round trip through pipe-delimited CSV."""
    text_fields = read_table(spark, data_dir, "plate_lookups").select(
        "lookup_id", "ds_placa", "marca", "modelo", "cor"
    )
    return hand_over(text_fields, scratch_path(spark, "hand-over"))


def vehicle_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle queue after the start-of-month run and today's run."""
    warehouse = Warehouse.temporary(spark)
    lookups = read_table(spark, data_dir, "plate_lookups")
    previous_lookups = lookups.filter(col("fetched_at") < moment(PREVIOUS_VEHICLE_RUN))
    pricing.consolidate_vehicles(
        warehouse, get_latest_details(previous_lookups), PREVIOUS_VEHICLE_RUN
    )
    pricing.consolidate_vehicles(warehouse, get_latest_details(lookups), VEHICLE_RUN)
    return warehouse.read(VEHICLES)


def brand_code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand spelling with its catalog code, if any, and its plate count."""
    return catalog.compute_brand_coverage(
        vehicle_details_clean(spark, data_dir), _read_catalog(spark, data_dir)
    )


def catalog_keyword_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each brand and model name to a catalog model."""
    vehicles = pricing.select_complete_vehicles(vehicle_details_clean(spark, data_dir))
    return catalog.match_models(vehicles, _read_catalog(spark, data_dir))


def catalog_year_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the catalog entry for each vehicle's model year, falling back from the matched model to a variant."""
    vehicles = pricing.select_complete_vehicles(vehicle_details_clean(spark, data_dir))
    return catalog.match_years(vehicles, _read_catalog(spark, data_dir))


def catalog_price_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the price catalog into typed rows."""
    return catalog.parse_prices(_read_catalog(spark, data_dir))


def vehicle_price_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's status after one pricing cycle, joined to the appended price."""
    warehouse = Warehouse.temporary(spark)
    pricing.consolidate_vehicles(
        warehouse, vehicle_details_clean(spark, data_dir), VEHICLE_RUN
    )
    pricing.run_price_cycle(warehouse, _read_catalog(spark, data_dir), PRICE_RUN)
    return pricing.get_vehicle_states(warehouse).join(
        warehouse.read(PRICES), list(VEHICLE_KEY), "left"
    )


def vehicle_pricing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize today's pricing cycle by outcome and reason, with vehicle and plate counts."""
    vehicles = pricing.select_complete_vehicles(vehicle_details_clean(spark, data_dir))
    return pricing.summarize_outcomes(
        vehicles,
        pricing.price_vehicles(vehicles, _read_catalog(spark, data_dir), PRICE_RUN),
    )


def vehicle_fact_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table of plates, vehicles and prices after today's full refresh."""
    warehouse = create_warehouse_with_prices(spark, data_dir)
    fact.refresh_fact(warehouse, FACT_RUN)
    return warehouse.read(FACT)


def vehicle_fact_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table in three incremental runs and return each priced plate with the run that inserted it."""
    warehouse = Warehouse.temporary(spark)
    previous_runs = [MONTH_START, LAST_WEEK]
    details = materialize(
        get_latest_details(read_table(spark, data_dir, "plate_lookups")), "details"
    )
    for run_at, batch in zip(
        [*previous_runs, FACT_RUN],
        split_by_arrival_time(details, "dt_coleta_api", previous_runs),
        strict=True,
    ):
        store_details_and_prices(
            warehouse, batch, read_table(spark, data_dir, "price_catalog")
        )
        update_fact(warehouse, run_at)
    return warehouse.read(FACT).select(
        "ds_placa", "cd_modelo", "vl_numerico", "dt_insercao"
    )


def vehicle_fact_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact table's rows and distinct plates, brands and models, per brand and in total."""
    return fact.compute_fact_statistics(compute_current_fact(spark, data_dir))


def vehicle_value_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the value of every car with a model year, including those without a catalog price."""
    return estimate_values(*build_details_and_prices(spark, data_dir))


def _read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_catalog")
