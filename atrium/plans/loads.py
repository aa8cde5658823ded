"""Batch job registry, and an entry point that runs jobs by name and records their outcomes."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from atrium.files import (
    drop_ingest,
    mailing_lists,
    members,
    receipts,
    subscriber_changes,
)
from atrium.footfall import camera_history, cameras, people_flow
from atrium.functions.readable import duration_text
from atrium.functions.times import local_now, moment, utc_now
from atrium.operators.frames import literal_frame
from atrium.parking import last_seen
from atrium.plans.fetching import (
    FETCHED_TABLES,
    as_quotes,
    read_landed_raw_table,
    landing_table,
)
from atrium.plans.vehicle_chain import run_vehicle_chain
from atrium.runs import Outcome, RunReport, try_run, run_concurrently
from atrium.sinks.json_payloads import WRITTEN_PAYLOADS_SCHEMA
from atrium.sinks.warehouse import Table, Warehouse
from atrium.sources.jdbc import DatabaseSource
from atrium.sources.tables import read_table
from atrium.sources.uploads import (
    filter_arrived_by,
    list_folder_uploads,
    read_uploads_table,
)
from atrium.stores import payloads, publishing
from atrium.stores.estate import Estate
from atrium.vehicles import fact, fact_increment, plate_cycle, plates, pricing
from atrium.vehicles.tables import (
    DETAILS,
    FACT,
    IMPORTED_QUEUE,
    PLATES,
    PRICES,
    VEHICLES,
)
from atrium.weather import load as weather

RUN_SUMMARY = Table(
    "run_summary",
    """job string, status string, result_rows bigint, error_text string, duration_seconds double,
    run_at timestamp_ntz, metrics map<string, string>, failed_parts map<string, string>""",
)
PAYLOAD_FILES = Table("store_payloads", WRITTEN_PAYLOADS_SCHEMA, key=("path",))


@dataclass(frozen=True)
class Setup:
    """Input locations, output locations and settings for the batch jobs.

    Input defaults to the raw tables in ``data_dir``. Files can instead be read from ``files_folder``, plates
    from ``databases`` and, if ``fetched`` is set, service responses from the warehouse's landing tables.
    ``files_inventory`` is an optional object store inventory report used to list the folder's files.
    """

    warehouse: Warehouse
    data_dir: str
    files_folder: str | None = None
    databases: Mapping[str, DatabaseSource] = field(default_factory=dict)
    fetched: bool = False
    fetch_runs: Collection[datetime] | None = None
    list_streams: Collection[str] = mailing_lists.STREAMS
    look_back_days: int = drop_ingest.LOOKBACK_DAYS
    categories: Collection[str] | None = None
    reads_since: datetime | None = None
    batch_size: int | None = None
    mall_codes: Collection[str] | None = None
    organization_id: int = 1
    payload_folder: str | None = None
    report_sql: str | None = None
    files_inventory: str | None = None

    def raw(self, name: str) -> DataFrame:
        if self.fetched and name in FETCHED_TABLES:
            return read_landed_raw_table(self.warehouse, name)
        return read_table(self.warehouse.spark, self.data_dir, name)

    def quotes(self) -> DataFrame | None:
        """Return the fetched prices, or ``None`` to fall back to catalogue prices if the price service isn't used."""
        prices_table = landing_table("prices")
        has_fetched_prices = (
            self.fetched and prices_table.name in self.warehouse.table_names()
        )
        return (
            as_quotes(self.warehouse.read(prices_table)) if has_fetched_prices else None
        )

    def uploads(self) -> DataFrame:
        if self.files_folder:
            return list_folder_uploads(
                self.warehouse.spark, self.files_folder, self.files_inventory
            )
        return read_uploads_table(self.warehouse.spark, self.data_dir)

    def plate_sources(self) -> plates.Sources:
        if self.databases:
            return plates.database_sources(self.warehouse.spark, self.databases)
        return plates.table_source(
            self.warehouse.spark, self.data_dir, self.reads_since
        )


@dataclass(frozen=True)
class Job:
    """A batch job: ``run`` executes it once and ``result`` reads its output. Jobs in a ``family`` share tables."""

    family: str
    run: Callable[[Setup, datetime], RunReport]
    result: Callable[[Warehouse], DataFrame]
    now: Callable[[], datetime] = local_now


JOBS: dict[str, Job] = {}


def _register_job(
    family: str, result: Table | str | Callable[[Warehouse], DataFrame], now=local_now
):
    """Register a function as a job under its name. Within a family, jobs run in registration order."""

    def register(job_fn: Callable[[Setup, datetime], RunReport]):
        read_result = (
            result if callable(result) else partial(Warehouse.read, table=result)
        )
        JOBS[job_fn.__name__] = Job(family, job_fn, read_result, now)
        return job_fn

    return register


@_register_job("lists", mailing_lists.all_list_rows, now=utc_now)
def marketing_list_sync(config: Setup, run_at: datetime) -> RunReport:
    return mailing_lists.sync_lists(
        config.warehouse, config.uploads(), run_at, config.list_streams
    )


@_register_job("subscriber changes", subscriber_changes.CHANGES, now=utc_now)
def subscriber_change_log(config: Setup, run_at: datetime) -> RunReport:
    return subscriber_changes.update_change_log(
        config.warehouse, filter_arrived_by(config.uploads(), run_at)
    )


@_register_job("drops", drop_ingest.MANIFEST, now=utc_now)
def file_drop_ingest(config: Setup, run_at: datetime) -> RunReport:
    return drop_ingest.ingest_file_drops(
        config.warehouse, config.uploads(), run_at, config.look_back_days
    )


@_register_job("drops", drop_ingest.MANIFEST, now=utc_now)
def file_drop_rebuild(config: Setup, run_at: datetime) -> RunReport:
    return drop_ingest.rebuild_categories(
        config.warehouse, config.uploads(), run_at, config.categories
    )


@_register_job("drops", drop_ingest.MANIFEST, now=utc_now)
def file_drop_back_fill(config: Setup, run_at: datetime) -> RunReport:
    return drop_ingest.backfill(
        config.warehouse, filter_arrived_by(config.uploads(), run_at), run_at
    )


@_register_job("drops", members.MEMBERS, now=utc_now)
def member_activity_fact(config: Setup, run_at: datetime) -> RunReport:
    return members.refresh_members(config.warehouse)


@_register_job("drops", receipts.RECEIPTS, now=utc_now)
def receipt_merge(config: Setup, run_at: datetime) -> RunReport:
    return receipts.load_receipts(
        config.warehouse, filter_arrived_by(config.uploads(), run_at)
    )


@_register_job("cameras", cameras.CAMERAS)
def camera_dimension_upsert(config: Setup, run_at: datetime) -> RunReport:
    return cameras.load_cameras(
        config.warehouse,
        config.raw("api_responses"),
        config.raw("malls"),
        config.fetch_runs,
    )


@_register_job("camera history", camera_history.CAMERA_HISTORY)
def camera_dimension_history(config: Setup, run_at: datetime) -> RunReport:
    responses = config.raw("api_responses")
    malls = config.raw("malls")
    return camera_history.load_history(
        config.warehouse, responses, malls, config.fetch_runs
    )


@_register_job("people flow", people_flow.FLOW)
def people_flow_upsert(config: Setup, run_at: datetime) -> RunReport:
    return people_flow.load_people_flow(
        config.warehouse, config.raw("flow_pages"), config.fetch_runs
    )


@_register_job("weather", weather.history_and_forecast)
def weather_load(config: Setup, run_at: datetime) -> RunReport:
    return weather.load_weather(
        config.warehouse, config.raw("api_responses"), config.fetch_runs
    )


@_register_job("sightings", last_seen.LAST_SEEN)
def plate_last_seen_upsert(config: Setup, run_at: datetime) -> RunReport:
    in_load_window = col("received_at").between(
        moment(config.reads_since or datetime.min), moment(run_at)
    )
    return last_seen.load_sightings(
        config.warehouse, config.raw("gate_reads").filter(in_load_window)
    )


@_register_job("vehicles", PLATES)
def plate_queue_import(config: Setup, run_at: datetime) -> RunReport:
    return plates.import_queue(config.warehouse, config.raw("plate_queue"))


@_register_job("vehicles", PLATES)
def plate_consolidation(config: Setup, run_at: datetime) -> RunReport:
    return plates.consolidate_plates(config.warehouse, config.plate_sources(), run_at)


@_register_job("vehicles", DETAILS)
def plate_details_cycle(config: Setup, run_at: datetime) -> RunReport:
    return plate_cycle.run_plate_cycle(
        config.warehouse, config.raw("plate_lookups"), run_at, config.batch_size
    )


@_register_job("vehicles", VEHICLES)
def vehicle_consolidation(config: Setup, run_at: datetime) -> RunReport:
    return pricing.consolidate_vehicles(
        config.warehouse, config.warehouse.read(DETAILS), run_at
    )


@_register_job("vehicles", PRICES)
def vehicle_price_cycle(config: Setup, run_at: datetime) -> RunReport:
    catalog = config.raw("price_catalog")
    return pricing.run_price_cycle(
        config.warehouse, catalog, run_at, config.batch_size, config.quotes()
    )


@_register_job("vehicles", IMPORTED_QUEUE.table)
def vehicle_queue_import(config: Setup, run_at: datetime) -> RunReport:
    return RunReport(
        IMPORTED_QUEUE.take_over(config.warehouse, config.raw("vehicle_queue"))
    )


@_register_job("vehicles", PRICES)
def landed_price_cycle(config: Setup, run_at: datetime) -> RunReport:
    catalog = config.raw("price_catalog")
    quotes = as_quotes(config.warehouse.read(landing_table("prices")))
    return pricing.run_price_cycle(
        config.warehouse, catalog, run_at, config.batch_size, quotes, IMPORTED_QUEUE
    )


@_register_job("vehicles", FACT)
def vehicle_fact_refresh(config: Setup, run_at: datetime) -> RunReport:
    return fact.refresh_fact(config.warehouse, run_at)


@_register_job("vehicles", FACT)
def vehicle_fact_increment(config: Setup, run_at: datetime) -> RunReport:
    return fact_increment.update_fact(config.warehouse, run_at)


@_register_job("vehicles", FACT)
def vehicle_chain(config: Setup, run_at: datetime) -> RunReport:
    lookups = config.raw("plate_lookups")
    catalog = config.raw("price_catalog")
    reports = run_vehicle_chain(
        config.warehouse,
        config.plate_sources(),
        lookups,
        catalog,
        run_at,
        config.quotes(),
    )
    return RunReport(
        {
            f"{job}.{name}": value
            for job, report in reports.items()
            for name, value in report.figures.items()
        },
        {
            task: error
            for report in reports.values()
            for task, error in report.failures.items()
        },
    )


@_register_job("stores", publishing.REPORT_TABLE)
def store_report(config: Setup, run_at: datetime) -> RunReport:
    store_tables = Estate.read(config.warehouse.spark, config.data_dir)
    return publishing.publish_store_report(
        config.warehouse,
        store_tables,
        run_at,
        config.organization_id,
        config.mall_codes,
        config.report_sql,
    )


@_register_job("payloads", PAYLOAD_FILES)
def store_report_payloads(config: Setup, run_at: datetime) -> RunReport:
    warehouse = config.warehouse
    folder = config.payload_folder or config.warehouse.folder.child("exports/payloads")
    store_tables = Estate.read(warehouse.spark, config.data_dir)
    report = payloads.publish_payloads(
        store_tables, run_at, config.organization_id, folder, config.mall_codes
    )
    with warehouse.transaction() as transaction:
        transaction.upsert(PAYLOAD_FILES, report.breakdown())
    return RunReport(report.figures)


def run_loads(
    config: Setup,
    run_times: Mapping[str, Sequence[datetime]],
    metrics: Mapping[str, Mapping[str, Column]] | None = None,
    store_breakdowns: bool = True,
) -> DataFrame:
    """Run each named job for each of its run times, then store and return one summary row per job.

    Job families run concurrently, and a failed job does not stop the others. ``metrics`` defines, per job, named
    aggregates over its output, which are added to the metrics the job reports. With ``store_breakdowns``,
    a job's breakdown by folder, mall or source is written to the table ``report_JOB``.
    """
    if unknown := run_times.keys() - JOBS.keys():
        raise ValueError(
            f"unknown jobs {sorted(unknown)}; the jobs are {', '.join(JOBS)}"
        )
    warehouse = config.warehouse

    def run_job(name: str) -> tuple[RunReport, dict]:
        for run_at in run_times[name]:
            report = JOBS[name].run(config, run_at)
        if store_breakdowns and report.breakdown:
            breakdown = report.breakdown()
            with warehouse.transaction() as transaction:
                transaction.replace(
                    Table(f"report_{name}", breakdown.schema), breakdown
                )
        metric_exprs = [
            expr.alias(metric) for metric, expr in (metrics or {}).get(name, {}).items()
        ]
        return (
            report,
            JOBS[name]
            .result(warehouse)
            .agg(count("*").alias("_rows"), *metric_exprs)
            .first()
            .asDict(),
        )

    def run_family(family: str) -> list[tuple]:
        job_names = [
            name
            for name, job in JOBS.items()
            if job.family == family and name in run_times
        ]
        return [
            _summary_row(name, run_times[name][-1], try_run(partial(run_job, name)))
            for name in job_names
        ]

    families = dict.fromkeys(JOBS[name].family for name in run_times)
    family_results = run_concurrently(
        warehouse.spark, *(partial(run_family, family) for family in families)
    )
    summary = literal_frame(
        warehouse.spark,
        [row for rows in family_results for row in rows],
        RUN_SUMMARY.columns,
    )
    with warehouse.transaction() as transaction:
        transaction.append(RUN_SUMMARY, summary.coalesce(1))
    return summary.withColumn("duration_text", duration_text(col("duration_seconds")))


def _summary_row(job: str, run_at: datetime, outcome: Outcome) -> tuple:
    if outcome.error:
        return job, "failed", None, outcome.error, outcome.seconds, run_at, {}, {}
    report, result_metrics = outcome.value
    n_rows = result_metrics.pop("_rows")
    metrics = {
        name: str(value) for name, value in {**report.figures, **result_metrics}.items()
    }
    error = (
        "; ".join(map(": ".join, report.failures.items()))
        if report.nothing_worked
        else None
    )
    return (
        job,
        "failed" if error else "success",
        n_rows,
        error,
        outcome.seconds,
        run_at,
        metrics,
        dict(report.failures),
    )
