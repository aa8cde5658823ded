"""Fetch data from external services and store the raw responses in landing tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    every,
    from_json,
    lit,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)

from atrium.footfall.cameras import parse_units, parse_unit_cameras
from atrium.footfall.people_flow import get_lookback_window
from atrium.functions.plates import clean_plate, display_plate, is_valid_plate
from atrium.functions.times import moment
from atrium.operators.frames import as_struct_type, conform_to_schema, union_all
from atrium.operators.latest import last_per_key
from atrium.runs import (
    RunReport,
    failures,
    log_report,
    run_isolated,
    successful_results,
)
from atrium.scratch import materialize
from atrium.sinks.warehouse import Table, Warehouse
from atrium.sources.services import Service, fetch
from atrium.sources.tables import SCHEMAS
from atrium.vehicles.catalog import QUOTE_SCHEMA, build_price_requests
from atrium.vehicles.work_queue import is_pending

ENDPOINTS = ("weather", "units", "unit", "video", "counts", "registry", "prices")
DAYS_BACK = 3
UTC_OFFSET_TEXT = "-03:00"


def landing_table(endpoint: str) -> Table:
    return Table(
        f"landed_{endpoint}",
        """endpoint string, run_at timestamp_ntz, object_id string, skip_n int, http_status int, attempts int,
        body_json string, is_final boolean, days_back int""",
        key=("run_at", "object_id", "skip_n"),
        partition_by="CAST(run_at AS DATE)",
    )


def as_responses(landed: DataFrame) -> DataFrame:
    """Convert landed weather and directory responses to the schema of the raw table ``api_responses``."""
    is_weather = col("endpoint") == "weather"
    object_id = col("object_id")
    columns = {
        "response_id": _response_id(),
        "id_cidade": when(is_weather, object_id.try_cast("bigint")),
        "object_id": when(~is_weather, object_id),
    }
    return conform_to_schema(landed.withColumns(columns), SCHEMAS["api_responses"])


def as_flow_pages(landed: DataFrame) -> DataFrame:
    """Convert landed people counts to the schema of the raw table ``flow_pages``."""
    items_type = as_struct_type(SCHEMAS["flow_pages"])[
        "report_items"
    ].dataType.simpleString()
    page = from_json("body_json", f"items {items_type}, has_more boolean, total int")
    columns = {
        "page_id": _response_id(),
        "id_camera": col("object_id"),
        "has_more": page["has_more"],
        "total_items": page["total"],
        "report_items": page["items"],
    }
    return conform_to_schema(
        landed.filter(col("http_status") == 200).withColumns(columns),
        SCHEMAS["flow_pages"],
    )


def as_lookups(landed: DataFrame) -> DataFrame:
    """Convert landed registry responses to the schema of the raw table ``plate_lookups``."""
    schema = "encontrado boolean, marca string, modelo string, ano_fabricacao string, ano_modelo string, cor string"
    columns = {
        "lookup_id": _response_id(),
        "ds_placa": col("object_id"),
        "fetched_at": col("run_at"),
    }
    parsed = landed.withColumns({**columns, "vehicle": from_json("body_json", schema)})
    return conform_to_schema(parsed.select("*", "vehicle.*"), SCHEMAS["plate_lookups"])


def as_quotes(landed: DataFrame) -> DataFrame:
    """Parse the latest price response for each catalogue entry. Error responses have a null ``valor``."""
    latest = last_per_key(
        landed.select("object_id", "run_at", "http_status", "body_json"),
        ["object_id"],
        ["run_at"],
    )
    quote = from_json(when(col("http_status") == 200, col("body_json")), QUOTE_SCHEMA)
    return latest.select(
        col("object_id").alias("entry_id"), quote.alias("quote")
    ).select("entry_id", "quote.*")


FETCHED_TABLES = {
    "api_responses": (as_responses, ("weather", "units", "unit", "video")),
    "flow_pages": (as_flow_pages, ("counts",)),
    "plate_lookups": (as_lookups, ("registry",)),
}


def read_landed_raw_table(warehouse: Warehouse, name: str) -> DataFrame:
    """Read the full landed history for one of the ``FETCHED_TABLES``, converted to that raw table's schema."""
    convert, endpoints = FETCHED_TABLES[name]
    return convert(
        union_all(warehouse.read(landing_table(endpoint)) for endpoint in endpoints)
    )


def _response_id() -> Column:
    """Build an ID that is stable across re-reads of a run and increases with each page of a request."""
    return shiftrightunsigned(xxhash64("endpoint", "run_at", "object_id"), 2) + col(
        "skip_n"
    )


def _build_requests(df: DataFrame, object_id: Column) -> DataFrame:
    return df.select(object_id.cast("string").alias("object_id")).dropna().distinct()


@dataclass(frozen=True)
class FetchRun:
    """A single fetch run against ``services``, keyed by endpoint. Unconfigured endpoints are skipped."""

    warehouse: Warehouse
    services: Mapping[str, Service]
    run_at: datetime
    days_back: int = DAYS_BACK

    def __post_init__(self) -> None:
        if unknown := self.services.keys() - set(ENDPOINTS):
            raise ValueError(
                f"unknown endpoints {sorted(unknown)}; the endpoints are {', '.join(ENDPOINTS)}"
            )

    def landed(self, endpoint: str) -> DataFrame:
        """Return the responses this run has stored so far for ``endpoint``."""
        partition = self.warehouse.read(
            landing_table(endpoint), [str(self.run_at.date())]
        )
        return partition.filter(col("run_at") == moment(self.run_at))

    def all_landed(self) -> DataFrame:
        return union_all(map(self.landed, ENDPOINTS))

    def land(self, endpoint: str, requests: DataFrame) -> dict[str, int]:
        """Fetch and store responses in batches, skipping requests this run has already completed."""
        if endpoint not in self.services:
            return {}
        service = self.services[endpoint]
        completed = self._asked(endpoint).filter("is_answered")
        pending = materialize(
            requests.join(completed, "object_id", "left_anti"), "requests"
        )
        n_batches = -(-pending.count() // service.limits.requests_per_commit)
        batches = (
            pending.filter(pmod(F.hash("object_id"), lit(n_batches)) == i)
            for i in range(n_batches)
        )
        return {
            endpoint: sum(
                self.store(endpoint, fetch(batch, service)) for batch in batches
            )
        }

    def store(self, endpoint: str, responses: DataFrame) -> int:
        """Upsert raw responses under their request's ``object_id`` and return the row count."""
        metadata = {
            "endpoint": lit(endpoint),
            "run_at": moment(self.run_at),
            "days_back": lit(self.days_back),
        }
        with self.warehouse.transaction() as transaction:
            return sum(
                transaction.upsert(
                    landing_table(endpoint), responses.withColumns(metadata)
                ).values()
            )

    def unanswered(self) -> dict[str, str]:
        """Return an error message for each endpoint with incomplete requests, giving the count and a sample cause."""
        errors = {}
        for endpoint in self.services:
            totals = self._asked(endpoint).agg(
                count("*"), count_if(~col("is_answered")), F.max("status")
            )
            n_requests, n_incomplete, status = totals.first()
            if n_incomplete:
                cause = {None: "a timeout", 200: "a broken page"}.get(
                    status, f"status {status}"
                )
                errors[f"{endpoint} requests"] = (
                    f"{n_incomplete} of {n_requests} are unanswered, such as by {cause}"
                )
        return errors

    def _asked(self, endpoint: str) -> DataFrame:
        error_status = F.max(when(~col("is_final"), col("http_status"))).alias("status")
        return (
            self.landed(endpoint)
            .groupBy("object_id")
            .agg(every("is_final").alias("is_answered"), error_status)
        )

    def weather(self, malls: DataFrame) -> dict[str, int]:
        """Fetch the weather for each mall's city."""
        return self.land("weather", _build_requests(malls, col("id_cidade")))

    def people_counters(self) -> dict[str, int]:
        """Traverse the directory from unit pages to cameras, then fetch each camera's name and recent counts.

        Count requests include the columns ``start_time`` and ``end_time``.
        """
        row_counts = self.land(
            "units", _build_requests(self.warehouse.spark.range(1), lit("all"))
        )
        row_counts |= self.land(
            "unit",
            _build_requests(
                parse_units(as_responses(self.landed("units"))), col("id_unit")
            ),
        )
        cameras = materialize(
            _build_requests(
                parse_unit_cameras(as_responses(self.landed("unit"))), col("id_camera")
            ),
            "cameras",
        )
        first_day, last_day = get_lookback_window(
            moment(self.run_at), lit(self.days_back)
        )
        time_range = {
            "start_time": concat(
                first_day.cast("string"), lit(f"T00:00:00{UTC_OFFSET_TEXT}")
            ),
            "end_time": concat(
                last_day.cast("string"), lit(f"T23:59:59{UTC_OFFSET_TEXT}")
            ),
        }
        return (
            row_counts
            | self.land("video", cameras)
            | self.land("counts", cameras.withColumns(time_range))
        )

    def registry(self, plate_queue: DataFrame) -> dict[str, int]:
        """Look up each valid pending plate in the registry. Requests also include a ``display_plate`` column."""
        plate = col("object_id")
        plates = _build_requests(
            plate_queue.filter(is_pending()), clean_plate(col("ds_placa"))
        )
        return self.land(
            "registry",
            plates.filter(is_valid_plate(plate)).withColumn(
                "display_plate", display_plate(plate)
            ),
        )

    def prices(self, catalog: DataFrame) -> dict[str, int]:
        """Fetch each catalogue entry's price. Requests include ``brand_code``, ``model_code`` and ``year_code``."""
        return self.land("prices", build_price_requests(catalog))

    def everything(
        self, malls: DataFrame, plate_queue: DataFrame, catalog: DataFrame
    ) -> RunReport:
        """Fetch from all services concurrently. A failure in one does not block the others."""
        tasks = {
            "weather": lambda: self.weather(malls),
            "people counters": self.people_counters,
            "registry": lambda: self.registry(plate_queue),
            "prices": lambda: self.prices(catalog),
        }
        outcomes = run_isolated(self.warehouse.spark, tasks)
        row_counts = {
            endpoint: n
            for counts in successful_results(outcomes).values()
            for endpoint, n in counts.items()
        }
        return log_report(
            "fetch", RunReport(row_counts, failures(outcomes) | self.unanswered())
        )
