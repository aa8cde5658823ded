"""Consolidate the plates from all parking databases into the plate queue."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    concat,
    count_distinct,
    count_if,
    length,
    lit,
    when,
)

from atrium.functions.plates import (
    PLATE_LENGTH,
    clean_plate,
    display_plate,
    plate_format,
    queue_plate,
)
from atrium.functions.readable import format_percent
from atrium.functions.times import moment
from atrium.operators.frames import empty_frame, union_all
from atrium.operators.totals import unpivot_metrics
from atrium.runs import (
    RunReport,
    failures,
    log_report,
    run_isolated,
    run_concurrently,
    successful_results,
)
from atrium.scratch import materialize
from atrium.sinks.warehouse import Table, Warehouse
from atrium.sources.jdbc import DatabaseSource
from atrium.sources.tables import SCHEMAS, read_table
from atrium.vehicles.tables import PLATE_QUEUE, PLATES

JOB = "plate_consolidation"
MAX_PLATE_LENGTH = 10

QUARANTINED_PLATES = Table(
    "quarantine_plates",
    "source_db string, ds_placa string",
    key=("source_db", "ds_placa"),
)

# Each source returns a DataFrame with at least ``source_db`` and ``placa``. Both opening and reading it may fail.
Sources = Mapping[str, Callable[[], DataFrame]]


def table_source(
    spark: SparkSession, data_dir: str, since: datetime | None = None
) -> Sources:
    """Return the raw ``gate_reads`` table, which holds the reads of all databases, as the only source.

    Setting ``since`` to the last run's time leaves few plates, which are then looked up in the queue by key.
    """
    is_recent = col("received_at") >= moment(since) if since else lit(True)
    return {
        "gate_reads": lambda: read_table(spark, data_dir, "gate_reads").filter(
            is_recent
        )
    }


def database_sources(
    spark: SparkSession, databases: Mapping[str, DatabaseSource]
) -> Sources:
    """Return one source per parking database, with the database name in the ``source_db`` column."""

    def read_database(name: str) -> DataFrame:
        return databases[name].read(spark).withColumn("source_db", lit(name))

    return {name: partial(read_database, name) for name in databases}


def normalized_plate() -> Column:
    """Normalize a read's plate to the queue format, returning null if it is too short."""
    plate = queue_plate(col("placa"))
    return when(length(plate) >= PLATE_LENGTH, plate).alias("ds_placa")


def is_within_max_length() -> Column:
    return length("ds_placa") <= MAX_PLATE_LENGTH


def sightings(reads: DataFrame) -> DataFrame:
    """Return the distinct plates per source. A null plate represents the source's reads with no usable plate."""
    return reads.select("source_db", normalized_plate()).distinct()


def read_counts(reads: DataFrame) -> DataFrame:
    """Count distinct reads per source and plate."""
    plates = reads.select("source_db", normalized_plate(), "read_id").filter(
        col("ds_placa").isNotNull()
    )
    return plates.groupBy("source_db", "ds_placa").agg(
        count_distinct("read_id").alias("n_reads")
    )


def summarize_plate_spellings(reads: DataFrame) -> DataFrame:
    """Return each raw plate spelling with its cleaned plate, format, display form and read count."""
    spellings = reads.filter(col("placa").isNotNull()).groupBy("placa")
    plate = col("ds_placa")
    return (
        spellings.agg(count_distinct("read_id").alias("n_reads"))
        .withColumn("ds_placa", clean_plate(col("placa")))
        .withColumns(
            {"plate_format": plate_format(plate), "display_plate": display_plate(plate)}
        )
        .select("placa", "ds_placa", "plate_format", "display_plate", "n_reads")
    )


def extract(
    spark: SparkSession,
    sources: Sources,
    reduce_reads: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, dict[str, str]]:
    """Read and reduce all sources concurrently. Return the union of the successful results, and the errors.

    Each result is materialized immediately, so a source that fails midway contributes no rows
    and downstream steps never query a database again.
    """

    def extract_source(open_source: Callable[[], DataFrame]) -> DataFrame:
        return materialize(reduce_reads(open_source()), "extract")

    outcomes = run_isolated(
        spark,
        {name: partial(extract_source, source) for name, source in sources.items()},
    )
    frames = successful_results(outcomes).values() or [
        reduce_reads(empty_frame(spark, SCHEMAS["gate_reads"]))
    ]
    return union_all(frames), failures(outcomes)


def run_summary(source_plates: DataFrame, queue: DataFrame) -> DataFrame:
    """Return metric/value rows for consolidating ``source_plates`` (from :func:`sightings`) into ``queue``."""
    read_plates = source_plates.filter(is_within_max_length()).select(
        "ds_placa", lit(True).alias("is_read")
    )
    queued_plates = queue.select("ds_placa", lit(False).alias("is_read"))
    plates = (
        read_plates.union(queued_plates)
        .groupBy("ds_placa")
        .agg(bool_or("is_read").alias("is_read"), bool_and("is_read").alias("is_new"))
    )
    totals = plates.agg(
        count_if("is_read").alias("unique_plates"),
        count_if("is_new").alias("inserted"),
        count_if(~col("is_new")).alias("existing"),
    ).withColumn("new_rate", format_percent(col("inserted"), col("unique_plates")))
    per_source = source_plates.groupBy(
        concat(lit("source:"), "source_db").alias("metric")
    ).agg(count_if(is_within_max_length()).cast("string").alias("metric_value"))
    return unpivot_metrics(totals).union(per_source)


def import_queue(warehouse: Warehouse, queue: DataFrame) -> RunReport:
    """Import an external queue. Plates already in the warehouse keep their state."""
    return log_report(
        "plate queue import", RunReport(PLATE_QUEUE.take_over(warehouse, queue))
    )


def consolidate_plates(
    warehouse: Warehouse, sources: Sources, run_at: datetime
) -> RunReport:
    """Enqueue the plates from all sources that are not yet queued, quarantining those over the maximum length.

    If no source can be read, the job fails and is not marked complete.
    """
    source_plates, errors = extract(warehouse.spark, sources, sightings)
    if errors and len(errors) == len(sources):
        raise RuntimeError(f"no source of plates could be read: {errors}")
    plates = (
        source_plates.filter(is_within_max_length())
        .select("ds_placa")
        .distinct()
        .withColumn("nr_tentativas", lit(0))
    )
    with warehouse.transaction(completes=(JOB, run_at)) as transaction:
        build_summary = partial(run_summary, source_plates, transaction.read(PLATES))
        queue_metrics, quarantine_metrics = run_concurrently(
            warehouse.spark,
            lambda: PLATE_QUEUE.enqueue(transaction, plates, run_at),
            lambda: transaction.append_new(
                QUARANTINED_PLATES, source_plates.filter(~is_within_max_length())
            ),
        )
    return log_report(
        JOB,
        RunReport(
            {**queue_metrics, "quarantined": quarantine_metrics["inserted"]},
            errors,
            build_summary,
        ),
    )
