"""Streaming jobs over gate reads: hourly counts, first-seen plates, and entries enriched with vehicle data."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    when,
)

from atrium.functions.plates import is_valid_plate
from atrium.functions.times import day_start, to_interval, interval_since_epoch
from atrium.operators.joins import join_dimension
from atrium.operators.latest import first_per_key
from atrium.operators.totals import count_outcomes
from atrium.parking.reads import entries, with_plate, deduplicate_reads
from atrium.parking.traffic import COUNT_COLUMNS, GATE_KEY, hourly_counts
from atrium.runs import RunReport, run_concurrently
from atrium.scratch import materialize
from atrium.sinks.warehouse import Table, Transaction, weekly_partition_expr
from atrium.sources.tables import SCHEMAS
from atrium.streaming.runner import StreamJob
from atrium.vehicles.plates import is_within_max_length, normalized_plate
from atrium.vehicles.work_queue import NEW

MAX_LATENESS = timedelta(hours=72)

GATE_COUNTS = Table(
    "gate_hourly_counts",
    """ds_sigla string, gate_code string, hour_start timestamp_ntz, nr_entrada bigint, nr_saida bigint,
    nr_outros bigint""",
    key=(*GATE_KEY, "hour_start"),
    partition_by=weekly_partition_expr("hour_start"),
    nullable_key=True,
)
# Duplicate reads are identical, so including received_at in the key limits each lookup to one partition.
SEEN_READS = Table(
    "gate_reads_seen",
    "read_id bigint, received_at timestamp_ntz",
    key=("read_id", "received_at"),
    partition_by="CAST(received_at AS DATE)",
)
QUARANTINED_READS = Table(
    "gate_reads_set_aside",
    f"{SCHEMAS['gate_reads']}, reason string",
    key=SEEN_READS.key,
    partition_by=weekly_partition_expr("received_at"),
)
NEW_PLATES = Table(
    "new_plates",
    "ds_placa string, ds_status string, read_id bigint, source_db string, dt_insercao timestamp_ntz",
    key=("ds_placa",),
    bucket_by=("ds_placa",),
)
ENTRIES = Table(
    "gate_entries",
    """read_id bigint, ds_sigla string, read_at timestamp_ntz, ds_placa string, ds_marca string,
    ds_modelo string, nr_ano_modelo int, vl_numerico decimal(15,2)""",
    key=("read_id", "read_at"),
    partition_by=weekly_partition_expr("read_at"),
    nullable_key=True,
)


def gate_counts(reads: DataFrame, max_lateness: timedelta = MAX_LATENESS) -> StreamJob:
    """Maintain hourly counts per gate, quarantining reads that have no timestamp or exceed ``max_lateness``.

    Each read is counted or quarantined exactly once, regardless of batch order. No watermark is used:
    duplicates share their ``received_at``, so deduplication only checks the IDs stored for that arrival date.
    """
    lateness = col("received_at") - col("read_at")
    reason = when(col("read_at").isNull(), "no_time").when(
        lateness > to_interval(max_lateness), "late"
    )

    def process_batch(transaction: Transaction, batch: DataFrame) -> RunReport:
        new_reads = transaction.unstored(SEEN_READS, batch.distinct()).withColumn(
            "reason", reason
        )
        seen_metrics, count_metrics, quarantine_metrics = run_concurrently(
            batch.sparkSession,
            lambda: transaction.append(SEEN_READS, new_reads),
            lambda: transaction.upsert(
                GATE_COUNTS,
                hourly_counts(new_reads.filter(isnull("reason"))),
                add_up=COUNT_COLUMNS,
            ),
            lambda: transaction.append(
                QUARANTINED_READS, new_reads.filter(isnotnull("reason"))
            ),
        )
        outcomes = count_outcomes(
            new_reads, day_start(col("received_at")), coalesce("reason", lit("ok"))
        )
        return RunReport(
            {
                "reads": seen_metrics["rows"],
                **count_metrics,
                "set_aside": quarantine_metrics["rows"],
            },
            outcomes=outcomes,
        )

    return StreamJob("gate_counts_stream", reads, process_batch)


def new_plates(reads: DataFrame, queue: DataFrame) -> StreamJob:
    """Record the first read of each plate that is not in ``queue``.

    Seen plates never expire, so they are tracked in the target table and the stream is stateless.
    An earlier read that arrives in a later batch replaces the stored one.
    """
    plate_reads = reads.select(
        normalized_plate(),
        "read_id",
        "source_db",
        col("received_at").alias("dt_insercao"),
    )

    def process_batch(transaction: Transaction, batch: DataFrame) -> RunReport:
        first_reads = first_per_key(batch, ["ds_placa"], ["dt_insercao", "read_id"])
        unqueued = first_reads.join(queue.select("ds_placa"), "ds_placa", "left_anti")
        precedence = [-interval_since_epoch(col("dt_insercao")), bitwise_not("read_id")]
        return RunReport(
            transaction.upsert(
                NEW_PLATES, unqueued.withColumn("ds_status", lit(NEW)), precedence
            )
        )

    return StreamJob(
        "new_plates_stream", plate_reads.filter(is_within_max_length()), process_batch
    )


def enriched_entries(reads: DataFrame, vehicle_fact: DataFrame) -> StreamJob:
    """Store each entry once, regardless of lateness, with its vehicle's brand, model and price when known.

    Duplicates share their ``read_at``, so deduplication only scans the weekly partitions the batch touches.
    """
    vehicle_attributes = vehicle_fact.select(
        "ds_placa", "ds_marca", "ds_modelo", "nr_ano_modelo", "vl_numerico"
    )
    vehicles = materialize(vehicle_attributes, "entry-tags")
    plate = col("ds_placa")
    entry_reads = with_plate(entries(reads)).withColumn(
        "ds_placa", when(is_valid_plate(plate), plate)
    )

    def process_batch(transaction: Transaction, batch: DataFrame) -> RunReport:
        deduplicated = deduplicate_reads(batch, "ds_sigla", "read_at", "ds_placa")
        return RunReport(
            transaction.append_new(
                ENTRIES,
                join_dimension(deduplicated, vehicles, ["ds_placa"], ["read_id"]),
            )
        )

    return StreamJob("gate_entries_stream", entry_reads, process_batch)
