"""Process the plate queue using vehicle registry responses."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    row_number,
    sequence,
    when,
)

from atrium.functions.plates import clean_plate, is_valid_plate
from atrium.functions.times import moment
from atrium.operators.joins import join_dimension
from atrium.operators.latest import first_per_key, last_per_key
from atrium.operators.merge import get_merge_candidates
from atrium.runs import RunReport, log_report, run_concurrently
from atrium.scratch import cached
from atrium.sinks.warehouse import Table, Warehouse
from atrium.vehicles.lookups import (
    BAD_FORMAT_REASON,
    LOOKUP_ORDER,
    detail_columns,
    with_outcome,
)
from atrium.vehicles.tables import DETAILS, PLATE_QUEUE, PLATES
from atrium.vehicles.work_queue import (
    INVALID,
    PENDING_PARTITION,
    RETRY,
    SUCCESS,
    outcome_counts,
)

JOB = "plate_details_cycle"
BATCH_SIZE = 10
MAX_TRIES = 5

LAST_DRAIN = Table(
    "plate_last_drain",
    f"{PLATES.columns}, n_rounds int, lookup_id bigint",
    key=PLATES.key,
)


def summarize_backlog(queue: DataFrame) -> DataFrame:
    """Summarize the queue by status and reason, with attempt counts and age to expose plates stuck in retry."""
    return queue.groupBy("ds_status", "ds_motivo_erro").agg(
        count("*").alias("n_plates"),
        (count("*") / queue.select(count("*")).scalar()).alias("share"),
        F.sum("nr_tentativas").alias("total_attempts"),
        F.max("nr_tentativas").alias("max_attempts"),
        F.min("dt_insercao").alias("oldest_insert"),
        F.max("dt_coleta").alias("last_attempt"),
    )


def _join_responses(plates: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each queued plate to its single response. Malformed plates are invalid; unmatched ones are retried."""
    lookup_plate = clean_plate(col("ds_placa"))
    valid_responses = responses.filter(
        is_valid_plate(col("ds_placa"))
    ).withColumnRenamed("ds_placa", "asked")
    is_malformed = ~is_valid_plate(col("asked"))
    return (
        join_dimension(
            plates.withColumn("asked", lookup_plate),
            valid_responses,
            ["asked"],
            spread_by=["ds_placa"],
        )
        .withColumn(
            "outcome",
            when(is_malformed, INVALID).otherwise(coalesce("outcome", lit(RETRY))),
        )
        .withColumn(
            "reason", when(is_malformed, BAD_FORMAT_REASON).otherwise(col("reason"))
        )
        .drop("asked")
    )


def resolve_plates(
    plates: DataFrame, lookups: DataFrame, run_at: datetime
) -> DataFrame:
    """Return each plate's ``outcome``, ``reason`` and vehicle details from its latest response."""
    # For a small batch, filter the lookup history to its plates before aggregating.
    relevant_lookups = get_merge_candidates(
        lookups,
        plates.select(clean_plate(col("ds_placa")).alias("ds_placa")),
        PLATES.key,
    )
    joined = _join_responses(
        plates, with_outcome(last_per_key(relevant_lookups, ["ds_placa"], LOOKUP_ORDER))
    )
    return joined.select(
        "ds_placa",
        "outcome",
        "reason",
        *detail_columns(),
        moment(run_at).alias("dt_coleta_api"),
    )


def run_plate_cycle(
    warehouse: Warehouse,
    lookups: DataFrame,
    run_at: datetime,
    batch_size: int | None = None,
) -> RunReport:
    """Resolve a batch of plates, by default all pending plates.

    The claim on the batch is committed first, so the attempt counts even if the run fails. Details
    and final statuses are then written in a single commit. Both steps are logged, so rerunning a cycle
    with the same ``run_at`` is idempotent.
    """
    batch = PLATE_QUEUE.claim(
        warehouse,
        batch_size,
        run_at,
        nr_tentativas=col("nr_tentativas") + 1,
        dt_coleta=moment(run_at),
    )
    with (
        warehouse.transaction(completes=(JOB, run_at)) as transaction,
        cached(resolve_plates(PLATE_QUEUE.items(batch), lookups, run_at)) as resolved,
    ):
        counts, *_ = run_concurrently(
            warehouse.spark,
            resolved.agg(*outcome_counts()).first,
            lambda: transaction.append_new(
                DETAILS, resolved.filter(col("outcome") == SUCCESS)
            ),
            lambda: PLATE_QUEUE.settle(
                transaction,
                batch,
                resolved,
                coalesce("reason", "ds_motivo_erro"),
                run_at,
            ),
        )
    return log_report(JOB, RunReport(counts.asDict()))


def compute_drain_results(
    pending: DataFrame, lookups: DataFrame, max_tries: int = MAX_TRIES
) -> DataFrame:
    """Return the state of ``pending`` after up to ``max_tries`` attempts, where attempt k uses the k-th response.

    A plate is resolved by its first terminal (non-retry) response, so a single join covers all attempts.
    Adds ``n_rounds`` (the number of attempts used) and the terminal response's ``lookup_id``.
    """
    # Spark pushes the row number limit down to each map task, which limits skew from hot plates.
    attempt_no = row_number().over(
        Window.partitionBy("ds_placa").orderBy(*LOOKUP_ORDER)
    )
    first_responses = with_outcome(
        lookups.withColumn("try_no", attempt_no).filter(col("try_no") <= max_tries)
    )
    terminal_responses = first_responses.filter(col("outcome") != RETRY).select(
        "ds_placa", "try_no", "lookup_id", "outcome", "reason"
    )
    n_attempts = coalesce(
        "try_no", when(col("outcome") == INVALID, 1).otherwise(max_tries)
    )
    updates = {
        "ds_status": col("outcome"),
        "ds_motivo_erro": coalesce("reason", "ds_motivo_erro"),
        "nr_tentativas": col("nr_tentativas") + n_attempts,
        "n_rounds": n_attempts,
    }
    joined = _join_responses(
        pending, first_per_key(terminal_responses, ["ds_placa"], ["try_no"])
    )
    return joined.withColumns(updates).select(*pending.columns, "n_rounds", "lookup_id")


def count_outcomes_per_attempt(drain_results: DataFrame) -> DataFrame:
    """Count the plates that succeeded, were marked invalid or were left to retry on each attempt."""
    final_counts = drain_results.groupBy("n_rounds", "ds_status").count()
    attempts = final_counts.withColumn("try_no", explode(sequence(lit(1), "n_rounds")))
    outcome = when(col("try_no") == col("n_rounds"), col("ds_status")).otherwise(RETRY)
    return attempts.groupBy("try_no", outcome.alias("outcome")).agg(
        F.sum("count").alias("n_plates")
    )


def drain_queue(
    warehouse: Warehouse, lookups: DataFrame, max_tries: int = MAX_TRIES
) -> RunReport:
    """Attempt each pending plate up to ``max_tries`` times and store the per-plate results in ``LAST_DRAIN``."""
    with warehouse.transaction() as transaction:
        transaction.replace(
            LAST_DRAIN,
            compute_drain_results(
                transaction.read(PLATES, [PENDING_PARTITION]), lookups, max_tries
            ),
        )
        drain_results = transaction.read(LAST_DRAIN)
        metrics = transaction.replace(
            PLATES,
            drain_results,
            [PENDING_PARTITION],
            still_pending=count_if(col("ds_status") == RETRY),
        )
    return log_report(
        "plate_queue_drain",
        RunReport(metrics, breakdown=lambda: count_outcomes_per_attempt(drain_results)),
    )
