"""Update each plate's queue status from the stream of registry responses.

A plate stays pending until its first terminal (non-retry) response, and later responses are ignored.
Its state therefore reduces to that response and two counts. All three are aggregates, so a plate's
responses need not be processed in order by a single task. Responses are persisted and each batch
recomputes the state of its plates from them, so late-arriving responses are ordered correctly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from atrium.operators.joins import join_dimension
from atrium.operators.merge import get_merge_candidates
from atrium.runs import RunReport, run_concurrently
from atrium.scratch import materialize
from atrium.sinks.warehouse import Table, Transaction
from atrium.streaming.runner import StreamJob
from atrium.vehicles.lookups import LOOKUP_ORDER, with_outcome
from atrium.vehicles.work_queue import NEW, RETRY, is_pending

STATES = Table(
    "plate_states",
    """ds_placa string, ds_status string, ds_motivo_erro string, nr_tentativas int, dt_coleta timestamp_ntz,
    ignored_answers bigint,
    start struct<ds_status: string, ds_motivo_erro: string, nr_tentativas: int, dt_coleta: timestamp_ntz>""",
    key=("ds_placa",),
    bucket_by=("ds_placa",),
)
ANSWERS = Table(
    "plate_answers",
    "ds_placa string, fetched_at timestamp_ntz, lookup_id bigint, outcome string, reason string",
    key=("ds_placa", "lookup_id"),
    bucket_by=("ds_placa",),
)


def plate_states(lookups: DataFrame, queue: DataFrame) -> StreamJob:
    """Maintain the state of each plate with a response. ``start`` holds its initial state from ``queue``."""

    def process_batch(transaction: Transaction, batch: DataFrame) -> RunReport:
        new_responses = transaction.unstored(ANSWERS, batch.distinct())
        summary = materialize(
            _summarize_responses(
                new_responses.union(
                    transaction.matching(ANSWERS, new_responses, STATES.key)
                )
            ),
            "answers",
        )
        states = transaction.matching(STATES, summary, STATES.key)
        queued = get_merge_candidates(queue, summary, STATES.key)
        response_metrics, state_metrics = run_concurrently(
            batch.sparkSession,
            lambda: transaction.append(ANSWERS, new_responses),
            lambda: transaction.upsert(
                STATES, _update_plate_states(summary, states, queued)
            ),
        )
        return RunReport({"answers": response_metrics["rows"], **state_metrics})

    responses = with_outcome(lookups).select(
        "ds_placa", *LOOKUP_ORDER, "outcome", "reason"
    )
    return StreamJob("plate_states_stream", responses, process_batch)


def _update_plate_states(
    summary: DataFrame, states: DataFrame, queue: DataFrame
) -> DataFrame:
    """Apply ``summary`` to each plate's initial state: ``start`` in ``states``, else its ``queue`` row, else new."""
    queued = queue.select(
        "ds_placa", struct(*STATES.schema["start"].dataType.names).alias("queued")
    )
    plates = (
        summary.join(
            states.select("ds_placa", "start", lit(True).alias("is_known")),
            "ds_placa",
            "left",
        )
        .join(queued, "ds_placa", "left")
        .withColumn(
            "start", when(col("is_known"), col("start")).otherwise(col("queued"))
        )
        .select("*", "start.*")
        .fillna({"ds_status": NEW, "nr_tentativas": 0})
    )
    n_applied = when(is_pending(), col("n_until_decided")).otherwise(0)
    updates_if_pending = {
        "ds_status": coalesce("decision.outcome", lit(RETRY)),
        "ds_motivo_erro": coalesce("decision.reason", "ds_motivo_erro"),
        "dt_coleta": coalesce("decision.fetched_at", "last_fetched_at"),
    }
    return plates.select(
        "ds_placa",
        *(
            when(is_pending(), value).otherwise(col(name)).alias(name)
            for name, value in updates_if_pending.items()
        ),
        (col("nr_tentativas") + n_applied).alias("nr_tentativas"),
        (col("n_answers") - n_applied).alias("ignored_answers"),
        "start",
    )


def _summarize_responses(responses: DataFrame) -> DataFrame:
    """Return each plate's first terminal response, with response counts up to and including it and in total."""
    response = struct(*LOOKUP_ORDER, "outcome", "reason")
    decisions = (
        responses.filter(col("outcome") != RETRY)
        .groupBy("ds_placa")
        .agg(F.min(response).alias("decision"))
    )
    decision = col("decision")
    return (
        join_dimension(responses, decisions, ["ds_placa"], spread_by=["lookup_id"])
        .groupBy("ds_placa")
        .agg(
            F.min(decision).alias("decision"),
            count("*").alias("n_answers"),
            count_if(decision.isNull() | (response <= decision)).alias(
                "n_until_decided"
            ),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
