"""Load weather documents into an incremental history table and an overwritten forecast table.

Both are derived from a table of valid readings, so they stay correct regardless of batching or
arrival order, even when a late-arriving response supersedes one that is already loaded.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from atrium.operators.frames import coalesce_if_small
from atrium.operators.totals import count_outcomes
from atrium.runs import RunReport, log_report, run_concurrently
from atrium.scratch import materialize
from atrium.sinks.warehouse import Table, Transaction, Warehouse, weekly_partition_expr
from atrium.sources.tables import filter_by_runs
from atrium.weather import documents

_READING_KEY_SCHEMA = "id_cidade bigint, dt_coleta_api timestamp_ntz"
_READING_SCHEMA = "nr_latitude string, nr_longitude string, nr_temperatura_atual double, nr_umidade_atual int"
_DAY_SCHEMA = """
    ds_data_formatada string, ds_data_completa string, ds_dia_semana string, nr_temp_maxima int,
    nr_temp_minima int, nr_umidade int, nr_nebulosidade int, nr_chuva_mm double, nr_prob_chuva int,
    ds_vento_velocidade string, ds_horario_nascer_sol string, ds_horario_por_sol string, ds_fase_lua string,
    ds_descricao_tempo string, ds_condicao_tempo string"""
_DAY_ROW_SCHEMA = f"{_READING_KEY_SCHEMA}, day_no int, {_READING_SCHEMA}, dt_previsao date, {_DAY_SCHEMA}"

READINGS = Table(
    "weather_readings",
    f"{_READING_KEY_SCHEMA}, response_id bigint, {_READING_SCHEMA}, days array<struct<{_DAY_SCHEMA}>>",
    key=("id_cidade", "dt_coleta_api"),
    partition_by=weekly_partition_expr("dt_coleta_api"),
)
HISTORY = Table(
    "weather_history",
    _DAY_ROW_SCHEMA,
    key=READINGS.key,
    partition_by=READINGS.partition_by,
)
FORECAST = Table("weather_forecast", _DAY_ROW_SCHEMA, key=("id_cidade", "day_no"))
REJECTS = Table(
    "quarantine_weather",
    "response_id bigint, id_cidade bigint, run_at timestamp_ntz, verdict string, body_json string",
    key=("run_at", "response_id"),
    partition_by=weekly_partition_expr("run_at"),
)


def quarantine(transaction: Transaction, validated_df: DataFrame) -> int:
    """Append raw invalid documents to quarantine, skipping existing keys, and return the inserted row count."""
    return transaction.append_new(REJECTS, validated_df.filter(~documents.is_valid()))[
        "inserted"
    ]


def run_summary(validated_df: DataFrame) -> DataFrame:
    """Count documents and requested and loaded cities per run. A run with no valid document is marked failed."""
    city_counts_df = validated_df.groupBy("run_at", "id_cidade").agg(
        count("*").alias("documents"), count_if(documents.is_valid()).alias("valid")
    )
    cities_loaded = count_if(col("valid") > 0)
    return city_counts_df.groupBy("run_at").agg(
        F.sum("documents").alias("n_documents"),
        F.sum(col("documents") - col("valid")).alias("n_rejected"),
        count("id_cidade").alias("cities_asked"),
        cities_loaded.alias("cities_loaded"),
        when(cities_loaded > 0, "success").otherwise("failed").alias("status"),
    )


def apply_responses(transaction: Transaction, responses_df: DataFrame) -> RunReport:
    """Update all weather tables. A run with no valid document fails and leaves history and forecast unchanged."""
    validated_df = coalesce_if_small(
        materialize(documents.validate_responses(responses_df), "documents")
    )
    upsert_metrics, n_quarantined, run_stats = run_concurrently(
        responses_df.sparkSession,
        lambda: transaction.upsert(
            READINGS, documents.readings(validated_df), newer_by=["response_id"]
        ),
        lambda: quarantine(transaction, validated_df),
        lambda: _summarize_failed_runs(validated_df),
    )
    metrics = {**upsert_metrics, "quarantined": n_quarantined}
    if changed_weeks := transaction.changed_partitions(READINGS):
        history_df = documents.select_first_forecast_day(
            coalesce_if_small(transaction.read(READINGS, changed_weeks))
        )
        last_run = transaction.replace(
            HISTORY, history_df, changed_weeks, last_run=_last_run()
        )["last_run"]
        metrics["forecast_rows"] = _replace_forecast(
            transaction, changed_weeks, last_run
        )
    failure_label = (
        f"run {run_stats.first}"
        if run_stats.n_failed == 1
        else f"{run_stats.n_failed} runs from {run_stats.first} to {run_stats.last}"
    )
    return RunReport(
        metrics,
        {failure_label: "no valid document"} if run_stats.n_failed else {},
        lambda: run_summary(validated_df),
        nothing_worked=0 < run_stats.n_failed == run_stats.n_runs,
        outcomes=count_outcomes(validated_df, col("run_at"), col("verdict")),
    )


def _summarize_failed_runs(validated_df: DataFrame) -> Row:
    failed_at = when(col("status") == "failed", col("run_at").cast("string"))
    verdicts_df = coalesce_if_small(
        validated_df.select("run_at", "id_cidade", "verdict")
    )
    totals_df = run_summary(verdicts_df).agg(
        count("*"), count(failed_at), F.min(failed_at), F.max(failed_at)
    )
    return totals_df.toDF("n_runs", "n_failed", "first", "last").first()


def _last_run() -> Column:
    return F.max("dt_coleta_api").cast("string")


def _replace_forecast(
    transaction: Transaction, changed_weeks: Collection[str], last_run: str | None
) -> int:
    """Overwrite the forecast from the latest run with forecast days, i.e. the latest run in the history table.

    This is usually ``last_run``, the latest run in ``changed_weeks``. Only a backfill requires a lookup.
    """
    latest_week = transaction.partitions(HISTORY)[-1:]
    if not set(latest_week) <= set(changed_weeks):
        last_run = transaction.read(HISTORY, latest_week).select(_last_run()).first()[0]
    readings_df = coalesce_if_small(transaction.read(READINGS, latest_week))
    latest_df = readings_df.filter(
        col("dt_coleta_api") == lit(last_run).cast("timestamp_ntz")
    )
    return transaction.replace(FORECAST, documents.explode_forecast_days(latest_df))[
        "rows"
    ]


def load_weather(
    warehouse: Warehouse,
    responses_df: DataFrame,
    runs: Collection[datetime] | None = None,
) -> RunReport:
    """Load the weather responses for the given runs (all by default). The load is idempotent."""
    with warehouse.transaction() as transaction:
        report = apply_responses(transaction, filter_by_runs(responses_df, runs))
    return log_report("weather", report)


def history_and_forecast(warehouse: Warehouse) -> DataFrame:
    """Union the history and forecast tables, with a ``target`` column identifying each row's table."""
    history_df, forecast_df = (
        warehouse.read(table).select(lit(target).alias("target"), "*")
        for target, table in (("history", HISTORY), ("forecast", FORECAST))
    )
    return history_df.unionByName(forecast_df)
