"""Classify and parse vehicle registry responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, upper, when

from atrium.functions.numbers import parse_year
from atrium.functions.text import null_if_empty
from atrium.operators.latest import last_per_key
from atrium.vehicles.work_queue import INVALID, RETRY, SUCCESS

LOOKUP_ORDER = ("fetched_at", "lookup_id")

# Reasons for marking a plate invalid: a non-retryable response, or a malformed plate that needs no lookup.
REFUSAL_REASONS = {400: "400_INVALID_DATA", 403: "403_FORBIDDEN", 404: "404_NOT_FOUND"}
SERVER_ERROR_SUFFIX = "_SERVER_ERROR"
NOT_FOUND_REASON = "NOT_FOUND_IN_DATABASE"
EMPTY_REASON = "EMPTY_DATA"
BAD_FORMAT_REASON = "INVALID_PLATE_FORMAT"


def is_found() -> Column:
    return (col("http_status") == 200) & col("encontrado")


def with_outcome(lookups: DataFrame) -> DataFrame:
    """Add ``outcome`` and, for invalid plates, ``reason``. Timeouts and throttling are retryable."""
    status = col("http_status")
    found = col("encontrado")
    reason = coalesce(
        when(
            status == 200,
            when(found.isNull(), EMPTY_REASON).when(~found, NOT_FOUND_REASON),
        ),
        when(status >= 500, concat(status.cast("string"), lit(SERVER_ERROR_SUFFIX))),
        *(when(status == code, text) for code, text in REFUSAL_REASONS.items()),
    )
    outcome = (
        when(is_found(), SUCCESS).when(reason.isNotNull(), INVALID).otherwise(RETRY)
    )
    return lookups.withColumns({"outcome": outcome, "reason": reason})


def detail_columns() -> list[Column]:
    """Return a response's vehicle details as typed columns. Masked and implausible years become null."""
    return [
        col("marca").alias("ds_marca"),
        col("modelo").alias("ds_modelo"),
        parse_year(col("ano_fabricacao")).alias("nr_ano_fabricacao"),
        parse_year(col("ano_modelo")).alias("nr_ano_modelo"),
        upper(null_if_empty(col("cor"))).alias("ds_cor"),
    ]


def get_latest_details(lookups: DataFrame) -> DataFrame:
    """Return each plate's vehicle details from its latest successful response, ignoring later failures."""
    latest = last_per_key(
        lookups.filter(is_found()).drop("http_status", "encontrado"),
        ["ds_placa"],
        LOOKUP_ORDER,
    )
    return latest.select(
        "ds_placa", *detail_columns(), col("fetched_at").alias("dt_coleta_api")
    )
