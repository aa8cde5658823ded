"""Export the store report as single-file JSON payloads for the downstream service: one per mall and one combined."""

from __future__ import annotations

import re
from collections.abc import Collection
from datetime import datetime
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    from_json,
    isnull,
    length,
    map_values,
    size,
    struct,
    transform,
    when,
)

from atrium.functions.periods import ReportingWindow
from atrium.operators.frames import literal_frame, with_expensive_columns
from atrium.operators.joins import join_dimension
from atrium.runs import RunReport, log_report
from atrium.sinks.json_payloads import JsonPayloads
from atrium.stores.estate import Estate
from atrium.stores.publishing import SCHEMA_NAME
from atrium.stores.report import build_store_report

ALL_MALLS_PAYLOAD = "stores_all"
_MAX_CODE_LENGTH = 64


def mall_payload(code: str) -> str:
    """Return a mall's payload name, appending a hash to avoid file name collisions if sanitizing changed the code."""
    sanitized = re.sub("[^A-Z0-9]", "_", code.upper())[:_MAX_CODE_LENGTH]
    return f"stores_mall_{sanitized}" + (
        "" if sanitized == code else f"_{sha256(code.encode()).hexdigest()[:12]}"
    )


def publish_payloads(
    tables: Estate,
    run_at: datetime,
    organization_id: int,
    folder: str,
    mall_codes: Collection[str] | None = None,
) -> RunReport:
    """Write the report payloads as of the run date for the given malls (default: all), ordered by ``mall_no``.

    Malls without stores also get a payload. The breakdown lists each payload's paths, item count and size in bytes.
    """
    spark = tables.malls.sparkSession
    codes = tables.listed_codes(mall_codes)
    items = build_store_report(
        tables.only(codes), ReportingWindow.as_of(run_at.date())
    ).select("shopping", struct("*").alias("item"))
    sort_keys = tables.malls.select(
        col("ds_sigla").alias("shopping"), struct("mall_no", "ds_sigla").alias("order")
    )
    rows = items.join(sort_keys, "shopping").join(
        _map_malls_to_payloads(spark, codes), "shopping"
    )
    write_stats = JsonPayloads(spark, folder).publish(
        rows, _get_payload_names(codes), run_at, organization_id, SCHEMA_NAME
    )
    totals = write_stats.agg(count("*"), F.max("n_items"), F.sum("n_bytes")).toDF(
        "payloads", "items", "bytes"
    )
    return log_report(
        "store payloads",
        RunReport(totals.first().asDict(), breakdown=lambda: write_stats),
    )


def describe_payloads(
    tables: Estate, folder: str, mall_codes: Collection[str] | None = None
) -> DataFrame:
    """Summarize the latest payloads per mall: item count and positions, null count, text length and total area."""
    spark = tables.malls.sparkSession
    codes = tables.listed_codes(mall_codes)
    headers, items = JsonPayloads(spark, folder).latest(_get_payload_names(codes))
    values = col("values")
    fields = col("schema.fields")
    parsed = with_expensive_columns(
        join_dimension(items, headers, ["payload"], ["item_no"]),
        values=from_json("item", "map<string, string>", {"mode": "FAILFAST"}),
    )
    string_values = transform(
        fields, lambda field: when(field["type"] == "string", values[field["name"]])
    )
    mall_stats = parsed.groupBy("payload", values["shopping"].alias("shopping")).agg(
        count("*").alias("n_items"),
        F.min("item_no").alias("first_item"),
        F.max("item_no").alias("last_item"),
        F.sum(size(F.filter(map_values(values), isnull))).alias("n_nulls"),
        F.sum(length(array_join(string_values, ""))).alias("text_chars"),
        F.sum(values["abl"].cast("decimal(38,6)")).cast("double").alias("abl_total"),
    )
    metadata = headers.select(
        "payload",
        col("organizationId").alias("organization_id"),
        size(fields).alias("n_fields"),
    )
    summary = (
        _map_malls_to_payloads(spark, codes)
        .join(metadata, "payload")
        .join(mall_stats, ["payload", "shopping"], "left")
    )
    columns = (
        "scope",
        "shopping",
        "organization_id",
        "n_fields",
        *mall_stats.columns[2:],
    )
    return summary.select(*columns).fillna(0, ["n_items", "n_nulls", "text_chars"])


def _get_payload_names(codes: Collection[str]) -> list[str]:
    return [ALL_MALLS_PAYLOAD, *map(mall_payload, codes)]


def _map_malls_to_payloads(spark: SparkSession, codes: Collection[str]) -> DataFrame:
    """Map each mall to its own payload and to the all-malls payload."""
    rows = [
        (code, *scope)
        for code in codes
        for scope in (("mall", mall_payload(code)), ("all", ALL_MALLS_PAYLOAD))
    ]
    return literal_frame(spark, rows, "shopping string, scope string, payload string")
