"""Update the vehicle fact table incrementally instead of rebuilding it.

The queue cycles only append to the details and prices, so the missing fact rows are the new plates
joined to all prices, plus the existing plates joined to the new prices. New data is detected by tracking
processed folders rather than by a timestamp column, so backdated rows are never missed.
"""

from __future__ import annotations

import posixpath
from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col
from pyspark.sql.types import StringType, StructField, StructType

from atrium.operators.frames import empty_frame, literal_frame
from atrium.operators.seek import prefilter_by_keys
from atrium.runs import RunReport, log_report
from atrium.sinks.catalog import CLUSTER_KEY
from atrium.sinks.warehouse import Table, Transaction, Warehouse
from atrium.vehicles.fact import build_fact_rows, stored_fact_rows
from atrium.vehicles.tables import DETAILS, FACT, PRICES

JOB = "vehicle_fact_increment"

INPUTS = Table(
    "vehicle_fact_inputs",
    "folder string",
    description="The folders of the details and the prices whose rows the fact table has taken in",
)


def update_fact(warehouse: Warehouse, run_at: datetime) -> RunReport:
    """Append fact rows for the plates and prices stored since the last run, leaving existing rows unchanged.

    The table is ``rebuilt`` instead on the first run and whenever processed input has been rewritten, e.g.
    by a correction or compaction. Either way the result matches a full refresh, except that each plate
    keeps its existing ``dt_insercao``. A run with no new data scans neither input table and writes nothing.
    """
    with warehouse.transaction(completes=(JOB, run_at)) as transaction:
        # One row per append: the same list that the warehouse commit holds.
        processed_folders = {row.folder for row in transaction.read(INPUTS).collect()}
        details, prices = (
            _IncrementalInput.of(transaction, table, processed_folders)
            for table in (DETAILS, PRICES)
        )
        folders = details.folders | prices.folders
        metrics = {
            "rebuilt": int(not processed_folders or not processed_folders <= folders),
            "inserted": 0,
        }
        if metrics["rebuilt"]:
            with stored_fact_rows(transaction, run_at) as fact_rows:
                metrics["inserted"] = transaction.replace(
                    FACT, _preserve_insert_timestamps(fact_rows, transaction.read(FACT))
                )["rows"]
            # The join may have rebucketed one of the tables, which changes its folders.
            folders = _folders(transaction.read(DETAILS)) | _folders(
                transaction.read(PRICES)
            )
        elif folders != processed_folders:
            # A full refresh may have added some of these rows already.
            metrics |= transaction.append_new(
                FACT, _build_incremental_rows(details, prices, run_at)
            )
        if folders != processed_folders:
            transaction.replace(
                INPUTS,
                literal_frame(warehouse.spark, zip(folders), INPUTS.columns).coalesce(
                    1
                ),
            )
    return log_report(JOB, RunReport(metrics))


@dataclass(frozen=True)
class _IncrementalInput:
    """A table's folders and its processed (``old``) and unprocessed (``new``) rows, including ``cluster_key``."""

    folders: set[str]
    old: DataFrame
    new: DataFrame

    @classmethod
    def of(
        cls, transaction: Transaction, table: Table, processed_folders: set[str]
    ) -> _IncrementalInput:
        spark = transaction.spark
        stored = transaction.read(table)
        folders = _folders(stored)
        schema = StructType([*stored.schema, StructField(CLUSTER_KEY, StringType())])

        def read_folders(paths: Collection[str]) -> DataFrame:
            return (
                spark.read.schema(schema).parquet(*paths)
                if paths
                else empty_frame(spark, schema)
            )

        return cls(
            folders,
            read_folders(folders & processed_folders),
            read_folders(folders - processed_folders),
        )


def _folders(df: DataFrame) -> set[str]:
    return {unquote(posixpath.dirname(file)) for file in df.inputFiles()}


def _preserve_insert_timestamps(
    fact_rows: DataFrame, existing_fact: DataFrame
) -> DataFrame:
    joined = fact_rows.join(
        existing_fact.select("ds_placa", col("dt_insercao").alias("added_at")),
        "ds_placa",
        "left",
    )
    return joined.withColumn("dt_insercao", coalesce("added_at", "dt_insercao")).drop(
        "added_at"
    )


def _build_incremental_rows(
    details: _IncrementalInput, prices: _IncrementalInput, run_at: datetime
) -> DataFrame:
    """Build the fact rows for new plates and new prices.

    Files are sorted by vehicle, so with few new vehicles only the matching Parquet pages of old files are read.
    """
    candidate_prices = prefilter_by_keys(prices.old, details.new, [CLUSTER_KEY]).union(
        prices.new
    )
    candidate_details = prefilter_by_keys(details.old, prices.new, [CLUSTER_KEY])
    new_plate_rows, new_price_rows = (
        build_fact_rows(
            details_df.drop(CLUSTER_KEY), prices_df.drop(CLUSTER_KEY), run_at
        )
        for details_df, prices_df in (
            (details.new, candidate_prices),
            (candidate_details, prices.new),
        )
    )
    return new_plate_rows.union(new_price_rows)
