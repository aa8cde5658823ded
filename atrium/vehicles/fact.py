"""Build the fact table that maps each known plate to its vehicle and catalogue price."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr

from atrium.functions.times import moment
from atrium.operators.frames import fits_broadcast
from atrium.operators.joins import join_dimension
from atrium.operators.totals import with_grand_total
from atrium.runs import RunReport, log_report
from atrium.scratch import materialize
from atrium.sinks.catalog import CLUSTER_KEY
from atrium.sinks.warehouse import Transaction, Warehouse
from atrium.vehicles.pricing import with_match_keys
from atrium.vehicles.tables import DETAILS, FACT, PRICES, VEHICLE_KEY

JOB = "vehicle_fact_refresh"


def build_fact_rows(
    details: DataFrame, prices: DataFrame, run_at: datetime
) -> DataFrame:
    """Inner-join details to prices, distributing the plates of skewed vehicle keys across tasks."""
    return _with_insert_timestamp(
        join_dimension(
            with_match_keys(details),
            prices,
            VEHICLE_KEY,
            spread_by=["ds_placa"],
            how="inner",
        ),
        run_at,
    )


@contextmanager
def stored_fact_rows(transaction: Transaction, run_at: datetime) -> Iterator[DataFrame]:
    """Yield the :func:`build_fact_rows` result for the stored tables without shuffling either table.

    The result is only valid inside the ``with`` block. Prices are broadcast if small enough; otherwise a
    bucketed join is used. Skewed vehicle keys, with more than two buckets' share of the plates, are joined
    separately to avoid straggler tasks.
    """
    details = transaction.read(DETAILS)
    prices = transaction.read(PRICES)
    if fits_broadcast(prices):
        yield build_fact_rows(details, prices, run_at)
        return
    n_buckets = max(map(transaction.buckets, (DETAILS, PRICES)))
    for table in (DETAILS, PRICES):
        transaction.rebucket(table, n_buckets)
    skewed_keys = _find_skewed_keys(details, n_buckets)
    with transaction.in_catalog(DETAILS) as bucketed_details, transaction.in_catalog(
        PRICES
    ) as bucketed_prices:
        unskewed_details = with_match_keys(bucketed_details).filter(
            ~col(CLUSTER_KEY).isin(skewed_keys)
        )
        fact_rows = _with_insert_timestamp(
            unskewed_details.join(bucketed_prices.drop(*VEHICLE_KEY), CLUSTER_KEY),
            run_at,
        )
        if skewed_keys:
            skewed_prices = materialize(
                prices.filter(expr(PRICES.cluster_by).isin(skewed_keys)), "prices"
            )
            skewed_details = details.filter(expr(DETAILS.cluster_by).isin(skewed_keys))
            fact_rows = fact_rows.union(
                build_fact_rows(skewed_details, skewed_prices, run_at)
            )
        yield fact_rows


def _find_skewed_keys(details: DataFrame, n_buckets: int) -> list[str]:
    """Return the keys with over two buckets' share of the plates. There are always fewer than ``n_buckets / 2``."""
    if n_buckets <= 2:
        return []
    counts = details.groupBy(expr(DETAILS.cluster_by).alias("key")).count().dropna()
    return [
        row.key
        for row in counts.filter(
            col("count") * n_buckets > 2 * details.count()
        ).collect()
    ]


def _with_insert_timestamp(df: DataFrame, run_at: datetime) -> DataFrame:
    return df.withColumn("dt_insercao", moment(run_at)).select(*FACT.schema.names)


def get_plate_values(fact: DataFrame) -> DataFrame:
    """Return the plate, brand code and price of each row with a positive price."""
    return fact.filter(col("vl_numerico") > 0).select(
        "ds_placa", "cd_marca", "vl_numerico"
    )


def compute_fact_statistics(fact: DataFrame) -> DataFrame:
    """Count rows and distinct plates, brands and models, per brand and in total, in a single scan."""
    # Each plate maps to one vehicle, so distinct plate counts are additive across models.
    model_counts = fact.groupBy("ds_marca", "ds_modelo").agg(
        count("*").alias("n_rows"),
        count_distinct("ds_placa").alias("n_plates"),
        count_if("fl_busca_alternativa").alias("n_alternatives"),
    )
    return with_grand_total(
        model_counts,
        "ds_marca",
        total_registros=F.sum("n_rows"),
        placas_unicas=F.sum("n_plates"),
        marcas=count_distinct("ds_marca"),
        modelos=count_distinct("ds_modelo"),
        alternativas=F.sum("n_alternatives"),
    )


def refresh_fact(warehouse: Warehouse, run_at: datetime) -> RunReport:
    """Rebuild the fact table from the stored details and prices. Readers see the old rows until the commit."""
    with warehouse.transaction(
        completes=(JOB, run_at)
    ) as transaction, stored_fact_rows(transaction, run_at) as fact_rows:
        metrics = transaction.replace(FACT, fact_rows)
        written = transaction.read(FACT)
    return log_report(
        JOB, RunReport(metrics, breakdown=lambda: compute_fact_statistics(written))
    )
