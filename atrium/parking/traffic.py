"""Entry and exit counts per gate, and ingestion delay of gate reads."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    greatest,
    lit,
)

from atrium.functions.times import day_start, hour_start
from atrium.parking.reads import ENTRY, EXIT, timed, deduplicate_reads

GATE_KEY = ("ds_sigla", "gate_code")
COUNT_COLUMNS = ("nr_entrada", "nr_saida", "nr_outros")


def hourly_counts(distinct_reads: DataFrame) -> DataFrame:
    """Count entries, exits and other reads per gate and ``hour_start``."""
    n_entries, n_exits = (
        count_if(col("direction") == direction) for direction in (ENTRY, EXIT)
    )
    return distinct_reads.groupBy(
        *GATE_KEY, hour_start(col("read_at")).alias("hour_start")
    ).agg(
        n_entries.alias("nr_entrada"),
        n_exits.alias("nr_saida"),
        (count("*") - n_entries - n_exits).alias("nr_outros"),
    )


def traffic_counts(reads: DataFrame) -> DataFrame:
    """Return gate counts at hourly and daily ``grain``. Daily counts are rolled up from the hourly ones."""
    hourly = hourly_counts(
        deduplicate_reads(timed(reads), *GATE_KEY, "direction", "read_at")
    )
    period_starts = create_map(
        lit("hour"), "hour_start", lit("day"), day_start(col("hour_start"))
    )
    return (
        hourly.select(
            *GATE_KEY,
            *COUNT_COLUMNS,
            explode(period_starts).alias("grain", "period_start"),
        )
        .groupBy("grain", *GATE_KEY, "period_start")
        .agg(*(F.sum(name).alias(name) for name in COUNT_COLUMNS))
    )


def lateness_distribution(reads: DataFrame) -> DataFrame:
    """Count reads per source and ingestion delay in days (rounded up), with each source's cumulative share."""
    delay_seconds = (col("received_at") - col("read_at")).cast("decimal(18,6)")
    days_late = greatest(
        ceil(delay_seconds / timedelta(days=1).total_seconds()), lit(0)
    ).cast("int")
    counts = (
        timed(reads)
        .groupBy("source_db", days_late.alias("days_late"))
        .agg(count_distinct("read_id").alias("n_reads"))
    )
    source_window = Window.partitionBy("source_db")
    cumulative_share = F.sum("n_reads").over(
        source_window.orderBy("days_late")
    ) / F.sum("n_reads").over(source_window)
    return counts.withColumn("share_arrived", cumulative_share)
