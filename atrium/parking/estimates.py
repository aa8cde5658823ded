"""Estimates over all gate reads, using sketches and histograms whose size is independent of the read count."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_distinct,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    to_date,
)

from atrium.parking.reads import filter_valid_reads, entries, timed, with_plate

# 2**14 HyperLogLog buckets give a standard error of 0.8%.
SKETCH_BITS = 14
PERCENTILES = (10, 25, 50, 75, 90, 99)
SUSPICIOUS_SHARE = 0.001


def estimate_distinct_cars(reads: DataFrame) -> DataFrame:
    """Estimate distinct cars per mall and across all malls (null mall code), by day, by month and overall.

    One HyperLogLog sketch is built per mall and day. Coarser aggregates are unions of those sketches.
    """
    daily_sketches = (
        timed(filter_valid_reads(reads))
        .groupBy("ds_sigla", to_date("read_at").alias("day"))
        .agg(hll_sketch_agg("ds_placa", SKETCH_BITS).alias("sketch"))
    )
    time_spans = array(
        date_format("day", "yyyy-MM-dd"), date_format("day", "yyyy-MM"), lit("all")
    )
    return (
        daily_sketches.withColumn("ds_sigla", explode(array("ds_sigla", lit(None))))
        .withColumn("time_span", explode(time_spans))
        .groupBy("ds_sigla", "time_span")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_cars"))
    )


def find_frequent_plates(
    reads: DataFrame, min_share: float = SUSPICIOUS_SHARE
) -> DataFrame:
    """Find plate strings that make up at least ``min_share`` of a source's rows, typically defaults or bad data.

    A frequent-items sketch that tracks ``n`` items overcounts by less than ``3 / n`` of the rows. It is sized
    for an error of ``min_share / 4``, so no qualifying plate is missed and none at half that share is returned.
    """
    max_tracked = math.ceil(12 / min_share)
    top_k = call_function(
        "approx_top_k", col("ds_placa"), lit(math.ceil(2 / min_share)), lit(max_tracked)
    )
    source_stats = (
        with_plate(reads.filter(col("placa").isNotNull()))
        .groupBy("source_db")
        .agg(top_k.alias("top"), count("*").alias("source_rows"))
    )
    plate_counts = source_stats.select(
        "source_db", inline("top").alias("ds_placa", "approx_rows"), "source_rows"
    )
    return plate_counts.filter(
        col("approx_rows") >= col("source_rows") * min_share * 0.75
    )


def entry_value_quantiles(
    reads: DataFrame, plate_values: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute car value percentiles per mall over all entries with a known price.

    Values come from the catalogue, so a histogram of distinct values is exact and as compact as a sketch.
    """
    per_plate = (
        entries(filter_valid_reads(reads))
        .groupBy("ds_sigla", "ds_placa")
        .agg(count_distinct("read_id").alias("n"))
    )
    histogram = (
        per_plate.join(plate_values, "ds_placa")
        .groupBy("ds_sigla", "vl_numerico")
        .agg(F.sum("n").alias("n"))
    )
    mall_window = Window.partitionBy("ds_sigla")
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum("n").over(mall_window.orderBy("vl_numerico")),
            "n_entries": F.sum("n").over(mall_window),
        }
    )
    scaled_rank = col("percentile") * col("n_entries")
    return (
        cumulative.withColumn("percentile", explode(lit(list(percentiles))))
        .filter(
            ((col("up_to") - col("n")) * 100 < scaled_rank)
            & (scaled_rank <= col("up_to") * 100)
        )
        .select(
            "ds_sigla",
            "percentile",
            "n_entries",
            col("vl_numerico").alias("approx_value"),
        )
    )
