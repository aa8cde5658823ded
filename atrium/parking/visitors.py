"""Visitor analytics: visit frequency, overlap between malls and vehicle values.

Reads are first aggregated to one row per plate, mall and day. This limits skew: even the most frequent
plate then has at most one row per calendar day for each mall.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    lag,
    median,
    min_by,
    mode,
    nullifzero,
    sort_array,
    struct,
    to_date,
)

from atrium.functions.numbers import AMOUNT_TYPE, divide_to_cents
from atrium.parking.reads import filter_valid_reads, entries, timed


def visit_profiles(reads: DataFrame) -> DataFrame:
    """Return each plate's entry, day and mall counts, home mall (most visit days) and longest gap between visits."""
    daily_visits = (
        entries(timed(filter_valid_reads(reads)))
        .groupBy("ds_placa", "ds_sigla", to_date("read_at").alias("day"))
        .agg(
            count_distinct("read_id").alias("n_entries"),
            F.min("read_at").alias("first_seen"),
            F.max("read_at").alias("last_seen"),
        )
    )
    previous_visit_day = lag("day").over(
        Window.partitionBy("ds_placa").orderBy("day", "ds_sigla")
    )
    mall_visits = (
        daily_visits.withColumn("gap", datediff("day", previous_visit_day))
        .groupBy("ds_placa", "ds_sigla")
        .agg(
            F.sum("n_entries").alias("n_entries"),
            count("*").alias("days_at_mall"),
            count_if(~col("gap").eqNullSafe(0)).alias("new_days"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.max("gap").alias("longest_gap"),
        )
    )
    return mall_visits.groupBy("ds_placa").agg(
        F.sum("n_entries").alias("n_entries"),
        F.sum("new_days").alias("visit_days"),
        count("*").alias("n_malls"),
        min_by("ds_sigla", struct(-col("days_at_mall"), "ds_sigla")).alias("home_mall"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        nullifzero(F.max("longest_gap")).alias("longest_gap_days"),
    )


def mall_overlap(reads: DataFrame) -> DataFrame:
    """Return the number of shared cars and the Jaccard similarity for each pair of malls.

    Cars are first counted by the set of malls they visit, so pairs are generated once per set, not per car.
    """
    mall_set_counts = (
        filter_valid_reads(reads)
        .select("ds_placa", "ds_sigla")
        .distinct()
        .groupBy("ds_placa")
        .agg(sort_array(collect_list("ds_sigla")).alias("malls"))
        .groupBy("malls")
        .count()
    )
    # Pairing a mall with itself gives its total car count.
    pair_counts = (
        mall_set_counts.withColumn("mall_a", explode("malls"))
        .withColumn("mall_b", explode("malls"))
        .groupBy("mall_a", "mall_b")
        .agg(F.sum("count").alias("cars_shared"))
    )
    with_totals = pair_counts.select(
        "mall_a",
        "mall_b",
        F.max("cars_shared").over(Window.partitionBy("mall_a")).alias("cars_a"),
        F.max("cars_shared").over(Window.partitionBy("mall_b")).alias("cars_b"),
        "cars_shared",
    )
    union_size = col("cars_a") + col("cars_b") - col("cars_shared")
    return with_totals.filter(col("mall_a") < col("mall_b")).withColumn(
        "overlap", col("cars_shared") / union_size
    )


def daily_car_values(reads: DataFrame, plate_values: DataFrame) -> DataFrame:
    """Return the car count per mall and day, with the mean value, median value and top brand of priced cars.

    Median and mode keep a count per distinct price and brand, so their state is bounded by the catalogue size.
    """
    cars = entries(timed(filter_valid_reads(reads))).select(
        "ds_sigla", to_date("read_at").alias("visit_date"), "ds_placa"
    )
    value = col("vl_numerico")
    return (
        cars.distinct()
        .join(plate_values, "ds_placa", "left")
        .groupBy("ds_sigla", "visit_date")
        .agg(
            count("*").alias("n_cars"),
            count(value).alias("n_priced"),
            divide_to_cents(F.sum(value), count(value))
            .cast(AMOUNT_TYPE)
            .alias("mean_value"),
            (median((value * 100).cast("bigint")) / 100).alias("median_value"),
            mode("cd_marca", deterministic=True).alias("top_brand"),
        )
    )
