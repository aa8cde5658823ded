"""Benchmark leased stores against others in the same segment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, explode, lit, struct

from atrium.operators.joins import join_dimension
from atrium.operators.ordered import with_position
from atrium.scratch import materialize

STORE_KEY = ("shopping", "contrato", "id_luc", "segmento")


def rank_stores_by_segment(occupied_df: DataFrame) -> DataFrame:
    """Rank stores by sales per square metre within each mall and segment, and add the exact segment median.

    Only stores with positive sales and area are included. Ranks and medians are both derived from the
    cumulative counts of distinct values. Medians cover all malls, which are grouped under a null mall key.
    """
    cost_ratio = col("faturamento_total").cast("double") / col("media_venda").cast(
        "double"
    )
    eligible = occupied_df.filter((col("abl") > 0) & (col("media_venda") > 0))
    stores = materialize(
        eligible.select(*STORE_KEY, "venda_m2", cost_ratio.alias("occupancy_cost")),
        "benchmark",
    )

    group_key = ["shopping", "segmento"]
    grouped = stores.withColumn(
        "shopping", explode(array("shopping", lit(None)))
    ).groupBy(*group_key, "venda_m2")
    value_counts = grouped.count().withColumn("shortfall", -col("venda_m2"))
    positions = materialize(
        with_position(value_counts, group_key, ["shortfall"], weight=col("count")),
        "positions",
    )

    # Wrap the join keys in structs so that null segments also match.
    value_key = struct(*group_key, "venda_m2").alias("value")
    segment_key = struct("segmento").alias("segment")
    rank = (col("n_before") + 1).alias("sales_rank")
    ranks = positions.filter(col("shopping").isNotNull()).select(
        value_key, segment_key, rank
    )
    midpoint = col("n_in_group") / 2
    medians = (
        positions.filter(
            col("shopping").isNull()
            & midpoint.between(col("n_before"), col("n_before") + col("count"))
        )
        .groupBy(segment_key)
        .agg(avg("venda_m2").cast("double").alias("segment_median"))
    )
    benchmarks = join_dimension(ranks, medians, ["segment"], spread_by=["value"]).drop(
        "segment"
    )
    return join_dimension(
        stores.select("*", value_key), benchmarks, ["value"], spread_by=STORE_KEY
    ).drop("value")
