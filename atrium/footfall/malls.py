"""Mall-level footfall metrics: daily totals, occupancy, weather enrichment and a combined daily overview."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    hour,
    least,
    lit,
    max_by,
    struct,
    to_date,
    try_divide,
    when,
)

from atrium.functions.numbers import TOTAL_TYPE
from atrium.functions.times import hour_start
from atrium.operators.frames import union_all
from atrium.operators.joins import as_of_join
from atrium.parking.reads import entries, timed
from atrium.runs import run_concurrently
from atrium.scratch import materialize
from atrium.stores.ledger import SALES

WEATHER_MAX_AGE = timedelta(hours=24)
WEATHER_COLUMNS = (
    "dt_coleta_api",
    "nr_temperatura_atual",
    "nr_chuva_mm",
    "ds_condicao_tempo",
)


def with_mall(flow: DataFrame, camera_malls: DataFrame) -> DataFrame:
    """Add the mall code ``ds_sigla`` to each count; null for unknown and unmapped cameras."""
    return flow.join(camera_malls, "id_camera", "left")


def aggregate_daily_footfall(mall_flow: DataFrame) -> DataFrame:
    """Compute entries, exits, reporting cameras and peak hour per mall and day in a single pass."""
    daily_key = ["ds_sigla", "flow_date"]
    dated_flow = mall_flow.withColumns(
        {"flow_date": to_date("dt_fluxo"), "hour": hour("dt_fluxo")}
    )
    subtotals = dated_flow.groupingSets(
        [[*daily_key, "hour"], [*daily_key, "id_camera"]],
        *daily_key,
        "hour",
        "id_camera",
    ).agg(F.sum("nr_entrada").alias("entered"), F.sum("nr_saida").alias("left"))
    is_hourly_total = col("hour").isNotNull()
    return subtotals.groupBy(*daily_key).agg(
        F.sum(when(is_hourly_total, col("entered"))).alias("nr_entrada"),
        F.sum(when(is_hourly_total, col("left"))).alias("nr_saida"),
        count("id_camera").alias("n_cameras"),
        max_by("hour", when(is_hourly_total, struct("entered", -col("hour")))).alias(
            "peak_hour"
        ),
    )


def compute_hourly_occupancy(mall_flow: DataFrame) -> DataFrame:
    """Compute each mall's occupancy at the end of each hour, resetting to 0 every day.

    A running sum clamped at 0 equals the unclamped running sum minus its running minimum (if negative),
    so two window functions over a day's 24 rows replace the recursion.
    """
    hourly_totals = (
        mall_flow.filter(col("ds_sigla").isNotNull())
        .groupBy("ds_sigla", hour_start(col("dt_fluxo")).alias("hour_start"))
        .agg(
            F.sum("nr_entrada").alias("nr_entrada"), F.sum("nr_saida").alias("nr_saida")
        )
    )
    running_window = Window.partitionBy("ds_sigla", "day").orderBy("hour_start")
    balance = F.sum(col("nr_entrada") - col("nr_saida")).over(running_window)
    occupancy = col("balance") - least(F.min("balance").over(running_window), lit(0))
    with_balance = hourly_totals.withColumn("day", to_date("hour_start")).withColumn(
        "balance", balance
    )
    return with_balance.select(*hourly_totals.columns, occupancy.alias("people_inside"))


def with_weather(
    flow: DataFrame,
    camera_malls: DataFrame,
    malls: DataFrame,
    weather_history: DataFrame,
) -> DataFrame:
    """Enrich each hourly count with its mall and the latest weather reading for that city, at most a day old.

    The camera-to-city lookup and the parsed readings are materialized before they are joined to the counts.
    """
    camera_cities = camera_malls.join(
        malls.select("ds_sigla", "id_cidade"), "ds_sigla", "left"
    )
    camera_cities, readings = run_concurrently(
        flow.sparkSession,
        lambda: materialize(camera_cities, "camera-cities"),
        lambda: materialize(
            weather_history.select("id_cidade", *WEATHER_COLUMNS), "readings"
        ),
    )
    joined = as_of_join(
        with_mall(flow, camera_cities),
        readings,
        ["id_cidade"],
        "dt_fluxo",
        "dt_coleta_api",
        WEATHER_MAX_AGE,
    )
    return joined.select(
        "id_camera", "dt_fluxo", "ds_sigla", "nr_entrada", *WEATHER_COLUMNS
    )


def get_daily_rainfall(malls: DataFrame, weather_history: DataFrame) -> DataFrame:
    """Return rainfall per mall and ``day``, using the latest reading for that day."""
    city_rainfall = weather_history.groupBy(
        "id_cidade", col("dt_previsao").alias("day")
    ).agg(max_by("nr_chuva_mm", "dt_coleta_api").alias("nr_chuva_mm"))
    return city_rainfall.join(malls.select("ds_sigla", "id_cidade"), "id_cidade").drop(
        "id_cidade"
    )


def build_daily_overview(
    mall_flow: DataFrame,
    parking_reads: DataFrame,
    ledger: DataFrame,
    malls: DataFrame,
    weather_history: DataFrame,
) -> DataFrame:
    """Combine visitors, cars, sales and rainfall per listed mall and day, pre-aggregating each source."""
    visitors = mall_flow.groupBy("ds_sigla", to_date("dt_fluxo").alias("day")).agg(
        F.sum("nr_entrada").alias("visitors")
    )
    cars = (
        entries(timed(parking_reads))
        .groupBy("ds_sigla", to_date("read_at").alias("day"))
        .agg(count_distinct("read_id").alias("cars"))
    )
    sales = (
        ledger.filter((col("entry_kind") == SALES) & col("dt_movimento").isNotNull())
        .groupBy(col("id_shopping").alias("ds_sigla"), col("dt_movimento").alias("day"))
        .agg(F.sum("vl_valor").cast(TOTAL_TYPE).alias("vl_venda"))
    )
    daily_totals = (
        union_all([visitors, cars, sales])
        .groupBy("ds_sigla", "day")
        .agg(*(F.max(name).alias(name) for name in ("visitors", "cars", "vl_venda")))
        .join(malls.select("ds_sigla"), "ds_sigla")
    )
    return daily_totals.join(
        get_daily_rainfall(malls, weather_history), ["ds_sigla", "day"], "left"
    ).select(
        "ds_sigla",
        col("day").alias("report_date"),
        "visitors",
        coalesce("cars", lit(0)).alias("cars"),
        "vl_venda",
        try_divide(col("vl_venda").cast("double"), "visitors").alias(
            "sales_per_visitor"
        ),
        "nr_chuva_mm",
    )
