"""Vacancy rates and durations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    explode,
    lead,
    lit,
    transform,
    try_divide,
    zeroifnull,
)

from atrium.functions.numbers import TOTAL_TYPE
from atrium.functions.periods import (
    ReportingWindow,
    month_index,
    period_of,
    period_start,
)
from atrium.stores.estate import UNIT_KEY, Estate

EARLIEST_PERIOD = "190001"


def compute_monthly_vacancy(tables: Estate, window: ReportingWindow) -> DataFrame:
    """Compute the vacant unit count and area per mall and period in ``window``, based on currently active units."""
    area = coalesce("qt_metragem", lit(0))
    units = tables.active_units().select(*UNIT_KEY, area.alias("area"))
    occupancy = tables.occupancy.filter(
        col("dt_competencia").between(window.first_period, window.period)
    )
    leased_totals = (
        occupancy.select(*UNIT_KEY, "dt_competencia")
        .distinct()
        .join(units, UNIT_KEY)
        .groupBy("id_shopping", "dt_competencia")
        .agg(count("*").alias("leased_units"), F.sum("area").alias("leased_area"))
    )
    mall_months = (
        units.groupBy("id_shopping")
        .agg(
            count("*").alias("n_units"),
            F.sum("area").cast(TOTAL_TYPE).alias("total_area"),
        )
        .withColumn(
            "dt_competencia",
            explode(transform(window.months_from(window.first_day), period_of)),
        )
    )
    vacant_area = (col("total_area") - zeroifnull("leased_area")).cast(TOTAL_TYPE)
    vacancy_rate = try_divide(
        vacant_area.cast("double"), col("total_area").cast("double")
    )
    return mall_months.join(
        leased_totals, ["id_shopping", "dt_competencia"], "left"
    ).select(
        "id_shopping",
        "dt_competencia",
        "n_units",
        (col("n_units") - zeroifnull("leased_units")).alias("vacant_units"),
        "total_area",
        vacant_area.alias("vacant_area"),
        zeroifnull(vacancy_rate).alias("vacancy_rate"),
    )


def find_vacancy_spells(occupancy: DataFrame, window: ReportingWindow) -> DataFrame:
    """Find each unit's occupancy gaps up to the last period of ``window``, with the previous and next contracts."""
    leased_months = (
        occupancy.filter(col("dt_competencia").between(EARLIEST_PERIOD, window.period))
        .groupBy(*UNIT_KEY, period_start(col("dt_competencia")).alias("month"))
        .agg(F.min("id_contrato").alias("contract"))
        .filter(col("month").isNotNull())
    )
    # Window partitions stay small: each unit has at most one row per calendar month.
    unit_window = Window.partitionBy(*UNIT_KEY).orderBy("month")
    last_vacant_month = coalesce(
        add_months(lead("month").over(unit_window), -1), window.last_month
    )
    return leased_months.select(
        *UNIT_KEY,
        period_of(add_months("month", 1)).alias("first_period"),
        period_of(last_vacant_month).alias("last_period"),
        (month_index(last_vacant_month) - month_index(col("month"))).alias("n_months"),
        col("contract").alias("previous_contract"),
        lead("contract").over(unit_window).alias("next_contract"),
    ).filter(col("n_months") > 0)
