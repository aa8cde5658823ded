"""Forecast accuracy metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, max_by, struct, to_date, when


def compute_forecast_errors(forecast_days: DataFrame) -> DataFrame:
    """Compute max temperature and rainfall errors by city and lead time, using the latest same-day values as actuals."""
    # Pre-aggregate identical forecasts so that each city and date has at most one row per run that forecast it.
    forecasts = (
        forecast_days.withColumn(
            "lead_days", datediff("dt_previsao", to_date("dt_coleta_api"))
        )
        .groupBy(
            "id_cidade", "dt_previsao", "lead_days", "nr_temp_maxima", "nr_chuva_mm"
        )
        .agg(
            count("*").alias("n"),
            F.max(struct("dt_coleta_api", -col("day_no"))).alias("recency"),
        )
    )
    actual = max_by(
        struct("nr_temp_maxima", "nr_chuva_mm"),
        when(col("lead_days") == 0, col("recency")),
    ).over(Window.partitionBy("id_cidade", "dt_previsao"))
    with_actuals = forecasts.withColumn("actual", actual).filter(
        (col("lead_days") > 0) & col("actual").isNotNull()
    )

    temp_diff = col("nr_temp_maxima").cast("double") - col("actual.nr_temp_maxima")
    rain_diff = col("nr_chuva_mm") - col("actual.nr_chuva_mm")
    errors = {
        "temp_bias": temp_diff,
        "temp_error": F.abs(temp_diff),
        "rain_error": F.abs(rain_diff),
    }
    return with_actuals.groupBy("id_cidade", "lead_days").agg(
        F.sum("n").alias("n_forecasts"),
        *(
            (F.sum(error * col("n")) / F.sum("n")).alias(name)
            for name, error in errors.items()
        ),
    )
