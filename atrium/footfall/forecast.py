"""Forecast daily visitors per camera.

Daily entries are modelled as the camera's baseline times a daily factor. A single regression pooled
across all cameras predicts that factor from weekday and rainfall. Each camera's mean residual per
weekday is then shrunk towards zero and added to the factor.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    log1p,
    stddev_pop,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from atrium.operators.regression import fit_score_expression
from atrium.scratch import materialize

MIN_TRAINING_DAYS = 14
RAINY_DAY_MM, WETTEST_DAY_MM = 5.0, 200.0
# Shrinkage strength: the weight of the pooled model against a camera's own history, in weeks of data.
PRIOR_WEEKS = 8.0
RIDGE_PENALTY = 1e-4


def forecast_entries(
    mall_flow: DataFrame, daily_rainfall: DataFrame, start: date
) -> DataFrame:
    """Predict daily entries from ``start`` onwards, training only on earlier counts.

    Cameras with under two weeks of history are excluded. ``baseline`` is the camera's daily mean in training.
    """
    camera_days = materialize(
        _aggregate_camera_days(mall_flow, daily_rainfall, start), "camera-days"
    )
    is_training = col("day") < start
    factor = try_divide("entries", "baseline")

    training = camera_days.filter(is_training & (col("baseline") > 0))
    regression = LinearRegression(solver="normal", regParam=RIDGE_PENALTY)
    has_variance = training.agg(stddev_pop(factor) > 0).first()[0]
    pooled_prediction = (
        fit_score_expression(regression, training, factor, _build_features())
        if has_variance
        else lit(1.0)
    )
    scored = camera_days.withColumn("prediction", pooled_prediction)

    weekday_window = Window.partitionBy("id_camera", F.weekday("day"))
    residual = when(is_training, factor - col("prediction"))
    weekday_effect = zeroifnull(F.sum(residual).over(weekday_window)) / (
        count(residual).over(weekday_window) + PRIOR_WEEKS
    )
    predicted = greatest(
        col("baseline") * (col("prediction") + weekday_effect), lit(0.0)
    )
    return scored.select(
        "id_camera",
        col("day").alias("flow_date"),
        col("entries").alias("actual_entrada"),
        "baseline",
        predicted.alias("predicted_entrada"),
    ).filter(col("flow_date") >= start)


def _aggregate_camera_days(
    mall_flow: DataFrame, daily_rainfall: DataFrame, start: date
) -> DataFrame:
    camera_days = mall_flow.groupBy(
        "id_camera", "ds_sigla", to_date("dt_fluxo").alias("day")
    ).agg(F.sum("nr_entrada").alias("entries"))
    # Window partitions stay small: each camera has at most one row per calendar day.
    camera_window = Window.partitionBy("id_camera")
    training_entries = when(col("day") < start, col("entries"))
    return (
        camera_days.withColumns(
            {
                "baseline": avg(training_entries).over(camera_window),
                "training_days": count(training_entries).over(camera_window),
            }
        )
        .filter(col("training_days") >= MIN_TRAINING_DAYS)
        .join(daily_rainfall, ["ds_sigla", "day"], "left")
    )


def _build_features() -> list[Column]:
    """Build weekday and rainfall features. Null rainfall counts as 0 and outliers are capped at ``WETTEST_DAY_MM``."""
    rain_mm = least(greatest("nr_chuva_mm", lit(0.0)), lit(WETTEST_DAY_MM))
    return [
        *(F.weekday("day") == weekday for weekday in range(1, 7)),
        rain_mm > RAINY_DAY_MM,
        log1p(rain_mm),
    ]
