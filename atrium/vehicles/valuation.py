"""Value estimates for cars without a matching catalog price.

Log price is modeled as a constant depreciation per year plus an intercept per model family.
Intercepts of rare families are shrunk toward their brand's, and those of rare brands toward the global
intercept. Five sums per family are sufficient statistics, so training is one aggregation over the plates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    get,
    greatest,
    least,
    lit,
    log,
    struct,
    when,
    zeroifnull,
)

from atrium.functions.text import words
from atrium.operators.joins import join_dimension
from atrium.scratch import materialize
from atrium.vehicles.pricing import with_match_keys
from atrium.vehicles.tables import VEHICLE_KEY

# Model years divisible by this are held out to measure the error on unseen years.
HOLDOUT_MODULUS = 5
# Weight of the prior, as a pseudo-count of cars, when shrinking a group's mean toward its parent's intercept.
PRIOR_WEIGHT = 1.0
# Estimates are clamped to the range of the training prices, extended by this margin in log space.
MAX_EXTRAPOLATION = 2.0

_BASE_YEAR = 2000
_FAMILY_KEY = ["brand", "family"]
_SUM_COLUMNS = ("n", "x", "y", "xx", "xy")


def estimate_values(details: DataFrame, prices: DataFrame) -> DataFrame:
    """Return ``data_role``, ``known_value`` and ``estimated_value`` for every car with a model year."""
    year = col("nr_ano_modelo")
    price = col("vl_numerico")
    data_role = (
        when(price.isNull(), "unpriced")
        .when(year % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    known_prices = prices.filter(price > 0).select(*VEHICLE_KEY, price)
    cars = join_dimension(
        with_match_keys(details.filter(year.isNotNull())),
        known_prices,
        VEHICLE_KEY,
        spread_by=["ds_placa"],
    ).select(
        "ds_placa",
        data_role.alias("data_role"),
        price.alias("known_value"),
        col("ds_marca").alias("brand"),
        get(words(col("ds_modelo")), 0).alias("family"),
        (year - _BASE_YEAR).cast("double").alias("year"),
    )
    cars = materialize(cars, "cars")
    family_stats = materialize(_compute_family_sums(cars), "value-model")
    brand_stats = (
        family_stats.filter(col("n") > 0)
        .groupBy("brand")
        .agg(
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )

    n, x, y, xx, xy = map(col, _SUM_COLUMNS)
    # Fit the slope within brands so that a newer, more expensive brand doesn't confound the depreciation rate.
    slope = F.sum(xy - x * y / n) / (F.sum(xx - x * x / n) + PRIOR_WEIGHT)
    global_fit = brand_stats.agg(
        slope.alias("slope"),
        ((F.sum(y) - slope * F.sum(x)) / F.sum(n)).alias("level"),
        (F.min("low") - MAX_EXTRAPOLATION).alias("low"),
        (F.max("high") + MAX_EXTRAPOLATION).alias("high"),
    ).first()
    output_columns = ["ds_placa", "data_role", "known_value"]
    if global_fit.level is None:
        return cars.select(
            *output_columns, lit(None).cast("double").alias("estimated_value")
        )

    def shrink_intercept(prior: Column | float) -> Column:
        return (y - global_fit.slope * x + PRIOR_WEIGHT * prior) / (n + PRIOR_WEIGHT)

    brand_intercepts = brand_stats.select(
        "brand", shrink_intercept(global_fit.level).alias("brand_level")
    )
    # Compute an intercept for every family, even those with no priced cars, so that the cars are joined only once.
    family_prior = coalesce("brand_level", lit(global_fit.level))
    family_key = struct(*_FAMILY_KEY).alias("key")
    intercepts = join_dimension(
        family_stats, brand_intercepts, ["brand"], ["family"]
    ).select(family_key, shrink_intercept(family_prior).alias("level"))
    cars = join_dimension(
        cars.select("*", family_key),
        materialize(intercepts, "value-levels"),
        ["key"],
        spread_by=["ds_placa"],
    )
    log_value = col("level") + global_fit.slope * col("year")
    clamped_log_value = least(
        greatest(log_value, lit(global_fit.low)), lit(global_fit.high)
    )
    return cars.select(*output_columns, exp(clamped_log_value).alias("estimated_value"))


def _compute_family_sums(cars: DataFrame) -> DataFrame:
    """Aggregate the regression sums and log-price range of every family over its training rows."""
    is_train = col("data_role") == "train"
    x = when(is_train, col("year"))
    y = when(is_train, log("known_value"))
    terms = dict(
        zip(_SUM_COLUMNS, (is_train.cast("int"), x, y, x * x, x * y), strict=True)
    )
    sums = (zeroifnull(F.sum(term)).alias(name) for name, term in terms.items())
    return cars.groupBy(*_FAMILY_KEY).agg(
        *sums, F.min(y).alias("low"), F.max(y).alias("high")
    )
