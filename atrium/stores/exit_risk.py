"""Predict which tenants are likely to leave within three months.

A logistic regression is trained on one example per contract and historical month. The features are
sales trends and time to contract expiry; the label is whether the tenant had left three months later.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bool_or,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    when,
    zeroifnull,
)

from atrium.functions.periods import ReportingWindow, month_index, period_start
from atrium.operators.frames import union_all
from atrium.operators.joins import join_dimension
from atrium.operators.regression import fit_score_expression
from atrium.scratch import materialize
from atrium.stores.estate import CONTRACT_KEY, Estate
from atrium.stores.ledger import SALES

HORIZON_MONTHS = 3

# Each trend is the ratio of mean sales in a recent and a baseline range, given in months before the scored month.
TRENDS = {
    "short_trend": ((0, 0), (3, 1)),
    "middle_trend": ((1, 0), (6, 3)),
    "long_trend": ((1, 0), (12, 5)),
}
# Clip trends to these bounds: outliers add no signal and would dominate the other examples.
LOWEST_TREND, HIGHEST_TREND = 0.25, 2.0
RIDGE_PENALTY = 1e-3
MAX_ITERATIONS = 20


def contract_months(tables: Estate, window: ReportingWindow) -> DataFrame:
    """Build one example per contract and leased month, using only data up to the last period of ``window``.

    ``label`` is 1 if the contract had no lease at the prediction horizon, and null if that is not yet known.
    """
    month = month_index(period_start(col("dt_competencia")))
    last_month = month_index(window.last_month)
    sales = tables.ledger.filter(
        (col("entry_kind") == SALES) & (col("dt_movimento") <= window.last_day)
    )
    monthly_activity = (
        union_all([tables.occupancy.withColumn("is_leased", lit(True)), sales])
        .filter(col("dt_competencia") <= window.period)
        .groupBy(*CONTRACT_KEY, "dt_competencia")
        .agg(
            bool_or("is_leased").alias("is_leased"),
            F.sum("vl_valor").cast("double").alias("sales"),
        )
        .withColumn("month", month)
        .filter(col("month").isNotNull())
    )
    # Window partitions stay small: each contract has at most one row per calendar month.
    contract_window = Window.partitionBy(*CONTRACT_KEY).orderBy("month")

    def mean_sales(start_lag: int, end_lag: int) -> Column:
        return avg(when(col("sales") > 0, col("sales"))).over(
            contract_window.rangeBetween(-start_lag, -end_lag)
        )

    is_retained = bool_or("is_leased").over(
        contract_window.rangeBetween(HORIZON_MONTHS, HORIZON_MONTHS)
    )
    examples = monthly_activity.withColumns(
        {
            **{
                name: mean_sales(*recent) / mean_sales(*baseline)
                for name, (recent, baseline) in TRENDS.items()
            },
            "label": when(
                col("month") + HORIZON_MONTHS <= last_month,
                is_retained.isNull().cast("double"),
            ),
        }
    )
    end_months = tables.contracts.select(
        *CONTRACT_KEY, month_index(col("dt_fim_formal")).alias("end_month")
    )
    return (
        examples.filter("is_leased")
        .join(end_months, CONTRACT_KEY, "left")
        .select(
            *CONTRACT_KEY,
            "month",
            "label",
            *TRENDS,
            (col("end_month") - col("month")).alias("months_left"),
        )
    )


def predict_exit_risk(tables: Estate, window: ReportingWindow) -> DataFrame:
    """Predict the exit ``risk`` of each contract leased in the last period of ``window``."""
    examples = materialize(contract_months(tables, window), "contract-months")
    monthly_means = examples.groupBy("month").agg(
        *(avg(_log_trend(name)).alias(f"usual_{name}") for name in TRENDS)
    )
    enriched = join_dimension(
        examples, monthly_means, ["month"], spread_by=CONTRACT_KEY
    )
    scoring_df = enriched.filter(col("month") == month_index(window.last_month))

    exit_rate = examples.agg(avg("label")).first()[0]
    if exit_rate in (None, 0.0, 1.0):
        return scoring_df.select(*CONTRACT_KEY, lit(exit_rate or 0.0).alias("risk"))
    estimator = LogisticRegression(
        regParam=RIDGE_PENALTY, maxIter=MAX_ITERATIONS, tol=1e-4
    )
    label = col("label")
    log_odds = fit_score_expression(
        estimator, enriched.filter(label.isNotNull()), label, _build_features()
    )
    return scoring_df.select(*CONTRACT_KEY, (1 / (1 + exp(-log_odds))).alias("risk"))


def backtest_exit_risk(tables: Estate, window: ReportingWindow) -> DataFrame:
    """Predict exit risk as of one horizon before the end of ``window`` and add the actual outcome, ``has_left``."""
    predictions = predict_exit_risk(
        tables, ReportingWindow(add_months(window.last_month, -HORIZON_MONTHS))
    )
    retained = (
        tables.occupancy.filter(col("dt_competencia") == window.period)
        .select(*CONTRACT_KEY)
        .distinct()
    )
    return predictions.join(
        retained.withColumn("remains", lit(True)), CONTRACT_KEY, "left"
    ).select(*CONTRACT_KEY, col("remains").isNull().alias("has_left"), "risk")


def _log_trend(name: str) -> Column:
    clipped = least(greatest(col(name), lit(LOWEST_TREND)), lit(HIGHEST_TREND))
    return when(col(name).isNotNull(), log(clipped))


def _build_features() -> list[Column]:
    """Build the feature columns, centring trends on the monthly mean of all tenants to remove seasonality."""
    trends = [zeroifnull(_log_trend(name) - col(f"usual_{name}")) for name in TRENDS]
    months_left = col("months_left")
    flags = [
        col("short_trend").isNull(),
        months_left.between(0, HORIZON_MONTHS - 1),
        months_left < 0,
    ]
    return [*trends, *(flag.eqNullSafe(True) for flag in flags)]
