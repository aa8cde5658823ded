"""Monthly averages of tenant sales and billing.

Averages divide by the number of periods in which a store has entries, not by a fixed twelve.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count_distinct,
    count_if,
    explode,
    greatest,
    lag,
    lit,
    trunc,
    when,
)

from atrium.functions.numbers import TOTAL_TYPE, divide_to_cents
from atrium.functions.periods import REPORTING_WINDOW_MONTHS, ReportingWindow, period_of
from atrium.stores.estate import STORE_KEY

SALES, BILLING = "venda", "faturamento"

# The regular billing accounts, as inclusive ranges. All others are extra charges.
REGULAR_ACCOUNTS = (
    (200001, 200009),
    (200011, 200016),
    (200018, 200025),
    (200027, 200035),
    (200037, 200037),
    (200040, 200041),
    (200050, 200050),
    (200052, 200052),
    (200102, 200102),
    (200104, 200105),
    (200108, 200110),
    (200113, 200117),
    (200119, 200125),
    (200139, 200140),
    (200158, 200160),
    (200162, 200162),
    (300001, 300003),
    (300005, 300007),
    (300011, 300011),
    (300020, 300021),
    (300101, 300102),
    (300104, 300107),
    (400001, 400001),
    (400010, 400010),
    (600001, 600002),
    (600010, 600010),
)
# Maps each reported charge to its accounts. An account may belong to several groups.
ACCOUNT_GROUPS = {
    "amm": (200102, 200105, 200117, 200139, 300106),
    "aluguel_variavel": (300104, 300105),
    "condominio": (200001, 200015),
    "fundo_promocao": (300001, 300006),
    "faturamento_total": tuple(
        n for first, last in REGULAR_ACCOUNTS for n in range(first, last + 1)
    ),
    "co_percentual": (300101, 300102, 300104, 300105),
}
# Complementary rent is owed on top of the minimum rent, so it is never reported below zero.
NON_NEGATIVE_CHARGE = "co_percentual"


def filter_store_entries(
    ledger: DataFrame, first_day: Column, last_day: Column
) -> DataFrame:
    """Return the entries in the inclusive date range that have non-null contract and unit IDs."""
    has_store_key = col("id_contrato").isNotNull() & col("id_luc").isNotNull()
    return ledger.filter(
        has_store_key & col("dt_movimento").between(first_day, last_day)
    )


def compute_store_totals(ledger: DataFrame, window: ReportingWindow) -> DataFrame:
    """Compute each store's sales and billing totals and period counts for ``window`` in a single scan."""
    amount = col("vl_valor")
    has_period = col("dt_competencia").isNotNull()
    is_sale = col("entry_kind") == SALES
    is_billing = col("entry_kind") == BILLING
    sum_conditions = {"venda_total": is_sale} | {
        f"{charge}_total": is_billing & col("id_conta").isin(*map(str, accounts))
        for charge, accounts in ACCOUNT_GROUPS.items()
    }
    period_totals = (
        filter_store_entries(ledger, window.first_day, window.last_day)
        .groupBy(*STORE_KEY, "dt_competencia")
        .agg(
            bool_or(is_sale).alias("has_sales"),
            bool_or(is_billing).alias("is_billed"),
            *(
                F.sum(when(condition, amount)).alias(name)
                for name, condition in sum_conditions.items()
            ),
        )
    )
    return period_totals.groupBy(*STORE_KEY).agg(
        bool_or("is_billed").alias("is_billed"),
        count_if(col("has_sales") & has_period).alias("sales_periods"),
        count_if(col("is_billed") & has_period).alias("billed_periods"),
        *(F.sum(name).cast(TOTAL_TYPE).alias(name) for name in sum_conditions),
    )


def average_sales() -> Column:
    """Return average sales per reported period, as an expression over :func:`compute_store_totals` output."""
    return divide_to_cents(col("venda_total"), col("sales_periods"))


def average_charge(charge: str) -> Column:
    """Return a charge's average per billed period, as an expression over :func:`compute_store_totals` output."""
    average = divide_to_cents(col(f"{charge}_total"), col("billed_periods"))
    return (
        greatest(average, lit(0).cast(TOTAL_TYPE))
        if charge == NON_NEGATIVE_CHARGE
        else average
    )


def compute_sales_averages(ledger: DataFrame, window: ReportingWindow) -> DataFrame:
    return compute_store_totals(
        ledger.filter(col("entry_kind") == SALES), window
    ).select(
        *STORE_KEY,
        col("sales_periods").alias("qtd_competencias"),
        "venda_total",
        average_sales().alias("media_venda"),
    )


def compute_billing_averages(ledger: DataFrame, window: ReportingWindow) -> DataFrame:
    return compute_store_totals(
        ledger.filter(col("entry_kind") == BILLING), window
    ).select(
        *STORE_KEY,
        col("billed_periods").alias("qtd_competencias"),
        *(average_charge(charge).alias(charge) for charge in ACCOUNT_GROUPS),
    )


def compute_rolling_sales(ledger: DataFrame, window: ReportingWindow) -> DataFrame:
    """Compute the rolling twelve-month sales average and its month-over-month change for each period in ``window``.

    The ledger is pre-aggregated by month, so only monthly totals are exploded into the report months they affect.
    """
    sales = ledger.filter(col("entry_kind") == SALES)
    monthly_totals = (
        filter_store_entries(
            sales,
            add_months(window.first_day, 1 - REPORTING_WINDOW_MONTHS),
            window.last_day,
        )
        .groupBy(
            *STORE_KEY, "dt_competencia", trunc("dt_movimento", "month").alias("month")
        )
        .agg(F.sum("vl_valor").alias("venda_total"))
    )
    report_month = col("report_month")
    averages = (
        monthly_totals.repartition(*STORE_KEY)
        .withColumn("report_month", explode(window.months_from(col("month"))))
        .filter(report_month < add_months("month", REPORTING_WINDOW_MONTHS))
        .groupBy(*STORE_KEY, "report_month")
        .agg(
            count_distinct("dt_competencia").alias("sales_periods"),
            F.sum("venda_total").alias("venda_total"),
        )
        .withColumn("media_venda", average_sales())
    )
    store_window = Window.partitionBy(*STORE_KEY).orderBy("report_month")
    is_consecutive = lag(report_month).over(store_window) == add_months(
        report_month, -1
    )
    change = when(
        is_consecutive, col("media_venda") - lag("media_venda").over(store_window)
    )
    return averages.select(
        period_of(report_month).alias("report_period"),
        *STORE_KEY,
        col("sales_periods").alias("qtd_competencias"),
        "media_venda",
        change.cast(TOTAL_TYPE).alias("media_change"),
    )
