"""Reconciliation and referential integrity checks across the ledger, occupancy and master tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from atrium.functions.numbers import TOTAL_TYPE
from atrium.functions.periods import ReportingWindow
from atrium.operators.frames import union_all
from atrium.operators.joins import join_dimension
from atrium.stores.estate import CONTRACT_KEY, MAIN_UNIT, STORE_KEY, UNIT_KEY, Estate
from atrium.stores.ledger import BILLING, SALES


def reconcile_leases_with_ledger(tables: Estate, window: ReportingWindow) -> DataFrame:
    """Reconcile each store's lease, sales and billing per period, reporting the first failed check.

    The tables are unioned and aggregated rather than joined, so high-volume stores are summed before the shuffle.
    """
    kind = col("entry_kind")
    store_period_key = [*STORE_KEY, "dt_competencia"]
    facts = union_all(
        [tables.occupancy, tables.ledger.filter(kind.isin(SALES, BILLING))]
    )
    in_window = facts.dropna(subset=STORE_KEY).filter(
        col("dt_competencia").between(window.first_period, window.period)
    )
    finding = (
        when(count_if(kind.isNull()) == 0, "no_lease")
        .when(count_if(col("id_tipo") == MAIN_UNIT) == 0, "secondary")
        .when(count_if(kind == BILLING) == 0, "not_billed")
        .when(count_if(kind == SALES) == 0, "no_sales")
        .otherwise("ok")
    )
    return in_window.groupBy(*store_period_key).agg(
        F.sum(when(kind == SALES, col("vl_valor"))).cast(TOTAL_TYPE).alias("vl_venda"),
        F.sum(when(kind == BILLING, col("vl_valor")))
        .cast(TOTAL_TYPE)
        .alias("vl_faturado"),
        finding.alias("finding"),
    )


def count_orphan_rows(tables: Estate) -> DataFrame:
    """Count rows with an unknown unit or contract per fact table and mall. Reports silently drop these rows."""
    fact_tables = {"store_occupancy": tables.occupancy, "store_ledger": tables.ledger}
    stores = (
        union_all(
            df.select(lit(name).alias("fact_table"), *STORE_KEY)
            for name, df in fact_tables.items()
        )
        .groupBy("fact_table", *STORE_KEY)
        .count()
    )
    matched = lit(True)
    stores = join_dimension(
        stores,
        tables.units.select(*UNIT_KEY, matched.alias("unit")),
        UNIT_KEY,
        spread_by=["id_contrato"],
    )
    stores = join_dimension(
        stores,
        tables.contracts.select(*CONTRACT_KEY, matched.alias("contract")),
        CONTRACT_KEY,
        spread_by=["id_luc"],
    )

    no_unit = col("unit").isNull()
    no_contract = col("contract").isNull()
    checks = {
        "unknown_unit": no_unit,
        "unknown_contract": no_contract,
        "orphan_rows": no_unit | no_contract,
    }
    mall_counts = stores.groupBy("fact_table", "id_shopping").agg(
        F.sum("count").alias("n_rows"),
        *(
            F.sum(when(condition, col("count")).otherwise(0)).alias(name)
            for name, condition in checks.items()
        ),
    )
    return mall_counts.join(
        tables.malls, col("id_shopping") == col("ds_sigla"), "left"
    ).select(
        "fact_table",
        "id_shopping",
        col("ds_sigla").isNotNull().alias("mall_listed"),
        "n_rows",
        *checks,
    )
