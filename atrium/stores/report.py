"""The store report: leased, vacant and never-leased stores with their sales, rents and asking prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_format, lit

from atrium.functions.numbers import TOTAL_TYPE, per_square_metre
from atrium.functions.periods import ReportingWindow, format_period
from atrium.operators.frames import union_all
from atrium.operators.joins import join_dimension
from atrium.stores.estate import (
    CONCOURSE_SUBTYPE,
    CONTRACT_KEY,
    KIOSK_TYPE,
    MAIN_UNIT,
    STORE_KEY,
    UNIT_KEY,
    Estate,
    compute_contract_areas,
)
from atrium.stores.ledger import (
    ACCOUNT_GROUPS,
    average_charge,
    average_sales,
    compute_store_totals,
)

LEASED = "LOCADO"
VACANT = "LOJA-VAGA"
NEVER_LEASED = "LOJA-VAGA-SHELL"

REPORT_COLUMNS = (
    "shopping",
    "luc",
    "abl",
    "vitrine",
    "lojista",
    "segmento",
    "atividade",
    "contrato",
    "vencimento",
    "competencia",
    "media_venda",
    "venda_m2",
    "amm",
    "amm_m2",
    "aluguel_variavel",
    "condominio",
    "condominio_m2",
    "fundo_promocao",
    "fundo_promocao_m2",
    "faturamento_total",
    "co_percentual",
    "tipo_contrato",
    "cdu_m2",
    "status",
)
CHARGES_PER_SQUARE_METRE = ("amm", "condominio", "fundo_promocao")

_UNIT_COLUMNS = ("luc", "qt_metragem", "vitrine", "ds_subtipo_luc", "ds_nivel")


def get_occupied_stores(tables: Estate, window: ReportingWindow) -> DataFrame:
    """Return the main units that were billed during ``window`` and leased in its last period.

    ``abl`` is the total area of the contract's units, because sales and rent are booked on the main unit.
    """
    current_occupancy = tables.occupancy.filter(col("dt_competencia") == window.period)
    leases = (
        current_occupancy.filter(col("id_tipo") == MAIN_UNIT)
        .select(*STORE_KEY, "ds_subtipo_luc")
        .distinct()
    )
    units = leases.join(
        tables.active_units().select(*UNIT_KEY, "luc", "vitrine"), UNIT_KEY
    )
    contracts = (
        compute_contract_areas(current_occupancy)
        .select(*CONTRACT_KEY, "abl")
        .join(tables.contracts, CONTRACT_KEY)
    )
    stores = join_dimension(units, contracts, CONTRACT_KEY, ["id_luc"], "inner").join(
        compute_store_totals(tables.ledger, window).filter("is_billed"), STORE_KEY
    )

    area, charge_columns = col("abl"), []
    for charge in ACCOUNT_GROUPS:
        charge_columns.append(average_charge(charge).alias(charge))
        if charge in CHARGES_PER_SQUARE_METRE:
            charge_per_m2 = per_square_metre(
                col(f"{charge}_total"), area, col("billed_periods")
            )
            charge_columns.append(charge_per_m2.alias(f"{charge}_m2"))
    return stores.select(
        col("id_shopping").alias("shopping"),
        col("id_contrato").alias("contrato"),
        "id_luc",
        col("ds_subtipo_luc").alias("segmento"),
        "luc",
        area,
        col("vitrine").cast(TOTAL_TYPE),
        col("ds_nome_fantasia").alias("lojista"),
        col("ds_atividade").alias("atividade"),
        date_format("dt_fim_formal", "dd/MM/yyyy").alias("vencimento"),
        format_period(window.period).alias("competencia"),
        average_sales().alias("media_venda"),
        per_square_metre(average_sales(), area).alias("venda_m2"),
        *charge_columns,
        col("ds_tipo_contrato").alias("tipo_contrato"),
    )


def vacant(tables: Estate, window: ReportingWindow) -> DataFrame:
    """Return units whose latest store lease ended before the last period of ``window``, with their last tenants.

    Months in which a unit was used as a kiosk or as concourse space don't count as a lease.
    """
    is_store = (col("ds_tipo_luc") != KIOSK_TYPE) & (
        col("ds_subtipo_luc") != CONCOURSE_SUBTYPE
    )
    vacated = (
        tables.occupancy.filter(is_store)
        .groupBy(*UNIT_KEY)
        .agg(F.max("dt_competencia").alias("dt_competencia"))
        .filter(col("dt_competencia") < window.period)
    )
    last_leases = (
        tables.occupancy.select(*STORE_KEY, "dt_competencia")
        .distinct()
        .join(vacated, [*UNIT_KEY, "dt_competencia"])
    )
    tenants = join_dimension(
        last_leases,
        tables.contracts.select(*CONTRACT_KEY, "ds_nome_fantasia"),
        CONTRACT_KEY,
        ["id_luc"],
        "inner",
    )
    # Deduplicate units with the same label and measurements: they are the same space entered twice.
    vacant_units = (
        tenants.join(tables.active_units(), UNIT_KEY)
        .select(*CONTRACT_KEY, "ds_nome_fantasia", "dt_competencia", *_UNIT_COLUMNS)
        .distinct()
    )
    lease_key = [
        col("id_contrato").alias("contrato"),
        format_period(col("dt_competencia")).alias("competencia"),
    ]
    return _aggregate_available_units(
        tables, vacant_units, lease_key, F.max("ds_nome_fantasia").alias("lojista")
    )


def never_leased(tables: Estate) -> DataFrame:
    """Return the active units that have no occupancy history."""
    return _aggregate_available_units(
        tables,
        tables.active_units().join(
            tables.occupancy.select(*UNIT_KEY).distinct(), UNIT_KEY, "left_anti"
        ),
    )


def _aggregate_available_units(
    tables: Estate,
    units: DataFrame,
    extra_keys: Sequence[Column] = (),
    *extra_aggs: Column,
) -> DataFrame:
    """Aggregate unoccupied units by mall, label, segment, asking price and any ``extra_keys``."""
    return (
        tables.with_price_bands(units)
        .groupBy(
            col("id_shopping").alias("shopping"),
            "luc",
            col("ds_subtipo_luc").alias("segmento"),
            *extra_keys,
            col("amm_m2").cast(TOTAL_TYPE),
            col("cdu_m2").cast(TOTAL_TYPE),
        )
        .agg(
            F.sum("qt_metragem").cast(TOTAL_TYPE).alias("abl"),
            F.sum("vitrine").cast(TOTAL_TYPE).alias("vitrine"),
            *extra_aggs,
        )
    )


def build_store_report(tables: Estate, window: ReportingWindow) -> DataFrame:
    """Union leased, vacant and never-leased stores, tagged by ``status``. Columns that don't apply are null."""
    stores_by_status = {
        LEASED: get_occupied_stores(tables, window),
        VACANT: vacant(tables, window),
        NEVER_LEASED: never_leased(tables),
    }
    report_df = union_all(
        stores.withColumn("status", lit(status))
        for status, stores in stores_by_status.items()
    )
    return report_df.select(*REPORT_COLUMNS)


def mall_summary(rows: DataFrame, malls: DataFrame) -> DataFrame:
    """Count each mall's report rows, in total and by status. Malls without rows are included with zero counts."""
    statuses = {"leased": LEASED, "vacant": VACANT, "never_leased": NEVER_LEASED}
    counts = rows.groupBy("shopping").agg(
        count("*").alias("n_rows"),
        *(
            count_if(col("status") == status).alias(name)
            for name, status in statuses.items()
        ),
    )
    return (
        malls.select(col("ds_sigla").alias("shopping"))
        .join(counts, "shopping", "left")
        .fillna(0)
    )
