"""Store source tables and the unit business rules shared by all reports."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    posexplode,
    trim,
)

from atrium.functions.numbers import TOTAL_TYPE
from atrium.operators.joins import join_dimension
from atrium.sources.tables import read_tables

TABLE_NAMES = (
    "store_units",
    "store_contracts",
    "store_occupancy",
    "store_ledger",
    "malls",
)

# Unit and contract IDs are not unique across malls, so every key starts with the mall ID.
UNIT_KEY = ["id_shopping", "id_luc"]
CONTRACT_KEY = ["id_shopping", "id_contrato"]
STORE_KEY = [*CONTRACT_KEY, "id_luc"]

ACTIVE_STATUS = "A"
MAIN_UNIT = "P"
KIOSK_TYPE = "QUIOSQUE"
CONCOURSE_SUBTYPE = "MALL"


@dataclass(frozen=True)
class Estate:
    units: DataFrame
    contracts: DataFrame
    occupancy: DataFrame
    ledger: DataFrame
    malls: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Estate:
        return cls(*read_tables(spark, data_dir, *TABLE_NAMES))

    def by_name(self) -> dict[str, DataFrame]:
        dfs = (self.units, self.contracts, self.occupancy, self.ledger, self.malls)
        return dict(zip(TABLE_NAMES, dfs, strict=True))

    def listed_codes(self, mall_codes: Collection[str] | None = None) -> list[str]:
        """Return the requested mall codes (default: all), sorted. Raise ``ValueError`` if any is not in ``malls``."""
        malls = (
            self.malls
            if mall_codes is None
            else self.malls.filter(col("ds_sigla").isin(list(mall_codes)))
        )
        known_codes = {mall.ds_sigla for mall in malls.select("ds_sigla").collect()}
        if unknown := set(mall_codes or ()) - known_codes:
            raise ValueError(
                f"mall codes {sorted(unknown)} are not listed in the table malls"
            )
        return sorted(known_codes)

    def only(self, mall_codes: Collection[str]) -> Estate:
        """Filter all tables to the given malls. The predicate is pushed down to every scan."""
        fact_tables = (self.units, self.contracts, self.occupancy, self.ledger)
        return Estate(
            *(df.filter(col("id_shopping").isin(*mall_codes)) for df in fact_tables),
            self.malls.filter(col("ds_sigla").isin(*mall_codes)),
        )

    def active_units(self) -> DataFrame:
        """Return the active, non-kiosk units of known malls, with their display label in ``luc``."""
        is_active = (
            (col("id_status") == ACTIVE_STATUS)
            & col("dt_desativacao").isNull()
            & (col("ds_tipo_luc") != KIOSK_TYPE)
        )
        codes = self.malls.select(col("ds_sigla").alias("id_shopping"))
        active = join_dimension(
            self.units.filter(is_active),
            codes,
            ["id_shopping"],
            spread_by=["id_luc"],
            how="inner",
        )
        return active.withColumn("luc", trim(coalesce("id_luc_planta", "id_luc")))

    def with_price_bands(self, units: DataFrame) -> DataFrame:
        """Left join units to price bands on mall, subtype, floor and area, giving one row per matching band."""
        bands = self.malls.select(
            "ds_sigla", posexplode("price_bands").alias("place", "band")
        )
        band = col("band")
        join_conditions = [
            col("id_shopping") == col("ds_sigla"),
            col("ds_subtipo_luc") == band["categoria"],
            col("ds_nivel") == band["piso"],
            col("qt_metragem").between(band["abl_inicial"], band["abl_final"]),
        ]
        return units.join(bands, join_conditions, "left").select(
            *units.columns,
            (col("place") + 1).alias("band_no"),
            "band.amm_m2",
            "band.cdu_m2",
        )

    def asking_prices(self) -> DataFrame:
        """Return every unit with its band prices and the resulting asking rent."""
        rent = (col("qt_metragem") * col("amm_m2")).cast(TOTAL_TYPE)
        return self.with_price_bands(self.units).select(
            *UNIT_KEY,
            "band_no",
            "qt_metragem",
            "amm_m2",
            "cdu_m2",
            rent.alias("asking_rent"),
        )


def compute_contract_areas(occupancy: DataFrame) -> DataFrame:
    """Sum the area of all leased units per contract and period."""
    unit_areas = (
        occupancy.filter(col("dt_competencia").isNotNull())
        .groupBy(*STORE_KEY, "dt_competencia")
        .agg(
            F.sum("qt_metragem").alias("abl"),
            count("*").alias("n_rows"),
            bool_or(col("id_tipo") == MAIN_UNIT).alias("is_main"),
        )
    )
    return unit_areas.groupBy(*CONTRACT_KEY, "dt_competencia").agg(
        F.sum("abl").cast(TOTAL_TYPE).alias("abl"),
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_units"),
        count_if("is_main").alias("n_main_units"),
    )
