"""Group units that were merged or split under shared contracts, and so represent the same space over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, struct

from atrium.operators.components import connected_components
from atrium.operators.joins import join_dimension
from atrium.scratch import materialize
from atrium.stores.estate import CONTRACT_KEY, STORE_KEY, UNIT_KEY


def build_unit_edges(occupancy: DataFrame) -> DataFrame:
    """Build an edge from each unit to the minimum unit ID in its contract and period, avoiding all-pairs edges."""
    lease_key = [*CONTRACT_KEY, "dt_competencia"]
    leased_units = occupancy.filter(col("dt_competencia").isNotNull()).select(
        *lease_key, "id_luc"
    )
    min_unit_ids = leased_units.groupBy(*lease_key).agg(
        F.min("id_luc").alias("smallest")
    )
    return join_dimension(
        leased_units, min_unit_ids, lease_key, spread_by=["id_luc"], how="inner"
    ).select(
        struct(*UNIT_KEY).alias("unit"),
        struct("id_shopping", col("smallest").alias("id_luc")).alias("other"),
    )


def unit_groups(occupancy: DataFrame) -> DataFrame:
    """Return every unit with the minimum unit ID, unit count and contract count of its connected component."""
    components = connected_components(build_unit_edges(occupancy)).select(
        "node.*", col("component.id_luc").alias("root")
    )
    leases = occupancy.select(*STORE_KEY).distinct()
    joined = join_dimension(leases, components, UNIT_KEY, spread_by=["id_contrato"])
    leases = materialize(
        joined.select(*STORE_KEY, coalesce("root", "id_luc").alias("group_luc")),
        "unit-groups",
    )

    group_key = ["id_shopping", "group_luc"]
    counts = leases.groupBy(*group_key).agg(
        count_distinct("id_luc").alias("group_units"),
        count_distinct("id_contrato").alias("group_contracts"),
    )
    units = join_dimension(
        leases.select(*UNIT_KEY, "group_luc").distinct(),
        counts,
        group_key,
        spread_by=["id_luc"],
    )
    return units.select(*UNIT_KEY, "group_luc", "group_units", "group_contracts")
