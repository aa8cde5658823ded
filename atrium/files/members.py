"""Build a fact table with one row per loyalty member from ingested receipts, coupons and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from atrium.files import receipts
from atrium.files.category_tables import category_values
from atrium.files.receipts import VERSION_ORDER
from atrium.operators.frames import union_all
from atrium.operators.latest import last_per_key
from atrium.runs import RunReport, log_report, run_concurrently
from atrium.sinks.warehouse import Table, Warehouse

# Each source is a category and a mapping of column names to CSV header names.
RECEIPTS_SOURCE = receipts.CATEGORY, receipts.SOURCE_COLUMNS | {"canal": "CANAL"}
COUPONS_SOURCE = "cupons", {"id_cupom": "ID_CUPOM", "id_cliente": "ID_CLIENTE"}
PROFILES_SOURCE = "cadastro-clientes", {
    "id_cliente": "ID_CLIENTE",
    "cod_regiao": "COD_REGIÃO",
    "opt_in": "OPT_IN",
}

MEMBERS = Table(
    "member_activity",
    """id_cliente string, n_receipts bigint, n_coupons bigint, vl_total decimal(25,2), last_purchase timestamp_ntz,
    last_channel string, is_registered boolean, cod_regiao string, opt_in string""",
    key=("id_cliente",),
    description="Every member who has a receipt, a coupon or a profile; rebuilt whole by each refresh",
)


def aggregate_member_activity(
    valid_receipts: DataFrame, coupons: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Aggregate activity per member using the latest version of each receipt, coupon and profile.

    IDs are compared as strings. The three inputs are unioned and aggregated together, so partial aggregation
    reduces a skewed key (such as a point-of-sale default member ID) to one row per task before the shuffle.
    """
    activity_df = union_all(
        [
            last_per_key(
                valid_receipts.drop("loja", "file_path", "reason"),
                ["id_nota"],
                VERSION_ORDER,
            ),
            last_per_key(
                coupons.dropna(subset="id_cupom"), ["id_cupom"], VERSION_ORDER
            ),
            last_per_key(profiles, ["id_cliente"], VERSION_ORDER).withColumn(
                "is_profile", lit(True)
            ),
        ]
    )
    latest_purchase = F.max(
        when(isnotnull("data_emissao"), struct("data_emissao", "id_nota", "canal"))
    )
    return (
        activity_df.dropna(subset="id_cliente")
        .groupBy("id_cliente")
        .agg(
            count("id_nota").alias("n_receipts"),
            count("id_cupom").alias("n_coupons"),
            F.sum("valor_total").alias("vl_total"),
            latest_purchase["data_emissao"].alias("last_purchase"),
            latest_purchase["canal"].alias("last_channel"),
            (count("is_profile") > 0).alias("is_registered"),
            *(F.max(name).alias(name) for name in ("cod_regiao", "opt_in")),
        )
    )


def refresh_members(warehouse: Warehouse) -> RunReport:
    """Rebuild the fact table, reading only the required columns. Each rejected receipt is quarantined only once."""
    with warehouse.transaction() as transaction:
        raw_receipts_df, coupons_df, profiles_df = (
            category_values(transaction, *source)
            for source in (RECEIPTS_SOURCE, COUPONS_SOURCE, PROFILES_SOURCE)
        )
        validated_df = receipts.cast_and_validate(
            raw_receipts_df.withColumn(
                "record", to_json(struct(*receipts.SOURCE_COLUMNS))
            )
        )
        members_df = aggregate_member_activity(
            validated_df.filter(isnull("reason")).drop("record"),
            coupons_df,
            profiles_df,
        )
        metrics, quarantine_counts = run_concurrently(
            warehouse.spark,
            lambda: transaction.replace(
                MEMBERS, members_df, registered=count_if("is_registered")
            ),
            lambda: transaction.append_new(
                receipts.REJECTS, validated_df.filter(isnotnull("reason"))
            ),
        )
    return log_report(
        "member activity",
        RunReport({**metrics, "quarantined": quarantine_counts["inserted"]}),
    )
