"""Derive current email eligibility from the three mailing list tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, lower, when

from atrium.functions.text import trimmed_or_null
from atrium.functions.times import parse_timestamp
from atrium.operators.joins import join_dimension
from atrium.operators.latest import last_per_key

SUBSCRIBER_KEY = ["account", "subscriber_id"]


def build_audience(
    subscribers: DataFrame, unsubscribes: DataFrame, resubscribes: DataFrame
) -> DataFrame:
    """Return one row per account and subscriber, with ``list_state`` and ``mailable``.

    Any opt-out signal marks the subscriber as unsubscribed, even without a parseable timestamp.
    Only a resubscription that is known to be later overrides it.
    """
    unsubscribed_at = parse_timestamp(col("date_unsubscribed"))
    normalized_df = subscribers.filter(col("subscriber_id").isNotNull()).select(
        *SUBSCRIBER_KEY,
        "row_no",
        "subscriber_key",
        lower(trimmed_or_null(col("email_address"))).alias("email"),
        lower("status").alias("status"),
        unsubscribed_at.alias("left_at"),
    )
    latest_unsubscribes_df = unsubscribes.groupBy(*SUBSCRIBER_KEY).agg(
        F.max(unsubscribed_at).alias("asked_to_leave_at"),
        lit(True).alias("asked_to_leave"),
    )
    latest_resubscribes_df = resubscribes.groupBy(
        "account", col("id_lead").alias("subscriber_key")
    ).agg(F.max("dt_registro").alias("back_at"))
    audience_df = last_per_key(normalized_df, SUBSCRIBER_KEY, ["row_no"]).join(
        latest_unsubscribes_df, SUBSCRIBER_KEY, "left"
    )
    audience_df = join_dimension(
        audience_df,
        latest_resubscribes_df,
        ["account", "subscriber_key"],
        spread_by=["subscriber_id"],
    )

    has_unsubscribed = (
        col("left_at").isNotNull()
        | col("asked_to_leave")
        | (col("status") == "unsubscribed")
    )
    state = (
        when(col("back_at") > col("left_at"), "resubscribed")
        .when(has_unsubscribed, "unsubscribed")
        .when(col("status") == "active", "active")
        .otherwise("inactive")
    )
    is_mailable = state.isin("active", "resubscribed") & col("email").isNotNull()
    return audience_df.withColumn(
        "left_at", greatest("left_at", "asked_to_leave_at")
    ).select(
        *SUBSCRIBER_KEY,
        "email",
        "left_at",
        "back_at",
        state.alias("list_state"),
        is_mailable.alias("mailable"),
    )
