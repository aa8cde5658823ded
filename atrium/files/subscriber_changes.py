"""Subscriber change log, built by diffing consecutive full snapshots of each account's subscribers.

The sync keeps only the latest snapshot, so it cannot tell when or how a subscriber changed. This module
compares each valid snapshot with the previous one. A run reads only new uploads and adjacent snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    count,
    inline,
    lag,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from atrium.files import mailing_lists
from atrium.operators.joins import join_dimension
from atrium.operators.latest import last_per_key
from atrium.runs import RunReport, log_report
from atrium.scratch import materialize, materialize_blocks
from atrium.sinks.warehouse import Table, Warehouse, weekly_partition_expr
from atrium.sources.csv_text import explode_records
from atrium.sources.uploads import is_visible_csv, with_content, without_content

STREAM = "SUBSCRIBERS"
COMPARED_COLUMNS = sorted(set(mailing_lists.STREAM_COLUMNS[STREAM]) - {"subscriber_id"})
SNAPSHOT_PAIR_KEY = ["account", "changed_at"]

CHANGES = Table(
    "subscriber_changes",
    """account string, changed_at timestamp_ntz, subscriber_id string, change_kind string, changed_columns string,
    old_status string, new_status string""",
    key=(*SNAPSHOT_PAIR_KEY, "subscriber_id"),
    partition_by=weekly_partition_expr("changed_at"),
)
VALIDATED_SNAPSHOTS = Table(
    "subscriber_snapshots",
    "upload_id bigint, account string, modified_at timestamp_ntz, verdict string",
    key=("upload_id",),
)


def update_change_log(warehouse: Warehouse, uploads: DataFrame) -> RunReport:
    """Update the log incrementally. A late-arriving snapshot is inserted in order and the next diff is recomputed."""
    subscriber_uploads = mailing_lists.filter_list_uploads(uploads).filter(
        is_visible_csv() & (col("stream") == STREAM)
    )
    upload_metadata = without_content(subscriber_uploads)

    def parse_snapshots(files: DataFrame) -> DataFrame:
        return materialize_blocks(
            mailing_lists.parse(with_content(files, subscriber_uploads)), "snapshots"
        )

    with warehouse.transaction() as transaction:
        existing = transaction.read(VALIDATED_SNAPSHOTS)
        new_blocks = parse_snapshots(
            upload_metadata.join(existing, "upload_id", "left_anti")
        )
        validation_results = mailing_lists.verdicts(new_blocks).filter(
            col("verdict") != "unreadable"
        )
        snapshot_metrics = transaction.append(VALIDATED_SNAPSHOTS, validation_results)

        new_pairs = materialize(
            _pair_consecutive_snapshots(transaction.read(VALIDATED_SNAPSHOTS)).subtract(
                _pair_consecutive_snapshots(existing)
            ),
            "steps",
        )
        pair_sides = new_pairs.select(
            *SNAPSHOT_PAIR_KEY,
            posexplode(array("previous_id", "upload_id")).alias("is_new", "upload_id"),
        )
        adjacent_files = upload_metadata.join(existing, "upload_id", "left_semi").join(
            pair_sides, "upload_id", "left_semi"
        )
        # A snapshot can be both the new side of one pair and the old side of the next.
        roles = pair_sides.groupBy("upload_id").agg(
            collect_list(struct(*SNAPSHOT_PAIR_KEY, "is_new")).alias("roles")
        )
        blocks = join_dimension(
            new_blocks.unionByName(parse_snapshots(adjacent_files)),
            roles,
            ["upload_id"],
            ["block_no"],
            "inner",
        )
        blocks = blocks.drop("account").select("*", inline("roles"))

        affected_partitions = transaction.partitions_of(CHANGES, new_pairs)
        unchanged = transaction.read(CHANGES, affected_partitions).join(
            new_pairs, SNAPSHOT_PAIR_KEY, "left_anti"
        )
        rows = unchanged.unionByName(
            _diff_snapshots(blocks).withColumn("is_logged", lit(1)),
            allowMissingColumns=True,
        )
        change_metrics = transaction.replace(
            CHANGES, rows, affected_partitions, changes=count("is_logged")
        )
    return log_report(
        "subscriber changes",
        RunReport(
            {"uploads": snapshot_metrics["rows"], "changes": change_metrics["changes"]}
        ),
    )


def _pair_consecutive_snapshots(snapshots: DataFrame) -> DataFrame:
    """Pair each valid snapshot with the account's previous one. On a timestamp tie, keep the latest upload."""
    valid = snapshots.filter(col("verdict") == "ok").withColumnRenamed(
        "modified_at", "changed_at"
    )
    previous_id = lag("upload_id").over(
        Window.partitionBy("account").orderBy("changed_at")
    )
    return last_per_key(valid, SNAPSHOT_PAIR_KEY, ["upload_id"]).select(
        *SNAPSHOT_PAIR_KEY, "upload_id", previous_id.alias("previous_id")
    )


def _diff_snapshots(blocks: DataFrame) -> DataFrame:
    """Diff all snapshot pairs in a single aggregation, using each subscriber's last record per snapshot."""
    records = explode_records(blocks, *SNAPSHOT_PAIR_KEY, "is_new", "columns")
    subscribers = records.select(
        *SNAPSHOT_PAIR_KEY, "is_new", "row_no", *mailing_lists.values(STREAM)
    ).dropna(subset="subscriber_id")
    old, new = col("old"), col("new")
    paired = subscribers.groupBy(*CHANGES.key).agg(
        *(
            max_by(
                struct(*COMPARED_COLUMNS), when(col("is_new") == side, col("row_no"))
            ).alias(name)
            for side, name in enumerate(["old", "new"])
        )
    )
    changed_columns = concat_ws(
        ",",
        *(when(~old[name].eqNullSafe(new[name]), name) for name in COMPARED_COLUMNS),
    )
    return paired.filter(~old.eqNullSafe(new)).select(
        *CHANGES.key,
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("changed")
        .alias("change_kind"),
        when(old.isNotNull() & new.isNotNull(), changed_columns).alias(
            "changed_columns"
        ),
        old["status"].alias("old_status"),
        new["status"].alias("new_status"),
    )
