"""The latest read of each plate, partitioned by week so that recent and lapsed visitors can be queried separately.

A plate seen again in a later week moves to that partition. The table's key index maps plates to partitions,
so a load reads only the partitions that contain its plates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from atrium.functions.plates import is_valid_plate
from atrium.operators.latest import last_per_key
from atrium.parking.reads import timed, with_plate
from atrium.runs import RunReport, log_report, run_concurrently
from atrium.scratch import materialize, scratch_scope
from atrium.sinks.warehouse import Table, Warehouse, weekly_partition_expr

JOB = "plate_last_seen_upsert"
# Sort order that determines a plate's latest read.
READ_ORDER = ("read_at", "read_id")

LAST_SEEN = Table(
    "plate_last_seen",
    """ds_placa string, read_id bigint, ds_sigla string, read_at timestamp_ntz, week_start date, first_load int,
    previous_week date""",
    key=("ds_placa",),
    partition_by="week_start",
    bucket_by=("ds_placa",),
    description="Every valid plate with its latest read, the load that first saw it, and the week it last came from",
)
MOVES = Table(
    "plate_moves",
    f"{LAST_SEEN.columns}, moved_by_load int",
    description="Each row of plate_last_seen as it was before a load moved it to another week",
)


def get_latest_reads(reads: DataFrame) -> DataFrame:
    """Return the latest timestamped read (entry or exit) of each valid plate, with the Monday of its week."""
    valid_reads = with_plate(timed(reads)).filter(is_valid_plate(col("ds_placa")))
    latest = last_per_key(
        valid_reads.select("ds_placa", "ds_sigla", *READ_ORDER),
        LAST_SEEN.key,
        READ_ORDER,
    )
    return latest.withColumn("week_start", expr(weekly_partition_expr("read_at")))


def load_sightings(warehouse: Warehouse, reads: DataFrame) -> RunReport:
    """Upsert each plate's latest read as the next load, numbered from 1. The ``updated`` count includes ``moved``.

    Loads are idempotent: a read that is not newer than the stored one is ignored.
    """
    load_no = int(warehouse.last_run(JOB) or 0) + 1
    with scratch_scope(warehouse.spark), warehouse.transaction(
        completes=(JOB, load_no)
    ) as transaction:
        incoming = materialize(get_latest_reads(reads), "sightings")
        changes = materialize(
            _changes(
                incoming,
                transaction.matching(LAST_SEEN, incoming, LAST_SEEN.key),
                load_no,
            )
        )
        previous_rows = changes.filter(_has_moved()).select(
            "stored.*", lit(load_no).alias("moved_by_load")
        )
        upsert_metrics, append_metrics = run_concurrently(
            warehouse.spark,
            lambda: transaction.upsert(LAST_SEEN, changes),
            lambda: transaction.append(MOVES, previous_rows),
        )
    return log_report(
        JOB,
        RunReport({"load": load_no, **upsert_metrics, "moved": append_metrics["rows"]}),
    )


def rows_before_last_move(warehouse: Warehouse) -> DataFrame:
    """Return each moved plate's row as it was before its most recent partition change."""
    return last_per_key(warehouse.read(MOVES), LAST_SEEN.key, ["moved_by_load"]).drop(
        "moved_by_load"
    )


def _changes(incoming: DataFrame, stored: DataFrame, load_no: int) -> DataFrame:
    """Return the rows to upsert, each with the ``stored`` row that it replaces, if any."""
    stored_row = col("stored")
    joined = incoming.join(
        stored.select("ds_placa", struct("*").alias("stored")), "ds_placa", "left"
    )
    is_newer = struct(*READ_ORDER) > struct(
        *(stored_row[name].alias(name) for name in READ_ORDER)
    )
    return joined.filter(stored_row.isNull() | is_newer).withColumns(
        {
            "first_load": coalesce(stored_row["first_load"], lit(load_no)),
            "previous_week": when(_has_moved(), stored_row["week_start"]).otherwise(
                stored_row["previous_week"]
            ),
        }
    )


def _has_moved() -> Column:
    return col("week_start") != col("stored.week_start")
