"""SCD Type 2 history of each camera's name, unit and mall, so past counts can be attributed to their original mall."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lag, lead, struct

from atrium.footfall.cameras import get_cameras_per_run, get_units_per_run
from atrium.operators.latest import first_per_key
from atrium.runs import RunReport, log_report
from atrium.sinks.warehouse import Table, Warehouse
from atrium.sources.tables import filter_by_runs

TRACKED_COLUMNS = ("id_unit", "ds_camera", "ds_shopping", "ds_sigla")
_TRACKED_COLUMNS_DDL = ", ".join(f"{name} string" for name in TRACKED_COLUMNS)

CAMERA_SNAPSHOTS = Table(
    "camera_sightings",
    f"id_camera string, run_at timestamp_ntz, {_TRACKED_COLUMNS_DDL}",
    key=("id_camera", "run_at"),
    bucket_by=("id_camera",),
)
CAMERA_HISTORY = Table(
    "dim_camera_history",
    f"""id_camera string, version_no int, {_TRACKED_COLUMNS_DDL},
    valid_from timestamp_ntz, valid_to timestamp_ntz, last_seen timestamp_ntz""",
    key=("id_camera", "version_no"),
    bucket_by=("id_camera",),
)


def versions(snapshots: DataFrame) -> DataFrame:
    """Collapse each camera's consecutive unchanged snapshots into versions. Window partitions hold one row per run."""
    camera_window = Window.partitionBy("id_camera").orderBy("run_at")
    tracked_values = struct(*TRACKED_COLUMNS)
    flagged = snapshots.withColumn(
        "opens", ~tracked_values.eqNullSafe(lag(tracked_values).over(camera_window))
    )
    versioned = flagged.withColumn("version_no", count_if("opens").over(camera_window))
    intervals = versioned.groupBy(*CAMERA_HISTORY.key, *TRACKED_COLUMNS).agg(
        F.min("run_at").alias("valid_from"), F.max("run_at").alias("last_seen")
    )
    return intervals.withColumn(
        "valid_to", lead("valid_from").over(camera_window.orderBy("version_no"))
    )


def load_history(
    warehouse: Warehouse,
    responses: DataFrame,
    malls: DataFrame,
    runs: Collection[datetime] | None = None,
) -> RunReport:
    """Close superseded versions and insert new ones for the given runs (all runs by default).

    A camera listed under several units in one run is assigned to the lowest ``id_unit``. Each run's
    snapshot is stored, so the load is idempotent and runs can arrive out of order.
    """
    responses = filter_by_runs(responses, runs)
    snapshots = get_cameras_per_run(
        responses, get_units_per_run(responses, malls)
    ).withColumnRenamed("dt_criacao", "run_at")
    with warehouse.transaction() as transaction:
        new_snapshots = transaction.unstored(
            CAMERA_SNAPSHOTS,
            first_per_key(snapshots, CAMERA_SNAPSHOTS.key, ["id_unit"]),
        )
        transaction.append(CAMERA_SNAPSHOTS, new_snapshots)
        upsert_metrics = transaction.upsert(
            CAMERA_HISTORY,
            versions(
                transaction.matching(CAMERA_SNAPSHOTS, new_snapshots, ["id_camera"])
            ),
        )
    return log_report("camera history", RunReport(upsert_metrics))
