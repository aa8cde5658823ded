"""Backfill a stream's tables by replaying a raw table in arrival order."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from atrium.scratch import scratch_path
from atrium.sinks.warehouse import Warehouse
from atrium.sources.tables import split_by_arrival_time
from atrium.streaming.runner import StreamJob


def replay_stream(
    warehouse: Warehouse,
    df: DataFrame,
    arrival_column: str,
    cutoffs: Sequence[datetime],
    build_job: Callable[[DataFrame], StreamJob],
) -> StreamJob:
    """Replay ``df`` through a new stream, stopping at each cutoff and resuming from the checkpoint for the next."""
    spark, job = warehouse.spark, None
    staging_path = scratch_path(spark, "arrivals")
    for batch in split_by_arrival_time(df, arrival_column, cutoffs):
        batch.write.parquet(staging_path, mode="append")
        job = job or build_job(spark.readStream.schema(df.schema).parquet(staging_path))
        job.catch_up(warehouse)
    return job
