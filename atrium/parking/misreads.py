"""Clustering of plate reads that belong to the same car, to avoid looking up misread plates."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    lag,
    lead,
    least,
    length,
    lit,
    overlay,
    posexplode,
    sequence,
    when,
)

from atrium.functions.plates import PLATE_LENGTH
from atrium.functions.times import to_interval, time_bucket
from atrium.operators.components import connected_components
from atrium.operators.joins import join_dimension
from atrium.operators.latest import first_per_key
from atrium.parking.reads import with_plate
from atrium.scratch import materialize

LANE_KEY = ("ds_sigla", "gate_code", "direction")
SAME_CAR_GAP = timedelta(seconds=10)
_SLICE_WIDTH = timedelta(minutes=5)


def find_misread_links(plate_reads: DataFrame) -> DataFrame:
    """Return edges connecting plates that differ by one character and were read in one lane within ``SAME_CAR_GAP``.

    Such plates share a blocking key: the plate with that position removed. Within a block, linking each
    read to the previous one yields the same components as linking all pairs. A lane's reads are split
    into time buckets, and those at the end of a bucket are replicated into the next one.
    """
    plate = col("ds_placa")
    read_at = col("read_at")
    max_gap = to_interval(SAME_CAR_GAP)
    buckets = sequence(
        time_bucket(read_at, _SLICE_WIDTH), time_bucket(read_at + max_gap, _SLICE_WIDTH)
    )
    distinct_reads = (
        plate_reads.select(*LANE_KEY, "read_at", "ds_placa").dropna().distinct()
    )
    bucketed = distinct_reads.withColumn("slice_no", explode(buckets))

    lane_window = Window.partitionBy(*LANE_KEY, "slice_no").orderBy("read_at")
    nearest_gap = least(
        read_at - lag(read_at).over(lane_window),
        lead(read_at).over(lane_window) - read_at,
    )
    candidates = bucketed.withColumn("nearest", nearest_gap).filter(
        col("nearest") <= max_gap
    )

    blocking_keys = array(
        *(overlay(plate, lit(""), position + 1, 1) for position in range(PLATE_LENGTH))
    )
    block_window = Window.partitionBy(
        *LANE_KEY, "slice_no", "place", "remainder"
    ).orderBy("read_at", "ds_placa")
    earlier_plate = when(
        read_at - lag(read_at).over(block_window) <= max_gap,
        lag(plate).over(block_window),
    )
    return (
        candidates.select("*", posexplode(blocking_keys).alias("place", "remainder"))
        .select("ds_placa", earlier_plate.alias("earlier_plate"))
        .filter(plate != col("earlier_plate"))
    )


def group_misreads(reads: DataFrame) -> DataFrame:
    """Return each linked plate with the size and most frequently read plate of its group."""
    plate_reads = with_plate(reads).filter(length("ds_placa") == PLATE_LENGTH)
    groups = connected_components(find_misread_links(plate_reads)).withColumnRenamed(
        "node", "ds_placa"
    )
    read_counts = plate_reads.groupBy("ds_placa").agg(
        count_distinct("read_id").alias("n_reads")
    )
    members = materialize(read_counts.join(groups, "ds_placa"), "misreads")
    top_plates = first_per_key(
        members, ["component"], [-col("n_reads"), "ds_placa"], group_size=count("*")
    )
    likely_plates = top_plates.select(
        "component", col("ds_placa").alias("likely_plate"), "group_size"
    )
    return join_dimension(
        members, likely_plates, ["component"], spread_by=["ds_placa"]
    ).drop("component")
