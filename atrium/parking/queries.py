"""Predefined queries over the gate reads in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from atrium.business_day import LAST_WEEK, MONTH_START
from atrium.parking import estimates, last_seen, visitors
from atrium.parking.misreads import group_misreads
from atrium.parking.traffic import lateness_distribution, traffic_counts
from atrium.parking.visits import visits
from atrium.sinks.checked_writes import Write, try_commit
from atrium.sinks.warehouse import Transaction, Warehouse
from atrium.sources.tables import split_by_arrival_time, read_table
from atrium.vehicles.fact import get_plate_values
from atrium.vehicles.today import compute_current_fact


def gate_traffic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries and exits per gate, by hour and by day."""
    return traffic_counts(read_table(spark, data_dir, "gate_reads"))


def plate_last_seen_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plate's latest read after three loads and a rejected append of rows that have changed partition."""
    warehouse = Warehouse.temporary(spark)
    for reads in split_by_arrival_time(
        read_table(spark, data_dir, "gate_reads"),
        "received_at",
        [MONTH_START, LAST_WEEK],
    ):
        last_seen.load_sightings(warehouse, reads)
    try_commit(
        warehouse,
        Write(
            Transaction.append,
            last_seen.LAST_SEEN,
            last_seen.rows_before_last_move(warehouse),
        ),
    )
    return warehouse.read(last_seen.LAST_SEEN)


def gate_read_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of arrival delay in days per source, to help set the stream's allowed lateness."""
    return lateness_distribution(read_table(spark, data_dir, "gate_reads"))


def parking_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry with its exit and length of stay, ignoring duplicate reads."""
    return visits(read_table(spark, data_dir, "gate_reads"))


def plate_visit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each car's visit frequency and the malls it visits."""
    return visitors.visit_profiles(read_table(spark, data_dir, "gate_reads"))


def mall_visitor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cars that each pair of malls has in common."""
    return visitors.mall_overlap(read_table(spark, data_dir, "gate_reads"))


def visitor_vehicle_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value of visiting cars per mall and day."""
    plate_values = get_plate_values(compute_current_fact(spark, data_dir))
    return visitors.daily_car_values(
        read_table(spark, data_dir, "gate_reads"), plate_values
    )


def plate_misread_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group plates that are misreads of one another and identify the most likely correct plate."""
    return group_misreads(read_table(spark, data_dir, "gate_reads"))


def approx_distinct_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cars per mall and across malls, by day, by month and overall."""
    return estimates.estimate_distinct_cars(read_table(spark, data_dir, "gate_reads"))


def approx_frequent_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plate strings that a source reports suspiciously often."""
    return estimates.find_frequent_plates(read_table(spark, data_dir, "gate_reads"))


def approx_vehicle_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute car value percentiles over all entries at each mall."""
    plate_values = get_plate_values(compute_current_fact(spark, data_dir))
    return estimates.entry_value_quantiles(
        read_table(spark, data_dir, "gate_reads"), plate_values
    )
