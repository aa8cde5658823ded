"""Predefined data quality checks for the raw tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from atrium.business_day import MONTH_START
from atrium.functions.times import moment
from atrium.operators.frames import repartition_if_small
from atrium.quality.json_profile import profile_fields
from atrium.quality.keys import audit_table_keys
from atrium.scratch import materialize
from atrium.sinks.checked_writes import Write, try_writes
from atrium.sinks.warehouse import Table, Transaction, Warehouse, weekly_partition_expr
from atrium.sources.tables import read_table

# Columns expected to uniquely identify a row in each raw table.
NATURAL_KEYS = {
    "gate_reads": ["read_id"],
    "plate_queue": ["ds_placa"],
    "plate_lookups": ["ds_placa", "fetched_at"],
    "flow_pages": ["id_camera", "run_at", "skip_n"],
    "landed_files": ["file_path"],
    "store_units": ["id_shopping", "id_luc"],
    "store_occupancy": ["id_shopping", "id_contrato", "id_luc", "dt_competencia"],
}


def key_uniqueness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the raw tables for null and duplicate keys, which would break a merge on those keys."""
    return audit_table_keys(
        {
            name: (read_table(spark, data_dir, name), key)
            for name, key in NATURAL_KEYS.items()
        }
    )


def json_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields in each service's API responses by value type and the runs they appear in."""
    return profile_fields(
        repartition_if_small(
            read_table(spark, data_dir, "api_responses"), "response_id"
        )
    )


def keyed_table_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw gate reads and leases into keyed tables, reporting which writes commit and why others are rejected."""
    reads_df = read_table(spark, data_dir, "gate_reads")
    leases_df = read_table(spark, data_dir, "store_occupancy").select(
        NATURAL_KEYS["store_occupancy"]
    )
    reads_table = Table(
        "gate_reads",
        reads_df.schema,
        key=("read_id",),
        partition_by=weekly_partition_expr("received_at"),
    )
    leases_table = Table("lease_months", leases_df.schema, key=tuple(leases_df.columns))
    distinct_reads_df = materialize(reads_df.distinct(), "distinct-reads")
    writes = [
        Write(
            Transaction.append,
            reads_table,
            distinct_reads_df.filter(col("received_at") < moment(MONTH_START)),
        ),
        Write(Transaction.append, reads_table, distinct_reads_df),
        Write(Transaction.upsert, reads_table, reads_df),
        Write(Transaction.upsert, reads_table, distinct_reads_df),
        Write(Transaction.replace, leases_table, leases_df.dropna().distinct()),
        Write(Transaction.replace, leases_table, leases_df),
    ]
    return try_writes(Warehouse.temporary(spark), writes).drop("cause")
