"""Warehouse maintenance: key audits, data dictionaries, compaction and unused file detection."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, count_if, inline, isnull, lit, struct

from atrium.operators.frames import quoted, union_all
from atrium.quality.keys import audit_table_keys
from atrium.sinks.warehouse import Table, Warehouse

MAX_FOLDERS_PER_PARTITION = 32


def audit_keys(warehouse: Warehouse) -> DataFrame:
    """Audit key uniqueness for every warehouse table that declares a key."""
    tables = warehouse.last_commit()["tables"]
    return audit_table_keys(
        {
            name: (warehouse.read(name), entry["key"])
            for name, entry in tables.items()
            if entry["key"]
        }
    )


def build_data_dictionary(
    warehouse: Warehouse, tables_by_display_name: Mapping[str, str]
) -> DataFrame:
    """Return one row per column of the given tables, with its type, key membership, null count and descriptions."""

    def describe_table(display_name: str, table: Table) -> DataFrame:
        column_profiles = (
            struct(
                lit(display_name).alias("table_name"),
                lit(field.name).alias("column_name"),
                lit(field.dataType.simpleString()).alias("data_type"),
                lit(field.name in table.key).alias("in_key"),
                count("*").alias("n_rows"),
                count_if(isnull(quoted(field.name))).alias("n_nulls"),
                lit(table.description).cast("string").alias("table_description"),
                lit(field.metadata.get("comment"))
                .cast("string")
                .alias("column_description"),
            )
            for field in table.schema
        )
        return (
            warehouse.read(table)
            .agg(array(*column_profiles).alias("columns"))
            .select(inline("columns"))
        )

    return union_all(
        describe_table(display_name, warehouse.declaration(name))
        for display_name, name in tables_by_display_name.items()
    )


def compact(
    warehouse: Warehouse, max_folders: int = MAX_FOLDERS_PER_PARTITION
) -> list[str]:
    """Compact partitions fragmented by repeated appends and return the names of the affected tables."""
    compacted_tables = []
    for name in warehouse.table_names():
        entry = warehouse.last_commit()["tables"][name]
        if fragmented_partitions := [
            value
            for value, folders in entry["partitions"].items()
            if len(folders) > max_folders
        ]:
            table = Table.stored_as(name, entry)
            with warehouse.transaction() as transaction:
                transaction.replace(
                    table,
                    transaction.read(table, fragmented_partitions),
                    fragmented_partitions,
                )
            compacted_tables.append(name)
    return compacted_tables


def find_unused_paths(warehouse: Warehouse) -> list[str]:
    """List old commits and directories the latest commit doesn't reference. Safe to delete while no job is running."""
    root = warehouse.folder
    unused_paths = [f"_commits/{name}" for name in root.names("_commits/*.json")[:-1]]
    for name, entry in warehouse.last_commit()["tables"].items():
        referenced_dirs = {
            folder.split("/")[1]
            for folders in entry["partitions"].values()
            for folder in folders
        }
        unused_paths += [
            f"{name}/{write_dir}"
            for write_dir in root.names(f"{name}/*")
            if write_dir not in referenced_dirs
        ]
    return sorted(map(root.child, unused_paths))
