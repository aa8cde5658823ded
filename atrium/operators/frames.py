"""Helpers for building, combining and partitioning DataFrames and inspecting their query plans."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Minimum file split size that Spark assigns to a scan task.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_MIN_BYTES_PER_TASK = 32 * 1024
# Up to this size, aggregating or joining in a single task is faster than shuffling.
_BYTES_FOR_ONE_TASK = 512 * 1024


def quoted(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def as_struct_type(schema: str | StructType) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def conform_to_schema(
    rows: DataFrame, schema: str | StructType, fill_missing: bool = False
) -> DataFrame:
    """Select, order and cast columns to match the schema. With ``fill_missing``, missing columns are null."""
    existing_columns = set(rows.columns)
    select_exprs = []
    for field in as_struct_type(schema):
        value = (
            "NULL"
            if fill_missing and field.name not in existing_columns
            else quoted(field.name)
        )
        select_exprs.append(
            f"CAST({value} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        )
    return rows.selectExpr(*select_exprs)


def empty_frame(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return conform_to_schema(
        spark.range(0).limit(0).select(), schema, fill_missing=True
    )


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame with known size statistics from a few Python tuples, such as job outcomes."""
    struct = as_struct_type(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_expensive_columns(rows: DataFrame, **values: Column) -> DataFrame:
    """Add columns that are evaluated only once per row; each may reference earlier ones.

    The optimizer inlines a regular column's expression into every filter that uses it, which repeats
    expensive work such as parsing. Generator output is not inlined.
    """
    for name, value in values.items():
        rows = rows.withColumn(name, explode(array(value)))
    return rows


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate. It is based on file sizes and does not trigger a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold


def coalesce_if_small(rows: DataFrame) -> DataFrame:
    """Coalesce a small scan to one partition so that Spark can aggregate and join it without a shuffle."""
    return rows.coalesce(1) if estimated_bytes(rows) <= _BYTES_FOR_ONE_TASK else rows


def is_gathered(rows: DataFrame) -> bool:
    """Return whether every input in the plan is reduced to one partition, e.g. by :func:`coalesce_if_small`."""
    stack = [rows._jdf.queryExecution().analyzed()]
    while stack:
        node = stack.pop()
        if node.nodeName().startswith("Repartition"):
            if node.numPartitions() > 1:
                return False
        elif children := _scala_to_list(node.children()):
            stack += children
        else:
            return False
    return True


def is_large_scan(rows: DataFrame) -> bool:
    """Return whether the plan is deterministic and only filters or selects from a file scan too large to broadcast."""
    plan = node = rows._jdf.queryExecution().analyzed()
    while node.nodeName() in ("Filter", "Project") and node.outputSet().subsetOf(
        node.inputSet()
    ):
        node = node.child()
    if (
        node.nodeName() != "LogicalRelation"
        or not plan.deterministic()
        or fits_broadcast(rows)
    ):
        return False
    current_time_pattern = (
        rows.sparkSession._jvm.org.apache.spark.sql.catalyst.trees.TreePattern.CURRENT_LIKE()
    )
    return (
        not plan.containsPattern(current_time_pattern)
        and len(rows._jdf.inputFiles()) > 0
    )


def is_known_distinct(rows: DataFrame, key: Sequence[str]) -> bool:
    """Return whether Spark's planner can prove that the key is unique, e.g. after grouping by all or part of it."""
    plan = rows._jdf.queryExecution().analyzed()
    output_attrs = zip(rows.columns, _scala_to_list(plan.output()), strict=True)
    key_attrs = {attr.toString() for name, attr in output_attrs if name in key}
    return any(
        {expr.toString() for expr in _scala_to_list(distinct_key)} <= key_attrs
        for distinct_key in _scala_to_list(plan.distinctKeys())
    )


def _scala_to_list(collection: JavaObject) -> list[JavaObject]:
    indexed_seq = collection.toIndexedSeq()
    return list(map(indexed_seq.apply, range(indexed_seq.size())))


def repartition_if_small(
    rows: DataFrame, spread_by: str, source: DataFrame | None = None
) -> DataFrame:
    """Repartition an input with too few file splits to use all cores, ahead of expensive parsing.

    A large input already has enough partitions and is returned unchanged, without a shuffle. Spark
    cannot estimate the size of a join, so for joined input pass a ``source`` that bounds its size.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(rows if source is None else source)
    n_tasks = min(cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        rows.repartition(n_tasks, spread_by)
        if n_tasks > 1 and size_bytes < cores * _MIN_SPLIT_BYTES
        else rows
    )
