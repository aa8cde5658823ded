"""Run user-supplied SQL. Values are bound through parameter markers, never interpolated into the statement."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from atrium.operators.frames import quoted
from atrium.quality.names import require_identifier

# Plan leaf nodes that read no external data: literal rows, ranges and references to the query's own CTEs.
_ALLOWED_LEAF_NODES = {
    "OneRowRelation",
    "LocalRelation",
    "ResolvedInlineTable",
    "Range",
    "CTERelationRef",
    "UnionLoopRef",
}
# Nodes with access beyond the provided tables: session views, JVM reflection and script transforms.
_FORBIDDEN_NODES = {
    "View",
    "CallMethodViaReflection",
    "TryReflect",
    "ScriptTransformation",
}


def query_frames(
    spark: SparkSession,
    sql: str,
    frames: Mapping[str, DataFrame],
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a query with the given DataFrames as tables, without leaving temporary views in the session.

    The SQL runs as a subquery, so commands such as ``DROP`` or ``INSERT`` are syntax errors. Queries that
    read any other table, view or path, or that call external code, are rejected. So are queries containing
    ``${``, which Spark would substitute from the environment or configuration before parsing.
    """
    query = sql.strip().removesuffix(";")
    args = dict(parameters or {})
    # Analyze the query with each DataFrame stubbed by a null row; the plan must then contain no data sources.
    _validate_no_external_access(
        spark.sql(
            _build_cte_query(
                {name: _build_null_row_sql(df) for name, df in frames.items()}, query
            ),
            args,
        )
    )
    if frames:
        query = query.replace("{", "{{").replace("}", "}}")
    return spark.sql(
        _build_cte_query({name: f"SELECT * FROM {{{name}}}" for name in frames}, query),
        args,
        **frames,
    )


def _build_cte_query(tables: Mapping[str, str], query: str) -> str:
    ctes = ", ".join(
        f"{require_identifier(name)} AS ({subquery})"
        for name, subquery in tables.items()
    )
    statement = (
        f"SELECT * FROM ({'WITH ' if tables else ''}{ctes} SELECT * FROM (\n{query}\n))"
    )
    if "${" in statement:
        raise ValueError(
            "a query may use only the tables it is given, and no ${variable}; pass values as parameters"
        )
    return statement


def _build_null_row_sql(df: DataFrame) -> str:
    null_columns = (
        f"CAST(NULL AS {column.dataType.simpleString()}) AS {quoted(column.name)}"
        for column in df.schema
    )
    return f"SELECT {', '.join(null_columns)}"


def _validate_no_external_access(df: DataFrame) -> None:
    def validate_node(node: dict[str, Any]) -> None:
        package, _, node_type = node.get("class", "").rpartition(".")
        is_source = node.get("num-children") == 0 and ".expressions" not in package
        if node_type in _FORBIDDEN_NODES or (
            is_source and node_type not in _ALLOWED_LEAF_NODES
        ):
            raise ValueError(
                f"a query may use only the tables it is given, and this one has a {node_type}"
            )

    json.loads(df._jdf.queryExecution().analyzed().toJSON(), object_hook=validate_node)
