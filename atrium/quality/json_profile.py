"""Profile JSON field paths and types at any depth to detect schema drift in service responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    lit,
    when,
)

from atrium.functions.json_values import json_type, with_parsed_json
from atrium.operators.frames import union_all
from atrium.scratch import materialize


def explode_json_fields(
    df: DataFrame, json_col: str, keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per JSON value, with its ``path`` (e.g. ``$.items[].id``), type (``kind``) and ``keep_cols``.

    Input that is not a single JSON object yields a ``malformed`` row at ``$``. Each document is parsed once,
    then flattened one level at a time, with only objects and arrays passed to the next level.
    """
    value, kind = col("value"), col("kind")
    level = with_parsed_json(df, col(json_col)).select(
        *keep_cols, lit("$").alias("path"), col("document").alias("value")
    )
    levels = []
    while True:
        typed = level.withColumn("kind", coalesce(json_type(value), lit("malformed")))
        observation = Observation()
        nested = typed.select(
            *keep_cols,
            "path",
            kind,
            when(kind.isin("object", "list"), value).alias("nested"),
        )
        levels.append(
            materialize(
                nested.observe(observation, count("nested").alias("n")), "fields"
            )
        )
        if not observation.get["n"]:
            return union_all(level_df.drop("nested") for level_df in levels)
        children = levels[-1].lateralJoin(
            df.sparkSession.tvf.variant_explode(col("nested").outer())
        )
        path_segment = when(kind == "list", "[]").otherwise(concat(lit("."), "key"))
        level = children.select(
            *keep_cols, concat("path", path_segment).alias("path"), value
        )


def profile_fields(responses: DataFrame) -> DataFrame:
    """Count values and responses per endpoint, path and JSON type, with the first and last run they appeared in."""
    fields = explode_json_fields(
        responses, "body_json", ["endpoint", "response_id", "run_at"]
    )
    return fields.groupBy("endpoint", "path", "kind").agg(
        count("*").alias("n_values"),
        count_distinct("response_id").alias("n_responses"),
        F.min("run_at").alias("first_run"),
        F.max("run_at").alias("last_run"),
    )
