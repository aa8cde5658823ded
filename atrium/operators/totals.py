"""Aggregations for run reports: grouped counts with a grand total, and unpivoted metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from atrium.operators.frames import quoted


def with_grand_total(df: DataFrame, group_by: str, **counts: Column) -> DataFrame:
    """Compute counts per non-null ``group_by`` value and overall in one pass; the total row has a null ``group_by``.

    Unlike a plain ROLLUP, this returns a total row of zeros for empty input.
    """
    rolled_up = df.rollup(group_by).agg(
        *(count.alias(name) for name, count in counts.items())
    )
    padded = rolled_up.unionByName(
        df.sparkSession.range(1, numPartitions=1).select(), allowMissingColumns=True
    )
    return padded.groupBy(group_by).agg(
        *(coalesce(F.max(name), lit(0)).alias(name) for name in counts)
    )


def unpivot_metrics(metrics: DataFrame) -> DataFrame:
    """Unpivot a single-row DataFrame into ``metric`` and ``metric_value`` rows, casting values to strings."""
    string_metrics = metrics.select(
        *(col(quoted(name)).cast("string") for name in metrics.columns)
    )
    return string_metrics.unpivot([], None, "metric", "metric_value")


def count_outcomes(
    inputs: DataFrame, input_at: Column, outcome: Column, weight: Column | int = 1
) -> DataFrame:
    """Count inputs by outcome and ``input_at``, which should be a run or day to keep the result small."""
    grouped = inputs.groupBy(input_at.alias("input_at"), outcome.alias("outcome"))
    return grouped.agg(F.sum(lit(weight)).alias("n_inputs")).filter(
        col("n_inputs") != 0
    )
