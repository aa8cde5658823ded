"""Window computations over groups that are too large for one task.

A regular window sorts each group in a single task. These operators split a group into ordered slices,
process each slice independently, and exchange only one or two rows per slice to resolve the boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
)

from atrium.scratch import materialize


def with_lead(
    df: DataFrame,
    name: str,
    value: Column,
    group_by: Sequence[str],
    order_by: Sequence[str],
    slice_no: Column,
) -> DataFrame:
    """Add column ``name`` with the ``lead`` of ``value``, which must be non-null. A group's last row gets null.

    ``order_by`` must be unique within a group, and ``slice_no`` must be non-null and non-decreasing in that order.
    """
    slice_window = Window.partitionBy(*group_by, "_slice").orderBy(*order_by)
    is_interior = (
        lag("_slice").over(slice_window).isNotNull()
        & lead("_slice").over(slice_window).isNotNull()
    )
    sliced = df.withColumn("_slice", slice_no).withColumns(
        {
            name: lead(value).over(slice_window),
            "_inner_of": when(is_interior, col("_slice")),
        }
    )
    # The first and last rows of a group's slices share one window partition; interior rows already have their lead.
    boundary_window = Window.partitionBy(*group_by, "_inner_of").orderBy(*order_by)
    result = sliced.withColumn(
        name, coalesce(col(name), lead(value).over(boundary_window))
    )
    return result.drop("_slice", "_inner_of")


def with_position(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    weight: Column | int = 1,
) -> DataFrame:
    """Add ``n_before``, the cumulative weight of the group's preceding rows, and ``n_in_group``, its total weight.

    Row numbers, ranks and exact quantiles can be derived from these. ``order_by`` must be unique within a
    group; null group values form their own group. The slices are range partitions of roughly equal size.
    Spark samples to find their bounds, so they are materialized before counting to keep them stable.
    """
    range_partitioned = df.repartitionByRange(*group_by, *order_by).withColumns(
        {
            "_slice": struct(*group_by, spark_partition_id().alias("_no")),
            "_weight": lit(weight),
        }
    )
    sliced = materialize(range_partitioned, "slices")

    group_window = Window.partitionBy(*(col("_slice")[name] for name in group_by))
    offsets = (
        sliced.groupBy("_slice")
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            "_slice",
            (
                F.sum("_weight").over(group_window.orderBy("_slice._no"))
                - col("_weight")
            ).alias("_offset"),
            F.sum("_weight").over(group_window).alias("n_in_group"),
        )
    )
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    n_before = col("_offset") + F.sum("_weight").over(running_window) - col("_weight")
    return sliced.join(offsets, "_slice").select(
        *df.columns, n_before.alias("n_before"), "n_in_group"
    )
