"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

The number of steps grows with the logarithm of the longest chain, the number of edges never grows,
and no step collects a node's neighbours or a whole component into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from atrium.operators.joins import join_dimension
from atrium.scratch import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node in its connected component.

    ``links`` has two columns of the same orderable type. The result has the columns ``node`` and
    ``component``; nodes that have only self-loops are omitted.
    """
    left, right = (col(name) for name in links.columns)
    oriented = links.filter(left != right).select(
        greatest(left, right).alias("high"), least(left, right).alias("low")
    )
    edges = materialize(oriented.distinct(), "edges")
    while not _is_star_forest(edges):
        for step in (_large_star, _small_star):
            edges = materialize(step(edges), "edges")
    members = edges.select(col("high").alias("node"), col("low").alias("component"))
    return members.union(edges.select("low", "low").distinct())


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("high", "low")
    joined = join_dimension(edges, min_neighbours, ["low"], spread_by=["high"])
    return joined.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's other smaller neighbours to its smallest neighbour."""
    joined = join_dimension(
        edges, _smallest_neighbours(edges), ["high"], spread_by=["low"], how="inner"
    )
    node = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return joined.select(node.alias("high"), col("smallest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check convergence: every node with a smaller neighbour has no other edge, so that neighbour is its label."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    not_converged = (F.max("is_high") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
