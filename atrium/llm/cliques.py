"""Find large clusters of near-duplicates that are provably similar without pairwise comparison.

If two sets contain ``a`` and ``b`` of the ``c`` shingles of a *centre*, they share at least ``a + b - c``.
This lower bound splits into one term per set, so a single comparison with the centre determines whether a set
is close enough to be similar to every other set that passes the same check. Those sets form a *clique*.

The choice of centre affects clique size but not correctness. Sets are grouped by an *anchor*, a MinHash,
and a large cluster's centre consists of the shingles present in a majority of its sets.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    lit,
    size,
    sort_array,
    when,
)

from atrium.operators.joins import join_dimension
from atrium.operators.latest import last_per_key
from atrium.scratch import materialize

NO_CLIQUE = 0
# Below this cluster size, pairwise comparison is faster than computing a centre.
SMALLEST_FAMILY = 256
# A near-duplicate missing its cluster's anchor uses the next smallest hash, so several anchors map to each centre.
_ANCHORS_PER_CENTRE = 16


def with_cliques(shingle_sets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Add the nearest ``centre``, if there is one, and the ``clique``, which is that centre or ``NO_CLIQUE``.

    ``shingle_sets`` must have a unique ``digest``, the ``size``, the ``shared`` shingles, and one of them as ``anchor``.
    """
    clusters = shingle_sets.groupBy("anchor").agg(count("*").alias("n_sets")).dropna()
    large_clusters = materialize(
        clusters.filter(col("n_sets") >= SMALLEST_FAMILY), "families"
    )
    if large_clusters.isEmpty():
        return shingle_sets.withColumns(
            {"centre": lit(None).cast("long"), "clique": lit(NO_CLIQUE).cast("long")}
        )

    joined = join_dimension(
        shingle_sets,
        materialize(_select_centres(shingle_sets, large_clusters), "centres"),
        ["anchor"],
        ["digest"],
    )
    overlap_term = 2 * size(array_intersect("shared", "common")).cast("long") - size(
        "common"
    )
    numerator, denominator = min_jaccard.as_integer_ratio()
    is_close = isnotnull("centre") & (
        overlap_term * (numerator + denominator) >= 2 * numerator * col("size")
    )
    return joined.withColumn(
        "clique", when(is_close, col("centre")).otherwise(NO_CLIQUE)
    ).drop("common")


def _select_centres(shingle_sets: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the ``centre`` and ``common`` shingles of the largest matching cluster for each anchor."""
    members = join_dimension(shingle_sets, clusters, ["anchor"], ["digest"], "inner")
    shingle_counts = (
        members.withColumn("shingle", explode("shared"))
        .groupBy("anchor", "n_sets", "shingle")
        .count()
    )
    majority_shingles = shingle_counts.filter(2 * col("count") > col("n_sets")).groupBy(
        "n_sets", col("anchor").alias("centre")
    )
    centres = majority_shingles.agg(sort_array(collect_list("shingle")).alias("common"))
    candidates = centres.withColumn(
        "anchor", explode(F.slice("common", 1, _ANCHORS_PER_CENTRE))
    )
    return last_per_key(candidates, ["anchor"], ["n_sets", "centre"]).drop("n_sets")
