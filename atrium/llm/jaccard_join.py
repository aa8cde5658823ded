"""Exact Jaccard self-join of word n-gram sets, using a grouped prefix join (Bouros, Ge and Mamoulis, 2012).

With shingles sorted by ascending frequency, two similar sets must share at least one of their first few
shingles (their *prefixes*). A shingle unique to one document is in no intersection and only adds to its set size.

1. Documents with the same size and the same shared shingles form a *class*: exact duplicates, and also
   duplicates that differ only by a unique date or serial number. Pairs within a class are never enumerated.
2. Classes with the same size and prefix form a *group*, which is indexed and filtered once.
3. Groups are partitioned into chunks of bounded size, with similar prefixes co-located. A join on the
   prefix shingles finds the candidate chunks for each group. Each pair of chunks is compared in a *tile*,
   and only the relevant groups are shuffled to it.
4. A tile applies prefix, length and position filters to its group pairs, expands the remaining pairs to
   their classes, and verifies those against the full sets.

When computing components, a tile emits one row per class instead of one per link, and a large cluster of near
duplicates skips comparison if a bound proves it is a clique. Nothing is capped or sampled. Pairs that no filter
or bound resolves, such as many texts all close to the threshold, are verified individually across many tiles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode,
    when,
    xxhash64,
    zeroifnull,
)

from atrium.llm.arrays import (
    sizes_to_offsets,
    sizes_to_run_ids,
    ranges,
    run_start_mask,
    runs,
)
from atrium.llm.cliques import NO_CLIQUE, with_cliques
from atrium.llm.shared_shingles import find_shared_shingles
from atrium.llm.tasks import map_groups, hint_shuffle_hash
from atrium.operators.components import connected_components
from atrium.operators.joins import join_dimension
from atrium.operators.ordered import with_position
from atrium.scratch import materialize, materialize_steps

SHINGLES_PER_CHUNK = 1 << 20
# Extra weight per class, in shingles, so that the chunk size bounds a tile's pair count as well as its bytes.
_CLASS_OVERHEAD = 512
_CELLS_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class JaccardConfig:
    """Shingle length and threshold for linking texts. Words are split on ASCII whitespace, with A-Z lowercased."""

    shingle_words: int = 5
    min_jaccard: Fraction = Fraction(4, 5)

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "min_jaccard", Fraction(self.min_jaccard).limit_denominator(1_000_000)
        )
        if self.shingle_words < 1 or not 0 < self.min_jaccard <= 1:
            raise ValueError(
                "shingle_words must be positive, and min_jaccard above 0 and at most 1"
            )

    def largest_partner[Sizes: (np.ndarray, Column)](
        self, n_common: Sizes, size: Sizes
    ) -> Sizes:
        """Return the largest set size that matches a set of ``size``, given ``n_common`` shingles in common."""
        threshold = self.min_jaccard
        return (
            _int_divide(
                n_common * (threshold.numerator + threshold.denominator),
                threshold.numerator,
            )
            - size
        )

    def prefix_length[Sizes: (np.ndarray, Column)](
        self, n_shared: Sizes, size: Sizes
    ) -> Sizes:
        """Return the prefix length in shared shingles, such that the suffix alone cannot reach the threshold."""
        return n_shared - _int_divide(
            size * self.min_jaccard.numerator - 1, self.min_jaccard.denominator
        )


def jaccard_components(
    docs: DataFrame, overlap: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest reachable id) and ``n_links`` per input row.

    A text shorter than the shingle length yields a single shingle. A null text or one without words yields none
    and has no links. Duplicate rows are linked to each other, and each row is compared on its own text even if
    its ``doc_id`` is duplicated. ``component_id`` is null only if every ``doc_id`` in the component is. Other
    columns are not read. Shingles are compared by 64-bit hash, and a text needs about 30 times its size in memory.
    """
    return materialize_steps(
        docs.sparkSession, lambda: JaccardJoin(docs, overlap).components(), "components"
    )


class JaccardJoin:
    """Jaccard similarity self-join over documents. See :func:`jaccard_components` for edge cases."""

    def __init__(self, docs: DataFrame, overlap: JaccardConfig = JaccardConfig()):
        self._overlap = overlap
        self._rows = find_shared_shingles(
            docs, overlap.shingle_words, overlap.min_jaccard
        )
        self._classes = materialize_steps(
            docs.sparkSession, self._classes_in_chunks, "classes"
        )

    def members(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``class_id`` (null if no link is possible) per input row."""
        return self._with_class(self._classes.select("digest", "class_id")).select(
            "doc_id", "n_shingles", "class_id"
        )

    def pairs(self) -> DataFrame:
        """Return ``class_a`` <= ``class_b`` and their ``jaccard``. Any two distinct rows, one from each, are linked."""
        classes = self._classes.withColumn("clique", lit(NO_CLIQUE))
        inter_class = self._verified(
            classes,
            _build_pair_rows,
            "class_a long, class_b long, n_common long, n_either long",
        )
        intra_class = self._classes.filter(self._is_linked_within()).selectExpr(
            "class_id", "class_id", "n_shared", "2 * size - n_shared"
        )
        return inter_class.union(intra_class).selectExpr(
            "class_a", "class_b", "n_common / n_either AS jaccard"
        )

    def components(self) -> DataFrame:
        """Compute the connected components, as described in :func:`jaccard_components`."""
        verified = self._verified(
            self._classes,
            _build_spanning_rows,
            "class_id long, root long, n_links long",
        )
        edges = materialize(verified.union(self._links_in_cliques()), "links")
        labels = connected_components(edges.select("class_id", "root")).toDF(
            "class_id", "label"
        )
        n_intra_class = when(self._is_linked_within(), col("n_rows") - 1).otherwise(0)
        link_counts = (
            self._classes.join(labels, "class_id", "left")
            .join(
                edges.groupBy("class_id").agg(F.sum("n_links").alias("n_links")),
                "class_id",
                "left",
            )
            .withColumns(
                {
                    "label": coalesce("label", "class_id"),
                    "n_links": zeroifnull("n_links") + n_intra_class,
                }
            )
        )
        linked = materialize(
            link_counts.filter(col("n_links") > 0).select(
                "digest", "first_id", "label", "n_links"
            )
        )
        min_doc_ids = materialize(
            linked.groupBy("label").agg(F.min("first_id").alias("leader")), "leaders"
        )
        class_components = materialize(
            join_dimension(linked, min_doc_ids, ["label"], ["digest"]), "led"
        )
        component_id = coalesce("leader", "doc_id")
        n_links = zeroifnull("n_links")
        return self._with_class(class_components).select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            n_links.alias("n_links"),
        )

    def _links_in_cliques(self) -> DataFrame:
        """Return the rows :func:`_build_spanning_rows` would produce for the class pairs within each clique."""
        members = self._classes.filter(col("clique") != NO_CLIQUE).select(
            "clique", "class_id", "n_rows"
        )
        cliques = members.groupBy("clique").agg(
            F.min("class_id").alias("root"), F.sum("n_rows").alias("total")
        )
        joined = join_dimension(
            members, materialize(cliques, "cliques"), ["clique"], ["class_id"]
        )
        return joined.selectExpr("class_id", "root", "total - n_rows")

    def _with_class(self, class_attrs: DataFrame) -> DataFrame:
        return join_dimension(
            self._rows.selectExpr("doc_id", "size AS n_shingles", "digest"),
            class_attrs,
            ["digest"],
            ["doc_id"],
        )

    def _is_linked_within(self) -> Column:
        size = col("size")
        return (col("n_rows") > 1) & (
            size <= self._overlap.largest_partner(col("n_shared"), size)
        )

    def _classes_in_chunks(self) -> DataFrame:
        candidates = self._rows.filter(isnotnull("digest"))
        counts = candidates.groupBy("digest").agg(
            count("*").alias("n_rows"), F.min("doc_id").alias("first_id")
        )
        sets = materialize(
            candidates.filter(isnotnull("shared"))
            .drop("doc_id")
            .dropDuplicates(["digest"]),
            "classes",
        )
        prefix = self._prefix()
        # Anchor on the suffix: the shingles that distinguish near duplicates are rare, so they fall in the prefix.
        anchor = array_min(F.slice("shared", F.size(prefix) + 1, F.size("shared")))
        anchored = sets.withColumn(
            "n_shared", F.size("shared").cast("long")
        ).withColumn("anchor", anchor)
        metadata = with_cliques(anchored, self._overlap.min_jaccard).select(
            *("digest", "size", "n_shared", "centre", "clique"),
            # Similar prefixes are likely to have the same minimum hash (MinHash).
            array_min(prefix).alias("family"),
            xxhash64("clique", "size", prefix).alias("group"),
        )
        sort_keys = ["centre", "clique", "family", "size", "group", "digest"]
        positioned = with_position(
            materialize(metadata, "classes"),
            [],
            sort_keys,
            col("n_shared") + _CLASS_OVERHEAD,
        )
        chunked = positioned.withColumn(
            "chunk", _int_divide(col("n_before"), SHINGLES_PER_CHUNK)
        )
        numbered = chunked.withColumnRenamed("n_before", "class_id").drop(
            "n_in_group", "centre"
        )
        return sets.select("digest", "shared").join(
            hint_shuffle_hash(numbered.join(counts, "digest")), "digest"
        )

    def _prefix(self) -> Column:
        return F.slice(
            "shared",
            1,
            self._overlap.prefix_length(col("n_shared"), col("size")).cast("int"),
        )

    def _meetings(self, classes: DataFrame) -> DataFrame:
        """Return (chunk, group, other) rows, where chunk ``other`` (possibly the group's own) may contain a match."""
        groups = classes.groupBy(
            "chunk",
            "clique",
            "group",
            "size",
            "n_shared",
            self._prefix().alias("prefix"),
        ).count()
        entries = materialize(groups, "groups").select(
            "*", posexplode("prefix").alias("place", "shingle")
        )
        max_match_size = self._overlap.largest_partner(
            col("n_shared") - col("place"), col("size")
        )
        index = entries.select(
            "shingle",
            "chunk",
            "clique",
            "group",
            "count",
            "size",
            max_match_size.alias("reach"),
        )
        by_chunk = index.groupBy(
            "shingle", col("chunk").alias("other"), col("clique").alias("other_clique")
        ).agg(
            F.sum("count").alias("n_classes"),
            F.min("size").alias("smallest"),
            F.max("reach").alias("furthest"),
        )
        # Including the clique in the join key avoids joining its members to chunks that hold only the same clique.
        cliques = (
            index.filter(col("clique") != NO_CLIQUE)
            .select("shingle", "clique")
            .distinct()
        )
        cross_clique = by_chunk.join(cliques, "shingle").filter(
            col("clique") != col("other_clique")
        )
        candidate_chunks = by_chunk.withColumn("clique", lit(NO_CLIQUE)).unionByName(
            cross_clique
        )

        could_link = (col("smallest") <= col("reach")) & (
            col("size") <= col("furthest")
        )
        is_self = (col("other") == col("chunk")) & (
            col("other_clique") == col("clique")
        )
        joined = join_dimension(
            index, candidate_chunks, ["shingle", "clique"], ["chunk", "group"], "inner"
        )
        return (
            joined.filter(could_link & (~is_self | (col("n_classes") > 1)))
            .select("chunk", "group", "other")
            .distinct()
        )

    def _verified(
        self, classes: DataFrame, build_rows: Callable[[_Tile], pa.Table], schema: str
    ) -> DataFrame:
        candidate_chunks = materialize_steps(
            classes.sparkSession, partial(self._meetings, classes), "meetings"
        )
        tile = concat_ws("-", least("chunk", "other"), greatest("chunk", "other"))
        tile_inputs = classes.drop("digest", "first_id").join(
            hint_shuffle_hash(candidate_chunks), ["chunk", "group"]
        )
        return map_groups(
            tile_inputs.withColumn("tile", tile),
            "tile",
            partial(_search_tile, self._overlap, build_rows),
            schema,
        )


class _Tile:
    """The classes of one or two chunks. ``links`` holds the row indices and intersection size of each linked pair."""

    def __init__(self, classes: pa.Table, overlap: JaccardConfig):
        classes = classes.sort_by("class_id")
        self._overlap = overlap
        (
            self.ids,
            self.sizes,
            self.n_rows,
            self._n_shared,
            self._families,
            chunks,
            other_chunks,
            groups,
            cliques,
        ) = (
            classes[name].to_numpy()
            for name in (
                "class_id",
                "size",
                "n_rows",
                "n_shared",
                "family",
                "chunk",
                "other",
                "group",
                "clique",
            )
        )
        self._offsets = sizes_to_offsets(self._n_shared)
        encoded = classes["shared"].combine_chunks().flatten().dictionary_encode()
        self._shingles = encoded.indices.to_numpy()
        self._n_shingles = len(encoded.dictionary)

        left = np.flatnonzero(chunks <= other_chunks)
        right = np.flatnonzero(chunks >= other_chunks)
        left_starts = run_start_mask(groups[left])
        right_starts = run_start_mask(groups[right])
        group_pairs = self._filter_groups(left[left_starts], right[right_starts])
        candidates = group_pairs[np.cumsum(left_starts) - 1][
            :, np.cumsum(right_starts) - 1
        ] & (left[:, None] < right)
        candidates &= (cliques[left, None] != cliques[right]) | (
            cliques[right] == NO_CLIQUE
        )
        self.links = np.hstack(
            [np.empty((3, 0), np.int32), *self._verify(left, right, candidates)]
        )

    def _filter_groups(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the group pairs that pass the prefix and position filters, given one class per group."""
        passed = np.zeros((len(left), len(right)), bool)
        stride = self._n_shingles + 2
        left_keys, rows, left_bounds = self._index(
            left, stride, before_first=stride - 2
        )
        right_keys, columns, right_bounds = self._index(
            right, stride, before_first=stride - 1
        )
        # Skip entries with the same preceding shingle: they were already compared on it, under a looser bound.
        starts = np.searchsorted(
            right_keys, np.append(left_keys - left_keys % stride, left_keys + 1)
        )
        counts = (
            np.searchsorted(
                right_keys,
                np.append(left_keys, left_keys - left_keys % stride + stride),
            )
            - starts
        )
        for batch in runs(sizes_to_offsets(counts)[:-1] // (_CELLS_PER_BATCH // 4)):
            left_idx = np.repeat(batch % len(left_keys), counts[batch])
            right_idx = ranges(starts[batch], counts[batch])
            row, column = rows[left_idx], columns[right_idx]
            in_bounds = (self.sizes[right][column] <= left_bounds[left_idx]) & (
                self.sizes[left][row] <= right_bounds[right_idx]
            )
            passed[row[in_bounds], column[in_bounds]] = True
        return passed

    def _index(
        self, classes: np.ndarray, stride: int, before_first: int
    ) -> tuple[np.ndarray, ...]:
        """Build the prefix index of (key, class index, maximum match size), sorted by shingle and preceding shingle."""
        sizes = self.sizes[classes]
        n_shared = self._n_shared[classes]
        lengths = self._overlap.prefix_length(n_shared, sizes)
        class_idx = sizes_to_run_ids(lengths)
        position = ranges(0, lengths)
        shingles = self._shingles[self._offsets[classes][class_idx] + position].astype(
            np.int64
        )
        keys = shingles * stride + np.where(
            position > 0, np.roll(shingles, 1), before_first
        )
        order = np.argsort(keys)
        return (
            keys[order],
            class_idx[order],
            self._overlap.largest_partner(
                n_shared[class_idx] - position, sizes[class_idx]
            )[order],
        )

    def _verify(
        self, left: np.ndarray, right: np.ndarray, candidates: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the candidate pairs that meet the threshold, batched by family since each has few distinct shingles."""
        pending = np.flatnonzero(candidates.any(axis=1))
        for rows in (pending[run] for run in runs(self._families[left[pending]])):
            columns = np.flatnonzero(candidates[rows].any(axis=0))
            left_batch = left[rows]
            right_batch = right[columns]
            n_common = self._intersections(left_batch, right_batch)
            linked = self.sizes[right_batch] <= self._overlap.largest_partner(
                n_common, self.sizes[left_batch, None]
            )
            row, column = np.nonzero(linked & candidates[rows][:, columns])
            yield np.stack(
                [left_batch[row], right_batch[column], n_common[row, column]],
                dtype=np.int32,
            )

    def _intersections(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute pairwise intersection sizes between two sets of classes by multiplying indicator matrices."""
        left_shingles, right_shingles = (
            self._shingles[ranges(self._offsets[side], self._n_shared[side])]
            for side in (left, right)
        )
        in_both = np.intersect1d(left_shingles, right_shingles)
        n_common = np.zeros((len(left), len(right)), np.int64)
        width = _CELLS_PER_BATCH // max(len(left), len(right))

        def build_matrix(
            side: np.ndarray, shingles: np.ndarray, columns: np.ndarray
        ) -> np.ndarray:
            matrix = np.zeros((len(side), len(columns)), np.float32)
            positions = np.searchsorted(columns, shingles)
            present = columns.take(positions, mode="clip") == shingles
            matrix[
                sizes_to_run_ids(self._n_shared[side])[present], positions[present]
            ] = 1
            return matrix

        for columns in (
            in_both[start : start + width] for start in range(0, len(in_both), width)
        ):
            n_common += (
                build_matrix(left, left_shingles, columns)
                @ build_matrix(right, right_shingles, columns).T
            ).astype(np.int64)
        return n_common


def _search_tile(
    overlap: JaccardConfig, build_rows: Callable[[_Tile], pa.Table], classes: pa.Table
) -> pa.Table:
    return build_rows(_Tile(classes, overlap))


def _build_pair_rows(tile: _Tile) -> pa.Table:
    a, b, n_common = tile.links.astype(np.int64)
    n_union = tile.sizes[a] + tile.sizes[b] - n_common
    return pa.table(
        {
            "class_a": tile.ids[a],
            "class_b": tile.ids[b],
            "n_common": n_common,
            "n_either": n_union,
        }
    )


def _build_spanning_rows(tile: _Tile) -> pa.Table:
    """Return each linked class with its root (the smallest class reachable in the tile) and its linked row count."""
    a, b, _ = tile.links
    n_links = np.bincount(a, tile.n_rows[b], len(tile.ids)) + np.bincount(
        b, tile.n_rows[a], len(tile.ids)
    )
    roots = np.arange(len(tile.ids), dtype=np.int32)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        unmerged = roots[a] != roots[b]
        a, b = roots[a[unmerged]], roots[b[unmerged]]
    rows = pa.table(
        {
            "class_id": tile.ids,
            "root": tile.ids[roots],
            "n_links": n_links.astype(np.int64),
        }
    )
    return rows.filter(n_links > 0)


def _int_divide[Numbers: (np.ndarray, Column)](
    dividend: Numbers, divisor: int
) -> Numbers:
    return (
        call_function("div", dividend, lit(divisor))
        if isinstance(dividend, Column)
        else dividend // divisor
    )
