"""Near-duplicate document clustering using MinHash LSH with star-graph candidate edges.

1. Documents with identical shingle sets are collapsed into one node, so exact duplicates are never paired.
2. Each node is assigned to one LSH bucket per signature band.
3. Each bucket's candidates form a star: the smallest set (the centre) is paired with every other member (a spoke).
   This gives at most one pair per node and band, regardless of bucket size. Pairs are verified on the full sets.
4. A star misses edges between spokes that are not similar to its centre. Buckets whose spokes still span
   multiple components are therefore searched again in bounded-size tiles, with additional stars centred on
   the members outside the largest component. Tiles emit only edges that merge components.
5. If those members don't fit in a tile (a hot bucket, e.g. pages sharing a template), tiling would compare all
   pairs. Members with too many unique shingles are pruned, and the remaining hot buckets are resolved
   together by an exact Jaccard join on their members' rarest shingles.

Any two similar sets that share a bucket end up in the same component; candidates are never capped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    inline,
    isnotnull,
    isnull,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from atrium.llm.arrays import sizes_to_offsets, sizes_to_run_ids, ranges
from atrium.llm.jaccard_join import JaccardConfig, jaccard_components
from atrium.llm.minhash import ShingleSets
from atrium.llm.tasks import (
    BLOCK_BYTES,
    ROW_KEY,
    Batches,
    block_bounds,
    blocks,
    with_row_key,
    map_batches,
    row_key,
)
from atrium.operators.components import connected_components
from atrium.operators.frames import union_all
from atrium.operators.joins import join_dimension
from atrium.scratch import materialize, materialize_steps, materialize_unless_scan

# Approximate shingle limit for each part of a tile: a chunk of the bucket's largest component, and its other members.
SHINGLES_PER_CHUNK = 100_000

_EDGE_SCHEMA = "a long, b long"


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Words are split on ASCII whitespace, with A-Z lower-cased. With 32 bands of 6 bins, the false negative
    rate is about 1 in 17,000 for pairs at Jaccard similarity 0.8, and 1 in 30 billion at 0.9.
    """

    shingle_words: int = 5
    min_jaccard: Fraction = Fraction(4, 5)
    bands: int = 32
    bins_per_band: int = 6

    def holds[Sizes: (np.ndarray, Column)](
        self, shared: Sizes, size: Sizes, other_size: Sizes
    ) -> Sizes:
        threshold = Fraction(self.min_jaccard).limit_denominator(10_000)
        return (
            shared * threshold.denominator
            >= (size + other_size - shared) * threshold.numerator
        )


def near_duplicate_groups(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id) and ``kept`` for each input row.

    A text shorter than the shingle length forms a single shingle. Null texts and texts without words have no
    shingles and match nothing. Rows with a duplicate ``doc_id`` are each compared on their own text.
    ``component_id`` is null only if all ids in the group are null. ``kept`` is true when it equals ``doc_id``.
    Reads only ``doc_id`` and ``text``. Texts are never truncated, and need about 30 times their size in memory.
    """
    groups = materialize_steps(
        docs.sparkSession, partial(_assign_duplicate_groups, docs, similarity), "groups"
    )
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    return groups.select(
        "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep exactly one unmodified row per :func:`near_duplicate_groups` group, choosing the smallest ``doc_id``.

    Documents without words are deduplicated only on ``doc_id`` and ``text``.
    """

    def get_canonical_keys() -> DataFrame:
        return (
            _assign_duplicate_groups(docs, similarity)
            .filter("leads")
            .select(*ROW_KEY)
            .distinct()
        )

    # Duplicate rows are reduced map-side before the shuffle, and the join reuses the resulting partitioning.
    deduped = with_row_key(docs).dropDuplicates(ROW_KEY)
    return deduped.join(
        materialize_steps(docs.sparkSession, get_canonical_keys, "leaders"), ROW_KEY
    ).select("row.*")


def _assign_duplicate_groups(docs: DataFrame, similarity: MinHashConfig) -> DataFrame:
    texts = docs.select(
        col("doc_id").cast("long"), *row_key(), col("text").cast("binary").alias("text")
    )
    texts = materialize_unless_scan(texts, "texts")
    schema = "doc_id long, id_key long, text_key long, n_shingles long, digest binary, buckets array<long>"
    signatures = materialize(
        map_batches(texts, partial(_compute_signatures, similarity), schema), "signed"
    )

    member = struct(col("doc_id").isNull().alias("is_null"), "doc_id", *ROW_KEY)
    sets = signatures.filter(col("n_shingles") > 0).groupBy("n_shingles", "digest")
    sets = sets.agg(F.min(member).alias("first"), first("buckets").alias("buckets"))
    # Node ids increase with set size, so a bucket's minimum node id identifies its smallest set.
    nodes = materialize(
        sets.orderBy("n_shingles", "digest").withColumn(
            "node", monotonically_increasing_id()
        )
    )

    labelled = nodes.join(_find_components(nodes, texts, similarity), "node", "left")
    labelled = materialize(
        labelled.select("digest", "first", _component_label()), "labelled"
    )
    canonical_docs = labelled.groupBy("label").agg(F.min("first").alias("leader"))
    lookup = materialize(
        join_dimension(labelled, canonical_docs, ["label"], ["digest"]).select(
            "digest", "leader"
        ),
        "led",
    )
    canonical = coalesce("leader", member)
    return join_dimension(
        signatures.drop("buckets"), lookup, ["digest"], ROW_KEY
    ).select(
        "doc_id",
        *ROW_KEY,
        "n_shingles",
        canonical["doc_id"].alias("component_id"),
        (canonical == member).alias("leads"),
    )


def _component_label() -> Column:
    return coalesce("component", "node").alias("label")


def _find_components(
    nodes: DataFrame, texts: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    spokes = _pair_with_bucket_centres(nodes)
    pairs = materialize(spokes.select("node", "centre").distinct(), "pairs")
    paired_texts = _get_node_texts(pairs, nodes, texts)
    components = materialize(
        connected_components(_verify_candidates(pairs, paired_texts, similarity)),
        "stars",
    )
    labelled = materialize(
        spokes.join(components, "node", "left").select(
            "bucket", "node", "n_shingles", _component_label()
        )
    )
    return connected_components(
        components.union(_find_missed_edges(labelled, paired_texts, similarity))
    )


def _pair_with_bucket_centres(nodes: DataFrame) -> DataFrame:
    """Pair each bucket member with the bucket's ``centre``, excluding self-pairs."""
    members = nodes.select("node", "n_shingles", explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("centre"), count("*").alias("n")
    )
    centres = materialize(buckets.filter(col("n") > 1).drop("n"), "centres")
    pairs = join_dimension(members, centres, ["bucket"], ["node"], "inner")
    return materialize(pairs.filter(col("node") != col("centre")), "spokes")


def _get_node_texts(pairs: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one text per paired node. Texts are smaller than their shingle sets, which are cheap to recompute."""
    paired_nodes = pairs.select(
        explode(array("node", "centre")).alias("node")
    ).distinct()
    row_keys = nodes.join(paired_nodes, "node").select(
        "node", "first.id_key", "first.text_key"
    )
    return materialize(
        texts.join(row_keys, ROW_KEY).select("node", "text").dropDuplicates(["node"]),
        "texts",
    )


def _verify_candidates(
    pairs: DataFrame, texts: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    centre_texts = texts.select(
        col("node").alias("centre"), col("text").alias("centre_text")
    )
    text_pairs = join_dimension(
        pairs, centre_texts, ["centre"], ["node"], "inner"
    ).join(texts, "node")
    return map_batches(
        text_pairs, partial(_verify_pair_batches, similarity), _EDGE_SCHEMA
    )


def _find_missed_edges(
    spokes: DataFrame, texts: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Return edges that connect similar spokes within each bucket."""
    mixed = _find_multi_label_buckets(spokes)
    is_hot = col("n_other") > 1
    edges = []
    if not mixed.filter(is_hot).isEmpty():
        spokes = _prune_candidates(spokes, mixed.filter(is_hot), texts, similarity)
        mixed = _find_multi_label_buckets(spokes)
        if not mixed.filter(is_hot).isEmpty():
            edges.append(
                _find_hot_bucket_edges(spokes, mixed.filter(is_hot), texts, similarity)
            )
    tiles = _tiles(spokes, mixed.filter(~is_hot)).join(texts, "node").groupBy("tile")
    members = tiles.agg(collect_list(struct("label", "text")).alias("members")).select(
        "members"
    )
    return union_all(
        [*edges, map_batches(members, partial(_search_tiles, similarity), _EDGE_SCHEMA)]
    )


def _find_hot_bucket_edges(
    spokes: DataFrame,
    hot_buckets: DataFrame,
    texts: DataFrame,
    similarity: MinHashConfig,
) -> DataFrame:
    """Run an exact Jaccard join on the members of all hot buckets, deduplicated across buckets."""
    members = (
        join_dimension(
            spokes, hot_buckets.select("bucket"), ["bucket"], ["node"], "inner"
        )
        .select("node")
        .distinct()
    )
    docs = texts.join(members, "node").withColumnRenamed("node", "doc_id")
    components = jaccard_components(
        docs, JaccardConfig(similarity.shingle_words, similarity.min_jaccard)
    )
    return components.selectExpr("doc_id AS a", "component_id AS b")


def _find_multi_label_buckets(spokes: DataFrame) -> DataFrame:
    """Return each multi-label bucket's largest component, chunk counts for it and the rest, and minimum set size."""
    label_stats = spokes.groupBy("bucket", "label").agg(
        F.sum("n_shingles").alias("size"), F.min("n_shingles").alias("smallest")
    )
    multi_label_buckets = (
        label_stats.groupBy("bucket")
        .agg(
            F.max(struct("size", "label"))["label"].alias("main_label"),
            ceil(F.max("size") / SHINGLES_PER_CHUNK).alias("n_main"),
            ceil((F.sum("size") - F.max("size")) / SHINGLES_PER_CHUNK).alias("n_other"),
            F.min("smallest").alias("smallest"),
        )
        .filter(col("n_other") > 0)
    )
    return materialize(multi_label_buckets, "mixed")


def _prune_candidates(
    spokes: DataFrame,
    hot_buckets: DataFrame,
    texts: DataFrame,
    similarity: MinHashConfig,
) -> DataFrame:
    """Drop hot-bucket spokes whose Jaccard upper bound against the bucket's smallest spoke is below the threshold."""
    joined = materialize(
        join_dimension(
            spokes, hot_buckets.select("bucket", "smallest"), ["bucket"], ["node"]
        ),
        "spokes",
    )
    hot_texts = texts.join(
        joined.filter(isnotnull("smallest")).select("node").distinct(), "node"
    )
    shingles = map_batches(
        hot_texts,
        partial(_count_block_shingles, similarity),
        "shingle long, node long, n long",
    )
    doc_frequencies = shingles.groupBy("shingle").agg(
        F.min("node").alias("node"), F.sum("n").alias("n")
    )
    unique_counts = (
        doc_frequencies.filter(col("n") == 1)
        .groupBy("node")
        .agg(count("*").alias("n_own"))
    )
    max_overlap = col("n_shingles") - zeroifnull("n_own")
    can_match = isnull("smallest") | similarity.holds(
        max_overlap, col("n_shingles"), col("smallest")
    )
    return materialize(
        joined.join(unique_counts, "node", "left")
        .filter(can_match)
        .select(spokes.columns),
        "spokes",
    )


def _tiles(spokes: DataFrame, mixed: DataFrame) -> DataFrame:
    """Return (tile, node, label) rows such that any two spokes in a bucket with different labels share a tile."""
    is_main = col("label") == col("main_label")
    n_main = col("n_main")
    chunks = when(is_main, array(pmod(xxhash64("node"), n_main))).otherwise(
        sequence(lit(0), n_main - 1)
    )
    chunked = join_dimension(spokes, mixed, ["bucket"], ["node"], "inner").withColumn(
        "chunk", explode(chunks)
    )
    tiles = chunked.groupBy("bucket", "chunk")
    tile_members = tiles.agg(
        sort_array(collect_list(struct("node", "label"))).alias("members")
    ).select("members")
    # Deduplicate tiles, since the same nodes often collide in several bands.
    unique_tiles = tile_members.distinct().withColumn(
        "tile", unhex(md5(to_json("members")))
    )
    return unique_tiles.select("tile", inline("members"))


def _compute_signatures(similarity: MinHashConfig, batches: Batches) -> Batches:
    for block in blocks(batches):
        sets = ShingleSets.of(block["text"], similarity.shingle_words)
        keys = sets.band_keys(similarity.bands, similarity.bins_per_band)
        yield pa.record_batch(
            {
                **{name: block[name] for name in ("doc_id", *ROW_KEY)},
                "n_shingles": sets.sizes,
                "digest": pa.array(
                    [xxh3_128_digest(hashes) for hashes in sets.each()], pa.binary()
                ),
                "buckets": pa.ListArray.from_arrays(
                    np.arange(len(keys) + 1) * similarity.bands, keys.ravel()
                ),
            }
        )


def _iter_shingle_sets(
    texts: pa.Array, similarity: MinHashConfig
) -> Iterator[np.ndarray]:
    for rows in block_bounds(texts, BLOCK_BYTES):
        yield from ShingleSets.of(texts[rows], similarity.shingle_words).each()


def _count_block_shingles(similarity: MinHashConfig, batches: Batches) -> Batches:
    """Yield each block's distinct shingles, with their document frequency and one node that contains each."""
    for block in blocks(batches):
        sets = ShingleSets.of(block["text"], similarity.shingle_words)
        shingles, first_indices, counts = np.unique(
            sets.hashes, return_index=True, return_counts=True
        )
        nodes = block["node"].take(sizes_to_run_ids(sets.sizes)[first_indices])
        yield pa.record_batch(
            {"shingle": shingles.view(np.int64), "node": nodes, "n": counts}
        )


def _verify_pair_batches(similarity: MinHashConfig, batches: Batches) -> Batches:
    for batch in batches:
        pairs = zip(
            _iter_shingle_sets(batch["text"], similarity),
            _iter_shingle_sets(batch["centre_text"], similarity),
            strict=True,
        )
        sizes = [
            (
                len(np.intersect1d(left, right, assume_unique=True)),
                len(left),
                len(right),
            )
            for left, right in pairs
        ]
        is_match = similarity.holds(*np.array(sizes, np.int64).reshape(-1, 3).T)
        yield pa.record_batch({"a": batch["node"], "b": batch["centre"]}).filter(
            is_match
        )


def _search_tiles(similarity: MinHashConfig, batches: Batches) -> Batches:
    for batch in batches:
        members = batch["members"].flatten()
        sets, labels = (
            _iter_shingle_sets(members.field("text"), similarity),
            members.field("label").to_numpy(),
        )
        edges = set()
        for tile_labels in np.split(
            labels, np.cumsum(batch["members"].value_lengths().to_numpy())
        )[:-1]:
            edges.update(
                _find_tile_edges(
                    [next(sets) for _ in tile_labels], tile_labels.copy(), similarity
                )
            )
        a, b = np.array(list(edges), np.int64).reshape(-1, 2).T
        yield pa.record_batch({"a": a, "b": b})


def _find_tile_edges(
    sets: list[np.ndarray], labels: np.ndarray, similarity: MinHashConfig
) -> Iterator[tuple[int, int]]:
    """Yield the edges of a spanning forest over the tile's labels that connects all similar sets."""
    sizes = np.array([len(hashes) for hashes in sets])
    _, shingles, doc_frequencies = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    # A shingle that occurs in only one set cannot be part of any intersection.
    is_shared = doc_frequencies[shingles] > 1
    shingles = shingles[is_shared]
    n_shared = np.bincount(sizes_to_run_ids(sizes)[is_shared], minlength=len(sets))
    offsets = sizes_to_offsets(n_shared)
    in_centre = np.zeros(len(doc_frequencies), np.int32)

    pending = similarity.holds(n_shared, sizes, n_shared) & (n_shared > 0)
    _, groups, group_sizes = np.unique(labels, return_inverse=True, return_counts=True)
    for centre in np.argsort(group_sizes[groups], kind="stable"):
        if not pending[centre]:
            continue
        pending[centre] = False
        max_overlap = np.minimum(n_shared, n_shared[centre])
        spokes = np.flatnonzero(
            pending
            & (labels != labels[centre])
            & similarity.holds(max_overlap, sizes, sizes[centre])
        )
        if not len(spokes):
            continue
        centre_shingles = shingles[offsets[centre] : offsets[centre + 1]]
        in_centre[centre_shingles] = 1
        hits = in_centre[shingles[ranges(offsets[spokes], n_shared[spokes])]]
        in_centre[centre_shingles] = 0
        overlap = np.add.reduceat(hits, sizes_to_offsets(n_shared[spokes])[:-1])
        matched_labels = np.unique(
            labels[spokes[similarity.holds(overlap, sizes[spokes], sizes[centre])]]
        )
        yield from ((int(label), int(labels[centre])) for label in matched_labels)
        labels[np.isin(labels, matched_labels)] = labels[centre]
