"""Detect benchmark contamination in training documents using SimHash over item-sized sliding windows.

Texts are compared as sequences of word shingles, after normalizing case, punctuation and Unicode variants.

1. Compute a 64-bit SimHash for each sliding window of a document, with a stride of one word. Window sizes
   grow geometrically by about 25%. Each item is assigned the largest size that fits in it, and is
   indexed by several windows of that size, which together cover the whole item.
2. Split fingerprints into four blocks. Two fingerprints within Hamming distance ``radius`` differ by at most
   a quarter of that in some block, so probing each block finds every such pair (multi-index
   hashing; Norouzi, Punjani and Fleet, 2012). An exact copy has distance 0 and is always found.
   The radius is derived from the similarity threshold and the target recall at that threshold.
3. Verify each candidate passage (item-length, truncated at text boundaries) by weighted Jaccard similarity.
   A shingle found in ``n`` distinct items has weight ``1 / (1 + ln n)``, which down-weights shared instructions.

The index is broadcast and documents are never shuffled.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    collect_set,
    concat,
    explode,
    floor,
    isnotnull,
    make_valid_utf8,
    sort_array,
    struct,
    when,
)

from atrium.llm.arrays import sizes_to_offsets, ranges
from atrium.llm.tasks import (
    Batches,
    blocks,
    map_batches,
    hint_shuffle_hash,
    make_text_udf,
)
from atrium.llm.words import unicode_words
from atrium.operators.ordered import with_position
from atrium.scratch import materialize
from atrium.shipping import ship_package

# Larger benchmarks are searched in multiple passes. Each index may exceed this limit by at most one item.
SHINGLES_PER_INDEX = 500_000
# Number of Hamming table entries that use as much memory as one shingle and its weight.
_ENTRIES_PER_SHINGLE = 25
_BITS, _BLOCKS = 64, 4
# Limited by the 16-bit SimHash vote counters. Longer items are covered by additional windows.
_LARGEST_WINDOW = 16_383
_PREFILTER_SLOTS = 1 << 23
_WINDOWS_PER_BATCH = 4096

_MATCHES_SCHEMA = (
    "array<struct<item_id: long, first_word: long, n_words: long, similarity: double>>"
)
_MATCH_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "first_word": pa.int64(),
        "n_words": pa.int64(),
        "similarity": pa.float64(),
    }
)


@dataclass(frozen=True)
class MatchConfig:
    """Fuzzy matching settings. The defaults use word bigrams and tolerate one replaced word in twenty.

    ``recall`` is the per-window probability that a copy at exactly ``min_similarity`` falls within the radius.
    Each additional window of an item is another chance to detect the copy.
    """

    shingle_words: int = 2
    min_similarity: float = 0.8
    recall: float = 0.94
    windows_per_item: int = 3

    def __post_init__(self) -> None:
        if not (
            0 < self.min_similarity <= 1
            and 0 <= self.recall < 1
            and self.windows_per_item >= 2
        ):
            raise ValueError(
                "min_similarity and recall must lie between 0 and 1, and an item needs two windows"
            )

    @property
    def radius(self) -> int:
        """The Hamming radius needed to reach ``recall``.

        The probability that a bit differs is proportional to the angle between the two sets (Charikar, 2002).
        """
        p = math.acos(2 * self.min_similarity / (1 + self.min_similarity)) / math.pi
        cdf = accumulate(
            math.comb(_BITS, bits) * p**bits * (1 - p) ** (_BITS - bits)
            for bits in range(_BITS)
        )
        return sum(probability < self.recall for probability in cdf)


def with_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add a ``matches`` column with the best passage for each ``benchmark`` item (item_id, text) found in ``text``.

    Each match contains the ``item_id``, the passage's ``first_word`` (zero-based; earliest on ties) and
    ``n_words``, and the ``similarity``. Texts and items that are null or have no words never match, and items
    shorter than a shingle require an exact match. Items are deduplicated; ``item_id`` may be null.
    No other column is read, all rows are preserved, and an existing ``matches`` column is replaced. Texts are
    never truncated, and searching one takes roughly 50 times its size in memory.
    """
    rows = docs.drop("matches").select(
        struct("*").alias("row"), array().cast(_MATCHES_SCHEMA).alias("matches")
    )
    for pass_idx, index in enumerate(_build_indexes(benchmark, config)):
        if pass_idx:
            rows = materialize(rows, "searched")
        rows = rows.withColumn("matches", concat("matches", _find_matches(rows, index)))
    return rows.select("row.*", sort_array("matches").alias("matches"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows for which :func:`with_benchmark_matches` finds a match, leaving the rest unchanged."""
    annotated_df = with_benchmark_matches(
        docs.select("text", struct("*").alias("doc")), benchmark, config
    )
    return annotated_df.filter(F.size("matches") == 0).select("doc.*")


def drop_residual_contamination(
    docs: DataFrame,
    originals: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Drop rows that retain part of a benchmark item found in their original text, leaving the rest unchanged.

    Passage deduplication can remove a question but leave its answer, which matches no item on its own. The
    unmodified ``originals`` are therefore searched and joined on ``doc_id``. A row is kept if the item was fully
    removed, or if its text is null, has no original, or is not a subsequence of its original.
    """
    ship_package(docs.sparkSession)

    @arrow_udf("boolean")
    def has_residual_contamination(texts: pa.Array, leaks: pa.Array) -> pa.Array:
        is_contaminated = np.zeros(len(texts), bool)
        for row in np.flatnonzero(texts.is_valid()):
            is_contaminated[row] = any(
                _has_residual_match(texts[row].as_py(), **leak)
                for leak in leaks[row].as_py()
            )
        return pa.array(is_contaminated)

    annotated_df = with_benchmark_matches(
        originals.select("doc_id", "text"), benchmark, config
    )
    leak = struct(make_valid_utf8("text").alias("original"), "matches")
    leaks_df = (
        annotated_df.filter(F.size("matches") > 0)
        .groupBy("doc_id")
        .agg(collect_set(leak).alias("leaks"))
    )
    rows = docs.select("doc_id", struct("*").alias("doc")).join(
        hint_shuffle_hash(leaks_df), "doc_id", "left"
    )
    candidate_text = when(isnotnull("leaks"), make_valid_utf8("doc.text"))
    return rows.filter(~has_residual_contamination(candidate_text, "leaks")).select(
        "doc.*"
    )


def _has_residual_match(text: str, original: str, matches: list[dict]) -> bool:
    """Return whether ``text`` is a subsequence of ``original`` that retains part of a matched passage.

    A passage's word or trigram is retained if it occurs more often in ``text`` than in the rest of ``original``.
    """
    original_chars = iter(original)
    if not all(char in original_chars for char in text):
        return False
    words = unicode_words(pa.array([original, text]))
    for width in (1, 3):
        shingles, bounds = words.shingles(width)
        before = shingles[: bounds[1]]
        after = Counter(shingles[bounds[1] :].tolist())
        in_passage = np.zeros(len(before), bool)
        for match in matches:
            in_passage[
                max(0, match["first_word"] - width + 1) : match["first_word"]
                + match["n_words"]
            ] = True
        if (
            not (after - Counter(before[~in_passage].tolist()))
            .keys()
            .isdisjoint(before[in_passage].tolist())
        ):
            return True
    return False


class HammingIndex:
    """Multi-index hash tables for finding all 64-bit fingerprints within a Hamming radius.

    Each block has a lookup table over all 65,536 values. A fingerprint is indexed under every value
    near its own, so a query needs only one probe per block.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        for block, masks in enumerate(_bit_flip_masks(radius)):
            neighbors = (_extract_block(fingerprints, block)[:, None] ^ masks).ravel()
            sizes = np.bincount(neighbors, minlength=1 << 16)
            entries = (np.argsort(neighbors, kind="stable") // len(masks)).astype(
                np.int32
            )
            self._tables.append(
                (sizes > 0, sizes_to_offsets(sizes).astype(np.int32), entries)
            )

    def search(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and index positions of fingerprint pairs within the radius. May contain duplicates."""
        pairs = []
        for block, (occupied, offsets, entries) in enumerate(self._tables):
            values = _extract_block(fingerprints, block)
            hits = np.flatnonzero(occupied.take(values))
            values = values.take(hits)
            starts = offsets.take(values)
            sizes = offsets[1:].take(values) - starts
            query_idx, entry_idx = np.repeat(hits, sizes), entries.take(
                ranges(starts, sizes)
            )
            in_radius = (
                np.bitwise_count(
                    fingerprints.take(query_idx) ^ self._fingerprints.take(entry_idx)
                )
                <= self._radius
            )
            pairs.append((query_idx[in_radius], entry_idx[in_radius]))
        return np.concatenate([query_idx for query_idx, _ in pairs]), np.concatenate(
            [entry_idx for _, entry_idx in pairs]
        )


def compute_simhashes(
    shingles: np.ndarray, window_sizes: Sequence[int]
) -> dict[int, np.ndarray]:
    """Return the SimHash (bitwise majority of shingle hashes) of every sliding window, keyed by window size."""
    fingerprints = {
        size: np.empty(max(0, len(shingles) - size + 1), np.uint64)
        for size in window_sizes
    }
    for start in range(0, len(shingles), _WINDOWS_PER_BATCH):
        chunk = shingles[start : start + _WINDOWS_PER_BATCH + max(window_sizes) - 1]
        # Prefix sums of the votes per bit. Four 16-bit counters are packed into each 64-bit word; none can overflow.
        votes = np.zeros((len(chunk) + 1, 64), np.int16)
        votes[1:] = np.unpackbits(chunk.view(np.uint8)).reshape(-1, 64)
        votes = np.cumsum(votes.view(np.uint64), axis=0).view(np.int16)
        votes += votes - np.arange(len(votes), dtype=np.int16)[:, None]
        for size, target in fingerprints.items():
            if n := len(target[start : start + _WINDOWS_PER_BATCH]):
                target[start : start + n] = np.packbits(
                    votes[size : size + n] > votes[:n]
                ).view(np.uint64)
    return fingerprints


def select_window_size(n_shingles: int) -> int:
    """Return the largest supported window size that fits in an item. Sizes are odd to avoid tied SimHash votes."""
    size = 1
    while (next_size := max(size + 2, size * 5 // 4 | 1)) <= min(
        n_shingles, _LARGEST_WINDOW
    ):
        size = next_size
    return size


@dataclass(frozen=True)
class _BenchmarkItem:
    item_id: int | None
    width: int
    shingles: np.ndarray


class _BenchmarkIndex:
    def __init__(
        self,
        items: list[_BenchmarkItem],
        weights: Mapping[int, float],
        config: MatchConfig,
    ):
        self._items = items
        self._weights = weights
        self._min_similarity = config.min_similarity
        self._sizes = np.array([len(item.shingles) for item in items])
        entries = defaultdict(list)
        self._sieve = np.zeros(_PREFILTER_SLOTS, bool)
        for item_idx, item in enumerate(items):
            size = select_window_size(len(item.shingles))
            fingerprints = compute_simhashes(item.shingles, [size])[size]
            n_windows = config.windows_per_item * (len(item.shingles) // size)
            offsets = np.unique(
                np.linspace(0, len(fingerprints) - 1, n_windows, dtype=np.int64)
            )
            self._sieve[item.shingles % _PREFILTER_SLOTS] = True
            entries[item.width, size] += [
                (item_idx, offset, fingerprints[offset]) for offset in offsets
            ]
        # Shingle width -> window size -> (Hamming index, each entry's item index, each entry's offset in its item).
        self._ladders: dict[
            int, dict[int, tuple[HammingIndex, np.ndarray, np.ndarray]]
        ] = defaultdict(dict)
        for (width, size), group in entries.items():
            item_indices, offsets, fingerprints = map(
                np.array, zip(*group, strict=True)
            )
            self._ladders[width][size] = (
                HammingIndex(fingerprints, config.radius),
                item_indices,
                offsets,
            )

    def matches(self, texts: pa.Array) -> pa.Array:
        words = unicode_words(texts)
        best_matches = [{} for _ in range(len(texts))]
        for width in self._ladders:
            shingles, bounds = words.shingles(width)
            for text_idx, item_idx, start in self._candidates(width, shingles, bounds):
                item = self._items[item_idx]
                best_similarity = best_matches[text_idx].get(item_idx, (0,))[-1]
                if best_similarity == 1:
                    continue
                first = max(start, bounds[text_idx])
                end = min(start + len(item.shingles), bounds[text_idx + 1])
                similarity = self._similarity(item, shingles[first:end])
                if similarity >= self._min_similarity and similarity > best_similarity:
                    best_matches[text_idx][item_idx] = (
                        item.item_id,
                        first - bounds[text_idx],
                        end - first + width - 1,
                        similarity,
                    )
        return pa.array(
            [list(by_item.values()) for by_item in best_matches],
            pa.list_(_MATCH_ARROW_TYPE),
        )

    def _candidates(
        self, width: int, shingles: np.ndarray, bounds: np.ndarray
    ) -> list[list[int]]:
        """Return sorted (text index, item index, start shingle) candidates with fingerprints within the radius."""
        candidates = []
        for size, fingerprints in compute_simhashes(
            shingles, list(self._ladders[width])
        ).items():
            index, item_indices, offsets = self._ladders[width][size]
            windows, entries = index.search(fingerprints)
            text_indices = np.searchsorted(bounds, windows, "right") - 1
            in_bounds = windows + size <= bounds[text_indices + 1]
            candidates.append(
                np.column_stack(
                    [text_indices, item_indices[entries], windows - offsets[entries]]
                )[in_bounds]
            )
        text_indices, item_indices, starts = np.concatenate(candidates).T
        # An inserted or deleted word shifts a window relative to its passage, so also try adjacent start offsets.
        shifted = np.concatenate(
            [
                np.column_stack([text_indices, item_indices, starts + shift])
                for shift in (-1, 0, 1)
            ]
        )
        return np.unique(
            shifted[self._could_verify(shifted, shingles, bounds)], axis=0
        ).tolist()

    def _could_verify(
        self, candidates: np.ndarray, shingles: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return a mask excluding candidates with too many unindexed shingles to reach the similarity threshold."""
        text_indices, item_indices, starts = candidates.T
        sizes = self._sizes[item_indices]
        cumulative_misses = sizes_to_offsets(~self._sieve[shingles % _PREFILTER_SLOTS])
        first, end = np.clip(
            [starts, starts + sizes], bounds[text_indices], bounds[text_indices + 1]
        )
        return (
            sizes / (sizes + cumulative_misses[end] - cumulative_misses[first])
            >= self._min_similarity
        )

    def _similarity(self, item: _BenchmarkItem, passage: np.ndarray) -> float:
        """Return the weighted Jaccard similarity of two shingle multisets. Shingles not in the item have weight 1."""
        item_counts = Counter(item.shingles.tolist())
        passage_counts = Counter(passage.tolist())
        intersection = 0.0
        union = float(
            sum(
                n for shingle, n in passage_counts.items() if shingle not in item_counts
            )
        )
        for shingle, n in item_counts.items():
            weight = self._weights.get(shingle, 1.0)
            n_in_passage = passage_counts.get(shingle, 0)
            intersection += weight * min(n, n_in_passage)
            union += weight * max(n, n_in_passage)
        return intersection / union


def _extract_block(fingerprints: np.ndarray, block: int) -> np.ndarray:
    return fingerprints.view(np.uint16)[block::_BLOCKS].astype(np.intp)


def _bit_flip_masks(radius: int) -> list[np.ndarray]:
    """Return per-block XOR masks such that any two fingerprints within the radius differ by a mask in some block."""
    n_bits = np.bitwise_count(np.arange(1 << 16))
    return [
        np.flatnonzero(n_bits <= (radius - block) // _BLOCKS)
        for block in range(min(_BLOCKS, radius + 1))
    ]


def _find_matches(rows: DataFrame, index: _BenchmarkIndex) -> Column:
    broadcast_index = rows.sparkSession.sparkContext.broadcast(index)
    return make_text_udf(
        rows.sparkSession,
        lambda texts: broadcast_index.value.matches(texts),
        _MATCHES_SCHEMA,
    )(col("row.text"))


def _shingle_items(shingle_words: int, batches: Batches) -> Batches:
    for block in blocks(batches):
        words = unicode_words(block["text"])
        shingles, bounds = words.shingles(shingle_words)
        shingle_lists = pa.ListArray.from_arrays(bounds, shingles.view(np.int64))
        widths = np.minimum(words.counts, shingle_words)
        yield pa.record_batch(
            {"item_id": block["item_id"], "width": widths, "shingles": shingle_lists}
        )


def _build_indexes(
    benchmark: DataFrame, config: MatchConfig
) -> Iterator[_BenchmarkIndex]:
    """Yield one index per size-limited benchmark shard, with shingle weights computed over the full benchmark."""
    texts = benchmark.select(
        col("item_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    schema = "item_id long, width long, shingles array<long>"
    shingled_df = map_batches(
        texts, partial(_shingle_items, config.shingle_words), schema
    )
    items = materialize(shingled_df.filter(col("width") > 0).distinct(), "items")
    overhead = (
        config.windows_per_item
        * sum(map(len, _bit_flip_masks(config.radius)))
        // _ENTRIES_PER_SHINGLE
        + 1
    )
    positioned_df = with_position(
        items, [], ["item_id", "shingles"], F.size("shingles") + overhead
    )
    shards = materialize(
        positioned_df.withColumn("part", floor(col("n_before") / SHINGLES_PER_INDEX)),
        "items",
    )

    shingle_col = explode(array_distinct("shingles")).alias("shingle")
    counts = (
        items.select("shingles")
        .distinct()
        .select(shingle_col)
        .groupBy("shingle")
        .count()
    )
    for (shard_id,) in sorted(shards.select("part").distinct().collect()):
        shard = shards.filter(col("part") == shard_id)
        shared_shingles = counts.filter(col("count") > 1).join(
            shard.select(shingle_col), "shingle", "left_semi"
        )
        weights = {
            shingle % 2**64: 1 / (1 + math.log(n))
            for shingle, n in shared_shingles.collect()
        }
        shard_items = [
            _BenchmarkItem(
                row.item_id, row.width, np.array(row.shingles).view(np.uint64)
            )
            for row in shard.collect()
        ]
        yield _BenchmarkIndex(shard_items, weights, config)
