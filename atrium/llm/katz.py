"""An n-gram language model with Katz backoff (Katz, 1987), stored in partitioned tables.

A seen n-gram has probability ``d(c) * c / total``: its Good-Turing discounted count divided by the
count of its context. An unseen n-gram backs off to the shorter context, scaled by a weight that makes the
context's probabilities sum to exactly 1. The mass freed by discounting unigrams is split evenly among
unknown words, whose number is assumed to be the vocabulary size plus one.

Text is split on ASCII whitespace, A-Z is lowercased, and an end marker is appended. Words are identified
by their 64-bit hash. There is one table per order, hash-partitioned on the whole n-gram, so the
continuations of a frequent word are spread over all partitions. Nothing is pruned, broadcast or collected:
each block of documents looks up the counts of its distinct n-grams in their partitions, then evaluates
the recursion for every token. Weights are then fetched only for the contexts that backed off.

Frequent words cause skew, since every block sends data to their partitions. When that is too much for one
task, counts are summed by tree aggregation, and requests are salted across replicas of the hot partition.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from atrium.filesystem import Folder
from atrium.llm.arrays import (
    hash_rows,
    sizes_to_offsets,
    sizes_to_run_ids,
    run_start_mask,
)
from atrium.llm.parcels import (
    argsort_by_partition,
    pack_by_partition,
    pack,
    payload_schema,
    unpack,
)
from atrium.llm.tasks import Batches, blocks, map_batches, map_group_pairs, map_groups
from atrium.llm.words import NON_SPACES, Words
from atrium.operators.frames import shuffle_partitions
from atrium.operators.joins import join_dimension
from atrium.scratch import (
    materialize,
    materialize_steps,
    scratch_path,
    scratch_scope,
    short_lived_shuffles,
    written,
)

# Higher counts are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5
# Bytes of training text per table partition.
BYTES_PER_PARTITION = 5 << 20
BLOCK_BYTES = 8 << 20
# Approximate limit on the payloads a task receives, at one per sender.
PARCELS_PER_TASK = 100_000
# Discounted counts are integer multiples of 1 / FIXED_POINT_SCALE, so their sums are exact in any order.
FIXED_POINT_SCALE = 1 << 16

# Sentinel hashes for the start and end markers of a text.
_START, _END = 0, 1
_COLUMN_DTYPES = {"word": np.uint64, "backoff": np.float64}
_CONTEXT_SUM_COLUMNS = ["total", "lost", "shorter_kept"]
_BLOCK_SCHEMA = "doc_ids array<long>, sizes binary, tokens binary, words binary, word_parts binary, n_bytes long"
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
)

Columns = dict[str, np.ndarray]


def good_turing_discounts(counts_of_counts: Sequence[int]) -> list[int]:
    """Return the discount subtracted from each count 0, 1, ..., in units of ``1 / FIXED_POINT_SCALE``.

    Uses Katz's form of the Good-Turing estimate, which leaves counts above ``MAX_DISCOUNTED_COUNT`` unchanged.
    A count is also left unchanged if there are too few n-grams to give it a ratio between 0 and 1.
    """
    n = counts_of_counts
    discounts = [0] * (MAX_DISCOUNTED_COUNT + 2)
    correction = (
        (MAX_DISCOUNTED_COUNT + 1) * n[MAX_DISCOUNTED_COUNT + 1] / n[1] if n[1] else 1
    )
    for count in range(1, MAX_DISCOUNTED_COUNT + 1):
        if n[count] and correction < 1:
            ratio = ((count + 1) * n[count + 1] / (count * n[count]) - correction) / (
                1 - correction
            )
            discount = round((1 - ratio) * count * FIXED_POINT_SCALE)
            discounts[count] = (
                discount if 0 < discount < count * FIXED_POINT_SCALE else 0
            )
    return discounts


@dataclass(frozen=True)
class ModelStats:
    """Global model statistics. ``losses`` holds the Good-Turing discounts for each order."""

    n_parts: int
    n_tokens: int = 0
    n_words: int = 0
    losses: Sequence[Sequence[int]] = ()
    unigram_loss: int = 0

    @property
    def order(self) -> int:
        return len(self.losses)

    def lost(self, order: int, counts: np.ndarray) -> np.ndarray:
        return np.array(self.losses[order - 1]).take(counts, mode="clip")

    def kept(self, order: int, counts: np.ndarray) -> np.ndarray:
        return counts * FIXED_POINT_SCALE - self.lost(order, counts)


@dataclass(frozen=True)
class KatzModel:
    """A Katz backoff model, where ``tables[n - 1]`` holds the n-grams and their ``count``.

    All but the highest order also serve as contexts, with a log10 ``backoff`` weight and a ``surplus``
    (context total minus count), which is almost always 0.
    """

    summary: ModelStats
    tables: Sequence[DataFrame]

    @classmethod
    def fit(cls, docs: DataFrame, order: int = 2, path: str | None = None) -> KatzModel:
        """Count all n-grams in each full ``text`` and write the model to the new directory ``path``.

        A null or empty text yields only an end marker, and rows are not deduplicated. With empty input,
        every token maps to a single unknown word. Without a path, the model lasts until the application ends.
        """
        if order < 1:
            raise ValueError("order must be positive")
        spark = docs.sparkSession
        folder = Folder(spark, path or scratch_path(spark, "katz"))
        n_bytes = docs.agg(F.sum(zeroifnull(octet_length("text")) + 1)).first()[0] or 0
        model = cls(
            ModelStats(max(shuffle_partitions(spark), n_bytes // BYTES_PER_PARTITION)),
            [],
        )
        with scratch_scope(spark), short_lived_shuffles(spark):
            corpus = model._tokenized(docs.select(lit(None).alias("doc_id"), "text"))
            for _ in range(order):
                model = model._extended(corpus)
            tables = [
                written(
                    table.select("part", *_stored(n, order)), folder.child(f"order-{n}")
                )
                for n, table in enumerate(model.tables, 1)
            ]
        folder.publish_text("summary.json", json.dumps(asdict(model.summary)))
        return cls(model.summary, tables)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KatzModel:
        folder = Folder(spark, path)
        stats = ModelStats(**json.loads(folder.read_text("summary.json")))
        return cls(
            stats,
            [
                spark.read.parquet(folder.child(f"order-{n + 1}"))
                for n in range(stats.order)
            ],
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` and ``score`` (the text's log10 probability) per input row.

        ``unigram_score`` is a baseline from unigrams with add-half smoothing. A null or empty text yields only
        an end marker. ``doc_id`` may be null or duplicated, and other columns are not read. A very long text
        is scored in full as its own block, and needs many times its size in task memory.
        """
        spark, stats = docs.sparkSession, self.summary

        def compute_unweighted_scores() -> DataFrame:
            corpus = self._with_counts(lambda: self._tokenized(docs), stats.order)
            backoff_fields = (
                f"contexts_{n} array<binary>, uses_{n} array<binary>"
                for n in range(1, stats.order)
            )
            schema = ", ".join(
                [
                    f"block long, n_bytes long, scores array<struct<{_SCORES_SCHEMA}>>",
                    *backoff_fields,
                ]
            )
            return map_batches(corpus, partial(_score_blocks, stats), schema)

        def compute_weighted_scores() -> DataFrame:
            rows = materialize_steps(spark, compute_unweighted_scores, "evaluated")
            for n in range(1, stats.order):
                rows = self._look_up(
                    rows,
                    partial(_request_backoff_weights, stats, n),
                    n,
                    _context_key(n),
                    ["backoff"],
                )
            return map_batches(
                rows, partial(_apply_backoff_weights, stats), _SCORES_SCHEMA
            )

        return materialize_steps(spark, compute_weighted_scores, "scores")

    def _tokenized(self, docs: DataFrame) -> DataFrame:
        texts = docs.select(
            col("doc_id").cast("long"), col("text").cast("binary").alias("text")
        )
        corpus = map_batches(
            texts, partial(_tokenize, BLOCK_BYTES, self.summary.n_parts), _BLOCK_SCHEMA
        )
        return materialize(
            corpus.withColumn("block", monotonically_increasing_id()), "blocks"
        )

    def _with_counts(
        self, get_blocks: Callable[[], DataFrame], order: int
    ) -> DataFrame:
        """Return the blocks from ``get_blocks()``, joined with their n-gram counts up to ``order``."""
        if order == 0:
            return get_blocks()
        with_lower_orders = partial(self._with_counts, get_blocks, order - 1)
        corpus = (
            materialize_steps(self.tables[0].sparkSession, with_lower_orders, "blocks")
            if order > 1
            else with_lower_orders()
        )
        build_requests = partial(_request_counts, self.summary, order)
        # Drop the 64-bit hashes once the words have ids, to avoid shuffling them again.
        return self._look_up(
            corpus,
            build_requests,
            order,
            _key(order),
            _count_columns(order, self.summary.order),
        ).drop("words")

    def _look_up(
        self,
        rows: DataFrame,
        build_requests: Callable[[Batches], Batches],
        order: int,
        key: list[str],
        values: list[str],
    ) -> DataFrame:
        """Look up each block's requested keys in the n-gram table and add the results as ``entries_ORDER``."""
        # Replicate partitions when the corpus is larger than the training text, to keep groups small.
        n_blocks, n_bytes = rows.agg(F.count("*"), zeroifnull(F.sum("n_bytes"))).first()
        n_replicas = max(1, n_bytes // (self.summary.n_parts * BYTES_PER_PARTITION))
        requests = map_batches(
            rows, build_requests, f"{payload_schema(key)}, block long, size long"
        )
        responses = map_group_pairs(
            *_salt_hot_partitions(
                requests,
                self.tables[order - 1].select("part", *key, *values),
                n_blocks,
                n_replicas,
            ),
            "copy",
            partial(_serve_lookups, key, values),
            f"{payload_schema(values)}, block long",
        )
        sorted_entries = sort_array(collect_list(struct("part", *values))).alias(
            f"entries_{order}"
        )
        return rows.join(
            materialize(responses)
            .repartition("block")
            .groupBy("block")
            .agg(sorted_entries),
            "block",
            "left",
        )

    def _extended(self, corpus: DataFrame) -> KatzModel:
        """Build the next-order model by counting its n-grams and computing backoff weights for their contexts."""
        order = self.summary.order + 1
        count_columns = [*_key(order), "count", *_lower_order_columns(order)]

        def aggregate_counts() -> DataFrame:
            entries = self._with_counts(lambda: corpus, order - 1)
            payloads = map_batches(
                entries,
                partial(_count_ngrams, self.summary, order),
                _payload_schema_with_sender(count_columns),
            )
            payloads = _pre_aggregate(payloads, corpus.count(), _key(order), ["count"])
            schema = f"{payload_schema(count_columns + ['id'] * (order == 1))}, n_tokens long, counts_of_counts array<long>"
            return map_groups(
                payloads, "part", partial(_merge_counts, self.summary, order), schema
            )

        table = materialize_steps(corpus.sparkSession, aggregate_counts, "counts")
        histogram = (
            col("counts_of_counts")[count] for count in range(MAX_DISCOUNTED_COUNT + 3)
        )
        n_tokens, *counts_of_counts = (
            n or 0 for n in table.agg(*map(F.sum, ["n_tokens", *histogram])).first()
        )
        discounts = good_turing_discounts(counts_of_counts)
        stats = replace(
            self.summary, n_tokens=n_tokens, losses=[*self.summary.losses, discounts]
        )
        if order == 1:
            unseen_mass = sum(
                discount * n
                for discount, n in zip(discounts, counts_of_counts, strict=False)
            )
            return KatzModel(
                replace(
                    stats, n_words=sum(counts_of_counts[1:]), unigram_loss=unseen_mass
                ),
                [table],
            )

        context_columns = [
            *_ids(order - 1),
            *_CONTEXT_SUM_COLUMNS,
            *_lower_order_columns(order)[1:],
        ]
        by_context = map_batches(
            table,
            partial(_sum_by_context, stats),
            _payload_schema_with_sender(context_columns),
        )
        by_context = _pre_aggregate(
            by_context, stats.n_parts, _ids(order - 1), _CONTEXT_SUM_COLUMNS
        )
        schema = payload_schema(_stored(order - 1, order))
        contexts = map_group_pairs(
            by_context,
            self.tables[-1],
            "part",
            partial(_compute_backoff_weights, stats),
            schema,
        )
        return KatzModel(
            stats, [*self.tables[:-1], materialize(contexts, "contexts"), table]
        )


def _pre_aggregate(
    payloads: DataFrame, n_senders: int, key: Sequence[str], sum_columns: Sequence[str]
) -> DataFrame:
    """Tree-aggregate payloads by ``key`` within sender groups until each partition has few enough for one task."""
    names = payloads.drop("part", "sender").columns
    while n_senders > PARCELS_PER_TASK:
        n_senders = -(-n_senders // PARCELS_PER_TASK)
        sender_group = col("part").cast("long") * n_senders + pmod(
            xxhash64("sender"), lit(n_senders)
        )
        sum_group = partial(_sum_sender_group, names, key, sum_columns)
        payloads = map_groups(
            payloads.withColumn("sender", sender_group),
            "sender",
            sum_group,
            _payload_schema_with_sender(names),
        )
    return payloads.drop("sender")


def _salt_hot_partitions(
    requests: DataFrame, table: DataFrame, n_blocks: int, min_replicas: int
) -> tuple[DataFrame, DataFrame]:
    """Add the salted join key ``copy`` to requests and partitions. Only hot partitions exceed ``min_replicas``."""
    max_replicas = max(min_replicas, -(-n_blocks // PARCELS_PER_TASK))
    n_replicas = lit(min_replicas)
    if max_replicas > min_replicas:
        requests = materialize(requests, "requests")
        task_counts = materialize(
            requests.groupBy("part").agg(
                ceil(F.count("*") / PARCELS_PER_TASK).alias("n_tasks")
            )
        )
        requests = join_dimension(requests, task_counts, ["part"], ["block"], "inner")
        table = table.join(task_counts, "part")
        n_replicas = greatest("n_tasks", n_replicas)
    base_key = col("part").cast("long") * max_replicas
    return (
        requests.withColumn(
            "copy", base_key + pmod(xxhash64("block"), n_replicas)
        ).drop("n_tasks"),
        table.withColumn(
            "copy", explode(sequence(base_key, base_key + n_replicas - 1))
        ).drop("part", "n_tasks"),
    )


def _payload_schema_with_sender(names: Sequence[str]) -> str:
    return f"{payload_schema(names)}, sender long"


def _ids(order: int) -> list[str]:
    return [f"id_{position}" for position in range(order)]


def _key(order: int) -> list[str]:
    """Return the key columns: the word hash for unigrams, or compact ids from the unigram table for higher orders."""
    return ["word"] if order == 1 else _ids(order)


def _context_key(order: int) -> list[str]:
    return ["id"] if order == 1 else _ids(order)


def _count_columns(order: int, highest_order: int) -> list[str]:
    return ["id"] * (order == 1) + ["count"] + ["surplus"] * (order < highest_order)


def _stored(order: int, highest_order: int) -> list[str]:
    return (
        _key(order)
        + _count_columns(order, highest_order)
        + ["backoff"] * (order < highest_order)
    )


def _lower_order_columns(order: int) -> list[str]:
    """Return the columns backoff weights need for an n-gram minus its first word. Unigrams share a single total."""
    return ["shorter_count", "shorter_total"][: order - 1]


def _reserve_unseen_mass(
    total: np.ndarray | int, lost: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a context's total and unseen mass. If the mass is 0, add one unseen token to avoid zero probabilities."""
    return total + (lost == 0), np.where(lost == 0, FIXED_POINT_SCALE, lost)


def _unpack_columns(rows: pa.Table | pa.RecordBatch, names: Sequence[str]) -> Columns:
    return {
        name: unpack(rows[name], _COLUMN_DTYPES.get(name, np.int64)) for name in names
    }


def _build_partition_row(
    part: pa.ChunkedArray, columns: Mapping[str, np.ndarray], **extra_columns: list
) -> pa.Table:
    return pa.table(
        {
            "part": part[:1],
            **{name: pack(values) for name, values in columns.items()},
            **extra_columns,
        }
    )


def _get_partition_ids(key: Sequence[np.ndarray], n_parts: int) -> np.ndarray:
    """Return each key's partition. A word's hash and id are equal modulo ``n_parts``, so either can be used."""
    return (key[0] if len(key) == 1 else hash_rows(*key)) % n_parts


def _encode_keys(key: Sequence[np.ndarray]) -> np.ndarray:
    """Encode each composite key as a single integer, preserving sort order and without collisions."""
    codes = key[0]
    for column in key[1:]:
        if (int(codes.max(initial=0)) + 1) * (int(column.max(initial=0)) + 1) >= 2**63:
            codes, column = (
                np.unique(values, return_inverse=True)[1] for values in (codes, column)
            )
        codes = codes * (column.max(initial=0) + 1) + column
    return codes


def _factorize_keys(key: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return one row index per distinct key, in key order, and the group id of every row."""
    codes = _encode_keys(key)
    order = np.argsort(codes)
    is_first = run_start_mask(codes[order])
    group_ids = np.empty(len(codes), np.int64)
    group_ids[order] = np.cumsum(is_first) - 1
    return order[is_first], group_ids


def _sum_by_key(
    columns: Columns, key: Sequence[str], sum_columns: Sequence[str]
) -> Columns:
    """Sum ``sum_columns`` into one row per key, in key order. Other columns must be constant within each key."""
    unique_idx, group_ids = _factorize_keys([columns[name] for name in key])
    result = {name: values[unique_idx] for name, values in columns.items()}
    for name in sum_columns:
        result[name][:] = 0
        np.add.at(result[name], group_ids, columns[name])
    return result


def _lookup_row_indices(
    requested: Sequence[np.ndarray], stored: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the row index of each requested key in ``stored``, or -1 if it is missing."""
    codes = _encode_keys(
        [np.concatenate(pair) for pair in zip(stored, requested, strict=True)]
    )
    stored_codes, requested_codes = np.split(codes, [len(stored[0])])
    if not len(stored_codes):
        return np.full(len(requested_codes), -1)
    order = np.argsort(stored_codes, kind="stable")
    rows = order.take(
        np.searchsorted(stored_codes[order], requested_codes), mode="clip"
    )
    return np.where(stored_codes[rows] == requested_codes, rows, -1)


def _iter_rows(batches: Batches) -> Batches:
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def _get_lookup_values(
    row: pa.RecordBatch, order: int, name: str, request_order: np.ndarray
) -> np.ndarray:
    """Return lookup column ``name`` for each of a block's keys, with 0 for keys missing from the table."""
    responses = unpack(
        row[f"entries_{order}"].flatten().field(name),
        _COLUMN_DTYPES.get(name, np.int64),
    )
    values = np.empty_like(responses)
    values[request_order] = responses
    return values


@dataclass
class _NGrams:
    """A block's distinct n-grams: their keys, their partitions, and the index of the n-gram ending at each slot."""

    key: list[np.ndarray]
    parts: np.ndarray
    in_slot: np.ndarray


class _TokenBlock:
    """Documents flattened into one sequence of slots, each as a start marker, its words and an end marker."""

    def __init__(self, row: pa.RecordBatch, stats: ModelStats):
        self.row, self._summary = row, stats
        self.sizes = unpack(row["sizes"])
        self.starts = sizes_to_offsets(self.sizes)[:-1]
        words = [unpack(row["words"], np.uint64)] if "words" in row.column_names else []
        self._grams = {
            1: _NGrams(words, unpack(row["word_parts"]), unpack(row["tokens"]))
        }

    @classmethod
    def each(cls, batches: Batches, stats: ModelStats) -> Iterator[_TokenBlock]:
        return (cls(row, stats) for row in _iter_rows(batches))

    @cached_property
    def is_token(self) -> np.ndarray:
        """Mask that excludes start markers, which only serve as context."""
        is_token = np.ones(self.sizes.sum(), bool)
        is_token[self.starts] = False
        return is_token

    def ids(self, order: int) -> list[np.ndarray]:
        """Return the word ids of the n-gram ending at each slot, left-padding each document with start markers."""
        ids = [self.entry(1, "id")]
        for _ in range(order - 1):
            ids.insert(0, np.where(self.is_token, np.roll(ids[0], 1), ids[0]))
        return ids

    def grams(self, order: int) -> _NGrams:
        if order not in self._grams:
            ids = self.ids(order)
            unique_idx, group_ids = _factorize_keys(ids)
            key = [column[unique_idx] for column in ids]
            self._grams[order] = _NGrams(
                key, _get_partition_ids(key, self._summary.n_parts), group_ids
            )
        return self._grams[order]

    def entry(self, order: int, name: str) -> np.ndarray:
        """Return lookup column ``name`` for the n-gram ending at each slot."""
        ngrams = self.grams(order)
        return _get_lookup_values(
            self.row, order, name, argsort_by_partition(ngrams.parts)
        )[ngrams.in_slot]

    def context_total(self, order: int) -> np.ndarray:
        """Return the total for each slot's context, which is the (n-1)-gram ending at the previous slot."""
        return np.roll(
            self.entry(order - 1, "count") + self.entry(order - 1, "surplus"), 1
        )

    def evaluate(
        self, order: int, slots: np.ndarray
    ) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """Evaluate the Katz backoff recursion for the tokens at ``slots``.

        Returns their log10 probabilities before backoff weights, and the slots that backed off by context length.
        """
        stats = self._summary
        discounted_counts = stats.kept(order, self.entry(order, "count")[slots])
        seen = discounted_counts > 0
        log_probs = np.empty(len(slots))
        if order == 1:
            total, unseen_mass = _reserve_unseen_mass(
                stats.n_tokens, stats.unigram_loss
            )
            log_probs[~seen], backed_off = (
                np.log10(unseen_mass / FIXED_POINT_SCALE / total / (stats.n_words + 1)),
                {},
            )
        else:
            total = self.context_total(order)[slots[seen]]
            log_probs[~seen], backed_off = self.evaluate(order - 1, slots[~seen])
            backed_off[order - 1] = slots[~seen]
        log_probs[seen] = np.log10(discounted_counts[seen] / FIXED_POINT_SCALE / total)
        return log_probs, backed_off

    def sum_by_document(self, token_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(token_values, sizes_to_offsets(self.sizes - 1)[:-1])


def _tokenize(block_bytes: int, n_parts: int, batches: Batches) -> Batches:
    for block in blocks(batches, block_bytes):
        words = Words.of(block["text"], NON_SPACES)
        sizes = words.counts + 2
        slots = np.full(sizes.sum(), _END, np.uint64)
        slots[sizes_to_offsets(sizes)[:-1]] = _START
        slots[np.arange(len(words.starts)) + 2 * sizes_to_run_ids(words.counts) + 1] = (
            words.hashes()
        )
        encoded = pa.array(slots).dictionary_encode()
        yield pa.record_batch(
            {
                "doc_ids": _to_single_list_array(block["doc_id"]),
                "sizes": pack(sizes),
                "tokens": pack(encoded.indices.to_numpy().astype(np.int64)),
                "words": pack(encoded.dictionary.to_numpy()),
                "word_parts": pack(
                    _get_partition_ids([encoded.dictionary.to_numpy()], n_parts).astype(
                        np.int64
                    )
                ),
                "n_bytes": [len(words.data) + len(block)],
            }
        )


def _count_ngrams(stats: ModelStats, order: int, batches: Batches) -> Batches:
    for block in _TokenBlock.each(batches, stats):
        ngrams = block.grams(order)
        columns = dict(zip(_key(order), ngrams.key, strict=True))
        columns["count"] = np.bincount(
            ngrams.in_slot[block.is_token], minlength=len(ngrams.parts)
        )
        ngram_slots = np.empty(len(ngrams.parts), np.int64)
        ngram_slots[ngrams.in_slot] = np.arange(len(ngrams.in_slot))
        if order > 1:
            columns["shorter_count"] = block.entry(order - 1, "count")[ngram_slots]
        if order > 2:
            columns["shorter_total"] = block.context_total(order - 1)[ngram_slots]
        yield _with_sender(block.row["block"], pack_by_partition(ngrams.parts, columns))


def _with_sender(sender: pa.Array, payloads: pa.RecordBatch) -> pa.RecordBatch:
    return payloads.append_column(
        "sender", pa.repeat(sender[0].cast(pa.int64()), len(payloads))
    )


def _sum_sender_group(
    names: Sequence[str],
    key: Sequence[str],
    sum_columns: Sequence[str],
    payloads: pa.Table,
) -> pa.Table:
    return _build_partition_row(
        payloads["part"],
        _sum_by_key(_unpack_columns(payloads, names), key, sum_columns),
        sender=payloads["sender"][:1],
    )


def _merge_counts(stats: ModelStats, order: int, payloads: pa.Table) -> pa.Table:
    ngrams = _sum_by_key(
        _unpack_columns(
            payloads, [*_key(order), "count", *_lower_order_columns(order)]
        ),
        _key(order),
        ["count"],
    )
    if order == 1:
        # Frequent words get small ids, which pack well. Id 0 is reserved for unknown words.
        ranks = np.argsort(np.argsort(-ngrams["count"], kind="stable"))
        ngrams["id"] = (ranks + 1) * stats.n_parts + payloads["part"][0].as_py()
    counts_of_counts = np.bincount(
        np.minimum(ngrams["count"], MAX_DISCOUNTED_COUNT + 2),
        minlength=MAX_DISCOUNTED_COUNT + 3,
    )
    return _build_partition_row(
        payloads["part"],
        ngrams,
        n_tokens=[ngrams["count"].sum()],
        counts_of_counts=[counts_of_counts],
    )


def _sum_by_context(stats: ModelStats, batches: Batches) -> Batches:
    """Yield each partition's partial sums over the continuations of each context, packed by context partition."""
    order = stats.order
    context = _ids(stats.order - 1)
    for row in _iter_rows(batches):
        ngrams = _unpack_columns(row, [*context, "count", *_lower_order_columns(order)])
        ngrams = {name: values[ngrams["count"] > 0] for name, values in ngrams.items()}
        measures = {
            "total": ngrams["count"],
            "lost": stats.lost(order, ngrams["count"]),
            "shorter_kept": stats.kept(order - 1, ngrams["shorter_count"]),
        }
        columns = {name: ngrams[name] for name in context} | measures
        sums = _sum_by_key(
            columns | {name: ngrams[name] for name in _lower_order_columns(order)[1:]},
            context,
            list(measures),
        )
        yield _with_sender(
            row["part"],
            pack_by_partition(
                _get_partition_ids([sums[name] for name in context], stats.n_parts),
                sums,
            ),
        )


def _compute_backoff_weights(
    stats: ModelStats, payloads: pa.Table, partition: pa.Table
) -> pa.Table:
    """Add each context's surplus and backoff weight to a partition of the second-highest order.

    The weight is the probability mass freed by discounting, divided by the mass that the shorter context
    assigns to the tokens not seen after this context.
    """
    order = stats.order - 1
    sum_columns = _CONTEXT_SUM_COLUMNS
    ngrams = _unpack_columns(partition, _stored(order, order))
    sums = _sum_by_key(
        _unpack_columns(
            payloads, [*_ids(order), *sum_columns, *_lower_order_columns(order + 1)[1:]]
        ),
        _ids(order),
        sum_columns,
    )
    total, unseen_mass = _reserve_unseen_mass(sums["total"], sums["lost"])
    lower_order_total = (
        sums["shorter_total"]
        if order > 1
        else _reserve_unseen_mass(stats.n_tokens, stats.unigram_loss)[0]
    )
    weight = (unseen_mass / total) / (
        (lower_order_total * FIXED_POINT_SCALE - sums["shorter_kept"])
        / lower_order_total
    )

    rows = _lookup_row_indices(
        [sums[name] for name in _ids(order)],
        [ngrams[name] for name in _context_key(order)],
    )
    ngrams["surplus"], ngrams["backoff"] = np.zeros_like(ngrams["count"]), np.zeros(
        len(ngrams["count"])
    )
    ngrams["surplus"][rows], ngrams["backoff"][rows] = total - ngrams["count"][
        rows
    ], np.log10(weight)
    return _build_partition_row(partition["part"], ngrams)


def _build_lookup_requests(
    row: pa.RecordBatch, parts: np.ndarray, names: list[str], key: list[np.ndarray]
) -> pa.RecordBatch:
    payloads = pack_by_partition(parts, dict(zip(names, key, strict=True)))
    sizes = np.unique(parts, return_counts=True)[1]
    return payloads.append_column(
        "block", pa.repeat(row["block"][0], len(sizes))
    ).append_column("size", pa.array(sizes))


def _request_counts(stats: ModelStats, order: int, batches: Batches) -> Batches:
    for block in _TokenBlock.each(batches, stats):
        ngrams = block.grams(order)
        yield _build_lookup_requests(block.row, ngrams.parts, _key(order), ngrams.key)


def _serve_lookups(
    key: Sequence[str], values: Sequence[str], requests: pa.Table, partition: pa.Table
) -> pa.Table:
    requested, stored = (
        list(_unpack_columns(rows, key).values()) for rows in (requests, partition)
    )
    rows = _lookup_row_indices(requested, stored)
    offsets = sizes_to_offsets(requests["size"].to_numpy())
    responses = {
        name: pack(np.append(column, 0)[rows], offsets)
        for name, column in _unpack_columns(partition, values).items()
    }
    return pa.table({"part": requests["part"], **responses, "block": requests["block"]})


def _to_single_list_array(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _unpack_list(packed: pa.Array) -> list[np.ndarray]:
    values = packed.flatten()
    return [unpack(values[i : i + 1]) for i in range(len(values))]


def _score_blocks(stats: ModelStats, batches: Batches) -> Batches:
    """Yield each block's unweighted scores, its distinct backoff contexts, and each backoff's context and document."""
    for block in _TokenBlock.each(batches, stats):
        slots = np.flatnonzero(block.is_token)
        log_probs, backed_off = block.evaluate(stats.order, slots)
        counts = block.entry(1, "count")[slots]
        unigram_log_probs = np.log10(
            (counts + 0.5) / (stats.n_tokens + 0.5 * (stats.n_words + 1))
        )
        scores = {
            "doc_id": block.row["doc_ids"].flatten(),
            "n_tokens": block.sizes - 1,
            "n_known": block.sum_by_document(np.sign(counts)),
            "unigram_score": block.sum_by_document(unigram_log_probs),
            "score": block.sum_by_document(log_probs),
        }
        columns = {name: block.row[name] for name in ("block", "n_bytes")}
        columns["scores"] = _to_single_list_array(
            pa.record_batch(scores).to_struct_array()
        )
        for order, backoff_slots in backed_off.items():
            contexts = [ids[backoff_slots - 1] for ids in block.ids(order)]
            unique_idx, group_ids = _factorize_keys(contexts)
            doc_idx = np.searchsorted(block.starts, backoff_slots) - 1
            columns[f"contexts_{order}"] = _to_single_list_array(
                pa.concat_arrays([pack(ids[unique_idx]) for ids in contexts])
            )
            columns[f"uses_{order}"] = _to_single_list_array(
                pa.concat_arrays([pack(group_ids), pack(doc_idx)])
            )
        yield pa.record_batch(columns)


def _request_backoff_weights(
    stats: ModelStats, order: int, batches: Batches
) -> Batches:
    for row in _iter_rows(batches):
        contexts = _unpack_list(row[f"contexts_{order}"])
        yield _build_lookup_requests(
            row,
            _get_partition_ids(contexts, stats.n_parts),
            _context_key(order),
            contexts,
        )


def _apply_backoff_weights(stats: ModelStats, batches: Batches) -> Batches:
    for row in _iter_rows(batches):
        scores = pa.RecordBatch.from_struct_array(row["scores"].flatten())
        score = scores["score"].to_numpy()
        for order in range(1, stats.order):
            parts = _get_partition_ids(
                _unpack_list(row[f"contexts_{order}"]), stats.n_parts
            )
            context_idx, doc_idx = _unpack_list(row[f"uses_{order}"])
            score = score + np.bincount(
                doc_idx,
                _get_lookup_values(row, order, "backoff", argsort_by_partition(parts))[
                    context_idx
                ],
                len(score),
            )
        yield scores.drop_columns("score").append_column("score", pa.array(score))
