"""Find the shingles each document shares with other documents, in ascending order of document frequency.

The corpus is materialized in blocks. Each block sends its distinct shingles and their local counts to the
partitions that own them, and receives the global counts. Even a shingle present in every document is
therefore shuffled only once per block, and partitions only receive pre-aggregated counts.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id
from xxhash import xxh3_128_digest

from atrium.llm.arrays import sizes_to_offsets, sizes_to_run_ids
from atrium.llm.minhash import ShingleSets
from atrium.llm.parcels import pack_by_partition, pack, payload_schema, unpack
from atrium.llm.tasks import Batches, blocks, map_batches, map_group_pairs, map_groups
from atrium.llm.words import binary_array, flatten
from atrium.operators.frames import shuffle_partitions
from atrium.scratch import materialize_blocks, materialize_steps

BLOCK_BYTES = 4 << 20
# Target bytes of input text per shingle-counting partition.
BYTES_PER_PARTITION = 12 << 20

_SHINGLE_SETS_SCHEMA = "doc_id long, size long, digest binary, shared array<long>"


def find_shared_shingles(
    docs: DataFrame, shingle_words: int, min_shared_fraction: Fraction
) -> DataFrame:
    """Return ``doc_id``, the shingle set ``size`` and the ``shared`` shingle hashes for each input row.

    Hashes are sorted by document frequency, then by value. Rows with the same size and shared shingles have
    the same ``digest``, and ``shared`` is only populated for the first such row in a block. Both columns are
    null if the set is empty or less than ``min_shared_fraction`` of it is shared.
    """

    def build_shared_sets() -> DataFrame:
        texts_df = docs.select(col("doc_id").cast("long"), col("text").cast("binary"))
        schema = "doc_ids array<long>, sizes binary, content binary, n_bytes long"
        packed_df = map_batches(texts_df, partial(_pack_blocks, BLOCK_BYTES), schema)
        blocks_df = materialize_blocks(
            packed_df.withColumn("block", monotonically_increasing_id())
        )
        n_partitions = (
            blocks_df.agg(F.sum("n_bytes")).first()[0] or 0
        ) // BYTES_PER_PARTITION + 1
        n_tasks = max(n_partitions, shuffle_partitions(docs.sparkSession))

        schema = f"{payload_schema(['shingles', 'counts'])}, block long"
        requests_df = map_batches(
            blocks_df.drop("doc_ids"),
            partial(_emit_count_requests, shingle_words, n_tasks),
            schema,
        )
        partitioned_df = requests_df.repartitionById(n_tasks, "part")
        responses_df = map_groups(
            partitioned_df,
            "part",
            _aggregate_shingle_counts,
            "block long, part int, totals binary",
        )
        return map_group_pairs(
            blocks_df.repartition(n_tasks, "block"),
            materialize_steps(
                docs.sparkSession, lambda: responses_df, "totals"
            ).repartition(n_tasks, "block"),
            "block",
            partial(_reduce_to_shared_shingles, shingle_words, min_shared_fraction),
            _SHINGLE_SETS_SCHEMA,
        )

    return materialize_steps(docs.sparkSession, build_shared_sets, "sets")


def _pack_blocks(block_bytes: int, batches: Batches) -> Batches:
    compressor = zstandard.ZstdCompressor(level=1)
    for block in blocks(batches, block_bytes):
        data, offsets = flatten(block["text"])
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(block)], block["doc_id"]),
                "sizes": pack(np.diff(offsets)),
                "content": [compressor.compress(data)],
                "n_bytes": [len(data)],
            }
        )


def _build_shingle_sets(
    block: pa.RecordBatch | pa.Table, shingle_words: int
) -> ShingleSets:
    data = zstandard.decompress(block["content"][0].as_py())
    return ShingleSets.of(
        binary_array(data, sizes_to_offsets(unpack(block["sizes"]))), shingle_words
    )


def _emit_count_requests(
    shingle_words: int, n_partitions: int, batches: Batches
) -> Batches:
    """Partition each block's shingle counts by hash range, so concatenated responses align with its sorted shingles."""
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        shingles, counts = np.unique(
            _build_shingle_sets(block, shingle_words).hashes, return_counts=True
        )
        payloads = pack_by_partition(
            ((shingles >> 32) * n_partitions >> 32).view(np.int64),
            {"shingles": shingles, "counts": counts},
        )
        yield payloads.append_column(
            "block", pa.repeat(block["block"][0], len(payloads))
        )


def _aggregate_shingle_counts(requests: pa.Table) -> pa.Table:
    _, inverse_indices = np.unique(
        unpack(requests["shingles"], np.uint64), return_inverse=True
    )
    doc_freqs = np.bincount(inverse_indices, unpack(requests["counts"])).astype(
        np.int64
    )[inverse_indices]
    _, byte_offsets = flatten(requests["shingles"].combine_chunks())
    return requests.select(["block", "part"]).append_column(
        "totals", pack(doc_freqs, byte_offsets // 8)
    )


def _reduce_to_shared_shingles(
    shingle_words: int,
    min_shared_fraction: Fraction,
    block: pa.Table,
    answers: pa.Table,
) -> pa.Table:
    shingle_sets = _build_shingle_sets(block, shingle_words)
    doc_freqs = unpack(answers.sort_by("part")["totals"])[
        np.unique(shingle_sets.hashes, return_inverse=True)[1]
    ]
    sizes = shingle_sets.sizes
    is_shared = doc_freqs > 1
    n_shared = np.bincount(sizes_to_run_ids(sizes)[is_shared], minlength=len(sizes))
    hashes = shingle_sets.hashes[is_shared].view(np.int64)
    doc_freqs = doc_freqs[is_shared]
    offsets = sizes_to_offsets(n_shared)

    digests = [None] * len(sizes)
    shared_lists = [None] * len(sizes)
    seen_digests = set()
    for row in np.flatnonzero(
        (
            n_shared * min_shared_fraction.denominator
            >= sizes * min_shared_fraction.numerator
        )
        & (sizes > 0)
    ):
        row_slice = slice(offsets[row], offsets[row + 1])
        digests[row] = xxh3_128_digest(hashes[row_slice], seed=int(sizes[row]))
        if digests[row] not in seen_digests:
            seen_digests.add(digests[row])
            shared_lists[row] = hashes[row_slice][
                np.argsort(doc_freqs[row_slice], kind="stable")
            ]
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "shared": pa.array(shared_lists, pa.list_(pa.int64())),
        }
    )
