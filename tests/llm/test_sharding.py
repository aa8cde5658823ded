import struct
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest

from atrium.llm import queries
from atrium.llm.sharding import (
    _fisher_yates_position,
    shuffle_into_shards,
    swap_index,
    write_shards,
)
from tests.llm.corpus import (
    documents,
    preserves_clashing_columns,
    make_edge_case_documents,
    with_clashing_columns,
)
from tests.support import (
    collect_dicts,
    max_partition_share,
    get_executed_plan,
    read_records,
    session_settings,
    collect_sorted_tuples,
)


def assert_balanced_and_contiguous(rows, n_shards):
    slots = [
        sorted(row["slot"] for row in rows if row["shard"] == shard)
        for shard in range(n_shards)
    ]
    sizes = [len(shard_slots) for shard_slots in slots]
    assert slots == [list(range(size)) for size in sizes]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1


def assert_files_hold_slots_in_order(output_dir):
    for shard_dir in output_dir.glob("shard=*"):
        slots = [
            slot
            for file in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.ParquetFile(file).read()["slot"]
        ]
        assert [slot.as_py() for slot in slots] == list(range(len(slots)))


def test_fisher_yates_positions_match_swaps_and_permutations_are_uniform(spark):
    steps_df = spark.range(4 * 4800).selectExpr("id DIV 4 AS bucket", "id % 4 AS step")
    bucket, step = col("bucket"), col("step")
    positions_df = steps_df.select(
        "*",
        swap_index(step, bucket, 5),
        _fisher_yates_position(step, lit(4), bucket, 5),
    )
    expected = defaultdict(lambda: [0, 1, 2, 3])
    actual = defaultdict(lambda: [None] * 4)
    for bucket_id, i, j, position in collect_sorted_tuples(positions_df):
        expected[bucket_id][i], expected[bucket_id][j] = (
            expected[bucket_id][j],
            expected[bucket_id][i],
        )
        actual[bucket_id][position] = i
    permutation_counts = Counter(map(tuple, expected.values()))
    assert actual == expected
    assert all(
        140 < permutation_counts[permutation] < 260
        for permutation in permutations(range(4))
    )


def test_shuffle_order_depends_on_seed_not_partitioning(spark):
    ids_df = spark.range(3000).toDF("doc_id")
    baseline, repartitioned, reseeded = (
        collect_sorted_tuples(
            shuffle_into_shards(df, 7, seed=seed, cell_rows=40),
            "shard",
            "slot",
            "doc_id",
        )
        for df, seed in [(ids_df, 1), (ids_df.repartition(3), 1), (ids_df, 2)]
    )
    order = np.array([doc_id for *_, doc_id in baseline])
    assert baseline == repartitioned != reseeded
    assert (
        abs(np.corrcoef(order, np.arange(3000))[0, 1]) < 0.08
        and 0.45 < np.mean(np.diff(order) > 0) < 0.55
    )


@pytest.mark.parametrize("n_rows", [0, 1, 5, 13])
def test_edge_case_rows_round_trip_in_slot_order(spark, tmp_path, n_rows):
    rows = make_edge_case_documents()[:n_rows]
    actual = collect_dicts(
        write_shards(
            with_clashing_columns(documents(spark, rows), "shard"),
            str(tmp_path / "out"),
            3,
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    assert preserves_clashing_columns(actual)
    assert_balanced_and_contiguous(actual, 3)
    assert_files_hold_slots_in_order(tmp_path / "out")


def test_global_order_matches_python_reference(spark, tmp_path):
    def spark_xxhash64(*values: int) -> int:
        """Reproduce Spark's ``xxhash64`` over the seed and the given longs, using each hash to seed the next."""
        state = xxh64_intdigest(struct.pack("<i", 9), 42)
        for value in values:
            state = xxh64_intdigest(struct.pack("<q", value), state)
        return int(np.uint64(state).astype(np.int64))

    cells = [
        [doc_id for doc_id in range(5000) if spark_xxhash64(doc_id) % 20 == cell_id]
        for cell_id in range(20)
    ]
    for cell_id, doc_ids in enumerate(cells):
        for step in range(len(doc_ids)):
            swap_position = spark_xxhash64(cell_id, step) % (step + 1)
            doc_ids[step], doc_ids[swap_position] = (
                doc_ids[swap_position],
                doc_ids[step],
            )
    shards_df = write_shards(
        spark.range(5000).toDF("doc_id"), str(tmp_path / "out"), 24, seed=9
    )
    assert [
        doc_id
        for *_, doc_id in collect_sorted_tuples(shards_df, "shard", "slot", "doc_id")
    ] == sum(cells, [])
    assert_files_hold_slots_in_order(tmp_path / "out")
    assert len(shards_df.inputFiles()) < 24 + 20


def test_partitions_are_sized_by_bytes(spark):
    df = spark.range(4000).selectExpr(
        "id AS doc_id", "array(map('k', repeat('x', 1000))) AS nested"
    )
    assert (
        max_partition_share(shuffle_into_shards(df, 3, bucket_bytes=100_000))
        * 4000
        * 1000
        < 1.4 * 100_000
    )


def test_skewed_key_is_spread_across_partitions_without_python_udfs(
    spark, no_broadcast
):
    skewed_df = spark.range(6000).selectExpr("IF(id % 2 = 0, NULL, id) AS doc_id")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        shuffled_df = shuffle_into_shards(
            skewed_df, 24, bucket_bytes=10_000, cell_rows=30
        )
        assert max_partition_share(shuffled_df) < 0.25
    assert_balanced_and_contiguous(collect_dicts(shuffled_df), 24)
    assert not any(
        keyword in get_executed_plan(shuffled_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_query_reports_size_and_checksum_of_every_document(spark, small_dir):
    actual = collect_dicts(queries.shuffled_shards(spark, small_dir))
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_records(small_dir, "documents")
    }
    expected = {
        doc_id: (len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert {
        row["doc_id"]: (row["size"], row["text_crc32"]) for row in actual
    } == expected
    assert_balanced_and_contiguous(actual, 24)
