from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit, raise_error

from atrium import scratch
from atrium.operators.frames import literal_frame
from atrium.quality.keys import KeyViolation
from atrium.runs import run_concurrently
from atrium.sinks import upkeep
from atrium.sinks.warehouse import ConcurrentModificationError, Table, Warehouse
from tests.support import collect_sorted_tuples

COUNTS = Table(
    "counts",
    "day int, key string, n int",
    key=("day", "key"),
    partition_by="day",
    nullable_key=True,
)
NOTES = Table("notes", "key string", key=("key",))


def counts(spark, *rows):
    return literal_frame(spark, rows, COUNTS.columns)


def notes(spark, *keys):
    return literal_frame(spark, [(key,) for key in keys], NOTES.columns)


def test_declared_table_is_initially_empty(warehouse):
    assert warehouse.read(COUNTS).columns == ["day", "key", "n"]
    assert warehouse.read(COUNTS).isEmpty()
    with pytest.raises(KeyError):
        warehouse.read("counts")


@pytest.mark.parametrize("name", ["../up", "a b", "", "t;drop", "é", "t\n"])
def test_unsafe_table_names_are_rejected(name):
    with pytest.raises(ValueError, match="not a valid name"):
        Table(name, "a int")


def test_failed_write_rolls_back_transaction(spark, warehouse):
    with warehouse.transaction() as transaction:
        transaction.append(NOTES, notes(spark, "old"))
    with pytest.raises(Exception, match="disk full"), warehouse.transaction(
        completes=("job", 1)
    ) as transaction:
        transaction.replace(NOTES, notes(spark, "new"))
        assert collect_sorted_tuples(transaction.read(NOTES)) == [("new",)]
        transaction.append(
            COUNTS, counts(spark, (1, "a", 1)).withColumn("n", raise_error("disk full"))
        )
    assert collect_sorted_tuples(warehouse.read(NOTES)) == [("old",)]
    assert not warehouse.has_completed("job", 1)


def test_task_retry_does_not_duplicate_or_double_count_rows(spark, warehouse):
    def fail_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 2 and TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("executor lost")
            yield batch

    df = spark.range(100_000, numPartitions=2).selectExpr(
        "id % 3 AS day", "CAST(id AS STRING) AS key", "1 AS n"
    )
    with warehouse.transaction() as transaction:
        assert transaction.append(
            COUNTS, df.mapInArrow(fail_first_attempt, df.schema)
        ) == {"rows": 100_000}
    assert collect_sorted_tuples(upkeep.audit_keys(warehouse), "n_rows", "passed") == [
        (100_000, True)
    ]


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    with warehouse.transaction() as transaction:
        transaction.upsert(
            COUNTS, counts(spark, (1, "a", 1), (2, "a", 1), (2, "b", 1), (None, "a", 1))
        )
    snapshot_df = warehouse.read(COUNTS)
    unaffected_files = warehouse.read(COUNTS, ["1"]).inputFiles()
    with warehouse.transaction() as transaction:
        metrics = transaction.upsert(
            COUNTS,
            counts(spark, (2, "a", None), (2, "c", 2), (3, "a", 2), (None, "a", 2)),
        )
    assert metrics == {"inserted": 2, "updated": 2}
    assert collect_sorted_tuples(warehouse.read(COUNTS)) == [
        (None, "a", 2),
        (1, "a", 1),
        (2, "a", None),
        (2, "b", 1),
        (2, "c", 2),
        (3, "a", 2),
    ]
    assert warehouse.read(COUNTS, ["1"]).inputFiles() == unaffected_files
    assert snapshot_df.count() == 4


@pytest.mark.parametrize(
    ("how", "keys", "cause"),
    [
        ("append", ["a"], "stored keys: 1"),
        ("append", ["b", None], "null key rows: 1"),
        ("append_new", ["b", "b"], "repeated keys: 1"),
        ("upsert", ["a", "a", "b"], "repeated keys: 1"),
        ("replace", ["c", "c"], "repeated keys: 1"),
    ],
)
def test_key_violation_rolls_back_transaction(spark, warehouse, how, keys, cause):
    with warehouse.transaction() as transaction:
        transaction.append(NOTES, notes(spark, "a"))
    with pytest.raises(
        KeyViolation, match=cause
    ), warehouse.transaction() as transaction:
        transaction.append(COUNTS, counts(spark, (1, "a", 1)))
        getattr(transaction, how)(NOTES, notes(spark, *keys))
    assert (
        collect_sorted_tuples(warehouse.read(NOTES)) == [("a",)]
        and warehouse.read(COUNTS).isEmpty()
    )


def test_key_validation_reads_only_affected_partitions(spark, warehouse):
    with warehouse.transaction() as transaction:
        transaction.append(COUNTS, counts(spark, (1, "a", 1), (2, "a", 1)))
        # Deliberately corrupt this partition's file so that any attempt to read it fails.
        (corrupt_file,) = transaction.read(COUNTS, ["1"]).inputFiles()
        Path(corrupt_file.removeprefix("file://")).write_text("not Parquet")
        transaction.append(COUNTS, counts(spark, (2, "b", 1)))
        with pytest.raises(KeyViolation):
            transaction.append(COUNTS, counts(spark, (2, "a", 1)))


def test_multi_task_append_writes_one_file_per_small_partition(spark, warehouse):
    df = spark.range(900, numPartitions=8).selectExpr(
        "id % 3 AS day", "id AS key", "1 AS n"
    )
    with warehouse.transaction() as transaction:
        transaction.append(COUNTS, df)
    assert len(warehouse.read(COUNTS).inputFiles()) == 3


def test_upsert_scales_bucket_count_and_rewrites_only_affected_buckets(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("atrium.sinks.warehouse.ROWS_PER_BUCKET", 50)
    table = Table("scores", "id bigint, n int", key=("id",), bucket_by=("id",))
    with warehouse.transaction() as transaction:
        for n_rows, n_files in [(200, 4), (250, 4), (1500, 30)]:
            transaction.upsert(table, spark.range(n_rows).withColumn("n", lit(0)))
            files_before = set(transaction.read(table).inputFiles())
            assert len(files_before) == n_files
        changes_df = literal_frame(spark, [(7, 1), (-7, 1)], "id int, n int")
        assert transaction.upsert(table, changes_df) == {"inserted": 1, "updated": 1}
    assert len(files_before - set(warehouse.read(table).inputFiles())) <= 2
    assert collect_sorted_tuples(warehouse.read(table).groupBy("n").count()) == [
        (0, 1499),
        (1, 2),
    ]


def test_append_new_is_idempotent(spark, warehouse):
    for expected in (2, 0):
        with warehouse.transaction() as transaction:
            assert transaction.append_new(
                COUNTS, counts(spark, (1, "a", 1), (1, None, 1))
            ) == {"inserted": expected}


def test_append_merges_schema_and_replace_overwrites_it(spark, warehouse):
    evolved_table = Table("notes", "`a.b` int")
    with warehouse.transaction() as transaction:
        transaction.append(NOTES, notes(spark, "x"))
        transaction.append(
            evolved_table, literal_frame(spark, [(1,)], evolved_table.columns)
        )
    assert collect_sorted_tuples(warehouse.read("notes")) == [(None, 1), ("x", None)]
    with warehouse.transaction() as transaction:
        transaction.replace(NOTES, notes(spark, "y"))
    assert collect_sorted_tuples(warehouse.read("notes")) == [("y",)]


def test_compaction_preserves_rows_and_leaves_old_directories_unreferenced(
    spark, warehouse
):
    for day, key in ((1, "a"), (2, "a"), (2, "b"), (2, "c")):
        with warehouse.transaction() as transaction:
            transaction.append(COUNTS, counts(spark, (day, key, 1)))
    rows_before = collect_sorted_tuples(warehouse.read(COUNTS))
    assert [upkeep.compact(warehouse, max_folders=2) for _ in range(2)] == [
        ["counts"],
        [],
    ]
    assert collect_sorted_tuples(warehouse.read(COUNTS)) == rows_before
    unused_paths = upkeep.find_unused_paths(warehouse)
    assert [Path(path).parent.name for path in unused_paths] == ["_commits"] * 4 + [
        "counts"
    ] * 3
    assert not any(
        path in file
        for path in unused_paths
        for file in warehouse.read(COUNTS).inputFiles()
    )


def test_stored_tables_can_be_queried_and_audited(spark, warehouse):
    with warehouse.transaction() as transaction:
        transaction.append(COUNTS, counts(spark, (1, "a", 5), (2, "a", 7)))
        transaction.append(NOTES, notes(spark, "a", "b"))
    assert collect_sorted_tuples(
        warehouse.query(
            "SELECT sum(n) FROM Counts JOIN notes USING (key) WHERE day > :day", day=1
        )
    ) == [(7,)]
    assert collect_sorted_tuples(warehouse.query("SELECT '{}'")) == [("{}",)]
    assert collect_sorted_tuples(
        upkeep.audit_keys(warehouse), "table_name", "passed"
    ) == [("counts", True), ("notes", True)]


def test_concurrent_transactions_conflict_only_on_same_table(spark, warehouse):
    with warehouse.transaction() as outer_transaction:
        outer_transaction.append(COUNTS, counts(spark, (1, "a", 1)))
        with warehouse.transaction() as inner_transaction:
            inner_transaction.append(NOTES, notes(spark, "a"))
    assert warehouse.table_names() == ["counts", "notes"]
    with pytest.raises(
        ConcurrentModificationError
    ), warehouse.transaction() as outer_transaction:
        outer_transaction.append_new(NOTES, notes(spark, "b"))
        with warehouse.transaction() as inner_transaction:
            inner_transaction.append_new(NOTES, notes(spark, "b"))
    assert collect_sorted_tuples(warehouse.read(NOTES)) == [("a",), ("b",)]


def test_warehouse_path_supports_special_characters(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "depósito 100%"))
    with warehouse.transaction() as transaction:
        transaction.append(COUNTS, counts(spark, (1, "a", 1)))
    assert collect_sorted_tuples(
        Warehouse(spark, warehouse.folder.path).read("counts")
    ) == [(1, "a", 1)]


def test_materialize_writes_to_checkpoint_directory(spark):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_SETTING))
    assert all(
        file.startswith(checkpoint_dir.as_uri())
        for file in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        (scoped_df,) = run_concurrently(
            spark, lambda: scratch.materialize(spark.range(3))
        )
        files = [Path(file.removeprefix("file://")) for file in scoped_df.inputFiles()]
        assert all(map(Path.exists, files))
    assert not any(map(Path.exists, files))
    assert unscoped_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_directory(spark, monkeypatch, master):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.not.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", master)
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.shared_folder(spark)
