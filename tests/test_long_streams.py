"""Tests for per-batch cost in long-running streams."""

from pyspark.sql import functions as F
from atrium.operators import seek
from atrium.operators.frames import estimated_bytes
from atrium.scratch import materialize
from atrium.sinks.warehouse import Table
from tests.support import collect_sorted_tuples


def test_compacting_small_appends_does_not_rewrite_large_folder(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("atrium.sinks.warehouse.MAX_APPENDED_FOLDERS", 2)
    table = Table("numbers", "id bigint", partition_by="id % 2")
    with warehouse.transaction() as transaction:
        transaction.append(table, spark.range(10_000))
        large_files = set(transaction.read(table).inputFiles())
        for row_id in (-2, -4, -6):
            transaction.append(table, spark.range(row_id, row_id + 1))
        expected_rows = collect_sorted_tuples(transaction.read(table))
        transaction.join_appends(table)
    files = set(warehouse.read(table).inputFiles())
    assert (
        large_files < files
        and len(files - large_files) == 1
        and collect_sorted_tuples(warehouse.read(table)) == expected_rows
    )


def test_prefilter_is_skipped_when_key_count_is_high_relative_to_table_size(
    spark, monkeypatch
):
    stored_df = materialize(spark.range(5000).select(F.hex("id").alias("name")))
    monkeypatch.setattr(seek, "SMALLEST_TABLE_BYTES", estimated_bytes(stored_df))
    assert seek.prefilter_by_keys(stored_df, stored_df.limit(5), ["name"]).count() == 5
    assert (
        seek.prefilter_by_keys(stored_df, stored_df.limit(1000), ["name"]) is stored_df
    )
