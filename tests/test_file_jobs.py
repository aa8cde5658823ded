"""Tests for the file ingestion jobs. All input files, including the malformed ones, are synthetic."""

import os
from datetime import UTC

import pytest
from pyspark.sql.functions import spark_partition_id

from atrium.files import (
    drop_ingest,
    mailing_lists,
    members,
    receipts,
    subscriber_changes,
)
from atrium.files.inspection import get_latest_files
from atrium.operators.frames import literal_frame
from atrium.sinks.pipe_csv import hand_over
from atrium.sinks.warehouse import Warehouse
from atrium.sources import ranges
from atrium.sources.uploads import (
    file_name,
    list_folder_uploads,
    read_uploads_table,
    with_size,
)
from tests import file_model
from tests.support import (
    assert_same_rows,
    at,
    collect_dicts,
    make_raw_df,
    read_records,
    collect_sorted_tuples,
)

MONDAY = at("2025-11-10 06:00")
TUESDAY = at("2025-11-11 06:00")
UNSUBSCRIBES = mailing_lists.get_stream_table("UNSUBSCRIBES")


def uploads(spark, *files):
    records = (
        {
            "upload_id": upload_id,
            "file_path": path,
            "modified_at": modified_at,
            "file_bytes": content,
        }
        for upload_id, (path, modified_at, content) in enumerate(files)
    )
    return with_size(make_raw_df(spark, "landed_files", records))


def make_folder_uploads(spark, base_dir, *files):
    for name, modified_at, content in files:
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(content)
        os.utime(base_dir / name, (0, modified_at.replace(tzinfo=UTC).timestamp()))
    return list_folder_uploads(spark, str(base_dir))


@pytest.fixture
def opened(monkeypatch) -> list[tuple[str, int]]:
    """Record the file name and Spark partition ID of every file part read from a folder."""
    recorded_reads = []
    original_read_parts = ranges.read_parts

    def spy_read_parts(requested_parts):
        parts_df = original_read_parts(requested_parts)
        recorded_reads.extend(
            collect_sorted_tuples(
                parts_df.filter("content IS NOT NULL").select(
                    file_name(), spark_partition_id()
                )
            )
        )
        return parts_df

    monkeypatch.setattr(ranges, "read_parts", spy_read_parts)
    return recorded_reads


def test_malformed_snapshot_preserves_existing_rows_and_does_not_block_other_folders(
    spark, warehouse
):
    uploads_df = uploads(
        spark,
        ("lists/a/UNSUBSCRIBES/1.csv", MONDAY, "SubscriberID\né\n".encode("utf-16")),
        ("lists/b/UNSUBSCRIBES/1.csv", MONDAY, b"SubscriberID\n1\n2\n"),
        ("lists/a/UNSUBSCRIBES/2.csv", TUESDAY, b"SubscriberID\n7\n8,too wide\n"),
        (
            "lists/b/UNSUBSCRIBES/2.csv",
            TUESDAY,
            b"DateUnsubscribed,SubscriberID\nNULL,3\n",
        ),
        ("lists/c/UNSUBSCRIBES/2.csv", TUESDAY, b"SubscriberID\n" + b"9\n" * 100),
    )
    mailing_lists.sync_lists(warehouse, uploads_df, MONDAY, ["UNSUBSCRIBES"])
    report = mailing_lists.sync_lists(
        warehouse, uploads_df, TUESDAY, ["UNSUBSCRIBES"], max_bytes=100
    )

    stored_rows = collect_sorted_tuples(
        warehouse.read(UNSUBSCRIBES),
        "account",
        "subscriber_id",
        "date_unsubscribed",
        "loaded_at",
    )
    assert stored_rows == [("a", "é", None, MONDAY), ("b", "3", None, TUESDAY)]
    assert collect_sorted_tuples(
        report.breakdown(),
        "account",
        "status",
        "verdict",
        "rows_loaded",
        "bytes_processed",
    ) == [
        ("a", "failed", "bad_width", 0, 0),
        ("b", "success", "ok", 1, 37),
        ("c", "failed", "too_large", 0, 0),
    ]
    folder_counts = {"folders_success": 1, "folders_empty": 0, "folders_failed": 2}
    seconds = report.figures["duration_seconds"]
    timing_metrics = {"duration_seconds": seconds, "rows_per_second": 1 / seconds}
    assert report.figures == {
        **folder_counts,
        "rows_loaded": 1,
        "bytes_processed": 37,
        **timing_metrics,
    }


def test_sync_lists_rejects_unknown_streams(spark, warehouse):
    with pytest.raises(ValueError, match="unknown streams"):
        mailing_lists.sync_lists(warehouse, uploads(spark), MONDAY, ["BOUNCES"])


def test_get_latest_files_flags_oversized_files(spark):
    uploads_df = uploads(
        spark, ("a/x.csv", MONDAY, b"12345"), ("b/x.csv", MONDAY, b"1234")
    )
    assert collect_sorted_tuples(
        get_latest_files(uploads_df, max_bytes=4), "folder", "guard"
    ) == [("a/", "too_large"), ("b/", "ok")]


def test_refresh_members_tolerates_missing_categories_and_columns(spark, warehouse):
    assert members.refresh_members(warehouse).figures == {
        "rows": 0,
        "registered": 0,
        "quarantined": 0,
    }
    content = b"Id Nota,Id Cliente,Valor.Total\n1,007,2.50\n2,7,x\n3,7,\n1,007,4"
    drop_ingest.backfill(
        warehouse,
        uploads(spark, ("drop/s/notas_fiscais_2001_01_01.csv", MONDAY, content)),
        MONDAY,
    )
    assert [
        members.refresh_members(warehouse).figures["quarantined"] for _ in range(2)
    ] == [1, 0]
    assert collect_sorted_tuples(warehouse.read(members.MEMBERS)) == [
        ("007", 1, 0, 4, None, None, False, None, None),
        ("7", 1, 0, None, None, None, False, None, None),
    ]
    assert collect_sorted_tuples(
        warehouse.read(receipts.REJECTS), "row_no", "reason"
    ) == [(2, "bad_amount")]


def test_load_receipts_upserts_valid_rows_and_quarantines_invalid_rows_once(
    spark, warehouse
):
    header = "Id Nota,Valor.Total,Data Emissão\n"
    first_file = (
        "drop/s/notas_fiscais_2025_11_09.csv",
        MONDAY,
        f"{header}1,1.005,\n,2,\n2,1;5,\n3,3,ontem\n".encode(),
    )
    second_file = (
        "drop/s/notas_fiscais_2025_11_10.csv",
        TUESDAY,
        f"{header}1,,\n4,4,\n".encode(),
    )
    assert receipts.load_receipts(warehouse, uploads(spark, first_file)).figures == {
        "inserted": 1,
        "updated": 0,
        "quarantined": 3,
    }
    report = receipts.load_receipts(warehouse, uploads(spark, first_file, second_file))
    assert report.figures == {"inserted": 1, "updated": 1, "quarantined": 0}
    assert collect_sorted_tuples(
        warehouse.read(receipts.RECEIPTS), "id_nota", "valor_total", "n_versions"
    ) == [
        ("1", None, 2),
        ("4", 4, 1),
    ]
    assert collect_sorted_tuples(
        warehouse.read(receipts.REJECTS), "row_no", "reason"
    ) == [
        (2, "missing_id"),
        (3, "bad_amount"),
        (4, "bad_time"),
    ]


def test_folder_source_loads_like_table_source(spark, warehouse, tmp_path):
    base_dir = tmp_path / "caixa de entrada é"
    for name, modified_at, content in (
        ("old.csv", MONDAY, "1"),
        ("new 100%+é.csv", TUESDAY, "€"),
    ):
        path = base_dir / "lists/a b/UNSUBSCRIBES" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(f"SubscriberID\n{content}\n", "windows-1252")
        os.utime(path, (0, modified_at.replace(tzinfo=UTC).timestamp()))

    uploads_df = list_folder_uploads(spark, str(base_dir))
    assert collect_sorted_tuples(uploads_df, "modified_at") == [(MONDAY,), (TUESDAY,)]
    mailing_lists.sync_lists(warehouse, uploads_df, TUESDAY, ["UNSUBSCRIBES"])
    assert collect_sorted_tuples(
        warehouse.read(UNSUBSCRIBES), "account", "file_path", "subscriber_id"
    ) == [("a b", "lists/a b/UNSUBSCRIBES/new 100%+é.csv", "€")]


def test_folder_and_table_sources_handle_empty_and_hidden_files_identically(
    spark, tmp_path
):
    files = [
        (f"lists/{account}/UNSUBSCRIBES/{name}", modified_at, content)
        for account, latest_file in enumerate(
            [("new.csv", b""), ("_new.csv", b"SubscriberID\n2"), (".new.csv", b"x")]
        )
        for modified_at, (name, content) in [
            (MONDAY, ("old.csv", b"SubscriberID\n1")),
            (TUESDAY, latest_file),
        ]
    ]
    drop_files = {"a.csv": b"", "_a.csv": b"A", ".a.csv": b"A\n1"}
    files += [
        (f"drop/_s/{name}", MONDAY, content) for name, content in drop_files.items()
    ]
    for uploads_df in (
        make_folder_uploads(spark, tmp_path, *files),
        uploads(spark, *files),
    ):
        verdicts_df = mailing_lists.verdicts(
            mailing_lists.read_latest_snapshots(uploads_df, TUESDAY)
        )
        verdicts = collect_sorted_tuples(
            verdicts_df.select("account", file_name(), "verdict")
        )
        assert verdicts == [
            ("0", "new.csv", "empty"),
            ("1", "_new.csv", "ok"),
            ("2", "old.csv", "ok"),
        ]
        manifest = collect_sorted_tuples(
            drop_ingest.dry_run(uploads_df, [TUESDAY]),
            "filename",
            "status",
            "rows_read",
        )
        assert manifest == [
            (".a.csv", "success", 1),
            ("_a.csv", "success", 0),
            ("a.csv", "failed", 0),
        ]


def test_superseded_and_oversized_snapshots_are_not_read(
    spark, warehouse, tmp_path, opened
):
    files = [
        ("lists/a/UNSUBSCRIBES/old.csv", MONDAY, b"SubscriberID\n1"),
        ("lists/a/UNSUBSCRIBES/new.csv", TUESDAY, b"SubscriberID\n2"),
        ("lists/b/UNSUBSCRIBES/huge.csv", TUESDAY, b"SubscriberID" + b"\n3" * 99),
    ]
    mailing_lists.sync_lists(
        warehouse,
        make_folder_uploads(spark, tmp_path / "in", *files),
        TUESDAY,
        max_bytes=100,
    )
    assert [name for name, _ in opened] == ["new.csv"]


def test_spark_job_count_does_not_grow_with_category_count(spark, tmp_path):
    def count_ingest_jobs(n_categories: int) -> int:
        uploads_df = uploads(
            spark,
            *(
                (f"drop/{n}/export_{n % n_categories}.csv", MONDAY, b"Id\n1")
                for n in range(40)
            ),
        )
        spark.sparkContext.setJobGroup(f"{n_categories} categories", "ingest")
        drop_ingest.ingest_file_drops(
            Warehouse(spark, str(tmp_path / str(n_categories))), uploads_df, MONDAY
        )
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(
                f"{n_categories} categories"
            )
        )

    assert 0 < count_ingest_jobs(40) <= count_ingest_jobs(1) + 2


def test_change_log_handles_out_of_order_subscriber_snapshots(
    spark, warehouse, awkward_dir
):
    uploads_df = read_uploads_table(spark, awkward_dir)
    for batch_df in (uploads_df.filter("upload_id % 2 = 0"), uploads_df):
        subscriber_changes.update_change_log(warehouse, batch_df)
    assert not any(
        subscriber_changes.update_change_log(warehouse, uploads_df).figures.values()
    )
    expected = file_model.subscriber_change_log(
        read_records(awkward_dir, "landed_files")
    )
    assert_same_rows(warehouse.read(subscriber_changes.CHANGES), expected)


def test_pipe_csv_export_quotes_all_fields_and_round_trips_special_characters(
    spark, tmp_path
):
    df = literal_frame(
        spark, [(1, ' a"b|c\\\n é', None)], "id int, note string, nothing string"
    ).coalesce(1)
    assert collect_dicts(hand_over(df, str(tmp_path / "out"))) == [
        {"id": 1, "note": 'a"b|c\\\n é', "nothing": None}
    ]
    (output_file,) = (tmp_path / "out").glob("*.csv")
    assert (
        output_file.read_bytes().decode()
        == '"id"|"note"|"nothing"\n"1"|" a""b|c\\\n é"|""\n'
    )
