"""Tests for listing a folder from an object store inventory report."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from atrium.sources.uploads import list_folder_uploads
from tests.support import collect_sorted_tuples


def write_files(folder, contents):
    for name, text in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text)
        # Backdate the file: run timestamps have whole-second precision, and a run skips files that arrived later.
        os.utime(folder / name, (1_000_000, 1_000_000))


def write_inventory_report(folder, names, key_column="key") -> str:
    """Write a synthetic inventory report that treats the local filesystem as the bucket, and return its path."""
    keys = [name and str(folder).lstrip("/") + name for name in names]
    path = folder.parent / f"inventory-{key_column}"
    pq.write_table(pa.table({key_column: pa.array(keys, pa.string())}), path)
    return str(path)


def test_inventory_listing_reflects_current_file_state(spark, tmp_path):
    folder = tmp_path / "in box"
    write_files(folder, {"a.csv": "id\n1", "_empty.csv": "", "sub/ação 1.csv": "id"})
    write_files(tmp_path, {"outside.csv": "id", "in boxes/a.csv": "id"})
    existing_names = ["/a.csv", "/a.csv", "/_empty.csv", "/sub/ação 1.csv"]
    ignored_names = [
        "/gone.csv",
        "/",
        "/sub",
        "/sub/",
        "es/a.csv",
        "/../outside.csv",
        "/./a.csv",
        "//a.csv",
        None,
    ]
    uploads_df = list_folder_uploads(
        spark,
        str(folder),
        write_inventory_report(folder, existing_names + ignored_names),
    )
    assert collect_sorted_tuples(uploads_df) == collect_sorted_tuples(
        list_folder_uploads(spark, str(folder))
    )
    assert uploads_df.count() == 3


def test_inventory_report_may_be_empty_but_requires_key_or_name_column(spark, tmp_path):
    write_files(folder := tmp_path / "files", {"a.csv": "id"})
    assert list_folder_uploads(
        spark, str(folder), write_inventory_report(folder, [], "name")
    ).isEmpty()
    with pytest.raises(ValueError, match="key or name"):
        list_folder_uploads(
            spark, str(folder), write_inventory_report(folder, ["/a.csv"], "etag")
        )
