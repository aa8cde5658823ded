"""Tests for folder monitoring against the local filesystem."""

import os
import time
from pathlib import Path

import pyarrow as pa
import pytest
from atrium.sources import folders
from tests.support import collect_sorted_tuples


@pytest.fixture
def folder(tmp_path) -> Path:
    (tmp_path / "entregas 100%").mkdir()
    return tmp_path / "entregas 100%"


def write_file(folder: Path, name: str, content: str, mtime: int | None = None) -> None:
    (folder / name).parent.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text(content)
    if mtime:
        os.utime(folder / name, (mtime, mtime))


def test_flat_folder_is_listed_lazily_in_batches(spark, folder, monkeypatch):
    for index in range(25):
        write_file(folder, f"{index}.csv", "x" * index)
    files_df = folders.list_files(spark, folder.as_uri())
    assert collect_sorted_tuples(files_df, "size_bytes", "file_path") == [
        (index, f"{index}.csv") for index in range(25)
    ]

    entries = os.scandir(folder)
    monkeypatch.setattr(folders, "_ENTRIES_PER_BATCH", 10)
    with monkeypatch.context() as patch:
        patch.setattr(os, "scandir", lambda _: entries)
        batches = folders._list_folders(
            folder.as_uri(), [pa.record_batch({"file_path": [""]})]
        )
        assert (len(next(batches)), len(list(entries))) == (10, 15)
