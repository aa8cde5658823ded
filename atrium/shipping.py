"""Distribute this package to the executors so their Python workers can import it."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from atrium.filesystem import Folder
from atrium.scratch import shared_folder

_PACKAGE_DIR = Path(__file__).parent
_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Zip and ship the package to the executors once per application, so they don't need it installed."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(
            zip_buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for source_path in _PACKAGE_DIR.rglob("*.py"):
                archive.write(source_path, source_path.relative_to(_PACKAGE_DIR.parent))
        folder = Folder(
            spark, Folder(spark, shared_folder(spark)).child_until_exit("atrium")
        )
        archive_name = f"atrium-{uuid.uuid4().hex}.zip"
        folder.publish(archive_name, zip_buffer.getvalue())
        sc.addPyFile(folder.child(archive_name))
        _shipped_app_ids.add(sc.applicationId)
