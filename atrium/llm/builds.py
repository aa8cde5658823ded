"""Resumable long-running jobs: each completed step is checkpointed so that a new application can resume from it.

A step writes to a uniquely named subfolder and then publishes a small manifest, ``NAME.json``, that
points to it. A step without a manifest is incomplete; its subfolder is never read or cleaned up.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64, zeroifnull
from pyspark.sql.types import StructType

from atrium.filesystem import Folder
from atrium.scratch import scratch_scope, short_lived_shuffles

_INPUTS_FILENAME = "inputs.txt"


@dataclass(frozen=True)
class Step:
    """A completed step. If ``resumed``, an earlier run completed it and ``seconds`` is the original duration."""

    name: str
    path: str
    n_rows: int
    seconds: float
    resumed: bool


class Build:
    """A sequence of steps checkpointed in one folder. The input tables must be plain file scans.

    Raises ``ValueError`` if the folder was built from different or since-modified files, or with other ``settings``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        inputs: Sequence[DataFrame],
        settings: object = None,
    ):
        self.steps: list[Step] = []
        self._spark = spark
        self._folder = Folder(spark, path)
        fingerprints = " ".join([*map(_fingerprint, inputs), repr(settings)])
        if not self._folder.names(_INPUTS_FILENAME):
            self._folder.publish_text(_INPUTS_FILENAME, fingerprints)
        elif self._folder.read_text(_INPUTS_FILENAME) != fingerprints:
            raise ValueError(
                f"{path} was built from other input or with other settings; name a new folder"
            )

    def step(self, name: str, write: Callable[[str], DataFrame]) -> DataFrame:
        """Return a step's output. If not yet checkpointed, ``write`` must write it to a new path and read it back."""
        resumed = bool(self._folder.names(f"{name}.json"))
        if not resumed:
            self._folder.publish_text(
                f"{name}.json", json.dumps(self._attempt(name, write))
            )
        manifest = json.loads(self._folder.read_text(f"{name}.json"))
        path = self._folder.child(manifest["folder"])
        self.steps.append(
            Step(name, path, manifest["n_rows"], manifest["seconds"], resumed)
        )
        return self._spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
            path
        )

    def _attempt(self, name: str, write: Callable[[str], DataFrame]) -> dict:
        folder = f"{name}-{uuid.uuid4().hex}"
        start_time = time.monotonic()
        with scratch_scope(self._spark), short_lived_shuffles(self._spark):
            df = write(self._folder.child(folder))
        seconds = round(time.monotonic() - start_time, 1)
        return {
            "folder": folder,
            "n_rows": df.count(),
            "seconds": seconds,
            "schema": df.schema.jsonValue(),
        }


def _fingerprint(table: DataFrame) -> str:
    """Hash the paths, sizes and modification times of a table's files."""
    metadata = table.metadataColumn("_metadata")
    file_hash = xxhash64(
        *(
            metadata[name]
            for name in ("file_path", "file_size", "file_modification_time")
        )
    )
    return str(
        table.select(file_hash.alias("file"))
        .distinct()
        .agg(zeroifnull(bit_xor("file")))
        .first()[0]
    )
