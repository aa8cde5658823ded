"""Self-contained JSON documents of any size: ``{"organizationId": ..., "schema": ..., "items": [...]}``.

Items are sorted and written in parallel as numbered part files. One task per payload then streams its parts
in chunks between the document's header and footer, so no item passes through the driver. Output goes to a
temporary file that is renamed once complete, so the latest copy is replaced atomically.

Each item is on its own line, so a payload can be read back in parallel.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack
from datetime import datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    to_json,
)

from atrium.filesystem import Folder
from atrium.operators.frames import literal_frame
from atrium.operators.ordered import with_position
from atrium.quality.names import require_identifier
from atrium.scratch import materialize_steps, materialize_unless_scan, scratch_path
from atrium.shipping import ship_package
from atrium.sinks.json_export import to_field_specs, to_spark_ddl
from atrium.sources.folders import open_folder

WRITTEN_PAYLOADS_SCHEMA = (
    "payload string, path string, latest_path string, n_items long, n_bytes long"
)

_JSON_SUFFIX = "]}"
_BUFFER_BYTES = 8 << 20


class JsonPayloads:
    """The payloads in one folder, each as ``NAME_TIME.json`` and ``NAME_latest.json``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def publish(
        self,
        df: DataFrame,
        names: Sequence[str],
        exported_at: datetime,
        organization_id: int,
        schema_name: str,
    ) -> DataFrame:
        """Write the named payloads, including empty ones, and return their paths, ``n_items`` and ``n_bytes``.

        ``df`` must have the columns ``payload`` (payload name), ``order`` (sort key) and ``item`` (struct).
        Numbers are cast to floats and other types to strings. Nulls are preserved.
        """
        ship_package(self._spark)
        fields = to_field_specs(df.schema["item"].dataType)
        header = {
            "organizationId": organization_id,
            "schema": {"name": schema_name, "fields": fields},
            "items": [],
        }
        item_json = to_json(
            col("item").cast(f"struct<{to_spark_ddl(fields)}>"),
            {"ignoreNullFields": "false"},
        )
        lines_df = df.select(
            "payload", "order", concat(lit(","), item_json).alias("line")
        )
        names_df = literal_frame(
            self._spark,
            [(require_identifier(name),) for name in names],
            "payload string",
        )

        def write_payloads() -> DataFrame:
            parts_dir = Folder(self._spark, scratch_path(self._spark, "parts"))
            sorted_df = (
                materialize_unless_scan(lines_df)
                .repartitionByRange(*lines_df.columns)
                .sortWithinPartitions(*lines_df.columns)
            )
            sorted_df.drop("order").write.partitionBy("payload").text(
                parts_dir.path, compression="none"
            )
            json_prefix = json.dumps(header, ensure_ascii=False).removesuffix(
                _JSON_SUFFIX
            )
            assemble = partial(
                _assemble_payloads,
                parts_dir.uri(),
                self._folder.uri(),
                json_prefix,
                f"{exported_at:%Y%m%d_%H%M%S}",
            )
            return names_df.repartitionByRange(
                max(1, len(names)), "payload"
            ).mapInArrow(assemble, WRITTEN_PAYLOADS_SCHEMA)

        return materialize_steps(self._spark, write_payloads, "payloads")

    def latest(self, names: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Read the latest payloads, returning their headers and each ``item`` as JSON with a 1-based ``item_no``."""
        raw_df = self._spark.read.text(
            [self._folder.child(f"{name}_latest.json") for name in names], lineSep="\n"
        )
        lines_df = raw_df.select(
            regexp_replace("_metadata.file_name", r"_latest\.json\z", "").alias(
                "payload"
            ),
            struct(
                "_metadata.file_block_start",
                monotonically_increasing_id().alias("line_no"),
            ).alias("place"),
            col("value").alias("line"),
        )
        numbered_df = materialize_steps(
            self._spark,
            lambda: with_position(lines_df, ["payload"], ["place"]),
            "lines",
        )
        line = col("line")
        is_header = col("n_before") == 0
        header = _parse_header(concat(line, lit(_JSON_SUFFIX)))
        headers_df = (
            numbered_df.filter(is_header)
            .select("payload", header.alias("head"))
            .select("payload", "head.*")
        )
        items_df = numbered_df.filter(~is_header & (line != _JSON_SUFFIX))
        return headers_df, items_df.selectExpr(
            "payload", "n_before AS item_no", "substr(line, 2) AS item"
        )


def _parse_header(header_json: Column) -> Column:
    schema = "organizationId bigint, schema struct<name: string, fields: array<struct<name: string, type: string>>>"
    return from_json(header_json, schema, {"mode": "FAILFAST"})


def _assemble_payloads(
    parts_uri: str,
    folder_uri: str,
    opening: str,
    timestamp: str,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    filesystem, root = open_folder(folder_uri)
    for name in (name for batch in batches for name in batch["payload"].to_pylist()):
        filesystem.create_dir(root)
        temp_paths = {
            f"{root}/{name}_{suffix}.json": f"{root}/.draft-{uuid.uuid4().hex}"
            for suffix in (timestamp, "latest")
        }
        n_lines = n_bytes = 0
        with ExitStack() as stack:
            streams = [
                stack.enter_context(filesystem.open_output_stream(temp_path))
                for temp_path in temp_paths.values()
            ]
            for chunk in chain(
                [f"{opening}\n".encode()],
                _items(parts_uri, name),
                [_JSON_SUFFIX.encode()],
            ):
                n_lines, n_bytes = n_lines + chunk.count(b"\n"), n_bytes + len(chunk)
                for stream in streams:
                    stream.write(chunk)
        for path, temp_path in temp_paths.items():
            filesystem.move(temp_path, path)
        versioned_path, latest_path = temp_paths
        summary = {
            "payload": name,
            "path": versioned_path,
            "latest_path": latest_path,
            "n_items": n_lines - 1,
            "n_bytes": n_bytes,
        }
        yield pa.RecordBatch.from_pylist([summary])


def _items(parts_uri: str, name: str) -> Iterator[bytes]:
    """Stream a payload's part files in part number order, replacing the first item's leading comma with a space."""
    filesystem, root = open_folder(parts_uri)
    file_infos = filesystem.get_file_info(
        fs.FileSelector(f"{root}/payload={name}", allow_not_found=True)
    )
    parts = (
        (int(info.base_name.split("-")[1]), info.path)
        for info in file_infos
        if info.base_name.startswith("part-")
    )
    is_first = True
    for _, path in sorted(parts):
        with filesystem.open_input_stream(path) as stream:
            while chunk := stream.read(_BUFFER_BYTES):
                yield b" " + chunk[1:] if is_first else chunk
                is_first = False
