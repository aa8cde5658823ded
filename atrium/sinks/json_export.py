"""JSON exports with an explicit schema, stored as timestamped versions with a pointer to the latest.

Each export directory contains ``header.json`` (organization, schema and items path) and ``items/``
(JSON Lines files written in parallel). The export is then published by writing a sequentially numbered
copy of the header to ``latest/``, so readers that use the highest number never see a partial export.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import NumericType, StructType

from atrium.filesystem import Folder
from atrium.operators.frames import conform_to_schema, quoted

# The two field types supported by the downstream consumer, mapped to Spark types.
FIELD_TYPES = {"float": "double", "string": "string"}


@dataclass(frozen=True)
class Export:
    version: str
    header: dict
    items: DataFrame


class JsonExports:
    """Publish and read versioned JSON exports in a directory."""

    def __init__(
        self, spark: SparkSession, path: str, organization_id: int, schema_name: str
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._organization_id = organization_id
        self._schema_name = schema_name

    def publish(self, df: DataFrame, exported_at: datetime) -> Export:
        """Publish a new latest version. Cast numbers to floats and other types to strings, preserving nulls."""
        fields = to_field_specs(df.schema)
        version = f"{exported_at:%Y%m%d_%H%M%S}-{uuid.uuid4().hex[:8]}"
        observation = Observation()
        items_df = conform_to_schema(df, to_spark_ddl(fields)).observe(
            observation, count("*").alias("items")
        )
        items_df.write.json(
            self._folder.child(f"{version}/items"),
            ignoreNullFields=False,
            encoding="UTF-8",
        )
        header = {
            "organizationId": self._organization_id,
            "schema": {"name": self._schema_name, "fields": fields},
            "version": version,
            "items": {"path": f"{version}/items", "count": observation.get["items"]},
        }
        header_json = json.dumps(header, ensure_ascii=False, indent=2)
        self._folder.publish_text(f"{version}/header.json", header_json)
        latest_file = self._folder.last_name("latest/*.json") or "0.json"
        self._folder.publish_text(
            f"latest/{int(latest_file.removesuffix('.json')) + 1:012d}.json",
            header_json,
        )
        return self._opened(header)

    def versions(self) -> list[str]:
        """List the completed export versions, oldest first."""
        return [
            name
            for name in self._folder.names("[0-9]*")
            if self._folder.names(f"{name}/header.json")
        ]

    def read(self, version: str) -> Export:
        return self._opened(
            json.loads(self._folder.read_text(f"{version}/header.json"))
        )

    def latest(self) -> Export:
        latest_file = self._folder.last_name("latest/*.json")
        if latest_file is None:
            raise FileNotFoundError(f"nothing has been exported to {self._folder.path}")
        return self._opened(json.loads(self._folder.read_text(f"latest/{latest_file}")))

    def _opened(self, header: dict) -> Export:
        schema = to_spark_ddl(header["schema"]["fields"])
        items_df = self._spark.read.json(
            self._folder.child(header["items"]["path"]), schema, mode="FAILFAST"
        )
        return Export(header["version"], header, items_df)


def to_field_specs(schema: StructType) -> list[dict]:
    return [
        {
            "name": field.name,
            "type": "float" if isinstance(field.dataType, NumericType) else "string",
        }
        for field in schema
    ]


def to_spark_ddl(fields: list[dict]) -> str:
    return ", ".join(
        f"{quoted(field['name'])} {FIELD_TYPES[field['type']]}" for field in fields
    )
