"""Build the camera dimension from the camera directory's three response types: unit pages, units and videos."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    col,
    collect_set,
    count,
    count_if,
    explode,
    explode_outer,
    lag,
    lower,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from atrium.functions.json_values import (
    as_struct,
    as_struct_array,
    as_written,
    is_present,
    quote_numbers,
    with_parsed_json,
)
from atrium.functions.text import trimmed_or_null
from atrium.functions.times import interval_since_epoch
from atrium.operators.frames import with_expensive_columns
from atrium.operators.joins import anchor, extract_anchors
from atrium.operators.latest import first_per_key, last_per_key
from atrium.runs import RunReport, log_report, run_concurrently
from atrium.scratch import cached
from atrium.sinks.warehouse import Table, Warehouse
from atrium.sources.tables import filter_by_runs

# Maps each endpoint to its payload field and, for array payloads, the fields to extract from each element.
PAYLOAD_FIELDS = {
    "units": ("items", ("id", "name")),
    "unit": ("videos", ("id",)),
    "video": ("name", None),
}

CAMERAS = Table(
    "dim_camera",
    """id_unit string, id_camera string, ds_camera string, id_shopping bigint, ds_sigla string,
    ds_shopping string, dt_criacao timestamp_ntz""",
    key=("id_unit", "id_camera"),
    bucket_by=("id_camera",),
)


def answers(responses: DataFrame, endpoint: str) -> DataFrame:
    """Extract ``payload`` from an endpoint's responses, keeping only JSON objects whose payload field has a value."""
    payload_field, element_fields = PAYLOAD_FIELDS[endpoint]

    def to_string_struct(element: Column) -> Column:
        return struct(
            *(as_written(element[name]).alias(name) for name in element_fields)
        )

    value = col("value")
    body = quote_numbers(col("body_json"), ["id", "name"])
    parsed = with_expensive_columns(
        with_parsed_json(responses.filter(col("endpoint") == endpoint), body),
        value=as_struct(col("document"), [payload_field])[payload_field],
        payload=(
            transform(as_struct_array(value, element_fields), to_string_struct)
            if element_fields
            else as_written(value)
        ),
    )
    return parsed.filter(is_present(value)).select(
        "run_at", "object_id", "response_id", "payload"
    )


def parse_units(responses: DataFrame) -> DataFrame:
    """Explode the unit pages into one row per unit occurrence, with its trimmed name."""
    items = answers(responses, "units").select(
        "run_at", "response_id", posexplode("payload").alias("place", "unit")
    )
    return items.filter(col("unit.id") != "").select(
        "run_at",
        "response_id",
        "place",
        col("unit.id").alias("id_unit"),
        trimmed_or_null(col("unit.name")).alias("ds_shopping"),
    )


def parse_unit_cameras(responses: DataFrame) -> DataFrame:
    """Return the cameras listed in the latest response for each run and unit."""
    latest = last_per_key(
        answers(responses, "unit"), ["run_at", "object_id"], ["response_id"]
    )
    cameras = latest.select(
        "run_at",
        col("object_id").alias("id_unit"),
        explode(array_distinct("payload.id")).alias("id_camera"),
    )
    return cameras.filter(col("id_camera") != "")


def with_mall(units: DataFrame, malls: DataFrame) -> DataFrame:
    """Match each distinct unit to the first listed mall with a name key in the unit's name, and add ``n_matches``."""
    name_keys = malls.select(
        "mall_no", "ds_sigla", explode("name_keys").alias("key")
    ).filter(col("key") != "")
    unit_name = lower("ds_shopping")
    joined = units.withColumn("anchor", explode_outer(extract_anchors(unit_name))).join(
        name_keys,
        (col("anchor") == anchor(col("key"))) & unit_name.contains(col("key")),
        "left",
    )
    mall = when(col("key").isNotNull(), struct("mall_no", "ds_sigla"))
    matches_by_unit = joined.groupBy(*units.columns).agg(
        collect_set(mall).alias("malls")
    )
    first_match = array_min("malls")
    return matches_by_unit.select(
        *units.columns,
        first_match["mall_no"].alias("id_shopping"),
        first_match["ds_sigla"].alias("ds_sigla"),
        size("malls").cast("bigint").alias("n_matches"),
    )


def get_units_per_run(responses: DataFrame, malls: DataFrame) -> DataFrame:
    """Return each run's deduplicated units with their mall."""
    units = last_per_key(
        parse_units(responses), ["run_at", "id_unit"], ["response_id", "place"]
    )
    return with_mall(units.select("run_at", "id_unit", "ds_shopping"), malls)


def get_cameras_per_run(responses: DataFrame, units: DataFrame) -> DataFrame:
    """Return each run's dimension rows, with the run timestamp as ``dt_criacao``."""
    camera_names = last_per_key(
        answers(responses, "video"), ["run_at", "object_id"], ["response_id"]
    ).select(
        "run_at",
        col("object_id").alias("id_camera"),
        trimmed_or_null(col("payload")).alias("ds_camera"),
    )
    cameras = (
        parse_unit_cameras(responses)
        .join(units, ["run_at", "id_unit"])
        .join(camera_names, ["run_at", "id_camera"], "left")
    )
    return cameras.withColumnRenamed("run_at", "dt_criacao").select(
        *CAMERAS.schema.names
    )


def build_camera_dimension(responses: DataFrame, units: DataFrame) -> DataFrame:
    """Return the latest row per unit and camera, equivalent to upserting all runs in order."""
    return last_per_key(
        get_cameras_per_run(responses, units), CAMERAS.key, ["dt_criacao"]
    )


def merge_counts(cameras_per_run: DataFrame) -> DataFrame:
    """Count inserted, updated, changed and unmapped rows per run in the output of :func:`get_cameras_per_run`."""
    attributes = struct("ds_camera", "ds_sigla", "ds_shopping")
    stored = col("stored")
    # Each unit and camera has one row per run.
    previous_attributes = lag(attributes).over(
        Window.partitionBy(*CAMERAS.key).orderBy("dt_criacao")
    )
    return (
        cameras_per_run.withColumn("stored", previous_attributes)
        .groupBy(col("dt_criacao").alias("run_at"))
        .agg(
            count_if(stored.isNull()).alias("rows_inserted"),
            count(stored).alias("rows_updated"),
            count_if(stored != attributes).alias("rows_changed"),
            count_if(col("ds_sigla").isNull()).alias("rows_unmapped"),
        )
    )


def map_cameras_to_malls(dimension: DataFrame) -> DataFrame:
    """Map each camera to the mall of its most recent unit."""
    assignments = dimension.select("id_camera", "id_unit", "ds_sigla", "dt_criacao")
    newest_first = [-interval_since_epoch(col("dt_criacao")), "id_unit"]
    return first_per_key(assignments, ["id_camera"], newest_first).select(
        "id_camera", "ds_sigla"
    )


def load_cameras(
    warehouse: Warehouse,
    responses: DataFrame,
    malls: DataFrame,
    runs: Collection[datetime] | None = None,
) -> RunReport:
    """Upsert the cameras from the given runs (all runs by default). An older run never overwrites a newer one."""
    responses = filter_by_runs(responses, runs)
    with warehouse.transaction() as transaction, cached(
        get_units_per_run(responses, malls)
    ) as units:
        unmapped = units.filter(col("ds_sigla").isNull())
        upsert_metrics, n_unmapped = run_concurrently(
            warehouse.spark,
            lambda: transaction.upsert(
                CAMERAS,
                build_camera_dimension(responses, units),
                newer_by=["dt_criacao"],
            ),
            unmapped.select("id_unit").distinct().count,
        )
    breakdown = unmapped.select("id_unit", "ds_shopping").distinct
    return log_report(
        "cameras",
        RunReport(
            {**upsert_metrics, "unmapped_units": n_unmapped}, breakdown=breakdown
        ),
    )
