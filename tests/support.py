"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock
from urllib.parse import unquote

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from atrium.operators.frames import literal_frame
from atrium.sinks.warehouse import Transaction
from atrium.sources.tables import SCHEMAS
from atrium.sql_checks import load_check_sql
from atrium.weather.documents import DAY_FIELDS

at = datetime.fromisoformat


def make_arrow_table(table_name: str, records: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named raw table's schema, filling missing columns with null."""
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def make_raw_df(
    spark: SparkSession, table_name: str, records: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, records), SCHEMAS[table_name]
    )


def write_data_dir(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write the raw tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, ())),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def make_weather_response(response_id: int, run_at: datetime, n_days: int) -> dict:
    """Build a valid weather API response record for city 1."""
    daily_forecast = dict.fromkeys(DAY_FIELDS, "1") | {
        "full_date": f"{run_at:%d/%m/%Y}"
    }
    body = {
        "valid_key": True,
        "results": {
            "city": "Vila",
            "temp": 20,
            "humidity": 50,
            "forecast": [daily_forecast] * n_days,
        },
    }
    return {
        "response_id": response_id,
        "endpoint": "weather",
        "run_at": run_at,
        "id_cidade": 1,
        "body_json": json.dumps(body),
    }


def read_records(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sorted(
        _arrow_to_tuples((df.select(*columns) if columns else df).toArrow()),
        key=_row_sort_key,
    )


def evaluate(
    spark: SparkSession, column_fn, values: Iterable, data_type: str = "string"
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = literal_frame(spark, enumerate(values), f"place int, value {data_type}")
    result: Column = column_fn(col("value"))
    return [
        row["result"]
        for row in collect_dicts(df.orderBy("place").select(result.alias("result")))
    ]


def max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [
        partition["count"]
        for partition in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def get_executed_plan(df: DataFrame) -> str:
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a DataFrame and count the rows read from Parquet. It must have been planned with AQE disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def count_rows_on_disk(folder: str) -> int:
    """Count the rows in all Parquet files under ``folder``, including superseded files."""
    return sum(
        pq.read_metadata(file).num_rows for file in Path(folder).rglob("*.parquet")
    )


def corrupt_input_files(df: DataFrame) -> None:
    """Simulate corruption by overwriting a DataFrame's input files so that any read of them fails."""
    for file in df.inputFiles():
        Path(unquote(file.removeprefix("file://"))).write_text("not Parquet")


def count_unbounded_broadcasts(plan: str) -> int:
    """Count the broadcast exchanges whose input is not bounded by a top-N limit."""
    return len(re.findall(r"BroadcastExchange.*\n(?!.*TakeOrderedAndProject)", plan))


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(
    result: DataFrame | pa.Table, check_name: str, data_dir: str
) -> None:
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(data_dir, load_check_sql(check_name))
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, _arrow_to_tuples(expected))


def assert_same_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows and duplicate counts match, ignoring order. Only floats are compared with a tolerance."""
    actual_counts = Counter(
        _arrow_to_tuples(result.toArrow() if isinstance(result, DataFrame) else result)
    )
    expected_counts = Counter(expected)
    unexpected = sorted((actual_counts - expected_counts).elements(), key=_row_sort_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=_row_sort_key)
    assert len(unexpected) == len(
        missing
    ), f"surplus {unexpected[:3]}, missing {missing[:3]}"
    for actual_row, expected_row in zip(unexpected, missing, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def fail_writes_to(table_name: str) -> Iterator[None]:
    """Simulate a job failure by raising ``OSError`` on writes to the given table."""
    original_write = Transaction._write

    def write_or_fail(transaction, table, *args):
        if table.name == table_name:
            raise OSError(f"cannot write {table_name}")
        return original_write(transaction, table, *args)

    with mock.patch.object(Transaction, "_write", write_or_fail):
        yield


def _arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _row_sort_key(row: tuple) -> list:
    """Return a nulls-first sort key, rounding floats so that floating-point error doesn't affect the order."""
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
