"""Export tables as pipe-delimited, fully quoted CSV files for bulk loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StringType, StructType

from atrium.functions.text import trimmed_or_null
from atrium.operators.frames import quoted

_DIALECT = {
    "header": True,
    "sep": "|",
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class RowCountMismatchError(RuntimeError):
    """Raised when the number of rows read back differs from the number written."""


def write_pipe_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` to a new directory and return the row count. Nulls are written as empty quoted fields."""
    observation = Observation()
    df.observe(observation, count("*").alias("rows")).write.csv(
        path, quoteAll=True, **_DIALECT
    )
    return observation.get["rows"]


def read_pipe_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read pipe-delimited CSV in FAILFAST mode, trimming spaces from strings and converting empty ones to null."""
    df = spark.read.csv(path, schema, multiLine=True, mode="FAILFAST", **_DIALECT)
    string_columns = [
        field.name for field in schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {name: trimmed_or_null(col(quoted(name))) for name in string_columns}
    )


def hand_over(df: DataFrame, path: str) -> DataFrame:
    """Export ``df``, validate the row count and return the data as a downstream consumer would load it."""
    n_written = write_pipe_csv(df, path)
    loaded_df = read_pipe_csv(df.sparkSession, path, df.schema)
    if (n_read := loaded_df.count()) != n_written:
        raise RowCountMismatchError(
            f"wrote {n_written} rows to {path} but read {n_read}"
        )
    return loaded_df
