"""Write files in Spark's native bucketed layout and register catalog tables over them.

Spark's planner only uses bucketing that is declared in the catalog. Two tables with matching bucketing
and sort order can then be joined without a shuffle. The tables created here are external, so dropping
one does not delete its files, and the in-memory catalog is sufficient.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from atrium.operators.frames import quoted

CLUSTER_KEY = "cluster_key"


def cluster_by_bucket(df: DataFrame, key: Column, n_buckets: int) -> DataFrame:
    """Add ``key`` as ``cluster_key`` and rebalance by bucket ID. Skewed buckets are still split."""
    keyed_df = df.withColumn(CLUSTER_KEY, key.cast("string"))
    if n_buckets == 1:
        return keyed_df
    bucket_id = pmod(F.hash(CLUSTER_KEY), lit(n_buckets))
    return (
        keyed_df.withColumn("_bucket", bucket_id)
        .hint("rebalance", "_bucket")
        .drop("_bucket")
    )


def write_buckets(
    df: DataFrame, path: str, n_buckets: int, options: Mapping[str, object]
) -> None:
    """Write the output of :func:`cluster_by_bucket` to a new directory as bucketed, sorted Parquet."""
    with _entry(df.sparkSession) as table_name:
        writer = df.write.bucketBy(n_buckets, CLUSTER_KEY).sortBy(CLUSTER_KEY)
        writer.saveAsTable(table_name, format="parquet", path=path, **options)


@contextmanager
def bucketed_table(
    spark: SparkSession,
    schema: StructType,
    root: str,
    paths: Sequence[str],
    n_buckets: int,
) -> Iterator[DataFrame]:
    """Yield a temporary table over :func:`write_buckets` output, with one partition per directory."""
    columns_ddl = ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
    )
    with _entry(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({columns_ddl}, {CLUSTER_KEY} string, _write int) USING parquet PARTITIONED BY (_write)
            CLUSTERED BY ({CLUSTER_KEY}) SORTED BY ({CLUSTER_KEY}) INTO {n_buckets:d} BUCKETS LOCATION ?""",
            [root],
        )
        if paths:
            partition_specs = " ".join(
                f"PARTITION (_write = {index}) LOCATION ?"
                for index in range(len(paths))
            )
            spark.sql(f"ALTER TABLE {table_name} ADD {partition_specs}", list(paths))
        yield spark.table(table_name).drop("_write")


@contextmanager
def _entry(spark: SparkSession) -> Iterator[str]:
    table_name = f"atrium_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
