"""Read from relational databases over JDBC."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class DatabaseSource:
    """A JDBC source defined by a query. Spark applies predicate pushdown and column pruning to it.

    If ``split_column`` names a numeric column of the query, spelled as in the database, rows are read in
    ``splits`` partitions with one connection each. ``options`` are passed to Spark's JDBC reader. Put
    credentials there, as they are excluded from the source's ``repr``.
    """

    url: str = field(repr=False)
    query: str
    split_column: str | None = None
    splits: int = 8
    fetch_size: int = 10_000
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        jdbc_options = {"url": self.url, "fetchsize": self.fetch_size, **self.options}
        subquery = f"({self.query}) source_rows"
        if self.split_column and self.splits > 1:
            bounds_sql = f"SELECT MIN({self.split_column}) AS lowest, MAX({self.split_column}) AS highest FROM {subquery}"
            lower, upper = spark.read.load(
                format="jdbc", dbtable=f"({bounds_sql}) extent", **jdbc_options
            ).first()
            if lower is not None:
                jdbc_options.update(
                    partitionColumn=self.split_column,
                    lowerBound=lower,
                    upperBound=upper,
                    numPartitions=self.splits,
                )
        return spark.read.load(format="jdbc", dbtable=subquery, **jdbc_options)
