"""Relational database source and sink through Spark's JDBC data source.

Reads can be split into parallel range scans on a numeric column; writes go
out partition by partition in batches. The driver jar of the database must be
on the cluster's class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ludex.sources.csv import flatten_for_csv


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Scan a table, in ``num_partitions`` range scans when a column is given."""
    props = dict(properties or {})
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions,
                               properties=props)
    return spark.read.jdbc(url, table, properties=props)


def read_jdbc_query(spark: SparkSession, url: str, query: str,
                    properties: dict | None = None) -> DataFrame:
    """Result of a query run by the database (pushed down whole)."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def write_jdbc_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                     batch_size: int = 10000, mode: str = "append") -> None:
    """Insert rows in batches; arrays are stored as JSON text."""
    (flatten_for_csv(df).write.mode(mode).option("batchsize", batch_size)
     .jdbc(url, table, properties=dict(properties or {})))
