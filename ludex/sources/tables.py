"""Stored tables as DataFrames with their canonical schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ludex import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Project ``df`` onto the canonical column order and types of ``name``."""
    schema = schemas.TABLES[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan a stored Parquet table; filters and projections reach the scan."""
    return conform(spark.read.parquet(table_path(data_dir, name)), name)


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Scan one written version of table ``name``, which may hold no file."""
    return conform(spark.read.schema(schemas.TABLES[name]).parquet(path), name)


def write_version(df: DataFrame, path: str, partition_by=None) -> str:
    """Write a new table version to a fresh path; never overwrites input."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def register_views(spark: SparkSession, data_dir: str, names=None) -> list[str]:
    """Register stored tables as temporary views under their own names."""
    names = list(names or schemas.TABLES)
    for n in names:
        read_table(spark, data_dir, n).createOrReplaceTempView(n)
    return names


def query_tables(spark: SparkSession, data_dir: str, query: str, args=None) -> DataFrame:
    """Run a parameterised Spark SQL query over the stored tables.

    ``args`` binds named markers (``:name``) so values never need quoting.
    """
    register_views(spark, data_dir)
    return spark.sql(query, args=args) if args else spark.sql(query)
