"""Shared plumbing of the jobs: table loading, run times, versioned writes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ludex import schemas, session
from ludex.sources.tables import conform, read_table, write_version


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def as_of_column(value, fallback: DataFrame, column: str) -> Column:
    """A run timestamp: ``value`` if given, else the newest ``column`` value.

    Defaulting to the data's own newest time makes a rerun over the same
    tables repeat exactly.
    """
    if value is None:
        value = fallback.agg(F.max(column)).first()[0]
    if isinstance(value, Column):
        return value.cast("timestamp")
    if isinstance(value, (str, datetime)) or value is None:
        return F.lit(value).cast("timestamp")
    raise TypeError(f"as_of must be a timestamp, text or Column, not {type(value)!r}")


def write_table(spark: SparkSession, df: DataFrame, name: str,
                partition_by=None) -> tuple[DataFrame, str]:
    """Write ``df`` as a new version of table ``name`` and read it back."""
    path = session.new_version_path(spark, name)
    out = conform(df, name) if name in schemas.TABLES else df
    write_version(out, path, partition_by)
    back = spark.read.schema(out.schema).parquet(path)
    if name in schemas.TABLES:
        back = conform(back, name)
    return back, path


def write_frame(spark: SparkSession, df: DataFrame, name: str,
                partition_by=None) -> tuple[DataFrame, str]:
    """Write any frame as a new version under ``name`` and read it back."""
    path = session.new_version_path(spark, name)
    write_version(df, path, partition_by)
    # A partitioned write of no rows leaves no file to read a schema from.
    return spark.read.schema(df.schema).parquet(path).select(*df.columns), path
