"""Landed API responses: one row per response, ``body`` holding its text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ludex import schemas
from ludex.sources.tables import read_table


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed batch with its explicit envelope schema."""
    return read_table(spark, data_dir, "api_responses")


def of_feed(responses: DataFrame, feed: str) -> DataFrame:
    """Responses of one feed; the predicate is pushed into the scan."""
    return responses.filter(F.col("feed") == F.lit(feed))


def read_payloads(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Responses of one feed: ``app_id, page, fetched_at, body``."""
    if feed not in schemas.FEEDS:
        raise ValueError(f"unknown feed {feed!r}; expected one of {schemas.FEEDS}")
    return of_feed(read_responses(spark, data_dir), feed).drop("feed")


def stream_responses(spark: SparkSession, landing_dir: str,
                     file_name: str = "api_responses*",
                     max_files_per_trigger: int = 1000) -> DataFrame:
    """Landed responses as a stream: every new Parquet file is read once.

    ``file_name`` is a pattern for files, and for folders whose files are all
    read whatever their names. A trigger takes at most
    ``max_files_per_trigger`` files, so a backlog arrives in several batches.
    """
    return (spark.readStream.schema(schemas.API_RESPONSES)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(f"{landing_dir.rstrip('/')}/{file_name}"))
