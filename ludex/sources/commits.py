"""Markers that say which attempt of a numbered batch counts."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ludex import fs


def read_commits(spark: SparkSession, commits: str) -> dict[int, str]:
    """Committed micro-batches and the folder each one committed, read in one
    scan of the marker folder (``batch_id=N`` partitions of one-row files)."""
    if not fs.list_dirs(spark, commits):
        return {}
    markers = spark.read.schema("attempt string, batch_id bigint").parquet(commits)
    return {int(r.batch_id): r.attempt for r in markers.collect()}


def last_commit(spark: SparkSession, commits: str, before: int | None = None) -> tuple[int, str] | None:
    """The newest batch (below ``before`` if given) and its attempt; reads one marker."""
    numbers = (int(name.split("=")[1]) for name in fs.list_dirs(spark, commits)
               if name.startswith("batch_id="))
    for number in sorted((n for n in numbers if before is None or n < before), reverse=True):
        marker = spark.read.schema("attempt string").parquet(f"{commits}/batch_id={number}").first()
        if marker:  # a run that was stopped may leave an empty folder
            return number, marker.attempt
    return None


def write_commit(spark: SparkSession, commits: str, batch_id: int, attempt: str) -> None:
    """Let ``attempt`` count as batch ``batch_id``; fails if the batch has one already."""
    spark.createDataFrame([(attempt,)], "attempt string").write.parquet(
        f"{commits}/batch_id={batch_id}")
