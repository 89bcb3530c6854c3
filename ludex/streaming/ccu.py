"""Player-count streams over landed response files.

Both jobs read landed Parquet files as a file stream with the explicit
envelope schema; the stream's checkpoint records which files were read, so a
stop and restart neither loses nor repeats a file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from ludex import fs, schemas, session
from ludex.functions.parsing import utc_day, utc_hour_start
from ludex.operators import normalize
from ludex.plans.common import tables
from ludex.sources.commits import read_commits
from ludex.sources.payloads import stream_responses

SNAPSHOT_COLUMNS = ("app_id", "ccu", "collected_at")


def start_ccu_snapshot_stream(spark: SparkSession, landing_dir: str, games: DataFrame,
                              sink: str, checkpoint: str, trigger_once: bool = True,
                              file_name: str = "api_responses*"):
    """Start the snapshot stream: readings of stored games appended to ``sink``.

    The Parquet sink is partitioned by UTC collection day and commits each
    micro-batch exactly once through its metadata log.
    """
    responses = stream_responses(spark, landing_dir, file_name)
    readings = normalize.parse_ccu_batch(responses)
    readings = readings.join(games.select("app_id"), "app_id", "left_semi")
    readings = readings.withColumn("collected_date", utc_day(F.col("collected_at")))
    writer = (readings.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint)
              .partitionBy("collected_date"))
    writer = writer.trigger(availableNow=True) if trigger_once \
        else writer.trigger(processingTime="1 minute")
    return writer.start(sink)


def read_snapshot_sink(spark: SparkSession, sink: str) -> DataFrame:
    if not fs.path_exists(spark, sink):
        return spark.createDataFrame([], schemas.CCU_SNAPSHOTS)
    return spark.read.schema(schemas.CCU_SNAPSHOTS).parquet(sink).select(*SNAPSHOT_COLUMNS)


def stream_ccu_snapshots(spark: SparkSession, data_dir: str, sink: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Run the snapshot stream over every landed file and return the sink."""
    run = session.new_run_dir(spark, "ccu_snapshot_stream")
    sink = sink or f"{run}/sink"
    checkpoint = checkpoint or f"{run}/checkpoint"
    games = tables(spark, data_dir, "games")[0]
    query = start_ccu_snapshot_stream(spark, data_dir, games, sink, checkpoint)
    query.awaitTermination()
    return read_snapshot_sink(spark, sink)


# ---- hourly peaks ----------------------------------------------------------

PEAK_COLUMNS = ("app_id", "window_start", "readings", "max_ccu", "min_ccu")


def _committed_partials(spark: SparkSession, sink: str) -> dict[int, str]:
    return read_commits(spark, f"{sink}/_commits")


def _write_partials(spark: SparkSession, sink: str):
    """foreachBatch writer: one partial aggregate per micro-batch.

    Each attempt writes a fresh folder and then a commit marker naming it. A
    replayed batch that already committed is skipped; an attempt that never
    committed is simply not read. Nothing is overwritten or removed, and no
    state is kept in the stream, so nothing is ever dropped for lateness.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id in _committed_partials(spark, sink):
            return
        partial = batch.groupBy(
            "app_id", utc_hour_start(F.col("collected_at")).alias("window_start")).agg(
            F.count(F.lit(1)).alias("readings"),
            F.max("ccu").alias("max_ccu"), F.min("ccu").alias("min_ccu"))
        attempt = f"{sink}/partials/batch_id={batch_id}/attempt={uuid.uuid4().hex[:8]}"
        partial.write.parquet(attempt)
        spark.createDataFrame([(attempt,)], "attempt string").write.parquet(
            f"{sink}/_commits/batch_id={batch_id}")
    return write


def start_hourly_peak_stream(spark: SparkSession, landing_dir: str, sink: str,
                             checkpoint: str, trigger_once: bool = True,
                             file_name: str = "api_responses*"):
    responses = stream_responses(spark, landing_dir, file_name)
    readings = normalize.parse_ccu_batch(responses)
    writer = (readings.writeStream.foreachBatch(_write_partials(spark, sink))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if trigger_once \
        else writer.trigger(processingTime="1 minute")
    return writer.start()


_PEAK_SCHEMA = ("app_id bigint, window_start timestamp, readings bigint, "
                "max_ccu int, min_ccu int")


def _merge_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy("app_id", "window_start").agg(
        F.sum("readings").cast("bigint").alias("readings"),
        F.max("max_ccu").alias("max_ccu"),
        F.min("min_ccu").alias("min_ccu")).select(*PEAK_COLUMNS)


def _latest_compaction(spark: SparkSession, sink: str) -> tuple[int, str | None]:
    """(last batch folded in, folder) of the newest compaction, or (-1, None)."""
    done = read_commits(spark, f"{sink}/_compactions")
    if not done:
        return -1, None
    upto = max(done)
    return upto, done[upto]


def read_hourly_peaks(spark: SparkSession, sink: str) -> DataFrame:
    """One row per app and hour: the newest compaction merged with the
    partials of the batches committed after it."""
    upto, compacted = _latest_compaction(spark, sink)
    return _read_peaks(spark, compacted, upto, _committed_partials(spark, sink))


def _read_peaks(spark: SparkSession, compacted: str | None, upto: int,
                committed: dict[int, str], last: int | None = None) -> DataFrame:
    """Merge a compaction with the partials of batches in (upto, last]."""
    newer = [path for b, path in sorted(committed.items())
             if b > upto and (last is None or b <= last)]
    parts = []
    if compacted:
        parts.append(spark.read.schema(_PEAK_SCHEMA).parquet(compacted))
    if newer:
        parts.append(spark.read.schema(_PEAK_SCHEMA).parquet(*newer))
    if not parts:
        return spark.createDataFrame([], _PEAK_SCHEMA)
    merged = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return _merge_partials(merged)


def compact_hourly_peaks(spark: SparkSession, sink: str) -> int:
    """Fold every committed partial into one compacted version.

    Readers then scan one compaction plus the few partials committed since,
    however long the stream has run. Written once with a marker; earlier
    folders are left in place. Returns the last batch folded in.
    """
    committed = _committed_partials(spark, sink)
    upto, compacted = _latest_compaction(spark, sink)
    if not committed or max(committed) <= upto:
        return upto
    last = max(committed)
    # Exactly the batches listed above, even if more commit meanwhile.
    merged = _read_peaks(spark, compacted, upto, committed, last)
    target = f"{sink}/compacted/upto={last}/attempt={uuid.uuid4().hex[:8]}"
    merged.write.parquet(target)
    spark.createDataFrame([(target,)], "attempt string").write.parquet(
        f"{sink}/_compactions/batch_id={last}")
    return last


def stream_ccu_hourly_peaks(spark: SparkSession, data_dir: str, sink: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    """Run the hourly peak stream over every landed file and return the result."""
    run = session.new_run_dir(spark, "ccu_hourly_stream")
    sink = sink or f"{run}/sink"
    checkpoint = checkpoint or f"{run}/checkpoint"
    start_hourly_peak_stream(spark, data_dir, sink, checkpoint).awaitTermination()
    return read_hourly_peaks(spark, sink)
