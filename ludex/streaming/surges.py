"""Rushes of players on a game, followed over landed player counts.

Every micro-batch appends its readings to ``sink/readings`` and works out the
surges of the games it holds anew, so a late reading corrects what was written
before. Surges of other games are carried over. A batch repeated after a stop
changes nothing, because repeated readings don't count. The written surges
count once their marker exists under ``sink/_commits``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from ludex import schemas, session
from ludex.operators import ingest, normalize
from ludex.operators import snapshots as P
from ludex.plans.common import tables
from ludex.plans.ingest import APPEND_CCU_BATCH_SQL
from ludex.sources.commits import last_commit, write_commit
from ludex.sources.payloads import stream_responses

SURGES = ("app_id bigint, started_at timestamp, ended_at timestamp, readings bigint, "
          "peak_ccu int, usual_ccu double")


def read_surges(spark: SparkSession, sink: str, before: int | None = None) -> DataFrame:
    """Surges after the last committed batch (before ``before`` if given)."""
    last = last_commit(spark, f"{sink}/_commits", before)
    if last is None:
        return spark.createDataFrame([], SURGES)
    return spark.read.schema(SURGES).parquet(last[1])


def _update(spark: SparkSession, sink: str, usual: DataFrame, **limits):
    def run(batch: DataFrame, batch_id: int) -> None:
        last = last_commit(spark, f"{sink}/_commits")
        if last and batch_id <= last[0]:
            return
        # The batch is decoded once, into the log; its own folder tells which games it holds.
        landed = f"{sink}/readings/batch={batch_id}"
        batch.write.mode("append").parquet(landed)
        touched = spark.read.schema(schemas.CCU_SNAPSHOTS).parquet(landed).select("app_id").distinct()
        readings = spark.read.schema(schemas.CCU_SNAPSHOTS).parquet(f"{sink}/readings").join(
            touched, "app_id", "left_semi")
        path = f"{sink}/surges/{uuid.uuid4().hex}"
        P.ccu_surges(readings, usual, **limits).unionByName(
            read_surges(spark, sink).join(touched, "app_id", "left_anti")).write.parquet(path)
        write_commit(spark, f"{sink}/_commits", batch_id, path)
    return run


def start_surge_stream(spark: SparkSession, landing_dir: str, games: DataFrame, usual: DataFrame,
                       sink: str, checkpoint: str, trigger_once: bool = True,
                       file_name: str = "api_responses*", **limits):
    """Start following surges of stored games; ``limits`` are those of ``ccu_surges``."""
    readings = ingest.of_games(normalize.parse_ccu_batch(
        stream_responses(spark, landing_dir, file_name)), games)
    writer = readings.writeStream.foreachBatch(_update(spark, sink, usual, **limits)).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once \
        else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_ccu_surges(spark: SparkSession, data_dir: str, landing_dir: str | None = None,
                      sink: str | None = None, checkpoint: str | None = None, factor: float = 2.0,
                      min_players: int = 100, gap_hours: float = 24.0) -> DataFrame:
    """When rushes of players on each game started and ended, over every landed file."""
    run = session.new_run_dir(spark, "ccu_surge_stream")
    sink = sink or f"{run}/sink"
    games, snapshots = tables(spark, data_dir, "games", "ccu_snapshots")
    session.checkpoint_dir(spark)
    # One row per game, worked out once for all batches of this run.
    usual = P.usual_players(snapshots).checkpoint()
    start_surge_stream(spark, landing_dir or data_dir, games, usual, sink,
                       checkpoint or f"{run}/checkpoint", factor=factor, min_players=min_players,
                       gap_hours=gap_hours).awaitTermination()
    return read_surges(spark, sink)


# Expected result (DuckDB) over the stored tables.
CCU_SURGES_SQL = f"""
WITH usual AS (SELECT app_id, avg(ccu) AS usual_ccu
  FROM (SELECT DISTINCT app_id, ccu, collected_at FROM ccu_snapshots) GROUP BY app_id),
single AS (SELECT app_id, collected_at, max(ccu) AS ccu FROM ({APPEND_CCU_BATCH_SQL.split('UNION ALL')[1]}) GROUP BY ALL),
flagged AS (SELECT *, coalesce(usual_ccu, 0) AS u, ccu >= 100 AND ccu >= 2 * u AS high
  FROM single LEFT JOIN usual USING (app_id)),
starts AS (SELECT *, high AND NOT coalesce(lag(high) OVER w AND
    collected_at - lag(collected_at) OVER w <= INTERVAL 24 HOUR, false) AS start
  FROM flagged WINDOW w AS (PARTITION BY app_id ORDER BY collected_at)),
numbered AS (SELECT *, sum(start::INT) OVER (PARTITION BY app_id ORDER BY collected_at) AS run
  FROM starts)
SELECT app_id, min(collected_at) AS started_at, max(collected_at) AS ended_at,
  count(*) AS readings, max(ccu) AS peak_ccu, any_value(u) AS usual_ccu
FROM numbered WHERE high GROUP BY app_id, run
"""
