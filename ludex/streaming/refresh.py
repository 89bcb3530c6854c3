"""Continuous market refresh: every landed response batch updates all tables.

Each micro-batch is applied with ``ludex.plans.refresh.apply_batch`` to the
tables as the last committed batch left them, and written below
``state_dir/batch=N``. A batch counts once its marker exists under
``state_dir/_commits``; on a replay the uncommitted attempt is ignored and
rewritten in a fresh folder, and a committed batch is skipped. Restarting
resumes from the stream's checkpoint and the last committed batch.

How responses are spread over batches does not decide which games are stored:
those that come before their catalog page or store response wait for it. Scores
are ranked after every batch, and a game that a later ranking leaves out keeps
the score of the last one that held it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ludex import session
from ludex.config import DEFAULT_SCORING, ScoringConfig
from ludex.plans.refresh import commit_batch, current_state
from ludex.sources.commits import last_commit
from ludex.sources.payloads import stream_responses


def _apply(spark: SparkSession, data_dir: str, state_dir: str, cfg: ScoringConfig):
    def run(batch: DataFrame, batch_id: int) -> None:
        last = last_commit(spark, f"{state_dir}/_commits")
        if (last and batch_id <= last[0]) or batch.isEmpty():
            return
        responses = batch.persist()
        try:
            as_of = F.lit(responses.agg(F.max("fetched_at")).first()[0]).cast("timestamp")
            commit_batch(spark, data_dir, state_dir, batch_id, responses, as_of, cfg)
        finally:
            responses.unpersist()
    return run


def start_refresh_stream(spark: SparkSession, data_dir: str, landing_dir: str,
                         state_dir: str, checkpoint: str, trigger_once: bool = True,
                         cfg: ScoringConfig = DEFAULT_SCORING,
                         file_name: str = "api_responses*"):
    responses = stream_responses(spark, landing_dir, file_name)
    writer = (responses.writeStream.foreachBatch(_apply(spark, data_dir, state_dir, cfg))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if trigger_once \
        else writer.trigger(processingTime="5 minutes")
    return writer.start()


def stream_refresh_market(spark: SparkSession, data_dir: str, landing_dir: str | None = None,
                          state_dir: str | None = None, checkpoint: str | None = None,
                          cfg: ScoringConfig = DEFAULT_SCORING) -> DataFrame:
    """Run the refresh stream over every landed file; return the final scores."""
    run = session.new_run_dir(spark, "market_refresh_stream")
    state_dir = state_dir or f"{run}/state"
    checkpoint = checkpoint or f"{run}/checkpoint"
    start_refresh_stream(spark, data_dir, landing_dir or data_dir, state_dir,
                         checkpoint, cfg=cfg).awaitTermination()
    return current_state(spark, data_dir, state_dir)["opportunity_scores"]
