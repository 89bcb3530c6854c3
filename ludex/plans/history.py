"""Keep the history of names and prices that every store refresh overwrites."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from ludex import config, fs, session
from ludex.operators import history as H
from ludex.plans.common import tables
from ludex.plans.ingest import CATALOG_CANDIDATES_SQL, STORE_ROWS
from ludex.sources.commits import last_commit, write_commit

VERSIONS = ("app_id bigint, valid_from timestamp, valid_to timestamp, name string, "
            "price_usd double, is_free boolean")


def read_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """The newest written history; empty before the first batch."""
    last = last_commit(spark, f"{history_dir}/_commits")
    if last is None:
        return spark.createDataFrame([], VERSIONS)
    return spark.read.schema(VERSIONS).parquet(last[1])


def extend_history(spark: SparkSession, history_dir: str, games: DataFrame, responses: DataFrame,
                   terms=config.EXCLUDED_NAME_TERMS) -> DataFrame:
    """Add what a batch shows of each game to the history below ``history_dir``.

    Observations are only ever appended, and late ones enter at their own time.
    A batch applied again, or stopped and repeated, adds nothing new. The history
    is then written anew and counts once its marker exists.
    """
    log = f"{history_dir}/observations"
    new = H.observations(games, responses, terms)
    if fs.path_exists(spark, log):
        known = spark.read.schema(H.OBSERVATIONS).parquet(log).select("app_id", "seen_at", "body")
        new = new.alias("new").join(known.alias("known"), (
            (F.col("new.app_id") == F.col("known.app_id"))
            & (F.col("new.seen_at") == F.col("known.seen_at"))
            & F.col("new.body").eqNullSafe(F.col("known.body"))), "left_anti")
    new.write.mode("append").parquet(log)
    last = last_commit(spark, f"{history_dir}/_commits")
    path = f"{history_dir}/versions/{uuid.uuid4().hex}"
    H.versions(spark.read.schema(H.OBSERVATIONS).parquet(log)).write.parquet(path)
    write_commit(spark, f"{history_dir}/_commits", last[0] + 1 if last else 0, path)
    return read_history(spark, history_dir)


def game_history(spark: SparkSession, data_dir: str, history_dir: str | None = None) -> DataFrame:
    """What each game cost and was called at any time, after the landed batch.

    With the same ``history_dir`` each batch extends the history written before.
    """
    return extend_history(spark, history_dir or session.new_run_dir(spark, "game_history"),
                          *tables(spark, data_dir, "games", "api_responses"))


# Expected result (DuckDB) over the stored tables.
GAME_HISTORY_SQL = f"""
WITH apps AS (SELECT app_id FROM ({CATALOG_CANDIDATES_SQL}) c GROUP BY app_id HAVING NOT bool_or(excluded)),
seen AS (
  SELECT app_id, collected_at AS seen_at, name, price_usd, is_free, NULL AS body FROM games
  UNION ALL SELECT app_id, fetched_at, name, price_usd, is_free, body FROM ({STORE_ROWS}) r
  WHERE requested_id IN (SELECT app_id FROM apps)),
single AS (SELECT *, (name, price_usd, is_free) AS v FROM seen QUALIFY row_number() OVER (
  PARTITION BY app_id, seen_at ORDER BY body DESC NULLS LAST) = 1),
changes AS (SELECT * FROM single WINDOW w AS (PARTITION BY app_id ORDER BY seen_at)
  QUALIFY row_number() OVER w = 1 OR v IS DISTINCT FROM lag(v) OVER w)
SELECT app_id, seen_at AS valid_from, lead(seen_at) OVER (PARTITION BY app_id ORDER BY seen_at)
  AS valid_to, name, price_usd, is_free FROM changes
"""
