"""Player-count history jobs over the snapshot table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ludex.operators import ingest, snapshots as P
from ludex.plans.common import tables
from ludex.plans.ingest import APPEND_CCU_BATCH_SQL


def _snapshots(spark, data_dir):
    return tables(spark, data_dir, "ccu_snapshots")[0]


def dedupe_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct readings with their number of stored copies."""
    return P.dedupe_snapshots(_snapshots(spark, data_dir))


def ccu_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings, min, max and mean players per game and UTC day."""
    return P.ccu_daily_stats(_snapshots(spark, data_dir))


def ccu_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest player count against the all-time peak per game."""
    return P.ccu_retention(_snapshots(spark, data_dir))


def ccu_percentiles_approx(spark: SparkSession, data_dir: str,
                           accuracy: int = 1000) -> DataFrame:
    """Approximate median and 95th percentile of players per game."""
    return P.ccu_percentiles_approx(_snapshots(spark, data_dir), accuracy)


def ccu_collection_gaps(spark: SparkSession, data_dir: str,
                        gap_hours: float = 24.0) -> DataFrame:
    """Stretches longer than ``gap_hours`` without a reading, per game."""
    return P.ccu_collection_gaps(_snapshots(spark, data_dir), gap_hours)


def ccu_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed player count against the game's last stored one before it.

    Shows broken counts and sudden rushes before the batch is appended.
    """
    games, responses = tables(spark, data_dir, "games", "api_responses")
    return P.previous_readings(ingest.append_ccu_batch(games, responses), _snapshots(spark, data_dir))


def ccu_outliers(spark: SparkSession, data_dir: str, factor: float = 3.0,
                 min_players: int = 100) -> DataFrame:
    """Player counts far from a game's usual ones at that hour of the week.

    Sales, updates and failed readings stand out; ordinary daily peaks don't.
    """
    return P.ccu_outliers(_snapshots(spark, data_dir), factor, min_players)


# ---- expected-result SQL (DuckDB) over the stored tables -------------------------

DEDUPE_SNAPSHOTS_SQL = """
SELECT app_id, ccu, collected_at, count(*) AS copies
FROM ccu_snapshots GROUP BY app_id, ccu, collected_at
"""

CCU_DAILY_STATS_SQL = """
SELECT app_id, (collected_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS readings,
  min(ccu) AS min_ccu, max(ccu) AS max_ccu, avg(ccu) AS avg_ccu
FROM (SELECT DISTINCT app_id, ccu, collected_at FROM ccu_snapshots) d
GROUP BY 1, 2
"""

CCU_RETENTION_SQL = """
WITH per_app AS (
  SELECT app_id, count(DISTINCT (ccu, collected_at)) AS readings, max(ccu) AS peak_ccu,
         max(collected_at) AS latest_at
  FROM ccu_snapshots GROUP BY app_id)
SELECT p.app_id, p.readings, p.peak_ccu,
  (SELECT min(collected_at) FROM ccu_snapshots s
   WHERE s.app_id = p.app_id AND s.ccu = p.peak_ccu) AS peak_at,
  (SELECT max(ccu) FROM ccu_snapshots s
   WHERE s.app_id = p.app_id AND s.collected_at = p.latest_at) AS latest_ccu,
  p.latest_at,
  CASE WHEN p.peak_ccu <> 0 THEN
    (SELECT max(ccu) FROM ccu_snapshots s
     WHERE s.app_id = p.app_id AND s.collected_at = p.latest_at)::DOUBLE / p.peak_ccu END
    AS retention
FROM per_app p
"""

CCU_COLLECTION_GAPS_SQL = """
SELECT app_id, gap_start, gap_end, gap_hours FROM (
  SELECT app_id, lag(collected_at) OVER (PARTITION BY app_id ORDER BY collected_at) AS gap_start,
    collected_at AS gap_end,
    (epoch_us(collected_at) - epoch_us(lag(collected_at) OVER (PARTITION BY app_id
      ORDER BY collected_at)))::DOUBLE / 3600000000.0 AS gap_hours
  FROM (SELECT DISTINCT app_id, collected_at FROM ccu_snapshots) d) g
WHERE gap_start IS NOT NULL AND gap_hours > 24
"""

CCU_JUMPS_SQL = f"""
WITH readings AS (SELECT DISTINCT * FROM ({APPEND_CCU_BATCH_SQL.split('UNION ALL')[1]}))
SELECT r.app_id, r.collected_at, r.ccu, p.collected_at AS previous_at, p.ccu AS previous_ccu,
  r.ccu::BIGINT - p.ccu AS change, CASE WHEN p.ccu <> 0 THEN r.ccu / p.ccu END AS ratio
FROM readings r LEFT JOIN LATERAL (
  SELECT s.collected_at, s.ccu FROM ccu_snapshots s
  WHERE s.app_id = r.app_id AND s.collected_at < r.collected_at
  ORDER BY s.collected_at DESC, s.ccu DESC LIMIT 1) p ON true
"""

CCU_OUTLIERS_SQL = """
WITH readings AS (SELECT DISTINCT app_id, collected_at, ccu,
    (epoch_us(collected_at) // 3600000000) % 168 AS hour FROM ccu_snapshots),
levels AS (SELECT app_id, median(ccu) AS level FROM readings GROUP BY app_id),
seasons AS (SELECT hour, median(ccu / level) AS season FROM readings JOIN levels USING (app_id)
  WHERE level > 0 GROUP BY hour),
usual AS (SELECT app_id, collected_at, ccu, level * coalesce(season, 0) AS usual_ccu
  FROM readings JOIN levels USING (app_id) LEFT JOIN seasons USING (hour))
SELECT *, CASE WHEN ccu >= 3 * usual_ccu THEN 'high' ELSE 'low' END AS direction FROM usual
WHERE (ccu >= 100 OR usual_ccu >= 100) AND (ccu >= 3 * usual_ccu OR 3 * ccu <= usual_ccu)
"""
