"""Scoring jobs: the opportunity ranking, its parts, export and storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from ludex import schemas, session
from ludex.config import ADULT_TAGS as _ADULT, HIGH_COMPLEXITY_TAGS as _HI
from ludex.config import DEFAULT_SCORING, ScoringConfig
from ludex.config import LOW_COMPLEXITY_TAGS as _LO, MEDIUM_COMPLEXITY_TAGS as _MID
from ludex.config import sql_list as _l
from ludex.operators import audit, merge
from ludex.operators import scoring as S
from ludex.operators.ranking import global_row_number, top_k
from ludex.plans.common import as_of_column, tables, write_table
from ludex.sources import csv

_SCORE_EXPORT_SCHEMA = "app_id bigint, name string, price_usd double, owners_min bigint, " \
    "total_reviews int, positive_pct double, revenue_estimate double, " \
    "revenue_per_review double, ccu_to_owners_ratio double, complexity_score double, " \
    "revenue_per_review_norm double, positive_pct_norm double, " \
    "ccu_to_owners_ratio_norm double, revenue_estimate_norm double, " \
    "complexity_penalty double, opportunity_score double"


def _inputs(spark, data_dir):
    return tables(spark, data_dir, "games", "game_financials", "game_reviews", "game_tags")


def game_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per priced game with its financials and reviews."""
    games, fin, rev = tables(spark, data_dir, "games", "game_financials", "game_reviews")
    return S.game_facts(games, fin, rev)


def eligible_games(spark: SparkSession, data_dir: str,
                   cfg: ScoringConfig = DEFAULT_SCORING) -> DataFrame:
    """Games the score considers: price >= 3, >= 10 reviews, no adult tag."""
    games, fin, rev, tags = _inputs(spark, data_dir)
    return S.eligible_games(S.game_facts(games, fin, rev), tags, cfg)


def complexity_scores(spark: SparkSession, data_dir: str,
                      cfg: ScoringConfig = DEFAULT_SCORING) -> DataFrame:
    """Production complexity 1..10 of every stored game, from its tags."""
    games, tags = tables(spark, data_dir, "games", "game_tags")
    return S.complexity_scores(games, tags, cfg)


def score_features(spark: SparkSession, data_dir: str,
                   cfg: ScoringConfig = DEFAULT_SCORING) -> DataFrame:
    """Unscaled features of every eligible game."""
    games, fin, rev, tags = _inputs(spark, data_dir)
    eligible = S.eligible_facts(S.game_facts(games, fin, rev), tags, cfg)
    return S.with_features(eligible, tags, cfg).select("app_id", *S.FEATURE_COLUMNS)


def scoring_run(spark: SparkSession, data_dir: str, as_of=None,
                cfg: ScoringConfig = DEFAULT_SCORING) -> DataFrame:
    """All columns of a fresh, ranked scoring run (checkpointed)."""
    games, fin, rev, tags = _inputs(spark, data_dir)
    scored = S.scored_games(games, fin, rev, tags, cfg)
    return S.ranked_games(scored, as_of_column(as_of, games, "collected_at"))


def fresh_ranking(spark: SparkSession, data_dir: str, as_of=None,
                  cfg: ScoringConfig = DEFAULT_SCORING) -> DataFrame:
    """The ranking of a scoring run, without writing anything."""
    return scoring_run(spark, data_dir, as_of, cfg).select(*S.RANKING_COLUMNS)


def write_scored_csv(run: DataFrame, path: str) -> DataFrame:
    """Write the scored frame (no rank) as CSV and return the rows written."""
    csv.write_csv(run.select(*S.SCORED_EXPORT_COLUMNS), path)
    return csv.read_csv(run.sparkSession, path, schema=_schema(_SCORE_EXPORT_SCHEMA))


def _schema(ddl: str):
    return T.StructType.fromDDL(ddl)


def merge_scores(stored: DataFrame, ranking: DataFrame, as_of) -> DataFrame:
    """Insert new games, refresh only score columns of known ones, keep the rest."""
    return merge.upsert_columns(stored, ranking.select(*S.RANKING_COLUMNS), ["app_id"],
                                S.SCORE_UPDATE_COLUMNS, as_of)


def score_market(spark: SparkSession, data_dir: str, as_of=None,
                 cfg: ScoringConfig = DEFAULT_SCORING, top: int = 20) -> DataFrame:
    """Flagship run: score, export the scored frame, report the top games,
    merge into the stored scores, and return the fresh ranking."""
    games = tables(spark, data_dir, "games")[0]
    as_of_col = as_of_column(as_of, games, "collected_at")
    run = scoring_run(spark, data_dir, as_of_col, cfg)
    run_dir = session.new_run_dir(spark, "scoring_runs")
    write_scored_csv(run, f"{run_dir}/scored_csv")
    top_rows = run.filter(F.col("rank") <= top).select(*_TOP_COLUMNS)
    top_rows.write.parquet(f"{run_dir}/top_opportunities")
    stored = tables(spark, data_dir, "opportunity_scores")[0]
    write_table(spark, merge_scores(stored, run, as_of_col), "opportunity_scores")
    return run.select(*S.RANKING_COLUMNS)


_TOP_COLUMNS = ("app_id", "name", "price_usd", "revenue_estimate", "positive_pct",
                "complexity_score", "opportunity_score", "rank")


def top_opportunities(spark: SparkSession, data_dir: str, k: int = 20,
                      cfg: ScoringConfig = DEFAULT_SCORING) -> DataFrame:
    """The ``k`` best-ranked games of a fresh run.

    The rank is the position in a total order, so the first ``k`` rows of
    that order are taken directly (a top-k per task, then a merge of k rows
    per task) instead of numbering every scored game.
    """
    games, fin, rev, tags = _inputs(spark, data_dir)
    scored = S.scored_games(games, fin, rev, tags, cfg)
    return top_k(scored, S.rank_order(), k, position="rank").select(*_TOP_COLUMNS)


def export_scores_csv(spark: SparkSession, data_dir: str,
                      cfg: ScoringConfig = DEFAULT_SCORING) -> DataFrame:
    """Write the full scored frame (before ranking) as one CSV output and
    return its rows; no rank is computed for it."""
    games, fin, rev, tags = _inputs(spark, data_dir)
    scored = S.scored_games(games, fin, rev, tags, cfg)
    return write_scored_csv(scored, session.new_version_path(spark, "scores_csv"))


def store_opportunity_scores(spark: SparkSession, data_dir: str, as_of=None,
                             cfg: ScoringConfig = DEFAULT_SCORING) -> DataFrame:
    """Merge a fresh ranking into the stored scores; write the next version."""
    games, stored = tables(spark, data_dir, "games", "opportunity_scores")
    as_of_col = as_of_column(as_of, games, "collected_at")
    run = scoring_run(spark, data_dir, as_of_col, cfg)
    out, _ = write_table(spark, merge_scores(stored, run, as_of_col), "opportunity_scores")
    return out


def rerank_stored_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renumber stored scores 1..N without repeats or gaps; write the next version."""
    stored = tables(spark, data_dir, "opportunity_scores")[0]
    renumbered = global_row_number(stored.drop("rank"), S.rank_order(), "rank")
    out, _ = write_table(spark, renumbered.select(*schemas.OPPORTUNITY_SCORES.fieldNames()),
                         "opportunity_scores")
    return out


def score_changes(spark: SparkSession, data_dir: str, as_of=None,
                  cfg: ScoringConfig = DEFAULT_SCORING) -> DataFrame:
    """New, dropped and moved games of a fresh run against the stored scores."""
    stored = tables(spark, data_dir, "opportunity_scores")[0]
    return audit.score_changes(stored, fresh_ranking(spark, data_dir, as_of, cfg))


# ---- expected-result SQL (DuckDB) over the stored tables -------------------------


GAME_FACTS_SQL = """
SELECT g.app_id, g.name, g.release_date, g.is_indie, g.is_free, g.price_usd,
       g.metacritic_score, f.owners_min, f.owners_max, f.average_playtime,
       f.median_playtime, f.peak_ccu, r.total_reviews, r.positive_reviews,
       r.negative_reviews, r.positive_pct, r.review_score_desc
FROM games g
LEFT JOIN game_financials f ON f.app_id = g.app_id
LEFT JOIN game_reviews r ON r.app_id = g.app_id
WHERE g.price_usd IS NOT NULL
"""

ELIGIBLE_GAMES_SQL = f"""
SELECT app_id, name, price_usd, total_reviews, positive_pct, owners_min, peak_ccu
FROM ({GAME_FACTS_SQL}) facts
WHERE price_usd > 0 AND NOT isnan(price_usd) AND price_usd >= 3 AND total_reviews >= 10
  AND NOT EXISTS (SELECT 1 FROM game_tags t
                  WHERE t.app_id = facts.app_id AND t.tag IN ({_l(_ADULT)}))
"""

_TIER_COUNTS = f"""
SELECT app_id,
  count(DISTINCT tag) FILTER (WHERE tag IN ({_l(_HI)})) AS high_tags,
  count(DISTINCT tag) FILTER (WHERE tag IN ({_l(_MID)})) AS medium_tags,
  count(DISTINCT tag) FILTER (WHERE tag IN ({_l(_LO)})) AS low_tags
FROM game_tags GROUP BY app_id
"""

COMPLEXITY_SCORES_SQL = f"""
SELECT g.app_id,
  coalesce(c.high_tags, 0)::INT AS high_tags,
  coalesce(c.medium_tags, 0)::INT AS medium_tags,
  coalesce(c.low_tags, 0)::INT AS low_tags,
  least(greatest(5.0::DOUBLE + 2.0::DOUBLE * coalesce(c.high_tags, 0)
                 + 0.5::DOUBLE * coalesce(c.medium_tags, 0)
                 - 0.5::DOUBLE * coalesce(c.low_tags, 0), 1.0::DOUBLE), 10.0::DOUBLE)
    AS complexity_score
FROM games g LEFT JOIN ({_TIER_COUNTS}) c ON c.app_id = g.app_id
"""

_FEATURES = f"""
SELECT e.app_id, f.name, f.release_date, f.is_indie, f.is_free, e.price_usd,
  e.owners_min, e.total_reviews,
  coalesce(e.positive_pct, 0.0) AS positive_pct,
  coalesce(e.owners_min * e.price_usd * 0.35::DOUBLE, 0.0) AS revenue_estimate,
  coalesce(e.owners_min * e.price_usd * 0.35::DOUBLE, 0.0) / e.total_reviews
    AS revenue_per_review,
  CASE WHEN e.owners_min > 0 AND e.peak_ccu IS NOT NULL
       THEN e.peak_ccu::DOUBLE / e.owners_min ELSE 0.0 END AS ccu_to_owners_ratio,
  c.complexity_score
FROM ({ELIGIBLE_GAMES_SQL}) e
JOIN ({GAME_FACTS_SQL}) f ON f.app_id = e.app_id
JOIN ({COMPLEXITY_SCORES_SQL}) c ON c.app_id = e.app_id
"""

SCORE_FEATURES_SQL = f"""
SELECT app_id, revenue_estimate, revenue_per_review, ccu_to_owners_ratio,
       complexity_score, positive_pct FROM ({_FEATURES}) x
"""


def _scaled(col: str, src: str) -> str:
    return (f"CASE WHEN max({col}) OVER () > min({col}) OVER () THEN "
            f"({src}.{col} - min({col}) OVER ()) / (max({col}) OVER () - min({col}) OVER ())"
            f" * 100.0 ELSE 0.0 END")


_SCORED = f"""
WITH feat AS ({_FEATURES}),
norm AS (
  SELECT feat.*,
    {_scaled('revenue_per_review', 'feat')} AS revenue_per_review_norm,
    {_scaled('positive_pct', 'feat')} AS positive_pct_norm,
    {_scaled('ccu_to_owners_ratio', 'feat')} AS ccu_to_owners_ratio_norm,
    {_scaled('revenue_estimate', 'feat')} AS revenue_estimate_norm,
    greatest(complexity_score, 1.0) AS complexity_penalty
  FROM feat),
raw AS (
  SELECT norm.*, (0.40::DOUBLE * revenue_per_review_norm + 0.35::DOUBLE * positive_pct_norm
                  + 0.25::DOUBLE * ccu_to_owners_ratio_norm) / complexity_penalty AS raw_score
  FROM norm)
SELECT raw.*, {_scaled('raw_score', 'raw')} AS opportunity_score FROM raw
"""

EXPORT_SCORES_CSV_SQL = f"""
SELECT app_id, name, price_usd, owners_min, total_reviews, positive_pct,
  revenue_estimate, revenue_per_review, ccu_to_owners_ratio, complexity_score,
  revenue_per_review_norm, positive_pct_norm, ccu_to_owners_ratio_norm,
  revenue_estimate_norm, complexity_penalty, opportunity_score
FROM ({_SCORED}) s
"""

SCORE_MARKET_SQL = f"""
SELECT app_id, name, release_date, is_indie, is_free, price_usd, owners_min,
  total_reviews, positive_pct, revenue_estimate, revenue_per_review,
  ccu_to_owners_ratio, complexity_score, opportunity_score,
  (row_number() OVER (ORDER BY opportunity_score DESC, complexity_score ASC,
     positive_pct DESC, revenue_per_review DESC, app_id ASC))::INT AS rank,
  (SELECT max(collected_at) FROM games) AS collected_at
FROM ({_SCORED}) s
"""

TOP_OPPORTUNITIES_SQL = f"""
SELECT app_id, name, price_usd, revenue_estimate, positive_pct, complexity_score,
       opportunity_score, rank
FROM ({SCORE_MARKET_SQL}) r WHERE rank <= 20
"""

STORE_OPPORTUNITY_SCORES_SQL = f"""
WITH fresh AS ({SCORE_MARKET_SQL})
SELECT coalesce(s.app_id, f.app_id) AS app_id,
  CASE WHEN s.app_id IS NOT NULL THEN s.name ELSE f.name END AS name,
  CASE WHEN s.app_id IS NOT NULL THEN s.release_date ELSE f.release_date END AS release_date,
  CASE WHEN s.app_id IS NOT NULL THEN s.is_indie ELSE f.is_indie END AS is_indie,
  CASE WHEN s.app_id IS NOT NULL THEN s.is_free ELSE f.is_free END AS is_free,
  CASE WHEN s.app_id IS NOT NULL THEN s.price_usd ELSE f.price_usd END AS price_usd,
  CASE WHEN s.app_id IS NOT NULL THEN s.owners_min ELSE f.owners_min END AS owners_min,
  CASE WHEN s.app_id IS NOT NULL THEN s.total_reviews ELSE f.total_reviews END AS total_reviews,
  CASE WHEN s.app_id IS NOT NULL THEN s.positive_pct ELSE f.positive_pct END AS positive_pct,
  CASE WHEN f.app_id IS NOT NULL THEN f.revenue_estimate ELSE s.revenue_estimate END AS revenue_estimate,
  CASE WHEN f.app_id IS NOT NULL THEN f.revenue_per_review ELSE s.revenue_per_review END AS revenue_per_review,
  CASE WHEN f.app_id IS NOT NULL THEN f.ccu_to_owners_ratio ELSE s.ccu_to_owners_ratio END AS ccu_to_owners_ratio,
  CASE WHEN f.app_id IS NOT NULL THEN f.complexity_score ELSE s.complexity_score END AS complexity_score,
  CASE WHEN f.app_id IS NOT NULL THEN f.opportunity_score ELSE s.opportunity_score END AS opportunity_score,
  CASE WHEN f.app_id IS NOT NULL THEN f.rank ELSE s.rank END AS rank,
  CASE WHEN f.app_id IS NOT NULL THEN f.collected_at ELSE s.collected_at END AS collected_at
FROM opportunity_scores s FULL OUTER JOIN fresh f ON f.app_id = s.app_id
"""

RERANK_STORED_SCORES_SQL = """
SELECT * EXCLUDE (rank, collected_at),
  (row_number() OVER (ORDER BY opportunity_score DESC NULLS LAST, complexity_score ASC NULLS LAST,
     positive_pct DESC NULLS LAST, revenue_per_review DESC NULLS LAST, app_id ASC))::INT AS rank,
  collected_at
FROM opportunity_scores
"""

SCORE_CHANGES_SQL = f"""
WITH fresh AS ({SCORE_MARKET_SQL})
SELECT coalesce(s.app_id, f.app_id) AS app_id,
  CASE WHEN s.app_id IS NULL THEN 'new' WHEN f.app_id IS NULL THEN 'dropped' ELSE 'kept' END AS status,
  s.rank AS old_rank, f.rank AS new_rank,
  CASE WHEN s.app_id IS NOT NULL AND f.app_id IS NOT NULL THEN s.rank - f.rank END::INT AS rank_change,
  s.opportunity_score AS old_score, f.opportunity_score AS new_score
FROM opportunity_scores s FULL OUTER JOIN fresh f ON f.app_id = s.app_id
"""
