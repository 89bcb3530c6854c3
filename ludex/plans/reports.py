"""Dashboard report jobs: each panel of the market dashboard as a query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ludex import session
from ludex.session import checkpoint_dir
from ludex.config import ADULT_TAGS, DEFAULT_RANKING, RankingFilter, sql_list
from ludex.operators import reports as R
from ludex.plans.common import tables
from ludex.sources import csv


def _stat_inputs(spark, data_dir):
    return tables(spark, data_dir, "game_tags", "games", "game_financials", "game_reviews")


def market_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures: games, indie games, mean paid price, tag rows."""
    games, tags = tables(spark, data_dir, "games", "game_tags")
    return R.market_kpis(games, tags)


def tag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sorted tag array per tagged game."""
    return R.tag_lists(tables(spark, data_dir, "game_tags")[0])


def tag_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sorted ', '-joined tag text per tagged game."""
    return R.tag_strings(tables(spark, data_dir, "game_tags")[0])


def adult_tagged_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored games the score excludes for adult tags, with those tags."""
    games, tags = tables(spark, data_dir, "games", "game_tags")
    return R.adult_tagged_games(games, tags)


def tag_stats(spark: SparkSession, data_dir: str, min_games: int = 10) -> DataFrame:
    """Per tag over paid games: count and mean price, owners, rating, playtime."""
    return R.tag_stats(*_stat_inputs(spark, data_dir), min_games=min_games)


def available_tags(spark: SparkSession, data_dir: str, min_rows: int = 10) -> DataFrame:
    """Tags offered as ranking filters, most frequent first."""
    return R.available_tags(tables(spark, data_dir, "game_tags")[0], min_rows)


def most_common_tags(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` tags with the most paid games."""
    return R.most_common_tags(tag_stats(spark, data_dir), k)


def best_rated_tags(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` tags whose paid games are rated best."""
    return R.best_rated_tags(tag_stats(spark, data_dir), k)


def price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every priced game labelled with its price band."""
    games, fin, rev = tables(spark, data_dir, "games", "game_financials", "game_reviews")
    return R.price_bands(games, fin, rev)


def price_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six rows, one per price band, in band order."""
    return R.price_band_summary(price_bands(spark, data_dir))


def price_rating_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price against rating for every paid game."""
    return R.price_rating_points(price_bands(spark, data_dir))


def yearly_trends(spark: SparkSession, data_dir: str, first_year: int = 2010,
                  last_year: int = 2025) -> DataFrame:
    """Per release year over paid games: releases, means, owners, indie."""
    games, fin, rev = tables(spark, data_dir, "games", "game_financials", "game_reviews")
    return R.yearly_trends(games, fin, rev, first_year, last_year)


def tag_year_counts(spark: SparkSession, data_dir: str, first_year: int = 2018,
                    last_year: int = 2025, min_games: int = 5) -> DataFrame:
    """Paid games per release year and tag, cells of at least ``min_games``."""
    tags, games = tables(spark, data_dir, "game_tags", "games")
    return R.tag_year_counts(tags, games, first_year, last_year, min_games)


def top_tags_per_year(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` largest tags of each release year."""
    return R.top_tags_per_year(tag_year_counts(spark, data_dir), k)


def top_trend_tags(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """The ``k`` tags with the largest total over the kept year cells."""
    return R.top_trend_tags(tag_year_counts(spark, data_dir), k)


def tag_trend_series(spark: SparkSession, data_dir: str, tags=None,
                     default_count: int = 6) -> DataFrame:
    """Yearly counts of chosen tags; by default the leading trend tags."""
    checkpoint_dir(spark)
    cells = tag_year_counts(spark, data_dir).checkpoint(eager=True)
    if tags is None:
        chosen = R.top_trend_tags(cells, default_count).select("tag")
    else:
        chosen = spark.createDataFrame([(t,) for t in tags], "tag string")
    return R.tag_trend_series(cells, chosen)


def _materialized_tag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag statistics computed once (one row per tag) for reports that read
    them several times; the checkpoint also cuts their lineage."""
    checkpoint_dir(spark)
    return tag_stats(spark, data_dir).checkpoint(eager=True)


def niche_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags with known mean owners against the benchmark rating."""
    return R.niche_map(_materialized_tag_stats(spark, data_dir))


def ideal_niches(spark: SparkSession, data_dir: str, q: float = 0.35) -> DataFrame:
    """Well-rated tags with few competing games, best rated first."""
    niches = R.niche_map(_materialized_tag_stats(spark, data_dir)).checkpoint(eager=True)
    return R.ideal_niches(niches, q)


def format_niches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ideal niches as display text."""
    return R.format_niches(ideal_niches(spark, data_dir))


def ranking_with_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored ranking with each game's tag text, in rank order."""
    scores, tags = tables(spark, data_dir, "opportunity_scores", "game_tags")
    return R.ranking_with_tags(scores, tags)


def ranking_page(spark: SparkSession, data_dir: str,
                 flt: RankingFilter = DEFAULT_RANKING) -> DataFrame:
    """The filtered first page of the stored ranking with the match count."""
    scores, tags = tables(spark, data_dir, "opportunity_scores", "game_tags")
    return R.stored_ranking_page(scores, tags, flt)


def format_ranking(spark: SparkSession, data_dir: str,
                   flt: RankingFilter = DEFAULT_RANKING) -> DataFrame:
    """A ranking page as display text."""
    return R.format_ranking(ranking_page(spark, data_dir, flt))


def export_ranking_csv(spark: SparkSession, data_dir: str,
                       flt: RankingFilter = DEFAULT_RANKING,
                       path: str | None = None) -> DataFrame:
    """Write the formatted ranking page as CSV in rank order; return its rows."""
    checkpoint_dir(spark)
    page = format_ranking(spark, data_dir, flt).checkpoint()
    target = path or session.new_version_path(spark, "ranking_csv")
    csv.write_csv(page.orderBy("rank", "app_id").drop("app_id"), target)
    return page.orderBy("rank", "app_id")


# ---- expected-result SQL (DuckDB) over the stored tables -------------------------

MARKET_KPIS_SQL = """
SELECT count(*) AS total_games, count(*) FILTER (WHERE is_indie) AS indie_games,
  avg(price_usd) FILTER (WHERE price_usd > 0 AND NOT isnan(price_usd)) AS avg_price,
  (SELECT count(*) FROM game_tags) AS tag_rows
FROM games
"""

TAG_LISTS_SQL = """
SELECT app_id, list_sort(list(DISTINCT tag)) AS tags, count(DISTINCT tag)::INT AS tag_count
FROM game_tags GROUP BY app_id
"""

TAG_STRINGS_SQL = """
SELECT app_id, array_to_string(list_sort(list(DISTINCT tag)), ', ') AS tags,
  count(DISTINCT tag)::INT AS tag_count
FROM game_tags GROUP BY app_id
"""

ADULT_TAGGED_GAMES_SQL = f"""
SELECT g.app_id, g.name, g.price_usd, a.adult_tags
FROM games g JOIN (
  SELECT app_id, list_sort(list(DISTINCT tag)) AS adult_tags FROM game_tags
  WHERE tag IN ({sql_list(ADULT_TAGS)}) GROUP BY app_id) a ON a.app_id = g.app_id
"""


def _tag_stats_sql(min_games: int = 10) -> str:
    return f"""
SELECT tag, count(DISTINCT t.app_id) AS game_count, avg(g.price_usd) AS avg_price,
  avg(f.owners_min) AS avg_owners, avg(r.positive_pct) AS avg_rating,
  CASE WHEN avg(f.median_playtime) FILTER (WHERE f.median_playtime <> 0) < 0 THEN 0.0
       ELSE avg(f.median_playtime) FILTER (WHERE f.median_playtime <> 0) END AS avg_playtime
FROM game_tags t
JOIN games g ON g.app_id = t.app_id AND g.price_usd > 0 AND NOT isnan(g.price_usd)
LEFT JOIN game_financials f ON f.app_id = t.app_id
LEFT JOIN game_reviews r ON r.app_id = t.app_id
GROUP BY tag HAVING count(DISTINCT t.app_id) >= {min_games}
"""


TAG_STATS_SQL = _tag_stats_sql() + "ORDER BY game_count DESC, tag"

AVAILABLE_TAGS_SQL = """
SELECT tag, count(*) AS row_count FROM game_tags GROUP BY tag HAVING count(*) >= 10
ORDER BY row_count DESC, tag
"""

MOST_COMMON_TAGS_SQL = f"""
SELECT *, (row_number() OVER (ORDER BY game_count DESC, tag))::INT AS position
FROM ({_tag_stats_sql()}) s ORDER BY position LIMIT 20
"""

BEST_RATED_TAGS_SQL = f"""
SELECT *, (row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, tag))::INT AS position
FROM ({_tag_stats_sql()}) s ORDER BY position LIMIT 20
"""

PRICE_BANDS_SQL = """
SELECT g.app_id, g.name, g.price_usd, g.is_indie, f.owners_min, f.median_playtime,
  r.positive_pct, r.total_reviews,
  CASE WHEN g.price_usd = 0 THEN 'Free to Play' WHEN g.price_usd <= 5 THEN 'Up to $5'
       WHEN g.price_usd <= 10 THEN '$5 - $10' WHEN g.price_usd <= 20 THEN '$10 - $20'
       WHEN g.price_usd <= 40 THEN '$20 - $40' ELSE 'Over $40' END AS price_band
FROM games g LEFT JOIN game_financials f ON f.app_id = g.app_id
LEFT JOIN game_reviews r ON r.app_id = g.app_id
WHERE g.price_usd IS NOT NULL
"""

PRICE_BAND_SUMMARY_SQL = f"""
WITH bands(band_order, price_band) AS (VALUES (1, 'Free to Play'), (2, 'Up to $5'),
  (3, '$5 - $10'), (4, '$10 - $20'), (5, '$20 - $40'), (6, 'Over $40')),
agg AS (SELECT price_band, count(*) AS game_count, avg(owners_min) AS avg_owners,
          avg(positive_pct) AS avg_rating, avg(total_reviews) AS avg_reviews
        FROM ({PRICE_BANDS_SQL}) b GROUP BY price_band)
SELECT b.band_order, b.price_band, a.game_count, a.avg_owners, a.avg_rating, a.avg_reviews
FROM bands b LEFT JOIN agg a ON a.price_band = b.price_band ORDER BY b.band_order
"""

PRICE_RATING_POINTS_SQL = f"""
SELECT app_id, name, price_usd, positive_pct, total_reviews, is_indie
FROM ({PRICE_BANDS_SQL}) b WHERE price_usd > 0
"""

YEARLY_TRENDS_SQL = """
SELECT year(g.release_date)::INT AS year, count(DISTINCT g.app_id) AS releases,
  avg(g.price_usd) AS avg_price, avg(r.positive_pct) AS avg_rating,
  avg(f.owners_min) AS avg_owners, sum(f.owners_min)::BIGINT AS total_owners,
  count(DISTINCT g.app_id) FILTER (WHERE g.is_indie) AS indie_releases
FROM games g LEFT JOIN game_reviews r ON r.app_id = g.app_id
LEFT JOIN game_financials f ON f.app_id = g.app_id
WHERE g.release_date IS NOT NULL AND year(g.release_date) BETWEEN 2010 AND 2025
  AND g.price_usd > 0 AND NOT isnan(g.price_usd)
GROUP BY 1 ORDER BY 1
"""

_TAG_YEAR_CELLS = """
SELECT year(g.release_date)::INT AS year, t.tag, count(DISTINCT t.app_id) AS game_count
FROM game_tags t JOIN games g ON g.app_id = t.app_id
WHERE g.release_date IS NOT NULL AND year(g.release_date) BETWEEN 2018 AND 2025
  AND g.price_usd > 0 AND NOT isnan(g.price_usd)
GROUP BY 1, 2 HAVING count(DISTINCT t.app_id) >= 5
"""

TAG_YEAR_COUNTS_SQL = _TAG_YEAR_CELLS + "ORDER BY year, game_count DESC, tag"

TOP_TAGS_PER_YEAR_SQL = f"""
SELECT * FROM (
  SELECT year, tag, game_count,
    (row_number() OVER (PARTITION BY year ORDER BY game_count DESC, tag))::INT AS position
  FROM ({_TAG_YEAR_CELLS}) c) x
WHERE position <= 10 ORDER BY year, position
"""

_TOP_TREND = f"""
SELECT tag, sum(game_count)::BIGINT AS total_games,
  (row_number() OVER (ORDER BY sum(game_count) DESC, tag))::INT AS position
FROM ({_TAG_YEAR_CELLS}) c GROUP BY tag
"""

TOP_TREND_TAGS_SQL = f"SELECT * FROM ({_TOP_TREND}) x WHERE position <= 30 ORDER BY position"

TAG_TREND_SERIES_SQL = f"""
SELECT c.year, c.tag, c.game_count FROM ({_TAG_YEAR_CELLS}) c
WHERE c.tag IN (SELECT tag FROM ({_TOP_TREND}) x WHERE position <= 6)
ORDER BY c.tag, c.year
"""

_NICHE_MAP = f"""
SELECT s.*, avg(avg_rating) OVER () AS benchmark_rating
FROM ({_tag_stats_sql()}) s WHERE avg_owners IS NOT NULL
"""

NICHE_MAP_SQL = _NICHE_MAP

_IDEAL = f"""
SELECT tag, game_count, avg_rating, avg_owners, avg_price,
  (SELECT quantile_cont(game_count, 0.35) FROM ({_NICHE_MAP}) q) AS cutoff
FROM ({_NICHE_MAP}) n
WHERE avg_rating >= benchmark_rating
  AND game_count <= (SELECT quantile_cont(game_count, 0.35) FROM ({_NICHE_MAP}) q)
"""

IDEAL_NICHES_SQL = _IDEAL + "ORDER BY avg_rating DESC, tag"

FORMAT_NICHES_SQL = f"""
SELECT tag, game_count, printf('%.1f', avg_rating) || '%' AS rating,
  format('{{:,.0f}}', avg_owners) AS owners, '$' || printf('%.2f', avg_price) AS price
FROM ({_IDEAL}) i ORDER BY avg_rating DESC, tag
"""

_RANKING_WITH_TAGS = """
SELECT s.*, coalesce(t.tags, '') AS tags
FROM opportunity_scores s LEFT JOIN (
  SELECT app_id, array_to_string(list_sort(list(DISTINCT tag)), ', ') AS tags
  FROM game_tags GROUP BY app_id) t ON t.app_id = s.app_id
"""

RANKING_WITH_TAGS_SQL = _RANKING_WITH_TAGS + "ORDER BY rank, app_id"

_PAGE = f"""
WITH kept AS (SELECT * FROM ({_RANKING_WITH_TAGS}) r
              WHERE complexity_score <= 6 AND opportunity_score BETWEEN 0 AND 100)
SELECT app_id, rank, name, price_usd, revenue_estimate, positive_pct, complexity_score,
  opportunity_score, is_indie, tags, (SELECT count(*) FROM kept) AS total_matches
FROM kept ORDER BY rank, app_id LIMIT 25
"""

RANKING_PAGE_SQL = _PAGE


def _fixed(x: str, d: int) -> str:
    return f"printf('%.{d}f', {x})"


FORMAT_RANKING_SQL = f"""
SELECT app_id, rank, name, '$' || {_fixed('price_usd', 2)} AS price,
  CASE WHEN revenue_estimate >= 1000000 THEN '$' || {_fixed('revenue_estimate / 1000000.0', 2)} || 'M'
       WHEN revenue_estimate >= 1000 THEN '$' || {_fixed('revenue_estimate / 1000.0', 0)} || 'K'
       WHEN revenue_estimate IS NOT NULL THEN '$' || {_fixed('revenue_estimate', 0)} END AS revenue,
  {_fixed('positive_pct', 1)} || '%' AS rating, complexity_score,
  {_fixed('opportunity_score', 1)} AS score, tags
FROM ({_PAGE}) p ORDER BY rank, app_id
"""

EXPORT_RANKING_CSV_SQL = FORMAT_RANKING_SQL
