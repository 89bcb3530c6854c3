"""Dashboard report queries against their expected-result SQL."""

from __future__ import annotations

import pytest

from ludex.plans import reports as R
from tests.conftest import assert_same_rows, duck

UNORDERED = [
    ("market_kpis", R.market_kpis, R.MARKET_KPIS_SQL, None),
    ("tag_lists", R.tag_lists, R.TAG_LISTS_SQL, ["app_id"]),
    ("tag_strings", R.tag_strings, R.TAG_STRINGS_SQL, ["app_id"]),
    ("adult_tagged_games", R.adult_tagged_games, R.ADULT_TAGGED_GAMES_SQL, ["app_id"]),
    ("price_bands", R.price_bands, R.PRICE_BANDS_SQL, ["app_id"]),
    ("price_rating_points", R.price_rating_points, R.PRICE_RATING_POINTS_SQL, ["app_id"]),
    ("niche_map", R.niche_map, R.NICHE_MAP_SQL, ["tag"]),
]
ORDERED = [
    ("tag_stats", R.tag_stats, R.TAG_STATS_SQL),
    ("available_tags", R.available_tags, R.AVAILABLE_TAGS_SQL),
    ("most_common_tags", R.most_common_tags, R.MOST_COMMON_TAGS_SQL),
    ("best_rated_tags", R.best_rated_tags, R.BEST_RATED_TAGS_SQL),
    ("price_band_summary", R.price_band_summary, R.PRICE_BAND_SUMMARY_SQL),
    ("yearly_trends", R.yearly_trends, R.YEARLY_TRENDS_SQL),
    ("tag_year_counts", R.tag_year_counts, R.TAG_YEAR_COUNTS_SQL),
    ("top_tags_per_year", R.top_tags_per_year, R.TOP_TAGS_PER_YEAR_SQL),
    ("top_trend_tags", R.top_trend_tags, R.TOP_TREND_TAGS_SQL),
    ("tag_trend_series", R.tag_trend_series, R.TAG_TREND_SERIES_SQL),
    ("ideal_niches", R.ideal_niches, R.IDEAL_NICHES_SQL),
    ("format_niches", R.format_niches, R.FORMAT_NICHES_SQL),
    ("ranking_with_tags", R.ranking_with_tags, R.RANKING_WITH_TAGS_SQL),
    ("ranking_page", R.ranking_page, R.RANKING_PAGE_SQL),
    ("format_ranking", R.format_ranking, R.FORMAT_RANKING_SQL),
    ("export_ranking_csv", R.export_ranking_csv, R.EXPORT_RANKING_CSV_SQL),
]


@pytest.mark.parametrize("name,job,sql,key", UNORDERED, ids=[c[0] for c in UNORDERED])
def test_unordered_reports(spark, sf_dir, name, job, sql, key):
    assert_same_rows(job(spark, sf_dir), duck(sf_dir), sql, key_cols=key)


@pytest.mark.parametrize("name,job,sql", ORDERED, ids=[c[0] for c in ORDERED])
def test_ordered_reports(spark, sf_dir, name, job, sql):
    assert_same_rows(job(spark, sf_dir), duck(sf_dir), sql, ordered=True)


@pytest.mark.parametrize("name,job,sql", ORDERED, ids=[c[0] for c in ORDERED])
def test_ordered_reports_on_odd_tables(spark, name, job, sql):
    from tests.conftest import data_root
    odd = f"{data_root()}/odd"
    assert_same_rows(job(spark, odd), duck(odd), sql, ordered=True)
