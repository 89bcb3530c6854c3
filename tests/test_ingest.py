"""Landed-batch queries against their expected-result SQL, on the test scale and on
the odd tables (nulls, repeats, broken bodies)."""

from __future__ import annotations

import pytest

from ludex.plans import ingest as I
from tests.conftest import assert_same_rows, data_root, duck

CASES = [
    ("catalog_candidates", I.catalog_candidates, I.CATALOG_CANDIDATES_SQL, None),
    ("parse_store_batch", I.parse_store_batch, I.PARSE_STORE_BATCH_SQL, None),
    ("parse_stats_batch", I.parse_stats_batch, I.PARSE_STATS_BATCH_SQL, None),
    ("parse_tag_batch", I.parse_tag_batch, I.PARSE_TAG_BATCH_SQL, None),
    ("parse_review_batch", I.parse_review_batch, I.PARSE_REVIEW_BATCH_SQL, None),
    ("parse_metadata_batch", I.parse_metadata_batch, I.PARSE_METADATA_BATCH_SQL, None),
    ("release_date_formats", I.release_date_formats, I.RELEASE_DATE_FORMATS_SQL, None),
    ("owner_range_texts", I.owner_range_texts, I.OWNER_RANGE_TEXTS_SQL, None),
    ("payload_parse_report", I.payload_parse_report, I.PAYLOAD_PARSE_REPORT_SQL, None),
    ("refetch_conflicts", I.refetch_conflicts, I.REFETCH_CONFLICTS_SQL, None),
    ("unknown_app_responses", I.unknown_app_responses, I.UNKNOWN_APP_RESPONSES_SQL, None),
    ("games_missing_metadata", I.games_missing_metadata, I.GAMES_MISSING_METADATA_SQL, None),
    ("ingest_summary", I.ingest_summary, I.INGEST_SUMMARY_SQL, None),
    ("load_store_catalog", I.load_store_catalog, I.LOAD_STORE_CATALOG_SQL, None),
    ("new_catalog_games", I.new_catalog_games, I.NEW_CATALOG_GAMES_SQL, None),
    ("store_price_changes", I.store_price_changes, I.STORE_PRICE_CHANGES_SQL, None),
    ("refresh_financials", I.refresh_financials, I.REFRESH_FINANCIALS_SQL, None),
    ("refresh_reviews", I.refresh_reviews, I.REFRESH_REVIEWS_SQL, None),
    ("refresh_tags", I.refresh_tags, I.REFRESH_TAGS_SQL, None),
    ("fill_missing_metadata", I.fill_missing_metadata, I.FILL_MISSING_METADATA_SQL, None),
    ("append_ccu_batch", I.append_ccu_batch, I.APPEND_CCU_BATCH_SQL, None),
    ("match_metadata_by_name", I.match_metadata_by_name, I.MATCH_METADATA_BY_NAME_SQL, None),
    ("excluded_name_terms", I.excluded_name_terms, I.EXCLUDED_NAME_TERMS_SQL, None),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, name, job, sql, key, scale):
    d = f"{data_root()}/{scale}"
    assert_same_rows(job(spark, d), duck(d), sql, key_cols=key)
