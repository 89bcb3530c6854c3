"""Scoring queries against their expected-result SQL, plus the worked example."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ludex import session
from ludex.plans import scoring
from ludex.sources import csv
from tests.conftest import assert_same_rows, data_root, duck

CASES = [
    ("game_facts", scoring.game_facts, scoring.GAME_FACTS_SQL, ["app_id"]),
    ("eligible_games", scoring.eligible_games, scoring.ELIGIBLE_GAMES_SQL, ["app_id"]),
    ("complexity_scores", scoring.complexity_scores, scoring.COMPLEXITY_SCORES_SQL, ["app_id"]),
    ("score_features", scoring.score_features, scoring.SCORE_FEATURES_SQL, ["app_id"]),
    ("score_market", scoring.fresh_ranking, scoring.SCORE_MARKET_SQL, ["app_id"]),
    ("top_opportunities", scoring.top_opportunities, scoring.TOP_OPPORTUNITIES_SQL, ["app_id"]),
    ("export_scores_csv", scoring.export_scores_csv, scoring.EXPORT_SCORES_CSV_SQL, ["app_id"]),
    ("store_opportunity_scores", scoring.store_opportunity_scores,
     scoring.STORE_OPPORTUNITY_SCORES_SQL, ["app_id"]),
    ("rerank_stored_scores", scoring.rerank_stored_scores,
     scoring.RERANK_STORED_SCORES_SQL, ["app_id"]),
    ("score_changes", scoring.score_changes, scoring.SCORE_CHANGES_SQL, ["app_id"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, name, job, sql, key, scale):
    d = f"{data_root()}/{scale}"
    assert_same_rows(job(spark, d), duck(d), sql, key_cols=key)


def test_scoring_run_writes_its_export_top_games_and_merged_scores(spark, sf_dir):
    assert_same_rows(scoring.score_market(spark, sf_dir), duck(sf_dir), scoring.SCORE_MARKET_SQL,
                     key_cols=["app_id"])
    work = Path(session.work_root(spark).removeprefix("file:"))
    run, stored = (str(max((work / name).glob("v=*"))) for name in ("scoring_runs", "opportunity_scores"))
    exported = csv.read_csv(spark, f"{run}/scored_csv", schema=scoring._schema(scoring._SCORE_EXPORT_SCHEMA))
    for written, sql in (
            (exported, scoring.EXPORT_SCORES_CSV_SQL),
            (spark.read.parquet(f"{run}/top_opportunities"), scoring.TOP_OPPORTUNITIES_SQL),
            (spark.read.parquet(stored), scoring.STORE_OPPORTUNITY_SCORES_SQL)):
        assert_same_rows(written, duck(sf_dir), sql, key_cols=["app_id"])


def test_ranks_are_a_permutation(spark, sf_dir):
    ranked = scoring.fresh_ranking(spark, sf_dir)
    n = ranked.count()
    stats = ranked.agg(F.min("rank"), F.max("rank"), F.countDistinct("rank")).first()
    assert tuple(stats) == (1, n, n)
    bounds = ranked.agg(F.min("opportunity_score"), F.max("opportunity_score"),
                        F.min("complexity_score"), F.max("complexity_score")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 100.0
    assert 1.0 <= bounds[2] <= bounds[3] <= 10.0


def test_ranking_independent_of_partitioning(spark, sf_dir):
    base = {r.app_id: r.rank for r in scoring.fresh_ranking(spark, sf_dir).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = {r.app_id: r.rank for r in scoring.fresh_ranking(spark, sf_dir).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == other
