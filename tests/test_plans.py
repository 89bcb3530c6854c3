"""Physical plan shape: built-in expressions only, no input duplication."""

from __future__ import annotations

import re

import pytest

from ludex.plans import ingest, reports, scoring, snapshots

LAZY_QUERIES = [
    scoring.game_facts, scoring.eligible_games, scoring.complexity_scores,
    scoring.score_features, reports.tag_stats, reports.yearly_trends,
    reports.tag_year_counts, reports.price_band_summary, reports.market_kpis,
    reports.ranking_page, snapshots.ccu_daily_stats, snapshots.ccu_retention,
    snapshots.ccu_percentiles_approx, snapshots.ccu_collection_gaps,
    snapshots.dedupe_snapshots, ingest.parse_store_batch, ingest.parse_stats_batch,
    ingest.parse_review_batch, ingest.parse_metadata_batch, ingest.payload_parse_report,
    ingest.refetch_conflicts, ingest.unknown_app_responses, ingest.match_metadata_by_name,
    ingest.excluded_name_terms, ingest.ingest_summary,
]


@pytest.fixture()
def no_auto_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("job", LAZY_QUERIES, ids=[j.__name__ for j in LAZY_QUERIES])
def test_plan_shape(spark, sf_dir, no_auto_broadcast, job):
    plan = job(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|FlatMapGroupsInPandas", plan)
    assert "Expand" not in plan
    assert "CartesianProduct" not in plan


def test_feed_filter_reaches_the_scan(spark, sf_dir):
    plan = ingest.parse_store_batch(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    assert "EqualTo(feed,store)" in pushed
    assert "ReadSchema: struct<feed:string,app_id:bigint,fetched_at:timestamp,body:string>" in plan


@pytest.mark.parametrize("job", [snapshots.ccu_daily_stats, snapshots.ccu_retention,
                                 snapshots.ccu_percentiles_approx,
                                 snapshots.ccu_collection_gaps, snapshots.dedupe_snapshots],
                         ids=lambda j: j.__name__)
def test_snapshot_aggregates_combine_before_the_shuffle(spark, sf_dir, job):
    """A hot title's readings are pre-aggregated in each task before any shuffle."""
    plan = job(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    first_exchange = plan.rfind("Exchange hashpartitioning")
    below = plan[first_exchange:]
    assert re.search(r"(HashAggregate|ObjectHashAggregate|SortAggregate)\(keys=", below)
    assert "Window" not in below


@pytest.mark.parametrize("job", [snapshots.ccu_daily_stats, snapshots.ccu_collection_gaps,
                                 ingest.parse_store_batch, scoring.fresh_ranking],
                         ids=lambda j: j.__name__)
def test_results_do_not_depend_on_session_time_zone(spark, small_dir, job):
    from pyspark.sql import functions as F

    def instants(df):
        cols = [F.unix_micros(F.col(c)).alias(c) if t == "timestamp" else F.col(c)
                for c, t in df.dtypes]
        return sorted(map(tuple, df.select(*cols).collect()), key=repr)

    base = instants(job(spark, small_dir))
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        other = instants(job(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == base
