"""The data behind the market dashboard, published as one set of tables.

A run writes every panel into a fresh folder and then publishes that folder with
a single marker. Readers see the old panels or the new ones, never a mixture,
and a run that fails leaves the published set as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ludex import session
from ludex.operators import reports as R
from ludex.plans.common import tables
from ludex.sources.commits import last_commit, write_commit

PANELS = ("market_kpis", "ranking_with_tags", "available_tags", "tag_stats", "price_bands",
          "yearly_trends", "tag_year_counts")


def panels(games: DataFrame, financials: DataFrame, reviews: DataFrame, tags: DataFrame,
           scores: DataFrame) -> dict[str, DataFrame]:
    """Every panel over the same tables."""
    return {
        "market_kpis": R.market_kpis(games, tags),
        "ranking_with_tags": R.ranking_with_tags(scores, tags),
        "available_tags": R.available_tags(tags, min_rows=10),
        "tag_stats": R.tag_stats(tags, games, financials, reviews, min_games=10),
        "price_bands": R.price_bands(games, financials, reviews),
        "yearly_trends": R.yearly_trends(games, financials, reviews, 2010, 2025),
        "tag_year_counts": R.tag_year_counts(tags, games, 2018, 2025, 5),
    }


def _target(spark: SparkSession, target: str | None) -> str:
    return (target or f"{session.work_root(spark)}/dashboard").rstrip("/")


def publish_dashboard(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write all panels and publish them together; one row per panel with its size.

    Each table is opened once, so that all panels show the same state of it.
    """
    target = _target(spark, target)
    stored = tables(spark, data_dir, "games", "game_financials", "game_reviews", "game_tags",
                    "opportunity_scores")
    last = last_commit(spark, f"{target}/_published")
    number = last[0] + 1 if last else 0
    folder = f"{target}/run={number}-{uuid.uuid4().hex[:8]}"
    written = []
    for name, panel in panels(*stored).items():
        panel.write.parquet(f"{folder}/{name}")
        written.append((name, spark.read.parquet(f"{folder}/{name}").count()))
    write_commit(spark, f"{target}/_published", number, folder)
    return spark.createDataFrame(written, "panel string, rows_written bigint")


def read_panel(spark: SparkSession, name: str, target: str | None = None) -> DataFrame:
    """One panel as last published."""
    last = last_commit(spark, f"{_target(spark, target)}/_published")
    if name not in PANELS or last is None:
        raise ValueError(f"no published panel {name!r}")
    return spark.read.parquet(f"{last[1]}/{name}")
