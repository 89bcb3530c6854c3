"""Published panels: complete sets, replaced as a whole."""

from __future__ import annotations

import pytest

from ludex import schemas
from ludex.plans import dashboard, reports
from ludex.plans.common import tables
from tests.conftest import data_root


def _same(a, b):
    assert a.columns == b.columns
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_panels_equal_their_reports_and_are_replaced(spark, tmp_path):
    target = str(tmp_path / "dashboard")
    for folder in ("sf0.001", "odd"):
        data = f"{data_root()}/{folder}"
        rows = {r.panel: r.rows_written for r in dashboard.publish_dashboard(spark, data, target).collect()}
        assert set(rows) == set(dashboard.PANELS)
        for name in dashboard.PANELS:
            panel = dashboard.read_panel(spark, name, target)
            assert panel.count() == rows[name]
            _same(panel, getattr(reports, name)(spark, data))


def test_panels_join_without_sending_tables_through_the_driver(spark):
    stored = tables(spark, f"{data_root()}/sf0.001", "games", "game_financials", "game_reviews",
                    "game_tags", "opportunity_scores")
    for panel in dashboard.panels(*stored).values():
        assert "BroadcastHashJoin" not in panel._jdf.queryExecution().executedPlan().toString()


def test_a_failed_run_keeps_the_published_panels(spark, tmp_path, monkeypatch):
    target, data = str(tmp_path / "dashboard"), f"{data_root()}/sf0.001"
    with pytest.raises(ValueError):
        dashboard.read_panel(spark, "tag_stats", target)
    dashboard.publish_dashboard(spark, data, target)
    before = dashboard.read_panel(spark, "yearly_trends", target).collect()

    def broken(tags, *_):
        raise RuntimeError("made up for the test")

    monkeypatch.setattr(dashboard.R, "tag_year_counts", broken)
    with pytest.raises(RuntimeError):
        dashboard.publish_dashboard(spark, f"{data_root()}/odd", target)
    assert dashboard.read_panel(spark, "yearly_trends", target).collect() == before


def test_empty_tables_give_empty_panels(spark, tmp_path):
    for name in ("games", "game_financials", "game_reviews", "game_tags", "opportunity_scores"):
        spark.createDataFrame([], schemas.TABLES[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    target = str(tmp_path / "dashboard")
    rows = {r.panel: r.rows_written for r in
            dashboard.publish_dashboard(spark, str(tmp_path), target).collect()}
    assert rows.pop("market_kpis") == 1 and set(rows.values()) == {0}
    assert "rank" in dashboard.read_panel(spark, "ranking_with_tags", target).columns
