"""The command line lists every job and runs one."""

from __future__ import annotations

from ludex import cli
from tests.conftest import data_root


def test_lists_jobs(capsys):
    assert cli.main(["--list"]) == 0
    out = capsys.readouterr().out
    for name in ("score_market", "tag_stats", "ccu_collection_gaps", "stream_ccu_snapshots",
                 "refresh_market", "migrate_tables"):
        assert name in out


def test_runs_a_job_to_parquet(spark, tmp_path):
    out = str(tmp_path / "kpis")
    assert cli.main(["market_kpis", f"{data_root()}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1


def test_rejects_unknown_job(capsys):
    assert cli.main(["no_such_job", "/nowhere"]) == 2


def test_filters_the_ranking(spark, tmp_path):
    out = str(tmp_path / "page")
    assert cli.main(["ranking_page", f"{data_root()}/sf0.01", "--set", "indie_only=true",
                     "--set", "n=5", "--set", "max_complexity=9", "--out", out]) == 0
    page = spark.read.parquet(out).collect()
    assert 0 < len(page) <= 5 and all(r.is_indie for r in page)


def test_settings_reach_parameters_and_filters(capsys):
    chosen = cli.job_arguments(cli.jobs()["ranking_page"], ["tags=RPG", "score_min=40"])
    assert (chosen["flt"].tags, chosen["flt"].score_min) == (("RPG",), 40)
    assert cli.job_arguments(cli.jobs()["top_trend_tags"], ["k=3"]) == {"k": 3}
    assert cli.main(["market_kpis", "/nowhere", "--set", "colour=red"]) == 2
    assert "colour" in capsys.readouterr().err
