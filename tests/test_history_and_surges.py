"""Price history and player surges: expected-result SQL, late rows, repeats and restarts."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from ludex.operators import history as H
from ludex.operators import snapshots as P
from ludex.plans import history
from ludex.plans.common import tables
from ludex.streaming import surges
from tests.conftest import assert_same_rows, data_root, duck, rows_of_spark

T0 = datetime(2026, 1, 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_matches_expected_sql(spark, scale):
    d = f"{data_root()}/{scale}"
    assert_same_rows(history.game_history(spark, d), duck(d), history.GAME_HISTORY_SQL,
                     key_cols=["app_id", "valid_from"])


def test_history_is_the_same_in_any_order(spark, sf_dir, tmp_path):
    games, responses = tables(spark, sf_dir, "games", "api_responses")
    catalog = responses.where("feed = 'catalog'")
    late = responses.where("feed = 'store'").where("crc32(body) % 3 = 0 OR body IS NULL")
    rest = responses.where("feed = 'store'").where("crc32(body) % 3 > 0")
    whole = rows_of_spark(history.extend_history(spark, str(tmp_path / "whole"), games, responses))
    logged = []
    for part in (rest, late, rest):
        split = history.extend_history(spark, str(tmp_path / "split"), games, catalog.unionByName(part))
        logged.append(spark.read.parquet(str(tmp_path / "split/observations")).count())
    assert sorted(rows_of_spark(split), key=repr) == sorted(whole, key=repr)
    # The batch applied again has nothing new to add.
    assert logged[0] < logged[1] == logged[2]


def test_versions_of_a_game(spark):
    """Made-up observations: a price that comes back, an unnamed game, two responses at once."""
    def at(days):
        return T0 + timedelta(days=days)

    rows = [(1, at(0), "A", 5.0, False, None), (1, at(70), "A", 5.0, False, "x"),
            (1, at(40), "A", 3.0, False, "x"), (1, at(41), "A", 3.0, False, "x"),
            (1, at(0), "A", 4.0, False, "a"), (1, at(0), "A", 5.0, False, "b"),
            (2, at(1), None, None, None, None), (2, at(2), None, None, None, "x")]
    found = H.versions(spark.createDataFrame(rows, H.OBSERVATIONS))
    assert sorted(rows_of_spark(found), key=repr) == [
        (1, at(0), at(40), "A", 5.0, False), (1, at(40), at(70), "A", 3.0, False),
        (1, at(70), None, "A", 5.0, False), (2, at(1), None, None, None, None)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_surges_match_expected_sql(spark, scale):
    d = f"{data_root()}/{scale}"
    assert_same_rows(surges.stream_ccu_surges(spark, d), duck(d), surges.CCU_SURGES_SQL,
                     key_cols=["app_id", "started_at"])


def test_surges_across_days(spark):
    """Made-up readings: a rush over three days, a low reading in it, a long pause, a repeat."""
    def at(hours):
        return T0 + timedelta(hours=hours)

    rows = [(1, 500, at(h)) for h in (0, 20, 30, 50, 50)] + [(1, 10, at(52)), (1, 700, at(53)),
                                                            (1, 600, at(53)), (1, 900, at(78)), (2, 90, at(1))]
    usual = spark.createDataFrame([(1, 250.0)], "app_id long, usual_ccu double")
    found = P.ccu_surges(spark.createDataFrame(rows, "app_id long, ccu int, collected_at timestamp"), usual)
    assert sorted(rows_of_spark(found)) == [
        (1, at(0), at(50), 4, 500, 250.0), (1, at(53), at(53), 1, 700, 250.0),
        (1, at(78), at(78), 1, 900, 250.0)]


def test_late_readings_correct_surges_after_a_restart(spark, sf_dir, tmp_path):
    """The later half lands first; the earlier half arrives after a stop."""
    landing, sink, checkpoint = (str(tmp_path / n) for n in ("landing", "sink", "checkpoint"))
    responses = tables(spark, sf_dir, "api_responses")[0].where("feed = 'ccu'")
    half = responses.selectExpr("percentile_approx(unix_micros(fetched_at), 0.5)").first()[0]
    for i, part in enumerate((f"unix_micros(fetched_at) >= {half}", f"unix_micros(fetched_at) < {half}")):
        responses.where(part).coalesce(1).write.parquet(f"{landing}/api_responses_{i}")
        found = surges.stream_ccu_surges(spark, sf_dir, landing, sink, checkpoint)
    assert_same_rows(found, duck(sf_dir), surges.CCU_SURGES_SQL, key_cols=["app_id", "started_at"])
