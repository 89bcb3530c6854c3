"""The whole-batch refresh: order of loads, key uniqueness and idempotence."""

from __future__ import annotations

from pyspark.sql import functions as F

from ludex import schemas
from ludex.operators import ingest
from ludex.plans.common import as_of_column, tables
from ludex.plans.refresh import (STATE_TABLES, apply_batch, current_state, fold_parts, refresh_backlog,
                                 refresh_market)
from ludex.operators import scoring as S
from ludex.plans.scoring import merge_scores
from ludex.sources.payloads import read_responses
from tests.conftest import data_root


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_refresh_is_ordered_keyed_and_idempotent(spark, tmp_path):
    d = f"{data_root()}/odd"
    state = dict(zip(STATE_TABLES, tables(spark, d, *STATE_TABLES)))
    responses = read_responses(spark, d)
    as_of = as_of_column(None, responses, "fetched_at")
    once = apply_batch(state, responses, as_of, str(tmp_path / "v1"))

    expected_games = ingest.load_store_catalog(state["games"], responses, as_of)
    assert _rows(once["games"]) == _rows(expected_games.select(*schemas.GAMES.fieldNames()))
    for name, keys in schemas.TABLE_KEYS.items():
        df = once[name]
        assert df.count() == df.select(*keys).distinct().count(), name
    added = once["ccu_snapshots"].count() - state["ccu_snapshots"].count()
    assert added > 0

    twice = apply_batch(once, responses, as_of, str(tmp_path / "v2"))
    for name in STATE_TABLES:
        if name == "ccu_snapshots":
            assert twice[name].count() == once[name].count() + added
        else:
            assert _rows(twice[name]) == _rows(once[name]), name


def test_enrichment_only_touches_stored_games(spark, tmp_path):
    d = f"{data_root()}/sf0.01"
    state = dict(zip(STATE_TABLES, tables(spark, d, *STATE_TABLES)))
    responses = read_responses(spark, d)
    out = apply_batch(state, responses, as_of_column(None, responses, "fetched_at"),
                      str(tmp_path / "v1"))
    games = out["games"].select("app_id")
    for name in ("game_financials", "game_reviews", "game_metadata"):
        new = out[name].join(state[name].select("app_id"), "app_id", "left_anti")
        assert new.join(games, "app_id", "left_anti").count() == 0, name
    scores = out["opportunity_scores"]
    assert scores.filter(F.col("collected_at").isNull()).count() == 0


def test_shared_stats_decoding_matches_standalone_loads(spark):
    d = f"{data_root()}/odd"
    fin, tags, games = tables(spark, d, "game_financials", "game_tags", "games")
    responses = read_responses(spark, d)
    rows = ingest.stored_stats_rows(games, responses)
    for alone, shared in [
        (ingest.refresh_financials(fin, games, responses),
         ingest.refresh_financials(fin, games, responses, rows=rows)),
        (ingest.refresh_tags(tags, games, responses),
         ingest.refresh_tags(tags, games, responses, rows=rows)),
    ]:
        assert alone.exceptAll(shared).count() == 0 and shared.exceptAll(alone).count() == 0


def test_a_refresh_builds_on_the_last_one(spark, tmp_path):
    d = f"{data_root()}/odd"
    responses = read_responses(spark, d)
    halves = []
    for half in range(2):
        halves.append(str(tmp_path / f"landed{half}"))
        part = F.pmod(F.xxhash64("app_id", "feed"), F.lit(2)) == half
        responses.where(part).write.parquet(f"{halves[-1]}/api_responses.parquet")
    expected = dict(zip(STATE_TABLES, tables(spark, d, *STATE_TABLES)))
    for half, landed in enumerate(halves):
        refresh_market(spark, d, state_dir=str(tmp_path / "state"), landing_dir=landed)
        batch = read_responses(spark, landed)
        expected = apply_batch(expected, batch, as_of_column(None, batch, "fetched_at"),
                               str(tmp_path / f"expected{half}"))
    now = current_state(spark, d, str(tmp_path / "state"))
    for name in STATE_TABLES:
        assert now[name].exceptAll(expected[name]).isEmpty(), name
        assert expected[name].exceptAll(now[name]).isEmpty(), name


def _landed_in(spark, responses, folders, tmp_path):
    """The tables after refreshing with each part of the responses in turn."""
    d, state = f"{data_root()}/sf0.001", str(tmp_path / f"state{len(list(tmp_path.iterdir()))}")
    for i, part in enumerate(folders):
        landed = f"{state}-landed{i}"
        responses.where(part).coalesce(1).write.parquet(f"{landed}/api_responses.parquet")
        refresh_market(spark, d, state_dir=state, landing_dir=landed)
    return current_state(spark, d, state)


def test_new_games_do_not_depend_on_how_responses_landed(spark, tmp_path):
    responses = read_responses(spark, f"{data_root()}/sf0.001")
    catalog, store = "feed = 'catalog'", "feed = 'store'"
    whole = _landed_in(spark, responses, ["true"], tmp_path)
    stored = tables(spark, f"{data_root()}/sf0.001", "games")[0]
    assert whole["games"].count() > stored.count()
    for parts in ([catalog, f"NOT {catalog}"], [f"NOT {catalog}", catalog],
                  [f"NOT ({catalog} OR {store})", store, catalog]):
        split = _landed_in(spark, responses, parts, tmp_path)
        for name in STATE_TABLES[:-1]:
            kept = [c for c in split[name].columns if name != "games" or c != "collected_at"]
            a, b = split[name].select(*kept), whole[name].select(*kept)
            assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), (parts, name)
        last = [s["opportunity_scores"].where(F.col("collected_at") == s["opportunity_scores"].agg(
            F.max("collected_at")).first()[0]).select("app_id", "rank") for s in (split, whole)]
        assert sorted(last[0].collect()) == sorted(last[1].collect())


def test_backlog_applies_each_week_alone_and_goes_on_after_a_stop(spark, tmp_path):
    d = f"{data_root()}/sf0.001"
    responses = read_responses(spark, d)
    end = F.date_trunc("week", "fetched_at") + F.expr("INTERVAL 7 DAYS")
    ends = [r.e for r in responses.where("feed != 'catalog'").select(end.alias("e")).distinct().orderBy("e").collect()]
    assert len(ends) > 1
    t = dict(zip(STATE_TABLES, tables(spark, d, *STATE_TABLES)))
    for e in ends:
        week, as_of = responses.where((F.col("feed") == "catalog") | (end == e)), F.lit(e)
        t["games"] = ingest.load_store_catalog(t["games"], week, as_of).checkpoint()
        for name, load in (("game_financials", ingest.refresh_financials), ("game_tags", ingest.refresh_tags),
                           ("game_reviews", ingest.refresh_reviews),
                           ("game_metadata", ingest.fill_missing_metadata)):
            t[name] = load(t[name], t["games"], week).checkpoint()
        scored = S.scored_games(*(t[n] for n in ("games", "game_financials", "game_reviews", "game_tags")))
        t["opportunity_scores"] = merge_scores(
            t["opportunity_scores"], S.ranked_games(scored, as_of), as_of).checkpoint()
    state = str(tmp_path / "state")
    refresh_backlog(spark, d, state, most_weeks=1)
    scores = refresh_backlog(spark, d, state)
    assert _rows(scores) == _rows(t["opportunity_scores"].select(*scores.columns))
    assert _rows(refresh_backlog(spark, d, state)) == _rows(scores)
    added = current_state(spark, d, state)["ccu_snapshots"].count() - t["ccu_snapshots"].count()
    assert added == ingest.append_ccu_batch(t["games"], responses).count()


def test_appended_readings_stay_in_few_folders(spark, tmp_path):
    parts = []
    for i in range(14):
        path = f"{tmp_path}/{i}"
        spark.createDataFrame([(i, 1, None)], schemas.CCU_SNAPSHOTS).withColumn(
            "collected_date", F.lit("2026-01-01").cast("date")).write.partitionBy("collected_date").parquet(path)
        parts = fold_parts(spark, [*parts, (path, 1)], f"{path}-folded", fold=3)
    assert sorted(n for _, n in parts) == [1, 1, 3, 9]
    read = spark.read.schema(schemas.CCU_SNAPSHOTS).option("recursiveFileLookup", "true")
    assert sorted(r.app_id for r in read.parquet(*[p for p, _ in parts]).collect()) == list(range(14))
