"""Apply landed batches of all six feeds to the seven stored tables.

Order: games, then financials and tags, reviews, snapshots, metadata, and
finally scores. Enrichment feeds are restricted to the games table as it
stands after the store load. Each table gets a new version; snapshots only
get the new readings appended.

Batches need not hold everything that belongs together. Beside the tables, a
batch leaves behind which catalog apps are known, and the responses that came
before their app's catalog page or store response. Later batches pick them up,
so new games are the same however their responses were split. What has waited
for ``WAIT_DAYS`` is given up, which bounds it.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ludex import config, schemas, session
from ludex.config import DEFAULT_SCORING, ScoringConfig
from ludex.fs import path_exists
from ludex.functions.parsing import utc_day
from ludex.operators import ingest, merge, normalize
from ludex.operators import scoring as S
from ludex.plans.common import as_of_column, tables
from ludex.plans.scoring import merge_scores
from ludex.session import checkpoint_dir
from ludex.sources.commits import last_commit, read_commits, write_commit
from ludex.sources.payloads import of_feed, read_responses
from ludex.sources.tables import conform, read_path, write_version

STATE_TABLES = schemas.BASE_TABLES + ("opportunity_scores",)
WAIT_DAYS = 90
#: So many folders of appended readings of one size are merged into the next size.
FOLD = 10

_APPS = "app_id bigint, excluded boolean"
_PARTS = "path string, batches bigint"


def _known_apps(state: dict[str, DataFrame], responses: DataFrame) -> DataFrame:
    """Catalog apps seen so far; one excluded by any listing stays excluded."""
    apps = normalize.catalog_apps(responses, config.EXCLUDED_NAME_TERMS)
    if "catalog_apps" in state:
        apps = apps.unionByName(state["catalog_apps"])
    return apps.groupBy("app_id").agg(F.bool_or("excluded").alias("excluded"))


def _still_waiting(responses: DataFrame, apps: DataFrame, games: DataFrame, days: int) -> DataFrame:
    """Responses whose app is not in the catalog, or not a game, yet."""
    recent = responses.where("app_id IS NOT NULL").join(F.broadcast(responses.agg(
        F.max("fetched_at").alias("newest"))), F.col("fetched_at") > F.col("newest")
        - F.make_dt_interval(F.lit(days))).drop("newest")
    store = of_feed(recent, "store").join(apps, "app_id", "left_anti")
    others = recent.where(~F.col("feed").isin("store", "catalog")).join(games, "app_id", "left_anti")
    return store.unionByName(others).distinct()


def apply_batch(state: dict[str, DataFrame], responses: DataFrame, as_of: Column,
                out_dir: str, cfg: ScoringConfig = DEFAULT_SCORING,
                wait_days: int = WAIT_DAYS) -> dict[str, DataFrame]:
    """Write the next version of every table below ``out_dir``; return them.

    ``state`` maps table names to their current DataFrames, and may hold what
    the last batch left behind. With ``wait_days`` 0 only ``responses`` count.
    """
    spark = responses.sparkSession
    nxt: dict[str, DataFrame] = {}

    def save(name: str, df: DataFrame) -> DataFrame:
        path = f"{out_dir}/{name}"
        write_version(conform(df, name), path)
        nxt[name] = read_path(spark, path, name)
        return nxt[name]

    def leave(name: str, df: DataFrame) -> DataFrame:
        write_version(df, f"{out_dir}/{name}")
        nxt[name] = spark.read.schema(df.schema).parquet(f"{out_dir}/{name}")
        return nxt[name]

    apps = leave("catalog_apps", _known_apps(state, responses))
    if wait_days and "waiting_responses" in state:
        responses = responses.unionByName(state["waiting_responses"].select(*responses.columns))
    winners = ingest.store_winners(responses, apps=apps)
    games = save("games", ingest.load_store_catalog(state["games"], responses, as_of, winners=winners))
    # Stats bodies feed both financials and tags: decode them once.
    checkpoint_dir(spark)
    stats = ingest.stored_stats_rows(games, responses).checkpoint(eager=True)
    save("game_financials",
         ingest.refresh_financials(state["game_financials"], games, responses, rows=stats))
    save("game_tags", ingest.refresh_tags(state["game_tags"], games, responses, rows=stats))
    save("game_reviews", ingest.refresh_reviews(state["game_reviews"], games, responses))
    readings = ingest.append_ccu_batch(games, responses)
    appended = f"{out_dir}/ccu_snapshots_appended"
    write_version(readings.withColumn("collected_date", utc_day(F.col("collected_at"))),
                  appended, ["collected_date"])
    nxt["ccu_snapshots"] = merge.append_rows(
        state["ccu_snapshots"], read_path(spark, appended, "ccu_snapshots"))
    save("game_metadata", ingest.fill_missing_metadata(state["game_metadata"], games, responses))
    if wait_days:
        leave("waiting_responses", _still_waiting(responses, apps.select("app_id"),
                                                  games.select("app_id"), wait_days))
    scored = S.scored_games(games, nxt["game_financials"], nxt["game_reviews"],
                            nxt["game_tags"], cfg)
    run = S.ranked_games(scored, as_of)
    save("opportunity_scores", merge_scores(state["opportunity_scores"], run, as_of))
    return nxt


def summary(spark: SparkSession, before: dict, after: dict, out_dir: str) -> DataFrame:
    rows = [(n, before[n].count(), after[n].count(), out_dir) for n in STATE_TABLES]
    return spark.createDataFrame(
        rows, "table_name string, rows_before bigint, rows_after bigint, version string")


def committed_batches(spark: SparkSession, state_dir: str) -> dict[int, str]:
    """Committed batch ids and the attempt folder each one committed."""
    return read_commits(spark, f"{state_dir}/_commits")


def _appended_parts(spark: SparkSession, attempt: str | None) -> list[tuple[str, int]]:
    """Folders that together hold all readings appended up to ``attempt``."""
    if attempt is None:
        return []
    parts = spark.read.schema(_PARTS).parquet(f"{attempt}/snapshot_parts").orderBy("path").collect()
    return [(r.path, r.batches) for r in parts]


def _readings(spark: SparkSession, parts: list[tuple[str, int]]) -> DataFrame:
    return conform(spark.read.schema(schemas.CCU_SNAPSHOTS).option("recursiveFileLookup", "true")
                   .parquet(*[path for path, _ in parts]), "ccu_snapshots")


def fold_parts(spark: SparkSession, parts: list[tuple[str, int]], out_dir: str,
               fold: int = FOLD) -> list[tuple[str, int]]:
    """Merge ``fold`` folders of equal size into one, as often as there are so many.

    After n batches fewer than ``fold`` folders of each of log(n) sizes are left.
    """
    while True:
        sizes = [batches for _, batches in parts]
        full = next((n for n in sorted(set(sizes)) if sizes.count(n) >= fold), None)
        if full is None:
            return parts
        merged = [part for part in parts if part[1] == full]
        path = f"{out_dir}/ccu_snapshots_of_{full * len(merged)}"
        readings = _readings(spark, merged).withColumn("collected_date", utc_day(F.col("collected_at")))
        write_version(readings, path, ["collected_date"])
        parts = [part for part in parts if part[1] != full] + [(path, full * len(merged))]


def current_state(spark: SparkSession, data_dir: str, state_dir: str,
                  before: int | None = None) -> dict[str, DataFrame]:
    """Tables after the last committed batch (before ``before`` if given).

    Reads one marker and a few folders, however many batches there were.
    """
    state = dict(zip(STATE_TABLES, tables(spark, data_dir, *STATE_TABLES)))
    last = last_commit(spark, f"{state_dir}/_commits", before)
    if last is None:
        return state
    attempt = last[1]
    for name in STATE_TABLES:
        if name != "ccu_snapshots":
            state[name] = read_path(spark, f"{attempt}/{name}", name)
    state["ccu_snapshots"] = state["ccu_snapshots"].unionByName(
        _readings(spark, _appended_parts(spark, attempt)))
    state["catalog_apps"] = spark.read.schema(_APPS).parquet(f"{attempt}/catalog_apps")
    if path_exists(spark, f"{attempt}/waiting_responses"):
        state["waiting_responses"] = spark.read.schema(schemas.API_RESPONSES).parquet(
            f"{attempt}/waiting_responses")
    return state


def commit_batch(spark: SparkSession, data_dir: str, state_dir: str, batch_id: int,
                 responses: DataFrame, as_of: Column, cfg: ScoringConfig = DEFAULT_SCORING,
                 wait_days: int = WAIT_DAYS,
                 known: dict[str, DataFrame] | None = None) -> tuple[dict, dict, str]:
    """Apply ``responses`` to the tables as earlier batches left them, and commit.

    ``known`` replaces parts of that state. Returns the tables before and after,
    and the folder of the new versions.
    """
    before = current_state(spark, data_dir, state_dir, before=batch_id) | (known or {})
    last = last_commit(spark, f"{state_dir}/_commits", batch_id)
    attempt = f"{state_dir}/batch={batch_id}/attempt={uuid.uuid4().hex[:8]}"
    after = apply_batch(before, responses, as_of, attempt, cfg, wait_days)
    parts = _appended_parts(spark, last and last[1]) + [(f"{attempt}/ccu_snapshots_appended", 1)]
    spark.createDataFrame(fold_parts(spark, parts, attempt), _PARTS).write.parquet(
        f"{attempt}/snapshot_parts")
    write_commit(spark, f"{state_dir}/_commits", batch_id, attempt)
    return before, after, attempt


def refresh_market(spark: SparkSession, data_dir: str, as_of=None,
                   cfg: ScoringConfig = DEFAULT_SCORING, state_dir: str | None = None,
                   landing_dir: str | None = None) -> DataFrame:
    """Apply the landed batch to all tables; one summary row per table.

    With the same ``state_dir`` each refresh builds on the one before, and
    ``current_state`` reads the tables as they stand; snapshots are only ever
    appended. ``landing_dir`` names the batch's folder if it is not ``data_dir``.
    """
    responses = read_responses(spark, landing_dir or data_dir)
    as_of_col = as_of_column(as_of, responses, "fetched_at")
    state_dir = state_dir or session.new_run_dir(spark, "market_refresh")
    last = last_commit(spark, f"{state_dir}/_commits")
    batch_id = last[0] + 1 if last else 0
    return summary(spark, *commit_batch(
        spark, data_dir, state_dir, batch_id, responses, as_of_col, cfg))


def refresh_backlog(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                    landing_dir: str | None = None, most_weeks: int | None = None,
                    cfg: ScoringConfig = DEFAULT_SCORING) -> DataFrame:
    """Work off landed responses week by week; return the scores after the last one.

    A week runs from Monday 00:00 UTC to the next, and its results carry that
    end as their time. Each week's responses are applied alone to the tables the
    week before left; catalog pages of all weeks count for each of them. With the
    same ``state_dir`` a run goes on after the last finished week, and
    ``most_weeks`` stops it early.
    """
    responses = read_responses(spark, landing_dir or data_dir)
    state_dir = state_dir or session.new_run_dir(spark, "market_backlog")
    requests = responses.where("feed != 'catalog'")
    ends = F.unix_date(F.next_day(utc_day(F.col("fetched_at")), "Mon"))
    weeks = [r.day for r in requests.where("fetched_at IS NOT NULL").select(
        ends.alias("day")).distinct().orderBy("day").collect()]
    last = last_commit(spark, f"{state_dir}/_commits")
    weeks = [day for day in weeks if last is None or day > last[0]][:most_weeks]
    checkpoint_dir(spark)
    apps = normalize.catalog_apps(responses, config.EXCLUDED_NAME_TERMS)
    apps = apps.checkpoint() if weeks else apps
    for day in weeks:
        end = datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(days=day)
        week = requests.where((F.col("fetched_at") >= F.lit(end - timedelta(days=7)))
                              & (F.col("fetched_at") < F.lit(end)))
        commit_batch(spark, data_dir, state_dir, day, week, F.lit(end), cfg, wait_days=0,
                     known={"catalog_apps": apps})
    return current_state(spark, data_dir, state_dir)["opportunity_scores"]
