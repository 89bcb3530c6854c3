"""Store loads and enrichment loads: which responses win, what changes.

Every load first decodes its responses and keeps the one that counts per app,
which combines before anything is shuffled: an app fetched very often sends one
row per task, not all its bodies. Only these winners are joined: enrichment loads
keep games already stored, the metadata load those that still lack metadata.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ludex import config
from ludex.operators import merge, normalize

GAME_COLUMNS = ("app_id", "name", "release_date", "is_indie", "is_free",
                "price_usd", "metacritic_score", "short_description")


def store_winners(responses: DataFrame, terms=config.EXCLUDED_NAME_TERMS,
                  apps: DataFrame | None = None) -> DataFrame:
    """Per store id, the latest counting store response of a catalog candidate.

    Candidates are catalog apps none of whose listings is excluded by name. Ties
    on time go to the greatest body. ``requested_ids`` are the candidates whose
    responses counted for the store id.
    """
    apps = apps if apps is not None else normalize.catalog_apps(responses, terms)
    candidates = apps.filter(~F.col("excluded")).select(F.col("app_id").alias("requested_id"))
    response = F.struct("fetched_at", "body", *GAME_COLUMNS[1:])
    latest = normalize.store_rows(responses).groupBy("app_id", "requested_id").agg(
        F.max(response).alias("w")).join(candidates, "requested_id", "left_semi")
    return latest.groupBy("app_id").agg(
        F.max("w").alias("w"), F.collect_set("requested_id").alias("requested_ids")).select(
        "app_id", *[F.col(f"w.{c}").alias(c) for c in (*GAME_COLUMNS[1:], "fetched_at")],
        "requested_ids")


def load_store_catalog(games: DataFrame, responses: DataFrame, as_of: Column,
                       terms=config.EXCLUDED_NAME_TERMS,
                       winners: DataFrame | None = None) -> DataFrame:
    """The next games table: winners replace or add rows, last write wins."""
    winners = winners if winners is not None else store_winners(responses, terms)
    winners = winners.withColumn("collected_at", as_of)
    return merge.upsert_latest(games, winners.select(*games.columns), ["app_id"])


def ingest_summary(responses: DataFrame, terms=config.EXCLUDED_NAME_TERMS,
                   apps: DataFrame | None = None, winners: DataFrame | None = None) -> DataFrame:
    """requested, saved, ignored and excluded catalog apps of one store load."""
    apps = apps if apps is not None else normalize.catalog_apps(responses, terms)
    winners = winners if winners is not None else store_winners(responses, terms, apps)
    saved = winners.select(F.explode("requested_ids").alias("app_id")).distinct() \
        .withColumn("saved", F.lit(True))
    flagged = apps.join(saved, "app_id", "left")
    requested = ~F.col("excluded")
    got = F.coalesce(F.col("saved"), F.lit(False))
    return flagged.agg(
        F.count_if(requested).alias("requested"),
        F.count_if(requested & got).alias("saved"),
        F.count_if(requested & ~got).alias("ignored"),
        F.count_if(F.col("excluded")).alias("excluded"))


def new_catalog_games(games: DataFrame, responses: DataFrame,
                      terms=config.EXCLUDED_NAME_TERMS) -> DataFrame:
    """Winning store rows for app ids not yet stored."""
    winners = store_winners(responses, terms)
    return winners.join(games.select("app_id"), "app_id", "left_anti").select(
        *GAME_COLUMNS, "fetched_at")


def store_price_changes(games: DataFrame, responses: DataFrame,
                        terms=config.EXCLUDED_NAME_TERMS) -> DataFrame:
    """Stored games whose winning response changes price, free flag or name."""
    winners = store_winners(responses, terms).select(
        "app_id", F.col("price_usd").alias("new_price"),
        F.col("is_free").alias("new_is_free"), F.col("name").alias("new_name"),
        "fetched_at")
    old = games.select("app_id", F.col("price_usd").alias("old_price"),
                       F.col("is_free").alias("old_is_free"),
                       F.col("name").alias("old_name"))
    both = old.join(winners, "app_id")
    same = (F.col("old_price").eqNullSafe(F.col("new_price"))
            & F.col("old_is_free").eqNullSafe(F.col("new_is_free"))
            & F.col("old_name").eqNullSafe(F.col("new_name")))
    return both.filter(~same).select(
        "app_id", "old_price", "new_price", "old_is_free", "new_is_free",
        "old_name", "new_name", "fetched_at")


def of_games(rows: DataFrame, games: DataFrame) -> DataFrame:
    """The rows whose app is in ``games``."""
    return rows.join(games.select("app_id"), "app_id", "left_semi")


def stored_stats_rows(games: DataFrame, responses: DataFrame) -> DataFrame:
    """What the stats responses of each stored game give to its other tables.

    ``financials`` come from the earliest response and ``tag_keys`` from the
    latest one with tags (null if none has any).
    """
    order = ("fetched_at", "body")
    tagged = F.when(F.size("tag_keys") > 0, F.struct(*order, "tag_keys"))
    per_app = normalize.stats_rows(responses).groupBy("app_id").agg(
        F.min(F.struct(*order, *normalize.FINANCIAL_COLUMNS[1:])).alias("first"),
        F.max(tagged).alias("last")).select(
        "app_id", F.struct(*[F.col(f"first.{c}") for c in normalize.FINANCIAL_COLUMNS[1:]]).alias(
            "financials"), F.col("last.tag_keys").alias("tag_keys"))
    return of_games(per_app, games)


def refresh_financials(current, games, responses, rows: DataFrame | None = None) -> DataFrame:
    """First write wins: games without financials get their earliest response.

    ``rows`` may pass the result of ``stored_stats_rows``.
    """
    rows = rows if rows is not None else stored_stats_rows(games, responses)
    return merge.insert_if_absent(current, rows.select("app_id", "financials.*"), ["app_id"])


def refresh_reviews(current, games, responses) -> DataFrame:
    """First write wins: games without reviews get their earliest response."""
    first = merge.earliest_per_key(normalize.review_rows(responses), ["app_id"],
                                   ["fetched_at", "body"], list(normalize.REVIEW_COLUMNS[1:]))
    return merge.insert_if_absent(current, of_games(first, games), ["app_id"])


def refresh_tags(current, games, responses, rows: DataFrame | None = None) -> DataFrame:
    """Each game's tags become those of its latest non-empty stats response.

    ``rows`` may pass the result of ``stored_stats_rows``.
    """
    rows = rows if rows is not None else stored_stats_rows(games, responses)
    new_rows = rows.select("app_id", F.explode("tag_keys").alias("tag"))
    return merge.replace_children(current, new_rows, "app_id").distinct()


def append_ccu_batch(games, responses) -> DataFrame:
    """Readings of stored games in the batch, one row per successful response."""
    return of_games(normalize.parse_ccu_batch(responses), games)


def games_missing_metadata(games: DataFrame, metadata: DataFrame) -> DataFrame:
    return games.select("app_id", "name").join(metadata.select("app_id"), "app_id", "left_anti")


def fill_missing_metadata(current, games, responses) -> DataFrame:
    """Games lacking metadata take their earliest parsed search response."""
    first = merge.earliest_per_key(normalize.metadata_rows(responses), ["app_id"],
                                   ["fetched_at", "body"], list(normalize.METADATA_COLUMNS[1:]))
    missing = games_missing_metadata(games, current)
    return current.unionByName(of_games(first, missing).select(*current.columns))


def name_form(c: Column) -> Column:
    """Match form of a name: trimmed and lower-cased."""
    return F.lower(F.trim(c))


def match_metadata_by_name(games: DataFrame, responses: DataFrame) -> DataFrame:
    """Each named game linked to the lowest-id catalog record of its name form.

    Records are reduced to one per name form before the join, so a name shared
    by many games joins against a single row.
    """
    records = normalize.metadata_records(responses)
    best = records.groupBy(name_form(F.col("record_name")).alias("form")).agg(
        F.min(F.struct("external_id", "record_name")).alias("r"))
    named = games.filter(F.col("name").isNotNull()).select(
        "app_id", name_form(F.col("name")).alias("form"))
    return named.join(best, "form").select(
        "app_id", F.col("r.external_id").alias("external_id"),
        F.col("r.record_name").alias("record_name"))
