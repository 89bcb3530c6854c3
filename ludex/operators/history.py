"""What each game cost and was called at any time, from everything ever seen of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ludex import config
from ludex.operators import normalize

VALUES = ("name", "price_usd", "is_free")
OBSERVATIONS = "app_id bigint, seen_at timestamp, name string, price_usd double, is_free boolean, body string"


def observations(games: DataFrame, responses: DataFrame,
                 terms=config.EXCLUDED_NAME_TERMS) -> DataFrame:
    """Stored games at the time of their last write, and every counting store response.

    Responses count under the rules of the store load, whether they win there
    or not. ``body`` is NULL for stored games and decides between responses of
    one time.
    """
    apps = normalize.catalog_apps(responses, terms).where("NOT excluded").select(
        F.col("app_id").alias("requested_id"))
    seen = normalize.store_rows(responses).join(apps, "requested_id", "left_semi").select(
        "app_id", F.col("fetched_at").alias("seen_at"), *VALUES, "body")
    return games.select("app_id", F.col("collected_at").alias("seen_at"), *VALUES,
                        F.lit(None).cast("string").alias("body")).unionByName(seen)


def _with_neighbour(rows: DataFrame, name: str, value: Column, later: bool) -> DataFrame:
    """Add ``value`` of the row before (or after) each one of its game.

    Windows run over a game's rows of one month, then over one value a month,
    so no task sorts all that was ever seen of a popular game.
    """
    rows = rows.withColumn("month", F.trunc("seen_at", "month"))
    sort, edge = (F.desc, F.min_by) if later else (F.asc, F.max_by)
    inside = F.lag(value).over(Window.partitionBy("app_id", "month").orderBy(sort("seen_at")))
    months = rows.groupBy("app_id", "month").agg(edge(value, "seen_at").alias("edge")).select(
        "app_id", "month", F.lag("edge").over(
            Window.partitionBy("app_id").orderBy(sort("month"))).alias("edge"))
    return rows.withColumn(name, inside).join(months, ["app_id", "month"]).withColumn(
        name, F.coalesce(name, "edge")).drop("month", "edge")


def versions(seen: DataFrame) -> DataFrame:
    """One row per stretch of time in which a game's name, price and free flag stayed the same.

    A game's versions follow each other without gap or overlap, and the last is
    open. The order of the rows and repeated ones make no difference. Of several
    observations at one time a response counts before the stored game, and the
    greatest body among responses.
    """
    best = F.max(F.struct(F.col("body").isNotNull(), "body", F.struct(*VALUES).alias("values")))
    single = seen.groupBy("app_id", "seen_at").agg(best.alias("best")).select(
        "app_id", "seen_at", F.col("best.values").alias("values"))
    # NULL, for no observation before, differs from values that are all NULL.
    changes = _with_neighbour(single, "before", F.col("values"), later=False).where(
        ~F.col("values").eqNullSafe(F.col("before"))).drop("before")
    return _with_neighbour(changes, "valid_to", F.col("seen_at"), later=True).select(
        "app_id", F.col("seen_at").alias("valid_from"), "valid_to", "values.*")
