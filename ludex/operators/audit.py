"""Checks on a landed batch and on scoring runs, before anything is applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ludex import config
from ludex.functions import parsing
from ludex.operators import normalize


def payload_parse_report(responses: DataFrame) -> DataFrame:
    """Per feed: rows, well-formed bodies of the expected top-level shape,
    distinct apps and the fetch time range (summed per app first)."""
    body = parsing.well_formed(F.col("body"))
    parsed = F.when(F.col("feed") == F.lit("metadata"), parsing.is_json_array(body)) \
        .otherwise(parsing.is_json_object(body))
    per_app = responses.groupBy("feed", "app_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.coalesce(parsed, F.lit(False))).alias("n_parsed"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"))
    report = per_app.groupBy("feed").agg(
        F.sum("n").alias("rows"), F.sum("n_parsed").alias("parsed"),
        F.count("app_id").alias("distinct_apps"),
        F.min("first_fetched").alias("first_fetched"),
        F.max("last_fetched").alias("last_fetched"))
    return report.select(
        "feed", F.col("rows").cast("bigint"), F.col("parsed").cast("bigint"),
        (F.col("rows") - F.col("parsed")).cast("bigint").alias("unparseable"),
        "distinct_apps", "first_fetched", "last_fetched").orderBy("feed")


def refetch_conflicts(responses: DataFrame) -> DataFrame:
    """Apps fetched more than once from one feed with differing bodies.

    First one row per (feed, app, digest of the body) with its fetch count and time
    range, then one row per (feed, app); a NULL body is one value of its own.
    """
    rows = responses.filter((F.col("feed") != F.lit("catalog")) & F.col("app_id").isNotNull())
    per_body = rows.groupBy("feed", "app_id", F.sha2("body", 256).alias("digest")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"))
    groups = per_body.groupBy("feed", "app_id").agg(
        F.sum("n").alias("fetches"),
        F.count(F.lit(1)).alias("distinct_bodies"),
        F.min("first_fetched").alias("first_fetched"),
        F.max("last_fetched").alias("last_fetched"))
    return groups.filter(F.col("distinct_bodies") >= 2).select(
        "feed", "app_id", F.col("fetches").cast("bigint"), "distinct_bodies",
        "first_fetched", "last_fetched")


def unknown_app_responses(responses: DataFrame, games: DataFrame) -> DataFrame:
    """Per enrichment feed: responses and those for apps not in games."""
    known = games.select("app_id").distinct().withColumn("_known", F.lit(True))
    per_app = (responses.filter(F.col("feed") != F.lit("catalog"))
               .groupBy("feed", "app_id").agg(F.count(F.lit(1)).alias("n")))
    flagged = per_app.join(known, "app_id", "left")
    unknown = F.col("_known").isNull()
    return flagged.groupBy("feed").agg(
        F.sum("n").cast("bigint").alias("responses"),
        F.coalesce(F.sum(F.when(unknown, F.col("n"))), F.lit(0)).cast("bigint")
        .alias("unknown_responses"),
        F.count_if(unknown & F.col("app_id").isNotNull()).alias("unknown_apps"),
    ).orderBy("feed")


def release_date_formats(responses: DataFrame) -> DataFrame:
    """Each distinct raw release-date text of accepted store rows, its count
    and the date it parses to. Texts are grouped first and parsed once each."""
    texts = normalize.store_rows(responses).groupBy(F.col("raw_date").alias("raw_text")).agg(
        F.count(F.lit(1)).alias("responses"))
    date = parsing.release_date_from_text(F.col("raw_text"))
    return texts.select("raw_text", "responses", date.alias("release_date"),
                        date.isNotNull().alias("parsed"))


def owner_range_texts(responses: DataFrame) -> DataFrame:
    """Each distinct owners text of accepted stats rows, its count and bounds."""
    texts = normalize.stats_rows(responses).groupBy(F.col("raw_owners").alias("raw_text")).agg(
        F.count(F.lit(1)).alias("responses"))
    lo, hi = parsing.owner_bounds(F.col("raw_text"))
    return texts.select("raw_text", "responses", lo.alias("owners_min"),
                        hi.alias("owners_max"),
                        (lo.isNotNull() & hi.isNotNull()).alias("parsed"))


def excluded_name_terms(responses: DataFrame, terms=config.EXCLUDED_NAME_TERMS) -> DataFrame:
    """Per exclusion term: apps it removes, apps only it removes, listings.

    Each listing carries the array of terms its name contains (at most 14),
    so no listing is paired with the term table.
    """
    listings = normalize.catalog_listings(responses, terms)
    term_array = F.array(*[F.lit(t) for t in terms])
    lowered = F.lower(F.col("name"))
    hits = listings.select("app_id", F.filter(term_array, lambda t: lowered.contains(t)).alias("hits"))
    per_listing = hits.select("app_id", F.explode("hits").alias("term"))
    listing_counts = per_listing.groupBy("term").agg(F.count(F.lit(1)).alias("listings"))
    per_app = per_listing.groupBy("app_id").agg(F.collect_set("term").alias("app_terms"))
    app_terms = per_app.select(
        F.explode("app_terms").alias("term"), (F.size("app_terms") == 1).alias("sole"))
    app_counts = app_terms.groupBy("term").agg(
        F.count(F.lit(1)).alias("apps"), F.count_if("sole").alias("sole_apps"))
    spark = responses.sparkSession
    all_terms = F.broadcast(spark.createDataFrame(
        [(i, t) for i, t in enumerate(terms)], "pos int, term string"))
    out = all_terms.join(app_counts, "term", "left").join(listing_counts, "term", "left")
    return out.orderBy("pos").select(
        "term",
        F.coalesce("apps", F.lit(0)).cast("bigint").alias("apps"),
        F.coalesce("sole_apps", F.lit(0)).cast("bigint").alias("sole_apps"),
        F.coalesce("listings", F.lit(0)).cast("bigint").alias("listings"))


def score_changes(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """New, dropped and kept games between stored scores and a fresh run."""
    old = stored.select("app_id", F.col("rank").alias("old_rank"),
                        F.col("opportunity_score").alias("old_score"),
                        F.lit(True).alias("_old"))
    new = fresh.select("app_id", F.col("rank").alias("new_rank"),
                       F.col("opportunity_score").alias("new_score"),
                       F.lit(True).alias("_new"))
    both = old.join(new, "app_id", "full_outer")
    status = (F.when(F.col("_old").isNull(), F.lit("new"))
              .when(F.col("_new").isNull(), F.lit("dropped")).otherwise(F.lit("kept")))
    return both.select(
        "app_id", status.alias("status"), "old_rank", "new_rank",
        F.when(F.col("_old").isNotNull() & F.col("_new").isNotNull(),
               F.col("old_rank") - F.col("new_rank")).cast("int").alias("rank_change"),
        "old_score", "new_score")
