"""Decode landed responses into table rows.

Each function takes the landed responses (``feed, app_id, page, fetched_at,
body``) and returns rows of one table, one row per accepted response, repeats
kept. Bodies are read with explicit schemas; a body that does not parse gives
no row and never fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ludex import config, schemas
from ludex.functions import parsing
from ludex.sources.payloads import of_feed

STORE_COLUMNS = ("app_id", "name", "release_date", "is_indie", "is_free",
                 "price_usd", "metacritic_score", "short_description", "fetched_at")


def _json() -> Column:
    """The body, or NULL if it holds anything but one JSON value."""
    return parsing.well_formed(F.col("body"))


def _once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add ``value`` as a column that is computed once per row.

    Spark would repeat a plain column's expression in every filter and field
    that uses it, and so parse a body several times.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def catalog_listings(responses: DataFrame,
                     terms=config.EXCLUDED_NAME_TERMS) -> DataFrame:
    """One row per listed app of every parseable catalog page.

    ``app_id`` is the key read as an integer (non-integer keys are skipped),
    ``name`` is '' when missing, ``excluded`` flags names the store load drops.
    No deduplication: an app on two pages gives two rows.
    """
    pages = _once(of_feed(responses, "catalog"), "listing",
                  F.from_json(_json(), schemas.CATALOG_BODY))
    rows = pages.select("page", "fetched_at",
                        F.explode("listing").alias("key", "entry"))
    rows = rows.filter(F.col("key").rlike(r"^[0-9]+\z")).select(
        F.col("key").try_cast("bigint").alias("app_id"),
        F.coalesce(F.get_json_object("entry", "$.name"), F.lit("")).alias("name"),
        "page", "fetched_at")
    rows = rows.filter(F.col("app_id").isNotNull())
    return rows.withColumn("excluded", parsing.name_excluded(F.col("name"), terms))


def exclude_by_name(df: DataFrame, terms=config.EXCLUDED_NAME_TERMS,
                    name_col: str = "name") -> DataFrame:
    """Drop rows whose lower-cased name contains any term as a substring."""
    return df.filter(~parsing.name_excluded(F.coalesce(F.col(name_col), F.lit("")), terms))


def catalog_candidates(responses: DataFrame,
                       terms=config.EXCLUDED_NAME_TERMS) -> DataFrame:
    return catalog_listings(responses, terms).select(
        "app_id", "name", "page", "fetched_at", "excluded")


def catalog_apps(responses: DataFrame, terms=config.EXCLUDED_NAME_TERMS) -> DataFrame:
    """Distinct catalog apps; an app is excluded if any listing is excluded."""
    return (catalog_listings(responses, terms).groupBy("app_id")
            .agg(F.bool_or("excluded").alias("excluded")))


def store_rows(responses: DataFrame) -> DataFrame:
    """Accepted store responses with the raw fields other reports need.

    Adds ``requested_id`` (the response's app_id), ``raw_date`` and ``body``
    to the game columns.
    """
    store = _once(of_feed(responses, "store").withColumnRenamed("app_id", "requested_id"), "entry",
                  F.try_element_at(F.from_json(_json(), schemas.STORE_BODY),
                                   F.col("requested_id").cast("string")))
    data = F.col("entry.data")
    accepted = store.filter(
        (F.col("entry.success") == F.lit(True))
        & (data["type"] == F.lit("game"))
        & data["store_appid"].isNotNull())
    raw_date = data["release_date"]["date"]
    return accepted.select(
        data["store_appid"].alias("app_id"),
        data["name"].alias("name"),
        parsing.release_date_from_text(raw_date).alias("release_date"),
        parsing.indie_flag(data["categories"], data["genres"]).alias("is_indie"),
        F.coalesce(data["is_free"], F.lit(False)).alias("is_free"),
        parsing.price_from_overview(data["price_overview"]).alias("price_usd"),
        data["metacritic"]["score"].alias("metacritic_score"),
        data["short_description"].alias("short_description"),
        "fetched_at", "requested_id", raw_date.alias("raw_date"), "body")


def parse_store_batch(responses: DataFrame) -> DataFrame:
    """Game rows of accepted store responses, keyed by the body's store id."""
    return store_rows(responses).select(*STORE_COLUMNS)


def stats_rows(responses: DataFrame) -> DataFrame:
    """Accepted stats responses (an object with at least one key).

    Financial columns plus ``raw_owners``, ``tag_keys`` and ``body``.
    """
    stats = _once(of_feed(responses, "stats"), "json", _json()).filter(
        parsing.json_key_count(F.col("json")) > 0)
    stats = _once(stats, "s", F.from_json("json", schemas.STATS_BODY))
    owners_min, owners_max = parsing.owner_bounds(F.col("s.owners"))
    return stats.select(
        "app_id",
        owners_min.alias("owners_min"),
        owners_max.alias("owners_max"),
        F.col("s.average_forever").alias("average_playtime"),
        F.col("s.median_forever").alias("median_playtime"),
        F.col("s.ccu").alias("peak_ccu"),
        "fetched_at",
        F.col("s.owners").alias("raw_owners"),
        F.map_keys("s.tags").alias("tag_keys"),
        "body")


FINANCIAL_COLUMNS = ("app_id", "owners_min", "owners_max", "average_playtime",
                     "median_playtime", "peak_ccu")


def parse_stats_batch(responses: DataFrame) -> DataFrame:
    return stats_rows(responses).select(*FINANCIAL_COLUMNS, "fetched_at")


def tag_sets(responses: DataFrame) -> DataFrame:
    """Stats responses whose ``tags`` is an object with at least one key.

    One row per response: ``app_id, fetched_at, body, tag_keys``.
    """
    stats = _once(of_feed(responses, "stats"), "tag_keys",
                  F.map_keys(F.from_json(_json(), schemas.STATS_BODY)["tags"]))
    return stats.filter(F.size("tag_keys") > 0).select("app_id", "fetched_at", "body", "tag_keys")


def parse_tag_batch(responses: DataFrame) -> DataFrame:
    """One row per stats response and tag key; vote counts are dropped."""
    return tag_sets(responses).select(
        "app_id", F.explode("tag_keys").alias("tag"), "fetched_at")


REVIEW_COLUMNS = ("app_id", "total_reviews", "positive_reviews",
                  "negative_reviews", "positive_pct", "review_score_desc")


def review_rows(responses: DataFrame) -> DataFrame:
    """Accepted review responses: success 1 and a non-empty summary."""
    reviews = _once(of_feed(responses, "reviews"), "r", F.from_json(_json(), schemas.REVIEWS_BODY))
    summary = F.col("r.query_summary")
    reviews = reviews.filter((F.col("r.success") == F.lit(1))
                             & (F.size(summary) > 0))

    def count(key: str):
        return F.coalesce(F.try_element_at(summary, F.lit(key)).try_cast("int"),
                          F.lit(0))

    out = reviews.select(
        "app_id",
        count("total_reviews").alias("total_reviews"),
        count("total_positive").alias("positive_reviews"),
        count("total_negative").alias("negative_reviews"),
        F.try_element_at(summary, F.lit("review_score_desc")).alias("review_score_desc"),
        "fetched_at", "body")
    pct = F.when(F.col("total_reviews") > 0, F.bround(
        F.col("positive_reviews") / F.col("total_reviews") * F.lit(100.0), 2))
    return out.withColumn("positive_pct", pct)


def parse_review_batch(responses: DataFrame) -> DataFrame:
    return review_rows(responses).select(*REVIEW_COLUMNS, "fetched_at")


def parse_ccu_batch(responses: DataFrame) -> DataFrame:
    """Successful player-count readings: ``app_id, ccu, collected_at``.

    A reading needs ``response.result = 1`` and an integer ``player_count``;
    0 is a reading.
    """
    ccu = _once(of_feed(responses, "ccu"), "r", F.from_json(_json(), schemas.CCU_BODY)["response"])
    ccu = ccu.filter((F.col("r.result") == F.lit(1))
                     & F.col("r.player_count").isNotNull())
    return ccu.select("app_id", F.col("r.player_count").alias("ccu"),
                      F.col("fetched_at").alias("collected_at"))


METADATA_COLUMNS = ("app_id", "developer", "publisher", "engine", "genres",
                    "themes", "game_modes", "external_id")


def _last_with_flag(companies, flag: str):
    flagged = F.filter(companies, lambda c: F.coalesce(
        F.get_json_object(c, f"$.{flag}") == F.lit("true"), F.lit(False)))
    return F.get_json_object(F.try_element_at(flagged, F.lit(-1)), "$.company.name")


def metadata_rows(responses: DataFrame) -> DataFrame:
    """Metadata from the first hit of each non-empty search response list."""
    # A body that starts as a list but does not parse gives no hits.
    meta = _once(of_feed(responses, "metadata").filter(parsing.starts_as_array(F.col("body"))),
                 "hits", F.from_json(_json(), schemas.METADATA_BODY)).filter(F.size("hits") > 0)
    meta = _once(meta, "hit", F.from_json(F.try_element_at(F.col("hits"), F.lit(1)),
                                          schemas.METADATA_HIT))
    hit = F.col("hit")
    companies = hit["involved_companies"]
    return meta.select(
        "app_id",
        _last_with_flag(companies, "developer").alias("developer"),
        _last_with_flag(companies, "publisher").alias("publisher"),
        F.get_json_object(F.try_element_at(hit["game_engines"], F.lit(1)), "$.name").alias("engine"),
        parsing.names_of(hit["genres"]).alias("genres"),
        parsing.names_of(hit["themes"]).alias("themes"),
        parsing.names_of(hit["game_modes"]).alias("game_modes"),
        hit["id"].alias("external_id"),
        "fetched_at", "body")


def parse_metadata_batch(responses: DataFrame) -> DataFrame:
    return metadata_rows(responses).select(*METADATA_COLUMNS, "fetched_at")


def metadata_records(responses: DataFrame) -> DataFrame:
    """Every hit of every parseable search list with an id and a name."""
    meta = of_feed(responses, "metadata").filter(parsing.starts_as_array(_json())).select(
        F.explode(F.from_json(_json(), schemas.METADATA_BODY)).alias("text")).select(
        F.from_json("text", schemas.METADATA_HIT).alias("hit"))
    return (meta.select(F.col("hit.id").alias("external_id"),
                        F.col("hit.name").alias("record_name"))
            .filter(F.col("external_id").isNotNull()
                    & F.col("record_name").isNotNull()))
