"""Market reports by tag, price band, niche and release year.

Groupings by tag meet strongly skewed tag frequencies; every aggregate here
is algebraic (count, sum, mean, min, max) or a single distinct count, which
Spark combines map-side before the shuffle, so a hot tag sends one partial
row per task instead of all its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ludex import config
from ludex.functions import formatting as fmt
from ludex.operators.ranking import top_k

TAG_STAT_COLUMNS = ("tag", "game_count", "avg_price", "avg_owners",
                    "avg_rating", "avg_playtime")


def paid(games: DataFrame) -> DataFrame:
    """Games with a positive, non-NaN price."""
    price = F.col("price_usd")
    return games.filter((price > F.lit(0.0)) & ~F.isnan(price))


# ---- tags -----------------------------------------------------------------

def tag_lists(tags: DataFrame) -> DataFrame:
    """Per tagged game: its distinct tags in code point order and their count."""
    lists = tags.groupBy("app_id").agg(F.array_sort(F.collect_set("tag")).alias("tags"))
    return lists.withColumn("tag_count", F.size("tags").cast("int"))


def tag_strings(tags: DataFrame) -> DataFrame:
    """Per tagged game: its distinct sorted tags joined by ', '."""
    lists = tag_lists(tags)
    return lists.select("app_id", F.array_join("tags", ", ").alias("tags"), "tag_count")


def adult_tagged_games(games: DataFrame, tags: DataFrame,
                       blocked=config.ADULT_TAGS) -> DataFrame:
    """Stored games with at least one blocked tag, and which ones."""
    adult = (tags.filter(F.col("tag").isin(*blocked)).groupBy("app_id")
             .agg(F.array_sort(F.collect_set("tag")).alias("adult_tags")))
    return games.select("app_id", "name", "price_usd").join(adult, "app_id")


def market_kpis(games: DataFrame, tags: DataFrame) -> DataFrame:
    """One row: games, indie games, mean paid price and tag rows."""
    price = F.col("price_usd")
    g = games.agg(
        F.count(F.lit(1)).alias("total_games"),
        F.count_if(F.col("is_indie")).alias("indie_games"),
        F.avg(F.when((price > F.lit(0.0)) & ~F.isnan(price), price)).alias("avg_price"))
    t = tags.agg(F.count(F.lit(1)).alias("tag_rows"))
    return g.crossJoin(F.broadcast(t)).select("total_games", "indie_games", "avg_price", "tag_rows")


def _per_game(table: DataFrame, *columns: str) -> DataFrame:
    """Columns of a table with a row per game, to be joined to other games' rows.

    A merge join keeps the table from passing through Spark's driver, once for each report.
    """
    return table.select("app_id", *columns).hint("merge")


def tag_stats(tags, games, financials, reviews, min_games: int = 10) -> DataFrame:
    """Per tag over paid games: game count and mean price, owners, rating,
    and non-zero median playtime (floored at 0).

    Means are over tag rows (a repeated row counts twice), the count is of
    distinct games. Rows are first summed per (tag, game), then per tag, so
    the distinct count needs no duplicated input.
    """
    rows = (tags.select("app_id", "tag")
            .join(_per_game(paid(games), "price_usd"), "app_id")
            .join(_per_game(financials, "owners_min", "median_playtime"), "app_id", "left")
            .join(_per_game(reviews, "positive_pct"), "app_id", "left"))
    playtime = F.when(F.col("median_playtime") != 0, F.col("median_playtime"))
    parts = {"price": F.col("price_usd"), "owners": F.col("owners_min"),
             "rating": F.col("positive_pct"), "playtime": playtime}
    per_game = rows.groupBy("tag", "app_id").agg(*[
        e for k, c in parts.items() for e in (
            F.sum(c.cast("double")).alias(f"s_{k}"), F.count(c).alias(f"n_{k}"))])
    stats = per_game.groupBy("tag").agg(
        F.count(F.lit(1)).alias("game_count"),
        *[(F.sum(f"s_{k}") / F.sum(f"n_{k}")).alias(f"m_{k}") for k in parts])
    mean_playtime = F.col("m_playtime")
    stats = stats.select(
        "tag", "game_count", F.col("m_price").alias("avg_price"),
        F.col("m_owners").alias("avg_owners"), F.col("m_rating").alias("avg_rating"),
        F.when(mean_playtime < 0, F.lit(0.0)).otherwise(mean_playtime).alias("avg_playtime"))
    return (stats.filter(F.col("game_count") >= F.lit(min_games))
            .orderBy(F.desc("game_count"), F.asc("tag")).select(*TAG_STAT_COLUMNS))


def available_tags(tags: DataFrame, min_rows: int = 10) -> DataFrame:
    """Tags with at least ``min_rows`` rows, most frequent first."""
    counts = tags.groupBy("tag").agg(F.count(F.lit(1)).alias("row_count"))
    return (counts.filter(F.col("row_count") >= F.lit(min_rows))
            .orderBy(F.desc("row_count"), F.asc("tag")))


def most_common_tags(stats: DataFrame, k: int = 20) -> DataFrame:
    return top_k(stats, [F.desc("game_count"), F.asc("tag")], k)


def best_rated_tags(stats: DataFrame, k: int = 20) -> DataFrame:
    return top_k(stats, [F.desc_nulls_last("avg_rating"), F.asc("tag")], k)


# ---- price bands ----------------------------------------------------------

def band_label(price: Column, bands=config.PRICE_BANDS) -> Column:
    """First band whose inclusive upper bound holds the price."""
    (first_label, first_top), *rest = bands
    expr = F.when(price == F.lit(first_top), F.lit(first_label))
    for label, top in rest:
        expr = expr.when(price <= F.lit(top), F.lit(label)) if top is not None \
            else expr.otherwise(F.lit(label))
    return expr


def price_bands(games, financials, reviews) -> DataFrame:
    """Every priced game with its band, owners, playtime and reviews."""
    priced = games.filter(F.col("price_usd").isNotNull()).select(
        "app_id", "name", "price_usd", "is_indie")
    rows = (priced.join(_per_game(financials, "owners_min", "median_playtime"), "app_id", "left")
            .join(_per_game(reviews, "positive_pct", "total_reviews"), "app_id", "left"))
    return rows.withColumn("price_band", band_label(F.col("price_usd"))).select(
        "app_id", "name", "price_usd", "is_indie", "owners_min", "median_playtime",
        "positive_pct", "total_reviews", "price_band")


def band_table(spark, bands=config.PRICE_BANDS) -> DataFrame:
    return spark.createDataFrame(
        [(i + 1, label) for i, (label, _) in enumerate(bands)],
        "band_order int, price_band string")


def price_band_summary(banded: DataFrame) -> DataFrame:
    """Six rows in band order; an empty band has NULL count and means."""
    agg = banded.groupBy("price_band").agg(
        F.count(F.lit(1)).alias("game_count"),
        F.avg("owners_min").alias("avg_owners"),
        F.avg("positive_pct").alias("avg_rating"),
        F.avg("total_reviews").alias("avg_reviews"))
    # One aggregate row per band at most, so the aggregate is the broadcast side.
    bands = band_table(banded.sparkSession)
    return bands.join(F.broadcast(agg), "price_band", "left").orderBy("band_order").select(
        "band_order", "price_band", "game_count", "avg_owners", "avg_rating", "avg_reviews")


def price_rating_points(banded: DataFrame) -> DataFrame:
    return banded.filter(F.col("price_usd") > F.lit(0.0)).select(
        "app_id", "name", "price_usd", "positive_pct", "total_reviews", "is_indie")


# ---- release years --------------------------------------------------------

def _released_paid(games: DataFrame, first_year: int, last_year: int) -> DataFrame:
    year = F.year("release_date")
    return paid(games).filter(F.col("release_date").isNotNull()
                              & year.between(first_year, last_year)).withColumn("year", year)


def yearly_trends(games, financials, reviews, first_year: int = 2010,
                  last_year: int = 2025) -> DataFrame:
    """Per release year over paid games: releases, means, total owners, indie.

    ``app_id`` is unique in games, financials and reviews, so the left joins
    do not fan out and plain counts equal distinct counts.
    """
    rows = (_released_paid(games, first_year, last_year)
            .select("app_id", "year", "price_usd", "is_indie")
            .join(_per_game(reviews, "positive_pct"), "app_id", "left")
            .join(_per_game(financials, "owners_min"), "app_id", "left"))
    return rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("releases"),
        F.avg("price_usd").alias("avg_price"),
        F.avg("positive_pct").alias("avg_rating"),
        F.avg("owners_min").alias("avg_owners"),
        F.sum("owners_min").alias("total_owners"),
        F.count_if(F.col("is_indie")).alias("indie_releases"),
    ).withColumn("year", F.col("year").cast("int")).orderBy("year")


def tag_year_counts(tags, games, first_year: int = 2018, last_year: int = 2025,
                    min_games: int = 5) -> DataFrame:
    """Distinct paid games per release year and tag, cells of >= min_games."""
    rows = tags.select("app_id", "tag").join(
        _per_game(_released_paid(games, first_year, last_year), "year"), "app_id")
    cells = rows.groupBy("year", "tag").agg(F.countDistinct("app_id").alias("game_count"))
    return (cells.filter(F.col("game_count") >= F.lit(min_games))
            .withColumn("year", F.col("year").cast("int"))
            .orderBy("year", F.desc("game_count"), "tag")
            .select("year", "tag", "game_count"))


def top_tags_per_year(cells: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest cells of each year, numbered within the year.

    Each window partition holds one year's tag cells, bounded by the tag
    vocabulary; Spark applies the limit before the window.
    """
    w = Window.partitionBy("year").orderBy(F.desc("game_count"), F.asc("tag"))
    return (cells.withColumn("position", F.row_number().over(w))
            .filter(F.col("position") <= k)
            .select("year", "tag", "game_count", F.col("position").cast("int"))
            .orderBy("year", "position"))


def top_trend_tags(cells: DataFrame, k: int = 30) -> DataFrame:
    totals = cells.groupBy("tag").agg(F.sum("game_count").alias("total_games"))
    return top_k(totals, [F.desc("total_games"), F.asc("tag")], k).select(
        "tag", "total_games", F.col("position").cast("int"))


def tag_trend_series(cells: DataFrame, chosen: DataFrame) -> DataFrame:
    """Cells of the chosen tags (a small frame with a ``tag`` column)."""
    return (cells.join(F.broadcast(chosen.select("tag").distinct()), "tag", "left_semi")
            .orderBy("tag", "year").select("year", "tag", "game_count"))


# ---- niches ---------------------------------------------------------------

def niche_map(stats: DataFrame) -> DataFrame:
    """Tags with known mean owners and the unweighted benchmark rating."""
    known = stats.filter(F.col("avg_owners").isNotNull())
    bench = known.agg(F.avg("avg_rating").alias("benchmark_rating"))
    return known.crossJoin(F.broadcast(bench)).select(
        *TAG_STAT_COLUMNS, "benchmark_rating")


def ideal_niches(niches: DataFrame, q: float = 0.35) -> DataFrame:
    """Niches rated at or above the benchmark with few games (<= q quantile)."""
    cut = niches.agg(F.percentile(F.col("game_count").cast("double"), F.lit(q)).alias("cutoff"))
    kept = niches.crossJoin(F.broadcast(cut)).filter(
        (F.col("avg_rating") >= F.col("benchmark_rating"))
        & (F.col("game_count") <= F.col("cutoff")))
    return kept.orderBy(F.desc("avg_rating"), F.asc("tag")).select(
        "tag", "game_count", "avg_rating", "avg_owners", "avg_price", "cutoff")


def format_niches(ideal: DataFrame) -> DataFrame:
    return ideal.select(
        "tag", "game_count",
        fmt.percent_text(F.col("avg_rating")).alias("rating"),
        fmt.owners_text(F.col("avg_owners")).alias("owners"),
        fmt.price_text(F.col("avg_price")).alias("price"))


# ---- stored ranking -------------------------------------------------------

def ranking_with_tags(scores: DataFrame, tags: DataFrame) -> DataFrame:
    """Stored ranking plus each game's tag string ('' when untagged)."""
    out = scores.join(_per_game(tag_strings(tags), "tags"), "app_id", "left").withColumn(
        "tags", F.coalesce(F.col("tags"), F.lit("")))
    return out.orderBy("rank", "app_id").select(*scores.columns, "tags")


PAGE_COLUMNS = ("app_id", "rank", "name", "price_usd", "revenue_estimate",
                "positive_pct", "complexity_score", "opportunity_score",
                "is_indie", "tags", "total_matches")


def filter_ranking(ranked: DataFrame, flt: config.RankingFilter) -> DataFrame:
    cond = ((F.col("complexity_score") <= F.lit(flt.max_complexity))
            & F.col("opportunity_score").between(F.lit(flt.score_min), F.lit(flt.score_max)))
    if flt.indie_only:
        cond = cond & F.coalesce(F.col("is_indie"), F.lit(False))
    for tag in flt.tags:
        cond = cond & F.col("tags").contains(F.lit(tag))
    return ranked.filter(cond)


def stored_ranking_page(scores: DataFrame, tags: DataFrame,
                        flt: config.RankingFilter) -> DataFrame:
    """A page of the stored ranking; without a tag filter, only the page's tags are read."""
    if flt.tags or flt.n is None:
        return ranking_page(ranking_with_tags(scores, tags), flt)
    page = ranking_page(scores.withColumn("tags", F.lit("")), flt).drop("tags")
    shown = tags.join(page.select("app_id"), "app_id", "left_semi")
    return ranking_with_tags(page, shown).select(*PAGE_COLUMNS)


def ranking_page(ranked: DataFrame, flt: config.RankingFilter) -> DataFrame:
    """First ``n`` matches by rank (all if ``n`` is None) with the match count."""
    kept = filter_ranking(ranked, flt)
    total = kept.agg(F.count(F.lit(1)).alias("total_matches"))
    ordered = kept.orderBy("rank", "app_id")
    page = ordered.limit(flt.n) if flt.n is not None else ordered
    return page.crossJoin(F.broadcast(total)).orderBy("rank", "app_id").select(*PAGE_COLUMNS)


def format_ranking(page: DataFrame) -> DataFrame:
    """Eight display columns (plus app_id) of a ranking page."""
    return page.select(
        "app_id", "rank", "name",
        fmt.price_text(F.col("price_usd")).alias("price"),
        fmt.revenue_text(F.col("revenue_estimate")).alias("revenue"),
        fmt.percent_text(F.col("positive_pct")).alias("rating"),
        "complexity_score",
        fmt.score_text(F.col("opportunity_score")).alias("score"),
        "tags").orderBy("rank", "app_id")
