"""The opportunity score: which games return most for the least effort.

Pipeline: priced games joined to financials and reviews, the quality filter,
the adult-tag exclusion, four features, min-max scaling over the scored
population, a weighted score divided by complexity, a second scaling, and a
distributed global rank. All joins are on ``app_id``; the only broadcasts are
the 36-row tag weight table and one-row aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ludex.config import DEFAULT_SCORING, ScoringConfig
from ludex.operators.ranking import global_row_number
from ludex.session import checkpoint_dir

FACT_COLUMNS = (
    "app_id", "name", "release_date", "is_indie", "is_free", "price_usd",
    "metacritic_score", "owners_min", "owners_max", "average_playtime",
    "median_playtime", "peak_ccu", "total_reviews", "positive_reviews",
    "negative_reviews", "positive_pct", "review_score_desc",
)
ELIGIBLE_COLUMNS = ("app_id", "name", "price_usd", "total_reviews",
                    "positive_pct", "owners_min", "peak_ccu")
FEATURE_COLUMNS = ("revenue_estimate", "revenue_per_review",
                   "ccu_to_owners_ratio", "complexity_score", "positive_pct")
SCALED_COLUMNS = ("revenue_per_review", "positive_pct", "ccu_to_owners_ratio",
                  "revenue_estimate")
RANKING_COLUMNS = (
    "app_id", "name", "release_date", "is_indie", "is_free", "price_usd",
    "owners_min", "total_reviews", "positive_pct", "revenue_estimate",
    "revenue_per_review", "ccu_to_owners_ratio", "complexity_score",
    "opportunity_score", "rank", "collected_at",
)
SCORED_EXPORT_COLUMNS = (
    "app_id", "name", "price_usd", "owners_min", "total_reviews", "positive_pct",
    "revenue_estimate", "revenue_per_review", "ccu_to_owners_ratio",
    "complexity_score", "revenue_per_review_norm", "positive_pct_norm",
    "ccu_to_owners_ratio_norm", "revenue_estimate_norm", "complexity_penalty",
    "opportunity_score",
)
# Score columns a later scoring run refreshes in the stored table.
SCORE_UPDATE_COLUMNS = ("opportunity_score", "complexity_score", "revenue_estimate",
                        "revenue_per_review", "ccu_to_owners_ratio", "rank")


def rank_order() -> list[Column]:
    """Score first, then lower complexity, rating, revenue per review, id."""
    return [F.desc_nulls_last("opportunity_score"),
            F.asc_nulls_last("complexity_score"),
            F.desc_nulls_last("positive_pct"),
            F.desc_nulls_last("revenue_per_review"),
            F.asc("app_id")]


def game_facts(games: DataFrame, financials: DataFrame, reviews: DataFrame) -> DataFrame:
    """One wide row per priced game (price 0.0 included)."""
    fin = financials.select("app_id", "owners_min", "owners_max",
                            "average_playtime", "median_playtime", "peak_ccu")
    rev = reviews.select("app_id", "total_reviews", "positive_reviews",
                         "negative_reviews", "positive_pct", "review_score_desc")
    priced = games.filter(F.col("price_usd").isNotNull())
    return (priced.join(fin, "app_id", "left").join(rev, "app_id", "left")
            .select(*FACT_COLUMNS))


def quality_filter(facts: DataFrame, cfg: ScoringConfig = DEFAULT_SCORING) -> DataFrame:
    """Paid games at or above the minimum price with enough reviews.

    NULL price or reviews fail; the free flag is not consulted.
    """
    price = F.col("price_usd")
    return facts.filter(
        (price > F.lit(0.0)) & ~F.isnan(price) & (price >= F.lit(cfg.min_price))
        & (F.col("total_reviews") >= F.lit(cfg.min_reviews)))


def exclude_tagged(df: DataFrame, tags: DataFrame, blocked) -> DataFrame:
    """Drop games carrying any blocked tag (exact match); untagged games stay."""
    hits = tags.filter(F.col("tag").isin(*blocked)).select("app_id")
    return df.join(hits, "app_id", "left_anti")


def eligible_facts(facts: DataFrame, tags: DataFrame,
                   cfg: ScoringConfig = DEFAULT_SCORING) -> DataFrame:
    """Facts of games the score considers: price, review and adult-tag gates."""
    return exclude_tagged(quality_filter(facts, cfg), tags, cfg.adult_tags)


def eligible_games(facts, tags, cfg: ScoringConfig = DEFAULT_SCORING) -> DataFrame:
    return eligible_facts(facts, tags, cfg).select(*ELIGIBLE_COLUMNS)


def tag_weight_table(spark: SparkSession, cfg: ScoringConfig = DEFAULT_SCORING) -> DataFrame:
    """The fixed complexity weight table: ``tag, tier``."""
    rows = ([(t, "high") for t in cfg.high_tags]
            + [(t, "medium") for t in cfg.medium_tags]
            + [(t, "low") for t in cfg.low_tags])
    return spark.createDataFrame(rows, "tag string, tier string")


def complexity_counts(tags: DataFrame, cfg: ScoringConfig = DEFAULT_SCORING) -> DataFrame:
    """Per tagged game: distinct high, medium and low weight tags it carries."""
    weights = F.broadcast(tag_weight_table(tags.sparkSession, cfg))
    weighted = tags.join(weights, "tag")

    def tier(name: str) -> Column:
        return F.size(F.collect_set(F.when(F.col("tier") == name, F.col("tag"))))

    return weighted.groupBy("app_id").agg(
        tier("high").alias("high_tags"), tier("medium").alias("medium_tags"),
        tier("low").alias("low_tags"))


def complexity_expr(high: Column, medium: Column, low: Column,
                    cfg: ScoringConfig = DEFAULT_SCORING) -> Column:
    """Base plus weights, clamped once to [floor, ceiling]."""
    raw = (F.lit(cfg.base_complexity) + F.lit(cfg.high_weight) * high
           + F.lit(cfg.medium_weight) * medium + F.lit(cfg.low_weight) * low)
    return F.least(F.greatest(raw, F.lit(cfg.complexity_floor)),
                   F.lit(cfg.complexity_ceiling))


def with_complexity(df: DataFrame, tags: DataFrame,
                    cfg: ScoringConfig = DEFAULT_SCORING) -> DataFrame:
    """Adds tier counts (0 when untagged) and ``complexity_score``."""
    counts = complexity_counts(tags, cfg)
    out = df.join(counts, "app_id", "left")
    for c in ("high_tags", "medium_tags", "low_tags"):
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("int"))
    return out.withColumn("complexity_score", complexity_expr(
        F.col("high_tags"), F.col("medium_tags"), F.col("low_tags"), cfg))


def complexity_scores(games: DataFrame, tags: DataFrame,
                      cfg: ScoringConfig = DEFAULT_SCORING) -> DataFrame:
    return with_complexity(games.select("app_id"), tags, cfg).select(
        "app_id", "high_tags", "medium_tags", "low_tags", "complexity_score")


def with_revenue_estimate(df: DataFrame, factor: float = 0.35) -> DataFrame:
    """owners_min * price_usd * factor; no owner data gives 0."""
    revenue = F.col("owners_min") * F.col("price_usd") * F.lit(factor)
    return df.withColumn("revenue_estimate", F.coalesce(revenue, F.lit(0.0)))


def with_revenue_per_review(df: DataFrame) -> DataFrame:
    """revenue_estimate / total_reviews, or NULL without reviews."""
    return df.withColumn(
        "revenue_per_review",
        F.when(F.col("total_reviews") > 0,
               F.col("revenue_estimate") / F.col("total_reviews")))


def with_retention_ratio(df: DataFrame) -> DataFrame:
    """peak_ccu / owners_min when owners are known and positive, else NULL.

    A fraction, not capped at 1.
    """
    owners, peak = F.col("owners_min"), F.col("peak_ccu")
    return df.withColumn("ccu_to_owners_ratio",
                         F.when((owners > 0) & peak.isNotNull(), peak / owners))


def fill_score_defaults(df: DataFrame, cfg: ScoringConfig = DEFAULT_SCORING) -> DataFrame:
    """NULL features count as 0 (complexity as its base); the filled values
    are the ones stored."""
    out = df
    for c in ("revenue_estimate", "revenue_per_review", "ccu_to_owners_ratio", "positive_pct"):
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0.0)))
    if "complexity_score" in df.columns:
        out = out.withColumn("complexity_score",
                             F.coalesce(F.col("complexity_score"), F.lit(cfg.base_complexity)))
    return out


def with_features(eligible: DataFrame, tags: DataFrame,
                  cfg: ScoringConfig = DEFAULT_SCORING) -> DataFrame:
    """Unscaled features; NULL inputs count as 0."""
    out = with_revenue_estimate(eligible, cfg.revenue_factor)
    out = with_retention_ratio(with_revenue_per_review(out))
    return with_complexity(fill_score_defaults(out, cfg), tags, cfg)


def min_max_scale(df: DataFrame, cols, hi: float = 100.0, suffix: str = "_norm") -> DataFrame:
    """Adds ``<col><suffix>`` = (x - min) / (max - min) * hi over ``df``.

    A constant column gives 0. The bounds are one aggregate row, broadcast.
    """
    bounds = df.agg(*[e for c in cols for e in (
        F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"))])
    out = df.crossJoin(F.broadcast(bounds))
    for c in cols:
        lo, top = F.col(f"_min_{c}"), F.col(f"_max_{c}")
        out = out.withColumn(
            f"{c}{suffix}",
            F.when(top > lo, (F.col(c) - lo) / (top - lo) * F.lit(hi)).otherwise(F.lit(0.0)))
    return out.drop(*[f"_{b}_{c}" for c in cols for b in ("min", "max")])


def with_opportunity_score(features: DataFrame,
                           cfg: ScoringConfig = DEFAULT_SCORING) -> DataFrame:
    """Scaled features, complexity divisor and the rescaled score."""
    scaled = min_max_scale(features, SCALED_COLUMNS, cfg.scale_hi)
    penalty = F.greatest(F.col("complexity_score"), F.lit(cfg.complexity_floor))
    raw = ((F.lit(cfg.weight_revenue_per_review) * F.col("revenue_per_review_norm")
            + F.lit(cfg.weight_rating) * F.col("positive_pct_norm")
            + F.lit(cfg.weight_retention) * F.col("ccu_to_owners_ratio_norm"))
           / penalty)
    scored = scaled.withColumn("complexity_penalty", penalty).withColumn("_raw_score", raw)
    scored = min_max_scale(scored, ["_raw_score"], cfg.scale_hi)
    return scored.withColumnRenamed("_raw_score_norm", "opportunity_score").drop("_raw_score")


def scored_games(games, financials, reviews, tags,
                 cfg: ScoringConfig = DEFAULT_SCORING) -> DataFrame:
    """Every eligible game with facts, features, scaled features and score."""
    facts = game_facts(games, financials, reviews)
    eligible = eligible_facts(facts, tags, cfg)
    # Both scaling passes and the final projection read the features; the
    # checkpoint runs the joins once and cuts the lineage for recovery.
    checkpoint_dir(games.sparkSession)
    features = with_features(eligible, tags, cfg).checkpoint(eager=True)
    return with_opportunity_score(features, cfg)


def ranked_games(scored: DataFrame, as_of: Column) -> DataFrame:
    """Scored games numbered 1..N, stamped with ``as_of``, all columns kept.

    The result is checkpointed by the ranking, so the ranking, the export of
    the scored frame and the merge into stored scores all read it once.
    """
    ranked = global_row_number(scored, rank_order(), "rank")
    return ranked.withColumn("collected_at", as_of.cast("timestamp"))


def rank_scored(scored: DataFrame, as_of: Column) -> DataFrame:
    """The ranking columns of ``ranked_games``."""
    return ranked_games(scored, as_of).select(*RANKING_COLUMNS)
