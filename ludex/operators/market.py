"""Market questions across studios, engines, genres and tags."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, functions as F

from ludex.session import checkpoint_dir


def _priced(games: DataFrame) -> DataFrame:
    return games.where(F.col("price_usd") > 0)


def _genres() -> Column:
    """Each distinct genre of a metadata row, NULLs skipped."""
    return F.explode(F.array_distinct(F.array_compact("genres"))).alias("genre")


def developer_stats(metadata: DataFrame, games: DataFrame, reviews: DataFrame,
                    financials: DataFrame, tags: DataFrame, tag: str | None = None) -> DataFrame:
    """Per role and company: games, mean rating, mean owners and share of indie games.

    Company names match whatever their letter case and outer spaces. With
    ``tag`` only games that carry it count.
    """
    if tag is not None:
        games = games.join(tags.where(F.col("tag") == tag), "app_id", "left_semi")
    facts = (games.select("app_id", "is_indie")
             .join(reviews.select("app_id", "positive_pct"), "app_id", "left")
             .join(financials.select("app_id", "owners_min"), "app_id", "left"))
    roles = F.explode(F.array(*[F.struct(F.lit(role).alias("role"), F.lower(F.trim(role)).alias(
        "company")) for role in ("developer", "publisher")]))
    named = metadata.select("app_id", roles.alias("r")).select("app_id", "r.*").where(
        "company != ''")
    return named.join(facts, "app_id").groupBy("role", "company").agg(
        F.count(F.lit(1)).alias("game_count"), F.avg("positive_pct").alias("avg_rating"),
        F.avg("owners_min").alias("avg_owners"),
        F.avg(F.col("is_indie").cast("int")).alias("indie_share"))


def engine_share(metadata: DataFrame, games: DataFrame, reviews: DataFrame,
                 complexity: DataFrame) -> DataFrame:
    """Per engine and release year: paid games, their share of the year, rating, complexity."""
    made = (metadata.where(F.trim("engine") != "").select("app_id", "engine")
            .join(_priced(games).where("release_date IS NOT NULL").select(
                "app_id", F.year("release_date").alias("year")), "app_id")
            .join(reviews.select("app_id", "positive_pct"), "app_id", "left")
            .join(complexity.select("app_id", "complexity_score"), "app_id", "left"))
    cells = made.groupBy("engine", "year").agg(
        F.count(F.lit(1)).alias("game_count"), F.avg("positive_pct").alias("avg_rating"),
        F.avg("complexity_score").alias("avg_complexity"))
    share = F.col("game_count") / F.sum("game_count").over(Window.partitionBy("year"))
    return cells.select("engine", "year", "game_count", share.alias("year_share"),
                        "avg_rating", "avg_complexity")


def genre_gaps(metadata: DataFrame, tags: DataFrame, games: DataFrame, reviews: DataFrame,
               niches: DataFrame) -> DataFrame:
    """Per genre and tag: paid games and their rating against the niche benchmark."""
    rated = _priced(games).select("app_id").join(
        reviews.select("app_id", "positive_pct"), "app_id", "left")
    pairs = (metadata.select("app_id", _genres()).join(rated, "app_id")
             .join(tags.select("app_id", "tag").distinct(), "app_id"))
    benchmark = niches.agg(F.max("benchmark_rating").alias("benchmark_rating"))
    return (pairs.groupBy("genre", "tag").agg(
        F.count(F.lit(1)).alias("game_count"), F.avg("positive_pct").alias("avg_rating"))
        .crossJoin(F.broadcast(benchmark))
        .withColumn("above_benchmark", F.col("avg_rating") > F.col("benchmark_rating")))


def indie_genre_revenue(features: DataFrame, games: DataFrame, metadata: DataFrame,
                        max_complexity: float = 6) -> DataFrame:
    """Estimated revenue per genre over indie games that a small team could build."""
    small = features.where(F.col("complexity_score") <= max_complexity).join(
        games.where("is_indie").select("app_id"), "app_id", "left_semi")
    return metadata.select("app_id", _genres()).join(small, "app_id").groupBy("genre").agg(
        F.count(F.lit(1)).alias("game_count"), F.avg("revenue_estimate").alias("avg_revenue"),
        F.median("revenue_estimate").alias("median_revenue"),
        F.avg("revenue_per_review").alias("avg_revenue_per_review"))


def tag_growth(tags: DataFrame, games: DataFrame, first_year: int = 2018,
               split_year: int = 2022, last_year: int = 2025) -> DataFrame:
    """How each tag's share of paid releases changed between two periods."""
    year = F.year("release_date")
    released = _priced(games).where(year.between(first_year, last_year)).select(
        "app_id", (year < split_year).alias("early"))
    early, late = F.count_if("early"), F.count_if(~F.col("early"))
    totals = released.agg(early.alias("all_early"), late.alias("all_late"))
    counts = tags.select("app_id", "tag").distinct().join(released, "app_id").groupBy("tag").agg(
        early.alias("early_games"), late.alias("late_games"))
    return counts.crossJoin(F.broadcast(totals)).select(
        "tag", "early_games", "late_games",
        F.try_divide("early_games", "all_early").alias("early_share"),
        F.try_divide("late_games", "all_late").alias("late_share")).withColumn(
        "growth", F.try_divide("late_share", "early_share"))


def owner_estimate_check(reviews: DataFrame, financials: DataFrame) -> DataFrame:
    """Stored owner ranges against the range that the number of reviews suggests."""
    n = F.col("total_reviews")
    # Owners per review, at least, by number of reviews; at most ten more.
    least = F.when(n < 100, 70).when(n < 1_000, 50).when(n <= 10_000, 40).otherwise(30)
    known = reviews.where(n > 0).select("app_id", "total_reviews").join(financials.where(
        "owners_min IS NOT NULL AND owners_max IS NOT NULL").select(
        "app_id", "owners_min", "owners_max"), "app_id")
    verdict = F.when(F.col("owners_min") > F.col("estimate_max"), "too_high").when(
        F.col("owners_max") < F.col("estimate_min"), "too_low").otherwise("agrees")
    return known.withColumns({
        "estimate_min": n.cast("long") * least,
        "estimate_max": n.cast("long") * (least + 10)}).withColumn("verdict", verdict)


def ccu_weekly_retention(snapshots: DataFrame) -> DataFrame:
    """Per game and UTC week from Monday: mean players relative to the first week."""
    day = F.floor(F.unix_seconds("collected_at") / 86_400)
    monday = F.date_from_unix_date((F.floor((day + 3) / 7) * 7 - 3).cast("int"))
    weeks = (snapshots.groupBy("app_id", "ccu", "collected_at").agg(F.lit(1).alias("one"))
             .groupBy("app_id", monday.alias("week_start")).agg(
                 F.count(F.lit(1)).alias("readings"), F.avg("ccu").alias("avg_ccu")))
    history = Window.partitionBy("app_id").orderBy("week_start").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    return weeks.withColumns({
        "retention": F.try_divide("avg_ccu", F.first("avg_ccu").over(history)),
        "is_latest": F.col("week_start") == F.last("week_start").over(history)})


def market_cube(bands: DataFrame, games: DataFrame, metadata: DataFrame) -> DataFrame:
    """Games, studios, owners and rating by year, engine and price band, at every level.

    Games are first combined per studio, so that the eight levels are worked
    out from those few rows and studios are counted without a distinct count.
    """
    traits = ("year", "engine", "price_band")
    studio = F.lower(F.trim("developer"))
    made = metadata.select("app_id", F.when(F.trim("engine") != "", F.col("engine")).alias("engine"),
                           F.when(studio != "", studio).alias("studio"))
    sums = {"games": F.sum("games"), "owners": F.sum("owners"), "ratings": F.sum("ratings"),
            "rated": F.sum("rated")}
    cells = (bands.select("app_id", "price_band", "owners_min", "positive_pct")
             .join(games.select("app_id", F.year("release_date").alias("year")), "app_id")
             .join(made, "app_id", "left").groupBy(*traits, "studio").agg(
                 F.count(F.lit(1)).alias("games"), F.sum("owners_min").alias("owners"),
                 F.sum("positive_pct").alias("ratings"), F.count("positive_pct").alias("rated")))
    levels = [[t for i, t in enumerate(traits) if choice >> i & 1] for choice in range(8)]
    per_studio = cells.groupingSets([[*level, "studio"] for level in levels], *traits, "studio").agg(
        F.concat_ws("+", *[F.when(F.grouping(t) == 0, F.lit(t)) for t in traits]).alias("level"),
        *[total.alias(name) for name, total in sums.items()])
    return per_studio.groupBy("level", *traits).agg(
        sums["games"].alias("game_count"), F.count("studio").alias("studio_count"),
        sums["owners"].alias("owners"), F.try_divide(sums["ratings"], sums["rated"]).alias(
            "avg_rating")).withColumn("level", F.when(F.col("level") == "", "all").otherwise(
                F.col("level")))


def tag_effects(features: DataFrame, tags: DataFrame, min_games: int = 10,
                penalty: float = 1.0) -> DataFrame:
    """What each tag multiplies revenue per review by while a game's other tags stay the same.

    A ridge regression of the logarithm on the tags that at least
    ``min_games`` games carry. Without such a tag there are no rows.
    """
    earning = features.where("revenue_per_review > 0").select(
        "app_id", F.ln("revenue_per_review").alias("label"))
    sets = tags.groupBy("app_id").agg(F.collect_set("tag").alias("tags"))
    # Every step of the regression reads these rows; stored once, they are joined once.
    checkpoint_dir(features.sparkSession)
    rows = earning.join(sets, "app_id", "left").select("label", F.coalesce(
        "tags", F.array().cast("array<string>")).alias("tags")).checkpoint()
    counts = rows.select(F.explode("tags").alias("tag")).groupBy("tag").agg(
        F.count(F.lit(1)).alias("game_count")).where(F.col("game_count") >= min_games)
    result = "tag string, game_count long, multiplier double, base_revenue_per_review double"
    if counts.isEmpty():
        return features.sparkSession.createDataFrame([], result)
    counted = CountVectorizer(inputCol="tags", outputCol="features", binary=True,
                              minDF=float(min_games)).fit(rows)
    # The regression takes mean squared errors of labels scaled to deviation 1, which changes
    # how much the penalty weighs.
    scale = rows.agg(F.stddev_pop("label") / F.count("label")).first()[0]
    model = LinearRegression(regParam=penalty * scale, standardization=False, tol=1e-10,
                             maxIter=1000).fit(counted.transform(rows))
    effects = features.sparkSession.createDataFrame(
        list(zip(counted.vocabulary, model.coefficients.tolist())), "tag string, effect double")
    return counts.join(effects, "tag").select(
        "tag", "game_count", F.exp("effect").alias("multiplier"),
        F.exp(F.lit(float(model.intercept))).alias("base_revenue_per_review"))


def tag_combinations(features: DataFrame, reviews: DataFrame, tags: DataFrame,
                     min_games: int = 10) -> DataFrame:
    """Revenue per review, rating and complexity of tag pairs and triples that games share.

    ``best_single`` is the best mean revenue per review of the single tags. Tags
    that too few games carry are left out before a game's tags are combined.
    """
    games = features.select("app_id", "revenue_per_review", "complexity_score").join(
        reviews.select("app_id", F.col("positive_pct").alias("rating")), "app_id", "left")
    tagged = tags.select("app_id", "tag").distinct().join(games, "app_id")
    single = tagged.groupBy("tag").agg(
        F.count(F.lit(1)).alias("carriers"), F.avg("revenue_per_review").alias("mean")).where(
        F.col("carriers") >= min_games).drop("carriers")
    sets = tagged.join(single, "tag").groupBy("app_id").agg(
        F.array_sort(F.collect_list(F.struct("tag", "mean"))).alias("t"),
        *[F.first(c).alias(c) for c in ("revenue_per_review", "complexity_score", "rating")])

    first = sets.select("*", F.posexplode("t").alias("i", "a"))
    second = first.select("*", F.posexplode(F.slice("t", F.col("i") + 2, F.size("t"))).alias("j", "b"))
    # A pair by itself, then with each later tag.
    later = F.slice("t", F.col("i") + F.col("j") + 3, F.size("t"))
    nothing = F.array(F.lit(None).cast("struct<tag:string,mean:double>"))
    combined = second.select("*", F.explode(F.concat(nothing, later)).alias("c"))
    return combined.groupBy(F.col("a.tag").alias("tag_1"), F.col("b.tag").alias("tag_2"),
                            F.col("c.tag").alias("tag_3")).agg(
        F.count(F.lit(1)).alias("game_count"),
        F.avg("revenue_per_review").alias("avg_revenue_per_review"),
        F.avg("rating").alias("avg_rating"), F.avg("complexity_score").alias("avg_complexity"),
        F.max(F.greatest("a.mean", "b.mean", "c.mean")).alias("best_single")).where(
        F.col("game_count") >= min_games)
