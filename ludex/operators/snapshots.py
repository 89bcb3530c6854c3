"""Player-count history: the largest table, with a few very hot titles.

One title can hold a tenth or more of all readings, so nothing here gathers
an app's readings into one task: every per-app result is an aggregate that
combines map-side (count, min, max, max over a struct, a mergeable quantile
sketch), and gap detection works on per-bucket summaries instead of a window
over raw readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ludex.functions.parsing import utc_day
from ludex.session import checkpoint_dir

_MICROS_PER_HOUR = 3_600_000_000


def dedupe_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per distinct reading with the number of identical copies."""
    return snapshots.groupBy("app_id", "ccu", "collected_at").agg(
        F.count(F.lit(1)).alias("copies"))


def ccu_daily_stats(snapshots: DataFrame) -> DataFrame:
    """Per app and UTC day over distinct readings: count, min, max, mean."""
    distinct = snapshots.select("app_id", "ccu", "collected_at").distinct()
    return distinct.groupBy("app_id", utc_day(F.col("collected_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("ccu").alias("min_ccu"),
        F.max("ccu").alias("max_ccu"),
        F.avg("ccu").alias("avg_ccu"))


def ccu_retention(snapshots: DataFrame) -> DataFrame:
    """Latest player count against the all-time peak, per app.

    Identical readings are collapsed first (a map-side combined aggregate on
    the reading itself), so the per-app step needs no distinct count and
    never duplicates the input the way a mixed distinct aggregate would.
    """
    readings = snapshots.select("app_id", "ccu", "collected_at").distinct()
    neg_t = -F.unix_micros("collected_at")
    per_app = readings.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("readings"),
        # Highest count; among equal counts the earliest time wins.
        F.max(F.struct(F.col("ccu"), neg_t.alias("neg_t"),
                       F.col("collected_at"))).alias("peak"),
        # Latest time; among readings at that time the largest count wins.
        F.max(F.struct(F.col("collected_at"), F.col("ccu"))).alias("latest"))
    return per_app.select(
        "app_id", "readings",
        F.col("peak.ccu").alias("peak_ccu"),
        F.col("peak.collected_at").alias("peak_at"),
        F.col("latest.ccu").alias("latest_ccu"),
        F.col("latest.collected_at").alias("latest_at"),
        F.when(F.col("peak.ccu") != 0,
               F.col("latest.ccu") / F.col("peak.ccu")).alias("retention"))


def ccu_percentiles_approx(snapshots: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 95th percentile per app; exact count, min, max.

    ``percentile_approx`` keeps a mergeable sketch per app whose rank error is
    at most 1/accuracy of the app's readings (0.1% by default, ten times
    inside a 1% budget, with a sketch small enough for millions of apps).
    """
    return snapshots.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("ccu", 0.5, accuracy).alias("p50_ccu"),
        F.percentile_approx("ccu", 0.95, accuracy).alias("p95_ccu"),
        F.min("ccu").alias("min_ccu"),
        F.max("ccu").alias("max_ccu"))


def ccu_collection_gaps(snapshots: DataFrame, gap_hours: float = 24.0) -> DataFrame:
    """Stretches longer than ``gap_hours`` without a reading, per app.

    Time is cut into buckets exactly ``gap_hours`` wide. Two readings in one
    bucket are less than ``gap_hours`` apart, so every gap runs from the last
    reading of a non-empty bucket to the first reading of the next non-empty
    one. Only (app, bucket) summaries are windowed: at most one row per
    ``gap_hours`` of history per app, however hot the app.
    """
    width = int(round(gap_hours * _MICROS_PER_HOUR))
    if width <= 0:
        raise ValueError("gap_hours must be positive")
    micros = F.unix_micros("collected_at")
    buckets = snapshots.groupBy(
        "app_id", F.floor(micros / F.lit(width)).alias("bucket")).agg(
        F.min("collected_at").alias("first_at"), F.max("collected_at").alias("last_at"))
    w = Window.partitionBy("app_id").orderBy("bucket")
    pairs = buckets.select(
        "app_id", F.lag("last_at").over(w).alias("gap_start"),
        F.col("first_at").alias("gap_end"))
    span = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    gaps = pairs.filter(F.col("gap_start").isNotNull() & (span > F.lit(width)))
    gaps = gaps.withColumn("gap_hours", span / F.lit(float(_MICROS_PER_HOUR)))
    return gaps.select(
        "app_id", "gap_start", "gap_end", "gap_hours")


def previous_readings(readings: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each distinct reading with the last stored one of its game before it.

    Among stored readings at that time the greatest count is taken. Within a
    UTC day the search runs over the day's readings, before that over one
    summary per game and day, so no task holds all readings of a popular game.
    """
    day = utc_day(F.col("collected_at")).alias("day")
    landed = readings.select("app_id", "collected_at", "ccu").distinct().select("*", day)
    stored = snapshots.join(landed.select("app_id").distinct(), "app_id", "left_semi").select(
        "app_id", "collected_at", "ccu", day, F.struct("collected_at", "ccu").alias("stored"))
    both = landed.withColumn("stored", F.lit(None).cast(stored.schema["stored"].dataType)).unionByName(stored)
    # Most games have few readings a day. Summing up days while files are read would hold nearly
    # all rows of a file in memory, so the rows are dealt out first.
    both = both.repartition("app_id", "day")

    before = Window.partitionBy("app_id", "day").orderBy(F.unix_micros("collected_at")).rangeBetween(
        Window.unboundedPreceding, -1)
    same_day = both.withColumn("same_day", F.max("stored").over(before)).where("stored IS NULL")
    days_before = Window.partitionBy("app_id").orderBy(F.unix_date("day")).rangeBetween(
        Window.unboundedPreceding, -1)
    days = both.groupBy("app_id", "day").agg(F.max("stored").alias("last")).select(
        "app_id", "day", F.max("last").over(days_before).alias("earlier"))

    found = same_day.join(days, ["app_id", "day"]).withColumn(
        "previous", F.coalesce("same_day", "earlier"))
    previous = F.col("previous.ccu")
    return found.select(
        "app_id", "collected_at", "ccu", F.col("previous.collected_at").alias("previous_at"),
        previous.alias("previous_ccu"),
        (F.col("ccu").cast("long") - previous).alias("change"),
        F.when(previous != 0, F.col("ccu") / previous).alias("ratio"))


def exact_median(rows: DataFrame, key: str, value: str, accuracy: int = 10_000) -> DataFrame:
    """Exact median of ``value`` for few keys with very many different values each.

    A quantile sketch tells between which values the middle lies. Only the few
    values between them are sorted; those below are counted.
    """
    margin = 5 / accuracy
    bounds = rows.groupBy(key).agg(F.count(value).alias("all"), F.percentile_approx(
        value, [0.5 - margin, 0.5 + margin], accuracy).alias("bounds"))
    near = rows.join(F.broadcast(bounds), key).where(F.col(value) <= F.col("bounds")[1])
    # All values below the lower bound are counted as one.
    counted = near.groupBy(key, "all", F.when(F.col(value) >= F.col("bounds")[0], F.col(value)).alias(
        value)).agg(F.count(F.lit(1)).alias("copies"))
    upto = F.sum("copies").over(Window.partitionBy(key).orderBy(F.asc_nulls_first(value)))
    ranked = counted.withColumn("upto", upto).withColumn("after", F.col("upto") - F.col("copies"))
    # The two middle ranks are the same one if the number of values is odd.
    middle = [F.max(F.when((F.col("after") < rank) & (F.col("upto") >= rank), F.col(value)))
              for rank in (F.floor((F.col("all") + 1) / 2), F.floor(F.col("all") / 2) + 1)]
    return ranked.groupBy(key).agg(((middle[0] + middle[1]) / 2).alias("median"))


def ccu_outliers(snapshots: DataFrame, factor: float = 3.0, min_players: int = 100) -> DataFrame:
    """Readings far from what their game usually has at that hour of the week (UTC).

    Usual is the game's median, times the median over all games of readings
    relative to their game's median in that hour. A game's readings differ in
    at most as many values as it has had players, so its median is taken from
    counts per value.
    """
    checkpoint_dir(snapshots.sparkSession)
    readings = snapshots.select("app_id", "collected_at", "ccu").distinct()
    hour = F.pmod(F.floor(F.unix_seconds("collected_at") / 3600), F.lit(168)).cast("int")
    levels = readings.groupBy("app_id").agg(F.median("ccu").alias("level"))
    levelled = readings.join(levels, "app_id").withColumn("hour", hour).checkpoint()
    season = exact_median(levelled.where("level > 0").select(
        "hour", (F.col("ccu") / F.col("level")).alias("relative")), "hour", "relative")
    ccu, usual = F.col("ccu"), F.col("usual_ccu")
    direction = F.when(ccu >= factor * usual, "high").when(factor * ccu <= usual, "low")
    return (levelled.join(F.broadcast(season), "hour", "left")
            .withColumn("usual_ccu", F.col("level") * F.coalesce("median", F.lit(0.0)))
            .where((ccu >= min_players) | (usual >= min_players))
            .withColumn("direction", direction).where("direction IS NOT NULL")
            .select("app_id", "collected_at", "ccu", "usual_ccu", "direction"))


def _merge_runs(runs: DataFrame, keys: list[str], gap_hours: float) -> DataFrame:
    """Join consecutive runs that are both low, or both high and close enough in time."""
    by_time = Window.partitionBy(*keys).orderBy("started_at")
    before = F.lag(F.struct("high", "ended_at")).over(by_time)
    pause = F.unix_micros("started_at") - F.unix_micros("before.ended_at")
    goes_on = (F.col("high") == F.col("before.high")) & (
        ~F.col("high") | (pause <= int(gap_hours * _MICROS_PER_HOUR)))
    numbered = runs.withColumn("before", before).withColumn("run", F.count_if(
        ~F.coalesce(goes_on, F.lit(False))).over(by_time))
    return numbered.groupBy(*keys, "run").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.first("high").alias("high"), F.sum("readings").alias("readings"),
        F.max("peak_ccu").alias("peak_ccu"), F.first("usual_ccu").alias("usual_ccu")).drop("run")


def usual_players(snapshots: DataFrame) -> DataFrame:
    """Mean of each game's distinct stored readings."""
    return snapshots.select("app_id", "ccu", "collected_at").distinct().groupBy("app_id").agg(
        F.avg("ccu").alias("usual_ccu"))


def ccu_surges(readings: DataFrame, usual: DataFrame, factor: float = 2.0, min_players: int = 100,
               gap_hours: float = 24.0) -> DataFrame:
    """Runs of readings far above a game's usual players, none more than ``gap_hours`` apart.

    Of several readings of one time the greatest counts. Readings are joined to
    runs within each day, then the runs of all days, which are few even for a
    very popular game.
    """
    single = readings.groupBy("app_id", F.col("collected_at").alias("started_at")).agg(
        F.max("ccu").alias("peak_ccu")).join(usual, "app_id", "left").fillna(0.0, ["usual_ccu"])
    ccu = F.col("peak_ccu")
    each = single.withColumns({
        "ended_at": F.col("started_at"), "readings": F.lit(1), "day": utc_day(F.col("started_at")),
        "high": (ccu >= min_players) & (ccu >= factor * F.col("usual_ccu"))})
    days = _merge_runs(each, ["app_id", "day"], gap_hours)
    return _merge_runs(days, ["app_id"], gap_hours).where("high").select(
        "app_id", "started_at", "ended_at", "readings", "peak_ccu", "usual_ccu")
