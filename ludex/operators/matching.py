"""Names that differ by a few characters.

Two names match when their edit distance is at most a fifth of the longer one,
``d``. If one is cut into ``d + 1`` segments, at least one segment is untouched
by ``d`` edits and stands in the other name, shifted by no more than the edits
before it allow. Names are joined on such segments, per pair of lengths, and
only then compared, so no pair within the distance is missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ludex.operators import normalize
from ludex.operators.ingest import match_metadata_by_name, name_form

#: Characters of the longer name for each edit that is allowed.
LETTERS_PER_EDIT = 5


def _segments(names: DataFrame, cut: bool) -> DataFrame:
    """Each ``form`` with its segments (``cut``), or with the places where they may stand."""
    size, edits = F.length("form"), LETTERS_PER_EDIT
    mine, other = ("cut_length", "found_length") if cut else ("found_length", "cut_length")
    lengths = F.sequence(size - F.floor(size / edits), F.floor(size * edits / (edits - 1)))
    rows = names.select("form", size.cast("long").alias(mine), F.explode(lengths).alias(other))
    rows = rows.withColumn("d", F.floor(F.greatest(mine, other) / edits))
    rows = rows.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("d"))).alias("part"))
    begin, end = (F.floor((F.col("part") + k) * F.col("cut_length") / (F.col("d") + 1)) for k in (0, 1))
    rows = rows.withColumns({"begin": begin, "size": end - begin})
    if not cut:
        shift, longer = F.col("shift"), F.col("found_length") - F.col("cut_length")
        rows = rows.select("*", F.explode(F.sequence(-F.col("d"), F.col("d"))).alias("shift")).where(
            F.abs(shift) + F.abs(longer - shift) <= F.col("d")).withColumn("begin", F.col("begin") + shift)
        rows = rows.where((F.col("begin") >= 0) & (F.col("begin") + F.col("size") <= F.col("found_length")))
    text = F.substring("form", (F.col("begin") + 1).cast("int"), F.col("size").cast("int"))
    return rows.select("form", F.xxhash64("cut_length", "found_length", "part", text).alias("segment"))


def near_names(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct pairs of near ``form`` values: ``left_form, right_form, distance``."""
    a = _segments(left.select("form").distinct(), cut=False).withColumnRenamed("form", "left_form")
    b = _segments(right.select("form").distinct(), cut=True).withColumnRenamed("form", "right_form")
    # Frequent words bring many names together, so they are compared where they meet, and only
    # the few near ones travel on. The distance is -1 if it is above the allowed one. Segments
    # are far larger than the names they come from, so no side is sent to all tasks.
    distance = F.expr("levenshtein(left_form, right_form, cast(greatest(length(left_form), "
                      f"length(right_form)) div {LETTERS_PER_EDIT} as int))")
    return a.join(b.hint("merge"), "segment").select(
        "left_form", "right_form", distance.alias("distance")).where("distance >= 0").distinct()


def fuzzy_metadata_match(games: DataFrame, responses: DataFrame) -> DataFrame:
    """External records for games without one of the same name, for a person to confirm.

    A record seen under several names counts with the nearest one, ties by text.
    """
    def form(name: str):
        return F.regexp_replace(name_form(F.col(name)), " +", " ")

    named = games.where("name IS NOT NULL").join(
        match_metadata_by_name(games, responses).select("app_id"), "app_id", "left_anti").select(
        "app_id", "name", form("name").alias("left_form")).distinct()
    records = normalize.metadata_records(responses).distinct().withColumn("form", form("record_name"))
    # Records are chosen once for each form, before the games that bear it multiply them.
    best = (near_names(named.withColumnRenamed("left_form", "form"), records)
            .join(records.withColumnRenamed("form", "right_form"), "right_form")
            .groupBy("left_form", "external_id")
            .agg(F.min(F.struct("distance", "record_name")).alias("best")))
    return named.join(best, "left_form").select(
        "app_id", "external_id", "name", "best.record_name", "best.distance")
