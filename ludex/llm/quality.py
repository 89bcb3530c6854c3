"""Quality rules whose cutoffs follow the corpus.

Every document is measured once. Documents that fail the fixed base rules are
out. For the rest, a mergeable quantile sketch per language and source
describes each measure, and a document stays if all of its measures lie below
its group's cutoff: the median, plus the measure's margin, plus ``fence`` times
the distance between the quartiles. Where the quartiles coincide, as for symbols
that most texts lack, the distance from the median to a higher quantile takes
their place. Groups under ``least_rows`` documents use the merged sketches of
their language, and languages under that the merged sketches of all.

Symbols are counted per word that holds a letter or digit, so that symbols
standing alone between words do not dilute their own share.

A null text has no words and fails the base rules; null languages and sources
form groups of their own. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ludex.llm.text import SPACES, let, text_or_empty, words
from ludex.session import checkpoint_dir

#: Measures and how far above the median a text may lie where all others agree.
#: A group's own spread is added to that.
MARGINS = {"symbols_per_word": 0.1, "mark_share": 0.15, "capital_share": 0.4,
           "repeated_line_share": 0.3, "word_length": 6.0}

#: Shows the spread where the quartiles coincide. What lies above it may all be
#: spoiled without widening the fence.
_UPPER = 0.85

_WINDOW = 5


def _repeated_words(tokens: Column) -> Column:
    """Words inside five-word windows that occur more than once."""
    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(
            windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return let(ordered, lambda w: let(F.array_sort(F.filter(
            F.transform(w, lambda x, i: F.when(
                (x["hash"] == F.get(w, i - 1)["hash"]) | (x["hash"] == F.get(w, i + 1)["hash"]),
                x["at"])), lambda at: at.isNotNull())), _union_length))

    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - _WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(
            *[F.get(hashes, i + k) for k in range(_WINDOW)]))

    return F.when(F.size(tokens) > _WINDOW, let(
        let(F.transform(tokens, lambda w: F.xxhash64(w)), windows),
        lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0))
        .otherwise(covered(w)))).otherwise(F.lit(0))


def _union_length(starts: Column) -> Column:
    """How many positions windows at the ascending ``starts`` cover together."""
    first = F.struct(F.lit(0).alias("total"), F.lit(-_WINDOW).alias("last"))
    return F.aggregate(starts, first, lambda acc, at: F.struct(
        (acc["total"] + F.least(F.lit(_WINDOW), at - acc["last"])).alias("total"),
        at.alias("last")), lambda acc: acc["total"])


def measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Counts and shares of every document's whole text."""
    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.col(part) / F.nullif(F.col(whole), F.lit(0)), F.lit(0.0))

    def removed(pattern: str) -> Column:
        return F.length(F.regexp_replace("text", pattern, "")).cast("long")

    def counts(tokens: Column) -> Column:
        spoken = F.filter(tokens, lambda w: w.rlike(r"[\p{L}\p{N}]"))
        return F.struct(F.size(tokens).cast("long").alias("n_words"),
                        F.size(spoken).cast("long").alias("n_spoken_words"),
                        _repeated_words(tokens).cast("long").alias("n_repeat_words"))

    lines = F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    line_counts = let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return (docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"),
                        F.col(source_col).alias("source"), text_or_empty(text_col).alias("text"))
            .select("id", "lang", "source",
                    let(words(F.col("text")), counts).alias("w"), line_counts.alias("l"),
                    removed(r"[\x20\x09-\x0D]+").alias("word_chars"),
                    removed(r"[^#*$%&|<>]+").alias("n_symbols"),
                    removed(r"[\p{L}\p{N}\x20\x09-\x0D]+").alias("n_marks"),
                    removed(r"\P{Lu}+").alias("n_capitals"))
            .select("id", "lang", "source", "w.*", "l.*", "word_chars", "n_symbols",
                    "n_marks", "n_capitals")
            .withColumns({"symbols_per_word": F.col("n_symbols") / F.greatest("n_spoken_words", F.lit(1)),
                          "mark_share": share("n_marks", "word_chars"),
                          "capital_share": share("n_capitals", "word_chars"),
                          "repeated_line_share": share("n_dup_lines", "n_lines"),
                          "word_length": share("word_chars", "n_words")}))


def base_failed() -> Column:
    """Too few words, or too many of them in repeated passages."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def cutoffs(measured: DataFrame, fence: float, least_rows: int) -> DataFrame:
    """Upper limits per language and source, from sketches merged upwards."""
    names = list(MARGINS)
    leaf = measured.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in names])

    def merged(*keys: str) -> DataFrame:
        return leaf.groupBy(*keys).agg(
            F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in names])

    def as_level(level: DataFrame, name: str) -> DataFrame:
        return level.select(*[c for c in ("lang",) if c in level.columns],
                            F.struct("n", *names).alias(name))

    by_lang, whole = as_level(merged("lang"), "by_lang"), as_level(merged(), "whole")
    mine = F.struct("n", *names)
    enough = F.when(F.col("n") >= least_rows, mine).when(
        F.col("by_lang.n") >= least_rows, F.col("by_lang")).otherwise(F.col("whole"))
    levels = (leaf.alias("leaf").join(by_lang.withColumnRenamed("lang", "_lang"),
                                      F.col("lang").eqNullSafe(F.col("_lang")))
              .join(F.broadcast(whole)).select("lang", "source", enough.alias("s")))

    def limit(m: str) -> Column:
        low, mid, high, upper = (F.kll_sketch_get_quantile_double(F.col(f"s.{m}"), F.lit(q))
                                 for q in (0.25, 0.5, 0.75, _UPPER))
        spread = F.when(high > low, high - low).otherwise(upper - mid)
        return mid + F.lit(MARGINS[m]) + fence * spread

    return levels.select("lang", "source", *[limit(m).alias(f"max_{m}") for m in names])


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          lang_col: str = "lang", source_col: str = "source",
          fence: float = 3.0, least_rows: int = 200) -> DataFrame:
    """Every document's measures, its group's cutoffs and the verdict ``kept``."""
    checkpoint_dir(docs.sparkSession)
    # Both the sketches and the filter need the measures; texts are read once.
    measured = measures(docs, id_col, text_col, lang_col, source_col).withColumn(
        "base_failed", base_failed()).checkpoint()
    limits = cutoffs(measured.where(~F.col("base_failed")), fence, least_rows)
    limits = limits.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    below = F.lit(True)
    for m in MARGINS:
        below = below & (F.col(m) <= F.col(f"max_{m}"))
    return (measured.join(limits, F.col("lang").eqNullSafe(F.col("_lang"))
                          & F.col("source").eqNullSafe(F.col("_source")), "left")
            .drop("_lang", "_source")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(below, F.lit(False)))
            .withColumnRenamed("id", id_col))
