"""Column expressions and patterns shared by the text operators."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import batched

from pyspark.sql import Column, SparkSession, functions as F

#: ASCII white space: everything else belongs to a word.
SPACES = " \t\n\v\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"

#: White space as Unicode defines it, as the inside of a character class.
UNICODE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A word with the white space before it. White space after other characters
#: always starts a new piece in byte-level tokenizers, so these stretches can
#: be encoded one by one.
SPACED_WORD = f"[{UNICODE_SPACE}]*[^{UNICODE_SPACE}]+|[{UNICODE_SPACE}]+"


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand Python at most ``rows`` documents at a time in this session.

    Spark's default of 10,000 suits short rows; with whole documents a batch and
    what Python makes of it would fill a worker's memory. A smaller setting stays.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= rows:
        spark.conf.set(key, rows)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """The words of ``text``, an empty array if it has none."""
    bare = F.btrim(text, F.lit(SPACES))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(
        F.split(bare, SPACE_RUN))


def values_of_words(texts: Iterable[str | None], known: dict, learn: Callable[[list[str]], Iterable],
                    limit: int, at_once: int = 500) -> Iterator[Iterator]:
    """For each text the values of its spaced words, in order.

    ``learn`` gives the values of words that ``known`` lacks, many at a time.
    ``known`` starts afresh when it would outgrow ``limit`` words.
    """
    split = re.compile(SPACED_WORD).findall
    for some in batched(texts, at_once):
        found = [split(text or "") for text in some]
        words_here = set().union(*found)
        new = list(words_here.difference(known))
        if new and len(known) + len(new) > limit:
            known.clear()
            new = list(words_here)
        known.update(zip(new, learn(new)))
        for each in found:
            yield map(known.__getitem__, each)
