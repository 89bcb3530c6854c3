"""Passages of a fixed number of bytes that occur more than once in a corpus.

A suffix array would bring equal beginnings of suffixes together. Here suffixes
are sorted only through their first ``length`` bytes, by radix passes, and only
to find equal groups: once the passes end, suffixes in one group start with the
same ``length`` bytes, which is a passage that repeats. A suffix that is alone
with a digit leaves the sort, so each pass works on fewer of them.

Neighbouring suffixes travel together while no digit tells them apart:

1. The most significant digit is the block of ``length // 4`` bytes with the
   lowest hash among a suffix's first ``length`` bytes. Equal passages choose
   the same block, and neighbouring suffixes mostly share theirs, so one row
   stands for about a hundred suffixes.
2. Rows that share a block are told apart by all bytes that their suffixes cover
   together. Equal ones are repeated throughout.
3. Of the others, different ones sharing a block are cut into runs of ``STEP``
   suffixes at the same distance from it. The next digit is what all suffixes of
   such a run have in common, the last one the few bytes on either side.

Blocks are compared by 64-bit hashes, which only choose what is looked at
further, and passages by 128-bit hashes. Digits that very many rows share are
spread over several tasks.

Texts are UTF-8 bytes. Null, empty and short texts hold no passage. A passage
may repeat inside one text, overlapping itself. Repeated rows count as texts of
their own, so everything in them that is long enough is repeated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F, types as T

from ludex.llm.text import small_batches
from ludex.plans.common import write_frame

#: Suffixes that stay together in the second half of the sort.
STEP = 16
_PLACE = np.uint64(21)  # bits that hold a position inside a piece

_VALUES = np.random.default_rng(400).integers(0, 2**64, (2, 256), np.uint64)
_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=16)
def _powers(which: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of a base and of its inverse."""
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(size, base, np.uint64)])
                 for base in (_BASES[which], pow(_BASES[which], -1, 1 << 64)))


class _Stretches:
    """Hashes of any stretches of some bytes, after one pass over them."""

    def __init__(self, data: np.ndarray, which: int):
        powers, self.inverse = _powers(which, 1 << max(16, len(data).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[which][data] * powers[:len(data)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        inside = (self.sums[stops] - self.sums[starts]) * self.inverse[starts]
        return _mix(inside + (stops - starts).astype(np.uint64))

    def all_of(self, size: int) -> np.ndarray:
        return _mix((self.sums[size:] - self.sums[:-size]) * self.inverse[:len(self.sums) - size])


def _lowest(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` values in a row."""
    span = 1
    while 2 * span <= size:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    rest = size - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _pieces(text: str | None, length: int, piece: int) -> Iterator[tuple[int, np.ndarray]]:
    """Parts of a text that together hold each of its passages once."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    for first in range(0, len(data) - length + 1, piece):
        yield first, data[first:first + piece + length - 1]


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def _shared_blocks(length: int, piece: int) -> Callable:
    """Texts to rows of neighbouring suffixes that choose the same block."""
    size = length // 4

    def rows_of(first: int, data: np.ndarray) -> dict:
        a, b = _Stretches(data, 0), _Stretches(data, 1)
        blocks = a.all_of(size)
        ranked = (blocks >> _PLACE << _PLACE) | np.arange(len(blocks), dtype=np.uint64)
        lowest = _lowest(ranked, length - size + 1)
        block = (lowest & np.uint64((1 << int(_PLACE)) - 1)).astype(np.int64)
        starts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
        stops = np.r_[starts[1:], len(block)]
        covered = stops - 1 + length
        return {
            "start": first + starts, "suffixes": stops - starts, "block": first + block[starts],
            "part": _signed(blocks[block[starts]]),
            "whole_a": _signed(a.hashes(starts, covered)),
            "whole_b": _signed(b.hashes(starts, covered))}

    def shared_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for batch in batches:
            for doc_a, doc_b, text in batch.itertuples(index=False):
                for first, data in _pieces(text, length, piece):
                    yield doc_a, doc_b, rows_of(first, data)

    return _merged(shared_blocks)


def _short_runs(length: int, piece: int) -> Callable:
    """Texts with the open rows of the first half to runs of up to ``STEP`` suffixes."""
    def rows_of(first: int, data: np.ndarray, open_rows: np.ndarray) -> dict:
        start, suffixes, block = open_rows.T
        # How far the block lies behind a suffix's start, in steps: most for the first suffix.
        most, least = (block - start) // STEP, (block - start - suffixes + 1) // STEP
        runs = most - least + 1
        row = np.repeat(np.arange(len(runs)), runs)
        step = most[row] - (np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs))
        begins = np.maximum(start[row], block[row] - step * STEP - STEP + 1) - first
        ends = np.minimum(start[row] + suffixes[row], block[row] - step * STEP + 1) - first
        common = block[row] - step * STEP - first
        after = common + length - STEP + 1
        a, b = (_Stretches(data, which).hashes(common, after) for which in (0, 1))
        raw = data.tobytes()
        return {
            "start": first + begins, "suffixes": ends - begins, "part_a": _signed(a),
            "part_b": _signed(b),
            "before": [raw[x:y] for x, y in zip(begins.tolist(), common.tolist())],
            "after": [raw[x:y] for x, y in zip(after.tolist(), (ends - 1 + length).tolist())]}

    def short_runs(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for batch in batches:
            for doc_a, doc_b, text, found in batch.itertuples(index=False):
                rows = np.array([tuple(r.values()) if isinstance(r, dict) else tuple(r)
                                 for r in found], np.int64)
                for first, data in _pieces(text, length, piece):
                    here = rows[(rows[:, 0] >= first) & (rows[:, 0] < first + piece)]
                    if len(here):
                        yield doc_a, doc_b, rows_of(first, data, here)

    return _merged(short_runs)


def _merged(found_in: Callable, rows: int = 50_000) -> Callable:
    """Put what is found in many short texts into one frame."""
    def frame(found: list[tuple]) -> pd.DataFrame:
        counts = [len(columns["start"]) for _, _, columns in found]
        data = {"doc_a": np.repeat([a for a, _, _ in found], counts),
                "doc_b": np.repeat([b for _, b, _ in found], counts)}
        for name, first in found[0][2].items():
            parts = [columns[name] for _, _, columns in found]
            data[name] = list(chain(*parts)) if isinstance(first, list) else np.concatenate(parts)
        return pd.DataFrame(data)

    def together(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, count = [], 0
        for found in found_in(batches):
            waiting.append(found)
            count += len(found[2]["start"])
            if count >= rows:
                yield frame(waiting)
                waiting, count = [], 0
        if waiting:
            yield frame(waiting)

    return together


def _repeated(rows: DataFrame, digit: list[str], hot: int = 1000, spread: int = 32) -> DataFrame:
    """The rows whose digit occurs at least twice.

    The ``hot`` most frequent digits are spread over ``spread`` tasks each; every
    other digit holds less than one ``hot``-th of the rows.
    """
    counts = rows.groupBy(*digit).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    counts, _ = write_frame(rows.sparkSession, counts, "repeated_digits")
    largest = F.broadcast(counts.orderBy(F.desc("n"), *digit).limit(hot).select(
        *digit, F.lit(True).alias("is_hot")))
    salts = F.when(F.col("is_hot"), F.sequence(F.lit(0), F.lit(spread - 1))).otherwise(F.array(F.lit(0)))
    keys = counts.join(largest, digit, "left").select(*digit, F.explode(salts).alias("salt"))
    salt = F.when(F.col("is_hot"), F.pmod(F.xxhash64("doc_a", "start"), F.lit(spread)).cast("int"))
    salted = rows.join(largest, digit, "left").withColumn("salt", F.coalesce(salt, F.lit(0)))
    # The same plan at every size: a table of digits grows with the corpus.
    return salted.join(keys.hint("merge"), [*digit, "salt"], "left_semi").select(*rows.columns)


_SPAN = ("doc_a", "doc_b", "start", "suffixes")


def _sort_out(rows: DataFrame, part: list[str], whole: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows that are repeated throughout, and different rows that share a part."""
    spark = rows.sparkSession
    alive, _ = write_frame(spark, _repeated(rows, part), "shared_suffixes")
    place = [c for c in rows.columns if c not in part + whole]
    repeated = _repeated(alive, part + whole)
    variants = alive.groupBy(*part, *whole).agg(F.min(F.struct(*place)).alias("at")).select(
        *part, *whole, "at.*")
    return repeated.select(*_SPAN), _repeated(variants, part)


def _single_suffixes(runs: DataFrame) -> DataFrame:
    """Runs to their suffixes, each with all bytes that its run does not have in common."""
    one = runs.withColumn("k", F.explode(F.sequence(F.lit(0), F.col("suffixes") - 1)))
    left = F.octet_length("before") - F.col("k")
    right = STEP - 1 - left
    return one.select(
        "part_a", "part_b", "doc_a", "doc_b", (F.col("start") + F.col("k")).alias("start"),
        F.lit(1).cast("long").alias("suffixes"),
        F.substring("before", (F.col("k") + 1).cast("int"), left.cast("int")).alias("before"),
        F.substring("after", F.lit(1), right.cast("int")).alias("after"))


def _keys(id_col: Column, text: Column) -> list[Column]:
    """What tells texts apart, also if ids are null or stand for several texts."""
    return [F.xxhash64(F.lit(seed), id_col, text).alias(f"doc_{side}") for side, seed in (("a", 1), ("b", 2))]


def repeated_spans(docs: DataFrame, length: int = 400, id_col: str = "doc_id",
                   text_col: str = "text", piece: int = 1 << 20) -> DataFrame:
    """Where passages of ``length`` bytes repeat: ``doc_a, doc_b, start, suffixes``.

    ``suffixes`` passages in a row begin at byte ``start`` of the text with that key.
    Longer texts are hashed ``piece`` bytes at a time.
    """
    if length < 4 * STEP or piece > 1 << int(_PLACE):
        raise ValueError(f"passages need at least {4 * STEP} bytes, pieces at most {1 << int(_PLACE)}")
    spark = docs.sparkSession
    small_batches(spark)
    texts = docs.select(*_keys(docs[id_col], docs[text_col]), docs[text_col].alias("text"))
    keys = "doc_a long, doc_b long, start long, suffixes long, "
    rows = texts.where(F.octet_length("text") >= length).mapInPandas(
        _shared_blocks(length, piece), keys + "block long, part long, whole_a long, whole_b long")
    repeated, open_rows = _sort_out(rows, ["part"], ["whole_a", "whole_b"])

    by_text = open_rows.groupBy("doc_a", "doc_b").agg(
        F.collect_list(F.struct("start", "suffixes", "block")).alias("found"))
    runs = texts.join(by_text.hint("merge"), ["doc_a", "doc_b"]).mapInPandas(
        _short_runs(length, piece), keys + "part_a long, part_b long, before binary, after binary")
    runs, _ = write_frame(spark, runs, "suffix_runs")
    again, open_runs = _sort_out(runs, ["part_a", "part_b"], ["before", "after"])
    single = _repeated(_single_suffixes(open_runs), ["part_a", "part_b", "before", "after"])
    return repeated.unionByName(again).unionByName(single.select(*_SPAN))


def _cut(length: int) -> Callable:
    @F.pandas_udf(T.StructType([
        T.StructField("spans", T.ArrayType(T.ArrayType(T.LongType()))),
        T.StructField("kept", T.BinaryType())]))
    def cut(texts: pd.Series, starts: pd.Series, suffixes: pd.Series) -> pd.DataFrame:
        rows = []
        for text, begin, count in zip(texts, starts, suffixes):
            raw = (text or "").encode("utf-8", "replace")
            if begin is None or not len(begin):
                rows.append(([], raw))
                continue
            order = np.argsort(begin, kind="stable")
            begin, end = begin[order], (begin + count + length - 1)[order]
            furthest = np.maximum.accumulate(end)
            opens = np.r_[True, begin[1:] > furthest[:-1]]
            spans = np.column_stack([begin[opens], furthest[np.r_[opens[1:], True]]]).tolist()
            edges = [0, *(x for span in spans for x in span), len(raw)]
            rows.append((spans, b"".join(raw[x:y] for x, y in zip(edges[::2], edges[1::2]))))
        return pd.DataFrame(rows, columns=["spans", "kept"])

    return cut


def cut_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id",
                text_col: str = "text", piece: int = 1 << 20) -> DataFrame:
    """``docs`` with the bytes of repeated passages taken out.

    Adds ``repeats``, a struct of ``spans`` (first byte and the byte after the last
    of every stretch taken out) and ``kept``, the other bytes. Every occurrence of
    a passage goes, the first one too.
    """
    spans = repeated_spans(docs, length, id_col, text_col, piece).groupBy("doc_a", "doc_b").agg(
        F.collect_list(F.struct("start", "suffixes")).alias("found"))
    a, b = _keys(docs[id_col], docs[text_col])
    joined = docs.join(spans.hint("merge"), (a == spans["doc_a"]) & (b == spans["doc_b"]), "left")
    return joined.select(*[docs[c] for c in docs.columns], _cut(length)(
        docs[text_col], spans["found"]["start"], spans["found"]["suffixes"]).alias("repeats"))
