"""Stretches of a text that repeat the same words over and over.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q``
apart are equal) that is at least ``max(6, 4 * q)`` words long and that no
neighbouring word extends. Inside it, a text agrees with itself shifted by
``q`` words on at least ``max(5, 3 * q)`` words in a row, the guaranteed overlap.

So k-grams no longer than that overlap are indexed, and each is paired with its
next occurrence in the same text. A pair is a seed on the diagonal of its lag
and is extended word by word. For every lag a table holds how far the diagonal
is covered; seeds before that point are skipped. The k-grams start at five words
for lags up to five and double for longer lags. As they are never shorter than
the lag, the next occurrence inside a run is exactly one period away, and a
text of n words gives at most n seeds for each of about log(n) sizes.

Words are separated by ASCII white space and compared exactly. A null text and
one without words have no runs. Every row is judged on its own.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import functions as F, types as T

_WORD = re.compile(r"[^\x20\x09-\x0d]+")
_SHORTEST, _REPEATS, _SEED = 6, 4, 5

RUNS = T.ArrayType(T.StructType([
    T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))


def _pair_ids(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One number per distinct pair."""
    pairs = first * (int(second.max()) + 1) + second
    return np.unique(pairs, return_inverse=True)[1]


def _agreement(words: np.ndarray, at: int, lag: int) -> int:
    """How many words from ``at`` on equal those ``lag`` later."""
    begin, step = at, 64
    while begin + lag < len(words):
        ahead = words[begin + lag:begin + lag + step]
        differs = words[begin:begin + len(ahead)] != ahead
        if differs.any():
            return begin - at + int(differs.argmax())
        begin, step = begin + len(ahead), 2 * step
    return begin - at


def find_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, by start and period."""
    if len(words) < _SHORTEST:
        return []
    codes = pd.factorize(np.array(words, object))[0]
    twos = _pair_ids(codes[:-1], codes[1:])
    fours = _pair_ids(twos[:-2], twos[2:])
    grams, size, shorter = _pair_ids(fours[:-1], fours[1:]), _SEED, 0
    runs = []
    while True:
        order = np.argsort(grams, kind="stable")
        lags = np.diff(order)
        again = grams[order[1:]] == grams[order[:-1]]
        if not again.any():
            break
        near = again & (lags > shorter) & (lags <= size)
        seeds = sorted(zip(order[:-1][near].tolist(), lags[near].tolist()))
        covered: dict[int, int] = {}
        for at, lag in seeds:
            if at < covered.get(lag, 0):
                continue
            # The first words of a run are always a seed, so none lies left of this one.
            agreed = _agreement(codes, at, lag)
            covered[lag] = at + agreed
            if agreed + lag >= max(_SHORTEST, _REPEATS * lag):
                runs.append((at, agreed + lag, lag))
        if len(words) < _REPEATS * (size + 1):
            break
        grams, shorter, size = _pair_ids(grams[:-size], grams[size:]), size, 2 * size
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _without_repeats(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return " ".join(word for word, kept in zip(words, keep.tolist()) if kept)


@F.pandas_udf(T.StructType([T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())]))
def collapse_runs(texts: pd.Series) -> pd.DataFrame:
    """The runs of every text, and its words with each run cut to one period.

    A word is left out if any run holds it after the run's first period; the
    others are joined by single spaces.
    """
    rows = []
    for text in texts:
        words = _WORD.findall(text or "")
        runs = find_runs(words)
        rows.append(([dict(zip(("start", "length", "period"), run)) for run in runs],
                     _without_repeats(words, runs)))
    return pd.DataFrame(rows, columns=["runs", "collapsed"])
