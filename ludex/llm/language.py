"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1, drawn from its code point. A
letter n-gram binds its letters' vectors by multiplication, each permuted by
its place; a text bundles its n-grams by addition, and a language bundles its
texts. A text gets the language with the highest cosine. Case is folded and
whatever lies between words counts as one separator.

Null, empty and letterless texts are ``und`` with score 0, as is everything if
there was nothing to learn from. Texts of any length are read whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T

UNKNOWN = "und"

_CODE_POINTS = 0x110000
_BITS = 21
#: N-grams bound at a time, so that varied texts take no more memory.
_GRAMS_AT_ONCE = 2048
#: Sums of unit vectors are kept as whole numbers of this part, so that the
#: order in which texts are added never shows.
_UNIT = 1 << 16


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(_CODE_POINTS)), bool, _CODE_POINTS)


@lru_cache(maxsize=4096)
def _letter_vector(letter: int, size: int) -> np.ndarray:
    return np.random.default_rng(letter).integers(0, 2, size, np.int8) * 2 - 1


def _letter_vectors(letters: np.ndarray, size: int) -> np.ndarray:
    return np.stack([_letter_vector(int(c), size) for c in letters])


def ngram_counts(text: str | None, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct letter n-grams of ``text`` as packed code points, and their counts."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    points = np.where(_is_letter()[points], points, 0).astype(np.int64)
    if not points.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    points = np.concatenate([[0], points, [0]])
    points = points[(points > 0) | (np.roll(points, 1) > 0)]
    points = np.concatenate([[0], points, np.zeros(n, np.int64)])[:max(n, len(points) + 1)]
    grams = np.zeros(len(points) - n + 1, np.int64)
    for k in range(n):
        grams = grams << _BITS | points[k:len(points) - n + 1 + k]
    return np.unique(grams, return_counts=True)


def _bound(grams: np.ndarray, size: int, n: int) -> np.ndarray:
    """The vector of every n-gram: its letters' vectors, permuted by place and multiplied."""
    letters = [grams >> _BITS * (n - 1 - k) & (1 << _BITS) - 1 for k in range(n)]
    alphabet, place = np.unique(np.stack(letters), return_inverse=True)
    vectors = _letter_vectors(alphabet, size)
    bound = np.ones((len(grams), size), np.int8)
    for k, of_place in enumerate(place.reshape(n, -1)):
        bound *= np.roll(vectors, n - 1 - k, axis=1)[of_place]
    return bound.astype(np.float32)


def profiles(texts: Iterable[str | None], size: int, n: int) -> np.ndarray:
    """One unit vector per text; all zeros for texts without letters."""
    counted = [ngram_counts(text, n) for text in texts]
    grams, where = np.unique(np.concatenate([g for g, _ in counted]), return_inverse=True)
    if not len(grams):
        return np.zeros((len(counted), size), np.float32)
    counts = np.zeros((len(counted), len(grams)), np.float32)
    text_of = np.repeat(np.arange(len(counted)), [len(g) for g, _ in counted])
    counts[text_of, where] = np.concatenate([c for _, c in counted])
    bundled = np.zeros((len(counted), size), np.float32)
    for start in range(0, len(grams), _GRAMS_AT_ONCE):
        some = slice(start, start + _GRAMS_AT_ONCE)
        bundled += counts[:, some] @ _bound(grams[some], size, n)
    return bundled / np.maximum(np.linalg.norm(bundled, axis=1, keepdims=True), 1e-9)


def learn(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
          size: int = 1024, n: int = 3, most_docs: int = 20_000) -> dict[str, list[float]]:
    """A unit vector per language of the labelled ``docs``.

    Learns from about ``most_docs`` different texts per language, chosen by a
    hash of the text, and from all texts of languages that have fewer.
    """
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "lang IS NOT NULL AND text IS NOT NULL")
    shares = labelled.groupBy("lang").agg(
        (most_docs / F.approx_count_distinct(F.xxhash64("text"))).alias("share"))
    chosen = labelled.join(F.broadcast(shares), "lang").where(
        F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.col("share") * (1 << 20)).select("text", "lang")

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for some in _slices(batch):
                units = np.rint(profiles(some["text"], size, n) * _UNIT).astype(np.int64)
                for lang, rows in some.reset_index(drop=True).groupby("lang").groups.items():
                    sums[lang] = sums.get(lang, 0) + units[rows].sum(axis=0)
        if sums:
            yield pd.DataFrame({"lang": list(sums), "bundle": [v.tolist() for v in sums.values()]})

    totals = (chosen.mapInPandas(bundle, "lang string, bundle array<bigint>")
              .select("lang", F.posexplode("bundle").alias("place", "value"))
              .groupBy("lang", "place").agg(F.sum("value").alias("value"))
              .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "value")))
                                   .getField("value").alias("bundle")))
    learned = {row["lang"]: np.array(row["bundle"], float) for row in totals.collect()}
    return {lang: (v / np.linalg.norm(v)).tolist() for lang, v in sorted(learned.items()) if v.any()}


def _slices(frame: pd.DataFrame | pd.Series, rows: int = 256) -> Iterator:
    """Pieces small enough for one dense matrix of n-gram counts."""
    return (frame.iloc[i:i + rows] for i in range(0, len(frame), rows))


def identifier(prototypes: dict[str, list[float]], size: int = 1024, n: int = 3) -> Callable:
    """A column function from text to ``struct<lang_pred, score>``."""
    names = np.array([*prototypes, UNKNOWN], dtype=object)
    matrix = np.array([*prototypes.values(), [0.0] * size], np.float32).T

    @F.pandas_udf(T.StructType([T.StructField("lang_pred", T.StringType()),
                                T.StructField("score", T.DoubleType())]))
    def identify(texts: pd.Series) -> pd.DataFrame:
        found = []
        for some in _slices(texts):
            units = profiles(some, size, n)
            cosines = units @ matrix
            cosines[units.any(axis=1), -1] = -2.0 if len(names) > 1 else 0.0
            best = cosines.argmax(axis=1)
            best[~units.any(axis=1)] = len(names) - 1
            score = np.clip(cosines[np.arange(len(best)), best], 0, 1)
            found.append(pd.DataFrame({"lang_pred": names[best], "score": score.astype(float)}))
        return pd.concat(found) if found else pd.DataFrame({"lang_pred": [], "score": []})

    return identify
