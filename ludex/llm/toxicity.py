"""Toxicity with a classifier chain.

Label columns are predicted one after the other by sparse linear models over
the words of a text. Each model also sees the probabilities of the categories
before it. While training, those come from models that have not seen the
document (out-of-fold), so that later models learn from probabilities as
uncertain as the ones they meet later.

The models are fitted on about ``most_docs`` different labelled texts, chosen by
a hash of the text; copies with equal labels count once, so that none outweighs
the rest. Every document is then scored on its whole text, by the ``most_words``
words whose labels differ most from the average among those of at least
``least_docs`` of the learned texts; rarer words say too little to be learned.
Documents with a null text, or a null label in any category, are left out of the
training. A null or empty text has no words and gets what the models make of
that. Without labelled documents every probability is 0.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F, types as T

from ludex.session import checkpoint_dir

_WORD = re.compile(r"[^\W\d_]+")


def _word_ids(texts: pd.Series, vocabulary: dict[str, int]) -> list[list[int]]:
    return [sorted({vocabulary[w] for w in set(_WORD.findall((text or "").lower()))
                    if w in vocabulary}) for text in texts]


class _Words:
    """Documents as sets of word ids, with the few dense columns of the chain."""

    def __init__(self, ids: list[list[int]], size: int, earlier: np.ndarray):
        self.size, self.earlier = size, earlier
        self.doc = np.repeat(np.arange(len(ids)), [len(x) for x in ids])
        self.word = np.array([i for x in ids for i in x], np.int64)

    def times(self, weights: np.ndarray) -> np.ndarray:
        words, dense, bias = np.split(weights, [self.size, len(weights) - 1])
        return (np.bincount(self.doc, words[self.word], len(self.earlier))
                + self.earlier @ dense + bias)

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        return np.concatenate([np.bincount(self.word, errors[self.doc], self.size),
                               self.earlier.T @ errors, [errors.sum()]])


def _probability(scores: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(scores, -30, 30)))


def _fit(docs: _Words, labels: np.ndarray, penalty: float, steps: int) -> np.ndarray:
    """Logistic regression with an L1 penalty, by accelerated proximal gradient steps."""
    n = max(1, len(labels))
    share = np.bincount(docs.word, minlength=docs.size) / n
    # Rare words get the same say as frequent ones; the bias is never penalised.
    scale = np.concatenate([1 / np.sqrt(np.maximum(share * (1 - share), 1 / n)),
                            np.ones(docs.earlier.shape[1] + 1)])
    shrink = np.full(len(scale), penalty)
    shrink[-1] = 0
    direction = np.ones(len(scale)) / np.sqrt(len(scale))
    for _ in range(12):
        direction = scale * docs.gradient(docs.times(scale * direction))
        steepest = np.linalg.norm(direction)
        direction /= max(steepest, 1e-12)
    step = 3.5 * n / max(steepest, 1e-12)
    weights = ahead = np.zeros(len(scale))
    pace = 1.0
    for _ in range(steps):
        errors = _probability(docs.times(scale * ahead)) - labels
        moved = ahead - step * scale * docs.gradient(errors) / n
        moved = np.sign(moved) * np.maximum(np.abs(moved) - step * shrink, 0)
        following = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = moved + (pace - 1) / following * (moved - weights)
        weights, pace = moved, following
    return scale * weights


class ToxicityChain:
    """Linear models of the categories, in chain order."""

    def __init__(self, categories: tuple[str, ...], text_col: str = "text"):
        self.categories, self.text_col = categories, text_col
        self.vocabulary: dict[str, int] = {}
        self.models: list[np.ndarray] = []

    def fit(self, docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
            most_docs: int = 30_000, folds: int = 3, most_words: int = 2_000,
            least_docs: int = 5, penalty: float = 0.001, steps: int = 150) -> ToxicityChain:
        """Learn from the ``docs`` whose id has a row of 0/1 categories in ``labels``."""
        chosen = self._labelled_texts(docs, labels, id_col, most_docs)
        key = F.pmod("text_hash", F.lit(1 << 20))
        words = F.explode(F.array_distinct(F.split(F.lower("text"), r"\P{L}+")))
        vocabulary = self.vocabulary = self._telling_words(
            chosen.select(words.alias("word"), *self.categories), most_words, least_docs)

        @F.pandas_udf(T.ArrayType(T.IntegerType()))
        def word_ids(texts: pd.Series) -> pd.Series:
            return pd.Series(_word_ids(texts, vocabulary), dtype=object)

        rows = chosen.select(word_ids("text").alias("ids"), (key % folds).alias("fold"),
                             *self.categories).collect()
        ids, fold = [r["ids"] for r in rows], np.array([r["fold"] for r in rows])
        earlier = np.zeros((len(rows), 0))
        self.models = []
        for place, category in enumerate(self.categories):
            truth = np.array([r[category] for r in rows], float)

            def train(chosen: np.ndarray) -> np.ndarray:
                subset = _Words([ids[i] for i in chosen], len(vocabulary), earlier[chosen])
                return _fit(subset, truth[chosen], penalty, steps)

            self.models.append(train(np.arange(len(rows))))
            if place + 1 < len(self.categories):
                everyone = _Words(ids, len(vocabulary), earlier)
                unseen = np.zeros(len(rows))
                for k in range(folds):
                    others = _probability(everyone.times(train(np.flatnonzero(fold != k))))
                    unseen[fold == k] = others[fold == k]
                earlier = np.column_stack([earlier, unseen])
        if not rows:
            self.models = [np.r_[m[:-1], -30.0] for m in self.models]
        return self

    def _labelled_texts(self, docs: DataFrame, labels: DataFrame, id_col: str,
                        most_docs: int) -> DataFrame:
        """About ``most_docs`` different texts with their labels.

        They are chosen among hashes, and only the chosen texts leave their place.
        """
        checkpoint_dir(docs.sparkSession)
        text = F.col(self.text_col)
        hashes = docs.where(text.isNotNull()).select(
            F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"))
        known = labels.select(F.col(id_col).alias("id"), *self.categories).na.drop()
        labelled = hashes.join(known.hint("merge"), "id").select("id", "text_hash", *self.categories)
        texts = labelled.agg(F.approx_count_distinct("text_hash")).first()[0]
        share = int(min(1.0, most_docs / max(1, texts)) * (1 << 20))
        once = ["text_hash", *self.categories]
        chosen = labelled.where(F.pmod("text_hash", F.lit(1 << 20)) < share).groupBy(*once).agg(
            F.min("id").alias("id")).checkpoint()
        here = (F.col(id_col) == F.col("id")) & (F.xxhash64(text) == F.col("text_hash"))
        return docs.select(F.col(id_col), text).join(F.broadcast(chosen), here).select(
            text.alias("text"), *once).dropDuplicates(once).checkpoint()

    def _telling_words(self, words: DataFrame, most: int, least_docs: int) -> dict[str, int]:
        """The words whose documents differ most from the rest in any category."""
        rates = words.agg(*[F.avg(c).alias(c) for c in self.categories]).first()
        counts = words.groupBy("word").agg(
            F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in self.categories])
        surprise = [F.abs(F.col(c) - F.col("n") * rate) / F.sqrt(F.col("n") * rate * (1 - rate))
                    for c, rate in rates.asDict().items() if rate and rate < 1]
        told = counts.where(F.col("n") >= least_docs).orderBy(
            F.desc(F.greatest(F.lit(0.0), F.lit(0.0), *surprise)), "word").limit(most)
        return {r["word"]: i for i, r in enumerate(told.collect())}

    def probabilities(self) -> Callable[[str], Column]:
        """A column function from text to a struct with a probability per category."""
        vocabulary, models, categories = self.vocabulary, self.models, self.categories

        @F.pandas_udf(T.StructType([T.StructField(c, T.DoubleType()) for c in categories]))
        def score(texts: pd.Series) -> pd.DataFrame:
            ids, earlier = _word_ids(texts, vocabulary), np.zeros((len(texts), 0))
            for model in models:
                scores = _Words(ids, len(vocabulary), earlier).times(model)
                earlier = np.column_stack([earlier, _probability(scores)])
            return pd.DataFrame(earlier, columns=list(categories))

        return score
