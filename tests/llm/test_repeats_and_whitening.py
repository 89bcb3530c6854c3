"""Periodic runs, repeated passages and whitening against brute force.

All texts and vectors here are made up for the tests.
"""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ludex.llm import periodic_runs, queries, repeated_passages, whitening


# ---- periodic runs -----------------------------------------------------------

def _runs(words):
    """Every stretch with a smallest period, found by trying all periods at all places."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            stop = at
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop - at + period
            shorter = any(all(words[i] == words[i + p] for i in range(at, at + length - p))
                          for p in range(1, period))
            if length >= max(6, 4 * period) and not shorter:
                found.append((at, length, period))
            at = stop + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    rng = random.Random(11)
    texts = [[], ["a"], ["a"] * 5, ["a"] * 6, ["a"] * 500, list("ab") * 4, list("ab") * 3 + ["a"]]
    for _ in range(400):
        words = rng.choices("abc"[:rng.randint(2, 3)], k=rng.randint(0, 40))
        for _ in range(rng.randint(0, 3)):
            unit = rng.choices("abcd", k=rng.choice([1, 2, 3, 5, 6, 11, 23]))
            words += (unit * 6)[:rng.randint(3 * len(unit), 6 * len(unit))]
        texts.append(words)
    assert sum(bool(_runs(words)) for words in texts) > 200
    for words in texts:
        assert periodic_runs.find_runs(words) == _runs(words), words


def test_collapsed_texts(spark):
    rows = [(1, "x a b a b\na b a  b y"), (2, None), (3, " \t"), (4, "é " * 9), (5, "a b c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.f for r in docs.select(
        "doc_id", periodic_runs.collapse_runs("text").alias("f")).collect()}
    assert {i: f.collapsed for i, f in found.items()} == {1: "x a b y", 2: "", 3: "", 4: "é", 5: "a b c"}
    assert [tuple(r) for r in found[1].runs] == [(1, 8, 2)] and found[5].runs == []
    report = {r.doc_id: tuple(r)[1:6] for r in queries.periodic_texts(docs).collect()}
    assert report[1] == (1, 1, 8, 2, 4000) and report[2] == (0, None, None, None, None)
    assert queries.periodic_texts(docs.limit(0)).count() == 0


# ---- repeated passages ---------------------------------------------------------

def _kept(texts, length):
    raw = [(text or "").encode() for text in texts]
    seen = {}
    for text in raw:
        for i in range(len(text) - length + 1):
            seen[text[i:i + length]] = seen.get(text[i:i + length], 0) + 1
    left = []
    for text in raw:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        spans = [[m.start(), m.end()] for m in re.finditer(b"\1+", bytes(gone))]
        left.append((spans, bytes(c for c, g in zip(text, gone) if not g)))
    return left


@pytest.mark.parametrize("length, piece", [(64, 1 << 20), (100, 500)])
def test_repeated_passages_equal_brute_force(spark, length, piece):
    rng = random.Random(length)

    def noise(n):
        return "".join(rng.choices("abcdefgh é", k=n))

    passages = [noise(n) for n in (length - 1, length, length + 1, 3 * length, 900)]
    texts = [None, "", "short", "x" * 300, "ab" * 150, noise(700)] + [noise(90) + passages[4]] * 2
    for i in range(40):
        parts = [noise(rng.randint(0, 200))]
        for passage in rng.sample(passages, rng.randint(0, 3)):
            cut = rng.randint(0, len(passage) // 3)
            parts += [passage[cut:], noise(rng.randint(0, 60))]
        texts.append("".join(parts))
    rows = [(i if i else None, text, "own") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows + [(7, texts[7], "own")], "doc_id long, text string, doc_a string")
    found = repeated_passages.cut_repeats(docs, length, piece=piece)
    assert found.columns == ["doc_id", "text", "doc_a", "repeats"]
    expected = _kept(texts + [texts[7]], length)
    got = sorted((r.doc_id or 0, r.repeats.spans, bytes(r.repeats.kept)) for r in found.collect())
    ids = list(range(len(texts))) + [7]
    assert got == sorted((i, *e) for i, e in zip(ids, expected))
    assert repeated_passages.cut_repeats(docs.limit(0), length).count() == 0


def test_frequent_digits_keep_all_rows(spark):
    rows = spark.range(3000).select(
        F.col("id").alias("doc_a"), F.lit(0).alias("start"),
        F.when(F.col("id") < 2000, 0).when(F.col("id") < 2002, 1).otherwise(F.col("id")).alias("digit"))
    found = repeated_passages._repeated(rows, ["digit"], hot=1, spread=4)
    assert found.groupBy("digit").count().orderBy("digit").collect() == [(0, 2000), (1, 2)]


# ---- whitening -------------------------------------------------------------------

def test_whitening_equals_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 16)
    monkeypatch.setattr(whitening, "GROUP_BLOCKS", 2)
    rng = np.random.default_rng(13)
    good = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 5).tolist()
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    rows = [(i % 250, v, "own") for i, v in enumerate(good + odd)]
    table = spark.createDataFrame(rows, "vec_id long, v array<double>, index string")
    found, fit = whitening.whiten(table, "v", components=4)
    assert found.columns == ["vec_id", "v", "index", "whitened"] and fit.n == 300
    data = np.array(good)
    variances = np.linalg.eigvalsh(np.cov(data.T, bias=True))[::-1]
    assert fit.variances == pytest.approx(variances)
    got = found.collect()
    assert sorted(r.v for r in got) == sorted(good)
    ours = np.array([r.whitened for r in got])
    assert np.cov(ours.T, bias=True) == pytest.approx(np.eye(4), abs=1e-9)
    centred = np.array([r.v for r in got]) - data.mean(0)
    assert ours == pytest.approx(centred @ fit.directions[:, :4] / np.sqrt(variances[:4]))
    assert whitening.identity_error(found, 4) < 1e-9


def test_whitening_without_variance_or_rows(spark):
    table = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(5)], "vec_id long, v array<double>")
    for rows, n in ((table, 5), (table.limit(0), 0)):
        found, fit = whitening.whiten(rows, "v")
        assert found.count() == 0 and fit.n == n
    line = spark.createDataFrame([(i, [float(i), 2.0 * i]) for i in range(5)], "vec_id long, v array<double>")
    assert {len(r.whitened) for r in whitening.whiten(line, "v")[0].collect()} == {1}
