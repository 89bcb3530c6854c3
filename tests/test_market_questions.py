"""Competitors, market totals and tag values against expected-result SQL and brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ludex.operators import market as M


def test_tag_effects_are_the_exact_minimum(spark):
    rng = np.random.default_rng(5)
    names = [f"tag {i}" for i in range(12)]
    carried = rng.random((300, 12)) < np.linspace(0.02, 0.8, 12)
    revenue = np.exp(rng.normal(2, 1, 300) + carried @ rng.normal(0, 1, 12))
    revenue[:5] = 0
    features = spark.createDataFrame([(i, float(v)) for i, v in enumerate(revenue)],
                                     "app_id long, revenue_per_review double")
    tags = spark.createDataFrame([(i, names[j]) for i, j in np.argwhere(carried).tolist()],
                                 "app_id long, tag string")
    found = {r.tag: r for r in M.tag_effects(features, tags, penalty=2.0).collect()}

    x, y = carried[5:].astype(float), np.log(revenue[5:])
    counting = x.sum(axis=0) >= 10
    x = x[:, counting]
    centred = x - x.mean(axis=0)
    effects = np.linalg.solve(centred.T @ centred + 2 * np.eye(x.shape[1]), centred.T @ (y - y.mean()))
    base = y.mean() - x.mean(axis=0) @ effects
    assert set(found) == {n for n, c in zip(names, counting) if c} and len(found) < 12
    for name, effect, count in zip(np.array(names)[counting], effects, x.sum(axis=0)):
        row = found[name]
        assert row.game_count == count
        assert row.multiplier == pytest.approx(np.exp(effect), rel=1e-6)
        assert row.base_revenue_per_review == pytest.approx(np.exp(base), rel=1e-6)
    assert M.tag_effects(features, tags, min_games=1000).count() == 0


def test_tag_effects_work_out_the_features_once(spark):
    worked_out = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def revenue(app_id):
        worked_out.add(1)
        return app_id + 1.0

    features = spark.range(40).select(F.col("id").alias("app_id"), revenue.asNondeterministic()(
        "id").alias("revenue_per_review"))
    tags = spark.range(0, 40, 2).select(F.col("id").alias("app_id"), F.lit("Indie").alias("tag"))
    assert M.tag_effects(features, tags).count() == 1
    assert worked_out.value == 40
