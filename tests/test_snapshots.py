"""Player-count history queries against expected-result SQL and brute force."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import pytest

from ludex.operators import snapshots as P
from ludex.plans import snapshots as S
from tests.conftest import assert_same_rows, data_root, duck

CASES = [
    ("dedupe_snapshots", S.dedupe_snapshots, S.DEDUPE_SNAPSHOTS_SQL,
     ["app_id", "ccu", "collected_at"]),
    ("ccu_daily_stats", S.ccu_daily_stats, S.CCU_DAILY_STATS_SQL, ["app_id", "day"]),
    ("ccu_retention", S.ccu_retention, S.CCU_RETENTION_SQL, ["app_id"]),
    ("ccu_collection_gaps", S.ccu_collection_gaps, S.CCU_COLLECTION_GAPS_SQL,
     ["app_id", "gap_start"]),
    ("ccu_jumps", S.ccu_jumps, S.CCU_JUMPS_SQL, ["app_id", "collected_at", "ccu"]),
    ("ccu_outliers", S.ccu_outliers, S.CCU_OUTLIERS_SQL, ["app_id", "collected_at", "ccu"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, name, job, sql, key, scale):
    d = f"{data_root()}/{scale}"
    assert_same_rows(job(spark, d), duck(d), sql, key_cols=key)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_percentiles_within_rank_error(spark, scale):
    """Approximate quantiles stay within 1% of n in rank of the exact order."""
    d = f"{data_root()}/{scale}"
    pdf = duck(d).sql("SELECT app_id, ccu FROM ccu_snapshots").df()
    groups = {k: sorted(v) for k, v in pdf.groupby("app_id")["ccu"]}
    out = S.ccu_percentiles_approx(spark, d).collect()
    assert len(out) == len(groups)
    for r in out:
        vals = groups[r.app_id]
        n = len(vals)
        assert r.readings == n and r.min_ccu == vals[0] and r.max_ccu == vals[-1]
        for q, v in ((0.5, r.p50_ccu), (0.95, r.p95_ccu)):
            target = math.ceil(q * n)
            below = sum(1 for x in vals if x < v)
            upto = sum(1 for x in vals if x <= v)
            assert v in vals
            assert below <= target + 0.01 * n and upto >= target - 0.01 * n


def test_gaps_brute_force_on_made_up_readings(spark):
    """Made-up readings with repeats, late rows and a bucket-edge gap."""
    t0 = datetime(2026, 1, 1)
    times = [0, 1, 30, 30, 31, 55.5, 79.6, 200, 2, 224]
    rows = [(7, 1, t0 + timedelta(hours=h)) for h in times] + [(8, 3, t0)]
    df = spark.createDataFrame(rows, "app_id bigint, ccu int, collected_at timestamp")
    got = sorted((r.app_id, r.gap_start, r.gap_end) for r in
                 P.ccu_collection_gaps(df, 24.0).collect())
    distinct = sorted(set(t0 + timedelta(hours=h) for h in times))
    want = sorted((7, a, b) for a, b in zip(distinct, distinct[1:])
                  if (b - a) > timedelta(hours=24))
    assert got == want


def test_snapshot_reports_brute_force_with_a_hot_title(spark):
    """Made-up readings: one title holds a third of the rows, with exact
    repeats and rows written out of time order."""
    import random
    from collections import defaultdict
    rnd = random.Random(3)
    t0 = datetime(2026, 1, 1)
    rows = []
    for i in range(6000):
        app = 1 if i % 3 == 0 else rnd.randint(2, 40)
        ts = t0 + timedelta(seconds=rnd.choice([rnd.randint(0, 90 * 86400),
                                                 rnd.randint(0, 9) * 86400 * 3]))
        rows.append((app, rnd.randint(0, 50), ts))
    rows += rnd.sample(rows, 500)
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "app_id bigint, ccu int, collected_at timestamp")

    distinct = sorted(set(rows))
    times = defaultdict(set)
    for a, c, t in distinct:
        times[a].add(t)
    want_gaps = sorted((a, x, y) for a, ts in times.items()
                       for x, y in zip(sorted(ts), sorted(ts)[1:])
                       if (y - x) > timedelta(hours=24))
    got_gaps = sorted((r.app_id, r.gap_start, r.gap_end)
                      for r in P.ccu_collection_gaps(df, 24.0).collect())
    assert got_gaps == want_gaps

    by_app = defaultdict(list)
    for a, c, t in distinct:
        by_app[a].append((c, t))
    for r in P.ccu_retention(df).collect():
        readings = by_app[r.app_id]
        peak = max(c for c, _ in readings)
        latest = max(t for _, t in readings)
        latest_ccu = max(c for c, t in readings if t == latest)
        assert (r.readings, r.peak_ccu, r.latest_at, r.latest_ccu) == \
            (len(readings), peak, latest, latest_ccu)
        assert r.peak_at == min(t for c, t in readings if c == peak)

    per_day = defaultdict(list)
    for a, c, t in distinct:
        per_day[(a, t.date())].append(c)
    got_days = {(r.app_id, r.day): (r.readings, r.min_ccu, r.max_ccu)
                for r in P.ccu_daily_stats(df).collect()}
    assert got_days == {k: (len(v), min(v), max(v)) for k, v in per_day.items()}


def test_exact_median_of_many_values(spark):
    """Keys with many, few, equal and single values, of even and odd number."""
    import random
    import statistics
    rnd = random.Random(1)
    values = {1: [rnd.random() for _ in range(30_000)], 2: [rnd.randint(0, 3) / 2 for _ in range(9_999)],
              3: [1.0, 4.0], 4: [7.0], 5: [2.0] * 10 + [3.0] * 10}
    rows = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k int, v double")
    # A coarse sketch leaves many values out of the sorted part.
    for accuracy in (100, 10_000):
        found = {r.k: r["median"] for r in P.exact_median(rows, "k", "v", accuracy).collect()}
        assert found == {k: statistics.median(vs) for k, vs in values.items()}


def test_previous_readings_are_dealt_out_before_they_are_summed_up(spark):
    readings = spark.createDataFrame([(1, 5, datetime(2024, 1, 2))], "app_id long, ccu int, collected_at timestamp")
    found = P.previous_readings(readings, readings)
    plan = found._jdf.queryExecution().executedPlan().toString()
    days = plan[plan.index("partial_max(stored"):]
    assert days.index("REPARTITION_BY_COL") < days.index("Union")
