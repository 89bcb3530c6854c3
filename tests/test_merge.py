"""Write rules on small made-up tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from ludex.operators import merge

T1, T2 = datetime(2026, 7, 1), datetime(2026, 7, 2)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_latest_and_earliest_break_time_ties_by_body(spark):
    df = spark.createDataFrame([(1, T1, "a", 10), (1, T2, "b", 20), (1, T2, "c", 30),
                                (2, T1, "z", 40), (2, T1, "y", 50)],
                               "app_id bigint, fetched_at timestamp, body string, v int")
    latest = merge.latest_per_key(df, ["app_id"], ["fetched_at", "body"], ["v"])
    earliest = merge.earliest_per_key(df, ["app_id"], ["fetched_at", "body"], ["v"])
    assert {r.app_id: r.v for r in latest.collect()} == {1: 30, 2: 40}
    assert {r.app_id: r.v for r in earliest.collect()} == {1: 10, 2: 50}


def test_upsert_latest_replaces_whole_rows_nulls_included(spark):
    current = spark.createDataFrame([(1, "old", 5.0), (2, "keep", 6.0)],
                                    "app_id bigint, name string, price double")
    batch = spark.createDataFrame([(1, None, 7.0), (3, "new", 8.0)], current.schema)
    out = merge.upsert_latest(current, batch, ["app_id"])
    assert _rows(out) == [(1, None, 7.0), (2, "keep", 6.0), (3, "new", 8.0)]
    assert _rows(merge.upsert_latest(out, batch, ["app_id"])) == _rows(out)


def test_insert_if_absent_never_refreshes(spark):
    current = spark.createDataFrame([(1, 5)], "app_id bigint, v int")
    batch = spark.createDataFrame([(1, 9), (2, 7)], current.schema)
    out = merge.insert_if_absent(current, batch, ["app_id"])
    assert _rows(out) == [(1, 5), (2, 7)]
    assert _rows(merge.insert_if_absent(out, batch, ["app_id"])) == _rows(out)


def test_replace_children_swaps_whole_sets(spark):
    current = spark.createDataFrame([(1, "A"), (1, "B"), (2, "C")], "app_id bigint, tag string")
    new_sets = spark.createDataFrame([(1, "D")], current.schema)
    assert _rows(merge.replace_children(current, new_sets, "app_id")) == [(1, "D"), (2, "C")]


def test_append_rows_keeps_repeats(spark):
    current = spark.createDataFrame([(1, 5, T1)], "app_id bigint, ccu int, collected_at timestamp")
    batch = spark.createDataFrame([(1, 5, T1), (1, 5, T1)], current.schema)
    assert merge.append_rows(current, batch).count() == 3


def test_partial_upsert_null_overwrites_score_columns(spark):
    stored = spark.createDataFrame([(1, "n", 3.0, 2, T1)],
                                   "app_id bigint, name string, opportunity_score double, "
                                   "rank int, collected_at timestamp")
    fresh = spark.createDataFrame([(1, "m", None, 1, T2)], stored.schema)
    as_of = F.lit(T2).cast("timestamp")
    out = merge.upsert_columns(stored, fresh, ["app_id"], ("opportunity_score", "rank"), as_of)
    assert _rows(out) == [(1, "n", None, 1, T2)]
