"""Shared fixtures: one local Spark session and DuckDB views over the tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ("games", "game_financials", "game_reviews", "game_tags", "game_metadata",
          "ccu_snapshots", "opportunity_scores", "api_responses")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").appName("ludex-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ludex-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if isinstance(v, float) else v)
                 for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, con, sql: str, ordered: bool = False, key_cols=None):
    """The Spark result equals the SQL result as a multiset (or a sequence)."""
    cols, expected = rows_of_duck(con, sql)
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    actual = rows_of_spark(spark_df)
    assert len(actual) == len(expected), (len(actual), len(expected))
    if key_cols:
        idx = [cols.index(c) for c in key_cols]
        kf = lambda r: tuple(_key([r[i] for i in idx]))
        actual, expected = sorted(actual, key=kf), sorted(expected, key=kf)
    elif not ordered:
        actual = sorted(actual, key=lambda r: _key(r))
        expected = sorted(expected, key=lambda r: _key(r))
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        for c, x, y in zip(cols, a, e):
            assert _close(x, y), (c, a, e)
