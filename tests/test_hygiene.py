"""Hygiene jobs: expected-result SQL, CSV round trips, sanitising and migration."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ludex import schemas
from ludex.operators import hygiene as H
from ludex.plans import hygiene
from ludex.sources import csv
from tests.conftest import assert_same_rows, data_root, duck, rows_of_spark


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", [
    ("profile_numeric", hygiene.profile_numeric, hygiene.PROFILE_NUMERIC_SQL),
    ("sanitize_numbers", hygiene.sanitize_numbers, hygiene.SANITIZE_NUMBERS_SQL),
    ("split_rejects", hygiene.split_rejects, hygiene.SPLIT_REJECTS_SQL),
    ("sanitize_strings", hygiene.sanitize_strings, hygiene.SANITIZE_STRINGS_SQL),
], ids=["profile_numeric", "sanitize_numbers", "split_rejects", "sanitize_strings"])
def test_matches_expected_sql(spark, name, job, sql, scale):
    d = f"{data_root()}/{scale}"
    assert_same_rows(job(spark, d), duck(d), sql, ordered=(name == "profile_numeric"))


def test_profile_bounds_on_made_up_values(spark):
    df = spark.createDataFrame([(2147483647.0,), (-2147483648.0,), (float("nan"),), (None,)],
                               "x double")
    row = H.profile_numeric(df, "t").first()
    assert (row.min_value, row.max_value, row.out_of_range, row.null_count) == \
        (-2147483648.0, 2147483647.0, 1, 1)


def test_sanitize_numbers_on_made_up_values(spark):
    df = spark.createDataFrame([(1e19,), (float("inf"),), (float("nan"),), (1e18,),
                                (-9.3e18,), (None,)], "x double")
    got = [r.x for r in H.sanitize_numbers(df).collect()]
    assert got == [None, None, None, 1e18, None, None]


def test_sanitize_strings_on_made_up_bytes(spark):
    """Made-up text with an invalid byte and an unpaired surrogate."""
    df = spark.createDataFrame([("ab",), ("  Ледяной Путь ",), (None,)], "s string")
    bad = df.union(spark.range(1).select(
        F.concat(F.lit("x"), F.unhex(F.lit("FF")).cast("string"), F.lit("y")).alias("s")))
    bad = bad.union(spark.range(1).select(
        F.concat(F.lit("p"), F.unhex(F.lit("EDA080")).cast("string"), F.lit("q")).alias("s")))
    got = [r.s for r in H.sanitize_strings(bad).collect()]
    assert got == ["ab", "  Ледяной Путь ", None, "xy", "pq"]


def test_restore_integer_columns(spark):
    df = spark.createDataFrame([(1.0, 1.0, None), (None, 2.5, None), (3.0, 1.0, None)],
                               "a double, b double, c double")
    out, converted = H.restore_integer_columns(df)
    assert converted == ["a", "c"]
    assert dict(out.dtypes) == {"a": "bigint", "b": "double", "c": "bigint"}


def test_csv_round_trip_of_base_tables(spark, tmp_path):
    """Every base table read back from CSV with its schema equals the source."""
    from ludex.plans.common import tables
    d = f"{data_root()}/odd"
    out_dir = str(tmp_path / "csv")
    out = hygiene.export_tables_csv(spark, d, out_dir)
    counts = {r.table_name: r.rows_written for r in out.collect()}
    for name, src in zip(schemas.BASE_TABLES, tables(spark, d, *schemas.BASE_TABLES)):
        back = csv.read_csv(spark, f"{out_dir}/{name}", schema=schemas.TABLES[name])
        assert counts[name] == src.count()
        assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0, name


def test_csv_round_trip_values(spark, tmp_path):
    """Made-up rows with quotes, delimiters, line breaks, empty text and arrays."""
    rows = [(1, 'a,"b"\nc', ["x", "y,z"], 1.5), (2, "", [], None), (3, None, None, 1e7)]
    df = spark.createDataFrame(rows, "id bigint, s string, arr array<string>, v double")
    path = str(tmp_path / "out")
    csv.write_csv(df, path)
    back = csv.read_csv(spark, path, schema=df.schema)
    assert sorted(rows_of_spark(back)) == sorted(rows_of_spark(df))


def test_migrate_counts_add_up(spark):
    out = hygiene.migrate_tables(spark, f"{data_root()}/odd").collect()
    assert {r.table_name for r in out} == set(schemas.BASE_TABLES)
    con = duck(f"{data_root()}/odd")
    for r in out:
        n = con.sql(f"SELECT count(*) FROM {r.table_name}").fetchall()[0][0]
        assert r.source_rows == n
        assert r.written_rows + r.rejected_rows <= r.source_rows
        if r.table_name == "game_tags":
            distinct = con.sql("SELECT count(*) FROM (SELECT DISTINCT app_id, tag "
                               "FROM game_tags)").fetchall()[0][0]
            assert r.written_rows == distinct
        else:
            assert r.written_rows + r.rejected_rows == r.source_rows


def test_clean_csv_tables_restores_integers(spark):
    out = {r.table_name: r for r in hygiene.clean_csv_tables(spark, f"{data_root()}/sf0.001").collect()}
    assert set(out) == set(schemas.BASE_TABLES)
    games = spark.read.options(**csv.READ_OPTIONS).option("inferSchema", "true") \
        .csv(out["games"].path)
    assert dict(games.dtypes)["app_id"] in ("int", "bigint")
    assert games.count() == duck(f"{data_root()}/sf0.001").sql(
        "SELECT count(*) FROM games").fetchall()[0][0]


def test_parameterised_query_over_tables(spark):
    from ludex.sources.tables import query_tables
    d = f"{data_root()}/sf0.001"
    got = query_tables(spark, d, "SELECT count(*) AS n FROM games WHERE price_usd >= :p",
                       {"p": 10.0}).first().n
    want = duck(d).sql("SELECT count(*) FROM games WHERE price_usd >= 10").fetchall()[0][0]
    assert got == want


def test_migration_writes_each_accepted_row_once(spark, tmp_path):
    data, target = f"{data_root()}/odd", str(tmp_path / "target")
    first = {r.table_name: r for r in hygiene.migrate_tables(spark, data, target_dir=target).collect()}
    copied = {}
    for name, counts in first.items():
        source = spark.read.parquet(f"{data}/{name}.parquet")
        accepted = H.with_reject_reason(H.sanitize_strings(H.sanitize_numbers(source))).where(
            "outcome = 'accepted'").drop("outcome")
        copied[name] = spark.read.parquet(f"{target}/{name}").select(*source.columns)
        assert counts.source_rows == source.count() and counts.written_rows == copied[name].count()
        assert copied[name].exceptAll(accepted).isEmpty()
        keys = schemas.TABLE_KEYS.get(name)
        missed = accepted.exceptAll(copied[name])
        assert (missed.join(copied[name], list(keys), "left_anti") if keys else missed).isEmpty()
        if keys:
            assert copied[name].groupBy(*keys).count().where("count > 1").isEmpty()
    again = {r.table_name: r.written_rows for r in hygiene.migrate_tables(spark, data, target_dir=target).collect()}
    assert again.pop("ccu_snapshots") == first["ccu_snapshots"].written_rows and not any(again.values())
