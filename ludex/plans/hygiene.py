"""Table hygiene jobs: profile, sanitise, quarantine, export, migrate."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from ludex import fs, schemas, session
from ludex.operators import hygiene as H
from ludex.plans.common import tables
from ludex.sources import csv, jdbc
from ludex.sources.tables import conform

PROFILED_TABLES = ("games", "game_financials", "game_reviews", "game_metadata",
                   "ccu_snapshots", "opportunity_scores")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def profile_numeric(spark: SparkSession, data_dir: str, table_names=PROFILED_TABLES) -> DataFrame:
    """Min, max, out-of-int32-range and NULL counts of every numeric column."""
    if isinstance(table_names, str):
        table_names = (table_names,)
    frames = [H.profile_numeric(t, name)
              for name, t in zip(table_names, tables(spark, data_dir, *table_names))]
    return _union(frames)


def sanitize_numbers(spark: SparkSession, data_dir: str,
                     table_name: str = "opportunity_scores") -> DataFrame:
    """The table with NaN, infinite and beyond-64-bit numbers set to NULL."""
    return H.sanitize_numbers(tables(spark, data_dir, table_name)[0])


def sanitize_strings(spark: SparkSession, data_dir: str, table_name: str = "games") -> DataFrame:
    """The table with text that cannot be encoded as UTF-8 removed."""
    return H.sanitize_strings(tables(spark, data_dir, table_name)[0])


def split_rejects(spark: SparkSession, data_dir: str, table_names=schemas.BASE_TABLES,
                  quarantine_dir: str | None = None) -> DataFrame:
    """Count accepted and rejected rows per base table; quarantine the rejects."""
    target = quarantine_dir or session.new_run_dir(spark, "quarantine")
    counts = []
    for name, df in zip(table_names, tables(spark, data_dir, *table_names)):
        flagged = H.with_reject_reason(df)
        (flagged.filter(F.col("outcome") != F.lit("accepted"))
         .withColumnRenamed("outcome", "reason").write.parquet(f"{target}/{name}"))
        counts.append(flagged.groupBy("outcome").agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table_name"), "outcome", "rows"))
    return _union(counts)


def export_tables_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      table_names=schemas.BASE_TABLES) -> DataFrame:
    """Write each base table as CSV with a header; count the rows written."""
    target = out_dir or session.new_run_dir(spark, "csv_export")
    rows = []
    for name, df in zip(table_names, tables(spark, data_dir, *table_names)):
        csv.write_csv(df, f"{target}/{name}")
        rows.append((name, df.count()))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")


def clean_csv_tables(spark: SparkSession, data_dir: str, csv_dir: str | None = None,
                     table_names=schemas.BASE_TABLES) -> DataFrame:
    """Read exported CSVs with inferred types (missing files skipped), turn
    whole-valued float columns back into integers, and rewrite them."""
    source = csv_dir
    if source is None:
        source = session.new_run_dir(spark, "csv_export")
        export_tables_csv(spark, data_dir, source, table_names)
    target = session.new_run_dir(spark, "csv_clean")
    rows = []
    for name, df in csv.read_csv_tables(spark, source, table_names).items():
        fixed, converted = H.restore_integer_columns(df)
        fixed.write.options(**csv.WRITE_OPTIONS).csv(f"{target}/{name}")
        rows.append((name, ",".join(converted), f"{target}/{name}"))
    return spark.createDataFrame(rows, "table_name string, integer_columns string, path string")


_KEYED = {n: list(k) for n, k in schemas.TABLE_KEYS.items()}


def migrate_tables(spark: SparkSession, data_dir: str, table_names=schemas.BASE_TABLES,
                   target_dir: str | None = None, jdbc_url: str | None = None,
                   jdbc_properties: dict | None = None) -> DataFrame:
    """Copy the base tables to a target store, skipping keys it already holds.

    Empty tables are skipped; the rest are profiled, sanitised and split;
    rejected rows go to a quarantine with their reason. The target is a set
    of Parquet tables below ``target_dir``, or a database when ``jdbc_url``
    is given (its tables must exist).
    """
    run = session.new_run_dir(spark, "migration")
    target = target_dir or f"{run}/target"
    rows = []
    for name, df in zip(table_names, tables(spark, data_dir, *table_names)):
        if df.isEmpty():
            rows.append((name, 0, 0, 0, True))
            continue
        H.profile_numeric(df, name).write.parquet(f"{run}/profile/{name}")
        flagged = H.with_reject_reason(H.sanitize_strings(H.sanitize_numbers(df)))
        accepted = F.col("outcome") == F.lit("accepted")
        # Counts are taken while rows are written, so no table is read or kept for them.
        seen, added = Observation(), Observation()
        (flagged.observe(seen, F.count(F.lit(1)).alias("rows"), F.count_if(~accepted).alias("rejected"))
         .filter(~accepted).withColumnRenamed("outcome", "reason")
         .write.parquet(f"{run}/quarantine/{name}"))
        if jdbc_url:
            existing = jdbc.read_jdbc_table(spark, jdbc_url, name, jdbc_properties)
        else:
            existing = _target_table(spark, target, name)
        new, keys = flagged.filter(accepted).drop("outcome"), _KEYED.get(name)
        if keys:
            new = new.dropDuplicates(keys).join(existing.select(*keys), keys, "left_anti")
        new = conform(new, name).observe(added, F.count(F.lit(1)).alias("rows"))
        if jdbc_url:
            jdbc.write_jdbc_table(new, jdbc_url, name, jdbc_properties)
        else:
            new.write.mode("append").parquet(f"{target}/{name}")
        rows.append((name, seen.get["rows"], added.get["rows"], seen.get["rejected"], False))
    return spark.createDataFrame(
        rows, "table_name string, source_rows bigint, written_rows bigint, "
              "rejected_rows bigint, skipped boolean")


def _target_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    """The target's current table; an empty copy when it does not exist yet."""
    path = f"{target}/{name}"
    if fs.path_exists(spark, path):
        return conform(spark.read.parquet(path), name)
    empty = spark.createDataFrame([], schemas.TABLES[name])
    empty.write.parquet(path)
    return conform(spark.read.parquet(path), name)


# ---- expected-result SQL (DuckDB) over the stored tables -------------------------

_NUMERIC = {
    "games": ("app_id", "price_usd", "metacritic_score"),
    "game_financials": ("app_id", "owners_min", "owners_max", "average_playtime",
                        "median_playtime", "peak_ccu"),
    "game_reviews": ("app_id", "total_reviews", "positive_reviews", "negative_reviews",
                     "positive_pct"),
    "game_metadata": ("app_id", "external_id"),
    "ccu_snapshots": ("app_id", "ccu"),
    "opportunity_scores": ("app_id", "price_usd", "owners_min", "total_reviews",
                           "positive_pct", "revenue_estimate", "revenue_per_review",
                           "ccu_to_owners_ratio", "complexity_score", "opportunity_score",
                           "rank"),
}


def _profile_one(table: str, col: str, pos: int) -> str:
    x = f"{col}::DOUBLE"
    valid = f"{col} IS NOT NULL AND NOT isnan({x})"
    return (f"SELECT {pos} AS pos, '{table}' AS table_name, '{col}' AS column_name, "
            f"min({x}) FILTER (WHERE {valid}) AS min_value, "
            f"max({x}) FILTER (WHERE {valid}) AS max_value, "
            f"count(*) FILTER (WHERE {valid} AND ({x} > 2147483647 OR {x} < -2147483647)) "
            f"AS out_of_range, count(*) FILTER (WHERE {col} IS NULL) AS null_count "
            f"FROM {table}")


PROFILE_NUMERIC_SQL = "SELECT table_name, column_name, min_value, max_value, out_of_range, " \
    "null_count FROM (" + " UNION ALL ".join(
        _profile_one(t, c, i * 100 + j) for i, t in enumerate(PROFILED_TABLES)
        for j, c in enumerate(_NUMERIC[t])) + ") p ORDER BY pos"


def _clean_double(c: str) -> str:
    return (f"CASE WHEN isnan({c}) OR isinf({c}) OR abs({c}) >= 9223372036854775808.0 "
            f"THEN NULL ELSE {c} END AS {c}")


SANITIZE_NUMBERS_SQL = f"""
SELECT app_id, name, release_date, is_indie, is_free, {_clean_double('price_usd')},
  owners_min, total_reviews, {_clean_double('positive_pct')},
  {_clean_double('revenue_estimate')}, {_clean_double('revenue_per_review')},
  {_clean_double('ccu_to_owners_ratio')}, {_clean_double('complexity_score')},
  {_clean_double('opportunity_score')}, rank, collected_at
FROM opportunity_scores
"""

_INT32 = {"app_id", "metacritic_score", "average_playtime", "median_playtime", "peak_ccu",
          "total_reviews", "positive_reviews", "negative_reviews", "ccu", "external_id"}
_DOUBLES = {"price_usd", "positive_pct"}


def _outcome(table: str) -> str:
    cols = [c for c in _NUMERIC.get(table, ("app_id",)) if c != "app_id"]
    if table == "game_tags":
        cols = []
    bad = ["(app_id NOT BETWEEN -2147483648 AND 2147483647)"]
    for c in cols:
        if c in _INT32:
            bad.append(f"({c} IS NOT NULL AND {c} NOT BETWEEN -2147483648 AND 2147483647)")
        elif c in _DOUBLES:
            bad.append(f"({c} IS NOT NULL AND (isnan({c}) OR isinf({c})))")
    return (f"SELECT '{table}' AS table_name, CASE WHEN app_id IS NULL THEN 'null_key' "
            f"WHEN {' OR '.join(bad)} THEN 'out_of_range' ELSE 'accepted' END AS outcome "
            f"FROM {table}")


SPLIT_REJECTS_SQL = "SELECT table_name, outcome, count(*) AS rows FROM (" + " UNION ALL ".join(
    _outcome(t) for t in schemas.BASE_TABLES) + ") o GROUP BY table_name, outcome"

# Stored text is valid UTF-8, so sanitising must leave every value as it is.
SANITIZE_STRINGS_SQL = """
SELECT app_id, name, release_date, is_indie, is_free, price_usd, metacritic_score,
       short_description, collected_at
FROM games
"""
