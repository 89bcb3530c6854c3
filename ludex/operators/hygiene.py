"""Table hygiene before copying to another store: profile, sanitise, split."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from ludex.functions import numeric as N

# Columns the target store holds as 32-bit integers; owners stay 64-bit.
INT32_TARGET_COLUMNS = (
    "app_id", "metacritic_score", "average_playtime", "median_playtime", "peak_ccu",
    "total_reviews", "positive_reviews", "negative_reviews", "ccu", "external_id",
    "rank",
)


def profile_numeric(df: DataFrame, table_name: str) -> DataFrame:
    """Per numeric column: min, max (as double), values outside +-2147483647
    (so -2147483648 counts), and NULLs. One aggregate pass for all columns."""
    cols = N.numeric_columns(df)
    spark = df.sparkSession
    schema = ("table_name string, column_name string, min_value double, "
              "max_value double, out_of_range bigint, null_count bigint")
    if not cols:
        return spark.createDataFrame([], schema)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        valid = x.isNotNull() & ~F.isnan(x)
        aggs += [
            F.min(F.when(valid, x)).alias(f"mn{i}"),
            F.max(F.when(valid, x)).alias(f"mx{i}"),
            F.count_if(valid & ((x > F.lit(2147483647.0)) | (x < F.lit(-2147483647.0)))).alias(f"oor{i}"),
            F.count_if(F.col(c).isNull()).alias(f"nul{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(
        F.lit(i).alias("pos"), F.lit(c).alias("column_name"),
        F.col(f"mn{i}").alias("min_value"), F.col(f"mx{i}").alias("max_value"),
        F.col(f"oor{i}").alias("out_of_range"), F.col(f"nul{i}").alias("null_count"))
        for i, c in enumerate(cols)])
    long = wide.select(F.inline(rows))
    return long.orderBy("pos").select(
        F.lit(table_name).alias("table_name"), "column_name", "min_value",
        "max_value", "out_of_range", "null_count")


def sanitize_numbers(df: DataFrame) -> DataFrame:
    """NaN, infinities and magnitudes beyond the 64-bit range become NULL."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, N.FRACTIONAL_TYPES):
            out.append(F.when(N.fits_int64(c, True), c).alias(f.name))
        elif isinstance(f.dataType, T.LongType):
            # The one 64-bit integer whose magnitude has no positive counterpart.
            out.append(F.when(c != F.lit(-(1 << 63)), c).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)


#: Stands for replacement characters that were in a text from the start.
_KEPT_MARK = "\ufdd0\ufdd1"


def clean_text(c):
    """Drop invalid UTF-8 sequences; valid characters stay, in order."""
    marked = F.make_valid_utf8(F.replace(c, F.lit("\ufffd"), F.lit(_KEPT_MARK)))
    repaired = F.replace(F.replace(marked, F.lit("\ufffd"), F.lit("")),
                         F.lit(_KEPT_MARK), F.lit("\ufffd"))
    return F.when(F.is_valid_utf8(c), c).otherwise(repaired)


def sanitize_strings(df: DataFrame) -> DataFrame:
    """Remove whatever cannot be encoded as UTF-8 from every text column."""
    return df.select(*[
        clean_text(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields])


def reject_reason(df: DataFrame, key: str = "app_id") -> F.Column:
    """'null_key', 'out_of_range' or 'accepted' for each row."""
    bad = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in INT32_TARGET_COLUMNS and isinstance(f.dataType, N.INTEGRAL_TYPES):
            bad.append(c.isNotNull() & ~N.fits_int32(c))
        elif isinstance(f.dataType, N.FRACTIONAL_TYPES):
            bad.append(c.isNotNull() & ~N.finite(c))
    out_of_range = reduce(lambda a, b: a | b, bad, F.lit(False))
    return (F.when(F.col(key).isNull(), F.lit("null_key"))
            .when(out_of_range, F.lit("out_of_range"))
            .otherwise(F.lit("accepted")))


def with_reject_reason(df: DataFrame, key: str = "app_id") -> DataFrame:
    return df.withColumn("outcome", reject_reason(df, key))


def restore_integer_columns(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Floating columns whose non-NULL values are all whole become ``long``.

    One aggregate row decides every cast; an all-NULL column qualifies.
    """
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, N.FRACTIONAL_TYPES)]
    if not cols:
        return df, []
    checks = []
    for i, c in enumerate(cols):
        x = F.col(c)
        whole = x.isNull() | (N.fits_int64(x, True) & (x == F.floor(x)))
        checks.append(F.coalesce(F.bool_and(whole), F.lit(True)).alias(f"w{i}"))
    row = df.agg(*checks).first()
    convert = [c for i, c in enumerate(cols) if row[f"w{i}"]]
    out = df.select(*[F.col(f.name).cast("long").alias(f.name) if f.name in convert
                      else F.col(f.name) for f in df.schema.fields])
    return out, convert
