"""Guards for numeric values another store cannot hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

INT32_MIN, INT32_MAX = -2147483648, 2147483647
# 2**63: the smallest double magnitude beyond the 64-bit integer range.
TWO_POW_63 = 9.223372036854775808e18

INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FRACTIONAL_TYPES = (T.FloatType, T.DoubleType)


def numeric_columns(df: DataFrame) -> list[str]:
    """Integer and floating-point columns, in column order."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, INTEGRAL_TYPES + FRACTIONAL_TYPES)]


def finite(c: Column) -> Column:
    """True for a non-NULL value that is neither NaN nor infinite."""
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def fits_int64(c: Column, fractional: bool) -> Column:
    """True when a non-NULL value fits a 64-bit integer column (finite too)."""
    if not fractional:
        return F.lit(True)
    return finite(c) & (F.abs(c) < F.lit(TWO_POW_63))


def fits_int32(c: Column) -> Column:
    return c.between(F.lit(INT32_MIN), F.lit(INT32_MAX))
