"""Display text for money, percentages, scores and owner counts.

``format_number`` rounds half to even on the exact double value; its comma
separators are removed except where the display keeps them (owners).
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def plain_number(x: Column, decimals: int) -> Column:
    """``x`` with ``decimals`` decimals and no thousands separators."""
    return F.regexp_replace(F.format_number(x, decimals), ",", "")


def price_text(x: Column) -> Column:
    """'$9.99'."""
    return F.concat(F.lit("$"), plain_number(x, 2))


def percent_text(x: Column) -> Column:
    """'91.2%'."""
    return F.concat(plain_number(x, 1), F.lit("%"))


def score_text(x: Column) -> Column:
    """'84.2'."""
    return plain_number(x, 1)


def owners_text(x: Column) -> Column:
    """'1,234,567'."""
    return F.format_number(x, 0)


def revenue_text(x: Column) -> Column:
    """'$1.25M' from a million up, '$70K' from a thousand up, else '$950'."""
    return (
        F.when(x >= F.lit(1_000_000.0),
               F.concat(F.lit("$"), plain_number(x / F.lit(1_000_000.0), 2), F.lit("M")))
        .when(x >= F.lit(1_000.0),
              F.concat(F.lit("$"), plain_number(x / F.lit(1_000.0), 0), F.lit("K")))
        .when(x.isNotNull(), F.concat(F.lit("$"), plain_number(x, 0)))
    )
