"""Write rules that turn the current table and a batch into the next table.

Winners per key are chosen with ``max``/``min`` over a struct whose first
fields are the ordering (time, then body text as the tie-break). That is a
plain aggregate: it combines map-side, so a key with a huge number of
responses never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

_WINNER = "_winner"


def pick_per_key(df: DataFrame, keys, order_cols, payload_cols,
                 latest: bool = True) -> DataFrame:
    """One row per key: the row with the greatest (or least) ``order_cols``.

    Returns ``keys`` plus ``payload_cols`` (and the order columns).
    """
    keys = list(keys)
    fields = list(dict.fromkeys([*order_cols, *payload_cols]))
    fields = [c for c in fields if c not in keys]
    agg = F.max if latest else F.min
    winners = df.groupBy(*keys).agg(agg(F.struct(*fields)).alias(_WINNER))
    return winners.select(*keys, *[F.col(f"{_WINNER}.{c}").alias(c) for c in fields])


def latest_per_key(df, keys, order_cols, payload_cols):
    return pick_per_key(df, keys, order_cols, payload_cols, latest=True)


def earliest_per_key(df, keys, order_cols, payload_cols):
    return pick_per_key(df, keys, order_cols, payload_cols, latest=False)


def upsert_latest(current: DataFrame, winners: DataFrame, keys) -> DataFrame:
    """Last write wins on every column: winners replace rows with their key."""
    keys = list(keys)
    kept = current.join(winners.select(*keys), keys, "left_anti")
    return kept.unionByName(winners.select(*current.columns))


def insert_if_absent(current: DataFrame, candidates: DataFrame, keys) -> DataFrame:
    """First write wins: candidates whose key is not yet stored are added."""
    keys = list(keys)
    new = candidates.join(current.select(*keys), keys, "left_anti")
    return current.unionByName(new.select(*current.columns))


def replace_children(current: DataFrame, new_sets: DataFrame, key: str) -> DataFrame:
    """Replace the whole child set of each parent present in ``new_sets``."""
    parents = new_sets.select(key).distinct()
    kept = current.join(parents, key, "left_anti")
    return kept.unionByName(new_sets.select(*current.columns))


def append_rows(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Append-only tables: every batch row is added, nothing deduplicated."""
    return current.unionByName(batch.select(*current.columns))


def upsert_columns(current: DataFrame, batch: DataFrame, keys, update_cols,
                   as_of: Column, time_col: str = "collected_at") -> DataFrame:
    """Partial upsert.

    New keys are inserted whole; for known keys only ``update_cols`` take the
    batch values (a NULL overwrites) and ``time_col`` becomes ``as_of``; keys
    absent from the batch stay as they are.
    """
    keys = list(keys)
    cur = current.withColumn("_in_current", F.lit(True))
    new = batch.select(*[F.col(c).alias(c if c in keys else f"_new_{c}")
                         for c in current.columns]).withColumn("_in_batch", F.lit(True))
    joined = cur.join(new, keys, "full_outer")
    in_cur = F.coalesce(F.col("_in_current"), F.lit(False))
    in_new = F.coalesce(F.col("_in_batch"), F.lit(False))
    out = []
    for c in current.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in update_cols:
            out.append(F.when(in_new, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        elif c == time_col:
            out.append(F.when(in_new & in_cur, as_of)
                       .when(in_new, F.col(f"_new_{c}"))
                       .otherwise(F.col(c)).cast("timestamp").alias(c))
        else:
            out.append(F.when(in_cur, F.col(c)).otherwise(F.col(f"_new_{c}")).alias(c))
    return joined.select(*out)
