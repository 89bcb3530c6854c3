"""Mix sources to target weights, in whole documents.

The mix has ``share`` times the words of the input. Sources divide them by
weight, but none gives more than ``most_repeats`` times its own words; what it
cannot give goes to the others by weight.

A source's documents are hashed into blocks and the blocks taken in a random
order: once per whole pass over the source, then as many as the rest of the
target needs. In the one block that would overshoot, documents are taken while
they fit. The blocks are dealt to output shards by a splitting tree: each node
halves its shards and draws from the multivariate hypergeometric distribution
how many blocks of every source go to either half, so that the quotas hold
exactly and every shard is a random sample of the mix. Shards are shuffled
locally. The same seed gives the same mix.

Null texts have no words; a null source is a source like any other, last in
order. Rows that share id and source are drawn together. The planning tables
have one row per source, and one per source and shard.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from ludex.llm.text import text_or_empty
from ludex.session import checkpoint_dir

_WORD = r"[^\x20\x09-\x0D]+"
_KEYS = ("id", "source")


def _same(a: DataFrame, b: DataFrame, keys: tuple[str, ...] = _KEYS) -> Column:
    condition = F.lit(True)
    for key in keys:
        condition = condition & a[key].eqNullSafe(b[key])
    return condition


def _random(*columns: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *columns)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float,
                   most_repeats: float) -> DataFrame:
    """``source, number, docs, source_size, target`` from sized documents."""
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"),
                                         F.count(F.lit(1)).alias("docs"))
    weighted = totals.withColumn("number", F.row_number().over(by_name) - 1).withColumns({
        "weight": F.element_at(F.array(*map(F.lit, map(float, weights))),
                               (F.col("number") % len(weights) + 1).cast("int")),
        "most": most_repeats * F.col("source_size")})
    # Sources reach their limit in this order while the others' part grows.
    fullest_first = Window.orderBy(F.col("most") / F.col("weight"), "number")
    before = fullest_first.rowsBetween(Window.unboundedPreceding, -1)
    left = share * F.sum("source_size").over(everything) - F.coalesce(
        F.sum("most").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(fullest_first.rowsBetween(0, Window.unboundedFollowing))
    levelled = weighted.withColumn("level", left / open_weight)
    is_open = F.col("most") > F.col("weight") * F.col("level")
    level = F.min_by("level", F.when(is_open, F.struct(F.col("most") / F.col("weight"), "number"))
                     ).over(everything)
    return levelled.withColumn("target", F.least("most", F.coalesce(
        F.col("weight") * level, F.col("most")))).select(
        "source", "number", "docs", "source_size", "target")


def deal_blocks(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Split ``number, blocks`` into ``number, shard, blocks`` by the splitting tree."""
    reach = 64

    def halve(node: pd.DataFrame) -> pd.DataFrame:
        node = node.sort_values("number")
        low, high = int(node["low"].iloc[0]), int(node["high"].iloc[0])
        enough = max(1, math.ceil((high - low) / reach))
        waiting, leaves = [(low, high, node["blocks"].to_numpy())], []
        while waiting:
            low, high, blocks = waiting.pop()
            if high - low <= enough:
                leaves.append(pd.DataFrame({"low": low, "high": high, "number": node["number"],
                                            "blocks": blocks}))
                continue
            middle = (low + high) // 2
            part = int(blocks.sum()) * (middle - low) // (high - low)
            draw = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(
                blocks, part, method="marginals")
            waiting += [(low, middle, draw), (middle, high, blocks - draw)]
        return pd.concat(leaves)

    schema = "low long, high long, number long, blocks long"
    nodes = quotas.select(F.lit(0).cast("long").alias("low"), F.lit(shards).cast("long").alias(
        "high"), F.col("number").cast("long"), F.col("blocks").cast("long"))
    widest = shards
    while True:
        nodes = nodes.groupBy("low", "high").applyInPandas(halve, schema)
        widest = math.ceil(widest / reach)
        if widest == 1:
            return nodes.select("number", F.col("low").alias("shard"), "blocks")


def _fill(docs: pd.DataFrame) -> pd.DataFrame:
    """Documents of one block that come nearest to the words still wanted."""
    docs = docs.sort_values(["luck", "id"])
    room, chosen = int(docs["room"].iloc[0]), []
    for size in docs["size"]:
        chosen.append(size <= room)
        room -= size * chosen[-1]
    chosen = np.array(chosen)
    rest = docs["size"].where(~chosen)
    if rest.notna().any() and rest.min() < 2 * room:
        chosen[rest.argmin()] = True
    return docs[chosen]


class Mix:
    """A drawn mix: ``sizes`` and ``targets`` of the input, and the ``draws``.

    ``draws`` has one row per document and time it is taken:
    ``id, source, size, pass, shard``.
    """

    def __init__(self, docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1),
                 share: float = 1.5, most_repeats: float = 2.0, seed: int = 0,
                 block_docs: int = 500, shard_words: int = 5_000_000,
                 id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"):
        checkpoint_dir(docs.sparkSession)
        self.docs, self.seed = docs, seed
        self.columns = {"id": id_col, "source": source_col}
        self.sizes = docs.select(
            F.col(id_col).alias("id"), F.col(source_col).alias("source"),
            F.regexp_count(text_or_empty(text_col), F.lit(_WORD)).cast("long").alias("size")
        ).groupBy("id", "source").agg(F.sum("size").alias("size")).checkpoint()
        self.targets = source_targets(self.sizes, weights, share, most_repeats).checkpoint()
        words = self.targets.agg(F.sum("target")).first()[0] or 0
        self.shards = max(1, math.ceil(words / shard_words))
        self.draws = self._draw(block_docs)

    def _draw(self, block_docs: int) -> DataFrame:
        targets = self.targets.withColumn("blocks", F.ceil(F.col("docs") / block_docs))
        placed = self.sizes.join(
            targets.withColumnRenamed("source", "_source"),
            F.col("source").eqNullSafe(F.col("_source"))).withColumn(
            "block", F.pmod(_random("id", seed=self.seed), F.col("blocks"))).select(
            "id", "source", "size", "number", "block", "target", "source_size")
        order = Window.partitionBy("number").orderBy(_random("block", seed=self.seed + 1), "block")
        passes = F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)))
        wanted = F.col("target") - F.col("passes") * F.col("source_size")
        blocks = (placed.groupBy("number", "block", "target", "source_size")
                  .agg(F.sum("size").alias("words"))
                  .withColumns({"turn": F.row_number().over(order),
                                "until": F.sum("words").over(order),
                                "passes": F.coalesce(passes, F.lit(0))})
                  .withColumn("room", wanted - F.col("until") + F.col("words")))
        # The last, partial pass takes whole blocks while there is room for them.
        last = F.when(F.col("room") > 0, F.array(F.col("passes"))).otherwise(
            F.array().cast("array<bigint>"))
        whole = F.when(F.col("passes") > 0, F.sequence(F.lit(0), F.col("passes") - 1)).otherwise(
            F.array().cast("array<bigint>"))
        taken = blocks.select("number", "block", "turn", "passes", "words", "room",
                              F.explode(F.concat(whole, last)).alias("pass"))
        partial = (F.col("pass") == F.col("passes")) & (F.col("room") < F.col("words"))
        in_turn = Window.partitionBy("number").orderBy("pass", "turn")
        taken = taken.select(
            "number", "block", "pass", F.when(partial, F.floor("room")).alias("room"),
            F.row_number().over(in_turn).alias("place")).checkpoint()
        quotas = deal_blocks(taken.groupBy("number").agg(F.count(F.lit(1)).alias("blocks")),
                             self.shards, self.seed)
        by_shard = Window.partitionBy("number").orderBy("shard")
        places = quotas.where("blocks > 0").withColumn("stop", F.sum("blocks").over(by_shard)).select(
            "number", "shard", F.explode(F.sequence(
                F.col("stop") - F.col("blocks") + 1, F.col("stop"))).alias("place"))
        dealt = taken.join(places, ["number", "place"]).drop("place")
        drawn = placed.drop("target", "source_size").join(dealt, ["number", "block"])
        fields = ["id", "source", "size", "pass", "shard"]
        some = drawn.where("room IS NOT NULL").select(
            *fields, "number", "room", _random("id", seed=self.seed + 2).alias("luck"))
        filled = some.groupBy("number").applyInPandas(_fill, some.schema)
        return drawn.where("room IS NULL").select(fields).unionByName(filled.select(fields))

    def documents(self) -> DataFrame:
        """The mixed rows of the input, one partition per shard, in random order."""
        names = {name: f"_mix_{name}" for name in ("id", "source", "pass", "shard")}
        draws = self.draws.select(*[F.col(a).alias(b) for a, b in names.items()])
        rows = self.docs.join(draws, self.docs[self.columns["id"]].eqNullSafe(F.col("_mix_id"))
                              & self.docs[self.columns["source"]].eqNullSafe(F.col("_mix_source")))
        luck = _random("_mix_id", "_mix_pass", seed=self.seed + 3)
        return rows.repartition(self.shards, "_mix_shard").sortWithinPartitions(
            "_mix_shard", luck).select(*[self.docs[c] for c in self.docs.columns])
