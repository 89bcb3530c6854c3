"""Web pages as WARC records, and an audit that finds damage between replicas.

Records are laid out in archives one after the other. For the audit each
record is hashed, the hashes of an ordered range of offsets are hashed
together, and so on up a tree with a fixed number of children per node, to one
root per archive. Two replicas with equal roots are equal. Where roots differ
only the branches that differ are followed, down to the damaged records.

Null urls and pages count as empty. Records of one id share a position and are
compared as a sorted list. Without records there are no trees and no findings.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from ludex.session import checkpoint_dir


def warc_records(pages: DataFrame, pages_per_archive: int = 5_000, id_col: str = "page_id",
                 url_col: str = "url", body_col: str = "html") -> DataFrame:
    """One WARC record per page: ``archive, record_id, record``."""
    archives = max(1, math.ceil(pages.count() / pages_per_archive))
    body = F.coalesce(F.col(body_col), F.lit(""))
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: "),
        F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), r"[\r\n]+", ""),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")),
        F.lit(">\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    return pages.select(F.pmod(F.xxhash64(id_col, url_col), F.lit(archives)).alias("archive"),
                        F.col(id_col).alias("record_id"),
                        F.concat(head, body, F.lit("\r\n\r\n")).cast("binary").alias("record"))


def record_hashes(records: DataFrame) -> DataFrame:
    """The hash of every record and where it lies: ``archive, record_id, position, length, hash``."""
    in_order = Window.partitionBy("archive").orderBy("record_id", "hash").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    hashed = records.select("archive", "record_id", F.octet_length("record").cast("long").alias(
        "length"), F.sha2("record", 256).alias("hash"))
    same_id = Window.partitionBy("archive", "record_id")
    return hashed.withColumn("position", F.sum("length").over(in_order) - F.col("length")
                             ).withColumn("position", F.min("position").over(same_id))


def _placed(replica: DataFrame, original: DataFrame) -> DataFrame:
    """``replica`` with the positions that ``original`` has for the same records.

    Records that ``original`` lacks keep their own positions.
    """
    index = original.groupBy("archive", F.col("record_id").alias("_id")).agg(
        F.min("position").alias("_position")).withColumnRenamed("archive", "_archive")
    return replica.join(index, (F.col("archive") == F.col("_archive"))
                        & F.col("record_id").eqNullSafe(F.col("_id")), "left").withColumn(
        "position", F.coalesce("_position", "position")).select(replica.columns)


class FixityTree:
    """Hashes of ever wider ranges of one replica's archives; level 0 is the narrowest."""

    def __init__(self, hashes: DataFrame, levels: int, range_bytes: int, children: int):
        self.records = hashes.withColumn("node", F.floor(F.col("position") / range_bytes))
        self.levels = [self._parents(self.records, F.col("node"), "position", "length")]
        for _ in range(1, levels):
            self.levels.append(self._parents(
                self.levels[-1], F.floor(F.col("node") / children), "node"))

    @staticmethod
    def _parents(nodes: DataFrame, parent: Column, *order: str) -> DataFrame:
        parts = F.sort_array(F.collect_list(F.struct(*order, "hash")))
        return nodes.groupBy("archive", parent.alias("node")).agg(
            F.sha2(F.to_json(parts), 256).alias("hash"))


def find_damage(original: DataFrame, replica: DataFrame, range_bytes: int = 1 << 18,
                children: int = 16) -> DataFrame:
    """Records that differ between two replicas, given their ``record_hashes``.

    ``state`` is ``changed``, ``missing`` (from the replica) or ``unexpected``.
    Positions are those of the original's index, so a record that is missing,
    added or of another length does not move the ones after it.
    """
    checkpoint_dir(original.sparkSession)
    original = original.checkpoint()
    replica = _placed(replica, original).checkpoint()
    ends = [side.agg(F.max("position")).first()[0] or 0 for side in (original, replica)]
    levels = 1 + math.ceil(math.log(max(ends) // range_bytes + 1, children))
    ours, theirs = (FixityTree(side, levels, range_bytes, children)
                    for side in (original, replica))
    suspects = None
    for level in reversed(range(levels)):
        sides = [tree.levels[level] for tree in (ours, theirs)]
        if suspects is not None:
            parents = suspects.withColumnRenamed("node", "parent")
            sides = [side.withColumn("parent", F.floor(F.col("node") / children)).join(
                parents, ["archive", "parent"], "left_semi").drop("parent") for side in sides]
        a, b = sides
        suspects = (a.join(b.withColumnRenamed("hash", "other"), ["archive", "node"], "full")
                    .where(~F.col("hash").eqNullSafe(F.col("other"))).select("archive", "node"))
    a, b = (tree.records.join(suspects, ["archive", "node"], "left_semi").withColumn(
        "surplus", F.lit(sign)) for tree, sign in ((ours, 1), (theirs, -1)))
    keys = ["archive", "position", "record_id"]
    # Equal records cancel out, however many share an id; the rest are paired in order.
    differing = a.unionByName(b).groupBy(*keys, "length", "hash").agg(
        F.sum("surplus").cast("int").alias("surplus")).where("surplus != 0")

    def only(surplus: Column) -> Column:
        return F.flatten(F.sort_array(F.collect_list(F.when(
            surplus > 0, F.array_repeat(F.struct("hash", "length"), surplus)))))

    pairs = differing.groupBy(*keys).agg(
        only(F.col("surplus")).alias("ours"), only(-F.col("surplus")).alias("theirs")).select(
        *keys, F.explode(F.arrays_zip("ours", "theirs")).alias("pair"))
    mine, found = F.col("pair.ours"), F.col("pair.theirs")
    state = F.when(found.isNull(), "missing").when(mine.isNull(), "unexpected").otherwise("changed")
    return pairs.select(
        "record_id", "archive", "position",
        F.coalesce(mine["length"], found["length"]).alias("length"), state.alias("state"),
        mine["hash"].alias("hash"), found["hash"].alias("found_hash"))
