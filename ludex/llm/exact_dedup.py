"""Exact duplicates: documents whose text is the same apart from white space.

Texts are grouped by a 128-bit content hash together with the normalised text
itself, so equal hashes of different texts never meet: Spark compares the
bytes inside each hash group. Copies collapse in the map-side aggregate, so a
group holding a third of all rows sends one row per map task.

Of each group the document with the most characters stays, then the one with
the smallest id. A null text counts as empty, a null id as the largest. An
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from ludex.llm.text import SPACE_RUN, text_or_empty
from ludex.plans.common import write_frame


def normalised(text_col: str = "text") -> Column:
    """The text without its white space."""
    return F.regexp_replace(text_or_empty(text_col), SPACE_RUN, "")


def _preference(id_col: str, text_col: str) -> Column:
    """Smallest for the document that stays."""
    return F.struct((-F.length(text_or_empty(text_col))).alias("longest"),
                    F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"))


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """Every document with its group: ``id_col, keep_id, group_size, kept, text_sha256``.

    Rows that repeat a document's id as well as its text share its labels.
    """
    text = normalised(text_col)
    groups = (docs.select(text.alias("text"), _preference(id_col, text_col).alias("order"))
              .groupBy(content_hash(F.col("text")).alias("hash"), "text")
              .agg(F.min("order").alias("best"), F.count(F.lit(1)).alias("group_size"))
              .where("group_size > 1")
              .select(F.sha2("text", 256).alias("text_sha256"),
                      F.col("best.id").alias("keep_id"), "group_size"))
    rows = docs.select(F.col(id_col).alias("id"), F.sha2(text, 256).alias("text_sha256"))
    grouped = F.col("group_size").isNotNull()
    keep = F.when(grouped, F.col("keep_id")).otherwise(F.col("id"))
    return rows.join(groups, "text_sha256", "left").select(
        F.col("id").alias(id_col), keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep.eqNullSafe(F.col("id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One whole row per distinct text, with all columns of ``docs``.

    An id that stands for several texts keeps each of them once. The ids to drop are written first: Spark broadcasts that table while it is
    small, so that the texts are not shuffled a second time.
    """
    spark = docs.sparkSession
    ids = copy_groups(docs, id_col, text_col, content_hash).groupBy(F.col(id_col).alias("id")).agg(
        F.bool_or("kept").alias("kept"), F.count(F.lit(1)).alias("rows")).where(
        "NOT kept OR rows > 1").sortWithinPartitions("id")
    ids = write_frame(spark, ids, "copied_documents")[0]
    same = docs[id_col].eqNullSafe(ids["id"])
    single = docs.join(ids, same, "left_anti")
    repeated = ids.where("kept")
    if repeated.isEmpty():
        return single
    # Rows that repeat an id: one per text that stays.
    again = docs.join(repeated, docs[id_col].eqNullSafe(repeated["id"]), "left_semi")
    return single.unionByName(again.dropDuplicates([id_col, text_col]))
