"""A training corpus from raw documents, in five stages.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, sf_dir)`` and
returns what the next one reads; ``run`` writes every stage's result as
Parquet below the session's checkpoint folder and reads it back, so a lost
executor never costs more than one stage. All but the last keep the columns of
``documents``. Repeated rows count as copies, and an empty table stays empty.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, functions as F

from ludex.llm import byte_bpe, exact_dedup, language, mixing, near_duplicates
from ludex.llm.text import small_batches
from ludex.session import new_run_dir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and fill in missing labels.

    Without any label to learn from, the labels stay null.
    """
    small_batches(spark)
    identify = language.identifier(language.learn(docs))
    found = F.nullif(identify("text")["lang_pred"], F.lit(language.UNKNOWN))
    return docs.where(F.col("text").rlike(r"\p{L}")).withColumn("lang", F.coalesce("lang", found))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group stays: at least 80 % of five-word shingles shared."""
    return near_duplicates.drop_near_copies(docs, percent=80, words=5)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the mix takes twice appear twice."""
    return mixing.Mix(docs).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, as packed little-endian 32-bit integers.

    Columns named ``ids`` or ``n_tokens`` are replaced.
    """
    small_batches(spark)
    ranks = (Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken").read_bytes()
    return docs.withColumn("ids", byte_bpe.encoder(ranks)("text")).withColumn(
        "n_tokens", (F.octet_length("ids") / 4).cast("long")).drop("text")


STAGES = [
    ("language", identify_language),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
