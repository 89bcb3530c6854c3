"""The operators of this package applied to stored tables.

Every function takes the session and a folder of Parquet tables and returns
one row per document or conversation. Those that hand texts to Python lower the
session's Arrow batch size to 1,000 rows and leave it there, because their
results are only computed later.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, functions as F

from ludex.llm import (byte_bpe, chat, exact_dedup, language, mixing, near_duplicates,
                       periodic_runs, quality, repeated_passages, token_counts, toxicity, whitening)
from ludex.llm.text import let, small_batches
from ludex.sources.tables import table_path

_TURN_COLUMNS = ("conv_id", "turn", "role", "text")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def training_chats(turns: DataFrame) -> DataFrame:
    """Format conversations and fingerprint what reads back from the result."""
    chats = chat.format_conversations(turns)
    turns_text = F.array_join(F.transform(
        chat.parse(F.col("formatted")),
        lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = chat.learned_text(F.col("formatted"), F.col("loss_mask"))
    return chats.select(
        "conv_id", F.size(chat.parse(F.col("formatted"))).cast("long").alias("n_turns"),
        F.sha2(turns_text, 256).alias("turns_sha256"),
        let(learned, lambda x: F.struct(
            F.length(x).cast("long").alias("loss_chars"),
            F.sha2(x, 256).alias("loss_sha256"))).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"), "round_trips"
    ).select("conv_id", "n_turns", "turns_sha256", "loss.*", "formatted_chars", "round_trips")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies of which, and which one of each group stays."""
    return exact_dedup.copy_groups(_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether it passes the rules."""
    return quality.judge(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a quarter of them is held out of the learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    small_batches(spark)
    docs = _table(spark, data_dir, "documents")
    identify = language.identifier(language.learn(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), identify("text").alias("found")
                       ).select("doc_id", "held_out", "found.*")


def _tokenizer_file(name: str, folder: str | None) -> bytes:
    """Read where the job starts, so that executors need no copy of the file."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_bytes()


def encoded_documents(spark: SparkSession, data_dir: str,
                      tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document to BPE ids, decode them, and fingerprint both."""
    small_batches(spark)
    ranks = _tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    encoded = _table(spark, data_dir, "documents").select(
        "doc_id", byte_bpe.encoder(ranks)("text").alias("ids"))
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decoder(ranks)("ids"), 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 512,
                          tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    small_batches(spark)
    count = token_counts.counter(_tokenizer_file("byte_bpe_50k.json", tokenizer_dir).decode())
    return _table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        count("text").alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > limit)


def document_toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.35) -> DataFrame:
    """Toxicity of every document, from a chain that first judges its quality."""
    small_batches(spark)
    docs, labels = (_table(spark, data_dir, name) for name in ("documents", "labels"))
    labels = labels.select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    chain = toxicity.ToxicityChain(("junk", "toxic")).fit(docs, labels)
    return docs.select("doc_id", chain.probabilities()("text").alias("p")).select(
        "doc_id", F.col("p.junk").alias("junk_probability"),
        F.col("p.toxic").alias("toxic_probability"),
        (F.col("p.toxic") >= threshold).alias("toxic"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return near_duplicates.link_documents(
        _table(spark, data_dir, "documents"), percent=85, words=4)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of all sources takes."""
    mix = mixing.Mix(_table(spark, data_dir, "documents"))
    taken = mix.draws.groupBy("id", "source").agg(F.sum("size").alias("taken"))
    targets = mix.targets.select(F.col("source").alias("_source"), "source_size", "target")
    return (mix.sizes.join(targets, F.col("source").eqNullSafe(F.col("_source")))
            .join(taken.withColumnsRenamed({"id": "_id", "source": "_from"}),
                  F.col("id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_from")),
                  "left")
            .select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).alias("taken"), "source"))


def periodic_texts(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in every document, its longest one, and the text without them."""
    small_batches(docs.sparkSession)
    found = docs.select("doc_id", periodic_runs.collapse_runs("text").alias("found")).select(
        "doc_id", "found.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", (-F.col("longest.start")).alias("start"), F.col("longest.length"),
        (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256")


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur elsewhere."""
    cut = repeated_passages.cut_repeats(_table(spark, data_dir, "documents"), length=400)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("repeats.kept")).alias("n_removed"),
        F.size("repeats.spans").cast("long").alias("n_spans"),
        F.sha2("repeats.kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str, components: int = 8) -> DataFrame:
    """Embeddings on their leading components, one row per vector and component.

    Entries are first scaled to whole numbers, so that the distance of a vector
    from the mean is exact; one too large for 64 bits is null.
    """
    rows = whitening.usable_vectors(_table(spark, data_dir, "embeddings"), "embedding").select(
        "vec_id", F.transform(F.col("embedding").cast("array<double>"),
                              lambda c: F.floor(1024 * c) + 100_000).alias("x"))
    whitened, fit = whitening.whiten(rows, "x", components)
    whitened = whitened.checkpoint()
    found = int(whitened.select(F.max(F.size("whitened"))).first()[0] or 0)
    error = whitening.identity_error(whitened, found)
    wide = "decimal(38,0)"
    deviation = F.aggregate(
        F.zip_with("x", F.array(*[F.lit(s) for s in fit.sums]).cast("array<long>"),
                   lambda x, s: (fit.n * x - s).cast("decimal(19,0)")),
        F.lit(0).cast(wide), lambda total, d: (total + d * d).cast(wide))
    explained = F.array(*[F.lit(float(v / fit.total_variance)) for v in fit.variances[:found]])
    return whitened.select("vec_id", deviation.try_cast("long").alias("deviation"),
                           F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"),
        "deviation", "whitened",
        F.get(explained.cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(float(error)).alias("identity_error"))


EXACT_COPIES_SQL = r"""
WITH texts AS (
  SELECT doc_id, length(coalesce(text, '')) AS chars,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id, first(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = first(doc_id) OVER same AS kept, text_sha256
FROM texts
WINDOW same AS (PARTITION BY text_sha256 ORDER BY chars DESC, doc_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""
