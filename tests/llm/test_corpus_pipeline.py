"""The rows that every stage of the corpus pipeline hands on. All texts are made up."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ludex.llm import byte_bpe
from tests.llm.test_corpus_operators import prose, tokenizer_file


def test_every_stage_hands_on_the_right_rows(spark, tmp_path):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    texts = {i: prose(i, 150 + i) for i in range(40)}
    near = texts[3].split()
    near[75] = "changed"
    texts |= {40: texts[7].replace(" ", "\n"), 41: " ".join(near), 42: "12 %", 43: None, 44: ""}
    rows = [(i, text, "en" if i % 2 else None, random.Random(i).choice("ab"), 0) for i, text in texts.items()]
    docs = spark.createDataFrame([*rows, rows[5]],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    kept, expected = docs, [set(range(42)), set(range(42)) - {40}, set(range(40))]
    for (name, stage), ids in zip(corpus_pipeline.STAGES, expected):
        kept = stage(spark, kept, str(tmp_path)).checkpoint()
        assert kept.columns == docs.columns
        assert {r.doc_id for r in kept.collect()} == ids, name
    assert kept.count() == 40 and kept.where("lang != 'en'").isEmpty()

    mixed = dict(corpus_pipeline.STAGES)["mix"](spark, kept, str(tmp_path)).checkpoint()
    words = F.sum(F.size(F.split("text", " ")))
    assert mixed.columns == docs.columns and mixed.groupBy("doc_id").count().where("count > 2").isEmpty()
    assert mixed.agg(words).first()[0] == pytest.approx(1.5 * kept.agg(words).first()[0], rel=0.1)

    final = corpus_pipeline.run(spark, str(tmp_path))
    assert set(final.columns) == set(docs.columns) - {"text"} | {"ids", "n_tokens"}
    back = final.select("doc_id", byte_bpe.decoder(ranks)("ids").cast("string").alias("text"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, mixed.select("doc_id", "text").collect()))


def test_an_empty_table_stays_empty(spark, tmp_path):
    tokenizer_file("byte_bpe_50k.tiktoken")
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
