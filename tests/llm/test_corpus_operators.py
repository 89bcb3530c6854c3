"""The corpus operators against brute force, round trips and held-out rows.

All texts, labels and chats here are made up for the tests.
"""

import hashlib
import os
import random
import re
from itertools import combinations

import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ludex.llm import (archives, byte_bpe, chat, exact_dedup, language, mixing, near_duplicates,
                       quality, queries, token_counts, toxicity)
from ludex.llm.text import small_batches

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size long, id string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te") for b in ("sa", "no", "vi", "pe", "du")]


def documents(spark, texts, lang="en", source="web"):
    """Documents with two extra columns whose names the operators use inside."""
    rows = [(i, t, lang, source, len(t or ""), -1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


def tokenizer_file(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, name), "rb") as file:
        return file.read()


# ---- chats ------------------------------------------------------------------

def test_chats_read_back_whatever_they_say(spark):
    control = ["### ", "</turn>", "\\", "\n", "\n</turn>\n", "### Assistant: ", "é", "a", ": "]
    rng = random.Random(1)
    turns = [(c, t, rng.choice(["user", "assistant", "User", "=odd: role\n", None]),
              rng.choice([None, "".join(rng.choices(control, k=rng.randint(0, 8)))]))
             for c in range(60) for t in range(4)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = chat.format_conversations(frame).select(
        "conv_id", "round_trips", chat.parse(F.col("formatted")).alias("turns"),
        chat.learned_text(F.col("formatted"), F.col("loss_mask")).alias("learned")).collect()
    assert len(found) == 60
    for row in found:
        source = [(r or "", x or "") for c, _, r, x in turns if c == row.conv_id]
        assert row.round_trips and [tuple(t) for t in row.turns] == source
        assert row.learned == "".join(x for r, x in source if r == "assistant")
    assert chat.format_conversations(frame.limit(0)).count() == 0


# ---- copies -----------------------------------------------------------------

def test_exact_copies_keep_the_longest_then_first(spark):
    docs = documents(spark, ["a b", "a  b", "ab", None, " \n", "b a"])
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in
             exact_dedup.copy_groups(docs).collect()}
    assert found == {0: (1, 3, False), 1: (1, 3, True), 2: (1, 3, False),
                     3: (4, 2, False), 4: (4, 2, True), 5: (5, 1, True)}
    for rows in (docs, docs.union(docs)):
        left = exact_dedup.drop_copies(rows)
        assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {1, 4, 5}
        assert left.count() == 3


def test_equal_hashes_of_different_texts_stay_apart(spark):
    docs = documents(spark, ["a", "b", "b ", "c"])
    found = exact_dedup.copy_groups(docs, content_hash=lambda text: F.lit("same"))
    assert {r.doc_id: r.keep_id for r in found.collect()} == {0: 0, 1: 2, 2: 2, 3: 3}


def _components(texts, percent, words):
    sets = []
    for text in texts:
        parts = re.findall(r"[^\x20\x09-\x0d]+", (text or "").replace("A", "a"))
        sets.append({tuple(parts[i:i + words]) for i in range(max(1, len(parts) - words + 1))}
                    if parts else set())
    root = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    return {i: (len(sets[i]), root[i]) for i in range(len(texts))}


@pytest.mark.parametrize("percent, words", [(85, 4), (80, 5)])
def test_near_copies_equal_brute_force(spark, percent, words):
    rng = random.Random(percent)
    texts = [None, "", " \n", "one", "one", "one two", "A b", "a b"]
    for seed in range(6):
        base = prose(seed, rng.choice([8, 15, 60, 200])).split()
        for _ in range(12):
            changed = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 40)):
                changed[rng.randrange(len(changed))] = rng.choice(WORDS)
            texts.append(" ".join(changed))
    docs = documents(spark, texts)
    found = near_duplicates.link_documents(docs, percent, words).collect()
    expected = _components(texts, percent, words)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected
    left = near_duplicates.drop_near_copies(docs, percent, words)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {i for i, (_, root) in expected.items() if i == root}


def test_near_copies_of_one_id_leave_its_other_texts(spark):
    base, other = prose(1, 60), prose(2, 60)
    rows = [(1, base), (2, base + " end"), (2, other), (3, other + " end"), (4, prose(3, 60))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = near_duplicates.drop_near_copies(docs)
    assert sorted(map(tuple, left.collect())) == [rows[0], rows[2], rows[4]]
    found = near_duplicates.link_documents(docs)
    assert sorted((r.doc_id, r.component_id) for r in found.collect()) == [
        (1, 1), (2, 1), (2, 2), (3, 2), (4, 4)]


@pytest.mark.parametrize("own, notice", [(20, 20), (80, 60)])
def test_a_shared_notice_does_not_pair_all_documents(spark, monkeypatch, own, notice):
    pairs_across, compared = near_duplicates._Linker.pairs_across, []

    def counted(self, shared, labels):
        docs = F.col("count")
        compared.append(shared.groupBy("lane").count().agg(F.sum(docs * (docs - 1) / 2)).first()[0] or 0)
        return pairs_across(self, shared, labels)

    monkeypatch.setattr(near_duplicates._Linker, "pairs_across", counted)
    for n in (300, 1200):
        docs = documents(spark, [f"{prose(0, notice)} {prose(i + 1, own)}" for i in range(n)])
        assert near_duplicates.link_documents(docs, 85, 4).where("doc_id != component_id").isEmpty()
    assert compared[1] <= 1200


# ---- mixing -----------------------------------------------------------------

def test_mix_meets_its_targets(spark):
    sizes = {"a": 40, "b": 60, "c": 300, None: 30}
    rows = [(f"{s}{i}", prose(i, 5 + i % 20), s) for s, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, source string")
    mix = mixing.Mix(docs, block_docs=20, shard_words=1500)
    words = {s: sum(len(t.split()) for _, t, x in rows if x == s) for s in sizes}
    taken = {r.source: r.taken for r in mix.draws.groupBy("source").agg(
        F.sum("size").alias("taken")).collect()}
    targets = {r.source: r.target for r in mix.targets.collect()}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(words.values()))
    for source, target in targets.items():
        assert target <= 2 * words[source] and taken[source] == pytest.approx(target, abs=25)
    assert mix.draws.groupBy("id").count().agg(F.max("count")).first()[0] <= 2
    by_shard = [r[1] for r in mix.draws.groupBy("shard").count().collect()]
    assert len(by_shard) == mix.shards > 1
    mixed = mix.documents()
    assert mixed.columns == docs.columns and mixed.count() == mix.draws.count()
    again = mixing.Mix(docs, block_docs=20, shard_words=1500).draws
    assert again.exceptAll(mix.draws).count() == 0
    assert mixing.Mix(docs.limit(0)).documents().count() == 0


# ---- language and toxicity ---------------------------------------------------

def test_languages_of_unseen_texts(spark):
    letters = {"aa": "abcdei", "bb": "uvwxyo"}
    rng = random.Random(3)

    def text(lang):
        return " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(30))

    rows = [(text(lang), lang) for lang in letters for _ in range(30)]
    prototypes = language.learn(spark.createDataFrame(rows + [("x", None)], "text string, lang string"))
    assert list(prototypes) == ["aa", "bb"]
    seen = spark.createDataFrame([(text("aa"), "aa"), (text("bb"), "bb"), (None, "und"),
                                  ("", "und"), ("12 %", "und")], "text string, lang string")
    found = seen.select("lang", language.identifier(prototypes)("text").alias("f")).collect()
    assert all(r.lang == r.f.lang_pred and 0 <= r.f.score <= 1 for r in found)
    nothing = language.identifier({})
    assert seen.select(nothing("text")["lang_pred"].alias("x")).distinct().collect()[0].x == "und"


def test_rare_languages_are_learned_from_all_their_texts(spark):
    rows = [(prose(i, 5), "common") for i in range(400)] + [("xyzzy", "rare"), ("qux", "odd")]
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert list(language.learn(docs, most_docs=4)) == ["common", "odd", "rare"]


def test_unlabelled_corpus_keeps_its_texts(spark):
    docs = documents(spark, [prose(1, 20), None, "", "12 %", "é"], lang=None)
    left = corpus_pipeline.identify_language(spark, docs, "")
    assert left.columns == docs.columns
    assert {(r.doc_id, r.lang) for r in left.collect()} == {(0, None), (4, None)}


def learned(spark, rows, *categories):
    """A chain learned from rows of a text and its labels."""
    docs = spark.createDataFrame([(i, r[0]) for i, r in enumerate(rows)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, *r[1:]) for i, r in enumerate(rows)], "doc_id long, " + ", ".join(
        f"{c} int" for c in categories))
    return toxicity.ToxicityChain(categories).fit(docs, labels)


def test_toxicity_of_unseen_texts(spark):
    rng = random.Random(4)

    def text(toxic):
        return prose(rng.random(), 30) + (" vileword " + prose(rng.random(), 5) if toxic else "")

    rows = [(text(i % 4 == 0), int(i % 5 == 0), int(i % 4 == 0)) for i in range(400)]
    score = learned(spark, rows + [("x", None, 1), (None, 1, 1)], "junk", "toxic").probabilities()
    unseen = spark.createDataFrame([(text(i < 20), i < 20) for i in range(40)] + [(None, False)],
                                   "text string, toxic boolean")
    assert all((r.p > 0.5) == r.toxic for r in unseen.select(
        "toxic", score("text")["toxic"].alias("p")).collect())
    empty = learned(spark, [(None, 1, 1)], "junk", "toxic").probabilities()
    assert unseen.select(F.max(empty("text")["toxic"])).first()[0] < 0.01


def test_copies_do_not_outweigh_other_toxicity_labels(spark):
    # Labels made up for the test: one harmless text makes up most of the table.
    rows = [(prose(i, 30) + " vileword" * (i % 2), i % 2) for i in range(100)]
    a, b = (learned(spark, some, "toxic") for some in (rows + [(prose(0, 30), 0)] * 2000, rows))
    assert a.vocabulary == b.vocabulary
    assert a.models[0] == pytest.approx(b.models[0])


def test_only_chosen_texts_move_to_learn_toxicity(spark):
    docs = spark.createDataFrame([(i, prose(i, 30)) for i in range(50)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 60, 2)], "doc_id long, toxic int")
    chain = toxicity.ToxicityChain(("toxic",))
    chosen = chain._labelled_texts(docs, labels, "doc_id", most_docs=10)
    assert 0 < chosen.count() < 25
    known = {r.text for r in docs.join(labels, "doc_id").collect()}
    assert {r.text for r in chosen.collect()} <= known


# ---- tokens -----------------------------------------------------------------

def odd_texts():
    rng = random.Random(5)
    alphabet = ["a", "b", " ", "  ", "\n", "\t", " ", "\x1c", "'s", "1", "é", "漢", "<|endoftext|>", "."]
    return ["".join(rng.choices(alphabet, k=rng.randint(0, 30))) for _ in range(1500)] + [
        "ab" * 400, "=" * 900, None]


def test_ids_equal_the_reference_tokenizer_and_decode(spark):
    import tiktoken
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    plain = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, special_tokens={},
                              mergeable_ranks=byte_bpe.Ranks(ranks).ids)
    rows = documents(spark, odd_texts()).select("text", byte_bpe.encoder(ranks)("text").alias("ids"))
    for row in rows.withColumn("back", byte_bpe.decoder(ranks)("ids")).collect():
        assert list(memoryview(bytes(row.ids)).cast("I")) == plain.encode_ordinary(row.text or "")
        assert bytes(row.back).decode() == (row.text or "")


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer
    definition = tokenizer_file("byte_bpe_50k.json").decode()
    library = Tokenizer.from_str(definition)
    counts = pd.Series(odd_texts(), dtype=object)
    for chunk, overlap in ((65_536, 1_024), (6, 2)):
        count = token_counts.counter(definition, chunk, overlap)
        for text, n in zip(counts, count.func(counts)):
            assert n == len(library.encode(text or "", add_special_tokens=False)), text


# ---- archives and quality -----------------------------------------------------

def test_damage_is_found_where_it_is(spark):
    pages = spark.createDataFrame([(i, f"http://x/{i}", prose(i, 20)) for i in range(300)]
                                  + [(300, None, None)], "page_id long, url string, html string")
    records = archives.warc_records(pages, pages_per_archive=100)
    index = archives.record_hashes(records)
    assert archives.find_damage(index, index, range_bytes=500, children=3).count() == 0
    replica = index.where("record_id != 5").withColumn(
        "hash", F.when(F.col("record_id") == 77, "damaged").otherwise(F.col("hash")))
    found = archives.find_damage(index, replica, range_bytes=500, children=3)
    assert {(r.record_id, r.state) for r in found.collect()} == {(5, "missing"), (77, "changed")}
    assert archives.find_damage(index.limit(0), index.limit(0)).count() == 0


def test_damage_does_not_move_later_records(spark):
    def pages(rows):
        return archives.record_hashes(spark.createDataFrame(
            [(0, i, x.encode()) for i, x in rows], "archive int, record_id long, record binary"))

    intact = [(i, prose(i, 20)) for i in range(200)] + [(None, "x"), (300, "a"), (300, "a"), (300, "b")]
    # Damage made up for the test: cut short, longer, missing and added records.
    damaged = [(i, {3: x[:-9], 90: x + " more"}.get(i, x)) for i, x in intact if i != 40]
    damaged[-1:] = [(-5, "added"), (77, "added"), (300, "A"), (400, "added")]
    found = archives.find_damage(pages(intact), pages(damaged), range_bytes=500, children=3)
    assert sorted((r.record_id, r.state) for r in found.collect()) == [
        (-5, "unexpected"), (3, "changed"), (40, "missing"), (77, "unexpected"), (90, "changed"),
        (300, "changed"), (400, "unexpected")]


def _counts(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\v\f\r")]
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(inside))


def test_quality_counts_and_adaptive_cutoffs(spark):
    rng = random.Random(6)
    texts = [prose(i, 40) for i in range(60)] + [None, "", "é $ | x", prose(1, 30) + " $$$" * 60]
    texts += [" ".join(rng.choices("ab", k=40)) + "\nq r\nq r\n \n" for _ in range(10)]
    found = quality.judge(documents(spark, texts), least_rows=20).collect()
    for row in found:
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines,
                row.n_repeat_words) == _counts(texts[row.doc_id])
        assert row.kept == (row.doc_id < 60)
    assert quality.judge(documents(spark, texts).limit(0)).count() == 0


def test_symbol_cutoff_follows_the_spread_of_few_texts(spark):
    plain = [prose(i, 40) for i in range(80)]
    some = [prose(i, 40) + " C# F# a&b x*y $5 #1" for i in range(80, 100)]
    # Texts spoiled for the test: a bar between all words.
    spoiled = [" | ".join(prose(i, 40).split()) for i in range(100, 105)]
    for texts, kept in ((plain + some + spoiled, 100), (plain + spoiled, 80)):
        found = quality.judge(documents(spark, texts), least_rows=20).collect()
        assert {r.doc_id for r in found if r.kept} == set(range(kept))


def test_cutoffs_lie_further_out_where_texts_differ_more(spark):
    rows = [("en", source, *[1.0] * 4, 5 + spread * (i % 21 - 10) / 10)
            for source, spread in (("even", 0.1), ("mixed", 2.0)) for i in range(210)]
    names = list(quality.MARGINS)
    assert names[-1] == "word_length"
    measured = spark.createDataFrame(rows, ["lang", "source", *names])
    limits = {r.source: r.max_word_length - 5 for r in quality.cutoffs(measured, 3.0, 200).collect()}
    assert limits["even"] == pytest.approx(quality.MARGINS["word_length"] + 3 * 0.1, abs=0.1)
    assert limits["mixed"] == pytest.approx(quality.MARGINS["word_length"] + 3 * 2.0, abs=1)


# ---- stored tables ------------------------------------------------------------

def test_copies_of_stored_documents_equal_sql(spark, sf_dir):
    import duckdb
    expected = duckdb.sql(queries.EXACT_COPIES_SQL.replace(
        "documents", f"'{sf_dir}/documents.parquet'")).fetchall()
    assert sorted(map(tuple, queries.exact_copies(spark, sf_dir).collect())) == sorted(expected)
    assert hashlib.sha256(b"").hexdigest() != expected[0][-1]


def test_small_batches_keep_a_smaller_setting(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    try:
        for given, kept in (("10000", "1000"), ("0", "1000"), ("50", "50")):
            spark.conf.set(key, given)
            small_batches(spark)
            assert spark.conf.get(key) == kept
    finally:
        spark.conf.set(key, before)
