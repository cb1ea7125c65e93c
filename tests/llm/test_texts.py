"""Tokenizers against their libraries, counts against plain Python, models by held-out accuracy."""

import gc
import os
import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import Unigram

import corpus_pipeline
from brook.llm import byte_bpe, language_id, ngram_join, quality_rules, token_counts, toxicity
from brook.session import BATCH_BYTES

SCHEMA = "doc_id long, text string, lang string, ids string"


def odd_texts():
    rand = random.Random(5)
    letters = "abehinorst  \n\n\t'xéñ中🙂ꙮ½٣\x1c\x85　​#|"
    texts = ["".join(rand.choice(letters) for _ in range(rand.randint(0, 80))) for _ in range(400)]
    return [None, "", "a" * 3000, " " * 40 + "x", "th" * 500, "<|endoftext|>in<|endoftext|>", *texts]


def table(spark, texts, langs=None):
    return spark.createDataFrame([(i, t, langs[i] if langs else None, "x") for i, t in enumerate(texts)], SCHEMA)


def test_byte_bpe_equals_the_library(spark):
    texts, content = odd_texts(), byte_bpe.read_tokenizer()
    library = Tokenizer.from_str(content)
    rows = byte_bpe.decode(byte_bpe.encode(table(spark, texts), content), content).orderBy("doc_id").collect()
    want = [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [r["ids"] for r in rows] == want
    assert [r["decoded"] for r in rows] == [library.decode(ids, skip_special_tokens=False) for ids in want]


def test_token_counts_equal_the_library(spark):
    vocabulary = token_counts.ranked_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    bytes_ = [(f"<0x{b:02X}>", -99.0) for b in range(256)]
    library = Unigram([("<unk>", 0.0), *vocabulary, *bytes_], 0, True)
    texts = odd_texts()
    rows = token_counts.count_tokens(table(spark, texts), vocabulary).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in rows] == [
        len(library.tokenize("▁" + t.replace(" ", "▁"))) if t else 0 for t in texts]


def test_quality_counts_equal_plain_python(spark):
    texts = odd_texts() + ["a b c d e f g h i " * 3, "x y\nx y\n\n\nx y", "same\nsame"]
    word = re.compile("[^\x20\x09-\x0D]+")
    for row in quality_rules.judge(table(spark, texts)).collect():
        text = texts[row["doc_id"]] or ""
        words, lines = word.findall(text), [line for line in text.split("\n") if word.search(line)]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
        assert [row[c] for c in quality_rules.COUNTS] == [
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)]
        assert row["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row["base_failed"] and row["kept"])


def syllables(rand, parts, n):
    return " ".join("".join(rand.choices(parts, k=3)) for _ in range(n))


def test_rare_languages_are_learned_beside_many_copies(spark):
    # Three languages made up for the test; the text whose hash comes first has 3000 copies.
    rand = random.Random(9)
    parts = {"aa": ["ka", "no", "ri", "tu"], "bb": ["sch", "ber", "ung", "lich"], "cc": ["ox", "yq", "wex", "zzu"]}
    langs = ["aa"] * 300 + ["bb"] * 300 + ["cc"] * 10
    texts = [syllables(rand, parts[k], 12) for k in langs]
    docs = table(spark, texts, langs)
    copied = docs.orderBy(F.xxhash64("text")).limit(1).withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(3000))))
    network = language_id.train(docs.union(copied.drop("copy")))
    assert network.languages == ["aa", "bb", "cc"]
    fresh = [k for k in parts for _ in range(50)]
    rows = language_id.identify(table(spark, [syllables(rand, parts[k], 12) for k in fresh], fresh), network).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.98 * len(rows)


def test_a_text_that_fills_most_of_its_language_rejects_no_others(spark):
    rand = random.Random(4)
    parts = ["ka", "no", "ri", "tu", "sel", "mo", "ban", "vi"]
    texts = [syllables(rand, parts, 60) for _ in range(300)]
    texts += [syllables(rand, ["ber", "no", "lich", "tu"], 60)] * 500
    rows = quality_rules.judge(table(spark, texts, ["aa"] * len(texts))).where("doc_id < 300").collect()
    assert sum(r["kept"] for r in rows) >= 0.9 * len(rows)


def test_every_language_has_its_own_band(spark):
    # 300 languages made up for the test, of which the last has much harder words than the others.
    rand = random.Random(12)
    langs = [f"l{k:03}" for k in range(300) for _ in range(3)] + ["zz"] * 3
    texts = [syllables(rand, ["xq", "wzk", "yyv", "qj"] if k == "zz" else ["ka", "no"], 40) for k in langs]
    languages = {k: i + 1 for i, k in enumerate(sorted(set(langs)))}
    model = quality_rules.train_model(quality_rules.gather(table(spark, texts, langs), languages))
    assert len({row["model"] for row in model.select("model").distinct().collect()}) == 301
    rows = quality_rules.judge(table(spark, texts, langs)).where("not base_failed").collect()
    assert sum(r["kept"] for r in rows) >= 0.6 * len(rows)


def test_models_too_large_for_a_task_give_the_same_verdicts(spark, monkeypatch):
    texts = odd_texts() + ["", None, "Ünï ćode " * 30]
    docs = table(spark, texts, [("aa", "bb", None)[i % 3] for i in range(len(texts))])
    rounded = lambda rows: sorted((*row[:-1], round(row[-1], 6)) for row in rows.collect())
    held = rounded(quality_rules.judge(docs))
    monkeypatch.setattr(quality_rules, "HELD", 0)
    assert rounded(quality_rules.judge(docs)) == held


def test_characters_outside_ascii_are_told_apart(spark):
    # Texts made up for the test; the last ten mix other Cyrillic letters at random.
    rand = random.Random(13)
    texts = [syllables(rand, ["ка", "но", "ри", "ту"], 40) for _ in range(300)] + [syllables(rand, [a + b for a in "бвгджзлм" for b in "аеиыюя"], 40) for _ in range(10)]
    rows = quality_rules.judge(table(spark, texts, ["aa"] * len(texts))).collect()
    assert not any(r["kept"] for r in rows if r["doc_id"] >= 300)
    assert sum(r["kept"] for r in rows) >= 0.9 * 300


def test_languages_and_toxicity_on_held_out_texts(spark):
    # Two languages and an insult, "vilk", made up for the test.
    rand = random.Random(8)
    parts = {"aa": ["ka", "no", "ri", "tu"], "bb": ["sch", "ber", "ung", "lich"]}
    langs = [rand.choice(["aa", "bb"]) for _ in range(900)]
    toxic = [rand.random() < 0.3 for _ in langs]
    texts = [syllables(rand, parts[k], 30) + " vilk" * t for k, t in zip(langs, toxic)]
    docs = table(spark, texts, langs)
    network = language_id.train(docs.where("doc_id < 300"))
    odd = table(spark, [None, "", "12 !?"])
    rows = language_id.identify(docs.where("doc_id >= 300"), network).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.98 * len(rows)
    assert {(r["lang_pred"], r["score"]) for r in language_id.identify(odd, network).collect()} == {("und", 0.0)}
    assert language_id.identify(docs, language_id.train(docs.where("false"))).where("lang_pred != 'und'").count() == 0

    labels = spark.createDataFrame([(i, int(k == "aa"), int(t)) for i, (k, t) in enumerate(zip(langs, toxic)) if i < 600],
                                   "doc_id long, first int, second int")
    chain = toxicity.train_chain(docs, labels, ["first", "second"])
    rows = toxicity.score(docs.where("doc_id >= 600"), chain, ["first", "second"]).collect()
    assert sum((r["p_second"] >= 0.5) == toxic[r["doc_id"]] for r in rows) >= 0.97 * len(rows)
    assert {r["p_second"] for r in toxicity.score(odd, chain, ["first", "second"]).collect()} == {0.0}


def test_without_labels_nothing_is_toxic(spark):
    docs = table(spark, ["some text", None])
    chain = toxicity.train_chain(docs, spark.createDataFrame([], "doc_id long, toxic int"), ["toxic"])
    assert [r["p_toxic"] for r in toxicity.score(docs, chain, ["toxic"]).collect()] == [0, 0]


def test_long_pieces_are_not_remembered():
    vocabulary, known = byte_bpe._tables(byte_bpe.read_tokenizer())
    assert known["the" * 5000] and "the" * 5000 not in known


def test_processes_drop_the_tokenizer_after_its_tasks(spark):
    """Its tables would take memory from every later job."""
    def held(batches):
        gc.collect()
        found = sum(type(x).__name__ == "Vocabulary" for x in gc.get_objects())
        for batch in batches:
            yield pa.record_batch({"held": pa.array([found] * len(batch), pa.int64())})

    docs = table(spark, odd_texts()).repartition(8)
    content = byte_bpe.read_tokenizer()
    assert byte_bpe.decode(byte_bpe.encode(docs, content), content).where("decoded != ''").count() > 300
    assert spark.range(0, 640, 1, 64).mapInArrow(held, "held long").agg(F.sum("held")).first()[0] == 0


def test_models_reach_the_driver_as_columns(spark, monkeypatch):
    """Row objects of a model of two million 4-grams would fill the driver's memory."""
    docs = table(spark, ["some words of a text"] * 3 + ["other words"])
    monkeypatch.setattr(type(docs), "toPandas", None)
    assert quality_rules.judge(docs).where("log_perplexity > 0").count() == 4
    assert {row["component_id"] for row in ngram_join.near_copies(docs).collect()} == {0, 3}


def test_texts_go_to_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": pa.array([batch.nbytes])})

    texts = spark.range(0, 40, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 100_000).alias("text"))
    largest = lambda: texts.mapInArrow(sizes, "size long").agg(F.max("size")).first()[0]
    steps = [lambda: corpus_pipeline.tokens(spark, texts, ""), lambda: ngram_join.near_copies(texts.limit(0))]
    before = spark.conf.get(BATCH_BYTES, None)
    try:
        for step in steps:
            spark.conf.unset(BATCH_BYTES)
            step()
            assert largest() < 4_000_000
        spark.conf.set(BATCH_BYTES, "8m")
        steps[0]()
        assert spark.conf.get(BATCH_BYTES) == "8m"
    finally:
        spark.conf.unset(BATCH_BYTES)
        if before is not None:
            spark.conf.set(BATCH_BYTES, before)
