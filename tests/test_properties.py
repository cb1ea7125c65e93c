import os
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from brook.functions.text import nonword_tokens, space_tokens, whitespace_tokens
from brook.plans import messages, words
from brook.sources.tables import read_table
from brook.sources.topics import read_topic
from brook.streaming.run import await_all
from brute import java_split, word_totals
from conftest import data_dir

# Random strings over a small alphabet mixing delimiters and word characters.
ALPHABET = [" ", "  ", "\t", "\n", "\r", "\x0b", "\f", "a", "B", "z", "9", "_", "-", "'", "é",
            "Ñ", " ", ",", "!"]


def random_texts(n, seed=13):
    rng = random.Random(seed)
    return ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 12))) for _ in range(n)]


def test_tokenizers_match_java_split_semantics(spark):
    texts = random_texts(400)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", whitespace_tokens(F.col("t")).alias("ws"),
                     nonword_tokens(F.col("t")).alias("nw"),
                     space_tokens(F.col("t")).alias("sp")).collect()
    for r in rows:
        t = r["t"]
        assert r["ws"] == java_split(t, re.compile(r"[ \t\n\x0b\f\r]+")), repr(t)
        assert r["nw"] == java_split(t.lower(), re.compile(r"[^a-zA-Z0-9_]+")), repr(t)
        assert r["sp"] == java_split(t.lower(), re.compile(" ")), repr(t)


def books_of(spark, texts):
    rows = [(i + 1, f"p{i}", None, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "book_id long, path string, lang string, text string")


def test_count_laws_on_random_corpus(spark):
    books = books_of(spark, random_texts(200, seed=29))
    counts = {r["Word"]: r["Count"] for r in words.word_count(books).collect()}
    tokens = sum(len(java_split(t, re.compile(r"[ \t\n\x0b\f\r]+"))) for t in random_texts(200, seed=29))
    assert sum(counts.values()) == tokens
    size = words.vocabulary_size(books).first()
    assert (size["tokens"], size["distinct_words"], size["books"]) == (tokens, len(counts), 200)
    long_rows = {r["Word"]: r["Count"] for r in words.long_word_count(books, 1).collect()}
    assert long_rows == {w: c for w, c in counts.items() if len(w) > 1}
    prefix_rows = {r["Word"]: r["Count"] for r in words.prefix_word_count(books, "a").collect()}
    assert prefix_rows == {w: c for w, c in counts.items() if w.startswith("a")}


def test_running_counts_do_not_depend_on_batching(spark, scratch):
    root = data_dir("0.001").replace("sf0.001", "odd")
    records = read_table(spark, root, "line_records")
    topic = os.path.join(scratch, "topic")
    ordered = records.withColumn("_slice", F.pmod(F.col("offset"), F.lit(3)))
    for i in range(3):
        ordered.filter(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(
            os.path.join(topic, f"p={i}"))
    changelog = os.path.join(scratch, "changelog")
    await_all([messages.run_streaming_word_count(spark, topic, changelog, os.path.join(scratch, "ck"),
                                                 max_files_per_trigger=1)])
    batches = spark.read.parquet(changelog).select("batch").distinct().count()
    assert batches == 3
    got = {r["word"]: r["count"] for r in messages.latest_counts(read_topic(spark, changelog)).collect()}
    assert got == dict(word_totals([r["value"] for r in records.collect()]))
