import pytest
from pyspark.sql import functions as F

from brook.functions.text import nonword_tokens, space_tokens, whitespace_tokens
from brook.plans import words
from brook.sources.files import scan_corpus
from brook.sources.tables import read_table
from conftest import data_dir
from oracle import assert_same_rows

# Two small texts made up for the test, with punctuation, accents and joined pieces.
TEXTS = [" ¡Árbol! árbol -- Amigo, amigo\n", "garçon straße l'eau foo_bar 3.14 abcde abcdef"]


def books_of(spark, texts, langs=None):
    langs = langs or [None] * len(texts)
    rows = [(i + 1, f"corpus/books/x/{i}.txt", langs[i], t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "book_id long, path string, lang string, text string")


def as_dict(df, key="Word", value="Count"):
    return {r[key]: r[value] for r in df.collect()}


def test_word_count_two_documents(spark):
    got = as_dict(words.word_count(books_of(spark, TEXTS)))
    assert got == {"": 2, "amigo": 2, "árbol": 2, "314": 1, "abcde": 1, "abcdef": 1,
                   "foobar": 1, "garon": 1, "leau": 1, "strae": 1}


def test_filtered_variants(spark):
    books = books_of(spark, TEXTS)
    assert as_dict(words.long_word_count(books)) == {"abcdef": 1, "foobar": 1}
    assert as_dict(words.prefix_word_count(books)) == {"amigo": 2, "abcde": 1, "abcdef": 1}
    assert words.frequent_word_total(books).collect()[0].asDict() == {
        "Concepto": "Suma Total", "Valor": 0}
    assert words.frequent_word_total(books, more_than=1).collect()[0]["Valor"] == 6


def test_frequent_total_boundary(spark):
    books = books_of(spark, [" ".join(["x"] * 100 + ["y"] * 101)])
    assert words.frequent_word_total(books).collect()[0]["Valor"] == 101
    row = words.frequent_word_count(books).collect()[0]
    assert (row["words"], row["occurrences"]) == (1, 101)


def test_empty_corpus_totals(spark):
    books = books_of(spark, ["x"]).limit(0)
    assert words.frequent_word_total(books).collect()[0]["Valor"] == 0
    row = words.vocabulary_size(books).collect()[0]
    assert (row["books"], row["tokens"], row["distinct_words"]) == (0, 0, 0)


@pytest.mark.parametrize("text,ws,nonword,space", [
    ("", [""], [""], [""]),
    (" ", [], [], []),
    (" a  b ", ["", "a", "b"], ["", "a", "b"], ["", "a", "", "b"]),
    ("tópico año", ["tópico", "año"], ["t", "pico", "a", "o"], ["tópico", "año"]),
    ("¡Hola, mundo!", ["¡Hola,", "mundo!"], ["", "hola", "mundo"], ["¡hola,", "mundo!"]),
    ("foo_bar l'eau", ["foo_bar", "l'eau"], ["foo_bar", "l", "eau"], ["foo_bar", "l'eau"]),
    ("a b\tc\x0bd", ["a b", "c", "d"], ["a", "b", "c", "d"], ["a b\tc\x0bd"]),
])
def test_tokenizers_follow_java_split(spark, text, ws, nonword, space):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(whitespace_tokens(F.col("t")).alias("a"), nonword_tokens(F.col("t")).alias("b"),
                    space_tokens(F.col("t")).alias("c")).collect()[0]
    assert (row["a"], row["b"], row["c"]) == (ws, nonword, space)


def test_long_trailing_run_is_fast(spark):
    df = spark.createDataFrame([("a" + " " * 50000 + "b" + " " * 50000,)], "t string")
    assert df.select(F.size(whitespace_tokens(F.col("t")))).collect()[0][0] == 2


def test_top_words_rank_and_order(spark):
    books = books_of(spark, ["b a c a b a d"])
    rows = [tuple(r) for r in words.top_words(books, n=3).collect()]
    assert rows == [(1, "a", 3), (2, "b", 2), (3, "c", 1)]


def test_word_count_is_ordered(spark):
    root = data_dir("0.01")
    rows = words.word_count(read_table(spark, root, "books")).collect()
    keys = [(-r["Count"], r["Word"]) for r in rows]
    assert keys == sorted(keys)


@pytest.mark.parametrize("query,sql", [
    (words.word_count_query, words.WORD_COUNT_SQL),
    (words.long_word_count_query, words.LONG_WORD_COUNT_SQL),
    (words.prefix_word_count_query, words.PREFIX_WORD_COUNT_SQL),
    (words.frequent_word_total_query, words.FREQUENT_WORD_TOTAL_SQL),
    (words.frequent_word_count_query, words.FREQUENT_WORD_COUNT_SQL),
    (words.top_words_query, words.TOP_WORDS_SQL),
    (words.nonword_word_count_query, words.NONWORD_WORD_COUNT_SQL),
    (words.word_count_by_lang_query, words.WORD_COUNT_BY_LANG_SQL),
    (words.word_count_by_book_query, words.WORD_COUNT_BY_BOOK_SQL),
    (words.vocabulary_size_query, words.VOCABULARY_SIZE_SQL),
])
@pytest.mark.parametrize("scale", ["0.01", "odd"])
def test_matches_reference_sql(spark, query, sql, scale):
    root = data_dir(scale) if scale != "odd" else data_dir("0.001").replace("sf0.001", "odd")
    assert_same_rows(query(spark, root), sql, root)


def test_word_count_job_writes_one_csv(spark, scratch):
    import os
    corpus = os.path.join(scratch, "corpus", "es")
    os.makedirs(corpus)
    for i, t in enumerate(TEXTS):
        with open(os.path.join(corpus, f"{i}.txt"), "w", encoding="utf-8") as fh:
            fh.write(t)
    out = os.path.join(scratch, "out")
    words.run_word_count(spark, os.path.join(scratch, "corpus"), out, show=0)
    parts = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(parts) == 1 and not os.path.exists(os.path.join(out, "_SUCCESS"))
    back = spark.read.csv(out, header=True)
    assert back.count() == 10
    assert back.first()["Count"] == "2"
    # A zero-byte file counts as one empty word.
    blanks = lambda: sum(r["Count"] for r in words.word_count(
        scan_corpus(spark, os.path.join(scratch, "corpus"))).where("Word = ''").collect())
    before = blanks()
    open(os.path.join(corpus, "empty + file.txt"), "w").close()
    assert blanks() == before + 1
