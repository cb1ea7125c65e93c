import math

import pytest

from brook.plans import corpus, words
from brook.sources.tables import read_table
from conftest import data_dir
from oracle import assert_same_rows, duckdb_rows

ODD = "odd"


def root_of(scale):
    return data_dir("0.001").replace("sf0.001", "odd") if scale == ODD else data_dir(scale)


def books_of(spark, texts):
    rows = [(i + 1, f"corpus/books/x/{i}.txt", None, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "book_id long, path string, lang string, text string")


def shuffled(df, metric):
    """A metric summed over all shuffles of a query, once it has run."""
    def total(plan):
        kind = plan.getClass().getSimpleName()
        below = [plan.children().apply(i) for i in range(plan.children().size())]
        below += [plan.executedPlan()] if kind == "AdaptiveSparkPlanExec" else [plan.plan()] if kind.endswith("QueryStageExec") else []
        own = plan.metrics().apply(metric).value() if kind == "ShuffleExchangeExec" else 0
        return own + sum(map(total, below))

    df.collect()
    return total(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize("query,sql", [
    (corpus.document_frequency_query, corpus.DOCUMENT_FREQUENCY_SQL),
    (corpus.tfidf_top_terms_query, corpus.TFIDF_TOP_TERMS_SQL),
    (corpus.book_stats_query, corpus.BOOK_STATS_SQL),
    (corpus.word_length_histogram_query, corpus.WORD_LENGTH_HISTOGRAM_SQL),
    (corpus.initial_letter_counts_query, corpus.INITIAL_LETTER_COUNTS_SQL),
    (corpus.bigram_count_query, corpus.BIGRAM_COUNT_SQL),
    (corpus.hapax_words_query, corpus.HAPAX_WORDS_SQL),
    (corpus.word_rank_query, corpus.WORD_RANK_SQL),
    (corpus.word_book_index_query, corpus.WORD_BOOK_INDEX_SQL),
    (corpus.duplicate_books_query, corpus.DUPLICATE_BOOKS_SQL),
])
@pytest.mark.parametrize("scale", ["0.01", ODD])
def test_matches_reference_sql(spark, query, sql, scale):
    root = root_of(scale)
    assert_same_rows(query(spark, root), sql, root)


def test_book_stats_edge_files(spark):
    books = books_of(spark, ["", " \t\n", "a -- a"])
    got = {r["book_id"]: (r["chars"], r["tokens"], r["distinct_words"], r["empty_words"])
           for r in corpus.book_stats(books).collect()}
    assert got == {1: (0, 1, 1, 1), 2: (3, 0, 0, 0), 3: (6, 3, 2, 1)}


def test_bigrams_skip_empty_words_and_books(spark):
    books = books_of(spark, ["a -- b a", "b", "a b"])
    got = {(r["first"], r["second"]): r["count"] for r in corpus.bigram_count(books).collect()}
    assert got == {("a", "b"): 2, ("b", "a"): 1}


def test_duplicates_include_empty_files(spark):
    books = books_of(spark, ["", "x", "", "x", "y", "X"])
    got = {r["book_id"]: (r["keeper_id"], r["copies"]) for r in corpus.duplicate_books(books).collect()}
    assert got == {1: (1, 2), 3: (1, 2), 2: (2, 2), 4: (2, 2)}


def test_approx_distinct_within_five_percent(spark):
    root = data_dir("0.01")
    books = read_table(spark, root, "books")
    exact = words.vocabulary_size(books).first()["distinct_words"]
    est = corpus.approx_distinct_words(books).first()["distinct_words_estimate"]
    assert abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", ["0.01", ODD])
def test_approx_top_words_heavy_hitters(spark, scale):
    root = root_of(scale)
    books = read_table(spark, root, "books")
    counts = {r["Word"]: r["Count"] for r in words.word_counts(books).collect()}
    n = sum(counts.values())
    got = {r["Word"]: r["approx_count"] for r in corpus.approx_top_words(books).collect()}
    must = {w for w, c in counts.items() if c >= 0.001 * n}
    assert must <= set(got)
    for w, c in got.items():
        assert counts[w] >= 0.0005 * n
        assert math.isclose(c, counts[w], rel_tol=0.01)


def test_word_rank_shares_sum_to_one(spark):
    df = corpus.word_rank_query(spark, data_dir("0.01"))
    assert math.isclose(sum(r["share"] for r in df.collect()), 1.0, rel_tol=1e-9)


def test_tfidf_reference_has_rows():
    cols, rows = duckdb_rows(corpus.TFIDF_TOP_TERMS_SQL, data_dir("0.001"))
    assert cols == ["book_id", "rank", "Word", "tfidf"] and rows


def test_tfidf_moves_each_word_of_a_book_about_twice(spark):
    """With tables too large to broadcast: once to the Word's document count, once to the book's total."""
    books = books_of(spark, [" ".join(f"w{b * 200 + i}" for i in range(400)) for b in range(20)])
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = shuffled(corpus.tfidf_top_terms(books), "shuffleRecordsWritten")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    vocabulary, words = 21 * 200, 20 * 400
    assert 2 * words < rows < 3 * words + 2 * vocabulary


def test_tfidf_adds_up_books_with_the_same_id(spark):
    books = books_of(spark, ["a b b", "a c", None, "--"]).union(books_of(spark, ["b d"]))
    got = {(r["book_id"], r["Word"]): (r["rank"], r["tfidf"]) for r in corpus.tfidf_top_terms(books).collect()}
    two = math.log(2.0)
    assert got == {(1, "b"): (1, 3 / 5 * two), (1, "d"): (2, 1 / 5 * two), (1, "a"): (3, 0.0),
                   (2, "c"): (1, 1 / 2 * two), (2, "a"): (2, 0.0)}


def test_bigrams_move_as_one_short_text(spark):
    """Each of these pairs and its count take 40 bytes between tasks; as two separate texts they would take 48."""
    texts = [" ".join(f"{a}ñ" for a in range(10 * b, 10 * b + 9)) for b in range(1, 9)]
    books = books_of(spark, [*texts, texts[0], None, "", "--", "x"])
    counts = corpus.bigram_count(books)
    assert shuffled(counts, "dataSize") <= 40 * 9 * 8
    got = {(r["first"], r["second"]): r["count"] for r in counts.collect()}
    assert got == {(f"{a}ñ", f"{a + 1}ñ"): 2 if a < 18 else 1 for b in range(1, 9) for a in range(10 * b, 10 * b + 8)}
