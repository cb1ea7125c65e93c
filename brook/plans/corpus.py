"""Corpus analytics built on the batch Words: document frequency, tf-idf, per-book
profiles, length and initial histograms, bigrams, ranks, an inverted index, exact
copies and bounded-memory estimates.

Tokens and Words are exactly those of :mod:`brook.plans.words`.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brook.functions.text import normalize_word, whitespace_tokens
from brook.operators.counting import count_by_key, top_k_per_group
from brook.operators.skew import spread_join
from brook.plans.words import corpus_tokens, word_counts
from brook.session import stage
from brook.sources.tables import read_table


def _book_words(text: F.Column) -> F.Column:
    """The Words of one text as an array, in text order."""
    return F.transform(whitespace_tokens(text), normalize_word)


def document_frequency(books: DataFrame) -> DataFrame:
    """Number of distinct books containing each Word.

    A single distinct aggregate is planned with one shuffle on Word: partial
    aggregation on (Word, book_id) first, so a hot Word sends one row per book and task.
    """
    tokens = corpus_tokens(books, ["book_id"])
    return tokens.groupBy("Word").agg(F.countDistinct("book_id").alias("books"))


def term_frequencies(books: DataFrame) -> DataFrame:
    """Occurrences of each non-empty Word per book: ``book_id``, ``Word``, ``n``."""
    tokens = corpus_tokens(books, ["book_id"]).filter(F.col("Word") != "")
    return count_by_key(tokens, ["book_id", "Word"], "n")


def tfidf_top_terms(books: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` Words of each book with the highest tf * ln(N / df).

    tf is relative to the book's non-empty tokens; N counts books with at least one
    non-empty Word. Ranking is exact per book through a salted two-stage top-k, so a
    book with a huge vocabulary is ranked by many tasks. The same parts of a book serve
    the join with its total, so each task drops what is not in its part's first ``k``
    before the next shuffle.
    """
    parts = 8
    tf = stage(term_frequencies(books), "term_frequencies")
    n_books = tf.select("book_id").distinct().count()
    if n_books == 0:
        return tf.select(
            "book_id", F.lit(0).cast("int").alias("rank"), "Word",
            F.lit(0.0).alias("tfidf"),
        ).limit(0)
    totals = tf.groupBy("book_id").agg(F.sum("n").alias("total"))
    df = tf.groupBy("Word").agg(F.count(F.lit(1)).alias("df"))
    # A Word has one row a book at most, so the vocabulary need not be repeated to spread them.
    with_df = spread_join(tf, df, ["Word"], parts=1)
    scored = (
        spread_join(with_df, totals, ["book_id"], parts=parts, deal=F.xxhash64("Word"))
        .select(
            "book_id", "Word",
            ((F.col("n") / F.col("total")) * F.log(F.lit(float(n_books)) / F.col("df")))
            .alias("tfidf"),
        )
    )
    top = top_k_per_group(
        scored, ["book_id"], [F.col("tfidf").desc(), F.col("Word").asc()], k,
        salt_by=["Word"], salt_buckets=parts,
    )
    return top.select("book_id", "rank", "Word", "tfidf")


def book_stats(books: DataFrame) -> DataFrame:
    """Per-book size profile, computed row by row without a shuffle."""
    words = _book_words(F.col("text"))
    return books.select(
        "book_id", "path", "lang",
        F.length("text").cast("long").alias("chars"),
        F.size(words).cast("long").alias("tokens"),
        F.size(F.array_distinct(words)).cast("long").alias("distinct_words"),
        F.size(F.filter(words, lambda w: w == "")).cast("long").alias("empty_words"),
    )


def word_length_histogram(books: DataFrame) -> DataFrame:
    """Tokens and distinct Words per Word length in code points."""
    counts = word_counts(books)
    return counts.groupBy(F.length("Word").cast("int").alias("length")).agg(
        F.sum("Count").cast("long").alias("tokens"),
        F.count(F.lit(1)).alias("words"),
    )


def initial_letter_counts(books: DataFrame) -> DataFrame:
    """Tokens and distinct Words per first character of non-empty Words."""
    counts = word_counts(books).filter(F.col("Word") != "")
    return counts.groupBy(F.substring("Word", 1, 1).alias("initial")).agg(
        F.sum("Count").cast("long").alias("tokens"),
        F.count(F.lit(1)).alias("words"),
    )


def bigram_count(books: DataFrame) -> DataFrame:
    """Occurrences of consecutive non-empty Word pairs within a book.

    Pairs are formed inside each row from the book's Word array and its shift by one,
    so no window or shuffle is needed before the count. A pair is counted as one text,
    which takes less room than two; Words hold no spaces, so it splits again exactly.
    """
    words = F.filter(_book_words(F.col("text")), lambda w: w != "")
    pairs = books.select(words.alias("w")).select(
        F.explode(
            F.arrays_zip(
                F.slice("w", 1, F.greatest(F.size("w") - 1, F.lit(0))).alias("first"),
                F.slice("w", 2, F.greatest(F.size("w") - 1, F.lit(0))).alias("second"),
            )
        ).alias("p")
    ).select(F.concat_ws(" ", "p.first", "p.second").alias("pair"))
    return count_by_key(pairs, "pair", "count").select(
        F.substring_index("pair", " ", 1).alias("first"),
        F.substring_index("pair", " ", -1).alias("second"), "count")


def hapax_words(books: DataFrame) -> DataFrame:
    """Words occurring exactly once in the corpus, with the book holding them."""
    tokens = corpus_tokens(books, ["book_id"])
    return (
        tokens.groupBy("Word")
        .agg(F.count(F.lit(1)).alias("n"), F.min("book_id").alias("book_id"))
        .filter(F.col("n") == 1)
        .select("Word", "book_id")
    )


def word_rank(books: DataFrame) -> DataFrame:
    """Every Word with its dense frequency rank and share of all tokens.

    The dense rank is the position of the Word's Count among the distinct Count
    values. Those number at most sqrt(2 * tokens), so the ranking window runs over
    that small table, not over the vocabulary, and is joined back on Count.
    """
    counts = word_counts(books)
    levels = counts.groupBy("Count").agg(F.count(F.lit(1)).alias("words"))
    everything = Window.partitionBy()
    ranked = levels.select(
        "Count",
        F.row_number().over(Window.orderBy(F.col("Count").desc())).cast("long").alias("rank"),
        F.sum(F.col("Count") * F.col("words")).over(everything).alias("total"),
    )
    return counts.join(ranked, "Count").select(
        "Word", "Count", "rank", (F.col("Count") / F.col("total")).alias("share")
    )


def word_book_index(books: DataFrame) -> DataFrame:
    """Inverted index: each non-empty Word with the sorted distinct books holding it."""
    pairs = corpus_tokens(books, ["book_id"]).filter(F.col("Word") != "")
    return pairs.groupBy("Word").agg(F.array_sort(F.collect_set("book_id")).alias("book_ids"))


def duplicate_books(books: DataFrame) -> DataFrame:
    """Books whose text equals another book's text, with the group's keeper and size.

    Texts are grouped by their SHA-256 digest and length, so full texts never travel
    through a shuffle. The group summary is joined back on the digest, with the books of
    one group dealt over several tasks.
    """
    keyed = books.select(
        "book_id", "path",
        F.sha2(F.col("text"), 256).alias("digest"), F.length("text").alias("len"),
    )
    groups = (
        keyed.groupBy("digest", "len")
        .agg(F.min("book_id").alias("keeper_id"), F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )
    return spread_join(keyed, groups, ["digest", "len"]).select("book_id", "path", "keeper_id", "copies")


def approx_distinct_words(books: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct Words, without a shuffle of Words."""
    return corpus_tokens(books).agg(
        F.approx_count_distinct("Word", rsd=rsd).cast("double").alias("distinct_words_estimate")
    )


def approx_top_words(
    books: DataFrame, phi: float = 0.001, tracked: int = 100000
) -> DataFrame:
    """Heavy hitters: every Word holding at least ``phi`` of all tokens.

    Pass one merges per-task frequent-items sketches into at most ``ceil(2 / phi)``
    candidates (a bound independent of the data) together with the token total. Pass
    two counts only those candidates, so its aggregation state is bounded too; the
    candidate list is broadcast because its size is bounded by construction.
    """
    k = int(math.ceil(2.0 / phi))
    tokens = corpus_tokens(books)
    sketch = tokens.agg(
        F.expr(f"approx_top_k(Word, {k}, {tracked})").alias("top"),
        F.count(F.lit(1)).alias("n"),
    )
    candidates = stage(sketch.select(F.explode("top").alias("c"), "n").select(
        F.col("c.item").alias("Word"), "n"
    ), "heavy_hitters")
    counted = count_by_key(tokens.join(F.broadcast(candidates.select("Word")), "Word"), "Word")
    return (
        counted.join(F.broadcast(candidates), "Word")
        .filter(F.col("Count") >= F.lit(phi) * F.col("n"))
        .select("Word", F.col("Count").cast("double").alias("approx_count"))
    )


# Query forms over the stored tables under ``root``.

def _books(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "books")


def document_frequency_query(spark: SparkSession, root: str) -> DataFrame:
    return document_frequency(_books(spark, root))


def tfidf_top_terms_query(spark: SparkSession, root: str) -> DataFrame:
    return tfidf_top_terms(_books(spark, root))


def book_stats_query(spark: SparkSession, root: str) -> DataFrame:
    return book_stats(_books(spark, root))


def word_length_histogram_query(spark: SparkSession, root: str) -> DataFrame:
    return word_length_histogram(_books(spark, root))


def initial_letter_counts_query(spark: SparkSession, root: str) -> DataFrame:
    return initial_letter_counts(_books(spark, root))


def bigram_count_query(spark: SparkSession, root: str) -> DataFrame:
    return bigram_count(_books(spark, root))


def hapax_words_query(spark: SparkSession, root: str) -> DataFrame:
    return hapax_words(_books(spark, root))


def word_rank_query(spark: SparkSession, root: str) -> DataFrame:
    return word_rank(_books(spark, root))


def word_book_index_query(spark: SparkSession, root: str) -> DataFrame:
    return word_book_index(_books(spark, root))


def duplicate_books_query(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_books(_books(spark, root))


def approx_distinct_words_query(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_words(_books(spark, root))


def approx_top_words_query(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_words(_books(spark, root))


# Reference SQL (DuckDB) over views named after the tables.

_TOKENS_SQL = """
WITH t AS (
  SELECT book_id, text, regexp_replace(text, '[ \\t\\n\\x0B\\f\\r]+$', '') AS u FROM books
), w AS (
  SELECT book_id, unnest(regexp_split_to_array(u, '[ \\t\\n\\x0B\\f\\r]+')) AS tok,
         generate_subscripts(regexp_split_to_array(u, '[ \\t\\n\\x0B\\f\\r]+'), 1) AS pos
  FROM t WHERE u <> '' OR text = ''
), tokens AS (
  SELECT book_id, pos,
         regexp_replace(lower(tok), '[^a-z0-9áàâäéèêëíìîïóòôöúùûüñ]', '', 'g') AS "Word"
  FROM w
)
"""

DOCUMENT_FREQUENCY_SQL = _TOKENS_SQL + """
SELECT "Word", count(DISTINCT book_id)::BIGINT AS books FROM tokens GROUP BY 1
"""

TFIDF_TOP_TERMS_SQL = _TOKENS_SQL + """
, tf AS (SELECT book_id, "Word", count(*) AS n FROM tokens WHERE "Word" <> '' GROUP BY 1, 2)
, tot AS (SELECT book_id, sum(n) AS total FROM tf GROUP BY 1)
, df AS (SELECT "Word", count(*) AS df FROM tf GROUP BY 1)
, nb AS (SELECT count(DISTINCT book_id) AS nb FROM tf)
, s AS (
  SELECT tf.book_id, tf."Word", (n::DOUBLE / total) * ln(nb.nb::DOUBLE / df) AS tfidf
  FROM tf JOIN tot USING (book_id) JOIN df USING ("Word"), nb
)
SELECT book_id, rank::INTEGER AS rank, "Word", tfidf FROM (
  SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY tfidf DESC, "Word") AS rank FROM s
) WHERE rank <= 10
"""

BOOK_STATS_SQL = _TOKENS_SQL + """
, per AS (
  SELECT book_id, count(*) AS tokens, count(DISTINCT "Word") AS distinct_words,
         count(*) FILTER (WHERE "Word" = '') AS empty_words
  FROM tokens GROUP BY 1
)
SELECT b.book_id, b.path, b.lang, length(b.text)::BIGINT AS chars,
       coalesce(per.tokens, 0)::BIGINT AS tokens,
       coalesce(per.distinct_words, 0)::BIGINT AS distinct_words,
       coalesce(per.empty_words, 0)::BIGINT AS empty_words
FROM books b LEFT JOIN per USING (book_id)
"""

WORD_LENGTH_HISTOGRAM_SQL = _TOKENS_SQL + """
SELECT length("Word")::INTEGER AS length, count(*)::BIGINT AS tokens,
       count(DISTINCT "Word")::BIGINT AS words
FROM tokens GROUP BY 1
"""

INITIAL_LETTER_COUNTS_SQL = _TOKENS_SQL + """
SELECT substr("Word", 1, 1) AS initial, count(*)::BIGINT AS tokens,
       count(DISTINCT "Word")::BIGINT AS words
FROM tokens WHERE "Word" <> '' GROUP BY 1
"""

BIGRAM_COUNT_SQL = _TOKENS_SQL + """
, ne AS (
  SELECT book_id, "Word", row_number() OVER (PARTITION BY book_id ORDER BY pos) AS i
  FROM tokens WHERE "Word" <> ''
)
SELECT a."Word" AS first, b."Word" AS second, count(*)::BIGINT AS count
FROM ne a JOIN ne b ON a.book_id = b.book_id AND b.i = a.i + 1
GROUP BY 1, 2
"""

HAPAX_WORDS_SQL = _TOKENS_SQL + """
SELECT "Word", min(book_id) AS book_id FROM tokens GROUP BY 1 HAVING count(*) = 1
"""

WORD_RANK_SQL = _TOKENS_SQL + """
, c AS (SELECT "Word", count(*)::BIGINT AS "Count" FROM tokens GROUP BY 1)
SELECT "Word", "Count", dense_rank() OVER (ORDER BY "Count" DESC)::BIGINT AS rank,
       "Count"::DOUBLE / sum("Count") OVER () AS share
FROM c
"""

WORD_BOOK_INDEX_SQL = _TOKENS_SQL + """
SELECT "Word", list_sort(list(DISTINCT book_id)) AS book_ids
FROM tokens WHERE "Word" <> '' GROUP BY 1
"""

DUPLICATE_BOOKS_SQL = """
SELECT book_id, path, min(book_id) OVER (PARTITION BY text) AS keeper_id,
       count(*) OVER (PARTITION BY text) AS copies
FROM books QUALIFY count(*) OVER (PARTITION BY text) >= 2
"""
