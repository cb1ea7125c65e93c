"""Batch word frequencies over a corpus of whole-file texts.

Input is a DataFrame with one row per file and a ``text`` column (plus ``book_id``,
``lang``, ``path`` where a query needs them). A token is a piece of the text split on
ASCII white space with Java's split rules; its Word is the token lower-cased with
every character outside ``a-z``, ``0-9`` and the Spanish accented letters deleted.
The empty Word (from tokens like ``--``) is a Word like any other unless a query
says otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.functions.text import normalize_word
from brook.operators.counting import (
    count_by_key,
    label_total,
    sort_by_count,
    sum_or_zero,
    top_rows,
)
from brook.operators.tokens import explode_tokens
from brook.sources.files import scan_corpus, write_csv
from brook.sources.tables import read_table


def corpus_tokens(books: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per token: the ``keep`` columns and the normalized ``Word``."""
    keep = list(keep)
    raw = explode_tokens(books, F.col("text"), keep, "whitespace", "_token")
    return raw.select(*keep, normalize_word(F.col("_token")).alias("Word"))


def word_counts(books: DataFrame) -> DataFrame:
    """Unordered ``Word``, ``Count`` over all tokens."""
    return count_by_key(corpus_tokens(books), "Word")


def word_count(books: DataFrame) -> DataFrame:
    """Frequency of every Word, ordered by Count descending, then Word."""
    return sort_by_count(word_counts(books))


def long_word_count(books: DataFrame, longer_than: int = 5) -> DataFrame:
    """Frequency of Words longer than ``longer_than`` code points, filtered before counting."""
    tokens = corpus_tokens(books).filter(F.length("Word") > longer_than)
    return sort_by_count(count_by_key(tokens, "Word"))


def prefix_word_count(books: DataFrame, prefix: str = "a") -> DataFrame:
    """Frequency of Words starting with ``prefix`` (``á`` does not start with ``a``)."""
    tokens = corpus_tokens(books).filter(F.col("Word").startswith(prefix))
    return sort_by_count(count_by_key(tokens, "Word"))


def frequent_word_total(books: DataFrame, more_than: int = 100) -> DataFrame:
    """Sum of the Counts of Words seen more than ``more_than`` times, as one labelled row."""
    frequent = word_counts(books).filter(F.col("Count") > more_than)
    return label_total(sum_or_zero(frequent, "Count", "Valor"), "Valor")


def frequent_word_count(books: DataFrame, more_than: int = 100) -> DataFrame:
    """How many Words occur more than ``more_than`` times, and their occurrences."""
    frequent = word_counts(books).filter(F.col("Count") > more_than)
    return frequent.agg(
        F.count(F.lit(1)).alias("words"),
        F.coalesce(F.sum("Count"), F.lit(0)).cast("long").alias("occurrences"),
    )


def top_words(books: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent Words with their rank (ties by Word)."""
    return top_rows(word_counts(books), n)


def nonword_word_count(books: DataFrame) -> DataFrame:
    """Word frequencies with the streaming tokenizer (split on ASCII non-word runs)."""
    words = explode_tokens(books, F.col("text"), tokenizer="nonword", name="word")
    return count_by_key(words, "word", "count")


def word_count_by_lang(books: DataFrame) -> DataFrame:
    """Word frequencies per language folder; books without a folder share a NULL lang."""
    return count_by_key(corpus_tokens(books, ["lang"]), ["lang", "Word"])


def word_count_by_book(books: DataFrame) -> DataFrame:
    """Term frequencies per book."""
    return count_by_key(corpus_tokens(books, ["book_id"]), ["book_id", "Word"])


def vocabulary_size(books: DataFrame) -> DataFrame:
    """One row: books read, tokens and distinct Words.

    The three figures come from one global aggregate over the union of a row per book
    and a row per distinct Word, so no join is needed.
    """
    per_book = books.select(
        F.lit(1).cast("long").alias("b"), F.lit(0).cast("long").alias("t"),
        F.lit(0).cast("long").alias("d"),
    )
    per_word = word_counts(books).select(
        F.lit(0).cast("long").alias("b"), F.col("Count").alias("t"),
        F.lit(1).cast("long").alias("d"),
    )
    both = per_book.unionByName(per_word)
    return both.agg(
        F.coalesce(F.sum("b"), F.lit(0)).cast("long").alias("books"),
        F.coalesce(F.sum("t"), F.lit(0)).cast("long").alias("tokens"),
        F.coalesce(F.sum("d"), F.lit(0)).cast("long").alias("distinct_words"),
    )


def run_word_count(
    spark: SparkSession,
    corpus: str,
    output: str,
    variant: str = "all",
    parameter: int | str | None = None,
    show: int = 20,
) -> DataFrame:
    """Entry point of the batch jobs: read a corpus folder, write one sorted CSV.

    ``variant`` is ``all`` (word_count), ``long`` (long_word_count), ``prefix``
    (prefix_word_count) or ``frequent_total`` (frequent_word_total). The folder
    ``output`` is replaced. The first ``show`` rows are printed for the count variants.
    """
    books = scan_corpus(spark, corpus)
    if variant == "all":
        result = word_count(books)
    elif variant == "long":
        result = long_word_count(books, 5 if parameter is None else int(parameter))
    elif variant == "prefix":
        result = prefix_word_count(books, "a" if parameter is None else str(parameter))
    elif variant == "frequent_total":
        result = frequent_word_total(books, 100 if parameter is None else int(parameter))
    else:
        raise ValueError(f"unknown variant {variant!r}")
    # Showing and writing are two actions; keep the (vocabulary-sized) result so the
    # corpus is tokenized once.
    result = result.persist()
    if variant != "frequent_total" and show:
        result.show(show, truncate=False)
    write_csv(result, output, single_file=True)
    return result


# Query forms over the stored tables under ``root``.

def word_count_query(spark: SparkSession, root: str) -> DataFrame:
    return word_count(read_table(spark, root, "books"))


def long_word_count_query(spark: SparkSession, root: str) -> DataFrame:
    return long_word_count(read_table(spark, root, "books"))


def prefix_word_count_query(spark: SparkSession, root: str) -> DataFrame:
    return prefix_word_count(read_table(spark, root, "books"))


def frequent_word_total_query(spark: SparkSession, root: str) -> DataFrame:
    return frequent_word_total(read_table(spark, root, "books"))


def frequent_word_count_query(spark: SparkSession, root: str) -> DataFrame:
    return frequent_word_count(read_table(spark, root, "books"))


def top_words_query(spark: SparkSession, root: str) -> DataFrame:
    return top_words(read_table(spark, root, "books"))


def nonword_word_count_query(spark: SparkSession, root: str) -> DataFrame:
    return nonword_word_count(read_table(spark, root, "books"))


def word_count_by_lang_query(spark: SparkSession, root: str) -> DataFrame:
    return word_count_by_lang(read_table(spark, root, "books"))


def word_count_by_book_query(spark: SparkSession, root: str) -> DataFrame:
    return word_count_by_book(read_table(spark, root, "books"))


def vocabulary_size_query(spark: SparkSession, root: str) -> DataFrame:
    return vocabulary_size(read_table(spark, root, "books"))


# Reference SQL (DuckDB) for the queries above, over views named after the tables.

_TOKENS_SQL = """
WITH t AS (
  SELECT book_id, lang, text,
         regexp_replace(text, '[ \\t\\n\\x0B\\f\\r]+$', '') AS u
  FROM books
), w AS (
  SELECT book_id, lang, unnest(regexp_split_to_array(u, '[ \\t\\n\\x0B\\f\\r]+')) AS tok
  FROM t WHERE u <> '' OR text = ''
), tokens AS (
  SELECT book_id, lang,
         regexp_replace(lower(tok), '[^a-z0-9áàâäéèêëíìîïóòôöúùûüñ]', '', 'g') AS "Word"
  FROM w
)
"""

WORD_COUNT_SQL = _TOKENS_SQL + """
SELECT "Word", count(*)::BIGINT AS "Count" FROM tokens GROUP BY 1 ORDER BY 2 DESC, 1
"""

LONG_WORD_COUNT_SQL = _TOKENS_SQL + """
SELECT "Word", count(*)::BIGINT AS "Count" FROM tokens WHERE length("Word") > 5
GROUP BY 1 ORDER BY 2 DESC, 1
"""

PREFIX_WORD_COUNT_SQL = _TOKENS_SQL + """
SELECT "Word", count(*)::BIGINT AS "Count" FROM tokens WHERE starts_with("Word", 'a')
GROUP BY 1 ORDER BY 2 DESC, 1
"""

FREQUENT_WORD_TOTAL_SQL = _TOKENS_SQL + """
, c AS (SELECT "Word", count(*) AS n FROM tokens GROUP BY 1)
SELECT 'Suma Total' AS "Concepto", coalesce(sum(n) FILTER (WHERE n > 100), 0)::BIGINT AS "Valor"
FROM c
"""

FREQUENT_WORD_COUNT_SQL = _TOKENS_SQL + """
, c AS (SELECT "Word", count(*) AS n FROM tokens GROUP BY 1)
SELECT count(*) FILTER (WHERE n > 100)::BIGINT AS words,
       coalesce(sum(n) FILTER (WHERE n > 100), 0)::BIGINT AS occurrences
FROM c
"""

TOP_WORDS_SQL = _TOKENS_SQL + """
, c AS (SELECT "Word", count(*)::BIGINT AS "Count" FROM tokens GROUP BY 1)
SELECT (row_number() OVER (ORDER BY "Count" DESC, "Word"))::INTEGER AS rank, "Word", "Count"
FROM c ORDER BY "Count" DESC, "Word" LIMIT 20
"""

NONWORD_WORD_COUNT_SQL = """
WITH t AS (
  SELECT lower(text) AS l FROM books
), u AS (
  SELECT l, regexp_replace(l, '[^a-zA-Z0-9_]+$', '') AS u FROM t
), w AS (
  SELECT unnest(regexp_split_to_array(u, '[^a-zA-Z0-9_]+')) AS word
  FROM u WHERE u <> '' OR l = ''
)
SELECT word, count(*)::BIGINT AS count FROM w GROUP BY 1
"""

WORD_COUNT_BY_LANG_SQL = _TOKENS_SQL + """
SELECT lang, "Word", count(*)::BIGINT AS "Count" FROM tokens GROUP BY 1, 2
"""

WORD_COUNT_BY_BOOK_SQL = _TOKENS_SQL + """
SELECT book_id, "Word", count(*)::BIGINT AS "Count" FROM tokens GROUP BY 1, 2
"""

VOCABULARY_SIZE_SQL = _TOKENS_SQL + """
SELECT (SELECT count(*) FROM books)::BIGINT AS books,
       (SELECT count(*) FROM tokens)::BIGINT AS tokens,
       (SELECT count(DISTINCT "Word") FROM tokens)::BIGINT AS distinct_words
"""
