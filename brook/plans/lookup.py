"""Lookups of requested words against stored frequency tables.

Requests are taken exactly as typed: no trimming, case folding or Unicode
normalization, so ``"Tralo"`` never matches ``"tralo"``. A stored row with a NULL Word
(an empty word read back from CSV) never matches anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brook.operators.skew import spread_join
from brook.plans.messages import message_words, new_words
from brook.plans.words import corpus_tokens, word_counts
from brook.session import run_folder, stage
from brook.sources.files import csv_writer, scan_csv, write_csv
from brook.sources.tables import read_table, stream_table
from brook.streaming.merge import merge_into_partitions
from brook.streaming.run import append_files, await_all, print_batches


def stored_words(table: DataFrame) -> DataFrame:
    """The distinct non-NULL Words of a stored table."""
    return table.select("Word").filter(F.col("Word").isNotNull()).distinct()


def answer_requests(requests: DataFrame, table: DataFrame) -> DataFrame:
    """Stateless inner equi-join of request lines with the stored table.

    Works on a stream of requests as well as a batch. Each matching stored row answers
    (so duplicate stored Words answer twice); the planner broadcasts the stored side
    when its measured size is under the broadcast threshold. Otherwise both are shuffled. Equal
    requests of a batch are counted first. Those of a stream are dealt over several tasks, by
    numbers that follow their order in the source, which a repeated task reads again.
    """
    asked = requests.withColumnRenamed("value", "Word")
    stored = table.select("Word", "Count").filter(F.col("Word").isNotNull())
    if asked.isStreaming:
        numbers = F.floor(F.rand(1) * 1_000_000)
        return spread_join(asked, stored, ["Word"], deal=numbers).select("Word", "Count")
    times = asked.groupBy("Word").agg(F.count("*").cast("int").alias("times"))
    return times.join(stored, "Word").select("Word", "Count", F.explode(F.sequence(F.lit(1), "times")).alias("_")).drop("_")


def run_word_lookup(
    spark: SparkSession,
    table_path: str,
    requests: DataFrame,
    output: str,
    checkpoint: str,
    console: bool = True,
    available_now: bool = True,
):
    """Entry point of the live lookup: CSV table + request line stream -> answers.

    ``requests`` is a streaming DataFrame with a ``value`` column, for instance
    ``spark.readStream.format("socket")`` or a replayed table. Answers are appended to
    ``output``; with ``console`` every micro-batch is also printed by a second query.
    """
    table = scan_csv(spark, table_path).select("Word", "Count").cache()
    answers = answer_requests(requests, table)
    started = [append_files(answers, output, checkpoint, available_now=available_now)]
    if console:
        started.append(print_batches(
            answer_requests(requests, table), available_now=available_now,
            checkpoint=f"{checkpoint}-console"))
    return started


def word_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Answer every lookup request, read as a stream, from the stored word table."""
    folder = run_folder(spark, "word_lookup")
    table = read_table(spark, root, "word_table")
    answers = answer_requests(stream_table(spark, root, "lookup_requests"), table)
    await_all([append_files(answers, f"{folder}/answers", f"{folder}/checkpoint")])
    return spark.read.parquet(f"{folder}/answers")


def book_word_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Lookup against the CSV that the batch word count writes from the books.

    The counts are written as CSV with a header and read back with every column as
    text, so Count arrives as decimal digits and the empty Word as NULL.
    """
    folder = run_folder(spark, "book_word_lookup")
    # The lookup needs a CSV table, not one ordered file: write it in parallel parts.
    write_csv(word_counts(read_table(spark, root, "books")), f"{folder}/counts",
              single_file=False)
    table = scan_csv(spark, f"{folder}/counts")
    answers = answer_requests(stream_table(spark, root, "lookup_requests"), table)
    await_all([append_files(answers, f"{folder}/answers", f"{folder}/checkpoint")])
    return spark.read.parquet(f"{folder}/answers")


def lookup_misses(requests: DataFrame, table: DataFrame) -> DataFrame:
    """Requested values no stored Word equals, with how often each was asked."""
    asked = requests.groupBy("value").agg(F.count(F.lit(1)).alias("requests"))
    return asked.join(stored_words(table).withColumnRenamed("Word", "value"), "value", "left_anti")


def lookup_hit_rate(requests: DataFrame, table: DataFrame) -> DataFrame:
    """Per UTC minute of arrival: requests, hits and their ratio.

    Requests are counted per minute and word before the stored Words are looked up, so a
    word that is asked for very often costs the join one row a minute.
    """
    known = stored_words(table).select(F.col("Word").alias("value"), F.lit(1).alias("hit"))
    minute = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 60) * 60)
    asked = requests.groupBy(minute.alias("minute"), "value").agg(F.count(F.lit(1)).alias("n"))
    return (
        asked.join(known, "value", "left").groupBy("minute")
        .agg(F.sum("n").alias("requests"),
             F.sum(F.when(F.col("hit") == 1, F.col("n")).otherwise(0)).alias("hits"))
        .withColumn("hit_rate", F.col("hits") / F.col("requests"))
    )


def live_count_lookup(
    requests: DataFrame, records: DataFrame, bucket_seconds: int = 60
) -> DataFrame:
    """Each request with the running count of its word as of the request's time.

    Occurrences are message words per the streaming tokenizer, stamped with the record
    timestamp. The running count is an exact prefix sum split in two levels so that a
    hot word is never ordered by one task: per-(word, time bucket) totals are summed
    over earlier buckets, and only rows inside one bucket are ordered together.
    Occurrences count when their time is at or before the request's time.
    """
    asked = requests.select(F.col("value").alias("word"), "timestamp")
    wanted = asked.select("word").distinct()
    occurrences = stage(
        spread_join(
            message_words(records, ["timestamp"])
            .groupBy("word", "timestamp").agg(F.count(F.lit(1)).alias("n")),
            wanted, ["word"], "left_semi"),
        "word_occurrences",
    )
    bucket = F.floor(F.unix_micros("timestamp") / (bucket_seconds * 1_000_000))
    events = (
        occurrences.select("word", "timestamp", "n", F.lit(0).alias("kind"))
        .unionByName(asked.select("word", "timestamp", F.lit(0).cast("long").alias("n"),
                                  F.lit(1).alias("kind")))
        .withColumn("bucket", bucket)
    )
    per_bucket = events.groupBy("word", "bucket").agg(F.sum("n").alias("bucket_n"))
    earlier = Window.partitionBy("word").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = per_bucket.select(
        "word", "bucket", F.coalesce(F.sum("bucket_n").over(earlier), F.lit(0)).alias("carry")
    )
    within = Window.partitionBy("word", "bucket").orderBy("timestamp", "kind").rowsBetween(
        Window.unboundedPreceding, 0)
    running = events.withColumn("run", F.sum("n").over(within)).filter(F.col("kind") == 1)
    return running.join(carry, ["word", "bucket"]).select(
        F.col("word").alias("value"), "timestamp",
        (F.col("carry") + F.col("run")).cast("long").alias("count"),
    )


def lookup_latency(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Per distinct requested value: its first request, the first sighting of an equal
    word on the text-lines topic (NULL if never seen) and the delay between them in
    seconds (negative when a word was asked for before it first appeared)."""
    asked = requests.groupBy("value").agg(F.min("timestamp").alias("first_requested"))
    seen = new_words(records).select(F.col("word").alias("value"), "first_seen")
    delay = (F.unix_micros("first_requested") - F.unix_micros("first_seen")) / 1e6
    return asked.join(seen, "value", "left").select(
        "value", "first_requested", "first_seen", delay.alias("latency_s"))


def word_table_status(table: DataFrame) -> DataFrame:
    """Every stored row with its status: ok, null_word, bad_count or duplicate_word.

    Rules apply in that order of precedence: a NULL or empty Word; a Count that is not
    plain ASCII digits or exceeds the signed 64-bit range; a Word shared with another
    row passing the first two rules.
    """
    # \z, not $: in Java regex $ also matches before a final line break.
    digits = F.col("Count").rlike("^[0-9]+\\z")
    significant = F.regexp_replace("Count", "^0+(?=[0-9])", "")
    fits = (F.length(significant) < 19) | (
        (F.length(significant) == 19) & (significant <= F.lit("9223372036854775807"))
    )
    first = (
        F.when(F.col("Word").isNull() | (F.col("Word") == ""), F.lit("null_word"))
        .when(F.col("Count").isNull() | ~digits | ~fits, F.lit("bad_count"))
    )
    marked = table.select("Word", "Count").withColumn("_first", first)
    shared = (
        marked.filter(F.col("_first").isNull())
        .groupBy("Word").agg(F.count(F.lit(1)).alias("_rows"))
        .filter(F.col("_rows") > 1).select("Word", F.lit(True).alias("_dup"))
    )
    return marked.join(shared, "Word", "left").select(
        "Word", "Count",
        F.coalesce(
            F.col("_first"),
            F.when(F.col("_dup"), F.lit("duplicate_word")),
            F.lit("ok"),
        ).alias("status"),
    )


def split_word_table(table: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write ok rows to a clean CSV table and all others, with status, to a quarantine."""
    checked = word_table_status(table).persist()
    write_csv(checked.filter(F.col("status") == "ok").select("Word", "Count"), clean_path,
              single_file=False)
    write_csv(checked.filter(F.col("status") != "ok"), quarantine_path, single_file=False)
    checked.unpersist()


def word_table_refresh(table: DataFrame, books: DataFrame) -> DataFrame:
    """Stored table after upserting fresh book counts (empty Word excluded).

    Recounted Words get the single fresh row; other stored rows with a non-NULL Word
    stay unchanged, duplicates included; rows with a NULL Word are dropped.
    """
    fresh = stage(word_counts(books).filter(F.col("Word") != "").select(
        "Word", F.col("Count").cast("string").alias("Count")), "fresh_counts")
    kept = table.select("Word", "Count").filter(F.col("Word").isNotNull()).join(
        fresh.select("Word"), "Word", "left_anti")
    return fresh.unionByName(kept)


def _word_bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64("Word"), F.lit(buckets)).cast("int")


def bucket_word_table(table: DataFrame, path: str, buckets: int = 64) -> None:
    """Write a stored frequency table to a new folder as bucketed CSV with a header.

    Rows with a NULL Word are left out; ``bucket=<n>`` folders split the Words by hash.
    This is the layout :func:`refresh_word_table` merges into.
    """
    rows = (
        table.select("Word", "Count").filter(F.col("Word").isNotNull())
        .withColumn("bucket", _word_bucket(buckets))
    )
    csv_writer(rows.write.partitionBy("bucket")).csv(path)


def refresh_word_table(books: DataFrame, table: str, staging: str, buckets: int = 64) -> None:
    """Upsert fresh book counts into the bucketed CSV table at ``table``, in place.

    A refresh rewrites only the buckets holding recounted or new Words; the other
    buckets' files stay untouched. ``buckets`` must match the table's layout and
    ``staging`` must be a fresh folder per refresh.
    """
    fresh = word_counts(books).filter(F.col("Word") != "").select(
        "Word", F.col("Count").cast("string").alias("Count"), _word_bucket(buckets).alias("bucket"))

    def combine(rows: DataFrame) -> DataFrame:
        incoming = rows.filter(F.col("_incoming") == 1).select("Word", "Count", "bucket")
        kept = rows.filter((F.col("_incoming") == 0) & F.col("Word").isNotNull()).select(
            "Word", "Count", "bucket").join(incoming.select("Word"), "Word", "left_anti")
        return incoming.unionByName(kept)

    merge_into_partitions(fresh, table, "bucket", combine, staging, fmt="csv")


def lexicon_coverage(books: DataFrame, table: DataFrame) -> DataFrame:
    """Per language folder: tokens, tokens whose Word the stored table holds, and share.

    Every lang of the books has a row, also one whose books hold no tokens (coverage
    NULL then).
    """
    per_word = corpus_tokens(books, ["lang"]).groupBy("lang", "Word").agg(
        F.count(F.lit(1)).alias("n"))
    known = stored_words(table).filter(F.col("Word") != "").select(
        "Word", F.lit(1).alias("known"))
    per_lang = per_word.join(known, "Word", "left").groupBy("lang").agg(
        F.sum("n").cast("long").alias("tokens"),
        F.coalesce(F.sum(F.when(F.col("known") == 1, F.col("n"))), F.lit(0))
        .cast("long").alias("covered"))
    langs = books.select("lang").distinct()
    return (
        langs.join(per_lang, langs["lang"].eqNullSafe(per_lang["lang"]), "left")
        .select(langs["lang"],
                F.coalesce(per_lang["tokens"], F.lit(0)).cast("long").alias("tokens"),
                F.coalesce(per_lang["covered"], F.lit(0)).cast("long").alias("covered"))
        .withColumn("coverage",
                    F.when(F.col("tokens") > 0, F.col("covered") / F.col("tokens")))
    )


# Query forms over the stored tables under ``root``.

def word_lookup_query(spark: SparkSession, root: str) -> DataFrame:
    return word_lookup(spark, root)


def book_word_lookup_query(spark: SparkSession, root: str) -> DataFrame:
    return book_word_lookup(spark, root)


def lookup_misses_query(spark: SparkSession, root: str) -> DataFrame:
    return lookup_misses(read_table(spark, root, "lookup_requests"),
                         read_table(spark, root, "word_table"))


def lookup_hit_rate_query(spark: SparkSession, root: str) -> DataFrame:
    return lookup_hit_rate(read_table(spark, root, "lookup_requests"),
                           read_table(spark, root, "word_table"))


def live_count_lookup_query(spark: SparkSession, root: str) -> DataFrame:
    return live_count_lookup(read_table(spark, root, "lookup_requests"),
                             read_table(spark, root, "line_records"))


def lookup_latency_query(spark: SparkSession, root: str) -> DataFrame:
    return lookup_latency(read_table(spark, root, "lookup_requests"),
                          read_table(spark, root, "line_records"))


def word_table_check_query(spark: SparkSession, root: str) -> DataFrame:
    return word_table_status(read_table(spark, root, "word_table"))


def word_table_refresh_query(spark: SparkSession, root: str) -> DataFrame:
    return word_table_refresh(read_table(spark, root, "word_table"),
                              read_table(spark, root, "books"))


def lexicon_coverage_query(spark: SparkSession, root: str) -> DataFrame:
    return lexicon_coverage(read_table(spark, root, "books"),
                            read_table(spark, root, "word_table"))


# Reference SQL (DuckDB) over views named after the tables.

WORD_LOOKUP_SQL = """
SELECT r.value AS "Word", t."Count" AS "Count"
FROM lookup_requests r JOIN word_table t ON r.value = t."Word"
"""

LOOKUP_MISSES_SQL = """
SELECT value, count(*)::BIGINT AS requests FROM lookup_requests r
WHERE NOT EXISTS (SELECT 1 FROM word_table t WHERE t."Word" = r.value)
GROUP BY 1
"""

LOOKUP_HIT_RATE_SQL = """
WITH f AS (
  SELECT to_timestamp(floor(epoch(r."timestamp") / 60) * 60) AS minute,
         CASE WHEN EXISTS (SELECT 1 FROM word_table t WHERE t."Word" = r.value) THEN 1 ELSE 0 END AS hit
  FROM lookup_requests r
)
SELECT minute, count(*)::BIGINT AS requests, sum(hit)::BIGINT AS hits,
       sum(hit)::DOUBLE / count(*) AS hit_rate
FROM f GROUP BY 1
"""

WORD_TABLE_CHECK_SQL = """
WITH m AS (
  SELECT "Word", "Count",
    CASE WHEN "Word" IS NULL OR "Word" = '' THEN 'null_word'
         WHEN "Count" IS NULL OR NOT regexp_full_match("Count", '[0-9]+')
              OR length(ltrim("Count", '0')) > 19
              OR (length(ltrim("Count", '0')) = 19 AND ltrim("Count", '0') > '9223372036854775807')
         THEN 'bad_count' END AS first
  FROM word_table
), d AS (
  SELECT "Word" FROM m WHERE first IS NULL GROUP BY 1 HAVING count(*) > 1
)
SELECT m."Word", m."Count",
       coalesce(first, CASE WHEN d."Word" IS NOT NULL THEN 'duplicate_word' END, 'ok') AS status
FROM m LEFT JOIN d ON m."Word" = d."Word" AND m.first IS NULL
"""

_TOKENS_SQL = """
WITH t AS (
  SELECT book_id, lang, text, regexp_replace(text, '[ \\t\\n\\x0B\\f\\r]+$', '') AS u FROM books
), w AS (
  SELECT lang, unnest(regexp_split_to_array(u, '[ \\t\\n\\x0B\\f\\r]+')) AS tok
  FROM t WHERE u <> '' OR text = ''
), tokens AS (
  SELECT lang, regexp_replace(lower(tok), '[^a-z0-9áàâäéèêëíìîïóòôöúùûüñ]', '', 'g') AS "Word"
  FROM w
)
"""

WORD_TABLE_REFRESH_SQL = _TOKENS_SQL + """
, fresh AS (SELECT "Word", count(*)::VARCHAR AS "Count" FROM tokens WHERE "Word" <> '' GROUP BY 1)
SELECT "Word", "Count" FROM fresh
UNION ALL
SELECT "Word", "Count" FROM word_table
WHERE "Word" IS NOT NULL AND "Word" NOT IN (SELECT "Word" FROM fresh)
"""

LEXICON_COVERAGE_SQL = _TOKENS_SQL + """
, k AS (SELECT DISTINCT "Word" FROM word_table WHERE "Word" IS NOT NULL AND "Word" <> '')
, per AS (
  SELECT lang, count(*) AS tokens, count(k."Word") AS covered
  FROM tokens LEFT JOIN k USING ("Word") GROUP BY 1
)
SELECT l.lang, coalesce(per.tokens, 0)::BIGINT AS tokens, coalesce(per.covered, 0)::BIGINT AS covered,
       CASE WHEN coalesce(per.tokens, 0) > 0 THEN per.covered::DOUBLE / per.tokens END AS coverage
FROM (SELECT DISTINCT lang FROM books) l LEFT JOIN per ON l.lang IS NOT DISTINCT FROM per.lang
"""

BOOK_WORD_LOOKUP_SQL = _TOKENS_SQL + """
, c AS (SELECT "Word", count(*)::VARCHAR AS "Count" FROM tokens WHERE "Word" <> '' GROUP BY 1)
SELECT r.value AS "Word", c."Count" FROM lookup_requests r JOIN c ON r.value = c."Word"
"""
