"""Queries over the text-lines topic: running word counts, changelogs, windows,
first sightings, exactly-once landing, replay and topic health.

A message's value is decoded as UTF-8 (invalid sequences become U+FFFD); a NULL value
has no words. The streaming tokenizer lower-cases the text and splits it on runs of
ASCII non-word characters with Java's split rules; the single-space variant splits at
every single space.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brook.functions.codec import decode_long, encode_long, encode_utf8
from brook.functions.text import decode_utf8
from brook.operators.counting import count_by_key, top_k_per_group
from brook.operators.tokens import explode_tokens
from brook.session import path_exists, run_folder
from brook.sources.tables import read_table, table_path
from brook.sources.topics import publish, read_topic, stream_topic
from brook.streaming.run import append_files, await_all, for_each_batch

def message_words(records: DataFrame, keep: Sequence[str] = (),
                  tokenizer: str = "nonword") -> DataFrame:
    """One row per word occurrence: the ``keep`` columns and ``word``."""
    return explode_tokens(records, decode_utf8(F.col("value")), keep, tokenizer, "word")


def running_counts(records: DataFrame, tokenizer: str = "nonword",
                   once_per_record: bool = False) -> DataFrame:
    """Count of every word; on a stream, a running count kept in state.

    With ``once_per_record`` each (topic, partition, offset) is counted once: copies of
    a record landed twice are dropped first. The streaming dedup keeps one key per
    record in its state store (RocksDB on disk), since copies can arrive arbitrarily
    late and no watermark could bound them without losing counts.
    """
    if once_per_record:
        records = records.dropDuplicates(["topic", "partition", "offset"])
    return count_by_key(message_words(records, tokenizer=tokenizer), "word", "count")


def encode_counts(counts: DataFrame) -> DataFrame:
    """Counts as topic records: UTF-8 word key, 8-byte big-endian count value."""
    return counts.select(encode_utf8(F.col("word")).alias("key"),
                         encode_long(F.col("count")).alias("value"))


def decode_counts(records: DataFrame) -> DataFrame:
    """Changelog records back to ``word``, ``count``."""
    return records.select(decode_utf8(F.col("key")).alias("word"),
                          decode_long(F.col("value")).alias("count"))


def latest_counts(changelog: DataFrame) -> DataFrame:
    """The latest total per word of a changelog: counts only grow, so the greatest."""
    return decode_counts(changelog).groupBy("word").agg(F.max("count").alias("count"))


def render_counts(changelog: DataFrame, sep: str = " : ") -> DataFrame:
    """Each word's latest total as a ``word : count`` text line."""
    latest = latest_counts(changelog)
    return latest.select("word", "count",
                         F.concat(F.col("word"), F.lit(sep), F.col("count").cast("string"))
                         .alias("line"))


def run_streaming_word_count(
    spark: SparkSession,
    source: str,
    changelog: str,
    checkpoint: str,
    tokenizer: str = "nonword",
    once_per_record: bool = False,
    backend: str = "parquet",
    servers: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Entry point of the running word count: topic in, changelog topic out.

    Subscribes from the earliest record, keeps running counts in the state store and,
    per micro-batch, publishes only the words whose totals changed (update mode). The
    publish of batch ``b`` replaces that batch's output, so a replay after a failure
    writes it once. Restarting with the same ``checkpoint`` resumes without losing or
    recounting records.
    """
    stream = stream_topic(spark, source, backend, servers, "earliest",
                          max_files_per_trigger=max_files_per_trigger)
    counts = running_counts(stream, tokenizer, once_per_record)

    def publish_changes(batch: DataFrame, batch_id: int) -> None:
        publish(encode_counts(batch), changelog, "word-counts", backend, servers, batch_id)

    return for_each_batch(counts, publish_changes, checkpoint, "update", available_now)


def _word_count_via_stream(spark: SparkSession, root: str, tokenizer: str,
                           once_per_record: bool = False) -> DataFrame:
    folder = run_folder(spark, "streaming_word_count")
    query = run_streaming_word_count(
        spark, table_path(root, "line_records"), f"{folder}/changelog",
        f"{folder}/checkpoint", tokenizer, once_per_record)
    await_all([query])
    return read_topic(spark, f"{folder}/changelog").select("key", "value")


def streaming_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Final running counts of the text-lines topic, read back from the changelog."""
    return latest_counts(_word_count_via_stream(spark, root, "nonword"))


def space_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Final running counts with the single-space tokenizer."""
    return latest_counts(_word_count_via_stream(spark, root, "space"))


def exactly_once_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Final running counts counting each landed record once."""
    return latest_counts(_word_count_via_stream(spark, root, "nonword", once_per_record=True))


def render_count_changelog(spark: SparkSession, root: str) -> DataFrame:
    """The changelog of the running word count rendered as ``word : count`` lines."""
    return render_counts(_word_count_via_stream(spark, root, "nonword"))


def windowed_word_counts(records: DataFrame, width: str = "1 minute",
                         watermark: str | None = None) -> DataFrame:
    """Word counts per tumbling window of record time.

    With ``watermark`` (on a stream) the window state is dropped once the watermark
    passes the window's end, and append mode emits each window once.
    """
    if watermark:
        records = records.withWatermark("timestamp", watermark)
    words = message_words(records, ["timestamp"])
    counted = words.groupBy(F.window("timestamp", width).alias("w"), "word").agg(
        F.count(F.lit(1)).alias("count"))
    return counted.select(F.col("w.start").alias("window_start"),
                          F.col("w.end").alias("window_end"), "word", "count")


def run_windowed_word_count(spark: SparkSession, source: str, output: str, checkpoint: str,
                            watermark: str = "1 hour", available_now: bool = True):
    """Stream job: append each closed one-minute window's counts to ``output``."""
    stream = stream_topic(spark, source)
    return append_files(windowed_word_counts(stream, watermark=watermark), output,
                        checkpoint, available_now=available_now)


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Counts of the windows that a stopped :func:`run_windowed_word_count` job still holds open.

    They are read from the state in the job's checkpoint, which stays as it is: a restarted job
    goes on counting and appends the windows once they close.
    """
    state = spark.read.format("statestore").load(checkpoint)
    return state.select(F.col("key.window.start").alias("window_start"), F.col("key.window.end").alias("window_end"),
                        "key.word", "value.count")


def windowed_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Windows of the stored topic: those the stream job closed, and those open at its end."""
    folder = run_folder(spark, "windowed_word_count")
    records, closed, checkpoint = table_path(root, "line_records"), f"{folder}/closed", f"{folder}/checkpoint"
    await_all([run_windowed_word_count(spark, records, closed, checkpoint)])
    if not path_exists(spark, f"{checkpoint}/state/0/0"):  # no record came
        return windowed_word_counts(read_table(spark, root, "line_records"))
    return spark.read.parquet(closed).union(open_windows(spark, checkpoint))


def trending_words(records: DataFrame, width: str = "10 minutes", k: int = 5) -> DataFrame:
    """The ``k`` most frequent non-empty words of each tumbling window."""
    words = message_words(records, ["timestamp"]).filter(F.col("word") != "")
    counted = words.groupBy(F.window("timestamp", width).alias("w"), "word").agg(
        F.count(F.lit(1)).alias("count"))
    flat = counted.select(F.col("w.start").alias("window_start"),
                          F.col("w.end").alias("window_end"), "word", "count")
    top = top_k_per_group(flat, ["window_start", "window_end"],
                          [F.col("count").desc(), F.col("word").asc()], k, salt_by=["word"])
    return top.select("window_start", "window_end", "rank", "word", "count")


def burst_words(records: DataFrame, width_seconds: int = 600, history: int = 6,
                factor: float = 3.0, min_count: int = 5) -> DataFrame:
    """Words whose count in a tumbling window jumps far above their recent average.

    ``baseline`` is the word's mean count over the ``history`` preceding windows,
    windows without the word counting as 0. A word bursts in a window when its count
    is at least ``min_count`` and at least ``factor`` times the baseline. The empty word
    is left out. The history window per word spans at most the number of windows in
    the data's time range, however frequent the word.
    """
    words = message_words(records, ["timestamp"]).filter(F.col("word") != "")
    slot = F.floor(F.unix_seconds("timestamp") / width_seconds)
    counted = words.groupBy(slot.alias("slot"), "word").agg(F.count(F.lit(1)).alias("count"))
    before = Window.partitionBy("word").orderBy("slot").rangeBetween(-history, -1)
    scored = counted.withColumn(
        "baseline", F.coalesce(F.sum("count").over(before), F.lit(0)) / F.lit(float(history)))
    bursts = scored.filter((F.col("count") >= min_count)
                           & (F.col("count") >= F.col("baseline") * factor))
    return bursts.select(
        F.timestamp_seconds(F.col("slot") * width_seconds).alias("window_start"),
        F.timestamp_seconds((F.col("slot") + 1) * width_seconds).alias("window_end"),
        "word", "count", "baseline")


def new_words(records: DataFrame) -> DataFrame:
    """First record of every word: smallest timestamp, then partition, then offset."""
    words = message_words(records, ["timestamp", "partition", "offset"])
    first = words.groupBy("word").agg(
        F.min(F.struct("timestamp", "partition", "offset")).alias("f"))
    return first.select("word", F.col("f.timestamp").alias("first_seen"),
                        F.col("f.partition").alias("partition"),
                        F.col("f.offset").alias("offset"))


def vocabulary_growth(records: DataFrame) -> DataFrame:
    """Vocabulary of the topic over time: per UTC hour of record time, the words first
    seen in that hour and the distinct words seen up to its end.

    First sightings follow :func:`new_words`. The running total runs over the hour
    table, whose size is bounded by the time span, not by the data.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("first_seen") / 3600) * 3600)
    per_hour = new_words(records).groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("new_words"))
    so_far = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return per_hour.withColumn("vocabulary", F.sum("new_words").over(so_far).cast("long"))


def land_once(records: DataFrame) -> DataFrame:
    """Each record named by (topic, partition, offset) once, all columns unchanged."""
    return records.dropDuplicates(["topic", "partition", "offset"])


def run_record_dedup(spark: SparkSession, source: str, landing: str, checkpoint: str,
                     available_now: bool = True):
    """Stream job: append every topic record once to a landing folder."""
    return append_files(land_once(stream_topic(spark, source)), landing, checkpoint,
                        available_now=available_now)


def record_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The text-lines topic landed exactly once, read back from the landing folder."""
    folder = run_folder(spark, "record_dedup")
    await_all([run_record_dedup(spark, table_path(root, "line_records"), f"{folder}/landing",
                                f"{folder}/checkpoint")])
    return spark.read.parquet(f"{folder}/landing")


def subscriber_view(records: DataFrame, subscriber: str) -> DataFrame:
    """What one subscriber receives: partition, offset and the decoded line."""
    return records.select(F.lit(subscriber).alias("subscriber"), "partition", "offset",
                          decode_utf8(F.col("value")).alias("value"))


def run_topic_replay(spark: SparkSession, source: str, folder: str,
                     subscribers: Sequence[str] = ("a", "b"), available_now: bool = True):
    """Stream job: independent subscribers, each with its own checkpoint and output."""
    return [
        append_files(subscriber_view(stream_topic(spark, source), name),
                     f"{folder}/{name}/out", f"{folder}/{name}/checkpoint",
                     available_now=available_now)
        for name in subscribers
    ]


def topic_replay(spark: SparkSession, root: str) -> DataFrame:
    """Every line as received by subscribers ``a`` and ``b``."""
    folder = run_folder(spark, "topic_replay")
    await_all(run_topic_replay(spark, table_path(root, "line_records"), folder))
    return spark.read.parquet(f"{folder}/a/out").unionByName(
        spark.read.parquet(f"{folder}/b/out"))


def topic_audit(records: DataFrame) -> DataFrame:
    """Per (topic, partition): rows, offsets, gaps, twice-landed and re-sent records.

    Keys and values are compared through SHA-256 digests (NULL stays NULL and groups
    with NULL), so long values never travel through the shuffles.
    """
    digests = records.select(
        "topic", "partition", "offset",
        F.sha2("key", 256).alias("kh"), F.sha2("value", 256).alias("vh"),
    )
    per_record = digests.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("copies"), F.first("kh").alias("kh"), F.first("vh").alias("vh"))
    per_content = per_record.groupBy("topic", "partition", "kh", "vh").agg(
        F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("n"),
        F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    stats = per_content.groupBy("topic", "partition").agg(
        F.sum("copies").alias("rows"), F.sum("n").alias("distinct_offsets"),
        F.min("lo").alias("min_offset"), F.max("hi").alias("max_offset"),
        F.sum(F.col("n") - 1).alias("resent"))
    return stats.select(
        "topic", "partition", "rows", "distinct_offsets", "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets"))
        .alias("missing"),
        (F.col("rows") - F.col("distinct_offsets")).alias("repeated"),
        "resent",
    )


# Query forms over the stored tables under ``root``.

def streaming_word_count_query(spark: SparkSession, root: str) -> DataFrame:
    return streaming_word_count(spark, root)


def space_word_count_query(spark: SparkSession, root: str) -> DataFrame:
    return space_word_count(spark, root)


def exactly_once_word_count_query(spark: SparkSession, root: str) -> DataFrame:
    return exactly_once_word_count(spark, root)


def render_count_changelog_query(spark: SparkSession, root: str) -> DataFrame:
    return render_count_changelog(spark, root)


def windowed_word_count_query(spark: SparkSession, root: str) -> DataFrame:
    return windowed_word_count(spark, root)


def trending_words_query(spark: SparkSession, root: str) -> DataFrame:
    return trending_words(read_table(spark, root, "line_records"))


def new_words_stream_query(spark: SparkSession, root: str) -> DataFrame:
    return new_words(read_table(spark, root, "line_records"))


def stream_burst_words_query(spark: SparkSession, root: str) -> DataFrame:
    return burst_words(read_table(spark, root, "line_records"))


def vocabulary_growth_query(spark: SparkSession, root: str) -> DataFrame:
    return vocabulary_growth(read_table(spark, root, "line_records"))


def record_dedup_query(spark: SparkSession, root: str) -> DataFrame:
    return record_dedup(spark, root)


def topic_replay_query(spark: SparkSession, root: str) -> DataFrame:
    return topic_replay(spark, root)


def topic_audit_query(spark: SparkSession, root: str) -> DataFrame:
    both = read_table(spark, root, "line_records").unionByName(
        read_table(spark, root, "telemetry_records"))
    return topic_audit(both)


# Reference SQL (DuckDB) over views named after the tables.

RECORD_DEDUP_SQL = """
SELECT DISTINCT topic, "partition", "offset", "timestamp", timestamp_type, key, value
FROM line_records
"""

TOPIC_AUDIT_SQL = """
WITH r AS (
  SELECT topic, "partition", "offset", key, value FROM line_records
  UNION ALL SELECT topic, "partition", "offset", key, value FROM telemetry_records
), per AS (
  SELECT topic, "partition", "offset", count(*) AS copies, any_value(key) AS key,
         any_value(value) AS value
  FROM r GROUP BY 1, 2, 3
), s AS (
  SELECT topic, "partition", sum(copies)::BIGINT AS rows, count(*)::BIGINT AS distinct_offsets,
         min("offset") AS min_offset, max("offset") AS max_offset
  FROM per GROUP BY 1, 2
), g AS (
  SELECT topic, "partition", count(*) AS n FROM per GROUP BY topic, "partition", key, value
), rs AS (
  SELECT topic, "partition", sum(n - 1)::BIGINT AS resent FROM g GROUP BY 1, 2
)
SELECT s.topic, s."partition", rows, distinct_offsets, min_offset, max_offset,
       max_offset - min_offset + 1 - distinct_offsets AS missing,
       rows - distinct_offsets AS repeated, resent
FROM s JOIN rs USING (topic, "partition")
"""
