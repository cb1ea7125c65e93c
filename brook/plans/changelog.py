"""Compaction of the word-count changelog: a topic's latest record for each key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brook.functions.codec import decode_long, encode_long, encode_utf8
from brook.functions.text import decode_utf8
from brook.plans.messages import message_words
from brook.session import run_folder, stage
from brook.sources.tables import read_table
from brook.sources.topics import publish


def hourly_changelog(records: DataFrame) -> DataFrame:
    """What the running word count publishes if it gets its records an hour at a time.

    ``key`` and ``value`` of each word's total after every UTC hour in which it occurs, and
    ``published``, the start of that hour.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600)
    words = message_words(records.withColumn("published", hour), ["published"])
    counts = words.groupBy("word", "published").agg(F.count("*").alias("new"))
    so_far = Window.partitionBy("word").orderBy("published").rowsBetween(Window.unboundedPreceding, 0)
    return counts.withColumn("count", F.sum("new").over(so_far)).select(
        encode_utf8(F.col("word")).alias("key"), encode_long(F.col("count")).alias("value"), "published")


def compact(changelog: DataFrame, order: str) -> DataFrame:
    """The record of each ``key`` with the greatest ``order``, its key and value unchanged.

    Adds ``records``, how many the key had, and ``bytes_saved``, the key and value bytes of those
    dropped. A null value counts no bytes. Records without a key cannot be compacted and are left out.
    """
    size = F.octet_length("key") + F.coalesce(F.octet_length("value"), F.lit(0))
    latest = changelog.where("key is not null").groupBy("key").agg(
        F.max_by(F.struct("value", order, size.alias("size")), order).alias("kept"),
        F.count("*").alias("records"), F.sum(size).alias("bytes"))
    return latest.select("key", "kept.value", f"kept.{order}", "records",
                         (F.col("bytes") - F.col("kept.size")).alias("bytes_saved"))


def changelog_compaction_query(spark: SparkSession, root: str) -> DataFrame:
    """Write the compacted changelog of the stored lines as a topic; report each word and the bytes saved."""
    compacted = stage(compact(hourly_changelog(read_table(spark, root, "line_records")), "published"), "compaction")
    publish(compacted.select("key", "value"), f"{run_folder(spark, 'compaction')}/topic", "word-counts")
    return compacted.select(
        decode_utf8(F.col("key")).alias("word"), decode_long(F.col("value")).alias("count"),
        F.col("published").alias("updated"), "records", "bytes_saved")
