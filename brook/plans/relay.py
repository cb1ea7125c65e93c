"""Relay of growing text files through a topic into text output, complete lines only.

A line ends at ``\\n``, ``\\r\\n`` or a lone ``\\r``; the text after the last terminator
is unfinished and waits, and so does a final ``\\r`` (it may begin ``\\r\\n``).

Two forms share these rules:

* :func:`complete_lines` computes every complete line from an append log (one row per
  append: ``path``, ``seq``, ``data``) without concatenating a file in one place: each
  append is split at its own terminators, a skew-safe prefix sum of terminator counts
  numbers the pieces, and only the pieces of one line are joined together.
* :func:`run_file_source` / :func:`run_topic_sink` are the streaming pair: growing
  files are tailed into a topic (see :mod:`brook.sources.tail`), and the topic's lines
  are written to text files. They run as separate queries with separate checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.functions.codec import encode_utf8
from brook.functions.text import decode_utf8
from brook.operators.ordered import prefix_sum, with_previous
from brook.operators.skew import spread_join
from brook.session import stage
from brook.sources.tables import read_table
from brook.sources.tail import register
from brook.sources.topics import publish, stream_topic
from brook.streaming.run import append_files, for_each_batch

TERMINATOR = "\\r\\n|\\r|\\n"


def complete_lines(appends: DataFrame, appends_per_bucket: int = 1024) -> DataFrame:
    """Every complete line of every file: ``path``, ``line_no`` (1-based), ``line``."""
    once = appends.dropDuplicates(["path", "seq"]).filter(F.length("data") > 0)
    bucket = F.floor(F.col("seq") / appends_per_bucket)
    marked = once.select("path", "seq", "data", F.col("data").endswith("\r").alias("ends_cr"))
    prev = with_previous(marked, ["path"], "seq", bucket, ["ends_cr"]).drop("_bucket")
    last = once.groupBy("path").agg(F.max("seq").alias("last_seq"))
    body = F.when(F.coalesce(F.col("prev_ends_cr"), F.lit(False)) & F.col("data").startswith("\n"),
                  F.expr("substring(data, 2)")).otherwise(F.col("data"))
    split = F.split(body, TERMINATOR, -1)
    waiting = (F.col("seq") == F.col("last_seq")) & body.endswith("\r")
    pieces = F.when(waiting, F.slice(split, 1, F.size(split) - 1)).otherwise(split)
    per_append = (
        spread_join(prev, last, ["path"])
        .select("path", "seq", pieces.alias("pieces"))
        .withColumn("ends", F.size("pieces") - 1)
    )
    numbered = prefix_sum(per_append, ["path"], "seq", bucket, "ends", "before")
    totals = per_append.groupBy("path").agg(F.sum("ends").alias("total"))
    parts = spread_join(numbered, totals, ["path"]).select(
        "path", "seq", "before", "total", F.posexplode("pieces").alias("i", "text"))
    complete = parts.withColumn("line_no", F.col("before") + F.col("i") + 1).filter(
        F.col("line_no") <= F.col("total"))
    joined = complete.groupBy("path", "line_no").agg(
        F.array_sort(F.collect_list(F.struct("seq", "text"))).alias("p"))
    return joined.select("path", F.col("line_no").cast("long").alias("line_no"),
                         F.array_join(F.transform("p", lambda x: x["text"]), "").alias("line"))


def rotated_lines(appends: DataFrame) -> DataFrame:
    """Every line of rotated logs: ``log``, ``generation``, ``line_no`` within it, and ``line``.

    The files of a folder are generations of one log, numbered from 1 by their first append
    (``written``), then by path. All but the last have ended: what follows the last terminator of
    an ended one is its last line. ``appends`` has a row for each append: ``path``, ``seq``,
    ``written`` and ``data``; repeated rows count once.
    """
    filled = F.length("data") > 0
    files = stage(
        appends.groupBy("path").agg(
            F.min("written").alias("began"), F.max("seq").alias("last_seq"),
            F.max_by(F.expr("right(data, 1)"), F.when(filled, F.col("seq"))).alias("tail"))
        .select(F.regexp_extract("path", "(?s)^(.*)/", 1).alias("log"), "path", "last_seq", "tail",
                F.struct("began", "path").alias("place"), F.lit(1).alias("one")), "relay")
    newest = files.groupBy("log").agg(F.max("place").alias("newest"))
    numbered = stage(
        prefix_sum(files, ["log"], "place", F.date_trunc("hour", "place.began"), "one", "earlier")
        .join(newest, "log").select("log", "path", (F.col("earlier") + 1).cast("int").alias("generation"),
                                    "last_seq", "tail", (F.col("place") < F.col("newest")).alias("ended")), "relay")
    # A line feed more ends the last line, also after a carriage return.
    ends = numbered.where("ended and tail is not null and tail != '\n'").select(
        "path", (F.col("last_seq") + 1).alias("seq"), F.lit("\n").alias("data"))
    lines = complete_lines(appends.select("path", "seq", "data").union(ends))
    return spread_join(lines, numbered.select("path", "log", "generation"), ["path"]).select(
        "log", "generation", "line_no", "line")


def run_file_source(spark: SparkSession, folder: str, topic: str, checkpoint: str,
                    backend: str = "parquet", servers: str | None = None,
                    available_now: bool = True, max_bytes_per_partition: int | None = None):
    """Source side of the relay: complete lines of files under ``folder`` to a topic.

    Data appended to files already read is picked up on later micro-batches; the
    checkpoint records how far each file was read. Rotated logs are followed.
    """
    register(spark)
    reader = spark.readStream.format("tail_files").option("path", folder)
    if max_bytes_per_partition:
        reader = reader.option("maxBytesPerPartition", max_bytes_per_partition)
    lines = reader.load()

    def forward(batch: DataFrame, batch_id: int) -> None:
        produced = batch.select(encode_utf8(F.col("path")).alias("key"),
                                encode_utf8(F.col("line")).alias("value"))
        publish(produced, topic, "file-lines", backend, servers, batch_id)

    return for_each_batch(lines, forward, checkpoint, "append", available_now)


def run_topic_sink(spark: SparkSession, topic: str, output: str, checkpoint: str,
                   backend: str = "parquet", servers: str | None = None,
                   available_now: bool = True):
    """Sink side of the relay: every topic record's value as one text line."""
    stream = stream_topic(spark, topic, backend, servers)
    return append_files(stream.select(decode_utf8(F.col("value")).alias("value")), output,
                        checkpoint, fmt="text", available_now=available_now)


def file_relay_query(spark: SparkSession, root: str) -> DataFrame:
    return complete_lines(read_table(spark, root, "file_chunks"))


def rotated_log_relay_query(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the stored files, each folder taken as one rotated log."""
    return rotated_lines(read_table(spark, root, "file_chunks"))


# Reference SQL (DuckDB) over views named after the tables.

FILE_RELAY_SQL = """
WITH a AS (SELECT DISTINCT path, seq, data FROM file_chunks),
f AS (SELECT path, string_agg(data, '' ORDER BY seq) AS content FROM a GROUP BY path),
g AS (
  SELECT path, CASE WHEN suffix(content, chr(13)) THEN content[:-2] ELSE content END AS c
  FROM f
),
s AS (SELECT path, regexp_split_to_array(c, '\\r\\n|\\r|\\n') AS parts FROM g),
l AS (
  SELECT path, unnest(parts[:-2]) AS line, generate_subscripts(parts[:-2], 1) AS line_no FROM s
)
SELECT path, line_no::BIGINT AS line_no, line FROM l
"""
