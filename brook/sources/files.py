"""File sources and sinks: whole-file corpora, CSV tables and single-file CSV output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read every file under ``path`` whole, one row per file: ``path``, ``text``.

    Files are read as bytes and decoded as UTF-8 (invalid sequences become U+FFFD).
    Spark's file scans make no split for a zero-byte file; those are added from the list
    of files, with an empty text.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    names = spark.createDataFrame([(name,) for name in files.inputFiles()], "name string").select(
        F.url_decode(F.replace("name", F.lit("+"), F.lit("%2B"))).alias("path"))
    same = lambda column: F.regexp_replace(column, "^file:/*", "file:/")
    scanned = files.select(same("path").alias("path"))
    empty = names.withColumn("path", same("path")).join(scanned, "path", "left_anti")
    return files.select("path", F.make_valid_utf8(F.col("content").cast("string")).alias("text")).union(
        empty.select("path", F.lit("").alias("text")))


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or folder with a header; every column stays text."""
    return spark.read.csv(path, header=True, inferSchema=False)


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Replace the folder ``path`` with CSV part files with a header.

    ``single_file`` writes one part file through one task; the sorted order of ``df``
    survives because ``coalesce`` merges partitions without a shuffle. Use it for
    small results only. No ``_SUCCESS`` marker is written.
    """
    out = df.coalesce(1) if single_file else df
    (
        csv_writer(out.write.mode("overwrite"))
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        .csv(path)
    )


def csv_writer(writer):
    """CSV writer options that keep values as they are: a header, and no trimming of
    leading or trailing spaces (Spark's CSV writer trims by default). As in any CSV
    read back with the usual convention, an empty value reads back as NULL."""
    return (
        writer.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def stream_lines(spark: SparkSession, source: str, kind: str = "text",
                 host: str = "localhost", port: int = 9090) -> DataFrame:
    """A stream of text lines with one ``value`` column.

    ``kind="text"`` replays a folder of text files (parallel and replayable, so it
    survives restarts); ``kind="socket"`` reads lines from a TCP server, as the
    original lookup service does, but a socket source cannot replay after a failure.
    """
    if kind == "socket":
        return (spark.readStream.format("socket").option("host", host)
                .option("port", port).load())
    return spark.readStream.text(source)
