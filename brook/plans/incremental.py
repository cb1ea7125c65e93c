"""Corpus word counts kept current as books arrive.

Each run counts the books not yet in the ledger and merges their counts into the
stored totals. A run writes a new totals version and the book ids it counted, then
commits both with one marker file; readers and later runs only trust committed
versions. A run interrupted before its marker leaves nothing that counts, and its
rerun rewrites the same version, so no book is ever counted twice.

Totals are rewritten per run, which costs the vocabulary size rather than the corpus
size: old totals and new counts meet in one aggregation by Word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.plans.words import word_counts
from brook.session import run_folder
from brook.sources.tables import read_table


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def committed_versions(spark: SparkSession, state: str) -> list[int]:
    """Versions whose commit marker exists, in increasing order."""
    fs, jvm = _fs(spark, state)
    markers = jvm.org.apache.hadoop.fs.Path(f"{state}/_commits")
    if not fs.exists(markers):
        return []
    return sorted(int(s.getPath().getName()) for s in fs.listStatus(markers))


def _commit(spark: SparkSession, state: str, version: int) -> None:
    fs, jvm = _fs(spark, state)
    fs.create(jvm.org.apache.hadoop.fs.Path(f"{state}/_commits/{version}")).close()


def stored_totals(spark: SparkSession, state: str) -> DataFrame | None:
    """The totals of the latest committed version, or None before the first run."""
    versions = committed_versions(spark, state)
    if not versions:
        return None
    return spark.read.parquet(f"{state}/totals/v={versions[-1]}")


def count_new_books(spark: SparkSession, books: DataFrame, state: str) -> int:
    """One run: count books absent from the ledger and merge them into the totals.

    Returns the committed version number.
    """
    versions = committed_versions(spark, state)
    version = versions[-1] + 1 if versions else 0
    new_books = books
    if versions:
        ledger = spark.read.parquet(f"{state}/ledger").filter(F.col("v").isin(versions))
        new_books = books.join(ledger.select("book_id"), "book_id", "left_anti")
    fresh = word_counts(new_books)
    old = stored_totals(spark, state)
    merged = fresh if old is None else old.unionByName(fresh)
    totals = merged.groupBy("Word").agg(F.sum("Count").cast("long").alias("Count"))
    totals.write.mode("overwrite").parquet(f"{state}/totals/v={version}")
    new_books.select("book_id").write.mode("overwrite").parquet(f"{state}/ledger/v={version}")
    _commit(spark, state, version)
    return version


def incremental_word_count(spark: SparkSession, root: str, runs: int = 3) -> DataFrame:
    """Count the books in ``runs`` arrivals cut by modified time, then read the totals.

    The cut points split the modified-time range evenly; each run sees every book
    modified up to its cut point, already-counted ones included, as a rerun would. Books
    without a modified time belong to the first arrival.
    """
    state = run_folder(spark, "incremental_word_count")
    books = read_table(spark, root, "books")
    micros = F.unix_micros("modified")
    bounds = books.agg(F.min(micros).alias("lo"), F.max(micros).alias("hi")).first()
    if bounds["lo"] is None:
        count_new_books(spark, books, state)
    else:
        for i in range(1, runs + 1):
            cut = bounds["lo"] + (bounds["hi"] - bounds["lo"]) * i // runs
            count_new_books(spark, books.filter(micros.isNull() | (micros <= F.lit(cut))), state)
    return stored_totals(spark, state)


def incremental_word_count_query(spark: SparkSession, root: str) -> DataFrame:
    return incremental_word_count(spark, root)
