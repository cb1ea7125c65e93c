"""Upserts into partitioned Parquet lake tables.

Without a transactional table format, a merge rewrites only the partitions a batch
touches: the batch's rows are combined with the stored rows of those partitions, the
result is staged under a folder named by the batch id, and the staged partitions then
replace the stored ones through dynamic partition overwrite. Untouched partitions are
never rewritten. Replaying a batch after a failure stages and swaps the same content
again, so the merge is idempotent per batch id. With Iceberg or Delta available the
same combine step feeds ``MERGE INTO`` instead.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.sources.files import csv_writer


def _files(spark: SparkSession, path: str) -> Iterator[str]:
    """Files below a folder, by their place in it; none if the folder is missing."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        top = fs.getFileStatus(hpath).getPath().toString()
        found = fs.listFiles(hpath, True)
        while found.hasNext():
            yield found.next().getPath().toString().removeprefix(top).lstrip("/")


def _holds_table(spark: SparkSession, path: str, partition_col: str) -> bool:
    """Whether data files are stored at ``path``; they must be laid out by the partition column."""
    data = next((f for f in _files(spark, path) if not re.search(r"(^|/)[_.]", f)), None)
    if data and not data.startswith(f"{partition_col}="):
        raise ValueError(f"the table at {path} is not partitioned by {partition_col}: {data}")
    return data is not None


def merge_into_partitions(
    updates: DataFrame,
    table: str,
    partition_col: str,
    combine: Callable[[DataFrame], DataFrame],
    staging: str,
    fmt: str = "parquet",
) -> None:
    """Merge ``updates`` into the Parquet table at ``table``, partitioned by ``partition_col``.

    ``combine`` receives the union of stored and updated rows of the touched partitions
    (with a ``_incoming`` flag, 0 for stored rows and 1 for updates) and returns the
    rows to keep, without the flag. ``staging`` must be a fresh folder per batch id.
    ``fmt`` is ``parquet`` or ``csv`` (written with a header). A table with data files in
    another layout is refused rather than overwritten.
    """
    spark = updates.sparkSession
    updates = updates.withColumn("_incoming", F.lit(1))
    if "_SUCCESS" in _files(spark, staging):
        # An earlier run of this batch staged its result; the swap may have been cut short.
        merged = None
    elif _holds_table(spark, table, partition_col):
        touched = updates.select(partition_col).distinct()
        stored = (
            _reader(spark, fmt).load(table)
            .join(touched, partition_col, "left_semi")
            .withColumn("_incoming", F.lit(0))
        )
        merged = combine(stored.unionByName(updates))
    else:
        # No row is stored yet: the combined batch is the table.
        _writer(combine(updates), fmt).partitionBy(partition_col).save(table)
        return
    if merged is not None:
        _writer(merged, fmt).partitionBy(partition_col).save(staging)
    if not _holds_table(spark, staging, partition_col):
        return
    (
        _writer(_reader(spark, fmt).load(staging), fmt)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col).save(table)
    )


def _writer(rows: DataFrame, fmt: str):
    writer = rows.write.mode("overwrite").format(fmt)
    return csv_writer(writer) if fmt == "csv" else writer


def _reader(spark: SparkSession, fmt: str):
    reader = spark.read.format(fmt)
    return reader.option("header", True).option("multiLine", True) if fmt == "csv" else reader


def keep_first(keys: Sequence[str], order: Sequence[F.Column]) -> Callable[[DataFrame], DataFrame]:
    """A combine step keeping, per key, the row that sorts first under ``order``.

    Implemented as a ``min`` over a struct led by the ordering values, which
    aggregates partially on the map side instead of ranking whole groups.
    """
    def combine(rows: DataFrame) -> DataFrame:
        payload = [c for c in rows.columns if c not in keys and c != "_incoming"]
        ordering = [o.alias(f"_o{i}") for i, o in enumerate(order)]
        best = rows.groupBy(*keys).agg(
            F.min(F.struct(*ordering, *[F.col(c) for c in payload])).alias("_best"))
        return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])

    return combine


def staging_folder(root: str, batch_id: int) -> str:
    """The staging folder of one batch under a job's folder."""
    return os.path.join(root, "_staging", f"batch={batch_id}")
