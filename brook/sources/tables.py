"""Stored input tables: one Parquet file or folder per table under a root folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from brook.functions import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored table as a batch DataFrame."""
    return spark.read.parquet(table_path(root, name))


def stream_path(path: str) -> str:
    """A path Spark's streaming file source accepts for ``path``.

    The streaming file source needs a folder or a glob. A single file is turned into a
    glob that matches only itself, so a stored table can be replayed as a stream.
    """
    local = path[len("file:"):] if path.startswith("file:") else path
    if os.path.isfile(local):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def stream_table(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Replay a stored table as a stream, with its stored schema fixed up front."""
    path = table_path(root, name)
    reader = spark.readStream.schema(schemas.stored_schema(spark, path))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def stream_lake_table(spark: SparkSession, name: str) -> DataFrame:
    """Read the rows appended to a catalog table ``zone.table`` incrementally."""
    return spark.readStream.table(name)
