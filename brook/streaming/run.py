"""Running streaming queries to completion and reading their sinks back.

Jobs here take a streaming DataFrame, write it with a durable checkpoint under the
shared folder, and (for finite sources) stop once everything available is processed,
so a restart with the same checkpoint continues where the previous run stopped.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def append_files(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "parquet",
    available_now: bool = True,
    processing_time: str | None = None,
    partition_by: list[str] | None = None,
) -> StreamingQuery:
    """Append a stream to files; the file sink's log makes each batch land exactly once."""
    writer = (
        stream.writeStream.format(fmt).outputMode("append")
        .option("checkpointLocation", checkpoint).option("path", path)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _trigger(writer, available_now, processing_time).start()


def append_table(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    fmt: str = "parquet",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append a stream to a catalog table ``zone.table`` (created on first write).

    ``fmt`` is ``iceberg`` or ``delta`` where those are installed, else ``parquet``.
    """
    zone = table.split(".")[0] if "." in table else None
    if zone:
        stream.sparkSession.sql(f"CREATE DATABASE IF NOT EXISTS {zone}")
    writer = (
        stream.writeStream.format(fmt).outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, processing_time).toTable(table)


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "update",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Hand every micro-batch to ``handler(batch, batch_id)``.

    Handlers must be idempotent per ``batch_id``: after a failure the last batch is
    handed over again.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
    )
    return _trigger(writer, available_now, processing_time).start()


def print_batches(stream: DataFrame, output_mode: str = "append", truncate: bool = False,
                  available_now: bool = True, checkpoint: str | None = None) -> StreamingQuery:
    """Print each micro-batch to standard output.

    With a ``checkpoint`` a restarted query goes on where it stopped, and windows keep their
    state in the shared folder; without one it prints everything again.
    """
    writer = (
        stream.writeStream.format("console").outputMode(output_mode)
        .option("truncate", str(truncate).lower())
    )
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, None).start()


def await_all(queries: list[StreamingQuery], timeout: float | None = None) -> None:
    """Wait for every query; the first failure stops the others and is raised at once."""
    deadline = None if timeout is None else time.monotonic() + timeout
    while True:
        for q in queries:
            if q.exception() is not None:
                for other in queries:
                    if other.isActive:
                        other.stop()
                raise q.exception()
        if not any(q.isActive for q in queries):
            return
        if deadline is not None and time.monotonic() > deadline:
            for q in queries:
                if q.isActive:
                    q.stop()
            raise TimeoutError("streaming queries did not finish in time")
        time.sleep(0.1)


def write_lines(stream: DataFrame, path: str, checkpoint: str, column: str = "value",
                available_now: bool = True) -> StreamingQuery:
    """Append each record's ``column`` as one text line to files under ``path``."""
    return append_files(stream.select(column), path, checkpoint, fmt="text",
                        available_now=available_now)
