"""Topics: replayable key/value record logs.

Two backends share one record layout (``topic, partition, offset, timestamp,
timestamp_type, key, value``):

* ``kafka``   - a broker, through Spark's Kafka source and sink (needs the Kafka
  connector on the classpath; not exercised here).
* ``parquet`` - a folder (or single file) of Parquet records. Readers replay it with
  the streaming file source, so every independent consumer with its own checkpoint
  sees every record. Offsets increase within a partition but may skip values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.functions.schemas import TOPIC_SCHEMA
from brook.session import path_exists
from brook.sources.tables import stream_path


def kafka_records(source: DataFrame) -> DataFrame:
    """Records of Spark's Kafka source under the topic record columns."""
    return source.withColumnRenamed("timestampType", "timestamp_type").select(*TOPIC_SCHEMA.fieldNames())


def read_topic(spark: SparkSession, location: str, backend: str = "parquet",
               servers: str | None = None) -> DataFrame:
    """All records of a topic as a batch DataFrame."""
    if backend == "kafka":
        return kafka_records(
            spark.read.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", location).option("startingOffsets", "earliest").load())
    return spark.read.schema(TOPIC_SCHEMA).parquet(location).select(*TOPIC_SCHEMA.fieldNames())


def stream_topic(
    spark: SparkSession,
    location: str,
    backend: str = "parquet",
    servers: str | None = None,
    starting: str = "earliest",
    fail_on_data_loss: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to a topic as a stream of records.

    ``starting`` is ``earliest`` or ``latest`` for a new query (a restarted query
    continues from its checkpoint). The Parquet backend always replays from the
    earliest file; use ``latest`` only with Kafka.
    """
    if backend == "kafka":
        return kafka_records(
            spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", location).option("startingOffsets", starting)
            .option("failOnDataLoss", str(fail_on_data_loss).lower()).load())
    if starting != "earliest":
        raise ValueError("a Parquet topic is replayed from its earliest record only")
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(location)).select(*TOPIC_SCHEMA.fieldNames())


def next_offset(spark: SparkSession, location: str, batch_id: int) -> int:
    """First offset above those of all batches published to a Parquet topic before ``batch_id``.

    Later batches do not count, so a batch that is published again gets the same offsets. Offsets
    grow from batch to batch, so the newest earlier batch with records is the only one read.
    """
    if not path_exists(spark, location):
        return 0
    folder = spark._jvm.org.apache.hadoop.fs.Path(location)
    stored = [status.getPath().getName() for status in folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)]
    batches = (int(name.removeprefix("batch=")) for name in stored if name.startswith("batch="))
    for batch in sorted((b for b in batches if b < batch_id), reverse=True):
        last = spark.read.schema(TOPIC_SCHEMA).parquet(f"{location.rstrip('/')}/batch={batch}").agg(F.max("offset")).first()[0]
        if last is not None:
            return last + 1
    return 0


def as_records(produced: DataFrame, topic: str, first_offset: int = 0,
               partitions: int = 1) -> DataFrame:
    """Stamp producer records (``key``, ``value`` bytes) with the topic record columns.

    The partition is the hash of the key modulo ``partitions`` (NULL keys go to
    partition 0); offsets increase from ``first_offset``.
    """
    partition = F.when(F.col("key").isNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64("key"), F.lit(partitions))).cast("int")
    return produced.select(
        F.lit(topic).alias("topic"),
        partition.alias("partition"),
        (F.lit(first_offset) + F.monotonically_increasing_id()).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestamp_type"),
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
    )


def publish(produced: DataFrame, location: str, topic: str, backend: str = "parquet",
            servers: str | None = None, batch_id: int = 0, partitions: int = 1) -> None:
    """Publish a batch of ``key``/``value`` records to a topic.

    For Kafka ``location`` is the topic's name there, as it is for readers.
    With the Parquet backend each publish batch lands in its own ``batch=<id>`` folder
    and replaces it, so publishing the same batch again after a failure is harmless.
    """
    if backend == "kafka":
        (
            produced.select(F.col("key").cast("binary"), F.col("value").cast("binary"))
            .write.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("topic", location).save()
        )
        return
    (
        as_records(produced, topic, next_offset(produced.sparkSession, location, batch_id), partitions)
        .write.mode("overwrite").parquet(f"{location.rstrip('/')}/batch={batch_id}")
    )
