"""Schemas shared by the sources, sinks and parsers."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

# The record layout of a topic: the columns Spark's Kafka source produces.
TOPIC_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# Records as a producer hands them to a topic: key and value only.
PRODUCER_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# One reading of the satellite poller, as published on the telemetry topic.
# The text fields include id; measures are 32-bit floats, timestamp a 32-bit int.
TELEMETRY_FIELDS = [
    ("name", T.StringType()),
    ("id", T.StringType()),
    ("latitude", T.FloatType()),
    ("longitude", T.FloatType()),
    ("altitude", T.FloatType()),
    ("velocity", T.FloatType()),
    ("visibility", T.StringType()),
    ("footprint", T.FloatType()),
    ("timestamp", T.IntegerType()),
    ("daynum", T.FloatType()),
    ("solar_lat", T.FloatType()),
    ("solar_lon", T.FloatType()),
    ("units", T.StringType()),
]
TELEMETRY_SCHEMA = T.StructType([T.StructField(n, t) for n, t in TELEMETRY_FIELDS])

# The reading as the poller publishes it, with a number for id.
PUBLISHED_SCHEMA = T.StructType([
    T.StructField(n, T.IntegerType() if n == "id" else t) for n, t in TELEMETRY_FIELDS])

# The same reading with 64-bit measures, for the silver zone.
TELEMETRY_SCHEMA_DOUBLE = T.StructType([
    T.StructField(n, T.DoubleType() if isinstance(t, T.FloatType) else t)
    for n, t in TELEMETRY_FIELDS
])

# Bronze keeps every parsed field but id, in the published order.
BRONZE_COLUMNS = [n for n, _ in TELEMETRY_FIELDS if n != "id"]


def stored_schema(spark: SparkSession, path: str) -> T.StructType:
    """Schema of stored Parquet data, read from its footers."""
    return spark.read.parquet(path).schema
