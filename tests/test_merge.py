import os

import pytest
from pyspark.sql import functions as F

from brook.functions.schemas import TOPIC_SCHEMA
from brook.sources.topics import kafka_records, stream_topic
from brook.streaming.merge import keep_first, merge_into_partitions


def rows(spark, *values):
    return spark.createDataFrame(values, "part int, k int, v string")


def newest():
    return keep_first(["part", "k"], [-F.col("_incoming")])


def merge(spark, scratch, batch, *values):
    merge_into_partitions(rows(spark, *values), f"{scratch}/t", "part", newest(), f"{scratch}/s/{batch}")


def stored(spark, scratch):
    return sorted((r["part"], r["k"], r["v"]) for r in spark.read.parquet(f"{scratch}/t").collect())


def test_table_without_success_marker_is_kept(spark, scratch):
    rows(spark, (1, 1, "a"), (1, 2, "b"), (2, 3, "c")).write.partitionBy("part").parquet(f"{scratch}/t")
    os.remove(f"{scratch}/t/_SUCCESS")
    merge(spark, scratch, 0, (1, 1, "new"))
    assert stored(spark, scratch) == [(1, 1, "new"), (1, 2, "b"), (2, 3, "c")]


def test_table_of_another_layout_is_refused(spark, scratch):
    rows(spark, (1, 1, "a")).write.parquet(f"{scratch}/t")
    with pytest.raises(ValueError):
        merge(spark, scratch, 0, (1, 1, "new"))
    assert stored(spark, scratch) == [(1, 1, "a")]


def test_empty_first_batch(spark, scratch):
    merge(spark, scratch, 0)
    merge(spark, scratch, 1, (1, 1, "a"))
    assert stored(spark, scratch) == [(1, 1, "a")]


def test_replay_swaps_the_staged_copy(spark, scratch):
    merge(spark, scratch, 0, (1, 1, "a"), (1, 2, "b"))
    merge(spark, scratch, 1, (1, 2, "c"))
    # The swap of batch 1 broke off after the stored partition was gone.
    os.rename(f"{scratch}/t/part=1", f"{scratch}/lost")
    merge(spark, scratch, 1, (1, 2, "c"))
    assert stored(spark, scratch) == [(1, 1, "a"), (1, 2, "c")]


def test_kafka_columns(spark):
    given = spark.createDataFrame([], TOPIC_SCHEMA).withColumnRenamed("timestamp_type", "timestampType")
    assert kafka_records(given).columns == TOPIC_SCHEMA.fieldNames()


def test_parquet_topic_has_no_latest(spark, scratch):
    with pytest.raises(ValueError):
        stream_topic(spark, scratch, starting="latest")
