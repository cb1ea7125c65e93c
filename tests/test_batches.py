"""What later micro-batches and very frequent keys do to stored results."""

import json
import os

from pyspark.sql import functions as F

from brook.__main__ import parse_arguments
from brook.functions.schemas import TOPIC_SCHEMA
from brook.operators.skew import spread_join
from brook.plans import incremental, telemetry
from brook.plans.lookup import answer_requests
from brook.session import small_side, stage
from brook.sources.topics import next_offset, publish, read_topic
from brook.streaming.run import append_files, await_all

# A satellite position made up for these tests.
POSITION = {"name": "probe", "id": 7, "latitude": 11.5, "longitude": -3.25, "altitude": 612.0, "velocity": 27000.0,
            "visibility": "daylight", "footprint": 4000.0, "timestamp": 1778000000, "daynum": 2461000.5,
            "solar_lat": 4.0, "solar_lon": 9.0, "units": "kilometers"}


def add_records(spark, topic, number, values):
    rows = spark.createDataFrame([(k, json.dumps(v)) for k, v in values], "key string, value string")
    rows.coalesce(1).select(
        F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        (F.monotonically_increasing_id() + 100 * number).alias("offset"),
        F.timestamp_seconds(F.lit(1778000000 + number)).alias("timestamp"), F.lit(0).alias("timestamp_type"),
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
    ).select(*TOPIC_SCHEMA.fieldNames()).write.parquet(os.path.join(topic, f"p={number}"))


def test_rows_of_a_frequent_key_are_joined_by_several_tasks(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 3 < 2, 0).otherwise(F.col("id")).alias("k"), "id")
    sizes = rows.groupBy("k").count()
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        joined = spread_join(rows, sizes, ["k"])
        assert joined.where("k = 0").select(F.spark_partition_id()).distinct().count() > 1
        assert joined.exceptAll(rows.join(sizes, "k").select(*joined.columns)).count() == 0
        assert joined.count() == 3000
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    known = sizes.where("k > 1000").select("k")
    assert spread_join(rows, known, ["k"], "left_anti").count() + spread_join(rows, known, ["k"], "left_semi").count() == 3000


def test_equal_requests_of_a_stream_are_answered_by_several_tasks(spark, scratch):
    spark.range(4000).select(F.lit("hot").alias("value")).coalesce(1).write.parquet(f"{scratch}/requests")
    table = spark.createDataFrame([("hot", "7")], "Word string, Count string")
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")  # would merge such small tasks
        stream = spark.readStream.schema("value string").parquet(f"{scratch}/requests")
        answers = answer_requests(stream, table).withColumn("task", F.spark_partition_id())
        await_all([append_files(answers, f"{scratch}/answers", f"{scratch}/checkpoint")])
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    got = spark.read.parquet(f"{scratch}/answers")
    assert got.count() == 4000 and got.select("task").distinct().count() > 2


def test_only_tables_of_few_rows_and_bytes_are_broadcast(spark):
    table = stage(spark.range(1000).select("id", F.sha2(F.col("id").cast("string"), 512).alias("text")), "sides")
    hinted = lambda side: "ResolvedHint" in str(side._jdf.queryExecution().analyzed().toString())
    assert hinted(small_side(table)) and not hinted(small_side(table, most_rows=999))
    assert not hinted(small_side(table, most_bytes=50_000))


def test_publishing_reads_no_batch_but_the_last_one_before(spark, scratch):
    many = spark.range(5).select(F.lit("k").alias("key"), F.lit("v").alias("value"))
    for batch in range(3):
        publish(many.where("false") if batch == 1 else many, scratch, "t", batch_id=batch)
    assert [next_offset(spark, scratch, batch) > 0 for batch in range(4)] == [False, True, True, True]
    assert next_offset(spark, scratch, 1) == next_offset(spark, scratch, 2) < next_offset(spark, scratch, 3)


def test_offsets_of_later_batches_are_higher_whatever_the_number_of_tasks(spark, scratch):
    topic = os.path.join(scratch, "topic")
    for batch in (0, 1, 0):
        many = spark.range(600).repartition(300).select(F.lit("k").alias("key"), F.lit(f"{batch}").alias("value"))
        publish(many, topic, "t", batch_id=batch)
    ends = {bytes(r["value"]): r for r in read_topic(spark, topic).groupBy("value").agg(
        F.min("offset").alias("lo"), F.max("offset").alias("hi"), F.countDistinct("offset").alias("n")).collect()}
    assert ends[b"0"]["hi"] < ends[b"1"]["lo"] and {r["n"] for r in ends.values()} == {600}


def test_books_without_a_modified_time_are_counted(spark, scratch):
    schema = "book_id long, path string, lang string, text string, modified timestamp"
    rows = spark.createDataFrame([(1, "a", None, "one two", None), (2, "b", None, "two", None)], schema).union(
        spark.createDataFrame([(3, "c", None, "two", None)], schema).withColumn("modified", F.current_timestamp()))
    rows.write.parquet(f"{scratch}/books.parquet")
    totals = incremental.incremental_word_count(spark, scratch)
    assert {r["Word"]: r["Count"] for r in totals.collect()} == {"one": 1, "two": 3}


def test_deduplicated_messages_are_appended(spark, scratch):
    topic, table, checkpoint = (os.path.join(scratch, n) for n in ("topic", "bronze", "checkpoint"))
    other = {**POSITION, "id": 8}
    add_records(spark, topic, 0, [("a", POSITION), ("a", POSITION), (None, other)])
    await_all([telemetry.run_telemetry_dedup(spark, topic, table, checkpoint)])
    first = {f: os.stat(f"{table}/{f}").st_mtime_ns for f in os.listdir(table) if f.endswith(".parquet")}
    add_records(spark, topic, 1, [("a", POSITION), ("b", other)])
    await_all([telemetry.run_telemetry_dedup(spark, topic, table, checkpoint)])
    assert first and all(os.stat(f"{table}/{f}").st_mtime_ns == at for f, at in first.items())
    assert sorted(r["key"] for r in spark.read.parquet(table).collect()) == ["a", "b"]


def test_jobs_on_topics_take_a_kafka_server():
    args = parse_arguments(["bronze", "--source", "sat", "--checkpoint", "c", "--backend", "kafka", "--servers", "h:9092"])
    assert (args.backend, args.servers) == ("kafka", "h:9092")
