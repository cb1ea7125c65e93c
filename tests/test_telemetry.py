import json
import math
import re

import pytest
from pyspark.sql import functions as F

from brook.functions.schemas import TOPIC_SCHEMA
from brook.plans import telemetry
from brook.sources.tables import read_table
from conftest import data_dir
from oracle import assert_same_rows

ODD = "odd"


def root_of(scale):
    return data_dir("0.001").replace("sf0.001", "odd") if scale == ODD else data_dir(scale)


@pytest.mark.parametrize("query,sql", [
    (telemetry.bronze_ingest_query, telemetry.BRONZE_INGEST_SQL),
    (telemetry.gold_altitude_batch_query, telemetry.GOLD_ALTITUDE_BATCH_SQL),
    (telemetry.gold_altitude_query, telemetry.GOLD_ALTITUDE_SQL),
    (telemetry.gold_altitude_upsert_query, telemetry.GOLD_ALTITUDE_UPSERT_SQL),
    (telemetry.bronze_quarantine_query, telemetry.BRONZE_QUARANTINE_SQL),
    (telemetry.altitude_sliding_range_query, telemetry.ALTITUDE_SLIDING_RANGE_SQL),
    (telemetry.late_telemetry_query, telemetry.LATE_TELEMETRY_SQL),
    (telemetry.delivery_delay_stats_query, telemetry.DELIVERY_DELAY_STATS_SQL),
    (telemetry.satellite_catalog_query, telemetry.SATELLITE_CATALOG_SQL),
    (telemetry.telemetry_quality_report_query, telemetry.TELEMETRY_QUALITY_REPORT_SQL),
    (telemetry.telemetry_dedup_stream_query, telemetry.TELEMETRY_DEDUP_STREAM_SQL),
])
@pytest.mark.parametrize("scale", ["0.01", ODD])
def test_matches_reference_sql(spark, query, sql, scale):
    root = root_of(scale)
    assert_same_rows(query(spark, root), sql, root, digits=4)


def records_of(spark, values, start=1_777_630_580):
    rows = []
    for i, v in enumerate(values):
        raw = None if v is None else (v if isinstance(v, bytes) else v.encode())
        rows.append(("sat-telemetry", 0, i, None, 0, f"k{i}".encode(), raw))
    df = spark.createDataFrame(rows, TOPIC_SCHEMA)
    return df.withColumn("timestamp", F.timestamp_seconds(F.lit(start) + F.col("offset")))


def test_bad_messages_keep_a_row(spark):
    # Malformed and truncated messages made up for the test.
    values = ["nope", "", None, '{"name":"x","altitude":"high","timestamp":5}',
              '{"name":"x","timestamp":2147483648,"altitude":1}', '{"name": "x", "id": 1, "alt']
    rows = telemetry.bronze_rows(records_of(spark, values)).collect()
    assert len(rows) == 6
    assert all(all(v is None for v in r) for r in rows[:3])
    assert (rows[3]["name"], rows[3]["timestamp"], rows[3]["altitude"]) == ("x", 5, None)
    assert (rows[4]["name"], rows[4]["timestamp"], rows[4]["altitude"]) == ("x", None, 1.0)
    assert all(v is None for v in rows[5])
    assert rows[0].__fields__ == telemetry.BRONZE_COLUMNS


def test_sample_readings_as_batch(spark):
    # Readings of a satellite made up for the test.
    midnight = 1777593600
    samples = [{"name": "tern", "id": 71, "altitude": altitude, "timestamp": midnight + second}
               for second, altitude in ((3, 512.25), (4, 512.75), (6, 513.5))]
    bronze = telemetry.bronze_rows(records_of(spark, [json.dumps(s) for s in samples]))
    got = [tuple(r) for r in telemetry.altitude_windows(bronze).orderBy("start").collect()]
    assert [(r[0].isoformat(), r[1].isoformat()) for r in got] == [
        ("2026-05-01T00:00:00", "2026-05-01T00:00:05"),
        ("2026-05-01T00:00:05", "2026-05-01T00:00:10")]
    assert [tuple(r[2:4]) for r in got] == [(512.75, 512.25), (513.5, 513.5)]


def test_only_whole_json_objects_are_readings(spark):
    # Values made up for the test, each broken in another way.
    broken = ["{'name':'x'}", '{"name":"x"} junk', '{"name":"x"}{"name":"y"}', '[{"name":"x"}]', "7"]
    records = records_of(spark, broken)
    assert telemetry.json_objects(records).count() == 0
    assert all(all(v is None for v in r) for r in telemetry.bronze_rows(records).collect())
    odd = records_of(spark, ['{"name":"x","altitude":"NaN"}', '{"name":"x","altitude":"Infinity"}'])
    assert [(r["name"], r["altitude"]) for r in telemetry.bronze_rows(odd).collect()] == [("x", None)] * 2


def test_publish_round_trip(spark):
    root = data_dir("0.01")
    records = read_table(spark, root, "telemetry_records")
    readings = telemetry.parse_readings(telemetry.json_objects(records))
    published = telemetry.readings_json(readings).persist()
    keys = [r["key"] for r in published.select("key").collect()]
    assert len(keys) == len(set(keys)) == readings.count()
    pattern = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    assert all(pattern.match(k) for k in keys)
    back = telemetry.parse_readings(published.select(F.encode("value", "UTF-8").alias("value")))
    assert back.exceptAll(readings).count() == 0 and readings.exceptAll(back).count() == 0
    assert '"visibility":null' in "".join(
        r["value"] for r in telemetry.readings_json(
            readings.filter(F.col("visibility").isNull())).limit(1).collect()) or \
        readings.filter(F.col("visibility").isNull()).count() == 0


def test_published_ids_are_numbers(spark):
    # Readings made up for the test; an id must be a whole number, as a timestamp must.
    records = records_of(spark, ['{"name":"a","id":25544}', '{"name":"b","id":"7"}', '{"name":"c","id":1.5}', '{"name":"d"}'])
    published = {json.loads(r["value"])["name"]: json.loads(r["value"])["id"] for r in telemetry.publish_telemetry(records).collect()}
    assert published == {"a": 25544, "b": None, "c": None, "d": None}


def test_late_data_trace(spark, scratch):
    # Batches of (timestamp, altitude), one file per batch, made up for the test.
    batches = [[(100, 10), (104, 12), (105, 20)], [(114, 30)], [(101, 5), (115, 40)],
               [(102, 1)], [(103, 99), (106, 25), (None, 7)], [(130, 50)]]
    schema = "name string, latitude float, longitude float, altitude float, velocity float, " \
             "visibility string, footprint float, timestamp int, daynum float, " \
             "solar_lat float, solar_lon float, units string"
    import os
    import time
    src = os.path.join(scratch, "bronze")
    for i, batch in enumerate(batches):
        rows = [("s", None, None, float(a), None, None, None, t, None, None, None, "kilometers")
                for t, a in batch]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{src}/b{i}")
        for f in os.listdir(f"{src}/b{i}"):
            if f.endswith(".parquet"):
                os.rename(f"{src}/b{i}/{f}", f"{src}/{i:03d}.parquet")
                os.utime(f"{src}/{i:03d}.parquet", (1000 + i, 1000 + i))
    time.sleep(0.1)
    bronze = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
              .option("pathGlobFilter", "*.parquet").parquet(src))
    from brook.streaming.run import await_all
    await_all(telemetry.run_gold_altitude(spark, bronze, f"{scratch}/ck", path=f"{scratch}/gold",
                                          console=False))
    got = sorted((r["start"].timestamp(), r["end"].timestamp(), r["max_altitude"], r["min_altitude"])
                 for r in spark.read.parquet(f"{scratch}/gold").collect())
    assert got == [(100, 105, 12, 1), (105, 110, 25, 20), (110, 115, 30, 30), (115, 120, 40, 40)]


@pytest.mark.parametrize("scale", ["0.01", ODD])
def test_dedup_stream_equals_batch_rule(spark, scale):
    root = root_of(scale)
    got = telemetry.telemetry_dedup_stream_query(spark, root)
    want = telemetry.telemetry_dedup(read_table(spark, root, "telemetry_records"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    keys = read_table(spark, root, "telemetry_records").filter(F.col("key").isNotNull())
    assert got.count() == keys.select("key").distinct().count()
