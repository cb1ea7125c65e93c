"""Telemetry that a live job never saw: land it later, and repair the altitude windows.

Every landing, of the live job or of a backfill, writes its records to a folder of its own in the
bronze table, then recomputes the gold windows that these records touch from all of bronze, and
last of all enters the offsets it covered in a ledger. A landing that stopped on the way is not in
the ledger, so it is done again and replaces what it had written.

Under one folder lie ``bronze`` (by landing and day), ``gold`` (by day), ``ledger`` and ``start``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brook.functions.schemas import BRONZE_COLUMNS, TELEMETRY_SCHEMA, TOPIC_SCHEMA
from brook.plans.telemetry import parse_readings
from brook.session import path_exists, run_folder, small_side
from brook.sources.tables import table_path
from brook.sources.topics import read_topic, stream_topic
from brook.streaming.merge import merge_into_partitions
from brook.streaming.run import await_all, for_each_batch

WINDOW_SECONDS = 5
RECORD = ["topic", "partition", "offset"]
LIVE, BACKFILL = "live", "backfill"
_PLACE = [TOPIC_SCHEMA["topic"], TOPIC_SCHEMA["partition"]]
_LANDING = T.StructField("landing", T.StringType())
LEDGER = T.StructType([*_PLACE, T.StructField("first", T.LongType()), T.StructField("last", T.LongType()), _LANDING])
START = T.StructType([*_PLACE, T.StructField("after", T.LongType())])
BRONZE = T.StructType([
    *_PLACE, TOPIC_SCHEMA["offset"], T.StructField("start", T.TimestampType()),
    *(TELEMETRY_SCHEMA[name] for name in BRONZE_COLUMNS), _LANDING, T.StructField("day", T.DateType())])


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stored table, or no rows before its first landing."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def bronze(spark: SparkSession, folder: str) -> DataFrame:
    """All landed readings with their place in the topic."""
    return _read(spark, f"{folder}/bronze", BRONZE)


def latest_positions(records: DataFrame) -> DataFrame:
    """Where a job starts that is to see new records only: after the last offset of each partition."""
    return records.groupBy("topic", "partition").agg(F.max("offset").alias("after"))


def altitude_windows_by_job(rows: DataFrame) -> DataFrame:
    """Altitude range of each window over all its records, and what the backfill changed about it.

    ``status`` is ``added`` for a window without live records, ``changed`` if these alone have
    another range, else ``same``.
    """
    live = F.col("landing").startswith(LIVE)
    found = rows.where("start IS NOT NULL").groupBy("day", "start").agg(
        F.max("altitude").alias("max_altitude"), F.min("altitude").alias("min_altitude"),
        F.count_if(live).alias("live_records"), F.count_if(~live).alias("backfilled_records"),
        F.max(F.when(live, F.col("altitude"))).alias("live_max"), F.min(F.when(live, F.col("altitude"))).alias("live_min"))
    kept = F.col("live_max").eqNullSafe(F.col("max_altitude")) & F.col("live_min").eqNullSafe(F.col("min_altitude"))
    return found.select(
        "day", "start", F.timestamp_seconds(F.unix_seconds("start") + WINDOW_SECONDS).alias("end"), "max_altitude",
        "min_altitude", "live_records", "backfilled_records",
        F.when(F.col("live_records") == 0, "added").when(~kept, "changed").otherwise("same").alias("status"))


def _replace(rows: DataFrame) -> DataFrame:
    """Recomputed windows take the place of stored ones."""
    payload = [c for c in rows.columns if c not in ("day", "start", "_incoming")]
    newest = rows.groupBy("day", "start").agg(F.max_by(F.struct(*payload), "_incoming").alias("row"))
    return newest.select("day", "start", "row.*")


def _day(start: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(start) / 86400).cast("int"))


def land(records: DataFrame, folder: str, landing: str) -> None:
    """Land records that are not in bronze yet, each once, and repair the windows they touch.

    ``landing`` names this landing; doing it again replaces it. In each topic partition the records
    are all there are between the first and the last offset, but for those landed before.
    """
    spark = records.sparkSession
    once = records.select(*RECORD, "value").dropDuplicates(RECORD)
    start = F.timestamp_seconds(F.floor(F.col("timestamp") / WINDOW_SECONDS) * WINDOW_SECONDS)
    rows = parse_readings(once, keep=RECORD).withColumn("start", start).withColumn("day", _day(F.col("start")))
    rows.select([f.name for f in BRONZE if f.name != "landing"]).write.mode("overwrite").partitionBy("day").parquet(
        f"{folder}/bronze/landing={landing}")
    landed = bronze(spark, folder).where(F.col("landing") == landing)
    touched = landed.where("start IS NOT NULL").select("day", "start").distinct()
    merge_into_partitions(
        altitude_windows_by_job(bronze(spark, folder).join(touched, ["day", "start"], "left_semi")),
        f"{folder}/gold", "day", _replace, f"{folder}/_staging/{uuid.uuid4().hex}")
    covered = landed.groupBy("topic", "partition").agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
    covered.withColumn("landing", F.lit(landing)).write.mode("overwrite").parquet(f"{folder}/ledger/entry={landing}")


def run_live_landing(spark: SparkSession, source: str, folder: str, positions: DataFrame | None = None,
                     backend: str = "parquet", servers: str | None = None, available_now: bool = True):
    """Stream job: land what arrives after the positions at which the job was first started.

    Without ``positions`` (``topic``, ``partition``, ``after``) it starts at the latest record. The
    positions are stored, so that a restarted job goes on where it stopped.
    """
    start = f"{folder}/start"
    if not path_exists(spark, f"{start}/_SUCCESS"):
        first = latest_positions(read_topic(spark, source, backend, servers)) if positions is None else positions
        first.select(START.fieldNames()).coalesce(1).write.mode("overwrite").parquet(start)
    after = _read(spark, start, START)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batch.join(small_side(after), ["topic", "partition"], "left").where(
            F.col("after").isNull() | (F.col("offset") > F.col("after")))
        if not new.isEmpty():
            land(new, folder, f"{LIVE}-{batch_id}")

    return for_each_batch(stream_topic(spark, source, backend, servers), handle, f"{folder}/checkpoint", "append", available_now)


def backfill(records: DataFrame, folder: str) -> None:
    """Land all records of a topic that no landing in the ledger covers; done again, it changes nothing.

    The ledger has a row for each landing and topic partition, however many records were landed.
    """
    ledger = _read(records.sparkSession, f"{folder}/ledger", LEDGER)
    here, there = records.alias("r"), small_side(ledger).alias("l")
    missing = here.join(
        there, (F.col("r.topic") == F.col("l.topic")) & (F.col("r.partition") == F.col("l.partition"))
        & F.col("r.offset").between(F.col("l.first"), F.col("l.last")), "left_anti")
    if not missing.isEmpty():
        number = ledger.where(F.col("landing").startswith(BACKFILL)).select("landing").distinct().count()
        land(missing, folder, f"{BACKFILL}-{number}")


def gold_windows(spark: SparkSession, folder: str) -> DataFrame:
    """The gold table as repaired so far."""
    return spark.read.parquet(f"{folder}/gold").select(
        "start", "end", "max_altitude", "min_altitude", "live_records", "backfilled_records", "status")


def telemetry_backfill_query(spark: SparkSession, root: str) -> DataFrame:
    """A live job that saw the later half of each stored topic partition, then the backfill of the rest."""
    folder, source = run_folder(spark, "telemetry_backfill"), table_path(root, "telemetry_records")
    records = read_topic(spark, source)
    middle = records.groupBy("topic", "partition").agg(
        F.floor((F.min("offset") + F.max("offset")) / 2).alias("after"))
    await_all([run_live_landing(spark, source, folder, middle)])
    backfill(records, folder)
    return gold_windows(spark, folder)
