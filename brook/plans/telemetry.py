"""Satellite telemetry: topic -> bronze -> gold, and the silver zone.

Each telemetry record's value is one JSON reading. Parsing applies a fixed schema
permissively: a value that is not a JSON object yields all fields NULL, and a missing
or mistyped field yields NULL on its own. Nothing is filtered in bronze.

Gold groups bronze rows into tumbling 5-second windows of event time (the parsed epoch
seconds) across all satellites and keeps the altitude range. As a stream it waits for
a 10-second watermark, so each window is appended once, when it closes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brook.functions.schemas import (
    BRONZE_COLUMNS,
    PUBLISHED_SCHEMA,
    TELEMETRY_FIELDS,
    TELEMETRY_SCHEMA,
    TELEMETRY_SCHEMA_DOUBLE,
)
from brook.functions.text import decode_utf8
from brook.operators.quantiles import nearest_rank_quantiles
from brook.session import run_folder, stage
from brook.sources.tables import read_table, stream_path, table_path
from brook.sources.topics import publish, stream_topic
from brook.streaming.merge import keep_first, merge_into_partitions, staging_folder
from brook.streaming.run import append_files, append_table, await_all, for_each_batch, print_batches

MILES_TO_KM = 1.609344
FIELD_NAMES = [n for n, _ in TELEMETRY_FIELDS]


def parse_readings(records: DataFrame, schema: T.StructType = TELEMETRY_SCHEMA,
                   keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` record columns plus every schema field parsed from the value."""
    keep = keep or []
    return records.select(*keep, parsed_object(schema).alias("_d")).select(*keep, "_d.*")


def parsed_object(schema: T.StructType = TELEMETRY_SCHEMA) -> Column:
    """The value as a struct, or NULL if it is anything but one complete JSON object.

    The value is parsed as a field of an object around it, since the parser ignores what
    follows a complete top-level object. A field of another type is NULL by itself.
    """
    around = F.concat(F.lit('{"r":'), decode_utf8(F.col("value")), F.lit("}"))
    strict = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.from_json(around, T.StructType([T.StructField("r", schema)]), strict)["r"]


def bronze_rows(records: DataFrame, schema: T.StructType = TELEMETRY_SCHEMA) -> DataFrame:
    """Bronze: one typed row per record, the parsed fields except ``id``."""
    return parse_readings(records, schema).select(*BRONZE_COLUMNS)


def run_bronze_ingest(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    table: str | None = "bronze.iss_historical",
    path: str | None = None,
    fmt: str = "parquet",
    starting: str = "earliest",
    backend: str = "parquet",
    servers: str | None = None,
    console: bool = True,
    available_now: bool = True,
):
    """Entry point of the bronze job: topic -> bronze table, plus a console query.

    The table query owns the durable checkpoint; the console query reads the topic on
    its own, as an independent consumer. Lost offsets are tolerated on Kafka.
    """
    def source_stream():
        return stream_topic(spark, source, backend, servers, starting, fail_on_data_loss=False)

    queries = []
    if path:
        queries.append(append_files(bronze_rows(source_stream()), path, checkpoint, fmt,
                                    available_now=available_now))
    else:
        queries.append(append_table(bronze_rows(source_stream()), table, checkpoint, fmt,
                                    available_now=available_now))
    if console:
        queries.append(print_batches(bronze_rows(source_stream()), available_now=available_now,
                                     checkpoint=f"{checkpoint}-console"))
    return queries


def event_time(df: DataFrame) -> DataFrame:
    """Add ``event_time`` from the epoch-seconds ``timestamp``; drop rows without one."""
    return df.filter(F.col("timestamp").isNotNull()).withColumn(
        "event_time", F.timestamp_seconds(F.col("timestamp").cast("long")))


def altitude_windows(bronze: DataFrame, width: str = "5 seconds",
                     watermark: str | None = None) -> DataFrame:
    """Altitude range per tumbling window of event time, all satellites together."""
    timed = event_time(bronze)
    if watermark:
        timed = timed.withWatermark("event_time", watermark)
    grouped = timed.groupBy(F.window("event_time", width).alias("w")).agg(
        F.max("altitude").alias("max_altitude"), F.min("altitude").alias("min_altitude"))
    return grouped.select(F.col("w.start").alias("start"), F.col("w.end").alias("end"),
                          "max_altitude", "min_altitude")


def run_gold_altitude(
    spark: SparkSession,
    bronze: DataFrame,
    checkpoint: str,
    table: str | None = "gold.iss_aggregation",
    path: str | None = None,
    fmt: str = "parquet",
    watermark: str = "10 seconds",
    console: bool = True,
    available_now: bool = True,
):
    """Entry point of the gold job: bronze stream -> closed windows appended to gold."""
    gold = altitude_windows(bronze, watermark=watermark)
    if path:
        queries = [append_files(gold, path, checkpoint, fmt, available_now=available_now)]
    else:
        queries = [append_table(gold, table, checkpoint, fmt, available_now=available_now)]
    if console:
        queries.append(print_batches(altitude_windows(bronze, watermark=watermark),
                                     available_now=available_now,
                                     checkpoint=f"{checkpoint}-console"))
    return queries


def _land_bronze(spark: SparkSession, root: str, folder: str) -> str:
    bronze = f"{folder}/bronze"
    await_all(run_bronze_ingest(spark, table_path(root, "telemetry_records"),
                                f"{folder}/bronze_checkpoint", path=bronze, console=False))
    return bronze


def _bronze_schema() -> T.StructType:
    return T.StructType([f for f in TELEMETRY_SCHEMA.fields if f.name in BRONZE_COLUMNS])


def bronze_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The telemetry topic landed in bronze by the streaming job, read back."""
    folder = run_folder(spark, "bronze_ingest")
    return spark.read.parquet(_land_bronze(spark, root, folder))


def gold_altitude(spark: SparkSession, root: str) -> DataFrame:
    """Gold windows appended by the streaming job over the bronze stream, read back."""
    folder = run_folder(spark, "gold_altitude")
    bronze_path = _land_bronze(spark, root, folder)
    bronze = spark.readStream.schema(_bronze_schema()).parquet(stream_path(bronze_path))
    await_all(run_gold_altitude(spark, bronze, f"{folder}/gold_checkpoint",
                                path=f"{folder}/gold", console=False))
    return spark.read.parquet(f"{folder}/gold")


def gold_altitude_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Gold windows corrected for late rows: each micro-batch merges its windows.

    A batch's partial window ranges are combined with the stored ones (max of maxima,
    min of minima), so late rows update their window instead of being dropped.
    """
    folder = run_folder(spark, "gold_altitude_upsert")
    bronze_path = _land_bronze(spark, root, folder)
    bronze = spark.readStream.schema(_bronze_schema()).parquet(stream_path(bronze_path))
    gold = f"{folder}/gold"

    def combine(rows: DataFrame) -> DataFrame:
        return rows.groupBy("day", "start", "end").agg(
            F.max("max_altitude").alias("max_altitude"),
            F.min("min_altitude").alias("min_altitude"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        windows = altitude_windows(batch).withColumn("day", _utc_day(F.col("start")))
        merge_into_partitions(windows, gold, "day", combine, staging_folder(folder, batch_id))

    # The stream itself is stateless: each batch's windows are merged into the table.
    await_all([for_each_batch(bronze, merge, f"{folder}/gold_checkpoint", "append")])
    return spark.read.parquet(gold).select("start", "end", "max_altitude", "min_altitude")


def readings_json(readings: DataFrame) -> DataFrame:
    """Readings as keyed one-line JSON: a random v4 UUID key and all thirteen fields.

    NULL fields are written as ``null`` rather than omitted, and ``id`` as a number.
    """
    fields = [F.col(n).try_cast("int").alias(n) if n == "id" else F.col(n) for n in FIELD_NAMES]
    body = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return readings.select(F.expr("uuid()").alias("key"), body.alias("value"))


def json_objects(records: DataFrame) -> DataFrame:
    """Records whose value parses as one JSON object."""
    return records.filter(parsed_object().isNotNull())


def publish_telemetry(records: DataFrame) -> DataFrame:
    """Stand-in readings (parsable records) as the poller publishes them."""
    return readings_json(parse_readings(json_objects(records), PUBLISHED_SCHEMA))


def run_publish_telemetry(readings: DataFrame, location: str, topic: str = "sat-telemetry",
                          backend: str = "parquet", servers: str | None = None,
                          batch_id: int = 0) -> None:
    """Publish readings to the telemetry topic with UTF-8 key and value."""
    publish(readings_json(readings), location, topic, backend, servers, batch_id)


def quarantine_reason(parsed: DataFrame) -> F.Column:
    """Why a parsed reading is unusable for windows, or NULL when it is clean."""
    all_null = F.lit(True)
    for name in FIELD_NAMES:
        all_null = all_null & F.col(name).isNull()
    return (
        F.when(all_null, F.lit("unparsable"))
        .when(F.col("timestamp").isNull(), F.lit("missing_timestamp"))
        .when(F.col("altitude").isNull(), F.lit("missing_altitude"))
    )


def bronze_quarantine(records: DataFrame) -> DataFrame:
    """Quarantined records: partition, offset, raw text and the reason."""
    parsed = parse_readings(records, keep=["partition", "offset", "value"])
    return (
        parsed.withColumn("reason", quarantine_reason(parsed))
        .filter(F.col("reason").isNotNull())
        .select("partition", "offset", decode_utf8(F.col("value")).alias("raw"), "reason")
    )


def run_bronze_with_quarantine(spark: SparkSession, source: str, bronze: str,
                               quarantine: str, checkpoint: str, available_now: bool = True):
    """Stream job: clean rows to bronze, unusable ones with their reason to quarantine."""
    def split(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_readings(batch, keep=["partition", "offset", "value"])
        marked = parsed.withColumn("reason", quarantine_reason(parsed)).persist()
        (marked.filter(F.col("reason").isNull()).select(*BRONZE_COLUMNS)
         .write.mode("overwrite").parquet(f"{bronze}/batch={batch_id}"))
        (marked.filter(F.col("reason").isNotNull())
         .select("partition", "offset", decode_utf8(F.col("value")).alias("raw"), "reason")
         .write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}"))
        marked.unpersist()

    return for_each_batch(stream_topic(spark, source), split, checkpoint, "append", available_now)


def _utc_day(ts: F.Column) -> F.Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def _utc_hour(ts: F.Column) -> F.Column:
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def telemetry_quality_report(records: DataFrame) -> DataFrame:
    """Daily counts of unusable, late, twice-landed and re-sent telemetry records.

    Days are UTC dates of the record timestamp. A record is re-sent when its key also
    appears at a smaller offset of the same partition, on any day.
    """
    base = records.select("partition", "offset", F.col("timestamp").alias("record_ts"),
                          "key", "value")
    parsed = parse_readings(base, keep=["partition", "offset", "record_ts", "key"])
    reason = quarantine_reason(parsed)
    event = F.timestamp_seconds(F.col("timestamp").cast("long"))
    # Both aggregates below read these narrow rows; staging them parses the JSON once.
    rows = stage(parsed.select(
        "partition", "offset", "key", _utc_day(F.col("record_ts")).alias("day"),
        reason.alias("reason"),
        (F.col("timestamp").isNotNull()
         & (F.unix_micros("record_ts") > F.unix_micros(event) + 10_000_000)).alias("late"),
    ), "quality_rows")
    daily = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("reason") == "unparsable", 1)).alias("unparsable"),
        F.count(F.when(F.col("reason") == "missing_timestamp", 1)).alias("missing_timestamp"),
        F.count(F.when(F.col("reason") == "missing_altitude", 1)).alias("missing_altitude"),
        F.count(F.when(F.col("late"), 1)).alias("late"),
    )
    per_record = rows.groupBy("partition", "offset").agg(
        F.first("key").alias("key"), F.first("day").alias("day"),
        F.count(F.lit(1)).alias("copies"))
    first_offset = per_record.groupBy("partition", "key").agg(F.min("offset").alias("first"))
    flagged = per_record.join(first_offset, ["partition", "key"], "left")
    per_day = flagged.groupBy("day").agg(
        F.sum(F.col("copies") - 1).cast("long").alias("repeated"),
        F.count(F.when(F.col("key").isNotNull() & (F.col("offset") > F.col("first")), 1))
        .alias("resent"))
    return daily.join(per_day, "day").select(
        "day", "records", "unparsable", "missing_timestamp", "missing_altitude", "late",
        "repeated", "resent")


_SILVER_PAYLOAD = ["name", "latitude", "longitude", "altitude_km", "velocity_kmh", "visibility",
                   "footprint_km", "daynum", "solar_lat", "solar_lon"]
SILVER_ORDER = ["_nulls", "record_ts", "partition", "offset"]
SILVER_COLUMNS = ["id", "event_time", *_SILVER_PAYLOAD]


def silver_candidates(records: DataFrame) -> DataFrame:
    """Every usable reading in kilometres, with the fields that rank duplicates.

    Rows need an id, a timestamp and known units; miles and mph are converted.
    ``_nulls`` counts the NULL parsed fields; ``record_ts``, ``partition`` and
    ``offset`` break ties.
    """
    base = records.select("partition", "offset", F.col("timestamp").alias("record_ts"), "value")
    parsed = parse_readings(base, TELEMETRY_SCHEMA_DOUBLE,
                            keep=["partition", "offset", "record_ts"])
    nulls = sum(F.col(n).isNull().cast("int") for n in FIELD_NAMES)
    factor = F.when(F.col("units") == "miles", F.lit(MILES_TO_KM)).otherwise(F.lit(1.0))
    return (
        parsed.withColumn("id", F.col("id").try_cast("int"))
        .filter(F.col("id").isNotNull() & F.col("timestamp").isNotNull()
                & F.col("units").isin("kilometers", "miles"))
        .select(
            "id", F.timestamp_seconds(F.col("timestamp").cast("long")).alias("event_time"),
            nulls.alias("_nulls"), "record_ts", "partition", "offset",
            "name", "latitude", "longitude",
            (F.col("altitude") * factor).alias("altitude_km"),
            (F.col("velocity") * factor).alias("velocity_kmh"),
            "visibility",
            (F.col("footprint") * factor).alias("footprint_km"),
            "daynum", "solar_lat", "solar_lon",
        )
    )


def silver_readings(records: DataFrame) -> DataFrame:
    """Silver: one clean reading per satellite and second, measures in km and km/h.

    Of several readings of one (id, second) the one with the fewest NULL fields wins,
    then the earliest record timestamp, partition and offset - chosen with a ``min``
    over a struct, which aggregates partially instead of ranking groups.
    """
    best = silver_candidates(records).groupBy("id", "event_time").agg(
        F.min(F.struct(*SILVER_ORDER, *_SILVER_PAYLOAD)).alias("b"))
    return best.select("id", "event_time", *[F.col(f"b.{c}").alias(c) for c in _SILVER_PAYLOAD])


def run_silver(spark: SparkSession, source: str, table: str, folder: str,
               available_now: bool = True):
    """Stream job: merge each micro-batch's readings into the silver table.

    The table is partitioned by UTC day; per (id, event_time) the stored and incoming
    candidates compete under the silver rule, so reruns and late rows update in place.
    """
    combine = keep_first(["day", "id", "event_time"], [F.col(c) for c in SILVER_ORDER])

    def merge(batch: DataFrame, batch_id: int) -> None:
        candidates = silver_candidates(batch).withColumn("day", _utc_day(F.col("event_time")))
        merge_into_partitions(candidates, table, "day", combine, staging_folder(folder, batch_id))

    return for_each_batch(stream_topic(spark, source), merge, f"{folder}/checkpoint", "append",
                          available_now)


def read_silver(spark: SparkSession, table: str) -> DataFrame:
    """The silver table written by :func:`run_silver`, in the silver columns."""
    return spark.read.parquet(table).select(*SILVER_COLUMNS)


def telemetry_dedup(records: DataFrame) -> DataFrame:
    """One bronze row per message key, parsed from the key's smallest (partition, offset)."""
    first = records.filter(F.col("key").isNotNull()).groupBy("key").agg(
        F.min(F.struct("partition", "offset", "value")).alias("f"))
    chosen = first.select(F.col("key"), F.col("f.value").alias("value"))
    return parse_readings(chosen, keep=["key"]).select(
        decode_utf8(F.col("key")).alias("key"), *BRONZE_COLUMNS)


def run_telemetry_dedup(spark: SparkSession, source: str, bronze: str, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None):
    """Stream job: append the first copy of each message to the bronze table at ``bronze``.

    The keys seen are kept in the state store. Copies of a message carry the same value, so
    it does not matter which of those in one micro-batch lands. Messages without a key are
    left out.
    """
    stream = stream_topic(spark, source, max_files_per_trigger=max_files_per_trigger)
    once = stream.filter(F.col("key").isNotNull()).select("key", "value").dropDuplicates(["key"])
    rows = parse_readings(once, keep=["key"]).select(
        decode_utf8(F.col("key")).alias("key"), *BRONZE_COLUMNS)
    return append_files(rows, bronze, checkpoint, available_now=available_now)


def telemetry_dedup_stream(spark: SparkSession, root: str) -> DataFrame:
    """Bronze landing without re-deliveries, run as a stream and read back."""
    folder = run_folder(spark, "telemetry_dedup_stream")
    await_all([run_telemetry_dedup(spark, table_path(root, "telemetry_records"), f"{folder}/bronze",
                                   f"{folder}/checkpoint")])
    return spark.read.parquet(f"{folder}/bronze")


def telemetry_arrivals(records: DataFrame) -> DataFrame:
    """One row per record with a parsed timestamp: position, arrival time, event second
    (``ts``) and how many copies of the record landed."""
    base = records.select("partition", "offset", F.col("timestamp").alias("arrival"), "value")
    parsed = parse_readings(base, keep=["partition", "offset", "arrival"]).filter(
        F.col("timestamp").isNotNull())
    return parsed.groupBy("partition", "offset", "arrival").agg(
        F.count(F.lit(1)).alias("copies"), F.first("timestamp").alias("ts"))


def late_arrivals(arrivals: DataFrame, seen_before: int | None = None, width_seconds: int = 5,
                  delay_seconds: int = 10) -> DataFrame:
    """Late rows among ``arrivals`` (see :func:`telemetry_arrivals`).

    ``seen_before`` is the greatest event second of rows that arrived before all of
    these (from earlier micro-batches), or None. The running maximum is exact and split
    in three levels: maxima are carried forward over the hours of arrival, within an hour
    over its seconds, and only the rows of one second are ordered together.
    """
    bucket = F.floor(F.unix_micros("arrival") / 1_000_000)
    rows = arrivals.withColumn("bucket", bucket).withColumn("ts", F.col("ts").cast("long"))
    seconds = rows.groupBy("bucket").agg(F.max("ts").alias("top")).withColumn(
        "hour", F.floor(F.col("bucket") / 3600))
    earlier_hours = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = seconds.groupBy("hour").agg(F.max("top").alias("top")).select(
        "hour", F.max("top").over(earlier_hours).alias("before"))
    earlier_seconds = Window.partitionBy("hour").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = seconds.withColumn("within", F.max("top").over(earlier_seconds)).join(hours, "hour").select(
        "bucket", F.greatest("within", "before").alias("carry"))
    earlier_rows = Window.partitionBy("bucket").orderBy("arrival", "partition", "offset") \
        .rowsBetween(Window.unboundedPreceding, -1)
    seen = rows.withColumn("inside", F.max("ts").over(earlier_rows)).join(carry, "bucket")
    before = F.lit(seen_before).cast("long")
    top = F.greatest(F.col("inside"), F.col("carry"), before)
    marked = seen.withColumn("wm", top - delay_seconds).filter(F.col("wm").isNotNull())
    window_start = F.col("ts") - F.pmod(F.col("ts"), F.lit(width_seconds))
    late = marked.filter(window_start + width_seconds <= F.col("wm"))
    return late.select(
        "partition", "offset",
        F.timestamp_seconds(F.col("ts").cast("long")).alias("event_time"),
        F.timestamp_seconds(window_start.cast("long")).alias("window_start"),
        F.timestamp_seconds(F.col("wm").cast("long")).alias("watermark"),
        F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))).alias("_copy"),
    ).drop("_copy")


def late_rows(records: DataFrame, width_seconds: int = 5, delay_seconds: int = 10) -> DataFrame:
    """Rows whose window had closed under the watermark when they arrived.

    Arrival order is record timestamp, then partition, then offset; copies of one
    record arrive together. A row's watermark is the greatest event time among rows
    arriving strictly before it, minus the delay.
    """
    arrivals = stage(telemetry_arrivals(records), "arrivals")
    return late_arrivals(arrivals, None, width_seconds, delay_seconds)


def run_late_side_output(spark: SparkSession, source: str, side: str, folder: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None):
    """Stream job: write each micro-batch's late rows to the side table ``side``.

    The greatest event second seen so far is kept per batch id under ``folder``; a
    batch reads the values of all earlier batches, so a replayed batch recomputes the
    same late rows and overwrites its own output.
    """
    state = f"{folder}/seen"

    def handle(batch: DataFrame, batch_id: int) -> None:
        arrivals = telemetry_arrivals(batch).persist()
        seen_before = None
        if batch_id > 0 and _has_files(spark, state):
            row = spark.read.parquet(state).filter(F.col("batch") < batch_id).agg(
                F.max("max_ts")).first()
            seen_before = row[0]
        late_arrivals(arrivals, seen_before).write.mode("overwrite").parquet(
            f"{side}/batch={batch_id}")
        arrivals.agg(F.max("ts").alias("max_ts")).write.mode("overwrite").parquet(
            f"{state}/batch={batch_id}")
        arrivals.unpersist()

    stream = stream_topic(spark, source, max_files_per_trigger=max_files_per_trigger)
    return for_each_batch(stream, handle, f"{folder}/checkpoint", "append", available_now)


def _has_files(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def altitude_sliding_range(bronze: DataFrame, width: str = "60 seconds",
                           slide: str = "5 seconds") -> DataFrame:
    """Altitude range and row count over sliding windows of event time.

    Rows are first summed up per ``slide``, of which ``width`` must be a multiple; windows are
    put together from these sums.
    """
    steps = event_time(bronze).groupBy(F.window("event_time", slide).alias("s")).agg(
        F.count(F.lit(1)).alias("n"), F.max("altitude").alias("hi"), F.min("altitude").alias("lo"))
    grouped = steps.select(F.col("s.start").alias("at"), "n", "hi", "lo").groupBy(
        F.window("at", width, slide).alias("w")).agg(
        F.sum("n").alias("readings"), F.max("hi").alias("max_altitude"), F.min("lo").alias("min_altitude"))
    return grouped.select(F.col("w.start").alias("start"), F.col("w.end").alias("end"),
                          "readings", "max_altitude", "min_altitude")


def delivery_delays(records: DataFrame) -> DataFrame:
    """Per distinct record with a parsed timestamp: hour of event time and delay in s."""
    base = records.select("partition", "offset", F.col("timestamp").alias("record_ts"), "value")
    parsed = parse_readings(base, keep=["partition", "offset", "record_ts"]).filter(
        F.col("timestamp").isNotNull())
    once = parsed.dropDuplicates(["partition", "offset"])
    event = F.timestamp_seconds(F.col("timestamp").cast("long"))
    return once.select(
        _utc_hour(event).alias("hour"),
        ((F.unix_micros("record_ts") - F.col("timestamp").cast("long") * 1_000_000) / 1e6)
        .alias("delay_s"),
    )


def delivery_delay_stats(records: DataFrame) -> DataFrame:
    """Delivery delay percentiles (nearest rank) and maximum per hour of event time."""
    delays = stage(delivery_delays(records), "delivery_delays")
    q = nearest_rank_quantiles(delays, ["hour"], "delay_s",
                               {"p50_delay_s": 0.5, "p99_delay_s": 0.99},
                               bin_width=0.001)
    stats = delays.groupBy("hour").agg(F.count(F.lit(1)).alias("records"),
                                       F.max("delay_s").alias("max_delay_s"))
    return stats.join(q, "hour").select("hour", "records", "p50_delay_s", "p99_delay_s",
                                        "max_delay_s")


def satellite_catalog(records: DataFrame) -> DataFrame:
    """Satellites on the topic: most frequent name, first and last reading, records."""
    parsed = parse_readings(records).withColumn("id", F.col("id").try_cast("int")).filter(
        F.col("id").isNotNull())
    event = F.timestamp_seconds(F.col("timestamp").cast("long"))
    by_name = parsed.groupBy("id", "name").agg(
        F.count(F.lit(1)).alias("n"), F.min(event).alias("first"), F.max(event).alias("last"))
    ranked = F.when(F.col("name").isNotNull(), F.struct((-F.col("n")).alias("m"), "name"))
    return by_name.groupBy("id").agg(
        F.min(ranked)["name"].alias("name"), F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"), F.sum("n").alias("records"))


# Query forms over the stored tables under ``root``.

def _records(spark, root):
    return read_table(spark, root, "telemetry_records")


def bronze_ingest_query(spark: SparkSession, root: str) -> DataFrame:
    return bronze_ingest(spark, root)


def gold_altitude_query(spark: SparkSession, root: str) -> DataFrame:
    return gold_altitude(spark, root)


def gold_altitude_batch_query(spark: SparkSession, root: str) -> DataFrame:
    return altitude_windows(bronze_rows(_records(spark, root)))


def gold_altitude_upsert_query(spark: SparkSession, root: str) -> DataFrame:
    return gold_altitude_upsert(spark, root)


def publish_telemetry_query(spark: SparkSession, root: str) -> DataFrame:
    return publish_telemetry(_records(spark, root))


def bronze_quarantine_query(spark: SparkSession, root: str) -> DataFrame:
    return bronze_quarantine(_records(spark, root))


def telemetry_quality_report_query(spark: SparkSession, root: str) -> DataFrame:
    return telemetry_quality_report(_records(spark, root))


def silver_telemetry_query(spark: SparkSession, root: str) -> DataFrame:
    return silver_readings(_records(spark, root))


def telemetry_dedup_stream_query(spark: SparkSession, root: str) -> DataFrame:
    return telemetry_dedup_stream(spark, root)


def late_telemetry_query(spark: SparkSession, root: str) -> DataFrame:
    return late_rows(_records(spark, root))


def altitude_sliding_range_query(spark: SparkSession, root: str) -> DataFrame:
    return altitude_sliding_range(bronze_rows(_records(spark, root)))


def delivery_delay_stats_query(spark: SparkSession, root: str) -> DataFrame:
    return delivery_delay_stats(_records(spark, root))


def satellite_catalog_query(spark: SparkSession, root: str) -> DataFrame:
    return satellite_catalog(_records(spark, root))


# Reference SQL (DuckDB) over views named after the tables.

def _number(field: str, sql_type: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{field}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
            f"THEN (j->>'$.{field}')::{sql_type} END AS {field}")


def _text(field: str) -> str:
    return f"j->>'$.{field}' AS {field}"


_INT_TS = ("CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT') "
           "AND (j->>'$.timestamp')::HUGEINT BETWEEN -2147483648 AND 2147483647 "
           "THEN (j->>'$.timestamp')::INTEGER END AS \"timestamp\"")


def _parsed_sql(sql_type: str) -> str:
    fields = []
    for name, kind in TELEMETRY_FIELDS:
        if name == "timestamp":
            fields.append(_INT_TS)
        elif isinstance(kind, T.StringType):
            fields.append(_text(name))
        else:
            fields.append(_number(name, sql_type))
    return f"""
WITH raw AS (
  SELECT *, CASE WHEN json_valid(decode(value)) AND json_type(decode(value)::JSON) = 'OBJECT'
                 THEN decode(value)::JSON END AS j
  FROM telemetry_records
), parsed AS (
  SELECT "partition", "offset", "timestamp" AS record_ts, key, value, {", ".join(fields)}
  FROM raw
)
"""


_PARSED_SQL = _parsed_sql("FLOAT")

SILVER_TELEMETRY_SQL = _parsed_sql("DOUBLE") + """
, c AS (
  SELECT TRY_CAST(id AS INTEGER) AS id, make_timestamp("timestamp"::BIGINT * 1000000) AS event_time,
         (name IS NULL)::INT + (id IS NULL)::INT + (latitude IS NULL)::INT + (longitude IS NULL)::INT
         + (altitude IS NULL)::INT + (velocity IS NULL)::INT + (visibility IS NULL)::INT
         + (footprint IS NULL)::INT + ("timestamp" IS NULL)::INT + (daynum IS NULL)::INT
         + (solar_lat IS NULL)::INT + (solar_lon IS NULL)::INT + (units IS NULL)::INT AS nulls,
         record_ts, "partition", "offset", name, latitude, longitude,
         CASE WHEN units = 'miles' THEN 1.609344 ELSE 1.0 END AS f,
         altitude, velocity, visibility, footprint, daynum, solar_lat, solar_lon
  FROM parsed
  WHERE TRY_CAST(id AS INTEGER) IS NOT NULL AND "timestamp" IS NOT NULL
    AND units IN ('kilometers', 'miles')
)
SELECT id, event_time, name, latitude, longitude, altitude * f AS altitude_km,
       velocity * f AS velocity_kmh, visibility, footprint * f AS footprint_km, daynum,
       solar_lat, solar_lon
FROM c
QUALIFY row_number() OVER (PARTITION BY id, event_time
                           ORDER BY nulls, record_ts, "partition", "offset") = 1
"""

BRONZE_INGEST_SQL = _PARSED_SQL + """
SELECT name, latitude, longitude, altitude, velocity, visibility, footprint, "timestamp",
       daynum, solar_lat, solar_lon, units
FROM parsed
"""

GOLD_ALTITUDE_BATCH_SQL = _PARSED_SQL + """
SELECT make_timestamp(w * 1000000) AS start, make_timestamp((w + 5) * 1000000) AS "end",
       max(altitude) AS max_altitude, min(altitude) AS min_altitude
FROM (SELECT "timestamp"::BIGINT // 5 * 5 AS w, altitude FROM parsed WHERE "timestamp" IS NOT NULL)
GROUP BY w
"""

GOLD_ALTITUDE_SQL = _PARSED_SQL + """
SELECT make_timestamp(w * 1000000) AS start, make_timestamp((w + 5) * 1000000) AS "end",
       max(altitude) AS max_altitude, min(altitude) AS min_altitude
FROM (SELECT "timestamp"::BIGINT // 5 * 5 AS w, altitude FROM parsed WHERE "timestamp" IS NOT NULL)
WHERE w + 5 <= (SELECT max("timestamp") - 10 FROM parsed)
GROUP BY w
"""

GOLD_ALTITUDE_UPSERT_SQL = GOLD_ALTITUDE_BATCH_SQL

BRONZE_QUARANTINE_SQL = _PARSED_SQL + """
SELECT "partition", "offset", decode(value) AS raw,
  CASE WHEN coalesce(name, id, latitude::VARCHAR, longitude::VARCHAR, altitude::VARCHAR,
                     velocity::VARCHAR, visibility, footprint::VARCHAR, "timestamp"::VARCHAR,
                     daynum::VARCHAR, solar_lat::VARCHAR, solar_lon::VARCHAR, units) IS NULL
       THEN 'unparsable'
       WHEN "timestamp" IS NULL THEN 'missing_timestamp'
       WHEN altitude IS NULL THEN 'missing_altitude' END AS reason
FROM parsed
WHERE coalesce(name, id, latitude::VARCHAR, longitude::VARCHAR, altitude::VARCHAR,
               velocity::VARCHAR, visibility, footprint::VARCHAR, "timestamp"::VARCHAR,
               daynum::VARCHAR, solar_lat::VARCHAR, solar_lon::VARCHAR, units) IS NULL
   OR "timestamp" IS NULL OR altitude IS NULL
"""

ALTITUDE_SLIDING_RANGE_SQL = _PARSED_SQL + """
, b AS (SELECT "timestamp"::BIGINT AS t, altitude FROM parsed WHERE "timestamp" IS NOT NULL)
, s AS (SELECT t // 5 * 5 - 5 * k AS w, altitude FROM b, range(12) r(k))
SELECT make_timestamp(w * 1000000) AS start, make_timestamp((w + 60) * 1000000) AS "end",
       count(*)::BIGINT AS readings, max(altitude) AS max_altitude, min(altitude) AS min_altitude
FROM s GROUP BY w
"""

LATE_TELEMETRY_SQL = _PARSED_SQL + """
, p AS (SELECT DISTINCT "partition", "offset", record_ts, "timestamp"::BIGINT AS ts FROM parsed
        WHERE "timestamp" IS NOT NULL)
, m AS (
  SELECT *, max(ts) OVER (ORDER BY record_ts, "partition", "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10 AS wm
  FROM p
)
SELECT m."partition", m."offset", make_timestamp(ts * 1000000) AS event_time,
       make_timestamp((ts // 5 * 5) * 1000000) AS window_start,
       make_timestamp(wm * 1000000) AS watermark
FROM m JOIN parsed q ON q."partition" = m."partition" AND q."offset" = m."offset"
WHERE wm IS NOT NULL AND ts // 5 * 5 + 5 <= wm
"""

DELIVERY_DELAY_STATS_SQL = _PARSED_SQL + """
, d AS (
  SELECT DISTINCT "partition", "offset", record_ts, "timestamp" FROM parsed
  WHERE "timestamp" IS NOT NULL
), x AS (
  SELECT to_timestamp(("timestamp"::BIGINT // 3600) * 3600) AS hour,
         (epoch_us(record_ts) - "timestamp"::BIGINT * 1000000) / 1e6 AS delay_s
  FROM d
), r AS (
  SELECT hour, delay_s, row_number() OVER (PARTITION BY hour ORDER BY delay_s) AS i,
         count(*) OVER (PARTITION BY hour) AS n
  FROM x
)
SELECT hour, any_value(n)::BIGINT AS records,
       min(delay_s) FILTER (WHERE i = greatest(1, ceil(0.5 * n - 1e-9))) AS p50_delay_s,
       min(delay_s) FILTER (WHERE i = greatest(1, ceil(0.99 * n - 1e-9))) AS p99_delay_s,
       max(delay_s) AS max_delay_s
FROM r GROUP BY 1
"""

SATELLITE_CATALOG_SQL = _PARSED_SQL + """
, p AS (SELECT TRY_CAST(id AS INTEGER) AS id, name, "timestamp" FROM parsed
        WHERE TRY_CAST(id AS INTEGER) IS NOT NULL)
, n AS (
  SELECT id, name FROM (
    SELECT id, name, row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, name) AS r
    FROM p WHERE name IS NOT NULL GROUP BY id, name
  ) WHERE r = 1
)
SELECT p.id, any_value(n.name) AS name,
       make_timestamp(min("timestamp")::BIGINT * 1000000) AS first_seen,
       make_timestamp(max("timestamp")::BIGINT * 1000000) AS last_seen,
       count(*)::BIGINT AS records
FROM p LEFT JOIN n USING (id) GROUP BY p.id
"""

_REASON_SQL = """
  CASE WHEN coalesce(name, id, latitude::VARCHAR, longitude::VARCHAR, altitude::VARCHAR,
                     velocity::VARCHAR, visibility, footprint::VARCHAR, "timestamp"::VARCHAR,
                     daynum::VARCHAR, solar_lat::VARCHAR, solar_lon::VARCHAR, units) IS NULL
       THEN 'unparsable'
       WHEN "timestamp" IS NULL THEN 'missing_timestamp'
       WHEN altitude IS NULL THEN 'missing_altitude' END
"""

TELEMETRY_QUALITY_REPORT_SQL = _PARSED_SQL + f"""
, base AS (
  SELECT "partition", "offset", key,
         DATE '1970-01-01' + (epoch_us(record_ts) // 86400000000)::INTEGER AS day,
         {_REASON_SQL} AS reason,
         ("timestamp" IS NOT NULL
          AND epoch_us(record_ts) > "timestamp"::BIGINT * 1000000 + 10000000) AS late
  FROM parsed
), daily AS (
  SELECT day, count(*) AS records,
         count(*) FILTER (WHERE reason = 'unparsable') AS unparsable,
         count(*) FILTER (WHERE reason = 'missing_timestamp') AS missing_timestamp,
         count(*) FILTER (WHERE reason = 'missing_altitude') AS missing_altitude,
         count(*) FILTER (WHERE late) AS late
  FROM base GROUP BY day
), recs AS (SELECT DISTINCT "partition", "offset", key, day FROM base),
rep AS (SELECT day, count(*) AS n FROM recs GROUP BY day),
firsts AS (
  SELECT "partition", key, min("offset") AS f FROM recs WHERE key IS NOT NULL GROUP BY 1, 2
), res AS (
  SELECT r.day, count(*) AS resent FROM recs r
  JOIN firsts f ON r."partition" = f."partition" AND r.key = f.key
  WHERE r."offset" > f.f GROUP BY 1
)
SELECT d.day, records::BIGINT AS records, unparsable::BIGINT AS unparsable,
       missing_timestamp::BIGINT AS missing_timestamp, missing_altitude::BIGINT AS missing_altitude,
       late::BIGINT AS late, (records - rep.n)::BIGINT AS repeated,
       coalesce(res.resent, 0)::BIGINT AS resent
FROM daily d JOIN rep USING (day) LEFT JOIN res USING (day)
"""

TELEMETRY_DEDUP_STREAM_SQL = _PARSED_SQL + """
SELECT decode(key) AS key, name, latitude, longitude, altitude, velocity, visibility, footprint,
       "timestamp", daynum, solar_lat, solar_lon, units
FROM parsed WHERE key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY key ORDER BY "partition", "offset") = 1
"""
