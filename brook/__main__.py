"""Command-line entry points: ``python -m brook <job> [options]`` (or ``spark-submit``).

Each job takes its input and output locations as options and keeps its checkpoint
where ``--checkpoint`` says. Streaming jobs run until stopped unless ``--once`` is
given, in which case they process what is available and exit.
"""

from __future__ import annotations

import argparse
import re

from pyspark.sql import SparkSession

from brook.session import recommended_conf


def _session(name: str) -> SparkSession:
    builder = SparkSession.builder.appName(f"brook-{name}")
    for key, value in recommended_conf().items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _wait(queries: list) -> None:
    from brook.streaming.run import await_all

    await_all(queries)


def parse_arguments(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="brook")
    jobs = parser.add_subparsers(dest="job", required=True)

    count = jobs.add_parser("word-count", help="batch word count of a corpus folder to CSV")
    count.add_argument("--corpus", required=True)
    count.add_argument("--output", required=True)
    count.add_argument("--variant", default="all",
                       choices=["all", "long", "prefix", "frequent_total"])
    count.add_argument("--parameter", default=None)

    running = jobs.add_parser("streaming-word-count", help="running word count, topic to changelog")
    running.add_argument("--source", required=True)
    running.add_argument("--changelog", required=True)
    running.add_argument("--checkpoint", required=True)
    running.add_argument("--tokenizer", default="nonword", choices=["nonword", "space"])
    running.add_argument("--once-per-record", action="store_true")

    lookup = jobs.add_parser("word-lookup", help="answer request lines from a stored CSV table")
    lookup.add_argument("--table", required=True)
    lookup.add_argument("--lines", required=True, help="folder of request files, or host:port")
    lookup.add_argument("--output", required=True)
    lookup.add_argument("--checkpoint", required=True)

    bronze = jobs.add_parser("bronze", help="telemetry topic to the bronze table")
    bronze.add_argument("--source", required=True)
    bronze.add_argument("--checkpoint", required=True)
    bronze.add_argument("--table", default="bronze.iss_historical")
    bronze.add_argument("--format", default="parquet")
    bronze.add_argument("--starting", default="earliest", choices=["earliest", "latest"])

    gold = jobs.add_parser("gold", help="bronze table to closed gold altitude windows")
    gold.add_argument("--bronze", default="bronze.iss_historical")
    gold.add_argument("--checkpoint", required=True)
    gold.add_argument("--table", default="gold.iss_aggregation")
    gold.add_argument("--format", default="parquet")

    source = jobs.add_parser("relay-source", help="growing files to a topic, complete lines")
    source.add_argument("--folder", required=True)
    source.add_argument("--topic", required=True)
    source.add_argument("--checkpoint", required=True)

    sink = jobs.add_parser("relay-sink", help="topic lines to text files")
    sink.add_argument("--topic", required=True)
    sink.add_argument("--output", required=True)
    sink.add_argument("--checkpoint", required=True)

    publish = jobs.add_parser("publish-telemetry", help="readings in JSON files to a topic")
    publish.add_argument("--readings", required=True, help="folder of files with one JSON object a line")
    publish.add_argument("--topic", required=True)
    publish.add_argument("--batch", type=int, required=True,
                         help="number of this batch; in a Parquet topic it replaces one of the same number")

    for sub in (running, bronze, source, sink, publish):
        sub.add_argument("--backend", default="parquet", choices=["parquet", "kafka"])
        sub.add_argument("--servers", help="Kafka bootstrap servers; topics are then given by name")

    for sub in (running, lookup, bronze, gold, source, sink):
        sub.add_argument("--once", action="store_true", help="process what is available, then stop")

    args = parser.parse_args(argv)
    if getattr(args, "backend", None) == "kafka" and not args.servers:
        parser.error("--backend kafka needs --servers")
    return args


def main(argv: list[str] | None = None) -> None:
    args = parse_arguments(argv)
    spark = _session(args.job)
    once = getattr(args, "once", True)

    if args.job == "word-count":
        from brook.plans.words import run_word_count

        run_word_count(spark, args.corpus, args.output, args.variant, args.parameter)
    elif args.job == "streaming-word-count":
        from brook.plans.messages import run_streaming_word_count

        _wait([run_streaming_word_count(spark, args.source, args.changelog, args.checkpoint,
                                        args.tokenizer, args.once_per_record, args.backend, args.servers,
                                        available_now=once)])
    elif args.job == "word-lookup":
        from brook.plans.lookup import run_word_lookup
        from brook.sources.files import stream_lines

        if re.fullmatch(r"[\w.-]+:\d+", args.lines):
            host, port = args.lines.rsplit(":", 1)
            lines = stream_lines(spark, "", kind="socket", host=host, port=int(port))
        else:
            lines = stream_lines(spark, args.lines)
        _wait(run_word_lookup(spark, args.table, lines, args.output, args.checkpoint,
                              available_now=once))
    elif args.job == "bronze":
        from brook.plans.telemetry import run_bronze_ingest

        _wait(run_bronze_ingest(spark, args.source, args.checkpoint, table=args.table,
                                fmt=args.format, starting=args.starting, backend=args.backend,
                                servers=args.servers, available_now=once))
    elif args.job == "gold":
        from brook.plans.telemetry import run_gold_altitude
        from brook.sources.tables import stream_lake_table

        _wait(run_gold_altitude(spark, stream_lake_table(spark, args.bronze), args.checkpoint,
                                table=args.table, fmt=args.format, available_now=once))
    elif args.job == "relay-source":
        from brook.plans.relay import run_file_source

        _wait([run_file_source(spark, args.folder, args.topic, args.checkpoint,
                               args.backend, args.servers, available_now=once)])
    elif args.job == "relay-sink":
        from brook.plans.relay import run_topic_sink

        _wait([run_topic_sink(spark, args.topic, args.output, args.checkpoint,
                              args.backend, args.servers, available_now=once)])
    elif args.job == "publish-telemetry":
        from brook.functions.schemas import TELEMETRY_SCHEMA
        from brook.plans.telemetry import run_publish_telemetry

        readings = spark.read.schema(TELEMETRY_SCHEMA).json(args.readings)
        run_publish_telemetry(readings, args.topic, args.topic.rstrip("/").rpartition("/")[2],
                              args.backend, args.servers, args.batch)


if __name__ == "__main__":
    main()
