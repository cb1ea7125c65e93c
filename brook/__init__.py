"""brook: word-frequency, topic and telemetry pipelines on Spark DataFrames.

The package is organised by role:

* ``brook.functions``  - Column expressions (tokenizers, JSON parsing, byte codecs).
* ``brook.sources``    - readers for corpora, CSV tables, topics and tailed files.
* ``brook.operators``  - reusable DataFrame -> DataFrame operators (counting, top-k,
  ordered scans, quantiles, sketches).
* ``brook.plans``      - the queries, one function per result, each taking input
  DataFrames (and an ``(spark, root)`` convenience form reading the stored tables).
* ``brook.streaming``  - Structured Streaming jobs, sinks and checkpoint handling.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
