from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from brook.plans import backfill
from brook.plans.telemetry import GOLD_ALTITUDE_BATCH_SQL, parse_readings
from brook.sources.tables import read_table
from brook.streaming.run import await_all
from test_lookup import root_of


def plain_windows(records):
    """Windows from all distinct records; those above the middle offset of their partition are live."""
    rows = {(r["topic"], r["partition"], r["offset"]): r for r in parse_readings(records, keep=["topic", "partition", "offset"]).collect()}
    offsets = defaultdict(list)
    for topic, partition, offset in rows:
        offsets[topic, partition].append(offset)
    windows = defaultdict(lambda: ([], []))
    for (topic, partition, offset), r in rows.items():
        if r["timestamp"] is not None:
            own = offsets[topic, partition]
            windows[r["timestamp"] // 5 * 5][2 * offset <= min(own) + max(own)].append(r["altitude"])
    span = lambda values: (max((v for v in values if v is not None), default=None), min((v for v in values if v is not None), default=None))
    return sorted(((start, start + 5, *span(live + late), len(live), len(late),
                    "added" if not live else "same" if span(live) == span(live + late) else "changed")
                   for start, (live, late) in windows.items()), key=str)


def test_stopped_and_repeated_backfills(spark, scratch):
    """A landing cut short before its ledger entry is done again; a finished one changes nothing."""
    topic, folder = f"{scratch}/topic", f"{scratch}/lake"
    records = read_table(spark, root_of("0.001"), "telemetry_records").cache()
    middle = records.agg(F.expr("percentile(offset, 0.5)")).first()[0]
    records.where(F.col("offset") <= middle).write.parquet(f"{topic}/part=1")
    job = lambda: await_all([backfill.run_live_landing(spark, topic, folder)])
    job()  # starts at the latest record, so nothing is new
    assert backfill.bronze(spark, folder).count() == 0
    records.where(F.col("offset") > middle).write.parquet(f"{topic}/part=2")
    job()
    everything = spark.read.parquet(topic)
    distinct = records.select("topic", "partition", "offset").distinct().count()
    assert 0 < backfill.bronze(spark, folder).count() < distinct
    # As if an earlier backfill had written some rows, then stopped.
    records.limit(50).select("topic", "partition", "offset").write.parquet(f"{folder}/bronze/landing=backfill-0/day=2026-05-01")
    for _ in range(2):
        backfill.backfill(everything, folder)
        landed = backfill.bronze(spark, folder)
        assert landed.count() == landed.select("topic", "partition", "offset").distinct().count() == distinct
        assert backfill._read(spark, f"{folder}/ledger", backfill.LEDGER).select("landing").distinct().count() == 2
    totals = backfill.gold_windows(spark, folder).agg(F.sum("live_records") + F.sum("backfilled_records")).first()[0]
    assert totals == landed.where("start IS NOT NULL").count()
