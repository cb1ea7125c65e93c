import datetime as dt
import random
from collections import defaultdict

from brook.plans import changelog, messages
from brook.sources.tables import read_table
from conftest import data_dir


def test_compaction_equals_brute_force(spark):
    # Random lines made up for the test.
    rand, start = random.Random(2), dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    rows = [(start + dt.timedelta(minutes=rand.randint(0, 600)), " ".join(rand.choices("abcdefg", k=rand.randint(0, 4))))
            for _ in range(200)]
    hours = defaultdict(list)
    for at, line in rows:
        for word in line.split(" "):
            hours[word].append(at.replace(minute=0))
    records = spark.createDataFrame([(at, line.encode()) for at, line in rows] + [(start, None)], "timestamp timestamp, value binary")
    published = changelog.hourly_changelog(records)
    found = changelog.compact(published, "published")
    got = {bytes(r["key"]).decode(): (int.from_bytes(r["value"], "big"), r["published"].timestamp(), r["records"], r["bytes_saved"])
           for r in found.collect()}
    assert got == {word: (len(at), max(at).timestamp(), len(set(at)), (len(set(at)) - 1) * (len(word) + 8))
                   for word, at in hours.items()}
    again = changelog.compact(found.select("key", "value", "published"), "published")
    assert {r["bytes_saved"] for r in again.collect()} == {0}


def test_compacted_counts_equal_the_running_counts(spark):
    root = data_dir("0.001")
    found = changelog.changelog_compaction_query(spark, root).select("word", "count")
    wanted = messages.running_counts(read_table(spark, root, "line_records"))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, wanted.collect()))
