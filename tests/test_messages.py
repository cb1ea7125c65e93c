import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from brook.functions.codec import decode_long, encode_long
from brook.functions.schemas import TOPIC_SCHEMA
from brook.plans import messages
from brook.sources.tables import read_table
from brook.sources.topics import read_topic
from brook.streaming.run import await_all
from brook import session
from brute import message_words, word_totals
from conftest import data_dir
from oracle import assert_same_rows

ODD = "odd"


def root_of(scale):
    return data_dir("0.001").replace("sf0.001", "odd") if scale == ODD else data_dir(scale)


def raw_records(spark, root):
    return read_table(spark, root, "line_records").collect()


@pytest.mark.parametrize("scale", ["0.01", ODD])
@pytest.mark.parametrize("query,tokenizer", [
    (messages.streaming_word_count_query, "nonword"),
    (messages.space_word_count_query, "space"),
])
def test_running_counts_match_brute_force(spark, scale, query, tokenizer):
    root = root_of(scale)
    want = word_totals([r["value"] for r in raw_records(spark, root)], tokenizer)
    got = {r["word"]: r["count"] for r in query(spark, root).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("scale", ["0.01", ODD])
def test_exactly_once_counts_each_record_once(spark, scale):
    root = root_of(scale)
    once = {(r["topic"], r["partition"], r["offset"]): r["value"] for r in raw_records(spark, root)}
    want = word_totals(once.values())
    got = {r["word"]: r["count"] for r in messages.exactly_once_word_count_query(spark, root).collect()}
    assert got == dict(want)


def test_render_lines(spark):
    root = root_of(ODD)
    rows = messages.render_count_changelog_query(spark, root).collect()
    assert rows and all(r["line"] == f"{r['word']} : {r['count']}" for r in rows)


def test_count_codec_round_trip(spark):
    values = [0, 1, 255, 256, 2 ** 40, -1, 2 ** 63 - 1]
    df = spark.createDataFrame([(v,) for v in values], "n long")
    enc = df.select("n", encode_long(F.col("n")).alias("b"))
    rows = enc.select("n", "b", decode_long(F.col("b")).alias("back")).collect()
    for r in rows:
        assert bytes(r["b"]) == r["n"].to_bytes(8, "big", signed=True)
        assert r["back"] == r["n"]


def _stage(spark, folder, name, lines, start_offset):
    rows = [("text-lines", 0, start_offset + i, None, 0, None, line.encode())
            for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, TOPIC_SCHEMA).withColumn("timestamp", F.current_timestamp())
    df.coalesce(1).write.parquet(os.path.join(folder, name))


def test_changelog_batch_by_batch(spark, scratch):
    # Two sentences made up for the test, one publish each; the first ends in a space.
    source = os.path.join(scratch, "topic")
    changelog = os.path.join(scratch, "changelog")
    checkpoint = os.path.join(scratch, "ck")
    first = "gulls follow the ferry to the pier "
    second = "The ferry waits and the gulls wait the tide"
    _stage(spark, source, "p=0", [first], 0)
    await_all([messages.run_streaming_word_count(spark, source, changelog, checkpoint)])
    batch0 = {r["word"]: r["count"] for r in messages.decode_counts(
        read_topic(spark, changelog)).collect()}
    assert batch0 == {"gulls": 1, "follow": 1, "the": 2, "ferry": 1, "to": 1, "pier": 1}
    _stage(spark, source, "p=1", [second], 1)
    await_all([messages.run_streaming_word_count(spark, source, changelog, checkpoint)])
    topic = spark.read.parquet(changelog)
    latest_batch = topic.agg(F.max("batch")).first()[0]
    batch1 = {r["word"]: r["count"] for r in messages.decode_counts(
        topic.filter(F.col("batch") == latest_batch)).collect()}
    assert batch1 == {"the": 5, "ferry": 2, "waits": 1, "and": 1, "gulls": 2, "wait": 1, "tide": 1}


def test_restart_resumes_counts(spark, scratch):
    source = os.path.join(scratch, "topic")
    changelog = os.path.join(scratch, "changelog")
    checkpoint = os.path.join(scratch, "ck")
    _stage(spark, source, "p=0", ["b a", "A c a"], 0)
    await_all([messages.run_streaming_word_count(spark, source, changelog, checkpoint)])
    _stage(spark, source, "p=1", ["a"], 2)
    await_all([messages.run_streaming_word_count(spark, source, changelog, checkpoint)])
    latest = {r["word"]: r["count"] for r in messages.latest_counts(read_topic(spark, changelog)).collect()}
    assert latest == {"a": 4, "b": 1, "c": 1}
    topic = spark.read.parquet(changelog)
    last = topic.agg(F.max("batch")).first()[0]
    assert [tuple(r) for r in messages.decode_counts(topic.filter(F.col("batch") == last)).collect()] == [("a", 4)]


def test_windowed_counts_brute_force(spark):
    root = root_of(ODD)
    want = Counter()
    for r in raw_records(spark, root):
        minute = r["timestamp"].replace(second=0, microsecond=0)
        for w in message_words(r["value"]):
            want[(minute, w)] += 1
    got = {(r["window_start"], r["word"]): r["count"]
           for r in messages.windowed_word_count_query(spark, root).collect()}
    assert got == dict(want)


def test_trending_words_brute_force(spark):
    root = root_of(ODD)
    per = {}
    for r in raw_records(spark, root):
        ts = r["timestamp"]
        start = ts.replace(minute=ts.minute - ts.minute % 10, second=0, microsecond=0)
        for w in message_words(r["value"]):
            if w:
                per.setdefault(start, Counter())[w] += 1
    want = set()
    for start, counts in per.items():
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
        for i, (w, c) in enumerate(ranked, 1):
            want.add((start, i, w, c))
    got = {(r["window_start"], r["rank"], r["word"], r["count"])
           for r in messages.trending_words_query(spark, root).collect()}
    assert got == want


def test_new_words_brute_force(spark):
    root = root_of(ODD)
    first = {}
    for r in raw_records(spark, root):
        key = (r["timestamp"], r["partition"], r["offset"])
        for w in message_words(r["value"]):
            if w not in first or key < first[w]:
                first[w] = key
    got = {r["word"]: (r["first_seen"], r["partition"], r["offset"])
           for r in messages.new_words_stream_query(spark, root).collect()}
    assert got == first


@pytest.mark.parametrize("scale", ["0.01", ODD])
def test_record_dedup_matches_sql(spark, scale):
    root = root_of(scale)
    assert_same_rows(messages.record_dedup_query(spark, root), messages.RECORD_DEDUP_SQL, root)


@pytest.mark.parametrize("scale", ["0.01", ODD])
def test_topic_audit_matches_sql(spark, scale):
    root = root_of(scale)
    assert_same_rows(messages.topic_audit_query(spark, root), messages.TOPIC_AUDIT_SQL, root)


def test_topic_replay_each_subscriber_gets_everything(spark):
    root = root_of(ODD)
    table = Counter((r["partition"], r["offset"],
                     None if r["value"] is None else bytes(r["value"]).decode("utf-8", "replace"))
                    for r in raw_records(spark, root))
    got = messages.topic_replay_query(spark, root).collect()
    for sub in ("a", "b"):
        mine = Counter((r["partition"], r["offset"], r["value"]) for r in got if r["subscriber"] == sub)
        assert mine == table


def test_run_folders_live_under_shared_root(spark):
    assert session.run_folder(spark, "x").startswith(session.shared_root(spark))


def test_vocabulary_growth_brute_force(spark):
    root = root_of(ODD)
    first = {}
    for r in raw_records(spark, root):
        for w in message_words(r["value"]):
            key = (r["timestamp"], r["partition"], r["offset"])
            if w not in first or key < first[w]:
                first[w] = key
    per_hour = Counter(t.replace(minute=0, second=0, microsecond=0) for t, _, _ in first.values())
    running, want = 0, []
    for hour in sorted(per_hour):
        running += per_hour[hour]
        want.append((hour, per_hour[hour], running))
    got = sorted(tuple(r) for r in messages.vocabulary_growth_query(spark, root).collect())
    assert got == want


def test_burst_words_brute_force(spark):
    root = root_of("0.01")
    per = Counter()
    for r in raw_records(spark, root):
        slot = int(r["timestamp"].replace(tzinfo=dt.timezone.utc).timestamp()) // 600
        for w in message_words(r["value"]):
            if w:
                per[(slot, w)] += 1
    want = set()
    for (slot, w), c in per.items():
        baseline = sum(per.get((slot - k, w), 0) for k in range(1, 7)) / 6
        if c >= 5 and c >= 3 * baseline:
            want.add((slot * 600, w, c, round(baseline, 9)))
    got = {(int(r["window_start"].replace(tzinfo=dt.timezone.utc).timestamp()),
            r["word"], r["count"], round(r["baseline"], 9))
           for r in messages.stream_burst_words_query(spark, root).collect()}
    assert got == want and want
