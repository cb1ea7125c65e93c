import bisect
import os
from collections import Counter

import pytest

from brook.plans import lookup
from brook.sources.tables import read_table
from brute import message_words
from conftest import data_dir
from oracle import assert_same_rows

ODD = "odd"


def root_of(scale):
    return data_dir("0.001").replace("sf0.001", "odd") if scale == ODD else data_dir(scale)


@pytest.mark.parametrize("query,sql", [
    (lookup.word_lookup_query, lookup.WORD_LOOKUP_SQL),
    (lookup.book_word_lookup_query, lookup.BOOK_WORD_LOOKUP_SQL),
    (lookup.lookup_misses_query, lookup.LOOKUP_MISSES_SQL),
    (lookup.lookup_hit_rate_query, lookup.LOOKUP_HIT_RATE_SQL),
    (lookup.word_table_check_query, lookup.WORD_TABLE_CHECK_SQL),
    (lookup.word_table_refresh_query, lookup.WORD_TABLE_REFRESH_SQL),
    (lookup.lexicon_coverage_query, lookup.LEXICON_COVERAGE_SQL),
])
@pytest.mark.parametrize("scale", ["0.01", ODD])
def test_matches_reference_sql(spark, query, sql, scale):
    root = root_of(scale)
    assert_same_rows(query(spark, root), sql, root)


def test_exact_match_cases(spark):
    table = spark.createDataFrame(
        [("quijote", "7"), ("dup", "1"), ("dup", "2"), (None, "3")], "Word string, Count string")
    asked = spark.createDataFrame(
        [(v,) for v in ["quijote", "quijote", "dup", "Quijote", "quijote ", "", "zz"]], "value string")
    got = Counter(tuple(r) for r in lookup.answer_requests(asked, table).collect())
    assert got == Counter({("quijote", "7"): 2, ("dup", "1"): 1, ("dup", "2"): 1})


def test_word_table_rules(spark):
    # Dirty stored rows (bad counts, blank and repeated words) made up for the test.
    rows = [("a", "12"), ("a", "13"), ("b", " 1"), ("c", "1.5e3"), ("d", "n/a"), ("e", "-3"),
            ("f", "１２"), ("g", "9223372036854775807"), ("h", "9223372036854775808"),
            (None, "1"), ("", "1"), ("i", None), ("j", "007"), ("j", "x"), ("k", "1"), ("k", "1"), ("m", "12\n")]
    table = spark.createDataFrame(rows, "Word string, Count string")
    got = [(r["Word"], r["Count"], r["status"]) for r in lookup.word_table_status(table).collect()]
    status = Counter((w, c, s) for w, c, s in got)
    assert status == Counter({
        ("a", "12", "duplicate_word"): 1, ("a", "13", "duplicate_word"): 1,
        ("b", " 1", "bad_count"): 1, ("c", "1.5e3", "bad_count"): 1, ("d", "n/a", "bad_count"): 1,
        ("e", "-3", "bad_count"): 1, ("f", "１２", "bad_count"): 1,
        ("g", "9223372036854775807", "ok"): 1, ("h", "9223372036854775808", "bad_count"): 1,
        (None, "1", "null_word"): 1, ("", "1", "null_word"): 1, ("i", None, "bad_count"): 1,
        ("j", "007", "ok"): 1, ("j", "x", "bad_count"): 1, ("k", "1", "duplicate_word"): 2,
        ("m", "12\n", "bad_count"): 1})


def test_split_word_table_writes_both_tables(spark, scratch):
    table = spark.createDataFrame([("a", "1"), ("b", "x")], "Word string, Count string")
    lookup.split_word_table(table, os.path.join(scratch, "clean"), os.path.join(scratch, "bad"))
    assert [tuple(r) for r in spark.read.csv(os.path.join(scratch, "clean"), header=True).collect()] == [("a", "1")]
    assert [tuple(r) for r in spark.read.csv(os.path.join(scratch, "bad"), header=True).collect()] == [
        ("b", "x", "bad_count")]


@pytest.mark.parametrize("scale", ["0.01", ODD])
def test_live_count_brute_force(spark, scale):
    root = root_of(scale)
    stamps = {}
    for r in read_table(spark, root, "line_records").collect():
        for w in message_words(r["value"]):
            stamps.setdefault(w, []).append(r["timestamp"])
    for times in stamps.values():
        times.sort()
    requests = read_table(spark, root, "lookup_requests").collect()
    want = Counter((r["value"], r["timestamp"], bisect.bisect_right(stamps.get(r["value"], []), r["timestamp"]))
                   for r in requests)
    got = Counter(tuple(r) for r in lookup.live_count_lookup_query(spark, root).collect())
    assert got == want


def test_socket_job_options_build(spark, scratch):
    # A file-backed line stream stands in for the socket here; no port is opened.
    src = os.path.join(scratch, "lines")
    os.makedirs(src)
    with open(os.path.join(src, "0.txt"), "w", encoding="utf-8") as fh:
        fh.write("quijote\nzz\n")
    csv = os.path.join(scratch, "table")
    spark.createDataFrame([("quijote", "7")], "Word string, Count string").write.csv(csv, header=True)
    stream = spark.readStream.text(src)
    from brook.streaming.run import await_all
    await_all(lookup.run_word_lookup(spark, csv, stream, os.path.join(scratch, "out"),
                                     os.path.join(scratch, "ck"), console=False))
    got = [tuple(r) for r in spark.read.parquet(os.path.join(scratch, "out")).collect()]
    assert got == [("quijote", "7")]
    assert spark.read.parquet(os.path.join(scratch, "out")).schema["Count"].dataType.simpleString() == "string"


def test_refresh_rewrites_only_touched_buckets(spark, scratch):
    table = os.path.join(scratch, "table")
    stored = spark.createDataFrame(
        [("a", "5"), ("b", "1"), ("b", "2"), ("zz", "9"), (None, "3")] +
        [(f"w{i}", str(i)) for i in range(200)], "Word string, Count string")
    lookup.bucket_word_table(stored, table, buckets=16)
    books = spark.createDataFrame([(1, "p", None, "a a b new")],
                                  "book_id long, path string, lang string, text string")
    lookup.refresh_word_table(books, table, os.path.join(scratch, "stage1"), buckets=16)
    after = spark.read.option("header", True).csv(table)
    want = lookup.word_table_refresh(stored, books)
    assert Counter(tuple(r) for r in after.select("Word", "Count").collect()) == \
        Counter(tuple(r) for r in want.collect())
    stamps = {}
    for d in sorted(os.listdir(table)):
        if d.startswith("bucket="):
            stamps[d] = sorted(os.listdir(os.path.join(table, d)))
    more = spark.createDataFrame([(2, "q", None, "new")], "book_id long, path string, lang string, text string")
    lookup.refresh_word_table(more, table, os.path.join(scratch, "stage2"), buckets=16)
    changed = [d for d in stamps if sorted(os.listdir(os.path.join(table, d))) != stamps[d]]
    assert len(changed) == 1
    got = {r["Word"]: r["Count"] for r in spark.read.option("header", True).csv(table).collect()}
    assert got["new"] == "1" and got["a"] == "2" and got["zz"] == "9"


def test_lookup_latency_brute_force(spark):
    root = root_of(ODD)
    first_seen = {}
    for r in read_table(spark, root, "line_records").collect():
        for w in message_words(r["value"]):
            key = (r["timestamp"], r["partition"], r["offset"])
            if w not in first_seen or key < first_seen[w]:
                first_seen[w] = key
    asked = {}
    for r in read_table(spark, root, "lookup_requests").collect():
        asked[r["value"]] = min(asked.get(r["value"], r["timestamp"]), r["timestamp"])
    got = {r["value"]: (r["first_requested"], r["first_seen"], r["latency_s"])
           for r in lookup.lookup_latency_query(spark, root).collect()}
    assert set(got) == set(asked)
    for value, t in asked.items():
        seen = first_seen.get(value, (None,))[0]
        assert got[value][:2] == (t, seen)
        if seen is None:
            assert got[value][2] is None
        else:
            assert abs(got[value][2] - (t - seen).total_seconds()) < 1e-6


def test_coverage_keeps_languages_without_tokens(spark):
    books = spark.createDataFrame(
        [(1, "p1", "es", "hola hola"), (2, "p2", "de", "  \n"), (3, "p3", None, "")],
        "book_id long, path string, lang string, text string")
    table = spark.createDataFrame([("hola", "1"), ("", "2")], "Word string, Count string")
    got = {r["lang"]: (r["tokens"], r["covered"], r["coverage"])
           for r in lookup.lexicon_coverage(books, table).collect()}
    assert got == {"es": (2, 2, 1.0), "de": (0, 0, None), None: (1, 0, 0.0)}


def test_refresh_twice_changes_nothing(spark, scratch):
    root = root_of(ODD)
    stored = read_table(spark, root, "word_table")
    books = read_table(spark, root, "books")
    table = os.path.join(scratch, "table")
    lookup.bucket_word_table(stored, table, buckets=8)
    lookup.refresh_word_table(books, table, os.path.join(scratch, "s1"), buckets=8)
    once = Counter(tuple(r) for r in spark.read.option("header", True).csv(table)
                   .select("Word", "Count").collect())
    lookup.refresh_word_table(books, table, os.path.join(scratch, "s2"), buckets=8)
    twice = Counter(tuple(r) for r in spark.read.option("header", True).csv(table)
                    .select("Word", "Count").collect())
    # Kept rows come back unchanged, spaces included; an empty Count reads back as NULL,
    # as any CSV value does.
    want = Counter((w, c if c != "" else None)
                   for w, c in (tuple(r) for r in lookup.word_table_refresh(stored, books).collect()))
    assert once == want
    assert twice == once
