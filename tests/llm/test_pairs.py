"""Near copies, benchmark passages, lines and archives, held against plain versions."""

import hashlib
import random

from pyspark.sql import functions as F

from brook.llm import decontamination, line_dedup, ngram_join, tool_calls, warc
from brook.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string"


def docs_of(spark, texts, source="s"):
    return spark.createDataFrame([(i, t, "en", source) for i, t in enumerate(texts)], SCHEMA)


def made_up_texts(seed):
    """Random texts with exact copies, edited copies, and a passage that most of them share."""
    rand = random.Random(seed)
    word = lambda: rand.choice("abcdefghij") + rand.choice("klmnop") + str(rand.randint(0, 300))
    passage = [word() for _ in range(30)]
    texts = [None, "", " \t ", "one", "One", "two words", "\x1c odd"]
    for _ in range(40):
        words = [word() for _ in range(rand.randint(5, 90))] + passage * rand.randint(0, 1)
        texts.append(" ".join(words))
        for _ in range(rand.randint(0, 3)):
            copy = list(words)
            for _ in range(rand.randint(0, 4)):
                copy[rand.randrange(len(copy))] = word()
            texts.append("  ".join(copy).upper())
    return texts


def components(texts, size, percent):
    sets = []
    for text in texts:
        words = [w for w in (text or "").lower().replace("\t", " ").split(" ") if w]
        sets.append({tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set())
    group = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x & y and 100 * len(x & y) >= percent * len(x | y):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


def test_near_copies_equal_brute_force(spark):
    for seed in (1, 2):
        texts = made_up_texts(seed)
        found = ngram_join.near_copies(docs_of(spark, texts), 4, 85).orderBy("doc_id").collect()
        assert [tuple(r) for r in found] == components(texts, 4, 85)


def test_components_of_chains_stars_and_rings(spark):
    chain = [(k + 1, k) for k in range(20, 40)]
    star = [(50, k) for k in range(51, 80)] + [(79, 49), (79, 49)]
    ring = [(1, 9), (9, 5), (5, 7), (7, 1)]
    odd = [(3, 3), (4, None), (None, None)]
    found = connected_components(spark.createDataFrame(chain + star + ring + odd, "a long, b long")).collect()
    expected = {k: 20 for k in range(20, 41)} | {k: 49 for k in range(49, 80)} | {k: 1 for k in (1, 5, 7, 9)}
    assert len(found) == len(expected) and {r["node"]: r["component"] for r in found} == expected


def test_near_copies_of_nothing(spark):
    assert ngram_join.near_copies(docs_of(spark, ["x"]).where("false")).count() == 0


def test_benchmark_passages_are_found(spark):
    rand = random.Random(3)
    words = lambda n: [rand.choice("bcdfgh") + rand.choice("aeiou") + str(rand.randint(0, 999)) for _ in range(n)]
    items = [words(n) for n in (5, 8, 12, 17, 30, 60, 120)]
    texts = [" ".join(words(rand.randint(0, 40)) + item + words(rand.randint(0, 40))) for item in items]
    clean = [" ".join(words(100)) for _ in range(20)] + [None, "", "short"]
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(90, None), (91, "a b")],
                                  "item_id long, text string")
    found = decontamination.find_leaks(docs_of(spark, texts + clean), table).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(i, i) for i in range(len(items))]
    assert all(r["similarity"] == 1 for r in found)
    assert decontamination.find_leaks(docs_of(spark, texts), table.where("false")).count() == 0


def test_short_items_are_compared_whole(spark):
    items = spark.createDataFrame([(1, "Yes no"), (2, "yes  NO"), (3, "a b c d"), (4, ""), (5, None)], "item_id long, text string")
    texts = ["yes\tno", "yes no maybe", " A b c D ", "", None, "a b c d e f", "yes no"]
    found = decontamination.find_leaks(docs_of(spark, texts), items).collect()
    assert sorted(tuple(r) for r in found) == [(0, 1, 0, 1.0), (0, 2, 0, 1.0), (2, 3, 0, 1.0), (6, 1, 0, 1.0), (6, 2, 0, 1.0)]


def passage_similarity(one, other):
    """Weighted Jaccard similarity of the five-word shingles of two word lists."""
    a, b = ({" ".join(words[i:i + 5]) for i in range(len(words) - 4)} for words in (one, other))
    return sum(map(len, a & b)) / sum(map(len, a | b))


def test_benchmark_passages_with_changed_words_are_found(spark):
    rand = random.Random(6)
    words = lambda n: [rand.choice("bcdfgh") + "aeiou"[:rand.randint(1, 5)] + str(rand.randint(0, 999)) for _ in range(n)]
    items = [words(n) for n in range(13, 100) for _ in range(2)]
    texts, want = [], set()
    for number, item in enumerate(items):
        for _ in range(12):
            copy = list(item)
            for _ in range(rand.randint(1, 2)):
                copy[rand.randrange(len(copy))] = "changed"
            if passage_similarity(item, copy) >= 0.8:
                want.add((len(texts), number))
                texts.append(" ".join(words(rand.randint(0, 40)) + copy + words(rand.randint(0, 40))))
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = decontamination.find_leaks(docs_of(spark, texts), table).collect()
    assert len(want) > 500 and {(r["doc_id"], r["item_id"]) for r in found} == want


def test_only_lines_frequent_in_their_site_go(spark):
    site = docs_of(spark, [f"menu\n\ntext {i}\nseen {i // 2}" for i in range(20)] + ["menu", None], "a")
    other = docs_of(spark, ["menu\nother"], "b").withColumn("doc_id", F.lit(99))
    rows = {r["doc_id"]: r["text"] for r in line_dedup.drop_boilerplate(site.union(other), 0.5).collect()}
    assert rows[3] == "\ntext 3\nseen 1" and rows[20] == "" and rows[21] is None and rows[99] == "menu\nother"
    assert len(rows) == 23


def test_menus_of_small_sites_go(spark):
    """On two pages as on many; line ends do not tell lines apart."""
    pages = [("a", "home\r\nfirst text"), ("a", "home\nsecond text"), ("b", "home\nalone")]
    docs = spark.createDataFrame([(i, text, site) for i, (site, text) in enumerate(pages)], "doc_id long, text string, source string")
    rows = {r["doc_id"]: r["text"] for r in line_dedup.drop_boilerplate(docs).collect()}
    assert rows == {0: "first text", 1: "second text", 2: "home\nalone"}


def test_a_text_copied_within_its_site_keeps_its_lines(spark):
    pages = [f"menu\ntext {i}" for i in range(20)] + ["menu\nfirst line\nsecond line"] * 30
    rows = {r["doc_id"]: r["text"] for r in line_dedup.drop_boilerplate(docs_of(spark, pages), 0.5).collect()}
    assert rows[3] == "text 3"
    assert {rows[i] for i in range(20, 50)} == {"first line\nsecond line"}


def test_archives_open_the_names_that_spark_gives_s3_folders():
    assert [warc._uri(f"{scheme}://bucket/s3a:") for scheme in ("s3a", "s3n", "s3", "file")] == [
        "s3://bucket/s3a:", "s3://bucket/s3a:", "s3://bucket/s3a:", "file://bucket/s3a:"]


def test_archive_round_trip(spark, scratch):
    long = "é" * 600
    pages = [(1, "http://a/ü", long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "x\r\ny", None), (6, "", "")]
    index = warc.write_bundles(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/w")
    rows = {r["page_id"]: r for r in warc.read_bundles(index).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6]
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert rows[page_id]["payload_bytes"] == len(payload)
        assert rows[page_id]["payload_digest"] == hashlib.sha1(payload).hexdigest()
    assert (rows[1]["record_type"], rows[1]["refers_to"]) == ("revisit", 2)
    assert all(rows[k]["record_type"] == "response" and rows[k]["refers_to"] is None for k in (2, 3, 4, 5, 6))
    one = warc.fetch_records(index.where("page_id = 2")).collect()
    assert [(r["page_id"], r["html"]) for r in one] == [(2, long)]


def test_tool_calls_are_ordered_and_validated(spark):
    # Calls made up for the test: c needs b, b needs a; x and y need each other.
    calls = spark.createDataFrame([
        ("v", "c", 0, "add", '{"n": 1, "m": "z"}', ["b"]), ("v", "b", 1, "add", '{"n":"1"}', ["a"]),
        ("v", "a", 2, "add", '{"m":"q","n":2}', None), ("v", "x", 3, "add", "[1]", ["y"]),
        ("v", "y", 4, "none", '{"n":1}', ["x"]), ("v", None, 5, "add", "{}", None), ("w", "a", 0, "add", "{}", ["gone"]),
    ], "conv_id string, call_id string, turn int, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([("v", "a", 9, "late"), ("v", "a", 3, "ok")],
                                    "conv_id string, call_id string, turn int, content string")
    schemas = spark.createDataFrame([("add", "n", "integer", True), ("add", "m", "string", False)],
                                    "name string, parameter string, type string, required boolean")
    rows = {(r["conv_id"], r["call_id"]): r for r in tool_calls.link_tool_calls(calls, results, schemas).collect()}
    assert {k[1]: r["level"] for k, r in rows.items() if k[0] == "v"} == {"a": 0, "b": 1, "c": 2, "x": None, "y": None}
    assert [k for k, r in sorted(rows.items()) if r["valid"]] == [("v", "a"), ("v", "c")]
    assert rows["v", "b"]["faults"] == ["n"] and rows["w", "a"]["faults"] == ["n"] and rows["w", "a"]["level"] == 0
    assert rows["v", "a"]["json"] == '{"arguments":{"m":"q","n":2},"id":"a","name":"add","result":"ok"}'
