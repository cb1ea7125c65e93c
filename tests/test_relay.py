import os

import pytest

from brook.plans import relay
from brook.sources.tail import complete_lines_in
from brook.streaming.run import await_all
from conftest import data_dir
from oracle import assert_same_rows

ODD = "odd"


def root_of(scale):
    return data_dir("0.001").replace("sf0.001", "odd") if scale == ODD else data_dir(scale)


@pytest.mark.parametrize("scale", ["0.01", ODD])
def test_matches_reference_sql(spark, scale):
    root = root_of(scale)
    assert_same_rows(relay.file_relay_query(spark, root), relay.FILE_RELAY_SQL, root)


def lines_of(spark, appends):
    rows = [("f", i, None, d) for i, d in enumerate(appends)]
    df = spark.createDataFrame(rows, "path string, seq int, written timestamp, data string")
    return [(r["line_no"], r["line"]) for r in relay.complete_lines(df).orderBy("line_no").collect()]


@pytest.mark.parametrize("appends,want", [
    (["oak\nelm\nash and birch\nyew\nhol"], ["oak", "elm", "ash and birch", "yew"]),
    (["a\r", "\nb\n"], ["a", "b"]),
    (["a\r", "", "\nb\n"], ["a", "b"]),
    (["a\r", "b\n"], ["a", "b"]),
    (["a\rb\r"], ["a"]),
    (["a\r\n\r\n"], ["a", ""]),
    (["\n\n", "x"], ["", ""]),
    (["lo", "ng li", "ne\nnext"], ["long line"]),
    (["", ""], []),
])
def test_append_boundaries(spark, appends, want):
    assert lines_of(spark, appends) == list(enumerate(want, 1))


def test_tail_reader_ranges():
    data = b"a\nb"
    assert list(complete_lines_in(data, 0, 0)) == ["a"]
    grown = b"a\nbc\nd\n"
    assert list(complete_lines_in(grown[2:], 2, 3)) == ["bc", "d"]
    assert list(complete_lines_in(b"x\r", 0, 0)) == []
    assert list(complete_lines_in(b"x\ry", 0, 2)) == ["x"]


def test_streaming_relay_picks_up_appends(spark, scratch):
    spool = os.path.join(scratch, "spool")
    os.makedirs(spool)
    feed = os.path.join(spool, "feed.txt")
    topic, out = os.path.join(scratch, "topic"), os.path.join(scratch, "out")
    with open(feed, "wb") as fh:
        fh.write(b"a\nb")
    await_all([relay.run_file_source(spark, spool, topic, os.path.join(scratch, "src_ck"))])
    await_all([relay.run_topic_sink(spark, topic, out, os.path.join(scratch, "sink_ck"))])
    assert sorted(r["value"] for r in spark.read.text(out).collect()) == ["a"]
    with open(feed, "ab") as fh:
        fh.write(b"c\nd\n")
    await_all([relay.run_file_source(spark, spool, topic, os.path.join(scratch, "src_ck"))])
    await_all([relay.run_topic_sink(spark, topic, out, os.path.join(scratch, "sink_ck"))])
    assert sorted(r["value"] for r in spark.read.text(out).collect()) == ["a", "bc", "d"]


def test_tail_reader_small_partitions_emit_each_line_once():
    import random

    from brook.sources.tail import TailFilesReader

    rng = random.Random(5)
    # Random text with every terminator kind, made up for the test.
    pieces = ["ab", "c", "\n", "\r", "\r\n", "", "long line " * 3]
    data = "".join(rng.choice(pieces) for _ in range(400)).encode()
    import os
    import tempfile

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "f.txt")
    want = list(complete_lines_in(data, 0, 0))
    for cut in (0, 37, len(data) // 2):
        with open(path, "wb") as fh:
            fh.write(data[:cut])
        reader = TailFilesReader({"path": folder, "maxBytesPerPartition": "7"})
        first = reader.partitions({"files": {}}, {"files": {path: cut}})
        with open(path, "wb") as fh:
            fh.write(data)
        second = reader.partitions({"files": {path: cut}}, {"files": {path: len(data)}})
        got = [line for part in first + second for _, line in reader.read(part)]
        assert got == want


def _python_lines(content: str) -> list[str]:
    if content.endswith("\r"):
        content = content[:-1]
    import re

    return re.split(r"\r\n|\r|\n", content)[:-1]


def test_complete_lines_random_appends(spark):
    import random

    rng = random.Random(11)
    # Random files made up for the test, cut into random appends.
    pieces = ["ab", "ñ", " ", "\n", "\r", "\r\n", "", "x" * 30]
    rows, want = [], []
    for f in range(60):
        content = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 40)))
        cuts = sorted(rng.randint(0, len(content)) for _ in range(rng.randint(0, 6)))
        bounds = [0, *cuts, len(content)]
        appends = [content[a:b] for a, b in zip(bounds, bounds[1:])]
        for seq, data in enumerate(appends):
            rows.append((f"f{f}", seq, None, data))
            if rng.random() < 0.1:
                rows.append((f"f{f}", seq, None, data))
        want += [(f"f{f}", i + 1, line) for i, line in enumerate(_python_lines(content))]
    df = spark.createDataFrame(rows, "path string, seq int, written timestamp, data string")
    got = sorted((r["path"], r["line_no"], r["line"]) for r in relay.complete_lines(df).collect())
    assert got == sorted(want)
