"""Logs that are rotated while they are followed, against the lines written to them."""

import json
import os
import random
import re
import shutil

from brook.plans import relay
from brook.sources.tail import TailFilesReader


def lines_of(content, ended):
    """Lines of a whole generation; an unfinished one counts only once it has ended."""
    if not ended and content.endswith("\r"):
        content = content[:-1]
    parts = re.split(r"\r\n|\r|\n", content)
    return parts if ended and parts[-1] else parts[:-1]


class Clock:
    """Gives every change of a file a later time, as if seconds passed between them."""

    seconds = 1_000_000

    def stamp(self, path):
        self.seconds += 1
        os.utime(path, (self.seconds, self.seconds))

    def append(self, path, text):
        with open(path, "ab") as file:
            file.write(text.encode())
        self.stamp(path)


def follow(reader, offset, out):
    """One micro-batch; offsets pass through JSON, as in a checkpoint."""
    end = json.loads(json.dumps(reader.latestOffset()))
    out += [line for part in reader.partitions(offset, end) for _, line in reader.read(part)]
    return end


def test_rotation_loses_and_repeats_no_line(scratch):
    # Random logs made up for the test; generations often begin with the same text.
    rand, clock = random.Random(7), Clock()
    pieces = ["a", "b b", "\n", "\r", "\r\n", "long " * 400]
    for run in range(60):
        folder = os.path.join(scratch, str(run))
        os.makedirs(folder)
        live, offset, got, want = os.path.join(folder, "app.log"), {"files": {}}, [], []
        generations = rand.randint(1, 5)
        for generation in range(generations):
            content = "a\n" * rand.randint(0, 2)
            clock.append(live, content)
            for _ in range(rand.randint(0, 5)):
                if rand.random() < 0.6:
                    offset = follow(TailFilesReader({"path": folder, "maxBytesPerPartition": "700"}), offset, got)
                piece = rand.choice(pieces)
                content += piece
                clock.append(live, piece)
            ended = generation < generations - 1
            want += lines_of(content, ended)
            if ended:
                for number in range(generation, 0, -1):
                    os.rename(f"{live}.{number}", f"{live}.{number + 1}")
                if rand.random() < 0.5:
                    os.rename(live, f"{live}.1")
                    if rand.random() < 0.5:
                        offset = follow(TailFilesReader({"path": folder}), offset, got)
                else:
                    shutil.copyfile(live, f"{live}.1")
                    clock.stamp(f"{live}.1")
                    if rand.random() < 0.5:
                        offset = follow(TailFilesReader({"path": folder}), offset, got)
                    os.truncate(live, 0)
                    clock.stamp(live)
        offset = follow(TailFilesReader({"path": folder}), offset, got)
        assert sorted(got) == sorted(want), run
        assert follow(TailFilesReader({"path": folder}), offset, got) and len(got) == len(want)


def test_a_planned_batch_is_read_after_rotation(scratch):
    live = os.path.join(scratch, "app.log")
    open(live, "w").write("one\ntwo\n")
    reader = TailFilesReader({"path": scratch})
    end = reader.latestOffset()
    os.rename(live, live + ".1")
    open(live, "w").write("three\n")
    assert [line for part in reader.partitions({"files": {}}, end) for _, line in reader.read(part)] == ["one", "two"]


def test_a_relay_follows_a_rotated_log(spark, scratch):
    spool, topic, out = (os.path.join(scratch, name) for name in ("spool", "topic", "out"))
    os.makedirs(spool)
    live = os.path.join(spool, "app.log")
    for text, number in (("one\ntw", 1), ("one\nthree\n", 2)):
        with open(live, "a") as file:
            file.write(text)
        relay.run_file_source(spark, spool, topic, os.path.join(scratch, "source")).awaitTermination()
        os.rename(live, f"{live}.{number}")
    with open(live, "w") as file:
        file.write("four\nfi")
    relay.run_file_source(spark, spool, topic, os.path.join(scratch, "source")).awaitTermination()
    relay.run_topic_sink(spark, topic, out, os.path.join(scratch, "sink")).awaitTermination()
    assert sorted(r["value"] for r in spark.read.text(out).collect()) == ["four", "one", "one", "three", "tw"]


def test_rotated_lines_equal_brute_force(spark):
    # Random files made up for the test.
    rand = random.Random(3)
    rows, files = [], {}
    for number in range(60):
        path = rand.choice(["", "x/", "x/y/"]) + f"f{number}"
        began, data = rand.randint(0, 9) * 1800, [rand.choice(["", "a", "\n", "\r", "\r\n", "b\nc"]) for _ in range(rand.randint(1, 6))]
        rows += [(path, seq, began + seq, text) for seq, text in enumerate(data) for _ in range(rand.randint(1, 2))]
        files.setdefault(path.rpartition("/")[0], []).append((began, path, "".join(data)))
    want = []
    for log, generations in files.items():
        for k, (_, _, content) in enumerate(sorted(generations), 1):
            want += [(log, k, i, line) for i, line in enumerate(lines_of(content, k < len(generations)), 1)]
    appends = spark.createDataFrame(rows, "path string, seq int, at long, data string").selectExpr(
        "path", "seq", "timestamp_seconds(at) AS written", "data")
    assert sorted(map(tuple, relay.rotated_lines(appends).collect())) == sorted(want)
