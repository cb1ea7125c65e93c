"""``tail_files``: a streaming source emitting each complete line of growing files.

Spark's file source never re-reads a file it has seen, so appends to a file would be
lost. This Python data source keeps, per file, the byte size seen at the end of each
micro-batch as its offset. Planning only lists file sizes; the bytes themselves are
read by executors: each grown file's new byte range is cut into partitions of at most
``maxBytesPerPartition`` bytes (64 MiB by default). A partition reads back from its
start position to the beginning of the line in progress, then forward to its end,
and emits the lines whose terminator completes in that range, so every line is
emitted by exactly one partition. A final ``\\r``
waits for the next byte, which decides between ``\\r`` and ``\\r\\n``.

Logs may be rotated while they are followed. A file whose name is that of another one there,
its live log, followed by ``.`` or ``-`` and a number or date is an ended log, and so its last line
counts without a terminator. Files are told apart by inode and by a fingerprint of their bytes up to
the position read:

* A renamed file goes on at its position under its new name.
* When a log was copied aside and then emptied in place, the copy goes on at the position and the
  live log starts again. What is written between copying and emptying is lost to any reader, and a
  micro-batch planned just then repeats lines.
* A file emptied without a copy starts again.

Files must live on storage that the driver and every executor can open by the same
path, with stable inodes.
"""

from __future__ import annotations

import glob
import hashlib
import os
import re

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SCHEMA = "path string, line string"
_BACKSCAN = 64 * 1024
_MAX_PARTITION_BYTES = 64 * 1024 * 1024


_LINE_END = re.compile(rb"\r\n|\n|\r")
_SAMPLE = 1024
_ROTATED = re.compile(r"[.-]\d[\d.-]*$")


class _Range(InputPartition):
    """Bytes of a file as ``state`` describes it; ``last`` if its unfinished line ends there too."""

    def __init__(self, path: str, state: dict, start: int, end: int, last: bool = False):
        self.path, self.state, self.start, self.end, self.last = path, state, start, end, last


def _fingerprint(path: str, size: int) -> str | None:
    """Hash of the first and last bytes of a file's first ``size`` bytes; None if it has fewer."""
    with open(path, "rb") as fh:
        if os.fstat(fh.fileno()).st_size < size:
            return None
        sample = fh.read(min(size, _SAMPLE))
        fh.seek(max(0, size - _SAMPLE))
        sample += fh.read(min(size, _SAMPLE))
    return hashlib.sha256(sample).hexdigest()[:16]


def _live_name(path: str) -> str | None:
    """Name of the log that ``path`` would be an ended generation of."""
    live = _ROTATED.sub("", path)
    return live if live != path and os.path.basename(live) else None


def _holds(path: str, state: dict) -> bool:
    """Whether a file begins with the bytes that ``state`` describes."""
    return "print" not in state or _fingerprint(path, state["size"]) == state["print"]


def _current_path(path: str, state: dict) -> str:
    """Where the bytes of a planned file are now, if it was rotated since."""
    if "inode" not in state or os.path.isfile(path) and os.stat(path).st_ino == state["inode"] and _holds(path, state):
        return path
    around = glob.glob(glob.escape(_live_name(path) or path) + "*")
    same = [name for name in around if os.path.isfile(name) and _holds(name, state)]
    if not same:
        raise RuntimeError(f"{path} is gone, with lines that were not read yet")
    return min(same, key=lambda name: os.stat(name).st_ino != state["inode"])


def _state(entry: int | dict) -> dict:
    """A file's entry of an offset; offsets of earlier versions hold only its size."""
    return entry if isinstance(entry, dict) else {"size": entry}


def _line_start(fh, position: int) -> int:
    """Offset just after the last terminator strictly before ``position - 1``."""
    limit = position - 1
    cursor = limit
    while cursor > 0:
        low = max(0, cursor - _BACKSCAN)
        fh.seek(low)
        block = fh.read(cursor - low)
        cut = max(block.rfind(b"\n"), block.rfind(b"\r"))
        if cut >= 0:
            return low + cut + 1
        cursor = low
    return 0


def complete_lines_in(data: bytes, base: int, start: int, last: bool = False):
    """Lines of ``data`` (file bytes from offset ``base``) completing after ``start``.

    A line completes at the end of its terminator; a lone ``\\r`` just before ``start``
    completes only once the following byte is known, so it belongs to this range. With
    ``last`` nothing follows: a final ``\\r`` ends a line, and so does the end of the data.
    """
    line_from = 0
    for end in _LINE_END.finditer(data):
        lone = end[0] == b"\r"
        if lone and end.end() == len(data) and not last:
            break
        completes = base + end.end()
        if completes > start or (lone and completes == start):
            yield data[line_from:end.start()].decode("utf-8", errors="replace")
        line_from = end.end()
    if last and line_from < len(data):
        yield data[line_from:].decode("utf-8", errors="replace")


class TailFilesReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.pattern = options.get("path")
        if not self.pattern:
            raise ValueError("tail_files needs a path option (a folder or a glob)")
        if os.path.isdir(self.pattern):
            self.pattern = os.path.join(self.pattern, "**", "*")
        self.chunk = int(options.get("maxBytesPerPartition", _MAX_PARTITION_BYTES))

    def _inodes(self) -> dict[str, int]:
        files = {}
        for path in sorted(glob.glob(self.pattern, recursive=True)):
            try:
                if os.path.isfile(path):
                    files[path] = os.stat(path).st_ino
            except FileNotFoundError:
                continue
        return files

    def _files(self) -> dict[str, dict]:
        """State of every file, taken while none was renamed, so that none is missed."""
        while True:
            inodes, files = self._inodes(), {}
            try:
                for path in inodes:
                    found = os.stat(path)
                    files[path] = {
                        "inode": found.st_ino, "size": found.st_size, "written": found.st_mtime_ns,
                        "print": _fingerprint(path, found.st_size)}
            except FileNotFoundError:
                continue
            newest = {}
            for path, state in files.items():
                newest[_live_name(path)] = max(state["written"], newest.get(_live_name(path), 0))
            for path, state in files.items():
                live = _live_name(path)
                # While no live log is there, its newest generation may still be written to.
                state["ended"] = live in inodes or live is not None and state["written"] < newest[live]
            if self._inodes() == inodes == {path: state["inode"] for path, state in files.items()}:
                return {path: state for path, state in files.items() if not self._not_emptied(path, files)}

    @staticmethod
    def _not_emptied(path: str, files: dict[str, dict]) -> bool:
        """Whether a file is the fresh copy of a live log that still holds the same bytes."""
        copy, live = files[path], files.get(_live_name(path))
        return bool(live and copy["size"] and live["written"] <= copy["written"]
                    and (live["size"], live["print"]) == (copy["size"], copy["print"]))

    def initialOffset(self) -> dict:
        return {"files": {}}

    def latestOffset(self) -> dict:
        return {"files": self._files()}

    @staticmethod
    def _read_until(before: dict[str, dict], after: dict[str, dict]) -> dict[str, dict]:
        """For each file of ``after`` what was read of it, under whatever name, if anything was."""
        places = {path: path for path, state in before.items() if path in after and "inode" not in state}
        known = {state["inode"]: path for path, state in before.items() if "inode" in state}
        new = sorted((p for p, state in after.items() if state.get("inode") not in known),
                     key=lambda p: (after[p].get("written", 0), p))
        for path, state in after.items():
            old = known.get(state.get("inode"))
            if old is None:
                continue
            copies = [p for p in new if _live_name(p) == (_live_name(path) or path) and before[old]["size"]
                      and after[p]["written"] <= state["written"] and p not in places
                      and _holds(_current_path(p, after[p]), before[old])]
            if copies:
                places[copies[0]] = old
            elif state["size"] >= before[old]["size"] and _holds(_current_path(path, state), before[old]):
                places[path] = old
        return {path: before[old] for path, old in places.items()}

    def partitions(self, start: dict, end: dict):
        before, after = ({path: _state(entry) for path, entry in offset.get("files", {}).items()} for offset in (start, end))
        read, ranges = self._read_until(before, after), []
        for path, state in after.items():
            was = read.get(path, {"size": 0})
            seen, size = was["size"], state["size"]
            last = bool(size and state.get("ended") and not was.get("ended"))
            lows = list(range(seen, size, self.chunk)) or [seen] * last
            ranges += [_Range(path, state, low, min(size, low + self.chunk), last and low == lows[-1]) for low in lows]
        return ranges

    def read(self, partition: _Range):
        with open(_current_path(partition.path, partition.state), "rb") as fh:
            base = _line_start(fh, partition.start) if partition.start > 0 else 0
            fh.seek(base)
            data = fh.read(partition.end - base)
        for line in complete_lines_in(data, base, partition.start, partition.last):
            yield (partition.path, line)

    def commit(self, end: dict) -> None:
        return None


class TailFilesDataSource(DataSource):
    """``spark.readStream.format("tail_files").option("path", folder).load()``."""

    @classmethod
    def name(cls) -> str:
        return "tail_files"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema):
        return TailFilesReader(self.options)


def register(spark: SparkSession) -> None:
    """Make ``tail_files`` available to ``spark.readStream.format``."""
    spark.dataSource.register(TailFilesDataSource)
