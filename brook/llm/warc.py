"""Web pages in WARC files that can be read from the middle.

Pages go into bundles: Zstandard files of independent frames, each holding whole WARC records,
with a seek table in a last, skippable frame (the Zstandard seekable format). An index maps
each record to its bundle, its frame and its place in the frame, so one record costs one
frame to read. Any Zstandard tool reads a bundle from start to end as a plain ``.warc.zst``.

Bundles are written and read by the tasks, through the file system that the folder's URI
names. A task that is run again writes new bundles; the index names those of the run that
counted, and the others can be removed.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import struct
import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.session import run_folder, small_side, stage

#: Payloads from this size on are stored once.
REVISIT_BYTES = 1000
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 26
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = "page_id long, bundle string, frame_at long, frame_size long, record_at long, record_size long"
RECORDS = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
           "refers_to long, html string")


def record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}').urn}>"


def make_record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str,
                refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit has no payload but names the record that has it."""
    block = HTTP + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="%/:?#[]@!$&'()*+,;=~") if url else "about:blank",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page_id,
        "Payload-Length": size,
        "Refers-To-Page-ID": refers_to,
        "WARC-Refers-To": None if refers_to is None else record_id(refers_to, digest),
        "WARC-Profile": None if refers_to is None else PROFILE,
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


class Record(NamedTuple):
    fields: dict[str, str]
    payload: bytes


def parse_records(frame: bytes) -> Iterator[Record]:
    at = 0
    while at < len(frame):
        body = frame.index(b"\r\n\r\n", at) + 4
        lines = frame[at:body - 4].decode().split("\r\n")[1:]
        fields = dict(line.split(": ", 1) for line in lines)
        end = body + int(fields["Content-Length"])
        yield Record(fields, frame[frame.index(b"\r\n\r\n", body) + 4:end])
        at = end + 4


def _uri(name: str) -> str:
    """A folder or file as Arrow names it: Spark has other names for S3."""
    return re.sub("^s3[an]:", "s3:", name)


class _Bundle:
    """A bundle being written."""

    def __init__(self, folder: str):
        self.name = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        system, path = fs.FileSystem.from_uri(_uri(self.name))
        system.create_dir(path.rpartition("/")[0], recursive=True)
        self.file = system.open_output_stream(path, compression=None)
        self.size, self.frames = 0, []

    def add(self, frame: bytes) -> tuple[int, int]:
        packed = zstandard.compress(frame)
        self.file.write(packed)
        place = (self.size, len(packed))
        self.size += len(packed)
        self.frames.append((len(packed), len(frame)))
        return place

    def close(self) -> None:
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        table += struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.file.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.file.close()


def write_bundles(pages: DataFrame, folder: str, date: dt.datetime | None = None) -> DataFrame:
    """Write one record per row of ``pages`` and return the stored index of the records.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored. A null html is
    an empty payload. Of pages with equal payloads of at least ``REVISIT_BYTES`` that with
    the largest page_id holds the payload and the others refer to it; rows that share this
    page_id, and pages without an id when none has one, all hold it.
    """
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    described = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload")).select(
        "*", F.octet_length("payload").cast("long").alias("size"), F.sha1("payload").alias("digest"))
    copied = described.where(F.col("size") >= REVISIT_BYTES).groupBy("digest").agg(
        F.max("page_id").alias("holder"), F.count("*").alias("copies")).where("copies > 1")
    holders = small_side(stage(copied.select("digest", "holder"), "warc"), 500_000)
    refers_to = F.when((F.col("size") >= REVISIT_BYTES) & ~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder"))
    rows = described.join(holders, "digest", "left").select(
        "page_id", "url", "size", "digest", refers_to.alias("refers_to"),
        F.when(refers_to.isNull(), F.col("payload")).otherwise(F.lit(b"")).alias("payload"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, records, size = None, [], 0

        def flush() -> pa.RecordBatch:
            nonlocal records, size
            place = bundle.add(b"".join(record for _, record in records))
            index, at = [], 0
            for page_id, record in records:
                index.append((page_id, bundle.name, *place, at, len(record)))
                at += len(record)
            records, size = [], 0
            kinds = [pa.int64(), pa.string(), *[pa.int64()] * 4]
            names = [field.split()[0] for field in INDEX.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*index), kinds)], names)

        for batch in batches:
            for row in range(batch.num_rows):
                page_id, url, length, digest, other, data = (column[row].as_py() for column in batch.columns)
                bundle = bundle or _Bundle(folder)
                records.append((page_id, make_record(page_id, url, data, length, digest, other, stamp)))
                size += len(records[-1][1])
                if size >= FRAME_BYTES:
                    yield flush()
                    if bundle.size >= BUNDLE_BYTES:
                        bundle.close()
                        bundle = None
        if records:
            yield flush()
        if bundle:
            bundle.close()

    return stage(rows.mapInArrow(write, INDEX), "warc-index")


def seek_table(file: pa.NativeFile, size: int) -> list[tuple[int, int]]:
    """Place and packed size of each frame of a bundle."""
    file.seek(size - 9)
    frames, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("the file has no seek table")
    file.seek(size - 9 - 8 * frames)
    places, at = [], 0
    for packed, _ in struct.iter_unpack("<II", file.read(8 * frames)):
        places.append((at, packed))
        at += packed
    return places


def _rows(records: Iterator[Record]) -> pa.RecordBatch:
    rows = []
    number = lambda text: None if text is None else int(text)
    for fields, payload in records:
        held = fields["WARC-Type"] == "response"
        rows.append((
            number(fields.get("Page-ID")), fields["WARC-Target-URI"],
            len(payload) if held else int(fields["Payload-Length"]),
            hashlib.sha1(payload).hexdigest() if held else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            fields["WARC-Type"], number(fields.get("Refers-To-Page-ID")), payload.decode() if held else None))
    kinds = {"long": pa.int64(), "string": pa.string()}
    names, types = zip(*(field.split() for field in RECORDS.split(", ")))
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types)], names)


def read_bundles(bundles: DataFrame) -> DataFrame:
    """All records of the bundles named in the column ``bundle``, a frame in memory at a time.

    Returns ``page_id``, ``url``, ``payload_bytes``, ``payload_digest`` (SHA-1 in hex),
    ``record_type``, ``refers_to`` (page_id) and ``html``, which is null for revisits. Sizes
    and digests are those of the full payload.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                system, path = fs.FileSystem.from_uri(_uri(name))
                with system.open_input_file(path) as file:
                    for at, size in seek_table(file, file.size()):
                        file.seek(at)
                        yield _rows(parse_records(zstandard.decompress(file.read(size))))

    return bundles.select("bundle").distinct().mapInArrow(read, RECORDS)


def fetch_records(index: DataFrame) -> DataFrame:
    """The records that rows of the index point at; only their frames are read."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, frame_at, frame_size, at, size in zip(*(c.to_pylist() for c in batch.columns)):
                system, path = fs.FileSystem.from_uri(_uri(name))
                with system.open_input_file(path) as file:
                    file.seek(frame_at)
                    yield _rows(parse_records(zstandard.decompress(file.read(frame_size))[at:at + size]))

    return index.select("bundle", "frame_at", "frame_size", "record_at", "record_size").mapInArrow(read, RECORDS)


def archived_pages_query(spark: SparkSession, root: str) -> DataFrame:
    """Archive all stored pages in the shared folder and list what the archives hold."""
    index = write_bundles(spark.read.parquet(f"{root}/pages.parquet"), run_folder(spark, "warc"))
    return read_bundles(index).drop("url", "html")
