"""Secrets in texts: known forms, and random strings that a tokenizer finds hard to shorten.

Words and names fall into few tokens, as their parts are in the vocabulary. Random characters are
not, so they take nearly a token for each character. A long string with few characters per token
counts as a secret, unless its form shows it to be a digest, an identifier or a number.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Known forms. The last group of the pattern, or all of it, has at least so many characters.
FORMS = {
    "assign": (re.compile(r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)"""), 12),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 18),
    "hex": (re.compile(r"([0-9a-f]{16,})"), 16),
}
#: How the tokenizer cuts a text before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Strings that are measured, and the characters per token below which they count as random.
#: Of random letters and digits, 99 in 100 strings are below.
LONG_STRING = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
RANDOM = 1.75
#: Characters measured at once.
PART = 4096
#: Digests in hexadecimal or as sha256-, sha384- or sha512- with Base64, UUIDs, and dates and other numbers.
KNOWN = re.compile(
    r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
    r"|sha(?:256|384|512)-[a-z0-9+/]+=*|[0-9a-f]{8}-(?:[0-9a-f]{4}-){3}[0-9a-f]{12}|[0-9tz_/=+-]+)", re.I | re.A)


@cache
def _tokenizer(ranks: bytes) -> tiktoken.Encoding:
    """Built once in each Python process."""
    entries = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=PIECES, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in entries})


def known_forms(text: str) -> list[tuple[int, int, str]]:
    """Start, end and form of every secret of a known form, by start, then in the order of ``FORMS``."""
    found = [(m.start(), m.end(), form) for form, (pattern, least) in FORMS.items()
             for m in pattern.finditer(text) if m.end(1) - m.start(1) >= least]
    return sorted(found, key=lambda span: span[0])


def random_strings(text: str, tokenizer: tiktoken.Encoding) -> list[tuple[int, int, str]]:
    """Long strings with fewer than ``RANDOM`` characters per token that have no known harmless form."""
    found = []
    for match in LONG_STRING.finditer(text):
        string = match[0]
        if not KNOWN.fullmatch(string):
            tokens = sum(len(tokenizer.encode_ordinary(string[k:k + PART])) for k in range(0, len(string), PART))
            if len(string) < RANDOM * tokens:
                found.append((match.start(), match.end(), "random"))
    return found


def find_secrets(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Find secrets in every whole text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``ranks`` is the content of a
    tiktoken rank file. Returns one row per input row: ``doc_id`` and ``secrets``, an array of ``start``,
    ``end`` (long, in characters, end exclusive) and ``form``, ordered by start. The forms are ``assign``
    (a value given to a password, token or key), ``access`` (an access key), ``hex`` (hexadecimal digits)
    and ``random``, which is left out where it overlaps another. A null or empty text has none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    secret = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("form", pa.string())])
    narrow = docs.select("doc_id", F.col("text").cast("string"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value)
        for batch in batches:
            rows = []
            for value in batch.column(1):
                text = value.as_py() or ""
                spans = known_forms(text)
                added = [new for new in random_strings(text, tokenizer)
                         if all(new[1] <= start or end <= new[0] for start, end, _ in spans)]
                merged = sorted(spans + added, key=lambda span: span[0]) if added else spans
                rows.append([{"start": start, "end": end, "form": form} for start, end, form in merged])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(secret))], ["doc_id", "secrets"])

    kind = narrow.schema["doc_id"].dataType.simpleString()
    return narrow.mapInArrow(run, f"doc_id {kind}, secrets array<struct<start: long, end: long, form: string>>")


def secrets_query(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of all stored documents: how many of each known form, their digest, and all places."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        found = find_secrets(spark.read.parquet(f"{root}/documents.parquet"), file.read())
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["form"], s["start"], s["end"])), ",")
    known = F.filter("secrets", lambda s: s["form"] != "random")
    count = lambda form: F.size(F.filter("secrets", lambda s: s["form"] == form)).cast("long").alias(f"n_{form}")
    return found.select("doc_id", *map(count, FORMS), F.sha2(written(known), 256).alias("base_sha256"),
                        written(F.col("secrets")).alias("spans"))
