"""Byte-level BPE encoding and decoding of whole text columns.

The encoder finds the merges' exact result in time linear in the text. An Aho-Corasick
automaton gives the longest vocabulary entry at each position; the entry is taken if it is
compatible with the one before, that is, if encoding both together yields just these two.
If not, shorter entries are tried, and if none is left, the entry before is taken back.
Decoding looks tokens up in one byte string with an offset table.

Both read a tokenizer file of the ``tokenizers`` library with a ``ByteLevel`` pre-tokenizer,
whose merges are listed in the order of their ids.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache, cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast, SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brook.llm.kernels import text_slices

#: How byte-level tokenizers cut a text before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Pieces whose encoding a task remembers, and their longest; then it starts afresh.
REMEMBERED = 1 << 19
LONGEST = 32
#: Tokens decoded at once.
DECODED = 1 << 20


def _byte_letters() -> dict[str, int]:
    """Letters that stand for bytes in the vocabulary: printable ones for themselves, the rest from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(others)}


class Vocabulary:
    """Tokens, merges and derived tables of one tokenizer file."""

    def __init__(self, text: str):
        letters = _byte_letters()
        to_bytes = lambda token: bytes(letters[c] for c in token)
        spec = json.loads(text)
        ids = {to_bytes(token): i for token, i in spec["model"]["vocab"].items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        #: Parts of each merged token, and the token each pair of parts merges to.
        self.parts = {}
        self.merged = {}
        for left, right in pairs:
            a, b = ids[to_bytes(left)], ids[to_bytes(right)]
            self.merged[a, b] = ids[to_bytes(left + right)]
            self.parts[self.merged[a, b]] = (a, b)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        entries = {i: token for token, i in ids.items()} | {i: t.encode() for t, i in self.special.items()}
        size = max(entries) + 1
        self.offsets = np.cumsum([0, *(len(entries.get(i, b"")) for i in range(size))])
        self.bytes = np.frombuffer(b"".join(entries.get(i, b"") for i in range(size)), np.uint8)
        self.length = np.diff(self.offsets).tolist()
        #: For each token the longest other token that it starts with, or None.
        self.shorter = {
            i: next((ids[t[:k]] for k in range(len(t) - 1, 0, -1) if t[:k] in ids), None) for t, i in ids.items()}
        self.automaton = ahocorasick.Automaton()
        for token, i in ids.items():
            self.automaton.add_word(token.decode("latin-1"), i)
        self.automaton.make_automaton()
        self.compatible = cache(self._compatible)

    def _compatible(self, a: int, b: int) -> bool:
        """Whether no merge would ever cross the border between tokens a and b.

        Undo the merges of both, latest first. A pair that touches the border may merge only
        if that merge comes after the one just undone, which had then happened already.
        """
        undone = float("inf")
        while True:
            if self.merged.get((a, b), undone) < undone:
                return False
            later_left = a > b
            undone, part = (a, a) if later_left else (b + 1, b)
            if part not in self.parts:
                other = b if later_left else a
                if other not in self.parts:
                    return True
                undone = other + 1 if later_left else other
                a, b = (a, self.parts[b][0]) if later_left else (self.parts[a][1], b)
            elif later_left:
                a = self.parts[a][1]
            else:
                b = self.parts[b][0]

    def encode_piece(self, piece: str) -> list[int]:
        text = piece.encode().decode("latin-1")
        longest = [None] * len(text)
        for end, token in self.automaton.iter(text):
            start = end + 1 - self.length[token]
            if longest[start] is None or self.length[token] > self.length[longest[start]]:
                longest[start] = token
        tokens, at, dead = [], 0, set()
        token = longest[0]
        while at < len(text):
            end = at + self.length[token] if token is not None else -1
            if token is None:
                dead.add(at)
                token = tokens.pop()
                at -= self.length[token]
                token = self.shorter[token]
            elif end not in dead and (not tokens or self.compatible(tokens[-1], token)):
                tokens.append(token)
                at = end
                token = longest[at] if at < len(text) else None
            else:
                token = self.shorter[token]
        return tokens

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """Texts of consecutive runs of tokens, the k-th ending before ``ends[k]``."""
        starts = self.offsets[ids]
        sizes = self.offsets[ids + 1] - starts
        after = np.cumsum(sizes)
        data = self.bytes[np.repeat(starts - after + sizes, sizes) + np.arange(after[-1] if len(after) else 0)]
        cuts = np.concatenate([[0], after])[np.concatenate([[0], ends])].tolist()
        whole = data.tobytes()
        return [whole[a:b].decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])]


class _Remembered(dict):
    """Encoded pieces as bytes of 32-bit ids, worked out on first sight."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        found = np.array(self.vocabulary.encode_piece(piece), np.int32).tobytes()
        if len(piece) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = found
        return found


def _tables(text: str) -> tuple[Vocabulary, _Remembered]:
    """Tables of a tokenizer file."""
    vocabulary = Vocabulary(text)
    return vocabulary, _Remembered(vocabulary)


class _Tokenizer:
    """A tokenizer file to broadcast, whose tables each Python process builds when it needs them.

    With the remembered pieces they take up to 150 MB. They belong to the broadcast, which a
    process drops when it turns to tasks that do not use it, so later jobs have that memory.
    """

    def __init__(self, text: str):
        self.text = text

    @cached_property
    def tables(self) -> tuple[Vocabulary, _Remembered]:
        return _tables(self.text)


@lru_cache(1)
def _shared(context: SparkContext, tokenizer_json: str) -> Broadcast:
    """One broadcast for encoding and decoding, as the same processes do both in turn."""
    return context.broadcast(_Tokenizer(tokenizer_json))


def _with_column(docs: DataFrame, name: str, kind: T.DataType) -> tuple[list[str], T.StructType]:
    kept = [f for f in docs.schema.fields if f.name.lower() != name.lower()]
    return [f.name for f in kept], T.StructType([*kept, T.StructField(name, kind)])


def encode(docs: DataFrame, tokenizer_json: str, text: str = "text") -> DataFrame:
    """Add ``ids`` (array of int): the tokens of each whole text, without truncation.

    ``tokenizer_json`` is the content of the tokenizer file. A null text counts as an empty
    one and has no tokens. The tokenizer's added tokens are recognized in the text. Other
    columns are kept; one that is named ``ids`` already is replaced.
    """
    columns, schema = _with_column(docs, "ids", T.ArrayType(T.IntegerType()))
    shared = _shared(docs.sparkSession.sparkContext, tokenizer_json)
    at = columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, known = shared.value.tables
        marks = {s: np.array([i], np.int32).tobytes() for s, i in vocabulary.special.items()}
        cut = regex.compile("(" + "|".join(map(regex.escape, sorted(marks, key=len, reverse=True))) + ")") if marks else None
        for batch in batches:
            # A batch for each slice: whole batches of texts would wait in memory with all their tokens.
            for part in text_slices(batch.column(at)):
                rows, encoded = batch.slice(part.row, len(part.at) - 1), []
                for value in rows.column(at):
                    whole = value.as_py() or ""
                    parts = cut.split(whole) if cut and any(m in whole for m in marks) else [whole]
                    encoded.append(b"".join(
                        marks[p] if k % 2 else b"".join(map(known.__getitem__, PIECES.findall(p))) for k, p in enumerate(parts)))
                ends = np.cumsum([0, *(len(e) // 4 for e in encoded)])
                ids = pa.array(np.frombuffer(b"".join(encoded), np.int32))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)
                yield pa.RecordBatch.from_arrays([*rows.columns, lists], [*columns, "ids"])

    return docs.select(*(docs[c] for c in columns)).mapInArrow(run, schema)


def decode(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add ``decoded`` (string): the text that ``ids`` stand for, added tokens included.

    Bytes that form no character become U+FFFD. Null ids give an empty text. Other columns
    are kept; one that is named ``decoded`` already is replaced.
    """
    columns, schema = _with_column(docs, "decoded", T.StringType())
    shared = _shared(docs.sparkSession.sparkContext, tokenizer_json)
    at = columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, _ = shared.value.tables
        for batch in batches:
            lists = batch.column(at)
            sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            ids, ends = lists.flatten().to_numpy(zero_copy_only=False), np.cumsum(sizes)
            texts, row = [], 0
            while row < len(sizes):
                start = int(ends[row] - sizes[row])
                stop = max(int(np.searchsorted(ends, start + DECODED, "right")), row + 1)
                texts += vocabulary.decode(ids[start:int(ends[stop - 1])], ends[row:stop] - start)
                row = stop
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*columns, "decoded"])

    return docs.select(*(docs[c] for c in columns)).mapInArrow(run, schema)


def read_tokenizer(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Content of a tokenizer file, by default of the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_digests_query(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every stored document."""
    tokenizer = read_tokenizer()
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return decode(encode(docs, tokenizer).drop("text"), tokenizer).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))
