"""Alignment of two tokenizers over a corpus, with corpus-wide counts of linked token pairs.

Tokens of both tokenizers are laid over the bytes of a text. Where two overlap, they link, and
where both end, a group closes. How many documents hold a pair of ids linked is counted outside
memory, much as a database sorts what it cannot hold:

1. Tasks gather pair-document records, sorted by the first tokenizer's id, and write them by
   batches. Each batch also writes its pairs, with the documents it saw them in, as
   zstd-compressed runs: one for each residue of the first id.
2. The runs of a residue are merged with a heap, up to ``FAN_IN`` at a time and in as many levels
   as that takes, into one run with the totals. It is sorted by first ids, so the greatest total
   of each id is read off consecutive entries.
3. Totals go back down the same levels to the batches, which add them up for their documents.

A pair that most documents hold costs one entry a batch, never one a document.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.session import stage

#: How byte-level tokenizers cut a text before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Runs of each batch.
RESIDUES = 64
#: Runs that one task merges at a time.
FAN_IN = 64
#: Links that a batch holds, about; documents are never cut.
BATCH_LINKS = 1 << 21
#: Bytes of text aligned at once; a longer text stands alone.
SLICE_BYTES = 1 << 20
#: Bits of a record for the document's place in its batch and for both ids.
DOCUMENT_BITS, PAIR_BITS = 20, 37


class Tokenizers:
    """Both tokenizers with the bytes of their tokens, and how groups of tokens are written down."""

    def __init__(self, ranks: bytes, model: bytes):
        entries = dict(line.split() for line in ranks.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries.items()}
        self._first = tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self._second = sentencepiece.SentencePieceProcessor(model_proto=model)
        found = {i: token for token, i in ranks.items()}
        self.first = [found.get(i, b"") for i in range(max(found) + 1)]
        self.second = [self._piece(i) for i in range(self._second.get_piece_size())]
        if len(self.first) * len(self.second) > 1 << PAIR_BITS:
            raise ValueError("the two vocabularies have too many pairs of ids")
        self.sizes = [np.array([len(t) for t in tokens], np.int64) for tokens in (self.first, self.second)]
        #: Each id with what may follow it: another of its side, or the end of its side of the group.
        self.written = [f"{i}{mark}" for i in range(len(self.first)) for mark in ",|"]
        self.written += [f"{i}{mark}" for i in range(len(self.second)) for mark in ",;"]

    def _piece(self, i: int) -> bytes:
        piece = self._second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self._second.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[tuple[list[int], list[int]]]:
        """Ids of both for each text, which gets a space in front; none where the bytes of either differ from it."""
        pairs = []
        for text, second in zip(texts, self._second.encode(texts, num_threads=1)):
            whole = " " + text
            first, data = self._first.encode_ordinary(whole), whole.encode()
            same = (b"".join(map(self.first.__getitem__, first)) == data
                    and b"".join(map(self.second.__getitem__, second)) == data)
            pairs.append((first, second) if text and same else ([], []))
        return pairs


@cache
def _tokenizers(ranks: bytes, model: bytes) -> Tokenizers:
    """Built once in each Python process."""
    return Tokenizers(ranks, model)


def _align(tokenizers: Tokenizers, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
    """Align a few texts.

    Returns a row of numbers (tokens of both, groups, links) and the digest of the groups for each
    text, then text and id pair of every link.
    """
    pairs = tokenizers.encode(texts)
    a = np.array([i for first, _ in pairs for i in first], np.int64)
    b = np.array([i for _, second in pairs for i in second], np.int64)
    n_a, n_b = (np.array([len(pair[side]) for pair in pairs], np.int64) for side in (0, 1))
    ends_a, ends_b = np.cumsum(tokenizers.sizes[0][a]), np.cumsum(tokenizers.sizes[1][b])
    length = int(ends_a[-1]) + 1 if len(a) else 1
    is_a, is_b = np.zeros(length, bool), np.zeros(length, bool)
    is_a[ends_a], is_b[ends_b] = True, True
    both = is_a & is_b
    until_a, until_b = np.cumsum(is_a), np.cumsum(is_b)
    # Between two neighbouring ends lie bytes of just one token of each side: that is a link.
    cuts = np.flatnonzero(is_a | is_b)
    in_a, in_b = until_a[cuts] - is_a[cuts], until_b[cuts] - is_b[cuts]
    text = np.repeat(np.arange(len(texts)), n_a)[in_a]
    groups = np.flatnonzero(both)
    group_text = np.repeat(np.arange(len(texts)), n_a)[until_a[groups] - 1]
    numbers = np.stack([n_a, n_b, np.bincount(group_text, minlength=len(texts)), np.bincount(text, minlength=len(texts))], 1)

    # A token stands behind all of its side before it and behind the other side's of earlier groups;
    # those of the second side also stand behind the first's of their own group.
    group = np.cumsum(both) - both
    before = np.concatenate([[0], until_b[groups]])
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + before[group[ends_a]]] = 2 * a + both[ends_a]
    order[np.arange(len(b)) + until_a[groups][group[ends_b]]] = 2 * (len(tokenizers.first) + b) + both[ends_b]
    places = np.cumsum(np.concatenate([[0], n_a + n_b])).tolist()
    digests = []
    for start, end in zip(places, places[1:]):
        line = "".join(map(tokenizers.written.__getitem__, order[start:end].tolist()))[:-1]
        digests.append(hashlib.sha256(line.encode()).hexdigest() if line else "")
    return numbers, digests, text, a[in_a] * len(tokenizers.second) + b[in_b]


def _pack(*rows: np.ndarray) -> bytes:
    return zstandard.compress(np.stack(rows).astype(np.int64).tobytes())


def _unpack(data: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.int64).reshape(rows, -1)


def _run(pairs: np.ndarray, counts: np.ndarray) -> bytes:
    """A run: sorted distinct pairs, as steps from one to the next, with their counts."""
    return _pack(np.diff(pairs, prepend=0), counts)


def _read_run(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    steps, counts = _unpack(data, 2)
    return np.cumsum(steps), counts


BATCH = ("node long, residue int, run binary, doc_id array<long>, digests array<string>, "
         "numbers binary, sizes binary, records binary")


def _batches(docs: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """Align all texts. A batch is one row with its documents and records, and one row for each run."""
    shared = docs.sparkSession.sparkContext.broadcast((ranks, model))
    schema = pa.schema([
        ("node", pa.int64()), ("residue", pa.int32()), ("run", pa.binary()), ("doc_id", pa.list_(pa.int64())),
        ("digests", pa.list_(pa.string())), ("numbers", pa.binary()), ("sizes", pa.binary()), ("records", pa.binary())])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _tokenizers(*shared.value)
        width = len(tokenizers.second)
        node = TaskContext.get().partitionId() << 32
        ids, digests, numbers, records, links = [], [], [], [], 0

        def written() -> pa.RecordBatch:
            found, often = np.unique(np.concatenate(records), return_counts=True)
            pairs, sizes = np.unique(found >> DOCUMENT_BITS, return_counts=True)
            residue = pairs >> PAIR_BITS
            cuts = np.searchsorted(residue, np.arange(RESIDUES + 1))
            rows = [{
                "node": node, "doc_id": ids, "digests": digests, "numbers": _pack(*np.concatenate(numbers).T),
                "sizes": _pack(sizes), "records": _pack(found & ((1 << DOCUMENT_BITS) - 1), often)}]
            rows += [{"node": node, "residue": r, "run": _run(pairs[i:j] & ((1 << PAIR_BITS) - 1), sizes[i:j])}
                     for r, (i, j) in enumerate(zip(cuts, cuts[1:])) if i < j]
            return pa.RecordBatch.from_pylist(rows, schema)

        for batch in batches:
            for start, end in _slices(batch.column(1)):
                texts = [text or "" for text in batch.column(1).slice(start, end - start).to_pylist()]
                counts, found, text, pair = _align(tokenizers, texts)
                residue = (pair // width % RESIDUES << PAIR_BITS) + pair
                records.append((residue << DOCUMENT_BITS) + len(ids) + text)
                ids += batch.column(0).slice(start, end - start).to_pylist()
                digests += found
                numbers.append(counts)
                links += len(pair)
                if links >= BATCH_LINKS or len(ids) >= 1 << (DOCUMENT_BITS - 1):
                    yield written()
                    node += 1
                    ids, digests, numbers, records, links = [], [], [], [], 0
        if ids:
            yield written()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(gather, BATCH)


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``SLICE_BYTES`` of text each."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
    piece = np.cumsum(sizes + 1) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(texts)]
    return ((i, j) for i, j in zip(cuts, cuts[1:]) if i < j)


def _merged(runs: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge runs with a heap, a first id at a time; counts of equal pairs add up."""

    def pieces(run: bytes) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        pairs, counts = _read_run(run)
        first = pairs // width
        starts = np.flatnonzero(np.diff(first, prepend=-1))
        ends = np.append(starts[1:], len(pairs))
        return ((a, id(run), pairs[i:j], counts[i:j]) for a, i, j in zip(first[starts].tolist(), starts.tolist(), ends.tolist()))

    pairs, counts = [], []
    for _, same in groupby(heapq.merge(*map(pieces, runs), key=itemgetter(0)), itemgetter(0)):
        _, _, found, seen = zip(*same)
        found, seen = np.concatenate(found), np.concatenate(seen)
        order = np.argsort(found, kind="stable")
        found, seen = found[order], seen[order]
        starts = np.flatnonzero(np.diff(found, prepend=-1))
        pairs.append(found[starts])
        counts.append(np.add.reduceat(seen, starts))
    return np.concatenate(pairs), np.concatenate(counts)


def _totals(runs: DataFrame, width: int) -> DataFrame:
    """For each run (``node``, ``residue``, ``run``) the total of every entry and whether it is its first id's greatest."""

    def merge(table: pa.Table) -> pa.Table:
        pairs, counts = _merged(table["run"].to_pylist(), width)
        return pa.table({"node": table["upper"][:1], "residue": table["residue"][:1], "run": pa.array([_run(pairs, counts)])})

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for run in batch.column(2).to_pylist():
                pairs, counts = _read_run(run)
                starts = np.flatnonzero(np.diff(pairs // width, prepend=-1))
                most = np.repeat(np.maximum.reduceat(counts, starts), np.diff(np.append(starts, len(pairs))))
                found.append(_pack(counts, counts == most))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())], ["node", "residue", "run", "totals"])

    def look_up(lower: pa.Table, upper: pa.Table) -> pa.Table:
        pairs, _ = _read_run(upper["run"][0].as_py())
        known = _unpack(upper["totals"][0].as_py(), 2)
        found = [_pack(*known[:, np.searchsorted(pairs, _read_run(run)[0])]) for run in lower["run"].to_pylist()]
        return lower.select(["node", "residue", "run"]).append_column("totals", pa.array(found, pa.binary()))

    levels, nodes = [], runs.select("node").distinct().count()
    while True:
        tasks = max(-(-nodes // FAN_IN), 1)
        lower = runs.withColumn("upper", F.pmod(F.xxhash64("node"), F.lit(tasks)))
        levels.append(lower)
        runs = stage(lower.groupBy("residue", "upper").applyInArrow(merge, "node long, residue int, run binary"), "alignment")
        nodes = tasks
        if tasks == 1:
            break
    totals = runs.mapInArrow(best, "node long, residue int, run binary, totals binary")
    for lower in reversed(levels):
        upper = totals.withColumnRenamed("node", "upper")
        totals = lower.groupBy("residue", "upper").cogroup(upper.groupBy("residue", "upper")).applyInArrow(
            look_up, "node long, residue int, run binary, totals binary")
    return totals.select("node", "residue", "totals")


def align(docs: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """Align the tokens of two tokenizers in every whole text.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored. ``ranks`` is the
    content of a tiktoken rank file (first side, a space is put before each text), ``model`` that of a
    SentencePiece file (second side). Strings of special tokens in a text are plain text.

    Returns one row per input row: ``doc_id``, the tokens ``n_a`` and ``n_b``, ``n_groups`` (stretches
    of text at whose ends, and nowhere between, tokens of both sides end), ``n_links`` (pairs of
    overlapping tokens), ``n_best`` (links whose id pair is linked in as many documents as any pair of
    its first id), ``count_sum`` (over links, the documents that hold the id pair linked) and
    ``groups_sha256`` (of the groups' ids, as in ``a1,a2|b1;a3|b2,b3``). A text that is null, empty or
    that one of the tokenizers does not give back byte for byte has no tokens: zeros and an empty
    string. Rows that share a doc_id count as documents of their own, and rows without one as well.
    """
    width = sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()
    batches = stage(_batches(docs, ranks, model), "alignment")
    totals = _totals(batches.where("run is not null").select("node", "residue", "run"), width)

    def finish(batch: pa.Table, totals: pa.Table) -> pa.Table:
        row = {name: batch[name][0].as_py() for name in ("doc_id", "digests", "numbers", "sizes", "records")}
        n = len(row["doc_id"])
        best, total = np.zeros(n, np.int64), np.zeros(n, np.int64)
        found = [_unpack(data, 2) for data in totals.sort_by("residue")["totals"].to_pylist()]
        if found:
            counts, is_best = np.repeat(np.concatenate(found, 1), _unpack(row["sizes"], 1)[0], axis=1)
            text, often = _unpack(row["records"], 2)
            np.add.at(total, text, counts * often)
            np.add.at(best, text, is_best * often)
        columns = [pa.array(row["doc_id"], pa.int64()), *map(pa.array, _unpack(row["numbers"], 4)),
                   pa.array(best), pa.array(total), pa.array(row["digests"], pa.string())]
        return pa.table(columns, ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    whole = batches.where("run is null").select("node", "doc_id", "digests", "numbers", "sizes", "records")
    return whole.groupBy("node").cogroup(totals.groupBy("node")).applyInArrow(
        finish, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def _content(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def aligned_tokens_query(spark: SparkSession, root: str) -> DataFrame:
    """Alignment of the 50,000-token byte-level and the 32,000-piece vocabulary over all stored documents."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return align(docs, _content("byte_bpe_50k.tiktoken"), _content("piece_bpe_32k.model"))
