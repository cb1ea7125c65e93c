"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at a position; dynamic
programming carries the best score and its piece count to each position. Ties go to the
path whose last piece starts first, as in the ``tokenizers`` and SentencePiece libraries.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

SPACE = "▁"
#: Score of a character outside the vocabulary, below the lowest score.
UNKNOWN = 10.0
#: Chunks whose count a task remembers, and their longest; then it starts afresh.
REMEMBERED = 1 << 20
LONGEST = 32


def ranked_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces of a SentencePiece file that lists them by rank, with unigram scores.

    Such a file holds merge ranks, no probabilities. The piece of rank r gets the log
    probability that Zipf's law gives it, up to a constant, in steps of 1/1024: sums of
    such scores are exact, so that equal scores tie wherever in a text they are added up.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
    pieces.sort(key=lambda piece: -piece[1])
    return [(piece, -round(1024 * math.log(rank + 2)) / 1024) for rank, (piece, _) in enumerate(pieces)]


class PieceCounter(dict):
    """Piece count of each chunk of text, worked out on first sight.

    Chunks are a run of spaces with the word after it, unless a piece of the vocabulary
    spans such chunks; then the whole text is one chunk.
    """

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {piece for piece, _ in vocabulary if len(piece) == 1}
        self.unknown = min((score for _, score in vocabulary), default=0.0) - UNKNOWN
        apart = all(SPACE not in piece.lstrip(SPACE) for piece, _ in vocabulary)
        self.chunks = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+" if apart else "(?s:.+)").findall

    def count(self, text: str) -> int:
        """Pieces of a text, which gets a space in front; a character without piece counts its bytes."""
        return sum(map(self.__getitem__, self.chunks(SPACE + text.replace(" ", SPACE)))) if text else 0

    def __missing__(self, chunk: str) -> int:
        best, counts = [0.0] + [-math.inf] * len(chunk), [0] * (len(chunk) + 1)
        done = 0
        for end, (size, score) in self.automaton.iter(chunk):
            self._unknown_to(end, done, chunk, best, counts)
            done = end
            start = end + 1 - size
            if best[start] + score > best[end + 1]:
                best[end + 1], counts[end + 1] = best[start] + score, counts[start] + 1
        self._unknown_to(len(chunk), done, chunk, best, counts)
        if len(chunk) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[chunk] = counts[-1]
        return counts[-1]

    def _unknown_to(self, end: int, done: int, chunk: str, best: list[float], counts: list[int]) -> None:
        """Step over the characters from ``done`` to ``end`` that are no piece themselves."""
        for k in range(done, end):
            if chunk[k] not in self.single and best[k] + self.unknown > best[k + 1]:
                best[k + 1], counts[k + 1] = best[k] + self.unknown, counts[k] + len(chunk[k].encode())


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]], key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Tokens of every whole text: ``key`` and ``n_tokens`` (long), one row per input row.

    A null or empty text has none. Columns other than ``key`` and ``text`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(shared.value)
        for batch in batches:
            counts = [counter.count(value.as_py() or "") for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], [key, "n_tokens"])

    narrow = docs.select(docs[key], docs[text])
    return narrow.mapInArrow(run, f"`{key}` {narrow.schema[0].dataType.simpleString()}, n_tokens long")


def token_counts_query(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all stored documents under the 32,000-piece vocabulary."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(spark.read.parquet(f"{root}/documents.parquet"), ranked_vocabulary(path))
