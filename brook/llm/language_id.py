"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads the bytes of a word forwards and backwards and gives every byte a
distribution over languages; a document's is the mean over the bytes of its words. It is
trained here in numpy by backpropagation through time. Each distinct word of a batch is read
once, so the cost follows the vocabulary rather than the length of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brook.llm.kernels import BYTE_VALUES, Slice, find_words, text_slices
from brook.session import stage

UNDETERMINED = "und"
HIDDEN = 12
#: Longest run of bytes read at once; longer words are read in pieces of this length.
LONGEST = 32
#: Distinct words read at once.
WORDS = 1024
#: Distinct texts of each language that the network is fitted on, at most; of all languages
#: together, which bounds the driver's memory; and the characters taken of each text, from as
#: many places spread over it.
LANGUAGE_DOCUMENTS = 750
TRAINING_DOCUMENTS = 12_000
TRAINING_CHARACTERS = 2000
TRAINING_PLACES = 20
STEPS = 400
BATCH = 512
RATE = 0.01


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Direction:
    """One gated recurrent layer: ``x`` by byte, ``u`` for both gates, ``c`` for the candidate."""

    def __init__(self, random: np.random.Generator, hidden: int):
        scale = hidden ** -0.5
        self.x = (random.standard_normal((257, 3 * hidden)) * 0.3).astype(np.float32)
        self.u = (random.standard_normal((hidden, 2 * hidden)) * scale).astype(np.float32)
        self.c = (random.standard_normal((hidden, hidden)) * scale).astype(np.float32)

    def run(self, codes: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each of the columns of ``codes``; ``keep`` gets what the way back needs."""
        n, k = codes.shape[0], len(self.c)
        state, states = np.zeros((n, k), np.float32), np.empty((codes.shape[1], n, k), np.float32)
        for t in range(codes.shape[1]):
            x = self.x[codes[:, t]]
            gates = _sigmoid(x[:, :2 * k] + state @ self.u)
            update, reset = gates[:, :k], gates[:, k:]
            candidate = np.tanh(x[:, 2 * k:] + (reset * state) @ self.c)
            if keep is not None:
                keep.append((state, update, reset, candidate))
            state = state + update * (candidate - state)
            states[t] = state
        return states

    def gradients(self, codes: np.ndarray, kept: list, above: np.ndarray) -> list[np.ndarray]:
        """Backpropagation through time of the gradients ``above`` of all states."""
        k = len(self.c)
        dx, du, dc = np.zeros_like(self.x), np.zeros_like(self.u), np.zeros_like(self.c)
        later = np.zeros_like(above[0])
        for t in range(codes.shape[1] - 1, -1, -1):
            state, update, reset, candidate = kept[t]
            later = later + above[t]
            d_candidate = later * update * (1 - candidate ** 2)
            d_reset_state = d_candidate @ self.c.T
            d_gates = np.concatenate([
                later * (candidate - state) * update * (1 - update),
                d_reset_state * state * reset * (1 - reset)], 1)
            du += state.T @ d_gates
            dc += (reset * state).T @ d_candidate
            np.add.at(dx, codes[:, t], np.concatenate([d_gates, d_candidate], 1))
            later = later * (1 - update) + d_gates @ self.u.T + d_reset_state * reset
        return [dx, du, dc]


class Network:
    """Both directions and the output layer. Code 256 pads the end of a word."""

    def __init__(self, languages: list[str], hidden: int = HIDDEN, seed: int = 1):
        random = np.random.default_rng(seed)
        self.languages = languages
        self.forward, self.backward = Direction(random, hidden), Direction(random, hidden)
        self.out = (random.standard_normal((2 * hidden + 1, len(languages))) * 0.1).astype(np.float32)

    @staticmethod
    def _reversed(codes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words back to front, and where each position comes from; padding stays behind."""
        at = np.arange(codes.shape[1])[None, :]
        source = np.where(at < sizes[:, None], sizes[:, None] - 1 - at, at)
        return np.take_along_axis(codes, source, 1), source.T[:, :, None]

    def _outputs(self, codes: np.ndarray, sizes: np.ndarray, kept: tuple = (None, None)):
        back, source = self._reversed(codes, sizes)
        ahead = self.forward.run(codes, kept[0])
        behind = np.take_along_axis(self.backward.run(back, kept[1]), source, 0)
        states = np.concatenate([ahead, behind, np.ones_like(ahead[:, :, :1])], 2)
        scores = states @ self.out
        chances = np.exp(scores - scores.max(2, keepdims=True))
        chances /= chances.sum(2, keepdims=True)
        return back, source, states, chances

    def label(self, codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Language distribution of each byte: words x positions x languages, 0 behind the word."""
        chances = self._outputs(codes, sizes)[3].transpose(1, 0, 2)
        return chances * (np.arange(codes.shape[1])[None, :] < sizes[:, None])[:, :, None]

    def fit(self, codes: np.ndarray, sizes: np.ndarray, labels: np.ndarray,
            steps: int = STEPS, seed: int = 1) -> None:
        """Adam on the cross-entropy of every byte's label."""
        random = np.random.default_rng(seed)
        weights = [self.forward.x, self.forward.u, self.forward.c,
                   self.backward.x, self.backward.u, self.backward.c, self.out]
        means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        for step in range(1, steps + 1):
            pick = random.integers(0, len(codes), min(BATCH, len(codes)))
            size = sizes[pick]
            code, kept = codes[pick][:, :size.max()], ([], [])
            back, source, states, chances = self._outputs(code, size, kept)
            wrong = chances
            wrong[:, np.arange(len(pick)), labels[pick]] -= 1
            wrong *= (np.arange(code.shape[1])[:, None] < size[None, :])[:, :, None] / np.float32(size.sum())
            k = len(self.forward.c)
            above = wrong @ self.out.T
            out = np.tensordot(states, wrong, ((0, 1), (0, 1)))
            behind = np.take_along_axis(above[:, :, k:2 * k], source, 0)
            steps_down = [*self.forward.gradients(code, kept[0], above[:, :, :k]),
                          *self.backward.gradients(back, kept[1], behind), out]
            for w, g, m, s in zip(weights, steps_down, means, squares):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)


def word_codes(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of a slice as rows of byte codes with their sizes; which word stands where, in which text."""
    words = find_words(part, BYTE_VALUES)
    size = words.end - words.start
    pieces = -(-size // LONGEST)
    word = np.repeat(np.arange(len(size)), pieces)
    start = words.start[word] + LONGEST * (np.arange(len(word)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    size = np.minimum(words.end[word] - start, LONGEST)
    text = np.searchsorted(part.at, start, "right") - 1
    names = words.hash[word] + (start - words.start[word]).astype(np.uint64)
    _, first, which = np.unique(names, return_index=True, return_inverse=True)
    at = start[first][:, None] + np.arange(LONGEST)[None, :]
    codes = part.data[np.minimum(at, max(len(part.data) - 1, 0))].astype(np.int16)
    codes[np.arange(LONGEST)[None, :] >= size[first][:, None]] = 256
    return codes, size[first], which, text


def _pooled(network: Network, part: Slice) -> np.ndarray:
    """Mean language distribution over the bytes of all words of each text."""
    codes, sizes, which, text = word_codes(part)
    sums = np.zeros((len(codes), len(network.languages)))
    order = np.argsort(sizes, kind="stable")
    for k in range(0, len(order), WORDS):
        rows = order[k:k + WORDS]
        sums[rows] = network.label(codes[rows, :sizes[rows[-1]]], sizes[rows]).sum(1)
    n = len(part.at) - 1
    total = np.stack([np.bincount(text, sums[which, k], n) for k in range(sums.shape[1])], 1)
    return total / np.maximum(np.bincount(text, sizes[which], n), 1)[:, None]


def _excerpt(text: Column) -> Column:
    """A short text whole, else pieces of equal length from evenly spaced places."""
    size = TRAINING_CHARACTERS // TRAINING_PLACES
    step = (F.length(text) - size) / (TRAINING_PLACES - 1)
    pieces = F.transform(F.sequence(F.lit(0), F.lit(TRAINING_PLACES - 1)),
                         lambda k: F.substr(text, (k * step).cast("int") + 1, F.lit(size)))
    return F.when(F.length(text) <= TRAINING_CHARACTERS, text).otherwise(F.array_join(pieces, " "))


def train(labelled: DataFrame) -> Network | None:
    """Fit a network on ``text`` and ``lang``; None if no row has both.

    Each language gives its first ``LANGUAGE_DOCUMENTS`` distinct texts in the order of a hash,
    or as many as it has, and ``TRAINING_CHARACTERS`` characters from all over each. With more
    than ``TRAINING_DOCUMENTS`` texts in all, every language gives fewer. Every language weighs
    the same.
    """
    texts = labelled.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("at"))
    distinct = stage(texts.select("lang", "at").distinct(), "languages")
    sizes = distinct.groupBy("lang").agg(F.count("*").alias("texts"))
    # Hashes spread evenly, so this share of them holds about twice the texts wanted; only these are sorted.
    early = F.col("at") / 2.0 ** 64 + 0.5 <= 2 * LANGUAGE_DOCUMENTS / F.col("texts")
    place = F.row_number().over(Window.partitionBy("lang").orderBy("at"))
    chosen = stage(distinct.join(F.broadcast(sizes), "lang").where(early).withColumn("place", place)
                   .where(F.col("place") <= LANGUAGE_DOCUMENTS)
                   .orderBy("place", "lang").limit(TRAINING_DOCUMENTS).select("lang", "at"), "languages")
    rows = (texts.join(F.broadcast(chosen), ["lang", "at"])
            .groupBy("lang", "at").agg(F.min(_excerpt(F.col("text"))).alias("text"))
            .toPandas().sort_values(["at", "lang"]))
    languages = sorted(set(rows["lang"]))
    if not languages:
        return None
    codes, sizes, labels = [], [], []
    numbers = rows["lang"].map(languages.index).to_numpy()
    for part in text_slices(pa.array(rows["text"], pa.string())):
        own, size, which, text = word_codes(part)
        codes.append(own[which])
        sizes.append(size[which])
        labels.append(numbers[part.row + text])
    codes, sizes, labels = map(np.concatenate, (codes, sizes, labels))
    if not len(codes):
        return None
    share = np.bincount(labels, minlength=len(languages))
    even = np.random.default_rng(1).choice(len(codes), 100_000, p=1 / (share[labels] * np.count_nonzero(share)))
    network = Network(languages)
    network.fit(codes[even], sizes[even], labels[even])
    return network


def identify(docs: DataFrame, network: Network | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to the documents, from ``text`` alone.

    ``score`` is the mean probability of the predicted language over the text's bytes. A text
    that is null or has no letters is ``und`` with score 0, and so is every text without a
    network. Other columns are kept; ones named ``lang_pred`` or ``score`` are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(network)
    columns = docs.columns
    at = columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(at)):
                n = len(part.at) - 1
                names, scores = [UNDETERMINED] * n, [0.0] * n
                if shared.value is not None:
                    chances = _pooled(shared.value, part)
                    names, scores = [shared.value.languages[k] for k in chances.argmax(1)], chances.max(1)
                # A batch for each slice: whole batches of texts would wait in memory on both sides.
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(part.row, n).columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                    [*columns, "lang_pred", "score"])

    schema = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.mapInArrow(run, schema).withColumns({
        "lang_pred": F.when(readable, F.col("lang_pred")).otherwise(UNDETERMINED),
        "score": F.when(readable, F.least("score", F.lit(1.0))).otherwise(0.0)})


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the third that no network learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def languages_query(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every stored document, learned from two thirds of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    network = train(docs.where(~is_held_out()))
    return identify(docs.select("doc_id", "text"), network).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
