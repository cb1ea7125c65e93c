"""Toxicity scores from a chain of linear classifiers.

Categories are predicted one after another: each category's logistic model reads the words of
a text and the probabilities of the categories before it. In training those probabilities are
out-of-fold predictions, so that later models see earlier ones as they do on new texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.llm.kernels import Slice, find_words, lower_ascii, span_hashes, text_slices
from brook.session import small_side, stage

#: Slots that features are hashed into, each with one weight a category.
SLOTS = 1 << 20
#: Bytes that a word's beginnings have.
BEGINNINGS = (5, 6, 7)
#: Labelled documents that the chain is fitted on, at most.
TRAINING_DOCUMENTS = 10_000
FOLDS = 5
STEPS = 120
RATE = 0.1
PENALTY = 1e-4
#: Standard errors by which a word's log odds must differ between the classes to get a weight.
EVIDENCE = 3.5

#: Bytes between words: all of ASCII but letters.
NO_LETTERS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


def _slots(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Text and slot of every feature of each text, by text.

    Features are the distinct words, the beginnings of longer ones, which inflected and
    compound words share, and all of these that a text has more than once.
    """
    values = lower_ascii()
    words = find_words(part, values, NO_LETTERS)
    text = np.repeat(np.arange(len(part.at) - 1), np.diff(words.first))
    longer = [np.flatnonzero(words.end - words.start > size) for size in BEGINNINGS]
    start = np.concatenate([words.start[at] for at in longer])
    end = np.concatenate([words.start[at] + size for at, size in zip(longer, BEGINNINGS)])
    hashes = np.concatenate([words.hash, span_hashes(part.data, start, end, values)])
    slot = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
    pairs, seen = np.unique(np.concatenate([text, *(text[at] for at in longer)]) * SLOTS + slot, return_counts=True)
    again = pairs[seen > 1]
    again = again // SLOTS * SLOTS + (again * 5 + 3) % SLOTS
    pairs = np.unique(np.concatenate([pairs, again]))
    return pairs // SLOTS, pairs % SLOTS


class Link(NamedTuple):
    """Model of one category: weights of word slots and of the earlier categories, and the offset."""

    words: np.ndarray
    earlier: np.ndarray
    offset: float


def _chances(link: Link, text: np.ndarray, slot: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    score = np.bincount(text, link.words[slot], len(earlier)) + earlier @ link.earlier + link.offset
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def _fit(text: np.ndarray, slot: np.ndarray, earlier: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> Link:
    """Logistic regression on the texts marked in ``rows``, by Adam over all of them at once.

    Only words that tell the classes apart beyond chance get a weight; with tens of thousands
    of rare words, the others would learn the training texts by heart.
    """
    used = rows[text]
    with_word = [np.bincount(slot[used & (labels[text] == k)], minlength=SLOTS) + 0.5 for k in (0, 1)]
    without = [np.count_nonzero(rows & (labels == k)) + 1 - n for k, n in enumerate(with_word)]
    odds = np.log(with_word[1] / without[1]) - np.log(with_word[0] / without[0])
    error = np.sqrt(sum(1 / n for n in (*with_word, *without)))
    used &= (np.abs(odds) > EVIDENCE * error)[slot]
    seen, column = np.unique(slot[used], return_inverse=True)
    number = np.cumsum(rows) - 1
    text, earlier, labels = number[text[used]], earlier[rows], labels[rows]
    k, n = earlier.shape[1], max(len(labels), 1)
    weights = np.zeros(len(seen) + k + 1)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        score = np.bincount(text, weights[column], len(labels)) + earlier @ weights[len(seen):-1] + weights[-1]
        wrong = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels) / n
        slope = np.concatenate([np.bincount(column, wrong[text], len(seen)), wrong @ earlier, [wrong.sum()]])
        slope += PENALTY * weights
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope * slope - square)
        weights -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    words = np.zeros(SLOTS, np.float32)
    words[seen] = weights[:len(seen)]
    return Link(words, weights[len(seen):-1], float(weights[-1]))


def train_chain(docs: DataFrame, labels: DataFrame, categories: list[str]) -> list[Link]:
    """Fit one model per category, in the given order.

    ``labels`` has ``doc_id`` and a 0/1 column per category. Of its complete rows at most
    ``TRAINING_DOCUMENTS`` are taken, in the order of a hash of the doc_id. Without any the chain is empty.
    """
    complete = labels.select("doc_id", *categories).dropna()
    sample = stage(complete.orderBy(F.xxhash64("doc_id"), "doc_id", *categories).limit(TRAINING_DOCUMENTS), "toxicity")
    texts = docs.select("doc_id", "text").join(small_side(sample), "doc_id")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = []
            for part in text_slices(batch.column(0)):
                text, slot = _slots(part)
                lists += np.split(slot.astype(np.int32), np.searchsorted(text, np.arange(1, len(part.at) - 1)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(lists, pa.list_(pa.int32())), *batch.columns[1:]], ["slots", *categories])

    given = texts.select("text", *(F.col(c).cast("double").alias(c) for c in categories))
    rows = given.mapInArrow(read, "slots array<int>, " + ", ".join(f"`{c}` double" for c in categories)).toPandas()
    if rows.empty:
        return []
    lists = rows.pop("slots")
    text = np.repeat(np.arange(len(rows), dtype=np.int32), lists.map(len).to_numpy(np.int64))
    slot = np.concatenate([np.zeros(0, np.int32), *lists])
    del lists
    fold = np.random.default_rng(1).integers(0, FOLDS, len(rows))
    earlier, chain = np.zeros((len(rows), 0)), []
    for category in categories:
        wanted = rows[category].to_numpy(float)
        chain.append(_fit(text, slot, earlier, wanted, np.ones(len(rows), bool)))
        if category != categories[-1]:
            unseen = np.zeros(len(rows))
            for k in range(FOLDS):
                link = _fit(text, slot, earlier, wanted, fold != k)
                unseen[fold == k] = _chances(link, text, slot, earlier)[fold == k]
            earlier = np.column_stack([earlier, unseen])
    return chain


def score(docs: DataFrame, chain: list[Link], categories: list[str]) -> DataFrame:
    """Probability of each category for every document: ``doc_id`` and one ``p_`` column each.

    Whole texts are read. A text that is null or has no letters has probability 0 in every
    category, and so has every text under an empty chain. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)
    names = [f"p_{c}" for c in categories]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((0, len(names)))]
            for part in text_slices(batch.column(1)):
                text, slot = _slots(part)
                chances = np.zeros((len(part.at) - 1, 0))
                for link in shared.value:
                    chances = np.column_stack([chances, _chances(link, text, slot, chances)])
                chances[np.bincount(text, minlength=len(chances)) == 0] = 0
                found.append(chances if shared.value else np.zeros((len(chances), len(names))))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, np.concatenate(found).T.copy())], ["doc_id", *names])

    narrow = docs.select("doc_id", "text")
    kind = narrow.schema["doc_id"].dataType.simpleString()
    return narrow.mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"`{n}` double" for n in names))


def toxic_documents_query(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all stored documents, and whether each is toxic.

    The stored labels judge two things, so the chain has two links: quality, then toxicity.
    """
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    categories = ["quality", "toxic"]
    scores = score(docs, train_chain(docs, labels, categories), categories)
    return scores.withColumn("toxic", F.col("p_toxic") >= 0.5)
