"""Quality rules: counts over each whole text, then perplexity bands for its language.

The perplexity comes from a character 4-gram model with modified Kneser-Ney smoothing for
each language, built from all distinct texts. The model is a table that grows with the corpus.
Tasks hold it while it is small. Beyond that, texts are gathered in batches, each batch lists its
4-grams once, and only their probabilities come back to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.llm.kernels import Slice, find_words, mix, span_hashes, text_slices, window_hashes
from brook.session import small_side, stage

ORDER = 4
#: Bits of a character; a 4-gram has its first one, below its language's number, apart from the others.
BITS = 21
#: Characters of the texts in one batch, about; texts are never cut.
BATCH = 1 << 24
#: 4-grams of a model that every task may hold, at 16 bytes each.
HELD = 1 << 21
#: Half-width of a language's band around its median log perplexity, in median deviations.
WIDTH = 4.0
#: Added half-width for a text of n characters is this over the root of n.
SHORT = 2.0

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30


SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _grams(part: Slice, models: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Characters of each text, then ``head`` and ``tail`` of the 4-gram that ends at each character.

    ``models`` has the model number of each text. Before a text stand characters of their own.
    """
    texts = [part.data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(part.at, part.at[1:])]
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    sizes = np.array([len(text) for text in texts], np.int64)
    text = np.repeat(np.arange(len(sizes)), sizes)
    padded = np.zeros(len(codes) + (ORDER - 1) * (len(sizes) + 1), np.int64)
    at = np.arange(len(codes)) + (ORDER - 1) * (text + 1)
    padded[at] = codes + np.uint32(1)
    return (sizes, (models[text] << BITS) | padded[at - 3],
            (padded[at - 2] << (2 * BITS)) | (padded[at - 1] << BITS) | padded[at])


def _keys(head: np.ndarray, tail: np.ndarray) -> np.ndarray:
    """One hash for each 4-gram, to find it among those of a batch."""
    return mix(mix(head.view(np.uint64)) + tail.view(np.uint64))


def _distinct(head: np.ndarray, tail: np.ndarray, seen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct 4-grams with their counts, or the sums of ``seen``."""
    which, keys = pd.factorize(_keys(head, tail))
    place = np.empty(len(keys), np.int64)
    place[which] = np.arange(len(which))
    return head[place], tail[place], np.bincount(which, seen, len(keys)).astype(np.int64)


def _models(languages: dict[str, int], column: pa.Array) -> np.ndarray:
    return np.array([languages.get(name, 0) for name in column.to_pylist()], np.int64)


def _digest() -> Column:
    """Equal for equal texts of the same language."""
    return F.xxhash64("lang", "text").alias("digest")


def _with_copies_marked(docs: DataFrame) -> DataFrame:
    """Add ``copy``: whether a document of the language with a smaller id has the same text.

    Only hashes and ids are grouped; the texts stay where they are, unless there are too many
    copies to send their ids to every task.
    """
    texts = docs.where("text is not null").select("doc_id", "digest")
    first = texts.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    groups = stage(first.where("copies > 1").select("digest", "first"), "quality")
    copies = stage(texts.join(small_side(groups), "digest").where("doc_id != first").select("doc_id", "digest").distinct(), "quality")
    return docs.join(small_side(copies.withColumn("copy", F.lit(True))), ["doc_id", "digest"], "left")


def gather(docs: DataFrame, languages: dict[str, int], with_texts: bool = True) -> DataFrame:
    """Texts in batches, each with its 4-grams; ``languages`` numbers the models.

    A batch (``node``) has rows with some compressed texts each, and one with its distinct 4-grams and how
    often they are ``seen`` in texts that are no copies. The former can be left out.
    """
    narrow = _with_copies_marked(docs.select("doc_id", "lang", "text", _digest())).select("doc_id", "digest", "lang", "text", "copy")
    kind = narrow.schema["doc_id"].dataType.simpleString()
    columns = ["node", "doc_id", "digest", "model", "size", "texts", "head", "tail", "seen"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, held, found, ids = TaskContext.get().partitionId() << 32, 0, [], None

        def row(**values: pa.Array) -> pa.RecordBatch:
            whole = lambda column: pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), column)
            empty = {name: pa.nulls(1, pa.list_(ids if name == "doc_id" else pa.int64())) for name in columns}
            filled = {name: column if name == "texts" else whole(column) for name, column in values.items()}
            return pa.RecordBatch.from_pydict(
                empty | {"texts": pa.nulls(1, pa.binary())} | filled | {"node": pa.array([node], pa.int64())})

        def grams() -> pa.RecordBatch:
            return row(**dict(zip(("head", "tail", "seen"), map(pa.array, _distinct(*map(np.concatenate, zip(*found)))))))

        for batch in batches:
            ids, models = batch.column(0).type, _models(languages, batch.column(2))
            copy = batch.column(4).fill_null(False).to_numpy(zero_copy_only=False)
            for part in text_slices(batch.column(3)):
                n = len(part.at) - 1
                own = models[part.row:part.row + n]
                sizes, head, tail = _grams(part, own)
                again = np.repeat(copy[part.row:part.row + n], sizes)
                for chosen, counts in ((~again, 1), (again, 0)):
                    if chosen.any():
                        head_, tail_, seen = _distinct(head[chosen], tail[chosen])
                        found.append((head_, tail_, seen * counts))
                if with_texts:
                    yield row(doc_id=batch.column(0).slice(part.row, n), digest=batch.column(1).slice(part.row, n), model=pa.array(own),
                              size=pa.array(np.diff(part.at)), texts=pa.array([zstandard.compress(part.data.tobytes())], pa.binary()))
                held += len(head)
                if held >= BATCH:
                    yield grams()
                    node, held, found = node + 1, 0, []
        if found:
            yield grams()

    return stage(narrow.mapInArrow(run, f"node long, doc_id array<{kind}>, digest array<long>, model array<long>, size array<long>, "
                                        "texts binary, head array<long>, tail array<long>, seen array<long>"), "quality")


def _listed(batches: DataFrame) -> DataFrame:
    """The 4-grams of every ``batch``."""
    grams = F.explode(F.arrays_zip("head", "tail", "seen")).alias("gram")
    return batches.where("head is not null").select(F.col("node").alias("batch"), grams).select("batch", "gram.*")


def _discounts(counts: DataFrame) -> list[float]:
    """What to take off counts of 1, 2 and 3 or more, from how often counts of 1 to 4 occur."""
    n = counts.agg(*[F.count_if(F.col("seen") == k) for k in range(1, 5)]).first()
    if not all(n):
        return [0.5, 0.5, 0.5]
    y = n[0] / (n[0] + 2 * n[1])
    return [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k - 0.1) for k in (1, 2, 3)]


def train_model(batches: DataFrame) -> DataFrame:
    """Probability of each 4-gram's last character after the others: ``model``, ``head``, ``tail``, ``chance``.

    Interpolated modified Kneser-Ney smoothing: shorter grams count by the different characters before them.
    """
    shorter = lambda order: F.col("tail").bitwiseAND((1 << (order * BITS)) - 1)
    tables = [stage(_listed(batches).groupBy("head", "tail").agg(F.sum("seen").alias("seen")), "quality")]
    for order in range(ORDER - 1, 0, -1):
        model = F.shiftright("head", BITS) if order == ORDER - 1 else F.col("head")
        tables.append(stage(tables[-1].groupBy(model.alias("head"), shorter(order).alias("tail")).agg(F.count("*").alias("seen")), "quality"))
    lower = None
    for order, counts in enumerate(reversed(tables), 1):
        one, two, more = _discounts(counts)
        rows = counts.withColumn("context", F.shiftright("tail", BITS)).withColumn(
            "off", F.when(F.col("seen") == 1, one).when(F.col("seen") == 2, two).otherwise(more))
        contexts = rows.groupBy("head", "context").agg(F.sum("seen").alias("total"), F.sum("off").alias("left"))
        rows = rows.join(contexts, ["head", "context"])
        if lower is None:
            rows = rows.withColumn("below", F.lit(2.0 ** -BITS))
        else:
            rows = rows.withColumn("model", F.shiftright("head", BITS) if order == ORDER else F.col("head")).withColumn(
                "rest", shorter(order - 1)).join(lower, ["model", "rest"])
        chance = (F.col("seen") - F.col("off") + F.col("left") * F.col("below")) / F.col("total")
        rows = stage(rows.select("head", "tail", chance.alias("chance")), "quality")
        lower = rows.select(F.col("head").alias("model"), F.col("tail").alias("rest"), F.col("chance").alias("below"))
    return rows.select(F.shiftright("head", BITS).alias("model"), "head", "tail", "chance")


def _repeated(hashes: np.ndarray) -> np.ndarray:
    """Which of the values occur more than once."""
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def _text_counts(part: Slice) -> list[tuple[int, int, int, int, int]]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each text."""
    words = find_words(part)
    n = len(part.data)
    tally = lambda flags: np.concatenate([[0], np.cumsum(flags)])
    first_bytes = tally((part.data & 0xC0) != 0x80)
    characters = tally(first_bytes[words.end] - first_bytes[words.start])[words.first]
    symbols = tally(SYMBOLS[part.data])[part.at]
    windows = window_hashes(words.hash, 8)

    breaks = np.append(np.flatnonzero(part.data == 10), n)
    starts = np.union1d(breaks[:-1] + 1, part.at[:-1])
    starts = starts[starts < n]
    text = np.searchsorted(part.at, starts, "right") - 1
    stops = np.minimum(breaks[np.searchsorted(breaks, starts)], part.at[text + 1])
    filled = np.searchsorted(words.start, stops) > np.searchsorted(words.start, starts)
    starts, stops, text = starts[filled], stops[filled], text[filled]
    lines = span_hashes(part.data, starts, stops) ^ mix(text.astype(np.uint64))
    again = np.ones(len(lines), bool)
    again[np.unique(lines, return_index=True)[1]] = False
    copies = np.bincount(text[again], minlength=len(part.at))

    rows, first = [], words.first.tolist()
    for k, (a, b) in enumerate(zip(first, first[1:])):
        repeats = 0
        if b - a > 8:
            own = windows[a:b - 7]
            if len(np.unique(own)) < len(own):
                edges = np.zeros(b - a + 1, np.int64)
                at = np.flatnonzero(_repeated(own))
                edges[at] += 1
                np.subtract.at(edges, at + 8, 1)
                repeats = int(np.count_nonzero(np.cumsum(edges[:-1])))
        rows.append((b - a, int(characters[k + 1] - characters[k]), int(symbols[k + 1] - symbols[k]),
                     int(copies[k]), repeats))
    return rows


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MEASURES = ", ".join(f"{c} long" for c in ["size", *COUNTS]) + ", log_perplexity double"


def _lookup(head: np.ndarray, tail: np.ndarray, chance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys of 4-grams with their log probabilities."""
    keys = _keys(head, tail)
    order = np.argsort(keys)
    return keys[order], chance[order]


def _collected(model: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """``_lookup`` of a whole model. Tasks make the keys; the driver gets columns, as row objects take many times their room."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            head, tail = (batch.column(k).to_numpy() for k in range(2))
            yield pa.RecordBatch.from_arrays([pa.array(_keys(head, tail).view(np.int64)), batch.column(2)], ["key", "chance"])

    rows = model.select("head", "tail", "chance").mapInArrow(keyed, "key long, chance double").toArrow()
    keys, chance = rows["key"].to_numpy().view(np.uint64), rows["chance"].to_numpy()
    order = np.argsort(keys)
    return keys[order], chance[order]


def _measures(parts: Iterator[tuple[Slice, np.ndarray]], keys: np.ndarray, chance: np.ndarray) -> list[pa.Array]:
    """Columns of ``MEASURES`` for slices of texts, each with the model numbers of its texts."""
    rows, sizes, scores = [], [np.zeros(0, np.int64)], [np.zeros(0)]
    for part, models in parts:
        n, head, tail = _grams(part, models)
        which, own = pd.factorize(_keys(head, tail))
        logs = chance[np.searchsorted(keys, own)][which] if len(own) else np.zeros(0)
        sums = np.concatenate([[0.0], np.cumsum(logs)])
        rows += _text_counts(part)
        sizes.append(n)
        scores.append(-np.diff(sums[np.cumsum([0, *n])]) / np.maximum(n, 1))
    counts = [pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * len(COUNTS)
    return [pa.array(np.concatenate(sizes)), *counts, pa.array(np.concatenate(scores))]


def _measured(docs: DataFrame, languages: dict[str, int]) -> DataFrame:
    """``doc_id``, ``model``, ``digest`` and ``MEASURES`` of every document."""
    model = train_model(gather(docs, languages, with_texts=False)).select("head", "tail", F.log("chance").alias("chance"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, model long, digest long, {MEASURES}"
    names = ["doc_id", "model", "digest", "size", *COUNTS, "log_perplexity"]
    if model.count() <= HELD:
        shared = docs.sparkSession.sparkContext.broadcast(_collected(model))

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                models = _models(languages, batch.column(1))
                parts = ((part, models[part.row:part.row + len(part.at) - 1]) for part in text_slices(batch.column(2)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(models), batch.column(3), *_measures(parts, *shared.value)], names)

        return docs.select("doc_id", "lang", "text", _digest()).mapInArrow(measure, schema)

    def measure_batch(texts: pa.Table, grams: pa.Table) -> pa.Table:
        parts = ((Slice(0, np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8), np.cumsum([0, *size.as_py()])),
                  models.values.to_numpy()) for packed, size, models in zip(texts["texts"], texts["size"], texts["model"]))
        measures = _measures(parts, *_lookup(*(grams[name].to_numpy() for name in ("head", "tail", "chance"))))
        whole = [pa.chunked_array([chunk.flatten() for chunk in texts[name].chunks]) for name in names[:3]]
        return pa.table([*whole, *measures], names)

    batches = gather(docs, languages)
    chances = _listed(batches).join(model, ["head", "tail"]).select("batch", "head", "tail", "chance")
    texts = batches.where("texts is not null").select("node", "doc_id", "digest", "model", "size", "texts")
    return texts.groupBy("node").cogroup(chances.groupBy("batch")).applyInArrow(measure_batch, schema)


def judge(docs: DataFrame, width: float = WIDTH) -> DataFrame:
    """Counts and verdict for every document.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; other columns are ignored. Words are runs
    of characters other than ASCII white space. Returns per row ``doc_id``, ``n_words``,
    ``word_chars`` (characters in words), ``n_symbols`` (characters ``#*$%&|<>``),
    ``n_dup_lines`` (lines with a word that equal an earlier line), ``n_repeat_words`` (words
    in 8-word windows that the text has twice or more), ``base_failed`` (under 20 words, or
    over 30 % repeated), ``kept`` and ``log_perplexity``.

    A document that passes the base rules is kept if its log perplexity lies within
    ``width`` median deviations of its language's median, or a little more in a short text.
    Equal texts of a language count once in its model, median and deviation.
    A null text has no words and fails; texts whose language is null share one model.
    """
    named = docs.where("lang is not null").select("lang").distinct().orderBy("lang")
    languages = {row["lang"]: k + 1 for k, row in enumerate(named.collect())}
    measured = stage(_measured(docs, languages).withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                 | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))), "quality")
    sound = (measured.where("not base_failed").groupBy("model", "digest")
             .agg(F.min("log_perplexity").alias("log_perplexity")))
    middle = sound.groupBy("model").agg(F.percentile_approx("log_perplexity", 0.5, 10000).alias("median"))
    spread = sound.join(F.broadcast(middle), "model").groupBy("model", "median").agg(
        F.percentile_approx(F.abs(F.col("log_perplexity") - F.col("median")), 0.5, 10000).alias("deviation"))
    bands = stage(spread, "quality")
    near = F.abs(F.col("log_perplexity") - F.col("median")) <= (
        width * F.col("deviation") + SHORT / F.sqrt(F.greatest("size", F.lit(1))))
    return measured.join(F.broadcast(bands), "model", "left").select(
        "doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & F.coalesce(near, F.lit(True))).alias("kept"),
        "log_perplexity")


def quality_rules_query(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdicts for all stored documents."""
    return judge(spark.read.parquet(f"{root}/documents.parquet"))
