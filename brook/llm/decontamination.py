"""Benchmark decontamination: passages of benchmark items in documents.

SimHash fingerprints of word windows find candidates, and exact similarity decides:

1. Each item gets a window size: 16 words from 27 words on, 8 from 13 on, else 4. A document
   gets windows of these sizes at steps of half a window, an item at every offset. So wherever
   a document repeats one and a half windows of an item, it has a window that equals one of the
   item's. The sizes leave room for edits: a passage with so many changed words that none of
   its windows is left is less similar than ``SIMILARITY``.
2. A fingerprint has 32 bits in two blocks. Fingerprints that differ in at most ``RADIUS``, one
   bit, agree in a block. Looking up both blocks of a window finds all of them.
3. A candidate places the item in the document. The item-sized window there is compared with
   the item: weighted Jaccard similarity of word shingles, each weighing its characters.

All steps are column expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.session import small_side, stage

WINDOWS = (4, 8, 16)
SHINGLE = 5
SIMILARITY = 0.8
RADIUS = 1

#: Four longs of eight 8-bit counters each add up the bits of the hashes in a window.
COUNTERS = 4
ONES = 0x0101010101010101
HALF = 0x4040404040404040
#: Bits of the two blocks of a fingerprint, and a mark that tells their lookups apart.
BLOCKS = (ONES * 0b0011, ONES * 0b1100)
MARK = 0b10000


def _words(text: str) -> Column:
    """Lower-case words between ASCII white space; a null text has none."""
    parts = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[ \t-\r]+")
    return F.filter(parts, lambda word: word != "")


def _hashed(table: DataFrame, key: str) -> DataFrame:
    return table.select(key, F.transform(_words("text"), lambda w: F.xxhash64(w)).alias("hashes"))


def _starts(n: Column, size: int, step: int) -> Column:
    """Where windows of ``size`` start in ``n`` elements, every ``step``."""
    return F.when(n >= size, F.sequence(F.lit(0), n - size, F.lit(step))).otherwise(F.array().cast("array<int>"))


def _prints(table: DataFrame, keys: list[str], sizes: list[int]) -> DataFrame:
    """SimHash of the windows in ``hashes``: ``keys`` and ``windows``, an array of (size, start, print).

    Short blocks of words are added up first, and the windows of every size from these. The
    fingerprint has each bit that more than half of the window's hashes have: with 63 less
    half the window added, the bit's counter reaches 64.
    """
    block = min(sizes) // 2

    def counter(j: int) -> Column:
        bits = lambda at: (F.shiftright(F.col("hashes")[at + k], j).bitwiseAND(F.lit(ONES)) for k in range(block))
        return F.transform(_starts(F.size("hashes"), block, block), lambda at: reduce(Column.__add__, bits(at)))

    blocks = table.select(*keys, *(counter(j).alias(f"c{j}") for j in range(COUNTERS)))

    def windows(size: int) -> Column:
        def window(at: Column) -> Column:
            sums = (reduce(Column.__add__, (F.col(f"c{j}")[at + k] for k in range(size // block)),
                           F.lit(ONES * (63 - size // 2))) for j in range(COUNTERS))
            bits = (F.shiftleft(F.shiftright(total.bitwiseAND(F.lit(HALF)), 6), j) for j, total in enumerate(sums))
            return F.struct(F.lit(size).alias("size"), (at * block).alias("start"),
                            reduce(Column.bitwiseOR, bits).alias("print"))

        return F.transform(_starts(F.size("c0"), size // block, size // 2 // block), window)

    return blocks.select(*keys, F.flatten(F.array(*map(windows, sizes))).alias("windows"))


def _lookups(window: Column) -> list[Column]:
    return [window.bitwiseAND(F.lit(BLOCKS[0])), window.bitwiseAND(F.lit(BLOCKS[1])).bitwiseOR(F.lit(MARK))]


def _item_windows(items: DataFrame) -> DataFrame:
    """Fingerprint of every window of an item of the size that fits it, by both of its blocks.

    A size fits if one and a half windows remain when edits near the ends take a sixth of the words.
    """
    whole = F.col("n") - F.floor(F.col("n") / 6)
    fits = F.when(whole >= 3 * WINDOWS[-1] // 2 - 1, WINDOWS[-1])
    for size in WINDOWS[-2::-1]:
        fits = fits.when(whole >= 3 * size // 2 - 1, size)
    offsets = (stage(_hashed(items, "item_id"), "leaks")
               .select("item_id", "hashes", F.size("hashes").alias("n")).withColumn("fits", fits).where("fits is not null")
               .select("item_id", "fits", "hashes", F.explode(F.sequence(F.lit(0), F.col("n") - F.col("fits"))).alias("offset")))
    shifted = stage(offsets.withColumn("hashes", F.slice("hashes", F.col("offset") + 1, F.col("fits"))), "leaks")
    return (_prints(shifted, ["item_id", "fits", "offset"], list(WINDOWS))
            .select("item_id", "fits", "offset", F.explode_outer("windows").alias("w"))
            .where("w.size = fits and w.start = 0")
            .select("item_id", F.col("fits").alias("size"), "offset", F.col("w.print").alias("item_print"),
                    F.explode_outer(F.array(*_lookups(F.col("w.print")))).alias("key")))


def _shingles(words: Column) -> Column:
    last = F.size(words) - SHINGLE
    starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda at: F.concat_ws(" ", F.slice(words, at + 1, F.lit(SHINGLE)))))


def _weight(shingles: Column) -> Column:
    return F.aggregate(shingles, F.lit(0), lambda total, s: total + F.length(s))


def _short_texts(table: DataFrame, key: str) -> DataFrame:
    """``key`` and ``words`` of the texts that have words, but too few for a shingle."""
    return (table.select(key, _words("text").alias("words")).where(F.size("words").between(1, SHINGLE - 1))
            .select(key, F.concat_ws(" ", "words").alias("words")))


def find_leaks(docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Benchmark items that documents contain.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other
    columns are ignored. Returns each pair ``doc_id``, ``item_id`` once, with ``start``, the
    place of the passage in words, and ``similarity``, at its best match. Null texts contain
    nothing. An item of under five words has no shingle, and any text may use its words; it is
    compared whole, and found in documents that consist of just these words.
    """
    lookups = stage(_item_windows(items), "leaks")
    sizes = [row["size"] for row in lookups.select("size").distinct().collect()]
    probes = (_prints(_hashed(docs, "doc_id"), ["doc_id"], sorted(sizes) or [WINDOWS[0]])
              .select("doc_id", F.explode_outer("windows").alias("w")).where("w is not null")
              .select("doc_id", "w.*", F.explode_outer(F.array(*_lookups(F.col("w.print")))).alias("key")))
    found = stage(
        probes.join(small_side(lookups), ["size", "key"])
        .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
        .select("doc_id", "item_id", (F.col("start") - F.col("offset")).alias("start")).distinct(), "leaks")
    places = found.groupBy("doc_id").agg(F.collect_set(F.struct("item_id", "start")).alias("places"))
    texts = docs.select("doc_id", "text").join(small_side(stage(places, "leaks")), "doc_id")
    lengths = items.select("item_id", _words("text").alias("item")).select("item_id", "item", F.size("item").alias("n"))
    first = F.greatest("start", F.lit(0))
    placed = stage(
        texts.select("doc_id", _words("text").alias("words"), F.col("places")).select("doc_id", "words", F.inline_outer("places"))
        .join(lengths, "item_id").select("doc_id", "item_id", first.alias("start"), "item", F.slice(
            "words", first + 1, F.greatest(F.col("n") + F.col("start") - first, F.lit(0))).alias("window")), "leaks")
    compared = stage(placed.select(
        "doc_id", "item_id", "start", _shingles(F.col("item")).alias("item"), _shingles(F.col("window")).alias("window"),
    ), "leaks")
    common = _weight(F.array_intersect("item", "window"))
    alike = common / (_weight(F.col("item")) + _weight(F.col("window")) - common)
    passages = (compared.where(F.size("window") > 0)
                .select("doc_id", "item_id", "start", alike.alias("similarity"))
                .where(F.col("similarity") >= similarity).groupBy("doc_id", "item_id")
                .agg(F.max_by("start", F.struct("similarity", -F.col("start"))).alias("start"),
                     F.max("similarity").alias("similarity")))
    short = stage(_short_texts(items, "item_id"), "leaks")
    if short.isEmpty():
        return passages
    whole = _short_texts(docs, "doc_id").join(small_side(short), "words").select("doc_id", "item_id").distinct()
    return passages.union(whole.select("doc_id", "item_id", F.lit(0), F.lit(1.0)))


def benchmark_leaks_query(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the stored documents."""
    docs, items = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_leaks(docs, items)
