"""Text reuse: the longest passage of each book that another book holds too.

A passage that two books share is made of shorter shared ones. Windows of 4 words are read off each
book, and those of 8, 16 ... words are built by joining each with its neighbour. At every size only
those that stand in several books stay, soon very few. From its longest shared window a book goes on by
ever smaller pieces, as long as the whole still stands in another book. Windows of 3 words and less are
made only for books that share no 4. Windows are compared by hash, grouped with their equals; no two
books are held against each other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brook.functions.text import normalize_word, whitespace_tokens
from brook.operators.skew import spread_join
from brook.session import small_side, stage
from brook.sources.tables import read_table


#: Words of the shortest windows that are made of every book.
SEED = 4


def _sequences(books: DataFrame) -> DataFrame:
    """Words of every book that has any; ``work`` is the smallest book_id with the same words."""
    words = F.filter(F.transform(whitespace_tokens(F.col("text")), normalize_word), lambda word: word != "")
    read = books.select("book_id", words.alias("words")).where(F.size("words") > 0).withColumn(
        "digest", F.sha2(F.array_join("words", " "), 256))
    read = stage(read, "reuse")
    works = stage(read.groupBy("digest").agg(F.min("book_id").alias("work"), F.count("*").alias("copies")), "reuse")
    return stage(read.join(small_side(works), "digest").drop("digest"), "reuse")


def _windows(sequences: DataFrame, size: int) -> DataFrame:
    """All windows of ``size`` words of every work: ``work``, ``at``, ``window``."""
    starts = F.sequence(F.lit(0), F.size("words") - size)
    hashes = F.transform(starts, lambda at: F.xxhash64(*[F.get("words", at + k) for k in range(size)]))
    return sequences.where((F.col("book_id") == F.col("work")) & (F.size("words") >= size)).select(
        "work", F.posexplode(hashes).alias("at", "window"))


def _in_several(windows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose ``keys`` occur in at least two works."""
    equal = Window.partitionBy(*keys)
    return windows.withColumns({"lo": F.min("work").over(equal), "hi": F.max("work").over(equal)}).where("lo < hi").drop("lo", "hi")


def _with_seekers(members: DataFrame) -> DataFrame:
    """Rows of those windows that some work still tries to lengthen, or has as its longest."""
    wanted = F.max("seeks").over(Window.partitionBy("length", "window"))
    return members.withColumn("wanted", wanted).where("wanted").drop("wanted")


def _shared_windows(sequences: DataFrame) -> list[DataFrame]:
    """For k = 0, 1, ... the windows of ``SEED * 2**k`` words that several works hold: ``work``, ``at``, ``window``."""
    windows, levels = _windows(sequences, SEED), []
    while True:
        shared = stage(_in_several(windows, ["window"]), "reuse")
        if shared.isEmpty():
            return levels
        size = SEED * 2 ** len(levels)
        levels.append(shared)
        after = F.max("window").over(Window.partitionBy("work").orderBy("at").rangeBetween(size, size))
        windows = shared.withColumn("next", after).where("next is not null").select(
            "work", "at", F.xxhash64("window", "next").alias("window"))


def _longest(levels: list[DataFrame]) -> DataFrame:
    """Where each work's longest shared windows stand, in this and in other works.

    Columns ``work``, ``at``, ``length``, ``window`` and ``seeks``: whether it is the work's own longest.
    """
    tops = [level.select("work").distinct().withColumn("top", F.lit(k)) for k, level in enumerate(levels)]
    top = stage(reduce(DataFrame.union, tops).groupBy("work").agg(F.max("top").alias("top")), "reuse")
    members = stage(reduce(DataFrame.union, [
        _with_seekers(level.join(small_side(top), "work").select(
            "work", "at", F.lit(SEED * 2 ** k).alias("length"), "window", (F.col("top") == k).alias("seeks")))
        for k, level in enumerate(levels)]), "reuse")
    sizes = [SEED * 2 ** k for k in range(len(levels) - 1)]
    for size in [*reversed(sizes), *(2 ** k for k in reversed(range(SEED.bit_length() - 1)))]:
        # Works whose longest window so far is shorter than two of these join in later.
        active, later = members.where(F.col("length") >= 2 * size), members.where(F.col("length") < 2 * size)
        # Less than the shortest window is added by one that overlaps what is there.
        level, overlap = (levels[sizes.index(size)], 0) if size >= SEED else (levels[0], SEED - size)
        after = level.select("work", (F.col("at") + overlap).alias("end"), F.col("window").alias("next"))
        longer = active.withColumn("end", F.col("at") + F.col("length")).join(after, ["work", "end"]).select(
            "work", "at", (F.col("length") + size).alias("length"), F.xxhash64("window", "next").alias("window"), "seeks")
        longer = stage(_with_seekers(_in_several(longer, ["length", "window"])), "reuse")
        grown = small_side(stage(longer.where("seeks").select("work").distinct().withColumn("grown", F.lit(True)), "reuse"))
        rest = active.join(grown, "work", "left").select(
            "work", "at", "length", "window", (F.col("seeks") & F.col("grown").isNull()).alias("seeks"))
        members = stage(later.union(longer).union(_with_seekers(rest)), "reuse")
    return members


def _short(sequences: DataFrame, done: DataFrame | None) -> list[DataFrame]:
    """As ``_longest``, for the works that share fewer than ``SEED`` words; of equal windows a work has the first."""
    works = sequences.where("book_id = work").select("work")
    left, found = stage(works if done is None else works.join(small_side(done), "work", "left_anti"), "reuse"), []
    for size in range(SEED - 1, 0, -1):
        if left.isEmpty():
            break
        sought = _windows(sequences.join(small_side(left), "work", "left_semi"), size).select("window").distinct()
        held = _windows(sequences, size).join(small_side(stage(sought, "reuse")), "window", "left_semi").groupBy(
            "work", "window").agg(F.min("at").alias("at"))
        seeking = small_side(left).withColumn("seeks", F.lit(True))
        members = stage(_in_several(held, ["window"]).join(seeking, "work", "left").select(
            "work", "at", F.lit(size).alias("length"), "window", F.coalesce("seeks", F.lit(False)).alias("seeks")), "reuse")
        found.append(members)
        left = stage(left.join(members.where("seeks").select("work").distinct(), "work", "left_anti"), "reuse")
    return found


def repeated_passages(books: DataFrame) -> DataFrame:
    """The longest run of Words of each book that also stands in a book with other words.

    Words are those of the word count, without the empty Word. Returns ``book_id``, ``start`` (the first Word's
    place, from 1), ``length``, ``passage``, ``books`` (how many other books hold it, copies of this one left
    out) and ``first_book``, the smallest of these. Of several longest runs the first counts.
    """
    sequences = _sequences(books)
    levels = _shared_windows(sequences)
    parts = [_longest(levels)] if levels else []
    parts += _short(sequences, stage(levels[0].select("work").distinct(), "reuse") if levels else None)
    if not parts:
        return sequences.where("false").select(
            "book_id", F.lit(0).cast("long").alias("start"), F.lit(0).cast("long").alias("length"), F.lit("").alias("passage"),
            F.lit(0).cast("long").alias("books"), F.col("work").alias("first_book"))
    members = reduce(DataFrame.union, parts)
    found = members.where("seeks").groupBy("work").agg(F.min(F.struct("at", "length", "window")).alias("f")).select("work", "f.*")
    # Of each passage: its books, the smallest one, and the smallest of another work.
    copies = sequences.where("book_id = work").select("work", "copies")
    holders = stage(members.select("length", "window", "work").distinct().join(copies, "work"), "reuse")
    passages = stage(holders.groupBy("length", "window").agg(F.sum("copies").alias("all"), F.min("work").alias("first")), "reuse")
    second = spread_join(holders, passages, ["length", "window"]).where("work > first").groupBy("length", "window").agg(
        F.min("work").alias("second"))
    found = stage(found.join(passages, ["length", "window"]).join(second, ["length", "window"]), "reuse")
    return sequences.join(small_side(found), "work").select(
        "book_id", (F.col("at") + 1).cast("long").alias("start"), F.col("length").cast("long").alias("length"),
        F.array_join(F.slice("words", F.col("at") + 1, F.col("length")), " ").alias("passage"),
        (F.col("all") - F.col("copies")).cast("long").alias("books"),
        F.when(F.col("first") == F.col("work"), F.col("second")).otherwise(F.col("first")).alias("first_book"))


def repeated_passages_query(spark: SparkSession, root: str) -> DataFrame:
    """Passages that the stored books share."""
    return repeated_passages(read_table(spark, root, "books"))
