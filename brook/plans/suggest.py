"""Suggestions for requested words that a stored frequency table cannot answer.

Two edits leave one of three parts of a word whole, so a stored word is cut into three parts
and looked up by them, each at most two characters off its place. Words of up to five
characters have no parts worth looking up; two edits apart, such words become equal when up
to two characters are deleted from each. All lookups are equi-joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.plans.lookup import lookup_misses, word_table_status
from brook.session import stage
from brook.sources.tables import read_table

#: Most edits between a requested word and its suggestion.
EDITS = 2
#: Longest stored words that are looked up by deletions.
SHORT = 5


def compared(word: Column) -> Column:
    """A word as it is compared: lower case, without ASCII white space at the ends."""
    return F.lower(F.trim(word, F.lit(" \t\n\x0b\f\r")))


def _without_one(words: Column) -> Column:
    """All texts that deleting one character from one of ``words`` leaves."""
    shorter = lambda word: F.transform(
        F.filter(F.sequence(F.lit(1), F.length(word)), lambda i: F.length(word) > 0),
        lambda i: F.concat(F.substr(word, F.lit(1), i - 1), F.substr(word, i + 1)))
    return F.flatten(F.transform(words, shorter))


def _deletions(word: Column) -> Column:
    """``word`` and what deleting up to two characters leaves, but for the empty text."""
    once = _without_one(F.array(word))
    return F.filter(F.array_distinct(F.concat(F.array(word), once, _without_one(once))), lambda text: text != "")


def _keys(place: Column, text: Column) -> Column:
    return F.concat_ws("\0", place, text)


def _part(size: Column, k: int) -> tuple[Column, Column]:
    """Start, from 0, and length of the k-th of three parts of a word."""
    start, end = (F.floor(size * i / 3).cast("int") for i in (k, k + 1))
    return start, end - start


def stored_keys(word: Column) -> Column:
    """Lookup keys of a stored word: its deletions, or its three parts with size and number."""
    size = F.length(word)
    parts = [_keys(F.concat_ws(":", size, F.lit(k)), F.substr(word, start + 1, length))
             for k in range(3) for start, length in [_part(size, k)]]
    return F.when(size <= SHORT, F.transform(_deletions(word), lambda text: _keys(F.lit("d"), text))).otherwise(F.array(*parts))


def requested_keys(word: Column) -> Column:
    """Keys that meet those of every stored word within two edits."""
    size = F.length(word)
    pieces = []
    for change in range(-EDITS, EDITS + 1):
        stored = size + change
        for k in range(3):
            start, length = _part(stored, k)
            pieces += [
                F.when((stored > SHORT) & (start + shift >= 0) & (start + shift + length <= size), _keys(
                    F.concat_ws(":", stored, F.lit(k)), F.substr(word, start + shift + 1, length)))
                for shift in range(-EDITS, EDITS + 1)]
    short = F.when(size <= SHORT + EDITS, F.transform(_deletions(word), lambda text: _keys(F.lit("d"), text)))
    return F.array_distinct(F.array_compact(F.concat(F.array(*pieces), F.coalesce(short, F.array().cast("array<string>")))))


def suggestions(requests: DataFrame, table: DataFrame) -> DataFrame:
    """The closest stored Word for each requested ``value`` that no stored Word equals.

    Words are compared in lower case and without white space at the ends. A suggestion is at most
    two edits (characters inserted, deleted or replaced) away, and fewer than the value has
    characters. Ties go to the Word with the greater stored count, then to the smaller Word.
    Returns ``value``, ``requests``, ``suggestion`` and ``distance``, which are NULL without one.
    """
    misses = stage(lookup_misses(requests, table).withColumn("asked", compared(F.col("value"))), "suggestions")
    count = F.when(F.col("status") != "bad_count", F.expr("try_cast(Count AS BIGINT)"))
    counted = word_table_status(table).where("Word IS NOT NULL").groupBy("Word").agg(
        F.coalesce(F.max(count), F.lit(0)).alias("count"))
    # Of Words that compare alike only the first under the tie rule can be suggested.
    stored = counted.groupBy(compared(F.col("Word")).alias("stored")).agg(
        F.min(F.struct((-F.col("count")).alias("order"), "Word")).alias("best"))
    distance = F.levenshtein("asked", "stored", EDITS)
    found = (
        misses.select("asked").distinct().withColumn("key", F.explode(requested_keys(F.col("asked"))))
        .join(stored.withColumn("key", F.explode(stored_keys(F.col("stored")))), "key")
        .withColumn("distance", distance).where((F.col("distance") >= 0) & (F.col("distance") < F.length("asked")))
        .groupBy("asked").agg(F.min(F.struct("distance", "best")).alias("nearest"))
    )
    return misses.join(found, "asked", "left").select(
        "value", "requests", F.col("nearest.best.Word").alias("suggestion"), F.col("nearest.distance").alias("distance"))


def lookup_suggestions_query(spark: SparkSession, root: str) -> DataFrame:
    """Suggestions for the stored lookup requests."""
    return suggestions(read_table(spark, root, "lookup_requests"), read_table(spark, root, "word_table"))
