"""N-gram Jaccard join: near copies among all documents, by a grouped prefix join.

Two documents link when the Jaccard similarity of their word-shingle sets reaches a
threshold. The join is exact:

1. Documents with equal sets have equal prefixes and sizes; they collapse into one group,
   and one of them stands for it from then on.
2. Each set is put in a global order, rare shingles first. Linked sets share a shingle among
   their first ``n - ceil(t * n) + 1`` (the prefix), so only documents that meet in the list
   of a prefix shingle are compared.
3. In each list all members are verified against one pivot, the member in which the fewest
   shingles precede the common one. That takes a number of pairs linear in the list and
   joins most near copies. (A pair that the bounds of step 4 reject here, because the two
   meet at an earlier shingle too, is taken up there again.)
4. Members of a list that already hang together form one group. Pairs of groups pass size
   and position bounds before they are expanded into member pairs, which are verified in
   turn. No pair that could link two groups is left out.

Verification first compares a bitmap of each set, which bounds what two sets can share, and
then the full sets, rebuilt from the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.llm.components import connected_components
from brook.llm.kernels import lower_ascii, mix, shingle_sets, text_slices
from brook.session import discard, small_batches, small_side, stage

#: Shingles of all sets that are counted at once, and the sets among them that a shingle must
#: be in to be reported.
COUNTED = 1 << 20
OFTEN = 2
#: Bytes of text whose sets are built at once.
SLICE = 1 << 18
#: Of the reported shingles, those that make up at least this fraction of all shingles are
#: kept if there are too many. So at most 2**22 are, and their broadcast stays under 50 MB.
COMMON = 2.0 ** -22
#: Members that one task compares with a pivot.
PIVOT_ROWS = 250


def _common_shingles(docs: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Common shingles, sorted, with their counts; they only set the order of prefixes.

    Tasks count the shingles of a few thousand documents at a time and report those in several
    of them, so a shingle common enough to matter is reported wherever it gathers.
    """
    columns = ["shingle", "seen", "total"]

    def often(sets: list[np.ndarray]) -> pa.RecordBatch:
        shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
        many = counts >= OFTEN
        return pa.RecordBatch.from_arrays([
            pa.array(np.append(shingles[many].view(np.int64), 0)), pa.array(np.append(counts[many], 0)),
            pa.array(np.append(np.zeros(many.sum(), np.int64), counts.sum()))], columns)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = lower_ascii()
        sets, held = [], 0
        for batch in batches:
            for part in text_slices(batch.column(0), SLICE):
                found = list(shingle_sets(part, words, values))
                sets += found
                held += sum(map(len, found))
                if held >= COUNTED:
                    yield often(sets)
                    sets, held = [], 0
        if held:
            yield often(sets)

    counts = stage(
        docs.select("text").mapInArrow(count, "shingle long, seen long, total long")
        .groupBy("shingle").agg(F.sum("seen").alias("seen"), F.sum("total").alias("total")),
        "common-shingles",
    )
    total = counts.agg(F.sum("total")).first()[0] or 0
    reported = counts.where("seen > 0").select("shingle", "seen")
    if reported.count() * COMMON > 1:
        reported = reported.where(F.col("seen") >= total * COMMON)
    # As columns: row objects would take many times their room in the driver.
    rows = reported.toArrow()
    discard(counts)
    shingles = rows["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], np.minimum(rows["seen"].to_numpy(), 2**31 - 1)[order].astype(np.int32)


def _parity_bits(hashes: np.ndarray) -> bytes:
    """A bit for each of 2 to 4 times as many slots as hashes: whether an odd number fall in it."""
    slots = 1 << max(6, (2 * len(hashes) - 1).bit_length())
    counts = np.bincount((hashes & np.uint64(slots - 1)).astype(np.int64), minlength=slots)
    return np.packbits((counts & 1).astype(bool), bitorder="little").tobytes()


def _most_common(x: bytes, n: int, y: bytes, m: int) -> int:
    """Bound on the common elements of sets of n and m, from their parity bits.

    Every differing bit takes an element that only one of the sets has. Bits of the larger
    set are folded until both use the same slots.
    """
    if len(x) < len(y):
        x, y = y, x
    wide, slots = int.from_bytes(x, "little"), 8 * len(x)
    while slots > 8 * len(y):
        slots //= 2
        wide = (wide >> slots) ^ (wide & ((1 << slots) - 1))
    return (n + m - (wide ^ int.from_bytes(y, "little")).bit_count()) // 2


def _near(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose parity bits leave room for a link; no linked pair is lost."""
    side = lambda name: sets.select(
        F.col("doc_id").alias(name), F.col("n").alias(f"n_{name}"), F.col("bits").alias(f"bits_{name}"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(k).to_pylist() for k in ("n_a", "bits_a", "n_b", "bits_b")))
            room = [100 * c >= percent * (n + m - c) for n, x, m, y in rows for c in [_most_common(x, n, y, m)]]
            yield batch.select(["b", "a"]).filter(pa.array(room, pa.bool_()))

    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(keep, "b long, a long").select("a", "b").distinct()


def _prefixes(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document its set's size, a 128-bit key of the set, its parity bits and its prefix."""
    common = docs.sparkSession.sparkContext.broadcast(_common_shingles(docs, words))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = lower_ascii()
        shingles, seen = common.value
        for batch in batches:
            sizes, keys, bits, prefixes = [], [], [], []
            for part in text_slices(batch.column(1), SLICE):
                for found in shingle_sets(part, words, values):
                    n = len(found)
                    take = n - -(-percent * n // 100) + 1 if n else 0
                    spread = mix(found)
                    keys.append((int(spread.sum(dtype=np.uint64)), int(np.bitwise_xor.reduce(mix(spread)))))
                    bits.append(_parity_bits(spread))
                    if n and len(shingles):
                        at = np.minimum(np.searchsorted(shingles, found), len(shingles) - 1)
                        often = np.where(shingles[at] == found, seen[at], 0)
                        found = found[np.argsort(often, kind="stable")]
                    sizes.append(n)
                    # A copy, as a view would hold the whole set in memory.
                    prefixes.append(found[:take].view(np.int64).copy())
            ends = np.cumsum([0, *map(len, prefixes)])
            yield pa.record_batch({
                "doc_id": batch.column(0),
                "n": pa.array(sizes, pa.int64()),
                "k1": pa.array(np.array([k for k, _ in keys], np.uint64).view(np.int64)),
                "k2": pa.array(np.array([k for _, k in keys], np.uint64).view(np.int64)),
                "bits": pa.array(bits, pa.binary()),
                "prefix": pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), pa.array(np.concatenate(prefixes or [np.zeros(0, np.int64)]))),
            })

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        describe, "doc_id long, n long, k1 long, k2 long, bits binary, prefix array<long>")


def _verified(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the threshold.

    The texts of all partners of a document stream past its own set, ``PIVOT_ROWS`` or so in
    one run, so that memory holds two sets at a time however many partners there are.
    """
    busy = pairs.groupBy("a").count().where(F.col("count") > PIVOT_ROWS)
    runs = F.coalesce(F.ceil(F.col("count") / PIVOT_ROWS), F.lit(1))
    pairs = pairs.join(stage(busy, "ngram-join"), "a", "left").select(
        "a", "b", F.pmod(F.xxhash64("b"), runs).alias("run"))
    needed = stage(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "ngram-join")
    texts = stage(docs.select("doc_id", "text").join(small_side(needed), "doc_id", "left_semi"), "ngram-join")
    heads = pairs.select("a", "run").distinct().join(texts, F.col("a") == F.col("doc_id"))
    partners = pairs.join(texts, F.col("b") == F.col("doc_id"))
    rows = heads.select("a", "run", F.lit(None).cast("long").alias("b"), "text").union(
        partners.select("a", "run", "b", "text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, key, own = lower_ascii(), None, []
        for batch in batches:
            left, run, right = (batch.column(k).to_pylist() for k in range(3))
            found, row = [], 0
            for part in text_slices(batch.column(3), SLICE):
                for other in shingle_sets(part, words, values):
                    if right[row] is None:
                        if key != (left[row], run[row]):
                            key, own = (left[row], run[row]), []
                        own.append(other)
                    elif any(_alike(mine, other, percent) for mine in own):
                        found.append(row)
                    row += 1
            yield pa.record_batch({
                "a": pa.array([left[k] for k in found], pa.int64()),
                "b": pa.array([right[k] for k in found], pa.int64()),
            })

    links = stage(
        rows.repartition("a", "run").sortWithinPartitions("a", "run", F.col("b").asc_nulls_first())
        .mapInArrow(compare, "a long, b long"), "ngram-join")
    discard(needed, texts)
    return links


def _alike(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(x, y, assume_unique=True))
    return both > 0 and 100 * both >= percent * (len(x) + len(y) - both)


def _possible(n: Column, i: Column, m: Column, j: Column, percent: int) -> Column:
    """Whether sets of n and m shingles can link if their first common one has i and j before it.

    None of those i and j are in the other set, so the common part is at most
    ``min(n - i, m - j)`` and the union at least ``max(n + j, m + i)``.
    """
    return F.least(n - i, m - j) * 100 >= F.greatest(n + j, m + i) * percent


def _cross_pairs(postings: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs of list members from different components that the bounds do not rule out.

    Members of one component form a group. Groups are held against each other with the
    loosest bounds of their members, then the remaining pairs of groups are expanded.
    """
    members = stage(
        postings.join(components, F.col("doc_id") == F.col("node"), "left")
        .select("token", "pos", "doc_id", "n", F.coalesce("component", "doc_id").alias("group")),
        "ngram-join",
    )
    mixed = members.groupBy("token").agg(F.min("group").alias("lo"), F.max("group").alias("hi")).where("lo < hi")
    groups = stage(
        members.groupBy("token", "group")
        .agg(F.max(F.col("n") - F.col("pos")).alias("rest"), F.min("n").alias("n"), F.min("pos").alias("pos"))
        .join(mixed, "token", "left_semi"),
        "ngram-join",
    )
    x, y = groups.alias("x"), groups.alias("y")
    least_union = F.greatest(F.col("x.n") + F.col("y.pos"), F.col("y.n") + F.col("x.pos"))
    near = stage(
        x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("x.group") < F.col("y.group"))
               & (F.least("x.rest", "y.rest") * 100 >= least_union * percent))
        .select(F.col("x.token").alias("token"), F.col("x.group").alias("gx"), F.col("y.group").alias("gy"),
                F.col("y.rest").alias("rest"), F.col("y.n").alias("n"), F.col("y.pos").alias("pos")),
        "ngram-join",
    )
    x, y = members.alias("x"), members.alias("y")
    return (
        near.join(x, (near.token == F.col("x.token")) & (near.gx == F.col("x.group"))
                  & (F.least(F.col("x.n") - F.col("x.pos"), near.rest) * 100
                     >= F.greatest(F.col("x.n") + near.pos, near.n + F.col("x.pos")) * percent))
        .join(y, (near.token == F.col("y.token")) & (near.gy == F.col("y.group"))
              & _possible(F.col("x.n"), F.col("x.pos"), F.col("y.n"), F.col("y.pos"), percent))
        .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
        .where("a < b").distinct()
    )


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that link, directly or through others.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored. A document's
    set holds its distinct shingles of ``words`` words, with A-Z lower-cased; a document of
    fewer words has its whole word sequence as one shingle. Two documents link when the
    Jaccard similarity of their sets is at least ``percent`` hundredths.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (long, the set's size) and
    ``component_id`` (long, the smallest doc_id reachable by links, itself included).
    A text that is null or has no words has no shingles and links with nothing. Rows without
    a doc_id keep a null component and link with nothing. Rows that share a doc_id count as
    one document with several texts.
    """
    small_batches(docs.sparkSession)
    sets = stage(_prefixes(docs, words, percent), "ngram-join")
    filled = sets.where("n > 0 and doc_id is not null")
    classes = stage(filled.groupBy("k1", "k2").agg(F.min("doc_id").alias("first")), "ngram-join")
    first = filled.join(classes.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi")
    postings = first.select("doc_id", "n", F.posexplode("prefix").alias("pos", "token"))
    shared = stage(postings.groupBy("token").count().where("count > 1").select("token"), "ngram-join")
    postings = stage(postings.join(small_side(shared), "token", "left_semi"), "ngram-join")
    heads = stage(postings.groupBy("token").agg(F.min(F.struct("pos", "n", "doc_id")).alias("pivot")), "ngram-join")
    stars = (
        postings.join(heads, "token").where(F.col("doc_id") != F.col("pivot.doc_id"))
        .where(_possible(F.col("n"), F.col("pos"), F.col("pivot.n"), F.col("pivot.pos"), percent))
        .select(F.col("pivot.doc_id").alias("a"), F.col("doc_id").alias("b")).distinct()
    )
    stars = stage(stars, "ngram-join")
    links = _verified(stage(_near(stars, first, percent), "ngram-join"), docs, words, percent)
    joined = connected_components(links)
    cross = _cross_pairs(postings, joined, percent)
    tested = stars.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    cross = stage(_near(cross.join(tested, ["a", "b"], "left_anti"), first, percent), "ngram-join")
    more = _verified(cross, docs, words, percent)
    same_id = filled.join(classes, ["k1", "k2"]).select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    components = connected_components(more.union(joined.select("component", "node")).union(same_id))
    return sets.join(components, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def near_copies_query(spark: SparkSession, root: str) -> DataFrame:
    """Components of the stored documents at four words and a similarity of 0.85."""
    return near_copies(spark.read.parquet(f"{root}/documents.parquet"), words=4, percent=85)
