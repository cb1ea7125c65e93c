"""Hard negatives for contrastive training: rows of other labels that score close to an anchor's positives.

Scores are exact integer inner products, yet the work runs as float32 matrix products. Vectors
are taken modulo several small primes, so small that float32 adds their products without
rounding. The signed score follows from its remainders by the Chinese remainder theorem.

Anchors are compared with all rows in blocks: one task takes a group of anchors and lets a
part of the rows stream past, keeping only the best few of each score window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brook.session import stage

#: Anchors that one task holds, about, and rows that stream past them, at most.
GROUP_ANCHORS = 4096
PART_ROWS = 1 << 20
#: Anchors and rows multiplied at once.
TILE = (256, 2048)
#: Scores stay below this bound, so that a hundredfold score fits into 64 bits.
LARGEST_SCORE = 1 << 50


def primes_for(size: int, largest: float) -> list[int]:
    """Primes whose remainders give every score of vectors of ``size`` components back, up to ``largest`` either way.

    Remainders lie between -p/2 and p/2, and ``size`` products of them must stay below 2**24.
    """
    p = min(2 * math.isqrt((1 << 24) // max(size, 1)) + 1, 4093)
    found, product = [], 1
    while product <= 2 * largest + 1:
        if p < 3:
            raise ValueError("vectors are too long for exact scores")
        if all(p % k for k in range(2, math.isqrt(p) + 1)):
            found.append(p)
            product *= p
        p -= 1
    return found


def remainders(vectors: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """Components modulo each prime, between -p/2 and p/2, as float32."""
    parts = (np.fmod(vectors, p) for p in primes)
    return [(r - p * np.rint(r / p)).astype(np.float32) for r, p in zip(parts, primes)]


def scores(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Exact inner products of all rows of both sides, from their remainders."""
    total, product = np.zeros((len(left[0]), len(right[0])), np.int64), 1
    for x, y, p in zip(left, right, primes):
        # The multiple of the primes before that turns the total's remainder into this prime's.
        missing = ((x @ y.T).astype(np.int64) - total) % p * pow(product, -1, p) % p
        total += product * missing
        product *= p
    return np.where(total > product // 2, total - product, total)


class Best:
    """The best rows of each score window of some anchors."""

    def __init__(self, low: np.ndarray, high: np.ndarray, most: int):
        self.low, self.high, self.most = low.copy(), high, most
        self.rows = np.zeros((3, 0), np.int64)

    def add(self, score: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        """Take in the allowed rows of a tile; a full window's lower bound rises to its last score."""
        windows, found = self.low.shape[1], [self.rows]
        for k in range(windows):
            anchor, row = np.nonzero(allowed & (score >= self.low[:, k, None]) & (score <= self.high[:, k, None]))
            found.append(np.stack([anchor * windows + k, -score[anchor, row], ids[row]]))
        rows = np.concatenate(found, 1)
        rows = rows[:, np.lexsort(rows[::-1])]
        starts = np.flatnonzero(np.diff(rows[0], prepend=-1))
        rank = np.arange(rows.shape[1]) - np.repeat(starts, np.diff(np.append(starts, rows.shape[1])))
        last = rows[:, rank == self.most - 1]
        self.low.reshape(-1)[last[0]] = -last[1]
        self.rows = rows[:, rank < self.most]


def _best_in_windows(rows: DataFrame, anchors: DataFrame, primes: list[int], same_label: bool, most: int) -> DataFrame:
    """For each anchor and score window its best rows, the greatest scores first, then the smallest ids.

    Rows have ``vec_id``, ``label`` and ``v``; anchors also have ``names``, ``low`` and ``high``, with
    one entry for each window. Returns ``anchor_id``, ``name``, ``rank``, ``vec_id`` and ``score``.
    """
    n_anchors, n_rows = anchors.count(), rows.count()
    groups = max(-(-n_anchors // GROUP_ANCHORS), 1)
    # Few anchors still keep all cores busy: the rows are cut into more parts then.
    parts = max(-(-n_rows // PART_ROWS), -(-2 * rows.sparkSession.sparkContext.defaultParallelism // groups))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = anchors.select(every(parts).alias("part"), deal(groups).alias("group"), F.lit(0).alias("turn"), "*")
    nothing = F.lit(None).cast("array<long>")
    passing = rows.select(deal(parts).alias("part"), every(groups).alias("group"), F.lit(1).alias("turn"), "vec_id",
                          "label", "v", nothing.alias("names"), nothing.alias("low"), nothing.alias("high"))

    def result(state: list) -> pa.RecordBatch:
        found = [np.zeros((4, 0), np.int64)]
        for ids, _, names, _, best in state:
            anchor, window = np.divmod(best.rows[0], names.shape[1])
            found.append(np.stack([ids[anchor], names[anchor, window], best.rows[2], -best.rows[1]]))
        return pa.RecordBatch.from_arrays([*map(pa.array, np.concatenate(found, 1))], ["anchor_id", "name", "vec_id", "score"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, state = None, []
        for batch in batches:
            place = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in range(3)])
            cuts = np.flatnonzero(np.any(np.diff(place, axis=1), 0)) + 1
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                here, piece = tuple(place[:2, start]), batch.slice(start, end - start)
                if here != cell:
                    if state:
                        yield result(state)
                    cell, state = here, []
                ids, labels = (piece.column(k).to_numpy() for k in (3, 4))
                matrix = piece.column(5).flatten().to_numpy().reshape(len(ids), -1)
                wide = lambda k: piece.column(k).flatten().to_numpy().reshape(len(ids), -1)
                if place[2, start] == 0:
                    for i in range(0, len(ids), TILE[0]):
                        tile = slice(i, i + TILE[0])
                        state.append((ids[tile], labels[tile], wide(6)[tile], remainders(matrix[tile], primes),
                                      Best(wide(7)[tile], wide(8)[tile], most)))
                    continue
                for i in range(0, len(ids), TILE[1]):
                    tile = slice(i, i + TILE[1])
                    right = remainders(matrix[tile], primes)
                    for own, label, _, left, best in state:
                        allowed = (label[:, None] == labels[tile]) == same_label
                        if same_label:
                            allowed &= own[:, None] != ids[tile]
                        best.add(scores(left, right, primes), allowed, ids[tile])
        if state:
            yield result(state)

    found = (held.unionByName(passing).repartition("part", "group").sortWithinPartitions("part", "group", "turn")
             .mapInArrow(compare, "anchor_id long, name long, vec_id long, score long"))
    order = Window.partitionBy("anchor_id", "name").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
         least: int = 30, greatest: int = 90, scale: int = 256) -> DataFrame:
    """Mine hard negatives for the anchors among ``vectors``.

    ``vectors`` has ``vec_id``, ``embedding`` (array of numbers) and ``label`` (integer); other columns
    are ignored. A component x counts as ``floor(scale * x)``, and a row's score with an anchor is the
    integer inner product. An anchor's positives are the ``positives`` best other rows of its label.
    For each of them the ``negatives`` best rows of other labels are returned whose score is between
    ``least`` and ``greatest`` hundredths of the positive's: ``anchor_id``, ``positive_id``, ``rank``
    (int, from 1), ``negative_id``, ``positive_score`` and ``negative_score``. Higher scores come first,
    ties go to the smaller vec_id.

    A row takes no part if its id, label or vector is null or any component is null or not finite. Shorter
    vectors count as filled up with zeros. Repeated rows are rows of their own; as anchors they count once.
    Raises a ValueError if vectors are so large that a score could reach 2**50.
    """
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = vectors.withColumns({"_v": F.col("embedding").cast("array<double>"), "_anchor": is_anchor}).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("_v").isNotNull() & ~F.exists("_v", odd))
    usable = usable.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                           F.transform("_v", lambda x: F.rint(F.floor(x * scale))).alias("v"), "_anchor")
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    size, largest = usable.agg(F.max(F.size("v")), F.max(square)).first()
    if (largest or 0) >= LARGEST_SCORE:
        raise ValueError("scores of these vectors do not fit into 64 bits")
    primes = primes_for(size or 0, largest or 0)
    filled = F.concat("v", F.array_repeat(F.lit(0.0), F.lit(max(size or 0, 1)) - F.size("v")))
    usable = usable.withColumn("v", filled)
    anchors = stage(usable.where("_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("row"))
                    .select("vec_id", "row.label", "row.v"), "hard-negatives")
    rows = usable.select("vec_id", "label", "v")

    whole = [F.array(F.lit(value).cast("long")).alias(name)
             for name, value in (("names", 0), ("low", -LARGEST_SCORE), ("high", LARGEST_SCORE))]
    near = stage(_best_in_windows(rows, anchors.select("*", *whole), primes, True, positives)
                 .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), "rank"),
                 "hard-negatives")
    # Windows without a positive are empty: their lower bound is above the upper one.
    spare = F.array_repeat(F.struct(F.lit(0).alias("rank"), F.lit(0).cast("long").alias("positive_score")), positives)
    windows = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "positive_score"))).alias("w"))
    windows = windows.withColumn("w", F.slice(F.concat("w", spare), 1, positives))
    share = lambda w, hundredths: w["positive_score"] * hundredths
    second = anchors.join(windows, F.col("vec_id") == F.col("anchor_id")).select(
        "vec_id", "label", "v", F.transform("w", lambda w: w["rank"].cast("long")).alias("names"),
        F.transform("w", lambda w: F.when(w["rank"] > 0, F.ceil(share(w, least).cast("decimal(38,0)") / 100))
                    .otherwise(1).cast("long")).alias("low"),
        F.transform("w", lambda w: F.when(w["rank"] > 0, F.floor(share(w, greatest).cast("decimal(38,0)") / 100))
                    .otherwise(0).cast("long")).alias("high"))
    found = _best_in_windows(rows, stage(second, "hard-negatives"), primes, False, negatives)
    positive = near.select("anchor_id", F.col("rank").cast("long").alias("name"), "positive_id", "positive_score")
    return found.join(positive, ["anchor_id", "name"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def hard_negatives_query(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth stored vector; every seventh vector has the next label instead of its own."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine(vectors.withColumn("label", moved), F.col("vec_id") % 100 == 0)
