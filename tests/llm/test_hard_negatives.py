"""Hard negatives against a plain search with Python integers."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from brook.llm import hard_negatives


def plain(rows, step):
    """All scores of all anchors, sorted."""
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, v, label in rows:
        if anchor % step:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, w, other in rows)
        positives = [(i, -s) for s, i, other in scored if other == label and i != anchor][:5]
        for positive, score in positives:
            near = [(i, -s) for s, i, other in scored if other != label and 30 * score <= -100 * s <= 90 * score]
            found += [(anchor, positive, k, i, score, s) for k, (i, s) in enumerate(near[:10], 1)]
    return sorted(found)


def test_mining_equals_a_plain_search(spark):
    rand = random.Random(3)
    centres = [[rand.gauss(0, 0.2) for _ in range(12)] for _ in range(3)]
    rows = [(i, [c + rand.gauss(0.05, 0.1) for c in centres[i % 3]], rand.randrange(4)) for i in range(700)]
    rows += [(700 + i, rows[i][1], rows[i][2]) for i in range(40)]  # ties
    rows += [(800, None, 1), (801, [0.1] * 11 + [None], 1), (802, [float("nan")] * 12, 1), (803, [0.2] * 12, None),
             (804, [float("inf")] * 12, 1), (805, [0.0] * 12, 2), (820, [0.1] * 12, 77), (900, [3000.5] * 12, 2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("score", F.lit("x"))
    got = hard_negatives.mine(table, F.col("vec_id") % 20 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == plain(rows, 20)


def test_scores_are_exact():
    rand = np.random.default_rng(1)
    x, y = rand.integers(-2**20, 2**20, (40, 300)), rand.integers(-2**20, 2**20, (50, 300))
    primes = hard_negatives.primes_for(300, 300 * 2.0**40)
    left, right = (hard_negatives.remainders(m.astype(float), primes) for m in (x, y))
    assert (hard_negatives.scores(left, right, primes) == x @ y.T).all()


def test_no_rows_give_no_negatives(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.mine(table, F.col("vec_id") % 20 == 0).collect() == []
