"""Counting, ordering and top-k operators.

Every count here is a two-phase hash aggregate (partial counts per task, then a
shuffle of one row per key and task), so a hot key costs one row per task in the
shuffle rather than one row per occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by_key(df: DataFrame, keys: str | Sequence[str], name: str = "Count") -> DataFrame:
    """Occurrences per key, as a 64-bit count named ``name``."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sort_by_count(counts: DataFrame, key: str = "Word", count: str = "Count") -> DataFrame:
    """Global order by count descending, ties broken by key ascending."""
    return counts.orderBy(F.col(count).desc(), F.col(key).asc())


def top_rows(counts: DataFrame, n: int, key: str = "Word", count: str = "Count") -> DataFrame:
    """The first ``n`` rows of :func:`sort_by_count` with their 1-based rank.

    Spark plans ``orderBy(...).limit(n)`` as a per-task top-n followed by a merge of at
    most ``n`` rows per task, so no full sort happens.
    """
    head = sort_by_count(counts, key, count).limit(n)
    order = Window.orderBy(F.col(count).desc(), F.col(key).asc())
    return head.select(F.row_number().over(order).cast("int").alias("rank"), key, count)


def sum_or_zero(df: DataFrame, col: str, alias: str) -> DataFrame:
    """Global sum of ``col`` as one row; 0 rather than NULL when there are no rows."""
    return df.agg(F.coalesce(F.sum(col), F.lit(0)).cast("long").alias(alias))


def label_total(total: DataFrame, value: str, label: str = "Suma Total") -> DataFrame:
    """Present a one-row total as ``Concepto`` (the label) and ``Valor``."""
    return total.select(F.lit(label).alias("Concepto"), F.col(value).alias("Valor"))


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_name: str = "rank",
    salt_by: Sequence[str] | None = None,
    salt_buckets: int = 16,
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, ranked 1..k.

    Exact and skew-safe: the rows of each group are first spread over
    ``salt_buckets`` sub-groups by a hash of ``salt_by`` and cut to ``k`` rows each,
    so a hot group is ranked by many tasks; the final rank then sees at most
    ``salt_buckets * k`` rows per group. ``order`` must be a total order within a
    group for the ranks to be deterministic.
    """
    group = list(group)
    salt_cols = list(salt_by) if salt_by else [c for c in df.columns if c not in group]
    salt = F.pmod(F.xxhash64(*salt_cols), F.lit(salt_buckets))
    first = Window.partitionBy(*group, "_salt").orderBy(*order)
    candidates = (
        df.withColumn("_salt", salt)
        .withColumn("_r", F.row_number().over(first))
        .filter(F.col("_r") <= k)
        .drop("_r", "_salt")
    )
    final = Window.partitionBy(*group).orderBy(*order)
    return (
        candidates.withColumn(rank_name, F.row_number().over(final).cast("int"))
        .filter(F.col(rank_name) <= k)
    )
