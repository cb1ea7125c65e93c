"""Joins on keys that a few values may dominate.

Adaptive execution splits a hot key only where both sides are shuffled for the join. It does
not where one side is already grouped by the key, nor in streams.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spread_join(rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner",
                parts: int = 8, deal: Column | None = None) -> DataFrame:
    """Join ``rows`` with ``table`` so that the rows of one key are dealt over ``parts`` tasks.

    ``table`` holds few rows per key and is repeated ``parts`` times. A row's part comes from
    the hash of all its columns, so a recomputed row lands where it did before. Equal rows stay
    together then; ``deal``, a number for each row, replaces the hash where many are equal. ``how``
    is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*rows.columns) if deal is None else deal, F.lit(parts)).cast("int"))
    copies = table.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return dealt.join(copies, [*keys, "_part"], how).drop("_part")
