"""Exact nearest-rank quantiles per group without ordering whole groups in one task.

The q-quantile by nearest rank is the smallest value with at least ``q`` of the
group's values at or below it: the value of 1-based rank ``ceil(q * n)``.

Two levels keep every step bounded: values are first counted in fixed-width bins
(a partial aggregate), running bin counts locate the bin holding each target rank,
and only the rows of those few bins are ranked exactly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Guards ceil(q * n) against binary rounding: 0.99 * 100 is 99.00000000000001.
_EPSILON = 1e-9


def nearest_rank_quantiles(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    bin_width: float,
) -> DataFrame:
    """One row per group with a column per named quantile of ``value`` (NULLs ignored)."""
    group = list(group)
    values = df.select(*group, value).filter(F.col(value).isNotNull())
    values = values.withColumn("_bin", F.floor(F.col(value) / F.lit(bin_width)))
    sizes = values.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    targets = sizes.select(
        *group,
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("q"),
                     F.greatest(F.lit(1), F.ceil(F.lit(q) * F.col("_n") - _EPSILON))
                     .cast("long").alias("r"))
            for name, q in quantiles.items()
        ])).alias("_t"),
    ).select(*group, "_t.q", "_t.r")
    bins = values.groupBy(*group, "_bin").agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy(*group).orderBy("_bin").rowsBetween(
        Window.unboundedPreceding, 0)
    cumulative = bins.withColumn("_hi", F.sum("_c").over(running)).withColumn(
        "_lo", F.col("_hi") - F.col("_c"))
    located = targets.join(cumulative, group).filter(
        (F.col("r") > F.col("_lo")) & (F.col("r") <= F.col("_hi"))
    ).select(*group, "q", "_bin", (F.col("r") - F.col("_lo")).alias("_k"))
    inside = values.join(located.select(*group, "_bin").distinct(), group + ["_bin"], "left_semi")
    ranked = inside.withColumn(
        "_i", F.row_number().over(Window.partitionBy(*group, "_bin").orderBy(value)))
    picked = ranked.join(located, group + ["_bin"]).filter(F.col("_i") == F.col("_k"))
    return picked.groupBy(*group).pivot("q", list(quantiles)).agg(F.first(value))
