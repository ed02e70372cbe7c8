"""Approximate aggregates with bounded error, for data too large to count exactly.

All are mergeable sketches evaluated as ordinary aggregate functions, so they combine
partially on the map side and shuffle one small sketch per group and map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# HyperLogLog with 2^14 registers: relative standard error about 0.8%.
HLL_LG_K = 14


def approx_distinct(df: DataFrame, group: str | F.Column, value: str, alias: str) -> DataFrame:
    """Estimated distinct non-null ``value`` per group, from HyperLogLog sketches.

    Small groups are counted exactly by the sketch's list and set modes; large ones carry
    about 0.8% standard error.  The sketches themselves are mergeable, so per-day
    sketches can be rolled up to months without rescanning.
    """
    return df.groupBy(group).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), HLL_LG_K)), F.lit(0))
        .cast("bigint").alias(alias)
    )


def approx_percentiles(df: DataFrame, group: str, value: str, quantiles: dict[str, float],
                       accuracy: int = 10000) -> DataFrame:
    """Per group, values at the given quantiles (each an actual value of the group) with
    rank error at most n / ``accuracy``; groups without values are absent."""
    qs = list(quantiles.values())
    est = df.where(F.col(value).isNotNull()).groupBy(group).agg(
        F.percentile_approx(value, qs, accuracy).alias("__q")
    )
    return est.select(group, *[F.col("__q").getItem(i).alias(name)
                               for i, name in enumerate(quantiles)])


def top_frequent(df: DataFrame, value: str, k: int, count_alias: str) -> DataFrame:
    """The ``k`` most frequent values with their counts, ranked 1..k (ties by value).

    One pass: counts combine map-side per task, so the shuffle carries at most one row
    per distinct value and task; the top ``k`` is then a ``TakeOrderedAndProject``.
    The counts are exact, which meets any approximate-count error bound.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).cast("bigint").alias(count_alias))
    order = [F.col(count_alias).desc(), F.col(value).asc_nulls_last()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), value, count_alias)
