"""Keep the latest row per business key, and account for every row that was dropped.

``latest_per_key`` is ``row_number() = 1`` over a window partitioned by the key.
Spark plans that filter as a partial ``WindowGroupLimit`` before the shuffle and a final
one after it, so each map task forwards at most one row per key: a key holding a third
of all rows costs one row per map task in the exchange, not a third of the data.

Null keys are split off before the window (they would all hash to one partition) and
are reported by ``removed_rows`` as ``null_key``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goldleaf.functions.columns import all_equal_null_safe

_RANK = "__rank"


def newest_first(date_column: str, tie_breakers: Sequence[str]) -> list[Column]:
    """Latest ``date_column`` first (null dates last), then tie-breakers ascending, nulls last.

    Strings compare by code point, which is Spark's binary UTF-8 order.
    """
    return [F.col(date_column).desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in tie_breakers
    ]


def smallest_first(columns: Sequence[str]) -> list[Column]:
    """Ascending on each column in turn, nulls last."""
    return [F.col(c).asc_nulls_last() for c in columns]


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose business key is fully populated (pushed down to the Parquet scan)."""
    condition = F.lit(True)
    for k in keys:
        condition = condition & F.col(k).isNotNull()
    return df.where(condition)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per non-null key: the first row under ``order``.

    The result does not depend on input order or partitioning as long as ``order`` is a
    total order on the rows of a key (exact copies are interchangeable).
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return (
        drop_null_keys(df, keys)
        .withColumn(_RANK, F.row_number().over(window))
        .where(F.col(_RANK) == 1)
        .drop(_RANK)
    )


def removed_rows(
    raw: DataFrame,
    keys: Sequence[str],
    compare: Sequence[str],
    order: Sequence[Column],
    reason_column: str = "reason",
) -> DataFrame:
    """Every ``raw`` row that the latest-row-per-key dedup (``order``) does not keep, with
    why it was dropped.

    ``null_key``: the key is null.  ``exact_duplicate``: equal on ``compare`` (nulls
    equal) to the kept row of its key; one copy of the kept row is kept, so a kept row
    seen ``n`` times yields ``n - 1`` duplicates.  ``superseded``: any other row of the
    key.  Removed plus kept rows equal the raw row count.

    Each raw row carries the position it was read at (``monotonically_increasing_id``
    right at the scan: ``raw`` should be a scan of stored data, so that every branch
    reading it numbers the rows the same way).  The position is the dedup's last
    tie-breaker, so among exact copies the first one read is kept, and every other row of
    the key is reported where it was read: one window (limited per key before its
    shuffle) and one join with one row per key on its right side.
    """
    compare = list(compare)
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    numbered = raw.select(*compare).withColumn("__pos", F.monotonically_increasing_id())
    nulls = numbered.where(null_key).select(*compare, F.lit("null_key").alias(reason_column))

    kept = latest_per_key(numbered, keys, list(order) + [F.col("__pos").asc()])
    winners = kept.select(*[F.col(c).alias(f"__kept_{c}") for c in compare],
                          F.col("__pos").alias("__kept_pos"))
    on = [F.col(k) == F.col(f"__kept_{k}") for k in keys]
    same = all_equal_null_safe([F.col(c) for c in compare], [F.col(f"__kept_{c}") for c in compare])
    removed = (
        numbered.where(~null_key)
        .join(winners, on, "inner")
        .where(F.col("__pos") != F.col("__kept_pos"))
    )
    return nulls.unionByName(removed.select(
        *compare,
        F.when(same, F.lit("exact_duplicate")).otherwise(F.lit("superseded")).alias(reason_column),
    ))
