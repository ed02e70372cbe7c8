"""The versions an entity's rows went through, each with the time span in which it held."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goldleaf.operators.dedup import drop_null_keys


def one_row_per_version(df: DataFrame, key: str, since: str, order: Sequence[Column]) -> DataFrame:
    """The first row under ``order`` of each non-null ``key`` and ``since`` (nulls equal).

    Map tasks forward one row per version, so repeated loads of an extract cost no shuffle.
    """
    window = Window.partitionBy(key, since).orderBy(*order)
    ranked = drop_null_keys(df, [key]).withColumn("__rank", F.row_number().over(window))
    return ranked.where(F.col("__rank") == 1).drop("__rank")


def version_spans(versions: DataFrame, key: str, since: str, details: Sequence[str]) -> DataFrame:
    """Each version of a ``key`` with ``valid_from``, ``valid_to`` and ``is_current``.

    ``versions`` holds one row per ``key`` and ``since``; an unknown start comes first.
    Successive rows that agree in all ``details`` (nulls equal) are one version.  A version
    ends where the next begins, so spans leave no gap and don't overlap.
    """
    history = Window.partitionBy(key).orderBy(F.col(since).asc_nulls_first())
    state = F.struct(*details)
    changed = versions.withColumn("__same", state.eqNullSafe(F.lag(state).over(history))).where(~F.col("__same"))
    following = F.lead(since).over(history)
    return changed.select(
        key, *details, F.col(since).alias("valid_from"), following.alias("valid_to"),
        following.isNull().alias("is_current"),
    )
