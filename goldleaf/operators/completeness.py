"""Completeness against a supplied list: which expected segments a gold table lacks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def expected_segments(categories: DataFrame, first: date, last: date) -> DataFrame:
    """The grid of expected segments: each distinct, non-null name in the only column of
    ``categories``, and each calendar month from ``first`` to ``last``, both included."""
    name = categories.columns[0]
    names = categories.where(F.col(name).isNotNull()).select(
        F.lit("category").alias("segment_type"), F.col(name).alias("segment")).distinct()
    starts = F.sequence(F.trunc(F.lit(first), "month"), F.trunc(F.lit(last), "month"),
                        F.expr("INTERVAL 1 MONTH"))
    spark = categories.sparkSession
    if (first.year, first.month) > (last.year, last.month):
        return names
    months = spark.range(1).select(F.explode(starts).alias("month")).select(
        F.lit("month").alias("segment_type"), F.date_format("month", "yyyy-MM").alias("segment"))
    return names.unionByName(months)


def month_of(year: Column, month: Column) -> Column:
    """A year and a month number as ``YYYY-MM``."""
    return F.format_string("%04d-%02d", year, month)


def missing_segments(expected: DataFrame,
                     tables: Sequence[tuple[str, str, DataFrame, Column]]) -> DataFrame:
    """One row per table and expected segment that it lacks.

    ``tables`` lists ``(table_name, segment_type, rows, segment)``.  All are compared at once:
    the expected segments are repeated per table from a literal array, and one anti-join takes
    away those present.  Segments compare exactly; null ones match nothing.
    """
    kinds = F.array(*[F.struct(F.lit(name).alias("table_name"), F.lit(kind).alias("kind"))
                      for name, kind, _, _ in tables])
    wanted = (expected.select("segment_type", "segment", F.inline(kinds))
              .where(F.col("kind") == F.col("segment_type"))
              .select("table_name", "segment_type", "segment"))
    present = reduce(DataFrame.unionByName, [
        rows.select(F.lit(name).alias("table_name"), F.lit(kind).alias("segment_type"),
                    segment.alias("segment")).distinct()
        for name, kind, rows, segment in tables])
    return wanted.join(present, ["table_name", "segment_type", "segment"], "left_anti")
