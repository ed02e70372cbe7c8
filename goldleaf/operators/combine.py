"""Combining several one-row aggregates into one row without joins.

Each part is a one-row, one-column DataFrame (a count, a sum, a checksum).  The parts are
unioned, each filling only its own column, and one final aggregate folds the union into a
single row.  The whole is one query: adaptive execution runs the parts' stages
concurrently, where separate scalar subqueries would run one after another, and no cross
join is needed to put the values side by side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def gather(parts: dict[str, DataFrame] | list[DataFrame]) -> DataFrame:
    """One row holding every part's values.

    ``parts`` is either a dict of one-row, one-column frames (the column takes the key's
    name) or a list of one-row frames whose column names are all distinct.
    """
    if isinstance(parts, dict):
        frames = [df.select(F.col(df.columns[0]).alias(name)) for name, df in parts.items()]
    else:
        frames = list(parts)
    fields = [f for df in frames for f in df.schema.fields]
    names = [f.name for f in fields]
    if len(set(names)) != len(names):
        raise ValueError(f"column names repeat across parts: {names}")
    branches = []
    for df in frames:
        own = set(df.columns)
        branches.append(df.select(*[
            (F.col(f.name) if f.name in own else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in fields
        ]))
    union = reduce(DataFrame.unionByName, branches)
    return union.agg(*[F.first(name, ignorenulls=True).alias(name) for name in names])


def value(df: DataFrame, column: F.Column, name: str = "value") -> DataFrame:
    """``df`` aggregated to the single value ``column`` (a one-row, one-column frame)."""
    return df.agg(column.alias(name))
