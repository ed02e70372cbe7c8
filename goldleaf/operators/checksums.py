"""Checksums that add up, for comparing layers without putting their rows side by side.

A table's content is the sum of its rows' hashes, so the contents of two tables add up to the
content of both together.  Silver and its removals can then be compared with bronze by three
independent passes, each one map-side aggregate, with no union, sort or join of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldleaf.functions.columns import row_digest

EXPECTED, ACTUAL = "expected", "actual"


def content(rows: DataFrame, columns: Sequence[str], layer: str, table: str, side: str) -> DataFrame:
    """One row: the row count and summed row hashes of one part of a comparison's side."""
    types = {f.name: f.dataType for f in rows.schema.fields}
    digest = row_digest([(F.col(c), types[c]) for c in columns])
    # Selected before it is summed: inside the sum, Spark would compute it more than once a row.
    return rows.select(digest.alias("digest")).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("digest"), F.lit(0)).cast("decimal(38,0)").alias("total")).select(
        F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), F.lit(side).alias("side"),
        "n", "total")


def compare_contents(parts: Sequence[DataFrame]) -> DataFrame:
    """Per compared table the row counts and checksums of both sides, each added up from its
    parts, and whether the checksums agree."""
    def side(name: str, column: str):
        return F.coalesce(F.sum(F.when(F.col("side") == name, F.col(column))), F.lit(0))

    summed = reduce(DataFrame.unionByName, parts).groupBy("layer", "table_name").agg(*[
        side(name, column).alias(f"{name}_{column}") for name in (EXPECTED, ACTUAL)
        for column in ("n", "total")])
    checksum = {name: F.concat_ws(":", F.col(f"{name}_n").cast("string"), F.col(f"{name}_total").cast("string"))
                for name in (EXPECTED, ACTUAL)}
    return summed.select(
        "layer", "table_name",
        F.col("expected_n").cast("bigint").alias("expected_rows"),
        F.col("actual_n").cast("bigint").alias("actual_rows"),
        checksum[EXPECTED].alias("expected_checksum"),
        checksum[ACTUAL].alias("actual_checksum"),
        (checksum[EXPECTED] == checksum[ACTUAL]).alias("passed"))
