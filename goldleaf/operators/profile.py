"""Source profiling: row counts, nulls per column and repeated keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldleaf.operators.checks import union_results
from goldleaf.operators.combine import gather


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Each non-null key value occurring in two or more rows, with its row count.

    A ``groupBy`` with map-side combining: a key holding a third of the rows is summed
    per map task before the shuffle.
    """
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("key_value"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def profile_table(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """One row per column: the table's rows, the column's nulls, the table's repeated keys.

    All counts come from one aggregate over the table (no shuffle) plus one grouping on
    the key that reads only the key column and shuffles only (key, count) pairs.  With
    columnar files this is cheaper than a single grouping that would carry every
    column's null count through the shuffle.
    """
    per_column = df.agg(
        F.array(*[
            F.struct(F.lit(c).alias("column_name"),
                     F.count_if(F.col(c).isNull()).cast("bigint").alias("null_count"))
            for c in df.columns
        ]).alias("cols"),
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
    )
    repeated = duplicate_keys(df, key).agg(F.count(F.lit(1)).cast("bigint").alias("repeated_keys"))
    return gather([per_column, repeated]).select(
        F.lit(table_name).alias("table_name"), "row_count", "repeated_keys", F.inline("cols")
    ).select("table_name", "column_name", "row_count", "null_count", "repeated_keys")


def source_profile(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """``profile_table`` over several extracts: name -> (DataFrame, key column)."""
    return union_results([profile_table(df, name, key) for name, (df, key) in tables.items()])


def duplicate_keys_of(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """``duplicate_keys`` over several extracts, labelled with the table name."""
    return union_results([
        duplicate_keys(df, key).select(F.lit(name).alias("table_name"), "key_value", "occurrences")
        for name, (df, key) in tables.items()
    ])


def layer_counts(tables: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Row count of each (layer, table), one aggregate per table, unioned."""
    return union_results([
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count")
        for (layer, name), df in tables.items()
    ])
