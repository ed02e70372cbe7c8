"""Bronze loads and silver cleansing for the flat sales model and the four entities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldleaf.operators.dedup import latest_per_key, newest_first, smallest_first
from goldleaf.operators.mapping import EntityMapping, apply_mapping, target_name

SALES_COLUMNS = ["OrderID", "Product", "Category", "Amount", "OrderDate", "CustomerID"]
SALES_KEY = ["OrderID"]


def add_audit_columns(df: DataFrame, stamps: dict[str, Column],
                      source_system: str | None = None) -> DataFrame:
    """Stamp lineage columns: each name in ``stamps`` gets its (run-constant) timestamp,
    e.g. ``ingested_at``, ``refreshed_at`` or ``load_timestamp``, and ``source_system``
    the constant origin when given."""
    columns = dict(stamps)
    if source_system is not None:
        columns["source_system"] = F.lit(source_system)
    return df.withColumns(columns)


def sales_order() -> list[Column]:
    """Which sales row of an order wins: the latest ``OrderDate`` (null dates last), ties
    broken by ``Product, Category, Amount, CustomerID`` ascending, nulls last."""
    return newest_first("OrderDate", ["Product", "Category", "Amount", "CustomerID"])


def latest_sales(bronze: DataFrame) -> DataFrame:
    """One row per non-null ``OrderID`` with its six columns unchanged."""
    return latest_per_key(bronze.select(*SALES_COLUMNS), SALES_KEY, sales_order())


def silver_sales(bronze: DataFrame, ingested_at: Column) -> DataFrame:
    """Silver sales: the latest row per order plus ``ingested_at``.

    Zero, negative and null amounts and other nulls pass through; the checks report them.
    Running it on its own output gives the same rows.
    """
    return add_audit_columns(latest_sales(bronze), {"ingested_at": ingested_at})


def entity_order(mapping: EntityMapping) -> list[Column]:
    """Which source row of an entity key wins.

    With a recency column: the latest (null last), then the remaining source columns in
    source order, ascending, nulls last.  Without one: the smallest on the remaining
    columns.
    """
    if mapping.recency is None:
        return smallest_first(mapping.tie_breakers())
    return newest_first(mapping.recency, mapping.tie_breakers())


def latest_entity(raw: DataFrame, mapping: EntityMapping) -> DataFrame:
    """One source row per entity key, with source column names."""
    return latest_per_key(raw.select(*mapping.source_columns), [mapping.key], entity_order(mapping))


def _with_load_timestamp(mapped: DataFrame, mapping: EntityMapping, layer: str,
                         load_timestamp: Column) -> DataFrame:
    plain = [target_name(c, layer) for c in mapping.columns if c.transform != "constant"]
    constants = [c.target for c in mapping.columns if c.transform == "constant"]
    return mapped.select(*plain, load_timestamp.alias("load_timestamp"), *constants)


def bronze_entity(raw: DataFrame, mapping: EntityMapping, load_timestamp: Column) -> DataFrame:
    """Bronze: every source row, renamed to target names, values unchanged, stamped."""
    return _with_load_timestamp(apply_mapping(raw, mapping, "bronze"), mapping, "bronze",
                                load_timestamp)


def silver_entity(raw: DataFrame, mapping: EntityMapping, load_timestamp: Column) -> DataFrame:
    """Silver: the winning row per key, shaped by the mapping's transforms, stamped.

    Rule breakers stay; the checks and exception reports name them.
    """
    mapped = apply_mapping(latest_entity(raw, mapping), mapping, "silver")
    return _with_load_timestamp(mapped, mapping, "silver", load_timestamp)


def merge_latest(current: DataFrame, incoming: DataFrame, mapping: EntityMapping) -> DataFrame:
    """Upsert source rows into ``current``, which holds one source row per key.

    New keys are inserted and a key is updated only when the incoming row wins.  Rows are
    compared by their source values, as silver does, before any value is normalised.  That
    order is total, so any split of the input into batches, merged in any order, gives the
    same table.
    """
    return latest_entity(current.unionByName(incoming.select(*current.columns)), mapping)
