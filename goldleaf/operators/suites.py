"""The expectation suites of each layer, built from the generic checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from goldleaf.operators.checks import (
    Between,
    Calculated,
    Check,
    Columns,
    InSet,
    NotBefore,
    NotNull,
    Pattern,
    References,
    RowCount,
    Types,
    Unique,
    run_suite,
    union_results,
)
from goldleaf.operators.cleanse import SALES_COLUMNS
from goldleaf.operators.combine import gather, value
from goldleaf.operators.mapping import EntityMapping
from goldleaf.sources.landing import RESCUED

SALES_TABLE = "sales_source"
AMOUNT_CEILING = 110000


def validate_bronze_sales(bronze: DataFrame) -> DataFrame:
    """The six bronze expectations on the loaded sales table."""
    checks: list[Check] = [
        RowCount(minimum=1),
        NotNull("OrderID"),
        NotNull("Category"),
        NotNull("OrderDate"),
        Between("Amount", 0, AMOUNT_CEILING),
        Columns(tuple(SALES_COLUMNS + [RESCUED])),
    ]
    return run_suite(bronze, "Bronze", SALES_TABLE, checks)


def validate_silver_sales(silver: DataFrame, bronze: DataFrame) -> DataFrame:
    """The seven silver expectations on the cleansed sales table.

    ``row_count_vs_bronze`` bounds the silver count by the bronze count, taken as a
    scalar subquery so the two tables are each scanned once.
    """
    bronze_rows = bronze.select(F.count(F.lit(1))).scalar()
    checks: list[Check] = [
        RowCount(minimum=1),
        NotNull("OrderID"),
        Unique(("OrderID",)),
        Between("Amount", 0, strict_minimum=True),
        NotNull("ingested_at"),
        RowCount(minimum=1, maximum=bronze_rows, name="row_count_vs_bronze"),
        Columns(tuple(SALES_COLUMNS + ["ingested_at"]), counted=False),
    ]
    return run_suite(silver, "Silver", SALES_TABLE, checks)


def validate_gold_sales(by_category: DataFrame, daily: DataFrame, by_customer: DataFrame) -> DataFrame:
    """The ten gold expectations on the three gold summaries."""
    return union_results(
        [
            run_suite(by_category, "Gold", "sales_by_category", [
                NotNull("Category"),
                Unique(("Category",)),
                Between("total_orders", 1),
                Between("total_revenue", 0, strict_minimum=True),
            ]),
            run_suite(daily, "Gold", "daily_sales_summary", [
                NotNull("order_date"),
                Between("total_orders", 1),
                Between("total_revenue", 0, strict_minimum=True),
            ]),
            run_suite(by_customer, "Gold", "customer_summary", [
                NotNull("CustomerID"),
                Unique(("CustomerID",)),
                Between("lifetime_value", 0, strict_minimum=True),
            ]),
        ]
    )


def cross_layer_checks(bronze: DataFrame, silver: DataFrame, by_category: DataFrame,
                       by_customer: DataFrame) -> DataFrame:
    """Row counts across layers: silver within bronze, gold order counts equal to silver.

    The four counts are gathered into one row by a single query, then unpivoted.
    """
    def rows(df: DataFrame) -> DataFrame:
        return value(df, F.count(F.lit(1)).cast("bigint"))

    def orders(df: DataFrame) -> DataFrame:
        return value(df, F.coalesce(F.sum("total_orders"), F.lit(0)).cast("bigint"))

    counts = gather({"b": rows(bronze), "s": rows(silver), "c": orders(by_category),
                     "u": orders(by_customer)})

    def row(table: str, check: str, expected: str, actual: str, ok):
        return F.struct(
            F.lit(table).alias("table_name"),
            F.lit(check).alias("check_name"),
            F.col(expected).cast("string").alias("expected"),
            F.col(actual).cast("string").alias("actual"),
            F.when(ok, F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias("violations"),
        )

    s, b, c, u = F.col("s"), F.col("b"), F.col("c"), F.col("u")
    checks = F.array(
        row(SALES_TABLE, "silver_le_bronze", "b", "s", s <= b),
        row("sales_by_category", "orders_eq_silver", "s", "c", c == s),
        row("customer_summary", "orders_eq_silver", "s", "u", u == s),
    )
    return counts.select(F.inline(checks)).select(
        F.lit("Cross-Layer").alias("layer"), "table_name", "check_name", "expected", "actual",
        "violations", (F.col("violations") == 0).alias("passed"),
    )


# -- entity model ------------------------------------------------------------------------
def declared_schema(mapping: EntityMapping, layer: str = "silver") -> T.StructType:
    """The target schema a mapping declares for silver, with the load timestamp."""
    fields = [
        T.StructField(c.target, c.dtype, c.nullable)
        for c in mapping.columns if c.transform != "constant"
    ]
    fields.append(T.StructField("load_timestamp", T.TimestampType(), False))
    fields += [T.StructField(c.target, c.dtype, c.nullable)
               for c in mapping.columns if c.transform == "constant"]
    return T.StructType(fields)


def entity_checks(mapping: EntityMapping, layer: str, parents: dict[str, DataFrame]) -> list[Check]:
    """Every rule of a mapping as checks.  Not-null rules apply in bronze and silver; the
    others in silver.  ``parents`` maps a referenced entity name to its parent rows."""
    checks: list[Check] = [RowCount(minimum=1)]
    for c in mapping.columns:
        name = c.bronze_target if (layer == "bronze" and c.bronze_target) else c.target
        if not c.nullable:
            checks.append(NotNull(name))
        if layer == "bronze":
            continue
        if c.unique:
            checks.append(Unique((name,)))
        if c.minimum is not None or c.maximum is not None:
            checks.append(Between(name, c.minimum, c.maximum, strict_minimum=c.strict_minimum))
        if c.allowed:
            checks.append(InSet(name, tuple(c.allowed)))
        if c.pattern:
            checks.append(Pattern(name, c.pattern))
        if c.not_before:
            checks.append(NotBefore(name, c.not_before))
        if c.references and c.references[0] in parents:
            entity, key = c.references
            checks.append(References(name, parents[entity], key))
    if layer == "silver":
        for column, formula in mapping.calculated:
            checks.append(Calculated(column, formula, 4))
        checks.append(Types(declared_schema(mapping)))
    return checks


def schema_conformance(table: DataFrame, table_name: str, schema: T.StructType) -> DataFrame:
    """Each declared column whose type differs, or that holds nulls though declared
    not null, with the reason.  Null counts come from one aggregate over the table."""
    spark = table.sparkSession
    actual = {f.name: f.dataType for f in table.schema.fields}
    type_rows = []
    null_aggs = []
    for f in schema.fields:
        got = actual.get(f.name)
        got_text = got.simpleString() if got is not None else "missing"
        if got != f.dataType:
            type_rows.append((table_name, f.name, f.dataType.simpleString(), got_text,
                              f.nullable, None, "type"))
        if not f.nullable and got is not None:
            null_aggs.append(
                F.struct(
                    F.lit(table_name).alias("table_name"), F.lit(f.name).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("declared_type"),
                    F.lit(got_text).alias("actual_type"), F.lit(False).alias("nullable"),
                    F.count_if(F.col(f.name).isNull()).cast("bigint").alias("null_count"),
                    F.lit("nulls").alias("issue"),
                )
            )
    schema_text = ("table_name string, column_name string, declared_type string, "
                   "actual_type string, nullable boolean, null_count bigint, issue string")
    result = spark.createDataFrame(type_rows, schema_text)
    if null_aggs:
        nulls = table.agg(F.array(*null_aggs).alias("a")).select(F.inline("a")).where("null_count > 0")
        result = result.unionByName(nulls)
    return result
