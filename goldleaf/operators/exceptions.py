"""Row-level exception reports: which record breaks which rule.

Each report is one pass over the entity: every rule becomes a ``when(bad, name)`` and the
row's broken rules are exploded from one array.  Reference rules first left-join the
distinct parent keys (one row per key, so a hot foreign key cannot multiply rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from goldleaf.functions.columns import EMAIL_PATTERN


def line_total_formula() -> Column:
    """``order_qty * unit_price * (1 - unit_price_discount)`` rounded half up to 4 places.

    Computed exactly: quantity (5 digits) times price is ``decimal(25,4)`` and the
    discount factor is held as ``decimal(12,4)``, so the product fits ``decimal(38,8)``
    with no intermediate rounding before the final one.
    """
    qty = F.col("order_qty").cast("decimal(5,0)")
    factor = (F.lit(1) - F.col("unit_price_discount")).cast("decimal(12,4)")
    return F.round(qty * F.col("unit_price") * factor, 4).cast("decimal(38,4)")


def total_due_formula() -> Column:
    """``sub_total + tax_amount + freight``, exact at 4 places (``decimal(21,4)``)."""
    return F.col("sub_total") + F.col("tax_amount") + F.col("freight")


def flag_orphans(df: DataFrame, fk: str, parent: DataFrame, parent_key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: the non-null ``fk`` has no row in ``parent``."""
    keys = parent.where(F.col(parent_key).isNotNull()).select(
        F.col(parent_key).alias(f"__pk_{flag}")).distinct().withColumn(f"__hit_{flag}", F.lit(True))
    return (
        df.join(keys, F.col(fk) == F.col(f"__pk_{flag}"), "left")
        .withColumn(flag, F.col(fk).isNotNull() & F.col(f"__hit_{flag}").isNull())
        .drop(f"__pk_{flag}", f"__hit_{flag}")
    )


def rule_report(df: DataFrame, id_column: str, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """One row per record and broken rule: ``(id_column, rule)``."""
    broken = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return df.select(F.col(id_column), F.explode(broken).alias("rule"))


#: Rows to judge (with any flags the rules need), their id column, and the named rules, each
#: a condition that holds for rows breaking it.
RuleSet = tuple[DataFrame, str, list[tuple[str, Column]]]


def rule_results(rule_set: RuleSet, layer: str, table: str) -> DataFrame:
    """One check result per rule, passed or failed: how many rows break it, in one pass."""
    df, _, rules = rule_set
    counts = F.array(*[F.struct(F.lit(name).alias("check_name"), F.count_if(broken).alias("violations"))
                       for name, broken in rules])
    return df.agg(counts.alias("a")).select(F.inline("a")).select(
        F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "check_name",
        F.lit("0").alias("expected"), F.col("violations").cast("string").alias("actual"),
        "violations", (F.col("violations") == 0).alias("passed"))


def _not_null_rules(columns: Sequence[str]) -> list[tuple[str, Column]]:
    return [(f"not_null:{c}", F.col(c).isNull()) for c in columns]


def customer_rules(customers: DataFrame) -> RuleSet:
    """The rules of silver customers. A null email breaks none."""
    email = F.col("email_address")
    rules = _not_null_rules(["first_name", "last_name", "modified_date"]) + [
        ("email_format", email.isNotNull() & ~email.rlike(EMAIL_PATTERN)),
    ]
    return customers, "customer_id", rules


def customer_exceptions(customers: DataFrame) -> DataFrame:
    """Silver customers breaking a customer rule (a null email breaks none)."""
    return rule_report(*customer_rules(customers))


def product_rules(products: DataFrame, categories: DataFrame) -> RuleSet:
    """The rules of silver products. Nulls break only not-null rules."""
    flagged = flag_orphans(products, "product_category_id", categories, "ProductCategoryID",
                           "orphan_category")
    rules = [
        ("standard_cost", F.col("standard_cost") < 0),
        ("list_price", F.col("list_price") <= 0),
        ("weight", F.col("weight").isNotNull() & (F.col("weight") <= 0)),
        ("orphan_category", F.col("orphan_category")),
    ] + _not_null_rules(["product_name", "product_number", "standard_cost", "list_price",
                         "modified_date"])
    return flagged, "product_id", rules


def product_exceptions(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Silver products breaking a product rule; nulls break only not-null rules."""
    return rule_report(*product_rules(products, categories))


def order_header_rules(orders: DataFrame, customers: DataFrame) -> RuleSet:
    """The rules of silver order headers. Nulls break only not-null rules."""
    flagged = flag_orphans(orders, "customer_id", customers, "CustomerID", "orphan_customer")
    rules = _not_null_rules(["order_date", "due_date", "status_code", "customer_id", "sub_total",
                             "tax_amount", "freight", "total_due"]) + [
        ("due_before_order", F.col("due_date") < F.col("order_date")),
        ("ship_before_order", F.col("ship_date") < F.col("order_date")),
        ("status_code", ~F.col("status_code").between(1, 6)),
        ("orphan_customer", F.col("orphan_customer")),
        ("negative:sub_total", F.col("sub_total") < 0),
        ("negative:tax_amount", F.col("tax_amount") < 0),
        ("negative:freight", F.col("freight") < 0),
        ("total_due_mismatch", F.col("total_due") != total_due_formula()),
    ]
    return flagged, "sales_order_id", rules


def order_header_exceptions(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Silver orders breaking an order header rule; comparisons skip null operands."""
    return rule_report(*order_header_rules(orders, customers))


def order_detail_rules(lines: DataFrame, orders: DataFrame, products: DataFrame) -> RuleSet:
    """The rules of silver order lines. Nulls break only not-null rules."""
    flagged = flag_orphans(lines, "sales_order_id", orders, "SalesOrderID", "orphan_order")
    flagged = flag_orphans(flagged, "product_id", products, "ProductID", "orphan_product")
    discount = F.col("unit_price_discount")
    rules = [
        ("orphan_order", F.col("orphan_order")),
        ("orphan_product", F.col("orphan_product")),
        ("order_qty", F.col("order_qty") <= 0),
        ("unit_price", F.col("unit_price") <= 0),
        ("discount", (discount < 0) | (discount > 1)),
        ("line_total_mismatch", F.col("line_total") != line_total_formula()),
    ]
    return flagged, "sales_order_detail_id", rules


def order_detail_exceptions(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Silver order lines breaking an order line rule; nulls skip the rule."""
    return rule_report(*order_detail_rules(lines, orders, products))


def orphan_records(child: DataFrame, child_id: str, fk: str, parent: DataFrame, parent_key: str,
                   relation: str) -> DataFrame:
    """Child rows whose non-null foreign key has no parent (a ``left_anti`` join)."""
    keys = parent.where(F.col(parent_key).isNotNull()).select(F.col(parent_key).alias("__pk")).distinct()
    return (
        child.where(F.col(fk).isNotNull())
        .join(keys, F.col(fk) == F.col("__pk"), "left_anti")
        .select(F.lit(relation).alias("relation"), F.col(child_id).cast("bigint").alias("child_id"),
                F.col(fk).cast("bigint").alias("fk_value"))
    )


def total_due_variance(orders: DataFrame) -> DataFrame:
    """Orders whose stored total due differs from sub total + tax + freight."""
    expected = total_due_formula()
    complete = F.col("sub_total").isNotNull() & F.col("tax_amount").isNotNull() \
        & F.col("freight").isNotNull() & F.col("total_due").isNotNull()
    return orders.where(complete & (F.col("total_due") != expected)).select(
        "sales_order_id",
        expected.cast("decimal(21,4)").alias("expected_total"),
        "total_due",
        (F.col("total_due") - expected).cast("decimal(22,4)").alias("variance"),
    )


def line_total_variance(lines: DataFrame) -> DataFrame:
    """Lines whose stored line total differs from the exact formula at 4 places."""
    expected = line_total_formula()
    return lines.where(F.col("line_total") != expected).select(
        "sales_order_detail_id",
        expected.alias("expected_total"),
        "line_total",
        (F.col("line_total") - expected).cast("decimal(38,4)").alias("variance"),
    )


def enforce_schema(df: DataFrame, columns: Sequence[tuple[str, str, T.DataType, bool]],
                   id_column: str, id_name: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into accepted and quarantined against a declared schema.

    ``columns`` lists ``(source, target, type, mandatory)``.  Accepted rows have every
    column cast to its declared type.  A row is quarantined when a mandatory value is
    null or when a present value does not fit its declared type (``try_cast`` gives
    null); ``missing_columns`` names those columns by target name, in declared order,
    joined by ','.  Nothing is dropped: accepted plus quarantined rows are the input.
    """
    problems = []
    any_problem = F.lit(False)
    for source, target, dtype, mandatory in columns:
        value = F.col(source)
        bad = value.isNotNull() & value.try_cast(dtype).isNull()
        if mandatory:
            bad = bad | value.isNull()
        problems.append(F.when(bad, F.lit(target)))
        any_problem = any_problem | bad
    accepted = df.where(~any_problem).select(
        *[F.col(source).cast(dtype).alias(source) for source, _, dtype, _ in columns])
    quarantined = df.where(any_problem).select(
        F.col(id_column).alias(id_name), F.concat_ws(",", *problems).alias("missing_columns"))
    return accepted, quarantined
