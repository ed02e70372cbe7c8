"""From the sub totals stored with orders to the revenue that gold reports, step by step."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONTH = ["order_year", "order_month"]


def _amount(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,4)")


def order_revenue_bridge(header: DataFrame, detail: DataFrame, product: DataFrame,
                         analytics: DataFrame) -> DataFrame:
    """Per month of the order date, five components with their row count and amount.

    ``order_subtotals`` less ``orders_without_lines``, plus ``subtotal_mismatch`` (lines that
    add up to another sum than the order states), less ``lines_without_product``, gives
    ``gold_revenue`` exactly.  Amounts carry their sign; a component without rows is 0.

    Lines are summed per order before they meet the orders, and ``analytics`` per month
    before it meets the months.
    """
    known = product.select(F.col("product_id").alias("__product_id"))
    lost = F.col("__product_id").isNull()
    per_order = (
        detail.join(known, F.col("product_id") == F.col("__product_id"), "left")
        .groupBy(F.col("sales_order_id").alias("__order_id"))
        .agg(
            _amount(F.col("line_total")).alias("lines"),
            F.count_if(lost).alias("lost_lines"),
            _amount(F.when(lost, F.col("line_total"))).alias("lost"),
        )
    )
    empty = F.col("__order_id").isNull()
    gap = F.col("lines") - F.col("sub_total")
    months = (
        header.join(per_order, F.col("sales_order_id") == F.col("__order_id"), "left")
        .groupBy(F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"))
        .agg(
            F.struct(F.count(F.lit(1)).alias("row_count"), _amount(F.col("sub_total")).alias("amount"))
            .alias("order_subtotals"),
            F.struct(F.count_if(empty).alias("row_count"),
                     _amount(F.when(empty, -F.col("sub_total"))).alias("amount")).alias("orders_without_lines"),
            F.struct(F.count_if(gap != 0).alias("row_count"), _amount(gap).alias("amount"))
            .alias("subtotal_mismatch"),
            F.struct(F.coalesce(F.sum("lost_lines"), F.lit(0)).alias("row_count"),
                     _amount(-F.col("lost")).alias("amount")).alias("lines_without_product"),
        )
    )
    gold = analytics.groupBy(*[F.col(c).alias(f"__{c}") for c in MONTH]).agg(
        F.count(F.lit(1)).alias("row_count"), _amount(F.col("total_revenue")).alias("amount"))
    same_month = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in MONTH]
    none = F.lit(0)
    bridged = months.join(gold, same_month, "left").withColumn("gold_revenue", F.struct(
        F.coalesce("row_count", none).alias("row_count"),
        F.coalesce("amount", none).cast("decimal(38,4)").alias("amount")))
    components = ["order_subtotals", "orders_without_lines", "subtotal_mismatch",
                  "lines_without_product", "gold_revenue"]
    return bridged.select(*MONTH, F.inline(F.array(*[
        F.struct(F.lit(c).alias("component"), F.col(f"{c}.row_count").alias("row_count"),
                 F.col(f"{c}.amount").alias("amount")) for c in components])))
