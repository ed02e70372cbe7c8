"""Dashboard datasets: the widget queries of the sales dashboard, over the gold summaries.

Each takes a gold summary DataFrame (category, daily or customer) and returns what one
widget shows.  Filters follow the dashboard: the category selection applies to the
category summary and its counters, the date range to the daily trend.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def revenue_by_category(by_category: DataFrame) -> DataFrame:
    """Bar chart: total revenue per category."""
    return by_category.select("Category", "total_revenue")


def orders_by_category(by_category: DataFrame) -> DataFrame:
    """Pie chart: orders per category and the category's share of all orders.

    The grand total is summed over the summary, one row per category, so the orders behind
    it are read and deduplicated once.
    """
    total = F.sum("total_orders").over(Window.partitionBy())
    return by_category.select(
        "total_orders",
        "Category",
        (F.col("total_orders").cast("double") / total.cast("double")).alias("order_share"),
    )


def category_kpi_table(by_category: DataFrame) -> DataFrame:
    """Table: orders, revenue, average order value and unique customers per category."""
    return by_category.select(
        "Category", "total_orders", "total_revenue", "avg_order_value", "unique_customers"
    )


def filter_date_range(daily: DataFrame, start: date | None, end: date | None) -> DataFrame:
    """Inclusive date range on ``order_date``; either end optional (none keeps all rows)."""
    if start is not None:
        daily = daily.where(F.col("order_date") >= F.lit(start))
    if end is not None:
        daily = daily.where(F.col("order_date") <= F.lit(end))
    return daily


def daily_revenue_trend(
    daily: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Line chart: revenue per order date, days without sales left out, in date order."""
    return (
        filter_date_range(daily, start, end)
        .select("order_date", "total_revenue")
        .orderBy(F.col("order_date").asc_nulls_last())
    )


def filter_categories(by_category: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Multi-select on ``Category``, matched exactly; an empty selection keeps every row."""
    if not categories:
        return by_category
    return by_category.where(F.col("Category").isin(list(categories)))


def top_customers(by_customer: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers with the highest lifetime value, with their whole summary.

    Sort plus limit plans as ``TakeOrderedAndProject`` (each partition keeps its own top
    ``k``); the rank is numbered over those ``k`` rows only.
    """
    order = [F.col("lifetime_value").desc_nulls_last(), F.col("CustomerID").asc_nulls_last()]
    top = by_customer.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "CustomerID",
        "total_orders",
        "lifetime_value",
        "avg_order_value",
        "first_order",
        "last_order",
        "categories_purchased",
    )


def customer_orders_dist(by_customer: DataFrame) -> DataFrame:
    """Histogram: how many customers (the null customer included) placed n orders."""
    return by_customer.groupBy("total_orders").agg(F.count(F.lit(1)).alias("customers"))


def kpi_total_revenue(by_category: DataFrame) -> DataFrame:
    """Counter: revenue summed over the categories (null when there is none)."""
    return by_category.agg(F.sum("total_revenue").cast("decimal(38,4)").alias("total_revenue"))


def kpi_total_orders(by_category: DataFrame) -> DataFrame:
    """Counter: orders summed over the categories (0 for no rows)."""
    return by_category.agg(
        F.coalesce(F.sum("total_orders"), F.lit(0)).cast("bigint").alias("total_orders")
    )


def kpi_avg_order(by_category: DataFrame) -> DataFrame:
    """Counter: the unweighted mean of the category averages, as the dashboard shows it.

    Every category weighs the same whatever its order count; ``kpi_weighted_avg_order``
    gives the order-weighted figure.
    """
    return by_category.agg(F.avg(F.col("avg_order_value").cast("double")).alias("avg_order_value"))


def kpi_weighted_avg_order(silver: DataFrame) -> DataFrame:
    """The mean order value over all orders with an amount, rounded half up to 2 places."""
    return silver.agg(F.round(F.avg("Amount"), 2).alias("avg_order_value"))


def kpi_total_customers(by_customer: DataFrame) -> DataFrame:
    """Counter: customers in the customer summary, the null customer left out."""
    return by_customer.agg(F.count("CustomerID").alias("total_customers"))


def category_filtered_kpis(by_category: DataFrame, categories: Sequence[str]) -> DataFrame:
    """The three category counters under a category selection, in one pass."""
    selected = filter_categories(by_category, categories)
    return selected.agg(
        F.sum("total_revenue").cast("decimal(38,4)").alias("total_revenue"),
        F.coalesce(F.sum("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.avg(F.col("avg_order_value").cast("double")).alias("avg_order_value"),
    )


def filter_facets(summary: DataFrame, column: str, name: str | None = None,
                  predicate: Column | None = None) -> DataFrame:
    """Values a filter offers: each value of ``column`` with how many of its summary rows
    meet ``predicate`` (the other active filters; every row when none is given)."""
    counted = F.count(F.lit(1)) if predicate is None else F.count_if(predicate)
    return summary.groupBy(F.col(column).alias(name or column)).agg(
        counted.cast("bigint").alias("rows")
    )


# How each gold summary is presented: (column, descending) pairs, nulls last.
GOLD_ORDER = {
    "sales_by_category": [("total_revenue", True), ("Category", False)],
    "daily_sales_summary": [("order_date", False)],
    "customer_summary": [("lifetime_value", True), ("CustomerID", False)],
}


def ordered_gold(summary: DataFrame, name: str) -> DataFrame:
    """A gold summary in its presentation order (categories and customers by revenue,
    days by date); a stored table has no order of its own, so the order is applied on
    read."""
    return summary.orderBy(*[F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_last()
                             for c, desc in GOLD_ORDER[name]])


def preview(df: DataFrame, n: int = 10, order_by: list[Column] | None = None) -> DataFrame:
    """Any ``n`` rows, or the first ``n`` under ``order_by`` for a repeatable preview."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
