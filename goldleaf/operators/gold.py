"""Gold aggregates over cleansed sales.

Shared semantics of the three flat-sales summaries: ``total_orders`` counts rows (a null
``Amount`` included); sums, means, minima, maxima and distinct counts skip nulls; a null
key is its own group; ``avg_order_value`` is the mean rounded half up to 2 places.

All are single ``groupBy().agg()`` plans: partial aggregation runs before the shuffle, so
a hot key (one customer holding a tenth of all orders) is combined on the map side.
Distinct counts are map-side combined as well, except where hardly any rows would combine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goldleaf.functions.columns import half_up


def _stamp(df: DataFrame, refreshed_at: Column | None) -> DataFrame:
    return df if refreshed_at is None else df.withColumn("refreshed_at", refreshed_at)


def sales_by_category(silver: DataFrame, refreshed_at: Column | None = None) -> DataFrame:
    """Per ``Category``: orders, revenue, average, smallest and largest order, customers."""
    out = silver.groupBy("Category").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("Amount").alias("total_revenue"),
        half_up(F.avg("Amount"), 2).alias("avg_order_value"),
        F.min("Amount").alias("min_order"),
        F.max("Amount").alias("max_order"),
        F.count_distinct("CustomerID").alias("unique_customers"),
    )
    return _stamp(out, refreshed_at)


def daily_sales_summary(silver: DataFrame, refreshed_at: Column | None = None) -> DataFrame:
    """Per calendar date of ``OrderDate``: orders, revenue, average, customers, categories."""
    out = silver.groupBy(F.col("OrderDate").cast("date").alias("order_date")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("Amount").alias("total_revenue"),
        half_up(F.avg("Amount"), 2).alias("avg_order_value"),
        F.count_distinct("CustomerID").alias("unique_customers"),
        F.count_distinct("Category").alias("categories_sold"),
    )
    return _stamp(out, refreshed_at)


def customer_summary(silver: DataFrame, refreshed_at: Column | None = None) -> DataFrame:
    """Per ``CustomerID``: orders, lifetime value, average, first and last order, categories."""
    out = silver.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("Amount").alias("lifetime_value"),
        half_up(F.avg("Amount"), 2).alias("avg_order_value"),
        F.min("OrderDate").alias("first_order"),
        F.max("OrderDate").alias("last_order"),
        F.count_distinct("Category").alias("categories_purchased"),
    )
    return _stamp(out, refreshed_at)


def monthly_category_revenue(silver: DataFrame) -> DataFrame:
    """Revenue and orders per calendar month and category, with the category's share.

    The month total is a window over the already aggregated rows, so each window
    partition holds one row per category of that month.
    """
    monthly = (
        silver.where(F.col("OrderDate").isNotNull())
        .groupBy(
            F.year("OrderDate").alias("order_year"),
            F.month("OrderDate").alias("order_month"),
            "Category",
        )
        .agg(F.count(F.lit(1)).alias("total_orders"), F.sum("Amount").alias("total_revenue"))
    )
    month_total = F.sum("total_revenue").over(Window.partitionBy("order_year", "order_month"))
    share = F.when(
        month_total != 0, F.col("total_revenue").cast("double") / month_total.cast("double")
    )
    return monthly.withColumn("revenue_share", share)


def sales_lines(
    detail: DataFrame, header: DataFrame, product: DataFrame, category: DataFrame,
    keep_category_id: bool = False,
) -> DataFrame:
    """Each silver order line with its order date, customer, product and category names.

    Lines whose order or product is missing drop out (inner joins); the category is
    optional (left join), since a product's category key may be null or unmatched.  The
    fact table comes first; adaptive execution turns a join into a broadcast only when
    the measured size of the other side is under the broadcast threshold.
    """
    orders = header.select(
        F.col("sales_order_id").alias("__order_id"), "order_date", "customer_id"
    )
    products = product.select(
        F.col("product_id").alias("__product_id"), "product_name", "product_category_id"
    )
    categories = category.select(
        F.col("ProductCategoryID").alias("__category_id"), F.col("Name").alias("category_name")
    )
    return (
        detail.join(orders, F.col("sales_order_id") == F.col("__order_id"), "inner")
        .join(products, F.col("product_id") == F.col("__product_id"), "inner")
        .join(categories, F.col("product_category_id") == F.col("__category_id"), "left")
        .select(
            "sales_order_detail_id",
            "sales_order_id",
            "order_date",
            "customer_id",
            "product_id",
            "product_name",
            "category_name",
            "order_qty",
            "unit_price",
            "line_total",
            *(["product_category_id"] if keep_category_id else []),
        )
    )


def revenue_by_category_tree(lines: DataFrame, category: DataFrame) -> DataFrame:
    """Quantity, revenue and line count per top-level category and subcategory, with a
    subtotal per top-level category and a grand total (one ``rollup``).

    ``lines`` carry ``product_category_id``.  A category's top level is its parent, or
    itself when it has none.  Lines without a known category form the null group at
    every level.  ``level`` tells the rows apart: ``subcategory``, ``top`` or ``all``.
    The category hierarchy is a small dimension; adaptive execution broadcasts it only
    when its measured size allows.
    """
    parents = category.select(F.col("ProductCategoryID").alias("__parent_id"),
                              F.col("Name").alias("__parent_name"))
    tree = category.join(parents, F.col("ParentProductCategoryID") == F.col("__parent_id"), "left")
    tree = tree.select(
        F.col("ProductCategoryID").alias("__category_id"),
        F.coalesce(F.col("__parent_name"), F.col("Name")).alias("top_category"),
        F.col("Name").alias("subcategory"),
    )
    placed = lines.join(tree, F.col("product_category_id") == F.col("__category_id"), "left")
    rolled = placed.rollup("top_category", "subcategory").agg(
        F.sum(F.col("order_qty").cast("bigint")).alias("total_quantity"),
        F.sum("line_total").alias("total_revenue"),
        F.count(F.lit(1)).alias("order_lines"),
        F.grouping_id().alias("__level"),
    )
    level = (F.when(F.col("__level") == 0, "subcategory")
             .when(F.col("__level") == 1, "top").otherwise("all"))
    return rolled.select("top_category", "subcategory", level.alias("level"), "total_quantity",
                         "total_revenue", "order_lines")


def sales_analytics(lines: DataFrame, refreshed_at: Column | None = None) -> DataFrame:
    """Per month, product name and category name: quantity, mean price, revenue, reach.

    Products are grouped by name, so same-named products merge.  ``avg_unit_price`` is
    the plain mean of line prices rounded half up to 8 places.

    An order or customer is counted on its first line in a group.  Nearly every line has
    its own, so combining them before a shuffle would only fill memory; sorting takes less.
    """
    group = ["order_year", "order_month", "product_name", "category_name"]

    def once(key: str) -> Column:
        """``key`` on one of its lines in a group, null on the others."""
        same = Window.partitionBy(key, *group).orderBy(key)
        return F.when(F.row_number().over(same) == 1, F.col(key))

    out = (
        lines.select(
            F.year("order_date").alias("order_year"),
            F.month("order_date").alias("order_month"),
            "product_name", "category_name", "order_qty", "unit_price", "line_total",
            "sales_order_id", "customer_id",
        )
        .withColumn("customer_id", once("customer_id"))
        .withColumn("sales_order_id", once("sales_order_id"))
        .groupBy(*group)
        .agg(
            F.sum(F.col("order_qty").cast("bigint")).alias("total_quantity_sold"),
            half_up(F.avg("unit_price"), 8).cast("decimal(23,8)").alias("avg_unit_price"),
            F.sum("line_total").alias("total_revenue"),
            F.count("sales_order_id").alias("total_orders"),
            F.count("customer_id").alias("total_customers"),
        )
    )
    return _stamp(out, refreshed_at)


def top_products_by_month(lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` product names with the highest revenue in each calendar month.

    Revenue is aggregated first, so each month's window partition holds one row per
    product name; the ``rank <= k`` filter becomes a ``WindowGroupLimit``.
    """
    revenue = (
        lines.where(F.col("order_date").isNotNull())
        .groupBy(
            F.year("order_date").alias("order_year"),
            F.month("order_date").alias("order_month"),
            "product_name",
        )
        .agg(F.sum("line_total").alias("revenue"))
    )
    window = Window.partitionBy("order_year", "order_month").orderBy(
        F.col("revenue").desc_nulls_last(), F.col("product_name").asc_nulls_last()
    )
    return (
        revenue.withColumn("rank", F.row_number().over(window))
        .where(F.col("rank") <= k)
        .select("order_year", "order_month", "rank", "product_name", "revenue")
    )
