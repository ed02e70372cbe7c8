"""Jobs of the flat sales model, each a function of ``(spark, landing_root)``.

A job reads the landed extracts under ``landing_root``, builds its result as one
declarative plan and, where the job's purpose is to publish a table, writes it to the
lakehouse fed by that landing folder and returns the stored table.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.operators import cleanse, dashboard, dedup, gold, reconcile, sketches, suites
from goldleaf.operators.checks import union_results
from goldleaf.operators.profile import layer_counts
from goldleaf.runtime import RunContext
from goldleaf.sources.lakehouse import Lakehouse
from goldleaf.sources.landing import SALES_SCHEMA, read_extract, rescue_columns

log = logging.getLogger(__name__)

SALES_EXTRACT = "raw_sales"
SALES_TABLE = "sales_source"

DEFAULT_CATEGORIES = ("Frames", "City Cycles")
DEFAULT_START = date(2023, 3, 1)
DEFAULT_END = date(2023, 5, 31)


# -- building blocks --------------------------------------------------------------------
def bronze_sales(spark: SparkSession, root: str) -> DataFrame:
    """The sales extract conformed to the expected schema, every row kept."""
    return rescue_columns(read_extract(spark, root, SALES_EXTRACT), SALES_SCHEMA)


def latest_sales(spark: SparkSession, root: str) -> DataFrame:
    """Silver sales rows (the six columns) without audit columns."""
    return cleanse.latest_sales(read_extract(spark, root, SALES_EXTRACT))


def shared_silver(spark: SparkSession, root: str, run: RunContext | None = None) -> DataFrame:
    """Silver sales computed once and read back from shared storage, for jobs that use
    silver several times; stamped with ``ingested_at`` when a run is given."""
    raw = read_extract(spark, root, SALES_EXTRACT)
    silver = cleanse.silver_sales(raw, run.timestamp()) if run else cleanse.latest_sales(raw)
    return Lakehouse.for_landing(spark, root).materialize(silver, "silver_sales")


def category_summary(spark: SparkSession, root: str) -> DataFrame:
    """The gold category summary computed from the landed sales (no audit column)."""
    return gold.sales_by_category(latest_sales(spark, root))


def day_summary(spark: SparkSession, root: str) -> DataFrame:
    """The gold daily summary computed from the landed sales (no audit column)."""
    return gold.daily_sales_summary(latest_sales(spark, root))


def customer_table(spark: SparkSession, root: str) -> DataFrame:
    """The gold customer summary computed from the landed sales (no audit column)."""
    return gold.customer_summary(latest_sales(spark, root))


# -- table builds -----------------------------------------------------------------------
def load_bronze_sales(spark: SparkSession, root: str) -> DataFrame:
    """Load the sales extract into ``bronze.sales_source``, wholly replacing it."""
    lake = Lakehouse.for_landing(spark, root)
    table, rows = lake.replace_table_counted(bronze_sales(spark, root), "bronze", SALES_TABLE,
                                             RunContext())
    log.info("loaded %d rows into bronze.%s", rows, SALES_TABLE)
    return table


def build_silver_sales(spark: SparkSession, root: str) -> DataFrame:
    """Write ``silver.sales_source``: latest row per order, stamped ``ingested_at``."""
    run = RunContext()
    silver = cleanse.silver_sales(read_extract(spark, root, SALES_EXTRACT), run.timestamp())
    return Lakehouse.for_landing(spark, root).replace_table(silver, "silver", SALES_TABLE, run)


def _build_gold(spark: SparkSession, root: str, name: str, builder) -> DataFrame:
    run = RunContext()
    summary = builder(latest_sales(spark, root), run.timestamp())
    return Lakehouse.for_landing(spark, root).replace_table(summary, "gold", name, run)


def build_sales_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Write ``gold.sales_by_category``."""
    return _build_gold(spark, root, "sales_by_category", gold.sales_by_category)


def build_daily_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """Write ``gold.daily_sales_summary``."""
    return _build_gold(spark, root, "daily_sales_summary", gold.daily_sales_summary)


def build_customer_summary(spark: SparkSession, root: str) -> DataFrame:
    """Write ``gold.customer_summary``."""
    return _build_gold(spark, root, "customer_summary", gold.customer_summary)


# -- dashboard --------------------------------------------------------------------------
def revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Bar chart data: total revenue per category."""
    return dashboard.revenue_by_category(category_summary(spark, root))


def orders_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Pie chart data: orders per category and each category's share of all orders."""
    return dashboard.orders_by_category(category_summary(spark, root))


def category_kpi_table(spark: SparkSession, root: str) -> DataFrame:
    """Table data: orders, revenue, average order value and unique customers per category."""
    return dashboard.category_kpi_table(category_summary(spark, root))


def daily_revenue_trend(spark: SparkSession, root: str) -> DataFrame:
    """Line chart data: revenue per order date, days without sales left out."""
    return dashboard.daily_revenue_trend(day_summary(spark, root))


def date_range_revenue_trend(spark: SparkSession, root: str, start: date | None = DEFAULT_START,
                             end: date | None = DEFAULT_END) -> DataFrame:
    """Line chart data under the date filter: revenue per date between two dates, inclusive."""
    return dashboard.daily_revenue_trend(day_summary(spark, root), start, end)


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    """The twenty customers with the highest lifetime value, ranked, with their whole summary."""
    return dashboard.top_customers(customer_table(spark, root))


def customer_orders_dist(spark: SparkSession, root: str) -> DataFrame:
    """Histogram data: how many customers placed each number of orders."""
    return dashboard.customer_orders_dist(customer_table(spark, root))


def kpi_total_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Counter: revenue over all categories."""
    return dashboard.kpi_total_revenue(category_summary(spark, root))


def kpi_total_orders(spark: SparkSession, root: str) -> DataFrame:
    """Counter: orders over all categories."""
    return dashboard.kpi_total_orders(category_summary(spark, root))


def kpi_avg_order(spark: SparkSession, root: str) -> DataFrame:
    """Counter: the unweighted mean of the category averages, as the dashboard shows it."""
    return dashboard.kpi_avg_order(category_summary(spark, root))


def kpi_weighted_avg_order(spark: SparkSession, root: str) -> DataFrame:
    """The order-weighted mean order value over all silver orders with an amount."""
    return dashboard.kpi_weighted_avg_order(latest_sales(spark, root))


def kpi_total_customers(spark: SparkSession, root: str) -> DataFrame:
    """Counter: customers in the customer summary, the null customer left out."""
    return dashboard.kpi_total_customers(customer_table(spark, root))


def category_filter_facets(spark: SparkSession, root: str) -> DataFrame:
    """The category filter's values, each with its number of summary rows."""
    return dashboard.filter_facets(category_summary(spark, root), "Category")


def date_filter_facets(spark: SparkSession, root: str) -> DataFrame:
    """The date filter's values, each with its number of daily summary rows."""
    return dashboard.filter_facets(day_summary(spark, root), "order_date")


def category_filtered_kpis(spark: SparkSession, root: str,
                           categories=DEFAULT_CATEGORIES) -> DataFrame:
    """The three category counters under a category selection (empty selects all)."""
    return dashboard.category_filtered_kpis(category_summary(spark, root), categories)


def monthly_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and orders per month and category, with each category's share of the month."""
    return gold.monthly_category_revenue(latest_sales(spark, root))


# -- removals, validation and reconciliation ----------------------------------------------
def removed_sales(spark: SparkSession, root: str) -> DataFrame:
    """Every raw sales row silver dropped, with ``null_key``, ``exact_duplicate`` or
    ``superseded``."""
    raw = read_extract(spark, root, SALES_EXTRACT).select(*cleanse.SALES_COLUMNS)
    return dedup.removed_rows(raw, cleanse.SALES_KEY, cleanse.SALES_COLUMNS, cleanse.sales_order())


def log_removed_records(spark: SparkSession, root: str) -> DataFrame:
    """Write the removals of this run to ``audit.sales_removed`` and return them."""
    run = RunContext()
    return Lakehouse.for_landing(spark, root).replace_table(removed_sales(spark, root), "audit",
                                                            "sales_removed", run)


def _silver_stamped(spark: SparkSession, root: str, run: RunContext) -> DataFrame:
    return shared_silver(spark, root, run)


def validate_bronze_sales(spark: SparkSession, root: str) -> DataFrame:
    """The six bronze expectations on the sales extract as loaded."""
    return suites.validate_bronze_sales(bronze_sales(spark, root))


def validate_silver_sales(spark: SparkSession, root: str) -> DataFrame:
    """The seven silver expectations on the cleansed sales of this run."""
    run = RunContext()
    return suites.validate_silver_sales(_silver_stamped(spark, root, run), bronze_sales(spark, root))


def validate_gold_sales(spark: SparkSession, root: str) -> DataFrame:
    """The ten gold expectations on the three gold sales summaries."""
    silver = shared_silver(spark, root)
    return suites.validate_gold_sales(gold.sales_by_category(silver),
                                      gold.daily_sales_summary(silver),
                                      gold.customer_summary(silver))


def cross_layer_checks(spark: SparkSession, root: str) -> DataFrame:
    """Row counts across layers: silver within bronze, gold order counts equal to silver."""
    silver = shared_silver(spark, root)
    return suites.cross_layer_checks(read_extract(spark, root, SALES_EXTRACT), silver,
                                     gold.sales_by_category(silver), gold.customer_summary(silver))


def sales_validation_results(spark: SparkSession, root: str, run: RunContext) -> DataFrame:
    """The 26 sales checks of one run: bronze, silver, gold and cross-layer."""
    bronze = bronze_sales(spark, root)
    silver = _silver_stamped(spark, root, run)
    by_category = gold.sales_by_category(silver)
    by_customer = gold.customer_summary(silver)
    return union_results([
        suites.validate_bronze_sales(bronze),
        suites.validate_silver_sales(silver, bronze),
        suites.validate_gold_sales(by_category, gold.daily_sales_summary(silver), by_customer),
        suites.cross_layer_checks(bronze, silver, by_category, by_customer),
    ])


def layer_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every table of the flat sales layers."""
    silver = shared_silver(spark, root)
    tables = {
        ("Bronze", SALES_TABLE): read_extract(spark, root, SALES_EXTRACT),
        ("Silver", SALES_TABLE): silver,
        ("Gold", "sales_by_category"): gold.sales_by_category(silver),
        ("Gold", "daily_sales_summary"): gold.daily_sales_summary(silver),
        ("Gold", "customer_summary"): gold.customer_summary(silver),
    }
    return layer_counts(tables)


def recon_silver_count(spark: SparkSession, root: str) -> DataFrame:
    """Silver must not hold more rows than bronze."""
    return reconcile.recon_silver_count(read_extract(spark, root, SALES_EXTRACT),
                                        latest_sales(spark, root))


def recon_gold_orders(spark: SparkSession, root: str) -> DataFrame:
    """Summed gold order counts of the category and customer summaries against silver rows."""
    silver = shared_silver(spark, root)
    return reconcile.recon_gold_orders(silver, {
        "sales_by_category": gold.sales_by_category(silver),
        "customer_summary": gold.customer_summary(silver),
    })


def recon_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of each gold summary against silver, to two places."""
    silver = shared_silver(spark, root)
    return reconcile.recon_revenue(silver, {
        "sales_by_category": (gold.sales_by_category(silver), "total_revenue"),
        "daily_sales_summary": (gold.daily_sales_summary(silver), "total_revenue"),
        "customer_summary": (gold.customer_summary(silver), "lifetime_value"),
    })


def recon_segments(spark: SparkSession, root: str) -> DataFrame:
    """Categories and calendar days expected in gold but missing from it."""
    silver = shared_silver(spark, root)
    return reconcile.recon_segments(silver, gold.sales_by_category(silver),
                                    gold.daily_sales_summary(silver))


def recon_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard KPIs and per-category revenue recomputed from silver against the gold values."""
    lake = Lakehouse.for_landing(spark, root)
    silver = shared_silver(spark, root)
    return reconcile.recon_kpis(silver, gold.sales_by_category(silver), gold.customer_summary(silver),
                                keep=lambda df: lake.materialize(df, "recon_kpis_part"))


def recon_row_variance(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows explained as silver rows plus removals by reason."""
    raw = read_extract(spark, root, SALES_EXTRACT).select(*cleanse.SALES_COLUMNS)
    removed = dedup.removed_rows(raw, cleanse.SALES_KEY, cleanse.SALES_COLUMNS, cleanse.sales_order())
    return reconcile.recon_row_variance(raw, latest_sales(spark, root), removed)


# -- approximate aggregates ------------------------------------------------------------------
def approx_unique_customers_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers per category (HyperLogLog, about 0.8% error)."""
    return sketches.approx_distinct(latest_sales(spark, root), "Category", "CustomerID", "customers")


def approx_daily_unique_customers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers per order date (HyperLogLog)."""
    return sketches.approx_distinct(latest_sales(spark, root),
                                    F.col("OrderDate").cast("date").alias("order_date"),
                                    "CustomerID", "customers")


def amount_percentiles_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile order amount per category."""
    return sketches.approx_percentiles(latest_sales(spark, root), "Category", "Amount",
                                       {"p50": 0.5, "p90": 0.9, "p99": 0.99})
