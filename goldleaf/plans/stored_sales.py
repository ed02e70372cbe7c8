"""Jobs over the stored layers of the flat sales model: the dashboard served from gold tables,
checksums between layers, and the reconciliation of every layer before it is promoted.

Each job writes silver once and derives everything else from what is stored.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.operators import checksums, cleanse, completeness, dashboard, gold, reconcile
from goldleaf.operators.checks import union_results
from goldleaf.plans import landing
from goldleaf.plans.entities import CATEGORY_EXTRACT, lines
from goldleaf.plans.sales import SALES_EXTRACT, SALES_TABLE, bronze_sales, removed_sales
from goldleaf.runtime import RunContext, run_concurrently
from goldleaf.sources.lakehouse import Lakehouse
from goldleaf.sources.landing import read_extract

log = logging.getLogger(__name__)

SUMMARIES = {"sales_by_category": gold.sales_by_category,
             "daily_sales_summary": gold.daily_sales_summary,
             "customer_summary": gold.customer_summary}
REMOVED_TABLE = "sales_removed"
RECONCILIATION_LOG = "reconciliation_log"
RECONCILIATION = ("layer string, table_name string, check_name string, expected string, "
                  "actual string, violations bigint, passed boolean, promote boolean")
FIRST_MONTH, LAST_MONTH = date(2021, 1, 1), date(2024, 12, 1)


def stage_sales(lake: Lakehouse, root: str, run: RunContext,
                removals: bool = False) -> dict[tuple[str, str], str]:
    """Write new versions of silver, its removals if asked for, and the three gold summaries
    built from that silver; nothing is published."""
    spark, stamp = lake.spark, run.timestamp()
    silver = lake.stage(cleanse.silver_sales(read_extract(spark, root, SALES_EXTRACT), stamp),
                        "silver", SALES_TABLE, run)
    stored = lake.read_staged(silver)
    tasks = {("gold", name): (lambda name=name, build=build: lake.stage(build(stored, stamp), "gold", name, run))
             for name, build in SUMMARIES.items()}
    if removals:
        tasks["audit", REMOVED_TABLE] = lambda: lake.stage(removed_sales(spark, root), "audit",
                                                           REMOVED_TABLE, run)
    return {("silver", SALES_TABLE): silver, **run_concurrently(tasks)}


# -- dashboard --------------------------------------------------------------------------
def _measures(widget: str, rows: DataFrame, label: Column | None, *measures: str) -> DataFrame:
    """A widget's rows as one row per label and measure."""
    label = F.lit(None) if label is None else label
    values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                       for m in measures])
    return rows.select(F.lit(widget).alias("widget"), label.cast("string").alias("label"), F.inline(values))


def dashboard_widgets(by_category: DataFrame, daily: DataFrame, customers: DataFrame) -> DataFrame:
    """Every chart, table, counter and filter of the dashboard from the three gold summaries:
    ``widget, label, measure, value``."""
    category, day = F.col("Category"), F.date_format("order_date", "yyyy-MM-dd")
    return union_results([
        _measures("revenue_by_category", dashboard.revenue_by_category(by_category), category, "total_revenue"),
        _measures("orders_by_category", dashboard.orders_by_category(by_category), category,
                  "total_orders", "order_share"),
        _measures("category_kpi_table", dashboard.category_kpi_table(by_category), category,
                  "total_orders", "total_revenue", "avg_order_value", "unique_customers"),
        _measures("daily_revenue_trend", daily.select("order_date", "total_revenue"), day, "total_revenue"),
        _measures("top_customers", dashboard.top_customers(customers), F.col("CustomerID"), "lifetime_value"),
        _measures("customer_orders_dist", dashboard.customer_orders_dist(customers),
                  F.col("total_orders"), "customers"),
        _measures("category_filter_facets", dashboard.filter_facets(by_category, "Category"), category, "rows"),
        _measures("date_filter_facets", dashboard.filter_facets(daily, "order_date"), day, "rows"),
        _measures("kpi_total_revenue", dashboard.kpi_total_revenue(by_category), None, "total_revenue"),
        _measures("kpi_total_orders", dashboard.kpi_total_orders(by_category), None, "total_orders"),
        _measures("kpi_avg_order", dashboard.kpi_avg_order(by_category), None, "avg_order_value"),
        _measures("kpi_total_customers", dashboard.kpi_total_customers(customers), None, "total_customers"),
    ])


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Store the gold summaries, published together, and serve every widget from them."""
    lake, run = Lakehouse.for_landing(spark, root), RunContext()
    staged = stage_sales(lake, root, run)
    lake.publish_group({table: path for table, path in staged.items() if table[0] == "gold"}, run)
    return dashboard_widgets(*[lake.read("gold", name) for name in SUMMARIES])


# -- checksums between layers -------------------------------------------------------------
def layer_checksums(raw: DataFrame, silver: DataFrame, removed: DataFrame,
                    golds: dict[str, DataFrame]) -> DataFrame:
    """Bronze against silver plus its removals, and silver aggregated anew against each stored
    gold summary."""
    bronze_side = [("expected", raw), ("actual", silver), ("actual", removed)]
    parts = [checksums.content(rows, cleanse.SALES_COLUMNS, "Silver", SALES_TABLE, side)
             for side, rows in bronze_side]
    for name, stored in golds.items():
        columns = [c for c in stored.columns if c != "refreshed_at"]
        parts += [checksums.content(SUMMARIES[name](silver), columns, "Gold", name, "expected"),
                  checksums.content(stored, columns, "Gold", name, "actual")]
    return checksums.compare_contents(parts)


def recon_layer_checksums(spark: SparkSession, root: str) -> DataFrame:
    """Store silver, its removals and the gold summaries, then compare contents across layers."""
    lake, run = Lakehouse.for_landing(spark, root), RunContext()
    staged = stage_sales(lake, root, run, removals=True)
    lake.publish_group(staged, run)
    return layer_checksums(read_extract(spark, root, SALES_EXTRACT), lake.read("silver", SALES_TABLE),
                           lake.read("audit", REMOVED_TABLE),
                           {name: lake.read("gold", name) for name in SUMMARIES})


# -- completeness -------------------------------------------------------------------------
def recon_expected_segments(spark: SparkSession, root: str, categories: DataFrame | None = None,
                            first: date = FIRST_MONTH, last: date = LAST_MONTH) -> DataFrame:
    """Expected categories and months that a gold table lacks.

    ``categories`` holds the expected names in its only column: by default those of all
    subcategories.  The months run from ``first`` to ``last``.
    """
    if categories is None:
        tree = read_extract(spark, root, CATEGORY_EXTRACT)
        categories = tree.where(F.col("ParentProductCategoryID").isNotNull()).select("Name")
    lake = Lakehouse.for_landing(spark, root)
    silver = lake.materialize(cleanse.latest_sales(read_extract(spark, root, SALES_EXTRACT)), "silver_sales")
    analytics = lake.materialize(gold.sales_analytics(lines(spark, root)), "sales_analytics")
    return completeness.missing_segments(completeness.expected_segments(categories, first, last), [
        ("sales_by_category", "category", gold.sales_by_category(silver), F.col("Category")),
        ("sales_analytics", "category", analytics, F.col("category_name")),
        ("daily_sales_summary", "month", gold.daily_sales_summary(silver), F.date_format("order_date", "yyyy-MM")),
        ("sales_analytics", "month", analytics,
         completeness.month_of(F.col("order_year"), F.col("order_month"))),
    ])


# -- reconciliation of all layers ------------------------------------------------------------
@dataclass(frozen=True)
class Reconciliation:
    """A comparison and which of its result rows are faults; all rows if ``fault`` is None."""

    layer: str
    name: str
    table: str
    expected: str
    compare: Callable[[], DataFrame]
    fault: str | None = "not passed"

    def run(self) -> tuple:
        """Its result; a comparison that can't be carried out has failed, and says why."""
        try:
            rows = self.compare()
            faults = (rows if self.fault is None else rows.where(self.fault)).count()
            actual = f"{faults} differences"
        except Exception as error:  # the other reconciliations still have to run
            log.exception("%s could not run", self.name)
            faults, actual = 1, f"could not run: {type(error).__name__}: {str(error)[:200]}"
        return self.layer, self.table, self.name, self.expected, actual, faults, faults == 0


def reconcile_layers(checks: list[Reconciliation]) -> list[tuple]:
    """Run every reconciliation, whatever the others find.  Adds to each result whether its
    layer may be promoted: all of the layer's reconciliations passed."""
    results = list(run_concurrently({f"{c.layer}/{c.name}": c.run for c in checks}).values())
    failed = {layer for layer, *_, passed in results if not passed}
    return [(*result, result[0] not in failed) for result in results]


def _sales_reconciliations(spark: SparkSession, root: str, tables: dict[tuple[str, str], DataFrame],
                           lake: Lakehouse) -> list[Reconciliation]:
    silver, removed = tables["silver", SALES_TABLE], tables["audit", REMOVED_TABLE]
    bronze = tables["bronze", SALES_TABLE]
    golds = {name: tables["gold", name] for name in SUMMARIES}
    by_category, daily, customers = golds.values()
    orders = {name: golds[name] for name in ("sales_by_category", "customer_summary")}
    revenue = {name: (rows, "lifetime_value" if name == "customer_summary" else "total_revenue")
               for name, rows in golds.items()}
    header, summaries = landing.LANDED_HEADER, "gold summaries"
    source = "equal to the source order header"

    def contents(layer: str) -> Callable[[], DataFrame]:
        return lambda: layer_checksums(bronze, silver, removed, golds if layer == "Gold" else {}) \
            .where(F.col("layer") == layer)

    return [
        Reconciliation("Bronze", "recon_source_bronze_counts", header, source,
                       lambda: landing.recon_source_bronze_counts(spark, root)),
        Reconciliation("Bronze", "recon_null_drift", header, "no added nulls",
                       lambda: landing.recon_null_drift(spark, root)),
        Reconciliation("Bronze", "recon_duplicate_drift", header, "no added duplicates",
                       lambda: landing.recon_duplicate_drift(spark, root), None),
        Reconciliation("Bronze", "recon_load_timestamp", header, "a load timestamp on every row",
                       lambda: landing.recon_load_timestamp(spark, root)),
        Reconciliation("Bronze", "recon_checksum", header, source, lambda: landing.recon_checksum(spark, root)),
        Reconciliation("Silver", "recon_silver_count", SALES_TABLE, "no more rows than bronze",
                       lambda: reconcile.recon_silver_count(bronze, silver)),
        Reconciliation("Silver", "recon_row_variance", SALES_TABLE, "bronze less the logged removals",
                       lambda: reconcile.recon_row_variance(bronze, silver, removed)),
        Reconciliation("Silver", "recon_spot_check", "sales_order", "the rules applied anew",
                       lambda: landing.recon_spot_check(spark, root), "mismatches > 0"),
        Reconciliation("Silver", "recon_layer_checksums", SALES_TABLE, "bronze less the logged removals",
                       contents("Silver")),
        Reconciliation("Gold", "recon_gold_orders", summaries, "order counts equal to silver rows",
                       lambda: reconcile.recon_gold_orders(silver, orders)),
        Reconciliation("Gold", "recon_revenue", summaries, "revenue equal to silver",
                       lambda: reconcile.recon_revenue(silver, revenue)),
        Reconciliation("Gold", "recon_kpis", summaries, "counters equal to silver",
                       lambda: reconcile.recon_kpis(silver, by_category, customers,
                                                    keep=lambda df: lake.materialize(df, "recon_kpis_part"))),
        Reconciliation("Gold", "recon_segments", summaries, "every category and day of silver",
                       lambda: reconcile.recon_segments(silver, by_category, daily), None),
        Reconciliation("Gold", "recon_layer_checksums", summaries, "silver aggregated anew", contents("Gold")),
    ]


def layer_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Stage every layer, run all reconciliations, log them, and publish the layers that
    reconcile; a layer that doesn't keeps its earlier tables."""
    lake, run = Lakehouse.for_landing(spark, root), RunContext()
    staged = {("bronze", SALES_TABLE): lake.stage(bronze_sales(spark, root), "bronze", SALES_TABLE, run),
              **stage_sales(lake, root, run, removals=True)}
    tables = {table: lake.read_staged(path) for table, path in staged.items()}
    results = reconcile_layers(_sales_reconciliations(spark, root, tables, lake))
    rows = spark.createDataFrame(results, RECONCILIATION).withColumn("logged_at", run.timestamp_ntz())
    lake.append(rows.withColumn("run_id", F.lit(run.run_id)), "audit", RECONCILIATION_LOG)
    promoted = {layer.lower() for layer, *_, promote in results if promote}
    # The removals explain silver, so they go with it.
    ready = {table: path for table, path in staged.items()
             if ("silver" if table[0] == "audit" else table[0]) in promoted}
    if ready:
        lake.publish_group(ready, run)
    return rows.select("layer", "check_name", "table_name", "expected", "actual", "violations", "passed",
                       "promote", "logged_at")
