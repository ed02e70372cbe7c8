"""Jobs over stored sales layers: every widget equals its own query, a changed cell fails the
right checksum, and a reconciliation that can't run fails alone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from goldleaf.operators import completeness
from goldleaf.plans import sales, stored_sales
from goldleaf.plans.stored_sales import Reconciliation, reconcile_layers
from tests.conftest import data_dir

WIDGETS = {
    "revenue_by_category": (sales.revenue_by_category, "Category"),
    "orders_by_category": (sales.orders_by_category, "Category"),
    "category_kpi_table": (sales.category_kpi_table, "Category"),
    "daily_revenue_trend": (sales.daily_revenue_trend, "order_date"),
    "customer_orders_dist": (sales.customer_orders_dist, "total_orders"),
    "category_filter_facets": (sales.category_filter_facets, "Category"),
    "date_filter_facets": (sales.date_filter_facets, "order_date"),
    "kpi_total_revenue": (sales.kpi_total_revenue, None),
    "kpi_total_orders": (sales.kpi_total_orders, None),
    "kpi_avg_order": (sales.kpi_avg_order, None),
    "kpi_total_customers": (sales.kpi_total_customers, None),
}


def test_every_widget_equals_its_own_query(spark):
    root = data_dir("odd")
    rows = stored_sales.dashboard_refresh(spark, root).collect()
    shown = {(r.widget, r.label, r.measure): r.value for r in rows}
    assert len(shown) == len(rows)
    expected = {}
    for widget, (query, key) in WIDGETS.items():
        for row in query(spark, root).collect():
            label = None if key is None or row[key] is None else str(row[key])
            for measure, value in row.asDict().items():
                if measure != key:
                    expected[widget, label, measure] = None if value is None else float(value)
    for row in sales.top_customers(spark, root).collect():
        label = None if row.CustomerID is None else str(row.CustomerID)
        expected["top_customers", label, "lifetime_value"] = float(row.lifetime_value)
    assert shown == expected


def test_one_changed_cell_fails_the_right_checksum(spark):
    root = data_dir("sf0.001")
    assert {r.passed for r in stored_sales.recon_layer_checksums(spark, root).collect()} == {True}
    lake = stored_sales.Lakehouse.for_landing(spark, root)
    silver = lake.read("silver", "sales_source")
    golds = {name: lake.read("gold", name) for name in stored_sales.SUMMARIES}
    first = golds["customer_summary"].agg(F.min("CustomerID")).first()[0]
    more = F.when(F.col("CustomerID") == first, 1).otherwise(0)
    golds["customer_summary"] = golds["customer_summary"].withColumn("total_orders", F.col("total_orders") + more)
    raw = sales.read_extract(spark, root, "raw_sales")
    compared = stored_sales.layer_checksums(raw, silver, lake.read("audit", "sales_removed"), golds)
    assert {r.table_name for r in compared.collect() if not r.passed} == {"customer_summary"}


def test_a_reconciliation_that_cannot_run_fails_alone(spark):
    good = spark.createDataFrame([(True,)], "passed boolean")

    def broken():
        raise ValueError("made up for the test")

    results = reconcile_layers([
        Reconciliation("Silver", "a", "t", "", broken),
        Reconciliation("Silver", "b", "t", "", lambda: good),
        Reconciliation("Gold", "c", "t", "", lambda: good),
        Reconciliation("Bronze", "d", "t", "", lambda: good, None),
    ])
    assert {r[2]: (r[5], r[6], r[7]) for r in results} == {
        "a": (1, False, False), "b": (0, True, False), "c": (0, True, True), "d": (1, False, False)}
    assert "made up for the test" in results[0][4]


def test_layers_that_do_not_reconcile_are_not_published(spark):
    root = data_dir("sf0.001")
    lake = stored_sales.Lakehouse.for_landing(spark, root)
    before = lake.location("bronze", "sales_source") if lake.exists("bronze", "sales_source") else None
    results = stored_sales.layer_reconciliation(spark, root).collect()
    assert len(results) == 14 and len({(r.layer, r.check_name) for r in results}) == 14
    promote = {r.layer: r.promote for r in results}
    assert promote["Silver"] and not promote["Bronze"]
    after = lake.location("bronze", "sales_source") if lake.exists("bronze", "sales_source") else None
    assert after == before
    logged = lake.read("audit", stored_sales.RECONCILIATION_LOG)
    assert logged.where(F.col("logged_at") == results[0].logged_at).count() == 14


def test_expected_segments_that_gold_lacks(spark):
    names = spark.createDataFrame([("Caps",), ("Caps",), ("caps",), (None,)], "name string")
    expected = completeness.expected_segments(names, date(2023, 11, 30), date(2024, 1, 1))
    full = spark.createDataFrame([("Caps", "2023-12"), (None, None), ("Other", "2024-02")], "c string, m string")
    missing = completeness.missing_segments(expected, [
        ("a", "category", full, F.col("c")), ("b", "category", full.limit(0), F.col("c")),
        ("a", "month", full, F.col("m"))])
    assert {tuple(r) for r in missing.collect()} == {
        ("a", "category", "caps"), ("b", "category", "Caps"), ("b", "category", "caps"),
        ("a", "month", "2023-11"), ("a", "month", "2024-01")}
