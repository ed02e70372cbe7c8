"""The flat sales operators on a hand-sized extract with a worked answer."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from goldleaf.operators import cleanse, dashboard, dedup, gold, governance, reconcile, suites
from goldleaf.operators.checks import union_results
from goldleaf.sources.landing import SALES_SCHEMA, rescue_columns
from tests.sales_rows import frame



def stamp():
    return F.lit(datetime(2025, 1, 6, 12, 0)).cast("timestamp")


@pytest.fixture(scope="module")
def raw(spark):
    return frame(spark)


@pytest.fixture(scope="module")
def silver(raw):
    return cleanse.latest_sales(raw)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_silver_keeps_latest_row_per_order(silver):
    got = rows(silver, "OrderID", "Product", "Amount")
    assert got == sorted([(1, "Laptop", Decimal("1200.0000")), (2, "Mouse", Decimal("20.0100")),
                          (3, "Chair", Decimal("150.0000")), (4, "Pen", Decimal("0.0000")),
                          (5, "Rug", None)], key=repr)


def test_silver_is_idempotent_and_independent_of_partitioning(raw, silver):
    again = cleanse.latest_sales(silver)
    spread = cleanse.latest_sales(raw.repartition(7, "Product"))
    cols = cleanse.SALES_COLUMNS
    assert rows(again, *cols) == rows(silver, *cols) == rows(spread, *cols)


def test_removed_rows_have_reasons_and_add_up(raw, silver):
    removed = dedup.removed_rows(raw, ["OrderID"], cleanse.SALES_COLUMNS, cleanse.sales_order())
    got = rows(removed, "OrderID", "Product", "reason")
    assert got == sorted([(1, "Laptop", "superseded"), (3, "Desk", "superseded"),
                          (None, "Lamp", "null_key"), (2, "Mouse", "superseded"),
                          (4, "Pen", "exact_duplicate")], key=repr)
    assert removed.count() + silver.count() == raw.count()


def test_sales_by_category(silver):
    got = rows(gold.sales_by_category(silver), "Category", "total_orders", "total_revenue",
               "avg_order_value", "min_order", "max_order", "unique_customers")
    assert got == sorted([
        ("Tech", 2, Decimal("1220.0100"), Decimal("610.01"), Decimal("20.0100"), Decimal("1200.0000"), 2),
        ("Home", 2, Decimal("150.0000"), Decimal("150.00"), Decimal("150.0000"), Decimal("150.0000"), 1),
        ("Office", 1, Decimal("0.0000"), Decimal("0.00"), Decimal("0.0000"), Decimal("0.0000"), 1),
    ], key=repr)


def test_daily_sales_summary(silver):
    got = rows(gold.daily_sales_summary(silver), "order_date", "total_orders", "total_revenue",
               "avg_order_value", "unique_customers", "categories_sold")
    assert got == sorted([
        (date(2024, 1, 2), 2, Decimal("1220.0100"), Decimal("610.01"), 2, 1),
        (date(2024, 1, 3), 2, Decimal("150.0000"), Decimal("75.00"), 2, 2),
        (date(2024, 1, 4), 1, None, None, 0, 1),
    ], key=repr)


def test_customer_summary(silver):
    got = rows(gold.customer_summary(silver), "CustomerID", "total_orders", "lifetime_value",
               "avg_order_value", "first_order", "last_order", "categories_purchased")
    assert got == sorted([
        (10, 2, Decimal("1350.0000"), Decimal("675.00"), datetime(2024, 1, 2, 9), datetime(2024, 1, 3), 2),
        (11, 1, Decimal("20.0100"), Decimal("20.01"), datetime(2024, 1, 2, 23, 59, 59),
         datetime(2024, 1, 2, 23, 59, 59), 1),
        (12, 1, Decimal("0.0000"), Decimal("0.00"), datetime(2024, 1, 3, 12), datetime(2024, 1, 3, 12), 1),
        (None, 1, None, None, datetime(2024, 1, 4, 8), datetime(2024, 1, 4, 8), 1),
    ], key=repr)


def test_dashboard_counters(silver):
    by_category = gold.sales_by_category(silver)
    by_customer = gold.customer_summary(silver)
    assert dashboard.kpi_total_revenue(by_category).first()[0] == Decimal("1370.0100")
    assert dashboard.kpi_total_orders(by_category).first()[0] == 5
    assert dashboard.kpi_total_customers(by_customer).first()[0] == 3
    assert dashboard.kpi_avg_order(by_category).first()[0] == pytest.approx((610.01 + 150 + 0) / 3)
    assert dashboard.kpi_weighted_avg_order(silver).first()[0] == Decimal("342.50")
    assert rows(dashboard.customer_orders_dist(by_customer), "total_orders", "customers") == [(1, 3), (2, 1)]
    shares = dashboard.orders_by_category(by_category).agg(F.sum("order_share")).first()[0]
    assert shares == pytest.approx(1.0)


def test_category_filter_and_empty_selection(silver):
    by_category = gold.sales_by_category(silver)
    picked = dashboard.category_filtered_kpis(by_category, ["Tech"]).first()
    assert picked["total_orders"] == 2 and picked["total_revenue"] == Decimal("1220.0100")
    everything = dashboard.category_filtered_kpis(by_category, []).first()
    assert everything["total_orders"] == 5
    nothing = dashboard.category_filtered_kpis(by_category, ["Nope"]).first()
    assert nothing["total_orders"] == 0 and nothing["total_revenue"] is None


def test_top_customers_ranks_nulls_last(silver):
    top = dashboard.top_customers(gold.customer_summary(silver), k=3)
    assert rows(top, "rank", "CustomerID") == [(1, 10), (2, 11), (3, 12)]


def test_the_26_checks(raw, silver):
    bronze = rescue_columns(raw, SALES_SCHEMA)
    stamped = cleanse.silver_sales(raw, stamp())
    by_category = gold.sales_by_category(stamped)
    by_customer = gold.customer_summary(stamped)
    results = union_results([
        suites.validate_bronze_sales(bronze),
        suites.validate_silver_sales(stamped, bronze),
        suites.validate_gold_sales(by_category, gold.daily_sales_summary(stamped), by_customer),
        suites.cross_layer_checks(bronze, stamped, by_category, by_customer),
    ])
    failed = sorted((r["layer"], r["table_name"], r["check_name"])
                    for r in results.where(~F.col("passed")).collect())
    assert failed == sorted([
        ("Bronze", "sales_source", "not_null:OrderID"),
        ("Bronze", "sales_source", "not_null:OrderDate"),
        ("Silver", "sales_source", "between:Amount"),
        ("Gold", "sales_by_category", "between:total_revenue"),
        ("Gold", "customer_summary", "not_null:CustomerID"),
        ("Gold", "customer_summary", "between:lifetime_value"),
    ])
    assert results.count() == 26
    log = governance.log_rows(results, 1, F.lit("2025-01-06 12:00:00").cast("timestamp_ntz"))
    summary = {r["layer"]: (r["passed"], r["failed"], r["status"])
               for r in governance.validation_summary(log).collect()}
    assert summary == {"Bronze": (4, 2, "FAIL"), "Silver": (6, 1, "FAIL"), "Gold": (7, 3, "FAIL"),
                       "Cross-Layer": (3, 0, "PASS"), "OVERALL": (20, 6, "FAIL")}
    gate = {r["layer"]: r["verdict"] for r in governance.promotion_gate(log).collect()}
    assert gate == {"Bronze": "halt", "Silver": "investigate", "Gold": "halt",
                    "Cross-Layer": "promote"}


def test_reconciliation_on_the_hand_case(raw, silver):
    by_category = gold.sales_by_category(silver)
    daily = gold.daily_sales_summary(silver)
    by_customer = gold.customer_summary(silver)
    removed = dedup.removed_rows(raw, ["OrderID"], cleanse.SALES_COLUMNS, cleanse.sales_order())
    variance = reconcile.recon_row_variance(raw, silver, removed).first()
    assert (variance["bronze_rows"], variance["silver_rows"], variance["null_key_rows"],
            variance["exact_duplicate_rows"], variance["superseded_rows"], variance["passed"]) \
        == (10, 5, 1, 1, 3, True)
    revenue = reconcile.recon_revenue(silver, {"c": (by_category, "total_revenue"),
                                               "d": (daily, "total_revenue"),
                                               "u": (by_customer, "lifetime_value")})
    assert all(r["passed"] for r in revenue.collect())
    kpis = reconcile.recon_kpis(silver, by_category, by_customer)
    assert all(r["passed"] for r in kpis.collect())
    segments = reconcile.recon_segments(silver, by_category.where("Category <> 'Office'"), daily)
    assert rows(segments, "segment_type", "segment") == [("category", "Office")]


def test_facets_with_a_predicate_and_ordered_reads(silver):
    by_category = gold.sales_by_category(silver)
    facets = dashboard.filter_facets(by_category, "Category", predicate=F.col("total_orders") > 1)
    assert rows(facets, "Category", "rows") == sorted([("Tech", 1), ("Home", 1), ("Office", 0)], key=repr)
    ordered = [r["Category"] for r in dashboard.ordered_gold(by_category, "sales_by_category").collect()]
    assert ordered == ["Tech", "Home", "Office"]
    assert dashboard.preview(by_category, 2, [F.col("Category").asc()]).count() == 2


def test_reconciliations_fail_on_their_defects(raw, silver):
    by_category = gold.sales_by_category(silver)
    by_customer = gold.customer_summary(silver)
    daily = gold.daily_sales_summary(silver)
    # one gold group removed: order counts and revenue no longer add up
    short = by_category.where("Category <> 'Tech'")
    orders = {r["table_name"]: r["passed"]
              for r in reconcile.recon_gold_orders(silver, {"c": short, "u": by_customer}).collect()}
    assert orders == {"c": False, "u": True}
    # one gold total off by 0.01
    off = by_category.withColumn("total_revenue", F.when(F.col("Category") == "Home",
                                 F.col("total_revenue") + F.lit(0.01)).otherwise(F.col("total_revenue"))
                                 .cast("decimal(29,4)"))
    revenue = {r["table_name"]: (r["variance"], r["passed"])
               for r in reconcile.recon_revenue(silver, {"c": (off, "total_revenue"),
                                                          "d": (daily, "total_revenue")}).collect()}
    assert revenue == {"c": (Decimal("0.01"), False), "d": (Decimal("0.00"), True)}
    kpis = {(r["kpi_name"], r["category"]): r["passed"]
            for r in reconcile.recon_kpis(silver, off, by_customer).collect()}
    assert kpis[("category_revenue", "Home")] is False and kpis[("total_revenue", None)] is False
    assert kpis[("total_orders", None)] is True
    # a silver row lost without a logged removal
    removed = dedup.removed_rows(raw, ["OrderID"], cleanse.SALES_COLUMNS, cleanse.sales_order())
    lost = silver.where("OrderID <> 2")
    assert reconcile.recon_row_variance(raw, lost, removed).first()["passed"] is False


def test_source_counts_fail_when_a_column_or_row_is_lost(raw):
    assert reconcile.recon_source_counts(raw, raw).first()["passed"] is True
    assert reconcile.recon_source_counts(raw, raw.drop("Product")).first()["passed"] is False
    assert reconcile.recon_source_counts(raw, raw.limit(9)).first()["passed"] is False


def test_bronze_checksum_equals_silver_plus_removals(spark, raw, silver):
    removed = dedup.removed_rows(raw, ["OrderID"], cleanse.SALES_COLUMNS, cleanse.sales_order()).drop("reason")
    cols = cleanse.SALES_COLUMNS
    whole = reconcile.recon_checksum(raw, cols, silver.unionByName(removed), cols).first()
    assert whole["passed"] is True
    partial = reconcile.recon_checksum(raw, cols, silver, cols).first()
    assert partial["passed"] is False


def test_conservation_on_the_landed_extract(spark):
    from goldleaf.sources.landing import read_extract
    from tests.conftest import data_dir

    raw = read_extract(spark, data_dir("odd"), "raw_sales").select(*cleanse.SALES_COLUMNS)
    silver = cleanse.latest_sales(raw)
    removed = dedup.removed_rows(raw, ["OrderID"], cleanse.SALES_COLUMNS, cleanse.sales_order()).drop("reason")
    cols = cleanse.SALES_COLUMNS
    assert reconcile.recon_checksum(raw, cols, silver.unionByName(removed), cols).first()["passed"]
