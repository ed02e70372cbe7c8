"""Approximate aggregates stay inside their error bounds against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from goldleaf.plans import entities, sales
from tests.conftest import data_dir


def test_distinct_customers_per_category_within_5_percent(spark):
    root = data_dir("sf0.01")
    approx = {r["Category"]: r["customers"]
              for r in sales.approx_unique_customers_by_category(spark, root).collect()}
    exact = {r["Category"]: r["n"] for r in sales.latest_sales(spark, root).groupBy("Category")
             .agg(F.count_distinct("CustomerID").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_daily_distinct_customers_within_bounds(spark):
    root = data_dir("sf0.01")
    approx = {r["order_date"]: r["customers"]
              for r in sales.approx_daily_unique_customers(spark, root).collect()}
    exact = {r["d"]: r["n"] for r in sales.latest_sales(spark, root)
             .groupBy(F.col("OrderDate").cast("date").alias("d"))
             .agg(F.count_distinct("CustomerID").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[k] - exact[k]) / max(exact[k], 1) for k in exact]
    assert max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_percentiles_are_values_near_their_target_rank(spark):
    root = data_dir("sf0.01")
    got = {r["Category"]: r for r in sales.amount_percentiles_by_category(spark, root).collect()}
    values = {}
    for r in sales.latest_sales(spark, root).where("Amount IS NOT NULL").select("Category", "Amount").collect():
        values.setdefault(r["Category"], []).append(r["Amount"])
    assert got.keys() == values.keys()
    for cat, amounts in values.items():
        amounts.sort()
        n = len(amounts)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = got[cat][name]
            positions = [i + 1 for i, a in enumerate(amounts) if a == v]
            target = math.ceil(q * n)
            assert positions and min(abs(p - target) for p in positions) <= max(0.01 * n, 1)


def test_top_products_meet_the_count_bounds(spark):
    root = data_dir("sf0.01")
    top = entities.approx_top_products(spark, root).collect()
    lines = entities.raw(spark, root, entities.ORDER_DETAIL)
    n = lines.count()
    exact = {r["ProductID"]: r["c"] for r in lines.groupBy("ProductID").agg(F.count(F.lit(1)).alias("c")).collect()}
    tenth = sorted(exact.values(), reverse=True)[9]
    assert [r["rank"] for r in top] == list(range(1, 11))
    for r in top:
        assert exact[r["ProductID"]] >= tenth - 0.001 * n
        assert abs(r["lines"] - exact[r["ProductID"]]) <= 0.001 * n
    must = {p for p, c in exact.items() if c > tenth + 0.002 * n}
    assert must <= {r["ProductID"] for r in top}
