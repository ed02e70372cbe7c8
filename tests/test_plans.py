"""Plan shape: pushdown, map-side top-1 per key, single-scan checks, no Python UDFs."""

from __future__ import annotations

from goldleaf.operators import gold
from goldleaf.plans import entities, landing, sales
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_limits_each_key_before_the_shuffle(spark):
    text = plan_text(sales.latest_sales(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text and "Partial" in text
    assert "PushedFilters: [IsNotNull(OrderID)]" in text


def test_scans_read_only_needed_columns(spark):
    text = plan_text(sales.revenue_by_category(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<OrderID:bigint,Product:string,Category:string,Amount:decimal(19,4)," in text


def test_row_rules_share_one_scan(spark):
    text = plan_text(sales.validate_bronze_sales(spark, data_dir("sf0.001")))
    assert text.count("FileScan parquet") == 1


def test_no_python_udfs_in_any_plan(spark):
    root = data_dir("sf0.001")
    for job in (sales.recon_kpis, sales.removed_sales, entities.order_detail_exceptions,
                entities.validate_entities, landing.recon_checksum, landing.recon_spot_check,
                sales.approx_daily_unique_customers):
        text = plan_text(job(spark, root))
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_sales_analytics_counts_orders_and_customers_without_multiplying_lines(spark):
    lines = spark.sql("""
        SELECT to_date(day) AS order_date, name AS product_name, string(NULL) AS category_name, 1 AS order_qty,
               1.5BD AS unit_price, 1.5BD AS line_total, sales_order_id, customer_id
        FROM VALUES ('2024-01-01', 'Bell', 1L, 7L), ('2024-01-01', 'Bell', 1L, 7L), ('2024-01-02', 'Bell', 2L, 7L),
                    ('2024-01-03', 'Bell', 3L, NULL), ('2024-01-01', 'Lamp', 1L, 7L), ('2024-02-01', 'Bell', 4L, 8L)
             AS t (day, name, sales_order_id, customer_id)""")
    found = gold.sales_analytics(lines)
    assert "Expand" not in plan_text(found)
    assert {(r.order_month, r.product_name, r.total_quantity_sold, r.total_orders, r.total_customers)
            for r in found.collect()} == {(1, "Bell", 4, 3, 1), (1, "Lamp", 1, 1, 1), (2, "Bell", 1, 1, 1)}
