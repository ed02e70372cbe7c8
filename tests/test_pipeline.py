"""The gated refresh: published tables change only when a layer passes its gate, and a
failed write leaves them as they were."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from goldleaf.plans import pipeline, sales
from goldleaf.sources.lakehouse import Lakehouse
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def test_enforcing_gate_stops_before_publishing(spark):
    root = data_dir("sf0.001")
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="goldleaf-lake-"))
    outcome = pipeline.refresh(spark, root, enforce=True, lake=lake)
    # null order ids in the extract fail a halting bronze check
    assert outcome.stopped_at == "Bronze" and outcome.verdicts["Bronze"] == "halt"
    assert outcome.published == []
    assert not lake.exists("bronze", "sales_source")
    logged = pipeline.run_log(spark, lake, outcome)
    assert logged.count() == 6


def test_reporting_refresh_publishes_every_layer(spark):
    root = data_dir("sf0.001")
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="goldleaf-lake-"))
    outcome = pipeline.refresh(spark, root, enforce=False, lake=lake)
    assert len(outcome.published) == 5
    assert set(outcome.verdicts) == {"Bronze", "Silver", "Gold", "Cross-Layer"}
    cols = ["Category", "total_orders", "total_revenue", "avg_order_value"]
    assert_same_rows(lake.read("gold", "sales_by_category").select(*cols).collect(),
                     sales.category_summary(spark, root).select(*cols).collect())
    assert pipeline.run_log(spark, lake, outcome).count() == 26


def test_failed_write_leaves_published_table_and_rerun_finishes(spark):
    root = data_dir("sf0.001")
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="goldleaf-lake-"))
    pipeline.refresh(spark, root, enforce=False, lake=lake)
    before = lake.read("gold", "customer_summary").collect()
    broken = sales.customer_table(spark, root).withColumn(
        "lifetime_value", F.when(F.col("total_orders") > 0, F.raise_error(F.lit("disk gone"))))
    with pytest.raises(Exception):
        lake.replace_table(broken, "gold", "customer_summary")
    assert_same_rows(lake.read("gold", "customer_summary").collect(), before)
    again = pipeline.refresh(spark, root, enforce=False, lake=lake)
    assert len(again.published) == 5
    cols = ["CustomerID", "total_orders", "lifetime_value"]
    assert_same_rows(lake.read("gold", "customer_summary").select(*cols).collect(),
                     sales.customer_table(spark, root).select(*cols).collect())


def test_published_table_is_found_again_by_a_new_catalog(spark):
    root = data_dir("sf0.001")
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="goldleaf-lake-"))
    table = lake.replace_table(sales.category_summary(spark, root), "gold", "recovery_probe")
    expected = table.collect()
    lake.retire_table("gold", "recovery_probe")
    assert lake.exists("gold", "recovery_probe")
    assert_same_rows(lake.read("gold", "recovery_probe").collect(), expected)


def test_a_policy_that_investigates_null_keys_still_blocks_bronze(spark):
    from goldleaf.operators.governance import GatePolicy

    root = data_dir("sf0.001")
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="goldleaf-lake-"))
    lenient = GatePolicy(halt=("unique", "references"), investigate=("not_null", "between"))
    outcome = pipeline.refresh(spark, root, enforce=True, lake=lake, policy=lenient)
    assert outcome.verdicts["Bronze"] == "investigate" and outcome.stopped_at == "Bronze"
