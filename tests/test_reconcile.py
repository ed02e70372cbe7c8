"""Reconciliation properties: checksums ignore order and see any change; row diffs show
a changed cell as one missing and one extra row; the spot check finds corrupted silver."""

from __future__ import annotations

from pyspark.sql import functions as F

from goldleaf.operators import checksums, reconcile
from goldleaf.operators.mapping import ORDER_HEADER
from goldleaf.plans import entities
from goldleaf.plans.landing import BRONZE_COLUMNS, SOURCE_COLUMNS
from goldleaf.sources.landing import read_extract
from tests.conftest import data_dir


def source(spark):
    return read_extract(spark, data_dir("sf0.001"), "raw_order_header")


def as_bronze(df):
    return df.select(*[F.col(a).alias(b) for a, b in zip(SOURCE_COLUMNS, BRONZE_COLUMNS)])


def checksum_passes(spark, left, right) -> bool:
    return reconcile.recon_checksum(left, SOURCE_COLUMNS, right, BRONZE_COLUMNS).first()["passed"]


def test_checksum_ignores_row_order_and_partitioning(spark):
    src = source(spark)
    shuffled = as_bronze(src).repartition(5).orderBy(F.rand(3))
    assert checksum_passes(spark, src, shuffled)


def test_checksum_sees_one_changed_cell_a_lost_row_and_a_repeat(spark):
    src = source(spark)
    first_id = src.agg(F.min("SalesOrderID")).first()[0]
    changed = as_bronze(src).withColumn(
        "total_due", F.when(F.col("sales_order_id") == first_id, F.col("total_due") + F.lit(0.01))
        .otherwise(F.col("total_due")).cast("decimal(19,4)"))
    assert not checksum_passes(spark, src, changed)
    assert not checksum_passes(spark, src, as_bronze(src).where(F.col("sales_order_id") != first_id))
    assert not checksum_passes(spark, src, as_bronze(src).unionByName(as_bronze(src).limit(1)))


def test_checksum_respects_field_boundaries_and_nulls(spark):
    a = spark.createDataFrame([("ab", "c"), (None, "x")], "p string, q string")
    b = spark.createDataFrame([("a", "bc"), ("x", None)], "p string, q string")
    out = reconcile.recon_checksum(a, ["p", "q"], b, ["p", "q"]).first()
    assert not out["passed"]


def test_row_diff_shows_a_change_as_missing_plus_extra(spark):
    src = source(spark)
    first_id = src.agg(F.min("SalesOrderID")).first()[0]
    changed = as_bronze(src).withColumn(
        "status", F.when(F.col("sales_order_id") == first_id, F.lit(9).cast("smallint"))
        .otherwise(F.col("status")))
    diff = reconcile.recon_row_diff(src, SOURCE_COLUMNS, changed, BRONZE_COLUMNS)
    got = sorted((r["side"], r["copies"], r["status"]) for r in diff.collect())
    assert [g[0] for g in got] == ["extra_in_bronze", "missing_in_bronze"]
    assert {g[2] for g in got if g[0] == "extra_in_bronze"} == {9}


def test_spot_check_samples_a_tenth_and_finds_corruption(spark):
    root = data_dir("sf0.01")
    raw = read_extract(spark, root, "raw_order_header")
    silver = entities.silver(spark, root, ORDER_HEADER)

    def rebuild(rows):
        from goldleaf.operators import cleanse
        return cleanse.silver_entity(rows, ORDER_HEADER, F.lit(None).cast("timestamp"))

    clean = reconcile.recon_spot_check(raw, silver, "SalesOrderID", "sales_order_id", rebuild).collect()
    orders = raw.select("SalesOrderID").distinct().count()
    assert all(r["mismatches"] == 0 for r in clean)
    sampled = clean[0]["sampled_orders"]
    assert 0.09 * orders <= sampled <= 0.11 * orders
    corrupted = silver.withColumn("freight", F.col("freight") + F.lit(1))
    bad = reconcile.recon_spot_check(raw, corrupted, "SalesOrderID", "sales_order_id", rebuild).collect()
    assert {r["column_name"]: r["mismatches"] for r in bad}["freight"] == sampled


def test_checksums_hash_each_row_before_the_sum(spark):
    rows = spark.createDataFrame([("a", 1)], "p string, q int")
    for sums in (checksums.content(rows, ["p", "q"], "Silver", "t", "actual"),
                 reconcile.multiset_checksum(rows, ["p", "q"])):
        plan = sums._jdf.queryExecution().optimizedPlan().toString()
        assert [line for line in plan.splitlines() if "md5(" in line and "Aggregate [" not in line]
        assert not [line for line in plan.splitlines() if "md5(" in line and "Aggregate [" in line]
