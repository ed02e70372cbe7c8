"""The entity model: bronze keeps every row, silver keeps the winner per key (checked
against a brute-force pandas answer), merges converge, and the rules catch defects."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from goldleaf.operators import cleanse, exceptions
from goldleaf.operators.mapping import CUSTOMER, ORDER_DETAIL, ORDER_HEADER, PRODUCT
from goldleaf.plans import entities
from goldleaf.sources.lakehouse import Lakehouse
from tests.compare import assert_same_rows
from tests.conftest import data_dir

ROOT = "odd"


def brute_force_winners(pdf: pd.DataFrame, key: str, recency: str | None, others: list[str]):
    """Per key, the row that wins: latest recency (nulls last), then the other columns
    ascending with nulls last — by sorting in Python, one key at a time."""
    def sort_key(row):
        out = []
        if recency is not None:
            v = row[recency]
            out.append((pd.isna(v), -(v.value if not pd.isna(v) else 0)))
        for c in others:
            v = row[c]
            missing = v is None or (not isinstance(v, str) and pd.isna(v))
            out.append((missing, "" if missing else (v.encode("utf-8") if isinstance(v, str) else v)))
        return out

    winners = []
    for _, group in pdf[pdf[key].notna()].groupby(key):
        rows = [r for _, r in group.iterrows()]
        winners.append(min(rows, key=sort_key))
    return pd.DataFrame(winners)


@pytest.mark.parametrize("mapping", [CUSTOMER, PRODUCT, ORDER_HEADER, ORDER_DETAIL],
                         ids=lambda m: m.silver_table)
def test_latest_entity_matches_brute_force(spark, mapping):
    raw = entities.raw(spark, data_dir(ROOT), mapping)
    got = cleanse.latest_entity(raw, mapping)
    pdf = raw.toPandas()
    expected = brute_force_winners(pdf, mapping.key, mapping.recency, mapping.tie_breakers())
    cols = mapping.source_columns
    assert_same_rows(got.select(*cols).collect(),
                     [tuple(None if (not isinstance(v, str) and pd.isna(v)) else v for v in r)
                      for r in expected[cols].itertuples(index=False)])


def test_bronze_loads_keep_every_row_and_rename(spark):
    root = data_dir(ROOT)
    table = entities.bronze_order_header_load(spark, root)
    assert table.count() == entities.raw(spark, root, ORDER_HEADER).count()
    assert table.columns[:5] == ["sales_order_id", "order_date", "due_date", "ship_date", "status"]
    assert table.where("load_timestamp IS NULL").count() == 0
    assert table.select("load_timestamp").distinct().count() == 1


def test_silver_customer_lowercases_email_and_stamps_lineage(spark):
    table = entities.silver_customer(spark, data_dir(ROOT))
    assert table.where(F.col("email_address") != F.lower("email_address")).count() == 0
    assert {r[0] for r in table.select("source_system").distinct().collect()} == {"SQL_ONPREM"}
    assert table.count() == table.select("customer_id").distinct().count()


def test_merge_converges_for_any_batch_split(spark):
    raw = entities.raw(spark, data_dir(ROOT), CUSTOMER)
    # Made-up versions of one customer, tied on their date, with e-mail in mixed case.
    tied = raw.where("ModifiedDate is not null").limit(1).select(
        *[F.explode(F.array(*map(F.lit, ["zed@x.co", "Amy@x.co", "BOB@x.co"]))).alias(c)
          if c == "EmailAddress" else F.col(c) for c in raw.columns])
    rows = raw.unionByName(tied)
    once = cleanse.merge_latest(rows.limit(0), rows, CUSTOMER)
    for parts in ((2, 0, 1), (1, 2, 0)):
        current = rows.limit(0)
        for part in parts:
            batch = rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(3)) == part)
            current = cleanse.merge_latest(current, batch, CUSTOMER)
        assert_same_rows(current.collect(), once.collect())


def test_merge_job_is_idempotent(spark):
    root = data_dir(ROOT)
    first = entities.customer_merge_upsert(spark, root).collect()
    second = entities.customer_merge_upsert(spark, root).collect()
    assert_same_rows(second, first)


def test_quarantine_and_accepted_rows_add_up(spark):
    root = data_dir(ROOT)
    raw = entities.raw(spark, root, ORDER_HEADER)
    quarantined = entities.quarantine_order_header(spark, root)
    lake = Lakehouse.for_landing(spark, root)
    accepted = lake.read("silver", "sales_order_accepted")
    mandatory = [c.source for c in ORDER_HEADER.columns if not c.nullable]
    clean = raw.dropna(subset=mandatory)
    assert quarantined.count() + clean.count() == raw.count()
    assert accepted.count() == clean.select("SalesOrderID").distinct().count()


def test_source_profile_matches_pandas(spark):
    root = data_dir(ROOT)
    got = {(r["table_name"], r["column_name"]): (r["row_count"], r["null_count"], r["repeated_keys"])
           for r in entities.source_profile(spark, root).collect()}
    for table, key in entities.KEYED_EXTRACTS.items():
        pdf = pd.read_parquet(os.path.join(root, f"{table}.parquet"))
        counts = pdf[key].dropna().value_counts()
        repeated = int((counts > 1).sum())
        for column in pdf.columns:
            assert got[(table, column)] == (len(pdf), int(pdf[column].isna().sum()), repeated)


def test_entity_rules_catch_injected_defects(spark):
    # Made-up order lines for the test: one clean, one breaking every line rule.
    lines = spark.createDataFrame([
        (1, 10, 2, 100, Decimal("5.0000"), Decimal("0.1000"), Decimal("9.0000")),
        (2, 99, 0, 999, Decimal("0.0000"), Decimal("1.5000"), Decimal("1.0000")),
    ], "sales_order_id bigint, sales_order_detail_id bigint, order_qty smallint, product_id bigint, "
       "unit_price decimal(19,4), unit_price_discount decimal(19,4), line_total decimal(19,4)")
    orders = spark.createDataFrame([(1,)], "SalesOrderID bigint")
    products = spark.createDataFrame([(100,)], "ProductID bigint")
    got = sorted((r[0], r[1]) for r in exceptions.order_detail_exceptions(lines, orders, products).collect())
    assert got == [(99, "discount"), (99, "line_total_mismatch"), (99, "order_qty"),
                   (99, "orphan_order"), (99, "orphan_product"), (99, "unit_price")]


def test_validate_entities_reports_every_rule_per_layer(spark):
    results = entities.validate_entities(spark, data_dir(ROOT))
    names = {(r["layer"], r["table_name"], r["check_name"]) for r in results.collect()}
    assert ("Silver", "sales_order", "in_set:status_code") in names
    assert ("Silver", "sales_order_detail", "calculated:line_total") in names
    assert ("Silver", "customer", "pattern:email_address") in names
    assert ("Silver", "product", "references:product_category_id") in names
    assert ("Bronze", "sales_order_header", "not_null:status") in names
    assert results.where(F.col("passed").isNull()).count() == 0
    failing = {r["check_name"] for r in results.where(~F.col("passed")).collect()}
    assert "calculated:total_due" in failing and "references:customer_id" in failing


def test_enforce_schema_quarantines_nulls_and_values_that_do_not_fit(spark):
    # Made-up rows for the test: an amount that is not a number, and a missing date.
    rows = spark.createDataFrame(
        [(1, "12.50", "2024-01-01"), (2, "twelve", "2024-01-02"), (3, "3.00", None)],
        "id bigint, amount string, day string")
    declared = [("id", "id", T.LongType(), True), ("amount", "amount", T.DecimalType(19, 4), True),
                ("day", "order_date", T.DateType(), True)]
    accepted, quarantined = exceptions.enforce_schema(rows, declared, "id", "id")
    assert [r["id"] for r in accepted.collect()] == [1]
    assert accepted.schema["amount"].dataType == T.DecimalType(19, 4)
    assert sorted((r["id"], r["missing_columns"]) for r in quarantined.collect()) == [
        (2, "amount"), (3, "order_date")]


def test_load_bronze_keeps_every_row_of_every_extract(spark):
    from goldleaf.plans import ingest
    root = data_dir(ROOT)
    loaded = ingest.load_bronze(spark, root, ["raw_category", "raw_product"],
                                Lakehouse(spark, tempfile.mkdtemp(prefix="goldleaf-lake-")))
    for name, (table, rows) in loaded.items():
        assert rows == table.count() == entities.read_extract(spark, root, name).count()


def test_calculated_rule_and_variance_report_agree(spark):
    root = data_dir("sf0.01")
    results = entities.validate_entities(spark, root)
    flagged = results.where("table_name = 'sales_order_detail' AND check_name = 'calculated:line_total'")
    assert flagged.first()["violations"] == entities.line_total_variance(spark, root).count()
    totals = results.where("table_name = 'sales_order' AND check_name = 'calculated:total_due'")
    assert totals.first()["violations"] == entities.total_due_variance(spark, root).count()


def test_a_narrowed_mapping_keeps_the_winners(spark):
    for mapping, targets in ((ORDER_DETAIL, ["sales_order_id", "product_id"]), (ORDER_HEADER, ["order_date", "customer_id"]),
                             (PRODUCT, ["product_name"])):
        rows = spark.read.parquet(f"{data_dir(ROOT)}/{mapping.source_table}.parquet")
        wanted = [mapping.column_target(mapping.key), *targets]
        whole, narrow = (cleanse.silver_entity(rows, m, F.current_timestamp()).select(*wanted).collect()
                         for m in (mapping, mapping.up_to(*targets)))
        assert_same_rows(narrow, whole)


def test_orphans_and_order_lines_leave_unused_amounts_unread(spark):
    for job in (entities.orphan_records, entities.lines):
        plan = job(spark, data_dir(ROOT))._jdf.queryExecution().optimizedPlan().toString()
        assert not [line for line in plan.splitlines() if "TotalDue#" in line and "Relation [" not in line]
