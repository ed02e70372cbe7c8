"""The whole entity refresh: four extracts through bronze and silver to gold sales analytics.

Bronze keeps every extract row and is always published.  Rows that lack a mandatory value, or
hold one that does not fit its declared type, are quarantined; the rest become silver.  The
four silver tables are checked together and published as one group, so that orders never
meet customers of another run.  Behind a closed gate the earlier tables stay as they are, and
gold, which is built from published silver only, is not built.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.operators import cleanse, exceptions, gold
from goldleaf.operators.checks import union_results
from goldleaf.operators.mapping import CUSTOMER, ORDER_DETAIL, ORDER_HEADER, PRODUCT
from goldleaf.plans import governance as governance_plans
from goldleaf.plans.entities import CATEGORY_EXTRACT, raw
from goldleaf.plans.pipeline import REFRESH_LOG, log_results
from goldleaf.runtime import RunContext, run_concurrently
from goldleaf.sources.lakehouse import Lakehouse
from goldleaf.sources.landing import read_extract

log = logging.getLogger(__name__)

MAPPINGS = (CUSTOMER, PRODUCT, ORDER_HEADER, ORDER_DETAIL)
QUARANTINE = "entity_quarantine"
OUTCOME = ("layer string, table_name string, row_count bigint, quarantined_rows bigint, "
           "broken_rules bigint, published boolean")


def rule_sets(silver: dict[str, DataFrame], categories: DataFrame) -> dict[str, exceptions.RuleSet]:
    """The rules of every silver table; parents are sought among these same silver rows."""
    customers = silver["customer"].select(F.col("customer_id").alias("CustomerID"))
    products = silver["product"].select(F.col("product_id").alias("ProductID"))
    orders = silver["sales_order"].select(F.col("sales_order_id").alias("SalesOrderID"))
    return {
        "customer": exceptions.customer_rules(silver["customer"]),
        "product": exceptions.product_rules(silver["product"], categories),
        "sales_order": exceptions.order_header_rules(silver["sales_order"], customers),
        "sales_order_detail": exceptions.order_detail_rules(silver["sales_order_detail"], orders, products),
    }


def refresh_entities(spark: SparkSession, root: str, lake: Lakehouse) -> list[tuple]:
    """Run the refresh from ``root`` into ``lake``; one ``OUTCOME`` row per target table.

    Only row counts and one result per rule reach the driver.
    """
    run = RunContext(run_id=governance_plans.next_run_id(
        governance_plans.seeded_log(lake, root, REFRESH_LOG)))
    stamp = run.timestamp()

    bronze = run_concurrently({m.bronze_table: (lambda m=m: lake.stage(
        cleanse.bronze_entity(raw(spark, root, m), m, stamp), "bronze", m.bronze_table, run))
        for m in MAPPINGS})
    lake.publish_group({("bronze", name): path for name, path in bronze.items()}, run)
    outcome = [("Bronze", name, lake.read("bronze", name).count(), 0, 0, True) for name in bronze]

    split = {m.silver_table: exceptions.enforce_schema(raw(spark, root, m), m.declared(), m.key, "key")
             for m in MAPPINGS}
    quarantined = union_results([
        rows.select(F.lit(name).alias("table_name"), F.col("key").cast("bigint").alias("key"), "missing_columns")
        for name, (_, rows) in split.items()])
    quarantined = lake.replace_table(quarantined, "audit", QUARANTINE, run)
    aside = {r["table_name"]: r["count"] for r in quarantined.groupBy("table_name").count().collect()}

    staged = run_concurrently({m.silver_table: (lambda m=m: lake.stage(
        cleanse.silver_entity(split[m.silver_table][0], m, stamp), "silver", m.silver_table, run))
        for m in MAPPINGS})
    silver = {name: lake.read_staged(path) for name, path in staged.items()}
    categories = read_extract(spark, root, CATEGORY_EXTRACT)
    results = lake.materialize(union_results([
        exceptions.rule_results(rules, "Silver", name)
        for name, rules in rule_sets(silver, categories).items()]), "entity_rules")
    log_results(lake, results, run)
    broken = {r["table_name"]: r["n"] for r in results.groupBy("table_name").agg(
        F.sum("violations").alias("n")).collect()}
    is_open = not any(broken.values())
    log.info("run %d, rows breaking silver rules: %s", run.run_id, broken)
    outcome += [("Silver", name, rows.count(), aside.get(name, 0), broken[name], is_open)
                for name, rows in silver.items()]
    if not is_open:
        return [*outcome, ("Gold", "sales_analytics", None, 0, 0, False)]

    lake.publish_group({("silver", name): path for name, path in staged.items()}, run)
    lines = gold.sales_lines(lake.read("silver", "sales_order_detail"), lake.read("silver", "sales_order"),
                             lake.read("silver", "product"), categories)
    analytics = lake.replace_table(gold.sales_analytics(lines), "gold", "sales_analytics", run)
    return [*outcome, ("Gold", "sales_analytics", analytics.count(), 0, 0, True)]


def entity_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run the entity refresh: each target table's rows, quarantined rows, rows breaking a
    rule (once per rule), and whether it was published."""
    outcome = refresh_entities(spark, root, Lakehouse.for_landing(spark, root))
    return spark.createDataFrame(outcome, OUTCOME)
