"""Jobs of the four-entity order model (customer, product, order header, order detail).

Each is a function of ``(spark, landing_root)``.  Silver entities are built from the raw
extracts in the same plan; jobs whose purpose is a table write it to the lakehouse and
return the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from goldleaf.operators import (cleanse, exceptions, gold, profile, revenue_bridge, sketches, suites,
                                versions)
from goldleaf.operators.checks import Check, run_suite, union_results
from goldleaf.operators.dedup import smallest_first
from goldleaf.operators.mapping import (
    CUSTOMER,
    ORDER_DETAIL,
    ORDER_HEADER,
    PRODUCT,
    EntityMapping,
    apply_mapping,
)
from goldleaf.runtime import RunContext, run_concurrently
from goldleaf.sources.lakehouse import Lakehouse
from goldleaf.sources.landing import read_extract

CATEGORY_EXTRACT = "raw_category"

KEYED_EXTRACTS = {
    "raw_sales": "OrderID",
    "raw_customer": "CustomerID",
    "raw_product": "ProductID",
    "raw_order_header": "SalesOrderID",
    "raw_order_detail": "SalesOrderDetailID",
}


def raw(spark: SparkSession, root: str, mapping: EntityMapping) -> DataFrame:
    """The landed extract of an entity."""
    return read_extract(spark, root, mapping.source_table)


def silver(spark: SparkSession, root: str, mapping: EntityMapping,
           run: RunContext | None = None) -> DataFrame:
    """The silver rows of an entity, built from its extract."""
    run = run or RunContext()
    return cleanse.silver_entity(raw(spark, root, mapping), mapping, run.timestamp())


def shared_silver(spark: SparkSession, root: str, mapping: EntityMapping,
                  run: RunContext | None = None) -> DataFrame:
    """An entity's silver rows computed once and read back from shared storage, for jobs
    that consume them several times."""
    return Lakehouse.for_landing(spark, root).materialize(silver(spark, root, mapping, run),
                                                          f"silver_{mapping.silver_table}")


def _write(spark: SparkSession, root: str, df: DataFrame, layer: str, name: str,
           run: RunContext) -> DataFrame:
    return Lakehouse.for_landing(spark, root).replace_table(df, layer, name, run)


# -- bronze ------------------------------------------------------------------------------
def _load_bronze(spark: SparkSession, root: str, mapping: EntityMapping) -> DataFrame:
    run = RunContext()
    bronze = cleanse.bronze_entity(raw(spark, root, mapping), mapping, run.timestamp())
    return _write(spark, root, bronze, "bronze", mapping.bronze_table, run)


def bronze_customer_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the customer extract into bronze: target names, load timestamp, source system."""
    return _load_bronze(spark, root, CUSTOMER)


def bronze_product_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the product extract into bronze: target names and a load timestamp."""
    return _load_bronze(spark, root, PRODUCT)


def bronze_order_header_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the order header extract into bronze: target names and a load timestamp."""
    return _load_bronze(spark, root, ORDER_HEADER)


def bronze_order_detail_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the order line extract into bronze: target names and a load timestamp."""
    return _load_bronze(spark, root, ORDER_DETAIL)


# -- silver ------------------------------------------------------------------------------
def _build_silver(spark: SparkSession, root: str, mapping: EntityMapping) -> DataFrame:
    run = RunContext()
    return _write(spark, root, silver(spark, root, mapping, run), "silver", mapping.silver_table, run)


def silver_customer(spark: SparkSession, root: str) -> DataFrame:
    """Write silver customers: the current row per customer, e-mail in lower case."""
    return _build_silver(spark, root, CUSTOMER)


def silver_product(spark: SparkSession, root: str) -> DataFrame:
    """Write silver products: the current row per product, product number in upper case."""
    return _build_silver(spark, root, PRODUCT)


def silver_sales_order(spark: SparkSession, root: str) -> DataFrame:
    """Write silver orders: one row per order, dates without time, status as status_code."""
    return _build_silver(spark, root, ORDER_HEADER)


def silver_order_detail(spark: SparkSession, root: str) -> DataFrame:
    """Write silver order lines: one row per order line id."""
    return _build_silver(spark, root, ORDER_DETAIL)


def customer_merge_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the customer extract into ``silver.customer_merged`` in place.

    New customers are inserted and a customer is updated only when its incoming row is
    newer.  The stored rows keep their source values, by which versions are compared, and
    are shaped as silver customers when read.  The table is bucketed by customer id, so a merge rewrites only the buckets
    its customers fall in.  Merging is idempotent: a rerun leaves the table unchanged,
    and any split of the extract into batches, in any order, gives the same table.
    """
    lake = Lakehouse.for_landing(spark, root)
    run = RunContext()
    incoming = cleanse.latest_entity(raw(spark, root, CUSTOMER), CUSTOMER)
    merged = lake.upsert(incoming, "silver", "customer_merged", CUSTOMER.key,
                         lambda current, new: cleanse.merge_latest(current, new, CUSTOMER), run=run)
    return cleanse.silver_entity(merged, CUSTOMER, run.timestamp()).drop("load_timestamp")


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Write ``silver.customer_history``: every version of a customer's details with the time
    span in which it held.  The current versions are those of silver customers."""
    run = RunContext()
    extract = raw(spark, root, CUSTOMER).select(*CUSTOMER.source_columns)
    rows = versions.one_row_per_version(extract, CUSTOMER.key, CUSTOMER.recency,
                                        smallest_first(CUSTOMER.tie_breakers()))
    details = [CUSTOMER.column_target(c) for c in CUSTOMER.tie_breakers()]
    history = versions.version_spans(apply_mapping(rows, CUSTOMER, "silver"), "customer_id",
                                     "modified_date", details)
    return _write(spark, root, history, "silver", "customer_history", run)


# -- gold and analytics -----------------------------------------------------------------------
def lines(spark: SparkSession, root: str) -> DataFrame:
    """Silver order lines with their order's date and customer, product and category names."""
    run = RunContext()
    return gold.sales_lines(
        silver(spark, root, ORDER_DETAIL, run),
        silver(spark, root, ORDER_HEADER.up_to("order_date", "customer_id"), run),
        silver(spark, root, PRODUCT, run),
        read_extract(spark, root, CATEGORY_EXTRACT),
    )


def sales_lines(spark: SparkSession, root: str) -> DataFrame:
    """Silver order lines with their order date, customer, product name and category name."""
    return lines(spark, root)


def revenue_by_category_tree(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per top-level category and subcategory, with subtotals and a grand total."""
    run = RunContext()
    category = read_extract(spark, root, CATEGORY_EXTRACT)
    placed = gold.sales_lines(
        silver(spark, root, ORDER_DETAIL, run), silver(spark, root, ORDER_HEADER, run),
        silver(spark, root, PRODUCT, run), category, keep_category_id=True)
    return gold.revenue_by_category_tree(placed, category)


def gold_sales_analytics(spark: SparkSession, root: str) -> DataFrame:
    """Write ``gold.sales_analytics``."""
    run = RunContext()
    return _write(spark, root, gold.sales_analytics(lines(spark, root)), "gold", "sales_analytics",
                  run)


def sales_analytics(spark: SparkSession, root: str) -> DataFrame:
    """The sales analytics aggregate without writing it (no audit column)."""
    return gold.sales_analytics(lines(spark, root))


def order_revenue_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Per month, how the orders' stored sub totals become the revenue of gold sales analytics."""
    header, detail, product = (shared_silver(spark, root, m) for m in (ORDER_HEADER, ORDER_DETAIL, PRODUCT))
    placed = gold.sales_lines(detail, header, product, read_extract(spark, root, CATEGORY_EXTRACT))
    return revenue_bridge.order_revenue_bridge(header, detail, product, gold.sales_analytics(placed))


def top_products_by_month(spark: SparkSession, root: str) -> DataFrame:
    """The five product names with the highest revenue in each calendar month."""
    return gold.top_products_by_month(lines(spark, root))


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    """The ten products with the most order lines, with their line counts."""
    return sketches.top_frequent(raw(spark, root, ORDER_DETAIL), "ProductID", 10, "lines")


# -- exceptions, orphans, variances ------------------------------------------------------------
def orphan_records(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows whose non-null foreign key has no row in the parent extract."""
    run = RunContext()
    detail = shared_silver(spark, root, ORDER_DETAIL.up_to("sales_order_id", "product_id"), run)
    header = silver(spark, root, ORDER_HEADER.up_to("customer_id"), run)
    product = silver(spark, root, PRODUCT, run)
    return union_results([
        exceptions.orphan_records(detail, "sales_order_detail_id", "sales_order_id",
                                  raw(spark, root, ORDER_HEADER), "SalesOrderID", "detail_order"),
        exceptions.orphan_records(detail, "sales_order_detail_id", "product_id",
                                  raw(spark, root, PRODUCT), "ProductID", "detail_product"),
        exceptions.orphan_records(header, "sales_order_id", "customer_id",
                                  raw(spark, root, CUSTOMER), "CustomerID", "order_customer"),
        exceptions.orphan_records(product, "product_id", "product_category_id",
                                  read_extract(spark, root, CATEGORY_EXTRACT), "ProductCategoryID",
                                  "product_category"),
    ])


def customer_exceptions(spark: SparkSession, root: str) -> DataFrame:
    """Each silver customer and customer rule it breaks."""
    return exceptions.customer_exceptions(silver(spark, root, CUSTOMER))


def product_exceptions(spark: SparkSession, root: str) -> DataFrame:
    """Each silver product and product rule it breaks."""
    return exceptions.product_exceptions(silver(spark, root, PRODUCT),
                                         read_extract(spark, root, CATEGORY_EXTRACT))


def order_header_exceptions(spark: SparkSession, root: str) -> DataFrame:
    """Each silver order and order header rule it breaks."""
    return exceptions.order_header_exceptions(silver(spark, root, ORDER_HEADER),
                                              raw(spark, root, CUSTOMER))


def order_detail_exceptions(spark: SparkSession, root: str) -> DataFrame:
    """Each silver order line and order line rule it breaks."""
    return exceptions.order_detail_exceptions(silver(spark, root, ORDER_DETAIL),
                                              raw(spark, root, ORDER_HEADER),
                                              raw(spark, root, PRODUCT))


def total_due_variance(spark: SparkSession, root: str) -> DataFrame:
    """Silver orders whose total due differs from its parts, with the variance."""
    return exceptions.total_due_variance(silver(spark, root, ORDER_HEADER))


def line_total_variance(spark: SparkSession, root: str) -> DataFrame:
    """Silver order lines whose line total differs from its formula, with the variance."""
    return exceptions.line_total_variance(silver(spark, root, ORDER_DETAIL))


def quarantine_order_header(spark: SparkSession, root: str) -> DataFrame:
    """Enforce the header's declared schema: accepted rows go on to silver; rows lacking a
    mandatory value, or holding one that does not fit its declared type, go to
    ``audit.sales_order_quarantine`` with the target names of those columns."""
    header = raw(spark, root, ORDER_HEADER)
    accepted, quarantined = exceptions.enforce_schema(header, ORDER_HEADER.declared(), "SalesOrderID",
                                                      "sales_order_id")
    run = RunContext()
    lake = Lakehouse.for_landing(spark, root)
    lake.replace_table(cleanse.silver_entity(accepted, ORDER_HEADER, run.timestamp()), "silver",
                       "sales_order_accepted", run)
    return lake.replace_table(quarantined, "audit", "sales_order_quarantine", run)


# -- profiling, schema and rule checks -------------------------------------------------------
def _keyed(spark: SparkSession, root: str) -> dict[str, tuple[DataFrame, str]]:
    return {name: (read_extract(spark, root, name), key) for name, key in KEYED_EXTRACTS.items()}


def source_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, nulls per column and repeated keys of each source extract."""
    return profile.source_profile(_keyed(spark, root))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every key value occurring more than once in a source extract, with its count."""
    return profile.duplicate_keys_of(_keyed(spark, root))


def schema_conformance(spark: SparkSession, root: str) -> DataFrame:
    """Silver columns whose type or nullability differs from the declared schema."""
    run = RunContext()
    return union_results([
        suites.schema_conformance(silver(spark, root, m, run), m.silver_table,
                                  suites.declared_schema(m))
        for m in (CUSTOMER, PRODUCT, ORDER_HEADER, ORDER_DETAIL)
    ])


def validate_entities(spark: SparkSession, root: str) -> DataFrame:
    """Every mapping rule of the four entities as one result per rule and layer."""
    run = RunContext()
    parents = {
        "category": read_extract(spark, root, CATEGORY_EXTRACT),
        "customer": raw(spark, root, CUSTOMER),
        "order_header": raw(spark, root, ORDER_HEADER),
        "product": raw(spark, root, PRODUCT),
    }
    mappings = (CUSTOMER, PRODUCT, ORDER_HEADER, ORDER_DETAIL)
    silvers = run_concurrently({m.silver_table: (lambda m=m: shared_silver(spark, root, m, run))
                                for m in mappings})
    results = []
    for m in mappings:
        bronze = cleanse.bronze_entity(raw(spark, root, m), m, run.timestamp())
        checks: list[Check] = suites.entity_checks(m, "bronze", parents)
        results.append(run_suite(bronze, "Bronze", m.bronze_table, checks))
        results.append(run_suite(silvers[m.silver_table], "Silver", m.silver_table,
                                 suites.entity_checks(m, "silver", parents)))
    return union_results(results)
