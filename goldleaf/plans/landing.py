"""Reconciliation of a landed bronze copy against its source extract (order header).

The copy tool lands the order header under target names with a ``load_timestamp``; these
jobs check that nothing was lost, repeated, nulled or changed in transit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.operators import cleanse, reconcile
from goldleaf.operators.mapping import ORDER_HEADER, target_name
from goldleaf.plans.entities import silver
from goldleaf.sources.lakehouse import Lakehouse
from goldleaf.sources.landing import read_extract

LANDED_HEADER = "landed_order_header"

# Source column and bronze column of each shared order header column, in source order.
SOURCE_COLUMNS = [c.source for c in ORDER_HEADER.columns]
BRONZE_COLUMNS = [target_name(c, "bronze") for c in ORDER_HEADER.columns]
KEY_AND_DATES = [("sales_order_id", "SalesOrderID"), ("customer_id", "CustomerID"),
                 ("order_date", "OrderDate"), ("due_date", "DueDate"), ("ship_date", "ShipDate")]


def _source(spark: SparkSession, root: str) -> DataFrame:
    return read_extract(spark, root, ORDER_HEADER.source_table)


def _landed(spark: SparkSession, root: str) -> DataFrame:
    return read_extract(spark, root, LANDED_HEADER)


def recon_source_bronze_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of the source order header and its landed copy."""
    return reconcile.recon_source_counts(_source(spark, root), _landed(spark, root))


def recon_null_drift(spark: SparkSession, root: str) -> DataFrame:
    """Nulls per key and date column on each side; landing may not add any."""
    return reconcile.recon_null_drift(_source(spark, root), _landed(spark, root), KEY_AND_DATES)


def recon_duplicate_drift(spark: SparkSession, root: str) -> DataFrame:
    """Order ids repeated more often in the landed copy than in the source."""
    return reconcile.recon_duplicate_drift(_source(spark, root), "SalesOrderID",
                                           _landed(spark, root), "sales_order_id", "sales_order_id")


def recon_load_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows missing their load timestamp."""
    return reconcile.recon_load_timestamp(_landed(spark, root))


def recon_checksum(spark: SparkSession, root: str) -> DataFrame:
    """Order-independent checksums of the source and the landed copy, and whether they agree."""
    return reconcile.recon_checksum(_source(spark, root), SOURCE_COLUMNS, _landed(spark, root),
                                    BRONZE_COLUMNS)


def recon_row_diff(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose copy count differs between the source and the landed copy."""
    return reconcile.recon_row_diff(_source(spark, root), SOURCE_COLUMNS, _landed(spark, root),
                                    BRONZE_COLUMNS)


def recon_spot_check(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild silver orders for a tenth of the order ids and compare with silver."""
    def rebuild(rows: DataFrame) -> DataFrame:
        unstamped = F.lit(None).cast("timestamp")
        return cleanse.silver_entity(rows, ORDER_HEADER, unstamped).drop("load_timestamp")

    lake = Lakehouse.for_landing(spark, root)
    return reconcile.recon_spot_check(_source(spark, root), silver(spark, root, ORDER_HEADER),
                                      "SalesOrderID", "sales_order_id", rebuild,
                                      keep=lambda sample: lake.materialize(sample, "spot_sample"))

