"""Streaming ingestion ends where the batch jobs end, whatever the batch boundaries,
arrival order or restarts."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from goldleaf.operators import cleanse, gold
from goldleaf.sources.lakehouse import Lakehouse
from goldleaf.streaming import sales_stream
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def split_landing(source_root: str, parts: int) -> str:
    """A landing folder where the sales extract arrives as ``parts`` files, in file order
    (slices of the real extract, so late rows and corrections fall in later files)."""
    folder = tempfile.mkdtemp(prefix="goldleaf-landing-")
    table = pq.read_table(os.path.join(source_root, "raw_sales.parquet"))
    size = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"raw_sales-{i:03d}.parquet"))
    return folder


def batch_silver(spark, folder):
    return cleanse.latest_sales(spark.read.parquet(os.path.join(folder, "raw_sales-*.parquet")))


@pytest.fixture(scope="module")
def landing():
    return split_landing(data_dir("odd"), 4)


def test_bronze_append_is_exactly_once_across_restarts(spark, landing):
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="goldleaf-lake-"))
    first = sales_stream.bronze_append(spark, landing, lake, files_per_batch=1)
    again = sales_stream.bronze_append(spark, landing, lake, files_per_batch=1)
    raw = spark.read.parquet(os.path.join(landing, "raw_sales-*.parquet"))
    cols = cleanse.SALES_COLUMNS
    assert_same_rows(again.select(*cols).collect(), raw.select(*cols).collect())
    assert first.count() == again.count() == raw.count()
    assert again.where("_rescued_data IS NOT NULL").count() == 0


def test_silver_upsert_matches_batch_silver(spark, landing):
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="goldleaf-lake-"))
    streamed = sales_stream.silver_upsert(spark, landing, lake, files_per_batch=1)
    streamed = sales_stream.silver_upsert(spark, landing, lake, files_per_batch=1)
    assert_same_rows(streamed.collect(), batch_silver(spark, landing).collect())
    # one published version per micro-batch: four files, four batches, none replayed
    markers = os.listdir(lake.table_dir("silver", "sales_stream").replace("file:", "") + "/_buckets")
    assert len([m for m in markers if m.endswith(".txt")]) == 4


def test_daily_summary_revises_days_like_a_full_rebuild(spark, landing):
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="goldleaf-lake-"))
    streamed = sales_stream.daily_summary(spark, landing, lake, files_per_batch=1)
    batch = gold.daily_sales_summary(batch_silver(spark, landing))
    assert_same_rows(streamed.collect(), batch.collect())


def test_restart_with_a_fresh_catalog_finds_the_bucketed_state(spark, landing):
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="goldleaf-lake-"))
    first = sales_stream.silver_upsert(spark, landing, lake, files_per_batch=1).collect()
    lake.retire_table("silver", "sales_stream")
    again = sales_stream.silver_upsert(spark, landing, lake, files_per_batch=1)
    assert_same_rows(again.collect(), first)
    assert_same_rows(again.collect(), batch_silver(spark, landing).collect())


def test_daily_state_keeps_each_sales_row_once(spark, landing):
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="goldleaf-lake-"))
    sales_stream.daily_summary(spark, landing, lake, files_per_batch=2)
    stored = [name for name in os.listdir(f"{lake.storage_root}/silver") if "Amount" in lake.read("silver", name).columns]
    assert stored == [sales_stream.ORDERS_BY_DAY]


def test_daily_summary_goes_on_from_whole_rows_stored_by_order(spark, landing):
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="goldleaf-lake-"))
    names, later = sorted(os.listdir(landing)), tempfile.mkdtemp(prefix="goldleaf-landing-")
    for name in names[2:]:
        shutil.copy(os.path.join(landing, name), later)
    rows = cleanse.latest_sales(spark.read.parquet(*[os.path.join(landing, name) for name in names[:2]]))
    dated = rows.withColumn("order_date", F.col("OrderDate").cast("date"))
    lake.upsert(rows, "silver", "sales_daily_orders", "OrderID", lambda current, new: new)
    lake.upsert(dated, "silver", sales_stream.ORDERS_BY_DAY, "order_date", lambda current, new: new)
    lake.replace_table(gold.daily_sales_summary(rows), "gold", "daily_sales_stream")
    streamed = sales_stream.daily_summary(spark, later, lake)
    assert_same_rows(streamed.collect(), gold.daily_sales_summary(batch_silver(spark, landing)).collect())
