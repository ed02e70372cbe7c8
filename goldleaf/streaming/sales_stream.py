"""Continuous ingestion of the sales extract as files arrive in the landing folder.

Three streaming jobs share one source (``<table>.parquet`` and its numbered files):

* ``bronze_append``: every arriving row is appended to bronze exactly once.  Spark's
  file sink commits each micro-batch in its ``_spark_metadata`` log together with the
  checkpoint, so a stop or crash at any point neither loses nor repeats rows.
* ``silver_upsert``: each micro-batch is reduced to its latest row per order and
  upserted into silver, rewriting only the hash buckets of its orders.  Latest-wins is
  idempotent, so a replayed batch changes nothing and a late row with an older date
  never replaces a newer one.
* ``daily_summary``: the same upsert, after which only the order dates the batch
  touched (its own dates and the dates of the rows it replaced) are recomputed, from
  state bucketed by date, and swapped into the daily summary.

Progress lives in a checkpoint under the shared ``spark.checkpoint.dir`` (or, when the
session names none, under the lakehouse's own storage), so a restart resumes where the
last committed batch ended.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.operators import cleanse, gold
from goldleaf.runtime import RunContext, shared_folder
from goldleaf.sources.lakehouse import BUCKET, Lakehouse, bucket_ids
from goldleaf.sources.landing import SALES_SCHEMA, rescue_columns

SALES_EXTRACT = "raw_sales"

# Hash buckets of the streaming state tables; a micro-batch rewrites only its buckets.
ORDER_BUCKETS = 64

# State of the daily summary: the latest row per order, by date, and each order's date.
ORDERS_BY_DAY, ORDER_DAYS = "sales_daily_by_date", "sales_daily_order_days"

# Arriving files taken per micro-batch: larger batches spread each bucket rewrite over more
# rows.
FILES_PER_BATCH = 100


def arriving_files(root: str, table: str) -> str:
    """Glob of the files of ``table`` landing in ``root``: ``<table>.parquet`` and numbered
    ones (``<table>-001.parquet``), but no other table whose name starts alike."""
    return f"{root.rstrip('/')}/{table}{{,[-_.][0-9]*}}.parquet"


def sales_stream(spark: SparkSession, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The sales extract as a stream of arriving files, oldest first, at most
    ``files_per_batch`` files per micro-batch."""
    pattern = arriving_files(root, SALES_EXTRACT)
    schema = spark.read.parquet(pattern).schema
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(pattern)
    )


def checkpoint_location(spark: SparkSession, lake: Lakehouse, name: str) -> str:
    base = shared_folder(spark, f"{lake.storage_root}/_checkpoints")
    # Named after the whole storage location: warehouses may share a checkpoint folder.
    digest = hashlib.sha1(lake.storage_root.encode()).hexdigest()[:16]
    return f"{base}/streams/{digest}/{name}"


def bronze_append(spark: SparkSession, root: str, lake: Lakehouse,
                  files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Append arriving sales rows to ``bronze.sales_stream`` exactly once; returns the table."""
    target = lake.table_dir("bronze", "sales_stream")
    query = (
        rescue_columns(sales_stream(spark, root, files_per_batch), SALES_SCHEMA)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_location(spark, lake, "bronze_sales"))
        .trigger(availableNow=True)
        .start(target)
    )
    query.awaitTermination()
    return spark.read.parquet(target)


def _latest(current: DataFrame, incoming: DataFrame) -> DataFrame:
    return cleanse.latest_sales(current.unionByName(incoming.select(*current.columns)))


def silver_upsert(spark: SparkSession, root: str, lake: Lakehouse,
                  buckets: int = ORDER_BUCKETS, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Keep ``silver.sales_stream`` at the latest row per order as files arrive.

    The table is bucketed by order id; a micro-batch rewrites only the buckets of its
    own orders.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        lake.upsert(cleanse.latest_sales(batch), "silver", "sales_stream", "OrderID", _latest,
                    buckets, RunContext())

    query = (
        sales_stream(spark, root, files_per_batch).writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint_location(spark, lake, "silver_sales"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not lake.bucketed_exists("silver", "sales_stream"):
        return spark.createDataFrame([], SALES_SCHEMA)
    return lake.read("silver", "sales_stream").drop(BUCKET)


def daily_summary(spark: SparkSession, root: str, lake: Lakehouse,
                  buckets: int = ORDER_BUCKETS, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Maintain ``gold.daily_sales_stream`` from the arriving sales, revising only the
    days that a batch touches (late rows and corrections included).

    Two bucketed states keep the work proportional to the batch: the latest row per
    order, bucketed by order date (to recompute a day from its bucket alone), and the date
    of each order, bucketed by order id (to find the rows that a batch replaces).  The gold
    table holds one row per calendar day, so rewriting it is bounded by the calendar.
    """
    day = F.col("OrderDate").cast("date")
    # Tables made before orders were kept by date alone hold their whole rows under this name.
    if lake.bucketed_exists("silver", "sales_daily_orders") and not lake.bucketed_exists("silver", ORDER_DAYS):
        stored = lake.read("silver", "sales_daily_orders").select("OrderID", day.alias("order_date"))
        lake.upsert(stored, "silver", ORDER_DAYS, "OrderID", lambda current, new: new, buckets)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        run = RunContext()
        incoming = lake.materialize(cleanse.latest_sales(batch), "sales_batch")
        replaced = incoming.select("OrderID")
        no_rows = incoming.withColumn("order_date", day).limit(0)
        placed = lake.read_buckets("silver", ORDER_DAYS, bucket_ids(incoming, "OrderID", buckets),
                                   no_rows.select("OrderID", "order_date"))
        old_days = lake.materialize(placed.join(replaced, "OrderID", "left_semi").select("order_date").distinct(),
                                    "sales_old_days")
        old_buckets = bucket_ids(old_days, "order_date", buckets)
        winners = incoming
        if old_buckets:
            previous = lake.read_buckets("silver", ORDERS_BY_DAY, old_buckets, no_rows)
            previous = previous.join(replaced, "OrderID", "left_semi").drop("order_date")
            winners = lake.materialize(_latest(previous, incoming), "sales_winners")
        days = lake.materialize(old_days.unionByName(winners.select(day.alias("order_date"))).distinct(), "sales_days")
        day_buckets = bucket_ids(days, "order_date", buckets)

        def regroup(current: DataFrame, new_rows: DataFrame) -> DataFrame:
            return current.join(replaced, "OrderID", "left_anti").unionByName(
                new_rows.select(*current.columns))

        dated = winners.withColumn("order_date", day)
        lake.upsert(dated, "silver", ORDERS_BY_DAY, "order_date", regroup, buckets, run,
                    touched=day_buckets)

        rows = lake.read_buckets("silver", ORDERS_BY_DAY, day_buckets, dated.limit(0))
        rows = rows.join(days, rows["order_date"].eqNullSafe(days["order_date"]), "left_semi")
        recomputed = gold.daily_sales_summary(rows.drop("order_date"))
        published = lake.read_or_empty("gold", "daily_sales_stream", recomputed.limit(0))
        kept = published.join(days, published["order_date"].eqNullSafe(days["order_date"]),
                              "left_anti")
        lake.replace_table(kept.unionByName(recomputed), "gold", "daily_sales_stream", run)
        # Last, since a replayed batch finds here which days its orders were counted on.
        lake.upsert(dated.select("OrderID", "order_date"), "silver", ORDER_DAYS, "OrderID", regroup, buckets, run)

    query = (
        sales_stream(spark, root, files_per_batch).writeStream.foreachBatch(refresh)
        .option("checkpointLocation", checkpoint_location(spark, lake, "daily_sales"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return lake.read("gold", "daily_sales_stream")
