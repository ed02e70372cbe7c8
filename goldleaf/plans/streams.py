"""Streaming jobs of the flat sales model as functions of ``(spark, landing_root)``.

Each drains the files available in the landing folder (``availableNow``) and returns the
resulting table; run again, it resumes from its checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from goldleaf.sources.lakehouse import Lakehouse
from goldleaf.streaming import sales_stream


def stream_bronze_sales_append(spark: SparkSession, root: str) -> DataFrame:
    """Drain arriving sales files into bronze, each row exactly once."""
    return sales_stream.bronze_append(spark, root, Lakehouse.for_landing(spark, root))


def stream_silver_sales_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Drain arriving sales files into silver, keeping the latest row per order."""
    return sales_stream.silver_upsert(spark, root, Lakehouse.for_landing(spark, root))


def stream_daily_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """Drain arriving sales files into the daily summary, revising touched days."""
    return sales_stream.daily_summary(spark, root, Lakehouse.for_landing(spark, root))
