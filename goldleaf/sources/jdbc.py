"""Full extraction of a relational source table over JDBC, in parallel key ranges.

The key's bounds come from one aggregate query pushed down to the database; Spark then
reads ``partitions`` ranges of the key concurrently, one connection per task.  Every row
is read exactly once: the first and last ranges are open-ended, so rows outside the
bounds (or with a null key) still land in a partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, key: str,
               properties: dict[str, str] | None = None) -> tuple[int | None, int | None]:
    """Smallest and largest value of the integer ``key``, computed by the database."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).first()
    values = {name.lower(): value for name, value in row.asDict().items()}
    return values["lo"], values["hi"]


def extract_table(spark: SparkSession, url: str, table: str, key: str, partitions: int,
                  properties: dict[str, str] | None = None, fetch_size: int = 10000) -> DataFrame:
    """Read the whole of ``table`` in ``partitions`` parallel ranges of ``key``."""
    options = dict(properties or {})
    options.setdefault("fetchsize", str(fetch_size))
    lo, hi = key_bounds(spark, url, table, key, options)
    if lo is None:
        return spark.read.jdbc(url, table, properties=options)
    return spark.read.jdbc(url, table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=max(1, partitions), properties=options)
