"""Bucketed upserts that stop half way lose nothing once they are retried."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from goldleaf.operators.dedup import latest_per_key, newest_first
from goldleaf.sources.lakehouse import Lakehouse


def _latest(current, incoming):
    return latest_per_key(current.unionByName(incoming), ["id"], newest_first("version", []))


def _upsert(lake, rows, buckets=8):
    return lake.upsert(rows, "silver", "upsert_probe", "id", _latest, buckets)


@pytest.mark.parametrize("calls", [1, 4])
def test_stop_while_publishing_loses_no_rows(spark, monkeypatch, calls):
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="goldleaf-lake-"))
    _upsert(lake, spark.range(200).withColumn("version", F.lit(1)))
    batch = spark.range(100, 300).withColumn("version", F.lit(2))
    original, seen = type(spark).sql, []

    def stopping(self, query, *args, **kwargs):
        if query.startswith("ALTER TABLE") and "upsert_probe" in query:
            seen.append(query)
            if len(seen) == calls:
                raise RuntimeError("stopped")
        return original(self, query, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(type(spark), "sql", stopping)
        with pytest.raises(RuntimeError):
            _upsert(lake, batch)
    spark.catalog.refreshTable(lake.qualified("silver", "upsert_probe"))
    assert lake.read("silver", "upsert_probe").where("id < 200").count() == 200
    rows = {(r.id, r.version) for r in _upsert(lake, batch).collect()}
    assert rows == {(i, 1 if i < 100 else 2) for i in range(300)}


def test_another_bucket_count_is_refused(spark):
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="goldleaf-lake-"))
    rows = spark.range(50).withColumn("version", F.lit(1))
    _upsert(lake, rows)
    with pytest.raises(ValueError, match="8 buckets"):
        _upsert(lake, rows, buckets=16)


def test_new_catalog_finds_a_table_with_an_emptied_bucket(spark):
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="goldleaf-lake-"))
    rows = spark.range(50).withColumn("version", F.lit(1))
    _upsert(lake, rows)
    gone = lake.upsert(rows.where("id = 7"), "silver", "upsert_probe", "id",
                       lambda current, incoming: current.limit(0), 8)
    left = gone.count()
    lake.retire_table("silver", "upsert_probe")
    assert lake.bucketed_exists("silver", "upsert_probe")
    assert lake.read("silver", "upsert_probe").count() == left < 50
