"""The JDBC extractor asks the database for the key's bounds, then reads the whole table
in parallel key ranges.  The reader is replaced here by a fake, made up for the test, that
records the calls, since no database is running."""

from __future__ import annotations

from pyspark.sql import DataFrameReader

from goldleaf.sources import jdbc


class FakeJdbc:
    def __init__(self, spark, bounds):
        self.spark = spark
        self.bounds = bounds
        self.calls = []

    def __call__(self, reader, url, table, column=None, lowerBound=None, upperBound=None,
                 numPartitions=None, predicates=None, properties=None):
        self.calls.append(dict(table=table, column=column, lower=lowerBound, upper=upperBound,
                               partitions=numPartitions, properties=dict(properties or {})))
        if table.startswith("(SELECT MIN("):
            return self.spark.createDataFrame([self.bounds], "LO bigint, HI bigint")
        return self.spark.createDataFrame([(1,)], "id bigint")


def test_extract_reads_key_ranges_after_asking_for_bounds(spark, monkeypatch):
    fake = FakeJdbc(spark, (43659, 75123))
    monkeypatch.setattr(DataFrameReader, "jdbc", lambda reader, *a, **k: fake(reader, *a, **k))
    jdbc.extract_table(spark, "jdbc:example://db", "Sales.SalesOrderHeader", "SalesOrderID", 16)
    bounds, read = fake.calls
    assert "MIN(SalesOrderID)" in bounds["table"] and "FROM Sales.SalesOrderHeader" in bounds["table"]
    assert read == dict(table="Sales.SalesOrderHeader", column="SalesOrderID", lower=43659,
                        upper=75124, partitions=16, properties={"fetchsize": "10000"})


def test_empty_table_is_read_in_one_piece(spark, monkeypatch):
    fake = FakeJdbc(spark, (None, None))
    monkeypatch.setattr(DataFrameReader, "jdbc", lambda reader, *a, **k: fake(reader, *a, **k))
    jdbc.extract_table(spark, "jdbc:example://db", "t", "id", 8)
    assert fake.calls[-1]["column"] is None and fake.calls[-1]["table"] == "t"
