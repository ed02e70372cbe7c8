"""Bronze conformance: values the expected schema cannot hold, and columns it does not
name, are kept in ``_rescued_data`` while every row stays."""

from __future__ import annotations

import json

from goldleaf.sources.landing import SALES_SCHEMA, rescue_columns


def test_rescued_data_holds_uncastable_values_and_unexpected_columns(spark):
    # Made-up extract rows for the test: text in numeric fields and an extra column.
    raw = spark.createDataFrame(
        [("7", "Desk", "Home", "12.50", "2024-01-01 10:00:00", "10", None),
         ("x7", "Desk", "Home", "lots", "2024-01-01 10:00:00", "10", "call back")],
        "OrderID string, Product string, Category string, Amount string, "
        "OrderDate string, CustomerID string, Note string")
    out = rescue_columns(raw, SALES_SCHEMA)
    assert out.columns == [f.name for f in SALES_SCHEMA.fields] + ["_rescued_data"]
    assert [f.dataType for f in out.schema.fields[:6]] == [f.dataType for f in SALES_SCHEMA.fields]
    rows = {r["OrderID"]: r for r in out.collect()}
    clean, dirty = rows[7], rows[None]
    assert clean["_rescued_data"] is None
    assert json.loads(dirty["_rescued_data"]) == {"OrderID": "x7", "Amount": "lots",
                                                  "Note": "call back"}
    assert out.count() == raw.count()


def test_matching_file_schema_rescues_nothing(spark):
    raw = spark.createDataFrame([], SALES_SCHEMA)
    out = rescue_columns(raw, SALES_SCHEMA)
    assert out.schema["_rescued_data"].dataType.simpleString() == "string"
