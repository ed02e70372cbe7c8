"""A hand-sized sales extract whose every row has a known fate (made up for the tests)."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import types as T

SCHEMA = T.StructType([
    T.StructField("OrderID", T.LongType()),
    T.StructField("Product", T.StringType()),
    T.StructField("Category", T.StringType()),
    T.StructField("Amount", T.DecimalType(19, 4)),
    T.StructField("OrderDate", T.TimestampNTZType()),
    T.StructField("CustomerID", T.LongType()),
])


def d(text: str) -> Decimal:
    return Decimal(text)


def t(text: str) -> datetime:
    return datetime.fromisoformat(text)


# (row, fate): superseded rows lose on date or tie-break, row 6 has no key, row 10 is an
# exact copy of the kept row 7, row 8 has a null amount and a null customer.
ROWS = [
    (1, "Laptop", "Tech", d("1000.00"), t("2024-01-01 09:00:00"), 10),   # superseded
    (1, "Laptop", "Tech", d("1200.00"), t("2024-01-02 09:00:00"), 10),   # kept
    (2, "Mouse", "Tech", d("20.01"), t("2024-01-02 23:59:59"), 11),      # kept
    (3, "Desk", "Home", d("300.00"), t("2024-01-03 00:00:00"), 10),      # superseded (tie-break)
    (3, "Chair", "Home", d("150.00"), t("2024-01-03 00:00:00"), 10),     # kept
    (None, "Lamp", "Home", d("40.00"), t("2024-01-03 10:00:00"), 12),    # null key
    (4, "Pen", "Office", d("0.00"), t("2024-01-03 12:00:00"), 12),       # kept
    (5, "Rug", "Home", None, t("2024-01-04 08:00:00"), None),            # kept
    (2, "Mouse", "Tech", d("25.00"), None, 11),                          # superseded (null date)
    (4, "Pen", "Office", d("0.00"), t("2024-01-03 12:00:00"), 12),       # exact duplicate
]


def frame(spark, rows=None):
    return spark.createDataFrame(ROWS if rows is None else rows, SCHEMA)
