"""Every check can be seen to fail, passes on clean rows, and never throws on an empty
table (row rules pass there, the row count fails)."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from goldleaf.operators.checks import (
    Between, Calculated, Columns, InSet, NotBefore, NotNull, Pattern, References, RowCount,
    Types, Unique, run_suite,
)
from goldleaf.operators.mapping import CUSTOMER
from goldleaf.operators.suites import declared_schema

SCHEMA = "id bigint, email string, qty int, price decimal(19,4), total decimal(19,4), " \
         "due timestamp_ntz, ordered timestamp_ntz, status smallint, ratio double"

# Made-up rows for the tests: the second row breaks every rule.
GOOD = (1, "a@b.co", 2, Decimal("1.5000"), Decimal("3.0000"), datetime(2024, 1, 2),
        datetime(2024, 1, 1), 1, 0.5)
BAD = (1, "no-at-sign", 0, Decimal("-1.0000"), Decimal("9.0000"), datetime(2023, 1, 1),
       datetime(2024, 1, 1), 9, float("nan"))


def checks(parent):
    return [
        RowCount(minimum=1),
        NotNull("email"),
        Between("qty", 0, strict_minimum=True),
        Between("ratio", 0, 1),
        Unique(("id",)),
        InSet("status", (1, 2, 3, 4, 5, 6)),
        Pattern("email", r"\A[^@\s]+@[^@\s]+\.[^@\s]+\z"),
        NotBefore("due", "ordered"),
        Calculated("total", "qty * price", 4),
        References("id", parent, "pid"),
        Columns(("id", "email", "missing_column")),
    ]


def outcomes(df):
    return {r["check_name"]: (r["violations"], r["passed"]) for r in df.collect()}


@pytest.fixture(scope="module")
def parent(spark):
    return spark.createDataFrame([(1,)], "pid bigint")


def test_clean_rows_pass(spark, parent):
    df = spark.createDataFrame([GOOD], SCHEMA)
    got = outcomes(run_suite(df, "Silver", "t", checks(parent)))
    assert all(passed for name, (_, passed) in got.items() if name != "columns")
    assert got["columns"] == (1, False)


def test_each_rule_fails_on_its_defect(spark, parent):
    df = spark.createDataFrame([GOOD, BAD, (None, None, None, None, None, None, None, None, None)],
                               SCHEMA)
    orphan_parent = spark.createDataFrame([(2,)], "pid bigint")
    got = outcomes(run_suite(df, "Silver", "t", checks(orphan_parent)))
    assert got["row_count"] == (0, True)
    assert got["not_null:email"] == (1, False)
    assert got["between:qty"] == (1, False)
    assert got["between:ratio"] == (1, False)          # NaN counts as outside
    assert got["unique:id"] == (2, False)
    assert got["in_set:status"] == (1, False)
    assert got["pattern:email"] == (1, False)
    assert got["order:due>=ordered"] == (1, False)
    assert got["calculated:total"] == (1, False)
    assert got["references:id"] == (2, False)


def test_empty_table_fails_only_the_row_count(spark, parent):
    df = spark.createDataFrame([], SCHEMA)
    got = outcomes(run_suite(df, "Silver", "t", checks(parent)[:-1]))
    assert got.pop("row_count") == (1, False)
    assert all(v == (0, True) for v in got.values())


def test_types_report_each_nonconforming_column(spark):
    df = spark.createDataFrame([(1, "x")], "customer_id int, first_name string")
    got = outcomes(run_suite(df, "Silver", "customer", [Types(declared_schema(CUSTOMER))]))
    # customer_id has the wrong type; seven declared columns are missing
    assert got["schema"] == (8, False)


def test_results_have_one_row_per_check_and_a_fixed_schema(spark, parent):
    df = spark.createDataFrame([GOOD], SCHEMA)
    out = run_suite(df, "Gold", "t", checks(parent))
    assert out.columns == ["layer", "table_name", "check_name", "expected", "actual",
                           "violations", "passed"]
    assert out.count() == len(checks(parent))
    assert out.where(F.col("passed").isNull()).count() == 0
