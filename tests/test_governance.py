"""The validation log: appending a run keeps every earlier row, adds the run's 26 results
once under a new run id, and the gate and summaries read it per check."""

from __future__ import annotations

from collections import Counter

from goldleaf.operators import governance
from goldleaf.plans import governance as governance_plans
from goldleaf.sources.landing import read_extract
from tests.conftest import data_dir


def test_append_adds_one_run_once_and_keeps_history(spark):
    root = data_dir("sf0.001")
    landed = read_extract(spark, root, "check_log")
    before = Counter(tuple(r) for r in landed.collect())
    known = {r.run_id for r in landed.select("run_id").distinct().collect()}
    first = governance_plans.audit_log_append(spark, root)
    rows = Counter(tuple(r) for r in first.collect())
    added = rows - before
    assert sum(added.values()) == 26 and not (before - rows)
    runs = {r[0] for r in added}
    assert len(runs) == 1 and not runs & known
    again = governance_plans.audit_log_append(spark, root)
    assert Counter(tuple(r) for r in again.collect()) == rows


def test_run_id_follows_the_content_of_the_extract(spark):
    sales = read_extract(spark, data_dir("sf0.001"), "raw_sales")
    same = governance_plans.content_run_id(sales)
    assert governance_plans.content_run_id(sales.repartition(5)) == same
    assert governance_plans.content_run_id(sales.union(sales.limit(1))) != same


def test_retried_rows_count_once_and_any_failed_row_fails_the_check(spark):
    # Made-up log rows for the test: one check written twice, once failed.
    log = spark.createDataFrame(
        [(1, "Silver", "t", "unique:id", True), (1, "Silver", "t", "unique:id", False),
         (1, "Silver", "t", "between:x", True), (1, "Silver", "t", "between:x", True),
         (1, "Gold", "g", "between:y", False)],
        "run_id bigint, layer string, table_name string, check_name string, passed boolean")
    summary = {(r["layer"]): (r["passed"], r["failed"], r["total"])
               for r in governance.validation_summary(log).collect()}
    assert summary == {"Silver": (1, 1, 2), "Gold": (0, 1, 1), "OVERALL": (1, 2, 3)}
    gate = {r["layer"]: (r["verdict"], r["failed_checks"])
            for r in governance.promotion_gate(log).collect()}
    assert gate == {"Silver": ("halt", 1), "Gold": ("investigate", 1)}
