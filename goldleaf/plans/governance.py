"""Jobs over the validation log: summaries, the promotion gate, sign-off, appends."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.operators import governance, history
from goldleaf.plans.sales import SALES_EXTRACT, sales_validation_results
from goldleaf.runtime import RunContext
from goldleaf.sources.lakehouse import Lakehouse
from goldleaf.sources.landing import read_extract

CHECK_LOG = "check_log"
SIGNOFF = "signoff"
PUBLISH_LOG = "publish_log"


def validation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Passed, failed and total checks per run and layer, plus an overall row per run."""
    return governance.validation_summary(read_extract(spark, root, CHECK_LOG))


def promotion_gate(spark: SparkSession, root: str) -> DataFrame:
    """The promotion verdict per run and layer from the logged checks."""
    return governance.promotion_gate(read_extract(spark, root, CHECK_LOG))


def signoff_checklist(spark: SparkSession, root: str) -> DataFrame:
    """The seven sign-off checklist items per run and layer, satisfied or not."""
    return governance.signoff_checklist(read_extract(spark, root, CHECK_LOG),
                                        read_extract(spark, root, SIGNOFF))


def seeded_log(lake: Lakehouse, root: str, name: str) -> DataFrame:
    """The append-only log ``audit.<name>``, seeded with the landed history of earlier
    runs (``check_log``) when it is first created."""
    if not lake.appended_exists("audit", name):
        lake.append(read_extract(lake.spark, root, CHECK_LOG), "audit", name)
    return lake.read("audit", name)


def next_run_id(log: DataFrame) -> int:
    """A run id absent from the log: one above the largest logged id."""
    top = log.agg(F.max("run_id")).collect()[0][0]
    return (top or 0) + 1


def content_run_id(sales: DataFrame) -> int:
    """A run id told by the rows of its input, whatever their order: a positive number far
    above counted run ids, the same for the same input."""
    row = F.xxhash64(*sales.columns).cast("decimal(38,0)")
    total = sales.agg(F.coalesce(F.sum(row), F.lit(0)), F.count(F.lit(1))).first()
    digest = hashlib.sha256(f"{total[0]}/{total[1]}".encode()).digest()
    return (1 << 61) + (int.from_bytes(digest[:8], "big") >> 3)


def audit_log_append(spark: SparkSession, root: str) -> DataFrame:
    """Append this run's 26 sales check results to the validation log and return the log:
    the landed history as it now stands and every run appended here.

    The content of the sales extract identifies the run, so validating the same extract
    again adds nothing, and another extract adds its own rows under another run id.
    """
    lake = Lakehouse.for_landing(spark, root)
    run = RunContext(run_id=content_run_id(read_extract(spark, root, SALES_EXTRACT)))
    known = lake.appended_exists("audit", "sales_runs")
    if not known or lake.read("audit", "sales_runs").where(F.col("run_id") == run.run_id).isEmpty():
        rows = governance.log_rows(sales_validation_results(spark, root, run), run.run_id,
                                   run.timestamp_ntz())
        lake.append(rows, "audit", "sales_runs")
    landed = read_extract(spark, root, CHECK_LOG)
    return landed.unionByName(lake.read("audit", "sales_runs").select(*landed.columns))


def check_failure_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Every failure of a check, from the run where it began to the run that fixed it."""
    return history.failure_episodes(read_extract(spark, root, CHECK_LOG))


def refresh_history(spark: SparkSession, root: str) -> DataFrame:
    """Per refresh run and layer the gate's verdict, the tables published and their rows."""
    return history.refresh_history(read_extract(spark, root, CHECK_LOG),
                                   read_extract(spark, root, PUBLISH_LOG))
