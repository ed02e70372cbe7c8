"""The logs as a history: how long checks stayed broken, and what each refresh published."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goldleaf.operators.governance import DEFAULT_POLICY, GatePolicy, promotion_gate

CHECK = ["layer", "table_name", "check_name"]


def failure_episodes(log: DataFrame) -> DataFrame:
    """Every unbroken series of failed results of a check, with the run that fixed it.

    A result covers all of a check's rows in one run: failed if any row failed, timed by its
    earliest row.  Runs that did not log the check neither break nor prolong a series.  An
    open failure has no fixing run.

    A check's passed results number the stretches between them, so one window over its
    results (one per run) finds all series; log rows are aggregated before that shuffle.
    """
    results = log.groupBy(*CHECK, "run_id").agg(
        F.bool_or(~F.col("passed")).alias("failed"),
        F.min("logged_at").alias("at"),
        F.max("violations").alias("violations"),
    )
    in_order = Window.partitionBy(*CHECK).orderBy("at", "run_id")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = results.select(
        "*",
        F.count_if(~F.col("failed")).over(so_far).alias("stretch"),
        F.lead(F.struct("failed", "run_id", "at")).over(in_order).alias("next"),
    )
    fix = F.max(F.when(~F.col("next.failed"), F.col("next")))
    return placed.where("failed").groupBy(*CHECK, "stretch").agg(
        F.min(F.struct("at", "run_id")).alias("first"),
        F.count(F.lit(1)).alias("failed_runs"),
        fix.alias("fix"),
        F.max("violations").alias("most_violations"),
    ).select(
        *CHECK,
        F.col("first.run_id").alias("first_failed_run"),
        F.col("first.at").alias("failed_at"),
        "failed_runs",
        F.col("fix.run_id").alias("fixed_by_run"),
        F.col("fix.at").alias("fixed_at"),
        "most_violations",
    )


def refresh_history(log: DataFrame, published: DataFrame,
                    policy: GatePolicy = DEFAULT_POLICY) -> DataFrame:
    """Per run and layer the gate's verdict, with every table published and its row count.

    A table published several times in a run counts as last published (on equal times the
    larger count).  Layers that were checked but never published have one row without a
    table; published layers without logged checks have no verdict.
    """
    last = published.groupBy("run_id", "layer", "table_name").agg(
        F.max(F.struct("published_at", "row_count")).alias("last"))
    verdicts = promotion_gate(log, policy).select("run_id", "layer", "verdict")
    return last.join(verdicts, ["run_id", "layer"], "full_outer").select(
        "run_id", "layer", "table_name", "verdict",
        F.col("last.published_at").alias("published_at"), F.col("last.row_count").alias("row_count"))
