"""The validation log: run summaries, the promotion gate, the sign-off checklist, appends.

A check is one ``(run_id, layer, table_name, check_name)``; rows written twice by a
retried append count once, and a check with several rows fails if any row failed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHECK_KEY = ["run_id", "layer", "table_name", "check_name"]

# Failure classes of the promotion policy, by check-name prefix (the text before ':').
HALT_PREFIXES = ("not_null", "unique", "references")
INVESTIGATE_PREFIXES = ("between", "calculated", "revenue_vs_silver", "orders_eq_silver")

# The seven readiness items of the sign-off checklist, per layer.
SIGNOFF_LAYERS = ("Bronze", "Silver", "Gold")
SIGNOFF_ITEMS = ("row_count", "null_check", "duplicate_check", "referential_integrity",
                 "schema_enforcement", "exception_log_cleared", "signoff_recorded")


def checks_of(log: DataFrame) -> DataFrame:
    """One row per check with ``failed``: any of its rows has ``passed`` false."""
    return log.groupBy(*CHECK_KEY).agg(F.bool_or(~F.col("passed")).alias("failed"))


def validation_summary(log: DataFrame) -> DataFrame:
    """Passed, failed, total and status per run and layer, plus an ``OVERALL`` row per run.

    ``rollup`` gives the per-run total in the same aggregation; the grand total is dropped.
    """
    checks = checks_of(log)
    summary = checks.rollup("run_id", "layer").agg(
        F.count_if(~F.col("failed")).cast("bigint").alias("passed"),
        F.count_if(F.col("failed")).cast("bigint").alias("failed"),
        F.grouping("run_id").alias("__g_run"),
        F.grouping("layer").alias("__g_layer"),
    ).where(F.col("__g_run") == 0)
    return summary.select(
        "run_id",
        F.when(F.col("__g_layer") == 1, F.lit("OVERALL")).otherwise(F.col("layer")).alias("layer"),
        "passed",
        "failed",
        (F.col("passed") + F.col("failed")).alias("total"),
        F.when(F.col("failed") == 0, "PASS").otherwise("FAIL").alias("status"),
    )


@dataclass(frozen=True)
class GatePolicy:
    """How a failed check blocks promotion, by the text of its name before ':'.

    ``halt`` and ``investigate`` list prefixes; a failure matching neither gets
    ``otherwise``.  Both verdicts block promotion; the class is for triage.
    """

    halt: tuple[str, ...] = HALT_PREFIXES
    investigate: tuple[str, ...] = INVESTIGATE_PREFIXES
    otherwise: str = "halt"


DEFAULT_POLICY = GatePolicy()


def failure_class(check_name: Column, policy: GatePolicy = DEFAULT_POLICY) -> Column:
    """``halt`` or ``investigate`` for a failed check, by the policy's prefixes."""
    prefix = F.split(check_name, ":").getItem(0)
    return (F.when(prefix.isin(list(policy.halt)), "halt")
            .when(prefix.isin(list(policy.investigate)), "investigate")
            .otherwise(policy.otherwise))


def promotion_gate(log: DataFrame, policy: GatePolicy = DEFAULT_POLICY) -> DataFrame:
    """Per run and layer: ``halt`` if a halting check failed, ``investigate`` if any other
    check failed, else ``promote``; with the number of failed checks."""
    checks = checks_of(log).withColumn("klass", failure_class(F.col("check_name"), policy))
    return checks.groupBy("run_id", "layer").agg(
        F.count_if(F.col("failed") & (F.col("klass") == "halt")).alias("__halts"),
        F.count_if(F.col("failed")).cast("bigint").alias("failed_checks"),
    ).select(
        "run_id",
        "layer",
        F.when(F.col("__halts") > 0, "halt")
        .when(F.col("failed_checks") > 0, "investigate")
        .otherwise("promote").alias("verdict"),
        "failed_checks",
    )


def _prefix_satisfied(prefix: str) -> Column:
    mine = F.col("check_name").startswith(prefix)
    return (F.count_if(mine) > 0) & (F.count_if(mine & F.col("failed")) == 0)


def signoff_checklist(log: DataFrame, signoff: DataFrame) -> DataFrame:
    """Per run of the log, layer and checklist item, whether the item is satisfied.

    The 21 (layer, item) pairs are exploded from a literal array per run (no join), then
    left-joined to the per-layer check states and to the approvals.
    """
    checks = checks_of(log)
    names = F.col("check_name")
    states = checks.groupBy("run_id", "layer").agg(
        _prefix_satisfied("row_count").alias("row_count"),
        _prefix_satisfied("not_null").alias("null_check"),
        _prefix_satisfied("unique").alias("duplicate_check"),
        _prefix_satisfied("references").alias("referential_integrity"),
        ((F.count_if(names.isin("columns", "schema")) > 0)
         & (F.count_if(names.isin("columns", "schema") & F.col("failed")) == 0))
        .alias("schema_enforcement"),
        ((F.count(F.lit(1)) > 0) & (F.count_if(F.col("failed")) == 0)).alias("exception_log_cleared"),
    )
    per_item = states.select(
        "run_id", "layer",
        F.inline(F.array(*[
            F.struct(F.lit(item).alias("item"), F.col(item).alias("ok"))
            for item in SIGNOFF_ITEMS if item != "signoff_recorded"
        ])),
    )
    approvals = signoff.where(
        (F.lower(F.trim(F.col("decision"))) == "approved")
        & F.col("approver").isNotNull() & F.col("signed_at").isNotNull()
    ).select("run_id", "layer", "item").distinct().withColumn("approved", F.lit(True))

    pairs = F.array(*[F.struct(F.lit(layer).alias("layer"), F.lit(item).alias("item"))
                      for layer in SIGNOFF_LAYERS for item in SIGNOFF_ITEMS])
    grid = log.select("run_id").distinct().select("run_id", F.inline(pairs))
    return (
        grid.join(per_item, ["run_id", "layer", "item"], "left")
        .join(approvals, ["run_id", "layer", "item"], "left")
        .select(
            "run_id", "layer", "item",
            F.when(F.col("item") == "signoff_recorded", F.coalesce("approved", F.lit(False)))
            .otherwise(F.coalesce("ok", F.lit(False))).alias("satisfied"),
        )
    )


def log_rows(results: DataFrame, run_id: int, logged_at: Column) -> DataFrame:
    """Check results shaped as validation-log rows of one run."""
    return results.select(
        F.lit(run_id).cast("bigint").alias("run_id"),
        logged_at.cast("timestamp_ntz").alias("logged_at"),
        "layer", "table_name", "check_name", "expected", "actual",
        F.col("violations").cast("bigint").alias("violations"),
        F.col("passed").cast("boolean").alias("passed"),
    )


def rows_to_append(log: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows of a run not yet in the log: appending a run twice adds nothing."""
    logged = log.select("run_id").distinct()
    return rows.join(logged, "run_id", "left_anti")
