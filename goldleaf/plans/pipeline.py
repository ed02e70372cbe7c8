"""The whole flat sales refresh: bronze, silver and gold, each checked before it is
published, with every result logged and a promotion gate between layers.

Each layer is written as a staged version, validated from storage, logged, and
published only when the gate lets it through.  A stop or a failed write before that leaves
the published tables alone; one while gold is being published can leave its tables at
different versions until the next run.  In either case the next run starts again from the
landing folder, writes fresh versions and, once its checks pass, publishes them, ending
exactly as a clean run.

Only the gate verdicts (one short row per layer) come back to the driver; every check
runs as a distributed aggregate.  Results go to ``audit.refresh_log``, which starts from
the landed history of earlier runs, so the gate and the run summaries see every run.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.operators import cleanse, gold, governance, suites
from goldleaf.operators.checks import union_results
from goldleaf.plans import governance as governance_plans
from goldleaf.plans.sales import SALES_TABLE, bronze_sales
from goldleaf.runtime import RunContext, run_concurrently
from goldleaf.sources.lakehouse import Lakehouse

log = logging.getLogger(__name__)

GOLD_TABLES = ("sales_by_category", "daily_sales_summary", "customer_summary")

# Tables an older layout kept in the wrong namespace; dropped from the catalog after a
# refresh publishes their replacements (their files stay in storage).
STALE_TABLES = [("bronze", "silver_sales_source")]


@dataclass
class RefreshOutcome:
    run: RunContext
    verdicts: dict[str, str] = field(default_factory=dict)
    published: list[str] = field(default_factory=list)
    stopped_at: str | None = None


REFRESH_LOG = "refresh_log"


def log_results(lake: Lakehouse, results: DataFrame, run: RunContext) -> DataFrame:
    """Append a layer's results to ``audit.refresh_log``; a run's layer is logged once."""
    rows = governance.log_rows(results, run.run_id, run.timestamp_ntz())
    logged = lake.read("audit", REFRESH_LOG)
    done = logged.where(F.col("run_id") == run.run_id).select("layer").distinct()
    return lake.append(rows.join(done, "layer", "left_anti").select(*rows.columns), "audit",
                       REFRESH_LOG)


def _verdicts(lake: Lakehouse, run: RunContext, layers: list[str],
              policy: governance.GatePolicy) -> dict[str, str]:
    """The gate's verdict for each layer of the run (one short row per layer reaches the
    driver); a layer without logged results does not pass."""
    logged = lake.read("audit", REFRESH_LOG).where(
        (F.col("run_id") == run.run_id) & F.col("layer").isin(layers))
    found = {r["layer"]: r["verdict"] for r in governance.promotion_gate(logged, policy).collect()}
    return {layer: found.get(layer, "halt") for layer in layers}


def refresh(spark: SparkSession, root: str, enforce: bool = True,
            lake: Lakehouse | None = None,
            policy: governance.GatePolicy = governance.DEFAULT_POLICY) -> RefreshOutcome:
    """Run the flat sales refresh from ``root`` into ``lake``.

    With ``enforce`` a layer whose verdict under ``policy`` is not ``promote`` stops the
    run before it is published; without it every layer is published and the verdicts are
    only reported.
    """
    lake = lake or Lakehouse.for_landing(spark, root)
    run = RunContext(run_id=governance_plans.next_run_id(
        governance_plans.seeded_log(lake, root, REFRESH_LOG)))
    outcome = RefreshOutcome(run)

    def gate(results: dict[str, DataFrame]) -> bool:
        log_results(lake, union_results(list(results.values())), run)
        verdicts = _verdicts(lake, run, list(results), policy)
        outcome.verdicts.update(verdicts)
        log.info("run %d verdicts: %s", run.run_id, verdicts)
        blocked = [layer for layer, verdict in verdicts.items() if verdict != "promote"]
        if blocked and enforce:
            outcome.stopped_at = blocked[0]
            return False
        return True

    # bronze
    bronze_path = lake.stage(bronze_sales(spark, root), "bronze", SALES_TABLE, run)
    bronze = lake.read_staged(bronze_path)
    if not gate({"Bronze": suites.validate_bronze_sales(bronze)}):
        return outcome
    bronze = lake.publish("bronze", SALES_TABLE, bronze_path)
    outcome.published.append(f"bronze.{SALES_TABLE}")

    # silver, from the published bronze table
    silver_path = lake.stage(cleanse.silver_sales(bronze, run.timestamp()), "silver", SALES_TABLE, run)
    silver = lake.read_staged(silver_path)
    if not gate({"Silver": suites.validate_silver_sales(silver, bronze)}):
        return outcome
    silver = lake.publish("silver", SALES_TABLE, silver_path)
    outcome.published.append(f"silver.{SALES_TABLE}")

    # gold, from the published silver table
    stamp = run.timestamp()
    builders = {"sales_by_category": gold.sales_by_category,
                "daily_sales_summary": gold.daily_sales_summary,
                "customer_summary": gold.customer_summary}
    staged = run_concurrently({
        name: (lambda build=build, name=name: lake.stage(build(silver, stamp), "gold", name, run))
        for name, build in builders.items()})
    tables = {name: lake.read_staged(path) for name, path in staged.items()}
    gold_results = suites.validate_gold_sales(
        tables["sales_by_category"], tables["daily_sales_summary"], tables["customer_summary"])
    cross = suites.cross_layer_checks(bronze, silver, tables["sales_by_category"],
                                      tables["customer_summary"])
    if not gate({"Gold": gold_results, "Cross-Layer": cross}):
        return outcome
    for name, path in staged.items():
        lake.publish("gold", name, path)
        outcome.published.append(f"gold.{name}")
    retire_stale_tables(lake, STALE_TABLES)
    return outcome


def run_log(spark: SparkSession, lake: Lakehouse, outcome: RefreshOutcome) -> DataFrame:
    """The validation log rows of one refresh run."""
    return lake.read("audit", REFRESH_LOG).where(F.col("run_id") == outcome.run.run_id)


def medallion_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run the refresh with the enforcing gate; returns the run's logged check results."""
    lake = Lakehouse.for_landing(spark, root)
    outcome = refresh(spark, root, enforce=True, lake=lake)
    return run_log(spark, lake, outcome)


def published_row_counts(lake: Lakehouse) -> DataFrame:
    """Row counts of the published flat sales tables of every layer."""
    tables = [("Bronze", "bronze", SALES_TABLE), ("Silver", "silver", SALES_TABLE)] + [
        ("Gold", "gold", name) for name in GOLD_TABLES]
    none = lake.spark.createDataFrame([], "layer string, table_name string, row_count bigint")
    return union_results([none] + [
        lake.read(layer_dir, name).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .select(F.lit(label).alias("layer"), F.lit(name).alias("table_name"), "row_count")
        for label, layer_dir, name in tables if lake.exists(layer_dir, name)
    ])


def refresh_rerun_after_failure(spark: SparkSession, root: str) -> DataFrame:
    """Rerun the full refresh through the same gate as a first run, and return the
    published tables' row counts, none if the gate let nothing through.

    Earlier stops or failed writes left only unpublished versions behind, so the rerun
    needs no repair step: it writes fresh versions of every layer and publishes those
    that pass.
    """
    lake = Lakehouse.for_landing(spark, root)
    refresh(spark, root, enforce=True, lake=lake)
    return published_row_counts(lake)


def retire_stale_tables(lake: Lakehouse, names: list[tuple[str, str]]) -> None:
    """Drop superseded tables from the catalog (their files stay in storage)."""
    for layer, name in names:
        lake.retire_table(layer, name)

