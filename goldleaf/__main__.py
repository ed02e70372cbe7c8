"""Command line: run goldleaf jobs against a landing folder.

    python -m goldleaf refresh  <landing_root> [--report]   # gated bronze/silver/gold refresh
    python -m goldleaf validate <landing_root>              # the 26 sales checks, printed
    python -m goldleaf stream   <landing_root>              # drain arriving sales files
    python -m goldleaf job      <landing_root> <name>       # any job of goldleaf.plans

The Spark session comes from the environment (``spark-submit`` or the cluster's
defaults); the command adds nothing to it but an application name.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from goldleaf.plans import entities, governance, landing, pipeline, sales, streams
from goldleaf.runtime import RunContext

JOB_MODULES = (sales, entities, landing, governance, pipeline, streams)


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="goldleaf", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="gated bronze, silver and gold refresh")
    refresh.add_argument("root")
    refresh.add_argument("--report", action="store_true", help="publish every layer; only report verdicts")
    validate = sub.add_parser("validate", help="run the sales checks and print them")
    validate.add_argument("root")
    stream = sub.add_parser("stream", help="drain arriving sales files into bronze, silver and gold")
    stream.add_argument("root")
    job = sub.add_parser("job", help="run one named job and show its first rows")
    job.add_argument("root")
    job.add_argument("name")
    job.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"goldleaf-{args.command}").getOrCreate()
    if args.command == "refresh":
        outcome = pipeline.refresh(spark, args.root, enforce=not args.report)
        print(f"run {outcome.run.run_id}: verdicts {outcome.verdicts}")
        print(f"published: {', '.join(outcome.published) or 'nothing'}")
        return 0 if outcome.stopped_at is None else 2
    if args.command == "validate":
        sales.sales_validation_results(spark, args.root, RunContext()).show(30, truncate=False)
        return 0
    if args.command == "stream":
        for drain in (streams.stream_bronze_sales_append, streams.stream_silver_sales_upsert,
                      streams.stream_daily_sales_summary):
            print(f"{drain.__name__}: {drain(spark, args.root).count()} rows")
        return 0
    find_job(args.name)(spark, args.root).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
