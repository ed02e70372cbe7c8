"""Run identity and shared storage locations.

A run carries one id and one timestamp so that every table it writes stamps the same
``ingested_at`` / ``refreshed_at`` / ``load_timestamp`` value.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _now() -> datetime:
    return datetime.now(timezone.utc)


@dataclass(frozen=True)
class RunContext:
    """Identity of one job run: a numeric id and the instant it started (UTC)."""

    run_id: int = field(default_factory=lambda: uuid.uuid4().int >> 66)
    started_at: datetime = field(default_factory=_now)

    def timestamp(self) -> Column:
        """The run's instant as a ``timestamp`` literal, identical on every row."""
        return F.lit(self.started_at)

    def timestamp_ntz(self) -> Column:
        """The run's UTC wall-clock time as a ``timestamp_ntz`` literal."""
        wall = self.started_at.astimezone(timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
        return F.lit(wall).cast("timestamp_ntz")

    @property
    def tag(self) -> str:
        return f"{self.started_at:%Y%m%dT%H%M%S%f}-{self.run_id:x}"


def shared_folder(spark: SparkSession, fallback: str) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``) read from the
    session, or ``fallback`` (a folder on the same shared storage as the tables) when the
    session names none.  Never a machine-local temporary folder."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return configured.rstrip("/") if configured else fallback.rstrip("/")


def run_concurrently(tasks: dict[str, Callable[[], object]]) -> dict[str, object]:
    """Run independent Spark actions from several driver threads; Spark schedules their
    jobs side by side on the cluster.  Returns each task's result by name."""
    if not tasks:
        return {}
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}
