"""Jobs as functions of ``(spark, landing_root)``, with DuckDB reference SQL beside them.

Each ``<name>.sql`` file in this package states, in plain SQL over the landed tables,
what the job of the same purpose returns; the test suite runs both and compares.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL stored beside the jobs as ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
