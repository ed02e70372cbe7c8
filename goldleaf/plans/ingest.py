"""Bronze ingestion of any landed extracts, each kept whole with its own schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from goldleaf.runtime import RunContext
from goldleaf.sources.lakehouse import Lakehouse, table_identifier
from goldleaf.sources.landing import read_extract


def load_bronze(spark: SparkSession, root: str, tables: Sequence[str],
                lake: Lakehouse | None = None) -> dict[str, tuple[DataFrame, int]]:
    """Full load of each named extract into ``bronze.<name>`` (dots become underscores),
    every row kept and the schema inferred from the files.  Returns, per extract, the
    stored table and its loaded row count (counted during the write, not by a rescan)."""
    lake = lake or Lakehouse.for_landing(spark, root)
    run = RunContext()
    loaded = {}
    for name in tables:
        table, rows = lake.replace_table_counted(read_extract(spark, root, name), "bronze",
                                                 table_identifier(name), run)
        loaded[name] = (table, rows)
    return loaded
