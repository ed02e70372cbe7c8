"""Intermediate tables on storage that every executor shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ..runtime import shared_folder


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once as Parquet under the shared checkpoint folder and read back.

    Later steps then read files instead of repeating the work, and a lost executor costs
    only its own tasks.  The files stay, since the caller's lazy results still read them;
    they go with the checkpoint folder.
    """
    spark = frame.sparkSession
    root = shared_folder(spark, spark.conf.get("spark.sql.warehouse.dir"))
    path = f"{root}/{name}-{uuid.uuid4().hex}"
    frame.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
