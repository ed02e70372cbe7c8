"""Reading landed extracts and flagging values the expected schema cannot hold.

A landing folder holds one Parquet dataset per source table, as the copy tool wrote it.
Reads keep the file's own schema (forcing a schema on Parquet throws on a mismatch), and
``rescue_columns`` then conforms the frame to the expected schema with ``try_cast``,
keeping every row and collecting whatever did not fit into ``_rescued_data``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESCUED = "_rescued_data"

_TABLE_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_.]*$")

# Expected schema of the flat sales extract.
SALES_SCHEMA = T.StructType(
    [
        T.StructField("OrderID", T.LongType()),
        T.StructField("Product", T.StringType()),
        T.StructField("Category", T.StringType()),
        T.StructField("Amount", T.DecimalType(19, 4)),
        T.StructField("OrderDate", T.TimestampNTZType()),
        T.StructField("CustomerID", T.LongType()),
    ]
)


def extract_path(root: str, table: str) -> str:
    """Location of a landed extract: ``<root>/<table>.parquet``."""
    if not _TABLE_NAME.match(table):
        raise ValueError(f"not a table name: {table!r}")
    return f"{root.rstrip('/')}/{table}.parquet"


def read_extract(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Scan the landed Parquet extract of ``table`` with the file's own schema."""
    return spark.read.parquet(extract_path(root, table))


def _rounded(source: Column, cast: Column, target: T.DataType) -> Column:
    """Whether a cast to a number with fewer decimal places changed the value."""
    if not isinstance(target, (T.DecimalType, T.IntegralType)):
        return F.lit(False)
    return F.coalesce(source.try_cast("decimal(38,12)") != cast, F.lit(False))


def rescue_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Conform ``df`` to ``schema`` and add ``_rescued_data``.

    Expected columns come out in schema order with the declared types.  A value that is
    present but does not cast becomes null, and one that the cast rounds stays rounded; both
    are recorded, as text, in a JSON object
    under its column name; columns the schema does not name are recorded the same way.
    A clean row has a null ``_rescued_data``.  Expected columns missing from the file are
    null.  Nothing is dropped and nothing throws.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    expected = {f.name for f in schema.fields}
    out: list[Column] = []
    rescued: list[Column] = []
    for field in schema.fields:
        if field.name not in present:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        source = F.col(field.name)
        if present[field.name] == field.dataType:
            out.append(source.alias(field.name))
            continue
        cast = source.try_cast(field.dataType)
        out.append(cast.alias(field.name))
        rescued.append(
            F.when(source.isNotNull() & (cast.isNull() | _rounded(source, cast, field.dataType)),
                   source.cast("string")).alias(field.name)
        )
    for name in df.columns:
        if name not in expected and name != RESCUED:
            rescued.append(F.col(name).cast("string").alias(name))
    if rescued:
        flag = F.nullif(F.to_json(F.struct(*rescued)), F.lit("{}"))
    else:
        flag = F.lit(None).cast("string")
    return df.select(*out, flag.alias(RESCUED))
