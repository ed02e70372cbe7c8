"""Reusable column expressions.

All are compositions of ``pyspark.sql.functions`` so they stay inside whole-stage
codegen; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A well-formed e-mail address: one or more characters that are neither '@' nor white
# space, '@', one or more such characters, a dot, one or more such characters.
EMAIL_PATTERN = r"\A[^@\s]+@[^@\s]+\.[^@\s]+\z"


def half_up(col: Column | str, scale: int) -> Column:
    """Round half away from zero at ``scale`` places (``round``; not banker's ``bround``)."""
    return F.round(F.col(col) if isinstance(col, str) else col, scale)


def all_equal_null_safe(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when every pair of columns is equal, two nulls counting as equal."""
    result = F.lit(True)
    for a, b in zip(left, right, strict=True):
        result = result & a.eqNullSafe(b)
    return result


def _field_text(col: Column, dtype: T.DataType) -> Column:
    """One field as text for hashing: a null marker, or its length then its value."""
    if isinstance(dtype, (T.TimestampType,)):
        text = F.date_format(col.cast("timestamp_ntz"), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    elif isinstance(dtype, T.TimestampNTZType):
        text = F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    else:
        text = col.cast("string")
    # Null only for a null field. Without a branch, Spark makes the text once for both its uses.
    return F.coalesce(F.concat(F.lit("V"), F.length(text).cast("string"), F.lit(":"), text), F.lit("N"))


def row_digest(columns: Iterable[tuple[Column, T.DataType]]) -> Column:
    """A 60-bit hash of a row, as ``decimal(38,0)``, for order-independent checksums.

    Each field is encoded with a null marker and its length so that ``('a', null)`` and
    ``(null, 'a')`` or ``('ab', 'c')`` and ``('a', 'bc')`` differ; the first 15 hex
    digits of the MD5 of the encoding become a number that can be summed without
    overflow over 10^22 rows.
    """
    parts = [_field_text(c, t) for c, t in columns]
    encoded = F.concat_ws("|", *parts)
    return F.conv(F.substring(F.md5(encoded), 1, 15), 16, 10).cast("decimal(38,0)")
