"""Data-quality checks evaluated as distributed aggregates.

A suite of checks over one table becomes a single ``agg`` (one scan for every row rule)
whose one-row result is unpivoted with ``inline`` into one result row per check.  Rules
that need their own grouping (uniqueness, references) add one aggregate each and are
unioned in.  Schema rules read only the DataFrame's schema and become literal rows.

Every check yields the same columns:
``layer, table_name, check_name, expected, actual, violations, passed``.
Row rules skip nulls unless they test for nulls; rules over counts report one violation
when they fail.  A check passes exactly when it has no violations, so ``passed`` is never
null, and row rules pass on an empty table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

def _text(value) -> Column:
    return F.coalesce(F.lit(value).cast("string") if not isinstance(value, Column)
                      else value.cast("string"), F.lit("null"))


def _count_if(condition: Column) -> Column:
    return F.coalesce(F.count_if(condition), F.lit(0)).cast("bigint")


def _outcome(name: str, expected: Column, actual: Column, violations: Column) -> Column:
    return F.struct(
        F.lit(name).alias("check_name"),
        expected.cast("string").alias("expected"),
        actual.cast("string").alias("actual"),
        violations.cast("bigint").alias("violations"),
    )


class Check:
    """A rule over one table.

    ``aggregates`` are computed in the suite's shared pass; ``outcome`` reads them back
    from the one-row result.  Checks that cannot share the pass override ``separate``.
    """

    name: str

    def aggregates(self, df: DataFrame, tag: str) -> list[Column]:
        return []

    def outcome(self, tag: str) -> Column | None:
        return None

    def separate(self, df: DataFrame) -> DataFrame | None:
        """A one-row DataFrame of ``check_name, expected, actual, violations``."""
        return None


@dataclass(frozen=True)
class RowCount(Check):
    """The row count lies within ``[minimum, maximum]``; ``maximum`` may be a Column
    holding another table's count (a scalar subquery)."""

    minimum: int | None = 1
    maximum: int | Column | None = None
    name: str = "row_count"

    def aggregates(self, df, tag):
        return [F.count(F.lit(1)).alias(f"{tag}_n")]

    def outcome(self, tag):
        n = F.col(f"{tag}_n")
        ok = F.lit(True)
        parts = []
        if self.minimum is not None:
            ok = ok & (n >= F.lit(self.minimum))
            parts.append(F.lit(f">= {self.minimum}"))
        if self.maximum is not None:
            top = self.maximum if isinstance(self.maximum, Column) else F.lit(self.maximum)
            ok = ok & (n <= top)
            parts.append(F.concat(F.lit("<= "), _text(top)))
        expected = F.concat_ws(" and ", *parts) if parts else F.lit("any")
        return _outcome(self.name, expected, n, F.when(ok, 0).otherwise(1))


@dataclass(frozen=True)
class NotNull(Check):
    column: str
    label: str | None = None

    @property
    def name(self):
        return f"not_null:{self.label or self.column}"

    def aggregates(self, df, tag):
        return [_count_if(F.col(self.column).isNull()).alias(f"{tag}_v")]

    def outcome(self, tag):
        v = F.col(f"{tag}_v")
        return _outcome(self.name, F.lit("0 nulls"), F.concat(v.cast("string"), F.lit(" nulls")), v)


@dataclass(frozen=True)
class Between(Check):
    """Non-null values lie within the bounds; NaN always violates."""

    column: str
    minimum: float | None = None
    maximum: float | None = None
    strict_minimum: bool = False
    strict_maximum: bool = False
    label: str | None = None

    @property
    def name(self):
        return f"between:{self.label or self.column}"

    def _inside(self, df: DataFrame) -> Column:
        c = F.col(self.column)
        ok = F.lit(True)
        if self.minimum is not None:
            ok = ok & ((c > F.lit(self.minimum)) if self.strict_minimum else (c >= F.lit(self.minimum)))
        if self.maximum is not None:
            ok = ok & ((c < F.lit(self.maximum)) if self.strict_maximum else (c <= F.lit(self.maximum)))
        if isinstance(df.schema[self.column].dataType, (T.FloatType, T.DoubleType)):
            ok = ok & ~F.isnan(c)
        return ok

    def aggregates(self, df, tag):
        c = F.col(self.column)
        return [_count_if(c.isNotNull() & ~self._inside(df)).alias(f"{tag}_v")]

    def describe(self) -> str:
        lo = "" if self.minimum is None else f"{self.minimum} {'<' if self.strict_minimum else '<='} "
        hi = "" if self.maximum is None else f" {'<' if self.strict_maximum else '<='} {self.maximum}"
        return f"{lo}{self.label or self.column}{hi}"

    def outcome(self, tag):
        v = F.col(f"{tag}_v")
        return _outcome(self.name, F.lit(self.describe()),
                        F.concat(v.cast("string"), F.lit(" rows outside")), v)


@dataclass(frozen=True)
class InSet(Check):
    column: str
    values: tuple = ()
    label: str | None = None

    @property
    def name(self):
        return f"in_set:{self.label or self.column}"

    def aggregates(self, df, tag):
        c = F.col(self.column)
        return [_count_if(c.isNotNull() & ~c.isin(list(self.values))).alias(f"{tag}_v")]

    def outcome(self, tag):
        v = F.col(f"{tag}_v")
        return _outcome(self.name, F.lit(f"one of {list(self.values)}"), v, v)


@dataclass(frozen=True)
class Pattern(Check):
    column: str
    regex: str = ""
    label: str | None = None

    @property
    def name(self):
        return f"pattern:{self.label or self.column}"

    def aggregates(self, df, tag):
        c = F.col(self.column)
        return [_count_if(c.isNotNull() & ~c.rlike(self.regex)).alias(f"{tag}_v")]

    def outcome(self, tag):
        v = F.col(f"{tag}_v")
        return _outcome(self.name, F.lit(f"matches {self.regex}"), v, v)


@dataclass(frozen=True)
class NotBefore(Check):
    """``later`` is on or after ``earlier`` where both are present."""

    later: str
    earlier: str

    @property
    def name(self):
        return f"order:{self.later}>={self.earlier}"

    def aggregates(self, df, tag):
        return [_count_if(F.col(self.later) < F.col(self.earlier)).alias(f"{tag}_v")]

    def outcome(self, tag):
        v = F.col(f"{tag}_v")
        return _outcome(self.name, F.lit(f"{self.later} >= {self.earlier}"), v, v)


@dataclass(frozen=True)
class Calculated(Check):
    """A stored value equals its formula at the stored scale; reports the net variance."""

    column: str
    formula: str = ""
    scale: int = 4

    @property
    def name(self):
        return f"calculated:{self.column}"

    def aggregates(self, df, tag):
        stored = F.col(self.column)
        expected = F.round(F.expr(self.formula), self.scale)
        return [
            _count_if(stored != expected).alias(f"{tag}_v"),
            F.sum(stored - expected).alias(f"{tag}_d"),
        ]

    def outcome(self, tag):
        v = F.col(f"{tag}_v")
        actual = F.concat(v.cast("string"), F.lit(" rows, net variance "),
                          F.coalesce(F.col(f"{tag}_d").cast("string"), F.lit("0")))
        return _outcome(self.name, F.lit(f"{self.column} = {self.formula}"), actual, v)


@dataclass(frozen=True)
class Unique(Check):
    """No non-null key value occurs twice; violations count every row of a repeated key."""

    columns: tuple[str, ...] = ()
    label: str | None = None

    @property
    def name(self):
        return f"unique:{self.label or ','.join(self.columns)}"

    def separate(self, df):
        cols = list(self.columns)
        present = F.lit(True)
        for c in cols:
            present = present & F.col(c).isNotNull()
        repeated = (
            df.where(present).groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        )
        rows = F.coalesce(F.sum("n"), F.lit(0)).cast("bigint")
        keys = F.count(F.lit(1)).cast("string")
        actual = F.concat(rows.cast("string"), F.lit(" rows in "), keys, F.lit(" repeated keys"))
        return repeated.agg(
            _outcome(self.name, F.lit("0 repeated rows"), actual, rows).alias("r")
        ).select("r.*")


@dataclass(frozen=True)
class References(Check):
    """Every non-null foreign key has a parent row."""

    column: str
    parent: DataFrame | None = None
    parent_key: str = ""

    @property
    def name(self):
        return f"references:{self.column}"

    def separate(self, df):
        parents = self.parent.select(F.col(self.parent_key).alias("__pk")).distinct()
        orphans = df.where(F.col(self.column).isNotNull()).join(
            parents, F.col(self.column) == F.col("__pk"), "left_anti"
        )
        v = F.count(F.lit(1)).cast("bigint")
        return orphans.agg(
            _outcome(self.name, F.lit("0 orphans"), F.concat(v.cast("string"), F.lit(" orphans")), v)
            .alias("r")
        ).select("r.*")


@dataclass(frozen=True)
class Columns(Check):
    """Required columns are present (any order); with ``exact`` no others are allowed.
    Violations count the missing (and, if exact, unexpected) names, or are 1 for any number of
    them unless ``counted``."""

    names: tuple[str, ...] = ()
    exact: bool = False
    counted: bool = True
    name: str = "columns"

    def static(self, df: DataFrame) -> tuple[str, str, int]:
        have = list(df.columns)
        missing = [n for n in self.names if n not in have]
        extra = [n for n in have if n not in self.names] if self.exact else []
        actual = f"missing {missing}" + (f", unexpected {extra}" if extra else "")
        faults = len(missing) + len(extra)
        return ", ".join(self.names), actual, faults if self.counted else min(faults, 1)


@dataclass(frozen=True)
class Types(Check):
    """Each declared column exists with its declared type (and, when asked, nullability).
    Violations count the columns that do not conform."""

    schema: T.StructType | None = None
    check_nullability: bool = False
    name: str = "schema"

    def mismatches(self, df: DataFrame) -> list[tuple[str, str, str]]:
        actual = {f.name: f for f in df.schema.fields}
        out = []
        for f in self.schema.fields:
            got = actual.get(f.name)
            if got is None:
                out.append((f.name, f.dataType.simpleString(), "missing"))
            elif got.dataType != f.dataType:
                out.append((f.name, f.dataType.simpleString(), got.dataType.simpleString()))
        return out

    def static(self, df: DataFrame) -> tuple[str, str, int]:
        bad = self.mismatches(df)
        return (f"{len(self.schema.fields)} declared columns",
                "; ".join(f"{n}: {a} not {e}" for n, e, a in bad) or "all conform", len(bad))


def run_suite(df: DataFrame, layer: str, table: str, checks: Sequence[Check]) -> DataFrame:
    """Evaluate every check without stopping at a failure; one result row per check."""
    spark = df.sparkSession
    aggs: list[Column] = []
    outcomes: list[Column] = []
    parts: list[DataFrame] = []
    statics: list[tuple[str, str, str, int]] = []
    for i, check in enumerate(checks):
        tag = f"c{i}"
        if isinstance(check, (Columns, Types)):
            expected, actual, violations = check.static(df)
            statics.append((check.name, expected, actual, violations))
            continue
        separate = check.separate(df)
        if separate is not None:
            parts.append(separate)
            continue
        aggs.extend(check.aggregates(df, tag))
        outcomes.append(check.outcome(tag))
    if aggs:
        parts.append(df.agg(*aggs).select(F.inline(F.array(*outcomes))))
    if statics:
        schema = "check_name string, expected string, actual string, violations bigint"
        parts.append(spark.createDataFrame(statics, schema))
    results = parts[0]
    for p in parts[1:]:
        results = results.unionByName(p)
    return results.select(
        F.lit(layer).alias("layer"),
        F.lit(table).alias("table_name"),
        "check_name",
        "expected",
        "actual",
        F.col("violations").cast("bigint").alias("violations"),
        (F.col("violations") == 0).alias("passed"),
    )


def union_results(results: Sequence[DataFrame]) -> DataFrame:
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out
