"""Reconciliation between layers: counts, revenue, segments, KPIs, checksums, row diffs.

Totals are one-row aggregates folded into one row by ``gather`` (one query, no joins,
no cross products).  Multiset comparisons tag each side with +1 / -1 and aggregate the union
once, so a comparison costs one shuffle with map-side combining however skewed the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldleaf.functions.columns import row_digest
from goldleaf.operators.combine import gather, value


def _as_is(df: DataFrame) -> DataFrame:
    return df


def _rows(df: DataFrame) -> DataFrame:
    return value(df, F.count(F.lit(1)).cast("bigint"))


# -- flat sales: bronze, silver, gold -------------------------------------------------------
def recon_silver_count(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Silver must not hold more rows than bronze."""
    counts = gather({"bronze_rows": _rows(bronze), "silver_rows": _rows(silver)})
    return counts.withColumn("passed", F.col("silver_rows") <= F.col("bronze_rows"))


def recon_gold_orders(silver: DataFrame, golds: dict[str, DataFrame]) -> DataFrame:
    """Summed ``total_orders`` of each gold table (0 when empty) equals the silver rows."""
    parts = {"silver_rows": _rows(silver)}
    for i, gold in enumerate(golds.values()):
        parts[f"g{i}"] = value(gold, F.coalesce(F.sum("total_orders"), F.lit(0)).cast("bigint"))
    rows = [F.struct(F.lit(name).alias("table_name"), F.col(f"g{i}").alias("gold_orders"),
                     F.col("silver_rows").alias("silver_rows"))
            for i, name in enumerate(golds)]
    return gather(parts).select(F.inline(F.array(*rows))).withColumn(
        "passed", F.col("gold_orders") == F.col("silver_rows"))


def recon_revenue(silver: DataFrame, golds: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Revenue of each gold table against silver, both rounded half up to 2 places."""
    parts = {"silver": value(silver, F.round(F.sum("Amount"), 2).cast("decimal(38,2)"))}
    rows = []
    for i, (name, (gold, column)) in enumerate(golds.items()):
        parts[f"g{i}"] = value(gold, F.round(F.sum(column), 2).cast("decimal(38,2)"))
        rows.append(F.struct(F.lit(name).alias("table_name"), F.col("silver").alias("silver_revenue"),
                             F.col(f"g{i}").alias("gold_revenue")))
    out = gather(parts).select(F.inline(F.array(*rows)))
    variance = (F.col("gold_revenue") - F.col("silver_revenue")).cast("decimal(38,2)")
    return out.withColumn("variance", variance).withColumn(
        "passed",
        F.coalesce(F.col("variance") == 0,
                   F.col("silver_revenue").isNull() & F.col("gold_revenue").isNull()),
    )


def recon_segments(silver: DataFrame, by_category: DataFrame, daily: DataFrame) -> DataFrame:
    """Categories and calendar days expected in gold but absent from it.

    Expected days span the earliest to the latest silver order date; the span is bounded
    by the calendar, not by the data volume, so one generated sequence is small.
    """
    cats = silver.where(F.col("Category").isNotNull()).select("Category").distinct()
    missing_cats = cats.join(by_category.select("Category"), "Category", "left_anti").select(
        F.lit("category").alias("segment_type"), F.col("Category").alias("segment")
    )
    days = silver.where(F.col("OrderDate").isNotNull()).agg(
        F.min(F.col("OrderDate").cast("date")).alias("lo"),
        F.max(F.col("OrderDate").cast("date")).alias("hi"),
    ).where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("order_date")
    )
    present = daily.where(F.col("order_date").isNotNull()).select("order_date")
    missing_days = days.join(present, "order_date", "left_anti").select(
        F.lit("date").alias("segment_type"),
        F.date_format("order_date", "yyyy-MM-dd").alias("segment"),
    )
    return missing_cats.unionByName(missing_days)


def recon_kpis(silver: DataFrame, by_category: DataFrame, by_customer: DataFrame,
               keep: Callable[[DataFrame], DataFrame] = _as_is) -> DataFrame:
    """Dashboard KPIs and revenue per category, recomputed from silver against gold.

    ``passed`` compares the two values after rounding half up to 2 places, two nulls
    counting as equal.  Silver is read twice (one aggregate for the totals, one grouping
    by category) and the gold category summary once; ``keep`` (for example
    ``Lakehouse.materialize``) computes each frame used twice only once.
    """
    def kpi_rows(totals: DataFrame) -> DataFrame:
        names = ["total_revenue", "total_orders", "avg_order_value", "total_customers"]
        rows = [F.struct(F.lit(n).alias("kpi_name"), F.lit(None).cast("string").alias("category"),
                         F.col(n).cast("decimal(38,8)").alias("value"),
                         F.col("avg_shown" if n == "avg_order_value" else n).cast("double")
                         .alias("shown"))
                for n in names]
        return totals.select(F.inline(F.array(*rows)))

    def category_rows(df: DataFrame, revenue: str) -> DataFrame:
        return df.select(F.lit("category_revenue").alias("kpi_name"),
                         F.col("Category").alias("category"),
                         F.col(revenue).cast("decimal(38,8)").alias("value"),
                         F.col(revenue).cast("double").alias("shown"))

    per_category = keep(silver.groupBy("Category").agg(
        F.sum("Amount").alias("revenue"), F.round(F.avg("Amount"), 2).alias("mean")))
    silver_totals = gather([
        silver.agg(F.sum("Amount").alias("total_revenue"),
                   F.count(F.lit(1)).cast("bigint").alias("total_orders"),
                   F.count_distinct("CustomerID").alias("total_customers")),
        per_category.agg(F.avg("mean").alias("avg_order_value"),
                         F.avg(F.col("mean").cast("double")).alias("avg_shown")),
    ])
    categories = keep(by_category)
    gold_totals = gather([
        categories.agg(F.sum("total_revenue").alias("total_revenue"),
                       F.coalesce(F.sum("total_orders"), F.lit(0)).alias("total_orders"),
                       F.avg("avg_order_value").alias("avg_order_value"),
                       F.avg(F.col("avg_order_value").cast("double")).alias("avg_shown")),
        by_customer.agg(F.count("CustomerID").alias("total_customers")),
    ])
    silver_side = kpi_rows(silver_totals).unionByName(category_rows(per_category, "revenue"))
    gold_side = kpi_rows(gold_totals).unionByName(category_rows(categories, "total_revenue"))
    s = silver_side.select(F.col("kpi_name").alias("s_kpi"), F.col("category").alias("s_cat"),
                           F.col("value").alias("silver_exact"), F.col("shown").alias("silver_value"))
    g = gold_side.select(F.col("kpi_name").alias("g_kpi"), F.col("category").alias("g_cat"),
                         F.col("value").alias("gold_exact"), F.col("shown").alias("gold_value"))
    joined = s.join(g, (F.col("s_kpi") == F.col("g_kpi")) & F.col("s_cat").eqNullSafe(F.col("g_cat")),
                    "full_outer")
    return joined.select(
        F.coalesce("s_kpi", "g_kpi").alias("kpi_name"),
        F.when(F.col("s_kpi").isNotNull(), F.col("s_cat")).otherwise(F.col("g_cat")).alias("category"),
        "silver_value",
        "gold_value",
        F.round("silver_exact", 2).eqNullSafe(F.round("gold_exact", 2)).alias("passed"),
    )


def recon_row_variance(bronze: DataFrame, silver: DataFrame, removed: DataFrame,
                       reason: str = "reason") -> DataFrame:
    """Bronze rows equal silver rows plus the logged removals, by reason."""
    by_reason = removed.agg(
        F.count_if(F.col(reason) == "null_key").cast("bigint").alias("null_key_rows"),
        F.count_if(F.col(reason) == "exact_duplicate").cast("bigint").alias("exact_duplicate_rows"),
        F.count_if(F.col(reason) == "superseded").cast("bigint").alias("superseded_rows"),
    )
    counts = gather([_rows(bronze).withColumnRenamed("value", "bronze_rows"),
                     _rows(silver).withColumnRenamed("value", "silver_rows"), by_reason])
    return counts.select(
        "bronze_rows", "silver_rows", "null_key_rows", "exact_duplicate_rows", "superseded_rows"
    ).withColumn(
        "passed",
        F.col("bronze_rows") == F.col("silver_rows") + F.col("null_key_rows")
        + F.col("exact_duplicate_rows") + F.col("superseded_rows"),
    )


# -- source against landed bronze -------------------------------------------------------
def recon_source_counts(source: DataFrame, bronze: DataFrame,
                        audit_columns: Sequence[str] = ("load_timestamp",)) -> DataFrame:
    """Equal row counts, and equal column counts leaving audit columns aside."""
    sc = len([c for c in source.columns if c not in audit_columns])
    bc = len([c for c in bronze.columns if c not in audit_columns])
    counts = gather({"source_rows": _rows(source), "bronze_rows": _rows(bronze)})
    return counts.select(
        "source_rows", "bronze_rows",
        F.lit(sc).cast("int").alias("source_columns"), F.lit(bc).cast("int").alias("bronze_columns"),
        ((F.col("source_rows") == F.col("bronze_rows")) & F.lit(sc == bc)).alias("passed"))


def recon_null_drift(source: DataFrame, bronze: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Per column (bronze name, source name): nulls on each side; bronze may not add any."""
    def nulls(df: DataFrame, idx: int) -> DataFrame:
        return df.agg(F.array(*[
            F.struct(F.lit(p[0]).alias("column_name"),
                     F.count_if(F.col(p[idx]).isNull()).cast("bigint").alias("n"))
            for p in pairs
        ]).alias("a")).select(F.inline("a"))

    s = nulls(source, 1).withColumnRenamed("n", "source_nulls")
    b = nulls(bronze, 0).withColumnRenamed("n", "bronze_nulls")
    return s.join(b, "column_name").withColumn("passed", F.col("bronze_nulls") <= F.col("source_nulls"))


def recon_duplicate_drift(source: DataFrame, source_key: str, bronze: DataFrame,
                          bronze_key: str, key_name: str) -> DataFrame:
    """Keys that occur more often in bronze than in the source (absent there counts 0)."""
    tagged = source.where(F.col(source_key).isNotNull()).select(
        F.col(source_key).alias(key_name), F.lit(1).alias("s"), F.lit(0).alias("b")
    ).unionByName(bronze.where(F.col(bronze_key).isNotNull()).select(
        F.col(bronze_key).alias(key_name), F.lit(0).alias("s"), F.lit(1).alias("b")))
    counts = tagged.groupBy(key_name).agg(F.sum("s").cast("bigint").alias("source_count"),
                                          F.sum("b").cast("bigint").alias("bronze_count"))
    return counts.where(F.col("bronze_count") > F.col("source_count"))


def recon_load_timestamp(bronze: DataFrame, column: str = "load_timestamp") -> DataFrame:
    """Every landed row carries a load timestamp."""
    return bronze.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col(column).isNull()).cast("bigint").alias("missing"),
    ).withColumn("passed", F.col("missing") == 0)


def multiset_checksum(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Order-independent checksum of the rows over ``columns`` as text (one row): the row
    count and the exact sum of 60-bit row hashes (``row_digest``).  Duplicates add up,
    so they never cancel as they would under XOR."""
    types = {f.name: f.dataType for f in df.schema.fields}
    digest = row_digest([(F.col(c), types[c]) for c in columns])
    # Selected before it is summed: inside the sum, Spark would compute it more than once a row.
    return value(df.select(digest.alias("digest")), F.concat(
        F.count(F.lit(1)).cast("string"), F.lit(":"),
        F.coalesce(F.sum("digest"), F.lit(0).cast("decimal(38,0)")).cast("string")))


def recon_checksum(source: DataFrame, source_columns: Sequence[str], bronze: DataFrame,
                   bronze_columns: Sequence[str]) -> DataFrame:
    """Checksums of the source and bronze multisets and whether they agree."""
    sums = gather({"source_checksum": multiset_checksum(source, source_columns),
                   "bronze_checksum": multiset_checksum(bronze, bronze_columns)})
    return sums.withColumn("passed", F.col("source_checksum") == F.col("bronze_checksum"))


def recon_row_diff(source: DataFrame, source_columns: Sequence[str], bronze: DataFrame,
                   bronze_columns: Sequence[str]) -> DataFrame:
    """Rows whose copy count differs between source and bronze (nulls equal nulls).

    ``side`` is ``missing_in_bronze`` when the source has more copies, else
    ``extra_in_bronze``; ``copies`` is the difference.  A changed cell shows as one
    missing and one extra row.  Columns come out under the bronze names.
    """
    s = source.select(*[F.col(a).alias(b) for a, b in zip(source_columns, bronze_columns)],
                      F.lit(1).alias("__d"))
    b = bronze.select(*bronze_columns, F.lit(-1).alias("__d"))
    net = s.unionByName(b).groupBy(*bronze_columns).agg(F.sum("__d").alias("__net")).where("__net != 0")
    return net.select(
        F.when(F.col("__net") > 0, "missing_in_bronze").otherwise("extra_in_bronze").alias("side"),
        F.abs("__net").cast("bigint").alias("copies"),
        *bronze_columns,
    )


def recon_spot_check(bronze: DataFrame, silver: DataFrame, key: str, silver_key: str,
                     rebuild: Callable[[DataFrame], DataFrame], fraction: float = 0.1,
                     seed: int = 17, keep: Callable[[DataFrame], DataFrame] = _as_is) -> DataFrame:
    """Reapply the silver rules to a repeatable sample of keys and count, per silver
    column, rows that differ from stored silver (nulls equal; a key on one side only
    differs in every column).

    The sample is the keys whose seeded hash falls below the ``fraction`` quantile of
    all key hashes, found with a mergeable quantile sketch (rank error 1/10000), so the
    sample is ``fraction`` of the keys to within 0.01%.  The sample is used three times;
    ``keep`` (for example ``Lakehouse.materialize``) computes it once.
    """
    hashed = F.xxhash64(F.col(key), F.lit(seed))
    keys = bronze.where(F.col(key).isNotNull()).select(F.col(key)).distinct().withColumn("__h", hashed)
    cut = keys.select(F.percentile_approx("__h", fraction, 10000)).scalar()
    sample = keep(keys.where(F.col("__h") <= cut).select(F.col(key).alias("__k")))
    rebuilt = rebuild(bronze.join(sample, F.col(key) == F.col("__k"), "left_semi"))
    columns = [c for c in silver.columns if c != "load_timestamp" and c in rebuilt.columns]
    stored = silver.join(sample, F.col(silver_key) == F.col("__k"), "left_semi")
    left = rebuilt.select(*[F.col(c).alias(f"r_{c}") for c in columns])
    right = stored.select(*[F.col(c).alias(f"s_{c}") for c in columns])
    paired = left.join(right, F.col(f"r_{silver_key}") == F.col(f"s_{silver_key}"), "full_outer")
    structs = [
        F.struct(F.lit(c).alias("column_name"),
                 F.count_if(~F.col(f"r_{c}").eqNullSafe(F.col(f"s_{c}"))).cast("bigint").alias("mismatches"))
        for c in columns
    ]
    sampled = sample.select(F.count(F.lit(1)).cast("bigint")).scalar()
    return paired.agg(F.array(*structs).alias("a")).select(F.inline("a")).select(
        "column_name", sampled.alias("sampled_orders"), "mismatches")
