"""Property tests of the latest-row-per-order dedup and the removal accounting, on random
extracts full of nulls, ties and exact repeats (all generated for the test)."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from goldleaf.operators import cleanse, dedup
from tests.sales_rows import SCHEMA

BASE = datetime(2024, 1, 1)

row = st.tuples(
    st.one_of(st.none(), st.integers(1, 6)),
    st.one_of(st.none(), st.sampled_from(["Desk", "desk", "Chair", " Chair", "Été"])),
    st.one_of(st.none(), st.sampled_from(["Home", "Tech"])),
    st.one_of(st.none(), st.sampled_from([Decimal("0.0000"), Decimal("-5.0000"), Decimal("20.0100")])),
    st.one_of(st.none(), st.integers(0, 3).map(lambda h: BASE + timedelta(hours=h))),
    st.one_of(st.none(), st.integers(10, 12)),
)
extract = st.lists(row, max_size=40).flatmap(
    lambda rows: st.lists(st.sampled_from(rows), max_size=10).map(lambda dup: rows + dup)
    if rows else st.just(rows))


def winner_key(r):
    """The dedup order in plain Python: latest date first (nulls last), then the other
    columns ascending with nulls last, text by code point."""
    date = r[4]
    return ((date is None, -(date - BASE).total_seconds() if date else 0),
            (r[1] is None, r[1] or ""), (r[2] is None, r[2] or ""),
            (r[3] is None, r[3] if r[3] is not None else 0), (r[5] is None, r[5] or 0))


def brute_force(rows):
    best = {}
    for r in rows:
        if r[0] is None:
            continue
        if r[0] not in best or winner_key(r) < winner_key(best[r[0]]):
            best[r[0]] = r
    return Counter(best.values())


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(extract)
def test_dedup_matches_brute_force_and_removals_add_up(spark, rows):
    raw = spark.createDataFrame(rows, SCHEMA)
    silver = cleanse.latest_sales(raw)
    kept = Counter(tuple(r) for r in silver.collect())
    assert kept == brute_force(rows)
    removed = dedup.removed_rows(raw, ["OrderID"], cleanse.SALES_COLUMNS, cleanse.sales_order())
    removed_rows = Counter(tuple(r)[:6] for r in removed.collect())
    assert removed_rows + kept == Counter(rows)
    again = Counter(tuple(r) for r in cleanse.latest_sales(raw.repartition(3)).collect())
    assert again == kept
