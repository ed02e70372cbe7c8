"""Budgets, prefixes and shards against their definitions.  Sources are made up."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from goldleaf.llm import mixing, sharding


def test_shortages_go_to_siblings_before_ancestors():
    leaves = {("web", "en"): 10, ("web", "de"): 1000, ("books", "en"): 1000}
    tree = mixing.SourceTree(leaves, lambda path, tokens: 1.0)
    assert tree.budgets(400, 1) == {("web", "en"): 10, ("web", "de"): 190, ("books", "en"): 200}
    # Both web leaves run out, so the rest goes on to the books.
    assert tree.budgets(1900, 1) == pytest.approx({("web", "en"): 10, ("web", "de"): 940, ("books", "en"): 950})


def _docs(spark):
    rows = [(i, "a" if i % 10 else "b", "word " * (1 + i % 7)) for i in range(2000)]
    rows += [(None, None, None), (3000, None, ""), (3001, "b", "  ")]
    return spark.createDataFrame(rows, "doc_id long, source string, text string")


def test_prefix_fills_the_budget(spark):
    docs = _docs(spark)
    mixed = mixing.mix(docs, ["source"], weigh=lambda path, tokens: 1.0, budget=3000).collect()
    words = Counter()
    for row in mixed:
        words[row.source] += len((row.text or "").split())
    assert 1493 <= words["a"] <= 1500 and 1493 <= words["b"] <= 1500
    uses = Counter((row.doc_id, row.epoch) for row in mixed)
    assert max(uses.values()) == 1


def test_default_budget_uses_every_document(spark):
    docs = _docs(spark)
    mixed = mixing.mix(docs, ["source"]).collect()
    assert {row.doc_id for row in mixed} == {row.doc_id for row in docs.collect()}
    assert mixing.mix(docs.limit(0), ["source"]).count() == 0


def test_shards_are_even_and_gapless(spark):
    docs = _docs(spark).withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)) + 1)
    key = ["doc_id", "text"]
    slot_map = sharding.build_map(docs, key, "size", 8)
    places = defaultdict(list)
    loads = Counter()
    for row in sharding.place(docs, key, slot_map).collect():
        places[row.shard].append(row.slot)
        loads[row.shard] += row.size
    assert all(sorted(slots) == list(range(len(slots))) for slots in places.values())
    assert sum(map(len, places.values())) == docs.count()
    assert max(loads.values()) - min(loads.values()) <= 40


def test_rebalancing_moves_few_slots(spark):
    loads = [dict(virtual_slot=i, bytes=100 + i % 5, rows=1) for i in range(900)]
    first = sharding.assign_slots(loads, 9)
    second = sharding.rebalance(first, 10)
    before = {slot["virtual_slot"]: slot["shard"] for slot in first}
    moved = [slot for slot in second if before[slot["virtual_slot"]] != slot["shard"]]
    assert len(moved) <= 110 and {slot["version"] for slot in second} == {2}
    sizes = Counter()
    for slot in second:
        sizes[slot["shard"]] += slot["bytes"]
    assert max(sizes.values()) <= 1.03 * sum(sizes.values()) / 10
