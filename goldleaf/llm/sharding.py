"""Sharding through fixed virtual slots.

Every record hashes into one of thousands of slots, for good.  A small versioned map says
which shard holds which slot: it is made from the bytes per slot, and edited when shards are
added or loads drift.  Records follow their slots and are never hashed anew.

The map has one row per slot whatever the corpus size, so the driver may balance it.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MAP_SCHEMA = "version int, virtual_slot int, bytes long, rows long, shard int"


def assign_slots(loads: list[dict], shards: int) -> list[dict]:
    """A first map: the heaviest slot left goes to the lightest shard, again and again."""
    heap = [(0, shard) for shard in range(shards)]
    placed = []
    for slot in sorted(loads, key=lambda s: (-s["bytes"], s["virtual_slot"])):
        load, shard = heapq.heappop(heap)
        heapq.heappush(heap, (load + slot["bytes"], shard))
        placed.append(slot | {"shard": shard, "version": 1})
    return placed


def rebalance(slot_map: list[dict], shards: int) -> list[dict]:
    """The map's next version, for another number of shards or for changed loads.

    Slots stay where they are while their shard keeps within its fair share; the others
    move, each to the shard that is then lightest.
    """
    fair = math.ceil(sum(slot["bytes"] for slot in slot_map) / shards)
    loads = dict.fromkeys(range(shards), 0)
    edited, moving = [], []
    for slot in sorted(slot_map, key=lambda s: (-s["bytes"], s["virtual_slot"])):
        if slot["shard"] < shards and loads[slot["shard"]] + slot["bytes"] <= fair:
            loads[slot["shard"]] += slot["bytes"]
            edited.append(slot)
        else:
            moving.append(slot)
    heap = [(load, shard) for shard, load in loads.items()]
    heapq.heapify(heap)
    for slot in moving:
        load, shard = heapq.heappop(heap)
        heapq.heappush(heap, (load + slot["bytes"], shard))
        edited.append(slot | {"shard": shard})
    version = max((slot["version"] for slot in slot_map), default=0) + 1
    return [slot | {"version": version} for slot in edited]


def map_table(spark: SparkSession, slot_map: list[dict]) -> DataFrame:
    """The map as a table, to be stored beside the shards."""
    names = [field.split()[0] for field in MAP_SCHEMA.split(", ")]
    return spark.createDataFrame([[slot[name] for name in names] for slot in slot_map], MAP_SCHEMA)


def slotted(records: DataFrame, key: list[str], slots: int) -> DataFrame:
    """``records`` with each one's fixed ``virtual_slot``, the hash of its key columns."""
    return records.withColumn("virtual_slot", F.pmod(F.xxhash64(*key), F.lit(slots)).cast("int"))


def build_map(records: DataFrame, key: list[str], size: str, shards: int, slots: int = 8192) -> DataFrame:
    """A first slot map for near equal bytes per shard."""
    loads = (
        slotted(records, key, slots)
        .groupBy("virtual_slot")
        .agg(F.coalesce(F.sum(size), F.lit(0)).alias("bytes"), F.count(F.lit(1)).alias("rows"))
    )
    return map_table(
        records.sparkSession, assign_slots([row.asDict() for row in loads.collect()], shards)
    )


def place(records: DataFrame, key: list[str], slot_map: DataFrame, slots: int = 8192) -> DataFrame:
    """``records`` with virtual_slot, shard, and slot: the place in the shard, from 0 without gaps.

    The map must count the same records.  Null keys hash like any value; repeated rows get
    places of their own.  Columns of ``records`` with those three names are replaced.
    """
    # A shard's records are numbered slot by slot; only the map is summed up per shard.
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    firsts = slot_map.select(
        "virtual_slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("__first")
    )
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*key)) - 1
    return (
        slotted(records.drop("shard", "slot"), key, slots)
        .withColumn("__within", within)
        .join(firsts, "virtual_slot")
        .withColumn("slot", F.col("__first") + F.col("__within"))
        .drop("__first", "__within")
    )
