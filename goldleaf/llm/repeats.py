"""Finding windows of a text that also start anywhere else in a corpus.

Windows are dealt out by minimiser: of all short grams in a window, the one with the
smallest hash.  Equal windows hold equal grams, so they meet at the same minimiser, and
consecutive windows that share one travel together as one packed string.  Only packed
strings whose minimiser occurs at least twice are shipped.

Two operators use this: one counts windows of words, the other sorts suffixes of bytes.
Each says how it reads its texts (``Units``); the dealing out is the same.

Skew: equal texts are first made one, with their count, so thousands of copies cost one
text.  A minimiser in more than ``GROUP_LIMIT`` packed strings (a passage in a third of
all documents) is split over many groups; windows that such a group can't settle by itself
are counted across groups by a 128-bit fingerprint, one per distinct window and group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import hashing, task_memory
from .storage import stored

#: Packed strings that one group compares at most, on average.
GROUP_LIMIT = 512

#: Rows that are Python objects at a time.
SLICE_ROWS = 256

#: Equal texts have equal keys: two independent 64-bit hashes.
KEY = ["__text_a", "__text_b"]

RUNS = "array<struct<anchor:bigint,first:int,lead:int,count:int>>"
FOUND = "array<struct<member:int,skip:int,count:int,window:binary>>"
STRINGS = ", ".join(
    [*(f"{key} bigint" for key in KEY), "anchor bigint, part bigint, split boolean, first int, lead int, packed binary"]
)


@dataclass(frozen=True)
class Units:
    """How an operator reads its texts: three Arrow functions on columns, and ``pack``, which
    takes one text's bytes and its runs as (first window, count)."""

    runs: Callable[..., Column]  # text -> RUNS
    pack: Callable[[bytes, Iterable[tuple[int, int]]], list[bytes]]  # one string per run
    compare: Callable[..., Column]  # leads, packed strings, whether split -> FOUND
    cut: Callable[..., Column]  # text, firsts, counts, copies -> what is left of a text


def sliced(function: Callable[..., pa.Array]) -> Callable[..., pa.Array]:
    """``function`` on a few rows at a time, so that the texts of a whole batch never stand in
    memory as Python objects."""

    @wraps(function)
    def apply(*columns: pa.Array) -> pa.Array:
        starts = range(0, max(len(columns[0]), 1), SLICE_ROWS)
        return pa.concat_arrays([function(*(c.slice(i, SLICE_ROWS) for c in columns)) for i in starts])

    return apply


def text_keys(text: str) -> list[Column]:
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    return [F.xxhash64(whole).alias(KEY[0]), F.xxhash64(F.lit(1), whole).alias(KEY[1])]


def distinct_texts(docs: DataFrame, text: str) -> DataFrame:
    """Each text once, with its keys and its number of copies; null counts as empty."""
    whole = F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")
    return (
        docs.select(*text_keys(text), whole)
        .groupBy(*KEY)
        .agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies"))
    )


def without_repeats(docs: DataFrame, text: str, units: Units, group_limit: int) -> DataFrame:
    """Each distinct text's keys and what is left of it, as ``units.cut`` returns it."""
    texts = distinct_texts(docs, text)
    runs = stored(texts.select(*KEY, F.inline(units.runs("text"))), "text-runs")
    # Stored, so that the join below has a plain shuffle on both sides, which Spark can split
    # where one minimiser holds many rows.
    counts = runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("strings")).where("strings > 1")
    shared = stored(counts, "text-anchors")
    parts = F.ceil(F.col("strings") / group_limit)
    wanted = (
        runs.join(shared, "anchor")
        .withColumn("part", F.pmod(F.col(KEY[0]), parts))
        .withColumn("split", parts > 1)
        .groupBy(*KEY)
        .agg(F.collect_list(F.struct("anchor", "part", "split", "first", "lead", "count")).alias("runs"))
    )
    # Reading the copies here too makes this shuffle of the texts the same as the last one.
    members = (
        wanted.join(texts.where("copies > 0"), KEY)
        .select(*KEY, "text", "runs")
        .mapInArrow(_packing(units.pack), STRINGS)
        .groupBy("anchor", "part")
        .agg(
            F.first("split").alias("split"),
            F.collect_list(F.struct(*KEY, "first", "lead", "packed")).alias("members"),
        )
        .where((F.size("members") > 1) | F.col("split"))
    )
    found = members.select(
        F.col(f"members.{KEY[0]}").alias("a"),
        F.col(f"members.{KEY[1]}").alias("b"),
        F.col("members.first").alias("first"),
        F.inline(units.compare("members.lead", "members.packed", "split")),
    ).select(
        F.get("a", "member").alias(KEY[0]),
        F.get("b", "member").alias(KEY[1]),
        (F.get("first", "member") + F.col("skip")).alias("first"),
        "count",
        "window",
    )
    return texts.join(_settled(found), KEY, "left").select(
        *KEY, units.cut("text", "runs.first", "runs.count", "copies").alias("left")
    )


def _packing(
    pack: Callable[[bytes, Iterable[tuple[int, int]]], list[bytes]],
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row per packed string of each text.

    Packed strings overlap and take several times the room of their texts, so they leave the
    worker a few texts at a time.
    """

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False)
            for low, high in hashing.chunks(np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])):
                part = batch.slice(low, high - low)
                bounds, runs = listed(part.column("runs"))
                spans = list(zip(runs.field("first").to_pylist(), runs.field("count").to_pylist()))
                packed = [
                    string
                    for text, a, b in zip(part.column("text"), bounds[:-1], bounds[1:])
                    for string in pack(text.as_py().encode(), spans[a:b])
                ]
                owner = pa.array(np.repeat(np.arange(len(part)), np.diff(bounds)))
                columns = {key: part.column(key).take(owner) for key in KEY}
                columns |= {name: runs.field(name) for name in ("anchor", "part", "split", "first", "lead")}
                yield pa.RecordBatch.from_pydict(columns | {"packed": pa.array(packed, pa.binary())})
            task_memory.give_back()

    return strings


def with_result(
    docs: DataFrame, text: str, left: DataFrame, names: list[str], shape: Callable[[Column], Column] | None
) -> DataFrame:
    """``docs`` with the named fields of what is left of each row's text, in place of any
    columns that have these names.  ``shape`` changes ``kept`` once per distinct text, before it
    is shuffled to its rows."""
    if shape:
        left = left.withColumn("left", F.col("left").withField("kept", shape(F.col("left.kept"))))
    keyed = docs.select("*", *text_keys(text)).drop(*names)
    return keyed.join(left, KEY, "left").select(
        *[F.col(f"`{name}`") for name in docs.columns if name not in names],
        *[F.col(f"left.{name}") for name in names],
    )


def _settled(found: DataFrame) -> DataFrame:
    """Per text its runs of repeated windows: those that a group settled, and the windows
    of split groups that several groups hold."""
    own = F.concat_ws(" ", *KEY, "first").cast("binary")
    return (
        found.withColumn("settled", F.col("window").isNull())
        .groupBy(F.coalesce("window", own).alias("window"))
        .agg(F.collect_list(F.struct(*KEY, "first", "count", "settled")).alias("runs"))
        .select(F.size("runs").alias("groups"), F.inline("runs"))
        .where("settled or groups > 1")
        .groupBy(*KEY)
        .agg(F.collect_list(F.struct("first", "count")).alias("runs"))
    )


def minimiser_runs(
    grams: np.ndarray, offsets: np.ndarray, window: int, gram: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Runs of consecutive windows that share a minimiser.

    ``grams`` holds the hash of the gram at each unit, ``offsets`` where each text's units
    begin.  Returns each text's offset into the runs, and per run its minimiser's hash,
    first window, the minimiser's distance from that window's start, and window count.
    Of equal grams in a window the leftmost counts, so equal windows choose alike.
    """
    span = window - gram + 1
    windows = np.maximum(np.diff(offsets) - window + 1, 0)
    text = np.repeat(np.arange(len(windows)), windows)
    if not len(text):
        none = np.zeros(0, np.int32)
        return np.zeros(len(offsets), np.int64), dict(
            anchor=none.astype(np.int64), first=none, lead=none, count=none
        )
    starts = np.arange(len(text)) + (offsets[:-1] - np.cumsum(windows) + windows)[text]
    low = np.uint64((1 << 28) - 1)
    least = (grams & ~low) | (np.arange(len(grams), dtype=np.uint64) & low)
    size = 1
    while 2 * size <= span:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < span:
        least = np.minimum(least[: size - span], least[span - size :])
    # The position's low bits give the distance from the window's start.
    lead = ((least[starts] & low).astype(np.int64) - starts) & int(low)
    anchor = starts + lead
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    count = np.diff(first, append=len(anchor))
    at = starts[first]
    return np.searchsorted(text[first], np.arange(len(offsets))), dict(
        anchor=grams[anchor[first]].view(np.int64),
        first=(at - offsets[:-1][text[first]]).astype(np.int32),
        lead=lead[first].astype(np.int32),
        count=count.astype(np.int32),
    )


def covered_runs(starts: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs of positions below ``size`` that the given ranges cover."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    covered = np.cumsum(change) > 0
    edges = np.flatnonzero(np.diff(covered, prepend=False))
    return edges[::2], edges[1::2]


def listed(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Offsets and flat values of a list column without null rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64), column.flatten()
