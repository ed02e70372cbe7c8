"""N-gram Jaccard join: documents whose sets of word shingles overlap by 80 % or more.

Prefix filtering with token combinations.  Tokens (shingles) are ordered, rare ones first.
Two sets that are similar enough can miss only a few of each other's tokens, so they share
one among the first few of each, and those are indexed singly.  Where a set has too few rare
tokens, its prefix is extended into the frequent ones, far enough that similar sets share
two tokens of one subclass, and those are indexed as pairs: frequent tokens alone would bring
together everything that quotes the same passage.

In each index entry every set is first compared with one other, the entry's hub.  Sets that
are linked through it need no more comparisons with each other, so large groups of near copies
cost one comparison per set and round.  All pairs that are then still in different components
are compared, so no link is lost.  Every comparison is exact.

Sets that meet by frequent tokens only have none of their rare tokens in common, since those
would have brought them together too.  So a set with many rare tokens, such as a copy that was
changed too much, can be ruled out without comparing it with the members of a large group.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType, LongType

from . import hashing, task_memory
from .graph import components
from .storage import stored

#: Words of a shingle.
SHINGLE = 5
#: A shingle is frequent if it is in this many texts, counting only batches where it is in 2.
FREQUENT = 8
#: Cells of the outline of a set.
CELLS = 256
#: Frequent shingles known to each task; the most frequent ones take precedence.
MOST_FREQUENT = 1_000_000
#: Rounds in which each set is compared with one other before all remaining pairs are.
HUB_ROUNDS = 3
#: Of each set's index entries, so many are known where pairs are formed, to form each pair once.
KNOWN_ENTRIES = 64
#: Marks signatures made of two frequent tokens; as signed numbers they are negative.
PAIR = np.uint64(1 << 63)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted hashes; fewer words than a shingle count as one."""
    data, offsets = hashing.utf8(texts)
    for low, high in hashing.chunks(offsets):
        here = offsets[low : high + 1] - offsets[low]
        words, bounds = hashing.word_hashes(data[offsets[low] : offsets[high]], here, lower=True)
        prefix = hashing.PrefixHashes(words)
        windows = prefix.windows(SHINGLE)
        short = hashing.mixed(prefix.stretch(bounds[:-1], bounds[1:]))
        for i, (start, end) in enumerate(zip(bounds[:-1], bounds[1:])):
            if end - start >= SHINGLE:
                yield np.unique(windows[start : end - SHINGLE + 1])
            else:
                yield short[i : i + int(end > start)]


@task_memory.tidy
def _repeated(texts: pa.Array) -> pa.RecordBatch:
    tokens = np.concatenate([*shingle_sets(texts), np.zeros(0, np.uint64)])
    tokens.sort()
    # Most tokens occur once, so only the repeats are counted: that takes far less memory.
    often, repeats = np.unique(tokens[1:][tokens[1:] == tokens[:-1]], return_counts=True)
    return pa.RecordBatch.from_pydict({"token": often.view(np.int64), "texts": repeats + 1})


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    task_memory.release()
    for batch in batches:
        yield _repeated(batch["text"])


def is_frequent(tokens: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Which of ``tokens`` are in the sorted array ``frequent``."""
    if not len(frequent):
        return np.zeros(len(tokens), bool)
    return frequent[np.minimum(np.searchsorted(frequent, tokens), len(frequent) - 1)] == tokens


def signatures(tokens: np.ndarray, often: np.ndarray) -> np.ndarray:
    """What a set is indexed by, given which of its tokens are frequent; any two sets with a
    similarity of 0.8 or more share one."""
    size = len(tokens)
    if size < 2:
        return tokens & ~PAIR
    needed = size // 5 + 1  # one more than a similar set can miss
    found = [tokens[~often][:needed] & ~PAIR]
    left = needed - len(found[0])
    if left:
        # Similar sizes are at most one level apart, so two similar sets share a level.
        own = int(log(size) / log(1.25) + 1e-9)
        for level in (own, own + 1):
            classes = max(int(1.25**level / 10), 1)
            # Every subclass may hold one token that makes no pair.
            some = tokens[often][: left + classes]
            subclass = some % np.uint64(classes)
            some = some[np.argsort(subclass, kind="stable")]
            subclass = np.sort(subclass)
            apart = 1
            while len(same := np.flatnonzero(subclass[apart:] == subclass[:-apart])):
                pair = some[same] * np.uint64(0x9E3779B97F4A7C15) + some[same + apart]
                found.append(hashing.mixed(pair + np.uint64(level)) | PAIR)
                apart += 1
    return np.concatenate(found)


def outline(tokens: np.ndarray) -> bytes:
    """How many tokens fall into each of ``CELLS`` cells by hash.  The smaller counts of two
    outlines sum to at least the common tokens, so they rule out most pairs cheaply."""
    cells = np.bincount((tokens >> np.uint64(20)) % np.uint64(CELLS), minlength=CELLS)
    return np.minimum(cells, 2**16 - 1).astype(np.uint16).tobytes()


@arrow_udf(IntegerType())
def _most_common(x: pa.Array, y: pa.Array) -> pa.Array:
    """The most tokens that two sets can share by their outlines."""
    x, y = (np.frombuffer(b"".join(c.to_pylist()), np.uint16).reshape(len(c), CELLS) for c in (x, y))
    full = (np.minimum(x, y) == 2**16 - 1).any(axis=1)
    common = np.minimum(x, y).sum(axis=1, dtype=np.int64)
    return pa.array(np.where(full, 2**31 - 1, common).astype(np.int32))


@arrow_udf(ArrayType(LongType()))
@task_memory.tidy
def _shingles(texts: pa.Array) -> pa.Array:
    found = [np.zeros(0, np.uint64), *shingle_sets(texts)]
    offsets = np.cumsum([len(x) for x in found]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found).view(np.int64)))


def _with_both(pairs: DataFrame, nodes: DataFrame, *columns: str) -> DataFrame:
    """``pairs`` with the named columns of both ends, as x_ and y_."""
    first = nodes.select(F.col("node").alias("a"), *[F.col(c).alias(f"x_{c}") for c in columns])
    second = nodes.select(F.col("node").alias("b"), *[F.col(c).alias(f"y_{c}") for c in columns])
    return pairs.join(first, "a").join(second, "b")


def _similar(pairs: DataFrame, outlines: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs a, b of texts whose sets overlap by 80 % or more.  Only texts of pairs that
    their outlines don't rule out are read."""
    enough = "100L * common >= 80L * (x_size + y_size - common)"
    likely = stored(
        _with_both(pairs, outlines, "size", "cells")
        .withColumn("common", _most_common("x_cells", "y_cells"))
        .where(enough)
        .select("a", "b"),
        "shingle-pairs",
    )
    if likely.isEmpty():
        return likely
    wanted = likely.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    once = texts.select("node", "text").groupBy("node").agg(F.first("text").alias("text"))
    sets = once.join(wanted, "node", "left_semi").select("node", _shingles("text").alias("tokens"))
    sets = stored(sets.withColumn("size", F.size("tokens")), "shingle-sets")
    compared = _with_both(likely, sets, "tokens", "size")
    common = F.size(F.array_intersect("x_tokens", "y_tokens"))
    compared = compared.select("a", "b", "x_size", "y_size", common.alias("common"))
    return stored(compared.where(enough).select("a", "b"), "shingle-links")


def _placed(members: DataFrame, links: DataFrame) -> DataFrame:
    """Index entries with each set's component so far."""
    return members.join(components(links), "node", "left").select(
        "signature", "node", "size", "rare", "reach", F.coalesce("component", "node").alias("component")
    )


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's ``key`` with n_shingles and component_id, the smallest key reachable by links.

    Words are separated by ASCII white space and compared without case of A to Z.  Null texts
    and texts without words have no shingles and link with nothing, so their own key is their
    component.  Null keys are ignored as component ids unless a component has no other.
    """
    texts = docs.select(
        F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")
    ).withColumn("node", F.xxhash64("text"))
    counts = texts.select("text").mapInArrow(_frequent, "token long, texts long")
    often = counts.groupBy("token").agg(F.sum("texts").alias("texts")).where(F.col("texts") >= FREQUENT)
    known = often.orderBy(F.desc("texts"), "token").limit(MOST_FREQUENT).select("token").toArrow()
    frequent = np.sort(known["token"].to_numpy().view(np.uint64))

    @arrow_udf("struct<size:int,rare:int,cells:binary,signatures:array<bigint>>")
    @task_memory.tidy
    def indexed(column: pa.Array) -> pa.Array:
        sizes, rare, cells, found = [], [], [], [np.zeros(0, np.uint64)]
        for tokens in shingle_sets(column):
            often = is_frequent(tokens, frequent)
            sizes.append(len(tokens))
            rare.append(len(tokens) - int(often.sum()))
            cells.append(outline(tokens))
            found.append(signatures(tokens, often))
        offsets = np.cumsum([len(x) for x in found]).astype(np.int32)
        values = pa.array(np.concatenate(found).view(np.int64))
        return pa.StructArray.from_arrays(
            [
                pa.array(sizes, pa.int32()),
                pa.array(rare, pa.int32()),
                pa.array(cells, pa.binary()),
                pa.ListArray.from_arrays(pa.array(offsets), values),
            ],
            names=["size", "rare", "cells", "signatures"],
        )

    # Equal texts are one node from here on.
    rows = stored(
        texts.select("key", "node", indexed("text").alias("set")).select("key", "node", "set.*"), "shingle-rows"
    )
    nodes = rows.groupBy("node").agg(*[F.first(c).alias(c) for c in ("size", "rare", "signatures")])
    outlines = rows.groupBy("node").agg(F.first("size").alias("size"), F.first("cells").alias("cells"))
    entry = Window.partitionBy("signature")
    # A similar set has at most reach / 4 tokens: 5/4 of the common ones less what this set has alone.
    alone = F.when(F.col("signature") < 0, F.col("rare")).otherwise(0)
    members = stored(
        nodes.select("node", "size", "rare", F.explode("signatures").alias("signature"))
        .withColumn("reach", 5 * F.col("size").cast("long") - 9 * alone)
        .withColumn("least", F.min("size").over(entry))
        .withColumn("others", F.count(F.lit(1)).over(entry))
        .where("others > 1 and 4 * least <= reach")
        .drop("others", "least"),
        "shingle-index",
    )
    near = "4 * other <= reach and 4 * size <= other_reach"
    links = members.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    for number in range(HUB_ROUNDS):
        placed = _placed(members, links)
        # Copies with few tokens of their own are closest to the others; each round prefers new ones.
        order = F.col("rare") + number * F.pmod(F.xxhash64("node", F.lit(number)), F.lit(8))
        first = F.struct(order.alias("order"), "node", "component", "size", "reach")
        hubs = placed.withColumn("hub", F.min(first).over(entry))
        hubs = hubs.withColumn("other", F.col("hub.size")).withColumn("other_reach", F.col("hub.reach"))
        pairs = hubs.where("component <> hub.component").where(near).groupBy("node").agg(F.min("hub").alias("hub"))
        links = links.unionByName(
            _similar(pairs.select(F.col("hub.node").alias("a"), F.col("node").alias("b")), outlines, texts)
        )
    placed = _placed(members, links)
    mixed = placed.groupBy("signature").agg(F.min("component").alias("x"), F.max("component").alias("y"))
    apart = placed.join(mixed.where("x <> y").select("signature"), "signature")
    # Pairs are formed in the first entry that both share, single tokens (not negative) first.
    known = apart.groupBy("node").agg(
        F.slice(F.sort_array(F.collect_set("signature"), asc=False), 1, KNOWN_ENTRIES).alias("known")
    )
    earlier = F.filter("known", lambda s: s > F.col("signature"))
    apart = stored(
        apart.join(known, "node").select("signature", "node", "size", "reach", "component", earlier.alias("earlier")),
        "shingle-apart",
    )
    other = apart.select(
        "signature",
        F.col("node").alias("b"),
        F.col("size").alias("other"),
        F.col("reach").alias("other_reach"),
        F.col("component").alias("c"),
        F.col("earlier").alias("other_earlier"),
    )
    rest = apart.withColumnRenamed("node", "a").join(other, "signature").where("a < b and component <> c").where(near)
    rest = rest.where(~F.arrays_overlap("earlier", "other_earlier")).select("a", "b").distinct()
    rest = _similar(rest, outlines, texts)
    found = components(links.unionByName(rest))

    classes = rows.select("key", "node", "size").join(found, "node", "left")
    classes = classes.withColumn("component", F.coalesce("component", "node"))
    least = classes.where("size > 0").groupBy("component").agg(F.min("key").alias("least"))
    return classes.join(least, "component", "left").select(
        F.col("key").alias(key),
        F.col("size").cast("long").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("least")).otherwise(F.col("key")).alias("component_id"),
    )
