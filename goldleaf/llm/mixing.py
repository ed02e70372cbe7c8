"""Mixing sources to target weights under a token budget.

The levels given (such as domain, language and source) form a tree.  A node's budget goes to
its children by their weights.  A child can use at most ``max_epochs`` times its own tokens;
what it can't use goes to its siblings, by their weights, and only what all of them can't use
goes back to their parent and on to the parent's siblings.

A leaf's budget then buys whole epochs of its documents and a prefix of one more, in an order
seeded per epoch.  Documents are ordered by hash, so a prefix is a threshold on the hash:
found from token sums per hash range, it needs no sort of the leaf and no shuffle of texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

#: A node's weight among its siblings, from its path and its tokens.
Weigh = Callable[[tuple, int], float]

#: Hash ranges per leaf in which tokens are summed; only the range where a prefix ends is sorted.
RANGES = 4096


def word_count(text: str) -> Column:
    """Words separated by ASCII white space; null and empty texts have none."""
    words = F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+"), "")
    return F.size(words).cast("long")


def flattened(exponent: float) -> Weigh:
    """Weights that follow a node's tokens to a power: 1 keeps the corpus's proportions, 0
    gives every sibling the same."""
    return lambda path, tokens: tokens**exponent


def share(capacity: dict, weights: dict, budget: float) -> dict:
    """``budget`` divided by weight among nodes that hold at most their ``capacity``.

    What full nodes leave over is divided among the others again, until none fills up.
    """
    given = dict.fromkeys(capacity, 0.0)
    open_ = {node for node in capacity if capacity[node] > 0 and weights[node] > 0}
    while open_:
        total = sum(weights[node] for node in open_)
        full = {node for node in open_ if capacity[node] <= budget * weights[node] / total}
        if not full:
            return given | {node: budget * weights[node] / total for node in open_}
        given |= {node: capacity[node] for node in full}
        budget -= sum(capacity[node] for node in full)
        open_ -= full
    return given


class SourceTree:
    """Tokens of every node, from those of the leaves; paths have equal lengths."""

    def __init__(self, leaves: dict[tuple, int], weigh: Weigh):
        self.leaves, self.tokens, self.children = leaves, {}, {}
        for path, size in leaves.items():
            for depth in range(len(path) + 1):
                self.tokens[path[:depth]] = self.tokens.get(path[:depth], 0) + size
                if depth:
                    self.children.setdefault(path[: depth - 1], set()).add(path[:depth])
        self.weights = {node: weigh(node, size) for node, size in self.tokens.items()}

    def budgets(self, budget: float, max_epochs: float) -> dict[tuple, float]:
        """Each leaf's budget, handed down from the root."""
        given = {(): budget}
        for node in sorted(self.children, key=len):
            below = self.children[node]
            capacity = {child: self.tokens[child] * max_epochs for child in below}
            given |= share(capacity, self.weights, given[node])
        return {path: given.get(path, 0.0) for path in self.leaves}

    def whole(self) -> float:
        """The least budget that uses every document once at the target weights."""
        shares = self.budgets(1.0, float("inf"))
        return max((size / shares[path] for path, size in self.leaves.items() if shares[path]), default=0.0)


def mix(
    docs: DataFrame,
    levels: list[str],
    key: str = "doc_id",
    text: str = "text",
    weigh: Weigh = flattened(0.8),
    budget: float | None = None,
    max_epochs: float = 4,
    seed: int = 0,
) -> DataFrame:
    """``docs`` at the target weights, a row per use of a document, with its ``epoch`` from 0.

    ``budget`` counts words; without one, the least is taken that uses every document at
    least once, so smaller sources repeat and nothing is lost.  Null levels count as a source
    without a name.  Documents without words cost nothing and come with each whole epoch.
    Equal rows enter a prefix together.  A column of ``docs`` named epoch is replaced.

    The tree has a node per source, not per document, and is weighed on the driver.
    """
    spark = docs.sparkSession
    leaf = F.array(*[F.coalesce(F.col(level).cast("string"), F.lit("")) for level in levels])
    record = F.xxhash64(F.lit(seed), key, text)
    rows = stored(
        docs.select(leaf.alias("leaf"), record.alias("record"), word_count(text).alias("words")),
        "mixing-words",
    )
    totals = {tuple(r.leaf): r.words for r in rows.groupBy("leaf").agg(F.sum("words").alias("words")).collect()}
    tree = SourceTree(totals, weigh)
    given = tree.budgets(tree.whole() if budget is None else budget, max_epochs)
    epochs = {path: int(given[path] / size + 1e-9) if size else 1 for path, size in totals.items()}
    rest = [
        (list(path), epochs[path], int(max(given[path] - epochs[path] * size, 0)))
        for path, size in totals.items()
    ]
    leaves = F.broadcast(spark.createDataFrame(rest, "leaf array<string>, epochs int, rest long"))
    last = _prefix_ends(rows.join(leaves, "leaf"))
    plan = leaves.join(last, "leaf", "left").withColumnRenamed("leaf", "__leaf")
    uses = F.col("epochs") + F.when(_order(record) <= F.col("last"), 1).otherwise(0)
    return (
        docs.drop("epoch")
        .join(F.broadcast(plan), leaf == F.col("__leaf"))
        .withColumn("__uses", uses)
        .where("__uses > 0")
        .select(
            *[F.col(f"`{c}`") for c in docs.columns if c != "epoch"],
            F.explode(F.sequence(F.lit(0), F.col("__uses") - 1)).alias("epoch"),
        )
    )


def _order(record: Column) -> Column:
    """A record's place in the order of its leaf's last, partial epoch."""
    return F.xxhash64(F.col("epochs"), record)


def _prefix_ends(rows: DataFrame) -> DataFrame:
    """Per leaf the last place in the order whose running word count is within ``rest``."""
    placed = rows.withColumn("place", _order(F.col("record"))).withColumn(
        "range", F.shiftright("place", 64 - RANGES.bit_length() + 1)
    )
    before = Window.partitionBy("leaf").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        placed.groupBy("leaf", "range", "rest")
        .agg(F.sum("words").alias("inside"), F.max("place").alias("end"))
        .withColumn("before", F.coalesce(F.sum("inside").over(before), F.lit(0)))
        .where("before <= rest")
    )
    whole = ranges.where("before + inside <= rest").select("leaf", F.col("end").alias("last"))
    running = F.sum("words").over(Window.partitionBy("leaf").orderBy("place"))
    cut = (
        placed.join(ranges.where("before + inside > rest").select("leaf", "range", "before"), ["leaf", "range"])
        .withColumn("running", F.col("before") + running)
        .where("running <= rest")
        .select("leaf", F.col("place").alias("last"))
    )
    return whole.unionByName(cut).groupBy("leaf").agg(F.max("last").alias("last"))
