"""Importance resampling: draw the documents that look most like a target collection.

Both collections are counted as bags of hashed word runs.  A bucket's gain says how much more
often the target uses its features than the documents do; a document's weight is the mean gain
of its features.  Gumbel noise from the document's key turns picking the highest scores into
sampling without replacement, in proportion to the exponentials of the weights.

The gains are one array of a fixed number of buckets, which every task looks up.  The k-th
highest score is found by a distributed quickselect, so only the winners are ever sorted.
"""

from __future__ import annotations

import math
import zlib
from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from .storage import stored

#: Words are runs of ASCII letters, digits and all bytes above ASCII: this lower-cases them and
#: turns every other byte into a space.
_LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Texts are split into words about this many bytes at a time.
PIECE_BYTES = 1 << 20
#: Hashed features that a task remembers.
REMEMBERED_FEATURES = 300_000
#: Pivots of one round of quickselect.
PIVOTS = 16


class _Buckets(dict):
    """The bucket of each feature, hashed when first asked for."""

    def __init__(self, count: int):
        self.count = count

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= REMEMBERED_FEATURES:
            self.clear()
        self[feature] = bucket = zlib.crc32(feature) % self.count
        return bucket


def _words(text: str | None) -> Iterator[bytes]:
    letters, start = (text or "").encode().translate(_LETTERS), 0
    while start < len(letters):
        end = letters.find(b" ", start + PIECE_BYTES)
        end = len(letters) if end < 0 else end
        yield from letters[start:end].split(b" ")
        start = end


def _features(text: str | None, longest: int) -> Iterator[bytes]:
    """All runs of 1 to ``longest`` consecutive words, joined by spaces."""
    words = filter(None, _words(text))
    return words if longest == 1 else _runs(words, longest)


def _runs(words: Iterator[bytes], longest: int) -> Iterator[bytes]:
    recent: deque[bytes] = deque(maxlen=longest)
    for word in words:
        recent.append(word)
        last = list(recent)
        for start in range(len(last)):
            yield b" ".join(last[start:])


def _hashed(text: str | None, longest: int, known: _Buckets) -> np.ndarray:
    return np.fromiter(map(known.__getitem__, _features(text, longest)), np.int64)


def bucket_counts(texts: DataFrame, text: str, buckets: int, longest: int = 1) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = _Buckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for row in batch["text"]:
                total += np.bincount(_hashed(row.as_py(), longest, known), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counted = texts.select(F.col(text).cast("string").alias("text")).mapInArrow(count, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket the log ratio of its smoothed shares of target and corpus, in thousandths,
    rounded down."""
    size, all_corpus, all_target = len(corpus), float(corpus.sum()), float(target.sum())
    ratios = (target + 1.0) * (all_corpus + size) / ((corpus + 1.0) * (all_target + size))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def weigh(gain: np.ndarray, longest: int = 1) -> Callable[..., Column]:
    """A function from a text to its ``n_features``, ``n_words`` and ``weight``: the mean gain of
    its features, rounded down.  Texts without features, null ones too, weigh 0."""

    @arrow_udf("struct<n_features:bigint,n_words:bigint,weight:bigint>")
    def weights(texts: pa.Array) -> pa.Array:
        known, rows = _Buckets(len(gain)), []
        for text in texts:
            found = _hashed(text.as_py(), longest, known)
            n, k = len(found), longest
            # n words have n runs of one word, n - 1 of two words, and so on.
            words = (n + k * (k - 1) // 2) // k if n >= k * (k + 1) // 2 else (math.isqrt(8 * n + 1) - 1) // 2
            rows.append((n, words, int(gain[found].sum()) // n if n else 0))
        columns = zip(*rows) if rows else [()] * 3
        return pa.StructArray.from_arrays(
            [pa.array(column, pa.int64()) for column in columns], names=["n_features", "n_words", "weight"]
        )

    return weights


def noise(key: str, seed: int) -> Column:
    """Gumbel noise in thousandths, told by the key and the seed alone."""
    digits = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col(key).cast("string")), 256)
    share = (F.conv(F.substring(digits, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(share)))


def score(
    docs: DataFrame,
    target: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    buckets: int = 10_000,
    longest: int = 1,
    seed: int = 2024,
) -> DataFrame:
    """``docs`` with ``n_features``, ``n_words``, ``weight`` and ``score``, in place of any columns
    that have these names.  ``target`` holds texts in a column of the same name."""
    gain = gains(bucket_counts(docs, text, buckets, longest), bucket_counts(target, text, buckets, longest))
    added = ["n_features", "n_words", "weight", "score"]
    kept = [F.col(f"`{name}`") for name in docs.columns if name not in added]
    weighed = docs.select(*kept, weigh(gain, longest)(F.col(text).cast("string")).alias("__weighed"))
    return weighed.select(*kept, "__weighed.*", (F.col("__weighed.weight") + noise(key, seed)).alias("score"))


def _key_struct(values: list[Column]) -> Column:
    return F.struct(*[value.cast("long").alias(f"k{i}") for i, value in enumerate(values)])


def smallest(rows: DataFrame, names: list[str], count: int) -> tuple[int, ...] | None:
    """The ``count``-th smallest composite key of the given long columns; None if there is none.

    Each round counts exactly how many candidates lie between pivots or equal one, keeps the
    part that holds the wanted key, and takes random keys of that part as the next pivots.
    Keys must not be null.  About log(rows) / log(``PIVOTS``) passes over ever fewer rows.
    """
    if count < 1:
        return None
    key = _key_struct([F.col(name) for name in names])
    low = high = None
    pivots: list[tuple[int, ...]] = []
    for turn in range(1 << 20):
        part = F.lit(0)
        for pivot in pivots:
            at = _key_struct([F.lit(value) for value in pivot])
            part = part + (at < key).cast("int") + (at <= key).cast("int")
        # The first column alone lets Parquet skip row groups.
        inside = rows
        if low is not None:
            inside = inside.where((F.col(names[0]) >= low[0]) & (key > _key_struct([F.lit(v) for v in low])))
        if high is not None:
            inside = inside.where((F.col(names[0]) <= high[0]) & (key < _key_struct([F.lit(v) for v in high])))
        random = F.xxhash64(F.lit(turn), *names)
        found = (
            inside.select(part.alias("part"), F.pmod(random, F.lit(PIVOTS)).alias("lot"), random.alias("random"), key.alias("key"))
            .groupBy("part", "lot")
            .agg(F.count(F.lit(1)).alias("n"), F.min_by("key", "random").alias("pivot"))
            .collect()
        )
        for at in sorted({row.part for row in found}):
            here = [row for row in found if row.part == at]
            size = sum(row.n for row in here)
            if count <= size:
                break
            count -= size
        else:
            return None
        if at % 2:
            return pivots[at // 2]
        low, high = (pivots[at // 2 - 1] if at else low), (pivots[at // 2] if at // 2 < len(pivots) else high)
        pivots = sorted({tuple(row.pivot) for row in here})


def draw(
    scored: DataFrame,
    percent: int,
    key: str = "doc_id",
    score: str = "score",
    eligible: Column | None = None,
) -> DataFrame:
    """``scored`` with ``rank``: 1, 2, 3 and so on from the highest score, for the ``percent`` of
    the eligible rows that are drawn, rounded down; null for all others.

    Ties go to the smaller key, null keys last; rows that repeat a key are ranked one by one.
    A null score or verdict isn't eligible.  A column of ``scored`` named ``rank`` is replaced.
    """
    names = [f"`{name}`" for name in scored.columns if name != "rank"]
    fit = F.lit(True) if eligible is None else F.coalesce(eligible, F.lit(False))
    order = ["__falling", "__unnamed", "__key", "__row"]
    # Stored, so that rows keep their numbers, which tell equal ones apart.
    rows = stored(
        scored.select(
            *names,
            (fit & F.col(score).isNotNull()).alias("__fit"),
            (-F.coalesce(F.col(score), F.lit(0))).cast("long").alias("__falling"),
            F.col(key).isNull().cast("long").alias("__unnamed"),
            F.coalesce(F.col(key).cast("long"), F.lit(0)).alias("__key"),
            F.monotonically_increasing_id().alias("__row"),
        ),
        "scored-rows",
    )
    able = rows.where("__fit")
    last = smallest(able, order, able.count() * percent // 100)
    if last is None:
        return rows.select(*names, F.lit(None).cast("long").alias("rank"))
    drawn = F.col("__fit") & (_key_struct([F.col(name) for name in order]) <= _key_struct([F.lit(v) for v in last]))
    winners = stored(
        rows.where(drawn).repartitionByRange(*order).withColumn("__part", F.spark_partition_id()), "drawn-rows"
    )
    before, sizes = 0, {}
    for part, size in sorted(winners.groupBy("__part").count().collect()):
        sizes[part], before = before, before + size
    offset = F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair])[F.col("__part")]
    place = F.row_number().over(Window.partitionBy("__part").orderBy(*order))
    ranked = winners.select(*names, (offset + place).cast("long").alias("rank"))
    return ranked.unionByName(rows.where(~drawn).select(*names, F.lit(None).cast("long").alias("rank")))
