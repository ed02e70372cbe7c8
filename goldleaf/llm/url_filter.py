"""URL filters by a Bloom filter cascade: exact membership without joins.

A list's keys go into a first Bloom filter.  Of all other keys that the corpus asks about,
those that it wrongly accepts go into a second one; of the listed keys, those that the second
wrongly accepts go into a third, and so on until no level errs.  A key is then listed if
the first level that rejects it has an odd distance from the first.  Since the cascade has
seen every key of the corpus, its answers there are exact.

Only the filters reach the driver and the tasks: about ``BITS_PER_KEY`` bits for each listed
key.  Wrongly accepted keys stay in Spark.

A rule is a host with a path, such as ``example.org/en``.  It fits its host and all its
subdomains where the url's path starts with the rule's.  The longest rule that fits wins.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from .storage import stored

#: Bits per key and hashes of each filter, for about one wrong answer in 2,000.
BITS_PER_KEY = 16
HASHES = 11

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: str) -> Column:
    """What follows ``://``, up to the path, query or fragment, in lower case; else empty."""
    return F.translate(F.regexp_extract(_rest(url), r"^[^/?#]*", 0), _UPPER, _LOWER)


def url_path(url: str) -> Column:
    """From the end of the host up to the query or fragment."""
    return F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1)


def _rest(url: str) -> Column:
    found = F.instr(F.col(url), "://")
    return F.when(found > 0, F.substr(F.col(url), found + 3)).otherwise("")


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """The bits of 64-bit keys in a level's filter, one row per hash."""
    step = (keys >> np.uint64(32)) | np.uint64(1)
    start = keys * np.uint64(0x9E3779B97F4A7C15 + 2 * level)
    return np.stack([((start + np.uint64(i) * step) >> np.uint64(16)) % np.uint64(size) for i in range(HASHES)])


def _bloom(keys: DataFrame, level: int, size: int) -> np.ndarray:
    """The filter of a table of keys: each task fills its own, and Spark merges them."""

    def fill(batches):
        bits = np.zeros(size, bool)
        for batch in batches:
            bits[_places(batch["key"].to_numpy().view(np.uint64), level, size).ravel()] = True
        yield pa.RecordBatch.from_pydict({"bits": [np.packbits(bits).tobytes()]})

    parts = keys.coalesce(16).mapInArrow(fill, "bits binary").toLocalIterator()
    merged = np.zeros(-(-size // 8), np.uint8)
    for part in parts:
        merged |= np.frombuffer(part.bits, np.uint8)
    return np.unpackbits(merged, count=size).astype(bool)


class Cascade:
    """Levels of Bloom filters; ``listed`` is exact on the keys it was built with."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels

    @classmethod
    def build(cls, listed: DataFrame, universe: DataFrame) -> "Cascade":
        """``listed`` and ``universe`` have a column ``key`` of 64-bit hashes, of the list and
        of all keys that will be asked about."""
        accepted = listed.select("key").distinct()
        others = universe.select("key").distinct().join(accepted, "key", "left_anti")
        cascade = cls([])
        while count := accepted.count():
            level = len(cascade.levels)
            size = max(count * BITS_PER_KEY, 64)
            cascade.levels.append(_bloom(accepted, level, size))
            wrong = others.where(cascade.contains(level)("key"))
            accepted, others = stored(wrong, "url-keys"), accepted
        return cascade

    def contains(self, level: int) -> Callable[..., Column]:
        bits = np.packbits(self.levels[level])
        size = len(self.levels[level])

        @arrow_udf("boolean")
        def accepts(keys: pa.Array) -> pa.Array:
            return pa.array(_accepts(bits, size, level, keys.to_numpy(zero_copy_only=False).view(np.uint64)))

        return accepts

    def first_listed(self) -> Callable[..., Column]:
        """A function from a list of keys to the place of the first that is listed, else null."""
        levels = [(np.packbits(bits), len(bits)) for bits in self.levels]

        @arrow_udf("int")
        def first(lists: pa.Array) -> pa.Array:
            lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            keys = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            passed = np.zeros(len(keys), np.int64)  # levels that accepted the key, without a break
            for level, (bits, size) in enumerate(levels):
                passed[(passed == level) & _accepts(bits, size, level, keys)] += 1
            row = np.repeat(np.arange(len(lengths)), lengths)
            place = np.arange(len(keys)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            listed = np.flatnonzero(passed % 2 == 1)
            rows, at = np.unique(row[listed], return_index=True)
            found = np.full(len(lengths), -1, np.int32)
            found[rows] = place[listed[at]]
            return pa.array(found, mask=found < 0)

        return first


def _accepts(bits: np.ndarray, size: int, level: int, keys: np.ndarray) -> np.ndarray:
    at = _places(keys, level, size)
    return ((bits[at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7)))) & np.uint64(1)).all(axis=0)


def candidate_rules(host: Column, path: Column, lengths: list[int]) -> Column:
    """Every rule that could fit, the longest first: the host and each domain above it, with
    the path's beginnings of the given ``lengths``."""
    labels = F.split(host, r"\.")
    hosts = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    starts = F.filter(
        F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths]),
        lambda start: start.isNotNull(),
    )
    rules = F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda p: F.concat(h, p))))
    # The sort keeps ties in order of the longer host.
    sized = F.transform(rules, lambda rule, i: F.struct((-F.length(rule)).alias("n"), i, rule.alias("rule")))
    return F.when(host != "", F.sort_array(sized)["rule"]).otherwise(F.array().cast("array<string>"))


def filter_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with host, path, the ``rule`` that decides and its ``verdict``.

    ``rules`` has the columns rule and verdict (allow or block).  Urls that no rule fits,
    among them null ones and those without ``://``, get a null rule and the ``default``.
    Columns of ``pages`` with those four names are replaced.
    """
    lengths = [r[0] for r in rules.select(F.length("rule") - F.instr("rule", "/") + 1).distinct().collect()]
    names = ["host", "path", "rule", "verdict"]
    parsed = pages.select(
        *[F.col(f"`{c}`") for c in pages.columns if c not in names or c == url],
        F.coalesce(url_host(url), F.lit("")).alias("__host"),
        F.coalesce(url_path(url), F.lit("")).alias("__path"),
    ).withColumn("__rules", candidate_rules(F.col("__host"), F.col("__path"), sorted(lengths)))
    universe = parsed.select(F.explode("__rules").alias("rule")).select(F.xxhash64("rule").alias("key"))
    universe = stored(universe.distinct(), "url-keys")
    listed = rules.select("verdict", F.xxhash64("rule").alias("key"))
    fits = Cascade.build(listed, universe).first_listed()
    blocks = Cascade.build(listed.where("verdict = 'block'"), universe).first_listed()
    keys = F.transform("__rules", lambda rule: F.xxhash64(rule))
    return (
        parsed.drop("host", "path")
        .withColumn("rule", F.get("__rules", fits(keys)))
        .withColumn("__blocked", blocks(F.array(F.xxhash64("rule"))))
        .withColumn(
            "verdict",
            F.when(F.col("rule").isNull(), default).when(F.col("__blocked") == 0, "block").otherwise("allow"),
        )
        .withColumnsRenamed({"__host": "host", "__path": "path"})
        .drop("__rules", "__blocked")
    )
