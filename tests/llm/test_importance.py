"""Weights, scores and ranks against a plain computation.  All texts are made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from goldleaf.llm import importance

BUCKETS = 50
SCHEMA = "doc_id long, text string, rank string"


def _texts() -> list[tuple]:
    pick = random.Random(3)
    words = ["Alpha", "beta", "ñandú", "x1", "日本", "low-key", "ZÉRO"]
    rows = [(i, " ".join(pick.choices(words, k=pick.randrange(30))), "old") for i in range(300)]
    long = "beta, " * 300_000
    return [*rows, rows[5], rows[5], (7, rows[5][1], "old"), (None, "beta x1 " * 9, "a"), (None, "beta x1 " * 9, "a"),
            (900, None, "a"), (901, "", "a"), (902, "-- !!", "a"), (903, long, "a")]


def _features(text: str | None, longest: int) -> list[int]:
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return [zlib.crc32(run.encode()) % BUCKETS for run in runs]


def _plain(rows: list[tuple], target: list[str], longest: int) -> list[tuple]:
    found = [(row[0], _features(row[1], longest)) for row in rows]
    all_, wanted = Counter(b for _, bs in found for b in bs), Counter(b for t in target for b in _features(t, longest))
    s, t = all_.total(), wanted.total()
    gain = [
        math.floor(1000 * math.log((wanted[b] + 1) * (s + BUCKETS) / ((all_[b] + 1) * (t + BUCKETS))))
        for b in range(BUCKETS)
    ]
    scored = []
    for key, buckets in found:
        weight = sum(gain[b] for b in buckets) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"9:{key}".encode() if key is not None else b"9").hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        scored.append((key, len(buckets), weight, weight + noise))
    return scored


def test_scores_and_ranks_match_a_plain_computation(spark):
    rows, target = _texts(), ["beta beta x1 日本", "x1"]
    docs = spark.createDataFrame(rows, SCHEMA)
    for longest in (1, 3):
        scored = importance.score(
            docs, spark.createDataFrame([(t,) for t in target], "text string"), buckets=BUCKETS, longest=longest, seed=9
        )
        expected = _plain(rows, target, longest)
        found = [(r.doc_id, r.n_features, r.weight, r.score) for r in scored.collect()]
        assert Counter(found) == Counter(expected)
        assert {r.n_words for r in scored.where("doc_id = 903").collect()} == {300_000}

    drawn = importance.draw(scored, 30, eligible=F.col("n_features") >= 10).collect()
    able = sorted((-s, k is None, k or 0) for k, n, _, s in expected if n >= 10)
    ranked = sorted((r.rank, -r.score, r.doc_id is None, r.doc_id or 0) for r in drawn if r.rank)
    assert len(drawn) == len(rows)
    assert ranked == [(i + 1, *key) for i, key in enumerate(able[: 30 * len(able) // 100])]


def test_quickselect_finds_every_place(spark):
    pick = random.Random(1)
    keys = [(pick.randrange(4), pick.randrange(3), i) for i in range(90)]
    rows = spark.createDataFrame(keys, "a long, b long, c long").cache()
    for place in (1, 2, 45, 89, 90):
        assert importance.smallest(rows, ["a", "b", "c"], place) == sorted(keys)[place - 1]
    assert importance.smallest(rows, ["a", "b", "c"], 91) is importance.smallest(rows, ["a", "b", "c"], 0) is None


def test_an_empty_table_draws_nothing(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert importance.draw(importance.score(docs, docs), 10).collect() == []
