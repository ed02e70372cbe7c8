"""Exact search against brute force."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from goldleaf.llm.vector_search import top_k


def test_matches_brute_force_with_odd_vectors(spark):
    pick = random.Random(3)
    rows = {i: [pick.gauss(0, 1) * (1 + i % 3) for _ in range(6)] for i in range(700)}
    rows |= {i: [0.5, 0.25, 0.0, -0.5, 1.0, 2.0] for i in range(700, 900)}  # ties
    odd = [(901, None), (902, []), (903, [math.nan] * 6), (904, [math.inf] * 6), (905, [None] * 6), (906, [1.0])]
    data = spark.createDataFrame([*rows.items(), *odd], "vec_id long, embedding array<double>")
    found = top_k(data.repartition(5), F.col("vec_id") % 50 == 0, k=10).collect()
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows.items()}
    expected = set()
    for q in range(0, 900, 50):
        scores = [(-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:10], 1)}
    assert {tuple(r) for r in found} == expected
    assert len(found) == len(expected)


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert top_k(spark.createDataFrame([], schema), F.lit(True)).count() == 0
    two = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 1.0])], schema)
    assert sorted(tuple(r)[:3] for r in top_k(two, F.lit(True)).collect()) == [(1, 1, 2), (2, 1, 1)]
