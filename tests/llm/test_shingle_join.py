"""Near duplicates against comparing all pairs.  Texts are made up."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from goldleaf.llm import shingle_join
from goldleaf.llm.graph import components


def _sets(texts: list[str | None]) -> list[set]:
    result = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        windows = {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
        result.append(windows or ({tuple(words)} if words else set()))
    return result


def _texts() -> list[str | None]:
    pick = random.Random(4)
    words = lambda n: [f"w{pick.randrange(3000)}" for _ in range(n)]
    texts: list[str | None] = [None, "", " \n", "One two", "one  TWO", "one two", "É x", "é x"]
    passage = words(60)
    for size in (6, 12, 30, 90, 200):
        base = words(size)
        for _ in range(30):  # a chain of edits: links lead on where ends no longer match
            base = list(base)
            for _ in range(1 + size // 60):
                base[pick.randrange(size)] = pick.choice(["edit", "EDIT", "w1"])
            texts.append(" ".join(base))
        for _ in range(12):
            texts.append(" ".join(words(size // 4) + passage + words(size // 4)))
    return texts


@pytest.mark.parametrize("frequent", [12, 3])
def test_components_match_all_pairs(spark, monkeypatch, frequent):
    monkeypatch.setattr(shingle_join, "FREQUENT", frequent)
    texts = _texts()
    sets = _sets(texts)
    least = list(range(len(texts)))

    def root(i: int) -> int:
        while least[i] != i:
            i = least[i]
        return i

    for i, x in enumerate(sets):
        for j in range(i):
            common = len(x & sets[j])
            if common and 100 * common >= 80 * len(x | sets[j]):
                low, high = sorted((root(i), root(j)))
                least[high] = low
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_duplicates(docs).collect()}
    assert found == {i: (len(x), root(i)) for i, x in enumerate(sets)}


def test_similar_sets_share_a_signature():
    pick = np.random.default_rng(1)
    for size in [2, 3, 4, 5, 7, 10, 24, 60, 150, 400] * 12:
        base = pick.integers(0, 2**63, size + size // 4 + 1).astype(np.uint64)
        frequent = np.sort(pick.choice(base, int(len(base) * pick.random()), replace=False))
        missing = int(pick.integers(0, size // 5 + 1))
        x, y = np.sort(base[:size]), np.sort(base[missing:size])
        if 10 * len(y) >= 8 * len(x):
            found = [shingle_join.signatures(s, shingle_join.is_frequent(s, frequent)) for s in (x, y)]
            assert len(np.intersect1d(*found))


def test_components_of_a_long_chain(spark):
    chain = spark.range(200).selectExpr("(id * 37) % 201 as a", "((id + 1) * 37) % 201 as b")
    rows = components(chain).collect()
    assert len(rows) == 201 and {row.component for row in rows} == {0}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert shingle_join.near_duplicates(docs).count() == 0
