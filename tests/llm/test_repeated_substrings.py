"""Substring dedup on words and on bytes against brute force.  All texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from goldleaf.llm.byte_suffixes import drop_repeated_bytes
from goldleaf.llm.word_windows import drop_repeated_words


def _texts(seed: int) -> list[str | None]:
    """Texts that share passages: whole copies, near copies, and loops inside one text."""
    pick = random.Random(seed)
    vocabulary = ["a", "bé", "cat", "dog", "ei", "ß", "go", "hat"]
    words = lambda n: [pick.choice(vocabulary) for _ in range(n)]
    passage, other = words(40), words(25)
    texts: list[str | None] = [None, "", "   ", "short", " ".join(passage), " ".join(passage)]
    for _ in range(25):
        near = list(passage)
        near[pick.randrange(len(near))] = "edit"
        texts.append(" ".join(words(pick.randrange(9)) + near + words(pick.randrange(9))))
        texts.append("\n".join(words(pick.randrange(30)) + other[pick.randrange(9) :]))
    texts.append(" ".join(["loop"] * 60))
    texts.append(" ".join(words(12) * 4))
    return texts


def _kept(units: list, texts: list[list], window: int) -> list[list]:
    seen = Counter(tuple(t[i : i + window]) for t in texts for i in range(len(t) - window + 1))
    result = []
    for text in texts:
        gone = set()
        for i in range(len(text) - window + 1):
            if seen[tuple(text[i : i + window])] > 1:
                gone.update(range(i, i + window))
        result.append([x for i, x in enumerate(text) if i not in gone])
    return result


@pytest.mark.parametrize("group_limit", [512, 3])
def test_repeated_words_match_brute_force(spark, group_limit):
    texts = _texts(1)
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    words = [(text or "").encode().split() for text in texts]
    expected = _kept([], words, 12)
    result = drop_repeated_words(docs, window=12, group_limit=group_limit).collect()
    assert len(result) == len(texts)
    for row in result:
        assert row.n_words == len(words[row.doc_id])
        assert row.kept == b" ".join(expected[row.doc_id]).decode()
        assert row.n_removed == row.n_words - len(expected[row.doc_id])


@pytest.mark.parametrize("group_limit", [512, 3])
def test_repeated_bytes_match_brute_force(spark, group_limit):
    texts = _texts(2)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    data = [list((text or "").encode()) for text in texts]
    expected = _kept([], data, 40)
    result = drop_repeated_bytes(docs, length=40, group_limit=group_limit).collect()
    assert len(result) == len(texts)
    for row in result:
        assert bytes(row.kept) == bytes(expected[row.doc_id])
        assert (row.n_bytes, row.n_removed) == (len(data[row.doc_id]), row.n_bytes - len(row.kept))


def test_repeated_rows_and_null_ids_are_all_returned(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(1, text), (1, text), (None, "alone")], "doc_id long, text string")
    rows = drop_repeated_words(docs).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in rows) == [(0, 0), (1, 50), (1, 50)]


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert drop_repeated_words(docs).count() == 0
    assert drop_repeated_bytes(docs).count() == 0
