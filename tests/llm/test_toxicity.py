"""Held-out accuracy on texts made up for the test; the insults stand for real ones."""

from __future__ import annotations

import random

import pyarrow as pa

from goldleaf.llm import task_memory, toxicity


def test_scores_tell_held_out_texts_apart(spark):
    pick = random.Random(8)
    parts = ["an", "ver", "ouh", "ti", "sel", "gro", "mi"]
    rows = []
    for i in range(800):
        words = ["".join(pick.choices(parts, k=pick.randrange(1, 4))) for _ in range(80)]
        toxic = i % 5 == 0
        for _ in range(3 * toxic):
            words.insert(pick.randrange(80), pick.choice(["Moron!", "scumbag,", "worthless"]))
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.drop("toxic"), docs.where("doc_id < 500").select("doc_id", "toxic"))
    held = docs.where("doc_id >= 500").withColumn("score", model.score("text")).collect()
    right = sum((row.score >= 0.7) == (row.toxic == 1) for row in held)
    assert right >= 0.98 * len(held)
    odd = spark.createDataFrame([(None,), ("",), ("12 %",)], "text string")
    assert {r[0] for r in odd.select(model.score("text")).collect()} == {model.scores[0]}


def test_without_labels_every_text_scores_low(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert docs.select(model.score("text")).first()[0] < 0.7


def test_scattered_hits_in_a_very_long_text_are_not_toxic(spark):
    pick = random.Random(5)
    plain = ["".join(pick.choices("abcdefgh", k=5)) for _ in range(300)]

    def text(size: int, insults: int) -> str:
        words = pick.choices(plain, k=size)
        for at in range(insults):
            words[(2 * at + 1) * size // (2 * insults)] = "scumbag"
        return " ".join(words)

    rows = [(i, text(60, 3 * (i % 5 == 0)), int(i % 5 == 0)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    long = [(0, text(50_000, 6)), (1, text(5_000, 60)), (2, text(60, 3))]
    scores = spark.createDataFrame(long, "id int, text string").select("id", model.score("text")).collect()
    assert [score >= 0.7 for _, score in sorted(scores)] == [False, True, True]


def test_words_of_a_small_language_count_however_many_labels_others_have(spark):
    pick = random.Random(3)
    rows = []
    for i in range(2500):
        toxic = i % 5 == 0
        small = i < 20
        words = ["".join(pick.choices("opqrst" if small else "abcdefgh", k=5)) for _ in range(30)]
        rows.append((i, " ".join(words + toxic * ["klootzak" if small else "scumbag"] * 2), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.drop("toxic"), docs.select("doc_id", "toxic"), most_rows=1000)
    assert {b"klootzak", b"scumbag"} <= set(model.toxic)
    text = spark.createDataFrame([("tqors klootzak prost klootzak",)], "text string")
    assert text.select(model.score("text")).first()[0] >= 0.7


def test_a_full_dictionary_keeps_the_most_common_toxic_words(spark):
    pick = random.Random(6)
    rows = []
    for i in range(400):
        words = ["".join(pick.choices("abcdefgh", k=5)) for _ in range(30)]
        rows.append((i, " ".join(words + (i % 5 == 0) * ["scumbag" if i > 100 else "moron"]), int(i % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.drop("toxic"), docs.select("doc_id", "toxic"), most_words=1)
    assert model.toxic == (b"scumbag",)


def test_counting_words_frees_what_an_earlier_operator_kept():
    earlier, made = object(), []
    assert task_memory.kept("earlier", lambda: earlier) is earlier
    batch = pa.record_batch({"text": ["a b a", "b", None], "toxic": pa.array([1, 0, 0], pa.int32())})
    rows = [tuple(row.values()) for part in toxicity._document_counts(iter([batch])) for row in part.to_pylist()]
    assert sorted(rows) == [(b"", 0, 2), (b"", 1, 1), (b"a", 1, 1), (b"b", 0, 1), (b"b", 1, 1)]
    task_memory.kept("earlier", lambda: made.append("anew"))
    assert made == ["anew"]
