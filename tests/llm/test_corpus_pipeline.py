"""The first stages in sequence, on a made-up table with repeated rows and missing ids."""

from __future__ import annotations

import random

import corpus_pipeline


def test_one_row_of_each_group_of_copies_is_left(spark, tmp_path):
    pick = random.Random(4)

    def text() -> str:
        return " ".join("".join(pick.choices("abcdefghij", k=6)) for _ in range(120))

    repeated, unnamed, near, other, shared = (text() for _ in range(5))
    rows = [
        *[(3, repeated)] * 3,
        *[(None, unnamed)] * 2,
        (5, near),
        (5, near + " end"),
        (None, near),
        (9, near),
        (7, other),
        (7, shared),
        (8, shared),
        (10, ""),
        (10, " "),
        (None, None),
    ]
    table = [(i, t, "en", "web", len(t or "")) for i, t in rows]
    docs = spark.createDataFrame(table, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns, name
    left = [(r.doc_id, r.text) for r in docs.collect()]
    worded = [(i, t) for i, t in left if t and t.strip()]
    assert len(worded) == 5
    assert {(3, repeated), (None, unnamed), (7, other), (7, shared)} < set(worded)
    assert sum(i == 5 and t.startswith(near) for i, t in worded) == 1
    assert len(left) - len(worded) == 3
