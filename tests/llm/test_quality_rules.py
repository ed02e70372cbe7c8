"""Text measures against a plain count, and learned rules on held-out rows.  Texts are made up."""

from __future__ import annotations

import random
import re

from goldleaf.llm import quality_rules

TEXTS = [
    None,
    "",
    " \n\t ",
    "a b c a b c a b",
    "# x | y <b> & $1\n# x | y <b> & $1\n\n \nend",
    "né né né né né",
    "one\r\none\r\n two",
    "wow! " * 30,
    " ".join(random.Random(5).choices("abcdef", k=400)),
]


def _plain(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_measures_match_a_plain_count(spark):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)], "doc_id int, text string, n_words int")
    rows = quality_rules.measure(docs).orderBy("doc_id").collect()
    found = [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows]
    assert found == [_plain(text) for text in TEXTS]


def test_rules_hold_on_rows_not_learned_from(spark):
    pick = random.Random(6)
    rows = []
    for i in range(900):
        words = [f"w{pick.randrange(5000)}" for _ in range(pick.randrange(60, 120))]
        good = i % 4 != 0
        rows.append((i, " ".join(words if good else [w + "##|" for w in words]), int(good)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    measured = quality_rules.measure(docs.drop("quality"))
    rules = quality_rules.learn(measured, docs.where("doc_id < 600").select("doc_id", "quality"))
    assert "symbols_per_word" in str(rules)
    kept = {r.doc_id for r in measured.where(rules.keeps()).where("doc_id >= 600").collect()}
    assert kept == {i for i, _, good in rows if good and i >= 600}


def test_without_labels_everything_is_kept(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    measured = quality_rules.measure(docs)
    assert measured.where(quality_rules.learn(measured, labels).keeps()).count() == 2
