"""Token ids and decoded texts are those of the library itself.  Texts are made up for the test."""

from __future__ import annotations

import os
import random
import time

import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from goldleaf.llm import piece_tokens

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PARTS = ["a", "be", "the", "ing", " ", "  ", " " * 17, "▁", "\n", "\t", "é", "ﬁ", "日本", "²", ".", ",", "==", "0", "\x00",
         "�", "😀", "🫠", "<s>", "<0x0A>"]


def test_random_texts_match_the_library():
    encoder, pick = piece_tokens.PieceEncoder(MODEL), random.Random(7)
    for _ in range(5000):
        text = "".join(pick.choices(PARTS, k=pick.randrange(25)))
        assert encoder.encode(text) == encoder.model.encode(text), text


def test_columns_of_odd_and_very_long_texts(spark):
    model, pick = SentencePieceProcessor(model_file=MODEL), random.Random(2)
    texts = [None, "", " ", "same", "same", "a" * 100_000, "".join(pick.choices("abcdehilnorst", k=50_000)),
             " ".join(pick.choices(PARTS, k=50_000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "ids int, text string")
    rows = docs.select("ids", piece_tokens.encode(MODEL)("text").alias("found")).select(
        "ids", "found", piece_tokens.decode(MODEL)("found").alias("decoded"))
    for row in rows.collect():
        expected = model.encode(texts[row.ids] or "", add_eos=True)
        assert row.found == expected and row.decoded == model.decode(expected)
    assert docs.limit(0).select(piece_tokens.encode(MODEL, end=False)("text")).collect() == []


def test_decoding_a_column_costs_little_more_than_the_library():
    model, pick = SentencePieceProcessor(model_file=MODEL), random.Random(4)
    rows = [None, [], *([pick.randrange(300, 30_000) for _ in range(1000)] for _ in range(500)), None]
    column = pa.array([[5], *rows], pa.list_(pa.int32())).slice(1)

    def seconds(work) -> float:
        started = time.process_time()
        work()
        return time.process_time() - started

    expected = [None if row is None else model.decode(row) for row in rows]
    assert piece_tokens.decoded(model, column).to_pylist() == expected
    alone = min(seconds(lambda: [model.decode(row) for row in rows if row is not None]) for _ in range(3))
    assert min(seconds(lambda: piece_tokens.decoded(model, column)) for _ in range(3)) < 2.5 * alone
