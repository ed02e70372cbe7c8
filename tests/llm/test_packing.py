"""Packing: ids match the tokenizer's, pieces tile their documents, sequences have no gaps."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from goldleaf.llm.packing import best_fit, pack

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [None, "", "It's a test.\n\nÉtude n°5 x y", "á <|endoftext|> Don't", "word " * 300, "word " * 300] + [
    f"text number {i} " * (i % 17) for i in range(200)
]


def test_pieces_tile_documents_and_fill_sequences(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, length int")
    rows = pack(docs.repartition(3), TOKENIZER, capacity=128).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for row in rows:
        by_doc[row.doc_id].append(row)
        by_sequence[row.sequence_id].append((row.offset, row.length))
    assert len(by_doc) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        assert [r.start for r in pieces] == list(range(0, len(ids), 128))
        for r in pieces:
            part = np.array(ids[r.start : r.start + 128], "<u4")
            assert (r.length, r.ids_crc32) == (len(part), zlib.crc32(part.tobytes()))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 128
    total = sum(r.length for r in rows)
    assert len(by_sequence) <= 1.05 * total / 128 + 1


def test_best_fit_uses_the_smallest_gap():
    places = best_fit({60: 2, 50: 1, 40: 2, 10: 1}, 100)
    assert max(first + count for _, _, count, first, _ in places) == 3
    assert (10, 0, 1, 2, 50) in places


def test_no_documents(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER).count() == 0
