"""Best-fit packing of tokenised documents into sequences of a fixed length.

Bulk-synchronous best-fit: documents and gaps are sorted by length, and a sweep gives each
document the smallest gap that holds it.  Documents of one length compete for gaps by rank;
those that win fill theirs, the gaps shrink, and the next sweep places the rest.

Pieces of equal length are interchangeable, and lengths are bounded by the sequence length.
So the sweeps run over length classes with their counts, a table whose size does not grow
with the corpus, and each sweep places whole ranges of ranks.  Spark ranks the documents
within their class and looks their places up by rank.
"""

from __future__ import annotations

import bisect
import os
import re
import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from . import task_memory
from .storage import stored

#: Ranks are counted in this many parts of a length class, so that no class is one task.
RANK_PARTS = 16
#: Words whose ids a task remembers.
REMEMBERED_WORDS = 500_000

#: A word that ends in a letter from a to z, with punctuation after it.
_ENDING = re.compile(rb"(.*[a-z])([.,;:!?]+)", re.DOTALL)

PIECES = "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>"


class WordTokenizer:
    """Ids of whole texts from a tokenizer that never joins words across white space.

    Each distinct word is encoded once and remembered, since encoding is what costs.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}

    def ids(self, text: bytes) -> bytes:
        """A text's ids as little-endian 32-bit integers."""
        # The tokenizer ignores case, but for its special tokens, which all hold "<|".
        words = (text if b"<|" in text else text.lower()).split()
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            if len(self.known) > REMEMBERED_WORDS:
                self.known.clear()
            new = set(words).difference(self.known)
            # Punctuation after a letter is a token of its own, so it needs no new encoding.
            split = {word: _ENDING.fullmatch(word) for word in new}
            parts = {part for word, ending in split.items() for part in (ending.groups() if ending else (word,))}
            self._learn(parts.difference(self.known))
            for word, ending in split.items():
                if ending:
                    self.known[word] = self.known[ending[1]] + self.known[ending[2]]
            return b"".join(map(self.known.__getitem__, words))

    def _learn(self, words: set[bytes]) -> None:
        texts = [word.decode() for word in words]
        for word, encoding in zip(words, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            self.known[word] = np.array(encoding.ids, "<u4").tobytes()


def _tokenizer(path: str) -> WordTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return task_memory.kept(("words", path), lambda: WordTokenizer(path))


def pieces(docs: DataFrame, text: str, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """``docs`` without the text, a row per piece: a document's ids and ``end_id``, cut
    every ``capacity`` ids."""

    @arrow_udf(PIECES)
    def cut(texts: pa.Array) -> pa.Array:
        end = np.array([end_id], "<u4").tobytes()
        rows = []
        known = _tokenizer(tokenizer)
        for text in texts:
            data = known.ids(text.as_py() or b"") + end
            parts = [data[i : i + 4 * capacity] for i in range(0, len(data), 4 * capacity)]
            rows.append(
                [
                    dict(piece=k, start=k * capacity, length=len(part) // 4, ids_crc32=zlib.crc32(part))
                    for k, part in enumerate(parts)
                ]
            )
        kind = pa.struct(
            [("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
        )
        return pa.array(rows, pa.list_(kind))

    names = ["piece", "start", "length", "ids_crc32"]
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (text, *names, "sequence_id", "offset")]
    return docs.select(*others, F.inline(cut(F.col(text).cast("binary"))))


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts`` pieces of each length, longest first, as ranges: (length, first
    rank, pieces, first sequence, offset).  Piece ``first rank + i`` opens or joins sequence
    ``first sequence + i`` at ``offset``.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap -> ranges of sequences that have it
    sizes: list[int] = []  # the gaps there are, ascending
    placed, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(sizes, length)
            if at == len(sizes):  # nothing holds it: open as many sequences as these pieces fill
                fresh = -(-left // (capacity // length))
                gap, first, count = capacity, opened, fresh
                opened += fresh
            else:
                gap = sizes[at]
                first, count = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], sizes[at]
            used = min(count, left)
            placed.append((length, rank, used, first, capacity - gap))
            rank, left = rank + used, left - used
            for size, start, number in ((gap - length, first, used), (gap, first + used, count - used)):
                if size and number:
                    if size not in gaps:
                        bisect.insort(sizes, size)
                    gaps.setdefault(size, []).append((start, number))
    return placed


def pack(
    docs: DataFrame, tokenizer: str, text: str = "text", capacity: int = 4096, end_id: int = 1
) -> DataFrame:
    """The pieces of all documents with ``sequence_id`` and their ``offset`` in the sequence.

    A null or empty text is a piece of one id, the end mark.  Repeated rows are packed each.
    The other columns of ``docs`` stay; those named like a new column are replaced.
    """
    # Stored, so that texts are tokenised once and the ranks below stay as counted.
    part = F.pmod(F.monotonically_increasing_id(), F.lit(RANK_PARTS))
    cut = stored(
        pieces(docs, text, tokenizer, capacity, end_id).withColumn("__part", part), "packing-pieces"
    )
    parts = np.zeros((capacity + 1, RANK_PARTS), np.int64)
    for length, number, count in cut.groupBy("length", "__part").count().collect():
        parts[length, number] = count
    counts = parts.sum(axis=1)
    places = best_fit({int(n): int(counts[n]) for n in np.flatnonzero(counts)}, capacity)
    before = np.cumsum(parts, axis=1) - parts

    within = Window.partitionBy("length", "__part").orderBy("start", "ids_crc32")
    place = _place(np.array(sorted(places), np.int64).reshape(-1, 5), before)
    return (
        cut.withColumn("__rank", F.row_number().over(within) - 1)
        .withColumn("__place", place("length", "__part", "__rank"))
        .select(*[f"`{c}`" for c in cut.columns if c != "__part"], "__place.*")
    )


def _place(places: np.ndarray, before: np.ndarray) -> Callable[..., Column]:
    """A function from a piece's length, part and rank in the part to its place.  Its tables
    are bounded by the sequence length, not by the corpus."""
    starts = (places[:, 0] << 40) + places[:, 1]

    @arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(length: pa.Array, part: pa.Array, rank: pa.Array) -> pa.Array:
        length, part, rank = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in (length, part, rank))
        rank = rank + before[length, part]
        at = np.searchsorted(starts, (length << 40) + rank, "right") - 1
        sequence = places[at, 3] + rank - places[at, 1]
        return pa.StructArray.from_arrays(
            [pa.array(sequence), pa.array(places[at, 4])], names=["sequence_id", "offset"]
        )

    return place
