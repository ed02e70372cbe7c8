"""SentencePiece encoding and decoding for BPE models.

A BPE encoding is the one sequence of pieces in which every neighbouring pair is compatible:
merging the pair's characters anew, best piece first, yields the same two pieces.  So no
merge queue is needed.  From left to right the longest piece that an Aho-Corasick automaton
finds is tried; if it doesn't go with its predecessor, the next shorter one is, and if none
does, the predecessor is taken back.  A bitfield marks places from which no piece went on, so
each is tried once, and encoding takes linear time whatever the text.

Characters that no piece holds become byte pieces.  A null text counts as empty.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable
from itertools import chain

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from . import task_memory

#: Words that a task remembers at least, pairs of pieces too, and the longest such word.
REMEMBERED = 500_000
LONGEST_WORD = 64
#: What stands for a space in pieces.
SPACE = "▁"


class Remembered(dict):
    """The results of ``make`` by word or pair.  Of those not asked for lately, the older half goes."""

    def __init__(self, make: Callable):
        self.make = make
        self.older: dict = {}

    def __missing__(self, word: str | tuple[str, str]):
        found = self.older.get(word)
        if found is None:
            found = self.make(word)
        if len(word) <= LONGEST_WORD:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[word] = found
        return found


class PieceEncoder:
    """The pieces of a model, and the words that it has encoded so far."""

    def __init__(self, path: str):
        self.model = model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special = (model.is_unknown, model.is_control, model.is_unused, model.is_byte)
        usable = [i for i in ids if not any(kind(i) for kind in special)]
        self.ids = {model.id_to_piece(i): i for i in usable}
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in usable}
        #: The next piece to try when one doesn't fit: its longest proper prefix.
        self.shorter = {
            piece: next(piece[:n] for n in range(len(piece) - 1, 0, -1) if n == 1 or piece[:n] in self.ids)
            for piece in self.ids
            if len(piece) > 1
        }
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        self.words = re.compile(self._word_pattern())
        self.known = Remembered(self.word)
        self.fits = Remembered(self._fitting)

    def _word_pattern(self) -> str:
        """Matches stretches of a text that no piece crosses, so that each can be encoded by
        itself: in most models, words and runs of punctuation with the spaces before them."""
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids):
            return "(?s:.+)"
        marks, size = set(string.punctuation), 0
        while size < len(marks):  # with all characters that share a piece with one of them
            size = len(marks)
            marks.update(*(p for p in (set(piece) - {SPACE} for piece in self.ids) if p & marks))
        some = re.escape("".join(sorted(marks)))
        return f"{SPACE}*[{some}]+|{SPACE}*[^{SPACE}{some}]+|{SPACE}+"

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging: the best pair first, then the leftmost."""
        parts, scores = list(text), self.scores
        while True:
            pairs = [a + b for a, b in zip(parts, parts[1:])]
            joined = [(-scores[pair], i) for i, pair in enumerate(pairs) if pair in scores]
            if not joined:
                return parts
            at = min(joined)[1]
            parts[at : at + 2] = [pairs[at]]

    def _fitting(self, pair: tuple[str, str]) -> str:
        """The longest piece that begins the second one and is compatible with the first, if any."""
        before, fit = pair
        while fit and self.merged(before + fit) != ([before, fit] if before else [fit]):
            fit = self.shorter.get(fit, "")
        return fit

    def pieces(self, word: str) -> list[str]:
        """The pieces of a word by backtracking."""
        fits, shorter, matches = self.fits, self.shorter, self.automaton.iter_long
        failed = bytearray(len(word) // 8 + 1)
        taken: list[str] = []
        at, before, size = 0, "", len(word)
        run, piece = None, ""
        while at < size:
            if not piece:
                # The longest match from here: the next of the run if that has come this far.
                run = run or matches(word, at)
                last, length = next(run, (size, 0))
                if last - length + 1 == at:
                    piece = word[at : last + 1]
                else:  # a character without any piece stands for itself
                    run, piece = None, word[at]
            fit = fits[before, piece]
            if fit:
                end = at + len(fit)
                if not failed[end >> 3] >> (end & 7) & 1:
                    taken.append(fit)
                    run = run if fit == piece else None
                    at, before, piece = end, fit, ""
                    continue
            while fit not in shorter:  # nothing goes on from here, so take the last piece back
                failed[at >> 3] |= 1 << (at & 7)
                fit = taken.pop()
                at -= len(fit)
                before = taken[-1] if taken else ""
            run, piece = None, shorter[fit]
        return taken

    def word(self, word: str) -> tuple[int, ...]:
        ids: list[int] = []
        for piece in self.pieces(word):
            known = self.ids.get(piece)
            if known is None:
                ids.extend(self.model.piece_to_id(f"<0x{byte:02X}>") for byte in piece.encode())
            else:
                ids.append(known)
        return tuple(ids)

    def encode(self, text: str) -> list[int]:
        words = self.words.findall(self.model.normalize(text))
        return list(chain.from_iterable(map(self.known.__getitem__, words)))


def _encoder(path: str) -> PieceEncoder:
    return task_memory.kept(("pieces", path), lambda: PieceEncoder(path))


def encode(model: str, end: bool = True) -> Callable[..., Column]:
    """A function from a text column to its token ids, with the end id last if ``end``."""

    @arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encoder = _encoder(model)
        last = [encoder.model.eos_id()] if end else []
        return pa.array([encoder.encode(text.as_py() or "") + last for text in texts], pa.list_(pa.int32()))

    return ids


def decoded(pieces: SentencePieceProcessor, ids: pa.ListArray) -> pa.Array:
    """The text of each row of ids; null for null.

    Ids become Python numbers a whole row at a time: one by one, that costs more than decoding.
    """
    ends, values = ids.offsets.to_pylist(), ids.values.to_numpy(zero_copy_only=False)
    rows = zip(ends, ends[1:], ids.is_valid().to_pylist())
    return pa.array([pieces.decode(values[at:end].tolist()) if valid else None for at, end, valid in rows], pa.string())


def decode(model: str) -> Callable[..., Column]:
    """A function from a column of token ids to the text they stand for; null ids give null."""

    @arrow_udf("string")
    def text(ids: pa.Array) -> pa.Array:
        return decoded(_encoder(model).model, ids)

    return text
