"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on what toxic texts say and one on ordinary text.
A window that the toxic dictionary holds compresses to a single reference; a window that
merely resembles it doesn't.  A window counts against a text if it is that short under the
toxic dictionary and clearly longer under the ordinary one.  The score is the share of toxic
texts among labelled ones with as many such windows within any 1,000 consecutive words: a few
turn up in any text that is long enough, but not close together.

Windows are single words, since insults are, written twice: the shortest stretch in which a
reference pays.  Case and punctuation don't matter.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import log

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from . import task_memory
from .storage import stored

#: Letters of any script: ASCII letters and all bytes above ASCII.
_WORD = re.compile(rb"[a-z\x80-\xff]+")
#: Texts with this many suspicious windows or more share one score.
MOST_HITS = 4
#: A text is judged by its worst stretch of so many words.
STRETCH = 1000
#: Judged words that a task remembers.
REMEMBERED_WORDS = 150_000
#: Up to so many labels are sent to every task; with more, texts and labels are shuffled.
BROADCAST_LABELS = 1_000_000


def _words(text: str | None) -> list[bytes]:
    return _WORD.findall((text or "").encode().lower())


def _window(word: bytes) -> bytes:
    return b" " + word + b" " + word + b" "


def _compressor(words: tuple[bytes, ...]) -> zstandard.ZstdCompressor:
    content = b"".join(map(_window, words)).rjust(8)
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    # A search tree over the whole content finds every word, also among many that begin alike.
    size = min(max(len(content).bit_length(), 10), 26)
    settings = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_BTLAZY2,
        window_log=size,
        chain_log=size + 1,
        hash_log=min(size, 17),
        search_log=min(size, 16),
        min_match=4,
        target_length=999,
        write_content_size=False,
    )
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(compression_params=settings, dict_data=dictionary)


class Distance:
    """Tells which words only the toxic dictionary holds."""

    def __init__(self, toxic: tuple[bytes, ...], ordinary: tuple[bytes, ...], short: int, gain: int):
        self.toxic, self.ordinary = _compressor(toxic), _compressor(ordinary)
        self.short, self.gain = short, gain
        self.known: dict[bytes, bool] = {}

    def suspicious(self, word: bytes) -> bool:
        window = _window(word)
        length = len(self.toxic.compress(window))
        return length <= self.short and len(self.ordinary.compress(window)) >= length + self.gain

    def hits(self, text: str | None) -> int:
        """The most suspicious windows within any ``STRETCH`` consecutive words."""
        known, words = self.known, _words(text)
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self.suspicious(word)
        found = [place for place, word in enumerate(words) if known[word]]
        return max((bisect_left(found, first + STRETCH) - i for i, first in enumerate(found)), default=0)


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionary words, thresholds in bytes, and the score by number of suspicious windows."""

    toxic: tuple[bytes, ...]
    ordinary: tuple[bytes, ...]
    short: int
    gain: int
    scores: tuple[float, ...] = ()

    def hits(self) -> Callable[..., Column]:
        settings = (self.toxic, self.ordinary, self.short, self.gain)

        @arrow_udf("int")
        def count(texts: pa.Array) -> pa.Array:
            distance = task_memory.kept(settings, lambda: Distance(*settings))
            return pa.array([min(distance.hits(text.as_py()), MOST_HITS) for text in texts], pa.int32())

        return count

    def score(self, text: str) -> Column:
        """From 0 to 1; null and empty texts score like texts without suspicious windows."""
        return F.get(F.array(*map(F.lit, self.scores)), self.hits()(F.col(text).cast("string")))


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    task_memory.release()
    for batch in batches:
        found: defaultdict[int, Counter] = defaultdict(Counter)
        for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
            found[toxic].update({*_words(text.as_py()), b""})
        for toxic, docs in found.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs, pa.binary()), pa.array([toxic] * len(docs), pa.int32()), pa.array(docs.values(), pa.int64())],
                names=["word", "toxic", "docs"],
            )


def _evidence(share: float) -> Column:
    """How unlikely it is that a word's texts are toxic as often as they are if a ``share`` of
    all texts is: the negative logarithm of Chernoff's bound on that probability."""
    texts = F.col("bad") + F.col("good")
    ordinary = F.when(F.col("good") > 0, F.col("good") * F.log(F.col("good") / (texts * (1 - share)))).otherwise(0)
    return F.col("bad") * F.log(F.col("bad") / (texts * share)) + ordinary


def fit(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    most_rows: int = 20_000,
    least_texts: int = 3,
    chance: float = 0.003,
    contrast: float = 50,
    most_words: int = 5000,
) -> ToxicityModel:
    """Train on the texts that ``labels`` covers.

    The toxic dictionary takes the words found in ``least_texts`` toxic texts or more,
    ``contrast`` times rarer in ordinary ones, and so one-sided that a word which has nothing
    to do with toxicity would be so with a probability of ``chance`` at most.  Neither limit
    grows with the number of labels, so the words of a small language count however many
    labels others have.  If more than ``most_words`` words qualify, those found in the most
    toxic texts are taken, which bounds the dictionary that every task loads.  The ordinary
    dictionary takes the most common words of ordinary texts.

    Scores are set on about ``most_rows`` of the labelled texts at most.  Without toxic labels
    every text gets the same low score.
    """
    chosen = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(
        F.col(key).alias("__key"), F.col(label).cast("int").alias("toxic")
    )
    rows = chosen.count()
    texts = docs.join(
        F.broadcast(chosen) if rows <= BROADCAST_LABELS else chosen, F.col(key) == F.col("__key")
    ).select("__key", F.col(text).cast("string").alias("text"), "toxic")
    # Stored, since the counts are read three times.
    words = stored(
        texts.select("text", "toxic")
        .mapInArrow(_document_counts, "word binary, toxic int, docs long")
        .groupBy("word")
        .agg(*[F.coalesce(F.sum(F.when(F.col("toxic") == t, F.col("docs"))), F.lit(0)).alias(n) for t, n in ((1, "bad"), (0, "good"))]),
        "toxicity-words",
    )
    # The empty word stands for the texts themselves.
    total = words.where("length(word) = 0").first()
    bad, good = (total.bad, total.good) if total else (0, 0)
    telling = (
        (F.col("bad") >= least_texts)
        & (F.col("good") * bad * contrast <= F.col("bad") * good)
        & (_evidence((bad + 1) / (bad + good + 2)) >= -log(chance))
    )
    found = words.where(telling & (F.length("word") > 2)).orderBy(F.desc("bad"), "word").limit(most_words)
    toxic = [bytes(r.word) for r in found.collect()]
    common = words.where((F.length("word") > 0) & ~telling).orderBy(F.desc("good"), "word").limit(3000)
    ordinary = [bytes(r.word) for r in common.collect()]
    # Windows that their own dictionary holds show how short a single reference is; those far
    # back take a byte more.
    whole = _compressor(tuple(toxic))
    lengths = sorted(len(whole.compress(_window(word))) for word in toxic)
    short = lengths[9 * (len(lengths) - 1) // 10] if toxic else 0
    model = ToxicityModel(tuple(toxic), tuple(ordinary), short, 2)
    every = max(-(-rows // most_rows), 1)
    sample = texts.where(F.pmod(F.xxhash64("__key"), F.lit(every)) == 0)
    seen = {(r.hits, r.toxic): r["count"] for r in sample.groupBy(model.hits()("text").alias("hits"), "toxic").count().collect()}
    return ToxicityModel(model.toxic, model.ordinary, short, 2, _calibrated(seen))


def _calibrated(seen: dict[tuple[int, int], int]) -> tuple[float, ...]:
    """The share of toxic texts by number of hits, never falling as hits grow."""
    scores: list[float] = []
    for hits in range(MOST_HITS + 1):
        bad, good = seen.get((hits, 1), 0), seen.get((hits, 0), 0)
        before = scores[-1] if scores else 0.05
        scores.append(max((bad + before) / (bad + good + 1), before if hits else 0.0))
    return tuple(scores)
