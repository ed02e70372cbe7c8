"""Substring dedup on words: windows of words that repeat anywhere lose their words.

Consecutive windows that share a minimiser (the gram of ``GRAM`` words with the smallest
hash) travel as one packed string to the minimiser's group.  There, sorting the windows
brings equal ones together and counts them exactly.

Words are separated by ASCII white space and compared unchanged.  A null or empty text, or
one shorter than a window, keeps all its words.  Texts that occur several times, in repeated
rows too, lose every word a window covers, since each copy repeats the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from . import hashing, repeats, task_memory

#: Words of a gram.  Longer grams share fewer minimisers by chance, and make shorter runs.
GRAM = 10


def _units(window: int) -> repeats.Units:
    gram = min(GRAM, window)

    @arrow_udf(repeats.RUNS)
    @task_memory.tidy
    def runs(texts: pa.Array) -> pa.Array:
        task_memory.release()
        data, offsets = hashing.utf8(texts)
        parts = []
        for low, high in hashing.chunks(offsets):
            here = offsets[low : high + 1] - offsets[low]
            words, bounds = hashing.word_hashes(data[offsets[low] : offsets[high]], here)
            grams = hashing.PrefixHashes(words).windows(gram)
            rows, columns = repeats.minimiser_runs(grams, bounds, window, gram)
            parts.append(hashing.lists(rows, **columns))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.null()))

    def pack(text: bytes, spans: Iterable[tuple[int, int]]) -> list[bytes]:
        words = text.split()
        return [b" ".join(words[first : first + count + window - 1]) for first, count in spans]

    @arrow_udf(repeats.FOUND)
    @task_memory.tidy
    def compare(leads: pa.Array, packed: pa.Array, split: pa.Array) -> pa.Array:
        rows = [_repeated(x.as_py(), y.as_py(), window) for x, y in zip(packed, split)]
        offsets = [0, *accumulate(map(len, rows))]
        member, skip, count, key = zip(*(x for row in rows for x in row)) if offsets[-1] else [()] * 4
        return hashing.lists(
            offsets,
            member=pa.array(member, pa.int32()),
            skip=pa.array(skip, pa.int32()),
            count=pa.array(count, pa.int32()),
            window=pa.array(key, pa.binary()),
        )

    @arrow_udf("struct<n_words:bigint,n_removed:bigint,kept:string>")
    @task_memory.tidy
    @repeats.sliced
    def cut(texts: pa.Array, firsts: pa.Array, counts: pa.Array, copies: pa.Array) -> pa.Array:
        rows = []
        for text, first, count, same in zip(texts, firsts, counts, copies.to_pylist()):
            words = text.as_py().encode().split()
            total = len(words)
            if same > 1 and total >= window:
                words = []
            elif first.is_valid:
                start = first.values.to_numpy(zero_copy_only=False)
                end = start + count.values.to_numpy(zero_copy_only=False) + window - 1
                for low, high in zip(*(x[::-1].tolist() for x in repeats.covered_runs(start, end, total))):
                    del words[low:high]
            rows.append((total, total - len(words), b" ".join(words).decode()))
        total, removed, kept = zip(*rows) if rows else [()] * 3
        return pa.StructArray.from_arrays(
            [pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            names=["n_words", "n_removed", "kept"],
        )

    return repeats.Units(runs, pack, compare, cut)


def _repeated(strings: list[bytes], split: bool, window: int) -> list[tuple]:
    """Runs of a group's windows that occur more than once in it, as (string, first window,
    count, None); with ``split`` also each distinct window once, with its fingerprint."""
    found, entries, owners = [], [], {}
    for member, string in enumerate(strings):
        owners.setdefault(string, []).append(member)
    for string, members in owners.items():
        ends = list(accumulate((len(w) + 1 for w in string.split(b" ")), initial=0))
        windows = len(ends) - window
        if len(members) > 1:  # equal strings repeat each other whole
            found += [(m, 0, windows, None) for m in members]
        if len(owners) > 1 or split:
            entries += [(string[ends[i] : ends[i + window] - 1], members[0], i) for i in range(windows)]
    entries.sort()
    last = None
    for k, (text, member, i) in enumerate(entries):
        same = text == last
        if same or (k + 1 < len(entries) and entries[k + 1][0] == text):
            found.append((member, i, 1, None))
        if split and not same:
            found.append((member, i, 1, xxhash.xxh3_128_digest(text)))
        last = text
    return found


def drop_repeated_words(
    docs: DataFrame,
    text: str = "text",
    window: int = 35,
    group_limit: int = repeats.GROUP_LIMIT,
    shape: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Every row of ``docs`` with ``n_words``, ``n_removed`` and ``kept``: the text's words
    outside all windows of ``window`` words that also start elsewhere, joined by spaces.

    Windows are judged on the input.  ``shape`` may turn ``kept`` into what is wanted of it, such
    as a digest, before texts are shuffled to their rows.  Columns of ``docs`` with those three names are replaced.
    """
    kept = repeats.without_repeats(docs, text, _units(window), group_limit)
    return repeats.with_result(docs, text, kept, ["n_words", "n_removed", "kept"], shape)
