"""Substring dedup on bytes: every byte of a long string that occurs elsewhere goes.

The suffixes of the corpus are sorted where they can be equal: those that start at the same
minimiser (the gram of ``GRAM`` bytes with the smallest hash in a window) meet in one group.
Prefix polynomial hashes tell in one step whether two stretches are equal, so a binary search
finds how far two suffixes agree, and a mergesort compares suffixes in logarithmic time.
Neighbours in the sorted order agree furthest forwards; a second binary search finds how far
they agree backwards.  Where both together reach ``length`` bytes, the bytes themselves are
compared, so a hash collision can't remove text.

A null text counts as empty.  Texts shorter than ``length`` stay whole.  Texts that occur
several times lose every byte that a string of ``length`` bytes covers, which is all of them.
Cuts may fall inside a multi-byte character, so what is left is binary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from . import hashing, repeats, task_memory

#: Bytes of a gram.  Longer grams share fewer minimisers by chance, and make shorter runs.
GRAM = 128

#: Packed strings are sorted about this many bytes at a time: every step of a sort has a fixed
#: cost, and memory grows with the bytes.
COMPARED_BYTES = 1 << 20


def _units(length: int) -> repeats.Units:
    gram = min(GRAM, max(length // 3, 1))

    @arrow_udf(repeats.RUNS)
    @task_memory.tidy
    def runs(texts: pa.Array) -> pa.Array:
        task_memory.release()
        data, offsets = hashing.utf8(texts)
        parts = []
        for low, high in hashing.chunks(offsets):
            here = offsets[low : high + 1] - offsets[low]
            grams = hashing.PrefixHashes.of_bytes(data[offsets[low] : offsets[high]]).windows(gram)
            rows, columns = repeats.minimiser_runs(grams, here, length, gram)
            parts.append(hashing.lists(rows, **columns))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.null()))

    def pack(text: bytes, spans: Iterable[tuple[int, int]]) -> list[bytes]:
        return [text[first : first + count + length - 1] for first, count in spans]

    @arrow_udf(repeats.FOUND)
    @task_memory.tidy
    def compare(leads: pa.Array, packed: pa.Array, split: pa.Array) -> pa.Array:
        groups, strings = repeats.listed(packed)
        lead = repeats.listed(leads)[1].to_numpy(zero_copy_only=False).astype(np.int64)
        data, offsets = hashing.utf8(strings)
        whole = split.to_numpy(zero_copy_only=False)
        parts = []
        for low, high in hashing.chunks(offsets[groups], COMPARED_BYTES):
            part = slice(groups[low], groups[high])
            group = Suffixes(
                data[offsets[part.start] : offsets[part.stop]],
                offsets[part.start : part.stop + 1] - offsets[part.start],
                lead[part],
                groups[low : high + 1] - groups[low],
                length,
            )
            parts.append(group.found(whole[low:high]))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.null()))

    @arrow_udf("struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept:binary>")
    @task_memory.tidy
    @repeats.sliced
    def cut(texts: pa.Array, firsts: pa.Array, counts: pa.Array, copies: pa.Array) -> pa.Array:
        rows = []
        for text, first, count, same in zip(texts, firsts, counts, copies.to_pylist()):
            whole = text.as_py().encode()
            if same > 1 and len(whole) >= length:
                rows.append((len(whole), len(whole), 1, b""))
            elif first.is_valid:
                start = first.values.to_numpy(zero_copy_only=False)
                end = start + count.values.to_numpy(zero_copy_only=False) + length - 1
                low, high = repeats.covered_runs(start, end, len(whole))
                edges = zip([0, *high.tolist()], [*low.tolist(), len(whole)])
                kept = b"".join(whole[a:b] for a, b in edges)
                rows.append((len(whole), len(whole) - len(kept), len(low), kept))
            else:
                rows.append((len(whole), 0, 0, whole))
        size, removed, spans, kept = zip(*rows) if rows else [()] * 4
        return pa.StructArray.from_arrays(
            [*(pa.array(x, pa.int64()) for x in (size, removed, spans)), pa.array(kept, pa.binary())],
            names=["n_bytes", "n_removed", "n_spans", "kept"],
        )

    return repeats.Units(runs, pack, compare, cut)


class Suffixes:
    """Packed strings of several groups, all strings of a group aligned at its minimiser.

    ``offsets`` bound the strings in ``data``, ``groups`` bound the groups in the strings,
    and ``lead`` is the minimiser's place in each string.
    """

    def __init__(
        self, data: np.ndarray, offsets: np.ndarray, lead: np.ndarray, groups: np.ndarray, length: int
    ):
        self.data, self.length, self.groups = data.tobytes(), length, groups
        self.start, self.end, self.at = offsets[:-1], offsets[1:], offsets[:-1] + lead
        self.bytes, self.lead = data, lead
        self.hashes = hashing.PrefixHashes.of_bytes(data)

    def _agree(self, x: np.ndarray, y: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
        """How many bytes after (``step`` 1) or before (-1) two places agree, up to ``most``."""
        low, high = np.zeros(len(x), np.int64), most.astype(np.int64)
        while (low < high).any():
            middle = (low + high + 1) // 2
            if step > 0:
                same = self.hashes.stretch(x, x + middle) == self.hashes.stretch(y, y + middle)
            else:
                same = self.hashes.stretch(x - middle, x) == self.hashes.stretch(y - middle, y)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def forward(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Length of the common prefix of the suffixes at the minimisers of strings i and j."""
        most = np.minimum(self.end[i] - self.at[i], self.end[j] - self.at[j])
        return self._agree(self.at[i], self.at[j], most, 1)

    def before(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Whether suffix i sorts before suffix j."""
        common = self.forward(i, j)
        x, y = self.at[i] + common, self.at[j] + common
        over = (x == self.end[i]) | (y == self.end[j])
        last = len(self.bytes) - 1
        smaller = self.bytes[np.minimum(x, last)] < self.bytes[np.minimum(y, last)]
        return np.where(over, self.end[i] - x < self.end[j] - y, smaller)

    def order(self) -> np.ndarray:
        """The strings with each group's in suffix order, by a mergesort of all groups at once.

        To merge two sorted halves, every string finds its rank in the other half by a
        binary search, and moves by that many places.
        """
        sizes = np.diff(self.groups)
        first = np.repeat(self.groups[:-1], sizes)
        last = np.repeat(self.groups[1:], sizes)
        order = np.arange(len(first))
        width = 1
        while width < sizes.max(initial=0):
            place = np.arange(len(order)) - first
            block = first + place // (2 * width) * (2 * width)
            right = place // width % 2 == 1
            low = np.minimum(np.where(right, block, block + width), last)
            high = np.minimum(np.where(right, block + width, block + 2 * width), last)
            other = low.copy()
            while len(open_ := np.flatnonzero(low < high)):
                middle = (low[open_] + high[open_]) // 2
                own, met = order[open_], order[middle]
                # Equal suffixes keep their order: those of the left half come first.
                after = np.where(right[open_], ~self.before(own, met), self.before(met, own))
                low[open_] = np.where(after, middle + 1, low[open_])
                high[open_] = np.where(after, high[open_], middle)
            merged = np.empty_like(order)
            merged[block + place % width + low - other] = order
            order, width = merged, 2 * width
        return order

    def matches(self) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of ``length`` bytes or more that another string of the same group holds
        too; ranges inside an earlier one of the same strings are left out."""
        order = self.order()
        group = np.repeat(np.arange(len(self.groups) - 1), np.diff(self.groups))
        near = np.flatnonzero(group[1:] == group[:-1])
        common = np.zeros(len(order), np.int64)
        common[near] = self.forward(order[near], order[near + 1])
        found = [np.zeros((0, 2), np.int64)]
        known = np.zeros((len(order), 2), np.int64)

        def inside(k: np.ndarray, back: np.ndarray, ahead: np.ndarray) -> np.ndarray:
            return (known[k, 0] <= self.at[k] - back) & (self.at[k] + ahead <= known[k, 1])

        left, reach, apart = near, common[near], 1
        while len(left):
            i, j = order[left], order[left + apart]
            most = np.minimum(self.lead[i], self.lead[j])
            # Pairs whose longest possible match is known for both strings can't add any.
            open_ = np.flatnonzero(~(inside(i, most, reach) & inside(j, most, reach)))
            i, j, ahead = i[open_], j[open_], reach[open_]
            back = self._agree(self.at[i], self.at[j], most[open_], -1)
            x = np.stack([self.at[i] - back, self.at[i] + ahead], axis=1)
            y = np.stack([self.at[j] - back, self.at[j] + ahead], axis=1)
            new = np.flatnonzero((back + ahead >= self.length) & ~(inside(i, back, ahead) & inside(j, back, ahead)))
            equal = [self.data[a:b] == self.data[c:d] for (a, b), (c, d) in zip(x[new], y[new])]
            new = new[np.array(equal, bool)]
            known[i[new]], known[j[new]] = x[new], y[new]
            found += [x[new], y[new]]
            # All suffixes that agree as far stand between, so the walk may stop once none can.
            apart += 1
            there = left + apart < len(order)
            left, reach = left[there], reach[there]
            reach = np.minimum(reach, common[left + apart - 1])
            longest = self.lead[order[left]] + reach
            stay = (group[left] == group[left + apart]) & (longest >= self.length)
            left, reach = left[stay], reach[stay]
        start, end = np.concatenate(found).T
        return start, end

    def found(self, split: np.ndarray) -> pa.Array:
        """Per group its repeated windows, and the distinct windows of groups that are
        ``split``, with their fingerprints."""
        start, end = self.matches()
        low, high = repeats.covered_runs(start, end - self.length + 1, len(self.bytes))
        string = np.searchsorted(self.end, low, "right")
        rows = [(s, a - self.start[s], b - a, None) for s, a, b in zip(string, low, high)]
        for g in np.flatnonzero(split):
            seen = set()
            for s in range(self.groups[g], self.groups[g + 1]):
                for a in range(self.start[s], self.end[s] - self.length + 1):
                    mark = xxhash.xxh3_128_digest(self.data[a : a + self.length])
                    if mark not in seen:
                        seen.add(mark)
                        rows.append((s, a - self.start[s], 1, mark))
        rows.sort(key=lambda row: row[0])
        string, skip, count, window = zip(*rows) if rows else [()] * 4
        string = np.array(string, np.int64)
        offsets = np.searchsorted(string, self.groups)
        member = string - np.repeat(self.groups[:-1], np.diff(offsets))
        return hashing.lists(
            offsets,
            member=member.astype(np.int32),
            skip=pa.array(skip, pa.int32()),
            count=pa.array(count, pa.int32()),
            window=pa.array(window, pa.binary()),
        )


def readable(kept: Column) -> Column:
    """Bytes as text, without the bytes of characters that a cut has split."""
    # Replacement characters of the text itself wait as a code that stands for no character.
    mark, own = F.lit("\ufffd"), F.lit("\ufdd0")
    valid = F.make_valid_utf8(F.replace(kept.cast("string"), mark, own))
    return F.replace(F.replace(valid, mark, F.lit("")), own, mark)


def drop_repeated_bytes(
    docs: DataFrame,
    text: str = "text",
    length: int = 400,
    group_limit: int = repeats.GROUP_LIMIT,
    shape: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Every row of ``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept``: the text's bytes outside all strings of ``length`` bytes that also start elsewhere.

    Strings are judged on the input.  ``shape`` may turn ``kept`` into what is wanted of it, such
    as a digest or ``readable`` text, before texts are shuffled to their rows.  Columns of ``docs`` with those four names are replaced.
    """
    left = repeats.without_repeats(docs, text, _units(length), group_limit)
    return repeats.with_result(docs, text, left, ["n_bytes", "n_removed", "n_spans", "kept"], shape)
