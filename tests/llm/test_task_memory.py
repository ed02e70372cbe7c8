"""What a worker holds between operators."""

from __future__ import annotations

import os
import sys
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from goldleaf.llm import byte_suffixes, task_memory
from goldleaf.llm.shingle_join import shingle_sets


def resident_mb() -> float:
    with open("/proc/self/statm") as sizes:
        return int(sizes.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6


@pytest.mark.skipif(sys.platform != "linux", reason="reads the process's size from /proc")
def test_released_memory_goes_back_to_the_system():
    task_memory.release()
    task_memory.kept("words", lambda: [bytes(700) for _ in range(200_000)])
    later = [bytes(700) for _ in range(100)]  # lies behind the words, so the heap can't just shrink
    held = resident_mb()
    task_memory.release()
    assert resident_mb() < held - 100 and len(later) == 100


@pytest.mark.skipif(sys.platform != "linux", reason="reads the process's size from /proc")
def test_scratch_memory_of_a_batch_goes_back_to_the_system():
    later = []

    def work(size: int) -> int:
        scratch = [bytes(700) for _ in range(size)]
        later.extend(bytes(700) for _ in range(100))
        return len(scratch)

    task_memory.release()
    before = resident_mb()
    assert task_memory.tidy(work)(200_000) == 200_000
    assert resident_mb() < before + 50


def test_hashing_many_texts_takes_little_memory_at_a_time():
    texts = pa.array([" ".join(str(i * j) for j in range(300)) for i in range(2000)])
    sum(map(len, shingle_sets(texts)))  # keeps its powers for the next call
    tracemalloc.start()
    sum(map(len, shingle_sets(texts)))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 12 * 2**20


def test_comparing_many_strings_takes_little_memory_at_a_time(spark):
    """Made-up strings in pairs that agree in their middle."""
    made = np.random.default_rng(7).integers(97, 123, (6000, 600), np.uint8)
    packed = [[x.tobytes(), b"-" + x[1:].tobytes()] for x in made]
    columns = pa.array([[100, 100]] * len(packed)), pa.array(packed), pa.array([False] * len(packed))
    compare = byte_suffixes._units(400).compare.func
    compare(*columns)  # keeps its powers for the next call
    tracemalloc.start()
    found = compare(*columns)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.to_pylist() == [[{"member": i, "skip": 1, "count": 200, "window": None} for i in (0, 1)]] * 6000
    assert most < 48 * 2**20
