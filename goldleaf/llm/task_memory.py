"""What a Python worker keeps from task to task.

Spark reuses workers, so loading a tokenizer or judging common words once per worker pays.
But a worker also goes on to other operators, whose memory would then come on top.  It
therefore keeps one helper at a time, and gives freed memory back to the system, which
allocators don't do by themselves.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Hashable
from functools import wraps
from typing import TypeVar

import pyarrow as pa

Helper = TypeVar("Helper")

_kept: dict[Hashable, object] = {}


def kept(key: Hashable, make: Callable[[], Helper]) -> Helper:
    """The helper known by ``key``, made on first use; any other helper is dropped."""
    if key not in _kept:
        release()
        _kept[key] = make()
    return _kept[key]


def release() -> None:
    """Drop the helper of an earlier operator, before work that needs none."""
    _kept.clear()
    give_back()


def give_back() -> None:
    """Return freed memory to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
    if trim:
        trim(0)


def tidy(work: Callable[..., Helper]) -> Callable[..., Helper]:
    """``work`` on a batch that gives its scratch memory back, since a worker may idle next."""

    @wraps(work)
    def done(*batch: pa.Array) -> Helper:
        result = work(*batch)
        give_back()
        return result

    return done
