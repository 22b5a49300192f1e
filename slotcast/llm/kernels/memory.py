"""Limit the memory that Python workers retain between tasks.

Spark reuses its workers, and each allocator in a worker retains memory up to its own high-water
mark. Across a chain of different operators that memory would accumulate, even in idle workers.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa


def releases_memory(
    task: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Decorate a batch iterator function to release unused memory to the OS before and after it."""

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        _trim_heap()
        yield from task(batches)
        _trim_heap()

    return wrapper


def _trim_heap() -> None:
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)
