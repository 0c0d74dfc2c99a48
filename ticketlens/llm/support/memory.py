"""Release unused Python worker memory between tasks.

Spark reuses its workers, and their allocators retain the memory a task frees. Without an explicit release, every
worker on an executor, busy or idle, stays close to its peak memory usage.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa

Task = Callable[[Iterator], Iterator]


def release_memory() -> None:
    """Return this process's freed memory to the operating system, where its allocators support it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def releasing(task: Task) -> Task:
    """Decorate a function over a partition's batches to release unused memory before and after it runs."""

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        release_memory()
        yield from task(batches)
        release_memory()

    return wrapper
