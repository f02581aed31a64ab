"""Giving memory back when a task's work in Python is done.

Spark keeps idle Python processes for later tasks.  What Arrow and the C
library hold on to for reuse, about 100 MB a process after batches of texts,
would be missing in the stages that follow.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import pyarrow as pa


def give_back() -> None:
    """Return free memory to the system; only the GNU C library has a way to ask for its part."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def giving_back(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """`work` on the batches of a task, after which its memory goes back."""

    def run(batches: Iterator) -> Iterator:
        yield from work(batches)
        give_back()

    return run
