"""Keeping Python workers small: they outlive their tasks and share an executor's memory with it."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa

Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def frugal(task: Task) -> Task:
    """``task`` for ``mapInArrow``, after which the worker returns its freed memory to the system."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from task(batches)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library keeps freed memory otherwise
            if trim:
                trim(0)

    return run
