"""Memory of the Python processes that run a job's tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa

Batches = Iterator[pa.RecordBatch]
#: The C library's own way to give freed memory back; only glibc has it, and only glibc needs it.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def frees_memory(run: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """A function for ``mapInArrow`` that leaves no freed memory behind.

    A Python worker outlives its task. What the task has freed stays with the allocators of Arrow
    and C otherwise, beside everything that Spark itself needs in later steps.
    """
    def tidied(batches: Batches) -> Batches:
        yield from run(_each_tidied(batches))
        _release()

    return tidied


def _each_tidied(batches: Batches) -> Batches:
    for batch in batches:
        yield batch
        del batch
        _release()


def _release() -> None:
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)
