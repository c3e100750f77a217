"""Giving memory back between the batches of a worker that lives on."""

from __future__ import annotations

import ctypes
from collections.abc import Callable
from functools import wraps

import pyarrow as pa


def release_memory() -> None:
    """Return to the system what Arrow's and the C library's allocators keep for later.

    Python workers serve many tasks.  Without this, each keeps the most that any of its
    batches ever took, and all workers of an executor share its memory.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def releasing(function: Callable) -> Callable:
    """The same function of a batch, which gives its memory back when it is done."""

    @wraps(function)
    def done(*columns: pa.Array) -> pa.Array:
        try:
            return function(*columns)
        finally:
            release_memory()

    return done
