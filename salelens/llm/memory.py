"""Memory of the Python workers, which Spark keeps from one task to the next."""

from __future__ import annotations

import ctypes

import pyarrow as pa

_TRIM = getattr(ctypes.CDLL(None), "malloc_trim", None)


def release_memory() -> None:
    """Give memory that is free again back to the system, where the C library can; else a worker keeps its peak for good."""
    pa.default_memory_pool().release_unused()
    if _TRIM:
        _TRIM(0)
