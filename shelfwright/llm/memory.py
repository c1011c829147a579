"""Release freed memory so that Python workers reused across tasks don't stay at peak usage."""

import ctypes
import sys

import pyarrow as pa


def release_freed_memory() -> None:
    """Return freed memory retained by the Arrow and glibc allocators to the operating system.

    Neither allocator can reuse the other's memory, so different tasks' peaks would otherwise add up.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))
