"""Release unused memory in reused Python workers, whose allocators would otherwise retain peak allocations."""

import ctypes
import sys
from collections.abc import Callable

import pyarrow as pa

_LARGE_GROUP_BYTES = 1 << 19


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the operating system."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def with_memory_release(
    func: Callable[[pa.Table], pa.Table],
) -> Callable[[pa.Table], pa.Table]:
    """Wrap an `applyInArrow` function to release unused memory after processing a large group."""

    def wrapper(group: pa.Table) -> pa.Table:
        result = func(group)
        if group.nbytes > _LARGE_GROUP_BYTES:
            release_memory()
        return result

    return wrapper
