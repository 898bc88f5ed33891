"""Python workers that hand memory back when a task ends.

Spark keeps idle workers for later stages.  What their last task had freed stays
with the process unless it is returned, and counts against the executor.
"""

from __future__ import annotations

import ctypes
import gc
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle

# Runs on executors, which may lack this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def release_memory() -> None:
    """Return freed memory of Python, Arrow and numpy to the system, where the C library can."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def tidy(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``task``, a function from batches to batches, followed by ``release_memory``."""
    def run(batches: Iterator) -> Iterator:
        yield from task(batches)
        release_memory()
    return run
