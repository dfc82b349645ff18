"""Release unused memory between tasks in reused Python workers."""

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def with_memory_release(batch_fn: BatchFunction) -> BatchFunction:
    """Wrap ``batch_fn`` to return freed memory to the OS after its last batch.

    Allocators retain freed pages, so a worker would otherwise stay at its peak memory usage in all later stages.
    """

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batch_fn(batches)
        pa.default_memory_pool().release_unused()
        if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
            malloc_trim(0)

    return wrapper
