"""Caching and memory management for Python workers, which Spark reuses across tasks and operators."""

import ctypes
import gc
from collections.abc import Callable, Hashable, Iterator
from contextlib import contextmanager

import pyarrow as pa

# Objects cached across tasks of the most recent step. The `None` key holds the step name.
_worker_cache: dict[Hashable, object] = {}


@contextmanager
def running(step: str) -> Iterator[None]:
    """Wrap a task of `step`: clear the cache if the step changed, and free unused memory on exit."""
    if _worker_cache.get(None) != step:
        had_entries = len(_worker_cache) > 1
        _worker_cache.clear()
        _worker_cache[None] = step
        if had_entries:
            gc.collect()
            _release_unused_memory()
    try:
        yield
    finally:
        _release_unused_memory()


def kept[Value](key: Hashable, factory: Callable[[], Value]) -> Value:
    """Get or create the value for `key`, cached across this worker's consecutive tasks of a step."""
    if key not in _worker_cache:
        _worker_cache[key] = factory()
    return _worker_cache[key]


def _release_unused_memory() -> None:
    """Return freed memory to the OS, since Arrow and glibc both retain it otherwise."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        trim(ctypes.c_size_t(0))
