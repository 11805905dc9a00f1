"""Arrow and NumPy helpers for code that runs on executors."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@contextmanager
def memory_returned() -> Iterator[None]:
    """Release memory freed inside the block back to the operating system on exit.

    Spark keeps idle Python workers alive, so each would otherwise retain its peak memory usage. Arrow's
    default allocator retains the most, so the system allocator is used inside the block.
    """
    original_pool = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.set_memory_pool(original_pool)
        original_pool.release_unused()
        with suppress(OSError):
            ctypes.CDLL("libc.so.6").malloc_trim(0)


def with_memory_release(
    func: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Wrap a batch iterator function so that it runs inside `memory_returned`."""

    @wraps(func)
    def wrapper(batches: Iterator) -> Iterator:
        with memory_returned():
            yield from func(batches)

    return wrapper


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose `sizes` sum to at most `max_size`. An oversized item gets its own slice."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        stop = max(
            int(np.searchsorted(ends, ends[start] - sizes[start] + max_size, "right")),
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def chunk_texts(texts: pa.Array, size_bytes: int) -> Iterator[slice]:
    """Group whole texts into slices of about `size_bytes`, bounding task memory regardless of batch size."""
    return chunk_by_size(pc.binary_length(texts).to_numpy() + 1, size_bytes)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """Build a list array by splitting `values` into consecutive lists of the given `lengths`."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths, dtype=np.int64)), pa.int32()), values
    )


def flatten_list_array(list_array: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and the offsets: the start of each list, then the end of the last."""
    return list_array.flatten(), np.append(
        0, np.cumsum(list_array.value_lengths().to_numpy(), dtype=np.int64)
    )


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
