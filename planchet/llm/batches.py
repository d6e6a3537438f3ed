"""Utilities for processing Arrow batches within a task in size-bounded slices."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from planchet.session import prepare

# Maximum bytes of text that a task processes at once. A larger document gets its own batch.
MAX_BATCH_BYTES = 4 << 20

_CACHED_FRAGMENTS = 1 << 19
_MAX_CACHE_BYTES = 32 << 20


def releases_memory(task: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Decorate a task to release unused memory on completion. Spark reuses Python workers, which would retain it."""

    @wraps(task)
    def wrapper(*args: object) -> Iterator:
        yield from task(*args)
        gc.collect()
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return wrapper


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text``, so other columns are pruned and cannot cause name collisions."""
    prepare(docs.sparkSession)
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the ``len + 1`` offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert :func:`flatten_bytes` for items of any width: row ``i`` is ``items[offsets[i]:offsets[i + 1]]``."""
    byte_offsets = (
        pa.array(np.asarray(offsets, np.int64) * items.itemsize)
        .cast(pa.int32())
        .buffers()[1]
    )
    data = pa.py_buffer(np.ascontiguousarray(items))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row as one binary value, which Spark transfers faster than a numeric array."""
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def binary_to_matrix(values: pa.Array, dtype: type) -> np.ndarray:
    """Deserialize the output of :func:`matrix_to_binary`. Requires at least one row."""
    return flatten_bytes(values)[0].view(dtype).reshape(len(values), -1)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with SplitMix64, a well-mixed and collision-free 64-bit hash."""
    mixed = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def split_ranges_by_size(
    offsets: np.ndarray, max_size: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` row ranges that span at most ``max_size``. An oversized row gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, end
        start = end


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``max_bytes`` of ``text``. Spark sizes its own batches by row count."""
    for batch in batches:
        for start, end in split_ranges_by_size(
            flatten_bytes(batch["text"])[1], max_bytes
        ):
            yield batch.slice(start, end - start)


def concatenate_lists(
    table: pa.ListArray, indices: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of ``table[indices]`` and the start offsets of the lists at positions ``rows``."""
    selected = table.take(indices)
    return selected.values.to_numpy(), selected.offsets.to_numpy()[rows].astype(
        np.int64
    )


class FragmentCache:
    """Memoizes an expensive function of short byte strings within a task.

    Words repeat so often in natural text that this avoids most of the computation. The cache is cleared when full.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self._compute = compute
        self._known = pa.array([], pa.binary())
        self._results: list[pa.Array] = []

    def __call__(self, fragments: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a lookup table of results and each fragment's index into it."""
        cache_bytes = sum(array.nbytes for array in (self._known, *self._results))
        if len(self._known) > _CACHED_FRAGMENTS or cache_bytes > _MAX_CACHE_BYTES:
            self._known, self._results = self._known[:0], []
        # Dictionary indices are assigned in order of first appearance, so cached fragments keep theirs.
        num_cached = len(self._known)
        encoded = pa.concat_arrays([self._known, fragments]).dictionary_encode()
        self._known = encoded.dictionary
        self._results = [
            pa.concat_arrays([*self._results, self._compute(self._known[num_cached:])])
        ]
        return self._results[0], encoded.indices.to_numpy()[num_cached:]
