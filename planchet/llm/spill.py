"""Arrays and a priority queue that spill to disk when they exceed a task's memory budget."""

from __future__ import annotations

import os
import tempfile
from collections import deque
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np


@dataclass(frozen=True)
class Workspace:
    """Memory budget and spill location for a task's working data.

    An array or queue larger than ``memory_bytes`` spills to an anonymous temporary file in ``folder``. The file is
    private to the task and is deleted once it is no longer referenced. If ``folder`` is None, everything stays in
    memory. ``block`` is the number of items processed at a time.
    """

    folder: str | None = None
    memory_bytes: int = 32 << 20
    block: int = 1 << 17

    def spills(self, n_bytes: int) -> bool:
        return self.folder is not None and n_bytes > self.memory_bytes

    def new_file(self) -> BinaryIO:
        os.makedirs(self.folder, exist_ok=True)
        return tempfile.TemporaryFile(dir=self.folder)

    def zeros(self, count: int, dtype: type) -> np.ndarray:
        if not self.spills(count * np.dtype(dtype).itemsize):
            return np.zeros(count, dtype)
        with self.new_file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=count))

    def blocks(self, count: int) -> list[slice]:
        return [
            slice(start, min(start + self.block, count))
            for start in range(0, count, self.block)
        ]


class GrowingArray:
    """A dynamic array allocated in a :class:`Workspace`."""

    def __init__(self, space: Workspace, dtype: type):
        self._space = space
        self._items = np.zeros(0, dtype)
        self._count = 0

    @property
    def values(self) -> np.ndarray:
        return self._items[: self._count]

    def extend(self, items: np.ndarray) -> None:
        new_count = self._count + len(items)
        if new_count > len(self._items):
            resized = self._space.zeros(new_count + new_count // 2, self._items.dtype)
            resized[: self._count] = self.values
            self._items = resized
        self._items[self._count : new_count] = items
        self._count = new_count


class BucketQueue:
    """A disk-backed priority queue of 64-bit items, for small integer priorities that are consumed in order.

    Items with the same priority are popped in FIFO order. When the memory budget is exceeded, each priority's buffered
    items are appended to the spill file as one run.
    """

    def __init__(self, space: Workspace, priorities: int):
        self._space = space
        self._held: list[deque[np.ndarray]] = [deque() for _ in range(priorities)]
        self._runs: list[deque[tuple[int, int]]] = [deque() for _ in range(priorities)]
        self._held_bytes = 0
        self._file: BinaryIO | None = None

    def push(self, priority: int, items: np.ndarray) -> None:
        self._held[priority].append(items.astype(np.int64))
        self._held_bytes += 8 * len(items)
        if self._space.spills(self._held_bytes):
            self._spill()

    def pop(self, priority: int, enough: float = float("inf")) -> np.ndarray:
        """Pop the oldest items of a priority until at least ``enough`` are collected or the bucket is empty.

        Pushed arrays and spilled runs are never split, so more than ``enough`` items may be returned.
        """
        runs = self._runs[priority]
        buffered = self._held[priority]
        chunks = [np.zeros(0, np.int64)]
        count = 0
        while count < enough and (runs or buffered):
            if runs:
                offset, n_bytes = runs.popleft()
                self._file.seek(offset)
                chunks.append(np.frombuffer(self._file.read(n_bytes), np.int64))
            else:
                chunks.append(buffered.popleft())
                self._held_bytes -= chunks[-1].nbytes
            count += len(chunks[-1])
        return np.concatenate(chunks)

    def close(self) -> None:
        if self._file:
            self._file.close()

    def _spill(self) -> None:
        self._file = self._file or self._space.new_file()
        for buffered, runs in zip(self._held, self._runs):
            if buffered:
                runs.append(
                    (
                        self._file.seek(0, os.SEEK_END),
                        self._file.write(np.concatenate(buffered)),
                    )
                )
                buffered.clear()
        self._held_bytes = 0
