"""Arrays and priority queues that spill to disk when they exceed their memory budget.

The budget is ``memory_items`` 64-bit values per array or queue. Files are read and written in
blocks and never memory-mapped. Bulk random access is grouped by page first, so it costs one pass
over the array.

Like Spark's own spill files, these live in the executor's local directories and are private to one
task attempt. They are anonymous temporary files, so they are cleaned up with the attempt.
"""

from __future__ import annotations

import heapq
import io
import os
import random
import struct
import tempfile
import weakref
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter
from typing import IO

import numpy as np
from numpy.typing import DTypeLike

from tallyway.llm.rows import iter_runs, stable_argsort

_ITEM_BYTES = 8
# Reads of windows that start in the same sector of a file are coalesced into one read.
_SECTOR_BYTES = 1 << 14
_NO_RUN = -1


def create_spill_file(memory_bytes: int = 1) -> IO[bytes]:
    """Create a temporary file that stays in memory until it exceeds ``memory_bytes``."""
    return tempfile.SpooledTemporaryFile(memory_bytes, dir=_pick_local_dir())


def block_slices(length: int, size: int) -> list[slice]:
    """Split ``range(length)`` into consecutive slices of at most ``size`` items."""
    return [slice(start, min(start + size, length)) for start in range(0, length, size)]


class SpillArray:
    """An array that is read and written in slices and spills to disk once it exceeds one page.

    Unwritten and out-of-bounds positions, including negative ones, read as zeros. Iteration yields
    blocks whose size depends only on the array's length and on ``memory_items``.
    """

    def __init__(self, dtype: DTypeLike, memory_items: int, length: int = 0):
        self.dtype = np.dtype(dtype)
        self.memory_items = memory_items
        self.page = _items_per_page(self.dtype, memory_items)
        self._file: IO[bytes] = io.BytesIO()
        self._length = 0
        self._grow(length)

    def __len__(self) -> int:
        return self._length

    def __iter__(self) -> Iterator[np.ndarray]:
        return map(self.__getitem__, self.parts())

    def __getitem__(self, part: slice) -> np.ndarray:
        itemsize = self.dtype.itemsize
        buffer = np.zeros((part.stop - part.start) * itemsize, np.uint8)
        self._file.seek(max(part.start, 0) * itemsize)
        self._file.readinto(buffer[max(-part.start, 0) * itemsize :])
        return np.frombuffer(buffer, self.dtype)

    @property
    def block(self) -> int:
        """Items per block: sized for the CPU cache, unless blocks would be too many or too large."""
        return max(1, min(max(1 << 15, len(self) // 256), self.memory_items // 16))

    def parts(self) -> list[slice]:
        """Return one slice per block."""
        return block_slices(len(self), self.block)

    def write(self, start: int, items: np.ndarray) -> None:
        """Write ``items`` at index ``start``, growing the array if needed."""
        self._grow(start + len(items))
        self._file.seek(start * self.dtype.itemsize)
        self._file.write(
            np.ascontiguousarray(items, self.dtype.base).ravel().view(np.uint8)
        )

    def extend(self, blocks: Iterable[np.ndarray]) -> SpillArray:
        """Append each block and return ``self``."""
        for items in blocks:
            self.write(len(self), items)
        return self

    def sibling(self, dtype: DTypeLike, length: int = 0) -> SpillArray:
        """Create a new array with the same memory budget."""
        return SpillArray(dtype, self.memory_items, length)

    def scatter(self, entries: Iterable[tuple[np.ndarray, np.ndarray]]) -> SpillArray:
        """Write each ``(indices, values)`` pair, visiting each page once, and return ``self``."""
        for start, page_entries in self._by_page(entries, self.dtype):
            page = self[start : min(start + self.page, len(self))]
            for offsets, values in page_entries:
                page[offsets] = values
            self.write(start, page)
        return self

    def pick(self, indices: Iterable[np.ndarray]) -> SpillArray:
        """Return the items at the given indices, reading each page once."""
        return self._gather(indices, 1, self.dtype)

    def gather(self, starts: Iterable[np.ndarray], width: int) -> SpillArray:
        """Return one row of ``width`` items per start index, reading each page once.

        A window may extend past either end of the array, but must overlap it.
        """
        return self._gather(starts, width, np.dtype((self.dtype, (width,))))

    def peek(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Read a few windows directly, like ``gather``. Out-of-bounds values are unspecified."""
        if len(self) <= self.page:
            items = np.frombuffer(self._file.getbuffer(), self.dtype)
            return items.take(starts[:, None] + np.arange(width), mode="clip")
        windows = np.empty((len(starts), width), self.dtype)
        order = starts.argsort()
        for lo, hi in iter_runs(starts[order] * self.dtype.itemsize // _SECTOR_BYTES):
            group = starts[order[lo:hi]]
            windows[order[lo:hi]] = _gather_windows(
                self[group[0] : group[-1] + width], group - group[0], width
            )
        return windows

    def _gather(
        self, starts: Iterable[np.ndarray], width: int, row_dtype: np.dtype
    ) -> SpillArray:
        indices = self.sibling(np.int64).extend(starts)
        batch_size = min(
            indices.block, _items_per_page(row_dtype, self.memory_items // 8)
        )
        parts = block_slices(len(indices), batch_size)
        requests = ((indices[part], np.arange(part.start, part.stop)) for part in parts)

        def read_windows() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for start, page_requests in self._by_page(requests, np.int64):
                page = self[start - width : min(start + self.page, len(self)) + width]
                for offsets, slots in page_requests:
                    for part in block_slices(len(offsets), batch_size):
                        windows = _gather_windows(page, offsets[part] + width, width)
                        yield slots[part], windows.reshape(-1, *row_dtype.shape)

        if len(self) <= self.page:
            return self.sibling(row_dtype).extend(rows for _, rows in read_windows())
        return self.sibling(row_dtype, len(indices)).scatter(read_windows())

    def _by_page(self, entries: Iterable[tuple], dtype: DTypeLike) -> Iterator[tuple]:
        """Group entries by page, yielding each page's start and its ``(offsets, values)`` pairs."""
        if len(self) <= self.page:
            yield 0, entries
            return
        entry_dtype = np.dtype([("place", np.int64), ("value", dtype)])
        with closing(SpillQueue(self.memory_items, entry_dtype)) as queue:
            for indices, values in entries:
                items = np.empty(len(indices), entry_dtype)
                page_ids, items["place"] = np.divmod(indices, self.page)
                items["value"] = values
                queue.distribute(page_ids, items)
            for page_id, blocks in queue.drain():
                yield page_id * self.page, (
                    (items["place"], items["value"]) for items in blocks
                )

    def _grow(self, length: int) -> None:
        if self._length <= self.page < length:
            buffer, self._file = self._file, tempfile.TemporaryFile(
                dir=_pick_local_dir()
            )
            weakref.finalize(self, self._file.close)
            self._file.write(buffer.getbuffer())
        self._length = max(self._length, length)


@dataclass
class _PriorityBucket:
    """Items of one priority: older ones in a linked list of runs on disk, newer ones in memory."""

    first_run: int = _NO_RUN
    last_run: int = _NO_RUN
    recent: deque[bytes] = field(default_factory=deque)


class SpillQueue:
    """A priority queue of items of one dtype, pushed and popped as arrays.

    Items of equal priority are popped in FIFO order. Whenever the buffered items exceed the queue's
    memory budget, all of them are spilled to disk.
    """

    def __init__(self, memory_items: int, dtype: DTypeLike = np.int64):
        self._dtype = np.dtype(dtype)
        self._memory_bytes = _ITEM_BYTES * memory_items
        self._held = 0
        self._run_items = _items_per_page(self._dtype, memory_items // 8)
        self._priorities: list[int] = []
        self._lines: dict[int, _PriorityBucket] = {}
        self._file = create_spill_file()

    def __bool__(self) -> bool:
        return bool(self._priorities)

    def close(self) -> None:
        """Close the spill file."""
        self._file.close()

    def push(self, priority: int, items: np.ndarray) -> None:
        """Enqueue items after any others with the same priority."""
        if priority not in self._lines:
            heapq.heappush(self._priorities, priority)
            self._lines[priority] = _PriorityBucket()
        self._lines[priority].recent.append(items.tobytes())
        self._held += items.nbytes
        if self._held > self._memory_bytes:
            for bucket in self._lines.values():
                self._spill(bucket)

    def distribute(self, priorities: np.ndarray, items: np.ndarray) -> None:
        """Enqueue each item with its corresponding priority."""
        order = stable_argsort(priorities)
        priorities = priorities.take(order)
        items = items.take(order)
        for start, end in iter_runs(priorities):
            self.push(int(priorities[start]), items[start:end])

    def pop(self, enough: int) -> tuple[int, np.ndarray]:
        """Pop the smallest priority and its oldest items: at least ``enough``, or all if fewer."""
        priority = self._priorities[0]
        remaining_bytes = enough * self._dtype.itemsize
        bucket, chunks = self._lines[priority], []
        while remaining_bytes > 0 and priority in self._lines:
            if bucket.first_run == _NO_RUN:
                chunks.append(bucket.recent.popleft())
                self._held -= len(chunks[-1])
            else:
                self._file.seek(bucket.first_run)
                bucket.first_run, size = struct.unpack(
                    "qq", self._file.read(2 * _ITEM_BYTES)
                )
                chunks.append(self._file.read(size))
            remaining_bytes -= len(chunks[-1])
            if bucket.first_run == _NO_RUN and not bucket.recent:
                del self._lines[heapq.heappop(self._priorities)]
        return priority, np.frombuffer(bytearray().join(chunks), self._dtype)

    def drain(self) -> Iterator[tuple[int, Iterator[np.ndarray]]]:
        """Empty the queue, yielding each priority in ascending order with its items in blocks."""
        popped = iter(lambda: self.pop(self._run_items) if self else None, None)
        for priority, group in groupby(popped, itemgetter(0)):
            yield priority, map(itemgetter(1), group)

    def _spill(self, bucket: _PriorityBucket) -> None:
        """Append buffered items to the file as runs, each with a ``(next offset, size)`` header."""
        data, bucket.recent = b"".join(bucket.recent), deque()
        self._held -= len(data)
        for part in block_slices(len(data), self._run_items * self._dtype.itemsize):
            offset = self._file.seek(0, os.SEEK_END)
            self._file.write(
                struct.pack("qq", _NO_RUN, part.stop - part.start) + data[part]
            )
            if bucket.first_run == _NO_RUN:
                bucket.first_run = offset
            else:
                self._file.seek(bucket.last_run)
                self._file.write(struct.pack("q", offset))
            bucket.last_run = offset


def split_by_hash(
    items: SpillArray, hash_fn: Callable[[np.ndarray], np.ndarray], used_bits: int = 0
) -> Iterator[SpillArray]:
    """Hash-partition items until each partition fits in a page or has a single 32-bit hash.

    Items with equal hashes end up in the same partition.
    """
    if len(items) <= items.page or used_bits >= 32:
        yield from [items] if len(items) else []
        return
    bits = min((2 * len(items) // items.page).bit_length(), 8)
    with closing(SpillQueue(items.memory_items, items.dtype)) as queue:
        for block in items:
            queue.distribute(hash_fn(block) >> used_bits & (1 << bits) - 1, block)
        for _, blocks in queue.drain():
            partition = items.sibling(items.dtype).extend(blocks)
            yield from split_by_hash(partition, hash_fn, used_bits + bits)


def _gather_windows(items: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    num_windows = len(items) - width + 1
    window_dtype = f"V{width * items.itemsize}"
    sliding_windows = np.ndarray(
        num_windows, window_dtype, items, strides=items.strides
    )
    return sliding_windows[starts].view(items.dtype).reshape(-1, width)


def _items_per_page(dtype: np.dtype, memory_items: int) -> int:
    return max(1, _ITEM_BYTES * memory_items // dtype.itemsize)


def _pick_local_dir() -> str | None:
    return random.choice(os.environ.get("SPARK_LOCAL_DIRS", "").split(",")) or None
