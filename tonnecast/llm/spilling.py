"""Arrays and priority queues that spill to disk when they exceed a task's memory limit."""

import heapq
import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, count

import numpy as np

NO_KEY = np.iinfo(np.int64).max

_PAGES_PER_BLOCK = 128
_PAIR_BYTES = 16


@dataclass(frozen=True)
class SpillWorkspace:
    """A task's spill directory, memory limit in bytes per array or queue, and processing block size.

    Spill files are anonymous and are cleaned up even if the task fails. Spilling is disabled if ``folder`` is None.
    """

    folder: str | None = None
    allowance: int = 16 * 2**20
    block: int = 2**16

    def must_spill(self, n_bytes: int) -> bool:
        return self.folder is not None and n_bytes > self.allowance

    def new_file(self):
        return tempfile.TemporaryFile(dir=self.folder)

    def zeros(self, length: int, dtype: type) -> np.ndarray:
        if not self.must_spill(length * np.dtype(dtype).itemsize):
            return np.zeros(length, dtype)
        with self.new_file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))

    def joined(self, blocks: Iterable[np.ndarray], dtype: type) -> np.ndarray:
        """Concatenate the blocks into one array, backed by a memory-mapped file if they exceed the memory limit."""
        blocks, buffered, n_bytes = (
            (block.astype(dtype, copy=False) for block in blocks),
            [np.empty(0, dtype)],
            0,
        )
        for block in blocks:
            buffered.append(block)
            if self.must_spill(n_bytes := n_bytes + block.nbytes):
                with self.new_file() as file:
                    file.writelines(
                        chunk.tobytes() for chunk in chain(buffered, blocks)
                    )
                    file.flush()
                    return np.asarray(np.memmap(file, dtype, "r"))
        return np.concatenate(buffered)


class PriorityQueue:
    """A spillable priority queue of int64 key-value pairs, pushed and popped in bulk. Keys must be unique.

    Each pushed batch is sorted and split into pages, and only each page's first key needs to stay in memory.
    A pop merges the pages with the smallest first keys. Entries beyond the next page's first key are reinserted
    as a single denser run.
    """

    def __init__(self, workspace: SpillWorkspace):
        self._space = workspace
        self._page_length = max(workspace.block // _PAGES_PER_BLOCK, 2)
        self._pages: list[tuple[int, np.ndarray | tuple[int, int]]] = []
        self._held_bytes, self._file = 0, None
        self._free_slots, self._new_slots = [], count(
            0, _PAIR_BYTES * self._page_length
        )

    @property
    def next_key(self) -> int:
        return self._pages[0][0] if self._pages else NO_KEY

    def push(self, keys: np.ndarray, values: np.ndarray) -> None:
        order = keys.argsort(kind="stable")
        self._add_run(np.column_stack([keys[order], values[order]]))

    def _add_run(self, run: np.ndarray) -> None:
        for start in range(0, len(run), self._page_length):
            page = run[start : start + self._page_length]
            heapq.heappush(self._pages, (page.item(0), self._put_away(page)))

    def _put_away(self, page: np.ndarray) -> np.ndarray | tuple[int, int]:
        """Return an in-memory copy of the page, or spill it and return its size and offset. Freed slots are reused."""
        if not self._space.must_spill(self._held_bytes + page.nbytes):
            self._held_bytes += page.nbytes
            return page.copy()
        self._file = self._file or self._space.new_file()
        offset = self._free_slots.pop() if self._free_slots else next(self._new_slots)
        self._file.seek(offset)
        return self._file.write(page.tobytes()), offset

    def _take_page(self) -> np.ndarray:
        page = heapq.heappop(self._pages)[1]
        if isinstance(page, np.ndarray):
            self._held_bytes -= page.nbytes
            return page
        n_bytes, offset = page
        self._free_slots.append(self._file.seek(offset))
        return np.frombuffer(self._file.read(n_bytes), np.int64).reshape(-1, 2)

    def drain(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pop blocks of keys and values in ascending key order until empty. Pushing during iteration is allowed."""
        while self._pages:
            pages, n_popped = [], 0
            while self._pages and n_popped < self._space.block:
                pages.append(self._take_page())
                n_popped += len(pages[-1])
            merged = np.concatenate(pages)
            merged = merged.take(merged[:, 0].argsort(kind="stable"), axis=0)
            n_ready = merged[:, 0].searchsorted(self.next_key)
            self._add_run(merged[n_ready:])
            yield merged[:n_ready, 0], merged[:n_ready, 1]
        if self._file:
            self._file = self._file.close()
