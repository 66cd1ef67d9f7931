"""External-memory suffix sorting with longest common prefix (LCP) lengths (Bingmann, Fischer and Osipov, 2013).

An *LMS* (leftmost S-type) suffix is smaller than both its neighbours in the text. Once the LMS suffixes are
sorted, an ascending scan induces the order of the L-type suffixes, and a descending scan that of the S-type
suffixes (Nong, Zhang and Chan, 2009). The same two scans assign names (ranks) to the LMS substrings. The
reduced text of those names, at most half as long, is sorted recursively to order the LMS suffixes.

Each scan uses a disk-backed priority queue of suffix tuples. The key is a bucket (the first symbol, and whether
the suffix is a seed or was induced) and the time step at which the next suffix of the text was scanned. The
value is the position and the LCP with an adjacent suffix in sorted order. The LCP of two suffixes induced into
the same bucket is the length of its symbol plus the minimum LCP scanned between their time steps
(Fischer, 2011). LCPs are measured in bytes at every recursion level and capped at a limit.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from tonnecast.llm.batches import run_starts
from tonnecast.llm.spilling import PriorityQueue, SpillWorkspace

MAX_TEXT_LENGTH = 2**31 - 2

_LOW_32_BITS_MASK = 2**32 - 1
_OPEN = -1
_COMPARISON_OFFSETS = np.arange(12)

# Suffix positions in scan order, and the LCP of each suffix with the previously scanned one.
SuffixBlock = tuple[np.ndarray, np.ndarray]


class _LmsSubstringEquality:
    """LCP metric for naming LMS substrings: 1 if two suffixes match through their next LMS position, otherwise 0."""

    limit = 1

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return np.zeros_like(starts)

    def compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.zeros_like(left)


@dataclass(frozen=True)
class _ByteLcp:
    """LCP metric in bytes of ``text``. ``places`` maps a level's positions to byte offsets; None is the identity."""

    text: np.ndarray
    limit: int
    places: np.ndarray | None = None

    def located(self, positions: np.ndarray) -> np.ndarray:
        return (
            positions
            if self.places is None
            else self.places[positions].astype(np.int64)
        )

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self.located(ends) - self.located(starts)

    def compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute LCPs by comparing the text directly, as required for the first suffix of a bucket."""
        left, right = self.located(left), self.located(right)
        max_lcps = np.minimum(len(self.text) - np.maximum(left, right), self.limit)
        lcps, pending = np.zeros_like(left), np.arange(len(left))
        while len(pending):
            windows = (
                (starts[pending] + lcps[pending])[:, None] + _COMPARISON_OFFSETS
                for starts in (left, right)
            )
            mismatches = np.not_equal(
                *(self.text.take(offsets, mode="clip") for offsets in windows)
            )
            has_mismatch = mismatches.any(axis=1)
            lcps[pending] += np.where(
                has_mismatch, mismatches.argmax(axis=1), len(_COMPARISON_OFFSETS)
            )
            pending = pending[~has_mismatch & (lcps[pending] < max_lcps[pending])]
        return np.minimum(lcps, max_lcps)


def _range_minima(
    values: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``values`` over each inclusive range, using a sparse table."""
    minima = np.minimum(values.take(first), values.take(last))
    long_ranges = np.flatnonzero(last - first > 1)
    first = first[long_ranges]
    last = last[long_ranges]
    level = np.frexp((last - first).astype(np.float32))[1].astype(np.int64) - 1
    table = np.empty((level.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for row in range(len(table) - 1):
        np.minimum(
            table[row, : -(2**row)],
            table[row, 2**row :],
            out=table[row + 1, : -(2**row)],
        )
    row_offsets = level * len(values)
    minima[long_ranges] = np.minimum(
        table.take(row_offsets + first),
        table.take(row_offsets + last + 1 - (1 << level)),
    )
    return minima


def _chain_order(
    keys: np.ndarray, successors: np.ndarray, n_roots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort nodes by prefix doubling on the keys along their successor chains, which end at uniquely keyed roots.

    Roots come first in ``keys`` and are excluded from the returned order. The second result holds, for each node
    and the previous one in that order, the pair of nodes at which their chains diverge.
    """
    levels = []
    while (ranks := np.unique(keys, return_inverse=True)[1]).max(initial=0) + 1 < len(
        keys
    ):
        levels.append((ranks, successors))
        keys = ranks * len(keys) + ranks[successors]
        successors = successors[successors]
    order = ranks[n_roots:].argsort() + n_roots
    divergence = np.array([np.roll(order, 1), order])
    for ranks, successors in reversed(levels):
        tied = np.flatnonzero(np.equal(*ranks[divergence[:, 1:]])) + 1
        divergence[:, tied] = successors[divergence[:, tied]]
    return order, divergence


class _InductionScan:
    """One induced-sorting pass over a recursion level's ``symbols``, all of which are less than ``n_symbols``."""

    def __init__(
        self,
        symbols: np.ndarray,
        n_symbols: int,
        lcp_metric: _LmsSubstringEquality | _ByteLcp,
        workspace: SpillWorkspace,
        ascending: bool,
    ):
        self._symbols = symbols
        self._n_symbols = n_symbols
        self._prefixes = lcp_metric
        self._ascending = ascending
        self._queue = PriorityQueue(workspace)
        self._n_seeds = 0
        self._last_induced = workspace.zeros(n_symbols, np.uint32)
        # The empty suffix counts as scanned at time 0. Only the minimum LCP since each past time step must be kept.
        self._time, self._previous = 1, (-1, 0, 0)
        self._low_times = np.empty(0, np.int64)
        self._lows = np.empty(0, np.min_scalar_type(lcp_metric.limit))
        if ascending:
            last = np.array([len(symbols) - 1])
            self._queue.push(self._buckets(last) << 32, last << 32)

    def _buckets(self, positions: np.ndarray) -> np.ndarray:
        """Return the even-numbered buckets these suffixes are induced into. Seeds use the following odd bucket."""
        symbols = self._symbols.take(positions).astype(np.int64)
        return 2 * (symbols if self._ascending else self._n_symbols - 1 - symbols)

    def seed(self, positions: np.ndarray, lcps: np.ndarray) -> None:
        """Enqueue the next block of suffixes from a scan in the opposite direction as seeds."""
        times = _LOW_32_BITS_MASK - self._n_seeds - np.arange(len(positions))
        self._n_seeds += len(positions)
        self._queue.push(
            ((self._buckets(positions) + 1) << 32 | times)[::-1],
            (positions << 32 | lcps)[::-1],
        )

    def _induced_within(
        self, keys: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, in scan order, the suffixes induced by a popped block that precede everything still queued.

        Also return the pair of suffixes at which each one diverges from the previous one, as indices into the
        block followed by the induced suffixes.
        """
        next_bucket = self._queue.next_key >> 32
        buckets = keys >> 32
        generations = []
        while len(positions):
            child_buckets = self._buckets(positions - 1)
            parents = np.flatnonzero(
                (child_buckets >= buckets)
                & (child_buckets < next_bucket)
                & (positions > 0)
            )
            buckets = child_buckets[parents]
            positions = positions[parents] - 1
            generations.append((buckets, positions, parents))
        buckets, positions, (roots, *parents) = zip(*generations)
        offsets = np.cumsum([len(roots), *map(len, positions)])
        successors = [np.arange(len(roots))] * 2 + [
            offset + indices for offset, indices in zip(offsets, parents)
        ]
        node_keys = np.concatenate(
            [keys[roots], np.concatenate(buckets) << 32 | _LOW_32_BITS_MASK]
        )
        order, divergence = _chain_order(
            node_keys, np.concatenate(successors), len(roots)
        )
        node_indices = np.append(roots, order)
        node_indices[order] = len(keys) + np.arange(len(order))
        return np.concatenate(positions)[order - len(roots)], node_indices[divergence]

    def _induce(
        self,
        buckets: np.ndarray,
        positions: np.ndarray,
        lcps: np.ndarray,
        in_block_indices: np.ndarray,
        divergence: np.ndarray,
    ) -> np.ndarray:
        """Enqueue the suffixes a block induces, and return its LCPs with ``_OPEN`` at ``in_block_indices`` resolved."""
        child_buckets = self._buckets(positions - 1)
        parents = np.flatnonzero((child_buckets >= buckets) & (positions > 0))
        keys = np.sort(child_buckets[parents] << 32 | parents + self._time)
        symbols = keys >> 33
        times = keys & _LOW_32_BITS_MASK
        children = positions[times - self._time] - 1

        # A child's LCP with the previous child is its base LCP plus the minimum of lcp_history over [first, last].
        lcp_history = np.concatenate(
            [self._lows, lcps], dtype=self._lows.dtype, casting="unsafe"
        )
        time_offset = len(self._lows) - self._time
        last = times + time_offset
        base_lcps = self._prefixes.between(children, children + 1)
        first = np.roll(last, 1) + 1
        bucket_starts = run_starts(symbols)
        first[bucket_starts] = self._low_times.searchsorted(
            self._last_induced[symbols[bucket_starts]], "right"
        )
        self._last_induced[symbols[bucket_starts - 1]] = times[bucket_starts - 1]
        chained = np.flatnonzero(divergence[1] != in_block_indices)
        first[chained], last[chained] = (
            divergence[:, chained] + len(self._lows) + [[1], [0]]
        )
        base_lcps[chained] = self._prefixes.between(
            children[chained], positions[divergence[1, chained]]
        )

        def compute_lcps(indices: np.ndarray | slice) -> np.ndarray:
            return np.minimum(
                base_lcps[indices]
                + _range_minima(lcp_history, first[indices], last[indices]),
                self._prefixes.limit,
            )

        # In-block LCPs depend on each other, so start them at the limit and iterate down to a fixed point.
        unresolved = np.flatnonzero(lcps[in_block_indices] == _OPEN)
        slots = in_block_indices[unresolved] + len(self._lows)
        lcp_history[slots] = self._prefixes.limit
        while ((updated_lcps := compute_lcps(unresolved)) < lcp_history[slots]).any():
            lcp_history[slots] = updated_lcps
        deferred = slice(len(in_block_indices), None)
        self._queue.push(
            keys[deferred], children[deferred] << 32 | compute_lcps(deferred)
        )

        minima = np.minimum.accumulate(lcp_history[::-1])[::-1]
        min_indices = np.append(
            np.flatnonzero(minima[:-1] < minima[1:]), len(minima) - 1
        )
        is_old = min_indices < len(self._lows)
        self._low_times, self._lows = (
            np.append(
                self._low_times[min_indices[is_old]], min_indices[~is_old] - time_offset
            ),
            minima[min_indices],
        )
        return lcp_history[-len(positions) :]

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield all scanned suffixes as blocks of ``(positions, lcps, is_induced)``."""
        for keys, values in self._queue.drain():
            buckets = keys >> 32
            positions = values >> 32
            stored_lcps = values & _LOW_32_BITS_MASK
            # A seed stores the LCP with its predecessor in the opposite scan, which is its successor in this one.
            lcps = np.where(
                buckets & 1, np.append(self._previous[2], stored_lcps[:-1]), stored_lcps
            )
            induced, divergence = self._induced_within(keys, positions)
            in_block_indices = induced
            if len(induced):
                parts = (
                    (buckets, self._buckets(induced)),
                    (positions, induced),
                    (lcps, np.full_like(induced, _OPEN)),
                )
                merge_order, slots = np.concatenate(parts[0]).argsort(
                    kind="stable"
                ), np.empty(len(keys) + len(induced), int)
                buckets, positions, lcps = (
                    np.concatenate(part).take(merge_order) for part in parts
                )
                slots[merge_order] = np.arange(len(merge_order))
                in_block_indices = slots[len(keys) :]
                divergence = slots[divergence]

            bucket_starts = np.flatnonzero(
                np.diff(buckets, prepend=self._previous[0]) != 0
            )
            prev_positions = np.where(
                bucket_starts > 0, positions[bucket_starts - 1], self._previous[1]
            )
            lcps[bucket_starts] = self._prefixes.compare(
                prev_positions, positions[bucket_starts]
            ) * (bucket_starts + self._time > 1)
            lcps = self._induce(buckets, positions, lcps, in_block_indices, divergence)
            self._time, self._previous = self._time + len(positions), (
                buckets[-1],
                positions[-1],
                stored_lcps[-1],
            )
            yield positions, lcps, (buckets & 1) == 0


def _induce_all(
    symbols: np.ndarray,
    n_symbols: int,
    lms_blocks: Iterable[SuffixBlock],
    lcp_metric: _LmsSubstringEquality | _ByteLcp,
    workspace: SpillWorkspace,
) -> _InductionScan:
    """Return a descending scan of all suffixes, induced from the LMS suffixes in descending order."""
    ascending_scan, descending_scan = (
        _InductionScan(symbols, n_symbols, lcp_metric, workspace, ascending)
        for ascending in (True, False)
    )
    for positions, lcps in lms_blocks:
        ascending_scan.seed(positions, lcps)
    for positions, lcps, is_induced in ascending_scan:
        descending_scan.seed(positions[is_induced], lcps[is_induced])
    return descending_scan


def _in_blocks(values: np.ndarray, workspace: SpillWorkspace) -> Iterator[np.ndarray]:
    return (
        values[start : start + workspace.block].astype(np.int64)
        for start in range(0, len(values), workspace.block)
    )


def _find_lms_positions(symbols: np.ndarray, block_size: int) -> Iterator[np.ndarray]:
    """Yield blocks of LMS positions, where the symbol value decreases and its next change is an increase."""
    changes = np.empty(0, np.int64)
    for start in range(1, len(symbols), block_size):
        block = symbols[start - 1 : start + block_size]
        changes = np.append(
            changes[-1:], start + np.flatnonzero(block[1:] != block[:-1])
        )
        is_decrease = symbols[changes] < symbols[changes - 1]
        yield changes[:-1][is_decrease[:-1] & ~is_decrease[1:]]


def _name_lms_substrings(
    symbols: np.ndarray,
    n_symbols: int,
    lms_positions: np.ndarray,
    workspace: SpillWorkspace,
) -> tuple[np.ndarray, int]:
    """Return the dense rank of each LMS substring, in text order, and the number of distinct substrings."""
    unsorted_blocks = (
        (positions, np.ones_like(positions))
        for positions in _in_blocks(lms_positions, workspace)
    )
    names_by_position, n_names, carried_changes = PriorityQueue(workspace), 0, 0
    for positions, is_equal, is_induced in _induce_all(
        symbols, n_symbols, unsorted_blocks, _LmsSubstringEquality(), workspace
    ):
        s_type_indices = np.flatnonzero(is_induced & (positions > 0))
        lms_indices = s_type_indices[
            symbols[positions[s_type_indices] - 1] > symbols[positions[s_type_indices]]
        ]
        changes = carried_changes + np.cumsum(is_equal == 0)
        is_new = np.diff(changes[lms_indices], prepend=0) > 0
        names_by_position.push(positions[lms_indices], n_names + np.cumsum(is_new))
        n_names, carried_changes = n_names + int(is_new.sum()), changes[-1] - changes[
            lms_indices
        ].max(initial=0)
    return (
        workspace.joined(
            (
                n_names - descending_ranks
                for _, descending_ranks in names_by_position.drain()
            ),
            np.uint32,
        ),
        n_names,
    )


def _sort_level(
    symbols: np.ndarray, n_symbols: int, lcp_metric: _ByteLcp, workspace: SpillWorkspace
) -> _InductionScan:
    lms_positions = workspace.joined(
        _find_lms_positions(symbols, workspace.block), np.uint32
    )
    sorted_lms_blocks = ()
    if len(lms_positions):
        byte_offsets = workspace.joined(
            map(lcp_metric.located, _in_blocks(lms_positions, workspace)), np.uint32
        )
        reduced_metric = _ByteLcp(lcp_metric.text, lcp_metric.limit, byte_offsets)
        reduced_scan = _sort_level(
            *_name_lms_substrings(symbols, n_symbols, lms_positions, workspace),
            reduced_metric,
            workspace,
        )
        sorted_lms_blocks = (
            (lms_positions[indices].astype(np.int64), lcps)
            for indices, lcps, _ in reduced_scan
        )
    return _induce_all(symbols, n_symbols, sorted_lms_blocks, lcp_metric, workspace)


def iter_sorted_suffixes(
    text: np.ndarray, max_lcp: int, workspace: SpillWorkspace = SpillWorkspace()
) -> Iterator[SuffixBlock]:
    """Yield blocks of a byte array's suffixes in descending order, with LCPs capped at ``max_lcp``.

    Neither the suffix array nor the text has to fit in memory; see :class:`SpillWorkspace`.
    """
    if len(text) > MAX_TEXT_LENGTH:
        raise ValueError(
            f"a text of {len(text)} bytes is too long to sort; the most is {MAX_TEXT_LENGTH}"
        )
    if len(text):
        for positions, lcps, _ in _sort_level(
            text, 256, _ByteLcp(text, max_lcp), workspace
        ):
            yield positions, lcps
