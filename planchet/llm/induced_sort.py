"""Suffix array and longest common prefix (LCP) array construction for one shard by induced sorting (SA-IS).

Based on Nong, Zhang and Chan (2009) and Bingmann, Fischer and Osipov, "Inducing suffix and LCP arrays in external
memory" (2013). A suffix that is smaller than both its neighbours in the text is an LMS (leftmost S-type) suffix, called
a *valley* in method names. Once the LMS suffixes are sorted, one ascending and one descending pass induce the order of
all others: each visited suffix pushes its predecessor in the text onto a priority queue, which releases it when the pass
reaches its first symbol. The LMS suffixes are sorted by naming the LMS substrings and recursing on the reduced text.

Each queue entry holds a suffix and its LCP in bytes with the previous suffix, so LCP values propagate through every
recursion level. Queues spill to disk, large arrays are memory-mapped, and data is processed one block at a time.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from planchet.llm.batches import lengths_to_offsets, run_start_mask, expand_ranges
from planchet.llm.spill import BucketQueue, GrowingArray, Workspace

MAX_LCP = (1 << 15) - 1
_LCP_BITS = 15

# Source tags record where a suffix came from. Suffixes with the same first symbol are visited in this order.
_QUEUED, _SAME_BAND, _SEED = range(3)

_NUM_BANDS = 32
_MIN_BAND_SIZE = 4096

Block = tuple[np.ndarray, np.ndarray, np.ndarray]


def iter_suffixes_descending(
    padded: np.ndarray, max_lcp: int, workspace: Workspace
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all suffixes in descending order, as blocks of start offsets and LCPs with the previous suffix.

    LCP values are capped at ``max_lcp`` bytes. ``padded`` is the text followed by ``max_lcp`` arbitrary bytes.
    """
    text = padded[:-max_lcp]
    if len(text):
        counts = sum(
            np.bincount(text[block], minlength=256)
            for block in workspace.blocks(len(text))
        )
        quantiles = np.searchsorted(
            np.cumsum(counts),
            np.arange(0, len(text), min(workspace.block, _MIN_BAND_SIZE)),
            "right",
        )
        level = _RecursionLevel(
            sliding_window_view(padded, max_lcp),
            workspace,
            text,
            None,
            _band_edges(quantiles, 256),
        )
        yield from ((starts, lcp) for starts, lcp, _ in level.sort())


@dataclass(frozen=True)
class _RecursionLevel:
    """The text at one recursion level. ``origins`` maps each symbol to its byte offset in the original text.

    ``edges`` partitions the alphabet into bands, the queue's priorities. A band holds one symbol or several rare ones.
    """

    windows: np.ndarray
    space: Workspace
    symbols: np.ndarray
    origins: np.ndarray | None
    edges: np.ndarray

    @property
    def cap(self) -> int:
        return self.windows.shape[1]

    @property
    def index_type(self) -> type:
        return np.int32 if len(self.windows) < 1 << 31 else np.int64

    def origin(self, starts: np.ndarray) -> np.ndarray:
        return starts if self.origins is None else self.origins[starts]

    def compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the LCP of suffix pairs directly from the text, for adjacent suffixes whose LCP cannot be induced."""
        left = self.origin(left)
        right = self.origin(right)
        lcp = np.full(len(left), self.cap)
        rows = np.arange(len(left))
        for width in (16, self.cap):
            mismatches = (
                self.windows[left[rows], :width] != self.windows[right[rows], :width]
            )
            first_mismatch = mismatches.argmax(axis=1)
            has_mismatch = mismatches[np.arange(len(rows)), first_mismatch]
            lcp[rows[has_mismatch]] = first_mismatch[has_mismatch]
            rows = rows[~has_mismatch]
        return np.minimum(lcp, len(self.windows) - 1 - np.maximum(left, right))

    def sort(self) -> Iterator[Block]:
        return self._induce(*self._sorted_valleys())

    def _sorted_valleys(self) -> tuple[np.ndarray, np.ndarray]:
        lms = self._valleys()
        sorted_lms, num_names, reduced = self._name_stretches(lms)
        if num_names < len(lms):
            return self._reversed(
                (lms[indices], lcp) for indices, lcp, _ in reduced.sort()
            )
        lcp = self.space.zeros(len(lms), np.int16)
        for block in self.space.blocks(len(lms) - 1):
            lcp[1:][block] = self.compare(sorted_lms[block], sorted_lms[1:][block])
        return sorted_lms, lcp

    def _valleys(self) -> np.ndarray:
        """Return the LMS positions in text order. Each starts a run of one symbol with greater symbols on both sides."""
        lms = GrowingArray(self.space, self.index_type)
        run_starts = np.zeros(1, np.int64)
        is_descent = np.zeros(1, bool)
        for block in self.space.blocks(len(self.symbols) - 1):
            prev_symbols = self.symbols[block]
            next_symbols = self.symbols[1:][block]
            changes = np.flatnonzero(prev_symbols != next_symbols)
            run_starts = np.append(run_starts[-1], changes + block.start + 1)
            is_descent = np.append(
                is_descent[-1], (next_symbols < prev_symbols)[changes]
            )
            lms.extend(run_starts[:-1][is_descent[:-1] & ~is_descent[1:]])
        return lms.values

    def _name_stretches(
        self, lms: np.ndarray
    ) -> tuple[np.ndarray, int, _RecursionLevel]:
        """Return the LMS positions sorted by substring, the distinct substring count, and the reduced text of ranks."""
        symbols = self.symbols
        workspace = self.space
        num_lms = len(lms)
        sorted_lms, _ = self._reversed(
            (
                starts[
                    (tags != _SEED)
                    & (starts > 0)
                    & (symbols[starts - 1] > symbols[starts])
                ],
                None,
            )
            for starts, _, tags in self._induce(lms, None)
        )
        lms_index = workspace.zeros(len(symbols) // 2 + 1, self.index_type)
        origins = workspace.zeros(num_lms + 1, self.index_type)
        for block in workspace.blocks(num_lms):
            lms_index[lms[block] // 2] = np.arange(block.start, block.stop)
            origins[block] = self.origin(lms[block])
        origins[num_lms] = len(self.windows) - 1

        names = workspace.zeros(num_lms, self.index_type)
        num_names = min(num_lms, 1)
        quantiles = [np.zeros(1, np.int64)]
        band_size = min(workspace.block, max(_MIN_BAND_SIZE, num_lms // _NUM_BANDS))
        for block in workspace.blocks(num_lms - 1):
            starts = sorted_lms[block.start : block.stop + 1].astype(np.int64)
            indices = lms_index[starts // 2]
            # The last LMS substring runs to the end of the text and is unique; only it gets a length below 2.
            lengths = lms[(indices + 1) % num_lms] - starts + 1
            rows = np.flatnonzero(lengths[:-1] == lengths[1:])
            positions = expand_ranges(starts[rows], lengths[rows])
            mismatches = (
                symbols[positions]
                != symbols[
                    positions
                    + np.repeat(starts[rows + 1] - starts[rows], lengths[rows])
                ]
            )
            is_new = np.ones(len(starts) - 1, bool)
            is_new[rows] = np.logical_or.reduceat(
                mismatches, lengths_to_offsets(lengths[rows])[:-1]
            )
            ranks = num_names - 1 + np.cumsum(is_new)
            names[indices[1:]], num_names = ranks, ranks[-1] + 1
            quantiles.append(ranks[-block.start % band_size :: band_size].copy())
        edges = _band_edges(np.concatenate(quantiles), num_names)
        return (
            sorted_lms,
            num_names,
            _RecursionLevel(self.windows, workspace, names, origins, edges),
        )

    def _induce(self, lms: np.ndarray, lcp: np.ndarray | None) -> Iterator[Block]:
        """Run both induction passes. Without ``lcp``, ``lms`` may be unordered and only LMS substrings end up sorted."""
        ascending = _InductionPass(self, 1, lcp is not None).run(lms, lcp)
        seeds, seed_lcp = self._reversed(
            (starts[tags != _SEED], block_lcp[tags != _SEED])
            for starts, block_lcp, tags in ascending
        )
        return _InductionPass(self, -1, lcp is not None).run(seeds, seed_lcp)

    def _reversed(
        self, blocks: Iterator[tuple[np.ndarray, np.ndarray | None]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Collect and reverse the suffixes, shifting the LCP values so each still refers to the previous suffix."""
        starts = GrowingArray(self.space, self.index_type)
        lcp = GrowingArray(self.space, np.int16)
        for block_starts, block_lcp in blocks:
            starts.extend(block_starts)
            lcp.extend(() if block_lcp is None else block_lcp)
        lcp.extend([0])
        return starts.values[::-1], lcp.values[:0:-1]


class _InductionPass:
    """One induction pass over the alphabet, ascending if ``direction`` is 1 and descending if it is -1."""

    def __init__(self, level: _RecursionLevel, direction: int, with_lcp: bool):
        self._level = level
        self._direction = direction
        self._with_common = with_lcp
        self._queue = BucketQueue(level.space, len(level.edges) - 1)
        # Logical clock: suffixes are numbered from 1 in visit order.
        self._time = 1
        self._last = (len(level.symbols), -1)
        self._time_of_push = level.space.zeros(
            level.edges[-1] if with_lcp else 0, level.index_type
        )
        self._time_of_value = np.zeros(level.cap + 1, np.int64)

    def run(self, seeds: np.ndarray, lcp: np.ndarray | None) -> Iterator[Block]:
        """Yield the seeds and all suffixes they induce, in order, as blocks of start offsets, LCPs and source tags."""
        level = self._level
        block_size = self._level.space.block
        seed_offset = 0
        bands = list(enumerate(zip(level.edges.tolist(), level.edges[1:].tolist())))[
            :: self._direction
        ]
        if lcp is None:
            seeds, lcp = self._by_symbol(seeds), np.broadcast_to(
                np.int16(0), len(seeds)
            )
        if self._direction > 0:
            self._push(level.symbols[-1:], np.array([len(level.symbols) - 1]), 0)

        with closing(self._queue):
            for band, (low, high) in bands:
                end = bisect_left(
                    seeds,
                    True,
                    seed_offset,
                    key=lambda seed: not low <= int(level.symbols[seed]) < high,
                )
                band_seeds, band_lcp, seed_offset = (
                    seeds[seed_offset:end],
                    lcp[seed_offset:end],
                    end,
                )
                if high - low > 1:
                    starts, block_lcp, tags = self._settle(
                        *self._pop(band), band_seeds, band_lcp, low, high
                    )
                    if len(starts):
                        yield self._visit(
                            starts,
                            block_lcp,
                            tags,
                            high if self._direction > 0 else low - 1,
                        )
                    continue
                while len((queued := self._pop(band, block_size))[0]):
                    yield self._visit(
                        *queued, np.full(len(queued[0]), _QUEUED, np.int8), low
                    )
                for rows in level.space.blocks(len(band_seeds)):
                    starts, block_lcp = (
                        band_seeds[rows].astype(np.int64),
                        band_lcp[rows].copy(),
                    )
                    yield self._visit(
                        starts,
                        block_lcp,
                        np.full(len(starts), _SEED, np.int8),
                        low + self._direction,
                    )

    def _by_symbol(self, seeds: np.ndarray) -> np.ndarray:
        """Bucket-sort suffixes by their first symbol using the queue."""
        level = self._level
        sorted_seeds = GrowingArray(self._level.space, self._level.index_type)
        for block in level.space.blocks(len(seeds)):
            starts = seeds[block][_stable_argsort(level.symbols[seeds[block]])].astype(
                np.int64
            )
            self._push(level.symbols[starts], starts, 0)
        for band, width in enumerate(np.diff(level.edges)):
            while len(
                starts := self._pop(band, level.space.block if width == 1 else np.inf)[
                    0
                ]
            ):
                sorted_seeds.extend(
                    starts
                    if width == 1
                    else starts[_stable_argsort(level.symbols[starts])]
                )
        return sorted_seeds.values

    def _settle(
        self,
        queued: np.ndarray,
        lcp: np.ndarray,
        seeds: np.ndarray,
        seed_lcp: np.ndarray,
        low: int,
        high: int,
    ) -> Block:
        """Sort all suffixes of a multi-symbol band, including those induced from within the band."""
        symbols = self._level.symbols
        starts = [np.concatenate([queued, seeds])]
        total, parents = 0, [np.arange(len(starts[0]))]
        min_delta = parents[0] >= len(queued)
        while len(frontier := starts[-1]):
            prev_symbols = symbols[frontier - 1].astype(np.int64)
            can_induce = (
                self._direction * (prev_symbols - symbols[frontier]) >= min_delta
            )
            rows = np.flatnonzero(
                can_induce
                & (frontier > 0)
                & (prev_symbols >= low)
                & (prev_symbols < high)
            )
            starts.append(frontier[rows] - 1)
            parents.append(total + rows)
            total, min_delta = total + len(frontier), 0

        induced = np.arange(len(starts[0]), total)
        starts = np.concatenate(starts)
        parents = np.concatenate(parents)
        tags = np.repeat(
            np.array([_QUEUED, _SEED, _SAME_BAND], np.int8),
            [len(queued), len(seeds), len(induced)],
        )
        keys = (
            3
            * abs(
                symbols[starts].astype(np.int64)
                - (low if self._direction > 0 else high)
            )
            + tags
        )
        order = _stable_argsort(keys)
        ranks = np.empty(total, np.int64)
        ranks[order] = np.arange(total)

        # Induced suffixes with the same first symbol follow their parents' order. Resolve ties by prefix doubling.
        slots = np.sort(ranks[induced])
        is_distinct = np.zeros(len(induced), bool)
        ranks[induced] = np.searchsorted(keys[order], keys[induced])
        while not is_distinct.all():
            rank_pairs = ranks[induced] * total + ranks[parents[induced]]
            pair_order = np.argsort(rank_pairs)
            is_distinct = run_start_mask(rank_pairs[pair_order])
            order[slots] = induced[pair_order]
            ranks[induced[pair_order]] = np.maximum.accumulate(slots * is_distinct)
            parents[induced] = parents[parents[induced]]
        lcp = np.concatenate([lcp, seed_lcp, np.zeros(len(induced), np.int16)])
        return starts[order], lcp[order], tags[order]

    def _visit(
        self, starts: np.ndarray, lcp: np.ndarray, tags: np.ndarray, bound: int
    ) -> Block:
        """Visit suffixes in order, enqueuing each one's predecessor in the text if its symbol is at or past ``bound``."""
        prev_symbols = self._level.symbols[starts - 1]
        rows = np.flatnonzero(
            (starts > 0)
            & (prev_symbols >= bound if self._direction > 0 else prev_symbols <= bound)
        )
        rows = rows[_stable_argsort(prev_symbols[rows])]
        induced_lcp = 0
        if self._with_common:
            self._mend_seams(starts, lcp, tags)
            if len(rows):
                induced_lcp = self._carry(starts[rows], lcp, rows, prev_symbols[rows])
            self._time_of_value[lcp] = np.arange(self._time, self._time + len(starts))
            self._time += len(starts)
        self._push(prev_symbols[rows], starts[rows] - 1, induced_lcp)
        return starts, lcp, tags

    def _mend_seams(
        self, starts: np.ndarray, lcp: np.ndarray, tags: np.ndarray
    ) -> None:
        """Recompute LCPs at group boundaries; an induced LCP is valid only after a suffix with the same symbol and tag."""
        group_keys = 3 * self._level.symbols[starts].astype(np.int64) + tags
        rows = np.flatnonzero(
            (group_keys != np.append(self._last[1], group_keys[:-1]))
            | (tags == _SAME_BAND)
        )
        lcp[rows] = self._level.compare(
            np.where(rows > 0, starts[rows - 1], self._last[0]), starts[rows]
        )
        self._last = (starts[-1], group_keys[-1])

    def _carry(
        self,
        parents: np.ndarray,
        lcp: np.ndarray,
        rows: np.ndarray,
        symbols: np.ndarray,
    ) -> np.ndarray:
        """Induce LCPs of consecutive suffixes queued under a symbol: its length plus the minimum LCP between parents."""
        is_run_start = run_start_mask(symbols)
        run_starts = np.flatnonzero(is_run_start)
        min_lcp = _range_minima(
            lcp, np.where(is_run_start, 0, np.roll(rows, 1) + 1), rows
        )
        min_since_push = np.maximum.accumulate(self._time_of_value).searchsorted(
            self._time_of_push[symbols[run_starts]], "right"
        )
        min_lcp[run_starts] = np.minimum(min_lcp[run_starts], min_since_push)
        self._time_of_push[symbols[run_starts - 1]] = self._time + rows[run_starts - 1]
        return np.minimum(
            self._level.origin(parents) - self._level.origin(parents - 1) + min_lcp,
            self._level.cap,
        )

    def _push(
        self, symbols: np.ndarray, starts: np.ndarray, lcp: np.ndarray | int
    ) -> None:
        entries = starts << _LCP_BITS | lcp
        band_offsets = np.searchsorted(symbols, self._level.edges)
        for band in np.flatnonzero(np.diff(band_offsets)).tolist():
            self._queue.push(band, entries[band_offsets[band] : band_offsets[band + 1]])

    def _pop(
        self, band: int, target_size: float = np.inf
    ) -> tuple[np.ndarray, np.ndarray]:
        entries = self._queue.pop(band, target_size)
        return entries >> _LCP_BITS, (entries & MAX_LCP).astype(np.int16)


def _band_edges(quantiles: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Compute band boundaries from evenly spaced symbol quantiles. A symbol that repeats there gets its own band."""
    return np.unique(
        np.concatenate(
            [
                [0, alphabet_size],
                quantiles,
                quantiles[1:][quantiles[1:] == quantiles[:-1]] + 1,
            ]
        )
    )


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    if keys.itemsize == 1:
        return np.argsort(keys, kind="stable")
    bits = len(keys).bit_length()
    return (
        np.sort(keys.astype(np.int64) << bits | np.arange(len(keys))) & (1 << bits) - 1
    )


def _range_minima(
    values: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``values[low : high + 1]`` for each range, using a sparse table."""
    powers = np.frexp(highs - lows + 1)[1].astype(np.int64) - 1
    table = np.empty((powers.max() + 1, len(values)), values.dtype)
    table[0] = values
    for power in range(len(table) - 1):
        np.minimum(
            table[power, : -(1 << power)],
            table[power, 1 << power :],
            out=table[power + 1, : -(1 << power)],
        )
    row_offsets = powers * len(values)
    return np.minimum(
        table.take(row_offsets + lows),
        table.take(row_offsets + highs + 1 - (1 << powers)),
    )
