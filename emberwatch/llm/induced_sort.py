"""External-memory induced suffix sorting with LCP values (based on Bingmann et al., 2013).

A suffix is *S-type* if it is smaller than the next suffix and *L-type* otherwise. An S-type suffix
that follows an L-type suffix is *LMS* (leftmost S-type). An ascending scan induces the order of
all L-type suffixes from the sorted LMS suffixes, then a descending scan induces the rest. The LMS
suffixes are sorted by naming the LMS substrings and recursively sorting the reduced string.

Each scan reads (priority, position, longest common prefix length) entries from a disk-backed queue
and pushes entries for the suffixes one position earlier. The text and suffix types are
memory-mapped, and only one block of entries is held in memory at a time.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from emberwatch.llm.disk_queue import DiskQueue, create_memmap_array
from emberwatch.llm.rolling import is_run_start

PADDING = 64

_MIN_BLOCK = 2**15
# Most suffixes differ within this many symbols. The rest are compared in ``PADDING``-sized chunks.
_SINGLE_SYMBOLS = 4

# Suffix positions in sorted order, and the LCP of each suffix with the previous one.
Block = tuple[np.ndarray, np.ndarray]


def sorted_suffixes(
    symbols: np.ndarray, max_lcp: int, block_size: int = 0
) -> Iterator[Block]:
    """Return blocks of all suffixes in descending order, with LCP values capped at ``max_lcp``.

    ``symbols`` must be positive except for a 0 sentinel followed by ``PADDING`` more zeros.
    ``block_size`` is the number of entries held in memory; the default scales with sqrt(length).
    """
    block_size = block_size or max(_MIN_BLOCK, 16 * math.isqrt(len(symbols)))
    return _RecursionLevel(symbols, block_size).sorted_suffixes(max_lcp)


class _RecursionLevel:
    """Suffix sorting state for the text at one recursion level."""

    def __init__(self, symbols: np.ndarray, block_size: int) -> None:
        self._symbols, self._block = symbols, block_size
        self._windows = sliding_window_view(symbols, PADDING)
        self._size = len(symbols) - PADDING
        # A priority packs a symbol, a bit that sorts seeds after induced suffixes, and a rank.
        self._seed_bit = 1 << self._size.bit_length()
        self._rising = self._types()

    def sorted_suffixes(self, max_lcp: int) -> Iterator[Block]:
        lms, lms_index = self._valleys()
        seeds = self._seeded(
            self._sorted_valleys(lms, lms_index, max_lcp), descending=False
        )
        return self._induce(seeds, max_lcp)

    def _types(self) -> np.ndarray:
        is_s_type = create_memmap_array(self._size, bool)
        is_s_type[-1] = True
        for end in range(self._size - 1, 0, -self._block):
            start = max(end - self._block, 0)
            current = self._symbols[start:end]
            following = self._symbols[start + 1 : end + 1]
            # Suffixes in a run of equal symbols take the type of the run's last suffix.
            run_ends = np.where(
                current != following, np.arange(len(current)), len(current)
            )
            run_ends = np.minimum.accumulate(run_ends[::-1])[::-1]
            is_s_type[start:end] = np.append(current < following, is_s_type[end])[
                run_ends
            ]
        return is_s_type

    def _is_valley(self, positions: np.ndarray) -> np.ndarray:
        is_sentinel = positions == self._size - 1
        return (
            self._rising.take(positions) & ~self._rising.take(positions - 1)
        ) | is_sentinel

    def _valleys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the LMS positions and a lookup from ``position // 2`` to LMS index."""
        lms, lms_index = (
            create_memmap_array(self._size // 2 + 1, np.int64) for _ in range(2)
        )
        count = 0
        for start in range(0, self._size, self._block):
            positions = np.arange(start, min(start + self._block, self._size))
            block_lms = positions[self._is_valley(positions)]
            lms[count : count + len(block_lms)] = block_lms
            lms_index[block_lms >> 1] = np.arange(count, count + len(block_lms))
            count += len(block_lms)
        return lms[:count], lms_index

    def _sorted_valleys(
        self, lms: np.ndarray, lms_index: np.ndarray, max_lcp: int
    ) -> Iterator[Block]:
        """Yield LMS suffixes in descending order, with LCPs derived from the reduced string."""
        names, substring_order, num_names = self._named_stretches(lms, lms_index)
        if num_names == len(lms):
            chunks = np.array_split(substring_order, math.ceil(len(lms) / self._block))
            blocks = ((chunk, np.zeros(len(chunk), np.int32)) for chunk in chunks)
        else:
            # Each name represents at least two symbols, so the LCP cap can be halved.
            blocks = _RecursionLevel(names, self._block).sorted_suffixes(
                (max_lcp + 1) // 2
            )
        for indices, name_lcps in blocks:
            positions = lms[indices]
            lcps = np.zeros(len(indices), np.int32)
            left = lms[indices[:-1] + name_lcps[1:]]
            right = lms[indices[1:] + name_lcps[1:]]
            known_lcps = np.minimum(right - positions[1:], max_lcp)
            lcps[1:] = known_lcps + self._common_prefixes(
                left, right, max_lcp - known_lcps
            )
            yield positions, lcps

    def _named_stretches(
        self, lms: np.ndarray, lms_index: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the reduced string, LMS indices by descending name, and distinct name count."""
        seeds = self._queue()
        for start in range(0, len(lms), self._block):
            chunk = lms[start : start + self._block]
            priorities = np.sort(self._bucket(chunk, False) + self._seed_bit + chunk)
            seeds.push(priorities, priorities & (self._seed_bit - 1), 0)
        names = create_memmap_array(len(lms) + PADDING, np.min_scalar_type(len(lms)))
        substring_order = create_memmap_array(len(lms), np.int64)
        offset, num_names, prev = 0, 0, len(lms) - 1
        for positions, _ in self._induce(seeds, 0):
            idx = np.append(
                prev, lms_index[positions.compress(self._is_valley(positions)) >> 1]
            )
            starts = lms[idx]
            lengths = lms.take(idx + 1, mode="clip") - starts + 1
            limits = np.where(
                (lengths[1:] == lengths[:-1]) & (idx[1:] != idx[:-1]), lengths[1:], 0
            )
            is_new = (
                self._common_prefixes(starts[:-1], starts[1:], limits) < lengths[1:]
            )
            names[idx[1:]] = num_names + np.cumsum(is_new)
            substring_order[offset : offset + len(is_new)] = idx[1:]
            offset = offset + len(is_new)
            num_names = num_names + int(is_new.sum())
            prev = idx[-1]
        for chunk in np.array_split(
            names[: len(lms)], math.ceil(len(lms) / self._block)
        ):
            chunk[:] = num_names - chunk
        return names, substring_order, num_names

    def _induce(self, lms_seeds: DiskQueue, max_lcp: int) -> Iterator[Block]:
        def select_l_type_or_sentinel(block: Block) -> Block:
            positions, lcps = block
            indices = np.flatnonzero(
                ~self._rising.take(positions) | (positions == self._size - 1)
            )
            return positions[indices], lcps[indices]

        l_type_blocks = map(
            select_l_type_or_sentinel, self._sweep(lms_seeds, False, max_lcp)
        )
        return self._sweep(self._seeded(l_type_blocks, descending=True), True, max_lcp)

    def _seeded(self, blocks: Iterable[Block], descending: bool) -> DiskQueue:
        """Build the seed queue for a scan from suffixes sorted in the opposite direction."""
        queue, rank = self._queue(), self._size
        for positions, lcps in blocks:
            rank -= len(positions)
            ranks = self._seed_bit + np.arange(rank, rank + len(positions))
            priorities = self._bucket(positions[::-1], descending) + ranks
            queue.push(priorities, positions[::-1], np.append(0, lcps[:0:-1]))
        return queue

    def _sweep(
        self, queue: DiskQueue, descending: bool, max_lcp: int
    ) -> Iterator[Block]:
        """Run one induction scan, yielding the seed and induced suffixes in sorted order."""
        offset, previous, limit = 0, None, self._block
        while queue:
            (priorities, heads, queued_lcps), cutoff = queue.peek(limit)
            positions, is_head, is_pending = self._settle(
                priorities, heads, cutoff, descending
            )
            num_consumed = np.count_nonzero(is_head)
            queue.discard_below(priorities[num_consumed - 1] + 1)

            lcps = np.zeros(len(positions), np.int32)
            if max_lcp:
                # An entry's LCP is 0 if its neighbour was unknown when it was pushed.
                lcps[is_head] = queued_lcps[:num_consumed]
                unknown = np.flatnonzero(lcps == 0)[previous is None :]
                predecessors = np.append(previous or 0, positions)[unknown]
                lcps[unknown] = self._common_prefixes(
                    predecessors, positions[unknown], max_lcp
                )

            inducers = np.flatnonzero(is_pending)
            induced = np.sort(
                self._bucket(positions[inducers] - 1, descending) + inducers
            )
            inducers = induced & (self._seed_bit - 1)
            induced_lcps = np.zeros(len(induced), np.int32)
            if max_lcp:
                # The LCP of adjacent suffixes in a bucket is that of their inducers plus one.
                rows = np.flatnonzero(~is_run_start(induced - inducers))
                inducer_lcps = _range_minima(
                    lcps, inducers[rows - 1] + 1, inducers[rows] + 1
                )
                induced_lcps[rows] = np.minimum(inducer_lcps + 1, max_lcp)
            queue.push(induced + offset, positions[inducers] - 1, induced_lcps)

            yield positions, lcps
            offset = offset + len(positions)
            previous = positions[-1]
            limit = min(
                self._block, 2 * (limit if num_consumed == len(heads) else num_consumed)
            )

    def _settle(
        self, priorities: np.ndarray, heads: np.ndarray, cutoff: int, descending: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge the queue's head suffixes with the chains they induce below the priority cutoff.

        Return the positions in suffix order, a mask of the heads, and a mask of those whose induced
        suffix must still be enqueued. The result is truncated where a chain hits the length limit.
        """
        max_steps = 8 * self._block // len(heads)
        induces = self._is_induced(heads - 1, descending)
        steps = self._chain_lengths(
            heads, np.flatnonzero(induces), cutoff, descending, max_steps
        )
        if not steps.any():
            return heads, np.ones(len(heads), bool), induces
        ends = np.cumsum(steps + 1) - 1
        starts = ends - steps
        positions = np.repeat(heads + starts, steps + 1) - np.arange(ends[-1] + 1)
        keys = self._bucket(positions, descending) + (self._seed_bit - 1)
        keys[starts] = priorities
        order, ranks = _sort_chained_suffixes(keys)
        num_resolved = ranks[ends[steps == max_steps]].min(initial=len(order) - 1) + 1
        is_head = np.zeros(len(order), bool)
        is_head[starts] = True
        is_pending = np.append(ranks[1:] >= num_resolved, False)
        is_pending[ends] = self._is_induced(positions[ends] - 1, descending)
        order = order[:num_resolved]
        return positions[order], is_head[order], is_pending[order]

    def _chain_lengths(
        self,
        heads: np.ndarray,
        rows: np.ndarray,
        cutoff: int,
        descending: bool,
        max_steps: int,
    ) -> np.ndarray:
        """Count consecutive suffixes each head induces below the cutoff, up to ``max_steps``."""
        last_bucket = (cutoff - self._seed_bit) // (2 * self._seed_bit)

        def is_below_cutoff(positions: np.ndarray) -> np.ndarray:
            symbols = self._symbols.take(positions)
            return symbols >= -last_bucket if descending else symbols <= last_bucket

        steps, depth = np.zeros(len(heads), np.int64), 1
        rows = rows.compress(is_below_cutoff(heads[rows] - 1))
        steps[rows] = depth
        while len(rows) and depth < max_steps:
            next_depth = min(depth + max(depth // 2, 1), max_steps)
            offsets = np.arange(depth, next_depth)[:, None]
            candidates = np.maximum(heads[rows] - (offsets + 1), -1)
            extends_chain = is_below_cutoff(candidates) & self._is_induced(
                candidates, descending
            )
            steps[rows] = lengths = np.maximum(extends_chain * next_depth, offsets).min(
                axis=0
            )
            rows = rows.compress(lengths == next_depth)
            depth = next_depth
        return steps

    def _is_induced(self, positions: np.ndarray, descending: bool) -> np.ndarray:
        is_s_type = self._rising.take(positions)
        return is_s_type & (positions >= 0) if descending else ~is_s_type

    def _bucket(self, positions: np.ndarray, descending: bool) -> np.ndarray:
        """Return the minimum priority of each suffix's first-symbol bucket."""
        buckets = self._symbols.take(positions).astype(np.int64)
        buckets *= (-2 if descending else 2) * self._seed_bit
        return buckets

    def _common_prefixes(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray | int
    ) -> np.ndarray:
        """Compute the LCP of each pair of distinct suffixes by comparison, up to ``limits``."""
        limits = np.broadcast_to(limits, len(left))
        lengths = np.zeros(len(left), np.int64)
        rows = np.flatnonzero(limits)
        for offset in range(_SINGLE_SYMBOLS):
            shifted = self._symbols[offset:]
            rows = rows.compress(shifted.take(left[rows]) == shifted.take(right[rows]))
            lengths[rows] = offset + 1
        offset = _SINGLE_SYMBOLS
        while len(rows := rows.compress(limits[rows] > offset)):
            mismatches = (
                self._windows[left[rows] + offset]
                != self._windows[right[rows] + offset]
            )
            first_mismatch = mismatches.argmax(axis=1)
            all_equal = (first_mismatch == 0) & ~mismatches[:, 0]
            lengths[rows] = offset + first_mismatch + PADDING * all_equal
            rows = rows.compress(all_equal)
            offset = offset + PADDING
        return np.minimum(lengths, limits)

    def _queue(self) -> DiskQueue:
        return DiskQueue(self._size, np.int64, np.int32)


def _sort_chained_suffixes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the order and ranks of chained suffixes, sorted by key, then by predecessor rank."""
    order = np.argsort(keys, kind="stable")
    ranks = np.empty(len(keys), np.int64)
    tied = np.arange(len(keys))
    tied_keys = keys[order]
    offset = 1
    while True:
        is_group_start = is_run_start(tied_keys)
        ranks[order[tied]] = np.maximum.accumulate(tied * is_group_start)
        tied = tied.compress(~(is_group_start & np.append(is_group_start[1:], True)))
        if not len(tied):
            return order, ranks
        indices = order[tied]
        rank_pairs = ranks[indices] * len(keys) + ranks[indices - offset]
        pair_order = np.argsort(rank_pairs)
        order[tied], tied_keys, offset = (
            indices[pair_order],
            rank_pairs[pair_order],
            2 * offset,
        )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``values[start:end]`` for each range, using sparse-table doubling."""
    minima, width = values[starts], 1
    rows = np.flatnonzero(ends - starts > 1)
    while len(rows):
        first, last = starts[rows], ends[rows] - width
        minima[rows] = np.minimum(values[first], values[last])
        rows = rows[last - first > width]
        values = np.minimum(values[:-width], values[width:])
        width = 2 * width
    return minima
