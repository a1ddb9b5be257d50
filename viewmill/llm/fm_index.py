"""A compressed full-text index (FM-index) over one shard's passages, with batched queries.

Passages are stored only as their Burrows-Wheeler transform in a wavelet tree (Ferragina and
Manzini, 2000). Matching statistics are computed by backward search, which falls back to the parent
LCP interval whenever a match cannot be extended (Ohlebusch, Gog and Kügel, 2010).
"""

import numpy as np

from viewmill.llm.arrays import lengths_to_offsets

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class WaveletTree:
    """A symbol sequence stored as a wavelet matrix, with one bit vector per level."""

    def __init__(self, symbols: np.ndarray):
        alphabet = np.arange(int(symbols.max()) + 1)
        self._levels = []
        for shift in reversed(range(int(alphabet[-1]).bit_length())):
            is_set = (symbols >> shift & 1).astype(bool)
            padded = np.pad(is_set, (0, 64 - len(is_set) % 64))
            words = np.packbits(padded, bitorder="little").view("<u8")
            word_ranks = lengths_to_offsets(np.bitwise_count(words))
            self._levels.append(
                (shift, words, word_ranks, len(symbols) - word_ranks[-1])
            )
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )
        self._leaf_starts = self._descend(alphabet, np.zeros_like(alphabet))

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        return self._descend(symbols, positions) - self._leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for shift, words, word_ranks, num_zeros in self._levels:
            word_index = positions >> 6
            mask = _LOW_BIT_MASKS.take(positions & 63)
            ones_before = word_ranks.take(word_index) + np.bitwise_count(
                words.take(word_index) & mask
            )
            positions = np.where(
                symbols >> shift & 1, num_zeros + ones_before, positions - ones_before
            )
        return positions


class MinSegmentTree:
    """A range-minimum segment tree over non-negative integers, in the smallest dtype that fits."""

    def __init__(self, values: np.ndarray):
        self._leaves = 1 << len(values).bit_length()
        max_value = int(values.max())
        self._nodes = np.full(
            2 * self._leaves, max_value, np.min_scalar_type(max_value)
        )
        self._nodes[self._leaves : self._leaves + len(values)] = values
        for depth in reversed(range(len(values).bit_length())):
            children = self._nodes[2 << depth : 4 << depth]
            self._nodes[1 << depth : 2 << depth] = np.minimum(
                children[::2], children[1::2]
            )

    def any_below(
        self, starts: np.ndarray, ends: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Check whether each half-open range contains a value below its limit."""
        found = np.zeros(len(starts), bool)
        pending = np.flatnonzero(starts < ends)
        left = starts[pending] + self._leaves
        right = ends[pending] + self._leaves - 1
        while len(pending):
            is_below = (
                np.minimum(self._nodes[left], self._nodes[right]) < limits[pending]
            )
            found[pending[is_below]] = True
            left, right = (left + 1) >> 1, (right - 1) >> 1
            is_active = ~is_below & (left <= right)
            pending = pending[is_active]
            left = left[is_active]
            right = right[is_active]
        return found

    def nearest_below(
        self, positions: np.ndarray, limits: np.ndarray, step: int
    ) -> np.ndarray:
        """Find the nearest position with a value below the limit, in direction ``step`` (1 or -1).

        Such a position must exist.
        """
        nodes = positions + self._leaves
        pending = np.flatnonzero(self._nodes[nodes] >= limits)
        while len(pending):
            adjacent = nodes[pending] + step
            nodes[pending] = np.where(
                adjacent & 1 == (step < 0), adjacent >> 1, adjacent
            )
            pending = pending[self._nodes[nodes[pending]] >= limits[pending]]
        pending = np.flatnonzero(nodes < self._leaves)
        while len(pending):
            child = 2 * nodes[pending] + (step < 0)
            nodes[pending] = np.where(
                self._nodes[child] < limits[pending], child, child + step
            )
            pending = pending[nodes[pending] < self._leaves]
        return nodes - self._leaves

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return self._nodes[positions + self._leaves]


class FmIndex:
    """An FM-index over passages, given as positive symbols, offsets and one ordinal per passage."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, ordinals: np.ndarray):
        text = np.insert(symbols.astype(np.int32), offsets[1:], 0)
        suffixes, lcp = _build_suffix_array(text)
        self._size = len(text)
        self._first_rows = lengths_to_offsets(np.bincount(text))
        self._transform = WaveletTree(text[suffixes - 1])
        self._common = MinSegmentTree(np.concatenate([[0], lcp, [0]]))
        self._turns = MinSegmentTree(
            np.repeat(ordinals, np.diff(offsets) + 1)[suffixes]
        )

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, ordinals: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position of each pattern.

        Only passages with a lower ordinal than the pattern can match. All patterns are processed
        together, from right to left.
        """
        statistics = np.zeros(len(symbols), np.int32)
        positions = offsets[1:] - 1
        lengths = np.zeros(len(ordinals), np.int64)
        intervals = np.tile([[0], [self._size]], len(ordinals))
        while len(active := np.flatnonzero(positions >= offsets[:-1])):
            extended = self._extend(intervals[:, active], symbols[positions[active]])
            is_match = self._turns.any_below(*extended, ordinals[active])
            matched = active[is_match]
            unmatched = active[~is_match]
            intervals[:, matched] = extended[:, is_match]
            lengths[matched] += 1
            statistics[positions[matched]] = lengths[matched]
            positions[matched] -= 1
            positions[unmatched[lengths[unmatched] == 0]] -= 1
            shortened = unmatched[lengths[unmatched] > 0]
            intervals[:, shortened], lengths[shortened] = self._enclosing(
                intervals[:, shortened]
            )
        return statistics

    def _extend(self, intervals: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Run one backward search step, returning the intervals after prepending each symbol."""
        is_known = symbols < len(self._first_rows) - 1
        symbols = symbols * is_known
        intervals = np.ascontiguousarray(intervals)
        return (
            self._first_rows[symbols] + self._transform.rank(symbols, intervals)
        ) * is_known

    def _enclosing(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent LCP intervals and their common prefix lengths."""
        lengths = self._common[intervals].max(axis=0)
        parents = np.tile([[0], [self._size]], len(lengths))
        is_non_root = lengths > 0
        for side, step in enumerate((-1, 1)):
            parents[side, is_non_root] = self._common.nearest_below(
                intervals[side, is_non_root], lengths[is_non_root], step
            )
        return parents, lengths


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and longest common prefix (LCP) array by prefix doubling.

    Each 0 acts as a unique passage terminator, so the longest passage bounds the number of rounds.
    """
    is_terminator = text == 0
    keys = np.where(is_terminator, np.cumsum(is_terminator) - len(text), text)
    suffixes = np.arange(len(text))
    ranks = np.empty(len(text), np.int32)
    tied, levels = np.arange(len(text)), []
    while len(tied):
        order = np.argsort(keys)
        keys, suffixes[tied] = keys[order], suffixes[tied][order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[suffixes[tied]] = np.maximum.accumulate(tied * is_boundary[:-1])
        tied = tied[~(is_boundary[:-1] & is_boundary[1:])]
        positions = suffixes[tied]
        keys = (
            ranks[positions].astype(np.int64) << 32
            | ranks[positions + (1 << len(levels))]
        )
        levels.append(ranks.copy())

    lcp = np.zeros(len(text) - 1, np.int64)
    for power, ranks in reversed(list(enumerate(levels[:-1]))):
        lcp += (ranks[suffixes[:-1] + lcp] == ranks[suffixes[1:] + lcp]) * (1 << power)
    return suffixes, lcp
