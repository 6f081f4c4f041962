"""FM-index (Ferragina and Manzini, 2000) for a single shard. All operations are vectorized over arrays of queries."""

from __future__ import annotations

import numpy as np

from millbook.llm.arrays import sizes_to_offsets


class RankedBits:
    """Packed bit vector that supports rank queries by storing the cumulative popcount before each 64-bit word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
            & np.uint64(1)
            != 0
        )

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & mask
        )


class WaveletTree:
    """Balanced, pointerless wavelet tree with one bit vector per level and all left children before all right ones.

    Levels split on the least significant bit first, so the leaves are sorted by symbol. A traversal therefore returns
    the symbol's rank plus the count of all smaller symbols, which is the LF mapping that an FM-index needs.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            is_right = symbols & (1 << level) != 0
            self._levels.append(RankedBits(is_right))
            symbols = np.concatenate(
                [symbols.compress(~is_right), symbols.compress(is_right)]
            )

    def leaf_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus the occurrences of the same symbol before each position.

        ``symbols`` defaults to the symbols stored at ``positions``.
        """
        for level, bits in enumerate(self._levels):
            is_right = (
                bits.at(positions) if symbols is None else symbols & (1 << level) != 0
            )
            ones = bits.ones_before(positions)
            positions = np.where(is_right, bits.zeros + ones, positions - ones)
        return positions


class FmIndex:
    """Phrase search index over a text of positive integers, stored only as its Burrows-Wheeler transform.

    A *row* is an index into the suffix array. The text position is stored for every ``sample_rate``-th suffix.
    """

    def __init__(self, text: np.ndarray, sample_rate: int = 16):
        text = np.append(text.astype(np.int32), np.int32(0))
        suffix_array = _sort_suffixes(text)
        is_sampled = suffix_array % sample_rate == 0
        self._rows, self._largest = len(text), text.max()
        self._transform = WaveletTree(text[suffix_array - 1])
        self._is_sampled = RankedBits(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching row and match count for each phrase ``symbols[start:end]`` by backward search."""
        bounds = np.repeat([[0], [self._rows]], len(starts), axis=1)
        active = np.flatnonzero(starts < ends)
        end_offset = 1
        while len(active):
            symbol = symbols[ends[active] - end_offset]
            in_range = (symbol > 0) & (symbol <= self._largest)
            bounds[:, active] = low, high = (
                self._transform.leaf_rank(bounds[:, active], symbol) * in_range
            )
            active = active[(low < high) & (starts[active] < ends[active] - end_offset)]
            end_offset += 1
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by following the LF mapping back to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            found = self._is_sampled.at(rows)
            positions[pending[found]] = (
                self._samples[self._is_sampled.ones_before(rows[found])] + steps
            )
            pending = pending[~found]
            rows = self._transform.leaf_rank(rows[~found])
            steps = steps + 1
        return positions


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied suffixes.

    With word-level symbols, few ties remain after one or two passes. ``text`` must end with a unique 0 sentinel.
    """
    suffix_array = np.arange(len(text))
    rank = np.empty(len(text), np.int64)
    tied, prefix_length = suffix_array.copy(), 2
    keys = text.astype(np.int64) << 32 | np.roll(text, -1)
    while len(tied):
        sort_order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffix_array[tied[sort_order]]
        keys = keys[sort_order]
        is_group_start = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start[:-1])
        is_tied = ~(is_group_start[:-1] & is_group_start[1:])
        tied, suffixes = tied[is_tied], suffixes[is_tied]
        keys = rank[suffixes] << 32 | rank[suffixes + prefix_length]
        prefix_length = 2 * prefix_length
    return suffix_array
