"""An FM-index over a sequence of symbols (Ferragina and Manzini, "Indexing compressed text", 2005).

The index stores the Burrows-Wheeler transform in a wavelet tree, along with a sampled suffix array. All operations
are vectorized, so many patterns can be searched in one batch.
"""

import numpy as np

from paywarden.llm.text import run_starts

SAMPLE_RATE = 16


class FmIndex:
    """FM-index over a sequence of positive symbols. A row is the index of a suffix in the suffix array."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = SAMPLE_RATE):
        terminated = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(terminated)
        is_sampled = suffix_array % sample_rate == 0
        self._row_count = len(terminated)
        self._transform = WaveletTree(terminated[suffix_array - 1])
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the half-open row range matching each pattern `symbols[end - length : end]`, using backward search."""
        bounds = np.tile([[0], [self._row_count]], len(ends))
        active = np.arange(len(ends))
        for num_matched in range(lengths.max(initial=0)):
            active = active[
                (lengths[active] > num_matched)
                & (bounds[0, active] < bounds[1, active])
            ]
            bounds[:, active] = self._transform.sorted_place(
                bounds[:, active], symbols[ends[active] - 1 - num_matched]
            )
        return bounds[0], bounds[1]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each row's suffix by applying the LF mapping until a sampled row is reached."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._is_sampled.get(rows) == 1
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.sorted_place(rows[~is_sampled])
            steps = steps + 1
        return positions


class WaveletTree:
    """A balanced wavelet tree. The nodes of each level are concatenated into one bit vector, ordered by symbol."""

    def __init__(self, symbols: np.ndarray):
        height = int(symbols.max()).bit_length()
        counts = np.bincount(symbols, minlength=1 << height)
        self._smaller = np.cumsum(counts) - counts
        self._levels = {}
        for shift in reversed(range(height)):
            goes_right = symbols & (1 << shift) != 0
            self._levels[shift] = BitVector(goes_right)
            in_right_child = np.repeat(
                np.arange(len(counts)) & (1 << shift) != 0, counts
            )
            children = np.empty_like(symbols)
            children[in_right_child] = symbols.compress(goes_right)
            children[~in_right_child] = symbols.compress(~goes_right)
            symbols = children

    def sorted_place(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the LF mapping: each symbol's occurrences before its position, plus the count of all smaller symbols.

        If `symbols` is omitted, the symbol stored at each position is used.
        """
        node = np.zeros(positions.shape[-1], np.int64)
        for shift, level in self._levels.items():
            goes_right = (
                level.get(positions) if symbols is None else symbols >> shift & 1
            )
            ones_before = level.rank(positions) - level.rank(self._smaller[node])
            node |= goes_right << shift
            positions = np.where(
                goes_right, self._smaller[node] + ones_before, positions - ones_before
            )
        return positions


class BitVector:
    """A bit vector packed into 64-bit words, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._ones_before = np.cumsum(popcounts, dtype=np.int64) - popcounts

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return self._words[positions >> 6].view(np.int64) >> (positions & 63) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        low_bits_mask = (~(-1 << (positions & 63))).view(np.uint64)
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_bits_mask
        )


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only ties. `symbols` must end with a unique 0 sentinel."""
    size = len(symbols)
    bits_per_symbol = max(int(symbols.max()).bit_length(), 1)
    prefix_length = min(63 // bits_per_symbol, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= bits_per_symbol
        keys[: size - offset] |= symbols[offset:]

    suffix_array = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    rows = suffixes = np.arange(size)
    while len(rows):
        sort_order = np.argsort(keys)
        suffix_array[rows] = suffixes = suffixes[sort_order]
        is_run_start = run_starts(keys[sort_order])
        ranks[suffixes] = np.maximum.accumulate(rows * is_run_start)
        is_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        rows, suffixes = rows[is_tied], suffixes[is_tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array
