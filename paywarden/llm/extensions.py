"""Constant-time longest common extension (LCE) queries using a sample of a sequence's suffixes.

A difference cover is a set of residues whose pairwise differences include every residue. Any two positions can
therefore be advanced to sampled positions by the same offset, which is smaller than the modulus. From there, their
longest common prefix (LCP) is a range minimum query over the LCP array of the sorted samples, answered by a sparse
table (Puglisi and Turpin, "Space-time tradeoffs for longest-common-prefix array computation", 2008).
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# A perfect difference cover: each nonzero difference modulo 57 occurs once, so about one suffix in seven is sampled.
MODULUS = 57
DIFFERENCE_COVER = (0, 1, 3, 13, 32, 36, 43, 52)

_IS_SAMPLED = np.isin(
    np.add.outer(np.arange(MODULUS), np.arange(MODULUS)) % MODULUS, DIFFERENCE_COVER
)
_OFFSET_TO_SAMPLE = (_IS_SAMPLED[:, None] & _IS_SAMPLED[None, :]).argmax(axis=2)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(MODULUS))


class LceIndex:
    """Index for longest common extension queries over a sequence of 32-bit symbols."""

    def __init__(self, symbols: np.ndarray):
        # Pad with unique sentinels so that every comparison terminates and all suffixes are distinct.
        padding = symbols.min(initial=0) - 1 - np.arange(2 * MODULUS, dtype=np.int32)
        self._symbols = np.concatenate([symbols, padding], dtype=np.int32)
        sample_positions = np.add.outer(
            np.arange(0, len(symbols) + 1, MODULUS), DIFFERENCE_COVER
        ).ravel()
        prefixes = sliding_window_view(self._symbols, MODULUS)[sample_positions]
        rank_levels = _prefix_doubling_ranks(prefixes)
        self._ranks = rank_levels[-1]
        self._minima = _build_sparse_table(_build_lcp_array(prefixes, rank_levels))

    def lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common extension length for each pair of distinct positions."""
        lengths = _OFFSET_TO_SAMPLE[left % MODULUS, right % MODULUS]
        is_matching = np.ones(len(left), bool)
        active = np.flatnonzero(lengths)
        for offset in range(lengths.max(initial=0)):
            mismatched = active[
                self._symbols[left[active] + offset]
                != self._symbols[right[active] + offset]
            ]
            lengths[mismatched], is_matching[mismatched] = offset, False
            active = active[lengths[active] > offset + 1]
        lengths[is_matching] += self._between_samples(
            (left + lengths)[is_matching], (right + lengths)[is_matching]
        )
        return lengths

    def _between_samples(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = [
            self._ranks[
                pos // MODULUS * len(DIFFERENCE_COVER) + _COVER_INDEX[pos % MODULUS]
            ]
            for pos in (left, right)
        ]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        level = np.frexp(high - low)[1] - 1
        return np.minimum(
            self._minima[level, low], self._minima[level, high - (1 << level)]
        )


def _prefix_doubling_ranks(prefixes: np.ndarray) -> list[np.ndarray]:
    """Rank the sampled suffixes by their first `MODULUS << k` symbols at each level k. The last level has no ties."""
    rank_levels = []
    keys = prefixes.view(f"V{prefixes[0].nbytes}").ravel()
    while True:
        distinct_keys, ranks = np.unique(keys, return_inverse=True)
        offset = len(DIFFERENCE_COVER) << len(rank_levels)
        rank_levels.append(ranks.astype(np.int32))
        if len(distinct_keys) == len(keys):
            return rank_levels
        keys = ranks * len(ranks)
        keys[:-offset] += ranks[offset:]


def _build_lcp_array(prefixes: np.ndarray, rank_levels: list[np.ndarray]) -> np.ndarray:
    """Return the LCP length of each sorted sample with its successor.

    Full blocks of `MODULUS` symbols are compared by rank, and the remainder symbol by symbol.
    """
    order = np.argsort(rank_levels[-1])
    offsets = np.zeros(len(order) - 1, np.int64)
    for level, ranks in reversed(list(enumerate(rank_levels))):
        offsets += (ranks[order[:-1] + offsets] == ranks[order[1:] + offsets]) * (
            len(DIFFERENCE_COVER) << level
        )
    remainder = (
        prefixes[order[:-1] + offsets] != prefixes[order[1:] + offsets]
    ).argmax(axis=1)
    return (offsets // len(DIFFERENCE_COVER) * MODULUS + remainder).astype(np.int32)


def _build_sparse_table(values: np.ndarray) -> np.ndarray:
    """Build a range minimum table in which row k holds the minimum of the `1 << k` values starting at each index."""
    table = np.tile(values, (len(values).bit_length(), 1))
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    return table
