"""Vectorized operations on integer ranges."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from paywarden.llm.text import run_starts


def expand_ranges(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges of the given sizes, returning each element's range index and zero-based offset in that range."""
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices)) - (np.cumsum(sizes) - sizes)[range_indices],
    )


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return consecutive slices of `sizes` that each sum to approximately `target_size`."""
    starts = np.flatnonzero(run_starts(np.cumsum(sizes) // target_size))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions covered by any range [start, end)."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def group_into_lists(
    values: pa.Array | np.ndarray, group_ids: np.ndarray, num_groups: int
) -> pa.ListArray:
    """Collect values into one list per group. `group_ids` must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids, np.arange(num_groups + 1)).astype(np.int32), values
    )
