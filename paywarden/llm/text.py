"""Executor-side text utilities for UTF-8 bytes, word hashes and n-gram hashes."""

import os
from collections.abc import Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# `bytes.split` and `bytes.lower` only handle ASCII whitespace and A-Z, which matches how words are defined here.
DOC_ID_EXPR = "CAST(doc_id AS BIGINT) AS doc_id"
TEXT_BYTES_EXPR = "CAST(coalesce(text, '') AS BINARY) AS text"

BYTES_PER_SLICE = 4 << 20

# Any odd number is invertible modulo 2 ** 64; this one is 2 ** 64 divided by the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 1 << 64)


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a tokenizer file in the directory set by the TOKENIZER_DIR environment variable."""
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


def iter_values(column: pa.Array | pa.ChunkedArray) -> Iterator:
    """Lazily convert a column's values to Python objects, avoiding a full copy in memory."""
    return (value.as_py() for value in column)


def iter_bounded_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield slices with about `BYTES_PER_SLICE` bytes of `text`, to bound memory use that scales with text size."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        starts = np.flatnonzero(
            run_starts(np.cumsum(sizes, dtype=np.int64) // BYTES_PER_SLICE)
        )
        yield from (
            batch[start:end] for start, end in pairwise([*starts.tolist(), len(batch)])
        )


def word_hashes(text: bytes) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    words = text.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def batch_word_hashes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text offsets and the concatenated `word_hashes` of all texts, hashing each distinct word once."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().view(pa.binary()).dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    codes = words.indices.to_numpy()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Leading or trailing whitespace produces empty tokens, which must be dropped.
    empty_indices = np.flatnonzero(codes == words.dictionary.index(b"").as_py())
    offsets = word_lists.offsets.to_numpy()
    return offsets - np.searchsorted(empty_indices, offsets), hashes.take(
        np.delete(codes, empty_indices)
    )


def rolling_hashes(token_hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute the Rabin-Karp hash, modulo 2 ** 64, of each window of `width` consecutive token hashes.

    Each hash comes from the difference of two polynomial prefix sums, so the cost is independent of the width.
    A final mixing step removes the arithmetic relationship between the hashes of overlapping windows.
    """
    num_windows = len(token_hashes) - width + 1
    if num_windows <= 0:
        return np.empty(0, np.uint64)
    prefix_sums = np.zeros(len(token_hashes) + 1, np.uint64)
    np.cumsum(
        token_hashes * np.full(len(token_hashes), _HASH_BASE, np.uint64).cumprod(),
        out=prefix_sums[1:],
    )
    hashes = (prefix_sums[width:] - prefix_sums[:num_windows]) * np.full(
        num_windows, _INVERSE_HASH_BASE, np.uint64
    ).cumprod()
    return (hashes ^ (hashes >> np.uint64(32))) * np.uint64(_HASH_BASE)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row and each row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def to_list_array(arrays: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    """Convert NumPy arrays to an Arrow list array with one list per input array."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([np.empty(0, dtype), *arrays], dtype=dtype)
    )
