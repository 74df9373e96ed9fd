"""Vectorized word splitting that keeps words as bytes, so they can be compared exactly instead of by hash."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class TokenizedTexts:
    """Flattened words with their byte `offsets` in each text. Text i is `values[bounds[i]:bounds[i + 1]]`."""

    values: pa.LargeBinaryArray
    bounds: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def joined(self, keep_mask: np.ndarray) -> pa.Array:
        """Rebuild each text from the words selected by `keep_mask`, joined by single spaces."""
        bounds = np.append(0, np.cumsum(keep_mask))[self.bounds]
        word_lists = pa.LargeListArray.from_arrays(
            bounds, self.values.filter(keep_mask)
        )
        return pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary())).cast(
            pa.binary()
        )


@dataclass(frozen=True)
class WordSplitter:
    """Splits texts into words on ASCII `separators`, optionally lowercasing A-Z."""

    separators: bytes = b" \t\n\v\f\r"
    lower_case: bool = False

    def split(self, texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
        """Split a binary text column into words. The column must not contain nulls."""
        text_list = texts.to_pylist()
        data = self.separators[:1].join(text_list)
        text_starts = np.cumsum([0, *(len(text) + 1 for text in text_list)])
        in_word = np.frombuffer(
            data.translate(bytes(byte not in self.separators for byte in range(256))),
            bool,
        )
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        word_bytes = (data.lower() if self.lower_case else data).translate(
            None, self.separators
        )
        buffers = [
            None,
            pa.py_buffer(np.append(0, np.cumsum(ends - starts))),
            pa.py_buffer(word_bytes),
        ]
        bounds = np.searchsorted(starts, text_starts)
        offsets = starts - np.repeat(text_starts[:-1], np.diff(bounds))
        return TokenizedTexts(
            pa.Array.from_buffers(pa.large_binary(), len(starts), buffers),
            bounds,
            offsets,
        )
