"""Detect and collapse periodic runs (tandem repeats) of words, such as those from a looping generator or crawler.

In a run of period q, every word except the last q equals the word q positions later. That matching span is long
enough that sampling with a stride proportional to q always hits it, and the samples per word over all periods sum to
a harmonic number. At each sample point, forward and backward longest common extension (LCE) queries give the run's
boundaries; see `extensions`.

Words are compared exactly. Documents are processed within their partition, a few megabytes at a time, with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paywarden.llm.extensions import LceIndex
from paywarden.llm.ranges import (
    expand_ranges,
    coverage_mask,
    group_into_lists,
    chunk_by_size,
)
from paywarden.llm.text import (
    DOC_ID_EXPR,
    TEXT_BYTES_EXPR,
    iter_bounded_slices,
    run_starts,
)
from paywarden.llm.words import WordSplitter, TokenizedTexts

POINTS_PER_STEP = 1 << 18

_RUN_FIELDS = ("start", "length", "period")
_SCHEMA = "doc_id BIGINT, n_words BIGINT, runs ARRAY<STRUCT<start BIGINT, length BIGINT, period BIGINT>>, text BINARY"


@dataclass(frozen=True)
class RunThresholds:
    """A run qualifies if it has at least `min_words` words and repeats its period at least `min_repeats` times."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self):
        if self.min_repeats < 2:
            raise ValueError("A run must hold its period at least twice")

    def min_matches(self, periods: np.ndarray) -> np.ndarray:
        """Return, for each period, how many consecutive words must equal the word one period later."""
        return np.maximum(self.min_words, self.min_repeats * periods) - periods


def collapse_periodic_runs(
    documents: DataFrame, size: RunThresholds = RunThresholds()
) -> DataFrame:
    """Return `doc_id`, `n_words`, `runs`, `strongest_run` and the `text` with repeats removed, for each row.

    Each run has a `start` (zero-based word index), a `length` and its smallest `period`, and is maximal: it cannot be
    extended in either direction. Runs may overlap and are sorted by start, then period. `strongest_run` is the first
    run with the highest ratio of length to period, or null if there are no runs. A word is removed if it falls after
    the first period of any run containing it, and the remaining words are joined with single spaces.

    A text with no words has no runs and is returned empty. Rows are processed independently, so ids may be duplicated
    or null.
    """
    collapsed = documents.selectExpr(DOC_ID_EXPR, TEXT_BYTES_EXPR).mapInArrow(
        partial(_collapse_batches, size), _SCHEMA
    )
    merge_expr = "IF(run.length * best.period > best.length * run.period, run, best)"
    strongest_expr = (
        f"aggregate(runs, get(runs, 0), (best, run) -> {merge_expr}) AS strongest_run"
    )
    return collapsed.selectExpr(
        "doc_id", "n_words", "runs", strongest_expr, "CAST(text AS STRING) AS text"
    )


def _collapse_batches(
    size: RunThresholds, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in iter_bounded_slices(batches):
        words = WordSplitter().split(rows["text"])
        text_idx, starts, lengths, periods = _find_runs(words, size)
        flat_starts = words.bounds[text_idx] + starts
        collapsed = words.joined(
            ~coverage_mask(
                flat_starts + periods, flat_starts + lengths, len(words.values)
            )
        )
        runs = group_into_lists(
            pa.StructArray.from_arrays([starts, lengths, periods], _RUN_FIELDS),
            text_idx,
            len(rows),
        )
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "n_words": words.counts,
                "runs": runs,
                "text": collapsed,
            }
        )


def _find_runs(words: TokenizedTexts, size: RunThresholds) -> np.ndarray:
    """Return a 4 x n array whose rows are the text index, start, length and period of every run."""
    # All texts share one LCE index. A unique sentinel before each text stops extensions at text boundaries.
    sentinels = np.arange(len(words.bounds))
    symbols = np.insert(
        words.values.dictionary_encode().indices.to_numpy(),
        words.bounds,
        -1 - sentinels,
    )
    text_offsets = words.bounds + sentinels + 1
    forward_lce = LceIndex(symbols)
    backward_lce = LceIndex(symbols[::-1])

    run_batches = [np.empty((4, 0), np.int64)]
    for text_idx, periods, points in _iter_sample_points(words.counts, size):
        pos = text_offsets[text_idx] + points
        matching = np.flatnonzero(symbols[pos] == symbols[pos + periods])
        text_idx = text_idx[matching]
        periods = periods[matching]
        pos = pos[matching]
        forward_len = forward_lce.lengths(pos, pos + periods)
        backward_len = backward_lce.lengths(
            len(symbols) - pos, len(symbols) - pos - periods
        )
        stride = size.min_matches(periods)
        is_first_point = (backward_len + forward_len >= stride) & (
            backward_len < stride
        )
        candidates = np.stack(
            [
                text_idx,
                pos - backward_len - text_offsets[text_idx],
                backward_len + forward_len + periods,
                periods,
            ]
        )
        run_batches.append(candidates[:, is_first_point])

    # A run is also detected at multiples of its period, with the same boundaries. Keep only the smallest period.
    candidates = np.hstack(run_batches)
    candidates = candidates[:, np.lexsort(candidates[::-1])]
    runs = candidates[:, run_starts(*candidates[:3])]
    return runs[:, np.lexsort(runs[[3, 1, 0]])]


def _iter_sample_points(
    word_counts: np.ndarray, size: RunThresholds
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (text index, period, word index) such that every run's matching span contains a sample."""
    text_idx, periods = expand_ranges(word_counts // size.min_repeats)
    periods += 1
    strides = size.min_matches(periods)
    point_counts = (word_counts[text_idx] - periods) // strides
    for chunk in chunk_by_size(point_counts, POINTS_PER_STEP):
        grid_idx, point_idx = expand_ranges(point_counts[chunk])
        yield text_idx[chunk][grid_idx], periods[chunk][grid_idx], (
            point_idx + 1
        ) * strides[chunk][grid_idx] - 1
