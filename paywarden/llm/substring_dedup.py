"""Substring deduplication across a corpus.

Each fixed-width sliding window of words gets a Rabin-Karp hash. A corpus-wide aggregation computes the count and
smallest document ID per hash, and each document's repeated windows are then merged into maximal intervals.

Windows are compared by 64-bit hash, so in a corpus of n windows each has a collision probability of about
n / 2 ** 64.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paywarden.llm.text import (
    DOC_ID_EXPR,
    TEXT_BYTES_EXPR,
    to_list_array,
    iter_values,
    rolling_hashes,
    word_hashes,
)
from paywarden.llm.totals import BlockingConfig, NgramAggregation, with_corpus_totals

WINDOW_WORDS = 13

_RESULT_SCHEMA = (
    "doc_id BIGINT, n_words BIGINT, start ARRAY<BIGINT>, end ARRAY<BIGINT>, text BINARY"
)


def remove_repeated_passages(
    documents: DataFrame,
    width: int = WINDOW_WORDS,
    keep_first: bool = True,
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_removed`, the `removed` intervals and the deduplicated `text` for each row.

    With `keep_first`, a window is removed if it also occurs in a document with a smaller ID; otherwise it is removed
    if it occurs more than once anywhere. Duplicates are detected in the original text, not after removal. Intervals
    are zero-based word offsets with an exclusive `end`. The remaining words are joined by single spaces.

    Nothing is removed from texts shorter than `width` words. Rows with the same ID have equal priority, and null
    IDs sort last.
    """
    if width < 1:
        raise ValueError("A window needs at least one word")
    aggregation = NgramAggregation(
        partial(_hash_block_windows, width), combine=(np.add, np.minimum)
    )
    texts = documents.selectExpr(DOC_ID_EXPR, TEXT_BYTES_EXPR)
    return with_corpus_totals(
        texts,
        aggregation,
        partial(_remove_repeated_windows, width, keep_first),
        _RESULT_SCHEMA,
        blocking,
    ).selectExpr(
        "doc_id",
        "n_words",
        "aggregate(arrays_zip(start, end), 0L, (words, span) -> words + span.end - span.start) AS n_removed",
        "arrays_zip(start, end) AS removed",
        "CAST(text AS STRING) AS text",
    )


def merge_windows(starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent windows and return the interval starts and ends. `starts` must be ascending."""
    has_gap = np.diff(starts) > width
    return (
        np.append(starts[:1], starts[1:][has_gap]),
        np.append(starts[:-1][has_gap], starts[-1:]) + width,
    )


def _document_priority(block: pa.Table) -> np.ndarray:
    return block["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()


def _hash_block_windows(width: int, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's hash and the values to aggregate: a count of 1 and the document ID."""
    hashes = [
        rolling_hashes(word_hashes(text), width) for text in iter_values(block["text"])
    ]
    doc_ids = np.repeat(_document_priority(block), list(map(len, hashes)))
    return np.concatenate(hashes), np.stack([np.ones_like(doc_ids), doc_ids])


def _remove_repeated_windows(
    width: int, keep_first: bool, block: pa.Table, totals: np.ndarray
) -> pa.Table:
    results, offset = [], 0
    for doc_id, text in zip(_document_priority(block), iter_values(block["text"])):
        words = text.split()
        counts, first_doc_ids = totals[
            :, offset : offset + max(len(words) - width + 1, 0)
        ]
        offset += len(counts)
        keep_mask = (first_doc_ids == doc_id) & keep_first
        starts, ends = merge_windows(np.flatnonzero((counts > 1) & ~keep_mask), width)
        kept_ranges = zip([0, *ends.tolist()], [*starts.tolist(), len(words)])
        cleaned_text = b" ".join(
            b" ".join(words[start:end]) for start, end in kept_ranges if start < end
        )
        results.append((len(words), starts, ends, cleaned_text))
    word_counts, starts, ends, texts = zip(*results)
    spans = {
        "start": to_list_array(starts, np.int64),
        "end": to_list_array(ends, np.int64),
    }
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_words": word_counts,
            **spans,
            "text": pa.array(texts, pa.binary()),
        }
    )
