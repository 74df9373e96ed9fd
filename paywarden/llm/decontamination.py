"""Benchmark decontamination: find and remove passages of a training corpus that also occur in a benchmark.

Each corpus shard is indexed locally with a word-level FM-index. Benchmark windows are matched by backward search,
their occurrences are located, and overlapping matches are merged into spans. Words are compared exactly, and
documents are never shuffled.

The benchmark is sent to tasks in size-limited blocks. Each block requires one pass over the corpus, and intermediate
results are materialized between passes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from paywarden.llm.fm_index import FmIndex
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
    distinct,
)
from paywarden.llm.words import WordSplitter, TokenizedTexts
from paywarden.operators.lineage import staged

WINDOW_WORDS = 10
BENCHMARK_BLOCK_BYTES = 16 << 20
ITEM_BYTES = 64
PAIRS_PER_STEP = 1 << 20

# Split on every non-alphanumeric ASCII character so that differences in punctuation or layout do not prevent a match.
MATCHING_WORD_SPLITTER = WordSplitter(
    bytes(byte for byte in range(128) if not chr(byte).isalnum()), lower_case=True
)

_END_OF_TEXT, _FIRST_WORD = 1, 2
_SPANS_TYPE = "ARRAY<STRUCT<start BIGINT, end BIGINT>>"
_SCHEMA = f"doc_id BIGINT, n_words BIGINT, item_ids ARRAY<STRING>, spans {_SPANS_TYPE}, text BINARY"


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Remove passages that match the benchmark from each document.

    Returns `doc_id`, `n_words`, `n_hit`, the matched `item_ids` and `spans`, and the `text` with those spans removed.

    `benchmark` has `item_id` and `text` columns. Words are runs of letters, digits and non-ASCII characters, with A-Z
    lowercased. A window is `window_size` consecutive words of an item, or the whole item if it is shorter. `n_hit`
    counts the words covered by a matching window. Spans are zero-based word offsets with an exclusive `end`; the text
    around them is unchanged. Item IDs are deduplicated and sorted as strings.

    A text or item with no words matches nothing. Items with the same ID are reported as one item. An item with a null
    ID still matches, but is omitted from `item_ids`. Documents are processed independently, so `doc_id` may be
    duplicated or null. `block_bytes` does not affect the result.
    """
    if window_size < 1:
        raise ValueError("A window needs at least one word")
    items = benchmark.selectExpr("CAST(item_id AS STRING) AS item_id", TEXT_BYTES_EXPR)
    total_bytes = (
        items.selectExpr(f"sum(octet_length(text) + {ITEM_BYTES})").first()[0] or 1
    )
    num_blocks = math.ceil(total_bytes / block_bytes)

    empty_match_exprs = (
        "CAST(array() AS ARRAY<STRING>) AS item_ids",
        f"CAST(array() AS {_SPANS_TYPE}) AS spans",
    )
    df = documents.selectExpr(DOC_ID_EXPR, TEXT_BYTES_EXPR, *empty_match_exprs)
    for block in range(num_blocks):
        windows = _Windows.of(
            items.filter(f"pmod(xxhash64(*), {num_blocks}) = {block}")
            .distinct()
            .toArrow(),
            window_size,
        )
        is_last = block == num_blocks - 1
        searched_df = df.mapInArrow(partial(_search_shards, windows, is_last), _SCHEMA)
        df = searched_df if is_last else staged(searched_df)
    n_hit = (
        "aggregate(spans, 0L, (words, span) -> words + span.end - span.start) AS n_hit"
    )
    return df.selectExpr(
        "doc_id", "n_words", n_hit, "item_ids", "spans", "CAST(text AS STRING) AS text"
    )


@dataclass(frozen=True)
class _Windows:
    """Sliding windows over a benchmark block: its `words`, and each window's end offset, length and item index."""

    item_ids: list[str | None]
    words: pa.DictionaryArray
    ends: np.ndarray
    lengths: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, window_size: int) -> "_Windows":
        words = MATCHING_WORD_SPLITTER.split(block["text"])
        lengths = np.minimum(words.counts, window_size)
        items, offsets = expand_ranges((words.counts - lengths + 1) * (lengths > 0))
        columns = np.stack(
            [words.bounds[items] + offsets + lengths[items], lengths[items], items]
        ).astype(np.int32)
        return cls(
            block["item_id"].to_pylist(), words.values.dictionary_encode(), *columns
        )


def _search_shards(
    windows: _Windows, cut: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge window matches into each row's `item_ids` and `spans`. If `cut` is set, remove the spans from its text."""
    for shard in iter_bounded_slices(batches):
        words = MATCHING_WORD_SPLITTER.split(shard["text"])
        # Offsets include each end-of-text sentinel, which prevents matches and spans from crossing document boundaries.
        doc_offsets = words.bounds + np.arange(len(words.bounds))
        starts, ends, doc_item_pairs = _occurrences(words, doc_offsets, windows)

        item_ids = list(map(set, shard["item_ids"].to_pylist()))
        for doc_index, item_index in doc_item_pairs:
            item_ids[doc_index].add(windows.item_ids[item_index])

        prev_offsets = doc_offsets[pc.list_parent_indices(shard["spans"]).to_numpy()]
        prev_starts, prev_ends = (
            prev_offsets + field.to_numpy()
            for field in shard["spans"].flatten().flatten()
        )
        is_hit = coverage_mask(
            np.append(starts, prev_starts), np.append(ends, prev_ends), doc_offsets[-1]
        )
        span_bounds = np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2).T
        doc_indices = np.searchsorted(doc_offsets, span_bounds[0], "right") - 1
        spans = span_bounds - doc_offsets[doc_indices]
        yield pa.record_batch(
            {
                "doc_id": shard["doc_id"],
                "n_words": words.counts,
                "item_ids": pa.array(
                    [sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())
                ),
                "spans": group_into_lists(
                    pa.StructArray.from_arrays(list(spans), ["start", "end"]),
                    doc_indices,
                    len(shard),
                ),
                "text": (
                    _remove_spans(shard["text"], words, doc_indices, spans)
                    if cut
                    else shard["text"]
                ),
            }
        )


def _occurrences(
    words: TokenizedTexts, doc_offsets: np.ndarray, windows: _Windows
) -> tuple[np.ndarray, np.ndarray, Iterator[tuple[int, int]]]:
    """Index the shard and return the start and end offsets of all matches, and their (document, item) index pairs."""
    encoded = words.values.dictionary_encode()
    index = FmIndex(
        np.insert(
            encoded.indices.to_numpy() + _FIRST_WORD, words.bounds[1:], _END_OF_TEXT
        )
    )

    vocab_mapping = (
        pc.index_in(windows.words.dictionary, encoded.dictionary)
        .fill_null(-1)
        .to_numpy()
    )
    codes = vocab_mapping[windows.words.indices.to_numpy()]
    unknown_cumsum = np.append(0, np.cumsum(codes < 0))
    candidates = np.flatnonzero(
        unknown_cumsum[windows.ends] == unknown_cumsum[windows.ends - windows.lengths]
    )
    lows, highs = index.search(
        codes + _FIRST_WORD, windows.ends[candidates], windows.lengths[candidates]
    )

    # Identical windows share an index row range and length. Deduplicate them so each phrase is located only once.
    matches = np.stack([lows, highs, windows.lengths[candidates]])[:, lows < highs]
    (start_rows, end_rows, lengths), window_phrases = np.unique(
        matches, axis=1, return_inverse=True
    )
    phrases, row_offsets = expand_ranges(end_rows - start_rows)
    starts = index.locate(start_rows[phrases] + row_offsets)
    doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    pairs = _iter_text_item_matches(
        doc_indices,
        phrases,
        window_phrases.ravel(),
        windows.items[candidates][lows < highs],
    )
    return starts, starts + lengths[phrases], pairs


def _iter_text_item_matches(
    doc_indices: np.ndarray,
    phrases: np.ndarray,
    window_phrases: np.ndarray,
    window_items: np.ndarray,
) -> Iterator[tuple[int, int]]:
    """Join documents to benchmark items on phrase, generating the pairs in size-limited chunks."""
    doc_indices, phrases = _distinct_pairs(doc_indices, phrases)
    item_phrases, items = _distinct_pairs(window_phrases, window_items)
    item_starts = np.searchsorted(item_phrases, phrases)
    item_counts = np.bincount(item_phrases)[phrases]
    for chunk in chunk_by_size(item_counts, PAIRS_PER_STEP):
        pairs, offsets = expand_ranges(item_counts[chunk])
        yield from zip(
            *_distinct_pairs(
                doc_indices[chunk][pairs], items[item_starts[chunk][pairs] + offsets]
            )
        )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(distinct(left.astype(np.int64) << 32 | right), 1 << 32)


def _remove_spans(
    texts: pa.Array, words: TokenizedTexts, doc_indices: np.ndarray, spans: np.ndarray
) -> pa.Array:
    first_words = words.bounds[doc_indices] + spans[0]
    last_words = words.bounds[doc_indices] + spans[1] - 1
    byte_starts = words.offsets[first_words].tolist()
    byte_ends = (
        words.offsets[last_words]
        + pc.binary_length(words.values.take(last_words)).to_numpy()
    ).tolist()
    cleaned = texts.to_pylist()
    for doc_index, first, count in zip(
        *np.unique(doc_indices, return_index=True, return_counts=True)
    ):
        retained_ranges = zip(
            [0, *byte_ends[first : first + count]],
            [*byte_starts[first : first + count], None],
        )
        cleaned[doc_index] = b"".join(
            cleaned[doc_index][start:end] for start, end in retained_ranges
        )
    return pa.array(cleaned, pa.binary())
