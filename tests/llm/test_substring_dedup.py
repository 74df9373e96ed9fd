"""Tests for substring deduplication against a brute-force index of all sliding windows."""

from collections import defaultdict
from itertools import groupby

import numpy as np
import pytest

from paywarden.llm.substring_dedup import remove_repeated_passages
from paywarden.llm.text import rolling_hashes
from paywarden.llm.totals import BlockingConfig
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    generate_text,
)

PASSAGE = generate_text(1, 60).split()
ROWS = [
    *(
        (
            seed,
            f"{generate_text(seed, seed)}\n{' '.join(PASSAGE[: seed % 30])}\t{generate_text(-seed, 9)}",
        )
        for seed in range(10, 90)
    ),
    *(
        (seed, replace_random_words(" ".join(PASSAGE), seed, seed % 4))
        for seed in range(100, 110)
    ),
    (110, " ".join(PASSAGE[20:33] + PASSAGE[:13])),
    (111, " ".join(PASSAGE).upper()),
    (112, "echo " * 40),
    (113, "echo " * 13),
    *EDGE_CASE_ROWS,
]


def brute_force_dedup(width: int, keep_first: bool) -> list[tuple]:
    documents = [
        (doc_id, np.inf if doc_id is None else doc_id, (text or "").encode().split())
        for doc_id, text in ROWS
    ]
    ranks_by_window = defaultdict(list)
    for _, rank, words in documents:
        for start in range(len(words) - width + 1):
            ranks_by_window[tuple(words[start : start + width])].append(rank)

    results = []
    for doc_id, rank, words in documents:
        removed_mask = [False] * len(words)
        for start in range(len(words) - width + 1):
            ranks = ranks_by_window[tuple(words[start : start + width])]
            if min(ranks) < rank if keep_first else len(ranks) > 1:
                removed_mask[start : start + width] = [True] * width
        spans = [
            list(positions)
            for is_removed, positions in groupby(
                range(len(words)), removed_mask.__getitem__
            )
            if is_removed
        ]
        cleaned_text = b" ".join(
            word for word, is_removed in zip(words, removed_mask) if not is_removed
        ).decode()
        results.append(
            (
                doc_id,
                len(words),
                sum(removed_mask),
                [(span[0], span[-1] + 1) for span in spans],
                cleaned_text,
            )
        )
    return results


@pytest.mark.parametrize(
    ("width", "keep_first", "blocking"),
    [
        (13, True, BlockingConfig()),
        (13, True, BlockingConfig(block_bytes=12_000, fan_out=4)),
        (5, False, BlockingConfig()),
    ],
)
def test_repeated_windows_merge_into_maximal_intervals(
    spark, width, keep_first, blocking
):
    cleaned_df = remove_repeated_passages(
        make_documents_df(spark, ROWS), width, keep_first, blocking
    )
    assert_same_rows(cleaned_df.collect(), brute_force_dedup(width, keep_first))


@pytest.mark.parametrize("rows", [[], [(1, "too short"), (2, "too short")]])
def test_corpus_without_full_windows_is_unchanged(spark, rows):
    cleaned_df = remove_repeated_passages(make_documents_df(spark, rows))
    assert_same_rows(
        cleaned_df.collect(), [(doc_id, 2, 0, [], text) for doc_id, text in rows]
    )


def test_rolling_hash_is_independent_of_window_offset():
    tokens = np.random.default_rng(0).integers(0, 2**64, 50, np.uint64)
    hashes = rolling_hashes(tokens, 13).tolist()
    assert hashes == [
        rolling_hashes(tokens[start : start + 13], 13)[0] for start in range(38)
    ]
    assert len({*hashes, *rolling_hashes(tokens[::-1], 13).tolist()}) == 76
