"""Test Stupid Backoff scores against a recursive reference implementation."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from paywarden.llm.backoff import PassConfig, _hash_words, compute_backoff_scores
from paywarden.llm.ngrams import SESSION_SETTINGS, NgramPartition
from paywarden.llm.text import rolling_hashes, word_hashes
from paywarden.operators.frames import create_small_df
from paywarden.operators.lineage import staged
from paywarden.session import clone_session
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.plans import get_final_plan, get_largest_task_share

ROWS = [
    *((seed, generate_text(seed, seed, vocabulary=40)) for seed in range(80)),
    *EDGE_CASE_ROWS,
]


def brute_force_backoff_scores(order: int, is_counted) -> list[tuple]:
    tokenized_docs = [
        (doc_id, tuple((text or "").encode().lower().split())) for doc_id, text in ROWS
    ]
    counts = Counter(
        words[end - size : end]
        for doc_id, words in tokenized_docs
        for end in range(1, len(words) + 1)
        for size in range(min(order, end) + 1)
        if is_counted(doc_id)
    )

    def score(ngram: tuple, self_count: int) -> float:
        if len(ngram) == 1:
            return (counts[ngram] - self_count + 1) / (counts[()] - self_count + 1)
        if counts[ngram] > self_count:
            return (counts[ngram] - self_count) / (counts[ngram[:-1]] - self_count)
        return 0.4 * score(ngram[1:], self_count)

    results = []
    for doc_id, words in tokenized_docs:
        ngrams, self_count = [
            words[max(end - order, 0) : end] for end in range(1, len(words) + 1)
        ], is_counted(doc_id)
        log_score = math.fsum(math.log10(score(ngram, self_count)) for ngram in ngrams)
        n_backoffs = sum(
            len(ngram) > 1 and counts[ngram] == self_count for ngram in ngrams
        )
        results.append(
            (
                doc_id,
                len(words),
                n_backoffs,
                log_score,
                10 ** (-log_score / len(words)) if words else None,
            )
        )
    return results


@pytest.mark.parametrize(
    ("order", "turns"),
    [(1, PassConfig()), (3, PassConfig()), (4, PassConfig(most=2, min_words=1_000))],
)
def test_scores_match_recursive_reference(spark, order, turns):
    scores_df = compute_backoff_scores(
        make_documents_df(spark, ROWS), order, turns=turns
    )
    assert_same_rows(
        collect_rows(scores_df), brute_force_backoff_scores(order, lambda _: True)
    )


def test_scores_full_corpus_with_counts_from_subset(spark):
    scores_df = compute_backoff_scores(
        make_documents_df(spark, ROWS), order=2, counted="doc_id BETWEEN 0 AND 50"
    )
    assert_same_rows(
        collect_rows(scores_df),
        brute_force_backoff_scores(2, lambda doc_id: doc_id in range(51)),
    )


def test_ngrams_with_same_hash_prefix_are_counted_separately(spark):
    # Synthetic bigrams, chosen because their hashes share the first 50 bits.
    texts = ["w4368 w7462", "w8603 w8132"]
    hash_a, hash_b = (
        rolling_hashes(word_hashes(text.encode()), 2).item() for text in texts
    )
    assert 0 < hash_a ^ hash_b < 1 << 14
    scores_df = compute_backoff_scores(make_documents_df(spark, list(enumerate(texts))))
    assert [row.n_backoffs for row in scores_df.collect()] == [1, 1]


def test_hot_ngram_is_spread_across_tasks_with_no_shuffle_after_explode(spark):
    session = clone_session(spark, SESSION_SETTINGS)
    bigrams = NgramPartition(2)
    doc_hashes = [
        word_hashes(f"{generate_text(seed, 20, vocabulary=40)}{' la' * 400}".encode())
        for seed in range(50)
    ]
    rows = [
        (row_id, 1, len(hashes), hashes.tobytes())
        for row_id, hashes in enumerate(doc_hashes)
    ]
    texts_df = create_small_df(
        session, rows, "row_id BIGINT, own INT, n_words BIGINT, text BINARY"
    )
    counts_df = bigrams.counts(texts_df, tasks=4)
    n_bigrams = sum(len(hashes) - 1 for hashes in doc_hashes)
    assert get_final_plan(counts_df).count("Exchange") == 1

    joined_df = bigrams.joined(
        texts_df,
        staged(counts_df.selectExpr(f"{bigrams.key} AS key", "uses")),
        n_bigrams,
        tasks=8,
    )
    assert get_final_plan(joined_df).count("Exchange") == 2
    assert joined_df.count() == n_bigrams
    assert get_largest_task_share(joined_df) < 0.25


def test_empty_input_returns_no_rows(spark):
    assert compute_backoff_scores(make_documents_df(spark, [])).isEmpty()


def test_shuffle_row_count_does_not_grow_with_task_count(spark, monkeypatch):
    session = clone_session(spark, SESSION_SETTINGS)
    bigrams = NgramPartition(2)
    hashes = word_hashes(" ".join(map(str, [*range(20_000), 7, 8])).encode())
    schema = "row_id BIGINT, own INT, n_words BIGINT, text BINARY"
    texts_df = create_small_df(session, [(0, 1, len(hashes), hashes.tobytes())], schema)
    outputs = []
    map_in_arrow = type(texts_df).mapInArrow
    monkeypatch.setattr(
        type(texts_df),
        "mapInArrow",
        lambda *args: outputs.append(map_in_arrow(*args)) or outputs[-1],
    )
    counts_df, _ = (bigrams.counts(texts_df, n_tasks) for n_tasks in (2, 10))
    assert outputs[0].count() == outputs[1].count()
    assert counts_df.count() == 20_000
    assert collect_rows(
        bigrams.counts(texts_df, 2, min_uses=2).select("count", "uses")
    ) == [(2, 2)]


def test_distinct_keys_with_same_bucket_and_low_32_bits_do_not_join(spark):
    session = clone_session(spark, SESSION_SETTINGS)
    unigrams = NgramPartition(1)
    hashes = np.array([5, 5 + (1 << 32), 5], np.uint64)
    schema = "row_id BIGINT, own INT, n_words BIGINT, text BINARY"
    texts_df = create_small_df(
        session,
        [(7 << 33, 1, 3, hashes.tobytes()), (1, 0, 1, hashes[:1].tobytes())],
        schema,
    )
    joined_df = unigrams.joined(
        texts_df,
        create_small_df(session, [(5, 3)], "key BIGINT, uses BIGINT"),
        size=4,
        tasks=2,
    )
    expected = [
        (7 << 33, True, True, 5),
        (7 << 33, True, False, 5),
        (1, False, True, 5),
    ]
    assert_same_rows(
        collect_rows(joined_df.select("row_id", "own", "is_first", "key")), expected
    )


def test_arrow_output_has_two_array_columns_for_joins_and_none_for_counts(
    spark, monkeypatch
):
    session = clone_session(spark, SESSION_SETTINGS)
    unigrams = NgramPartition(1)
    texts_df = create_small_df(
        session, [], "row_id BIGINT, own INT, n_words BIGINT, text BINARY"
    )
    outputs = []
    map_in_arrow = type(texts_df).mapInArrow
    monkeypatch.setattr(
        type(texts_df),
        "mapInArrow",
        lambda *args: outputs.append(map_in_arrow(*args)) or outputs[-1],
    )
    unigrams.counts(texts_df, tasks=2)
    unigrams.joined(
        texts_df,
        create_small_df(session, [], "key BIGINT, uses BIGINT"),
        size=0,
        tasks=2,
    )
    assert [
        sum(dtype.startswith("array") for _, dtype in df.dtypes) for df in outputs
    ] == [0, 2]


def test_hashes_each_distinct_word_once_per_batch(monkeypatch):
    # Synthetic inputs, including the invalid UTF-8 bytes.
    texts = [
        b"cut",
        b" La\tla\x0b\x0c\r\n" * 500,
        b"",
        b"  ",
        b"\xff\x00 a\x1cb \xc3\x89\xc2\xa0c\x85d",
        b"la",
    ]
    expected = [word_hashes(text.lower()) for text in texts[1:]]
    hashed_words = []
    original_digest = xxhash.xxh3_64_intdigest
    monkeypatch.setattr(
        xxhash,
        "xxh3_64_intdigest",
        lambda word: hashed_words.append(word) or original_digest(word),
    )
    (batch,) = _hash_words(
        iter([pa.record_batch({"doc_id": range(6), "own": [1] * 6, "text": texts})[1:]])
    )
    assert batch["text"].to_pylist() == [hashes.tobytes() for hashes in expected]
    assert batch["n_words"].to_pylist() == [1_000, 0, 0, 3, 1]
    assert len(hashed_words) == len(set(hashed_words))


def test_interleaved_keys_differing_only_in_low_bits_are_counted_separately(spark):
    hashes = np.array([4, 5, 4, 6, 5, 4], np.uint64).tobytes()
    schema = "row_id BIGINT, own INT, n_words BIGINT, text BINARY"
    texts_df = create_small_df(
        clone_session(spark, SESSION_SETTINGS),
        [(0, 1, 6, hashes), (1, 0, 6, hashes)],
        schema,
    )
    counts_df = (
        NgramPartition(1).counts(texts_df, tasks=1).select("suffix", "count", "uses")
    )
    assert_same_rows(collect_rows(counts_df), [(4, 3, 6), (5, 2, 4), (6, 1, 2)])


def test_null_and_blank_documents_have_zero_score_and_null_perplexity(spark):
    scores_df = compute_backoff_scores(
        make_documents_df(spark, [(1, None), (2, ""), (3, " \n")])
    )
    assert_same_rows(
        collect_rows(scores_df), [(doc_id, 0, 0, 0.0, None) for doc_id in (1, 2, 3)]
    )


def test_merged_join_aggregates_repeated_words_per_document(spark):
    session = clone_session(spark, SESSION_SETTINGS)
    hashes = np.array([5, 5, 6, 5, 5], np.uint64)
    schema = "row_id BIGINT, own INT, n_words BIGINT, text BINARY"
    texts_df = create_small_df(
        session, [(0, 1, 5, hashes.tobytes()), (1, 1, 3, hashes[2:].tobytes())], schema
    ).coalesce(1)
    lookup_df = create_small_df(session, [(5, 6)], "key BIGINT, uses BIGINT")
    joined_df = (
        NgramPartition(1)
        .joined(texts_df, lookup_df, size=8, tasks=2, merged=True)
        .select("row_id", "is_first", "times")
    )
    assert_same_rows(
        collect_rows(joined_df), [(0, True, 1), (0, False, 3), (1, False, 2)]
    )
