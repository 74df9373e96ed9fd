"""Tests for MinHash near-deduplication against brute-force pairwise Jaccard similarity."""

import random
from itertools import combinations

import numpy as np
import pytest

from paywarden.llm import near_dedup
from paywarden.llm.linking import BlockLimits, find_spanning_edges
from paywarden.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    generate_text,
    brute_force_components,
)


def make_corpus() -> list[tuple]:
    """Build unrelated texts, a chain of edits, a near-threshold cluster, boilerplate-heavy texts and exact ties."""
    texts = [generate_text(seed, 20 + 7 * seed) for seed in range(60)]
    texts.append(generate_text(100, 400))
    for step in range(12):
        texts.append(replace_random_words(texts[-1], step, 7))
    texts += [
        replace_random_words(generate_text(101, 150), seed, 1 + seed % 9)
        for seed in range(90)
    ]
    texts += [
        f"{generate_text(102, 24)} {generate_text(seed, seed % 7)}"
        for seed in range(200, 240)
    ]
    for length in (10, 50, 80, 1_000):
        words = [f"u{length}x{pos}" for pos in range(length + 4)]
        texts += [" ".join(words[: 4 * length // 5 + extra]) for extra in (1, 4)]
        texts += [" ".join(words[: length + extra]).upper() for extra in (1, 4)]
    random.Random(0).shuffle(texts)
    return [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (9_100, generate_text(1, 27)),
        (9_100, generate_text(2, 34)),
    ]


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_dedup(rows: list[tuple], width: int) -> list[tuple]:
    shingle_sets = [(doc_id, get_shingles(text, width)) for doc_id, text in rows]
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(candidates, 2)
        if 180 * len(a & b) >= 80 * (len(a) + len(b))
    ]
    components = brute_force_components((doc_id for doc_id, _ in rows), edges)
    return [
        (doc_id, len(shingles), components[doc_id], components[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


@pytest.mark.parametrize(
    ("width", "block_size"), [(2, BlockLimits()), (5, BlockLimits(rows=8))]
)
def test_components_match_brute_force(spark, width, block_size):
    result_df = find_near_duplicates(
        make_documents_df(spark, make_corpus()), SimilarityConfig(width), block_size
    )
    assert result_df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert_same_rows(collect_rows(result_df), brute_force_dedup(make_corpus(), width))


def test_pairs_match_at_threshold_but_not_below(spark):
    rows = []
    for scale in range(1, 120):
        for pair, overlap in enumerate((4 * scale, 4 * scale - 1)):
            words = [f"{scale}x{pair}x{pos}" for pos in range(5 * scale)]
            offset = scale * (scale % 3) // 2
            rows += [
                (len(rows), " ".join(words[: offset + overlap])),
                (len(rows) + 1, " ".join(words[offset:])),
            ]
    dropped_df = find_near_duplicates(
        make_documents_df(spark, rows), SimilarityConfig(shingle_words=1)
    ).filter("NOT kept")
    assert sorted(row.doc_id for row in dropped_df.collect()) == list(
        range(1, len(rows), 4)
    )


def test_drop_near_duplicates_keeps_one_full_row_per_component(spark):
    input_df = make_documents_df(spark, make_corpus())
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.dtypes == input_df.dtypes
    expected = {
        (doc_id,)
        for doc_id, _, _, is_kept in brute_force_dedup(make_corpus(), 5)
        if is_kept
    }
    assert_same_rows(collect_rows(deduped_df.select("doc_id")), [*expected, (None,)])


def test_group_of_similar_documents_needs_about_one_comparison_each(spark):
    comparisons = spark.sparkContext.accumulator(0)

    def always_match(left, _):
        comparisons.add(len(left))
        return np.ones(len(left), bool)

    members_df = spark.range(5_000).selectExpr(
        "0L AS group", "id AS doc_id", "X'00' AS payload"
    )
    edges_df = find_spanning_edges(
        members_df, lambda _: always_match, BlockLimits(rows=100)
    )
    assert (
        edges_df.count(),
        edges_df.select("target").distinct().count(),
        comparisons.value,
    ) == (4_999, 1, 4_999)


@pytest.mark.parametrize("pages", [200, 400])
def test_shuffled_text_count_scales_linearly_for_templated_pages(
    spark, monkeypatch, pages
):
    rows_received = spark.sparkContext.accumulator(0)
    original_by_jaccard = near_dedup._by_jaccard

    def by_jaccard_spy(similarity, rows):
        rows_received.add(len(rows))
        return original_by_jaccard(similarity, rows)

    monkeypatch.setattr(near_dedup, "_by_jaccard", by_jaccard_spy)
    template = " ".join(f"shared{pos}" for pos in range(750))
    rows = [
        (page, " ".join([template, *(f"own{page}x{pos}" for pos in range(250))]))
        for page in range(pages)
    ]
    result_df = find_near_duplicates(
        make_documents_df(spark, rows),
        SimilarityConfig(shingle_words=2),
        BlockLimits(rows=25),
    )
    assert result_df.filter("kept").count() == pages
    assert pages / 2 < rows_received.value < 1.1 * pages


def test_rejects_threshold_too_low_for_minhash():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0.1)
