"""Test benchmark decontamination and the FM-index against brute-force search."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paywarden.llm.decontamination import decontaminate
from paywarden.llm.fm_index import FmIndex, build_suffix_array
from paywarden.operators.frames import create_small_df
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text

# Synthetic benchmark items covering typical, short, empty, overlapping, duplicate and null-ID cases.
BENCHMARK_ITEMS = [
    *((item_id, generate_text(100 + item_id, 25)) for item_id in range(12)),
    (20, "Solo!"),
    (21, "it's É"),
    (22, " ... "),
    (23, None),
    (24, generate_text(100, 14)),
    (24, generate_text(-3, 12)),
    (24, generate_text(-3, 12)),
    (25, "la " * 12),
    (None, generate_text(-4, 10)),
]


def make_benchmark_df(spark, items):
    return create_small_df(spark, items, "item_id BIGINT, text STRING").selectExpr(
        "*", "'x' AS spans", "0 AS doc_id"
    )


def brute_force_decontaminate(text: str | None, items: list, width: int) -> tuple:
    def tokenize(raw_text: str | None) -> list[re.Match]:
        return list(
            re.finditer(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (raw_text or "").encode().lower()
            )
        )

    item_ids_by_ngram = {}
    for item_id, item_text in items:
        words = [token[0] for token in tokenize(item_text)]
        for start in range(max(len(words) - width, 0) + bool(words)):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + width]), set()
            ).add(item_id)
    tokens = tokenize(text)
    hits = set()
    matched_ids = set()
    words = [token[0] for token in tokens]
    for length in set(map(len, item_ids_by_ngram)):
        for start in range(len(words) - length + 1):
            if item_ids := item_ids_by_ngram.get(tuple(words[start : start + length])):
                hits.update(range(start, start + length))
                matched_ids |= item_ids
    spans = list(
        zip(
            sorted(i for i in hits if i - 1 not in hits),
            sorted(i + 1 for i in hits if i + 1 not in hits),
        )
    )
    cleaned_bytes = bytearray((text or "").encode())
    for start, end in reversed(spans):
        del cleaned_bytes[tokens[start].start() : tokens[end - 1].end()]
    return (
        len(words),
        len(hits),
        sorted(map(str, matched_ids - {None})),
        spans,
        cleaned_bytes.decode(),
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), max_size=300), st.integers(1, 20))
def test_fm_index_locates_all_phrase_occurrences(sequence, sample_rate):
    sequence = [*sequence, 5, *sequence]
    terminated = [*sequence, 0]
    assert build_suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda start: terminated[start:]
    )
    index = FmIndex(np.array(sequence), sample_rate)
    phrases = [[1], [4], [2, 1], [3, 3, 3], sequence[:40], [5, 1]]
    lengths = np.array(list(map(len, phrases)))
    for phrase, low, high in zip(
        phrases, *index.search(np.concatenate(phrases), np.cumsum(lengths), lengths)
    ):
        expected = [
            start
            for start in range(len(sequence))
            if sequence[start : start + len(phrase)] == phrase
        ]
        assert sorted(index.locate(np.arange(low, high))) == expected


@pytest.mark.parametrize(
    ("width", "block_bytes"), [(10, 1 << 20), (10, 1_000), (3, 1 << 20)]
)
def test_spans_item_ids_and_cleaned_text_match_brute_force(spark, width, block_bytes):
    item_words = [text.split() for _, text in BENCHMARK_ITEMS[:12]]
    texts = [
        f"{generate_text(1, 30)} «{BENCHMARK_ITEMS[0][1]}» {generate_text(2, 30)}",
        "Intro: " + ",\n".join(item_words[1]).upper() + ". The end.",
        " ".join(item_words[2][:9] + ["gap"] + item_words[2][9:18]),
        " ".join(
            item_words[2][:10] + item_words[10][5:] + ["gap"] + item_words[2][:10]
        ),
        " ".join(item_words[3][:6]),
        " ".join(item_words[3][6:12]),
        "la " * 5_000,
        "IT_s É, it's é",
        *(
            f"{generate_text(seed, 20_000)} {'x' * 2_000_000} {BENCHMARK_ITEMS[seed][1]} {BENCHMARK_ITEMS[seed + 1][1]}"
            for seed in range(5)
        ),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    cleaned_df = decontaminate(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, BENCHMARK_ITEMS),
        width,
        block_bytes,
    )
    expected = [
        (doc_id, *brute_force_decontaminate(text, BENCHMARK_ITEMS, width))
        for doc_id, text in rows
    ]

    def sort_key(row: tuple) -> tuple:
        return row[0] is None, row[:4]

    assert sorted(cleaned_df.collect(), key=sort_key) == sorted(expected, key=sort_key)


def test_shared_phrase_reports_all_matching_item_ids(spark):
    items = [
        (item_id, f"{generate_text(1, 12)} own{item_id}") for item_id in range(300)
    ]
    cleaned_df = decontaminate(
        make_documents_df(spark, enumerate([generate_text(1, 12)] * 200)),
        make_benchmark_df(spark, items),
    )
    assert cleaned_df.selectExpr(
        "n_hit", "size(item_ids)", "text"
    ).distinct().collect() == [(12, 300, "")]


def test_handles_empty_inputs(spark):
    assert (
        decontaminate(
            make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert decontaminate(
        make_documents_df(spark, [(1, None)]), make_benchmark_df(spark, BENCHMARK_ITEMS)
    ).collect() == [(1, 0, 0, [], [], "")]
    assert decontaminate(
        make_documents_df(spark, [(1, "A b")]), make_benchmark_df(spark, [])
    ).collect() == [(1, 2, 0, [], [], "A b")]
