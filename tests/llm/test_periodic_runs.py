"""Tests for periodic runs and the underlying longest common extension (LCE) index against brute force."""

import random
from itertools import groupby, product

import numpy as np
import pytest

from paywarden.llm.extensions import DIFFERENCE_COVER, MODULUS, LceIndex
from paywarden.llm.periodic_runs import RunThresholds, collapse_periodic_runs
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text


def brute_force_runs(
    words: list, thresholds: RunThresholds = RunThresholds()
) -> list[tuple[int, int, int]]:
    runs = []
    for period in range(1, len(words) // thresholds.min_repeats + 1):
        start = 0
        for is_match, group in groupby(a == b for a, b in zip(words, words[period:])):
            span = words[start : start + (count := len(list(group))) + period]
            if is_match and len(span) >= max(
                thresholds.min_words, thresholds.min_repeats * period
            ):
                if not any(span[shift:] == span[:-shift] for shift in range(1, period)):
                    runs.append((start, len(span), period))
            start += count
    return sorted(runs, key=lambda run: (run[0], run[2]))


def brute_force_collapse_runs(
    words: list[bytes], runs: list[tuple[int, int, int]]
) -> str:
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return b" ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    ).decode()


def fibonacci_word(length: int) -> str:
    previous, current = "a", "ab"
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


def looping(seed: int) -> str:
    """Generate text with periodic runs that are nested, adjacent or truncated mid-period."""
    rng, words = random.Random(seed), []
    for _ in range(rng.randint(1, 5)):
        unit = words[-rng.randint(1, 70) :] + rng.choices("abA", k=rng.randint(1, 4))
        words += (unit * 40)[: int(len(unit) * rng.uniform(1, 4)) + rng.randint(0, 30)]
    return " ".join(words)


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % MODULUS for a, b in product(DIFFERENCE_COVER, DIFFERENCE_COVER)
    } == set(range(MODULUS))


@pytest.mark.parametrize(
    "text",
    [
        "ab",
        "a" * 57,
        "a" * 400,
        "abc" * 150 + "b",
        fibonacci_word(500),
        looping(3)[:600],
    ],
)
def test_lce_lengths_match_brute_force(text):
    symbols = np.array(list(text.encode()), np.int32)
    expected = np.zeros((len(text) + 1, len(text) + 1), int)
    for pos in reversed(range(len(text))):
        expected[pos, :-1] = (symbols == symbols[pos]) * (expected[pos + 1, 1:] + 1)
    left, right = np.nonzero(~np.eye(len(text) + 1, dtype=bool))
    assert np.array_equal(LceIndex(symbols).lengths(left, right), expected[left, right])


@pytest.mark.parametrize(
    "size", [RunThresholds(), RunThresholds(min_words=2, min_repeats=2)]
)
def test_runs_and_collapsed_texts_match_brute_force(spark, size):
    boundary_texts = [
        "x " * 23,
        "x " * 24,
        "x\n" * 24,
        " ".join("abcdefghi" * 3),
        " ".join("abcdefghi" * 3)[:-2],
    ]
    texts = [*map(looping, range(120)), " ".join(fibonacci_word(900)), *boundary_texts]
    rows = [*enumerate(texts), *(row for row in EDGE_CASE_ROWS if row[0] != 9_006)]
    results = collapse_periodic_runs(make_documents_df(spark, rows), size).collect()
    assert [row.doc_id for row in results] == [doc_id for doc_id, _ in rows]
    for row, (_, text) in zip(results, rows):
        words = (text or "").encode().split()
        runs = brute_force_runs(words, size)
        assert (row.n_words, row.runs, row.text) == (
            len(words),
            runs,
            brute_force_collapse_runs(words, runs),
        )
        assert row.strongest_run == max(
            runs, key=lambda run: run[1] / run[2], default=None
        )


def test_long_texts_are_searched_without_truncation(spark):
    unit = " ".join(f"u{i}" for i in range(20_000))
    rows = [
        (1, f"{generate_text(1, 60_000)} {unit} {unit} {unit} end"),
        (2, "x " * 300_000),
    ]
    first, second = collapse_periodic_runs(make_documents_df(spark, rows)).collect()
    assert (first.runs, first.text) == (
        [(60_000, 60_000, 20_000)],
        f"{generate_text(1, 60_000)} {unit} end",
    )
    assert (second.runs, second.text) == ([(0, 300_000, 1)], "x")


def test_handles_empty_input_and_null_text(spark):
    assert collapse_periodic_runs(make_documents_df(spark, [])).collect() == []
    assert collapse_periodic_runs(make_documents_df(spark, [(1, None)])).collect() == [
        (1, 0, [], None, "")
    ]
