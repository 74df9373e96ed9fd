"""Test language identification, and check the forward algorithm against exhaustive segmentation."""

import math
import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from paywarden.llm.language import SMOOTHING, fit_language_model, identify_languages
from paywarden.llm.segmentation import Segmenter
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df

PIECES = [
    *(bytes([byte]) for byte in range(256)),
    b" a",
    b"ab",
    b"ba",
    b"aba",
    b" abab",
    b"bb",
    "é".encode(),
    b"kiki",
]
PROBABILITIES = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)))

# Two synthetic languages.
SYLLABLES = {"aa": ("ab", "ba", "é", "bb"), "kk": ("ki", "ko", "ab", "u")}


def enumerate_segmentations(text: bytes) -> Iterator[list[int]]:
    if not text:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if text.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(text[len(piece) :])
            )


def generate_language_text(language: str, seed: int, words: int = 12) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(words)
    )


def test_likelihood_equals_sum_over_all_segmentations():
    texts = ["ababa abba", "É\tAB,kiki", "", "kik 東"]
    segmenter = Segmenter(PIECES)
    spans, span_offsets = segmenter.spans(texts)
    span_log_likelihoods = segmenter.lattice(spans.dictionary).log_likelihoods(
        np.log(PROBABILITIES)
    )
    normalized_texts = [" ababa abba", " é ab,kiki", " ", " kik 東"]
    likelihoods = [
        sum(
            PROBABILITIES[piece_ids].prod()
            for piece_ids in enumerate_segmentations(text.encode())
        )
        for text in normalized_texts
    ]
    assert np.add.reduceat(
        span_log_likelihoods[spans.indices], span_offsets
    ) == pytest.approx(np.log(likelihoods))


def test_expected_counts_weight_segmentations_by_probability():
    span_counts = {b" ababa": 3, b"bba": 1, b"x": 2}
    expected = np.zeros(len(PIECES))
    for span, occurrences in span_counts.items():
        probs = {
            tuple(piece_ids): PROBABILITIES[piece_ids].prod()
            for piece_ids in enumerate_segmentations(span)
        }
        for piece_ids, prob in probs.items():
            np.add.at(
                expected, list(piece_ids), occurrences * prob / sum(probs.values())
            )
    lattice = Segmenter(PIECES).lattice(pa.array(list(span_counts)))
    assert lattice.expected_counts(
        np.log(PROBABILITIES), np.array(list(span_counts.values()))
    ) == pytest.approx(expected)


def test_texts_without_whitespace_match_single_forward_pass_at_any_length():
    texts = ["ab" * 5_000, *("ab" * repeats + "ba" for repeats in range(60))]
    segmenter = Segmenter(PIECES)
    piece_log_probs = dict(zip(PIECES, np.log(PROBABILITIES)))

    def run_forward_pass(text: bytes) -> float:
        log_alpha = [0.0]
        for end in range(1, len(text) + 1):
            starts = [
                start
                for start in range(max(end - 5, 0), end)
                if text[start:end] in piece_log_probs
            ]
            log_alpha.append(
                np.logaddexp.reduce(
                    [
                        log_alpha[start] + piece_log_probs[text[start:end]]
                        for start in starts
                    ]
                )
            )
        return log_alpha[-1]

    spans, span_offsets = segmenter.spans(texts)
    lattice = segmenter.lattice(spans.dictionary)
    span_ids = spans.indices.to_numpy()
    text_log_likelihoods = np.add.reduceat(
        lattice.log_likelihoods(np.log(PROBABILITIES))[span_ids], span_offsets
    )
    assert text_log_likelihoods == pytest.approx(
        [run_forward_pass(f" {text}".encode()) for text in texts], rel=1e-12
    )
    expected_bytes = lattice.expected_counts(
        np.log(PROBABILITIES), np.bincount(span_ids)
    ) @ list(map(len, PIECES))
    assert expected_bytes == pytest.approx(sum(len(text) + 1 for text in texts))


def test_fit_and_prediction_match_brute_force_expectation_maximisation(spark):
    examples = [
        (seed, generate_language_text(lang, seed, words=1), lang)
        for seed in range(5)
        for lang in SYLLABLES
    ][1:]

    def score_segmentations(
        text: str, probs: np.ndarray
    ) -> list[tuple[list[int], float]]:
        return [
            (piece_ids, probs[piece_ids].prod())
            for piece_ids in enumerate_segmentations(f" {text}".encode())
        ]

    probs_by_lang = dict.fromkeys(SYLLABLES, np.full(len(PIECES), 1 / len(PIECES)))
    for _ in range(2):
        counts_by_lang = {lang: np.zeros(len(PIECES)) for lang in SYLLABLES}
        for _, text, lang in examples:
            segmentations = score_segmentations(text, probs_by_lang[lang])
            for piece_ids, prob in segmentations:
                np.add.at(
                    counts_by_lang[lang],
                    piece_ids,
                    prob / sum(p for _, p in segmentations),
                )
        probs_by_lang = {
            lang: (1 - SMOOTHING) * counts / counts.sum() + SMOOTHING / len(PIECES)
            for lang, counts in counts_by_lang.items()
        }
    model = fit_language_model(
        make_documents_df(spark, examples, "lang STRING"), PIECES, iterations=2
    )
    assert np.exp(model.log_probabilities) == pytest.approx(
        np.array(list(probs_by_lang.values()))
    )

    texts = ["ab", "abab", "u ba", "z"]
    priors = {"aa": 4, "kk": 5}
    for text, prediction in zip(
        texts,
        identify_languages(make_documents_df(spark, enumerate(texts)), model).collect(),
    ):
        joint = {
            lang: priors[lang]
            * sum(prob for _, prob in score_segmentations(text, probs_by_lang[lang]))
            for lang in SYLLABLES
        }
        assert prediction.lang_pred == max(joint, key=joint.get)
        assert prediction.score == pytest.approx(
            max(joint.values()) / sum(joint.values())
        )


def test_classifies_unseen_texts_and_marks_texts_without_letters_undetermined(spark):
    examples = [
        (seed, generate_language_text(lang, seed), lang)
        for seed in range(20)
        for lang in SYLLABLES
    ]
    examples += [
        (1, "12 !", "digits"),
        (2, None, "nothing"),
        *((*row, None) for row in EDGE_CASE_ROWS),
    ]
    model = fit_language_model(
        make_documents_df(spark, examples, "lang STRING"), PIECES
    )
    assert model.languages == list(SYLLABLES)
    assert np.exp(model.log_probabilities).sum(axis=1) == pytest.approx(1)

    mixed_language_text = f"{generate_language_text('aa', 1, 2_000)} {generate_language_text('kk', 1, 9_000)}"
    rows = [
        (1, generate_language_text("aa", 99).upper()),
        (2, generate_language_text("kk", 99)),
        (3, mixed_language_text),
        (4, "12 + 3"),
        *EDGE_CASE_ROWS,
    ]
    predictions = identify_languages(make_documents_df(spark, rows), model).collect()
    assert len(predictions) == len(rows)
    assert {row.doc_id: row.lang_pred for row in predictions}.items() >= {
        1: "aa",
        2: "kk",
        3: "kk",
    }.items()
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {
        4,
        9_000,
        9_001,
        9_002,
    }
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 <= row.score <= 1
        for row in predictions
    )
    assert identify_languages(make_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("languages", "expected"), [([], ("und", 0)), (["b", "a"], ("a", 0.5))]
)
def test_empty_training_set_predicts_undetermined_and_ties_break_alphabetically(
    spark, languages, expected
):
    train_df = make_documents_df(
        spark, [(1, "abba", lang) for lang in languages], "lang STRING"
    )
    prediction = identify_languages(
        make_documents_df(spark, [(1, "abba")]), fit_language_model(train_df, PIECES, 1)
    ).first()
    assert prediction.lang_pred == expected[0] and math.isclose(
        prediction.score, expected[1]
    )
