"""Tests for SQL expression helpers: literals, exact arithmetic and text formatting."""

from datetime import datetime

import pytest

from paywarden.functions.exact import to_decimal, mean, exact_sum
from paywarden.functions.expressions import literal, contains_text
from paywarden.functions.grading import RULE_THRESHOLDS
from paywarden.functions.wording import (
    MAX_PHRASES,
    Phrasebook,
    render_template,
    format_phrase_list,
)
from paywarden.operators.frames import coerce_columns, create_small_df
from paywarden.plans.anomalies import MODEL_REASON_CONDITIONS, DEFAULT_MODEL_REASON
from paywarden.plans.reconciliation import DISCREPANCY_CONDITIONS
from paywarden.plans.rules import DEFAULT_RULE_REASON, RULES


def evaluate(spark, *expressions):
    return list(spark.range(1).selectExpr(*expressions).first())


def test_literals_round_trip_through_sql_parser(spark):
    values = [
        "plain",
        "",
        "it's",
        "back\\slash",
        "${env:HOME}",
        "'); --",
        "line\nbreak",
        "Zoë 東京",
        None,
    ]
    values += [-3, 2**40, -0.1, 1e-9, datetime(2025, 7, 1, 2, 3, 4, 5)]
    assert evaluate(spark, *map(literal, values)) == values


@pytest.mark.parametrize(
    ("amounts", "expected_total", "expected_mean"),
    [
        ([0.1] * 10, 1.0, 0.1),
        ([1.0, 1.01], 2.01, 1.01),
        ([-1.0, -1.01, None], -2.01, -1.01),
        ([100.00000001, 999_999_999_999.99], 1_000_000_000_099.99, 500_000_000_050.0),
        ([45_035_996_273_704.97], 45_035_996_273_704.97, 45_035_996_273_704.97),
        ([0.005, 0.125], 0.14, 0.07),
        ([None], None, None),
    ],
)
def test_sums_and_means_are_exact_and_round_away_from_zero(
    spark, amounts, expected_total, expected_mean
):
    df = create_small_df(spark, [(amount,) for amount in amounts], "amount DOUBLE")
    assert tuple(df.selectExpr(exact_sum("amount"), mean("amount")).first()) == (
        expected_total,
        expected_mean,
    )


def test_amounts_are_formatted_with_two_decimals_and_no_exponent(spark):
    expressions = (
        render_template("{value}", value=to_decimal(literal(value)))
        for value in (0.0, -0.0, -0.05, 12.5, 1.2e10)
    )
    assert evaluate(spark, *expressions) == [
        "0.00",
        "0.00",
        "-0.05",
        "12.50",
        "12000000000.00",
    ]


def test_band_lower_bounds_are_inclusive(spark):
    bands = evaluate(
        spark,
        *(RULE_THRESHOLDS.band(str(score)) for score in (29.99, 30, 54, 55, 74.99, 75)),
    )
    assert bands == ["Low", "Medium", "Medium", "High", "High", "Critical"]


def test_contains_text_is_literal_and_case_insensitive(spark):
    predicates = (
        contains_text(["'x'", "'A Duplicate of 100%'"], text)
        for text in ("dUPLI", "100%", "d_plicate", ".*")
    )
    assert evaluate(spark, *predicates) == [True, True, False, False]


def test_reason_codes_render_as_truncated_phrase_list(spark):
    phrasebook = Phrasebook({"reason.A": "it's odd, really", "rule.B": "not a reason"})
    expressions = (
        format_phrase_list(phrasebook.reasons(literal(codes), 3))
        for codes in ("A", "A; NEW_CODE", "A; B; C; D")
    )
    assert evaluate(spark, *expressions) == [
        "it's odd, really",
        "it's odd, really and new code",
        "it's odd, really, b and c",
    ]


def test_missing_phrase_falls_back_to_default_or_null(spark):
    phrasebook = Phrasebook({"break.default": "Look."})
    lookups = (
        phrasebook.phrase("break", "'X'", "default"),
        phrasebook.phrase("break", "'X'"),
        phrasebook.phrase("rule", "'X'"),
    )
    assert evaluate(spark, *lookups) == ["Look.", None, None]


def test_built_in_phrasebook_covers_every_code():
    reasons = [
        *(rule.code for rule in RULES),
        DEFAULT_RULE_REASON,
        *MODEL_REASON_CONDITIONS,
        DEFAULT_MODEL_REASON,
    ]
    keys = {
        *(f"reason.{code}" for code in reasons),
        *(f"break.{code}" for code in DISCREPANCY_CONDITIONS),
    }
    assert keys <= Phrasebook.built_in().phrases.keys()


def test_oversized_phrasebook_is_rejected(spark):
    with pytest.raises(ValueError, match="at most"):
        Phrasebook.from_table(
            spark.range(MAX_PHRASES + 1).selectExpr(
                "string(id) AS phrase_key", "'' AS phrase"
            )
        )


def test_coerce_columns_fills_missing_null_and_invalid_values(spark):
    df = create_small_df(
        spark,
        [("7", "kept"), ("n/a", None), (None, "kept")],
        "score STRING, note STRING",
    )
    coerced_df = coerce_columns(df, {"score": 0, "band": "Low"})
    assert coerced_df.collect() == [
        (7, "kept", "Low"),
        (0, None, "Low"),
        (0, "kept", "Low"),
    ]
