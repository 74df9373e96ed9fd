"""Tests that including or excluding a large key set shuffles little more than the matching rows."""

import pytest

from paywarden.operators.joins import salted_lookup_joins
from paywarden.operators.sieve import Sieve
from paywarden.plans.explanations import score_evidence
from paywarden.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows, collect_rows
from tests.plans import count_shuffled_rows


@pytest.fixture
def session(spark):
    """Return a session whose broadcast threshold is too low for a few thousand keys."""
    session = spark.newSession()
    for setting in (
        "spark.sql.autoBroadcastJoinThreshold",
        "spark.sql.adaptive.autoBroadcastJoinThreshold",
    ):
        session.conf.set(setting, "8k")
    return session


def make_key_value_df(session, end: int, step: int = 1):
    return session.range(0, end, step).selectExpr(
        "concat('T', id) AS key", "id AS value"
    )


def test_reading_amended_table_avoids_full_shuffle(session, tmp_path):
    warehouse = Warehouse(session, str(tmp_path))
    warehouse.replace("numbers", make_key_value_df(session, 60_000))
    warehouse.amend(
        "numbers",
        "key",
        make_key_value_df(session, 60_000, step=30).selectExpr(
            "key", "-value AS value"
        ),
        {},
    )
    amended_df = warehouse["numbers"]
    assert count_shuffled_rows(amended_df) < 12_000
    assert dict(amended_df.collect()) == {
        f"T{n}": n if n % 30 else -n for n in range(60_000)
    }
    assert amended_df.count() == 60_000


@pytest.mark.parametrize(
    ("how", "null_is_key", "side_type"),
    [
        ("left_semi", True, "BIGINT"),
        ("left_anti", True, "BIGINT"),
        ("left_anti", False, "BIGINT"),
        ("left_semi", False, "INT"),
    ],
)
def test_prefiltered_join_matches_plain_join_on_duplicates_and_nulls(
    session, how, null_is_key, side_type
):
    df = session.range(12_000).selectExpr("IF(id % 4 = 0, NULL, id DIV 2) AS key")
    lookup_df = session.range(3_000).selectExpr(
        f"{side_type}(nullif(id DIV 2 * 3, 0)) AS key"
    )
    joined_df = salted_lookup_joins(
        df, [(lookup_df, "key")], how, null_is_key, few_match=True
    )
    join_condition = (
        df.key.eqNullSafe(lookup_df.key) if null_is_key else df.key == lookup_df.key
    )
    assert_same_rows(
        collect_rows(joined_df), collect_rows(df.join(lookup_df, join_condition, how))
    )


def test_prefilter_stays_within_broadcast_threshold(session, cluster_like):
    assert (
        Sieve.of(make_key_value_df(session, 20_000), "key").blocks.count() * 512 <= 8192
    )
    assert Sieve.of(make_key_value_df(session, 100_000), "key") is None
    assert Sieve.of(make_key_value_df(cluster_like, 10), "key") is None


def test_prefiltered_left_join_preserves_duplicates_nulls_and_unmatched_rows(session):
    df = session.range(30_000).selectExpr("IF(id % 50 = 0, NULL, id DIV 2) AS key")
    lookup_df = session.range(3_000).selectExpr(
        "nullif(id DIV 2 * 3, 0) AS key", "id AS detail"
    )
    joined_df = salted_lookup_joins(df, [(lookup_df, "key")], few_match=True)
    assert count_shuffled_rows(joined_df) < 10_000
    assert_same_rows(
        collect_rows(joined_df), collect_rows(df.join(lookup_df, "key", "left"))
    )


def test_shuffles_only_scores_that_may_match_a_reconciliation_break(session):
    scores_df = make_key_value_df(session, 60_000).selectExpr(
        "key AS transaction_id", "IF(value = 1, 50, 0) rule_based_risk_score"
    )
    breaks_df = make_key_value_df(session, 60_000, step=30).selectExpr(
        "key AS transaction_id", "'MISSING_IN_A' AS break_type"
    )
    evidence_df = score_evidence(scores_df, breaks_df).select(
        "transaction_id", "main_trigger"
    )
    assert count_shuffled_rows(evidence_df) < 10_000
    expected_breaks = [
        (f"T{index}", "Reconciliation Only") for index in range(0, 60_000, 30)
    ]
    assert_same_rows(collect_rows(evidence_df), [("T1", "Rule Only"), *expected_breaks])
