"""Tests for enrichment and rule-based scoring using handwritten sample rows."""

from paywarden.plans.enrichment import enrich
from paywarden.plans.rules import RULES, Rule, score_transactions
from paywarden.sources.schemas import RISK_FLAGS
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import make_input_dfs, make_payment

RULE_RESULT_COLUMNS = (
    "rule_based_risk_score",
    "risk_band",
    "alert_priority",
    "reason_count",
    "reason_codes",
)


def enriched(spark, payments, **master_data):
    tables = make_input_dfs(spark, bank_transactions=payments, **master_data)
    return enrich(tables["bank_transactions"], tables)


def test_enrichment_is_the_same_with_and_without_watchlist_broadcast(
    spark, cluster_like
):
    payments = [
        make_payment(),
        make_payment(customer_id=None, merchant_id=None),
        make_payment(customer_id="", merchant_id="M9"),
    ]
    master_data = {
        "customers": [
            {"customer_id": key, "full_name": name}
            for key, name in zip(["C1", "C1", None, ""], "wxyz")
        ],
        "watchlist": [
            {"entity_id": "C1", "watchlist_type": "payer"},
            {"entity_id": "C1", "watchlist_type": None},
            {"entity_id": "M1", "watchlist_type": "payee"},
            {"entity_id": None, "watchlist_type": "nobody"},
        ],
    }
    expected = [
        ("C1", name, 1, watchlist_type)
        for name in "wx"
        for watchlist_type in ("payer", "payee")
    ]
    expected += [(None, None, 0, None), ("", "z", 0, None)]
    for session in (spark, cluster_like):
        columns = ("customer_id", "full_name", "watchlist_match_flag", "watchlist_type")
        assert_same_rows(
            collect_rows(enriched(session, payments, **master_data).select(*columns)),
            expected,
        )


def test_nulls_invalid_flags_and_near_misses_trigger_no_rules(spark):
    payments = [
        make_payment(),
        {},
        make_payment(
            pep_flag=2,
            kyc_issue_flag=-1,
            amount=4999.99,
            channel="atm",
            merchant_category="Gambling ",
        ),
    ]
    results = (
        score_transactions(enriched(spark, payments))
        .select(*RULE_RESULT_COLUMNS)
        .collect()
    )
    assert results == [(0, "Low", "No Alert", 1, "NO_MAJOR_RULE_TRIGGERED")] * 3


def test_score_is_capped_but_all_reason_codes_are_listed(spark):
    all_flags = dict.fromkeys(RISK_FLAGS, 1)
    risky_payment = make_payment(
        **all_flags,
        amount=1e4,
        merchant_category="Gambling",
        channel="API",
        status="Failed"
    )
    result = (
        score_transactions(
            enriched(spark, [risky_payment], watchlist=[{"entity_id": "M1"}])
        )
        .select(*RULE_RESULT_COLUMNS)
        .first()
    )
    reason_codes = [
        rule.code for rule in RULES if rule.code != "ELEVATED_MERCHANT_CATEGORY"
    ]
    assert result == (100, "Critical", "P1", 16, "; ".join(reason_codes))


def test_master_data_pep_flag_does_not_trigger_combination_rule(spark):
    enriched_df = enriched(
        spark,
        [make_payment(high_amount_flag=1)],
        customers=[{"customer_id": "C1", "pep_flag": 1}],
    )
    result = score_transactions(enriched_df).select(*RULE_RESULT_COLUMNS).first()
    assert result == (40, "Medium", "P3", 2, "PEP_CUSTOMER; HIGH_AMOUNT_TRANSACTION")


def test_supports_custom_rules(spark):
    rule_set = (*RULES, Rule("WHOLE_THOUSANDS", 30, "amount % 1000 = 0"))
    result = (
        score_transactions(enriched(spark, [make_payment(amount=2000.0)]), rule_set)
        .select(*RULE_RESULT_COLUMNS)
        .first()
    )
    assert result == (30, "Medium", "P3", 1, "WHOLE_THOUSANDS")
