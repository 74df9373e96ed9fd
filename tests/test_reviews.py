"""Tests that review lists apply their row limit before exploding rows into every matching list."""

from paywarden.operators.lineage import staged
from paywarden.reports import reviews
from tests.comparing import assert_same_rows, collect_rows
from tests.plans import get_plan


def test_limit_is_applied_before_explode_without_changing_results(spark, monkeypatch):
    review = reviews.REVIEWS["anomalies"].choosing(limit=3)
    plans = []
    scores_df = spark.range(200).selectExpr(
        *(
            f"string(id) AS {name}"
            for name in (
                "transaction_id",
                "customer_id",
                "merchant_id",
                "ml_reason_codes",
            )
        ),
        "double(id % 17) AS amount",
        "int(id % 11) AS rule_based_risk_score",
        "double(id % 23) AS anomaly_score_percentile",
        "elt(int(id % 3 + 1), 'High', 'Low', NULL) AS ml_anomaly_band",
        "elt(int(id % 4 + 1), 'ML Only', 'Rule Only', 'All', NULL) AS combined_risk_signal",
    )
    monkeypatch.setattr(
        reviews, "staged", lambda df: plans.append(get_plan(df)) or staged(df)
    )
    tables = {review.listing.table: scores_df}
    columns = ("signal_filter", "band_filter", "position", "transaction_id")
    actual_df = review.lists(tables)
    expected_df = review.choosing(limit=None).lists(tables).filter("position <= 3")
    assert plans[0].rindex("WindowGroupLimit") > plans[0].rindex("Generate")
    assert_same_rows(
        collect_rows(actual_df.select(*columns, "match_count")),
        collect_rows(expected_df.select(*columns, "match_count")),
    )
