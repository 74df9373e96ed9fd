"""Test transfer patterns on sample rows and compare approximate results with exact values."""

import math

from paywarden.functions.wording import Phrasebook
from paywarden.plans import transfers
from paywarden.queries.statements import statement
from paywarden.queries.transfers import (
    approx_counterparty_counts,
    approx_hub_thresholds,
)
from tests.comparing import connect_duckdb
from tests.samples import make_input_df


def make_transfers_df(spark, *rows):
    columns = ("source_account_id", "destination_account_id", "amount")
    return make_input_df(
        spark, "account_transfers", [dict(zip(columns, row)) for row in rows]
    )


def test_reciprocal_pairs_require_distinct_accounts_and_transfers_in_both_directions(
    spark,
):
    rows = [
        ("B", "A", 5.0),
        ("A", "B", None),
        ("A", "A", 1.0),
        ("A", "A", 1.0),
        ("A", "C", 1.0),
    ]
    rows += [("A", None, 1.0), (None, "A", 1.0)]
    accounts_df = make_input_df(
        spark,
        "accounts",
        [
            {"account_id": "A", "customer_id": customer_id}
            for customer_id in ("C2", None, "C1")
        ],
    )
    pairs_df = transfers.find_reciprocal_pairs(
        transfers.aggregate_pair_flows(make_transfers_df(spark, *rows)), accounts_df
    )
    assert pairs_df.collect() == [("A", "B", "C1", None, 2, 5.0, 5.0, 44.01)]


def test_empty_input_returns_empty_patterns_with_all_columns(spark):
    patterns_df = transfers.find_patterns(
        make_transfers_df(spark), make_input_df(spark, "accounts", [])
    )
    described_df = transfers.describe_patterns(
        transfers.PATTERN_IDS.assign(patterns_df), Phrasebook()
    )
    assert (described_df.count(), len(described_df.columns)) == (0, 12)


def test_approx_hub_thresholds_are_within_rank_tolerance(spark, data_folder):
    measure_sources = {
        "outbound_count": ("sending_accounts", "transfer_count"),
        "outbound_amount": ("sending_accounts", "total_amount"),
        "inbound_sources": ("receiving_accounts", "unique_sources"),
        "inbound_amount": ("receiving_accounts", "total_amount"),
    }
    estimates = {
        row.measure: row for row in approx_hub_thresholds(spark, data_folder).collect()
    }
    assert estimates.keys() == measure_sources.keys()
    for measure, (query_name, column) in measure_sources.items():
        values = sorted(
            connect_duckdb(data_folder).sql(statement(query_name)).df()[column]
        )
        count = len(values)
        assert estimates[measure].account_count == count
        assert (
            values[math.floor(0.949 * count) - 1]
            <= estimates[measure].threshold
            <= values[math.ceil(0.951 * count)]
        )


def test_approx_payer_counts_are_within_tolerance_for_every_payee(spark, data_folder):
    exact_result = connect_duckdb(data_folder).sql("""
        SELECT 'Merchant', merchant_id, count(*), count(DISTINCT account_id) FROM bank_transactions GROUP BY 2
        UNION ALL
        SELECT 'Account', destination_account_id, count(*), count(DISTINCT source_account_id)
        FROM account_transfers GROUP BY 2""")
    exact_counts = {
        row[:3]: row[3] for row in exact_result.fetchall() if row[1] is not None
    }
    approx_counts = {
        row[:3]: row[3]
        for row in approx_counterparty_counts(spark, data_folder).collect()
    }
    assert approx_counts.keys() == exact_counts.keys()
    assert all(
        abs(approx_counts[payee] - count) <= max(0.05 * count, 2)
        for payee, count in exact_counts.items()
    )


def test_approx_payer_counts_are_invariant_to_duplicates_order_and_partitioning(spark):
    payments_df = spark.range(60_000).selectExpr(
        "string(floor(log2(id + 1))) AS merchant_id", "string(id) AS account_id"
    )
    payments_df = payments_df.union(spark.sql("VALUES ('nobody', NULL), ('blank', '')"))

    def collect_payer_counts(df):
        payer_counts_df = transfers.estimate_payer_counts(df, make_transfers_df(spark))
        return dict(payer_counts_df.select("node_id", "payer_count").collect())

    baseline_counts = collect_payer_counts(payments_df.coalesce(1))
    assert baseline_counts == collect_payer_counts(
        payments_df.union(payments_df).repartition(7)
    )
    assert baseline_counts == collect_payer_counts(
        payments_df.repartition(1).sort("account_id")
    )
    assert (baseline_counts["nobody"], baseline_counts["blank"]) == (0, 1)
    assert all(
        abs(baseline_counts[str(power)] - 2**power) <= 0.05 * 2**power
        for power in range(15)
    )
