"""Tests for the raw payment feed: validation, risk flags and upserts into the transactions table."""

from datetime import datetime

from paywarden.jobs import feed as feed_job
from paywarden.plans import feed, flags
from paywarden.queries.rules import feed_rescoring_job
from paywarden.queries.statements import statement
from paywarden.sources.names import CURRENT_TRANSACTIONS, RULE_ALERTS, RULE_SCORES
from paywarden.sources.schemas import RISK_FLAGS
from paywarden.sources.warehouse import Warehouse
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
)
from tests.odd_rows import copy_with_edge_case_rows
from tests.samples import make_feed_line, make_input_df, make_input_dfs, make_payment

VALID_FIELDS = dict(
    zip(
        feed.FEED_FIELDS,
        "T1 2025-07-01T09:30:00 C1 A1 M1 12.50 GBP ATM Purchase Completed".split(),
    )
)


def line(**changes: str) -> str:
    return ",".join((VALID_FIELDS | changes).values())


def parse_feed_lines(spark, lines):
    return feed.parse_lines(
        make_input_df(
            spark,
            "payment_feed",
            [make_feed_line(index, text) for index, text in enumerate(lines)],
        )
    )


# Synthetic lines keyed by expected reject reason; most are deliberately invalid.
LINES_BY_REASON = {
    None: [
        line(),
        line(amount='"7"'),
        line(amount="-0.00"),
        line(currency="", status='""'),
        line(channel='"a\nb"'),
    ],
    "MALFORMED": [
        *(
            None,
            "",
            line()[:30],
            line() + ",extra",
            '"' + line(),
            line().replace(",", ";"),
        ),
        *(
            line(channel='a"b'),
            line(channel='"a"b'),
            line(channel='"a"b"'),
            line(channel='"' + 'x""' * 50_000),
        ),
    ],
    "MISSING_FIELD": [line(transaction_id=""), line(amount='""', currency="XXX")],
    "BAD_TIMESTAMP": [
        line(transaction_timestamp=text)
        for text in (
            "2025-02-29T09:30:00",
            "2025-07-01T24:00:00",
            "2025-07-01T09:30:60",
            "2025-07-01 09:30:00",
        )
    ],
    "BAD_AMOUNT": [
        line(amount=text)
        for text in (
            "NaN",
            "1e3",
            " 5",
            "5\n",
            "5.",
            ".5",
            "5.123",
            "+5",
            "1" * 13,
            "٥",
        )
    ],
    "NEGATIVE_AMOUNT": [line(amount="-0.01", status="?")],
    "BAD_CURRENCY": [line(currency="gbp", status="?")],
    "BAD_STATUS": [line(status="Completed "), line(status="Completed\n")],
}


def test_assigns_first_matching_reject_reason(spark):
    expected = {
        text: reason for reason, lines in LINES_BY_REASON.items() for text in lines
    }
    parsed_rows = parse_feed_lines(spark, [",".join(VALID_FIELDS), *expected]).collect()
    assert {row.line: row.reject_reason for row in parsed_rows} == expected
    assert all(
        row[name] is None
        for row in parsed_rows
        if row.reject_reason
        for name in VALID_FIELDS
    )


def test_fields_are_unquoted_and_cast_but_not_trimmed(spark):
    row = feed.accepted(
        parse_feed_lines(
            spark, [line(customer_id=" C1", channel='"Kiosk ""East"", 4"', status="")]
        )
    ).first()
    timestamp = datetime(2025, 7, 1, 9, 30)
    assert row[2:] == (
        "T1",
        timestamp,
        " C1",
        "A1",
        "M1",
        12.5,
        "GBP",
        'Kiosk "East", 4',
        "Purchase",
        None,
    )


def test_flag_is_set_if_any_duplicate_master_row_matches(spark):
    master_dfs = make_input_dfs(
        spark,
        customers=[
            {"customer_id": "C1", "country": "UK", "kyc_status": "Verified"},
            {
                "customer_id": "C2",
                "country": "UK",
                "kyc_status": "Verified",
                "pep_flag": 2,
            },
            {
                "customer_id": "C2",
                "country": "US",
                "kyc_status": "Failed",
                "pep_flag": 1,
            },
        ],
        merchants=[{"merchant_id": "M1", "merchant_country": "UK"}] * 2,
        watchlist=[{"entity_id": "C2"}, {"entity_id": "C2"}, {"entity_id": None}],
    )
    large_night_payment = {
        "transaction_timestamp": "2025-07-01T04:59:59",
        "amount": "1500.01",
    }
    parsed_df = parse_feed_lines(
        spark,
        [
            line(amount="1500"),
            line(customer_id="C2"),
            line(customer_id="c1", **large_night_payment),
        ],
    )
    flagged_df = flags.screen(
        flags.derive_flags(feed.accepted(parsed_df), master_dfs),
        master_dfs["watchlist"],
    ).orderBy("line_id")
    flag_columns = (*RISK_FLAGS, "suspicious_label", "watchlist_match_flag")
    assert [
        {name for name in flag_columns if row[name]} for row in flagged_df.collect()
    ] == [
        set(),
        {"cross_border_flag", "pep_flag", "suspicious_label", "watchlist_match_flag"},
        {"kyc_issue_flag", "high_amount_flag", "unusual_hour_flag", "suspicious_label"},
    ]


def test_ingest_is_idempotent(spark, warehouse):
    feed_df = make_input_df(
        spark, "payment_feed", [make_feed_line(1, line()), make_feed_line(2, "cut")]
    )
    for _ in range(2):
        feed_job.ingest(warehouse, feed_df)
    assert warehouse[feed_job.ACCEPTED_TABLE].count() == 1
    assert warehouse[feed_job.QUARANTINE_TABLE].drop("received_at").collect() == [
        (2, "day1.csv", "cut", "MALFORMED")
    ]


def test_upsert_is_order_independent_and_idempotent(spark, tmp_path):
    existing_payments = [
        make_payment(transaction_id=txn_id) for txn_id in ("T1", "T1", "T2", "T2", None)
    ]
    older_batch = [
        make_feed_line(9, line(amount="1"), hour=8),
        make_feed_line(2, line(transaction_id="T9", amount="2")),
    ]
    newer_batch = [
        make_feed_line(3, line(amount="3")),
        make_feed_line(4, line(transaction_id="T9", amount="4")),
    ]
    newer_batch.append(make_feed_line(5, line(transaction_id="T2", amount="-5")))
    unchanged_rows = [
        (txn_id, 10.0, "unchanged", None) for txn_id in ("T2", "T2", None)
    ]

    for run_index, batches in enumerate(
        [[older_batch, newer_batch], [newer_batch, older_batch, newer_batch]]
    ):
        warehouse = Warehouse(
            spark,
            str(tmp_path / str(run_index)),
            make_input_dfs(spark, bank_transactions=existing_payments),
        )
        for batch in batches:
            table = feed_job.open_transactions_table(warehouse)
            feed_job.upsert_payments(
                table,
                feed.accepted(
                    feed.parse_lines(make_input_df(spark, "payment_feed", batch))
                ),
            )
        merged_df = table.read().select(
            "transaction_id", "amount", "change_type", "line_id"
        )
        assert_same_rows(
            collect_rows(merged_df),
            [("T1", 3.0, "updated", 3), ("T9", 4.0, "inserted", 4), *unchanged_rows],
        )


def test_incremental_rescoring_matches_full_recompute(spark, data_folder, tmp_path):
    input_dir = copy_with_edge_case_rows(data_folder, tmp_path)
    rescored_df = feed_rescoring_job(spark, input_dir)
    conn = connect_duckdb(input_dir)
    conn.sql(f"CREATE TABLE earlier AS {statement('customer_risk_scores')}")
    conn.sql(f"CREATE TABLE merged AS {statement('merged_transactions')}")
    conn.sql("CREATE OR REPLACE VIEW bank_transactions AS FROM merged")
    conn.sql(
        "CREATE MACRO height(band) AS list_position(['Low', 'Medium', 'High', 'Critical'], band)"
    )
    assert_matches_sql(
        rescored_df,
        conn,
        f"""
        SELECT customer_id, e.alert_count AS previous_alert_count,
               e.customer_rule_based_risk_score AS previous_risk_score, e.customer_risk_band AS previous_risk_band,
               {", ".join(f"l.{name}" for name in rescored_df.columns[4:-1])},
               CASE WHEN e.alert_count IS NULL THEN 'new' WHEN l.alert_count IS NULL THEN 'gone'
                    ELSE ['down', 'same', 'up'][2 + sign(height(l.customer_risk_band) - height(e.customer_risk_band))]
               END AS band_change
        FROM earlier e FULL JOIN ({statement("customer_risk_scores")}) l USING (customer_id)""",
    )
