"""Tests for the date-partitioned transaction history: catalog entries and restatement reads and writes."""

import re
from datetime import date, datetime
from pathlib import Path

import pytest

from paywarden.jobs.history import (
    DAILY_FIGURES,
    DAILY_VIEW,
    ENRICHED_VIEW,
    TRANSACTIONS,
    TransactionHistory,
)
from paywarden.plans.enrichment import DAILY_SUMMARY_COLUMNS, SOURCE_TABLES
from paywarden.queries.statements import statement
from paywarden.sources.inputs import InputFolder
from paywarden.sources.warehouse import Warehouse
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
)
from tests.odd_rows import make_edge_case_tables
from tests.plans import get_plan, count_scanned_rows
from tests.samples import write_inputs, make_feed_df, make_input_df, make_payment
from tests.stopping import stopped_before_writing


def on(day: int | None, transaction_id: str, **overrides) -> dict:
    return {
        "transaction_id": transaction_id,
        "transaction_timestamp": day and datetime(2025, 6, day, 12),
    } | overrides


INITIAL_TRANSACTIONS = [
    on(1, "T1"),
    on(2, "T2"),
    on(2, "T2"),
    on(3, "T3"),
    on(3, "T4"),
    on(None, "T5"),
    on(None, None),
]
FIRST_FEED_BATCH = [on(5, "T2", line_id=1), on(3, "T3", line_id=2, amount=1.0)]
SECOND_FEED_BATCH = [on(4, "T2", line_id=3, amount=7.0), on(3, "T5", line_id=4)]
EXPECTED_RESTATEMENT = [
    (date(2025, 6, 1), "unchanged", 0, 0, 1, 10.0, 1, 10.0),
    (date(2025, 6, 2), "gone", 2, 0, 2, 20.0, None, None),
    (date(2025, 6, 3), "restated", 1, 2, 2, 20.0, 3, 21.0),
    (date(2025, 6, 4), "new", 0, 1, None, None, 1, 7.0),
    (None, "restated", 1, 0, 2, 20.0, 1, 10.0),
]


@pytest.fixture
def loaded(spark, tmp_path) -> Warehouse:
    input_dir = write_inputs(
        tmp_path / "in",
        bank_transactions=[make_payment(**fields) for fields in INITIAL_TRANSACTIONS],
    )
    return Warehouse(
        spark, str(tmp_path / "the bank's output"), InputFolder(spark, input_dir)
    )


def test_restate_rewrites_only_affected_partitions_and_views_reflect_changes(
    spark, loaded
):
    history = TransactionHistory(loaded)
    catalog = history.publish()
    expected_types = dict.fromkeys(SOURCE_TABLES, "TABLE") | {
        ENRICHED_VIEW: "VIEW",
        DAILY_VIEW: "VIEW",
    }
    assert dict(catalog.entries().collect()) == expected_types
    first_day_files = [
        path for path in catalog[TRANSACTIONS].inputFiles() if "=2025-06-01" in path
    ]
    assert catalog[DAILY_VIEW].count() == 4

    restatement_df = history.restate(
        make_feed_df(spark, *FIRST_FEED_BATCH, *SECOND_FEED_BATCH)
    )
    assert_same_rows(
        [row[:8] for row in collect_rows(restatement_df)], EXPECTED_RESTATEMENT
    )
    assert [
        path for path in catalog[TRANSACTIONS].inputFiles() if "=2025-06-01" in path
    ] == first_day_files
    assert len(list(Path(loaded.root).glob("daily/*/*/*=2025-06-01"))) == 1
    expected_rows = collect_rows(
        restatement_df.filter("day_status <> 'gone'").select(*DAILY_SUMMARY_COLUMNS)
    )
    for session in (spark, spark.newSession()):
        assert_same_rows(
            collect_rows(session.table(catalog.qualified(DAILY_VIEW))), expected_rows
        )

    report_df = history.report(date(2025, 6, 2), date(2025, 6, 3))
    assert re.search(
        r"PartitionFilters: \[.*transaction_date#\d+ >= 2025-06-02",
        get_plan(report_df, "formatted"),
    )
    assert count_scanned_rows(report_df, "daily") == 3


def test_restate_handles_out_of_order_replayed_and_interrupted_batches(spark, loaded):
    with stopped_before_writing(DAILY_FIGURES):
        TransactionHistory(loaded).restate(make_feed_df(spark, *SECOND_FEED_BATCH))
    TransactionHistory(loaded, "after_a_restart").restate(
        make_feed_df(spark, *FIRST_FEED_BATCH)
    )
    restatement_df = TransactionHistory(loaded).restate(
        make_feed_df(spark, *SECOND_FEED_BATCH)
    )
    assert_same_rows(
        [row[:8] for row in collect_rows(restatement_df)], EXPECTED_RESTATEMENT
    )
    assert len(list(Path(loaded.root).glob("daily/*/v*"))) == 3


def test_full_reload_resets_history_and_master_data_updates_are_immediately_visible(
    spark, loaded
):
    history = TransactionHistory(loaded)
    history.restate(make_feed_df(spark, *SECOND_FEED_BATCH))
    loaded.replace(
        TRANSACTIONS, make_input_df(spark, TRANSACTIONS, [make_payment(**on(9, "T9"))])
    )
    loaded.replace(
        "watchlist", make_input_df(spark, "watchlist", [{"entity_id": "M1"}])
    )
    for daily_df in (history.restate(make_feed_df(spark)), history.catalog[DAILY_VIEW]):
        assert daily_df.select(
            "transaction_date", "watchlist_match_count"
        ).collect() == [(date(2025, 6, 9), 1)]


def test_views_match_reference_sql_on_edge_case_rows(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path / "in",
        **{
            name: table.to_pylist()
            for name, table in make_edge_case_tables(seed=2).items()
        }
    )
    catalog = TransactionHistory(
        Warehouse(spark, str(tmp_path / "out"), InputFolder(spark, input_dir))
    ).publish()
    conn = connect_duckdb(input_dir)
    assert_matches_sql(
        catalog[ENRICHED_VIEW].drop("transaction_date"),
        conn,
        statement("transaction_enrichment"),
    )
    assert_matches_sql(
        catalog[DAILY_VIEW], conn, statement("daily_transaction_summary")
    )
