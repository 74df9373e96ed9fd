"""Tests for reconciliation: break type and severity boundaries, case age, control totals and audit lists."""

from datetime import date

import pytest
from paywarden.operators.frames import union_all
from paywarden.operators.long_lists import ListTooLongError, list_slices
from paywarden.plans import reconciliation
from paywarden.plans.reconciliation import union_ledger_lines
from tests.samples import AS_OF, make_input_dfs, make_ledger_line

# Transaction ID -> (file A row overrides, file B row overrides, expected break type, expected severity).
SCENARIOS = {
    None: ([{}], [{}], "MATCHED", "No Break"),
    "one cent": ([{}], [{"amount": 100.01}], "MATCHED", "No Break"),
    "noise": ([{}], [{"amount": 100.0100001}], "MATCHED", "No Break"),
    "no amount": ([{"amount": None}], [{}], "MATCHED", "No Break"),
    "both null": ([{"currency": None}], [{"currency": None}], "MATCHED", "No Break"),
    "two cents": ([{}], [{"amount": 99.98}], "AMOUNT_MISMATCH", "Medium"),
    "nearly fifty": ([{}], [{"amount": 149.99}], "AMOUNT_MISMATCH", "Medium"),
    "fifty": ([{"amount": 14.1}], [{"amount": 64.1}], "AMOUNT_MISMATCH", "High"),
    "one null": ([{"currency": None}], [{}], "CURRENCY_MISMATCH", "Low"),
    "late": (
        [{}],
        [{"booking_date": date(2025, 6, 22), "status": "x"}],
        "DATE_MISMATCH | STATUS_MISMATCH",
        "Medium",
    ),
    "twice": (
        [{}],
        [{}, {"recon_reference": "R0", "amount": 101.0}],
        "DUPLICATE_IN_B | AMOUNT_MISMATCH",
        "High",
    ),
    "gap filled": (
        [{"recon_reference": "R0", "status": None}, {}],
        [{}],
        "DUPLICATE_IN_A",
        "High",
    ),
    "only a": ([{}, {}], [], "MISSING_IN_B", "High"),
    "ONLY A": ([], [{}], "MISSING_IN_A", "High"),
}


def files(spark, file_a, file_b):
    return make_input_dfs(
        spark, reconciliation_file_a=file_a, reconciliation_file_b=file_b
    )


def test_assigns_break_type_and_severity(spark):
    rows_per_file = (
        [
            make_ledger_line(transaction_id=txn_id, **overrides)
            for txn_id, scenario in SCENARIOS.items()
            for overrides in scenario[file_index]
        ]
        for file_index in (0, 1)
    )
    results = reconciliation.reconcile(
        union_ledger_lines(files(spark, *rows_per_file)), AS_OF
    ).collect()
    actual = {row.transaction_id: (row.break_type, row.severity) for row in results}
    assert actual == {txn_id: scenario[2:] for txn_id, scenario in SCENARIOS.items()}
    assert {row.case_age_days for row in results} == {10}


def test_case_age_is_zero_for_null_and_future_dates(spark):
    lines = [
        make_ledger_line(booking_date=None),
        make_ledger_line(transaction_id="T2", booking_date=date(2025, 7, 9)),
    ]
    result_df = reconciliation.reconcile(
        union_ledger_lines(files(spark, lines, [])), AS_OF
    )
    assert [row.case_age_days for row in result_df.collect()] == [0, 0]


def test_control_totals_include_empty_file(spark):
    totals_df = reconciliation.compute_control_totals(
        union_ledger_lines(files(spark, [make_ledger_line()], []))
    )
    assert totals_df.collect() == [("file_a", 1, 100.0), ("file_b", 0, None)]


def test_list_slices_splits_long_lists_and_reports_key_exceeding_max_bytes(
    cluster_like,
):
    df = cluster_like.range(9_000).selectExpr(
        "IF(id < 10, 'cold', 'hot') AS key", "string(id % 4000) AS value"
    )
    slice_sizes = [
        len(row.slice.text)
        for row in list_slices(df, ["key"], "value", ";")
        .filter("key = 'hot'")
        .collect()
    ]
    assert len(slice_sizes) == 8 and max(slice_sizes) < sum(slice_sizes) / 4
    with pytest.raises(ListTooLongError, match="'key': 'hot'"):
        list_slices(df, ["key"], "value", ";", max_bytes=1_000)


def test_audit_lists_are_sliced_only_for_skewed_ids(spark, monkeypatch):
    regular_lines = [
        make_ledger_line(recon_reference=reference, source_system=None)
        for reference in ("R2", "", "R2")
    ]
    tables = files(spark, regular_lines, [])
    null_id_df = spark.range(10_001).selectExpr(
        "'S' AS source_system", "'R' || id % 2 AS recon_reference"
    )
    tables["reconciliation_file_b"] = union_all(
        [tables["reconciliation_file_b"], null_id_df]
    )
    captured_dfs = []
    monkeypatch.setattr(
        reconciliation,
        "list_slices",
        lambda *args: captured_dfs.append(args[0]) or list_slices(*args),
    )
    rollup_df = reconciliation.roll_up_lines(union_ledger_lines(tables)).orderBy(
        "file_name"
    )
    audit_trail = rollup_df.select(
        "record_count", *reconciliation.AUDIT_LIST_COLUMNS
    ).collect()
    assert audit_trail == [(3, "; R2", None), (10_001, "R0; R1", "S")]
    assert captured_dfs[0].select("transaction_id").distinct().collect() == [(None,)]
