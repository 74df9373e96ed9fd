"""Tests for data quality exceptions: check errors, warnings and sort order."""

from paywarden.queries.quality import data_quality_exceptions
from paywarden.queries.statements import statement
from tests.comparing import connect_duckdb

TRANSFER_CHECKS = ("DQ014", "DQ015", "DQ016")


def test_exceptions_when_transfers_input_is_missing(spark, data_folder):
    baseline_results = (
        connect_duckdb(data_folder).sql(statement("data_quality_job")).fetchall()
    )
    check_results = [
        (*row[:2], -1, "ERROR") if row[0] in TRANSFER_CHECKS else row
        for row in baseline_results
    ]
    status_order = {"FAIL": 0, "ERROR": 1, "WARN": 2}
    expected = sorted(
        (row for row in check_results if row[3] != "PASS"),
        key=lambda row: (status_order[row[3]], -row[2], row[0]),
    )

    actual = data_quality_exceptions(spark, data_folder).collect()
    assert [row[:5] for row in actual] == [
        (position, *row) for position, row in enumerate(expected, 1)
    ]
    assert all(bool(row.error_message) == (row.status == "ERROR") for row in actual)
