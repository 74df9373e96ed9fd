"""Tests for case SLA deadlines and ages at their boundary values."""

from datetime import timedelta

import pytest
from paywarden.jobs.stage import Run
from paywarden.operators.frames import create_small_df
from paywarden.plans import cases
from paywarden.sources import names
from paywarden.sources.warehouse import Warehouse
from tests.samples import AS_OF, make_input_dfs


def make_cases_df(spark, *priorities_and_ages):
    candidates = [
        ("ML Anomaly", priority, AS_OF - age) for priority, age in priorities_and_ages
    ]
    schema = "case_source_type STRING, case_priority STRING, created_at TIMESTAMP_NTZ"
    return cases.open_cases(create_small_df(spark, candidates, schema), AS_OF)


def make_run(spark, folder, **records) -> Run:
    return Run(Warehouse(spark, str(folder), make_input_dfs(spark, **records)), AS_OF)


def test_sla_is_breached_exactly_at_due_time(spark):
    one_second = timedelta(seconds=1)
    expected = {
        ("P1", timedelta()): "At Risk",
        ("P2", timedelta(hours=16) - one_second): "Within SLA",
        ("P2", timedelta(hours=16)): "At Risk",
        ("P2", timedelta(hours=24) - one_second): "At Risk",
        ("P2", timedelta(hours=24)): "Breached",
        ("P3", timedelta(days=3)): "Breached",
        ("P4", timedelta(days=4)): "Within SLA",
    }
    assert [
        row.sla_status for row in make_cases_df(spark, *expected).collect()
    ] == list(expected.values())


def test_ages_are_whole_days_and_never_negative(spark):
    rows = make_cases_df(
        spark,
        *(
            ("P3", timedelta(days=days))
            for days in (-2, 0.99, 1, 3, 4, 7, 8, 14, 15, 400)
        )
    ).collect()
    assert [row.case_age_days for row in rows] == [0, 0, 1, 3, 4, 7, 8, 14, 15, 400]
    buckets = ("Today", "1-3 days", "4-7 days", "8-14 days", "15+ days")
    assert [row.case_age_bucket for row in rows] == [
        bucket for bucket in buckets for _ in range(2)
    ]


def test_all_cases_age_but_only_open_cases_breach_sla(spark):
    cases_df = make_cases_df(spark, ("P2", timedelta())).selectExpr(
        "* EXCEPT (case_status)", "explode(array('Open', 'Resolved')) AS case_status"
    )
    refreshed_df = cases.with_age_and_sla_status(cases_df, AS_OF + timedelta(days=2))
    assert refreshed_df.select("sla_status", "case_age_days").collect() == [
        ("Breached", 2),
        ("Closed", 2),
    ]
