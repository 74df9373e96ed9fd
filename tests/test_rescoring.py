"""Tests for incremental aggregation over added and retracted rows, and the rescoring built on it."""

import random
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from paywarden.jobs.stage import Run, RunOptions
from paywarden.operators.frames import create_small_df
from paywarden.operators.tally import AggregateSpec
from paywarden.plans import rules
from paywarden.sources.inputs import InputFolder
from paywarden.sources.names import CUSTOMER_SCORES, RULE_ALERTS, RULE_SCORES
from paywarden.sources.warehouse import Warehouse
from paywarden.streaming.rescoring import QUARANTINE, start_rescoring
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import AS_OF, write_inputs, make_payment


@pytest.fixture
def run(spark, tmp_path) -> Run:
    payments = [
        make_payment(transaction_id=f"T{index}", customer_id=f"C{index % 20}")
        for index in range(100)
    ]
    payments[1] |= {"amount": 20_000.0, "high_amount_flag": 1, "pep_flag": 1}
    payments[2] |= {"pep_flag": 1, "kyc_issue_flag": 1}
    payments[21] |= {"amount": 70.0, "channel": "ATM"}
    customers = [
        {"customer_id": f"C{index}", "kyc_status": "Verified"}
        for index in (*range(20), 3)
    ]
    inputs = InputFolder(
        spark,
        write_inputs(tmp_path / "in", bank_transactions=payments, customers=customers),
    )
    return Run(Warehouse(spark, str(tmp_path / "out"), inputs), AS_OF)


def assert_matches_full_rescore(run: Run) -> None:
    scores_df = rules.build_scores_for_storage(
        replace(run, options=RunOptions(with_feed=True)).sources
    )
    customer_scores_df = rules.score_customers(scores_df, run.warehouse["customers"])
    expected = {
        RULE_SCORES: scores_df,
        CUSTOMER_SCORES: customer_scores_df,
        RULE_ALERTS: rules.filter_alerts(scores_df),
    }
    for name, expected_df in expected.items():
        assert_same_rows(
            collect_rows(run.warehouse[name].select(*expected_df.columns)),
            collect_rows(expected_df),
        )


def test_incremental_aggregates_match_recompute_and_rescan_only_keys_with_retracted_max(
    spark,
):
    rng = random.Random(1)
    schema = "key INT, value INT, sign INT"
    spec = AggregateSpec(
        "key",
        sums={"row_count": "1", "total": "coalesce(value, 0)"},
        maxima={"top": "value"},
    )
    values = [None, *range(-3, 9)]
    initial, added = (
        [(rng.randrange(num_keys), rng.choice(values)) for _ in range(300)]
        for num_keys in (80, 400)
    )
    retracted = initial[:90] + added[:20]
    remaining = initial[90:] + added[20:]
    changes_df = create_small_df(
        spark, [(*row, 1) for row in added] + [(*row, -1) for row in retracted], schema
    )
    current_df = create_small_df(spark, remaining, schema)
    rescanned_keys = set()

    def read_rows_for_keys(keys_df):
        rescanned_keys.update(key for (key,) in keys_df.collect())
        return current_df.join(keys_df, "key")

    updated_df = spec.revise(
        spec.of(create_small_df(spark, initial, schema)), changes_df, read_rows_for_keys
    )
    assert_same_rows(
        collect_rows(updated_df.filter("row_count > 0")),
        collect_rows(spec.of(current_df)),
    )
    assert updated_df.filter("row_count = 0").select(
        "total", "top"
    ).distinct().collect() == [(0, None)]
    max_by_key = dict(sorted(row for row in initial + added if row[1] is not None))
    assert rescanned_keys == {
        key
        for key, value in retracted
        if value is not None and value == max_by_key[key]
    }
