"""Tests for quantiles and percentile ranks against brute-force results."""

from bisect import bisect_left, bisect_right
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
import pytest

from paywarden.operators.frames import create_small_df
from paywarden.operators.quantiles import (
    PercentileRanks,
    exact_quantiles,
    with_approximate_percentile,
    with_bucket_index,
)
from paywarden.queries.anomalies import approx_percentile_ranks
from paywarden.queries.statements import statement
from tests.comparing import assert_same_rows, connect_duckdb

SIZE = 12_001
_random = np.random.default_rng(7)
COLUMNS = {
    "skewed": _random.lognormal(3, 3, SIZE).round(2) * _random.choice([-1, 1, 1], SIZE),
    "clustered": 0.5 + _random.normal(0, 1e-9, SIZE),
    "mostly_tied": np.where(
        _random.random(SIZE) < 0.4, 9.99, _random.integers(0, 30, SIZE)
    ),
    "constant": np.full(SIZE, 3.0),
    "extreme": _random.choice([-1e300, -1e-300, 0.0, 1e-300, 1e300], SIZE),
}


@pytest.fixture
def measures(cluster_like):
    return cluster_like.createDataFrame(pa.table(COLUMNS))


def compute_exact_percentiles(values) -> dict[float, Decimal]:
    sorted_values = sorted(values)
    rank_ranges = {
        value: (
            bisect_left(sorted_values, value) + 1,
            bisect_right(sorted_values, value),
        )
        for value in sorted_values
    }
    return {
        value: Decimal(50 * (min_rank + max_rank)) / SIZE
        for value, (min_rank, max_rank) in rank_ranges.items()
    }


@pytest.mark.parametrize("probability", [0.0, 0.5, 0.95, 0.33337, 1.0])
def test_quantiles_are_exact(measures, probability):
    for name, quantile in exact_quantiles(measures, list(COLUMNS), probability).items():
        assert quantile.lower == np.quantile(COLUMNS[name], probability, method="lower")
        assert quantile.upper == np.quantile(
            COLUMNS[name], probability, method="higher"
        )
        assert quantile.value == pytest.approx(
            np.quantile(COLUMNS[name], probability), rel=1e-12
        )


def test_quantiles_skip_nulls_and_interpolate(spark):
    df = create_small_df(
        spark, [(1, None), (None, None), (1000, None)], "some INT, none INT"
    )
    quantiles = exact_quantiles(df, ["some", "none"], 0.5)
    assert (quantiles["some"].value, quantiles["none"].value) == (500.5, 0.0)
    assert df.filter(quantiles["some"].reached_by("some")).count() == 1


@pytest.mark.parametrize("name", COLUMNS)
def test_percentile_ranks_are_exact(measures, name):
    ranked_df = PercentileRanks.fit(measures, name).assign(
        measures.select(name), name, "percentile"
    )
    exact_percentiles = compute_exact_percentiles(COLUMNS[name])
    assert dict(ranked_df.collect()) == {
        value: float(rank.quantize(Decimal("0.01"), ROUND_HALF_UP))
        for value, rank in exact_percentiles.items()
    }


@pytest.mark.parametrize(
    "steps",
    [[], [2.0], [1.0, 2.0, 2.0, 2.0, 4.0], [1.0, 2.0, 2.0, 2.0, 4.0, 4.0, 5.0, 6.0]],
)
def test_bucket_index_matches_bisect(spark, steps):
    actual = with_bucket_index(spark.range(8), "id", steps, "count").collect()
    assert actual == [(value, bisect_right(steps, value)) for value in range(8)]


def test_ties_get_average_rank(spark):
    df = create_small_df(spark, [(1,), (2,), (2,), (3,)], "value INT")
    percentiles = (
        PercentileRanks.fit(df, "value").assign(df, "value", "percentile").collect()
    )
    assert [row.percentile for row in percentiles] == [25, 62.5, 62.5, 100]


def test_approximate_amount_percentiles_are_within_tolerance(spark, data_folder):
    exact_rows = (
        connect_duckdb(data_folder).sql(statement("amount_percentile_ranks")).fetchall()
    )
    percentiles = {amount: percentile for _, amount, percentile, _ in exact_rows}
    estimates = approx_percentile_ranks(spark, data_folder).collect()
    assert_same_rows([row[:2] for row in estimates], [row[:2] for row in exact_rows])
    assert max(
        abs(row.amount_percentile - percentiles[row.amount]) for row in estimates
    ) <= 0.1 + 100 / len(exact_rows)


@pytest.mark.parametrize("name", ["skewed", "mostly_tied", "constant"])
def test_approximate_percentiles_are_within_tolerance_and_monotonic(measures, name):
    estimates = sorted(
        set(
            with_approximate_percentile(
                measures.select(name), name, "estimate"
            ).collect()
        )
    )
    exact_percentiles = compute_exact_percentiles(COLUMNS[name])
    assert len(estimates) == len(exact_percentiles)
    assert (
        max(
            abs(estimate - float(exact_percentiles[value]))
            for value, estimate in estimates
        )
        <= 0.1 + 100 / SIZE
    )
    assert [row[1] for row in estimates] == sorted(row[1] for row in estimates)
