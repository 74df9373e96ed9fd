"""Tests for feature statistics and encoding, using pandas as the reference."""

import numpy as np
import pytest

from paywarden.plans import features
from paywarden.plans.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from paywarden.queries.anomalies import (
    anomaly_feature_encoding,
    anomaly_feature_statistics,
)
from paywarden.queries.statements import statement
from tests.comparing import assert_same_rows, connect_duckdb, collect_rows
from tests.samples import make_input_dfs, make_payment


@pytest.fixture(scope="module")
def table(data_folder):
    return connect_duckdb(data_folder).sql(statement("anomaly_features")).df()


@pytest.fixture(scope="module")
def statistics(table):
    rows = []
    for name in NUMERIC_FEATURES:
        values = table[name].astype(float)
        imputed = values.fillna(values.median())
        rows.append(
            (
                name,
                None,
                values.count(),
                values.median(),
                imputed.mean(),
                imputed.std(ddof=0),
            )
        )
    for name in CATEGORICAL_FEATURES:
        rows += [
            (name, value, count, None, None, None)
            for value, count in sorted(table[name].value_counts().items())
        ]
    return [(dimension, *row) for dimension, row in enumerate(rows)]


def test_statistics_are_exact(spark, data_folder, statistics):
    assert_same_rows(
        collect_rows(anomaly_feature_statistics(spark, data_folder)), statistics
    )


def test_every_row_is_imputed_scaled_and_one_hot_encoded(
    spark, data_folder, table, statistics
):
    scaled = [
        (table[name].astype(float).fillna(median) - mean) / stddev
        for _, name, _, _, median, mean, stddev in statistics[: len(NUMERIC_FEATURES)]
    ]
    dimensions = {(name, value): dimension for dimension, name, value, *_ in statistics}
    one_hot_indices = [
        [dimensions[name, row[name]] for name in CATEGORICAL_FEATURES]
        for row in table.to_dict("records")
    ]
    assert_same_rows(
        collect_rows(anomaly_feature_encoding(spark, data_folder)),
        zip(table.transaction_id, *scaled, one_hot_indices),
    )


def test_inline_and_join_encoding_handle_constant_missing_and_unseen_values(spark):
    def build_features(*payments):
        return features.materialize_features(
            make_input_dfs(spark, bank_transactions=list(payments))
        )

    channels = ("", None, "it's") * 3
    train_df = build_features(
        *(
            make_payment(amount=0.1, transaction_timestamp=None, channel=name)
            for name in channels
        )
    )
    statistics = features.compute_feature_statistics(train_df)
    scoring_df = build_features(
        make_payment(amount=5.0, channel="it's", currency="unseen")
    )
    inline_row, joined_row = (
        features.encode(scoring_df, statistics, max_inline).first()
        for max_inline in (100, 2)
    )
    assert inline_row == joined_row
    assert not np.any([inline_row[f"scaled_{name}"] for name in NUMERIC_FEATURES])
    assert inline_row.category_dimensions == [13, 17, 18, 19, 20, 21, 22]
