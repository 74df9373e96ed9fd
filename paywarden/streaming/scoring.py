"""Score requests and payments as they arrive. These streams are stateless, so late data is never dropped.

Each batch of payments is joined to the master data and watchlist as stored at processing time.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from paywarden.operators.lineage import checkpointed
from paywarden.operators.sizing import fits_broadcast
from paywarden.plans import feed
from paywarden.plans.anomalies import AnomalyModel
from paywarden.plans.features import materialize_features, with_features
from paywarden.plans.flags import (
    customer_traits,
    derive_flags_from_attributes,
    merchant_traits,
    screen,
)
from paywarden.plans.requests import answer_requests
from paywarden.plans.rules import score_transactions
from paywarden.session import run_concurrently
from paywarden.sources.warehouse import Warehouse
from paywarden.streaming.sinks import StreamSink

SCORING_RESPONSES = "request_answers"
SCORED_PAYMENTS = "scored_payments"
REJECTED_LINES = "rejected_payment_lines"
ANOMALY_SCORES = "payment_anomaly_scores"
MODEL = "anomaly_model"


def start_request_scoring(
    requests: DataFrame, sink: StreamSink
) -> list[StreamingQuery]:
    """Append a response for every JSON request, valid or not."""
    return [
        sink.append(
            SCORING_RESPONSES,
            requests,
            lambda batch_df: {SCORING_RESPONSES: answer_requests(batch_df)},
        )
    ]


def start_payment_scoring(lines: DataFrame, sink: StreamSink) -> list[StreamingQuery]:
    """Append a flagged, screened and rule-scored payment per valid line, and quarantine invalid lines."""

    def score_batch(batch_df: DataFrame) -> dict[str, DataFrame]:
        parsed_df = checkpointed(feed.parse_lines(batch_df))
        return {
            SCORED_PAYMENTS: _score_payments(feed.accepted(parsed_df), sink.warehouse),
            REJECTED_LINES: feed.get_rejected_lines(parsed_df),
        }

    return [sink.append(SCORED_PAYMENTS, lines, score_batch)]


def start_anomaly_scoring(lines: DataFrame, sink: StreamSink) -> list[StreamingQuery]:
    """Append the stored model's anomaly score for every valid line."""
    model = load_or_fit_model(sink.warehouse)

    def score_batch(batch_df: DataFrame) -> dict[str, DataFrame]:
        payments_df = checkpointed(feed.accepted(feed.parse_lines(batch_df)))
        return {
            ANOMALY_SCORES: model.score(
                with_features(_score_payments(payments_df, sink.warehouse))
            )
        }

    return [sink.append(ANOMALY_SCORES, lines, score_batch)]


def load_or_fit_model(warehouse: Warehouse) -> AnomalyModel:
    """Load the model, fitting it on the loaded transactions only if missing so scores are stable across restarts."""
    if MODEL not in warehouse:
        warehouse.replace(
            MODEL,
            AnomalyModel.fit(materialize_features(warehouse)).to_frame(warehouse.spark),
        )
    return AnomalyModel.from_frame(warehouse[MODEL])


def _score_payments(payments_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    dimensions = (("customers", customer_traits), ("merchants", merchant_traits))
    loaders = (
        partial(warehouse.derived, transform.__name__, [table_name], transform)
        for table_name, transform in dimensions
    )
    feature_dfs = [
        _filter_features_to_batch(df, payments_df)
        for df in run_concurrently(warehouse.spark, loaders)
    ]
    return score_transactions(
        screen(
            derive_flags_from_attributes(payments_df, *feature_dfs),
            warehouse["watchlist"],
        )
    )


def _filter_features_to_batch(
    features_df: DataFrame, payments_df: DataFrame
) -> DataFrame:
    """Semi-join features too large to broadcast with the batch's keys, to avoid shuffling them for every batch."""
    join_key = features_df.columns[0]
    return (
        features_df
        if fits_broadcast(features_df)
        else features_df.join(
            payments_df.select(join_key).distinct(), join_key, "left_semi"
        )
    )
