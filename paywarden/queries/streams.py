"""Streaming queries. Each processes all available input and returns the table written by its sink."""

from pyspark.sql import DataFrame, SparkSession

from paywarden.jobs.rescoring import customer_moves, score_load
from paywarden.jobs.rules import store_customers
from paywarden.plans.enrichment import DAILY_SUMMARY_COLUMNS
from paywarden.plans.reconciliation import LEDGER_FILES
from paywarden.plans.requests import SCORE_RESULT_COLUMNS
from paywarden.queries.analysis import AnalysisContext, select_columns
from paywarden.sources.inputs import InputFolder
from paywarden.streaming import lookback, rescoring, scoring, totals
from paywarden.streaming.sinks import StreamSink, await_all


def stream_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and score JSON requests as they arrive."""
    inputs, sink = _create_source_and_sink(spark, folder)
    await_all(*scoring.start_request_scoring(inputs.stream("score_requests"), sink))
    return sink.warehouse[scoring.SCORING_RESPONSES].select(
        "request_id", "accepted", *SCORE_RESULT_COLUMNS
    )


def stream_payment_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Parse, flag, screen and rule-score raw payments as they arrive."""
    inputs, sink = _create_source_and_sink(spark, folder)
    await_all(*scoring.start_payment_scoring(inputs.stream("payment_feed"), sink))
    return select_columns(
        sink.warehouse[scoring.SCORED_PAYMENTS],
        """line_id transaction_id customer_id amount merchant_category watchlist_match_flag
        rule_based_risk_score risk_band alert_priority reason_codes""",
    )


def stream_anomaly_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score incoming payments with the anomaly model fitted on the stored transactions."""
    inputs, sink = _create_source_and_sink(spark, folder)
    await_all(*scoring.start_anomaly_scoring(inputs.stream("payment_feed"), sink))
    return select_columns(
        sink.warehouse[scoring.ANOMALY_SCORES],
        "line_id transaction_id amount rule_based_risk_score ml_anomaly_score ml_anomaly_flag",
    )


def stream_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the daily summary as transactions arrive, including late data."""
    inputs, sink = _create_source_and_sink(spark, folder)
    await_all(*totals.start_daily_summary(inputs.stream("bank_transactions"), sink))
    return sink.warehouse[totals.DAILY_SUMMARY].select(*DAILY_SUMMARY_COLUMNS)


def stream_customer_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update each customer's risk score as transactions arrive."""
    inputs, sink = _create_source_and_sink(spark, folder)
    await_all(*totals.start_customer_risk(inputs.stream("bank_transactions"), sink))
    return select_columns(
        sink.warehouse[totals.CUSTOMER_RISK],
        """customer_id transaction_count alert_count average_transaction_risk_score max_transaction_risk_score
        customer_rule_based_risk_score customer_risk_band customer_review_priority""",
    )


def stream_feed_rescoring(spark: SparkSession, folder: str) -> DataFrame:
    """Rescore customers as new and amended payments arrive, and return their previous and updated risk."""
    run = AnalysisContext(spark, folder).new_run()
    score_load(run)
    store_customers(run)
    await_all(
        *rescoring.start_rescoring(
            run.inputs.stream("payment_feed"), StreamSink(run.warehouse), run.phrases
        )
    )
    return select_columns(
        customer_moves(run.warehouse),
        """customer_id previous_risk_score previous_risk_band transaction_count alert_count
        max_transaction_risk_score customer_rule_based_risk_score customer_risk_band band_change""",
    )


def stream_ledger_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the two ledger streams and return the latest state of each transaction ID."""
    inputs, sink = _create_source_and_sink(spark, folder)
    await_all(*totals.start_reconciliation(*map(inputs.stream, LEDGER_FILES), sink))
    return select_columns(
        sink.warehouse[totals.RECONCILIATION],
        "transaction_id a_record_count b_record_count amount_difference break_type severity reconciliation_status",
    )


def stream_watchlist_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """Match incoming watchlist entries against stored and incoming payments, regardless of arrival order."""
    inputs, sink = _create_source_and_sink(spark, folder)
    await_all(
        *lookback.start_watchlist_lookback(
            inputs.stream("watchlist"), inputs.stream("payment_feed"), sink
        )
    )
    return sink.warehouse[lookback.HITS]


def _create_source_and_sink(
    spark: SparkSession, folder: str
) -> tuple[InputFolder, StreamSink]:
    context = AnalysisContext(spark, folder)
    return context.inputs, StreamSink(context.new_warehouse())
