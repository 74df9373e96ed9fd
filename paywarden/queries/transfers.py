"""Queries over account transfers and suspicious transfer patterns."""

from pyspark.sql import DataFrame, SparkSession

from paywarden.plans import transfers
from paywarden.queries.analysis import AnalysisContext
from paywarden.reports.reviews import REVIEWS
from paywarden.sources.inputs import InputFolder


def transfers_with_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Return each transfer with its sending and receiving customers."""
    inputs = InputFolder(spark, folder)
    return transfers.with_owners(inputs["account_transfers"], inputs["accounts"]).drop(
        "transfer_purpose", "channel"
    )


def account_transfer_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the amounts sent and received per account."""
    inputs = InputFolder(spark, folder)
    return transfers.aggregate_account_flows(
        inputs["account_transfers"], inputs["accounts"]
    )


def reciprocal_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Find and score pairs of accounts that send money to each other."""
    return transfers.find_reciprocal_pairs(*_load_flows_and_accounts(spark, folder))


def outbound_transfer_hubs(spark: SparkSession, folder: str) -> DataFrame:
    """Find and score accounts with an unusually high outbound transfer count or amount."""
    return transfers.find_hubs(
        *_load_flows_and_accounts(spark, folder), transfers.OUTBOUND_HUB
    )


def inbound_collection_hubs(spark: SparkSession, folder: str) -> DataFrame:
    """Find and score accounts with an unusually high sender count or inbound amount."""
    return transfers.find_hubs(
        *_load_flows_and_accounts(spark, folder), transfers.INBOUND_HUB
    )


def suspicious_transfer_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Return reciprocal pairs and inbound and outbound hubs, with pattern IDs and analyst-facing descriptions."""
    context = AnalysisContext(spark, folder)
    return transfers.describe_patterns(
        transfers.PATTERN_IDS.assign(context.patterns), context.phrases
    )


def pattern_review_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 25 patterns by risk, overall and per type, so that every type is represented in the review."""
    review = REVIEWS["patterns"]
    review_lists_df = review.lists(
        {review.listing.table: suspicious_transfer_patterns(spark, folder)}
    )
    return review_lists_df.drop("rows_shown", *review.listing.figures)


def approx_hub_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the four 95th-percentile thresholds used for hub detection."""
    return transfers.estimate_hub_thresholds(*_load_flows_and_accounts(spark, folder))


def approx_counterparty_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct paying accounts per merchant and per receiving account."""
    inputs = InputFolder(spark, folder)
    return transfers.estimate_payer_counts(
        inputs["bank_transactions"], inputs["account_transfers"]
    )


def _load_flows_and_accounts(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    inputs = InputFolder(spark, folder)
    return (
        transfers.aggregate_pair_flows(inputs["account_transfers"]),
        inputs["accounts"],
    )
