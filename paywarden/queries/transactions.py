"""Queries over stored transactions and the raw payment feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from paywarden.jobs import feed as feed_job
from paywarden.jobs.history import TransactionHistory
from paywarden.operators.frames import union_all
from paywarden.plans import enrichment, feed, flags
from paywarden.queries.analysis import AS_OF, AnalysisContext
from paywarden.sources.schemas import RISK_FLAGS


def transaction_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each transaction with customer, account, merchant and watchlist details."""
    inputs = AnalysisContext(spark, folder).inputs
    return enrichment.enrich(
        inputs["bank_transactions"], inputs, coded=enrichment.requires_shuffle(inputs)
    )


def bucketed_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Write transactions and master data as co-bucketed tables, then enrich the transactions without a shuffle."""
    return AnalysisContext(spark, folder).colocated().enriched()


def daily_transaction_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate transaction volume, value, and suspicious and watchlist counts by day."""
    return enrichment.summarize_by_day(
        enrichment.build_enriched_transactions(
            AnalysisContext(spark, folder).inputs, details=()
        )
    )


def largest_suspicious_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 largest transactions labelled suspicious by the booking system."""
    return enrichment.top_suspicious_transactions(
        AnalysisContext(spark, folder).enriched
    )


def payment_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest valid feed lines as payments, quarantine invalid ones, and return the outcome of each line."""
    warehouse = AnalysisContext(spark, folder).new_warehouse()
    feed_job.ingest(warehouse, warehouse["payment_feed"])
    outcomes_df = union_all(
        [warehouse[feed_job.ACCEPTED_TABLE], warehouse[feed_job.QUARANTINE_TABLE]]
    )
    return outcomes_df.select("line_id", "reject_reason", *feed.FEED_FIELDS)


def risk_flag_derivation(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the seven risk flags and the suspicious label for each valid feed line."""
    inputs = AnalysisContext(spark, folder).inputs
    payments_df = feed.accepted(feed.parse_lines(inputs["payment_feed"]))
    return flags.derive_flags(payments_df, inputs).select(
        "line_id", "transaction_id", *RISK_FLAGS, "suspicious_label"
    )


def transaction_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Load the transactions table, upsert the feed's new and amended payments, and return the result."""
    warehouse = AnalysisContext(spark, folder).new_warehouse()
    table = feed_job.open_transactions_table(warehouse, feed.FEED_FIELDS)
    feed_job.upsert_payments(
        table, feed.accepted(feed.parse_lines(warehouse["payment_feed"]))
    )
    return table.read().drop("received_at", "merge")


def daily_restatement_job(spark: SparkSession, folder: str) -> DataFrame:
    """Partition the history by date, merge the feed into affected partitions, and compare each day before and after."""
    warehouse = AnalysisContext(spark, folder).new_warehouse()
    history = TransactionHistory(warehouse)
    comparison_df = history.restate(warehouse["payment_feed"])
    warehouse.export_csv("history_catalog", history.catalog.entries())
    return comparison_df


def recent_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Partition the history by date and report the last 28 days from its catalog view, using partition pruning."""
    history = TransactionHistory(AnalysisContext(spark, folder).new_warehouse())
    history.publish()
    return history.report(
        (AS_OF - timedelta(days=28)).date(), (AS_OF - timedelta(days=1)).date()
    )
