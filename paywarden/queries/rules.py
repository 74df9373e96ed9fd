"""Rule-based risk scoring queries for transactions, customers and ad-hoc requests."""

from pyspark.sql import DataFrame, SparkSession

from paywarden.jobs import rules as rules_job
from paywarden.jobs.rescoring import carry_feed, rescore_feed
from paywarden.operators.lineage import checkpointed
from paywarden.operators.ordering import top_n
from paywarden.plans import enrichment, flags, requests, rules
from paywarden.queries.analysis import AnalysisContext, select_columns
from paywarden.sources import names


def rule_scoring_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the rule scoring job and return the stored score, band and reason codes for each enriched transaction."""
    run = AnalysisContext(spark, folder).new_run()
    rules_job.STAGE.execute(run)
    return run.warehouse[names.RULE_SCORES].drop("scored_at")


def feed_rescoring_job(spark: SparkSession, folder: str) -> DataFrame:
    """Update flags, scores, alerts and customer risk from the payment feed, and report customer risk band changes."""
    run = AnalysisContext(spark, folder).new_run()
    return select_columns(
        rescore_feed(run, run.warehouse["payment_feed"]),
        """customer_id previous_alert_count previous_risk_score previous_risk_band
        transaction_count total_transaction_amount average_transaction_risk_score max_transaction_risk_score
        alert_count watchlist_match_count suspicious_label_count
        customer_rule_based_risk_score customer_risk_band customer_review_priority band_change""",
    )


def transaction_score_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the payment feed and return the changelog of scores added (sign 1) or retracted (sign -1)."""
    run = AnalysisContext(spark, folder).new_run()
    carry_feed(run, run.warehouse["payment_feed"])
    empty_changes = (
        run.warehouse[names.RULE_SCORES].selectExpr("*", "0 AS sign").limit(0)
    )
    changes = run.warehouse.get(names.SCORE_CHANGES, empty_changes)
    return select_columns(
        changes,
        "sign transaction_id customer_id amount rule_based_risk_score risk_band reason_codes",
    )


def rule_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Create alerts, with IDs and routing, for transactions with a rule score of 30 or more."""
    analysis = AnalysisContext(spark, folder)
    alerts = select_columns(
        rules.filter_alerts(analysis.bare_scores),
        """transaction_id customer_id account_id merchant_id amount
        rule_based_risk_score risk_band alert_priority reason_codes""",
    )
    return rules.route_alerts(
        rules.ALERT_IDS.assign(checkpointed(alerts)), analysis.phrases
    ).drop("alert_type")


def customer_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the risk profile, score and review priority for each customer."""
    return select_columns(
        AnalysisContext(spark, folder).customer_scores,
        """customer_id full_name transaction_count
        total_transaction_amount average_transaction_amount max_transaction_amount
        average_transaction_risk_score max_transaction_risk_score alert_count
        critical_transaction_count high_transaction_count medium_transaction_count
        watchlist_match_count suspicious_label_count
        customer_rule_based_risk_score customer_risk_band customer_review_priority""",
    )


def bucketed_customer_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Store transactions and master data as co-bucketed tables and score customers within each bucket."""
    return select_columns(
        AnalysisContext(spark, folder).colocated().customer_scores(),
        """customer_id transaction_count total_transaction_amount average_transaction_risk_score
        max_transaction_risk_score alert_count customer_rule_based_risk_score customer_risk_band""",
    )


def transaction_risk_band_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize transaction count and amount by risk band."""
    return rules.summarize_by_transaction_band(
        AnalysisContext(spark, folder).bare_scores
    )


def customer_risk_band_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count customers and alerts by customer risk band."""
    return rules.summarize_by_customer_band(
        AnalysisContext(spark, folder).customer_scores
    )


def top_risk_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 highest-scoring transactions per risk band, excluding negative and null amounts."""
    return select_columns(
        rules.top_transactions_per_band(AnalysisContext(spark, folder).bare_scores),
        "risk_band position transaction_id customer_id merchant_id amount rule_based_risk_score reason_codes",
    )


def top_risk_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 25 customers by rule-based risk score."""
    customers = select_columns(
        AnalysisContext(spark, folder).customer_scores,
        """customer_id full_name transaction_count alert_count total_transaction_amount
        customer_rule_based_risk_score customer_risk_band customer_review_priority""",
    )
    return top_n(customers, rules.CUSTOMER_RISK_SORT_ORDER, limit=25)


def watchlist_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Return scored transactions involving a watchlisted customer or merchant, one row per matching watchlist entry."""
    inputs = AnalysisContext(spark, folder).inputs
    watchlist_matches = flags.screen(
        inputs["bank_transactions"], inputs["watchlist"]
    ).filter("watchlist_match_flag = 1")
    return select_columns(
        rules.score_transactions(
            enrichment.enrich(watchlist_matches.drop("watchlist_match_flag"), inputs)
        ),
        """transaction_id customer_id full_name merchant_id merchant_name amount
        risk_band rule_based_risk_score watchlist_type watchlist_risk_reason reason_codes""",
    )


def top_reason_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 25 most common combinations of triggered rules among the alerts."""
    return rules.most_common_reason_combinations(
        AnalysisContext(spark, folder).bare_scores
    )


def score_request_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the raw JSON requests, apply default values and score the valid requests."""
    return requests.answer_requests(
        AnalysisContext(spark, folder).inputs["score_requests"]
    )
