"""Alert explanation queries.

Only the job and the review lists use the anomaly model; the others use rule scores and reconciliation breaks.
"""

from pyspark.sql import DataFrame, SparkSession

from paywarden.jobs import explanations as explanations_job
from paywarden.plans import explanations, investigation
from paywarden.queries.analysis import AnalysisContext, select_columns
from paywarden.queries.prerequisites import store_evidence
from paywarden.reports.listings import LISTINGS
from paywarden.sources import names


def alert_explanation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the explanation job on stored model scores and breaks, and return the ranked explanations."""
    run = AnalysisContext(spark, folder).new_run()
    store_evidence(run)
    explanations_job.STAGE.execute(run)
    return select_columns(
        run.warehouse[names.EXPLANATIONS],
        """explanation_id transaction_id customer_id merchant_id amount rule_based_risk_score reason_codes
        watchlist_match_flag suspicious_label anomaly_score_percentile
        reconciliation_case_id reconciliation_break_type reconciliation_severity
        combined_explanation_score explanation_priority main_trigger""",
    )


def explanation_review_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 25 explanations per priority and overall, including the model's reasons."""
    analysis = AnalysisContext(spark, folder)
    run = analysis.new_run()
    store_evidence(run)
    review_lists = analysis.reviewed(
        "explanations", explanations_job.store_explanations(run)
    )
    return review_lists.drop("rows_shown", *LISTINGS["explanations"].figures)


def explanations_without_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return explanations with IDs, ranked by rule score, breaks, watchlist matches and labels."""
    columns = """explanation_id transaction_id customer_id merchant_id amount rule_based_risk_score reason_codes
        watchlist_match_flag suspicious_label reconciliation_case_id reconciliation_break_type reconciliation_severity
        combined_explanation_score explanation_priority main_trigger"""
    return select_columns(
        AnalysisContext(spark, folder).findings.numbered_explanations(*columns.split()),
        columns,
    )


def explanation_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each explanation as a plain-English paragraph with a recommended action."""
    analysis = AnalysisContext(spark, folder)
    return select_columns(
        analysis.findings.worded_explanations(analysis.phrases),
        "explanation_id transaction_id plain_english_explanation recommended_investigation_action",
    )


def explanation_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Return the one-line evidence summary for each explanation."""
    evidence_df = explanations.with_evidence_summary(
        AnalysisContext(spark, folder).evidence
    )
    return select_columns(
        evidence_df, "transaction_id explanation_priority evidence_summary"
    )


def explanation_reason_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize explained alerts by individual reason, with their priorities."""
    analysis = AnalysisContext(spark, folder)
    return explanations.summarize_by_reason(analysis.evidence, analysis.phrases)


def customer_explanation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate explained alerts by customer and assign a review priority."""
    return explanations.summarize_by_customer(
        AnalysisContext(spark, folder).evidence
    ).drop("max_anomaly_score_percentile")


def explanation_priority_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the count and amount of explained alerts by review queue and trigger."""
    return explanations.summarize_by_priority(AnalysisContext(spark, folder).evidence)


def transaction_risk_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return one risk record per transaction ID: its explanation if available, otherwise its rule score."""
    findings = AnalysisContext(spark, folder).findings
    tables = {
        names.RULE_SCORES: findings.scored,
        names.EXPLANATIONS: findings.numbered_explanations(),
    }
    return investigation.best_risk_records(tables)
