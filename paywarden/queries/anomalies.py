"""Anomaly detection queries: model features, anomaly scores and comparison with the rule-based scores."""

from pyspark.sql import DataFrame, SparkSession

from paywarden.functions.grading import PERCENTILE_THRESHOLDS
from paywarden.jobs import anomalies as anomalies_job
from paywarden.jobs import rules as rules_job
from paywarden.operators.lineage import checkpointed
from paywarden.operators.quantiles import PercentileRanks, with_approximate_percentile
from paywarden.plans import anomalies, features
from paywarden.queries.analysis import AnalysisContext, select_columns
from paywarden.sources import names

_FEATURE_ROW_COLUMNS = (
    "transaction_id",
    "customer_id",
    "account_id",
    "merchant_id",
    "suspicious_label",
    *features.FEATURES,
)
_MODEL_SCORE_COLUMNS = (
    "ml_anomaly_score",
    "ml_anomaly_flag",
    "anomaly_score_percentile",
    "ml_anomaly_band",
    "ml_alert_priority",
)


def anomaly_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 13 numeric and 8 categorical features for each scored transaction."""
    return features.with_features(AnalysisContext(spark, folder).scored).selectExpr(
        *_FEATURE_ROW_COLUMNS
    )


def anomaly_feature_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact medians, means, standard deviations and category lists used to vectorize the features."""
    return features.compute_feature_statistics(
        features.materialize_features(AnalysisContext(spark, folder).inputs)
    )


def anomaly_feature_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Impute, standardize and one-hot encode the features of each transaction."""
    features_df = features.materialize_features(
        AnalysisContext(spark, folder).inputs, "transaction_id"
    )
    return features.encode(
        features_df, features.compute_feature_statistics(features_df)
    ).drop(*features.FEATURES)


def anomaly_detection_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the anomaly job on stored rule scores and return each transaction's score, percentile and band."""
    run = AnalysisContext(spark, folder).new_run()
    rules_job.store_scores(run)
    anomalies_job.STAGE.execute(run)
    return run.warehouse[names.MODEL_SCORES].selectExpr(
        *_FEATURE_ROW_COLUMNS, *_MODEL_SCORE_COLUMNS
    )


def anomaly_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model score with its reason codes and rule/model agreement flag."""
    return select_columns(
        _build_signals(AnalysisContext(spark, folder), "transaction_id"),
        """transaction_id amount unusual_hour_flag cross_border_flag high_risk_category_flag watchlist_match_flag
        kyc_issue_flag rule_based_risk_score anomaly_score_percentile
        should_create_ml_alert ml_reason_codes combined_risk_signal rule_ml_agreement_flag""",
    )


def anomaly_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Create alerts, with IDs and routing, for the top 10% of transactions by anomaly score."""
    analysis = AnalysisContext(spark, folder)
    alerts = select_columns(
        anomalies.filter_alerts(
            _build_signals(
                analysis, "transaction_id", "customer_id", "account_id", "merchant_id"
            )
        ),
        """transaction_id customer_id account_id merchant_id amount rule_based_risk_score
        anomaly_score_percentile ml_anomaly_band ml_alert_priority ml_reason_codes combined_risk_signal""",
    )
    alerts_with_ids = anomalies.MODEL_ALERT_IDS.assign(checkpointed(alerts))
    return anomalies.route_alerts(alerts_with_ids, analysis.phrases).drop(
        "ml_alert_type"
    )


def customer_anomaly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate model scores by customer and assign a review priority."""
    signals = _build_signals(
        AnalysisContext(spark, folder),
        "transaction_id",
        "customer_id",
        "suspicious_label",
    )
    return anomalies.summarize_by_customer(signals)


def rule_model_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize joint, rule-only and model-only detections and their label coverage per anomaly band."""
    signals = _build_signals(AnalysisContext(spark, folder), "suspicious_label")
    return anomalies.summarize_agreement(
        signals, "ml_anomaly_band", "combined_risk_signal"
    )


def anomaly_review_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 150 anomalous transactions for each signal and anomaly band filter, with totals per list."""
    analysis = AnalysisContext(spark, folder)
    return analysis.reviewed(
        "anomalies",
        _build_signals(analysis, "transaction_id", "customer_id", "merchant_id"),
    )


def amount_percentile_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each transaction's exact amount percentile and band as a model-free baseline."""
    amounts = _select_amounts(AnalysisContext(spark, folder))
    return _with_percentile_band(
        PercentileRanks.fit(amounts, "amount").assign(
            amounts, "amount", "amount_percentile"
        )
    )


def approx_percentile_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each transaction's amount percentile and band from a single scan."""
    amounts = _select_amounts(AnalysisContext(spark, folder))
    return _with_percentile_band(
        with_approximate_percentile(amounts, "amount", "amount_percentile")
    )


def _build_signals(analysis: AnalysisContext, *passthrough_columns: str) -> DataFrame:
    features_df = features.materialize_features(analysis.inputs, *passthrough_columns)
    return anomalies.with_signals(anomalies.AnomalyModel.fit_and_score(features_df))


def _select_amounts(analysis: AnalysisContext) -> DataFrame:
    return (
        analysis.inputs["bank_transactions"]
        .filter("amount IS NOT NULL")
        .select("transaction_id", "amount")
    )


def _with_percentile_band(ranked_df: DataFrame) -> DataFrame:
    return ranked_df.selectExpr(
        "*", f"{PERCENTILE_THRESHOLDS.band('amount_percentile')} AS band"
    )
