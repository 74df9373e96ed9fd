"""Unsupervised anomaly detection for transactions, and comparison of its results with the rule-based scores."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from paywarden.functions.exact import mean, exact_sum, exact_sum_or_zero
from paywarden.functions.expressions import (
    concat_matching_labels,
    first_matching_label,
    flag,
    literal,
    aliased_columns,
    translate,
)
from paywarden.functions.grading import (
    ALERT_OWNERS,
    NO_ALERT,
    NO_REVIEW,
    PERCENTILE_THRESHOLDS,
    RULE_THRESHOLDS,
)
from paywarden.functions.wording import CODE_SEPARATOR, Phrasebook
from paywarden.operators.isolation_forest import ForestSettings, IsolationForest
from paywarden.operators.lineage import staged
from paywarden.operators.ordering import SequentialIdGenerator
from paywarden.operators.quantiles import PercentileRanks, exact_quantiles
from paywarden.plans.features import CATEGORICAL_FEATURES, impute_expr, medians
from paywarden.plans.rules import ALERT_CONTEXT_COLUMNS, RISK_SORT_ORDER
from paywarden.session import run_concurrently

# The fraction of transactions that the model flags as anomalies.
CONTAMINATION = 0.05

# Reason codes that may explain an anomaly, with their conditions, in output order.
MODEL_REASON_CONDITIONS = {
    "UNUSUALLY_HIGH_AMOUNT": "amount >= 5000",
    "UNUSUAL_TRANSACTION_HOUR": "unusual_hour_flag = 1",
    "CROSS_BORDER_PATTERN": "cross_border_flag = 1",
    "HIGH_RISK_MERCHANT_CATEGORY_PATTERN": "high_risk_category_flag = 1",
    "WATCHLIST_LINKED_PATTERN": "watchlist_match_flag = 1",
    "KYC_RISK_PATTERN": "kyc_issue_flag = 1",
    "TOP_1_PERCENT_ANOMALY_SCORE": "ml_anomaly_band = 'Critical'",
    "TOP_5_PERCENT_ANOMALY_SCORE": "ml_anomaly_band = 'High'",
    "TOP_10_PERCENT_ANOMALY_SCORE": "ml_anomaly_band = 'Medium'",
}
DEFAULT_MODEL_REASON = "STATISTICAL_PATTERN_ANOMALY"

ANOMALY_SORT_ORDER = ("anomaly_score_percentile DESC", *RISK_SORT_ORDER)
MODEL_ALERT_IDS = SequentialIdGenerator(
    "ml_alert_id",
    prefix="ML-ANOMALY-",
    digits=6,
    order=(
        *ANOMALY_SORT_ORDER,
        "transaction_id",
        "customer_id",
        "account_id",
        "merchant_id",
        "ml_reason_codes",
    ),
)


@dataclass(frozen=True)
class AnomalyModel:
    """An anomaly model fitted on the stored transactions. Its size is bounded, and scoring needs no shuffle."""

    medians: Mapping[str, float]
    forest: IsolationForest
    threshold: float
    ranks: PercentileRanks

    @classmethod
    def fit(
        cls,
        features: DataFrame,
        settings: ForestSettings = ForestSettings(),
        contamination: float = CONTAMINATION,
    ) -> "AnomalyModel":
        """Fit the forest and its score distribution. `features` is scanned repeatedly and should be materialized."""
        return cls._fit(features, (), settings, contamination)[0]

    @classmethod
    def fit_and_score(
        cls,
        features: DataFrame,
        settings: ForestSettings = ForestSettings(),
        contamination: float = CONTAMINATION,
    ) -> DataFrame:
        """Fit a model and score its training rows, evaluating the forest only once per row for both steps."""
        model, raw_scores = cls._fit(
            features, features.columns, settings, contamination
        )
        return model._graded(raw_scores)

    @classmethod
    def _fit(
        cls,
        features: DataFrame,
        passthrough_columns: Sequence[str],
        settings: ForestSettings,
        contamination: float,
    ) -> tuple["AnomalyModel", DataFrame]:
        fill_values = medians(features)
        input_exprs = _model_input_exprs(fill_values)
        forest = IsolationForest.fit(
            features.select(*aliased_columns(**input_exprs)), settings
        )
        raw_scores = staged(
            features.select(
                *passthrough_columns, forest.score(input_exprs).alias("_isolation")
            )
        )
        quantiles, ranks = run_concurrently(
            features.sparkSession,
            [
                lambda: exact_quantiles(raw_scores, ["_isolation"], 1 - contamination),
                lambda: PercentileRanks.fit(raw_scores, "_isolation"),
            ],
        )
        return (
            cls(fill_values, forest, quantiles["_isolation"].value, ranks),
            raw_scores,
        )

    def score(self, features: DataFrame) -> DataFrame:
        """Add score, flag, percentile, band and priority to a batch or stream of features.

        `ml_anomaly_score` is positive for the most anomalous `contamination` fraction of the training rows, and the
        percentile is relative to the training rows.
        """
        return self._graded(
            features.withColumn(
                "_isolation", self.forest.score(_model_input_exprs(self.medians))
            )
        )

    def _graded(self, raw_scores: DataFrame) -> DataFrame:
        return self.ranks.assign(
            raw_scores, "_isolation", "anomaly_score_percentile"
        ).select(
            *raw_scores.columns[:-1],
            *aliased_columns(
                ml_anomaly_score=f"_isolation - {literal(self.threshold)}",
                ml_anomaly_flag=flag("ml_anomaly_score > 0"),
                anomaly_score_percentile="anomaly_score_percentile",
                ml_anomaly_band=PERCENTILE_THRESHOLDS.band("anomaly_score_percentile"),
                ml_alert_priority=PERCENTILE_THRESHOLDS.priority(
                    "anomaly_score_percentile", NO_ALERT
                ),
            ),
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single row so that it is written atomically."""
        nodes = self.forest.nodes.to_struct_array().combine_chunks()
        record = {
            "medians": [dict(self.medians)],
            "nodes": pa.ListArray.from_arrays([0, len(nodes)], nodes),
            "sample_size": [self.forest.sample_size],
            "threshold": [self.threshold],
            "percentile_steps": pa.array([self.ranks.steps], pa.list_(pa.float64())),
        }
        return spark.createDataFrame(pa.table(record))

    @classmethod
    def from_frame(cls, model_df: DataFrame) -> "AnomalyModel":
        """Deserialize a model from the output of `to_frame`."""
        record = {
            name: column[0]
            for name, column in zip(model_df.columns, model_df.toArrow().columns)
        }
        forest = IsolationForest(
            pa.Table.from_struct_array(record["nodes"].values),
            record["sample_size"].as_py(),
        )
        ranks = PercentileRanks(record["percentile_steps"].as_py())
        return cls(
            record["medians"].as_py(), forest, record["threshold"].as_py(), ranks
        )


def _model_input_exprs(fill_values: Mapping[str, float]) -> dict[str, str]:
    numeric_exprs = {
        name: impute_expr(name, median) for name, median in fill_values.items()
    }
    return numeric_exprs | {name: name for name in CATEGORICAL_FEATURES}


def with_signals(model_scores: DataFrame) -> DataFrame:
    """Add the model's alert flag and reason codes, and columns showing whether the rules and the model agree."""
    is_model_alert = PERCENTILE_THRESHOLDS.alerts("anomaly_score_percentile")
    is_rule_alert = RULE_THRESHOLDS.alerts("rule_based_risk_score")
    signal_conditions = {
        "Rule and ML": f"{is_rule_alert} AND {is_model_alert}",
        "ML Only": is_model_alert,
        "Rule Only": is_rule_alert,
    }
    return model_scores.select(
        "*",
        *aliased_columns(
            should_create_ml_alert=flag(is_model_alert),
            ml_reason_codes=concat_matching_labels(
                MODEL_REASON_CONDITIONS, CODE_SEPARATOR, DEFAULT_MODEL_REASON
            ),
            combined_risk_signal=first_matching_label(signal_conditions, NO_ALERT),
            rule_ml_agreement_flag=flag(signal_conditions["Rule and ML"]),
        ),
    )


def filter_alerts(signals: DataFrame) -> DataFrame:
    """Return the most anomalous 10% of rows with any available context columns. `MODEL_ALERT_IDS` assigns their ids."""
    evidence_columns = (
        "alert_priority",
        "anomaly_score_percentile",
        "combined_risk_signal",
    )
    output_columns = [
        name
        for name in signals.columns
        if name in (*ALERT_CONTEXT_COLUMNS, *evidence_columns) or name.startswith("ml_")
    ]
    return signals.filter("should_create_ml_alert = 1").selectExpr(*output_columns)


def route_alerts(alerts: DataFrame, phrases: Phrasebook) -> DataFrame:
    """Mark the alerts as open and assign an owner and a recommended action based on the anomaly band."""
    return alerts.select(
        "*",
        *aliased_columns(
            ml_alert_type="'Isolation Forest Transaction Anomaly'",
            ml_alert_status="'Open'",
            ml_alert_owner=translate("ml_anomaly_band", ALERT_OWNERS),
            ml_recommended_action=phrases.phrase("model", "ml_anomaly_band"),
        ),
    )


def summarize_by_customer(signals: DataFrame) -> DataFrame:
    """Aggregate model and rule metrics per customer. The most anomalous transaction sets the review priority."""
    agg_exprs = aliased_columns(
        transaction_count="count(transaction_id)",
        average_rule_based_risk_score=mean("rule_based_risk_score"),
        max_rule_based_risk_score="max(rule_based_risk_score)",
        total_amount=exact_sum_or_zero("amount"),
        max_amount="max(amount)",
        suspicious_label_count="coalesce(sum(suspicious_label), 0)",
        ml_alert_count="sum(should_create_ml_alert)",
        ml_anomaly_count="sum(ml_anomaly_flag)",
        average_ml_anomaly_score="round(avg(ml_anomaly_score), 4)",
        max_anomaly_score_percentile="max(anomaly_score_percentile)",
        customer_ml_review_priority=PERCENTILE_THRESHOLDS.priority(
            "max(anomaly_score_percentile)", NO_REVIEW
        ),
    )
    return (
        signals.filter("customer_id IS NOT NULL").groupBy("customer_id").agg(*agg_exprs)
    )


def summarize_agreement(signals: DataFrame, *keys: str) -> DataFrame:
    """Aggregate transaction count, mean scores, total amount and suspicious label count by `keys`."""
    return signals.groupBy(*keys).agg(
        *aliased_columns(
            transaction_count="count(*)",
            average_anomaly_percentile=mean("anomaly_score_percentile"),
            average_rule_score=mean("rule_based_risk_score"),
            total_amount=exact_sum("amount"),
            known_suspicious_label_count="sum(suspicious_label)",
        )
    )
