"""Column mappings from each of the seven alert sources to the common case schema."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from paywarden.functions.exact import to_decimal
from paywarden.functions.expressions import literal, translate
from paywarden.functions.grading import COMBINED_THRESHOLDS
from paywarden.functions.wording import render_template
from paywarden.sources import names

# Case candidate columns, with the default used when a source provides no value.
FACT_DEFAULTS = {
    **dict.fromkeys(("source_record_id", "case_priority"), ""),
    **dict.fromkeys(("customer_id", "transaction_id", "account_id", "merchant_id"), ""),
    "amount": 0.0,
    "risk_score": 0.0,
    "risk_band": "",
    "main_trigger": "",
}
NARRATIVE_DEFAULTS = dict.fromkeys(
    ("customer_name", "case_title", "case_description", "recommended_action"), ""
)

# Case owners for P1, P2 and all lower priorities, in that order.
RECONCILIATION_TEAM = (
    "Senior Reconciliation Analyst",
    "Senior Reconciliation Analyst",
    "Reconciliation Analyst",
)
FINANCIAL_CRIME_TEAM = (
    "Financial Crime Senior Analyst",
    "Financial Crime Analyst",
    "Operations Risk Analyst",
)
NETWORK_TEAM = ("AML Network Analyst", "AML Network Analyst", "Operations Risk Analyst")

# Case priority and risk score by reconciliation break severity.
BREAK_PRIORITIES = {"Critical": "P1", "High": "P2", "Medium": "P3", "Low": "P4"}
BREAK_SCORES = {"Critical": 75, "High": 60, "Medium": 40, "Low": 40}


@dataclass(frozen=True)
class CaseSource:
    """An alert table, the filter that selects which records become cases, and a SQL expression per case column."""

    source_type: str
    table: str
    team: tuple[str, str, str]
    fields: Mapping[str, str]
    condition: str = "true"
    stamp_column: str | None = None
    age_in_days: str = "0"

    def candidates(
        self, records: DataFrame, as_of: datetime, columns: Collection[str]
    ) -> DataFrame:
        """Map source records to case candidates. A missing timestamp defaults to `as_of` minus `age_in_days`."""
        defaults = FACT_DEFAULTS | NARRATIVE_DEFAULTS
        column_exprs = (
            f"coalesce({self.fields.get(name, 'NULL')}, {literal(defaults[name])}) AS {name}"
            for name in columns
        )
        timestamp_expr = (
            self.stamp_column if self.stamp_column in records.columns else "NULL"
        )
        fallback_timestamp = f"{literal(as_of)} - make_dt_interval({self.age_in_days})"
        return records.filter(self.condition).selectExpr(
            f"{literal(self.source_type)} AS case_source_type",
            *column_exprs,
            f"coalesce(try_cast({timestamp_expr} AS TIMESTAMP_NTZ), {fallback_timestamp}) AS created_at",
        )


def _identity_mapping(*columns: str) -> dict[str, str]:
    return {column: column for column in columns}


def _if_node_type(node_type: str, column: str = "node_id") -> str:
    return f"IF(node_type = '{node_type}', {column}, NULL)"


BREAK_SOURCE = CaseSource(
    "Reconciliation Break",
    table=names.RECONCILIATION_BREAKS,
    team=RECONCILIATION_TEAM,
    age_in_days="case_age_days",
    fields={
        **_identity_mapping("transaction_id", "recommended_action"),
        "source_record_id": "case_id",
        "case_priority": translate("severity", BREAK_PRIORITIES, "'P3'"),
        "account_id": "a_account_id",
        "amount": "absolute_amount_difference",
        "risk_score": translate("severity", BREAK_SCORES, "40"),
        "risk_band": "severity",
        "main_trigger": "'Reconciliation Break'",
        "case_title": render_template("Reconciliation break: {break_type}"),
        "case_description": render_template(
            "Transaction {transaction_id} has a reconciliation break classified as {break_type}."
        ),
    },
)
RULE_ALERT_SOURCE = CaseSource(
    "Rule-Based Transaction Risk",
    table=names.RULE_ALERTS,
    team=FINANCIAL_CRIME_TEAM,
    stamp_column="scored_at",
    fields={
        **_identity_mapping(
            "customer_id", "transaction_id", "account_id", "merchant_id", "amount"
        ),
        **_identity_mapping("risk_band", "recommended_action"),
        "source_record_id": "alert_id",
        "case_priority": "alert_priority",
        "risk_score": "rule_based_risk_score",
        "main_trigger": "'Rule-Based Risk'",
        "customer_name": "full_name",
        "case_title": render_template("Rule-based risk alert: {risk_band}"),
        "case_description": render_template(
            "Transaction {transaction_id} triggered rule-based risk scoring with reason codes: {reason_codes}."
        ),
    },
)
MODEL_ALERT_SOURCE = CaseSource(
    "ML Anomaly",
    table=names.MODEL_ALERTS,
    team=FINANCIAL_CRIME_TEAM,
    stamp_column="ml_scored_at",
    fields={
        **_identity_mapping(
            "customer_id", "transaction_id", "account_id", "merchant_id", "amount"
        ),
        "source_record_id": "ml_alert_id",
        "case_priority": "ml_alert_priority",
        "risk_score": "anomaly_score_percentile",
        "risk_band": "ml_anomaly_band",
        "main_trigger": "combined_risk_signal",
        "customer_name": "full_name",
        "case_title": render_template("ML anomaly alert: {ml_anomaly_band}"),
        "case_description": render_template(
            "The model ranks transaction {transaction_id} at percentile {percentile}, noting: {ml_reason_codes}.",
            percentile=to_decimal("anomaly_score_percentile"),
        ),
        "recommended_action": "ml_recommended_action",
    },
)
EXPLANATION_SOURCE = CaseSource(
    "Explainability Alert",
    table=names.EXPLANATIONS,
    team=FINANCIAL_CRIME_TEAM,
    condition=COMBINED_THRESHOLDS.alerts("combined_explanation_score"),
    stamp_column="generated_at",
    fields={
        **_identity_mapping(
            "customer_id", "transaction_id", "merchant_id", "amount", "main_trigger"
        ),
        "source_record_id": "explanation_id",
        "case_priority": "explanation_priority",
        "risk_score": "combined_explanation_score",
        "risk_band": "explanation_priority",
        "customer_name": "full_name",
        "case_title": render_template("Explainable alert: {main_trigger}"),
        "case_description": "plain_english_explanation",
        "recommended_action": "recommended_investigation_action",
    },
)
CENTRAL_ENTITY_SOURCE = CaseSource(
    "Graph Entity Risk",
    table=names.CENTRAL_ENTITIES,
    team=NETWORK_TEAM,
    condition=COMBINED_THRESHOLDS.alerts("graph_priority_score"),
    fields={
        "source_record_id": "centrality_case_id",
        "case_priority": COMBINED_THRESHOLDS.priority("graph_priority_score", "P4"),
        "customer_id": _if_node_type("Customer"),
        "account_id": _if_node_type("Account"),
        "merchant_id": _if_node_type("Merchant"),
        "amount": "total_transaction_amount",
        "risk_score": "graph_priority_score",
        "risk_band": "node_risk_band",
        "main_trigger": "'Graph Centrality'",
        "customer_name": _if_node_type("Customer", "node_label"),
        "case_title": render_template("High-centrality graph entity: {node_type}"),
        "case_description": render_template(
            "{node_type} {node_id} has {total_degree} links, {node_risk_band} risk and a priority score of {score}.",
            score=to_decimal("graph_priority_score"),
        ),
        "recommended_action": "recommended_action",
    },
)
TRANSFER_PATTERN_SOURCE = CaseSource(
    "Suspicious Transfer Pattern",
    table=names.TRANSFER_PATTERNS,
    team=NETWORK_TEAM,
    condition=COMBINED_THRESHOLDS.alerts("pattern_risk_score"),
    fields={
        "source_record_id": "pattern_id",
        "case_priority": COMBINED_THRESHOLDS.priority("pattern_risk_score", "P4"),
        "customer_id": "source_customer_id",
        "account_id": "source_account_id",
        "amount": "total_amount",
        "risk_score": "pattern_risk_score",
        "risk_band": COMBINED_THRESHOLDS.priority("pattern_risk_score", "P4"),
        "main_trigger": "pattern_type",
        "case_title": render_template("Suspicious transfer pattern: {pattern_type}"),
        "case_description": "pattern_explanation",
        "recommended_action": "recommended_action",
    },
)
CLUSTER_SOURCE = CaseSource(
    "Graph Risk Cluster",
    table=names.CLUSTERS,
    team=NETWORK_TEAM,
    condition=COMBINED_THRESHOLDS.alerts("cluster_risk_score"),
    fields={
        "source_record_id": "cluster_id",
        "case_priority": COMBINED_THRESHOLDS.priority("cluster_risk_score", "P4"),
        "amount": "total_edge_amount",
        "risk_score": "cluster_risk_score",
        "risk_band": "cluster_risk_band",
        "main_trigger": "'Graph Cluster Risk'",
        "case_title": render_template("Graph risk cluster: {cluster_risk_band}"),
        "case_description": render_template(
            "Cluster {cluster_id} scores {score}. It joins {node_count} entities by {edge_count} links, "
            "and {watchlist_node_count} of them are on the watchlist.",
            score=to_decimal("cluster_risk_score"),
        ),
        "recommended_action": render_template(
            "Start with its leading entities: {top_priority_nodes}."
        ),
    },
)

CASE_SOURCES = (
    BREAK_SOURCE,
    RULE_ALERT_SOURCE,
    MODEL_ALERT_SOURCE,
    EXPLANATION_SOURCE,
    CENTRAL_ENTITY_SOURCE,
    TRANSFER_PATTERN_SOURCE,
    CLUSTER_SOURCE,
)

# Sources whose records are recomputed when the feed writes the corresponding payment.
PAYMENT_SOURCES = (RULE_ALERT_SOURCE, EXPLANATION_SOURCE)
