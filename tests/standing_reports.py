"""Reference DuckDB SQL over a run's tables, giving the main columns and row order of each report in the report pack.

Where a report sorts by a sequence number, the query sorts explicitly by the columns that determine that number.
"""

_RISK_ORDER_BY = "rule_based_risk_score DESC, amount DESC, transaction_id"
_ANOMALIES_SQL = f"""
    SELECT transaction_id, anomaly_score_percentile FROM run.ml_transaction_anomaly_scores
    WHERE {{}} ORDER BY anomaly_score_percentile DESC, {_RISK_ORDER_BY}"""
_EXPLANATIONS_SQL = f"""
    SELECT transaction_id, combined_explanation_score FROM run.alert_explanations
    WHERE {{}} ORDER BY combined_explanation_score DESC, anomaly_score_percentile DESC, {_RISK_ORDER_BY}"""
_RISK_SCORES_SQL = f"SELECT transaction_id, amount FROM run.transaction_risk_scores WHERE {{}} ORDER BY {_RISK_ORDER_BY}"
_QUALITY_CHECKS_SQL = "SELECT check_id, status FROM run.data_quality_results WHERE {} ORDER BY status, check_id"
_BREAKS_SQL = (
    "SELECT case_id FROM run.reconciliation_breaks WHERE {} ORDER BY {}, transaction_id"
)
_CASES_SQL = "SELECT case_id FROM run.case_management_cases WHERE {} ORDER BY {}, case_id[6:]::BIGINT"

EXPECTED_REPORTS = {
    "label_counts": """
        SELECT suspicious_label, count(*) AS transaction_count FROM bank_transactions GROUP BY 1 ORDER BY 1""",
    "largest_with_listed_party": """
        SELECT transaction_id, amount FROM run.transaction_risk_scores
        WHERE customer_id IN (SELECT entity_id FROM watchlist) OR merchant_id IN (SELECT entity_id FROM watchlist)
        ORDER BY amount DESC, transaction_id LIMIT 20""",
    "match_rate": """
        SELECT if(break_type = 'MATCHED', 'Matched', 'Break') AS reconciliation_status, count(*) AS record_count
        FROM run.reconciliation_results GROUP BY 1 ORDER BY 2 DESC""",
    "severe_breaks": _BREAKS_SQL.format(
        "severity = 'High'", "abs(amount_difference) DESC"
    ),
    "amount_breaks": _BREAKS_SQL.format(
        "abs(amount_difference) > 0.01", "abs(amount_difference) DESC"
    ),
    "duplicate_postings": _BREAKS_SQL.format(
        "a_record_count * b_record_count > 1",
        "b_record_count DESC, a_record_count DESC",
    ),
    "oldest_breaks": _BREAKS_SQL.format("true", "case_age_days DESC") + " LIMIT 25",
    "checks_by_status": "SELECT status, count(*) AS check_count FROM run.data_quality_results GROUP BY 1 ORDER BY 1",
    "critical_checks": _QUALITY_CHECKS_SQL.format(
        "check_id[3:]::INT NOT IN (8, 9, 16, 17, 20, 21, 22, 23)"
    ),
    "integrity_checks": _QUALITY_CHECKS_SQL.format(
        "check_id[3:]::INT IN (10, 11, 12, 13, 14, 15, 17)"
    ),
    "riskiest_transactions": _RISK_SCORES_SQL.format("true") + " LIMIT 25",
    "most_unusual_transactions": _ANOMALIES_SQL.format("true") + " LIMIT 25",
    "missed_by_rules": _ANOMALIES_SQL.format(
        "anomaly_score_percentile >= 90 AND rule_based_risk_score < 30"
    ),
    "confirmed_by_rules": _ANOMALIES_SQL.format(
        "anomaly_score_percentile >= 90 AND rule_based_risk_score >= 30"
    ),
    "most_unusual_customers": """
        SELECT customer_id FROM run.ml_transaction_anomaly_scores WHERE customer_id IS NOT NULL GROUP BY 1
        ORDER BY max(anomaly_score_percentile) DESC, count(*) FILTER (anomaly_score_percentile >= 90) DESC, 1
        LIMIT 25""",
    "leading_explanations": _EXPLANATIONS_SQL.format("true") + " LIMIT 25",
    "urgent_explanations": _EXPLANATIONS_SQL.format("combined_explanation_score >= 80"),
    "doubly_triggered": _EXPLANATIONS_SQL.format(
        "anomaly_score_percentile >= 90 AND rule_based_risk_score >= 30"
    ),
    "explained_breaks": _EXPLANATIONS_SQL.format(
        "main_trigger LIKE '%Reconciliation%'"
    ),
    "most_explained_customers": """
        SELECT customer_id FROM run.alert_explanations GROUP BY 1
        ORDER BY max(combined_explanation_score) DESC, count(*) DESC, 1 LIMIT 25""",
    "leading_entities": """
        SELECT node_id FROM run.graph_nodes
        ORDER BY graph_priority_score DESC, total_degree DESC, node_risk_score DESC, node_id LIMIT 25""",
    "riskiest_clusters": """
        SELECT cluster_id FROM run.graph_risk_clusters
        ORDER BY cluster_risk_score DESC, node_count DESC, cluster_id LIMIT 25""",
    "overdue_cases": _CASES_SQL.format(
        "sla_due_at <= '2025-07-01 08:00'",
        "sla_due_at > '2025-07-01 00:00', risk_score DESC",
    ),
    "oldest_cases": _CASES_SQL.format("true", "created_at, risk_score DESC")
    + " LIMIT 50",
    "breached_p2_cases": _CASES_SQL.format(
        "case_priority = 'P2' AND sla_due_at <= '2025-07-01 00:00'", "risk_score DESC"
    ),
    "large_high_risk_payments": _RISK_SCORES_SQL.format(
        "rule_based_risk_score BETWEEN 55 AND 74 AND amount >= 1500"
    ),
    "mismatch_breaks": _BREAKS_SQL.format(
        "break_type LIKE '%MISMATCH%'",
        "severity <> 'High', severity = 'Low', abs(amount_difference) DESC",
    ),
}
