"""Names of the tables that the monitoring stages write and use to exchange data."""

CURRENT_TRANSACTIONS = "current_transactions"
SCREENED_PAYMENTS = "watchlist_lookback_payments"

RECONCILIATION_RESULTS = "reconciliation_results"
RECONCILIATION_BREAKS = "reconciliation_breaks"

QUALITY_RESULTS = "data_quality_results"

RULE_SCORES = "transaction_risk_scores"
RULE_ALERTS = "transaction_risk_alerts"
CUSTOMER_SCORES = "customer_risk_scores"
SCORE_CHANGES = "transaction_score_changes"

MODEL_SCORES = "ml_transaction_anomaly_scores"
MODEL_ALERTS = "ml_transaction_anomaly_alerts"
CUSTOMER_ANOMALIES = "ml_customer_anomaly_summary"

EXPLANATIONS = "alert_explanations"
EXPLANATION_REASONS = "explanation_reason_summary"
CUSTOMER_EXPLANATIONS = "customer_explanation_summary"

NODES = "graph_nodes"
EDGES = "graph_edges"
CLUSTERS = "graph_risk_clusters"
CENTRAL_ENTITIES = "graph_high_centrality_entities"
TRANSFER_PATTERNS = "graph_suspicious_transfer_patterns"

CASES = "case_management_cases"
CASE_SUMMARY = "case_management_summary"
WORK_QUEUE = "case_management_work_queue"
CASE_INDEX = "case_search_index"
