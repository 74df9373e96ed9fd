"""Input schemas and the valid codes for the source systems."""

# Risk flags that the booking system sets on a transaction.
RISK_FLAGS = (
    "cross_border_flag",
    "high_amount_flag",
    "unusual_hour_flag",
    "high_risk_category_flag",
    "high_risk_country_flag",
    "kyc_issue_flag",
    "pep_flag",
)

# Valid currency and status codes.
CURRENCIES = ("GBP", "EUR", "USD")
STATUSES = ("Completed", "Pending", "Failed", "Reversed")

_LEDGER_SCHEMA = """
    source_system STRING, recon_reference STRING, transaction_id STRING, account_id STRING,
    booking_date DATE, amount DOUBLE, currency STRING, status STRING"""

EXTRACT_SCHEMAS = {
    "bank_transactions": f"""
        transaction_id STRING, transaction_timestamp TIMESTAMP_NTZ, customer_id STRING, account_id STRING,
        merchant_id STRING, merchant_category STRING, customer_country STRING, merchant_country STRING,
        amount DOUBLE, currency STRING, channel STRING, transaction_type STRING, status STRING,
        {", ".join(f"{name} INT" for name in RISK_FLAGS)}, suspicious_label INT""",
    "customers": """
        customer_id STRING, full_name STRING, date_of_birth DATE, country STRING, country_risk_level STRING,
        customer_segment STRING, kyc_status STRING, pep_flag INT, customer_since DATE""",
    "accounts": """
        account_id STRING, customer_id STRING, account_type STRING, account_status STRING, opened_date DATE""",
    "merchants": """
        merchant_id STRING, merchant_name STRING, merchant_category STRING, merchant_country STRING,
        merchant_country_risk_level STRING, high_risk_category_flag INT""",
    "watchlist": """
        watchlist_id STRING, entity_id STRING, entity_name STRING, entity_type STRING, watchlist_type STRING,
        risk_reason STRING""",
    "account_transfers": """
        transfer_id STRING, transfer_timestamp TIMESTAMP_NTZ, source_account_id STRING,
        destination_account_id STRING, amount DOUBLE, currency STRING, transfer_purpose STRING, channel STRING""",
    "reconciliation_file_a": _LEDGER_SCHEMA,
    "reconciliation_file_b": _LEDGER_SCHEMA,
}
EXTRACTS = tuple(EXTRACT_SCHEMAS)

INPUT_SCHEMAS = {
    **EXTRACT_SCHEMAS,
    "payment_feed": "line_id BIGINT, received_at TIMESTAMP_NTZ, file_name STRING, line STRING",
    "score_requests": "request_id BIGINT, received_at TIMESTAMP_NTZ, body STRING",
    "review_phrases": "phrase_key STRING, phrase STRING",
}
