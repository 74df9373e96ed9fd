"""Parse and validate raw CSV payment lines, and build upserts for the stored transactions."""

from pyspark.sql import DataFrame

from paywarden.functions.expressions import (
    first_matching_label,
    literal,
    aliased_columns,
    is_in,
)
from paywarden.operators.frames import with_pushdown_barrier, union_all
from paywarden.sources.schemas import CURRENCIES, STATUSES

# Feed schema: field names and SQL types, in CSV column order.
FEED_FIELDS = {
    "transaction_id": "STRING",
    "transaction_timestamp": "TIMESTAMP_NTZ",
    "customer_id": "STRING",
    "account_id": "STRING",
    "merchant_id": "STRING",
    "amount": "DOUBLE",
    "currency": "STRING",
    "channel": "STRING",
    "transaction_type": "STRING",
    "status": "STRING",
}
REQUIRED_FIELDS = (
    "transaction_id",
    "transaction_timestamp",
    "customer_id",
    "account_id",
    "merchant_id",
    "amount",
)

# Parse with a regex because Spark's CSV parser repairs stray and unclosed quotes, and such lines must be rejected.
# The possessive quantifiers keep matching linear and avoid stack overflows on lines of any length.
_CSV_FIELD_REGEX = r'\G("(?:[^"]++|"")*+"|[^",]*+),'
_UNQUOTE_CELL_EXPR = """CASE
    WHEN cell IN ('', '""') THEN NULL
    WHEN startswith(cell, '"') THEN replace(substring(cell, 2, length(cell) - 2), '""', '"')
    ELSE cell END"""
_TIMESTAMP_REGEX = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z"
_AMOUNT_REGEX = r"\A-?\d{1,12}(\.\d\d?)?\z"


def parse_lines(feed: DataFrame) -> DataFrame:
    """Parse each non-header line into its ten typed fields, or set the first `reject_reason` that applies."""
    fields_expr = f"regexp_extract_all(concat(line, ','), {literal(_CSV_FIELD_REGEX)})"
    cells_expr = (
        f"IF(size(raw) = {len(FEED_FIELDS)} AND array_join(raw, ',') = line, raw, NULL)"
    )
    data_lines = feed.filter("line IS NULL OR NOT startswith(line, 'transaction_id,')")
    split_df = with_pushdown_barrier(
        with_pushdown_barrier(data_lines, "raw", fields_expr),
        "cells",
        f"transform({cells_expr}, cell -> {_UNQUOTE_CELL_EXPR})",
    )

    string_fields = {
        name: f"get(cells, {index})" for index, name in enumerate(FEED_FIELDS)
    }
    typed_fields = {
        name: f"try_cast({string_fields[name]} AS {data_type})"
        for name, data_type in FEED_FIELDS.items()
    }
    timestamp_field = "transaction_timestamp"
    reject_conditions = {
        "MALFORMED": "cells IS NULL",
        "MISSING_FIELD": " OR ".join(
            f"{string_fields[name]} IS NULL" for name in REQUIRED_FIELDS
        ),
        "BAD_TIMESTAMP": f"{string_fields[timestamp_field]} NOT RLIKE {literal(_TIMESTAMP_REGEX)} OR {typed_fields[timestamp_field]} IS NULL",
        "BAD_AMOUNT": f"{string_fields['amount']} NOT RLIKE {literal(_AMOUNT_REGEX)}",
        "NEGATIVE_AMOUNT": f"{typed_fields['amount']} < 0",
        "BAD_CURRENCY": f"NOT {is_in(string_fields['currency'], CURRENCIES)}",
        "BAD_STATUS": f"NOT {is_in(string_fields['status'], STATUSES)}",
    }
    accepted_fields = {
        name: f"IF(reject_reason IS NULL, {expression}, NULL)"
        for name, expression in typed_fields.items()
    }
    validated_df = with_pushdown_barrier(
        split_df, "reject_reason", first_matching_label(reject_conditions)
    )
    return validated_df.select(
        *feed.columns, "reject_reason", *aliased_columns(**accepted_fields)
    )


def accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the valid lines as typed payments."""
    return parsed_df.filter("reject_reason IS NULL").select(
        "line_id", "received_at", *FEED_FIELDS
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines in their raw form, for the sender to correct."""
    output_columns = ("line_id", "received_at", "file_name", "line", "reject_reason")
    return parsed_df.filter("reject_reason IS NOT NULL").select(*output_columns)


def to_amendable_schema(transactions: DataFrame) -> DataFrame:
    """Convert transactions to the amendable table's schema, marking every row as 'unchanged'."""
    return transactions.select(
        "*",
        *aliased_columns(
            change_type="'unchanged'",
            line_id="CAST(NULL AS BIGINT)",
            received_at="CAST(NULL AS TIMESTAMP_NTZ)",
        ),
    )


def get_latest_per_transaction(payments: DataFrame) -> DataFrame:
    """Deduplicate by `transaction_id`, keeping the latest `received_at` and breaking ties by highest `line_id`."""
    non_key_columns = [name for name in payments.columns if name != "transaction_id"]
    latest_agg = aliased_columns(
        latest=f"max_by(struct({', '.join(non_key_columns)}), struct(received_at, line_id))"
    )
    return (
        payments.groupBy("transaction_id")
        .agg(*latest_agg)
        .select("transaction_id", "latest.*")
    )


def build_upserts(latest_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the lines that are new or newer than their stored transaction, in the amendable table's schema.

    Each target row records the line that wrote it, so merges are idempotent and independent of file order.
    A transaction inserted by the feed stays 'inserted' when it is amended again. Target columns that are
    missing from the lines are set to null.
    """
    stored_versions = target_df.groupBy("transaction_id").agg(
        *aliased_columns(
            was_booked="bool_or(change_type <> 'inserted')",
            stored_at="max(received_at)",
            stored_line="max(line_id)",
        )
    )
    upserts = (
        latest_df.join(stored_versions, "transaction_id", "left")
        .filter(
            "stored_at IS NULL OR received_at > stored_at OR (received_at = stored_at AND line_id > stored_line)"
        )
        .selectExpr("*", "IF(was_booked, 'updated', 'inserted') AS change_type")
    )
    return union_all([target_df.limit(0), upserts]).select(*target_df.columns)
