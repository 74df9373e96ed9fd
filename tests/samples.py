"""Factories for small test inputs. All names, IDs and amounts in the tests are synthetic."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from paywarden.operators.frames import create_small_df
from paywarden.plans.feed import FEED_FIELDS
from paywarden.sources.schemas import INPUT_SCHEMAS, RISK_FLAGS

AS_OF = datetime(2025, 7, 1)

_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def make_payment(**changes) -> dict:
    """Build a transaction that triggers no risk rules by default."""
    return {
        "transaction_id": "T1",
        "transaction_timestamp": datetime(2025, 6, 2, 12),
        "customer_id": "C1",
        "account_id": "A1",
        "merchant_id": "M1",
        "merchant_category": "Groceries",
        "amount": 10.0,
        "currency": "GBP",
        "channel": "Branch",
        "transaction_type": "Purchase",
        "status": "Completed",
        "suspicious_label": 0,
        **dict.fromkeys(RISK_FLAGS, 0),
    } | changes


def make_ledger_line(**changes) -> dict:
    """Build a ledger line that, by default, reconciles with an identical copy."""
    return {
        "source_system": "S",
        "recon_reference": "R1",
        "transaction_id": "T1",
        "account_id": "A1",
        "booking_date": date(2025, 6, 21),
        "amount": 100.0,
        "currency": "GBP",
        "status": "Completed",
    } | changes


def make_feed_line(line_id: int, line: str | None, hour: int = 10) -> dict:
    return {
        "line_id": line_id,
        "received_at": datetime(2025, 7, 1, hour),
        "file_name": "day1.csv",
        "line": line,
    }


def make_feed_df(spark: SparkSession, *line_overrides: dict) -> DataFrame:
    """Build a feed with one valid line per dict. Each dict holds a `line_id` and any `make_payment` overrides."""
    records = [make_payment(**changes) for changes in line_overrides]
    csv_lines = (
        ",".join(str(record[name]).replace(" ", "T") for name in FEED_FIELDS)
        for record in records
    )
    return make_input_df(
        spark,
        "payment_feed",
        [
            make_feed_line(record["line_id"], line)
            for record, line in zip(records, csv_lines)
        ],
    )


def make_arrow_table(name: str, records: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input's schema, filling missing columns with null."""
    columns = (column.split() for column in INPUT_SCHEMAS[name].split(","))
    return pa.Table.from_pylist(
        records,
        pa.schema({column: _ARROW_TYPES[sql_type] for column, sql_type in columns}),
    )


def make_input_df(spark: SparkSession, name: str, records: list[dict]) -> DataFrame:
    return create_small_df(
        spark,
        (row.values() for row in make_arrow_table(name, records).to_pylist()),
        INPUT_SCHEMAS[name],
    )


def make_input_dfs(spark: SparkSession, **records: list[dict]) -> dict[str, DataFrame]:
    """Build a DataFrame for every input table, empty unless records are provided for it."""
    return {
        name: make_input_df(spark, name, records.get(name, []))
        for name in INPUT_SCHEMAS
    }


def write_inputs(
    folder: Path, exclude: tuple[str, ...] = (), **records: list[dict]
) -> str:
    """Write the input tables as Parquet, each empty unless records are provided for it."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS.keys() - exclude:
        pq.write_table(
            make_arrow_table(name, records.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)
