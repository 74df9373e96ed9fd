"""Synthetic rows sampled from a few edge-case values, to cover combinations of nulls, ties, duplicates and shared IDs."""

import random
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from paywarden.sources.schemas import EXTRACTS, INPUT_SCHEMAS
from tests.samples import make_arrow_table, make_feed_line

_SHARED_IDS = ["", "X", "é", "\U0001f600", "￮"]
_ACCOUNTS = [*(f"A{i}" for i in range(25)), *_SHARED_IDS]
_CUSTOMERS = [*(f"C{i}" for i in range(25)), *_SHARED_IDS, "c1", "C1 "]
_MERCHANTS = [*(f"M{i}" for i in range(25)), *_SHARED_IDS]

# Candidate values, keyed by column name suffix.
_VALUES_BY_COLUMN = {
    "transaction_id": [*(f"T{i}" for i in range(60)), "", "t1", "SUSPENSE"],
    "customer_id": _CUSTOMERS,
    "account_id": _ACCOUNTS,
    "merchant_id": _MERCHANTS,
    "entity_id": ["C1", "C2", "M1", "A1", *_SHARED_IDS],
    "recon_reference": ["R1", "R2", "r1", ""],
    "amount": [
        -90_000.0,
        -0.01,
        -0.0,
        0.0,
        0.01,
        0.02,
        0.1 + 0.2,
        7.5,
        50.0,
        1500.0,
        5000.0,
        1e4,
        12_345_678_901.23,
    ],
    "timestamp": [
        datetime(2025, 4, 6, 1, 45),
        datetime(2024, 10, 6, 2, 15),
        datetime(1899, 12, 31, 23, 59, 59, 999),
    ],
    "date": [date(2025, 6, day) for day in (16, 17, 23, 24, 26, 27, 28, 30)]
    + [date(2025, 7, 2), date(1500, 1, 1)],
    "flag": [0, 0, 1, 1, 1, 2, -1],
    "label": [0, 0, 1, 1, 2, -1],
    "country": ["Nigeria", "India", "UK", "turkey"],
    "risk_level": ["High", "Medium", "Low", "HIGH", "Unknown"],
    "merchant_category": ["Gambling", "Luxury Goods", "Fuel", ""],
    "currency": ["GBP", "GBP", "EUR", "gbp", ""],
    "channel": ["ATM", "Branch", "it's {odd}"],
    "kyc_status": ["Verified", "Failed"],
    "status": ["Completed", "Completed", "Failed", "?"],
}
_FREE_TEXT = ["Ann", "ann", "", ' a,"b"\\\n']
_NON_NULLABLE_COLUMNS = {
    ("merchants", "merchant_id"),
    ("accounts", "account_id"),
    *(
        (f"reconciliation_file_{side}", name)
        for side in "ab"
        for name in ("recon_reference", "source_system")
    ),
}
_ROW_COUNTS = {
    "bank_transactions": 120,
    "customers": 30,
    "accounts": 30,
    "merchants": 30,
    "watchlist": 8,
}


def make_edge_case_tables(seed: int) -> dict[str, pa.Table]:
    """Generate edge-case rows for the eight extracts and the payment feed."""
    rng = random.Random(seed)

    def generate_value(table_name: str, column: pa.Field, row_index: int) -> object:
        if column.name in ("transfer_id", "watchlist_id"):
            return f"odd-{row_index}"
        fallback = (
            _FREE_TEXT if column.type == pa.string() else _VALUES_BY_COLUMN["date"]
        )
        choices = next(
            (
                values
                for suffix, values in _VALUES_BY_COLUMN.items()
                if column.name.endswith(suffix)
            ),
            fallback,
        )
        return (
            None
            if rng.random() < 0.1
            and (table_name, column.name) not in _NON_NULLABLE_COLUMNS
            else rng.choice(choices)
        )

    tables = {}
    for name in EXTRACTS:
        schema = make_arrow_table(name, []).schema
        rows = [
            {column.name: generate_value(name, column, i) for column in schema}
            for i in range(_ROW_COUNTS.get(name, 90))
        ]
        tables[name] = make_arrow_table(
            name, rows if name == "watchlist" else rows + rows[:4]
        )

    def generate_payment_line() -> str:
        ids = (
            rng.choice(_VALUES_BY_COLUMN[key])
            for key in ("transaction_id", "customer_id", "account_id", "merchant_id")
        )
        hour = rng.choice("45")
        amount = rng.choice(["1500", "1500.01", "0", "-1"])
        return "{},2025-07-01T0{hour}:00:00,{},{},{},{amount},,ATM,,Failed".format(
            *ids, hour=hour, amount=amount
        )

    lines = [
        make_feed_line(-i, generate_payment_line(), hour=rng.choice([1, 2]))
        for i in range(1, 80)
    ]
    return tables | {"payment_feed": make_arrow_table("payment_feed", lines)}


def copy_with_edge_case_rows(source: str, target: Path) -> str:
    """Copy the input tables from `source` to `target` with edge-case rows appended, and return the target path."""
    edge_case_tables = make_edge_case_tables(seed=1)
    for name in INPUT_SCHEMAS:
        source_table = pq.read_table(f"{source}/{name}.parquet")
        extra_tables = [edge_case_tables[name]] if name in edge_case_tables else []
        pq.write_table(
            pa.concat_tables([source_table, *extra_tables], promote_options="default"),
            target / f"{name}.parquet",
        )
    return str(target)
