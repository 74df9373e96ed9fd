"""Ingest the raw payment feed and upsert it into the stored transactions without a full reload."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from paywarden.operators.lineage import checkpointed
from paywarden.plans import feed
from paywarden.plans.flags import derive_flags
from paywarden.session import run_concurrently
from paywarden.sources import names
from paywarden.sources.keyed_table import KeyedTable
from paywarden.sources.versions import format_version_label, parse_version_label
from paywarden.sources.warehouse import Warehouse

ACCEPTED_TABLE = "feed_payments"
QUARANTINE_TABLE = "feed_quarantine"


def ingest(warehouse: Warehouse, raw_feed: DataFrame) -> None:
    """Parse the feed and overwrite the accepted payments and quarantine tables. Reruns are idempotent."""
    parsed = feed.parse_lines(raw_feed)
    run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.replace(ACCEPTED_TABLE, feed.accepted(parsed)),
            lambda: warehouse.replace(
                QUARANTINE_TABLE, feed.get_rejected_lines(parsed)
            ),
        ],
    )


def open_transactions_table(
    warehouse: Warehouse, columns: Iterable[str] = ("*",), reset: bool = False
) -> KeyedTable:
    """Open the keyed transactions table, seeding it if it does not exist or `reset` is true.

    The seed data is the given columns of the loaded transactions. The `merge` column holds the number of the merge
    that wrote each row, or 0 for seeded rows. Merge numbers keep increasing after a reset.
    """
    table = warehouse.keyed_table(names.CURRENT_TRANSACTIONS, "transaction_id")
    if reset or not table.exists():
        table.seed(
            feed.to_amendable_schema(
                warehouse["bank_transactions"].select(*columns)
            ).selectExpr("*", "0 AS merge")
        )
    return table


def upsert_payments(table: KeyedTable, payments: DataFrame) -> None:
    """Atomically upsert new and amended payments, writing only the changed rows."""
    latest = checkpointed(feed.get_latest_per_transaction(payments))
    upserts = checkpointed(feed.build_upserts(latest, table.read(keys=latest)))
    merge_number = get_last_merge_number(table) + 1
    if not upserts.isEmpty():
        table.upsert(
            upserts.selectExpr("* EXCEPT (merge)", f"{merge_number} AS merge"),
            format_version_label({"merge": merge_number}),
        )


def get_last_merge_number(table: KeyedTable) -> int:
    """Return the number of the latest merge that changed the transactions, or 0 if there is none."""
    return parse_version_label(table.last_upsert()).get("merge", 0)


def merge_feed(warehouse: Warehouse, raw_feed: DataFrame) -> KeyedTable:
    """Quarantine invalid lines, derive flags for valid payments from the master data, and upsert them."""
    tasks = [
        lambda: ingest(warehouse, raw_feed),
        lambda: open_transactions_table(warehouse),
    ]
    _, table = run_concurrently(warehouse.spark, tasks)
    upsert_payments(table, derive_flags(warehouse[ACCEPTED_TABLE], warehouse))
    return table
