"""Maintain running aggregates as rows arrive. State never expires, so late data is always included."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from paywarden.plans import enrichment, reconciliation, rules
from paywarden.streaming.sinks import StreamSink

DAILY_SUMMARY = "live_daily_summary"
CUSTOMER_RISK = "live_customer_risk"
RECONCILIATION = "live_reconciliation"


def start_daily_summary(
    transactions: DataFrame, sink: StreamSink
) -> list[StreamingQuery]:
    """Maintain one summary row per transaction date."""

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return enrichment.aggregate_by_day(enrichment.enrich(batch_df, sink.warehouse))

    return [
        sink.accumulate(
            DAILY_SUMMARY,
            transactions,
            enrichment.DAILY_AGG_SPEC,
            aggregate_batch,
            enrichment.with_daily_amounts,
        )
    ]


def start_customer_risk(
    transactions: DataFrame, sink: StreamSink
) -> list[StreamingQuery]:
    """Maintain customer risk profiles, updating only customers with new transactions."""

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return rules.aggregate_by_customer(
            rules.score_transactions(enrichment.enrich(batch_df, sink.warehouse))
        )

    return [
        sink.accumulate(
            CUSTOMER_RISK,
            transactions,
            rules.CUSTOMER_AGG_SPEC,
            aggregate_batch,
            rules.with_customer_scores,
        )
    ]


def start_reconciliation(
    file_a: DataFrame, file_b: DataFrame, sink: StreamSink
) -> list[StreamingQuery]:
    """Maintain each transaction's reconciliation status. A late match clears a break and a duplicate reopens it.

    The state size per transaction id is constant, regardless of how many lines share the id.
    """
    ledger_df = reconciliation.union_ledger_lines(
        dict(zip(reconciliation.LEDGER_FILES, (file_a, file_b)))
    )
    paired_df = reconciliation.pair_sides(ledger_df)
    return [
        sink.upsert(
            RECONCILIATION,
            "transaction_id",
            reconciliation.classify_discrepancies(paired_df),
        )
    ]
