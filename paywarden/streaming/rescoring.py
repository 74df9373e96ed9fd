"""Incrementally update scores, alerts and customer risk as new and amended payments arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from paywarden.functions.wording import Phrasebook
from paywarden.jobs import feed
from paywarden.jobs.rescoring import rescore_feed
from paywarden.jobs.stage import Run
from paywarden.operators.frames import bind_to_session
from paywarden.operators.lineage import staged
from paywarden.streaming.sinks import StreamSink

QUARANTINE = "rescoring_quarantine"


def start_rescoring(
    lines: DataFrame, sink: StreamSink, phrases: Phrasebook | None = None
) -> list[StreamingQuery]:
    """Merge each batch of raw lines, retract superseded scores, and quarantine rejected lines.

    Unlike running totals, which only grow, this lets an amendment lower a customer's risk or withdraw an alert.
    State is kept in the stored tables. Merging is idempotent and each batch is timestamped with its latest
    `received_at`, so a batch replayed after a restart only completes its unfinished work.
    """
    warehouse = sink.warehouse

    def rescore_batch(batch_df: DataFrame) -> dict[str, DataFrame]:
        staged_df = bind_to_session(warehouse.spark, staged(batch_df))
        (batch_timestamp,) = staged_df.selectExpr(
            "coalesce(max(received_at), localtimestamp())"
        ).first()
        rescore_feed(
            Run(warehouse, batch_timestamp, phrases or Phrasebook()), staged_df
        )
        return {QUARANTINE: warehouse[feed.QUARANTINE_TABLE]}

    return [sink.append(QUARANTINE, lines, rescore_batch)]
