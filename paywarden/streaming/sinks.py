"""Streaming sinks. Each query checkpoints to the warehouse, so it resumes without losing or duplicating rows."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from paywarden.operators.lineage import checkpointed
from paywarden.operators.tally import AggregateSpec
from paywarden.sources.warehouse import Warehouse

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StreamSink:
    """A warehouse sink that triggers every `interval` (such as '1 minute'), or uses `availableNow` if unset."""

    warehouse: Warehouse
    interval: str | None = None

    def append(
        self,
        name: str,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame], Mapping[str, DataFrame]],
    ) -> StreamingQuery:
        """Append the DataFrames returned by `process_batch` to their tables, in order and exactly once.

        `process_batch` is called for every micro-batch, so it sees the current state of the warehouse.
        """

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            for table_name, output_df in process_batch(batch_df).items():
                self.warehouse.append(table_name, output_df, f"batch{batch_id}")

        return self._writer(name, stream_df).foreachBatch(append_batch).start()

    def upsert(self, name: str, key: str, aggregated_df: DataFrame) -> StreamingQuery:
        """Upsert the changed rows of a streaming aggregation. Replaying a batch is idempotent."""
        table = self.warehouse.keyed_table(name, key)
        writer = self._writer(name, aggregated_df).outputMode("update")
        return writer.foreachBatch(
            lambda changes_df, _: table.upsert(changes_df)
        ).start()

    def accumulate(
        self,
        name: str,
        stream_df: DataFrame,
        agg_spec: AggregateSpec,
        aggregate: Transform,
        finalize: Transform,
    ) -> StreamingQuery:
        """Merge each batch's `aggregate` result with stored aggregates, then `finalize` and upsert the changed keys.

        State is kept in the table itself, because Spark disables AQE for stateful streams and the joins in
        `aggregate` need it to handle skewed keys. The batch id is committed with its changes, so a batch replayed
        after a restart is skipped rather than double-counted.
        """
        table = self.warehouse.keyed_table(name, agg_spec.key)

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            label = f"batch{batch_id}"
            if table.last_upsert() == label:
                return
            agg_df = aggregate(batch_df)
            if table.exists():
                batch_agg_df = checkpointed(agg_df)
                agg_df = agg_spec.merge(
                    batch_agg_df.unionByName(
                        table.read(keys=batch_agg_df).select(*batch_agg_df.columns)
                    )
                )
            table.upsert(finalize(agg_df), label)

        return self._writer(name, stream_df).foreachBatch(merge_batch).start()

    def _writer(self, name: str, stream_df: DataFrame) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_path = f"{self.warehouse.root}/progress/{name}"
        return stream_df.writeStream.trigger(**trigger).option(
            "checkpointLocation", checkpoint_path
        )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
