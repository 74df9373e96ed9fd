"""Tests that streaming output matches batch output regardless of micro-batch boundaries, ordering and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from paywarden.plans.anomalies import AnomalyModel
from paywarden.plans.features import FEATURES, materialize_features
from paywarden.plans.reconciliation import LEDGER_FILES
from paywarden.queries.statements import statement
from paywarden.queries.streams import stream_anomaly_scoring
from paywarden.sources.inputs import InputFolder
from paywarden.sources.keyed_table import KeyedTable
from paywarden.sources.warehouse import Warehouse
from paywarden.streaming import lookback, scoring, totals
from paywarden.streaming.sinks import StreamSink, await_all
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
)
from tests.samples import (
    make_arrow_table,
    make_feed_line,
    make_input_df,
    make_ledger_line,
)


class MicroBatchSource:
    """File stream source that serves rows from the test tables in randomly ordered micro-batches."""

    def __init__(self, spark, data_folder: str, folder: Path):
        self.inputs = InputFolder(spark, str(folder))
        self._data_folder = data_folder
        self._folder = folder

    def add(self, name: str, table) -> None:
        target_dir = self._folder / f"{name}.parquet"
        target_dir.mkdir(parents=True, exist_ok=True)
        # Write to a staging path, then rename, so a running stream never sees a partial file.
        pq.write_table(table, self._folder / "landing")
        (self._folder / "landing").rename(
            target_dir / f"part-{len(list(target_dir.iterdir()))}.parquet"
        )

    def add_third(self, name: str, batch_index: int) -> None:
        table = pq.read_table(f"{self._data_folder}/{name}.parquet")
        self.add(
            name,
            table.take(
                random.Random(9).sample(range(len(table)), len(table))[batch_index::3]
            ),
        )

    def stream(self, name: str):
        return self.inputs.stream(name, files_per_batch=1)


@pytest.fixture
def arrivals(spark, data_folder, tmp_path):
    return MicroBatchSource(spark, data_folder, tmp_path / "arrivals")


@pytest.fixture
def sink(spark, data_folder, tmp_path):
    return StreamSink(
        Warehouse(spark, str(tmp_path / "warehouse"), InputFolder(spark, data_folder))
    )


def assert_matches_reference_query(df, data_folder, query_name):
    connection = connect_duckdb(data_folder)
    assert_matches_sql(
        df.select(*connection.sql(statement(query_name)).columns),
        connection,
        statement(query_name),
    )


def fail_before_checkpoint_commit(
    monkeypatch, start_queries, patch_target=(KeyedTable, "upsert")
):
    """Fail the stream after a batch is written to the table but before Spark commits it to the checkpoint."""
    original_write = getattr(*patch_target)

    def write_then_fail(*args):
        original_write(*args)
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(*patch_target, write_then_fail)
        await_all(*start_queries())


@pytest.mark.parametrize(
    ("start_job", "table", "stated_as"),
    [
        (totals.start_daily_summary, totals.DAILY_SUMMARY, "stream_daily_summary"),
        (totals.start_customer_risk, totals.CUSTOMER_RISK, "stream_customer_risk"),
    ],
)
def test_totals_count_a_replayed_batch_once(
    arrivals, sink, data_folder, monkeypatch, start_job, table, stated_as
):
    def start_queries():
        return start_job(arrivals.stream("bank_transactions"), sink)

    arrivals.add_third("bank_transactions", 0)
    await_all(*start_queries())
    arrivals.add_third("bank_transactions", 1)
    fail_before_checkpoint_commit(monkeypatch, start_queries)
    arrivals.add_third("bank_transactions", 2)
    await_all(*start_queries())
    assert_matches_reference_query(sink.warehouse[table], data_folder, stated_as)


def test_reconciliation_break_clears_and_reopens_across_restarts(
    arrivals, sink, monkeypatch
):
    file_a, file_b = LEDGER_FILES

    def start_queries():
        return totals.start_reconciliation(
            arrivals.stream(file_a), arrivals.stream(file_b), sink
        )

    def run_and_collect():
        await_all(*start_queries())
        reconciliation_df = sink.warehouse[totals.RECONCILIATION]
        return set(
            reconciliation_df.select(
                "transaction_id", "b_record_count", "break_type"
            ).collect()
        )

    ledger_lines = make_arrow_table(
        file_a, [make_ledger_line(), make_ledger_line(transaction_id=None)]
    )
    arrivals.add(file_a, ledger_lines)
    arrivals.add(file_b, ledger_lines.slice(1))
    assert run_and_collect() == {("T1", 0, "MISSING_IN_B"), (None, 1, "MATCHED")}
    arrivals.add(file_b, ledger_lines.slice(0, 1))
    fail_before_checkpoint_commit(monkeypatch, start_queries)
    assert run_and_collect() == {("T1", 1, "MATCHED"), (None, 1, "MATCHED")}
    arrivals.add(
        file_b,
        make_arrow_table(file_b, [make_ledger_line(recon_reference="R0", amount=5.0)]),
    )
    assert run_and_collect() == {
        ("T1", 2, "DUPLICATE_IN_B | AMOUNT_MISMATCH"),
        (None, 1, "MATCHED"),
    }


def test_every_line_is_scored_or_quarantined_exactly_once(
    arrivals, sink, data_folder, monkeypatch
):
    def start_queries():
        return scoring.start_payment_scoring(arrivals.stream("payment_feed"), sink)

    arrivals.add_third("payment_feed", 0)
    fail_before_checkpoint_commit(monkeypatch, start_queries, (Warehouse, "append"))
    for batch_indices in ([], [1, 2], []):
        for batch_index in batch_indices:
            arrivals.add_third("payment_feed", batch_index)
        await_all(*start_queries())
    assert_matches_reference_query(
        sink.warehouse[scoring.SCORED_PAYMENTS], data_folder, "stream_payment_scoring"
    )
    ingest_sql = statement("payment_feed_ingest")
    rejected_sql = f"SELECT line_id, reject_reason FROM ({ingest_sql}) WHERE reject_reason IS NOT NULL"
    quarantine_df = sink.warehouse[scoring.REJECTED_LINES].select(
        "line_id", "reject_reason"
    )
    assert_matches_sql(quarantine_df, connect_duckdb(data_folder), rejected_sql)


def test_restarted_stream_scores_with_same_model_as_batch_job(arrivals, sink):
    for batch_index in (0, 1):
        arrivals.add_third("payment_feed", batch_index)
        await_all(*scoring.start_anomaly_scoring(arrivals.stream("payment_feed"), sink))
    assert len(list(Path(sink.warehouse.root, "tables", scoring.MODEL).iterdir())) == 1

    streamed_df = sink.warehouse[scoring.ANOMALY_SCORES]
    expected_df = AnomalyModel.fit(materialize_features(sink.warehouse)).score(
        streamed_df.select("line_id", *FEATURES).distinct()
    )
    columns = (
        "line_id",
        "ml_anomaly_score",
        "ml_anomaly_flag",
        "anomaly_score_percentile",
    )
    assert streamed_df.filter("ml_anomaly_score IS NOT NULL").count() > 150
    assert_same_rows(
        collect_rows(streamed_df.select(*columns)),
        collect_rows(expected_df.select(*columns)),
    )


def test_anomaly_stream_scores_every_accepted_line(spark, data_folder):
    scores_df = stream_anomaly_scoring(spark, data_folder)
    expected_sql = f"SELECT {', '.join(scores_df.columns[:4])} FROM ({statement('stream_payment_scoring')})"
    assert_matches_sql(
        scores_df.select(*scores_df.columns[:4]),
        connect_duckdb(data_folder),
        expected_sql,
    )
    flags_df = scores_df.selectExpr(
        "ml_anomaly_flag", "ml_anomaly_score > 0"
    ).distinct()
    assert set(flags_df.collect()) == {(0, False), (1, True)}


def test_running_stream_picks_up_master_data_updates(spark, arrivals, sink):
    warehouse = sink.warehouse

    def add_payment(line_id: int) -> None:
        line = (
            f"T{line_id},2025-07-01T09:30:00,C1,A1,M1,12.50,GBP,ATM,Purchase,Completed"
        )
        arrivals.add(
            "payment_feed",
            make_arrow_table("payment_feed", [make_feed_line(line_id, line)]),
        )

    changes = {
        "watchlist": {"entity_id": "C1"},
        "customers": {"customer_id": "C1", "pep_flag": 1},
    }
    add_payment(0)
    (query,) = scoring.start_payment_scoring(
        arrivals.stream("payment_feed"), StreamSink(warehouse, "0.2 seconds")
    )
    try:
        query.processAllAvailable()
        for line_id, (name, record) in enumerate(changes.items(), 1):
            warehouse.replace(name, make_input_df(spark, name, [record]))
            add_payment(line_id)
            query.processAllAvailable()
    finally:
        query.stop()
    flags_df = (
        warehouse[scoring.SCORED_PAYMENTS]
        .orderBy("line_id")
        .select("watchlist_match_flag", "pep_flag")
    )
    assert flags_df.collect() == [(0, 0), (1, 0), (1, 1)]
    write_counts = {
        path.name: len(list(path.iterdir()))
        for path in Path(warehouse.root, "derived").iterdir()
    }
    assert write_counts == {"customer_traits": 2, "merchant_traits": 1}


def test_watchlist_hit_is_counted_once_regardless_of_arrival_order(
    arrivals, sink, data_folder, monkeypatch
):
    def start_queries():
        return lookback.start_watchlist_lookback(
            arrivals.stream("watchlist"), arrivals.stream("payment_feed"), sink
        )

    for name in ("watchlist", "payment_feed"):
        arrivals.add_third(name, 0)
    fail_before_checkpoint_commit(monkeypatch, start_queries, (Warehouse, "append"))
    for name in ("payment_feed", "watchlist"):
        arrivals.add_third(name, 1)
        await_all(*start_queries())
    for name in ("watchlist", "payment_feed"):
        arrivals.add_third(name, 2)
    await_all(*start_queries())
    assert_matches_reference_query(
        sink.warehouse[lookback.HITS], data_folder, "stream_watchlist_lookback"
    )
