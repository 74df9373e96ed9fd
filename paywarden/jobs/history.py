"""Date-partitioned transaction history, exposed as catalog tables and views and restated per partition."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from paywarden.functions.expressions import aliased_columns
from paywarden.jobs import feed as feed_job
from paywarden.operators.joins import salted_lookup_joins
from paywarden.operators.key_sets import KeySet
from paywarden.operators.lineage import staged
from paywarden.plans import enrichment, feed, restatement
from paywarden.plans.flags import derive_flags
from paywarden.session import run_concurrently
from paywarden.sources.catalog import Catalog
from paywarden.sources.daily_table import DatePartitionedTable
from paywarden.sources.layouts import TableLayout
from paywarden.sources.warehouse import Warehouse

TRANSACTIONS = "bank_transactions"
ENRICHED_VIEW = "vw_transaction_enriched"
DAILY_VIEW = "vw_daily_transaction_summary"
DAILY_FIGURES = "restated_daily_figures"

_DATE_COLUMN = "transaction_date"


class TransactionHistory:
    """Manages the transactions (with feed updates applied), master tables, and enriched and daily summary views."""

    def __init__(self, warehouse: Warehouse, database: str | None = None):
        self._warehouse = warehouse
        self._table = DatePartitionedTable(
            warehouse.folder("daily", TRANSACTIONS),
            _DATE_COLUMN,
            TableLayout(looked_up_by=["transaction_id"]),
        )
        self.catalog = Catalog(warehouse.spark, warehouse.root, database)

    def publish(self) -> Catalog:
        """Register the tables and views in the catalog. Only a new load writes data, and it resets the history."""
        warehouse, catalog = self._warehouse, self.catalog

        def register_table(name: str) -> None:
            catalog.enter_table(name, warehouse.location(name))

        master_table_tasks = (
            partial(register_table, name)
            for name in enrichment.SOURCE_TABLES
            if name != TRANSACTIONS
        )
        run_concurrently(warehouse.spark, [self._follow_load, *master_table_tasks])
        catalog.enter_view(
            ENRICHED_VIEW,
            enrichment.build_enrichment_sql(catalog.qualified, _DATE_COLUMN),
        )
        catalog.enter_view(
            DAILY_VIEW,
            enrichment.build_daily_summary_sql(catalog.qualified(ENRICHED_VIEW)),
        )
        return catalog

    def report(self, start_date: date, end_date: date) -> DataFrame:
        """Return daily metrics for an inclusive date range, reading only the matching partitions."""
        daily_summary = self.catalog[DAILY_VIEW]
        return daily_summary.filter(
            daily_summary[_DATE_COLUMN].between(start_date, end_date)
        )

    def restate(self, raw_feed: DataFrame) -> DataFrame:
        """Merge the raw feed, rewriting only affected partitions, and return original and current daily metrics.

        A payment whose date changes affects both its old and new partition. All partitions are committed atomically
        and the merge is idempotent, so an interrupted run can be safely retried.
        """
        warehouse = self._warehouse
        baseline_metrics, *_ = run_concurrently(
            warehouse.spark,
            [
                self._loaded_figures,
                self.publish,
                lambda: feed_job.ingest(warehouse, raw_feed),
            ],
        )
        self._merge(derive_flags(warehouse[feed_job.ACCEPTED_TABLE], warehouse))
        return restatement.compare_days(
            baseline_metrics, self._current_figures(baseline_metrics)
        )

    def _follow_load(self) -> None:
        metadata = {"load": self._warehouse.state_of([TRANSACTIONS])}
        latest_load = self._table.latest_load()
        if latest_load is None or latest_load.marks != metadata:
            self._table.load(self._as_loaded(), metadata)
        self._enter_days()

    def _enter_days(self) -> None:
        root = f"{self._warehouse.root}/catalog/{TRANSACTIONS}"
        self.catalog.enter_partitions(
            TRANSACTIONS,
            self._as_loaded().schema,
            _DATE_COLUMN,
            root,
            self._table.days(),
        )

    def _as_loaded(self) -> DataFrame:
        return _with_transaction_date(
            feed.to_amendable_schema(self._warehouse[TRANSACTIONS])
        )

    def _merge(self, payments: DataFrame) -> None:
        target = self.catalog[TRANSACTIONS]
        key = "transaction_id"
        latest = staged(
            _with_transaction_date(feed.get_latest_per_transaction(payments))
        )
        existing = staged(KeySet.of(latest, key).among(target, key))
        upserts = staged(feed.build_upserts(latest, existing))
        changed_id_lookups = [(upserts.select(key), key)]
        if affected_dates := self._table.days_of(
            upserts.unionByName(
                salted_lookup_joins(existing, changed_id_lookups, "left_semi")
            )
        ):
            unchanged = salted_lookup_joins(
                target.filter(self._table.on(affected_dates)),
                changed_id_lookups,
                "left_anti",
            )
            self._table.restate(unchanged.unionByName(upserts), affected_dates)
            self._enter_days()

    def _loaded_figures(self) -> DataFrame:
        compute_metrics = partial(restatement.day_figures, self._as_loaded())
        return self._warehouse.derived(
            "loaded_daily_figures", enrichment.SOURCE_TABLES, compute_metrics
        )

    def _current_figures(self, baseline_metrics: DataFrame) -> DataFrame:
        """Recompute metrics for partitions newer than the stored metrics, and reuse the rest."""
        warehouse = self._warehouse
        partitions = self._table.days()
        source_state = warehouse.state_of(enrichment.SOURCE_TABLES)
        metadata = warehouse.marks(DAILY_FIGURES)
        if metadata.get("load") == source_state:
            metrics, last_processed_version = warehouse[DAILY_FIGURES], metadata["days"]
        else:
            metrics, last_processed_version = (
                baseline_metrics,
                self._table.latest_load().number,
            )
        if not (
            stale_dates := {
                day: version.number
                for day, version in partitions.items()
                if version.number > last_processed_version
            }
        ):
            return metrics
        recomputed = restatement.day_figures(
            self.catalog[TRANSACTIONS].filter(self._table.on(stale_dates)), warehouse
        )
        metrics = metrics.filter(
            f"({self._table.on(stale_dates)}) IS NOT TRUE"
        ).unionByName(recomputed)
        return warehouse.replace(
            DAILY_FIGURES,
            metrics,
            {"load": source_state, "days": max(stale_dates.values())},
        )


def _with_transaction_date(transactions: DataFrame) -> DataFrame:
    return transactions.select(
        "*", *aliased_columns(**{_DATE_COLUMN: enrichment.TRANSACTION_DATE})
    )
