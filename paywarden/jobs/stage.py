"""Shared run context and execution logic for the eight monitoring stages."""

import logging
from collections import ChainMap
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from paywarden.functions.expressions import literal
from paywarden.functions.wording import Phrasebook
from paywarden.operators.frames import combine_aggregates
from paywarden.session import run_concurrently
from paywarden.sources import names
from paywarden.sources.inputs import InputFolder
from paywarden.sources.tables import Tables
from paywarden.sources.warehouse import MetricExpressions, Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunOptions:
    """Optional settings for a pipeline run.

    Attributes:
        with_feed: Also merge the delivered payment feed during the load, and score the merged transactions.
        converge_pagerank: Iterate PageRank until every score is within 0.1% of its limit. The default stopping
            criterion ends after one iteration on graphs with two million or more vertices.
        buckets: Number of buckets for the loaded transactions and master data that the rules read. The bucketed
            tables are written once per load and can then be joined without a shuffle.
    """

    with_feed: bool = False
    converge_pagerank: bool = False
    buckets: int | None = None


@dataclass(frozen=True)
class Run:
    """Run context: a stage's storage and the as-of time for timestamps and ages. Only the load stage needs `inputs`."""

    warehouse: Warehouse
    as_of: datetime
    phrases: Phrasebook = field(default_factory=Phrasebook)
    inputs: InputFolder | None = None
    options: RunOptions = RunOptions()

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    @property
    def transactions(self) -> str:
        """The name of the transactions table to score: the merged table with `with_feed`, otherwise the loaded one."""
        return (
            names.CURRENT_TRANSACTIONS
            if self.options.with_feed
            else "bank_transactions"
        )

    @property
    def sources(self) -> Tables:
        """The source tables for scoring. With `with_feed`, `bank_transactions` resolves to the merged transactions."""
        return ChainMap(
            {"bank_transactions": self.warehouse[self.transactions]}, self.warehouse
        )

    def stamp(self, df: DataFrame, column: str) -> DataFrame:
        """Add a column containing the run's `as_of` timestamp."""
        return df.selectExpr("*", f"{literal(self.as_of)} AS {column}")

    def side_by_side(self, *steps: Callable[["Run"], object]) -> list:
        """Run independent steps concurrently."""
        return run_concurrently(self.spark, (partial(step, self) for step in steps))


@dataclass(frozen=True)
class StageReports:
    """A stage's extra outputs: single-row summary metrics that cannot be collected on write, and extra CSV exports."""

    figures: Sequence[DataFrame] = ()
    exports: Mapping[str, DataFrame] = field(default_factory=dict)


@dataclass(frozen=True)
class Stage:
    """A job that overwrites a set of tables and then publishes views and reports on them.

    Stages share data only through the warehouse, so each can be run and rerun independently. `figures` defines
    per-table metrics, which are collected while the table is written and included in the JSON run summary.
    """

    name: str
    tables: Sequence[str]
    build: Callable[[Run], object]
    views: Mapping[str, Callable[[Tables], DataFrame]]
    reports: Callable[[Run], StageReports] | None = None
    figures: Mapping[str, MetricExpressions] = field(default_factory=dict)
    exports_tables: bool = True

    def execute(self, run: Run) -> None:
        """Overwrite the stage's tables, register its views and write its reports."""
        logger.info("Stage %s: building %s", self.name, ", ".join(self.tables))
        warehouse = run.warehouse
        warehouse.watch(self.figures)
        self.build(run)
        reports = self.reports(run) if self.reports else StageReports()
        exports = {
            **{name: warehouse[name] for name in self.tables if self.exports_tables},
            **reports.exports,
        }
        table_metrics = (
            warehouse.figures(name, metric_exprs)
            for name, metric_exprs in self.figures.items()
        )
        summary = run.stamp(
            combine_aggregates([*table_metrics, *reports.figures]), "run_timestamp"
        )
        run_concurrently(
            run.spark,
            [
                *(
                    partial(warehouse.export_csv, name, df)
                    for name, df in exports.items()
                ),
                partial(warehouse.export_json, f"{self.name}_run_summary", summary),
                partial(self.register, warehouse),
            ],
        )
        logger.info("Stage %s: reports written under %s", self.name, warehouse.root)

    def register(self, tables: Tables) -> None:
        """Register the stage's tables and views as temporary views for `spark.sql`."""
        for name in self.tables:
            tables[name].createOrReplaceTempView(name)
        for name, build_view in self.views.items():
            build_view(tables).createOrReplaceTempView(name)


def counts(**conditions: str) -> dict[str, str]:
    """Build a `count_if` metric expression for each named SQL condition."""
    return {name: f"count_if({condition})" for name, condition in conditions.items()}
