"""The command line: `python -m paywarden COMMAND --help`."""

import argparse
import logging
from collections import ChainMap
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from paywarden.jobs import case_refresh, feed, monitoring, network_refresh
from paywarden.jobs.history import TransactionHistory
from paywarden.jobs.rescoring import rescore_feed
from paywarden.jobs.stage import Run, RunOptions
from paywarden.operators.frames import create_small_df
from paywarden.plans import investigation
from paywarden.plans.reconciliation import LEDGER_FILES
from paywarden.reports.case_search import find_cases_containing, search_cases
from paywarden.reports.listings import LISTINGS, Search
from paywarden.reports.pack import export_pack, standing_reports
from paywarden.reports.reviews import REVIEWS
from paywarden.session import build_session
from paywarden.sources.inputs import INPUT_FORMATS, InputFolder
from paywarden.sources.warehouse import Warehouse
from paywarden.streaming import lookback, rescoring, scoring, totals
from paywarden.streaming.sinks import StreamSink, await_all

# Stream name: the function that starts it and the inputs that it follows.
STREAMS = {
    "requests": (scoring.start_request_scoring, ["score_requests"]),
    "payments": (scoring.start_payment_scoring, ["payment_feed"]),
    "anomalies": (scoring.start_anomaly_scoring, ["payment_feed"]),
    "daily-summary": (totals.start_daily_summary, ["bank_transactions"]),
    "customer-risk": (totals.start_customer_risk, ["bank_transactions"]),
    "rescoring": (rescoring.start_rescoring, ["payment_feed"]),
    "reconciliation": (totals.start_reconciliation, LEDGER_FILES),
    "watchlist-lookback": (
        lookback.start_watchlist_lookback,
        ["watchlist", "payment_feed"],
    ),
}
STAGES = {stage.name: stage for stage in monitoring.STAGES}

Options = argparse.Namespace


def run(warehouse: Warehouse, options: Options) -> DataFrame:
    """Run all monitoring stages, continuing a stopped run, or only one of them."""
    settings = (
        warehouse.spark,
        options.input,
        options.output,
        options.as_of,
        options.format,
    )
    chosen = RunOptions(options.with_feed, options.converge_pagerank, options.buckets)
    if options.stage:
        STAGES[options.stage].execute(monitoring.open_run(*settings, chosen))
    else:
        monitoring.run_monitoring(
            *settings, resume=not options.from_start, options=chosen
        )
    return monitoring.catalog(warehouse)


def merge_feed(warehouse: Warehouse, options: Options) -> DataFrame:
    """Validate the raw payment feed and merge it into the loaded transactions."""
    lines = InputFolder(warehouse.spark, options.input, options.format)["payment_feed"]
    return feed.merge_feed(warehouse, lines).read().groupBy("change_type").count()


def rescore(warehouse: Warehouse, options: Options) -> DataFrame:
    """Merge the payment feed, bring rule scores, alerts and customer risk up to date, and show whose band moved."""
    opened = _open_run(warehouse, options)
    changes = rescore_feed(opened, opened.inputs["payment_feed"]).filter(
        "band_change <> 'same'"
    )
    return changes.select(
        "customer_id", "band_change", "previous_risk_band", "customer_risk_band"
    )


def refresh_cases(warehouse: Warehouse, options: Options) -> DataFrame:
    """Merge the payment feed, end the cases that it outdates, open new ones and rank the queue again."""
    opened = _open_run(warehouse, options)
    cases = case_refresh.refresh_cases(opened, opened.inputs["payment_feed"])
    return (
        cases.groupBy("case_source_type", "case_status")
        .count()
        .orderBy("case_source_type", "case_status")
    )


def refresh_network(warehouse: Warehouse, options: Options) -> DataFrame:
    """Merge the payment feed, bring the network and its PageRank up to date, and show which entities moved."""
    opened = _open_run(warehouse, options)
    vertices = network_refresh.refresh_network(opened, opened.inputs["payment_feed"])
    return vertices.filter("vertex_change <> 'same'").orderBy(
        vertices["pagerank_score"].desc(), "node_id"
    )


def restate(warehouse: Warehouse, options: Options) -> DataFrame:
    """Merge the payment feed into the history by day, and show the days whose figures changed."""
    lines = InputFolder(warehouse.spark, options.input, options.format)["payment_feed"]
    days = TransactionHistory(warehouse, options.database).restate(lines)
    return days.filter("day_status <> 'unchanged'").orderBy("transaction_date")


def history(warehouse: Warehouse, options: Options) -> DataFrame:
    """Enter the history's tables and views in the catalog and list them, or report on a range of days."""
    stored = TransactionHistory(warehouse, options.database)
    catalog = stored.publish()
    return (
        stored.report(*options.days).orderBy("transaction_date")
        if options.days
        else catalog.entries()
    )


def stream(warehouse: Warehouse, options: Options) -> None:
    """Run a streaming job against the loaded master data, from where it last stopped."""
    start, names = STREAMS[options.name]
    inputs = InputFolder(warehouse.spark, options.input, options.format)
    wording = (
        {"phrases": inputs.phrasebook()} if start is rescoring.start_rescoring else {}
    )
    await_all(
        *start(
            *map(inputs.stream, names),
            StreamSink(warehouse, options.interval),
            **wording
        )
    )


def tables(warehouse: Warehouse, _: Options) -> DataFrame:
    """List the stored tables and their views."""
    return monitoring.catalog(warehouse)


def sql(warehouse: Warehouse, options: Options) -> DataFrame:
    """Query the stored tables and their views."""
    monitoring.register_all(warehouse)
    return warehouse.spark.sql(options.statement)


def report(warehouse: Warehouse, options: Options) -> DataFrame:
    """Show one standing report or, without a name, export all of them as CSV."""
    if options.name is None:
        return export_pack(warehouse)
    monitoring.register_all(warehouse)
    return warehouse.spark.sql(standing_reports()[options.name].sql)


def find(warehouse: Warehouse, options: Options) -> DataFrame:
    """Filter and search one of the ranked lists."""
    listing = LISTINGS[options.listing]
    at_least = {column: float(value) for column, value in options.at_least}
    use_index = options.indexed and options.search and options.listing == "cases"
    source = ChainMap(
        (
            {listing.table: find_cases_containing(warehouse, options.search)}
            if use_index
            else {}
        ),
        warehouse,
    )
    wanted = Search(dict(options.where), at_least, options.search)
    found = listing.find(source, wanted, None if options.all else options.rows)
    if options.export:
        listing.export(warehouse, options.export, found)
    return found


def search(warehouse: Warehouse, options: Options) -> DataFrame:
    """Find every case that mentions any of some texts, or of the lines of a file."""
    texts = create_small_df(warehouse.spark, zip(options.texts), "search_text STRING")
    hits = search_cases(
        warehouse,
        texts.union(warehouse.spark.read.text(options.file)) if options.file else texts,
    )
    shown = hits.selectExpr(
        "search_text",
        "case_id",
        "array_join(matched_fields, ' ') AS matched_fields",
        "case_title",
    )
    if options.export:
        warehouse.export_csv(options.export, shown)
    return shown.orderBy("search_text", "case_id")


def review(warehouse: Warehouse, options: Options) -> DataFrame:
    """Show a ranked list for every choice of a review's filters."""
    chosen = REVIEWS[options.subject]
    return chosen.choosing(options.limit or chosen.limit).lists(warehouse)


def case(warehouse: Warehouse, options: Options) -> DataFrame:
    """Show whole cases by id, and which ids are unknown."""
    return investigation.cases_by_id(warehouse, options.ids)


def investigate(warehouse: Warehouse, options: Options) -> DataFrame:
    """Show everything stored about some transactions and customers."""
    subjects = [("Transaction", each) for each in options.transaction]
    subjects += [("Customer", each) for each in options.customer]
    wanted = create_small_df(
        warehouse.spark, subjects, "subject_type STRING, subject_id STRING"
    )
    return investigation.dossiers(warehouse, wanted).orderBy(
        "subject_id", "source_table", "record_id"
    )


def _open_run(warehouse: Warehouse, options: Options) -> Run:
    return monitoring.open_run(
        warehouse.spark, options.input, options.output, options.as_of, options.format
    )


def build_parser() -> argparse.ArgumentParser:
    """One sub-command per function above."""
    parser = argparse.ArgumentParser(
        prog="paywarden", description="Payment monitoring on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(action: Callable, reads_input: bool = False) -> Callable:
        sub = commands.add_parser(
            action.__name__.replace("_", "-"),
            help=action.__doc__,
            description=action.__doc__,
        )
        sub.set_defaults(action=action)
        sub.add_argument("--output", required=True, help="the warehouse folder")
        sub.add_argument("--rows", type=int, default=100, help="how many rows to show")
        if reads_input:
            sub.add_argument(
                "--input", required=True, help="the folder with the delivered files"
            )
            sub.add_argument("--format", choices=INPUT_FORMATS, default="parquet")
        return sub.add_argument

    option = command(run, reads_input=True)
    option(
        "--as-of",
        required=True,
        type=datetime.fromisoformat,
        help="the clock in UTC, such as 2025-07-01T00:00",
    )
    option("--stage", choices=STAGES, help="run only this stage, on the stored tables")
    option("--from-start", action="store_true", help="do not continue a stopped run")
    option(
        "--with-feed",
        action="store_true",
        help="merge the payment feed after loading and score the result",
    )
    option(
        "--converge-pagerank",
        action="store_true",
        help="iterate PageRank until every score has settled",
    )
    option(
        "--buckets",
        type=int,
        help="keep transactions and master data in this many shared buckets for scoring",
    )

    command(merge_feed, reads_input=True)

    for refresh in (rescore, refresh_cases, refresh_network):
        option = command(refresh, reads_input=True)
        option(
            "--as-of",
            required=True,
            type=datetime.fromisoformat,
            help="the clock in UTC, such as 2025-07-08T00:00",
        )

    option = command(restate, reads_input=True)
    option(
        "--database",
        help="the catalog database; by default its name follows from the warehouse folder",
    )

    option = command(history)
    option(
        "--database",
        help="the catalog database; by default its name follows from the warehouse folder",
    )
    option("--days", nargs=2, type=date.fromisoformat, metavar=("FIRST", "LAST"))

    option = command(stream, reads_input=True)
    option("name", choices=STREAMS)
    option(
        "--interval",
        help="keep running at this interval, such as '1 minute'; by default stop when caught up",
    )

    command(tables)

    option = command(sql)
    option("statement")

    option = command(report)
    option(
        "name",
        nargs="?",
        choices=standing_reports(),
        metavar="NAME",
        help="one of: %(choices)s",
    )

    option = command(find)
    option("listing", choices=LISTINGS)
    option("--where", nargs=2, action="append", default=[], metavar=("COLUMN", "VALUE"))
    option(
        "--at-least", nargs=2, action="append", default=[], metavar=("COLUMN", "NUMBER")
    )
    option("--search", help="plain text, in any letter case")
    option(
        "--indexed",
        action="store_true",
        help="search the cases through their index instead of a scan",
    )
    option(
        "--export",
        metavar="NAME",
        help="also write the rows and their totals as a report",
    )
    option(
        "--all",
        action="store_true",
        help="rank and export every match, not only the rows shown",
    )

    option = command(search)
    option("texts", nargs="*", metavar="TEXT")
    option("--file", help="a file, or a folder of files, with one text per line")
    option("--export", metavar="NAME", help="also write every hit as a report")

    option = command(review)
    option("subject", choices=REVIEWS)
    option(
        "--limit", type=int, help="rows per list, in place of the review's own limit"
    )

    option = command(case)
    option("ids", nargs="+", metavar="ID")

    option = command(investigate)
    option("--transaction", action="append", default=[], metavar="ID")
    option("--customer", action="append", default=[], metavar="ID")
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run the command and print its result."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("paywarden").setLevel(logging.INFO)
    result = options.action(
        Warehouse(spark or build_session(), options.output), options
    )
    if result is not None:
        result.show(options.rows, truncate=False)
