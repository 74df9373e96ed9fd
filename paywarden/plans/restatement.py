"""Measure how late-arriving and amended payments restate the daily metrics."""

from pyspark.sql import DataFrame

from paywarden.functions.expressions import first_matching_label, aliased_columns
from paywarden.operators.frames import union_all
from paywarden.plans.enrichment import DAILY_SUMMARY_COLUMNS, summarize_by_day, enrich
from paywarden.sources.tables import Tables


def day_figures(transactions: DataFrame, master_tables: Tables) -> DataFrame:
    """Summarize amendable transactions by day, with counts of originally booked rows and rows added by the feed."""
    origin_counts = aliased_columns(
        booked_rows="count_if(line_id IS NULL)", added_rows="count(line_id)"
    )
    summary_df = summarize_by_day(enrich(transactions, master_tables, details=()))
    return _align_by_day(
        summary_df, transactions.groupBy("transaction_date").agg(*origin_counts)
    )


def compare_days(baseline_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Diff two `day_figures` results by day: `day_status`, removed and added rows, and previous and current metrics."""
    previous_df = baseline_df.select(
        "transaction_date",
        *aliased_columns(
            **{
                f"previous_{name}": name
                for name in ("booked_rows", "transaction_count", "total_amount")
            }
        ),
    )
    status_conditions = {
        "new": "previous_transaction_count IS NULL",
        "gone": "transaction_count IS NULL",
        "restated": "removed_rows + added_rows > 0",
    }
    return (
        _align_by_day(previous_df, current_df)
        .fillna(0, ["previous_booked_rows", "booked_rows", "added_rows"])
        .selectExpr("*", "previous_booked_rows - booked_rows AS removed_rows")
        .selectExpr(
            "transaction_date",
            f"{first_matching_label(status_conditions, 'unchanged')} AS day_status",
            "removed_rows",
            "added_rows",
            "previous_transaction_count",
            "previous_total_amount",
            *DAILY_SUMMARY_COLUMNS[1:],
        )
    )


def _align_by_day(*daily_dfs: DataFrame) -> DataFrame:
    """Combine DataFrames with one row per day, equivalent to a null-safe full outer join on `transaction_date`."""
    unioned_df = union_all(daily_dfs)
    agg_exprs = {
        name: f"max({name})"
        for name in unioned_df.columns
        if name != "transaction_date"
    }
    return unioned_df.groupBy("transaction_date").agg(*aliased_columns(**agg_exprs))
