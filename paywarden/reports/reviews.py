"""Review lists: a ranked list for each combination of filter choices, all based on the same sort order."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from paywarden.functions.expressions import literal, aliased_columns, is_in
from paywarden.operators.joins import lookup_join
from paywarden.operators.lineage import staged
from paywarden.operators.ordering import MAX_PUSHDOWN_LIMIT, rank_rows
from paywarden.reports.listings import ALL, LISTINGS, Listing
from paywarden.sources.tables import Tables


@dataclass(frozen=True)
class CategoryFilter:
    """An equality filter on a column, with an 'All' choice. If `choices` is None, every non-null value is a choice."""

    name: str
    column: str
    choices: Sequence[str] | None = None

    def passed(self) -> str:
        """Return a SQL expression for the array of choices that a row matches."""
        predicate = (
            "choice IS NOT NULL"
            if self.choices is None
            else is_in("choice", self.choices)
        )
        return f"filter(array_distinct(array({literal(ALL)}, {self.column})), choice -> {predicate})"

    def cell(self) -> str:
        """Return a SQL grouping key that is equal only for rows that match the same choices."""
        return f"{self.column} AS {self.name}"


@dataclass(frozen=True)
class MinimumFilter:
    """A threshold filter that matches rows where the column is greater than or equal to the choice."""

    name: str
    column: str
    choices: Sequence[float]

    def passed(self) -> str:
        """Return a SQL expression for the array of choices that a row matches."""
        return f"filter(array({', '.join(map(literal, self.choices))}), choice -> {self.column} >= choice)"

    def cell(self) -> str:
        """Return a SQL grouping key that is equal only for rows that match the same choices."""
        return f"size({self.passed()}) AS {self.name}"


@dataclass(frozen=True)
class Review:
    """The `shown` columns of a listing, split into lists by `filters`. A `limit` of None disables truncation."""

    listing: Listing
    filters: Sequence[CategoryFilter | MinimumFilter]
    limit: int | None
    shown: str

    def choosing(self, limit: int | None, **choices: Sequence[str | float]) -> "Review":
        """Return a copy with the given row limit, overriding the choices of the named filters."""
        if unknown_filters := choices.keys() - {
            review_filter.name for review_filter in self.filters
        }:
            raise ValueError(f"No such filter: {', '.join(sorted(unknown_filters))}")
        filters = [
            replace(
                review_filter,
                choices=choices.get(review_filter.name, review_filter.choices),
            )
            for review_filter in self.filters
        ]
        return replace(self, filters=filters, limit=limit)

    def lists(self, tables: Tables) -> DataFrame:
        """Return one row per list entry, sorted, with its `position` and the totals of its list.

        `match_count` counts all rows that match the list's filters. `rows_shown` and the listing's metrics cover
        only the rows within the limit. Empty lists produce no rows.
        """
        filter_names = [review_filter.name for review_filter in self.filters]
        df = tables[self.listing.table].select(*self.shown.split())
        ranked_df = staged(
            rank_rows(
                self._members(self._contenders(df)),
                self.listing.order,
                self.limit,
                "_list",
            )
        )
        match_counts_df = (
            self._members(df)
            .groupBy("_list")
            .agg(*aliased_columns(match_count="count(*)"))
        )
        metrics_df = ranked_df.groupBy("_list").agg(
            *aliased_columns(rows_shown="count(*)", **self.listing.figures)
        )
        totals_df = match_counts_df.join(metrics_df, "_list")
        columns = (
            *filter_names,
            "position",
            *self.shown.split(),
            *totals_df.columns[1:],
        )
        return (
            lookup_join(ranked_df, staged(totals_df), "_list")
            .select(*columns)
            .orderBy(*filter_names, "position")
        )

    def _members(self, rows: DataFrame) -> DataFrame:
        """Explode each row into one row per matching combination of filter choices, keyed by `_list`."""
        for review_filter in self.filters:
            rows = rows.selectExpr(
                "*", f"explode({review_filter.passed()}) AS {review_filter.name}"
            )
        return rows.selectExpr(
            "*",
            f"concat_ws(char(0), {', '.join(review_filter.name for review_filter in self.filters)}) AS _list",
        )

    def _contenders(self, rows: DataFrame) -> DataFrame:
        """Keep the top `limit` rows per set of matching choices. No others can appear in a list or need exploding."""
        if self.limit is None or self.limit > MAX_PUSHDOWN_LIMIT:
            return rows
        keyed_df = rows.selectExpr(
            "*",
            f"struct({', '.join(review_filter.cell() for review_filter in self.filters)}) AS _cell",
        )
        return rank_rows(keyed_df, self.listing.order, self.limit, "_cell").select(
            *rows.columns
        )


REVIEWS = {
    "anomalies": Review(
        LISTINGS["anomalies"],
        (
            CategoryFilter("signal_filter", "combined_risk_signal"),
            CategoryFilter("band_filter", "ml_anomaly_band"),
        ),
        limit=150,
        shown="""transaction_id customer_id merchant_id amount rule_based_risk_score anomaly_score_percentile
            ml_anomaly_band combined_risk_signal ml_reason_codes""",
    ),
    "explanations": Review(
        LISTINGS["explanations"],
        (CategoryFilter("priority_filter", "explanation_priority"),),
        limit=25,
        shown="""explanation_id explanation_priority review_queue main_trigger combined_explanation_score
            transaction_id customer_id amount rule_based_risk_score anomaly_score_percentile reason_codes
            ml_reason_codes plain_english_explanation recommended_investigation_action""",
    ),
    "entities": Review(
        LISTINGS["entities"],
        (
            CategoryFilter("type_filter", "node_type"),
            MinimumFilter("minimum_score", "graph_priority_score", (0, 35)),
        ),
        limit=None,
        shown="""centrality_case_id node_id node_type node_label node_risk_band node_risk_score total_degree
            graph_priority_score""",
    ),
    "patterns": Review(
        LISTINGS["patterns"],
        (CategoryFilter("type_filter", "pattern_type"),),
        limit=25,
        shown="""pattern_id pattern_type source_account_id destination_account_id source_customer_id
            destination_customer_id transfer_count total_amount max_amount pattern_risk_score pattern_explanation
            recommended_action""",
    ),
}
