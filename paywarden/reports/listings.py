"""Filtered, ranked listings of the warehouse tables for front ends and analysts."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from paywarden.functions.exact import mean, exact_sum_or_zero
from paywarden.functions.expressions import (
    LiteralValue,
    literal,
    contains_text,
    aliased_columns,
    is_in,
    ordinal_position,
)
from paywarden.operators.frames import create_small_df, union_all
from paywarden.operators.ordering import SortOrder, rank_rows
from paywarden.plans.anomalies import ANOMALY_SORT_ORDER
from paywarden.plans.cases import CASE_IDS, CASE_METRICS, SLA_HOURS
from paywarden.plans.explanations import EXPLANATION_IDS
from paywarden.plans.network import CENTRAL_ENTITY_IDS
from paywarden.plans.reconciliation import SEVERITIES
from paywarden.plans.rules import CUSTOMER_RISK_SORT_ORDER, RISK_SORT_ORDER
from paywarden.plans.transfers import PATTERN_IDS
from paywarden.sources import names
from paywarden.sources.tables import Tables
from paywarden.sources.warehouse import Warehouse

# Filter choice that matches every row.
ALL = "All"

# Maps each case filter to its fixed choices, or to None to use the column's distinct values.
CASE_FILTERS = {
    "case_priority": tuple(SLA_HOURS),
    "sla_status": ("Within SLA", "At Risk", "Breached", "Closed"),
    "case_source_type": None,
    "case_owner": None,
}


@dataclass(frozen=True)
class Search:
    """Equality filters, inclusive lower bounds and a case-insensitive substring search. None disables a filter."""

    equal: Mapping[str, LiteralValue] = field(default_factory=dict)
    at_least: Mapping[str, float | None] = field(default_factory=dict)
    text: str | None = None


@dataclass(frozen=True)
class Listing:
    """A warehouse table with its sort order, summary metrics, breakdown columns and searchable text columns."""

    table: str
    order: SortOrder
    figures: Mapping[str, str]
    mix_columns: Sequence[str]
    text_columns: Sequence[str]

    def matching(self, tables: Tables, criteria: Search) -> DataFrame:
        """Return the rows that match all criteria, unordered."""
        df = tables[self.table]
        conditions = [
            df[column] == value
            for column, value in criteria.equal.items()
            if value is not None
        ]
        conditions += [
            df[column] >= value
            for column, value in criteria.at_least.items()
            if value is not None
        ]
        conditions += (
            [contains_text(self.text_columns, criteria.text)] if criteria.text else []
        )
        for condition in conditions:
            df = df.filter(condition)
        return df

    def find(
        self, tables: Tables, criteria: Search = Search(), limit: int | None = None
    ) -> DataFrame:
        """Return the matching rows with their rank in `position`, optionally keeping only the top `limit`."""
        return rank_rows(self.matching(tables, criteria), self.order, limit)

    def totals(self, results_df: DataFrame) -> DataFrame:
        """Return a single row of summary metrics, even if `results_df` is empty."""
        return results_df.select(*aliased_columns(row_count="count(*)", **self.figures))

    def mix(self, results_df: DataFrame) -> DataFrame:
        """Return the summary metrics grouped by `mix_columns`, plus a grand total row labelled 'All'."""
        total_df = self.totals(results_df).select(
            *aliased_columns(**dict.fromkeys(self.mix_columns, literal(ALL))), "*"
        )
        return total_df.union(
            results_df.groupBy(*self.mix_columns).agg(
                *aliased_columns(row_count="count(*)", **self.figures)
            )
        )

    def export(self, warehouse: Warehouse, name: str, results_df: DataFrame) -> str:
        """Write the results as CSV and their totals as JSON, and return the CSV directory."""
        warehouse.export_json(f"{name}_totals", self.totals(results_df))
        return warehouse.export_csv(name, results_df)

    def choices(
        self, tables: Tables, filters: Mapping[str, Sequence[str] | None]
    ) -> DataFrame:
        """Return facet counts in a single scan: the `position` and `row_count` of each `choice` per `filter_name`.

        'All' comes first, followed by the filter's fixed choices, including those with no rows. A filter without
        fixed choices lists the distinct non-null values of its column in ascending order.
        """
        df = tables[self.table]
        group_keys = ("filter_name", "choice", "is_all")
        records = [
            (column, choice, index == 0, index)
            for column, fixed_choices in filters.items()
            for index, choice in enumerate((ALL, *(fixed_choices or ())))
        ]
        schema = "filter_name STRING, choice STRING, is_all BOOLEAN, place INT"
        fixed_choices_df = create_small_df(df.sparkSession, records, schema)
        stack_args = ", ".join(
            f"{literal(name)}, STRING({name}), false, {literal(name)}, '{ALL}', true"
            for name in filters
        )
        unpivoted_df = df.selectExpr(
            f"stack({2 * len(filters)}, {stack_args}) AS ({', '.join(group_keys)})"
        )
        is_dynamic_filter = is_in(
            "filter_name",
            [
                None,
                *(
                    column
                    for column, fixed_choices in filters.items()
                    if fixed_choices is None
                ),
            ],
        )
        counts_df = (
            union_all([fixed_choices_df, unpivoted_df.filter("choice IS NOT NULL")])
            .groupBy(*group_keys)
            .agg(
                *aliased_columns(
                    row_count="count_if(place IS NULL)", place="max(place)"
                )
            )
            .filter(f"place IS NOT NULL OR {is_dynamic_filter}")
        )
        ranked_df = rank_rows(counts_df, ("place", "choice"), None, "filter_name")
        return ranked_df.select("filter_name", "position", "choice", "row_count")


_CASE_METRICS = {
    name: CASE_METRICS[name] for name in ("p1_cases", "breached_cases", "total_amount")
}

LISTINGS = {
    "cases": Listing(
        names.CASES,
        order=[CASE_IDS.number],
        figures=_CASE_METRICS,
        mix_columns=("case_priority", "sla_status"),
        text_columns=(
            "customer_id",
            "transaction_id",
            "case_title",
            "case_description",
            "recommended_action",
        ),
    ),
    "queue": Listing(
        names.WORK_QUEUE,
        order=["queue_rank"],
        figures=_CASE_METRICS,
        mix_columns=("case_owner", "sla_status"),
        text_columns=("customer_id", "transaction_id", "case_title"),
    ),
    "transactions": Listing(
        names.RULE_SCORES,
        order=(*RISK_SORT_ORDER, "transaction_id"),
        figures={
            "max_risk_score": "coalesce(max(rule_based_risk_score), 0)",
            "total_amount": exact_sum_or_zero("amount"),
        },
        mix_columns=("risk_band",),
        text_columns=("transaction_id", "customer_id", "reason_codes"),
    ),
    "customers": Listing(
        names.CUSTOMER_SCORES,
        order=CUSTOMER_RISK_SORT_ORDER,
        figures={
            "alerts": "sum(alert_count)",
            "total_amount": exact_sum_or_zero("total_transaction_amount"),
        },
        mix_columns=("customer_risk_band",),
        text_columns=("customer_id", "full_name"),
    ),
    "anomalies": Listing(
        names.MODEL_SCORES,
        order=(
            *ANOMALY_SORT_ORDER,
            "transaction_id",
            "customer_id",
            "merchant_id",
            "ml_reason_codes",
        ),
        figures={
            "max_anomaly_percentile": "max(anomaly_score_percentile)",
            "agreement_count": "count_if(combined_risk_signal = 'Rule and ML')",
        },
        mix_columns=("ml_anomaly_band", "combined_risk_signal"),
        text_columns=("transaction_id", "customer_id", "ml_reason_codes"),
    ),
    "explanations": Listing(
        names.EXPLANATIONS,
        order=[EXPLANATION_IDS.number],
        figures={
            "max_combined_score": "max(combined_explanation_score)",
            "total_amount": exact_sum_or_zero("amount"),
        },
        mix_columns=("explanation_priority", "main_trigger"),
        text_columns=("customer_id", "plain_english_explanation"),
    ),
    "breaks": Listing(
        names.RECONCILIATION_BREAKS,
        order=(
            ordinal_position("severity", SEVERITIES),
            "absolute_amount_difference DESC",
            "transaction_id",
        ),
        figures={
            "high_severity_breaks": "count_if(severity = 'High')",
            "total_absolute_amount_difference": exact_sum_or_zero(
                "absolute_amount_difference"
            ),
        },
        mix_columns=("primary_break_category", "severity"),
        text_columns=("break_type",),
    ),
    "entities": Listing(
        names.CENTRAL_ENTITIES,
        order=[CENTRAL_ENTITY_IDS.number],
        figures={
            "max_graph_priority_score": "max(graph_priority_score)",
            "average_total_degree": mean("total_degree"),
        },
        mix_columns=("node_type", "node_risk_band"),
        text_columns=("node_id", "node_label"),
    ),
    "patterns": Listing(
        names.TRANSFER_PATTERNS,
        order=[PATTERN_IDS.number],
        figures={
            "max_risk_score": "max(pattern_risk_score)",
            "amount_moved": exact_sum_or_zero("total_amount"),
        },
        mix_columns=("pattern_type",),
        text_columns=("source_account_id", "destination_account_id"),
    ),
}
