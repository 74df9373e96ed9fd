"""Reconcile the processor file (a) against the ledger file (b) and report the resulting breaks."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from paywarden.functions.exact import (
    to_cents,
    from_cents,
    mean,
    exact_sum,
    exact_sum_or_zero,
)
from paywarden.functions.expressions import (
    concat_matching_labels,
    first_matching_label,
    flag,
    literal,
    contains_text,
    aliased_columns,
    ordinal_position,
    translate,
)
from paywarden.functions.wording import CODE_SEPARATOR, Phrasebook
from paywarden.operators.frames import with_pushdown_barrier, union_all
from paywarden.operators.joins import salted_lookup_joins
from paywarden.operators.lineage import staged
from paywarden.operators.long_lists import concat_slices, list_slices
from paywarden.operators.ordering import (
    SequentialIdGenerator,
    Worklist,
    build_worklists,
)
from paywarden.sources.tables import Tables, require

LEDGER_FILES = ("reconciliation_file_a", "reconciliation_file_b")
LEDGER_SIDES = {"a": "file_a", "b": "file_b"}
SEVERITIES = ("High", "Medium", "Low")

# Maps each audit list column to the source column whose distinct values it collects.
AUDIT_LIST_COLUMNS = {
    "recon_references": "recon_reference",
    "source_systems": "source_system",
}

# Ids with more lines than this (e.g. suspense ids) are skewed, so their lists are built in slices across tasks.
MAX_UNSLICED_LINES = 10_000

# The maximum amount difference that still matches, and the minimum that makes a break high severity.
AMOUNT_TOLERANCE = 0.01
SEVERE_DIFFERENCE_THRESHOLD = 50

# Discrepancy checks for transactions present in both files, in the order their codes are reported.
DISCREPANCY_CONDITIONS = {
    "DUPLICATE_IN_A": "a_record_count > 1",
    "DUPLICATE_IN_B": "b_record_count > 1",
    "AMOUNT_MISMATCH": f"absolute_amount_difference > {AMOUNT_TOLERANCE}",
    "DATE_MISMATCH": "a_booking_date IS DISTINCT FROM b_booking_date",
    "CURRENCY_MISMATCH": "a_currency IS DISTINCT FROM b_currency",
    "ACCOUNT_MISMATCH": "a_account_id IS DISTINCT FROM b_account_id",
    "STATUS_MISMATCH": "a_status IS DISTINCT FROM b_status",
}

# Case owner for each break severity.
BREAK_OWNERS = {
    "High": "Senior Reconciliation Analyst",
    "Medium": "Reconciliation Analyst",
    "Low": "Operations Analyst",
}

# Severity sorts alphabetically here: High, Low, Medium.
BREAK_IDS = SequentialIdGenerator(
    "case_id",
    prefix="REC-CASE-",
    digits=6,
    order=("severity", "absolute_amount_difference DESC", "transaction_id"),
)


def union_ledger_lines(sources: Tables) -> DataFrame:
    """Union the lines of both files (batch or streaming), tagging each with its `file_name`."""
    require(sources, *LEDGER_FILES)
    return union_all(
        sources[table].selectExpr(f"{literal(name)} AS file_name", "*")
        for name, table in zip(LEDGER_SIDES.values(), LEDGER_FILES)
    )


def compute_control_totals(lines_df: DataFrame) -> DataFrame:
    """Return the row count and total amount of each file, including empty files."""
    return union_all(
        lines_df.filter(f"file_name = {literal(name)}").select(
            *aliased_columns(
                file_name=literal(name),
                row_count="count(*)",
                total_amount=exact_sum("amount"),
            )
        )
        for name in LEDGER_SIDES.values()
    )


def roll_up_lines(lines_df: DataFrame) -> DataFrame:
    """Aggregate to one record per file and transaction id, listing all references and source systems for auditing."""
    return _aggregate_with_audit_lists(
        lines_df, ["file_name", "transaction_id"], {"": "true"}
    )


def _aggregate_with_audit_lists(
    lines_df: DataFrame, keys: Sequence[str], prefix_filters: Mapping[str, str]
) -> DataFrame:
    """Run `_aggregate_records` with full audit lists. Lines of non-skewed ids are shuffled once, unaggregated."""
    skewed_ids_df = staged(
        lines_df.groupBy("transaction_id")
        .count()
        .filter(f"count > {MAX_UNSLICED_LINES}")
        .drop("count")
    )
    if skewed_ids_df.isEmpty():
        return _aggregate_records(
            lines_df.repartition("transaction_id"),
            keys,
            prefix_filters,
            _unsliced_list_expr,
        )
    non_skewed_df, skewed_df = (
        salted_lookup_joins(
            lines_df, [(skewed_ids_df, "transaction_id")], how, null_is_key=True
        )
        for how in ("left_anti", "left_semi")
    )
    skewed_records_df = _aggregate_records(
        _with_audit_slices(skewed_df), keys, prefix_filters, _sliced_list_expr
    )
    return _aggregate_records(
        non_skewed_df.repartition("transaction_id"),
        keys,
        prefix_filters,
        _unsliced_list_expr,
    ).unionByName(skewed_records_df)


def _unsliced_list_expr(condition: str, name: str) -> str:
    values = f"collect_set(IF({condition}, {AUDIT_LIST_COLUMNS[name]}, NULL))"
    return f"IF(size({values}) > 0, array_join(sort_array({values}), {literal(CODE_SEPARATOR)}), NULL)"


def _sliced_list_expr(condition: str, name: str) -> str:
    return concat_slices(
        f"{condition} AND audit_list = {literal(name)}", CODE_SEPARATOR
    )


def _with_audit_slices(lines_df: DataFrame) -> DataFrame:
    """Append the slices of each id's `audit_list` as extra rows. A suspense id may have a very large number."""
    stack_args = ", ".join(
        f"{literal(name)}, {column}" for name, column in AUDIT_LIST_COLUMNS.items()
    )
    entries_df = lines_df.selectExpr(
        "file_name", "transaction_id", f"stack(2, {stack_args}) AS (audit_list, entry)"
    )
    return union_all(
        [
            lines_df,
            list_slices(entries_df, entries_df.columns[:-1], "entry", CODE_SEPARATOR),
        ]
    )


def _aggregate_records(
    lines_df: DataFrame,
    keys: Sequence[str],
    prefix_filters: Mapping[str, str],
    list_expr_fn: Callable[[str, str], str] | None,
) -> DataFrame:
    """Aggregate to one row per key. Each prefix in `prefix_filters` gets columns for the lines matching its filter."""
    is_line = "audit_list IS NULL" if list_expr_fn is _sliced_list_expr else "true"
    agg_exprs = {
        f"{prefix}{field}": agg_expr
        for prefix, condition in prefix_filters.items()
        for field, agg_expr in _record_agg_exprs(
            condition, is_line, list_expr_fn
        ).items()
    }
    return lines_df.groupBy(*keys).agg(*aliased_columns(**agg_exprs))


def _record_agg_exprs(
    condition: str, is_line: str, list_expr_fn: Callable[[str, str], str] | None
) -> dict[str, str]:
    """Build the aggregates for one record. Each field takes its first non-null value, ordered by `recon_reference`."""

    def first_non_null(column: str) -> str:
        candidate = f"named_struct('reference', recon_reference, 'value', {column})"
        return f"min(IF({condition} AND {column} IS NOT NULL, {candidate}, NULL)).value"

    return {
        "record_count": f"count_if({condition} AND {is_line})",
        **{
            name: list_expr_fn(condition, name)
            for name in AUDIT_LIST_COLUMNS
            if list_expr_fn
        },
        "account_id": first_non_null("account_id"),
        "booking_date": first_non_null("booking_date"),
        "amount": from_cents(to_cents(first_non_null("amount"))),
        "currency": first_non_null("currency"),
        "status": first_non_null("status"),
    }


def reconcile(
    lines_df: DataFrame, as_of: datetime, audit_trail: bool = False
) -> DataFrame:
    """Return the break type, severity and age of each transaction id in either file. Null ids form one group.

    With `audit_trail`, each side also lists all its references and source systems, without truncation.
    """
    days_since_booking = f"datediff(CAST({literal(as_of)} AS DATE), coalesce(a_booking_date, b_booking_date))"
    age_expr = f"greatest({days_since_booking}, 0) AS case_age_days"
    return classify_discrepancies(pair_sides(lines_df, audit_trail)).selectExpr(
        "*", age_expr
    )


def pair_sides(lines_df: DataFrame, audit_trail: bool = False) -> DataFrame:
    """Pivot both files into a_ and b_ columns per transaction id, using one aggregation instead of a join."""
    keys = ["transaction_id"]
    prefix_filters = {
        f"{side}_": f"file_name = {literal(name)}"
        for side, name in LEDGER_SIDES.items()
    }
    return (
        _aggregate_with_audit_lists(lines_df, keys, prefix_filters)
        if audit_trail
        else _aggregate_records(lines_df, keys, prefix_filters, None)
    )


def classify_discrepancies(paired_df: DataFrame) -> DataFrame:
    """Compare the two sides of each transaction and add its break type, severity and reconciliation status."""
    missing_label = first_matching_label(
        {"MISSING_IN_A": "a_record_count = 0", "MISSING_IN_B": "b_record_count = 0"}
    )
    severity_conditions = {
        "No Break": "is_break = 0",
        "High": f"a_record_count <> 1 OR b_record_count <> 1 OR absolute_amount_difference >= {SEVERE_DIFFERENCE_THRESHOLD}",
        "Medium": f"{DISCREPANCY_CONDITIONS['AMOUNT_MISMATCH']} OR {DISCREPANCY_CONDITIONS['DATE_MISMATCH']}",
    }
    difference = from_cents(f"{to_cents('b_amount')} - {to_cents('a_amount')}")
    compared_df = paired_df.select(
        "*",
        *aliased_columns(
            amount_difference=difference,
            absolute_amount_difference=f"abs({difference})",
        ),
    )
    classified_df = with_pushdown_barrier(
        compared_df,
        "break_type",
        f"coalesce({missing_label}, {concat_matching_labels(DISCREPANCY_CONDITIONS, ' | ', 'MATCHED')})",
    )
    return classified_df.select(
        "*",
        *aliased_columns(
            primary_break_category="substring_index(break_type, ' | ', 1)",
            is_break=flag("break_type <> 'MATCHED'"),
            severity=first_matching_label(severity_conditions, "Low"),
            reconciliation_status="IF(is_break = 1, 'Break', 'Matched')",
        ),
    )


def breaks(results_df: DataFrame) -> DataFrame:
    """Filter to the transactions that failed to reconcile. Use `BREAK_IDS` to assign their ids."""
    return results_df.filter("is_break = 1")


def route_breaks(breaks_df: DataFrame, phrases: Phrasebook) -> DataFrame:
    """Open a case for each break, assigning the owner by severity and the recommended action by category."""
    return breaks_df.select(
        "*",
        *aliased_columns(
            case_status="'Open'",
            case_owner=translate("severity", BREAK_OWNERS),
            recommended_action=phrases.phrase(
                "break", "primary_break_category", default_code="default"
            ),
        ),
    )


def summarize_outcomes(results_df: DataFrame) -> DataFrame:
    """Return the record count, total absolute difference and average age per category, severity and status."""
    return results_df.groupBy(
        "primary_break_category", "severity", "reconciliation_status"
    ).agg(
        *aliased_columns(
            record_count="count(*)",
            total_absolute_amount_difference=exact_sum_or_zero(
                "absolute_amount_difference"
            ),
            average_case_age_days=mean("case_age_days"),
        )
    )


def build_team_worklists(break_cases_df: DataFrame, search_text: str) -> DataFrame:
    """Build the reconciliation team's worklists. A break may appear on more than one."""
    by_difference = ["absolute_amount_difference"]
    by_severity = [f"-({ordinal_position('severity', SEVERITIES)})", *by_difference]
    worklists = (
        Worklist("high_severity", "severity = 'High'", by_difference),
        Worklist(
            "amount_mismatch", "contains(break_type, 'AMOUNT_MISMATCH')", by_difference
        ),
        Worklist(
            "missing",
            "startswith(break_type, 'MISSING')",
            [flag("break_type = 'MISSING_IN_A'")],
        ),
        Worklist(
            "duplicate",
            "contains(break_type, 'DUPLICATE')",
            ["b_record_count", "a_record_count"],
        ),
        Worklist("oldest", "true", ["case_age_days"], limit=25),
        Worklist(
            "search", contains_text(["break_type"], search_text), by_severity, limit=120
        ),
    )
    return build_worklists(break_cases_df, worklists, tie_breaker="transaction_id")
