"""A unified case table for all alert sources: ids, owners, SLA deadlines, the work queue and management metrics."""

from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from paywarden.functions.exact import mean, exact_sum_or_zero
from paywarden.functions.expressions import (
    concat_matching_labels,
    first_matching_label,
    flag,
    literal,
    aliased_columns,
    is_in,
    ordinal_position,
    translate,
)
from paywarden.functions.wording import CODE_SEPARATOR
from paywarden.operators.frames import union_all
from paywarden.operators.joins import salted_lookup_joins
from paywarden.operators.lineage import staged
from paywarden.operators.ordering import (
    SequentialIdGenerator,
    Worklist,
    top_n,
    with_position,
    build_worklists,
)
from paywarden.plans.case_sources import (
    CASE_SOURCES,
    FACT_DEFAULTS,
    NARRATIVE_DEFAULTS,
    PAYMENT_SOURCES,
)
from paywarden.sources.tables import Tables

# Hours from case creation to the SLA deadline, by priority.
SLA_HOURS = {"P1": 4, "P2": 24, "P3": 72, "P4": 120}
AT_RISK_HOURS = 8
CLOSED_STATUSES = ("Closed", "Resolved")

# Maps each age bucket to its inclusive upper bound in days.
AGE_BUCKETS = {"Today": 0, "1-3 days": 3, "4-7 days": 7, "8-14 days": 14}
OLDEST_BUCKET = "15+ days"

CASE_IDS = SequentialIdGenerator(
    "case_id",
    prefix="CASE-",
    digits=7,
    order=(
        "case_priority",
        "risk_score DESC",
        "amount DESC",
        "case_source_type",
        "source_record_id",
    ),
)

# Cases opened by an incremental refresh break ties on transaction id, since alert ids depend on earlier refreshes.
_INCREMENTAL_CASE_IDS = replace(
    CASE_IDS, order=(*CASE_IDS.order[:-1], "transaction_id", "source_record_id")
)

# sla_status sorts alphabetically, which puts at-risk cases that can still meet their SLA before breached ones.
QUEUE_ORDER = (
    "case_priority",
    "sla_status",
    "risk_score DESC",
    "case_age_days DESC",
    CASE_IDS.number,
)

# Aggregate expressions shared by the case reports.
CASE_METRICS = {
    "customer_name": "min(nullif(customer_name, ''))",
    "case_count": "count(*)",
    "open_cases": "count_if(case_status = 'Open')",
    **{
        f"{priority.lower()}_cases": f"count_if(case_priority = '{priority}')"
        for priority in SLA_HOURS
    },
    "breached_cases": "count_if(sla_status = 'Breached')",
    "at_risk_cases": "count_if(sla_status = 'At Risk')",
    "within_sla_cases": "count_if(sla_status = 'Within SLA')",
    "average_risk_score": mean("risk_score"),
    "max_risk_score": "max(risk_score)",
    "total_amount": exact_sum_or_zero("amount"),
    "oldest_case_age_days": "max(case_age_days)",
}


class NoCasesError(RuntimeError):
    """Raised when no source produces a case, which most likely means that the upstream jobs have not run."""


def collect_candidates(
    tables: Tables,
    as_of: datetime,
    columns: Collection[str] = (*FACT_DEFAULTS, *NARRATIVE_DEFAULTS),
) -> DataFrame:
    """Union the alerts from all available source tables into one schema, reading only what `columns` requires."""
    available_sources = [source for source in CASE_SOURCES if source.table in tables]
    if not available_sources:
        raise NoCasesError(
            f"None of the alert tables is stored: {', '.join(source.table for source in CASE_SOURCES)}"
        )
    return union_all(
        source.candidates(tables[source.table], as_of, columns)
        for source in available_sources
    )


def assign_case_ids(candidates: DataFrame) -> DataFrame:
    """Assign sequential case ids, most urgent first."""
    with_ids = CASE_IDS.assign(candidates)
    if with_ids.isEmpty():
        raise NoCasesError("The alert tables hold nothing that calls for a case")
    return with_ids


def open_cases(candidates: DataFrame, as_of: datetime) -> DataFrame:
    """Open a case for each candidate, with its owner, SLA deadline, age and SLA status."""
    owner_clauses = " ".join(
        f"WHEN {literal(source.source_type)} THEN elt(least(priority_rank, 3), {', '.join(map(literal, source.team))})"
        for source in CASE_SOURCES
    )
    new_cases = candidates.select(
        "*",
        *aliased_columns(
            priority_rank=ordinal_position("case_priority", list(SLA_HOURS)),
            case_status="'Open'",
            case_owner=f"CASE case_source_type {owner_clauses} END",
            sla_due_at=f"created_at + make_dt_interval(0, {translate('case_priority', SLA_HOURS, 'NULL')})",
        ),
    )
    return with_age_and_sla_status(new_cases, as_of)


def with_age_and_sla_status(cases: DataFrame, as_of: datetime) -> DataFrame:
    """Add or recompute each case's age and SLA status at `as_of`."""
    now = literal(as_of)
    sla_conditions = {
        "Closed": is_in("case_status", CLOSED_STATUSES),
        "Breached": f"sla_due_at <= {now}",
        "At Risk": f"sla_due_at <= {now} + INTERVAL {AT_RISK_HOURS} HOURS",
    }
    bucket_conditions = {
        bucket: f"case_age_days <= {days}" for bucket, days in AGE_BUCKETS.items()
    }
    derived_columns = {
        "sla_status": first_matching_label(sla_conditions, "Within SLA"),
        "case_age_days": f"greatest(extract(DAY FROM {now} - created_at), 0)",
        "case_age_bucket": first_matching_label(bucket_conditions, OLDEST_BUCKET),
        "last_updated_at": now,
    }
    return cases.drop(*derived_columns).select("*", *aliased_columns(**derived_columns))


def carry_forward(
    cases: DataFrame,
    changed_transactions: DataFrame,
    candidates: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Incrementally update the cases to `as_of`, given the `changed_transactions` and the `candidates` they produced.

    Each candidate opens a case whose id follows the existing ones. An open rule or explanation case for a changed
    transaction becomes 'Closed' if a new case from the same source supersedes it, and 'Resolved' otherwise.
    """
    new_candidates = staged(
        candidates.selectExpr(
            "* EXCEPT (created_at)", f"{literal(as_of)} AS created_at"
        )
    )
    new_cases = open_cases(
        _INCREMENTAL_CASE_IDS.assign(new_candidates, after=CASE_IDS.highest(cases)),
        as_of,
    )
    source_types_agg = aliased_columns(heirs="collect_set(case_source_type)")
    superseding_sources = (
        union_all([changed_transactions, new_candidates])
        .groupBy("transaction_id")
        .agg(*source_types_agg)
    )
    is_outdated = f"""case_status = 'Open' AND heirs IS NOT NULL
        AND {is_in("case_source_type", (source.source_type for source in PAYMENT_SOURCES))}"""
    status_expr = f"IF({is_outdated}, IF(array_contains(heirs, case_source_type), 'Closed', 'Resolved'), case_status)"
    column_exprs = {name: name for name in cases.columns} | {"case_status": status_expr}
    updated_cases = salted_lookup_joins(
        cases, [(staged(superseding_sources), "transaction_id")], few_match=True
    ).select(*aliased_columns(**column_exprs))
    return with_age_and_sla_status(updated_cases, as_of).unionByName(new_cases)


def build_work_queue(cases: DataFrame) -> DataFrame:
    """Return the open cases with a `queue_rank` giving the order in which analysts should work them."""
    excluded_columns = (
        "source_record_id",
        "priority_rank",
        "customer_name",
        "case_description",
        "last_updated_at",
    )
    ranked = with_position(
        cases.filter("case_status = 'Open'").drop(*excluded_columns), QUEUE_ORDER
    )
    return ranked.withColumnRenamed("position", "queue_rank")


def build_escalation_lists(cases: DataFrame) -> DataFrame:
    """Build the management worklists: breached or at-risk cases, all P1 cases, and the 50 oldest open cases."""
    worklists = (
        Worklist(
            "sla",
            "sla_status IN ('Breached', 'At Risk')",
            [flag("sla_status = 'Breached'"), "risk_score"],
        ),
        Worklist("p1", "case_priority = 'P1'", ["risk_score", "amount"]),
        Worklist(
            "oldest", "case_status = 'Open'", ["case_age_days", "risk_score"], limit=50
        ),
    )
    return build_worklists(cases, worklists, tie_breaker=CASE_IDS.number)


def aggregate_metrics(
    cases: DataFrame, keys: Sequence[str], *metrics: str
) -> DataFrame:
    """Group the cases by `keys` and compute the named `CASE_METRICS`."""
    return cases.groupBy(*keys).agg(
        *aliased_columns(**{name: CASE_METRICS[name] for name in metrics})
    )


def summarize_by_sla(cases: DataFrame) -> DataFrame:
    """Aggregate case count, risk score, amount and age by source, priority, case status, SLA status and age bucket."""
    keys = (
        "case_source_type",
        "case_priority",
        "case_status",
        "sla_status",
        "case_age_bucket",
    )
    return aggregate_metrics(
        cases,
        keys,
        "case_count",
        "average_risk_score",
        "total_amount",
        "oldest_case_age_days",
    )


def summarize_by_priority(cases: DataFrame) -> DataFrame:
    """Aggregate case count, risk score, amount and age by priority, case status and SLA status."""
    keys = ("case_priority", "case_status", "sla_status")
    return aggregate_metrics(
        cases,
        keys,
        "case_count",
        "average_risk_score",
        "total_amount",
        "oldest_case_age_days",
    )


def summarize_by_source(cases: DataFrame) -> DataFrame:
    """Aggregate case count, risk score, amount, and breached and at-risk counts by source and priority."""
    metrics = (
        "case_count",
        "average_risk_score",
        "total_amount",
        "breached_cases",
        "at_risk_cases",
    )
    return aggregate_metrics(cases, ("case_source_type", "case_priority"), *metrics)


def summarize_owner_workload(cases: DataFrame) -> DataFrame:
    """Summarize open cases by owner and priority, including breached and at-risk counts."""
    metrics = (
        "case_count",
        "average_risk_score",
        "oldest_case_age_days",
        "breached_cases",
        "at_risk_cases",
    )
    workload = aggregate_metrics(
        cases.filter("case_status = 'Open'"), ("case_owner", "case_priority"), *metrics
    )
    return workload.withColumnRenamed("case_count", "open_case_count")


def compute_kpis(cases: DataFrame) -> DataFrame:
    """Count cases by priority and SLA status, plus distinct customers and transactions, per source and for 'All'."""
    metrics = {
        "total_cases": CASE_METRICS["case_count"],
        **{
            name: CASE_METRICS[name]
            for name in ("open_cases", "p1_cases", "p2_cases", "p3_cases", "p4_cases")
        },
        "breached_sla_cases": CASE_METRICS["breached_cases"],
        "at_risk_sla_cases": CASE_METRICS["at_risk_cases"],
        "within_sla_cases": CASE_METRICS["within_sla_cases"],
        "unique_customers_in_cases": "count(DISTINCT nullif(customer_id, ''))",
        "unique_transactions_in_cases": "count(DISTINCT nullif(transaction_id, ''))",
    }
    totals = cases.rollup("case_source_type").agg(*aliased_columns(**metrics))
    return totals.selectExpr(
        "coalesce(case_source_type, 'All') AS case_source_type", *metrics
    )


def build_kpi_record(kpis: DataFrame) -> DataFrame:
    """Return the grand total row of `compute_kpis`, with a map of case counts by source."""
    is_total_row = "case_source_type = 'All'"
    source_counts = f"collect_list(struct(case_source_type, total_cases)) FILTER (WHERE NOT {is_total_row})"
    return kpis.selectExpr(
        *(
            f"coalesce(max(IF({is_total_row}, {name}, NULL)), 0) AS {name}"
            for name in kpis.columns[1:]
        ),
        f"map_from_entries(sort_array({source_counts})) AS case_sources",
    )


def top_customers_by_case_count(cases: DataFrame, limit: int = 25) -> DataFrame:
    """Return the customers with the most cases across all sources."""
    metrics = (
        "case_count",
        "p1_cases",
        "p2_cases",
        "total_amount",
        "average_risk_score",
        "max_risk_score",
    )
    name_columns = ["customer_name"] if "customer_name" in cases.columns else []
    customers = aggregate_metrics(
        cases.filter("customer_id <> ''"), ["customer_id"], *name_columns, *metrics
    )
    ranked = top_n(
        customers, ("case_count DESC", "max_risk_score DESC", "customer_id"), limit
    )
    return ranked.withColumnRenamed("total_amount", "total_case_amount")


def top_transactions_by_case_count(cases: DataFrame, limit: int = 25) -> DataFrame:
    """Return the transactions with the most cases. `max_priority` is the least urgent priority among those cases."""
    source_types = sorted(source.source_type for source in CASE_SOURCES)
    source_conditions = {
        name: f"bool_or(case_source_type = {literal(name)})" for name in source_types
    }
    agg_exprs = aliased_columns(
        case_count=CASE_METRICS["case_count"],
        case_sources=concat_matching_labels(source_conditions, CODE_SEPARATOR),
        max_priority="concat('P', max(priority_rank))",
        max_risk_score=CASE_METRICS["max_risk_score"],
        total_amount=CASE_METRICS["total_amount"],
    )
    transactions = (
        cases.filter("transaction_id <> ''")
        .groupBy("transaction_id")
        .agg(*agg_exprs)
        .filter("case_count > 1")
    )
    return top_n(
        transactions,
        ("case_count DESC", "max_risk_score DESC", "transaction_id"),
        limit,
    )
