"""Case management queries.

Except for the job, these use four sources: reconciliation breaks, rule alerts, explanations without model
scores, and transfer patterns.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from paywarden.jobs import cases as cases_job
from paywarden.jobs.case_refresh import refresh_cases
from paywarden.operators.frames import create_small_df, union_all
from paywarden.operators.lineage import checkpointed
from paywarden.plans import (
    cases,
    explanations,
    investigation,
    reconciliation,
    rules,
    transfers,
)
from paywarden.plans.case_sources import FACT_DEFAULTS
from paywarden.queries.analysis import (
    AS_OF,
    REFRESH_AS_OF,
    AnalysisContext,
    Findings,
    select_columns,
)
from paywarden.queries.prerequisites import (
    store_alert_sources,
    store_cases_without_model,
)
from paywarden.reports.case_search import search_cases
from paywarden.reports.listings import ALL, CASE_FILTERS, LISTINGS, Search
from paywarden.reports.pack import SAVED_SEARCHES
from paywarden.session import run_concurrently
from paywarden.sources import names

_CANDIDATE_COLUMNS = ("case_source_type", *FACT_DEFAULTS, "case_age_days")
_WORKFLOW_COLUMNS = (
    "case_status",
    "case_owner",
    "created_at",
    "sla_due_at",
    "sla_status",
    "case_age_bucket",
)
_CASE_COLUMNS = ("case_id", *_CANDIDATE_COLUMNS, *_WORKFLOW_COLUMNS)
_NARRATIVE_COLUMNS = ("case_title", "case_description", "recommended_action")
_BREAKDOWN_COLUMNS = ("mix_group", "mix_subgroup")
_FIXED_SEARCH_TERMS = ("Mismatch", "p3", "|", "%")
_SOURCE_TABLES = (
    names.RECONCILIATION_BREAKS,
    names.RULE_ALERTS,
    names.EXPLANATIONS,
    names.TRANSFER_PATTERNS,
)


def case_management_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the case job on stored alerts from all seven sources and return the cases with IDs and routing."""
    run = AnalysisContext(spark, folder).new_run()
    store_alert_sources(run)
    cases_job.STAGE.execute(run)
    return run.warehouse[names.CASES].selectExpr(*_CASE_COLUMNS)


def case_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the cases, then apply a week of feed data: close stale cases, open new ones and re-rank the queue."""
    run = AnalysisContext(spark, folder).new_run()
    store_cases_without_model(run)
    return select_columns(
        refresh_cases(replace(run, as_of=REFRESH_AS_OF), run.warehouse["payment_feed"]),
        """case_id case_source_type case_priority customer_id transaction_id amount risk_score main_trigger
        case_status case_owner created_at sla_due_at sla_status case_age_days case_age_bucket queue_rank""",
    )


def case_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize alerts from the four sources to the common case schema."""
    return cases.open_cases(
        _build_candidates(AnalysisContext(spark, folder)), AS_OF
    ).selectExpr(*_CANDIDATE_COLUMNS)


def unified_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Return all cases with their IDs, owners, ages and SLA deadlines."""
    return _build_cases_with_ids(
        _build_candidates(AnalysisContext(spark, folder))
    ).selectExpr(*_CASE_COLUMNS)


def case_narratives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the analyst-facing title, description and recommended action for each case."""
    return _build_cases_with_ids(
        _build_candidates_with_narrative(AnalysisContext(spark, folder))
    ).select("case_id", "case_source_type", *_NARRATIVE_COLUMNS)


def case_work_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Return all open cases in analyst work queue order."""
    columns = """case_id case_source_type case_priority sla_status case_owner customer_id transaction_id
        amount risk_score case_age_days sla_due_at case_status"""
    return cases.build_work_queue(
        select_columns(unified_cases(spark, folder), columns)
    ).drop("case_status")


def case_escalations(spark: SparkSession, folder: str) -> DataFrame:
    """Build the manager escalation lists: cases past or near their SLA deadline, P1 cases and the oldest cases."""
    return select_columns(
        cases.build_escalation_lists(unified_cases(spark, folder)),
        """worklist position case_id case_source_type case_priority sla_status case_owner
        risk_score case_age_days sla_due_at""",
    )


def case_search_export(spark: SparkSession, folder: str) -> DataFrame:
    """Search SLA-breached P2 cases for the text "Duplicate" and export the first 120 matches with their totals."""
    analysis = AnalysisContext(spark, folder)
    listing = LISTINGS["cases"]
    tables = {
        listing.table: _build_cases_with_ids(_build_candidates_with_narrative(analysis))
    }
    criteria = Search(
        {"case_priority": "P2", "sla_status": "Breached"}, text="Duplicate"
    )
    matches = checkpointed(listing.find(tables, criteria, limit=120))
    listing.export(analysis.new_warehouse(), "case_search", matches)
    return select_columns(
        matches,
        """position case_id case_source_type case_priority sla_status case_owner case_title
        customer_id transaction_id amount risk_score""",
    )


def case_bulk_search(spark: SparkSession, folder: str) -> DataFrame:
    """Store and index the cases, then search them for watchlist IDs, review phrases and the fixed search terms."""
    analysis = AnalysisContext(spark, folder)
    warehouse = analysis.new_warehouse()
    warehouse.replace(
        names.CASES, _build_cases_with_ids(_build_candidates_with_narrative(analysis))
    )
    search_terms = create_small_df(
        spark, zip(_FIXED_SEARCH_TERMS), "search_text STRING"
    )
    search_terms = search_terms.union(warehouse["watchlist"].select("entity_id")).union(
        warehouse["review_phrases"].select("phrase")
    )
    return select_columns(
        search_cases(warehouse, search_terms),
        "search_text case_id matched_fields case_source_type case_priority sla_status case_owner amount risk_score",
    )


def case_detail_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Store the cases and look up a fixed list of IDs that includes a duplicate and nonexistent IDs."""
    analysis = AnalysisContext(spark, folder)
    warehouse = analysis.new_warehouse()
    warehouse.replace(
        names.CASES, _build_cases_with_ids(_build_candidates_with_narrative(analysis))
    )
    case_ids = (
        "CASE-0000001",
        "CASE-0000250",
        "CASE-0000001",
        "CASE-0005000",
        "CASE-0000000",
        "case-0000002",
    )
    return select_columns(
        investigation.cases_by_id(warehouse, case_ids),
        """case_id found case_source_type source_record_id case_priority priority_rank case_status case_owner
        case_title case_description recommended_action created_at sla_due_at sla_status case_age_days case_age_bucket
        customer_id transaction_id account_id merchant_id amount risk_score risk_band main_trigger""",
    )


def case_filter_choices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ordered options for each case filter, with a case count per option."""
    tables = {names.CASES: _build_cases_without_ids(AnalysisContext(spark, folder))}
    return (
        LISTINGS["cases"]
        .choices(tables, CASE_FILTERS)
        .withColumnRenamed("row_count", "case_count")
    )


def filtered_view_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Export three saved searches and return their totals and breakdowns.

    The searches cover amount-related cases, mismatch breaks and large high-risk payments.
    """
    analysis = AnalysisContext(spark, folder)
    warehouse = analysis.new_warehouse()
    tables = {
        names.CASES: _build_cases_with_ids(_build_candidates_with_narrative(analysis)),
        names.RECONCILIATION_BREAKS: reconciliation.route_breaks(
            analysis.numbered_breaks, analysis.phrases
        ),
        names.RULE_SCORES: analysis.kept_scores,
    }

    def export_and_summarize(search_name: str) -> DataFrame:
        listing_name, criteria = SAVED_SEARCHES[search_name]
        listing = LISTINGS[listing_name]
        matches = listing.find(tables, criteria)
        warehouse.export_csv(search_name, matches)
        if len(listing.mix_columns) == 2:
            metrics = listing.mix(matches).withColumnsRenamed(
                dict(zip(listing.mix_columns, _BREAKDOWN_COLUMNS))
            )
        else:
            metrics = listing.totals(matches).selectExpr(
                "*", *(f"'{ALL}' AS {column}" for column in _BREAKDOWN_COLUMNS)
            )
        metrics = metrics.withColumnRenamed(
            "total_absolute_amount_difference", "total_amount"
        )
        return metrics.selectExpr(f"'{listing_name}' AS view_name", "*")

    search_names = (
        "cases_about_amounts",
        "mismatch_breaks",
        "large_high_risk_payments",
    )
    return union_all(
        run_concurrently(
            spark, (partial(export_and_summarize, name) for name in search_names)
        )
    ).selectExpr(
        "view_name",
        *_BREAKDOWN_COLUMNS,
        "row_count",
        "total_amount",
        "p1_cases AS p1_count",
        "breached_cases AS breached_count",
        "high_severity_breaks AS high_severity_count",
        "max_risk_score",
    )


def case_sla_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize case count, amount and age by source, priority, SLA status and age bucket."""
    return cases.summarize_by_sla(
        _build_cases_without_ids(AnalysisContext(spark, folder))
    )


def case_priority_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize case count, amount and age by priority and SLA status."""
    return cases.summarize_by_priority(
        _build_cases_without_ids(AnalysisContext(spark, folder))
    )


def case_source_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize case count, amount and SLA breaches by source and priority."""
    return cases.summarize_by_source(
        _build_cases_without_ids(AnalysisContext(spark, folder))
    )


def case_owner_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Count open, overdue and at-risk cases by team and priority."""
    return cases.summarize_owner_workload(
        _build_cases_without_ids(AnalysisContext(spark, folder))
    )


def case_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute case KPIs per source and overall, and export the overall KPIs as a JSON record."""
    analysis = AnalysisContext(spark, folder)
    kpis = checkpointed(cases.compute_kpis(_build_cases_without_ids(analysis)))
    analysis.new_warehouse().export_json("case_kpis", cases.build_kpi_record(kpis))
    return kpis.drop("open_cases")


def customers_with_most_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 25 customers by case count."""
    return cases.top_customers_by_case_count(
        _build_cases_without_ids(AnalysisContext(spark, folder))
    )


def multi_case_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 25 transactions by case count, so that one analyst can review related cases together."""
    return cases.top_transactions_by_case_count(
        _build_cases_without_ids(AnalysisContext(spark, folder))
    )


def customer_risk_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return one record per customer with the rule score, explanation summary and 25 most urgent cases."""
    analysis = AnalysisContext(spark, folder)
    cases_with_ids = cases.assign_case_ids(_build_candidates(analysis))
    explanations_df = explanations.score_evidence(analysis.kept_scores, analysis.breaks)
    return investigation.customer_overview(
        {
            names.CUSTOMER_SCORES: rules.score_customers(
                analysis.kept_scores, analysis.inputs["customers"]
            ),
            names.CUSTOMER_EXPLANATIONS: explanations.summarize_by_customer(
                explanations_df
            ),
            names.CASES: cases_with_ids,
        }
    )


def _build_cases_with_ids(candidates: DataFrame) -> DataFrame:
    return cases.open_cases(cases.assign_case_ids(candidates), AS_OF)


def _build_cases_without_ids(analysis: AnalysisContext) -> DataFrame:
    """Build cases without case or source record IDs. Aggregations need neither, and skipping them avoids five sorts."""
    scores, breaks, patterns = run_concurrently(
        analysis.spark,
        [
            lambda: analysis.kept_scores,
            lambda: analysis.breaks,
            lambda: analysis.patterns,
        ],
    )
    sources = (
        breaks,
        rules.filter_alerts(scores),
        explanations.score_evidence(scores, breaks),
        patterns,
    )
    return cases.open_cases(
        _union_sources(
            sources, [name for name in FACT_DEFAULTS if name != "source_record_id"]
        ),
        AS_OF,
    )


def _build_candidates(analysis: AnalysisContext) -> DataFrame:
    return _union_sources(
        _build_sources_with_ids(analysis, Findings.numbered_explanations), FACT_DEFAULTS
    )


def _build_candidates_with_narrative(analysis: AnalysisContext) -> DataFrame:
    phrases = analysis.phrases
    breaks, alerts, explanations_df, patterns = _build_sources_with_ids(
        analysis, lambda findings: findings.worded_explanations(phrases)
    )
    sources = (
        reconciliation.route_breaks(breaks, phrases),
        rules.route_alerts(alerts, phrases),
        explanations_df,
        transfers.describe_patterns(patterns, phrases),
    )
    return _union_sources(sources, (*FACT_DEFAULTS, *_NARRATIVE_COLUMNS))


def _build_sources_with_ids(
    analysis: AnalysisContext, build_explanations: Callable[[Findings], DataFrame]
) -> tuple[DataFrame, ...]:
    """Build the four case sources with IDs, running independent steps concurrently."""

    def build_transaction_sources() -> list[DataFrame]:
        findings = analysis.findings
        return run_concurrently(
            analysis.spark,
            [findings.numbered_alerts, lambda: build_explanations(findings)],
        )

    (alerts, explanations_df), patterns = run_concurrently(
        analysis.spark,
        [
            build_transaction_sources,
            lambda: transfers.PATTERN_IDS.assign(analysis.patterns),
        ],
    )
    return analysis.numbered_breaks, alerts, explanations_df, patterns


def _union_sources(sources: Sequence[DataFrame], columns: Collection[str]) -> DataFrame:
    return cases.collect_candidates(dict(zip(_SOURCE_TABLES, sources)), AS_OF, columns)
