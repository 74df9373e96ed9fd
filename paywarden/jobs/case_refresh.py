"""Incrementally refresh stored cases from new and amended payments, preserving existing case IDs."""

from pyspark.sql import DataFrame

from paywarden.jobs import cases as cases_job
from paywarden.jobs import explanations as explanations_job
from paywarden.jobs import rescoring
from paywarden.jobs.score_log import ScoreChangeLog
from paywarden.jobs.stage import Run
from paywarden.operators.key_sets import KeySet
from paywarden.operators.lineage import staged
from paywarden.plans import cases, explanations
from paywarden.plans.case_sources import PAYMENT_SOURCES
from paywarden.sources import names
from paywarden.sources.tables import require
from paywarden.sources.warehouse import Warehouse

_EXPLANATION_SUMMARIES = {
    names.EXPLANATION_REASONS: explanations_job.store_reasons,
    names.CUSTOMER_EXPLANATIONS: explanations_job.store_customers,
}


def refresh_cases(run: Run, raw_feed: DataFrame) -> DataFrame:
    """Merge the feed, refresh alerts, explanations and cases for the changed payments, and update all case ages.

    Returns every stored case with its `queue_rank`, which is null for closed cases. The case table is overwritten
    atomically along with the last processed merge number, so reruns do not create duplicate cases.
    """
    warehouse = run.warehouse
    change_log = ScoreChangeLog(run.warehouse)
    require(warehouse, names.CASES, names.EXPLANATIONS)
    rescoring.carry_feed(run, raw_feed, names.RULE_ALERTS)
    run.side_by_side(rescoring.update_alerts, _update_explanations)

    changed_ids = _get_changed_transaction_ids(warehouse, names.CASES)
    keys = KeySet.of(changed_ids, "transaction_id")
    alerts = {
        source.table: keys.among(warehouse[source.table], "transaction_id")
        for source in PAYMENT_SOURCES
    }
    candidates = cases.collect_candidates(alerts, run.as_of)
    updated_cases = cases.carry_forward(
        warehouse[names.CASES], changed_ids, candidates, run.as_of
    )
    stored_cases = warehouse.replace(names.CASES, updated_cases, change_log.position())

    summary_writers = (
        writer for name, writer in _EXPLANATION_SUMMARIES.items() if name in warehouse
    )
    queue, *_ = run.side_by_side(
        cases_job.store_queue, cases_job.store_summary, *summary_writers
    )
    cases_job.STAGE.register(warehouse)
    return stored_cases.join(queue.select("case_id", "queue_rank"), "case_id", "left")


def _update_explanations(run: Run) -> None:
    """Rebuild explanations for changed payments from their rule scores and reconciliation breaks.

    Model scores are omitted because the model has not scored these payments yet.
    """
    warehouse = run.warehouse
    change_log = ScoreChangeLog(run.warehouse)
    if (
        change_log.position(names.EXPLANATIONS)["merge"]
        >= change_log.position()["merge"]
    ):
        return
    changed_ids = _get_changed_transaction_ids(warehouse, names.EXPLANATIONS)
    rule_scores = staged(
        KeySet.of(changed_ids, "transaction_id").among(
            warehouse[names.RULE_SCORES], "transaction_id"
        )
    )
    evidence_scores = explanations.score_evidence(
        rule_scores, warehouse.get(names.RECONCILIATION_BREAKS)
    )
    with_ids, metadata = rescoring.continue_ids(
        warehouse, names.EXPLANATIONS, explanations.EXPLANATION_IDS, evidence_scores
    )
    warehouse.amend(
        names.EXPLANATIONS,
        "transaction_id",
        explanations_job.worded(run, with_ids),
        metadata,
        changed_ids,
    )


def _get_changed_transaction_ids(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Return the IDs of transactions upserted since the last merge that the table processed."""
    last_merge_number = ScoreChangeLog(warehouse).position(table_name)["merge"]
    return staged(
        warehouse[names.CURRENT_TRANSACTIONS]
        .filter(f"merge > {last_merge_number}")
        .select("transaction_id")
    )
