"""Queries that reconcile the payment processor file with the ledger file."""

from pyspark.sql import DataFrame, SparkSession

from paywarden.jobs import reconciliation as reconciliation_job
from paywarden.plans import reconciliation
from paywarden.queries.analysis import AnalysisContext, select_columns
from paywarden.sources import names


def ledger_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the reconciliation job and return the stored result for each transaction ID."""
    run = AnalysisContext(spark, folder).new_run()
    reconciliation_job.STAGE.execute(run)
    return select_columns(
        run.warehouse[names.RECONCILIATION_RESULTS],
        """transaction_id
        a_record_count a_account_id a_booking_date a_amount a_currency a_status
        b_record_count b_account_id b_booking_date b_amount b_currency b_status
        amount_difference break_type primary_break_category severity reconciliation_status case_age_days""",
    )


def ledger_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the control totals (row count and total amount) for both files."""
    return reconciliation.compute_control_totals(
        reconciliation.union_ledger_lines(AnalysisContext(spark, folder).inputs)
    )


def ledger_key_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each file to one record per transaction, collecting all references and systems."""
    return reconciliation.roll_up_lines(
        reconciliation.union_ledger_lines(AnalysisContext(spark, folder).inputs)
    )


def reconciliation_break_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Create a case with an ID, owner and recommended action for each reconciliation break."""
    analysis = AnalysisContext(spark, folder)
    return reconciliation.route_breaks(analysis.numbered_breaks, analysis.phrases)


def reconciliation_break_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the count, amount and age of reconciliation results by category and severity, including matches."""
    return reconciliation.summarize_outcomes(AnalysisContext(spark, folder).reconciled)


def break_worklists(spark: SparkSession, folder: str) -> DataFrame:
    """Build ranked worklists of high-severity, amount, missing, duplicate and aged breaks, plus a "Mismatch" search."""
    return select_columns(
        reconciliation.build_team_worklists(
            AnalysisContext(spark, folder).numbered_breaks, search_text="Mismatch"
        ),
        "worklist position case_id transaction_id break_type severity absolute_amount_difference case_age_days",
    )
