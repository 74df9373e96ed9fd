"""Data quality queries for the source tables."""

from pyspark.sql import DataFrame, SparkSession

from paywarden.functions.wording import Phrasebook
from paywarden.jobs import quality as quality_job
from paywarden.jobs import reconciliation as reconciliation_job
from paywarden.operators.lineage import checkpointed
from paywarden.plans import flags, quality, reconciliation
from paywarden.queries.analysis import AS_OF, AnalysisContext, select_columns
from paywarden.sources import names
from paywarden.sources.schemas import EXTRACTS


def load_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Run and export the eight post-load checks, including the check for transaction row fan-out."""
    warehouse = AnalysisContext(spark, folder).new_warehouse()
    check_results = quality.run_load_checks(spark, warehouse)
    warehouse.export_csv("load_checks", check_results)
    return check_results


def data_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run reconciliation, then the data quality job, and return the stored results of all 24 checks."""
    run = AnalysisContext(spark, folder).new_run()
    reconciliation_job.STAGE.build(run)
    quality_job.STAGE.execute(run)
    return select_columns(
        run.warehouse[names.QUALITY_RESULTS], "check_id severity failure_count status"
    )


def data_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Build a scorecard of all 24 checks by status, severity and check type."""
    analysis = AnalysisContext(spark, folder)
    tables = {name: analysis.inputs[name] for name in EXTRACTS}
    checked_columns = "transaction_id break_type primary_break_category severity absolute_amount_difference is_break"
    tables[names.RECONCILIATION_RESULTS] = checkpointed(
        select_columns(analysis.reconciled, f"{checked_columns} reconciliation_status")
    )
    breaks_with_ids = reconciliation.BREAK_IDS.assign(
        reconciliation.breaks(tables[names.RECONCILIATION_RESULTS])
    )
    tables[names.RECONCILIATION_BREAKS] = reconciliation.route_breaks(
        breaks_with_ids, Phrasebook()
    )
    return quality.scorecard(quality.run_checks(spark, tables, AS_OF))


def data_quality_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    """Return and export the checks that need attention when the `account_transfers` extract is missing."""
    warehouse = AnalysisContext(spark, folder).new_warehouse()
    available_tables = {
        name: warehouse[name] for name in EXTRACTS if name != "account_transfers"
    }
    exceptions = quality.exceptions(quality.run_checks(spark, available_tables, AS_OF))
    warehouse.export_csv(quality_job.EXCEPTIONS, exceptions)
    return select_columns(
        exceptions, "position check_id severity failure_count status error_message"
    )


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orphaned foreign keys for each referential integrity check, with affected row counts."""
    return quality.orphan_ids(AnalysisContext(spark, folder).inputs)


def repeated_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the duplicate keys for each uniqueness check, distinguishing exact duplicates from conflicting records."""
    return quality.repeated_ids(AnalysisContext(spark, folder).inputs)


def country_risk_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find customer and merchant rows whose stored country risk level does not match the policy."""
    return flags.find_country_risk_mismatches(AnalysisContext(spark, folder).inputs)
