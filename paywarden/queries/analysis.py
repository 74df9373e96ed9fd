"""Compose the plans over a single input folder for queries that do not need persisted tables."""

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from paywarden.functions.wording import Phrasebook
from paywarden.jobs.colocated import ColocatedSources
from paywarden.jobs.stage import Run
from paywarden.operators.lineage import checkpointed, new_scratch_path
from paywarden.plans import explanations, reconciliation, rules, transfers
from paywarden.plans.enrichment import build_enriched_transactions
from paywarden.reports.reviews import REVIEWS
from paywarden.session import run_concurrently
from paywarden.sources.inputs import InputFolder
from paywarden.sources.warehouse import Warehouse

AS_OF = datetime(2025, 7, 1)
REFRESH_AS_OF = datetime(2025, 7, 8)


def select_columns(df: DataFrame, columns: str) -> DataFrame:
    """Select the columns listed in a whitespace-separated string."""
    return df.selectExpr(*columns.split())


class AnalysisContext:
    """DataFrames shared by multiple queries, each built lazily on first access."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.inputs = InputFolder(spark, folder)

    def new_warehouse(self) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory that reads the inputs in place."""
        return Warehouse(
            self.spark, new_scratch_path(self.spark, "warehouse"), self.inputs
        )

    def new_run(self) -> Run:
        """Create a run context that lets jobs read the inputs directly, without ingesting them first."""
        return Run(self.new_warehouse(), AS_OF, self.phrases, self.inputs)

    def colocated(self) -> ColocatedSources:
        """Return the transactions and master data co-bucketed, with one bucket per shuffle partition."""
        return ColocatedSources.of(
            self.new_warehouse(),
            int(self.spark.conf.get("spark.sql.shuffle.partitions")),
        )

    def reviewed(self, subject: str, df: DataFrame) -> DataFrame:
        """Build the review worklists for `subject` from `df`, export them as CSV and return them."""
        review = REVIEWS[subject]
        worklists_df = review.lists({review.listing.table: df})
        self.new_warehouse().export_csv(f"{subject}_review", worklists_df)
        return worklists_df

    @cached_property
    def phrases(self) -> Phrasebook:
        return self.inputs.phrasebook()

    @cached_property
    def enriched(self) -> DataFrame:
        return build_enriched_transactions(self.inputs)

    @cached_property
    def scored(self) -> DataFrame:
        return rules.score_transactions(self.enriched)

    @cached_property
    def bare_scores(self) -> DataFrame:
        """Scored transactions for queries that do not need account or merchant details."""
        return rules.score_transactions(
            build_enriched_transactions(self.inputs, rules.SCORED_DETAILS)
        )

    @cached_property
    def kept_scores(self) -> DataFrame:
        """The score columns shared by alerts, explanations and cases, checkpointed to avoid recomputation."""
        required_columns = """transaction_id customer_id account_id merchant_id amount watchlist_match_flag suspicious_label
            rule_based_risk_score risk_band alert_priority should_create_alert reason_codes"""
        return checkpointed(
            select_columns(
                rules.build_scores_for_storage(self.inputs, rules.SCORED_DETAILS),
                required_columns,
            )
        )

    @cached_property
    def customer_scores(self) -> DataFrame:
        return rules.score_customers(self.bare_scores, self.inputs["customers"])

    @cached_property
    def reconciled(self) -> DataFrame:
        return reconciliation.reconcile(
            reconciliation.union_ledger_lines(self.inputs), AS_OF
        )

    @cached_property
    def breaks(self) -> DataFrame:
        """The core columns of the reconciliation breaks, checkpointed to avoid recomputation."""
        required_columns = """transaction_id break_type primary_break_category severity a_record_count b_record_count
            a_account_id absolute_amount_difference case_age_days"""
        return checkpointed(
            select_columns(reconciliation.breaks(self.reconciled), required_columns)
        )

    @cached_property
    def numbered_breaks(self) -> DataFrame:
        return reconciliation.BREAK_IDS.assign(self.breaks)

    @cached_property
    def patterns(self) -> DataFrame:
        return transfers.find_patterns(
            self.inputs["account_transfers"], self.inputs["accounts"]
        )

    @cached_property
    def evidence(self) -> DataFrame:
        """Explanations without model scores or assigned ids, avoiding two sorts for queries that output no ids."""
        breaks_df = reconciliation.breaks(self.reconciled)
        return explanations.score_evidence(
            self.scored, breaks_df, ids_from=self.inputs["bank_transactions"]
        )

    @cached_property
    def findings(self) -> "Findings":
        return Findings(
            *run_concurrently(
                self.spark, [lambda: self.kept_scores, lambda: self.numbered_breaks]
            )
        )


@dataclass(frozen=True)
class Findings:
    """Rule scores and breaks with case ids, used to assign ids to alerts and explanations without model scores."""

    scored: DataFrame
    breaks: DataFrame

    def numbered_alerts(self) -> DataFrame:
        """Return rule alerts with their id, risk band, priority and sort columns."""
        return rules.ALERT_IDS.assign(
            rules.filter_alerts(self.scored), keep=("risk_band", "alert_priority")
        )

    def numbered_explanations(self, *extra_columns: str) -> DataFrame:
        """Return explanations with their id, priority, main trigger, sort columns and any `extra_columns`."""
        evidence_df = explanations.score_evidence(self.scored, self.breaks)
        return explanations.EXPLANATION_IDS.assign(
            evidence_df, keep=("explanation_priority", "main_trigger", *extra_columns)
        )

    def worded_explanations(self, phrases: Phrasebook) -> DataFrame:
        """Return explanations with their id, narrative text and recommended action."""
        evidence_df = explanations.score_evidence(
            self.scored, reconciliation.route_breaks(self.breaks, phrases)
        )
        explanations_df = explanations.EXPLANATION_IDS.assign(
            evidence_df, keep=explanations.NARRATIVE_INPUT_COLUMNS
        )
        return explanations.with_narrative(explanations_df, phrases)
