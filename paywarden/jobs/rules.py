"""Compute rule-based transaction scores, alerts and customer risk profiles."""

from pyspark.sql import DataFrame

from paywarden.functions.exact import mean
from paywarden.jobs import feed
from paywarden.jobs.colocated import ColocatedSources
from paywarden.jobs.score_log import ScoreChangeLog
from paywarden.jobs.stage import Run, Stage, counts
from paywarden.plans import rules
from paywarden.plans.enrichment import SOURCE_TABLES
from paywarden.sources import names


def store_scores(run: Run) -> DataFrame:
    """Overwrite the scored, enriched transactions, recording the source load and feed merge as table metadata."""
    warehouse, options = run.warehouse, run.options
    if options.buckets:
        scores = rules.score_transactions(
            ColocatedSources.of(warehouse, options.buckets, run.transactions).enriched()
        )
    else:
        scores = rules.build_scores_for_storage(run.sources)
    merge_number = (
        feed.get_last_merge_number(feed.open_transactions_table(warehouse))
        if options.with_feed
        else 0
    )
    metadata = {"load": warehouse.state_of(SOURCE_TABLES), "merge": merge_number}
    return warehouse.replace(
        names.RULE_SCORES, run.stamp(scores, "scored_at"), metadata
    )


def store_customers(run: Run) -> DataFrame:
    """Overwrite the customer risk profiles."""
    profiles = rules.score_customers(
        run.warehouse[names.RULE_SCORES], run.warehouse["customers"]
    )
    return run.warehouse.replace(
        names.CUSTOMER_SCORES, profiles, ScoreChangeLog(run.warehouse).position()
    )


def store_alerts(run: Run) -> DataFrame:
    """Assign IDs to the alerts, route them and overwrite the alerts table."""
    alerts = rules.ALERT_IDS.assign(
        rules.filter_alerts(run.warehouse[names.RULE_SCORES])
    )
    routed_alerts = rules.route_alerts(alerts, run.phrases)
    return run.warehouse.replace(
        names.RULE_ALERTS, routed_alerts, ScoreChangeLog(run.warehouse).position()
    )


def _build(run: Run) -> None:
    store_scores(run)
    run.side_by_side(store_customers, store_alerts)


def _band_conditions(column: str, suffix: str) -> dict[str, str]:
    labels = {
        "Critical": "critical",
        "High": "high_risk",
        "Medium": "medium_risk",
        "Low": "low_risk",
    }
    return {
        f"{label}_{suffix}": f"{column} = '{band}'" for band, label in labels.items()
    }


_SUMMARY_METRICS = {
    names.RULE_SCORES: {
        **counts(
            transaction_rows_scored="true",
            **_band_conditions("risk_band", "transactions"),
        ),
        "average_transaction_risk_score": mean("rule_based_risk_score"),
        "max_transaction_risk_score": "max(rule_based_risk_score)",
    },
    names.CUSTOMER_SCORES: counts(
        customer_rows_scored="true",
        **_band_conditions("customer_risk_band", "customers"),
    ),
    names.RULE_ALERTS: counts(transaction_alerts_created="true"),
}

STAGE = Stage(
    "rules",
    tables=(names.RULE_SCORES, names.CUSTOMER_SCORES, names.RULE_ALERTS),
    build=_build,
    views={
        "vw_transaction_risk_summary": lambda tables: rules.summarize_by_transaction_band(
            tables[names.RULE_SCORES]
        ),
        "vw_customer_risk_summary": lambda tables: rules.summarize_by_customer_band(
            tables[names.CUSTOMER_SCORES]
        ),
    },
    figures=_SUMMARY_METRICS,
)
