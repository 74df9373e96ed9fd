"""Build one ranked, plain-English explanation per transaction from rule, model and reconciliation evidence."""

from pyspark.sql import DataFrame

from paywarden.functions.exact import capped_score, to_decimal, mean, exact_sum
from paywarden.functions.expressions import (
    concat_matching_labels,
    any_of,
    first_matching_label,
    flag,
    literal,
    aliased_columns,
    translate,
)
from paywarden.functions.grading import (
    COMBINED_THRESHOLDS,
    NO_ALERT,
    NO_REVIEW,
    PERCENTILE_THRESHOLDS,
    RULE_THRESHOLDS,
)
from paywarden.functions.wording import (
    Phrasebook,
    render_template,
    split_codes,
    format_phrase_list,
)
from paywarden.operators.frames import with_pushdown_barrier, coerce_columns
from paywarden.operators.joins import salted_lookup_joins
from paywarden.operators.ordering import SequentialIdGenerator
from paywarden.plans.anomalies import ANOMALY_SORT_ORDER, DEFAULT_MODEL_REASON
from paywarden.plans.rules import DEFAULT_RULE_REASON

# Maps each explanation column to its source column in the break cases.
BREAK_DETAILS = {
    "reconciliation_case_id": "case_id",
    "reconciliation_break_type": "break_type",
    "reconciliation_severity": "severity",
    "reconciliation_case_age_days": "case_age_days",
    "reconciliation_action": "recommended_action",
}

# Evidence columns and their defaults, used when a value is null or its upstream stage has not run.
EVIDENCE_DEFAULTS = {
    **dict.fromkeys(
        ("transaction_id", "customer_id", "full_name", "merchant_id", "merchant_name"),
        "",
    ),
    **dict.fromkeys(("merchant_category", "currency", "channel", "status"), ""),
    "amount": 0.0,
    "watchlist_match_flag": 0,
    "suspicious_label": 0,
    "rule_based_risk_score": 0,
    "risk_band": "Low",
    "reason_codes": DEFAULT_RULE_REASON,
    "ml_anomaly_score": 0.0,
    "anomaly_score_percentile": 0.0,
    "ml_anomaly_band": "Low",
    "ml_reason_codes": DEFAULT_MODEL_REASON,
    "combined_risk_signal": NO_ALERT,
    **dict.fromkeys(BREAK_DETAILS, ""),
    "reconciliation_case_age_days": 0,
}

# Points added to the combined score, by break severity.
BREAK_POINTS = {"High": 12, "Medium": 7, "Low": 3}

# Review queue for each explanation priority.
REVIEW_QUEUES = {
    "P1": "Enhanced Financial Crime Review",
    "P2": "Financial Crime Analyst Review",
    "P3": "Operations Risk Review",
    NO_ALERT: "No Immediate Review",
}

# Explanation text templates. Each break template is appended only if the transaction has a reconciliation break.
EVIDENCE_TEMPLATE = (
    "amount {amount} {currency}; merchant category {merchant_category}; channel {channel}; "
    "rule score {rule_based_risk_score}; ML anomaly percentile {anomaly_score_percentile}{addendum}"
)
EVIDENCE_BREAK_TEMPLATE = "; reconciliation break {reconciliation_break_type} with {reconciliation_severity} severity"
PARAGRAPH_TEMPLATE = (
    "Transaction {transaction_id} was assigned priority {explanation_priority}. The main trigger is {main_trigger}. "
    "The rule-based explanation is that {rule_reasons}. The ML explanation is that {model_reasons}.{addendum}"
)
PARAGRAPH_BREAK_TEMPLATE = (
    " It also has a reconciliation break classified as {reconciliation_break_type} "
    "with {reconciliation_severity} severity."
)
ACTION_BREAK_TEMPLATE = " Reconciliation action: {reconciliation_action}"
BREAK_REASON = "the transaction has a reconciliation break requiring operational review"
MAX_NARRATIVE_REASONS = 5

# Input columns required by `with_narrative`.
NARRATIVE_INPUT_COLUMNS = (
    "transaction_id",
    "explanation_priority",
    "main_trigger",
    "reason_codes",
    "ml_reason_codes",
    "reconciliation_break_type",
    "reconciliation_severity",
    "reconciliation_action",
)

EXPLANATION_IDS = SequentialIdGenerator(
    "explanation_id",
    prefix="EXP-",
    digits=6,
    order=(
        "combined_explanation_score DESC",
        *ANOMALY_SORT_ORDER,
        "transaction_id",
        "customer_id",
        "merchant_id",
        "reason_codes",
        "suspicious_label",
        "reconciliation_case_id",
    ),
)

_HAS_BREAK = "reconciliation_break_type <> ''"
_PRIORITIES = ("P1", "P2", "P3")


def score_evidence(
    scored_df: DataFrame,
    break_cases: DataFrame | None,
    ids_from: DataFrame | None = None,
) -> DataFrame:
    """Return the transactions that need review, with a combined score, priority and trigger.

    `scored_df` holds rule scores, with or without the model columns. If it is not materialized, pass the source
    transactions as `ids_from` to detect skewed transaction ids more cheaply. Materialized scores are scanned twice,
    so that only rows that may match a break are shuffled. Ids are assigned separately by `EXPLANATION_IDS`.
    """
    if break_cases is not None:
        detail_exprs = (
            f"{column} AS {name}"
            for name, column in BREAK_DETAILS.items()
            if column in break_cases.columns
        )
        break_lookup = break_cases.selectExpr("transaction_id", *detail_exprs)
        scored_df = salted_lookup_joins(
            scored_df,
            [(break_lookup, "transaction_id")],
            keys_from=ids_from,
            few_match=ids_from is None,
        )

    score_expr = f"""
        0.45 * rule_based_risk_score + 0.40 * {to_decimal("anomaly_score_percentile")}
        + ({translate("reconciliation_severity", BREAK_POINTS, "0")}
           + IF(watchlist_match_flag = 1, 8, 0) + IF(suspicious_label = 1, 5, 0))"""
    triggers = {
        "Rule": RULE_THRESHOLDS.alerts("rule_based_risk_score"),
        "ML": PERCENTILE_THRESHOLDS.alerts("anomaly_score_percentile"),
        "Reconciliation": _HAS_BREAK,
    }
    has_single_trigger = f"{' + '.join(map(flag, triggers.values()))} = 1"
    review_conditions = (
        *triggers.values(),
        "suspicious_label = 1",
        COMBINED_THRESHOLDS.alerts("combined_explanation_score"),
    )
    evidence_columns = [
        name
        for name in scored_df.columns
        if name in EVIDENCE_DEFAULTS or name == "transaction_timestamp"
    ]
    evidence = coerce_columns(
        scored_df.selectExpr(*evidence_columns), EVIDENCE_DEFAULTS
    )
    scored_evidence = with_pushdown_barrier(
        evidence, "combined_explanation_score", capped_score(score_expr)
    )
    return scored_evidence.filter(any_of(review_conditions)).select(
        "*",
        *aliased_columns(
            explanation_priority=COMBINED_THRESHOLDS.priority(
                "combined_explanation_score", NO_ALERT
            ),
            review_queue=translate("explanation_priority", REVIEW_QUEUES),
            main_trigger=f"concat({concat_matching_labels(triggers, ' + ', NO_ALERT)}, IF({has_single_trigger}, ' Only', ''))",
        ),
    )


def with_evidence_summary(explanations: DataFrame) -> DataFrame:
    """Add a one-line `evidence_summary` to each explanation."""
    summary_expr = render_template(
        EVIDENCE_TEMPLATE,
        amount=to_decimal("amount"),
        addendum=_render_if(_HAS_BREAK, EVIDENCE_BREAK_TEMPLATE),
    )
    return explanations.selectExpr("*", f"{summary_expr} AS evidence_summary")


def with_narrative(explanations: DataFrame, phrases: Phrasebook) -> DataFrame:
    """Add the plain-English paragraph and the recommended action."""
    reasons_df = explanations.select(
        "*",
        *aliased_columns(
            _rule_reasons=phrases.reasons("reason_codes", MAX_NARRATIVE_REASONS),
            _model_reasons=phrases.reasons("ml_reason_codes", MAX_NARRATIVE_REASONS),
        ),
    )
    paragraph_expr = render_template(
        PARAGRAPH_TEMPLATE,
        rule_reasons=format_phrase_list("_rule_reasons"),
        model_reasons=format_phrase_list("_model_reasons"),
        addendum=_render_if(_HAS_BREAK, PARAGRAPH_BREAK_TEMPLATE),
    )
    action_expr = render_template(
        "{action}{addendum}",
        action=phrases.phrase("explanation", "explanation_priority"),
        addendum=_render_if("reconciliation_action <> ''", ACTION_BREAK_TEMPLATE),
    )
    return reasons_df.selectExpr(
        "* EXCEPT (_rule_reasons, _model_reasons, reconciliation_action)",
        f"{paragraph_expr} AS plain_english_explanation",
        f"{action_expr} AS recommended_investigation_action",
    )


def _render_if(condition: str, template: str) -> str:
    return f"IF({condition}, {render_template(template)}, '')"


def summarize_by_reason(explanations: DataFrame, phrases: Phrasebook) -> DataFrame:
    """Aggregate the transaction count, average score and priority counts per reason source and code."""
    priority_counts = {
        f"{name.lower()}_count": f"count_if(explanation_priority = '{name}')"
        for name in _PRIORITIES
    }
    codes_by_source = f"""map(
        'Rule', {split_codes("reason_codes")},
        'ML', {split_codes("ml_reason_codes")},
        'Reconciliation', array_remove(array(reconciliation_break_type), ''))"""
    exploded_df = explanations.selectExpr(
        "*", f"explode({codes_by_source}) AS (reason_source, codes)"
    ).selectExpr("*", "explode(codes) AS reason_code")
    description_expr = f"IF(reason_source = 'Reconciliation', {literal(BREAK_REASON)}, {phrases.reason('reason_code')})"
    return exploded_df.groupBy("reason_source", "reason_code").agg(
        *aliased_columns(
            human_reason=description_expr,
            transaction_count="count(DISTINCT transaction_id)",
            average_combined_explanation_score=mean("combined_explanation_score"),
            **priority_counts,
        )
    )


def summarize_by_customer(explanations: DataFrame) -> DataFrame:
    """Aggregate alert explanations per customer, including the customer's highest priority."""
    priority_counts = {
        name: f"count_if(explanation_priority = '{name}')" for name in _PRIORITIES
    }
    highest_priority = first_matching_label(
        {name: f"{count} > 0" for name, count in priority_counts.items()}, NO_REVIEW
    )
    return explanations.groupBy("customer_id").agg(
        *aliased_columns(
            alert_explanation_count="count(*)",
            **{
                f"{name.lower()}_alerts": count
                for name, count in priority_counts.items()
            },
            max_combined_explanation_score="max(combined_explanation_score)",
            average_combined_explanation_score=mean("combined_explanation_score"),
            max_rule_based_risk_score="max(rule_based_risk_score)",
            max_anomaly_score_percentile="max(anomaly_score_percentile)",
            total_alert_amount=exact_sum("amount"),
            suspicious_label_count="sum(suspicious_label)",
            customer_explanation_priority=highest_priority,
        )
    )


def summarize_by_priority(explanations: DataFrame) -> DataFrame:
    """Aggregate the alert count, average score and total amount per priority, trigger and review queue."""
    return explanations.groupBy(
        "explanation_priority", "main_trigger", "review_queue"
    ).agg(
        *aliased_columns(
            alert_count="count(*)",
            average_combined_score=mean("combined_explanation_score"),
            total_amount=exact_sum("amount"),
        )
    )
