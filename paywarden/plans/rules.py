"""Explainable rule-based risk scoring: additive transaction scores, alerts and customer risk profiles."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywarden.functions.exact import (
    capped_score,
    to_cents,
    to_decimal,
    from_cents,
    mean,
    divide_cents,
    exact_sum,
)
from paywarden.functions.expressions import (
    concat_matching_labels,
    first_matching_label,
    flag,
    aliased_columns,
    is_in,
    ordinal_position,
    translate,
)
from paywarden.functions.grading import (
    ALERT_OWNERS,
    RISK_BANDS,
    NO_ALERT,
    NO_REVIEW,
    RULE_THRESHOLDS,
)
from paywarden.functions.wording import CODE_SEPARATOR, Phrasebook
from paywarden.operators.frames import with_pushdown_barrier
from paywarden.operators.ordering import SequentialIdGenerator, top_n, top_n_per_group
from paywarden.operators.sizing import repartition_small_scan
from paywarden.operators.tally import AggregateSpec
from paywarden.plans.enrichment import (
    CUSTOMER_IDENTITY_AGGS,
    MASTER_TABLES,
    enrich,
    requires_shuffle,
    with_customer_identity,
)
from paywarden.sources.schemas import RISK_FLAGS
from paywarden.sources.tables import Tables


@dataclass(frozen=True)
class Rule:
    """A scoring rule that adds points and a reason code when its condition is true. A null condition never fires."""

    code: str
    points: int
    condition: str


# Merchant categories that add points regardless of the merchant's own risk flag.
SENSITIVE_CATEGORIES = ("Crypto Exchange", "Gambling", "Money Transfer")
ELEVATED_CATEGORIES = ("Cash Withdrawal", "Luxury Goods")

# The default rule set, in the order reason codes are reported.
RULES = (
    Rule("WATCHLIST_MATCH", 35, "watchlist_match_flag = 1"),
    Rule("PEP_CUSTOMER", 25, "pep_flag = 1 OR customer_master_pep_flag = 1"),
    Rule("KYC_ISSUE", 20, "kyc_issue_flag = 1"),
    Rule("HIGH_RISK_COUNTRY", 18, "high_risk_country_flag = 1"),
    Rule("HIGH_RISK_MERCHANT_CATEGORY", 18, "high_risk_category_flag = 1"),
    Rule("HIGH_AMOUNT_TRANSACTION", 15, "high_amount_flag = 1"),
    Rule("VERY_HIGH_AMOUNT", 15, "amount >= 5000"),
    Rule("EXTREME_AMOUNT", 10, "amount >= 10000"),
    Rule("CROSS_BORDER_TRANSACTION", 10, "cross_border_flag = 1"),
    Rule("UNUSUAL_HOUR_ACTIVITY", 10, "unusual_hour_flag = 1"),
    Rule(
        "SENSITIVE_MERCHANT_CATEGORY",
        10,
        is_in("merchant_category", SENSITIVE_CATEGORIES),
    ),
    Rule(
        "ELEVATED_MERCHANT_CATEGORY", 6, is_in("merchant_category", ELEVATED_CATEGORIES)
    ),
    Rule("CHANNEL_MONITORING_FLAG", 5, "channel IN ('ATM', 'API')"),
    Rule("NON_STANDARD_TRANSACTION_STATUS", 5, "status IN ('Failed', 'Reversed')"),
    Rule(
        "HIGH_AMOUNT_CROSS_BORDER_COMBINATION",
        8,
        "high_amount_flag = 1 AND cross_border_flag = 1",
    ),
    Rule(
        "WATCHLIST_CROSS_BORDER_COMBINATION",
        10,
        "watchlist_match_flag = 1 AND cross_border_flag = 1",
    ),
    Rule("PEP_HIGH_AMOUNT_COMBINATION", 10, "pep_flag = 1 AND high_amount_flag = 1"),
)
DEFAULT_RULE_REASON = "NO_MAJOR_RULE_TRIGGERED"
MAX_RULES = 63

# The only master table whose detail columns the rules depend on.
SCORED_DETAILS = ("customers",)

# Transaction columns included in every type of transaction alert.
ALERT_CONTEXT_COLUMNS = (
    "transaction_id",
    "transaction_timestamp",
    "customer_id",
    "full_name",
    "account_id",
    "merchant_id",
    "merchant_name",
    "merchant_category",
    "amount",
    "currency",
    "channel",
    "status",
    "suspicious_label",
    "rule_based_risk_score",
    "risk_band",
)

RISK_SORT_ORDER = ("rule_based_risk_score DESC", "amount DESC")
CUSTOMER_RISK_SORT_ORDER = (
    "customer_rule_based_risk_score DESC",
    "alert_count DESC",
    "total_transaction_amount DESC",
    "customer_id",
)
ALERT_IDS = SequentialIdGenerator(
    "alert_id",
    prefix="RISK-ALERT-",
    digits=6,
    order=(
        *RISK_SORT_ORDER,
        "transaction_id",
        "customer_id",
        "account_id",
        "merchant_id",
        "reason_codes",
    ),
)

CUSTOMER_AGG_SPEC = AggregateSpec(
    key="customer_id",
    maxima={
        "max_transaction_amount": "amount",
        "max_transaction_risk_score": "rule_based_risk_score",
    },
    sums={
        "row_count": "1",
        "transaction_count": flag("transaction_id IS NOT NULL"),
        "amount_count": flag("amount IS NOT NULL"),
        "amount_cents": to_cents("coalesce(amount, 0D)"),
        "score_sum": "rule_based_risk_score",
        "alert_count": "should_create_alert",
        "critical_transaction_count": flag("risk_band = 'Critical'"),
        "high_transaction_count": flag("risk_band = 'High'"),
        "medium_transaction_count": flag("risk_band = 'Medium'"),
        "watchlist_match_count": "watchlist_match_flag",
        "suspicious_label_count": "coalesce(suspicious_label, 0)",
    },
)


def score_transactions(
    transactions_df: DataFrame, rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """Add the risk score, band, priority and reason codes to flagged transactions (batch or streaming).

    The score is the sum of the points of the rules that fire, capped at 100. Master data is optional: without
    it, the transaction's own `pep_flag` is the only indicator of a politically exposed person.
    """
    if "customer_master_pep_flag" not in transactions_df.columns:
        transactions_df = transactions_df.selectExpr(
            "*", "0 AS customer_master_pep_flag"
        )
    if len(rules) > MAX_RULES:
        raise ValueError(f"A rule book may hold at most {MAX_RULES} rules")

    # Evaluate each condition once into the `_fired` bitmask to keep the generated code small enough to compile.
    rule_masks = {rule: f"{1 << index}L" for index, rule in enumerate(rules)}
    bitmask_expr = " | ".join(
        f"IF({rule.condition}, {rule_masks[rule]}, 0L)" for rule in rules
    )
    points_expr = " + ".join(
        f"{rule.points} * bit_count(_fired & {rule_masks[rule]})" for rule in rules
    )
    reason_conditions = {
        rule.code: f"_fired & {rule_masks[rule]} > 0" for rule in rules
    } | {DEFAULT_RULE_REASON: "_fired = 0"}
    evaluated_df = with_pushdown_barrier(transactions_df, "_fired", bitmask_expr)
    return with_pushdown_barrier(
        evaluated_df, "rule_based_risk_score", f"least({points_expr}, 100)"
    ).select(
        F.expr("* EXCEPT (_fired)"),
        *aliased_columns(
            risk_band=RULE_THRESHOLDS.band("rule_based_risk_score"),
            alert_priority=RULE_THRESHOLDS.priority("rule_based_risk_score", NO_ALERT),
            should_create_alert=flag(RULE_THRESHOLDS.alerts("rule_based_risk_score")),
            reason_codes=concat_matching_labels(reason_conditions, CODE_SEPARATOR),
            reason_count="greatest(bit_count(_fired), 1)",
        ),
    )


def build_scores_for_storage(
    sources: Tables, details: Collection[str] = MASTER_TABLES
) -> DataFrame:
    """Enrich and score the source transactions, partitioned across cores so they can be written in parallel."""
    transactions_df = sources["bank_transactions"]
    needs_shuffle = requires_shuffle(sources)
    return score_transactions(
        enrich(
            (
                transactions_df
                if needs_shuffle
                else repartition_small_scan(transactions_df)
            ),
            sources,
            details,
            needs_shuffle,
        )
    )


def filter_alerts(scored_df: DataFrame) -> DataFrame:
    """Return the rows that require an alert, with any available evidence columns. Use `ALERT_IDS` to assign ids."""
    alert_columns = (
        *ALERT_CONTEXT_COLUMNS,
        "alert_priority",
        "reason_codes",
        "watchlist_match_flag",
        *RISK_FLAGS,
        "scored_at",
    )
    return scored_df.filter("should_create_alert = 1").selectExpr(
        *(name for name in alert_columns if name in scored_df.columns)
    )


def route_alerts(alerts_df: DataFrame, phrases: Phrasebook) -> DataFrame:
    """Mark the alerts as open and assign an owner and recommended action by risk band."""
    return alerts_df.select(
        "*",
        *aliased_columns(
            alert_type="'Rule-Based Transaction Risk'",
            alert_status="'Open'",
            alert_owner=translate("risk_band", ALERT_OWNERS),
            recommended_action=phrases.phrase("rule", "risk_band"),
        ),
    )


def aggregate_by_customer(scored_df: DataFrame) -> DataFrame:
    """Compute mergeable aggregates per customer id, including ids missing from the master data."""
    return CUSTOMER_AGG_SPEC.of(scored_df.filter("customer_id IS NOT NULL"))


def with_customer_scores(aggregates_df: DataFrame) -> DataFrame:
    """Add averages, the customer score, its band and the review priority to the output of `aggregate_by_customer`.

    The maximum and average transaction scores form the base score. Points for repeated alerts and watchlist
    matches are capped, so volume alone does not make a customer critical.
    """
    points_expr = f"""
        0.45 * max_transaction_risk_score + 0.25 * {to_decimal("average_transaction_risk_score")}
        + 2 * least(alert_count, 10) + 4 * least(watchlist_match_count, 5)
        + 3 * least(critical_transaction_count, 5) + 2 * least(high_transaction_count, 5)"""
    return aggregates_df.select(
        "*",
        *aliased_columns(
            total_transaction_amount=from_cents("amount_cents"),
            average_transaction_amount=divide_cents("amount_cents", "amount_count"),
            average_transaction_risk_score=divide_cents("100 * score_sum", "row_count"),
            customer_rule_based_risk_score=capped_score(points_expr),
            customer_risk_band=RULE_THRESHOLDS.band("customer_rule_based_risk_score"),
            customer_review_priority=RULE_THRESHOLDS.priority(
                "customer_rule_based_risk_score", NO_REVIEW
            ),
        ),
    )


def score_customers(scored_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Return one risk profile for each customer that has transactions."""
    return build_customer_profiles(aggregate_by_customer(scored_df), customers_df)


def build_customer_profiles(
    aggregates_df: DataFrame, customers_df: DataFrame
) -> DataFrame:
    """Add scores and identity columns to the customer aggregates, which are retained for incremental updates."""
    return with_customer_identity(
        with_customer_scores(aggregates_df), customers_df, *CUSTOMER_IDENTITY_AGGS
    )


def compute_band_changes(
    previous_profiles_df: DataFrame, current_profiles_df: DataFrame
) -> DataFrame:
    """Return every customer in either snapshot with their previous alert count, score and band, and `band_change`."""
    previous_df = previous_profiles_df.select(
        "customer_id",
        *aliased_columns(
            previous_alert_count="alert_count",
            previous_risk_score="customer_rule_based_risk_score",
            previous_risk_band="customer_risk_band",
        ),
    )
    previous_rank, current_rank = (
        ordinal_position(band, RISK_BANDS[::-1])
        for band in ("previous_risk_band", "customer_risk_band")
    )
    change_conditions = {
        "new": "previous_risk_band IS NULL",
        "gone": "customer_risk_band IS NULL",
        "up": f"{current_rank} > {previous_rank}",
        "down": f"{current_rank} < {previous_rank}",
    }
    return previous_df.join(current_profiles_df, "customer_id", "full").select(
        "*",
        *aliased_columns(band_change=first_matching_label(change_conditions, "same")),
    )


def summarize_by_transaction_band(scored_df: DataFrame) -> DataFrame:
    """Return the transaction count, total amount and average score per risk band."""
    return scored_df.groupBy("risk_band", "alert_priority").agg(
        *aliased_columns(
            transaction_count="count(*)",
            total_amount=exact_sum("amount"),
            average_risk_score=mean("rule_based_risk_score"),
        )
    )


def summarize_by_customer_band(customer_scores_df: DataFrame) -> DataFrame:
    """Return the customer count, average score and total alerts per customer risk band."""
    return customer_scores_df.groupBy(
        "customer_risk_band", "customer_review_priority"
    ).agg(
        *aliased_columns(
            customer_count="count(*)",
            average_customer_score=mean("customer_rule_based_risk_score"),
            total_alerts="sum(alert_count)",
        )
    )


def top_transactions_per_band(
    scored_df: DataFrame, min_amount: float = 0.0, limit: int = 100
) -> DataFrame:
    """Return the highest-scoring transactions per risk band with an amount of at least `min_amount`."""
    id_columns = ("transaction_id", "customer_id", "merchant_id")
    eligible_df = scored_df.filter(scored_df["amount"] >= min_amount).select(
        "risk_band", *id_columns, "amount", "rule_based_risk_score", "reason_codes"
    )
    return top_n_per_group(
        eligible_df, "risk_band", (*RISK_SORT_ORDER, *id_columns, "reason_codes"), limit
    )


def most_common_reason_combinations(scored_df: DataFrame, limit: int = 25) -> DataFrame:
    """Return the rule combinations that raise the most alerts, as a starting point for rule tuning."""
    combinations_df = (
        scored_df.filter("should_create_alert = 1")
        .groupBy("reason_codes")
        .agg(
            *aliased_columns(
                transaction_count="count(*)",
                average_risk_score=mean("rule_based_risk_score"),
                total_amount=exact_sum("amount"),
            )
        )
    )
    return top_n(combinations_df, ("transaction_count DESC", "reason_codes"), limit)
