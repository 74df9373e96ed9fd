"""Transfer graph analysis: account flows, reciprocal pairs, and outbound and inbound hubs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from paywarden.functions.exact import capped_score, to_decimal, exact_sum_or_zero
from paywarden.functions.expressions import literal, aliased_columns
from paywarden.functions.wording import Phrasebook
from paywarden.operators.frames import coerce_columns, union_all
from paywarden.operators.joins import lookup_join, salted_lookup_joins
from paywarden.operators.lineage import checkpointed
from paywarden.operators.ordering import SequentialIdGenerator
from paywarden.operators.quantiles import SKETCH_ACCURACY, exact_quantiles
from paywarden.session import run_concurrently

# A hub is at or above this quantile of all accounts. Qualifying by activity also requires the minimum below.
HUB_QUANTILE = 0.95
MIN_HUB_ACTIVITY = 5

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
DISTINCT_SKETCH_BITS = 14

PATTERN_IDS = SequentialIdGenerator(
    "pattern_id",
    prefix="GRAPH-PATTERN-",
    digits=6,
    order=(
        "pattern_risk_score DESC",
        "total_amount DESC",
        "transfer_count DESC",
        "pattern_type",
        "source_account_id",
        "destination_account_id",
    ),
)

_ENDPOINTS = ("source", "destination")
_PARTY_COLUMNS = (
    "source_account_id",
    "destination_account_id",
    "source_customer_id",
    "destination_customer_id",
)
_FLOW_MERGE_AGGS = {
    "transfer_count": "sum(transfer_count)",
    "total_amount": exact_sum_or_zero("total_amount"),
    "max_amount": "max(max_amount)",
}


@dataclass(frozen=True)
class HubSpec:
    """Defines a hub type: its transfer endpoint and the `activity` metric that, besides amount, can qualify it."""

    pattern_type: str
    end: str
    other_end: str
    activity: str
    points_per_activity: int
    measure_names: tuple[str, str]


OUTBOUND_HUB = HubSpec(
    "HIGH_OUTBOUND_TRANSFER_HUB",
    end="source",
    other_end="destination",
    activity="transfer_count",
    points_per_activity=1,
    measure_names=("outbound_count", "outbound_amount"),
)
INBOUND_HUB = HubSpec(
    "HIGH_INBOUND_COLLECTION_HUB",
    end="destination",
    other_end="source",
    activity="unique_sources",
    points_per_activity=4,
    measure_names=("inbound_sources", "inbound_amount"),
)


def with_owners(transfers_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Join the source and destination account owners. Duplicate account rows fan out the matching transfers."""
    return salted_lookup_joins(
        transfers_df,
        [_build_owner_lookup(accounts_df, endpoint) for endpoint in _ENDPOINTS],
    )


def _build_owner_lookup(accounts_df: DataFrame, endpoint: str) -> tuple[DataFrame, str]:
    """Return the account-to-owner lookup with columns prefixed by `endpoint`, and its join key."""
    join_key = f"{endpoint}_account_id"
    return (
        accounts_df.selectExpr(
            f"account_id AS {join_key}", f"customer_id AS {endpoint}_customer_id"
        ),
        join_key,
    )


def _deduplicate_owners(accounts_df: DataFrame) -> DataFrame:
    """Keep the smallest customer id per account, dropping accounts that have no owner."""
    return (
        accounts_df.filter("customer_id IS NOT NULL")
        .groupBy("account_id")
        .agg(*aliased_columns(customer_id="min(customer_id)"))
    )


def aggregate_account_flows(
    transfers_df: DataFrame, accounts_df: DataFrame
) -> DataFrame:
    """Return the count and total amount of outgoing and incoming transfers for each account in the master data."""
    legs_df = transfers_df.selectExpr(
        "stack(2, source_account_id, 'outgoing', destination_account_id, 'incoming') AS (account_id, role)",
        "amount",
    )
    agg_exprs = {}
    for role in ("outgoing", "incoming"):
        agg_exprs[f"{role}_transfer_count"] = f"count_if(role = '{role}')"
        agg_exprs[f"{role}_transfer_amount"] = exact_sum_or_zero(
            f"IF(role = '{role}', amount, NULL)"
        )
    return (
        union_all([legs_df, accounts_df.selectExpr("account_id", "'master' AS role")])
        .groupBy("account_id")
        .agg(*aliased_columns(**agg_exprs, known="bool_or(role = 'master')"))
        .filter("known")
        .drop("known")
    )


def aggregate_pair_flows(transfers_df: DataFrame) -> DataFrame:
    """Aggregate transfers by source and destination account. All pattern detection uses these aggregates."""
    return transfers_df.groupBy("source_account_id", "destination_account_id").agg(
        *aliased_columns(
            transfer_count="count(*)",
            total_amount=exact_sum_or_zero("amount"),
            max_amount="max(amount)",
        )
    )


def find_reciprocal_pairs(flows_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Find account pairs that pay each other, smaller id first, using a group-by instead of a self-join."""
    endpoint_columns = "source_account_id, destination_account_id"
    pairs_df = (
        flows_df.filter("source_account_id <> destination_account_id")
        .groupBy(
            *aliased_columns(
                source_account_id=f"least({endpoint_columns})",
                destination_account_id=f"greatest({endpoint_columns})",
            )
        )
        .agg(*aliased_columns(**_FLOW_MERGE_AGGS, directions="count(*)"))
        .filter("directions = 2")
    )
    points_expr = f"40 + 2 * least(transfer_count, 20) + least({to_decimal('total_amount')} / 1000, 40)"
    owners_df = _deduplicate_owners(accounts_df)
    for endpoint in _ENDPOINTS:
        pairs_df = lookup_join(pairs_df, *_build_owner_lookup(owners_df, endpoint))
    return pairs_df.selectExpr(
        *_PARTY_COLUMNS,
        *_FLOW_MERGE_AGGS,
        f"{capped_score(points_expr)} AS pattern_risk_score",
    )


def _aggregate_account_activity(
    flows_df: DataFrame, accounts_df: DataFrame, hub_spec: HubSpec
) -> DataFrame:
    """Aggregate transfer metrics per account at the hub's endpoint, keeping only accounts that have an owner."""
    counterparty_agg = {
        f"unique_{hub_spec.other_end}s": f"count({hub_spec.other_end}_account_id)"
    }
    activity_df = flows_df.groupBy(f"{hub_spec.end}_account_id").agg(
        *aliased_columns(**_FLOW_MERGE_AGGS, **counterparty_agg)
    )
    return lookup_join(
        activity_df,
        *_build_owner_lookup(_deduplicate_owners(accounts_df), hub_spec.end),
        "inner",
    )


def find_hubs(
    flows_df: DataFrame, accounts_df: DataFrame, hub_spec: HubSpec
) -> DataFrame:
    """Find accounts whose activity or amount is at or above the exact 0.95 quantile of accounts at that endpoint."""
    activity_df = checkpointed(
        _aggregate_account_activity(flows_df, accounts_df, hub_spec)
    )
    thresholds = exact_quantiles(
        activity_df, [hub_spec.activity, "total_amount"], HUB_QUANTILE
    )
    is_high_activity, is_high_amount = (
        quantile.reached_by(measure) for measure, quantile in thresholds.items()
    )
    activity_points_expr = (
        f"least({hub_spec.points_per_activity} * {hub_spec.activity}, 30)"
    )
    points_expr = (
        f"35 + {activity_points_expr} + least({to_decimal('total_amount')} / 1500, 35)"
    )
    return activity_df.filter(
        f"({is_high_activity} AND {hub_spec.activity} >= {MIN_HUB_ACTIVITY}) OR {is_high_amount}"
    ).selectExpr(
        f"{hub_spec.end}_account_id",
        f"{hub_spec.end}_customer_id",
        "transfer_count",
        f"unique_{hub_spec.other_end}s",
        "total_amount",
        "max_amount",
        f"{capped_score(points_expr)} AS pattern_risk_score",
    )


def find_patterns(transfers_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Union reciprocal pairs and both hub types into a common schema. Use `PATTERN_IDS` to assign their ids."""
    flows_df = checkpointed(aggregate_pair_flows(transfers_df))
    detectors = {
        "RECIPROCAL_TRANSFERS": lambda: checkpointed(
            find_reciprocal_pairs(flows_df, accounts_df)
        ),
        OUTBOUND_HUB.pattern_type: lambda: find_hubs(
            flows_df, accounts_df, OUTBOUND_HUB
        ),
        INBOUND_HUB.pattern_type: lambda: find_hubs(flows_df, accounts_df, INBOUND_HUB),
    }
    results = zip(
        detectors, run_concurrently(transfers_df.sparkSession, detectors.values())
    )
    patterns_df = union_all(
        df.selectExpr(f"{literal(pattern_type)} AS pattern_type", "*")
        for pattern_type, df in results
    )
    return coerce_columns(patterns_df, dict.fromkeys(_PARTY_COLUMNS, "")).select(
        "pattern_type", *_PARTY_COLUMNS, *_FLOW_MERGE_AGGS, "pattern_risk_score"
    )


def describe_patterns(patterns_df: DataFrame, phrases: Phrasebook) -> DataFrame:
    """Add an explanation and a recommended action to each pattern."""
    return patterns_df.select(
        "*",
        *aliased_columns(
            pattern_explanation=phrases.phrase("pattern", "pattern_type"),
            recommended_action=phrases.phrase("pattern_action", "pattern_type"),
        ),
    )


def estimate_hub_thresholds(flows_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Approximate the four hub detection thresholds in a single pass, with a rank error of at most 0.01%."""

    def threshold_expr(measure: str) -> str:
        return f"CAST(percentile_approx({measure}, {HUB_QUANTILE}, {SKETCH_ACCURACY}) AS DOUBLE)"

    def estimate_thresholds(hub_spec: HubSpec) -> DataFrame:
        agg_columns = aliased_columns(
            accounts="count(*)",
            busy=threshold_expr(hub_spec.activity),
            rich=threshold_expr("total_amount"),
        )
        activity_label, amount_label = map(literal, hub_spec.measure_names)
        unpivot_expr = f"stack(2, {activity_label}, accounts, busy, {amount_label}, accounts, rich) AS (measure, account_count, threshold)"
        return (
            _aggregate_account_activity(flows_df, accounts_df, hub_spec)
            .agg(*agg_columns)
            .selectExpr(unpivot_expr)
        )

    return estimate_thresholds(OUTBOUND_HUB).union(estimate_thresholds(INBOUND_HUB))


def estimate_payer_counts(
    transactions_df: DataFrame, transfers_df: DataFrame
) -> DataFrame:
    """Approximate the number of distinct payer accounts for each merchant and destination account.

    Only HyperLogLog sketches are shuffled: at most a few kilobytes per payee and task, regardless of payer count.
    """
    payments_df = transactions_df.selectExpr(
        "'Merchant' AS node_type", "merchant_id AS node_id", "account_id AS payer"
    )
    payments_df = payments_df.union(
        transfers_df.selectExpr(
            "'Account'", "destination_account_id", "source_account_id"
        )
    )
    # Hash the payers because the sketch ignores empty strings.
    sketch = f"hll_sketch_agg(IF(payer IS NULL, NULL, xxhash64(payer)), {DISTINCT_SKETCH_BITS})"
    # A merged sketch is estimated from its registers alone, so the self-union makes the result independent of row order.
    return (
        payments_df.filter("node_id IS NOT NULL")
        .groupBy("node_type", "node_id")
        .agg(
            *aliased_columns(
                row_count="count(*)",
                payer_count=f"hll_sketch_estimate(hll_union({sketch}, {sketch}))",
            )
        )
    )
