"""Build the customer, account and merchant graph, and find its central entities and risk clusters.

Input transactions may have model scores, rule scores only, or no scores; missing scores default to 0.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from paywarden.functions.exact import (
    capped_score,
    to_cents,
    to_decimal,
    from_cents,
    mean,
    divide_cents,
    exact_sum_or_zero,
)
from paywarden.functions.expressions import (
    first_matching_label,
    flag,
    literal,
    aliased_columns,
)
from paywarden.functions.grading import (
    COMBINED_THRESHOLDS,
    PERCENTILE_THRESHOLDS,
    RULE_THRESHOLDS,
)
from paywarden.functions.wording import CODE_SEPARATOR
from paywarden.operators.components import connected_components
from paywarden.operators.degrees import degrees
from paywarden.operators.frames import coerce_columns, union_all
from paywarden.operators.joins import hint_sort_merge
from paywarden.operators.lineage import checkpointed
from paywarden.operators.ordering import SequentialIdGenerator, top_n_per_group
from paywarden.operators.pagerank import pagerank
from paywarden.operators.quantiles import exact_quantiles
from paywarden.operators.tally import AggregateSpec
from paywarden.plans.enrichment import build_enriched_transactions
from paywarden.session import run_concurrently
from paywarden.sources.tables import Tables

# Maps each node type to its (master table, id column, label column). An id in several tables gets the first type.
NODE_TYPES = {
    "Customer": ("customers", "customer_id", "full_name"),
    "Account": ("accounts", "account_id", "account_id"),
    "Merchant": ("merchants", "merchant_id", "merchant_name"),
}
EDGE_TYPES = ("OWNS_ACCOUNT", "TRANSACTS_WITH", "TRANSFERS_TO")

CENTRALITY_QUANTILE = 0.95
TOP_NODES_PER_CLUSTER = 10

RISKY_ENTITY_ACTION = (
    "Go through this entity's payments and those of its closest links."
)
CONNECTED_ENTITY_ACTION = (
    "Keep watching this entity: many links or much money run through it."
)

# Sorting by `edge_type` matches the order of `EDGE_TYPES`, which is alphabetical.
EDGE_IDS = SequentialIdGenerator(
    "edge_id",
    prefix="EDGE-",
    digits=8,
    order=("edge_type", "source_node_id", "target_node_id"),
)
CLUSTER_IDS = SequentialIdGenerator(
    "cluster_id", prefix="GRAPH-CLUSTER-", digits=5, order=("component_id",)
)
CENTRAL_ENTITY_IDS = SequentialIdGenerator(
    "centrality_case_id",
    prefix="CENTRALITY-",
    digits=6,
    order=(
        "graph_priority_score DESC",
        "total_degree DESC",
        "node_risk_score DESC",
        "node_id",
    ),
)

_MAX_SCORE_COLUMNS = {
    f"max_{name}": name
    for name in ("rule_based_risk_score", "anomaly_score_percentile")
}
NODE_AGG_SPEC = AggregateSpec(
    key="node_id",
    within=["node_type"],
    maxima=_MAX_SCORE_COLUMNS,
    sums={
        "transaction_count": flag("transaction_id IS NOT NULL"),
        "amount_cents": to_cents("coalesce(amount, 0D)"),
        "alert_count": flag(RULE_THRESHOLDS.alerts("rule_based_risk_score")),
        "suspicious_label_count": "coalesce(suspicious_label, 0)",
        "ml_alert_count": flag(
            PERCENTILE_THRESHOLDS.alerts("anomaly_score_percentile")
        ),
    },
)
EDGE_AGG_SPEC = AggregateSpec(
    key="target",
    within=["edge_type", "source"],
    maxima=_MAX_SCORE_COLUMNS,
    sums={
        "row_count": "1",
        "id_count": flag("record_id IS NOT NULL"),
        "amount_cents": to_cents("coalesce(amount, 0D)"),
    },
)

_SCORE_DEFAULTS = {"rule_based_risk_score": 0, "anomaly_score_percentile": 0.0}
_HAS_BOTH_ENDPOINTS = "source IS NOT NULL AND target IS NOT NULL"
_IS_HIGH_RISK = "node_risk_band IN ('High', 'Critical')"


def get_master_node_ids(master_tables: Tables) -> DataFrame:
    """Return every non-null `node_id` in the master tables with its type and label. Ids are not deduplicated."""
    return union_all(
        master_tables[table].selectExpr(
            f"{key} AS node_id", f"'{node_type}' AS kind", f"{label} AS label"
        )
        for node_type, (table, key, label) in NODE_TYPES.items()
    ).filter("node_id IS NOT NULL")


def build_nodes(transactions: DataFrame, master_tables: Tables) -> DataFrame:
    """Build one risk-scored node per id in the master tables, with its transaction metrics."""
    return build_nodes_with_aggregates(transactions, master_tables).drop("amount_cents")


def build_nodes_with_aggregates(
    transactions: DataFrame, master_tables: Tables
) -> DataFrame:
    """Build the same nodes as `build_nodes`, keeping all `NODE_AGG_SPEC` aggregates for incremental updates."""
    node_type_expr = first_matching_label(
        {name: f"bool_or(kind = '{name}')" for name in NODE_TYPES}
    )
    label_cases = " ".join(
        f"WHEN '{name}' THEN min(IF(kind = '{name}', label, NULL))"
        for name in NODE_TYPES
    )
    watchlist_ids = master_tables["watchlist"].selectExpr(
        "entity_id AS node_id", "'Listing' AS kind"
    )
    entities = (
        union_all([get_master_node_ids(master_tables), watchlist_ids])
        .groupBy("node_id")
        .agg(
            *aliased_columns(
                node_type=node_type_expr,
                node_label=f"CASE {node_type_expr} {label_cases} END",
                watchlist_flag=flag(
                    f"bool_or(kind = 'Listing') AND {node_type_expr} <> 'Account'"
                ),
            )
        )
        .filter("node_type IS NOT NULL")
    )
    return with_node_metrics(entities, NODE_AGG_SPEC.of(explode_by_party(transactions)))


def explode_by_party(transactions: DataFrame) -> DataFrame:
    """Explode each transaction into three rows with the `node_type` and `node_id` of its customer, account and merchant."""
    stack_args = ", ".join(
        f"'{name}', {key}" for name, (_, key, _) in NODE_TYPES.items()
    )
    unpivot_expr = f"stack({len(NODE_TYPES)}, {stack_args}) AS (node_type, node_id)"
    return coerce_columns(transactions, _SCORE_DEFAULTS).selectExpr("*", unpivot_expr)


def with_node_metrics(entities: DataFrame, aggregates: DataFrame) -> DataFrame:
    """Join entities to their `NODE_AGG_SPEC` aggregates (0 without transactions) and add a risk score and band."""
    node_attributes = entities.select(
        "node_id", "node_type", "node_label", "watchlist_flag"
    )
    metrics = {
        "transaction_count": "transaction_count",
        "total_transaction_amount": from_cents("amount_cents"),
        **{
            name: name
            for name in (
                "max_rule_based_risk_score",
                "alert_count",
                "suspicious_label_count",
            )
        },
        **{
            name: name
            for name in (
                "max_anomaly_score_percentile",
                "ml_alert_count",
                "amount_cents",
            )
        },
    }
    score_expr = f"""
        0.45 * max_rule_based_risk_score + 0.35 * {to_decimal("max_anomaly_score_percentile")} + 10 * watchlist_flag
        + 1.5 * least(alert_count, 10) + 1.5 * least(ml_alert_count, 10) + least(suspicious_label_count, 10)"""
    risk_columns = aliased_columns(
        node_risk_score=capped_score(score_expr),
        node_risk_band=COMBINED_THRESHOLDS.band("node_risk_score"),
    )
    return (
        node_attributes.join(
            hint_sort_merge(aggregates), ["node_id", "node_type"], "left"
        )
        .selectExpr(
            *node_attributes.columns,
            *(
                f"coalesce({expression}, 0) AS {name}"
                for name, expression in metrics.items()
            ),
        )
        .select("*", *risk_columns)
    )


def build_payment_links(
    transactions: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Build one link per transaction from its account (`source`) to its merchant (`target`), dropping null endpoints."""
    links = coerce_columns(transactions, _SCORE_DEFAULTS).selectExpr(
        "'TRANSACTS_WITH' AS edge_type",
        "account_id AS source",
        "merchant_id AS target",
        "transaction_id AS record_id",
        "amount",
        *_SCORE_DEFAULTS,
        *passthrough_columns,
    )
    return links.filter(_HAS_BOTH_ENDPOINTS)


def build_all_links(transactions: DataFrame, tables: Tables) -> DataFrame:
    """Union the ownership, payment and transfer links, dropping those with a null `source` or `target`."""
    ownership_type, _, transfer_type = map(literal, EDGE_TYPES)
    ownership_links = tables["accounts"].selectExpr(
        f"{ownership_type} AS edge_type",
        "customer_id AS source",
        "account_id AS target",
    )
    transfer_links = tables["account_transfers"].selectExpr(
        f"{transfer_type} AS edge_type",
        "source_account_id AS source",
        "destination_account_id AS target",
        "transfer_id AS record_id",
        "amount",
    )
    return union_all(
        [ownership_links, build_payment_links(transactions), transfer_links]
    ).filter(_HAS_BOTH_ENDPOINTS)


def build_edges(transactions: DataFrame, tables: Tables) -> DataFrame:
    """Build one weighted, risk-scored edge per type, source and target. Ids are assigned separately by `EDGE_IDS`."""
    return with_edge_scores(
        EDGE_AGG_SPEC.of(build_all_links(transactions, tables))
    ).drop(*EDGE_AGG_SPEC.sums)


def with_edge_scores(aggregates: DataFrame) -> DataFrame:
    """Add count, amount and risk score to `EDGE_AGG_SPEC` rows, renaming endpoints to `source_node_id` and `target_node_id`."""
    score_expr = f"""
        0.5 * max_rule_based_risk_score + 0.35 * {to_decimal("max_anomaly_score_percentile")}
        + 0.75 * least(edge_count, 20)"""
    return (
        aggregates.withColumnsRenamed(
            {"source": "source_node_id", "target": "target_node_id"}
        )
        .selectExpr(
            f"* EXCEPT ({', '.join(_MAX_SCORE_COLUMNS)})",
            "IF(edge_type = 'OWNS_ACCOUNT', 1, id_count) AS edge_count",
            f"{from_cents('amount_cents')} AS total_amount",
            *(f"coalesce({name}, 0) AS {name}" for name in _MAX_SCORE_COLUMNS),
        )
        .selectExpr("*", f"{capped_score(score_expr)} AS edge_risk_score")
    )


def edges_to_links(edges: DataFrame) -> DataFrame:
    """Convert edges to the schema that the graph operators expect, weighted by amount."""
    return edges.selectExpr(
        "source_node_id AS source", "target_node_id AS target", "total_amount AS weight"
    )


def build_weighted_links(tables: Tables) -> DataFrame:
    """Build the links of `build_edges` without risk scores, so neither rules nor master data details are read."""
    return edges_to_links(
        build_edges(build_enriched_transactions(tables, details=()), tables)
    )


def build_transfer_network(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Return the vertices and links of the ownership and transfer graph, excluding merchants as they connect most nodes."""
    pairs = tables["accounts"].selectExpr("customer_id AS one", "account_id AS other")
    pairs = pairs.union(
        tables["account_transfers"].select(
            "source_account_id", "destination_account_id"
        )
    )
    # A pair with one null endpoint becomes a self-loop, which keeps the other endpoint as a vertex.
    links = pairs.selectExpr(
        "coalesce(one, other) AS source", "coalesce(other, one) AS target"
    )
    vertices = tables["customers"].selectExpr("customer_id AS node_id")
    return vertices.filter("node_id IS NOT NULL"), links.filter("source IS NOT NULL")


def compute_graph_metrics(
    nodes: DataFrame,
    links: DataFrame,
    with_components: bool = True,
    pagerank_fn: Callable[[DataFrame, DataFrame], DataFrame] = pagerank,
) -> DataFrame:
    """Return checkpointed vertices with their node attributes, degrees, PageRank, component and priority score.

    An edge endpoint missing from the master tables becomes a vertex with a null `node_type` and no score. Both
    inputs are scanned several times and should be materialized or checkpointed.
    """
    operators = [
        degrees,
        pagerank_fn,
        *([connected_components] if with_components else []),
    ]
    vertices = nodes
    for metric_df in run_concurrently(
        nodes.sparkSession, (partial(operator, nodes, links) for operator in operators)
    ):
        vertices = vertices.join(hint_sort_merge(metric_df), "node_id", "right")
    score_expr = (
        "0.60 * node_risk_score + 20 * degree_centrality + 200 * pagerank_score"
    )
    priority_expr = f"IF(node_type IS NULL, NULL, {capped_score(score_expr)})"
    return checkpointed(
        vertices.selectExpr("*", f"{priority_expr} AS graph_priority_score")
    )


def filter_known_nodes(vertices: DataFrame) -> DataFrame:
    """Return the vertices that exist in a master table."""
    return vertices.filter("node_type IS NOT NULL")


def find_central_entities(vertices: DataFrame) -> DataFrame:
    """Return high-risk nodes and the top 5% by degree or priority. Ids are assigned separately by `CENTRAL_ENTITY_IDS`."""
    nodes = filter_known_nodes(vertices)
    cutoffs = exact_quantiles(
        nodes, ["total_degree", "graph_priority_score"], CENTRALITY_QUANTILE
    )
    cutoff_conditions = [
        quantile.reached_by(metric) for metric, quantile in cutoffs.items()
    ]
    action_expr = first_matching_label(
        {RISKY_ENTITY_ACTION: _IS_HIGH_RISK}, CONNECTED_ENTITY_ACTION
    )
    return nodes.filter(" OR ".join([*cutoff_conditions, _IS_HIGH_RISK])).selectExpr(
        "*", f"{action_expr} AS recommended_action"
    )


def top_nodes_per_component(
    vertices: DataFrame, limit: int = TOP_NODES_PER_CLUSTER
) -> DataFrame:
    """Return the top `limit` nodes by priority in each connected component, including the giant component."""
    output_columns = (
        "component_id",
        "node_id",
        "node_type",
        "node_risk_score",
        "graph_priority_score",
    )
    sort_order = ("graph_priority_score DESC", "node_risk_score DESC", "node_id")
    return top_n_per_group(
        filter_known_nodes(vertices).select(*output_columns),
        "component_id",
        sort_order,
        limit,
    )


def build_risk_clusters(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """Build scored clusters that list their top nodes. Cluster ids are assigned separately by `CLUSTER_IDS`."""
    ranked_ids_expr = "sort_array(collect_list(struct(position, node_id))).node_id"
    top_nodes = (
        top_nodes_per_component(vertices)
        .groupBy("component_id")
        .agg(*aliased_columns(leaders=ranked_ids_expr))
    )
    return (
        score_clusters(vertices, links)
        .join(top_nodes, "component_id", "left")
        .selectExpr(
            "* EXCEPT (leaders)",
            f"concat_ws({literal(CODE_SEPARATOR)}, leaders) AS top_priority_nodes",
        )
    )


def score_clusters(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """Compute the size, node type counts, total amount and risk score of each connected component.

    Edges are pre-aggregated by source, so a high-degree node contributes only one row to the join.
    """
    outgoing_totals = links.groupBy(*aliased_columns(node_id="source")).agg(
        *aliased_columns(edges="count(*)", sent=exact_sum_or_zero("weight"))
    )
    metrics = {
        "node_count": "count(*)",
        "edge_count": "coalesce(sum(edges), 0)",
        **{
            f"{name.lower()}_count": f"count_if(node_type = '{name}')"
            for name in NODE_TYPES
        },
        "watchlist_node_count": "count_if(watchlist_flag = 1)",
        "high_risk_node_count": f"count_if({_IS_HIGH_RISK})",
        "max_node_risk_score": "coalesce(max(node_risk_score), 0D)",
    }
    intermediate_aggs = {
        "risk_sum": f"coalesce(sum({to_cents('node_risk_score')}), 0)",
        "scored_nodes": "greatest(count(node_risk_score), 1)",
        "total_edge_amount": exact_sum_or_zero("sent"),
    }
    joined_df = vertices.join(hint_sort_merge(outgoing_totals), "node_id", "left")
    component_totals = joined_df.groupBy("component_id").agg(
        *aliased_columns(**metrics, **intermediate_aggs)
    )

    unrounded_average = "CAST(CAST(risk_sum AS DECIMAL(19, 0)) / (100 * scored_nodes) AS DECIMAL(28, 18))"
    score_expr = f"""
        0.45 * {to_decimal("max_node_risk_score")} + 0.20 * {unrounded_average}
        + 6 * least(watchlist_node_count, 5) + 2 * least(high_risk_node_count, 10) + 0.2 * least(node_count, 50)"""
    return component_totals.select(
        "component_id",
        *metrics,
        *aliased_columns(
            average_node_risk_score=divide_cents("risk_sum", "scored_nodes"),
            total_edge_amount="total_edge_amount",
            cluster_risk_score=capped_score(score_expr),
            cluster_risk_band=COMBINED_THRESHOLDS.band("cluster_risk_score"),
        ),
    )


def summarize_entity_risk(nodes: DataFrame) -> DataFrame:
    """Aggregate entity counts, risk and degree per node type and risk band. `nodes` must include `total_degree`."""
    return nodes.groupBy("node_type", "node_risk_band").agg(
        *aliased_columns(
            entity_count="count(*)",
            average_node_risk_score=mean("node_risk_score"),
            average_total_degree=mean("total_degree"),
            watchlist_entity_count="count_if(watchlist_flag = 1)",
        )
    )


def summarize_by_cluster_band(clusters: DataFrame) -> DataFrame:
    """Aggregate cluster, node and edge counts, average risk and total amount per cluster risk band."""
    return clusters.groupBy("cluster_risk_band").agg(
        *aliased_columns(
            cluster_count="count(*)",
            average_cluster_risk_score=mean("cluster_risk_score"),
            total_nodes="sum(node_count)",
            total_edges="sum(edge_count)",
            total_watchlist_nodes="sum(watchlist_node_count)",
            total_edge_amount=exact_sum_or_zero("total_edge_amount"),
        )
    )


def summarize_by_edge_type(edges: DataFrame) -> DataFrame:
    """Aggregate the edge count, total amount and risk scores per edge type."""
    return edges.groupBy("edge_type").agg(
        *aliased_columns(
            edge_count="count(*)",
            total_amount=exact_sum_or_zero("total_amount"),
            average_edge_risk_score=mean("edge_risk_score"),
            max_edge_risk_score="max(edge_risk_score)",
        )
    )
