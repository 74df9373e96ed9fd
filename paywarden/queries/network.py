"""Entity graph queries. Except for the job, these use only rule scores, as if the anomaly model had not run."""

from pyspark.sql import DataFrame, SparkSession

from paywarden.jobs import graph as graph_job
from paywarden.jobs.network_refresh import refresh_network
from paywarden.operators.components import connected_components
from paywarden.operators.degrees import degrees
from paywarden.operators.joins import hint_sort_merge
from paywarden.operators.lineage import checkpointed, checkpointed_all
from paywarden.operators.pagerank import converged_pagerank, pagerank
from paywarden.plans import case_sources, cases, network
from paywarden.queries.analysis import AS_OF, AnalysisContext, select_columns
from paywarden.queries.prerequisites import store_model_scores
from paywarden.session import run_concurrently
from paywarden.sources import names


def graph_analytics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the graph job on stored model scores and return each node with its risk, centrality and component."""
    run = AnalysisContext(spark, folder).new_run()
    store_model_scores(run)
    graph_job.STAGE.execute(run)
    return select_columns(
        run.warehouse[names.NODES],
        """node_id node_type watchlist_flag transaction_count total_transaction_amount max_rule_based_risk_score
        alert_count suspicious_label_count max_anomaly_score_percentile ml_alert_count node_risk_score node_risk_band
        total_degree degree_centrality pagerank_score component_id graph_priority_score""",
    )


def network_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the graph, refresh it from the payment feed and return each vertex's metrics before and after."""
    run = AnalysisContext(spark, folder).new_run()
    return refresh_network(run, run.warehouse["payment_feed"])


def graph_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer, account and merchant nodes with their risk scores."""
    return _build_nodes(AnalysisContext(spark, folder)).drop(
        "max_anomaly_score_percentile", "ml_alert_count"
    )


def graph_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ownership, payment and transfer edges with their IDs, weights and risk scores."""
    return network.EDGE_IDS.assign(
        _build_edges(AnalysisContext(spark, folder)).drop(
            "max_anomaly_score_percentile"
        )
    )


def graph_edge_type_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize edge count, amount and risk by edge type."""
    return network.summarize_by_edge_type(_build_edges(AnalysisContext(spark, folder)))


def graph_degree_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the directed degrees and undirected degree centrality of each vertex."""
    return degrees(*_build_unweighted_graph(AnalysisContext(spark, folder)))


def graph_entity_risk_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize entity count, risk and degree by entity type and risk band."""
    analysis = AnalysisContext(spark, folder)
    return network.summarize_entity_risk(
        _build_nodes(analysis).join(
            degrees(*_build_unweighted_graph(analysis)), "node_id"
        )
    )


def graph_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute amount-weighted PageRank using the standard convergence criterion."""
    return pagerank(*_build_weighted_graph(AnalysisContext(spark, folder)))


def graph_pagerank_converged(spark: SparkSession, folder: str) -> DataFrame:
    """Compute amount-weighted PageRank with every score within 0.1% of the fixed point, regardless of graph size."""
    return converged_pagerank(*_build_weighted_graph(AnalysisContext(spark, folder)))


def graph_components(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the connected components of customers, accounts and merchants using all edge types."""
    return _compute_components(*_build_unweighted_graph(AnalysisContext(spark, folder)))


def transfer_network_components(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the connected components of customers and accounts using only ownership and transfer edges."""
    return _compute_components(
        *network.build_transfer_network(AnalysisContext(spark, folder).inputs)
    )


def graph_risk_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each connected component with its cluster ID, summary metrics, risk score and risk band."""
    return network.CLUSTER_IDS.assign(
        network.build_risk_clusters(
            *_build_graph_with_metrics(AnalysisContext(spark, folder))
        )
    )


def graph_cluster_band_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize cluster count, entity count and amount by cluster risk band."""
    nodes, links = _build_nodes_and_links(AnalysisContext(spark, folder))
    cluster_members = connected_components(nodes, links).join(
        hint_sort_merge(nodes), "node_id", "left"
    )
    return network.summarize_by_cluster_band(
        network.score_clusters(cluster_members, links)
    )


def cluster_top_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10 highest-priority entities in each cluster."""
    vertices, _ = _build_graph_with_metrics(AnalysisContext(spark, folder))
    columns = (
        "component_id position node_id node_type node_risk_score graph_priority_score"
    )
    return select_columns(network.top_nodes_per_component(vertices), columns)


def high_centrality_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Find entities with unusually high degree, centrality or risk, and assign them IDs."""
    vertices, _ = _build_graph_with_metrics(
        AnalysisContext(spark, folder), with_components=False
    )
    entities = select_columns(
        network.find_central_entities(vertices),
        """node_id node_type node_label node_risk_score node_risk_band total_transaction_amount
        total_degree graph_priority_score""",
    )
    return network.CENTRAL_ENTITY_IDS.assign(entities)


def entity_review_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return all central entities for each type and minimum priority score filter, with totals per list."""
    review_lists = AnalysisContext(spark, folder).reviewed(
        "entities", high_centrality_entities(spark, folder)
    )
    return review_lists.drop("rows_shown").withColumnRenamed(
        "match_count", "entity_count"
    )


def graph_case_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize central entities and risky clusters to the common case schema."""
    vertices, links = _build_graph_with_metrics(AnalysisContext(spark, folder))
    source_builders = {
        names.CENTRAL_ENTITIES: lambda: network.CENTRAL_ENTITY_IDS.assign(
            network.find_central_entities(vertices)
        ),
        names.CLUSTERS: lambda: network.CLUSTER_IDS.assign(
            network.score_clusters(vertices, links)
        ),
    }
    source_tables = dict(
        zip(source_builders, run_concurrently(spark, source_builders.values()))
    )
    cases_df = cases.open_cases(
        cases.collect_candidates(source_tables, AS_OF, case_sources.FACT_DEFAULTS),
        AS_OF,
    )
    return cases_df.select(
        "case_source_type", *case_sources.FACT_DEFAULTS, "case_age_days"
    )


def _build_nodes(analysis: AnalysisContext) -> DataFrame:
    return network.build_nodes(analysis.bare_scores, analysis.inputs)


def _build_edges(analysis: AnalysisContext) -> DataFrame:
    return network.build_edges(analysis.bare_scores, analysis.inputs)


def _build_unweighted_graph(analysis: AnalysisContext) -> tuple[DataFrame, DataFrame]:
    """Build the vertices and unweighted links. The graph topology does not depend on enrichment or scores."""
    inputs = analysis.inputs
    return network.get_master_node_ids(inputs), network.build_all_links(
        inputs["bank_transactions"], inputs
    )


def _compute_components(vertices: DataFrame, links: DataFrame) -> DataFrame:
    return connected_components(
        vertices, checkpointed(links.select("source", "target").distinct())
    )


def _build_weighted_graph(analysis: AnalysisContext) -> tuple[DataFrame, DataFrame]:
    return network.get_master_node_ids(analysis.inputs), checkpointed(
        network.build_weighted_links(analysis.inputs)
    )


def _build_nodes_and_links(analysis: AnalysisContext) -> list[DataFrame]:
    """Build nodes and links from one scoring pass to avoid broadcasting or shuffling the master data twice concurrently."""
    score_columns = "transaction_id customer_id account_id merchant_id amount suspicious_label rule_based_risk_score"
    scores = checkpointed(select_columns(analysis.bare_scores, score_columns))
    inputs = analysis.inputs
    return checkpointed_all(
        network.build_nodes(scores, inputs),
        network.edges_to_links(network.build_edges(scores, inputs)),
    )


def _build_graph_with_metrics(
    analysis: AnalysisContext, with_components: bool = True
) -> tuple[DataFrame, DataFrame]:
    nodes, links = _build_nodes_and_links(analysis)
    return network.compute_graph_metrics(nodes, links, with_components), links
