"""Tests that queries using both nodes and edges enrich and score transactions only once."""

import pytest

from paywarden.queries import network
from paywarden.sources.inputs import InputFolder


class GraphBuiltSignal(Exception):
    """Raised to abort a query once its node and edge plans are built."""


@pytest.mark.parametrize(
    "query",
    [
        network.high_centrality_entities,
        network.cluster_top_nodes,
        network.graph_cluster_band_summary,
        network.graph_case_candidates,
    ],
)
def test_node_and_edge_plans_do_not_rescan_raw_transactions(
    spark, data_folder, monkeypatch, query
):
    def abort_with_input_files(*dfs):
        raise GraphBuiltSignal({path for df in dfs for path in df.inputFiles()})

    monkeypatch.setattr(network, "checkpointed_all", abort_with_input_files)
    with pytest.raises(GraphBuiltSignal) as exc_info:
        query(spark, data_folder)
    assert exc_info.value.args[0].isdisjoint(
        InputFolder(spark, data_folder)["bank_transactions"].inputFiles()
    )
