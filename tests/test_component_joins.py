"""Tests that component labels are broadcast based on in-memory size rather than compressed file size."""

from paywarden.operators.components import connected_components
from paywarden.session import clone_session
from tests.plans import get_final_plan


def test_large_compressible_labels_are_not_broadcast(spark):
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "500k"})
    pad_expr = "lpad(STRING({}), 500, '0')".format
    edges_df = session.range(0, 2000, 2).selectExpr(
        f"{pad_expr('id')} AS source", f"{pad_expr('id + 1')} AS target"
    )
    components_df = connected_components(
        edges_df.selectExpr("source AS node_id"), edges_df
    )
    actual = {
        int(row.node_id): (int(row.component_id), row.component_size)
        for row in components_df.collect()
    }
    assert actual == {node_id: (node_id - node_id % 2, 2) for node_id in range(2000)}
    assert "BroadcastExchange" not in get_final_plan(components_df)
