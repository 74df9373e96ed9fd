"""Tests for graph operators against brute-force results on graphs with hubs, cycles, self-loops and long chains."""

import random
from collections import defaultdict
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from paywarden.operators import components
from paywarden.operators.components import connected_components, update_components
from paywarden.operators.frames import create_small_df
from tests.comparing import assert_same_rows, collect_rows


def make_graph(spark, vertices, edges):
    return (
        create_small_df(spark, [(vertex,) for vertex in vertices], "node_id STRING"),
        create_small_df(spark, edges, "source STRING, target STRING, weight DOUBLE"),
    )


def brute_force_components(vertices, edges):
    neighbours = defaultdict(set, {vertex: set() for vertex in vertices})
    for source, target, _ in edges:
        neighbours[source].add(target)
        neighbours[target].add(source)
    unvisited, rows = set(neighbours), []
    while unvisited:
        members = frontier = {unvisited.pop()}
        while frontier:
            frontier = (
                set().union(*(neighbours[vertex] for vertex in frontier)) & unvisited
            )
            unvisited -= frontier
            members = members | frontier
        rows += [(member, min(members), len(members)) for member in members]
    return rows


def build_transition_matrix(vertices, edges):
    ids = sorted({*vertices, *(endpoint for edge in edges for endpoint in edge[:2])})
    weights = np.zeros((len(ids), len(ids)))
    for source, target, weight in edges:
        weights[ids.index(target), ids.index(source)] += max(weight, 0)
    weights[:, weights.sum(axis=0) == 0] = 1
    return ids, weights / weights.sum(axis=0)


@pytest.fixture(scope="module")
def money_network():
    rng = random.Random(3)
    weights = [-5.0, 0.0, 1.0, 90.0]
    edges = [
        (f"v{rng.randrange(40)}", f"v{rng.randrange(60)}", rng.choice(weights))
        for _ in range(120)
    ]
    edges += [("hub", f"v{index}", 1.0 + index) for index in range(50)] + [
        ("v1", "hub", 500.0)
    ]
    edges += [
        ("r0", "r1", 1.0),
        ("r1", "r2", 1.0),
        ("r2", "r0", 1.0),
        ("v2", "r0", 70.0),
        ("loop", "loop", 2.0),
    ]
    return ["alone", "v1"], edges


def test_components_match_brute_force_when_graph_spans_many_tasks(spark):
    rng = random.Random(5)
    chain = [f"c{index}" for index in rng.sample(range(1_000), 1_000)]
    edges = [(source, target, 1.0) for source, target in zip(chain, chain[1:])]
    edges += [(f"hub{index % 3}", f"leaf{index}", 1.0) for index in range(2_400)]
    edges += [
        (f"s{rng.randrange(500)}", f"s{rng.randrange(500)}", 1.0) for _ in range(300)
    ]
    edges += [("", "é", 1.0), ("loop", "loop", 1.0)] * 400
    vertices = ["alone", "c7", "c7"]
    components_df = connected_components(
        *make_graph(spark, vertices, edges), links_per_task=300
    )
    assert_same_rows(
        collect_rows(components_df), brute_force_components(vertices, edges)
    )


@pytest.mark.parametrize(
    ("operator", "lone_vertex"),
    [(connected_components, ("a", 1))],
)
def test_graphs_without_edges(spark, operator, lone_vertex):
    assert operator(*make_graph(spark, [], [])).collect() == []
    assert operator(*make_graph(spark, ["a"], [])).collect() == [("a", *lone_vertex)]


def test_star_graphs_spanning_multiple_tasks_merge_in_one_pass(spark):
    edges_df = spark.range(3, 3_000).selectExpr("id AS source", "id % 3 AS target")
    with patch.object(components, "staged", wraps=components.staged) as staged_spy:
        components_df = connected_components(
            spark.range(0).toDF("node_id"),
            edges_df,
            links_per_task=400,
            star_shaped=True,
        )
    assert staged_spy.call_count == 1
    assert sorted(map(tuple, components_df.collect())) == [
        (vertex, vertex % 3, 1_000) for vertex in range(3_000)
    ]


def test_chains_are_connected_despite_incorrect_star_shaped_hint(spark):
    edges_df = spark.range(2, 200).selectExpr("id AS source", "id - 2 AS target")
    components_df = connected_components(
        spark.range(200).toDF("node_id"), edges_df, links_per_task=150, star_shaped=True
    )
    assert sorted(map(tuple, components_df.collect())) == [
        (vertex, vertex % 2, 100) for vertex in range(200)
    ]


def test_update_components_handles_merges_and_splits(spark):
    rng = random.Random(5)
    old_edges = {
        (f"v{rng.randrange(300)}", f"v{rng.randrange(300)}", 1.0) for _ in range(170)
    }
    new_edges = set(sorted(old_edges)[::2] + sorted(old_edges)[40:])
    new_edges |= {
        (f"v{rng.randrange(-20, 300)}", f"v{rng.randrange(330)}", 1.0)
        for _ in range(40)
    }
    vertices = [row[0] for row in brute_force_components(["alone"], old_edges)]
    previous_df = create_small_df(
        spark,
        brute_force_components(vertices, old_edges),
        "node_id STRING, component_id STRING",
    )
    edge_changes = [
        (*edge[:2], 1 if edge in new_edges else -1) for edge in old_edges ^ new_edges
    ]
    updated_df = update_components(
        previous_df,
        make_graph(spark, [], new_edges)[1],
        create_small_df(spark, edge_changes, "source STRING, target STRING, step INT"),
    )
    assert_same_rows(
        collect_rows(updated_df),
        [row[:2] for row in brute_force_components(vertices, new_edges)],
    )


def test_contract_partition_releases_edge_memory_and_yields_bounded_batches():
    num_vertices = 120_000
    baseline_bytes = pa.total_allocated_bytes()

    def generate_star_edges():
        endpoints = {
            "source": [f"N{index:06d}" for index in range(1, num_vertices)],
            "target": ["N000000"] * (num_vertices - 1),
        }
        yield pa.record_batch(
            {
                **endpoints,
                "source_rank": list(range(1, num_vertices)),
                "target_rank": [0] * (num_vertices - 1),
            }
        )

    batch_iter = components._contract_partition(generate_star_edges())
    first_batch = next(batch_iter)
    assert pa.total_allocated_bytes() - baseline_bytes < 25 * num_vertices
    batches = [first_batch, *batch_iter]
    assert max(map(len, batches)) <= 50_000 and sum(map(len, batches)) == num_vertices
    assert pa.Table.from_batches(batches)["survivor"].unique().to_pylist() == [
        "N000000"
    ]
