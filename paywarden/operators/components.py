"""Connected components by randomised contraction.

Each iteration assigns new random ranks to the vertices and partitions the edges by their higher-ranked endpoint.
Each task contracts its local components into their lowest-ranked vertex. A vertex contracted in several tasks
yields edges between its representatives, and these edges form the next, smaller graph. Only the lowest-ranked vertex
of a neighbourhood can survive an iteration, so the iteration count is logarithmic in the graph's size and does not
depend on its diameter (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywarden.functions.expressions import aliased_columns
from paywarden.operators.joins import hint_sort_merge, lookup_join
from paywarden.operators.lineage import staged
from paywarden.operators.sizing import fits_broadcast, compute_task_count

# A Python worker holds all of its task's edges in memory, and each executor core runs one worker.
EDGES_PER_TASK = 500_000
VERTICES_PER_BATCH = 50_000

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(
    vertices: DataFrame,
    edges: DataFrame,
    links_per_task: int = EDGES_PER_TASK,
    star_shaped: bool = False,
) -> DataFrame:
    """Return `component_id` (the component's smallest id) and `component_size` for every vertex and edge endpoint.

    `vertices` has `node_id`; `edges` has `source` and `target` and is treated as undirected. Ids are non-null
    strings or numbers and may be duplicated. Both inputs are scanned more than once.

    Set `star_shaped` when most edges point from the members of a group to its centre. The first iteration then ranks
    targets below sources, which distributes a star of any size across all tasks and still contracts it in one
    iteration. This affects performance only, not the result.
    """
    current_edges = edges.select("source", "target").union(
        vertices.select("node_id", "node_id")
    )
    label_history = []
    edge_count = current_edges.count()
    while edge_count or not label_history:
        ranked = _with_random_ranks(
            current_edges,
            seed=len(label_history),
            targets_lowest=star_shaped and not label_history,
        )
        contracted = staged(_merge(ranked, edge_count, links_per_task))
        label_history.append(contracted.selectExpr("node_id", "survivors[0] AS leader"))
        other_survivors = "slice(survivors, 2, size(survivors))"
        current_edges = contracted.selectExpr(
            "survivors[0] AS source", f"explode({other_survivors}) AS target"
        ).distinct()
        edge_count = current_edges.count()

    labels = label_history.pop()
    for previous_labels in reversed(label_history):
        final_labels = _prevent_broadcast(
            labels.selectExpr("node_id AS leader", "leader AS final_leader")
        )
        labels = lookup_join(previous_labels, final_labels, "leader").selectExpr(
            "node_id", "coalesce(final_leader, leader) AS leader"
        )
    components = labels.groupBy("leader").agg(
        *aliased_columns(component_id="min(node_id)", component_size="count(*)")
    )
    return lookup_join(labels, _prevent_broadcast(components), "leader").drop("leader")


def update_components(
    previous_components: DataFrame, edges: DataFrame, edge_changes: DataFrame
) -> DataFrame:
    """Return `component_id` for existing and new vertices after edges were added (`step` 1) or removed (-1).

    A component that lost no edges is still connected, so it is contracted to a single vertex. Only components that
    lost an edge are recomputed from their current `edges`.
    """
    members = previous_components.select("node_id", "component_id")
    removed_edges = lookup_join(
        edge_changes.filter("step < 0"),
        members.withColumnRenamed("node_id", "source"),
        "source",
    )
    invalidated_components = staged(
        removed_edges.selectExpr("component_id", "true AS is_broken").distinct()
    )
    representative_expr = "IF(is_broken, node_id, component_id) AS stand_in"
    representatives = staged(
        lookup_join(members, invalidated_components, "component_id").selectExpr(
            "node_id", "is_broken", representative_expr
        )
    )

    invalidated_vertices = representatives.filter("is_broken").selectExpr(
        "node_id AS source"
    )
    added_edges = edge_changes.filter("step > 0").select("source", "target")
    for endpoint in added_edges.columns:
        joined = lookup_join(
            added_edges,
            representatives.selectExpr(f"node_id AS {endpoint}", "stand_in"),
            endpoint,
        )
        added_edges = joined.withColumn(
            endpoint, F.coalesce("stand_in", endpoint)
        ).drop("stand_in")
    affected_edges = staged(
        lookup_join(
            edges.select("source", "target"),
            invalidated_vertices,
            "source",
            "left_semi",
        ).union(added_edges)
    )
    recomputed = staged(
        connected_components(members.limit(0), affected_edges).select(
            "node_id", "component_id"
        )
    )

    existing_vertices = lookup_join(
        representatives, recomputed.withColumnRenamed("node_id", "stand_in"), "stand_in"
    )
    new_vertices = recomputed.join(members, "node_id", "left_anti")
    return existing_vertices.selectExpr(
        "node_id", "coalesce(component_id, stand_in) AS component_id"
    ).union(new_vertices)


def _prevent_broadcast(labels: DataFrame) -> DataFrame:
    """Hint a sort-merge join if the labels are too large to broadcast.

    Staged ids compress so well that Spark would otherwise broadcast labels far above its threshold.
    """
    return labels if fits_broadcast(labels) else hint_sort_merge(labels)


def _with_random_ranks(edges: DataFrame, seed: int, targets_lowest: bool) -> DataFrame:
    """Add a random rank for each endpoint, and the higher of the two as the partition key `home`."""
    source_rank = f"xxhash64({seed}, source)"
    target_rank = f"xxhash64({seed}, target)"
    if targets_lowest:
        source_rank = f"shiftrightunsigned({source_rank}, 1)"
        target_rank = f"-1 - shiftrightunsigned({target_rank}, 1)"
    return edges.select(
        "*",
        *aliased_columns(
            source_rank=source_rank,
            target_rank=target_rank,
            home="greatest(source_rank, target_rank)",
        ),
    )


def _merge(ranked: DataFrame, edge_count: int, links_per_task: int) -> DataFrame:
    """Run one contraction, returning each vertex with its representatives (`survivors`), at most one per task."""
    task_count = compute_task_count(ranked.sparkSession, edge_count, links_per_task)
    id_type = dict(ranked.dtypes)["source"]
    if edge_count > links_per_task:
        ranked = _salt_hub_edges(ranked, hub_size=edge_count // task_count)
    return (
        ranked.repartition(task_count, "home")
        .drop("home")
        .mapInArrow(_contract_partition, f"node_id {id_type}, survivor {id_type}")
        .groupBy("node_id")
        .agg(*aliased_columns(survivors="sort_array(collect_set(survivor))"))
    )


def _salt_hub_edges(ranked: DataFrame, hub_size: int) -> DataFrame:
    """Salt the partition key of vertices with more edges than fit in one task, spreading duplicate edges too.

    There are fewer such hubs than tasks, which bounds the size of the broadcast.
    """
    hubs = (
        ranked.groupBy("home")
        .agg(*aliased_columns(hub_links="count(*)"))
        .filter(f"hub_links > {hub_size}")
    )
    salted_key = "xxhash64(source, target, spark_partition_id())"
    return ranked.join(F.broadcast(hubs), "home", "left").selectExpr(
        "* EXCEPT (home, hub_links)",
        f"IF(hub_links IS NULL, home, {salted_key}) AS home",
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each vertex in a partition to the lowest-ranked vertex of its local component."""
    if (indexed := _index_vertices_by_rank(batches)) is None:
        return
    ids, sources, targets = indexed
    pa.default_memory_pool().release_unused()
    roots = find_component_roots(sources, targets, len(ids))
    for start in range(0, len(ids), VERTICES_PER_BATCH):
        batch_slice = slice(start, start + VERTICES_PER_BATCH)
        yield pa.record_batch(
            {"node_id": ids[batch_slice], "survivor": ids.take(roots[batch_slice])}
        )


def _index_vertices_by_rank(
    batches: Iterator[pa.RecordBatch],
) -> tuple[pa.Array, np.ndarray, np.ndarray] | None:
    """Return the vertex ids sorted by rank, and the edges' sources and targets as indices into them.

    Returns None if there are no batches. No references to the input batches are retained.
    """
    batch_list = list(batches)
    if not batch_list:
        return None
    edges = pa.Table.from_batches(batch_list)
    endpoints = pa.concat_arrays(
        [*edges["source"].chunks, *edges["target"].chunks]
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[codes] = np.concatenate(
        [edges["source_rank"].to_numpy(), edges["target_rank"].to_numpy()]
    )
    rank_order = np.argsort(ranks)
    return endpoints.dictionary.take(rank_order), *np.argsort(rank_order)[
        codes
    ].reshape(2, -1)


def find_component_roots(
    sources: np.ndarray, targets: np.ndarray, size: int
) -> np.ndarray:
    """Return the root of each vertex from 0 to size - 1, using vectorised union-find with path compression."""
    roots = np.arange(size)
    while len(sources):
        np.minimum.at(roots, np.maximum(sources, targets), np.minimum(sources, targets))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        roots_differ = roots[sources] != roots[targets]
        sources = roots[sources[roots_differ]]
        targets = roots[targets[roots_differ]]
    return roots
