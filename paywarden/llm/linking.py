"""Link similar members within arbitrarily large groups without materialising all pairs.

Each group is hash-partitioned into blocks of bounded size, and a task compares only those members of a block that it
has not connected yet. One member, the leader, is replicated to every block, so a large group of near-duplicates is
connected after about one comparison per member. Members not connected to the leader are then replicated to all other
blocks as probe rows (`visiting`). No similar pair is missed, and a task emits at most one edge per input row.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from paywarden.functions.expressions import aliased_columns
from paywarden.llm.batching import with_memory_release
from paywarden.llm.text import run_starts
from paywarden.operators.components import connected_components, find_component_roots
from paywarden.operators.joins import lookup_join
from paywarden.operators.lineage import staged

# The factory takes a table of members and returns a similarity predicate over row index pairs (left[i], right[i]).
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
PairPredicateFactory = Callable[[pa.Table], PairPredicate]

_TILE_KEY = ("group", "block", "lane")


@dataclass(frozen=True)
class BlockLimits:
    """Limits on the average row count and payload size of a block. They do not affect results."""

    rows: int = 1024
    payload_bytes: int = 2 << 20

    @property
    def blocks_needed(self) -> str:
        """SQL aggregate expression for the number of blocks a group needs."""
        return f"INT(ceil(greatest(count(*) / {self.rows}, sum(length(payload)) / {self.payload_bytes})))"


def find_spanning_edges(
    members: DataFrame,
    make_predicate: PairPredicateFactory,
    size: BlockLimits = BlockLimits(),
    prefilter: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return edges (`source`, `target`) with the same connected components as all similar pairs within the groups.

    `members` has `group`, `doc_id`, and the `size` and binary `payload` columns for `make_predicate`. It is read
    twice. Before the cross-block pass, `prefilter` receives whole groups and can reduce them to the members that
    could be similar to another member.
    """
    group_aggs = aliased_columns(
        blocks=size.blocks_needed, leader="min_by(doc_id, xxhash64(doc_id))"
    )
    large_groups = staged(
        members.groupBy("group").agg(*group_aggs).filter("blocks > 1")
    )
    block_id = "INT(pmod(xxhash64(doc_id), coalesce(blocks, 1)))"
    assigned = lookup_join(members, large_groups, "group").selectExpr(
        "*",
        f"explode(IF(doc_id = leader, sequence(0, blocks - 1), array({block_id}))) AS block",
        "0 AS lane",
        "doc_id <=> leader AS visiting",
        "doc_id AS root",
    )
    linked = staged(_connect_tiles(assigned, make_predicate, size, only_visitors=False))
    edges = linked.select("doc_id", "root")

    unmatched = linked.filter("root != leader")
    if prefilter and not unmatched.isEmpty():
        linked = staged(
            prefilter(
                lookup_join(
                    linked, unmatched.select("group").distinct(), "group", "left_semi"
                )
            )
        )
        unmatched = linked.filter("root != leader")
    if not unmatched.isEmpty():
        lane_counts = staged(
            unmatched.groupBy("group").agg(*aliased_columns(lanes=size.blocks_needed))
        )
        unresolved = lookup_join(
            linked.drop("lane", "visiting"), lane_counts, "group", "inner"
        )
        build_rows = unresolved.selectExpr(
            "*", "explode(sequence(0, lanes - 1)) AS lane", "false AS visiting"
        )
        probe_rows = unresolved.filter("root != leader").selectExpr(
            "* EXCEPT (block)",
            "explode(array_remove(sequence(0, blocks - 1), block)) AS block",
            "pmod(hash(doc_id), lanes) AS lane",
            "true AS visiting",
        )
        cross_linked = _connect_tiles(
            build_rows.unionByName(probe_rows), make_predicate, size, only_visitors=True
        )
        edges = edges.union(cross_linked.select("doc_id", "root"))
    return staged(edges.filter("doc_id != root").toDF("source", "target").distinct())


def assign_component_ids(edges: DataFrame, id_column: str) -> DataFrame:
    """Return each id in `edges` with its `component_id`, the smallest id in its connected component."""
    empty_vertices = edges.selectExpr("source AS node_id").limit(0)
    components = connected_components(empty_vertices, edges, star_shaped=True)
    return components.selectExpr(f"node_id AS {id_column}", "component_id")


def _connect_tiles(
    df: DataFrame,
    make_predicate: PairPredicateFactory,
    size: BlockLimits,
    only_visitors: bool,
) -> DataFrame:
    sorted_df = df.repartition(*_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY, ~df["visiting"], "root"
    )
    connect = with_memory_release(
        partial(_connect_partition, make_predicate, size, only_visitors)
    )
    return sorted_df.mapInArrow(connect, df.schema.toNullable())


def _connect_partition(
    make_predicate: PairPredicateFactory,
    size: BlockLimits,
    only_visitors: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Set each row's `root` to that of the first row in its connected component within the tile.

    Yields the rows whose root changed and those needed for the cross-block pass.
    """
    for table in _rebatch_by_tile(batches, size.payload_bytes):
        is_start = _tile_starts(table)
        old_roots = table["root"].to_numpy()
        starts = np.flatnonzero(is_start)
        tile_ids = np.cumsum(is_start) - 1
        ends = np.append(starts[1:], len(table))[tile_ids]
        left = np.arange(len(table))
        root_idx = np.maximum.accumulate(left * (is_start | run_starts(old_roots)))
        if only_visitors:
            left = np.flatnonzero(table["visiting"].to_numpy())
            right = (starts + np.bincount(tile_ids[left], minlength=len(starts)))[
                tile_ids[left]
            ]
        else:
            right = left + 1

        is_similar = make_predicate(table)
        while (in_tile := right < ends[left]).any():
            left, right = left[in_tile], right[in_tile]
            unlinked = np.flatnonzero(root_idx[left] != root_idx[right])
            if len(unlinked) and len(
                matches := unlinked[is_similar(left[unlinked], right[unlinked])]
            ):
                root_idx = find_component_roots(
                    root_idx[left[matches]], root_idx[right[matches]], len(table)
                )[root_idx]
            right += 1

        roots = old_roots[root_idx]
        keep_mask = pc.or_(
            roots != old_roots, pc.and_(table["leader"].is_valid(), not only_visitors)
        )
        yield from table.set_column(
            table.schema.get_field_index("root"), "root", [roots]
        ).filter(keep_mask).to_batches()


def _tile_starts(table: pa.Table) -> np.ndarray:
    return run_starts(*(table[name].to_numpy() for name in _TILE_KEY))


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch], payload_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch sorted rows into tables of about `payload_bytes`, splitting only at tile boundaries."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        starts = np.flatnonzero(_tile_starts(table))
        cumulative_bytes = np.cumsum(
            pc.binary_length(table["payload"]).to_numpy(), dtype=np.int64
        )
        split_points = starts[
            run_starts(cumulative_bytes[starts] // payload_bytes)
        ].tolist()
        yield from (table[start:end] for start, end in pairwise(split_points))
        pending = table[split_points[-1] :].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)
