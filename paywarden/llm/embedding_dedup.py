"""Near-duplicate embedding detection using an exact subspace similarity join based on the pigeonhole principle.

Unit vectors with cosine similarity of at least t are within a squared distance of 2 - 2t. If the coordinates are
split into m blocks, at least one block must be within 1/m of that distance (the per-block budget). A random rotation
is applied first to spread differences evenly across blocks. Each block is then range-joined on a grid: a vector is
assigned to its home cell and replicated to the cells within the budget. Candidate pairs are verified by computing
their cosine similarity in double precision.

With the blocks arranged in a ring, some block is within the budget and, combined with the next block, within twice
the budget (Qin and Xiao, "Pigeonring: a principle for faster thresholded similarity search", 2018). Each pair is
assigned to the first such block and to the higher of its two cells, so it is found exactly once and matches can be
counted locally. Pairs are never shuffled, identical vectors are deduplicated before the join, and skewed cells are
split into tiles of bounded size.

Because each vector is replicated to many tiles, the join shuffles only a sketch (the `outline` column) whose size is
independent of the dimension: one byte per coordinate of the tile's block, the next block, and the first few blocks,
to which most true pairs are assigned. The full vector is joined back only for tiles where its sketch has a candidate
match.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from paywarden.functions.expressions import aliased_columns
from paywarden.llm.linking import assign_component_ids
from paywarden.operators.components import find_component_roots
from paywarden.operators.frames import bind_to_session
from paywarden.operators.joins import lookup_join
from paywarden.operators.lineage import staged
from paywarden.session import clone_session

# Rotated coordinates are scaled by this factor and rounded to integers. This makes squared distances exact, so all
# tasks agree on which block a pair is assigned to.
QUANTIZATION_SCALE = 32_000

# Sketches quantize the same coordinates to this many steps per standard deviation and clip them to one byte.
SKETCH_STEPS = 32
SKETCH_MAX_VALUE = 127

# Number of leading blocks for which a sketch can detect that a pair is already assigned to an earlier block.
SKETCH_PREFIX_BLOCKS = 2

# Splitting an axis into more than four bins would mostly just increase replication.
MAX_SPLITS_PER_AXIS = 2

# Chosen so that the distances from this many points to one salt bucket fit in the CPU cache.
STRIP_ROWS = 64

_TILE_KEY = ("space", "block", "cell", "low", "high")
_CELL_ASSIGNMENT_SCHEMA = """
    space BIGINT, point BIGINT, blocks BIGINT, codes BINARY, outline BINARY,
    places ARRAY<STRUCT<block: BIGINT, cell: BIGINT, resident: BOOLEAN>>"""

# Squared-distance thresholds come in pairs: one for a single block, one for that block plus the next.
_CHAIN_LENGTHS = np.array([1, 2])


@dataclass(frozen=True)
class SubspaceJoinConfig:
    """Join settings. Vectors match at cosine similarity >= `threshold`; the other fields affect only performance."""

    threshold: float = 0.98
    block_dims: int = 8
    cell_rows: int = 1024
    seed: int = 42

    def budget(self, num_blocks: int) -> float:
        """Return the per-block squared-distance threshold, including a margin for quantization error."""
        return (
            QUANTIZATION_SCALE * math.sqrt(2 - 2 * self.threshold)
            + math.sqrt(num_blocks * self.block_dims)
            + 1
        ) ** 2 / num_blocks

    def rotation(self, dims: int) -> np.ndarray:
        """Return a random isometry whose output dimension is padded to a multiple of the block size."""
        padded_dims = math.ceil(dims / self.block_dims) * self.block_dims
        return np.linalg.qr(
            np.random.default_rng(self.seed).standard_normal((padded_dims, dims))
        )[0].T

    @property
    def carried_outline(self) -> str:
        """SQL expression selecting the part of the sketch (`outline`) needed by the tiles of a `block`."""
        chain_expr = f"substring(outline, INT(block) * {self.block_dims} + 1, {2 * self.block_dims})"
        return f"{chain_expr} || substring(outline, 1, (least(INT(block), {SKETCH_PREFIX_BLOCKS}) + 1) * {self.block_dims})"

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Encode each vector as a ring of quantized `codes`, a sketch (`outline`) and cell assignments (`places`).

        The input column `halvings` is the number of binary splits in the grid.
        """
        get_rotation = cache(self.rotation)
        for batch in batches:
            grid_keys = np.column_stack(
                [batch["vector"].value_lengths(), batch["halvings"]]
            )
            for dims, num_splits in np.unique(grid_keys, axis=0).tolist():
                points = batch.filter(
                    (grid_keys == (dims, num_splits)).all(axis=1)
                ).drop_columns(["halvings"])
                vectors, norms = _to_matrix_with_norms(points["vector"])
                codes = np.rint(
                    vectors / norms[:, None] @ get_rotation(dims) * QUANTIZATION_SCALE
                ).astype(np.int16)
                codes = codes.reshape(len(codes), -1, self.block_dims)
                num_blocks = codes.shape[1]
                ring_codes = np.concatenate([codes, codes[:, :1]], axis=1)
                sketches = (
                    (ring_codes // self._outline_step(num_blocks))
                    .clip(-SKETCH_MAX_VALUE, SKETCH_MAX_VALUE)
                    .astype(np.int8)
                )
                points = points.drop_columns(["vector"]).append_column(
                    "blocks", pa.repeat(num_blocks, len(codes))
                )
                for name, rows in (("codes", ring_codes), ("outline", sketches)):
                    points = points.append_column(name, [row.tobytes() for row in rows])
                yield points.append_column("places", self._places(codes, num_splits))

    def _outline_step(self, num_blocks: int) -> int:
        return math.ceil(
            QUANTIZATION_SCALE / math.sqrt(num_blocks * self.block_dims) / SKETCH_STEPS
        )

    def _places(self, codes: np.ndarray, num_splits: int) -> pa.ListArray:
        """Return the home cell and all higher-numbered cells within the budget, for each point and block."""
        num_points, num_blocks, _ = codes.shape
        coordinates = codes.reshape(num_points * num_blocks, -1)
        distribution = NormalDist(0, QUANTIZATION_SCALE / math.sqrt(codes[0].size))
        rows = np.arange(num_points * num_blocks)
        sq_distances = np.zeros(num_points * num_blocks)
        cells = home_cells = np.zeros(num_points * num_blocks, np.int64)
        for axis in range(min(num_splits, self.block_dims)):
            num_bins = 1 << len(range(axis, num_splits, self.block_dims))
            bin_edges = np.rint(
                [-math.inf, *distribution.quantiles(num_bins), math.inf]
            )
            home_cells = (
                home_cells * num_bins
                + np.searchsorted(bin_edges, coordinates[:, axis], side="right")
                - 1
            )
            values = coordinates[rows, axis, None]
            bin_sq_distances = (
                sq_distances[:, None]
                + (np.clip(values, bin_edges[:-1], bin_edges[1:]) - values) ** 2
            )
            parent_idx, bin_idx = np.nonzero(
                bin_sq_distances <= self.budget(num_blocks)
            )
            rows = rows[parent_idx]
            cells = cells[parent_idx] * num_bins + bin_idx
            sq_distances = bin_sq_distances[parent_idx, bin_idx]
        is_home_or_higher = cells >= home_cells[rows]
        rows = rows[is_home_or_higher]
        cells = cells[is_home_or_higher]
        assignments = pa.StructArray.from_arrays(
            [rows % num_blocks, cells, cells == home_cells[rows]],
            ["block", "cell", "resident"],
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(num_points + 1) * num_blocks).astype(
                np.int32
            ),
            assignments,
        )

    def screen(self, tile: pa.Table) -> pa.Table:
        """Filter the tile to rows that may have a match, allowing for sketch error so no true match is dropped."""
        sketches = self._blocks(tile["outline"], np.int8)
        num_blocks = tile["blocks"][0].as_py()
        radius = math.sqrt(self.budget(num_blocks)) / self._outline_step(num_blocks)
        max_error = math.sqrt(self.block_dims)
        left, right, is_candidate = _find_candidate_pairs(
            tile, sketches[:, :2], _CHAIN_LENGTHS * (radius + max_error) ** 2
        )
        if radius > max_error:
            prefix = sketches[:, 2:]
            is_clipped = (np.abs(prefix) == SKETCH_MAX_VALUE).any(axis=(1, 2))
            is_new_pair = _drop_already_matched_pairs(
                is_candidate,
                prefix[left],
                prefix[right],
                _CHAIN_LENGTHS * (radius - max_error) ** 2,
            )
            is_candidate &= is_new_pair | is_clipped[left, None] | is_clipped[right]
        return tile.drop_columns(["outline"]).take(
            np.union1d(left[is_candidate.any(axis=1)], right[is_candidate.any(axis=0)])
        )

    def compare(self, tile: pa.Table) -> pa.Table:
        """Verify candidate pairs and return each matched point's match count and an edge to its local component root."""
        copy_counts = tile["copies"].to_numpy()
        ids = tile["vec_id"].to_numpy()
        codes = self._blocks(tile["codes"], np.int16)
        block = tile["block"][0].as_py()
        thresholds = _CHAIN_LENGTHS * self.budget(tile["blocks"][0].as_py())
        left, right, is_candidate = _find_candidate_pairs(
            tile, codes[:, block : block + 2], thresholds
        )
        is_candidate = _drop_already_matched_pairs(
            is_candidate,
            codes[left, : block + 1],
            codes[right, : block + 1],
            thresholds,
        )
        vectors, norms = _to_matrix_with_norms(tile["vector"].combine_chunks())
        is_match = is_candidate & (
            vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
            >= self.threshold
        )

        match_counts = np.zeros(len(tile), np.int64)
        match_counts[left] += is_match @ copy_counts[right]
        match_counts[right] += copy_counts[left] @ is_match
        rows, columns = np.nonzero(is_match)
        root_ids = ids[find_component_roots(left[rows], right[columns], len(tile))]
        result = pa.table(
            {
                "point": tile["point"],
                "reached": match_counts,
                "source": ids,
                "target": root_ids,
            }
        )
        return result.filter(match_counts > 0)

    def _blocks(self, packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
        rows = pa.ListArray.from_arrays([0, len(packed)], packed.combine_chunks())
        (concatenated,) = pc.binary_join(rows, pa.scalar(b"", packed.type))
        return np.frombuffer(concatenated.as_buffer(), dtype).reshape(
            len(packed), -1, self.block_dims
        )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    config: SubspaceJoinConfig = SubspaceJoinConfig(),
    group_expr: str = "label",
) -> DataFrame:
    """Cluster near-duplicate embeddings into connected components.

    Returns one row per input row with `vec_id`, `n_links` (the number of other rows it matches), `component_id` (the
    smallest id in its component) and a `kept` flag.

    An `embedding` is compared only with those of the same length and the same value of the SQL expression
    `group_expr`. A row has no matches if that value or its id is null, or if its vector is null, empty, zero or has a
    null or non-finite element. Duplicate rows match like any other identical vectors, and rows with the same id are
    in the same component. Identical vectors are detected by a 128-bit fingerprint.
    """
    session = clone_session(
        embeddings.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    )
    fingerprint_expr = f"struct(xxhash64({group_expr}, embedding), xxhash64(reverse(embedding), {group_expr}))"
    is_valid_expr = f"""
        vec_id IS NOT NULL AND ({group_expr}) IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> abs(x) < DOUBLE('Infinity'))"""
    input_columns = aliased_columns(
        group=f"struct({group_expr} AS label, cardinality(embedding) AS dims)",
        fingerprint=f"IF({is_valid_expr}, {fingerprint_expr}, NULL)",
        vector="embedding",
        vec_id="CAST(vec_id AS BIGINT)",
    )
    rows = bind_to_session(session, embeddings.select(*input_columns))
    points = staged(
        rows.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(
            *aliased_columns(
                vec_id="min(vec_id)",
                copies="count(*)",
                group="first(group)",
                vector="first(vector)",
            )
        )
        .selectExpr("*", "monotonically_increasing_id() AS point")
    )
    matches = staged(_range_join(points, config))

    match_counts = points.join(
        matches.groupBy("point").agg(*aliased_columns(reached="sum(reached)")),
        "point",
        "left",
    )
    point_stats = match_counts.select(
        "fingerprint",
        *aliased_columns(
            first_id="vec_id", n_links="copies - 1 + coalesce(reached, 0)"
        ),
    )
    row_stats = staged(
        lookup_join(rows.select("vec_id", "fingerprint"), point_stats, "fingerprint")
    )
    edges = matches.select("source", "target").union(
        row_stats.filter("vec_id != first_id").select("vec_id", "first_id")
    )
    component_expr = "coalesce(component_id, vec_id)"
    return bind_to_session(
        embeddings.sparkSession,
        lookup_join(row_stats, assign_component_ids(edges, "vec_id"), "vec_id"),
    ).select(
        "vec_id",
        *aliased_columns(
            n_links="coalesce(n_links, 0)",
            component_id=component_expr,
            kept=f"vec_id <=> {component_expr}",
        ),
    )


def _range_join(points: DataFrame, config: SubspaceJoinConfig) -> DataFrame:
    """Partition each group into grids sized to its row count, prefilter the tiles by sketch and verify candidates."""
    max_splits = min(MAX_SPLITS_PER_AXIS * config.block_dims, 62)
    num_splits_expr = f"INT(least(greatest(ceil(log2(count(*) / {config.cell_rows})), 0), {max_splits}))"
    group_stats = points.groupBy("group").agg(
        *aliased_columns(space="min(point)", halvings=num_splits_expr, size="count(*)")
    )
    encoded_points = staged(
        lookup_join(points, staged(group_stats.filter("size > 1")), "group", "inner")
        .select("space", "point", "vector", "halvings")
        .mapInArrow(config.place, _CELL_ASSIGNMENT_SCHEMA)
    )

    def filter_candidates(tile: pa.Table) -> pa.Table:
        return config.screen(tile)

    def verify_candidates(tile: pa.Table) -> pa.Table:
        return config.compare(tile)

    tile_rows = assign_tiles(encoded_points, config)
    candidates = staged(
        tile_rows.groupBy(*_TILE_KEY).applyInArrow(
            filter_candidates, tile_rows.drop("outline").schema.toNullable()
        )
    )
    candidate_codes = lookup_join(
        candidates, encoded_points.select("point", "codes"), "point", "inner"
    )
    candidate_vectors = points.select("point", "vec_id", "copies", "vector").join(
        candidates, "point", "left_semi"
    )
    return (
        lookup_join(candidate_codes, candidate_vectors, "point", "inner")
        .groupBy(*_TILE_KEY)
        .applyInArrow(
            verify_candidates,
            "point BIGINT, reached BIGINT, source BIGINT, target BIGINT",
        )
    )


def assign_tiles(encoded_points: DataFrame, config: SubspaceJoinConfig) -> DataFrame:
    """Replicate each point's sketch to all of its tiles. A tile is a pair of salt buckets (`lane`) within one cell."""
    cell_members = encoded_points.selectExpr(
        "space", "point", "blocks", "outline", "inline(places)"
    )
    sketch_expr = f"{config.carried_outline} AS outline"
    cell_members = cell_members.selectExpr(
        "* EXCEPT (outline)", sketch_expr, "struct(space, block, cell) AS key"
    )
    # Each salt bucket is sized for a typical cell's own points plus an equal number of replicated points.
    skewed_cells = (
        cell_members.groupBy("key")
        .agg(*aliased_columns(lanes=f"ceil(count(*) / {2 * config.cell_rows})"))
        .filter("lanes > 1")
    )
    return (
        lookup_join(cell_members, staged(skewed_cells), "key")
        .fillna(1, "lanes")
        .selectExpr(
            "*",
            "pmod(xxhash64(point), lanes) AS lane",
            "explode(sequence(0, lanes - 1)) AS other",
        )
        .selectExpr(
            "* EXCEPT (key, lanes, other)",
            "least(lane, other) AS low",
            "greatest(lane, other) AS high",
        )
    )


def _find_candidate_pairs(
    tile: pa.Table, chains: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices from the tile's two salt buckets and a mask of the pairs that pass the chain filter."""
    low, high = (tile[name][0].as_py() for name in ("low", "high"))
    buckets = tile["lane"].to_numpy()
    is_home_cell = tile["resident"].to_numpy()
    in_range = np.zeros(len(tile), bool)
    for probe_bucket, target_bucket in {(low, high), (high, low)}:
        in_range |= _has_neighbor_in_range(
            chains[:, 0],
            is_home_cell & (buckets == probe_bucket),
            buckets == target_bucket,
            float(thresholds[0]),
        )
    left = np.flatnonzero(in_range & (buckets == low))
    right = np.flatnonzero(in_range & (buckets == high))
    is_candidate = _passes_chain_filter(chains[left], chains[right], thresholds) & (
        is_home_cell[left, None] | is_home_cell[right]
    )
    if low == high:
        is_candidate = np.triu(is_candidate, 1)
    row_mask = is_candidate.any(axis=1)
    column_mask = is_candidate.any(axis=0)
    return left[row_mask], right[column_mask], is_candidate[row_mask][:, column_mask]


def _drop_already_matched_pairs(
    pair_mask: np.ndarray, left: np.ndarray, right: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Mask out the pairs that pass the chain filter in any two consecutive blocks of `left` and `right`."""
    for block in range(left.shape[1] - 1):
        if not pair_mask.any():
            break
        pair_mask = pair_mask & ~_passes_chain_filter(
            left[:, block : block + 2], right[:, block : block + 2], thresholds
        )
    return pair_mask


def _passes_chain_filter(
    left: np.ndarray, right: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return a mask of pairs within `thresholds[0]` in the first block and `thresholds[1]` over both blocks."""
    first_sq_distances, next_sq_distances = (
        np.matmul(*_distance_factors(left[:, block], right[:, block]))
        for block in range(2)
    )
    return (first_sq_distances <= thresholds[0]) & (
        first_sq_distances + next_sq_distances <= thresholds[1]
    )


def _has_neighbor_in_range(
    codes: np.ndarray, probes: np.ndarray, targets: np.ndarray, max_sq_distance: float
) -> np.ndarray:
    """Return a mask of rows that belong to a (probe, target) pair of distinct rows within `max_sq_distance`."""
    probes = np.flatnonzero(probes)
    targets = np.flatnonzero(targets)
    has_neighbor = np.zeros(len(codes), bool)
    probe_factors, target_factors = _distance_factors(codes[probes], codes[targets])
    for start in range(0, len(probes), STRIP_ROWS):
        row, column = np.divmod(
            np.flatnonzero(
                probe_factors[start : start + STRIP_ROWS] @ target_factors
                <= max_sq_distance
            ),
            len(targets),
        )
        probe_idx = probes[start + row]
        target_idx = targets[column]
        is_distinct = probe_idx != target_idx
        has_neighbor[probe_idx[is_distinct]] = has_neighbor[target_idx[is_distinct]] = (
            True
        )
    return has_neighbor


def _to_matrix_with_norms(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return equal-length vectors as a float64 matrix with their norms.

    Each vector is rescaled by a power of two, which is exact and keeps its norm finite.
    """
    vectors = (
        list_array.flatten().to_numpy().astype(np.float64).reshape(len(list_array), -1)
    )
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.linalg.norm(vectors, axis=1)


def _distance_factors(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two matrices whose product is the exact pairwise squared distances between rows of `left` and `right`."""
    exact_dtype = np.float32 if left.dtype == np.int8 else np.float64
    left = left.astype(exact_dtype)
    right = right.astype(exact_dtype)
    return (
        np.column_stack(
            [-2 * left, (left**2).sum(axis=1), np.ones(len(left), exact_dtype)]
        ),
        np.vstack([right.T, np.ones(len(right), exact_dtype), (right**2).sum(axis=1)]),
    )
