"""Test the subspace join against brute-force pairwise cosine similarity."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from paywarden.llm.embedding_dedup import (
    SubspaceJoinConfig,
    find_near_duplicate_vectors,
    assign_tiles,
)
from paywarden.operators.frames import create_small_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import brute_force_components

INVALID_VECTORS = [None, [], [0.0, -0.0], [1.0, None], [1.0, np.nan], [np.inf, 1.0]]


def make_corpus() -> list[tuple]:
    """Build clusters of several dimensions with similarities near the threshold, plus duplicate and invalid vectors."""
    rng, labelled = np.random.default_rng(1), []
    for dims, n_clusters, size, label in (
        (32, 12, 12, 0),
        (32, 1, 80, 1),
        (11, 6, 10, 0),
        (2, 4, 8, 0),
    ):
        for centroid in rng.standard_normal((n_clusters, dims)):
            noise = rng.standard_normal((size, dims)) * rng.uniform(
                0.08, 0.2, (size, 1)
            )
            labelled += [
                (vector.tolist(), label)
                for vector in (centroid + noise) * rng.uniform(0.1, 9, (size, 1))
            ]
    labelled += labelled[:5] * 3 + [
        (vector, new_label)
        for vector, _ in labelled[:5]
        for new_label in (2, None, None)
    ]
    labelled += [(vector, 0) for vector in INVALID_VECTORS * 2] + [
        ([1e200, 1e199], 3),
        ([1e-200, 1e-201], 3),
        ([-1.0], 3),
    ]
    rows = [
        (int(vec_id), *row)
        for vec_id, row in zip(rng.permutation(len(labelled)), labelled)
    ]
    return [*rows, rows[20], (None, *rows[30][1:])]


def brute_force_dedup(rows: list[tuple], threshold: float) -> list[tuple]:
    groups = defaultdict(list)
    link_counts = [0] * len(rows)
    links = []
    for row_index, (vec_id, vector, label) in enumerate(rows):
        if None not in (vec_id, label) and not any(
            vector is invalid for invalid in INVALID_VECTORS
        ):
            groups[label, len(vector)].append(row_index)
    for row_indices in groups.values():
        vectors = np.array([rows[row_index][1] for row_index in row_indices])
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        for i, j in np.argwhere(vectors @ vectors.T >= threshold):
            link_counts[row_indices[i]] += int(i != j)
            links.append((rows[row_indices[i]][0], rows[row_indices[j]][0]))
    components = brute_force_components((row[0] for row in rows), links)
    return [
        (row[0], count, components[row[0]], components[row[0]] == row[0])
        for row, count in zip(rows, link_counts)
    ]


def make_embeddings_df(spark, rows):
    conflicting_cols = (
        f"'x' AS {name}"
        for name in ("group", "vector", "point", "fingerprint", "n_links", "kept")
    )
    return create_small_df(
        spark, rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"
    ).selectExpr("*", *conflicting_cols)


@pytest.mark.parametrize(
    "join",
    [
        SubspaceJoinConfig(),
        SubspaceJoinConfig(cell_rows=16),
        SubspaceJoinConfig(threshold=0.97, block_dims=3, cell_rows=8),
    ],
)
def test_each_near_duplicate_pair_is_counted_exactly_once(spark, join):
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, make_corpus()), join
    )
    assert result_df.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert_same_rows(
        collect_rows(result_df), brute_force_dedup(make_corpus(), join.threshold)
    )


def make_vector_pairs(cosines: np.ndarray, dims: int) -> np.ndarray:
    """Return random unit vectors, followed by a paired vector for each with the given cosine similarity."""
    base, orthogonal = np.linalg.qr(
        np.random.default_rng(2).standard_normal((len(cosines), dims, 2))
    )[0].transpose(2, 0, 1)
    return np.vstack(
        [base, base * cosines[:, None] + orthogonal * np.sqrt(1 - cosines**2)[:, None]]
    )


def test_pairs_near_threshold_use_exact_similarity(spark):
    cosines = 0.98 + np.tile([1e-12, -1e-12], 100)
    vectors = [
        vector
        for dims in (8, 64, 768)
        for vector in make_vector_pairs(cosines, dims).tolist()
    ]
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)]
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, rows), SubspaceJoinConfig(cell_rows=128)
    )
    assert_same_rows(collect_rows(result_df), brute_force_dedup(rows, 0.98))


def make_tile_members_df(spark, vectors: np.ndarray, halvings: int = 0) -> DataFrame:
    points = {
        "space": [0] * len(vectors),
        "point": range(len(vectors)),
        "halvings": [halvings] * len(vectors),
    }
    placement_batches = SubspaceJoinConfig().place(
        [pa.record_batch(points | {"vector": vectors.tolist()})]
    )
    return assign_tiles(
        spark.createDataFrame(pa.Table.from_batches(placement_batches)),
        SubspaceJoinConfig(),
    )


def test_full_vectors_are_fetched_only_for_candidate_pairs(spark):
    members_df = make_tile_members_df(
        spark, make_vector_pairs(np.array([1 - 1e-6] * 3 + [0.8] * 97), 64)
    )

    def get_candidate_points(block: int) -> list[int]:
        return sorted(
            SubspaceJoinConfig()
            .screen(members_df.filter(f"block = {block}").toArrow())["point"]
            .to_pylist()
        )

    assert get_candidate_points(block=0) == [0, 1, 2, 100, 101, 102]
    assert get_candidate_points(block=1) == []


def test_vector_sketch_is_40_bytes_regardless_of_dimension(spark):
    for dims in (64, 768):
        members_df = make_tile_members_df(
            spark, make_vector_pairs(np.full(10, 0.5), dims), halvings=6
        )
        assert members_df.selectExpr("max(octet_length(outline))").first()[0] == 40


def test_finds_pairs_whose_sketches_are_equal_only_after_clipping(spark):
    # After rotation these vectors differ only in the first block, outside the range of the sketch (`outline`).
    rotated = np.full((2, 64), 0.08)
    rotated[:, 0] = 0.65, 0.85
    rows = [
        (vec_id, vector, 0)
        for vec_id, vector in enumerate(
            (rotated @ SubspaceJoinConfig().rotation(64).T).tolist()
        )
    ]
    assert_same_rows(
        collect_rows(find_near_duplicate_vectors(make_embeddings_df(spark, rows))),
        [(0, 1, 0, True), (1, 1, 0, False)],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(make_embeddings_df(spark, [])).isEmpty()
