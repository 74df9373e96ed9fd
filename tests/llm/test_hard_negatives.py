"""Test hard negative mining against brute-force pairwise scoring."""

import math

import numpy as np
import pytest

from paywarden.llm.gnat import Gnat, RangeQueries, TreeConfig
from paywarden.llm.hard_negatives import MiningConfig, TilingConfig, mine_hard_negatives
from paywarden.operators.frames import create_small_df
from tests.comparing import assert_same_rows, collect_rows

SMALL_TILES = TilingConfig(
    shard_rows=150, block_anchors=40, tree=TreeConfig(degree=4, leaf_size=8)
)


def make_embeddings_df(spark, rows):
    df = create_small_df(
        spark, rows, "vec_id BIGINT, label INT, embedding ARRAY<DOUBLE>"
    )
    return df.selectExpr(
        "*",
        *(
            f"'x' AS {name}"
            for name in ("vector", "score", "rank", "space", "is_anchor")
        ),
    )


def brute_force_triplets(
    rows: list[tuple], is_anchor, config: MiningConfig = MiningConfig()
) -> list[tuple]:
    valid_rows = {}
    for vec_id, label, vector in rows:
        if None not in (vec_id, label, vector) and all(
            x is not None and abs(x) < 1e8 for x in vector
        ):
            row = (label, [math.floor(config.scale * x) for x in vector])
            valid_rows[vec_id] = max(row, valid_rows.get(vec_id, row))
    triplets = []
    for anchor_id in filter(is_anchor, valid_rows):
        label, vector = valid_rows[anchor_id]
        ranked = sorted(
            (
                -sum(x * y for x, y in zip(vector, other_vector)),
                vec_id,
                other_label == label,
            )
            for vec_id, (other_label, other_vector) in valid_rows.items()
            if vec_id != anchor_id and len(other_vector) == len(vector)
        )
        for positive_score, positive_id in [
            (-score, vec_id) for score, vec_id, same_label in ranked if same_label
        ][: config.positives]:
            score_range = range(
                config.min_percent * positive_score,
                config.max_percent * positive_score + 1,
            )
            negatives = [
                (vec_id, positive_score, -score)
                for score, vec_id, same_label in ranked
                if not same_label and -100 * score in score_range
            ]
            triplets += [
                (anchor_id, positive_id, rank, *negative)
                for rank, negative in enumerate(negatives[: config.negatives], 1)
            ]
    return triplets


@pytest.mark.parametrize(
    ("dimension", "mining", "tiling"),
    [
        (32, MiningConfig(), TilingConfig()),
        (3, MiningConfig(), SMALL_TILES),
        (4, MiningConfig(2, 6, 0, 100, scale=2), SMALL_TILES),
    ],
)
def test_triplets_match_brute_force(spark, dimension, mining, tiling):
    rng = np.random.default_rng(dimension)
    vectors = rng.normal(size=(600, dimension)) * rng.uniform(0.2, 2, (600, 1))
    vectors[::3], labels = vectors[0], np.maximum(rng.integers(-3, 5, 600), 0)
    rows = list(zip(range(-100, 500), labels.tolist(), vectors.tolist()))
    triplets_df = mine_hard_negatives(
        make_embeddings_df(spark, rows), "vec_id % 5 = 0", mining, tiling
    )
    expected = brute_force_triplets(rows, lambda vec_id: vec_id % 5 == 0, mining)
    assert len(expected) > 1_000
    assert_same_rows(collect_rows(triplets_df), expected)


def test_edge_case_rows_match_brute_force(spark):
    invalid_vectors = [None, [1.0, None], [math.nan, 0.0], [math.inf, 1.0], [1e30, 0.0]]
    vectors = [
        [1.0, 0.0],
        [1.0, 0.0],
        [0.9, 0.1],
        [0.5, 0.5],
        [0.0, 0.0],
        [0.0, 0.0],
        [-1.0, -0.001],
        [0.7, 0.0],
    ]
    vectors += [
        [],
        [],
        [],
        [1.0],
        [0.9],
        [0.8],
        *([9e6 - 1e6 * step + 1 / 256, 3 / 256] for step in range(4)),
    ]
    rows = [
        (vec_id, vec_id % 2, vector)
        for vec_id, vector in enumerate(vectors + invalid_vectors)
    ]
    rows += [
        rows[0],
        (2, 0, [0.1, 0.1]),
        (None, 1, [0.8, 0.0]),
        (50, None, [0.8, 0.0]),
        (2**62, 7, [0.6, 0.0]),
    ]
    expected = brute_force_triplets(rows, lambda vec_id: True)
    assert max(row[-1] for row in expected) > 2**53
    assert_same_rows(
        collect_rows(
            mine_hard_negatives(make_embeddings_df(spark, rows), tiling=SMALL_TILES)
        ),
        expected,
    )


def test_returns_no_triplets_for_empty_input_no_anchors_or_single_label(spark):
    single_label_df = make_embeddings_df(spark, [(1, 0, [1.0]), (2, 0, [0.9])])
    assert mine_hard_negatives(single_label_df.limit(0)).collect() == []
    assert mine_hard_negatives(single_label_df, "false").collect() == []
    assert mine_hard_negatives(single_label_df).collect() == []


def test_gnat_prunes_subtrees_above_and_below_score_range():
    angles = np.random.default_rng(0).uniform(0, 2 * np.pi, 5_000)
    vectors = np.floor(
        1_000 * np.column_stack([np.cos(angles), np.sin(angles)])
    ).astype(np.int64)
    tree = Gnat(vectors, np.zeros(5_000), TreeConfig(leaf_size=16))
    max_scores = np.full((50, 1), 100_000)
    query_ids, _, row_ids, _ = tree.search(
        RangeQueries(vectors[:50], np.ones(50), -max_scores, max_scores), limit=3
    )
    scores = vectors[:50] @ vectors.T
    expected = np.argsort(
        np.where(scores <= max_scores, -scores, np.inf), axis=1, kind="stable"
    )[:, :3]
    assert np.array_equal(query_ids, np.repeat(np.arange(50), 3)) and np.array_equal(
        row_ids, expected.ravel()
    )
    assert tree.pairs_scored < 0.1 * scores.size
