"""Hard negative mining for contrastive training: find rows of other labels that score almost as high as a positive.

Vectors are quantized to integers, so scores and ties are exact. Mining runs two searches: one within each label to
find each anchor's positives, then one across all labels to find negatives in the score range derived from each
positive. Both hash-partition the rows into shards and the anchors into blocks of bounded size. Each task searches one
shard's tree (see `gnat`) for one block of anchors, and Spark merges the top results across shards.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paywarden.functions.expressions import literal, aliased_columns
from paywarden.llm.gnat import Gnat, RangeQueries, TreeConfig
from paywarden.operators.frames import union_all
from paywarden.operators.joins import lookup_join
from paywarden.operators.lineage import staged

QUERIES_PER_STEP = 2048

_MAX_SCORE = 2**63 - 1
_RESULT_COLUMNS = ("anchor_id", "window", "vec_id", "score")


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings, including the number of `positives` per anchor and `negatives` per positive.

    A negative must score between `min_percent` and `max_percent` of its positive's score: lower scores are too easy,
    and higher ones are likely mislabeled positives. Vector elements are multiplied by `scale` before being floored.
    """

    positives: int = 5
    negatives: int = 3
    min_percent: int = 50
    max_percent: int = 95
    scale: int = 256

    def __post_init__(self):
        if (
            min(self.positives, self.negatives, self.scale) < 1
            or not 0 <= self.min_percent <= self.max_percent <= 100
        ):
            raise ValueError(
                "Counts and scale must be at least 1, and the percentages ascend within 0 to 100"
            )


@dataclass(frozen=True)
class TilingConfig:
    """Average rows per shard, average anchors per block, and per-shard tree settings. None of these affects results."""

    shard_rows: int = 8_192
    block_anchors: int = 16_384
    tree: TreeConfig = TreeConfig()


def mine_hard_negatives(
    embeddings: DataFrame,
    anchor_filter: str = "true",
    config: MiningConfig = MiningConfig(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return triplets with `anchor_id`, `positive_id`, 1-based `rank`, `negative_id`, `positive_score` and `negative_score`.

    `embeddings` must have `vec_id`, `label` and `embedding` columns, and `anchor_filter` is a SQL predicate selecting
    the anchor rows. Rows are ranked by descending inner product with the anchor, with ties going to the smaller id.
    An anchor's positives are the top other rows with the same label; a positive's negatives are the top rows with a
    different label within its score range.

    Rows are excluded if their id, label or vector is null, if any element is null or non-finite, or if their squared
    norm overflows 64 bits. Vectors of different dimensions are never compared. Rows are deduplicated by id, keeping
    the one with the greatest label and vector. No triplets are produced for an anchor without positives or for a
    positive whose score range is empty, as is the case when its score is below 0.
    """
    rows = staged(_quantize_embeddings(embeddings, anchor_filter, config.scale))
    anchor_rows = rows.filter("is_anchor")
    unbounded_range = aliased_columns(
        lows=f"array(-{_MAX_SCORE}L)", highs=f"array({_MAX_SCORE}L)"
    )
    neighbors = _search(
        rows,
        anchor_rows.select("*", *unbounded_range),
        ["label"],
        "vec_id",
        config.positives,
        tiling,
    )
    positives = staged(
        neighbors.selectExpr(
            "anchor_id", "rank - 1 AS window", "vec_id AS positive_id", "score"
        )
    )

    negative_queries = anchor_rows.join(
        _negative_score_ranges(positives, config), "vec_id"
    )
    negatives = _search(rows, negative_queries, [], "label", config.negatives, tiling)
    return negatives.join(
        positives.withColumnRenamed("score", "positive_score"), ["anchor_id", "window"]
    ).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _quantize_embeddings(
    embeddings: DataFrame, anchor_filter: str, scale: int
) -> DataFrame:
    """Return one row per valid id with an integer `vector`. The norm check also rejects null and non-finite elements."""
    scaled_expr = f"{literal(scale)} * CAST(component AS DOUBLE)"
    sq_norm_expr = f"aggregate(embedding, 0D, (squares, component) -> squares + pow(abs({scaled_expr}) + 1, 2))"
    return (
        embeddings.selectExpr(
            "CAST(vec_id AS BIGINT) AS vec_id",
            "label",
            "embedding",
            f"({anchor_filter}) AS is_anchor",
        )
        .filter(
            f"vec_id IS NOT NULL AND label IS NOT NULL AND {sq_norm_expr} < {_MAX_SCORE}D"
        )
        .selectExpr(
            "*", f"transform(embedding, component -> floor({scaled_expr})) AS vector"
        )
        .groupBy("vec_id")
        .agg(*aliased_columns(row="max(struct(label, vector, is_anchor))"))
        .select("vec_id", "row.*")
    )


def _negative_score_ranges(positives: DataFrame, config: MiningConfig) -> DataFrame:
    """Return each anchor's integer score ranges for negatives, one per positive, padded with empty ranges."""
    one_percent_expr = "CAST(score AS DECIMAL(19, 0)) * 0.01"
    num_missing_expr = f"{config.positives} - size(scores)"
    lows_expr = f"transform(scores, score -> BIGINT(ceil({one_percent_expr} * {config.min_percent:d})))"
    highs_expr = f"transform(scores, score -> BIGINT(floor({one_percent_expr} * {config.max_percent:d})))"
    return (
        positives.groupBy(*aliased_columns(vec_id="anchor_id"))
        .agg(
            *aliased_columns(
                scores="sort_array(collect_list(struct(window, score))).score"
            )
        )
        .select(
            "vec_id",
            *aliased_columns(
                lows=f"{lows_expr} || array_repeat({_MAX_SCORE}L, {num_missing_expr})"
            ),
            *aliased_columns(
                highs=f"{highs_expr} || array_repeat(0L, {num_missing_expr})"
            ),
        )
    )


def _search(
    rows: DataFrame,
    queries: DataFrame,
    match_cols: Sequence[str],
    exclude_col: str,
    limit: int,
    tiling: TilingConfig,
) -> DataFrame:
    """Return the top `limit` rows per query and score range that match on `match_cols` and differ on `exclude_col`."""
    group_key_expr = f"to_json(struct({', '.join(['size(vector) AS dimension', *match_cols])})) AS space"
    partition_counts = aliased_columns(
        shards=f"ceil(count(*) / {tiling.shard_rows:d})",
        blocks=f"ceil(count_if(is_anchor) / {tiling.block_anchors:d})",
    )
    group_stats = staged(
        rows.selectExpr(group_key_expr, "is_anchor")
        .groupBy("space")
        .agg(*partition_counts)
        .filter("blocks > 0")
    )

    def assign_tiles(
        df: DataFrame, partition_col: str, replicate_col: str, *extra_cols: str
    ) -> DataFrame:
        tagged = df.selectExpr(
            group_key_expr, "vec_id", f"{exclude_col} AS tag", "vector", *extra_cols
        )
        return lookup_join(tagged, group_stats, "space", "inner").selectExpr(
            *tagged.columns,
            f"pmod(xxhash64(vec_id), {partition_col}s) AS {partition_col}",
            f"explode(sequence(0L, {replicate_col}s - 1)) AS {replicate_col}",
        )

    tiles = union_all(
        [
            assign_tiles(rows, "shard", "block"),
            assign_tiles(queries, "block", "shard", "lows", "highs"),
        ]
    )
    tile_results = tiles.groupBy("space", "shard", "block").applyInArrow(
        lambda tile: _search_tile(tile, limit, tiling.tree),
        ", ".join(f"{name} BIGINT" for name in _RESULT_COLUMNS),
    )
    rank_window = Window.partitionBy("anchor_id", "window").orderBy(
        F.desc("score"), "vec_id"
    )
    return tile_results.withColumn("rank", F.row_number().over(rank_window)).filter(
        f"rank <= {limit:d}"
    )


def _search_tile(tile: pa.Table, limit: int, tree_config: TreeConfig) -> pa.Table:
    tile = tile.append_column(
        "code", tile["tag"].combine_chunks().dictionary_encode().indices
    )
    rows = tile.filter(tile["lows"].is_null()).sort_by("vec_id")
    queries = tile.filter(tile["lows"].is_valid())
    results = [np.empty((len(_RESULT_COLUMNS), 0), np.int64)]
    if len(rows) and len(queries):
        tree = Gnat(_to_matrix(rows["vector"]), rows["code"].to_numpy(), tree_config)
        row_ids = rows["vec_id"].to_numpy()
        for start in range(0, len(queries), QUERIES_PER_STEP):
            batch = queries.slice(start, QUERIES_PER_STEP)
            vectors, lows, highs = (
                _to_matrix(batch[name]) for name in ("vector", "lows", "highs")
            )
            query_idx, range_idx, row_idx, scores = tree.search(
                RangeQueries(vectors, batch["code"].to_numpy(), lows, highs), limit
            )
            results.append(
                np.stack(
                    [
                        batch["vec_id"].to_numpy()[query_idx],
                        range_idx,
                        row_ids[row_idx],
                        scores,
                    ]
                )
            )
    return pa.table(list(np.hstack(results)), _RESULT_COLUMNS)


def _to_matrix(list_array: pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(list_array).to_numpy()
    return values.reshape(len(list_array), len(values) // len(list_array))
