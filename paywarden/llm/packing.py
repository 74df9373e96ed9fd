"""Sequence packing for training data, using the sum-of-squares bin packing algorithm.

A document is split only if it is longer than a sequence. Each piece is placed so as to minimize the sum, over all
gap sizes, of the squared number of open sequences with that gap (Csirik et al., "On the sum-of-squares algorithm
for bin packing", 2006). This keeps a wide range of gap sizes available, so later pieces tend to fit exactly.

The algorithm is sequential, so pieces are hash-partitioned into shards of bounded size. All shards have the same
length distribution and are packed independently. The packing tasks receive piece lengths, not token ids.
"""

import math
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from paywarden.functions.expressions import aliased_columns
from paywarden.llm.batching import release_memory, with_memory_release
from paywarden.llm.text import DOC_ID_EXPR, iter_bounded_slices
from paywarden.llm.tokenizing import ID_TYPE, TextEncoder
from paywarden.operators.joins import lookup_join
from paywarden.operators.lineage import staged

SEQUENCE_LENGTH = 2048
PIECES_PER_SHARD = 50_000

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_LAST_RESORT, _UNAVAILABLE = 1 << 40, 1 << 41


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each row, append `eos_id` and split the result into pieces of `capacity` tokens plus a remainder.

    Returns one row per piece: `doc_id`, `piece` (zero-based index), `start` (token offset in the document), `length`
    and `ids` (little-endian uint32). An empty text yields one piece containing only the EOS token. Duplicate rows
    and rows with a null id are processed like any other.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    bytes_per_id = ID_TYPE.itemsize

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_json)
        eos_bytes = np.array([eos_id], ID_TYPE).tobytes()
        release_memory()
        for rows in iter_bounded_slices(batches):
            pieces = []
            for doc_id, encoded in zip(
                rows["doc_id"].to_pylist(), encoder.encode(rows["text"])
            ):
                ids = encoded + eos_bytes
                for piece_idx, start in enumerate(
                    range(0, len(ids) // bytes_per_id, capacity)
                ):
                    chunk = ids[
                        start * bytes_per_id : (start + capacity) * bytes_per_id
                    ]
                    pieces.append(
                        (doc_id, piece_idx, start, len(chunk) // bytes_per_id, chunk)
                    )
            yield pa.record_batch(list(zip(*pieces)), _PIECE_SCHEMA)

    texts = documents.selectExpr(
        DOC_ID_EXPR, "make_valid_utf8(coalesce(text, '')) AS text"
    )
    return texts.mapInArrow(
        with_memory_release(tokenize_batches), from_arrow_schema(_PIECE_SCHEMA)
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence, replacing any columns with those names.

    `pieces` must have `doc_id`, `piece` and a `length` between 1 and `capacity`; other columns are passed through.
    Duplicate rows are placed separately. Sequence ids are non-consecutive and randomly ordered.
    """
    rows = staged(
        pieces.drop("sequence_id", "offset").selectExpr(
            "struct(*) AS row", "monotonically_increasing_id() AS row_id"
        )
    )
    num_shards = max(math.ceil(rows.count() / pieces_per_shard), 1)
    lengths = rows.select(
        "row_id", "row.length", F.xxhash64("row.doc_id", "row.piece").alias("ticket")
    )
    # Shard by the (doc_id, piece) hash so reruns are deterministic. Only hot keys that would skew a shard use row_id.
    hot_keys = staged(
        lengths.groupBy("ticket")
        .count()
        .where(f"count > {max(pieces_per_shard // 100, 1)}")
    )
    shard_expr = f"pmod(IF(count IS NULL, ticket, xxhash64(row_id)), {num_shards})"

    def pack_group(shard_pieces: pa.Table) -> pa.Table:
        return pack_shard(shard_pieces, capacity, num_shards)

    placements = (
        lookup_join(lengths, hot_keys, "ticket")
        .select("row_id", "length", "ticket", *aliased_columns(shard=shard_expr))
        .groupBy("shard")
        .applyInArrow(pack_group, "row_id BIGINT, sequence_id BIGINT, offset BIGINT")
    )
    return rows.join(placements, "row_id").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's token `ids`, and list its pieces' `doc_ids` and `offsets` for attention masks."""
    grouped = packed.groupBy("sequence_id").agg(
        F.expr("array_sort(collect_list(struct(offset, doc_id, ids))) AS parts")
    )
    concat_expr = "aggregate(parts.ids, X'', (head, ids) -> concat(head, ids))"
    return grouped.select(
        "sequence_id",
        *aliased_columns(
            ids=concat_expr, doc_ids="parts.doc_id", offsets="parts.offset"
        ),
    )


def pack_sum_of_squares(
    lengths: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack the pieces in the given order and return the sequence index and offset of each.

    With n(g) open sequences of gap g, moving one from gap g to gap g - length changes the sum by
    2 n(g - length) + 1 - (2 n(g) - 1). Full and unopened sequences are not counted. Ties go to the smallest gap.
    A new sequence is opened only if no open one has room: the original algorithm opens extra ones for future pieces,
    but a shard is finite and might never fill them.
    """
    sequences_by_gap = [[] for _ in range(capacity + 1)]
    removal_cost = np.full(capacity + 1, _UNAVAILABLE)
    insertion_cost = np.ones(capacity + 1, np.int64)
    removal_cost[capacity], insertion_cost[0] = _LAST_RESORT, 0
    sequences = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    num_opened = 0
    for index, length in enumerate(lengths):
        new_gap = int(
            (removal_cost[length:] + insertion_cost[: capacity + 1 - length]).argmin()
        )
        gap = new_gap + length
        if gap == capacity:
            sequences_by_gap[gap].append(num_opened)
            num_opened += 1
        sequences_by_gap[new_gap].append(sequences_by_gap[gap].pop())
        sequences[index], offsets[index] = sequences_by_gap[new_gap][-1], capacity - gap
        for changed_gap in {gap, new_gap} - {0, capacity}:
            count = len(sequences_by_gap[changed_gap])
            removal_cost[changed_gap] = 1 - 2 * count if count else _UNAVAILABLE
            insertion_cost[changed_gap] = 1 + 2 * count
    return sequences, offsets


def pack_shard(pieces: pa.Table, capacity: int, num_shards: int) -> pa.Table:
    """Pack one shard in order of decreasing length, so that short pieces fill the remaining gaps.

    The order is deterministic even for duplicates, so a shard recomputed after executor loss gets the same placements.
    """
    ordered = pieces.sort_by(
        [("length", "descending"), ("ticket", "ascending"), ("row_id", "ascending")]
    )
    lengths = ordered["length"].to_pylist()
    shard_id = pieces["shard"][0].as_py()
    if not 1 <= (lengths[-1] or 0) <= lengths[0] <= capacity:
        raise ValueError(f"Every piece must be from 1 to {capacity} tokens long")
    sequences, offsets = pack_sum_of_squares(lengths, capacity)
    shuffled = np.random.default_rng(shard_id).permutation(sequences.max() + 1)[
        sequences
    ]
    return pa.table(
        {
            "row_id": ordered["row_id"],
            "sequence_id": shuffled * num_shards + shard_id,
            "offset": offsets,
        }
    )
