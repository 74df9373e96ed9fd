"""Corpus-wide n-gram aggregates, joined back to every occurrence.

This implements `occurrences JOIN (occurrences GROUP BY key)` for inputs with several keys per word, where one row
per occurrence would shuffle many times the corpus size. Documents are grouped into blocks of bounded size, and the
totals are hash-partitioned into the same number of partitions. Each block pre-aggregates its occurrences, so a
frequent n-gram costs one entry per block. It then sends each partition one message: a row with that partition's
keys and values as compressed columns. The partition aggregates its messages and replies to each in the original
key order, so replies do not need to include keys.

With more partitions than `fan_out`, messages would become too small. They are then merged in intermediate stages,
as in a tree aggregation, so that messages do not shrink and groups do not grow with the corpus. All grouping is
deterministic and depends only on content, so a retried task sends the same messages.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywarden.llm.text import run_starts
from paywarden.operators.sizing import compute_task_count

# Per-document overhead, added to the text size when sizing blocks.
ROW_BYTES = 64

_MESSAGE_SCHEMA = (
    "sender BIGINT, receiver BIGINT, size BIGINT, keys BINARY, figures BINARY"
)
_REPLY_SCHEMA = "asker BIGINT, part BIGINT, changes BINARY"


@dataclass(frozen=True)
class BlockingConfig:
    """Average text size per block (`block_bytes`) and maximum number of messages sent per block (`fan_out`).

    A task needs about 40 times `block_bytes` of memory. Neither setting affects results.
    """

    block_bytes: int = 3 << 20
    fan_out: int = 1024


@dataclass(frozen=True)
class NgramAggregation:
    """Defines how n-grams are extracted and aggregated.

    `occurrences` explodes a block of documents into unsigned 64-bit keys and one row of 64-bit values for each
    aggregate function in `combine`.
    """

    occurrences: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]
    combine: Sequence[np.ufunc]


def with_corpus_totals(
    texts: DataFrame,
    aggregation: NgramAggregation,
    finalize: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Call `finalize` with each block of `texts` (`doc_id`, `text`, ...) and the corpus totals for its occurrences."""
    total_bytes = texts.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 1
    target_partitions = compute_task_count(
        texts.sparkSession, total_bytes, blocking.block_bytes
    )
    num_levels = max(math.ceil(math.log(target_partitions, blocking.fan_out)), 1)
    fan_out = math.ceil(target_partitions ** (1 / num_levels))
    partitioner = _KeyRangePartitioner(aggregation, fan_out**num_levels)
    first_span, *remaining_spans = (
        fan_out**level for level in reversed(range(num_levels))
    )

    def build_messages(block: pa.Table) -> pa.Table:
        keys, values, _ = partitioner.totals_of_block(block)
        return partitioner.parcels(block["block"][0].as_py(), keys, values, first_span)

    def finalize_block(block: pa.Table, replies: pa.Table) -> pa.Table:
        _, values, inverse_indices = partitioner.totals_of_block(block)
        return finalize(
            block, _apply_deltas(values, replies).take(inverse_indices, axis=1)
        )

    blocks = texts.selectExpr(
        "*", f"pmod(xxhash64(doc_id, text), {partitioner.parts}) AS block"
    ).groupBy("block")
    replies = _compute_total_deltas(
        blocks.applyInArrow(build_messages, _MESSAGE_SCHEMA),
        partitioner,
        remaining_spans,
    )
    return blocks.cogroup(replies.groupBy("asker")).applyInArrow(finalize_block, schema)


@dataclass(frozen=True)
class _KeyRangePartitioner:
    """Aggregates values by key and routes them to `parts` equal-width key ranges."""

    tally: NgramAggregation
    parts: int

    def totals(
        self, keys: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted distinct keys, their aggregated values, and each input key's index in the result."""
        order = np.argsort(keys)
        sorted_keys = keys[order]
        is_first = run_starts(sorted_keys)
        starts = np.flatnonzero(is_first)
        inverse_indices = np.empty(len(keys), np.int32)
        inverse_indices[order] = np.cumsum(is_first, dtype=np.int32) - 1
        aggregates = [
            combine.reduceat(row[order], starts)
            for combine, row in zip(self.tally.combine, values)
        ]
        return sorted_keys[starts], np.stack(aggregates), inverse_indices

    def totals_of_block(
        self, block: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.totals(*self.tally.occurrences(block))

    def parcels(
        self, sender: int, keys: np.ndarray, values: np.ndarray, span: int
    ) -> pa.Table:
        """Build messages routing each sorted key within the group of `span` partitions that contains its final one."""
        partition_ids = ((keys >> np.uint64(32)).astype(np.int64) * self.parts) >> 32
        receivers = partition_ids // span * span + sender % span
        starts = np.flatnonzero(run_starts(receivers))
        key_deltas = np.diff(keys, prepend=np.uint64(0))
        key_deltas[starts] = keys[starts]
        bounds = np.append(starts, len(keys))
        columns = {
            "sender": np.full(len(starts), sender),
            "receiver": receivers[starts],
            "size": np.diff(bounds),
        }
        return pa.table(
            {
                **columns,
                "keys": _compress_slices(key_deltas[None], bounds),
                "figures": _compress_slices(values, bounds),
            }
        )

    def contents(self, messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys = np.concatenate(
            [deltas[0].cumsum() for deltas in _decompress_slices(messages["keys"], 1)]
        ).view(np.uint64)
        return keys, np.hstack(
            list(_decompress_slices(messages["figures"], len(self.tally.combine)))
        )


def _compute_total_deltas(
    messages: DataFrame, partitioner: _KeyRangePartitioner, spans: Sequence[int]
) -> DataFrame:
    """Compute the corpus totals minus each message's values. These deltas are mostly zero, so they compress well."""

    def merge_and_forward(received: pa.Table) -> pa.Table:
        keys, totals, _ = partitioner.totals(*partitioner.contents(received))
        return partitioner.parcels(
            received["receiver"][0].as_py(), keys, totals, spans[0]
        )

    def build_replies(
        received: pa.Table, downstream_replies: pa.Table | None
    ) -> pa.Table:
        keys, values = partitioner.contents(received)
        _, totals, inverse_indices = partitioner.totals(keys, values)
        deltas = (
            _apply_deltas(totals, downstream_replies).take(inverse_indices, axis=1)
            - values
        )
        compressed = _compress_slices(
            deltas, np.cumsum([0, *received["size"].to_pylist()])
        )
        return pa.table(
            {
                "asker": received["sender"],
                "part": received["receiver"],
                "changes": compressed,
            }
        )

    by_receiver = messages.groupBy("receiver")
    if not spans:
        return by_receiver.applyInArrow(
            lambda received: build_replies(received, None), _REPLY_SCHEMA
        )
    downstream = _compute_total_deltas(
        by_receiver.applyInArrow(merge_and_forward, _MESSAGE_SCHEMA),
        partitioner,
        spans[1:],
    )
    return by_receiver.cogroup(downstream.groupBy("asker")).applyInArrow(
        build_replies, _REPLY_SCHEMA
    )


def _apply_deltas(values: np.ndarray, replies: pa.Table | None) -> np.ndarray:
    if replies is None or replies.num_rows == 0:
        return values
    return values + np.hstack(
        list(_decompress_slices(replies.sort_by("part")["changes"], len(values)))
    )


def _compress_slices(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Compress column slices of a 2D array of 64-bit integers, byte-shuffling first so that zero bytes form runs."""
    byte_planes = values.view(np.uint8).reshape(*values.shape, 8).transpose(0, 2, 1)
    compressor = zstandard.ZstdCompressor(1)
    slices = (
        byte_planes[:, :, start:end].tobytes()
        for start, end in pairwise(bounds.tolist())
    )
    return pa.array(map(compressor.compress, slices), pa.binary())


def _decompress_slices(slices: pa.ChunkedArray, row_count: int) -> Iterable[np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()
    for compressed in slices.to_pylist():
        byte_planes = np.frombuffer(
            decompressor.decompress(compressed), np.uint8
        ).reshape(row_count, 8, -1)
        yield np.ascontiguousarray(byte_planes.transpose(0, 2, 1)).view(np.int64)[
            :, :, 0
        ]
