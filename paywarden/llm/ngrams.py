"""Hash-bucketed n-gram counting, and joins between a table and n-gram occurrences.

Input texts have the columns `row_id`, `n_words`, `text` (64-bit word hashes packed as bytes) and `own` (1 if the text
is included in the counts). An n-gram's `key` is derived from the keys of its `context` (all but the last word) and its
`suffix` (all but the first). For a unigram, both the context and the suffix are the word itself.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywarden.llm.text import iter_bounded_slices, run_starts

# Let key arithmetic overflow at 64 bits, and let data partitioned by bucket join on (bucket, key) without a reshuffle.
SESSION_SETTINGS = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}

# Buckets are hash-partitioned, so each task needs several to balance the load. Every input slice emits one row per
# bucket, so the bucket count stays fixed until the task count requires more, which keeps the per-row arrays large.
BUCKETS_PER_TASK = 8
MIN_BUCKETS = 1024

# The xorshift64* multiplier: odd, with well-mixed bits.
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D

# Spark converts arrays element by element but copies binary values in bulk, so NumPy-only columns are sent as binary.
_COUNTS_DTYPES = {
    "context": np.int64,
    "suffix": np.int64,
    "count": np.int32,
    "uncounted": np.int32,
}
_COUNTS_SCHEMA = ", ".join(
    ["bucket INT", *(f"{name} BINARY" for name in _COUNTS_DTYPES)]
)
_TOTALS_SCHEMA = "context BIGINT, suffix BIGINT, count BIGINT, uses BIGINT"
_OCCURRENCES_SCHEMA = "bucket INT, key ARRAY<BIGINT>, origin ARRAY<BIGINT>"
_ORIGIN_FIELDS = (
    "shiftright(origin, 2) AS row_id",
    "(origin & 2) > 0 AS own",
    "(origin & 1) > 0 AS is_first",
)

# Spark packs two INT join keys into one long, which is faster than a wider key. Full keys are compared on each match.
_JOIN_CONDITION = (
    "bucket = table_bucket AND INT(key) = INT(table_key) AND (key ^ table_key) = 0"
)


@dataclass(frozen=True)
class NgramPartition:
    """The n-grams of a given `length` whose context hash is in range `number` of `ranges`. Requires `SESSION_SETTINGS`."""

    length: int
    number: int = 0
    ranges: int = 1

    @property
    def key(self) -> str:
        """SQL expression that computes the n-gram key from `context` and `suffix`."""
        return (
            f"(context ^ shiftrightunsigned(context, 32)) * {_HASH_MULTIPLIER}L + suffix"
            if self.length > 1
            else "suffix"
        )

    @property
    def holds_context(self) -> str:
        """SQL predicate that checks whether `context` falls in this partition's hash range."""
        return (
            f"shiftright((context & {0xFFFFFFFF}L) * {self.ranges}, 32) = {self.number}"
        )

    def counts(self, texts: DataFrame, tasks: int, min_uses: int = 1) -> DataFrame:
        """Count occurrences per `context` and `suffix`, in the `own` texts (`count`) and in all texts (`uses`).

        Each input slice is pre-aggregated, so frequent n-grams cause no skew. Tasks aggregate one bucket at a time
        and drop n-grams with fewer than `min_uses` uses, which is most of them, before they become Spark rows.
        """

        def aggregate_bucket(bucket: pa.Table) -> pa.Table:
            return self._totals(bucket, min_uses)

        partial_counts = texts.mapInArrow(
            partial(self._count_slices, bucket_count(tasks)), _COUNTS_SCHEMA
        )
        return (
            partial_counts.repartition(tasks, "bucket")
            .groupBy("bucket")
            .applyInArrow(aggregate_bucket, _TOTALS_SCHEMA)
        )

    def joined(
        self,
        texts: DataFrame,
        table: DataFrame,
        size: int,
        tasks: int,
        merged: bool = False,
    ) -> DataFrame:
        """Join `table` to each occurrence of its `key`, adding `row_id`, `own` and `is_first` (starts the text).

        `size` is the approximate number of occurrences in this partition. A hot key, with more `uses` than an average
        bucket holds, is salted across several buckets (`lanes`) and its table row is replicated to each. There are
        at most about as many hot keys as buckets.

        If `merged` is set, identical output rows are collapsed into one, with their count in `times`.
        """
        num_buckets = bucket_count(tasks)
        with_salt_counts = table.selectExpr(
            "* EXCEPT (uses)",
            f"least(ceil(uses / {size // num_buckets + 1}), {num_buckets}) AS lanes",
        )
        hot_key_table = (
            with_salt_counts.filter("lanes > 1").select("key", "lanes").toArrow()
        )
        base_bucket = f"shiftright(shiftrightunsigned(key, 32) * {num_buckets}, 32)"
        replicated = with_salt_counts.selectExpr(
            "*", "explode(IF(lanes > 1, sequence(0L, lanes - 1), array(0L))) AS lane"
        )
        salted = replicated.selectExpr(
            f"INT(({base_bucket} + lane) % {num_buckets}) AS table_bucket",
            "key AS table_key",
            "* EXCEPT (key, lanes, lane)",
        )
        schema = (
            f"{_OCCURRENCES_SCHEMA}, times ARRAY<INT>"
            if merged
            else _OCCURRENCES_SCHEMA
        )
        occurrences = _explode_by_bucket(
            texts.mapInArrow(
                partial(self._place_slices, num_buckets, hot_key_table, merged), schema
            ),
            tasks,
        )
        matches = occurrences.join(
            salted.repartition(tasks, "table_bucket").hint("shuffle_hash"),
            F.expr(_JOIN_CONDITION),
        )
        return matches.selectExpr(
            *_ORIGIN_FIELDS, "* EXCEPT (origin, table_bucket, table_key)"
        )

    def _count_slices(
        self, num_buckets: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for rows in iter_bounded_slices(batches):
            sizes, _, contexts, suffixes = self._occurrences(rows)
            keys, order, starts = _group_keys(
                _compute_keys(contexts, suffixes, self.length)
            )
            first_idx = order[starts]
            uses = np.diff(starts, append=len(order)).astype(np.int32)
            is_counted = rows["own"].to_numpy()
            count = (
                uses
                if is_counted.all()
                else _segment_sums(np.repeat(is_counted, sizes)[order], starts).astype(
                    np.int32
                )
            )
            key_columns = {
                "context": contexts[first_idx],
                "suffix": suffixes[first_idx],
            }
            yield _to_bucketed_batch(
                _assign_buckets(keys, num_buckets),
                key_columns | {"count": count, "uncounted": uses - count},
                as_bytes,
            )

    def _totals(self, bucket: pa.Table, min_uses: int) -> pa.Table:
        contexts, suffixes, counted, uncounted = (
            _binary_to_numpy(bucket[name], dtype)
            for name, dtype in _COUNTS_DTYPES.items()
        )
        _, order, starts = _group_keys(
            _compute_keys(
                contexts.view(np.uint64), suffixes.view(np.uint64), self.length
            )
        )
        count = _segment_sums(counted[order], starts)
        uses = (
            count + _segment_sums(uncounted[order], starts)
            if uncounted.any()
            else count
        )
        frequent = np.flatnonzero(uses >= min_uses)
        idx = order[starts[frequent]]
        return pa.table(
            {
                "context": contexts[idx],
                "suffix": suffixes[idx],
                "count": count[frequent],
                "uses": uses[frequent],
            }
        )

    def _place_slices(
        self,
        num_buckets: int,
        hot_key_table: pa.Table,
        merged: bool,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hot_keys = hot_key_table["key"].combine_chunks()
        salt_counts = np.append(hot_key_table["lanes"].to_numpy(), 1)
        may_be_hot = np.zeros(1 << 16, bool)
        may_be_hot[hot_keys.to_numpy().astype(np.uint16)] = True
        for rows in iter_bounded_slices(batches):
            sizes, first_idx, contexts, suffixes = self._occurrences(rows)
            keys, extra_columns = _compute_keys(contexts, suffixes, self.length), {}
            origins = np.repeat(
                rows["row_id"].to_numpy() << 2 | rows["own"].to_numpy() << 1, sizes
            )
            origins[first_idx] |= 1
            if merged:
                keys, origins, extra_columns["times"] = _count_distinct_pairs(
                    keys, origins
                )
            bucket_ids, keys = _assign_buckets(keys, num_buckets), keys.view(np.int64)
            idx = np.flatnonzero(may_be_hot.take(keys.astype(np.uint16)))
            num_salts = salt_counts[
                pc.index_in(keys[idx], hot_keys).fill_null(-1).to_numpy()
            ]
            bucket_ids[idx] = (
                bucket_ids[idx] + ((origins[idx] >> 2) + idx) % num_salts
            ) % num_buckets
            order = np.argsort(bucket_ids, kind="stable")
            columns = {
                name: values[order]
                for name, values in {
                    "key": keys,
                    "origin": origins,
                    **extra_columns,
                }.items()
            }
            yield _to_bucketed_batch(
                bucket_ids[order], columns, pa.ListArray.from_arrays
            )

    def _occurrences(self, rows: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Return this partition's n-grams as (count per row, indices of those that start a text, contexts, suffixes)."""
        bounds = np.append(0, np.cumsum(rows["n_words"].to_numpy()))
        contexts = suffixes = _binary_to_numpy(rows["text"], np.uint64)
        for n in range(1, self.length):
            keys = _compute_keys(contexts, suffixes, n)
            contexts, suffixes = keys[:-1], keys[1:]
        low, high = (
            -((-number << 32) // self.ranges)
            for number in (self.number, self.number + 1)
        )
        is_selected = contexts.astype(np.uint32) - low <= high - low - 1
        cross_boundary = np.subtract.outer(bounds, np.arange(1, self.length)).ravel()
        is_selected[
            cross_boundary[(cross_boundary >= 0) & (cross_boundary < len(is_selected))]
        ] = False
        starts = np.flatnonzero(is_selected)
        row_offsets = np.searchsorted(starts, bounds)
        non_empty = np.flatnonzero(sizes := np.diff(row_offsets))
        first_idx = row_offsets[non_empty][
            starts[row_offsets[non_empty]] == bounds[non_empty]
        ]
        return (
            sizes,
            first_idx,
            *(
                arr if len(starts) == len(arr) else arr[starts]
                for arr in (contexts, suffixes)
            ),
        )


def bucket_count(tasks: int) -> int:
    """Return the number of hash buckets to use for the given number of tasks."""
    return max(tasks * BUCKETS_PER_TASK, MIN_BUCKETS)


def _compute_keys(
    contexts: np.ndarray, suffixes: np.ndarray, length: int
) -> np.ndarray:
    if length == 1:
        return suffixes
    keys = contexts >> 32
    keys ^= contexts
    keys *= _HASH_MULTIPLIER
    keys += suffixes
    return keys


def _assign_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    bucket_ids = keys >> 32
    bucket_ids *= num_buckets
    bucket_ids >>= 32
    return bucket_ids.astype(np.min_scalar_type(num_buckets))


def _group_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, the indices that sort `keys`, and each group's start offset in sorted order.

    A plain sort is several times faster than argsort, so each key's index is packed into its low bits. Keys that
    differ only in those bits can end up out of order, which a second sort corrects.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = keys & ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    sorted_keys = keys[order]
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        order = order[np.argsort(sorted_keys, kind="stable")]
        sorted_keys = keys[order]
    starts = np.flatnonzero(run_starts(sorted_keys))
    return sorted_keys[starts], order, starts


def _count_distinct_pairs(
    keys: np.ndarray, origins: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (key, origin) pairs and their counts. Equal origins must be contiguous in the input."""
    _, order, _ = _group_keys(keys)
    keys, origins = keys[order], origins[order]
    starts = np.flatnonzero(run_starts(keys, origins))
    return (
        keys[starts],
        origins[starts],
        np.diff(starts, append=len(order)).astype(np.int32),
    )


def _segment_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum each segment of `values`, given the segments' start offsets."""
    prefix_sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[starts], append=prefix_sums[-1])


def _to_bucketed_batch(
    bucket_ids: np.ndarray,
    columns: Mapping[str, np.ndarray],
    build_array: Callable[[np.ndarray, np.ndarray], pa.Array],
) -> pa.RecordBatch:
    """Build one row per bucket, splitting each column with `build_array(offsets, values)`. `bucket_ids` must be sorted."""
    starts = np.flatnonzero(run_starts(bucket_ids))
    offsets = np.append(starts, len(bucket_ids)).astype(np.int32)
    arrays = {name: build_array(offsets, values) for name, values in columns.items()}
    return pa.record_batch({"bucket": bucket_ids[starts].astype(np.int32), **arrays})


def as_bytes(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Split `values` at `offsets` and return each segment's raw bytes as one element of a binary array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _binary_to_numpy(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode all rows of a binary column into one flat NumPy array of `dtype`."""
    if isinstance(column, pa.ChunkedArray):
        return np.concatenate(
            [
                np.empty(0, dtype),
                *(_binary_to_numpy(chunk, dtype) for chunk in column.chunks),
            ]
        )
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.empty(0, dtype)
    offset_type = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    bounds = np.frombuffer(offsets, offset_type, column.offset + len(column) + 1)
    return np.frombuffer(data, np.uint8)[bounds[column.offset] : bounds[-1]].view(dtype)


def _explode_by_bucket(df: DataFrame, tasks: int) -> DataFrame:
    """Repartition by `bucket` and explode the parallel array columns into one row per element."""
    first_col, *other_cols = df.drop("bucket").columns
    exploded = df.repartition(tasks, "bucket").selectExpr(
        "*", f"posexplode({first_col}) AS (place, value)"
    )
    return exploded.selectExpr(
        "bucket",
        f"value AS {first_col}",
        *(f"{name}[place] AS {name}" for name in other_cols),
    )
