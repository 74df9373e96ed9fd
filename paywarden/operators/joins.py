"""Joins that handle skewed join keys."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import compress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywarden.functions.expressions import translate
from paywarden.operators.frames import union_all
from paywarden.operators.sieve import Sieve
from paywarden.operators.sizing import (
    fits_broadcast,
    fits_hash_join,
    list_parquet_files,
    file_row_index,
    sample_columns,
)

# Hot key detection only reports values that occur often enough in the sample.
MIN_HOT_KEY_SAMPLES = 200
MAX_HOT_KEYS = 200

# Salted keys hash to arbitrary tasks, so several salts per task are needed to balance the load.
SALTS_PER_TASK = 8


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join `lookup_df` to distinct rows whose `key` may be skewed. Null keys never match.

    Spark broadcasts a lookup table that it estimates to be small. Otherwise adaptive query execution (AQE) splits
    skewed partitions, but only if both inputs come directly from a shuffle and nothing downstream relies on the
    join's partitioning. An aggregation on the same key just before or after the join would silently prevent that.
    Null-safe equality shuffles on a derived key that no adjacent operator shares, so skew join handling always
    applies.
    """
    return _salted_join(df, lookup_df.filter(f"{key} IS NOT NULL"), key, how, lanes={})


def hint_sort_merge(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, which can spill, so that `df` is not collected on the driver for a broadcast."""
    return df.hint("merge")


def salted_lookup_joins(
    df: DataFrame,
    lookups: Sequence[tuple[DataFrame, str]],
    how: str = "left",
    null_is_key: bool = False,
    keys_from: DataFrame | None = None,
    few_match: bool = False,
) -> DataFrame:
    """Join each (lookup table, key) in turn, like `lookup_join`, to raw rows that may contain exact duplicates.

    AQE detects skew from compressed sizes, and duplicates compress so well that it misses them. So when a lookup
    table is too large to broadcast, hot keys are detected from a sample. Their rows are salted, and the matching
    lookup rows are replicated for every salt. The sample affects load balancing only, not the result.

    The sample is drawn from `df`, or from `keys_from`, which should hold the same keys and be cheaper to read.

    Set `few_match` when most rows have no match. Only rows that pass a Bloom filter (`Sieve`) on a large lookup table
    are then shuffled, and a left or anti join scans `df` twice. This affects performance only, not the result.
    """
    shuffle_flags = [
        not df.isStreaming and not fits_broadcast(lookup_df) for lookup_df, _ in lookups
    ]
    shuffle_keys = sorted({key for _, key in compress(lookups, shuffle_flags)})
    salt_counts = (
        _find_hot_keys(df if keys_from is None else keys_from, shuffle_keys)
        if shuffle_keys
        else {}
    )
    if salt_counts:
        # Neither salt depends on row arrival order, so a retried task assigns the same salts.
        df = df.withColumn(
            "_salt",
            file_row_index(df) if list_parquet_files(df) else F.spark_partition_id(),
        )
    for (lookup_df, key), needs_shuffle in zip(lookups, shuffle_flags):
        filtered_lookup = (
            lookup_df if null_is_key else lookup_df.filter(f"{key} IS NOT NULL")
        )
        # The hint stops the optimizer from broadcasting a table whose size it underestimates, and avoids a sort.
        hinted_lookup = (
            filtered_lookup.hint("shuffle_hash")
            if needs_shuffle and fits_hash_join(lookup_df)
            else filtered_lookup
        )
        bloom_filter = (
            _build_bloom_filter(df, filtered_lookup, key, how)
            if few_match and needs_shuffle
            else None
        )
        joined = _salted_join(
            bloom_filter.passed(df) if bloom_filter else df,
            hinted_lookup,
            key,
            how,
            salt_counts.get(key, {}),
        )
        df = (
            union_all([joined, bloom_filter.stopped(df)])
            if bloom_filter and how != "left_semi"
            else joined
        )
    return df.drop("_salt") if salt_counts else df


def _build_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str
) -> Sieve | None:
    """Build a Bloom filter on the lookup keys, or return None if the join cannot use one.

    Equal numbers of different types hash differently, so the key must have the same type on both sides.
    """
    is_supported = (
        how in ("left", "left_semi", "left_anti")
        and df.schema[key].dataType == lookup_df.schema[key].dataType
    )
    return Sieve.of(lookup_df, key) if is_supported else None


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str, lanes: Mapping[int, int]
) -> DataFrame:
    condition = f"{key} <=> _side_key"
    if lanes:
        salt_count = translate(f"xxhash64({key})", lanes, "1")
        lookup_df = lookup_df.selectExpr(
            "*", f"explode(sequence(0, {salt_count} - 1)) AS _lane"
        )
        condition += f" AND pmod(_salt, {salt_count}) = _lane"
    return df.join(
        lookup_df.withColumnRenamed(key, "_side_key"), F.expr(condition), how
    ).drop("_side_key", "_lane")


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[str, dict[int, int]]:
    """For each key column, map the hash of every value that would fill over half a partition to its salt count."""
    spark = df.sparkSession
    sample, sample_size = sample_columns(df, keys)
    hash_exprs = ", ".join(f"'{key}', xxhash64({key})" for key in keys)
    frequent_keys = (
        sample.selectExpr(f"stack({len(keys)}, {hash_exprs}) AS (key, value)")
        .groupBy("key", "value")
        .count()
        .filter(f"count >= {MIN_HOT_KEY_SAMPLES}")
    )
    partition_count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salt_counts = defaultdict(dict)
    for key, key_hash, count in frequent_keys.orderBy(F.desc("count")).take(
        MAX_HOT_KEYS
    ):
        if (partitions_filled := partition_count * count / sample_size) > 0.5:
            salt_counts[key][key_hash] = math.ceil(partitions_filled * SALTS_PER_TASK)
    return salt_counts
