"""Size estimates for choosing join strategies, sample sizes and partition counts."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_TASK_ROWS = 25_000
MIN_TASK_BYTES = 512 * 1024
ROW_GROUP_BYTES = 128 * 1024 * 1024
REPARTITION_RUN_ROWS = 64

# Assumed upper bound on the ratio of in-memory size to on-disk size.
MAX_EXPANSION_FACTOR = 32
FIELD_BYTES = 8

# Limits on the samples used for query planning.
MAX_SAMPLE_FILES = 200
TARGET_SAMPLE_ROWS = 100_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a scan is based on file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_source_bytes(df: DataFrame) -> int:
    """Return the total size of the plan's sources. Unlike `estimate_size_bytes`, this is not inflated by joins."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def measure_in_memory_bytes(df: DataFrame) -> int:
    """Scan the DataFrame and sum its in-memory row sizes: a header, one slot per field and the string data."""
    string_lengths = (
        F.coalesce(F.octet_length(df[name]), F.lit(0))
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    return (
        df.select(
            F.sum(sum(string_lengths, F.lit(FIELD_BYTES * (len(df.columns) + 1))))
        ).first()[0]
        or 0
    )


def list_parquet_files(df: DataFrame) -> list[str]:
    """Return the input files of a plain Parquet scan, or an empty list for any other DataFrame."""
    if not df._jdf.queryExecution().analyzed().children().isEmpty():
        return []
    return [path for path in df.inputFiles() if path.endswith(".parquet")]


def file_row_index(df: DataFrame) -> Column:
    """Return each row's index within its Parquet file, even if the table has its own `_metadata` column."""
    return df.metadataColumn("_metadata")["row_index"]


def sample_columns(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, int]:
    """Return a random sample of the columns and its approximate row count."""
    if len(files := list_parquet_files(df)) > MAX_SAMPLE_FILES:
        sampled_files = sorted(files)[:: math.ceil(len(files) / MAX_SAMPLE_FILES)]
        df = df.sparkSession.read.schema(df.schema).parquet(*sampled_files)
    row_count = max(df.count(), 1)
    sample_size = min(row_count, TARGET_SAMPLE_ROWS)
    return df.select(*columns).sample(sample_size / row_count, seed=0), sample_size


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame fits within the session's broadcast threshold.

    The optimizer estimates from compressed sizes, so millions of ids can look like a small table. The in-memory
    size is therefore measured when the estimate is under the threshold, but not by a safe margin.
    """
    threshold = get_broadcast_threshold(df.sparkSession)
    estimate = estimate_size_bytes(df)
    return estimate <= threshold and (
        estimate * MAX_EXPANSION_FACTOR <= threshold
        or measure_in_memory_bytes(df) <= threshold
    )


def fits_hash_join(df: DataFrame) -> bool:
    """Return whether the source size per shuffle partition is within the broadcast threshold."""
    spark = df.sparkSession
    return estimate_source_bytes(df) <= get_broadcast_threshold(spark) * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes, which is negative if broadcasting is disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def compute_task_count(
    spark: SparkSession, row_count: int, max_rows_per_task: int
) -> int:
    """Return a task count that respects `max_rows_per_task` and uses the available cores without tiny tasks."""
    useful_parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / MIN_TASK_ROWS)
    )
    return max(math.ceil(row_count / max_rows_per_task), useful_parallelism, 1)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a Parquet scan with few row groups across the cores, ahead of expensive per-row work.

    A table with enough files or bytes to saturate the cluster is returned unchanged, without a shuffle, as is
    any DataFrame that is not a plain scan.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    task_count = min(cores, size_bytes // MIN_TASK_BYTES)
    if (
        task_count < 2
        or size_bytes >= cores * ROW_GROUP_BYTES
        or not 0 < len(list_parquet_files(df)) <= task_count // 2
    ):
        return df
    return df.repartition(
        task_count, F.floor(file_row_index(df) / REPARTITION_RUN_ROWS)
    )
