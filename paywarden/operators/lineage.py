"""Checkpointing and staging of intermediate results in shared storage, where they survive executor loss."""

import os
import uuid
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from paywarden.session import run_concurrently, releasing_shuffles

CHECKPOINT_CONFIG_KEY = "spark.checkpoint.dir"
LOCAL_CHECKPOINT_ENV_VAR = "PAYWARDEN_LOCAL_CHECKPOINTS"

_checkpoint_dir_lock = Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`."""
    context = spark.sparkContext
    with _checkpoint_dir_lock:
        if context.getCheckpointDir() is None:
            base_dir = spark.conf.get(
                CHECKPOINT_CONFIG_KEY, None
            ) or _get_local_checkpoint_dir(spark)
            context.setCheckpointDir(base_dir)
        return context.getCheckpointDir()


def _get_local_checkpoint_dir(spark: SparkSession) -> str:
    """Return a local session's fallback directory, from the environment or else under the SQL warehouse."""
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_CONFIG_KEY} to a folder that every executor can reach"
        )
    return (
        os.environ.get(LOCAL_CHECKPOINT_ENV_VAR)
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to a reliable checkpoint, preserving its partitions."""
    get_checkpoint_dir(rows.sparkSession)
    with releasing_shuffles(rows.sparkSession):
        # A DataFrame captures the shuffle cleanup setting when it is created, so create a new one here.
        return rows.select("*").checkpoint()


def checkpointed_all(*dfs: DataFrame) -> list[DataFrame]:
    """Checkpoint several DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, (partial(checkpointed, df) for df in dfs)
    )


def staged(rows: DataFrame, *partition_columns: str) -> DataFrame:
    """Write the DataFrame to Parquet, partitioned by any given columns, and read it back.

    This is more expensive to write than a checkpoint, but readers can prune columns and the optimizer sees the
    actual size instead of an estimate that compounds across iterations.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "staged")
    with releasing_shuffles(spark):
        rows.write.parquet(path, partitionBy=list(partition_columns) or None)
    return spark.read.schema(rows.schema).parquet(path)
