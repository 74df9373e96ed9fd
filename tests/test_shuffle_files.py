"""Tests that shuffle files are cleaned up after a write completes."""

import time
from pathlib import Path

import pytest

from paywarden.operators.lineage import checkpointed, staged
from paywarden.session import SHUFFLE_CLEANUP_SETTING


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path for local_dir in local_dirs for path in Path(local_dir).glob("*/shuffle_*")
    }


@pytest.mark.parametrize("way", ["checkpoint", "staged", "table"])
def test_write_removes_shuffle_files_and_restores_cleanup_setting(
    spark, warehouse, way
):
    writers = {
        "checkpoint": checkpointed,
        "staged": staged,
        "table": lambda df: warehouse.replace("numbers", df),
    }
    initial_files = list_shuffle_files(spark)
    initial_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    stored_df = writers[way](spark.range(1_000).repartition(4, "id"))
    deadline = time.monotonic() + 5
    while list_shuffle_files(spark) - initial_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files(spark) - initial_files
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == initial_setting
    assert sorted(row.id for row in stored_df.collect()) == list(range(1_000))
