"""Helpers for inspecting Spark query plans and execution metrics."""

import re
from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return get_plan(df).split("== Initial Plan ==")[0]


def get_shuffled_columns(df: DataFrame) -> set[str]:
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_plan(df, "formatted")
    )
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


def get_largest_task_share(df: DataFrame) -> float:
    partition_sizes_df = df.groupBy(F.spark_partition_id()).count()
    return partition_sizes_df.selectExpr("max(count) / sum(count)").first()[0]


def count_scanned_rows(df: DataFrame, folder: str) -> int:
    """Execute the DataFrame and count the rows output by file scans whose path contains `folder`."""
    df.collect()
    row_count = 0
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        node_type, children = node.getClass().getSimpleName(), node.children()
        stack += [children.apply(index) for index in range(children.size())]
        if node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            stack.append(node.plan())
        elif (
            node_type == "FileSourceScanExec"
            and f"/{folder}/" in node.relation().location().rootPaths().toString()
        ):
            row_count += node.metrics().apply("numOutputRows").value()
    return row_count


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and count the shuffle records written."""
    df.collect()
    row_count = 0
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        node_type, children = node.getClass().getSimpleName(), node.children()
        stack += [children.apply(index) for index in range(children.size())]
        if node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            stack.append(node.plan())
        elif node_type == "ShuffleExchangeExec":
            row_count += node.metrics().apply("shuffleRecordsWritten").value()
    return row_count
