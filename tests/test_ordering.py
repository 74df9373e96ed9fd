"""Tests for row numbering and sequential IDs, using Python's built-in sort as the reference."""

import random

import pytest

from paywarden.operators.frames import create_small_df
from paywarden.operators.ordering import (
    SequentialIdGenerator,
    Worklist,
    top_n,
    top_n_per_group,
    with_position,
    build_worklists,
)
from tests.comparing import assert_same_rows, collect_rows

SCHEMA = "team STRING, score DOUBLE, name STRING"
ORDER = ("score DESC", "name")


@pytest.fixture(scope="module")
def records():
    rng = random.Random(1)
    scores = [None, -1.5, 0.0, 2.0, 2.5]
    names = [None, "", "a", "B", "é", "￮", "\U0001f600"]
    return [
        (rng.choice("xyz"), rng.choice(scores), rng.choice(names)) for _ in range(400)
    ]


def expected_row_numbers(records):
    ranked = sorted(
        records,
        key=lambda row: (row[1] is None, -(row[1] or 0), row[2] is None, row[2] or ""),
    )
    return [(position, *row) for position, row in enumerate(ranked, 1)]


def test_positions_follow_sort_order_regardless_of_partitioning(cluster_like, records):
    df = create_small_df(cluster_like, records, SCHEMA)
    single_partition_rows, multi_partition_rows = (
        sorted(collect_rows(with_position(df.repartition(count), ORDER)))
        for count in (1, 7)
    )
    assert single_partition_rows == multi_partition_rows
    assert [(row[0], *row[2:]) for row in single_partition_rows] == [
        (row[0], *row[2:]) for row in expected_row_numbers(records)
    ]


def test_positions_restart_for_each_group(cluster_like, records):
    numbered_df = with_position(
        create_small_df(cluster_like, records, SCHEMA), ORDER, restart_at="team"
    )
    expected = [
        row
        for team in "xyz"
        for row in expected_row_numbers(
            [record for record in records if record[0] == team]
        )
    ]
    assert_same_rows(collect_rows(numbered_df), expected)


def test_skewed_sort_key_is_numbered_across_multiple_tasks(cluster_like):
    df = cluster_like.range(24_000, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, id, -1) AS value"
    )
    numbered_df = with_position(df, ["value"])
    assert sorted(row.position for row in numbered_df.collect()) == list(
        range(1, 24_001)
    )
    partition_sizes_df = (
        numbered_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert partition_sizes_df.selectExpr("max(count)").first()[0] < 24_000 / 4


def test_with_position_handles_empty_input(spark):
    assert (
        with_position(
            create_small_df(spark, [], SCHEMA), ORDER, restart_at="team"
        ).collect()
        == []
    )


def test_zero_padding_does_not_truncate_ids(spark):
    id_generator = SequentialIdGenerator("ticket", prefix="T-", digits=2, order=["id"])
    tickets_df = id_generator.assign(
        spark.range(101).selectExpr("id", "0 AS unwanted"), keep=[]
    )
    assert tickets_df.columns == ["ticket", "id"]
    tickets_by_id = {
        row[0]: tuple(row[1:])
        for row in tickets_df.selectExpr("id", "ticket", id_generator.number).collect()
    }
    assert [tickets_by_id[index] for index in (0, 98, 100)] == [
        ("T-01", 1),
        ("T-99", 99),
        ("T-101", 101),
    ]


def test_top_n_overall_and_per_group(cluster_like, records):
    df = create_small_df(cluster_like, records, SCHEMA)
    assert collect_rows(top_n(df, ORDER, 30).drop("team")) == [
        (row[0], *row[2:]) for row in expected_row_numbers(records)[:30]
    ]
    expected = [
        row
        for team in "xyz"
        for row in expected_row_numbers(
            [record for record in records if record[0] == team]
        )[:12]
    ]
    assert_same_rows(collect_rows(top_n_per_group(df, "team", ORDER, 12)), expected)


def test_row_can_appear_in_multiple_worklists(spark):
    worklists = [
        Worklist("even", "id % 2 = 0", ["id"]),
        Worklist("small", "id < 3", ["id = 1", "0"]),
        Worklist("largest", "true", ["id"], limit=1),
        Worklist("none", "false", ["id"]),
    ]
    expected = [
        ("even", 1, 4),
        ("even", 2, 2),
        ("even", 3, 0),
        ("small", 1, 1),
        ("small", 2, 0),
        ("small", 3, 2),
    ]
    assert_same_rows(
        collect_rows(build_worklists(spark.range(5), worklists, tie_breaker="id")),
        [*expected, ("largest", 1, 4)],
    )
