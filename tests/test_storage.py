"""Tests for reading input files, replacing tables and upserting into them."""

import csv
import random
from datetime import date, datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from paywarden.operators.frames import create_small_df
from paywarden.sources.inputs import CSV_WRITE_OPTIONS, InputFolder
from paywarden.sources.keyed_table import KeyedTable
from paywarden.sources.tables import MissingTableError
from paywarden.sources.versions import VersionedFolder
from paywarden.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows, collect_rows
from tests.plans import get_largest_task_share
from tests.samples import make_input_df, make_payment

ACCOUNTS_HEADER = "account_id,customer_id,account_type,account_status,opened_date"


@pytest.mark.parametrize("input_format", ["csv", "csv-split"])
def test_csv_round_trip_preserves_special_characters(spark, tmp_path, input_format):
    # Synthetic names that cover CSV parsing edge cases.
    names = [
        "a,b",
        'say "hi"',
        '"',
        '""',
        "back\\slash\\",
        '\\"',
        " padded ",
        " ",
        "two\nlines",
        "dos\r\nline",
        "cr\r",
    ]
    names += [
        "#hash",
        "null",
        "\\N",
        "tab\t",
        "nul,\0",
        "Zoë 東京 \U0001f600",
        "x" * 20_000,
        None,
    ]
    customers = [
        {"customer_id": name, "full_name": name, "date_of_birth": date(1901, 2, 3)}
        for name in names
    ]
    timestamps = [datetime(2025, 10, 5, 2, 15, 0, 123_456), None]
    input_dfs = {
        "customers": make_input_df(spark, "customers", [*customers, {}, {}]),
        "watchlist": make_input_df(
            spark,
            "watchlist",
            [{"watchlist_id": "W", "risk_reason": name} for name in names],
        ),
        "bank_transactions": make_input_df(
            spark,
            "bank_transactions",
            [
                make_payment(transaction_timestamp=ts, amount=1e11 + 0.01)
                for ts in timestamps
            ],
        ),
    }
    for name, df in input_dfs.items():
        df.write.options(**CSV_WRITE_OPTIONS).csv(str(tmp_path / f"{name}.csv"))
        assert_same_rows(
            collect_rows(InputFolder(spark, str(tmp_path), input_format)[name]),
            collect_rows(df),
        )


@pytest.mark.parametrize("input_format", ["csv", "csv-lines", "csv-split"])
def test_reads_csv_from_external_writers(spark, tmp_path, input_format):
    (tmp_path / "accounts.csv").write_bytes(
        f"{ACCOUNTS_HEADER}\r\nA1,,Current,Active,2020-01-02\r\n".encode()
    )
    accounts_df = InputFolder(spark, str(tmp_path), input_format)["accounts"]
    assert accounts_df.collect() == [
        ("A1", None, "Current", "Active", date(2020, 1, 2))
    ]


@pytest.mark.parametrize(
    "content",
    [f"{ACCOUNTS_HEADER}\nA1,C1,x,y,never\n", "a,b,c,d,e\nA1,C1,x,y,2020-01-02\n"],
)
@pytest.mark.parametrize("input_format", ["csv", "csv-split"])
def test_read_fails_on_invalid_value_or_header(spark, tmp_path, content, input_format):
    (tmp_path / "accounts.csv").write_text(content)
    with pytest.raises((Py4JJavaError, PySparkException)):
        InputFolder(spark, str(tmp_path), input_format)["accounts"].collect()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_single_multiline_csv_file_is_read_in_parallel(
    cluster_like, tmp_path, line_end
):
    # Synthetic values: some resemble records or a header, and one spans several input splits.
    values = [
        "plain",
        'a "b"',
        "\n",
        '"\n"',
        "x\r\n\r\ny",
        f"\n{ACCOUNTS_HEADER}\nA9,C9,x,y,\n",
        "line\n" * 900,
    ]
    rng = random.Random(0)
    records = [
        (f"A{n}", "C1", *rng.choices(values, [9] * 6 + [1], k=2), date(2020, 1, 2))
        for n in range(200)
    ]
    with open(tmp_path / "accounts.csv", "w", newline="", encoding="utf-8-sig") as file:
        writer = csv.writer(file, lineterminator=line_end)
        writer.writerows([ACCOUNTS_HEADER.split(","), *records[:50], [], *records[50:]])
    cluster_like.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    unsplit_df, split_df = (
        InputFolder(cluster_like, str(tmp_path), fmt)["accounts"]
        for fmt in ("csv", "csv-split")
    )
    assert_same_rows(collect_rows(split_df), records)
    # Spark's built-in reader normalises the file's line ending to LF, even inside a value.
    normalise_exprs = (
        f"replace({name}, '{line_end}', chr(10))"
        for name in ("account_type", "account_status")
    )
    normalised_df = split_df.selectExpr(
        "account_id", "customer_id", *normalise_exprs, "opened_date"
    )
    assert_same_rows(collect_rows(normalised_df), collect_rows(unsplit_df))
    assert (
        get_largest_task_share(unsplit_df) == 1
        and get_largest_task_share(split_df) < 0.25
    )


@pytest.mark.parametrize(
    "lines", ['A1,C1,"open,y,2020-01-02\n', 'A1,C1,5" disk,y,\nA2,C1,3" disk,y,\n']
)
def test_split_read_fails_on_unbalanced_quotes(spark, tmp_path, lines):
    (tmp_path / "accounts.csv").write_text(f"{ACCOUNTS_HEADER}\n{lines}")
    with pytest.raises(PySparkException, match="Unbalanced quotes in .*accounts.csv"):
        InputFolder(spark, str(tmp_path), "csv-split")["accounts"].collect()


def test_failed_write_preserves_previous_table_version(spark, warehouse):
    warehouse.replace("numbers", spark.range(3))
    with pytest.raises((Py4JJavaError, PySparkException)):
        warehouse.replace(
            "numbers",
            spark.range(9).selectExpr("IF(id = 8, raise_error('stop'), id) AS id"),
        )
    assert Warehouse(spark, warehouse.root)["numbers"].count() == 3
    assert (
        warehouse.replace("numbers", warehouse["numbers"].filter("id > 0")).count() == 2
    )


def test_partially_written_table_is_not_visible(spark, warehouse):
    Path(warehouse.root, "tables", "numbers", "v000001").mkdir(parents=True)
    assert list(warehouse) == []
    assert warehouse.get("numbers") is None
    with pytest.raises(MissingTableError, match="numbers"):
        warehouse["numbers"]


def test_stored_table_shadows_external_table(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), external={"numbers": spark.range(1)})
    assert warehouse["numbers"].count() == 1
    warehouse.replace("numbers", spark.range(2))
    assert warehouse["numbers"].count() == 2


def test_upsert_replaces_all_rows_for_a_key_before_and_after_compaction(
    spark, warehouse
):
    table = KeyedTable(
        spark, VersionedFolder(warehouse.files, warehouse.root), "key", max_pending=2
    )
    expected = [("a", 0), ("a", 0), ("b", 0), ("b", 1), (None, 0)]
    table.replace(create_small_df(spark, expected, "key STRING, value INT"))
    for step, keys in enumerate([["a", "c"], [None, "c"], [], ["a"]], 1):
        changes = [(key, step) for key in keys]
        table.upsert(
            create_small_df(spark, changes, "key STRING, value INT"),
            label=f"step{step}",
        )
        expected = [row for row in expected if row[0] not in keys] + changes
        assert_same_rows(collect_rows(table.read()), expected)
        assert table.last_upsert() == f"step{step}"
    labels = [
        path.name.partition("-")[2] for path in sorted(Path(warehouse.root).iterdir())
    ]
    assert labels == ["snapshot8", "step1", "step2", "step3", "fold", "step4"]
    assert table.read(
        keys=create_small_df(spark, [(None,)], "key STRING")
    ).collect() == [(None, 2)]


def test_single_key_upsert_reads_and_compacts_one_bucket(spark, warehouse):
    table = KeyedTable(
        spark, VersionedFolder(warehouse.files, warehouse.root), "id", max_pending=0
    )
    table.replace(spark.range(1_000).selectExpr("id", "0 AS value"))
    for key in (7, 8):
        change_df = spark.range(key, key + 1).selectExpr("id", "1 AS value")
        assert (
            len({Path(path).parent for path in table.read(keys=change_df).inputFiles()})
            == 1
        )
        table.upsert(change_df)
    assert [
        len(list(compacted_dir.glob("key_bucket=*")))
        for compacted_dir in Path(warehouse.root).glob("*-fold")
    ] == [1, 1]
    assert_same_rows(
        collect_rows(table.read()), [(key, int(key in (7, 8))) for key in range(1_000)]
    )

    table.upsert(spark.range(500, 1_500).selectExpr("id", "2 AS value"))
    assert max(Path(warehouse.root).iterdir()).name.endswith("-snapshot8")
    assert dict(table.read().groupBy("value").count().collect()) == {
        0: 498,
        1: 2,
        2: 1_000,
    }


def test_upserts_into_empty_or_uninitialised_keyed_table(spark, warehouse):
    for name, starts_empty in (("empty", True), ("unseeded", False)):
        table = KeyedTable(
            spark,
            VersionedFolder(warehouse.files, f"{warehouse.root}/{name}"),
            "id",
            max_pending=0,
        )
        if starts_empty:
            table.replace(spark.range(0))
            assert table.read().columns == ["id"]
        table.upsert(spark.range(2))
        assert_same_rows(collect_rows(table.read()), [(0,), (1,)])


def test_upsert_supports_duplicate_keys_and_deletes_before_and_after_compaction(
    spark, warehouse
):
    def make_df(records):
        return create_small_df(spark, records, "key STRING, value INT")

    expected = [("a", 0), ("b", 0), ("c", 0)]
    table = KeyedTable(
        spark,
        warehouse.folder("keyed", "t"),
        "key",
        max_pending=1,
        base=make_df(expected),
    )
    for step, (upsert_keys, delete_keys) in enumerate(
        [("aa", "ab"), ("a", ""), ("", "c"), ("bb", "a"), ("c", "")], 1
    ):
        changes = [(key, step) for key in upsert_keys]
        table.upsert(
            make_df(changes), clearing=make_df([(key, None) for key in delete_keys])
        )
        expected = [
            row for row in expected if row[0] not in upsert_keys + delete_keys
        ] + changes
        assert_same_rows(collect_rows(table.read()), expected)


def test_amendments_persist_until_table_is_replaced(spark, warehouse):
    warehouse.replace("numbers", spark.range(3), {"load": 7, "merge": 0})
    warehouse.amend(
        "numbers", "id", spark.range(5, 6), {"merge": 2}, clearing=spark.range(1)
    )
    assert sorted(collect_rows(Warehouse(spark, warehouse.root)["numbers"])) == [
        (1,),
        (2,),
        (5,),
    ]
    assert warehouse.marks("numbers") == {"version": 1, "load": 7, "merge": 2}
    assert warehouse.unamended("numbers").filter("id = 0").count() == 1
    warehouse.replace("numbers", spark.range(1))
    assert (warehouse["numbers"].collect(), warehouse.marks("numbers")) == (
        [(0,)],
        {"version": 2},
    )


def test_appended_batches_are_compacted_and_replay_is_idempotent(spark, warehouse):
    table = warehouse.appended_table("numbers")
    max_part_count = 0
    for batch_id in range(200):
        for _ in range(2):
            table.append(
                spark.range(batch_id, batch_id + 1, numPartitions=1), f"batch{batch_id}"
            )
        max_part_count = max(max_part_count, len(table.parts()))
    Path(warehouse.root, "appended", "numbers", "v000999-batch199_level3-from1").mkdir()
    assert sorted(collect_rows(warehouse["numbers"])) == [
        (batch_id,) for batch_id in range(200)
    ]
    assert len({Path(path).parent for path in warehouse["numbers"].inputFiles()}) == 4
    assert max_part_count == 16


@pytest.mark.parametrize(
    ("condition", "expected"),
    [("id < 90", (90, 89, "text")), ("id < 0", (0, None, "text"))],
)
def test_metrics_observed_on_write_are_reused_until_table_changes(
    spark, warehouse, condition, expected
):
    metrics = {"row_count": "count(*)", "highest": "max(id)", "constant": "'text'"}
    warehouse.watch({"numbers": metrics})
    warehouse.replace(
        "numbers",
        spark.range(100).join(spark.range(100).filter(condition), "id").orderBy("id"),
    )
    observed_df = warehouse.figures("numbers", metrics)
    assert (observed_df.collect(), observed_df.inputFiles()) == ([expected], [])
    assert Warehouse(spark, warehouse.root).figures("numbers", metrics).collect() == [
        expected
    ]
    warehouse.amend("numbers", "id", spark.range(500, 501), {})
    assert warehouse.figures("numbers", metrics).first().highest == 500
