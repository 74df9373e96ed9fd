"""Tests that indexed case lookups match a full scan while reading only a fraction of the data."""

import random
from dataclasses import replace

import pytest
from paywarden.operators.frames import create_small_df
from paywarden.operators.text_index import get_posting_lists
from paywarden.plans.cases import CASE_IDS
from paywarden.reports.case_search import (
    CASE_INDEX,
    get_or_build_case_index,
    find_cases_containing,
    search_cases,
)
from paywarden.sources import names
from paywarden.sources.layouts import TABLE_LAYOUTS
from paywarden.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows, collect_rows
from tests.plans import count_scanned_rows

CASE_COUNT = 40_000


@pytest.fixture(scope="module")
def many_cases(spark, tmp_path_factory) -> Warehouse:
    layouts = {
        name: replace(layout, group_rows=500) for name, layout in TABLE_LAYOUTS.items()
    }
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("cases")), layouts=layouts)
    cases_df = spark.range(1, CASE_COUNT + 1).selectExpr(
        f"{CASE_IDS.id_of('id')} AS case_id",
        "printf('CUST%09d', id * 7919 % 2000) AS customer_id",
        f"printf('TXN%010d', id * 7919 % {CASE_COUNT}) AS transaction_id",
        "'Rule-based risk alert' AS case_title",
        "concat('Transaction ', transaction_id, ' triggered the rules.') AS case_description",
        "'Review it.' AS recommended_action",
        "'P3' AS case_priority",
        "30D AS risk_score",
    )
    warehouse.replace(names.CASES, cases_df)
    return warehouse


def test_selective_search_scans_small_fraction_of_index_and_cases(spark, many_cases):
    matches_df = find_cases_containing(many_cases, "Transaction txn0000012345 t")
    assert matches_df.select("transaction_id").collect() == [("TXN0000012345",)]
    assert 0 < count_scanned_rows(matches_df, names.CASES) < CASE_COUNT / 10
    index_df = get_or_build_case_index(many_cases)
    postings_df = get_posting_lists(
        index_df, create_small_df(spark, [("0000012345",)], "piece STRING")
    )
    assert (
        0 < count_scanned_rows(postings_df, names.CASE_INDEX) < index_df.count() / 100
    )


def test_search_matches_full_scan_for_any_query_length_and_after_table_overwrite(
    spark, warehouse
):
    # Synthetic text with wildcards, unusual whitespace, special Unicode case mappings and very long words.
    words = [
        "P3",
        "p3|%",
        "a_b",
        "\\",
        "it's",
        " ",
        "\n",
        "İSTANBUL",
        "ΟΔΟΣ",
        "Straße",
        "東京\U0001f600",
    ]
    words.append("ab" * 60 + "c")
    rng = random.Random(4)
    schema = ", ".join(f"{name} STRING" for name in ("case_id", *CASE_INDEX.fields))

    def generate_field_values() -> list[str]:
        return [
            rng.choice(["", " "]).join(rng.choices(words, k=rng.randrange(4)))
            for _ in CASE_INDEX.fields
        ]

    for start_id, num_queries in ((1, 400), (9_999_950, 12)):
        cases = [
            (f"CASE-{start_id + offset:07d}", *generate_field_values())
            for offset in range(150)
        ]
        warehouse.replace(names.CASES, create_small_df(spark, cases, schema))
        queries = [
            None,
            "",
            " ",
            "   ",
            "%",
            "_",
            "P3",
            "p3",
            "p3",
            "οδος",
            "absent",
            "ab" * 60 + "d",
        ]
        for _ in range(num_queries):
            concatenated_fields = " ".join(rng.choice(cases)[1:])
            start = rng.randrange(len(concatenated_fields))
            queries.append(
                concatenated_fields[start : start + rng.choice([1, 2, 5, 17, 90])]
            )
        expected = [
            (query, case_id, matched_fields)
            for query in filter(None, set(queries))
            for case_id, *values in cases
            if (
                matched_fields := [
                    name
                    for name, value in zip(CASE_INDEX.fields, values)
                    if query.lower() in value.lower()
                ]
            )
        ]
        matches_df = search_cases(
            warehouse, create_small_df(spark, zip(queries), "search_text STRING")
        )
        assert_same_rows(
            collect_rows(matches_df.select("search_text", "case_id", "matched_fields")),
            expected,
        )
    assert search_cases(
        warehouse, create_small_df(spark, [], "search_text STRING")
    ).isEmpty()
