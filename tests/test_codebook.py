"""Tests that categories and flags are dictionary-encoded for enrichment shuffles and decoded losslessly."""

import pytest

from paywarden.operators.codebook import CODE_BITS, Codebook
from paywarden.operators.frames import create_small_df
from paywarden.plans import rules
from paywarden.plans.enrichment import build_enriched_transactions
from paywarden.queries.statements import statement
from paywarden.queries.transactions import transaction_enrichment
from paywarden.sources.inputs import InputFolder
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
)
from tests.odd_rows import copy_with_edge_case_rows
from tests.plans import get_shuffled_columns

SCHEMA = "id BIGINT, status STRING, flag INT"
RECORDS = [
    (1, "Paid", 0),
    (2, "", -(2**31)),
    (3, None, None),
    (4, "it's \\ ${é}", 1),
    (5, "Paid", 7),
    (6, "New", None),
]


@pytest.mark.parametrize("seen", [0, 1, 4, 6])
def test_round_trip_preserves_seen_and_unseen_values(spark, seen):
    codebook = Codebook.of(
        create_small_df(spark, RECORDS[:seen], SCHEMA),
        ["id", "status", "flag"],
        "_code",
    )
    df = create_small_df(spark, RECORDS, SCHEMA)
    decoded_df = codebook.decoded(codebook.encoded(df).repartition(2))
    assert sorted(decoded_df.dtypes) == sorted(df.dtypes)
    assert_same_rows(collect_rows(decoded_df.select(*df.columns)), RECORDS)


def test_round_trip_when_cardinality_exceeds_code_capacity(spark):
    df = spark.range(500).selectExpr(
        *(f"INT(id % {60 + i}) AS c{i}" for i in range(14))
    )
    codebook = Codebook.of(df, df.columns, "_code")
    assert (
        sum(len(values).bit_length() for values in codebook.usual.values()) == CODE_BITS
    )
    assert_same_rows(
        collect_rows(
            codebook.decoded(codebook.encoded(df).repartition(2)).select(*df.columns)
        ),
        collect_rows(df),
    )


def test_enrichment_does_not_shuffle_raw_transaction_categories(
    cluster_like, data_folder, tmp_path
):
    folder = copy_with_edge_case_rows(data_folder, tmp_path)
    enriched_df = transaction_enrichment(cluster_like, folder)
    assert get_shuffled_columns(enriched_df) & {
        "amount",
        "channel",
        "status",
        "cross_border_flag",
    } == {"amount"}
    assert_matches_sql(
        enriched_df, connect_duckdb(folder), statement("transaction_enrichment")
    )


def test_stored_scores_do_not_shuffle_raw_transaction_categories(
    spark, cluster_like, data_folder, tmp_path
):
    folder = copy_with_edge_case_rows(data_folder, tmp_path)
    scores_df = rules.build_scores_for_storage(InputFolder(cluster_like, folder))
    assert get_shuffled_columns(scores_df) & {
        "amount",
        "channel",
        "status",
        "cross_border_flag",
    } == {"amount"}
    unencoded_scores_df = rules.score_transactions(
        build_enriched_transactions(InputFolder(spark, folder))
    )
    assert_same_rows(collect_rows(scores_df), collect_rows(unencoded_scores_df))
