"""Tests that plans scale to a cluster: skew handling, scan pruning and no single-partition bottlenecks."""

import re
from types import SimpleNamespace

import pyarrow as pa
import pytest
from paywarden.operators.joins import lookup_join, salted_lookup_joins
from paywarden.operators.lineage import get_checkpoint_dir
from paywarden.operators.sizing import repartition_small_scan
from paywarden.plans import network
from paywarden.plans.anomalies import AnomalyModel
from paywarden.plans.enrichment import enrich
from paywarden.plans.explanations import EXPLANATION_IDS, score_evidence
from paywarden.plans.features import materialize_features
from paywarden.queries import explanations, ledgers, quality, transactions, transfers
from paywarden.queries import rules as rule_queries
from paywarden.queries.statements import statement
from paywarden.sources import names
from paywarden.sources.inputs import InputFolder
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
)
from tests.odd_rows import copy_with_edge_case_rows
from tests.plans import get_final_plan, get_largest_task_share, get_plan


def test_skewed_join_is_split_even_between_aggregations_on_the_same_key(cluster_like):
    df = cluster_like.range(30_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id AS value"
    )
    lookup_df = cluster_like.range(1_000).selectExpr("id AS key").groupBy("key").count()
    assert "skew=true" in get_final_plan(
        lookup_join(df, lookup_df, "key").groupBy("key").sum("count", "value")
    )


def test_enrichment_balances_duplicates_and_shuffles_transactions_once_per_join_key(
    cluster_like, data_folder, tmp_path
):
    inputs = InputFolder(cluster_like, data_folder)
    transactions_df = inputs["bank_transactions"]
    original_df = transactions_df.filter("customer_id = 'CUST000000001'").limit(1)
    duplicates_df = original_df.selectExpr(
        "*", "explode(sequence(1, 2000)) AS copy"
    ).drop("copy")
    transactions_df.union(duplicates_df).coalesce(1).write.parquet(
        str(tmp_path / "copies")
    )

    enriched_df = enrich(cluster_like.read.parquet(str(tmp_path / "copies")), inputs)
    assert get_largest_task_share(enriched_df) < 0.3
    assert len(re.findall("SortMergeJoin.*LeftOuter", get_final_plan(enriched_df))) == 3
    connection = connect_duckdb(data_folder)
    connection.sql(
        f"CREATE OR REPLACE VIEW bank_transactions AS FROM '{tmp_path}/copies/*.parquet'"
    )
    assert_matches_sql(enriched_df, connection, statement("transaction_enrichment"))


def test_lookup_table_that_is_small_only_when_compressed_is_not_broadcast(
    spark, tmp_path
):
    session = spark.newSession()
    path = str(tmp_path / "accounts")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "256k")
    accounts_df = session.range(30_000, numPartitions=1).selectExpr(
        "format_string('ACC%09d', id) AS account_id", "1 AS n"
    )
    accounts_df.write.parquet(path, compression="zstd")
    df = session.range(60_000).selectExpr("format_string('ACC%09d', id) AS account_id")
    joined_df = salted_lookup_joins(df, [(session.read.parquet(path), "account_id")])
    plan = get_final_plan(joined_df)
    assert "ShuffledHashJoin" in plan and not re.search("Broadcast|Sort", plan)
    assert joined_df.selectExpr("count(*)", "sum(n)").first() == (60_000, 30_000)
    assert "Broadcast" in get_plan(
        salted_lookup_joins(df, [(session.read.parquet(path).limit(100), "account_id")])
    )


@pytest.mark.parametrize(
    ("how", "null_is_key"), [("left", False), ("left_semi", True), ("left_anti", False)]
)
def test_salting_reduces_skew_without_changing_results(cluster_like, how, null_is_key):
    df = cluster_like.range(9_000, numPartitions=24).selectExpr(
        "elt(int(id % 3 + 1), 'hot', NULL, string(id)) key"
    )
    lookup_key_expr = (
        "CASE id DIV 2 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id) END"
    )
    lookup_df = cluster_like.range(4_000).selectExpr(f"{lookup_key_expr} AS key")
    salted_df = salted_lookup_joins(df, [(lookup_df, "key")], how, null_is_key)
    join_condition = (
        df.key.eqNullSafe(lookup_df.key) if null_is_key else df.key == lookup_df.key
    )
    assert_same_rows(
        collect_rows(salted_df),
        collect_rows(df.join(lookup_df, join_condition, how).select(df.key)),
    )
    assert get_largest_task_share(salted_df) < 0.25


@pytest.mark.parametrize(
    "query",
    [
        explanations.explanation_reason_summary,
        ledgers.reconciliation_break_summary,
        quality.orphan_references,
        quality.repeated_keys,
        rule_queries.customer_risk_scores,
        rule_queries.score_request_job,
        rule_queries.top_risk_transactions,
        transactions.risk_flag_derivation,
        transfers.reciprocal_transfers,
    ],
)
def test_plans_avoid_single_partition_broadcast_cartesian_and_python_operators(
    cluster_like, data_folder, query
):
    assert not re.search(
        "SinglePartition|Broadcast|Cartesian|Python",
        get_plan(query(cluster_like, data_folder)),
    )


def test_top_n_per_group_limit_is_applied_before_shuffle(spark, data_folder):
    plan = get_plan(rule_queries.top_risk_transactions(spark, data_folder))
    assert re.search(r"WindowGroupLimit .*100, Partial", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_folder):
    plan = get_plan(
        transactions.largest_suspicious_transactions(spark, data_folder), "formatted"
    )
    assert re.search(r"PushedFilters: .*EqualTo\(suspicious_label,1\)", plan)
    assert not re.search(r"ReadSchema: .*(channel|risk_reason|kyc_status)", plan)


def test_repartitions_only_scans_with_too_few_files(spark, warehouse):
    def write_table(num_files: int):
        return warehouse.replace(
            "numbers",
            spark.range(200_000, numPartitions=num_files).selectExpr(
                "xxhash64(id) AS n"
            ),
        )

    single_file_df = write_table(1)
    multi_file_df = write_table(8)
    derived_df = single_file_df.distinct()
    assert repartition_small_scan(single_file_df).rdd.getNumPartitions() == min(
        3, spark.sparkContext.defaultParallelism
    )
    assert repartition_small_scan(single_file_df).count() == 200_000
    assert repartition_small_scan(multi_file_df) is multi_file_df
    assert repartition_small_scan(derived_df) is derived_df


def test_column_named_metadata_does_not_break_repartitioning_or_salting(
    cluster_like, tmp_path
):
    df = cluster_like.range(200_000, numPartitions=1).selectExpr(
        "id % 2 AS key", "xxhash64(id) AS _metadata"
    )
    df.write.parquet(str(tmp_path / "rows"))
    stored_df = cluster_like.read.parquet(str(tmp_path / "rows"))
    assert repartition_small_scan(
        stored_df
    ) is not stored_df and repartition_small_scan(stored_df).columns == [
        "key",
        "_metadata",
    ]
    salted_df = salted_lookup_joins(
        stored_df, [(cluster_like.range(1).toDF("key"), "key")], "left_semi"
    )
    assert (salted_df.columns, salted_df.count()) == (["key", "_metadata"], 100_000)


def test_weighted_links_prune_columns_used_only_by_rules(cluster_like, data_folder):
    plan = get_plan(
        network.build_weighted_links(InputFolder(cluster_like, data_folder)),
        "formatted",
    )
    assert (
        "ReadSchema: struct<customer_id:string,account_id:string,merchant_id:string,amount:double>"
        in plan
    )
    assert not re.search(r"ReadSchema: .*(_flag|channel|status|category)", plan)


def test_watchlist_hits_are_filtered_before_enrichment(cluster_like, data_folder):
    hits_df = rule_queries.watchlist_hits(cluster_like, data_folder)
    plan = get_plan(hits_df)
    assert re.search(
        r"(?s)Join \[coalesce\(account_id.*Filter [^\n]*customer_id_listed", plan
    )
    assert_matches_sql(
        hits_df, connect_duckdb(data_folder), statement("watchlist_hits")
    )


@pytest.mark.parametrize(
    "query",
    [
        transactions.daily_transaction_summary,
        rule_queries.transaction_risk_band_summary,
    ],
)
def test_master_tables_that_only_cause_fan_out_are_joined_on_duplicate_ids(
    cluster_like, data_folder, tmp_path, query
):
    folder = copy_with_edge_case_rows(data_folder, tmp_path)
    summary_df = query(cluster_like, folder)
    assert not any(
        path.endswith(("accounts.parquet", "merchants.parquet"))
        for path in summary_df.inputFiles()
    )
    assert_matches_sql(summary_df, connect_duckdb(folder), statement(query.__name__))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_checkpoint_dir(master):
    fake_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(fake_session)
