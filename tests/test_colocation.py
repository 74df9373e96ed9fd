"""Tests for bucketed transactions and master data: shuffle-free joins and handling of customer skew."""

import re
from pathlib import Path

from paywarden.jobs import rules as rules_job
from paywarden.jobs.colocated import ColocatedSources
from paywarden.jobs.stage import Run, RunOptions
from paywarden.queries.statements import statement
from paywarden.sources.catalog import Catalog
from paywarden.sources.inputs import InputFolder
from paywarden.sources.warehouse import Warehouse
from tests.comparing import assert_matches_sql, connect_duckdb
from tests.plans import get_final_plan, get_largest_task_share
from tests.samples import AS_OF, write_inputs, make_input_df, make_payment


def test_enrichment_and_customer_scores_avoid_shuffle(
    cluster_like, data_folder, tmp_path
):
    warehouse = Warehouse(
        cluster_like, str(tmp_path), InputFolder(cluster_like, data_folder)
    )
    sources = ColocatedSources.of(warehouse, buckets=4)
    for result_df in (sources.enriched(), sources.customer_scores()):
        plan = get_final_plan(result_df)
        assert plan.count("SortMergeJoin") == 5 and not re.search(
            r"- \w*Exchange", plan
        )

    scores_df = rules_job.store_scores(
        Run(warehouse, AS_OF, options=RunOptions(buckets=4))
    )
    assert_matches_sql(
        scores_df.drop("scored_at"),
        connect_duckdb(data_folder),
        statement("rule_scoring_job"),
    )

    warehouse.replace("watchlist", make_input_df(cluster_like, "watchlist", []))
    assert (
        ColocatedSources.of(warehouse, buckets=4)
        .enriched()
        .filter("watchlist_match_flag = 1")
        .isEmpty()
    )
    rewritten_tables = {
        path.parent.name for path in Path(tmp_path).glob("bucketed/*/v000002*")
    }
    assert rewritten_tables == {"customer_listings", "merchant_listings"}


def test_skewed_customer_is_distributed_across_buckets(cluster_like, tmp_path):
    payments = [
        make_payment(
            transaction_id=f"T{n}", customer_id=f"C{n % 2 * n}", amount=float(n)
        )
        for n in range(40_000)
    ]
    input_dir = write_inputs(
        tmp_path / "in",
        bank_transactions=payments,
        customers=[{"customer_id": "C0", "pep_flag": 1}],
    )
    warehouse = Warehouse(
        cluster_like, str(tmp_path / "out"), InputFolder(cluster_like, input_dir)
    )
    sources = ColocatedSources.of(warehouse, buckets=8)
    assert get_largest_task_share(sources.enriched()) < 0.25
    conn = connect_duckdb(input_dir)
    sql = statement("bucketed_customer_risk")
    assert_matches_sql(
        sources.customer_scores().select(*conn.sql(sql).columns), conn, sql
    )


def test_new_catalog_registers_existing_bucketed_table(cluster_like, warehouse):
    table_dir = warehouse.folder("bucketed", "numbers")
    Catalog(cluster_like, warehouse.root).bucketed(
        table_dir, 1, lambda: cluster_like.range(100), ["id"], 4
    )
    reloaded_df = Catalog(cluster_like, warehouse.root, "another_catalog").bucketed(
        table_dir, 1, None, ["id"], 4
    )
    assert reloaded_df.count() == 100 and "Exchange" not in get_final_plan(
        reloaded_df.groupBy("id").count()
    )
