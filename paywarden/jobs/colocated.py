"""Colocate transactions and master data in bucketed tables for repeated scoring without a shuffle.

Once the master tables are too large to broadcast, each enrichment shuffles the transactions three times, plus once
more for the customer profiles. This module instead buckets them by customer once per load. Updating the watchlist or
a master table rewrites only that table's buckets, and changing the rule set requires no rewrite.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from paywarden.operators.colocation import (
    replicate_for_colocation,
    create_colocation_session,
    with_homes,
)
from paywarden.plans import rules
from paywarden.plans.enrichment import ENRICHED_COLUMNS, LOOKUP_JOINS, Side
from paywarden.session import run_concurrently
from paywarden.sources.catalog import Catalog
from paywarden.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ColocatedSources:
    """Bucketed, sorted catalog tables for the transactions and each `LOOKUP_JOINS` table, colocated on `home`."""

    transactions: DataFrame
    sides: Mapping[str, DataFrame]

    @classmethod
    def of(
        cls,
        warehouse: Warehouse,
        buckets: int,
        transactions_table: str = "bank_transactions",
    ) -> "ColocatedSources":
        """Load bucketed copies of the current warehouse tables, rewriting only those whose sources have changed."""
        catalog = Catalog(create_colocation_session(warehouse.spark), warehouse.root)

        def load_bucketed_table(
            name: str,
            source_tables: list[str],
            build_df: Callable[[], DataFrame],
            join_key: str,
        ) -> DataFrame:
            source_state = warehouse.state_of([transactions_table, *source_tables])
            return catalog.bucketed(
                warehouse.folder("bucketed", name),
                source_state,
                build_df,
                ("home", join_key),
                buckets,
            )

        def load_bucketed_lookup(name: str, lookup: Side) -> DataFrame:
            return load_bucketed_table(
                name,
                [lookup.table],
                lambda: replicate_for_colocation(
                    transactions, lookup.of(warehouse), lookup.key
                ),
                lookup.key,
            )

        assign_buckets = partial(
            with_homes, warehouse[transactions_table], "customer_id", buckets
        )
        transactions = load_bucketed_table(
            transactions_table, [], assign_buckets, "customer_id"
        )
        lookups = run_concurrently(
            warehouse.spark,
            (partial(load_bucketed_lookup, *item) for item in LOOKUP_JOINS.items()),
        )
        return cls(transactions, dict(zip(LOOKUP_JOINS, lookups)))

    def enriched(self) -> DataFrame:
        """Return the same rows as `enrich`, using the bucketed tables."""
        return self._enrich(self.transactions).drop("home")

    def customer_scores(
        self, rule_set: tuple[rules.Rule, ...] = rules.RULES
    ) -> DataFrame:
        """Compute and score the `aggregate_by_customer` metrics for a rule set.

        Only the partial aggregates of skewed customers, whose rows span multiple buckets, are shuffled.
        """

        def score_where(condition: str) -> DataFrame:
            filtered = self.transactions.filter(
                f"customer_id IS NOT NULL AND {condition}"
            )
            return rules.score_transactions(self._enrich(filtered), rule_set)

        aggregates = (
            replace(rules.CUSTOMER_AGG_SPEC, within=["home"])
            .of(score_where("NOT is_spread"))
            .drop("home")
        )
        if not self.transactions.filter("is_spread").isEmpty():
            aggregates = aggregates.unionByName(
                rules.aggregate_by_customer(score_where("is_spread"))
            )
        return rules.with_customer_scores(aggregates)

    def _enrich(self, transactions: DataFrame) -> DataFrame:
        for name, lookup in LOOKUP_JOINS.items():
            transactions = transactions.join(
                self.sides[name], ["home", lookup.key], "left"
            )
        return transactions.selectExpr(*ENRICHED_COLUMNS, "home")
