"""Enrich transactions with customer, account, merchant and watchlist attributes to build the input for scoring."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from paywarden.functions.exact import to_cents, from_cents, divide_cents
from paywarden.functions.expressions import flag, aliased_columns
from paywarden.operators.codebook import Codebook
from paywarden.operators.joins import salted_lookup_joins
from paywarden.operators.lineage import staged
from paywarden.operators.ordering import top_n
from paywarden.operators.sizing import fits_broadcast
from paywarden.operators.tally import AggregateSpec
from paywarden.sources.schemas import RISK_FLAGS
from paywarden.sources.tables import Tables

MASTER_TABLES = ("customers", "accounts", "merchants")
SOURCE_TABLES = ("bank_transactions", *MASTER_TABLES, "watchlist")

# Maps each enriched column to its master data column.
CUSTOMER_DETAILS = {
    "full_name": "full_name",
    "customer_master_country": "country",
    "country_risk_level": "country_risk_level",
    "customer_segment": "customer_segment",
    "kyc_status": "kyc_status",
    "customer_master_pep_flag": "pep_flag",
}

# Aggregates that give one value per attribute and customer, even if the master data has duplicate customer ids.
CUSTOMER_IDENTITY_AGGS = {
    "full_name": "min(full_name)",
    "customer_segment": "min(customer_segment)",
    "customer_country": "min(country)",
    "country_risk_level": "min(country_risk_level)",
    "kyc_status": "min(kyc_status)",
    "pep_flag": "max(pep_flag)",
}

TRANSACTION_DATE = "CAST(transaction_timestamp AS DATE)"
DAILY_SUMMARY_COLUMNS = (
    "transaction_date",
    "transaction_count",
    "total_amount",
    "average_amount",
    "suspicious_transaction_count",
    "watchlist_match_count",
)
DAILY_AGG_SPEC = AggregateSpec(
    key="transaction_date",
    sums={
        "transaction_count": "1",
        "amount_cents": to_cents("amount"),
        "amount_count": flag("amount IS NOT NULL"),
        "suspicious_transaction_count": "suspicious_label",
        "watchlist_match_count": "watchlist_match_flag",
    },
)
_DAILY_AMOUNTS = {
    "total_amount": from_cents("amount_cents"),
    "average_amount": divide_cents("amount_cents", "amount_count"),
}


@dataclass(frozen=True)
class Side:
    """A lookup table joined on its `id_column` and the transactions' `key`, adding the columns in `details`."""

    table: str
    id_column: str
    key: str
    details: Mapping[str, str]

    @classmethod
    def listings(cls, party: str) -> "Side":
        """Build the watchlist lookup for the given party, either customer or merchant."""
        details = {
            "listed": "true",
            "listing_type": "watchlist_type",
            "listing_reason": "risk_reason",
        }
        return cls(
            "watchlist",
            "entity_id",
            f"{party}_id",
            {f"{party}_{name}": expr for name, expr in details.items()},
        )

    @property
    def columns(self) -> list[str]:
        return [
            f"{column} AS {name}"
            for name, column in {self.key: self.id_column, **self.details}.items()
        ]

    def of(self, master_tables: Tables) -> DataFrame:
        """Select the join key and detail columns from the lookup table."""
        return master_tables[self.table].selectExpr(*self.columns)


_ACCOUNT_DETAILS = {"account_type": "account_type", "account_status": "account_status"}
_MERCHANT_DETAILS = {
    "merchant_name": "merchant_name",
    "master_merchant_country": "merchant_country",
    "merchant_country_risk_level": "merchant_country_risk_level",
}
LOOKUP_JOINS = {
    "customers": Side("customers", "customer_id", "customer_id", CUSTOMER_DETAILS),
    "customer_listings": Side.listings("customer"),
    "accounts": Side("accounts", "account_id", "account_id", _ACCOUNT_DETAILS),
    "merchants": Side("merchants", "merchant_id", "merchant_id", _MERCHANT_DETAILS),
    "merchant_listings": Side.listings("merchant"),
}
ENRICHED_COLUMNS = (
    "transaction_id",
    "transaction_timestamp",
    "customer_id",
    *CUSTOMER_DETAILS,
    "account_id",
    *_ACCOUNT_DETAILS,
    "merchant_id",
    "merchant_name",
    "merchant_category",
    "master_merchant_country AS merchant_country",
    "merchant_country_risk_level",
    "amount",
    "currency",
    "channel",
    "transaction_type",
    "status",
    *RISK_FLAGS,
    f"{flag('customer_listed OR merchant_listed')} AS watchlist_match_flag",
    "coalesce(customer_listing_type, merchant_listing_type) AS watchlist_type",
    "coalesce(customer_listing_reason, merchant_listing_reason) AS watchlist_risk_reason",
    "suspicious_label",
)

# Categorical and flag columns that pass through the joins, from the transaction itself or from earlier lookups.
_CATEGORICAL_COLUMNS = (
    *(
        "merchant_category",
        "currency",
        "channel",
        "transaction_type",
        "status",
        *RISK_FLAGS,
        "suspicious_label",
    ),
    *(*_ACCOUNT_DETAILS, "master_merchant_country", "merchant_country_risk_level"),
)


def enrich(
    transactions: DataFrame,
    master_tables: Tables,
    details: Collection[str] = MASTER_TABLES,
    coded: bool = False,
) -> DataFrame:
    """Left-join a batch or stream of transactions to the master tables and the watchlist.

    No transaction is dropped. Duplicate master ids or watchlist entities fan out the matching transactions, and the
    load checks report such duplicates. If both parties are on the watchlist, the customer's entry takes precedence.

    Columns from a master table that is not in `details` are null, but its duplicate ids still cause fan-out.

    If `coded`, a batch's categorical and flag columns are dictionary-encoded during the joins. This suits callers that
    keep every row and most columns, since filters on them are no longer pushed down. It affects only performance.
    """
    codebooks = []

    def encode(df: DataFrame, name: str) -> DataFrame:
        codebooks.append(Codebook.of(df, _CATEGORICAL_COLUMNS, f"_{name}_code"))
        return codebooks[-1].encoded(df)

    def prepare_lookup(name: str) -> DataFrame:
        lookup_df = LOOKUP_JOINS[name].of(master_tables)
        if name not in details:
            return _find_duplicate_ids(lookup_df)
        return encode(lookup_df, name) if coded else lookup_df

    customers, accounts, merchants = map(prepare_lookup, MASTER_TABLES)
    lookups = [
        (accounts, "account_id"),
        *_build_party_lookups(
            merchants, master_tables, LOOKUP_JOINS["merchant_listings"]
        ),
        *_build_party_lookups(
            customers, master_tables, LOOKUP_JOINS["customer_listings"]
        ),
    ]
    joined = salted_lookup_joins(
        encode(transactions, "booking") if coded else transactions, lookups
    )
    for codebook in codebooks:
        joined = codebook.decoded(joined)
    return joined.selectExpr(*ENRICHED_COLUMNS)


def requires_shuffle(master_tables: Tables) -> bool:
    """Return whether the customer table is too large to broadcast, forcing `enrich` to shuffle the transactions."""
    return not fits_broadcast(LOOKUP_JOINS["customers"].of(master_tables))


def build_enriched_transactions(
    sources: Tables, details: Collection[str] = MASTER_TABLES
) -> DataFrame:
    """Enrich the transactions in `sources` with the master data in `sources`."""
    return enrich(sources["bank_transactions"], sources, details)


def build_enrichment_sql(
    qualify_name: Callable[[str], str], *extra_columns: str
) -> str:
    """Build the SQL equivalent of `enrich` over qualified table names, passing through `extra_columns`."""
    joins = " ".join(
        f"LEFT JOIN (SELECT {', '.join(lookup.columns)} FROM {qualify_name(lookup.table)}) USING ({lookup.key})"
        for lookup in LOOKUP_JOINS.values()
    )
    return f"SELECT {', '.join([*ENRICHED_COLUMNS, *extra_columns])} FROM {qualify_name('bank_transactions')} {joins}"


def _find_duplicate_ids(master_df: DataFrame) -> DataFrame:
    """Return the rows that cause join fan-out, with every column null except the id, which is the first column.

    If the ids are small enough to broadcast, all are kept. Otherwise only the duplicates are: they are rare, so they
    can usually be broadcast where the full table would force a shuffle. They are staged so Spark knows their size.
    """
    key_field, *detail_fields = master_df.schema
    ids = master_df.select(key_field.name)
    if not fits_broadcast(ids):
        duplicate_ids = staged(
            ids.dropna().groupBy(key_field.name).count().filter("count > 1")
        )
        ids = staged(
            salted_lookup_joins(
                ids,
                [(duplicate_ids.select(key_field.name), key_field.name)],
                "left_semi",
            )
        )
    return ids.select(
        "*",
        *aliased_columns(
            **{
                field.name: f"CAST(NULL AS {field.dataType.simpleString()})"
                for field in detail_fields
            }
        ),
    )


def _build_party_lookups(
    master_df: DataFrame, master_tables: Tables, watchlist_lookup: Side
) -> list[tuple[DataFrame, str]]:
    """Build a party's master and watchlist lookups so that joining both shuffles the transactions at most once."""
    key = watchlist_lookup.key
    watchlist_df = watchlist_lookup.of(master_tables)
    if fits_broadcast(watchlist_df):
        return [(master_df, key), (watchlist_df, key)]
    has_key = f"{key} IS NOT NULL"
    return [
        (master_df.filter(has_key).join(watchlist_df.filter(has_key), key, "full"), key)
    ]


def with_customer_identity(
    customer_metrics: DataFrame, customers: DataFrame, *attributes: str
) -> DataFrame:
    """Join the given `CUSTOMER_IDENTITY_AGGS` attributes to metrics that have one row per customer id.

    Joining these string columns after aggregation keeps them out of the transactions, so Spark can use a
    hash aggregate instead of a sort aggregate.
    """
    identities = customers.groupBy("customer_id").agg(
        *aliased_columns(**{name: CUSTOMER_IDENTITY_AGGS[name] for name in attributes})
    )
    return customer_metrics.join(identities, "customer_id", "left").selectExpr(
        "customer_id",
        *attributes,
        *(name for name in customer_metrics.columns if name != "customer_id"),
    )


def aggregate_by_day(enriched: DataFrame) -> DataFrame:
    """Compute mergeable aggregates per calendar day. Transactions with a null timestamp form their own group."""
    return DAILY_AGG_SPEC.of(
        enriched.selectExpr("*", f"{TRANSACTION_DATE} AS transaction_date")
    )


def with_daily_amounts(daily_aggregates: DataFrame) -> DataFrame:
    """Add the total and average amount to the output of `aggregate_by_day`."""
    return daily_aggregates.select("*", *aliased_columns(**_DAILY_AMOUNTS))


def summarize_by_day(enriched: DataFrame) -> DataFrame:
    """Return the transaction count, amounts, and suspicious and watchlist counts per day."""
    return with_daily_amounts(aggregate_by_day(enriched)).select(*DAILY_SUMMARY_COLUMNS)


def build_daily_summary_sql(enriched_view: str) -> str:
    """Build the SQL equivalent of `summarize_by_day` over an enriched transactions view with `transaction_date`."""
    sum_exprs = ", ".join(
        f"sum({expr}) AS {name}" for name, expr in DAILY_AGG_SPEC.sums.items()
    )
    select_list = ", ".join(
        f"{_DAILY_AMOUNTS.get(name, name)} AS {name}" for name in DAILY_SUMMARY_COLUMNS
    )
    return f"SELECT {select_list} FROM (SELECT transaction_date, {sum_exprs} FROM {enriched_view} GROUP BY transaction_date)"


def top_suspicious_transactions(enriched: DataFrame, limit: int = 20) -> DataFrame:
    """Return the largest transactions labelled suspicious by the booking system, with customer and merchant names."""
    detail_columns = (
        "transaction_id",
        "customer_id",
        "merchant_id",
        "full_name",
        "merchant_name",
        "currency",
    )
    return top_n(
        enriched.filter("suspicious_label = 1").select(*detail_columns, "amount"),
        ("amount DESC", *detail_columns),
        limit,
    )
