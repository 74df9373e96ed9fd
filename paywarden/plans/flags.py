"""Derive risk flags for payments that arrive without them, and check master data against the country risk policy."""

from pyspark.sql import DataFrame

from paywarden.functions.expressions import (
    first_matching_label,
    flag,
    literal,
    aliased_columns,
    is_in,
)
from paywarden.operators.frames import union_all
from paywarden.operators.joins import lookup_join, salted_lookup_joins
from paywarden.sources.schemas import RISK_FLAGS
from paywarden.sources.tables import Tables

# Thresholds for the high amount flag, the unusual hour flag and the suspicious label.
HIGH_AMOUNT_THRESHOLD = 1500
UNUSUAL_HOUR_CUTOFF = 5
SUSPICIOUS_FLAG_COUNT = 3

# Country risk policy. Unlisted countries default to Low.
COUNTRIES_BY_RISK = {
    "High": ("Nigeria", "Turkey"),
    "Medium": ("India", "Pakistan", "United Arab Emirates"),
}


def policy_risk_level(country_column: str) -> str:
    """Return a SQL expression that maps a country to its policy risk level."""
    return first_matching_label(
        {
            level: is_in(country_column, countries)
            for level, countries in COUNTRIES_BY_RISK.items()
        },
        "Low",
    )


def find_country_risk_mismatches(master_tables: Tables) -> DataFrame:
    """Return the customer and merchant rows whose stored country risk level differs from the policy."""
    entity_specs = (
        ("Customer", "customers", "customer_id", "country", "country_risk_level"),
        (
            "Merchant",
            "merchants",
            "merchant_id",
            "merchant_country",
            "merchant_country_risk_level",
        ),
    )
    return union_all(
        master_tables[table].select(
            *aliased_columns(
                entity_type=literal(entity_type),
                entity_id=key,
                country=country_column,
                stored_level=level_column,
            ),
            *aliased_columns(policy_level=policy_risk_level(country_column)),
        )
        for entity_type, table, key, country_column, level_column in entity_specs
    ).filter("stored_level IS DISTINCT FROM policy_level")


def customer_traits(master_tables: Tables) -> DataFrame:
    """Aggregate the customer attributes needed for risk flags to one row per `customer_id`."""
    return (
        master_tables["customers"]
        .groupBy("customer_id")
        .agg(
            *aliased_columns(
                customer_segment="min(customer_segment)",
                country_risk_level="min(country_risk_level)",
                _first_home="min(country)",
                _last_home="max(country)",
                _risky_home="bool_or(country_risk_level = 'High')",
                _verified="bool_or(kyc_status = 'Verified')",
                _exposed="bool_or(pep_flag = 1)",
            )
        )
    )


def merchant_traits(master_tables: Tables) -> DataFrame:
    """Aggregate the merchant attributes needed for risk flags to one row per `merchant_id`."""
    return (
        master_tables["merchants"]
        .groupBy("merchant_id")
        .agg(
            *aliased_columns(
                merchant_category="min(merchant_category)",
                merchant_country_risk_level="min(merchant_country_risk_level)",
                _first_seat="min(merchant_country)",
                _last_seat="max(merchant_country)",
                _risky_seat="bool_or(merchant_country_risk_level = 'High')",
                _risky_trade="bool_or(high_risk_category_flag = 1)",
            )
        )
    )


def derive_flags(payments: DataFrame, master_tables: Tables) -> DataFrame:
    """Add the seven risk flags, the suspicious label and the customer and merchant attributes to payments.

    The master tables are first aggregated to one row per id, so duplicate ids cause no join fan-out: a risk
    attribute applies if any duplicate has it. An unknown customer counts as not verified.
    """
    return derive_flags_from_attributes(
        payments, customer_traits(master_tables), merchant_traits(master_tables)
    )


def derive_flags_from_attributes(
    payments: DataFrame, customers: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Derive the same columns as `derive_flags` from precomputed `customer_traits` and `merchant_traits`."""
    joined_df = lookup_join(
        lookup_join(payments, customers, "customer_id"), merchants, "merchant_id"
    )

    # Some customer and merchant country pair differs unless the min and max of both sides are all equal.
    countries_differ = "_first_home <> _last_seat OR _last_home <> _first_seat"
    is_suspicious = f"""
        {" + ".join(RISK_FLAGS)} >= {SUSPICIOUS_FLAG_COUNT}
        OR high_amount_flag + high_risk_category_flag = 2
        OR pep_flag + cross_border_flag = 2"""
    return joined_df.select(
        *(name for name in joined_df.columns if not name.startswith("_")),
        *aliased_columns(
            cross_border_flag=flag(countries_differ),
            high_amount_flag=flag(f"amount > {HIGH_AMOUNT_THRESHOLD}"),
            unusual_hour_flag=flag(
                f"hour(transaction_timestamp) < {UNUSUAL_HOUR_CUTOFF}"
            ),
            high_risk_category_flag=flag("_risky_trade"),
            high_risk_country_flag=flag("_risky_home OR _risky_seat"),
            kyc_issue_flag=flag("_verified IS NOT TRUE"),
            pep_flag=flag("_exposed"),
            suspicious_label=flag(is_suspicious),
        ),
    )


def screen(payments: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Add `watchlist_match_flag`, set if either party is listed. Listings are deduplicated to avoid join fan-out."""
    watchlist_ids = watchlist.select("entity_id").distinct()
    join_keys = ("customer_id", "merchant_id")
    lookups = [
        (watchlist_ids.selectExpr(f"entity_id AS {key}", f"true AS {key}_listed"), key)
        for key in join_keys
    ]
    screened_df = salted_lookup_joins(payments, lookups)
    match_flag_expr = flag("customer_id_listed OR merchant_id_listed")
    return screened_df.selectExpr(
        *payments.columns, f"{match_flag_expr} AS watchlist_match_flag"
    )


def find_watchlist_hits(payments: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return one row per payment, matching watchlist entry and `matched_side` (customer or merchant).

    Payments with a `line_id` come from the feed, the rest from history. Ids must match exactly; nulls never match.
    """
    payment_columns = ("line_id", "transaction_id", "transaction_timestamp", "amount")
    unpivot_expr = "stack(2, 'Customer', customer_id, 'Merchant', merchant_id) AS (matched_side, entity_id)"
    watchlist_lookup = watchlist.select("watchlist_id", "entity_id", "watchlist_type")
    return salted_lookup_joins(
        payments.selectExpr(unpivot_expr, *payment_columns),
        [(watchlist_lookup, "entity_id")],
        "inner",
    ).selectExpr(
        *watchlist_lookup.columns,
        "matched_side",
        "IF(line_id IS NULL, 'history', 'feed') AS payment_source",
        *payment_columns,
    )
