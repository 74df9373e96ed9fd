"""Screen payments against a growing watchlist, whether the payment or the listing arrives first."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from paywarden.operators.frames import union_all
from paywarden.operators.key_sets import KeySet
from paywarden.operators.lineage import staged
from paywarden.plans import feed
from paywarden.plans.flags import find_watchlist_hits
from paywarden.sources import names
from paywarden.streaming.sinks import StreamSink

HITS = "watchlist_lookback_hits"
SEEN_PAYMENTS = names.SCREENED_PAYMENTS
SEEN_LISTINGS = "watchlist_lookback_listings"


def start_watchlist_lookback(
    listings: DataFrame, lines: DataFrame, sink: StreamSink
) -> list[StreamingQuery]:
    """Append each watchlist hit on a historical or streamed payment exactly once. State never expires.

    New payments are joined to all listings so far, and new listings to all earlier payments. State is kept in
    tables because a stream-stream join would put all payments of a high-volume merchant in one task. Earlier
    payments are read only when a batch has new listings, and most are skipped if there are only a few listings.
    """
    warehouse = sink.warehouse

    def read_existing_tables(*table_names: str) -> list[DataFrame]:
        return [warehouse[name] for name in table_names if name in warehouse]

    def screen_batch(batch_df: DataFrame) -> dict[str, DataFrame]:
        new_listings_df = staged(
            batch_df.filter("is_listing").select(*listings.columns)
        )
        new_payments_df = staged(
            feed.accepted(
                feed.parse_lines(
                    batch_df.filter("NOT is_listing").select(*lines.columns)
                )
            )
        )
        hits_df = find_watchlist_hits(
            new_payments_df,
            union_all([new_listings_df, *read_existing_tables(SEEN_LISTINGS)]),
        )
        if new_listings_df.isEmpty():
            return {HITS: hits_df, SEEN_PAYMENTS: new_payments_df}
        history_df = warehouse["bank_transactions"].selectExpr(
            "*", "CAST(NULL AS BIGINT) AS line_id"
        )
        prior_payments_df = union_all(
            [history_df, *read_existing_tables(SEEN_PAYMENTS)]
        )
        candidates_df = KeySet.of(new_listings_df, "entity_id").narrow(
            prior_payments_df, "customer_id", "merchant_id"
        )
        hits_df = hits_df.union(find_watchlist_hits(candidates_df, new_listings_df))
        # Write hits first: until they are committed, a replayed batch must not see its own rows in the state tables.
        return {
            HITS: hits_df,
            SEEN_PAYMENTS: new_payments_df,
            SEEN_LISTINGS: new_listings_df,
        }

    events_df = union_all(
        [
            listings.selectExpr("*", "true AS is_listing"),
            lines.selectExpr("*", "false AS is_listing"),
        ]
    )
    return [sink.append(HITS, events_df, screen_batch)]
