"""Co-partitioning of a large table and the tables it references, for shuffle-free bucketed joins.

Each row of the large table gets a colocation key, `home`, derived from one of its keys. Referenced tables cannot be
partitioned by that key, so their rows are replicated to every `home` that references them (Zamanian, Binnig and
Salama, "Locality-aware partitioning in parallel database systems", 2015). Once bucketed by `home`, the tables can
be joined bucket by bucket on any of the join keys.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywarden.operators.joins import lookup_join
from paywarden.operators.lineage import staged
from paywarden.session import clone_session

# Colocation keys are hashed to buckets, so several per bucket are needed to balance bucket sizes.
COLOCATION_KEYS_PER_BUCKET = 16
MIN_ROWS_PER_COLOCATION_KEY = 1_000


def with_homes(rows: DataFrame, key: str, buckets: int) -> DataFrame:
    """Add the colocation key `home`, salting hot keys in proportion to their size and flagging them with `is_spread`.

    A hot key has more rows than an average `home`, so the number of colocation keys bounds the broadcast size.
    """
    num_colocation_keys = buckets * COLOCATION_KEYS_PER_BUCKET
    hot_key_threshold = max(
        rows.count() // num_colocation_keys + 1, MIN_ROWS_PER_COLOCATION_KEY
    )
    hot_key_counts = (
        rows.groupBy(F.xxhash64(key).alias("_hash"))
        .count()
        .filter(f"count > {hot_key_threshold}")
    )
    hot_keys = staged(
        hot_key_counts.selectExpr(
            "_hash", f"ceil(count / {hot_key_threshold}) AS _lanes"
        )
    )
    salted = rows.selectExpr(
        "*", f"xxhash64({key}) AS _hash", "xxhash64(*, spark_partition_id()) AS _salt"
    )
    colocation_key_expr = f"INT((pmod(_hash, {num_colocation_keys}) + pmod(_salt, coalesce(_lanes, 1))) % {num_colocation_keys}) AS home"
    joined = salted.join(F.broadcast(hot_keys), "_hash", "left")
    return joined.selectExpr(
        *rows.columns, colocation_key_expr, "_lanes IS NOT NULL AS is_spread"
    )


def replicate_for_colocation(
    fact_df: DataFrame, dimension_df: DataFrame, key: str
) -> DataFrame:
    """Replicate each dimension row to every `home` containing its join key, at most once per referencing fact row."""
    return lookup_join(
        fact_df.select("home", key).distinct(), dimension_df, key, "inner"
    )


def create_colocation_session(spark: SparkSession) -> SparkSession:
    """Clone the session so that joins on `home` and another key can reuse the bucketing by `home` and its sort order.

    To avoid skew, Spark by default shuffles unless tables are bucketed by all join keys. `home` is already balanced.
    """
    settings = {
        "spark.sql.requireAllClusterKeysForCoPartition": "false",
        "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    }
    return clone_session(spark, settings)
