"""Feature extraction and vector encoding of transactions for the anomaly model."""

from collections import defaultdict

from pyspark.sql import DataFrame

from paywarden.functions.expressions import literal, aliased_columns, translate
from paywarden.operators.joins import lookup_join
from paywarden.operators.lineage import checkpointed, staged
from paywarden.operators.ordering import with_position
from paywarden.operators.quantiles import exact_quantiles
from paywarden.plans.rules import build_scores_for_storage
from paywarden.session import run_concurrently
from paywarden.sources.schemas import RISK_FLAGS
from paywarden.sources.tables import Tables

# Maps each feature to its SQL expression over a scored transaction. The suspicious label is deliberately excluded.
NUMERIC_FEATURES = {
    "amount": "amount",
    "transaction_hour": "hour(transaction_timestamp)",
    "transaction_day_of_week": "weekday(CAST(transaction_timestamp AS DATE))",
    **{
        name: name
        for name in (
            *RISK_FLAGS,
            "watchlist_match_flag",
            "rule_based_risk_score",
            "reason_count",
        )
    },
}
CATEGORICAL_FEATURES = (
    "merchant_category",
    "currency",
    "channel",
    "transaction_type",
    "status",
    "customer_segment",
    "country_risk_level",
    "merchant_country_risk_level",
)
FEATURES = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)

MAX_INLINE_CATEGORIES = 500


def with_features(scored_df: DataFrame) -> DataFrame:
    """Append the feature columns to a batch or stream of scored transactions. Null categories become 'Unknown'."""
    return scored_df.selectExpr(
        *(name for name in scored_df.columns if name not in FEATURES),
        *(f"{expression} AS {name}" for name, expression in NUMERIC_FEATURES.items()),
        *(f"coalesce({name}, 'Unknown') AS {name}" for name in CATEGORICAL_FEATURES),
    )


def materialize_features(sources: Tables, *passthrough_columns: str) -> DataFrame:
    """Materialize the source transactions' features and any `passthrough_columns` for repeated scans in training."""
    return staged(
        with_features(build_scores_for_storage(sources)).selectExpr(
            *passthrough_columns, *FEATURES
        )
    )


def medians(features: DataFrame) -> dict[str, float]:
    """Return the exact median of each numeric feature, used to impute missing values."""
    return {
        name: quantile.value
        for name, quantile in exact_quantiles(
            features, list(NUMERIC_FEATURES), 0.5
        ).items()
    }


def impute_expr(feature: str, median: float) -> str:
    """Return a SQL expression that casts a numeric feature to double and replaces nulls with `median`."""
    return f"coalesce(CAST({feature} AS DOUBLE), {literal(median)})"


def compute_feature_statistics(features: DataFrame) -> DataFrame:
    """Compute statistics for each `dimension` of the encoded vector: numeric features, then each categorical value.

    `features` is scanned several times and should be materialized.
    """
    numeric_stats, categorical_stats = run_concurrently(
        features.sparkSession,
        [
            lambda: _compute_numeric_statistics(features),
            lambda: _build_category_dimensions(features),
        ],
    )
    return numeric_stats.unionByName(categorical_stats, allowMissingColumns=True)


def _compute_numeric_statistics(features: DataFrame) -> DataFrame:
    struct_exprs = []
    for dimension, (name, median) in enumerate(medians(features).items()):
        imputed_expr = impute_expr(name, median)
        # Merging partial variances can leave a constant feature with a standard deviation just above 0.
        stddev_expr = f"IF(min({imputed_expr}) = max({imputed_expr}), 0D, stddev_pop({imputed_expr}))"
        struct_exprs.append(
            f"""named_struct(
                'dimension', {dimension}, 'feature', '{name}', 'category', {literal(None)},
                'row_count', count({name}), 'median', {literal(median)}, 'mean', avg({imputed_expr}), 'stddev', {stddev_expr})"""
        )
    return checkpointed(
        features.selectExpr(f"array({', '.join(struct_exprs)}) AS records").selectExpr(
            "inline(records)"
        )
    )


def _build_category_dimensions(features: DataFrame) -> DataFrame:
    category_values = features.selectExpr(
        f"posexplode(array({', '.join(CATEGORICAL_FEATURES)})) AS (place, category)"
    )
    category_counts = category_values.groupBy("place", "category").agg(
        *aliased_columns(row_count="count(*)")
    )
    return with_position(category_counts, ("place", "category")).selectExpr(
        f"CAST(position + {len(NUMERIC_FEATURES) - 1} AS INT) AS dimension",
        f"get(array({', '.join(map(literal, CATEGORICAL_FEATURES))}), place) AS feature",
        "category",
        "row_count",
    )


def encode(
    features: DataFrame, statistics: DataFrame, max_inline: int = MAX_INLINE_CATEGORIES
) -> DataFrame:
    """Add a standardised `scaled_` column per numeric feature, and the row's one-hot `category_dimensions`.

    Categories missing from `statistics` set no dimension. Up to `max_inline` categories are inlined as literals
    in the query plan. Dirty data can have unbounded cardinality, so lookup joins are used above that limit.
    """
    stats_rows = statistics.orderBy("dimension").take(
        len(NUMERIC_FEATURES) + max_inline + 1
    )
    numeric_stats = stats_rows[: len(NUMERIC_FEATURES)]
    categorical_stats = stats_rows[len(NUMERIC_FEATURES) :]
    scaled_exprs = {
        f"scaled_{row.feature}": (
            f"({impute_expr(row.feature, row.median)} - {literal(row.mean)}) / {literal(row.stddev)}"
            if row.stddev
            else "0D"
        )
        for row in numeric_stats
    }

    df = features
    if len(categorical_stats) <= max_inline:
        category_indices = defaultdict(dict)
        for row in categorical_stats:
            category_indices[row.feature][row.category] = row.dimension
        dimensions = [
            translate(name, category_indices[name], "CAST(NULL AS INT)")
            for name in CATEGORICAL_FEATURES
        ]
    else:
        dimensions = [f"{name}_dimension" for name in CATEGORICAL_FEATURES]
        for name, dimension in zip(CATEGORICAL_FEATURES, dimensions):
            category_lookup = statistics.filter(f"feature = '{name}'")
            df = lookup_join(
                df,
                category_lookup.selectExpr(
                    f"category AS {name}", f"dimension AS {dimension}"
                ),
                name,
            )
    return df.select(
        *features.columns,
        *aliased_columns(
            **scaled_exprs,
            category_dimensions=f"array_compact(array({', '.join(dimensions)}))",
        ),
    )
