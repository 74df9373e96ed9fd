"""Sorted, distinct string aggregation for skewed data, where one group may hold a third of the rows.

Values are range-partitioned, so a large group is deduplicated, sorted and concatenated in slices by many tasks. The
group's final aggregation only has to concatenate the finished slices.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from paywarden.functions.expressions import literal, aliased_columns
from paywarden.operators.lineage import checkpointed

# Spark cannot store a longer string.
MAX_TEXT_BYTES = 2**31 - 1024


class ListTooLongError(ValueError):
    """Raised when a group's concatenated values exceed the maximum string size."""


def list_slices(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    separator: str,
    max_bytes: int = MAX_TEXT_BYTES,
) -> DataFrame:
    """Return one or more rows per group, each with a `slice` of its distinct non-null values, for `concat_slices`."""
    distinct_values = (
        df.filter(f"{value_column} IS NOT NULL").select(*keys, value_column).distinct()
    )
    concat_expr = (
        f"array_join(sort_array(collect_list({value_column})), {literal(separator)})"
    )
    slices = checkpointed(
        distinct_values.repartitionByRange(*keys, value_column)
        .selectExpr("*", "spark_partition_id() AS _range")
        .groupBy(*keys, "_range")
        .agg(
            *aliased_columns(
                slice=f"named_struct('first', min({value_column}), 'text', {concat_expr})"
            )
        )
        .drop("_range")
    )
    group_sizes = slices.groupBy(*keys).agg(
        *aliased_columns(
            size=f"sum(octet_length(slice.text) + {len(separator.encode())})"
        )
    )
    if (
        oversized_group := group_sizes.filter(f"size > {max_bytes:d}")
        .select(*keys)
        .first()
    ):
        raise ListTooLongError(
            f"The list for {oversized_group.asDict()} would take more than {max_bytes} bytes"
        )
    return slices


def concat_slices(condition: str, separator: str) -> str:
    """Return a SQL aggregate that concatenates the `list_slices` rows matching `condition`, or is null if none do."""
    slices = f"collect_list(IF({condition}, slice, NULL))"
    return f"IF(size({slices}) > 0, array_join(sort_array({slices}).text, {literal(separator)}), NULL)"
