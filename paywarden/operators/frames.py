"""Helpers for creating, combining and coercing DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paywarden.functions.expressions import LiteralValue, literal

_SQL_TYPES = {str: "STRING", int: "INT", float: "DOUBLE"}


def coerce_columns(
    df: DataFrame, defaults: Mapping[str, str | int | float]
) -> DataFrame:
    """Cast columns to the type of their default, using the default for missing columns, nulls and invalid values."""
    columns = {name: f"`{name}`" for name in df.columns}
    for name, default in defaults.items():
        cast_expr = (
            f"try_cast({columns.get(name, 'NULL')} AS {_SQL_TYPES[type(default)]})"
        )
        columns[name] = f"coalesce({cast_expr}, {literal(default)}) AS `{name}`"
    return df.selectExpr(*columns.values())


def with_pushdown_barrier(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column so that downstream filters do not re-evaluate its expression.

    Predicate pushdown inlines a projected expression into every reference. The optimizer cannot do that with
    the output of a generator, while filters on other columns are still pushed down.
    """
    return df.selectExpr("*", f"explode(array({expression})) AS {name}")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_aggregates(aggregates: Iterable[DataFrame]) -> DataFrame:
    """Combine the columns of several single-row aggregates into one row."""
    unioned = union_all(aggregates)
    return unioned.selectExpr(
        *(f"first(`{name}`, true) AS `{name}`" for name in unioned.columns)
    )


def create_small_df(
    spark: SparkSession,
    records: Iterable[Sequence[LiteralValue]],
    schema: str | StructType,
) -> DataFrame:
    """Create a DataFrame from a few records, passed to the JVM as Arrow so that reading it starts no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, record)) for record in records], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Bind the DataFrame to another session and its config. The optimizer prunes the empty side of the union."""
    return create_small_df(spark, [], df.schema).union(df)
