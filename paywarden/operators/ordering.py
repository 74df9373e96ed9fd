"""Row numbers, sequential ids and top-N lists that never move a whole table into a single partition.

A sort order is a sequence of SQL expressions, each optionally followed by ' DESC'. Nulls always sort last.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paywarden.functions.expressions import (
    literal,
    aliased_columns,
    numeric_array_literal,
    translate,
)
from paywarden.operators.frames import union_all
from paywarden.operators.lineage import checkpointed

SortOrder = Sequence[str]

# Spark pushes limits up to this size down into each task. Larger limits need a full sort.
MAX_PUSHDOWN_LIMIT = 1_000

# monotonically_increasing_id() stores the row index in this many low bits, and the partition id above them.
_ROW_BITS = 33


def sort_keys(order: SortOrder) -> list[Column]:
    """Convert a sort order to sort columns, with nulls last."""
    return [
        (
            F.expr(key.removesuffix(" DESC")).desc_nulls_last()
            if key.endswith(" DESC")
            else F.expr(key).asc_nulls_last()
        )
        for key in order
    ]


def with_position(
    df: DataFrame, order: SortOrder, restart_at: str | None = None
) -> DataFrame:
    """Add `position`, the 1-based row number in the given order, using a range-partitioned sort.

    Each partition numbers its own rows, and only the partition sizes are collected to compute offsets. The sorted
    rows are checkpointed, so positions stay stable if an executor is lost. Ties are broken by a row hash, which
    makes reruns deterministic, and then by source partition, which spreads even a very large group of exact
    duplicates across many tasks.

    `restart_at` names a low-cardinality string column; numbering restarts for each of its values.
    """
    group_columns = [restart_at] if restart_at else []
    tie_breakers = {"_content": "xxhash64(*)", "_origin": "spark_partition_id()"}
    sorted_df = df.select("*", *aliased_columns(**tie_breakers)).orderBy(
        sort_keys([*group_columns, *order, *tie_breakers])
    )
    indexed_df = checkpointed(
        sorted_df.selectExpr(
            "* EXCEPT (_content, _origin)", "monotonically_increasing_id() AS _slot"
        )
    )

    partition_expr = f"CAST(shiftright(_slot, {_ROW_BITS}) AS INT)"
    partition_sizes = Counter()
    group_sizes = Counter()
    for index, group, size in (
        indexed_df.groupBy(F.expr(partition_expr), F.expr(restart_at or "''"))
        .count()
        .collect()
    ):
        partition_sizes[index] += size
        group_sizes[group] += size

    partition_offsets = accumulate(
        (partition_sizes[index] for index in range(max(partition_sizes, default=0))),
        initial=1,
    )
    position = f"get({numeric_array_literal(list(partition_offsets), 'BIGINT')}, {partition_expr}) + (_slot & {(1 << _ROW_BITS) - 1})"
    if restart_at:
        group_names = sorted(group_sizes)
        group_offsets = accumulate(
            (group_sizes[name] for name in group_names), initial=0
        )
        position += (
            f" - {translate(restart_at, dict(zip(group_names, group_offsets)), '0')}"
        )
    return indexed_df.selectExpr(f"{position} AS position", "* EXCEPT (_slot)")


def top_n(df: DataFrame, order: SortOrder, limit: int) -> DataFrame:
    """Return the top `limit` rows with their `position`. Each task emits only its local top rows."""
    keys = sort_keys(order)
    position = F.row_number().over(Window.orderBy(keys)).cast("bigint")
    return df.orderBy(keys).limit(limit).select(position.alias("position"), "*")


def top_n_per_group(
    df: DataFrame, group: str, order: SortOrder, limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group with their `position`.

    Spark applies a rank limit of up to 1,000 in every task before the shuffle, so a skewed group shuffles only
    `limit` rows per task.
    """
    ranked_df = df.withColumn(
        "_rank",
        F.row_number().over(Window.partitionBy(group).orderBy(sort_keys(order))),
    )
    return ranked_df.filter(f"_rank <= {limit:d}").selectExpr(
        "CAST(_rank AS BIGINT) AS position", "* EXCEPT (_rank)"
    )


def rank_rows(
    df: DataFrame, order: SortOrder, limit: int | None, group: str | None = None
) -> DataFrame:
    """Return the top `limit` rows (all if None) with their `position`, overall or per low-cardinality `group`."""
    if limit is not None and limit < 1:
        raise ValueError(f"The limit must be at least 1, not {limit}")
    if limit is not None and limit <= MAX_PUSHDOWN_LIMIT:
        return (
            top_n_per_group(df, group, order, limit)
            if group
            else top_n(df, order, limit)
        )
    ranked_df = with_position(df, order, restart_at=group)
    return ranked_df if limit is None else ranked_df.filter(f"position <= {limit:d}")


@dataclass(frozen=True)
class SequentialIdGenerator:
    """Generates gap-free ids such as 'CASE-0000001' in a given sort order."""

    id_column: str
    prefix: str
    digits: int
    order: SortOrder

    def assign(
        self, df: DataFrame, keep: Iterable[str] | None = None, after: int = 0
    ) -> DataFrame:
        """Add the id as the first column, numbering from `after` + 1.

        The optimizer cannot prune columns through the checkpoint in `with_position`, so callers that need only a
        few columns should list them in `keep`. The sort columns are always retained.
        """
        if keep is not None:
            required_columns = {
                *keep,
                *(key.removesuffix(" DESC") for key in self.order),
            }
            df = df.select(*(name for name in df.columns if name in required_columns))
        return with_position(df, self.order).selectExpr(
            f"{self.id_of(f'position + {after:d}')} AS {self.id_column}",
            "* EXCEPT (position)",
        )

    def id_of(self, number_expr: str) -> str:
        """Return a SQL expression that formats a sequence number as an id."""
        digits = f"CAST({number_expr} AS STRING)"
        return f"concat({literal(self.prefix)}, lpad({digits}, greatest({self.digits}, length({digits})), '0'))"

    def highest(self, df: DataFrame) -> int:
        """Return the highest sequence number among the ids in `df`, or 0 if there are none."""
        return df.selectExpr(f"coalesce(max({self.number}), 0)").first()[0]

    @property
    def number(self) -> str:
        """SQL expression for the id's sequence number.

        Sort by this rather than the id: ids that exceed their zero padding sort incorrectly as strings.
        """
        return f"CAST(substring({self.id_column}, {len(self.prefix) + 1}) AS BIGINT)"


@dataclass(frozen=True)
class Worklist:
    """Defines a list of rows that match a condition, ranked by numeric expressions in descending order."""

    name: str
    condition: str
    largest_first: Sequence[str]
    limit: int | None = None


def build_worklists(
    df: DataFrame, worklists: Sequence[Worklist], tie_breaker: str
) -> DataFrame:
    """Return one row per `worklist` and member, with its `position`. All unlimited worklists share a single sort."""
    keys = [
        f"_key_{index}"
        for index in range(max(len(spec.largest_first) for spec in worklists))
    ]
    order = [*(f"{key} DESC" for key in keys), tie_breaker]

    def select_members(worklist: Worklist) -> DataFrame:
        values = dict.fromkeys(keys, "0") | dict(zip(keys, worklist.largest_first))
        sort_exprs = {key: f"CAST({value} AS DOUBLE)" for key, value in values.items()}
        return df.filter(worklist.condition).select(
            *aliased_columns(worklist=literal(worklist.name), **sort_exprs), "*"
        )

    ranked_dfs = [
        top_n(select_members(spec), order, spec.limit)
        for spec in worklists
        if spec.limit is not None
    ]
    if unlimited_dfs := [
        select_members(spec) for spec in worklists if spec.limit is None
    ]:
        ranked_dfs.append(
            with_position(union_all(unlimited_dfs), order, restart_at="worklist")
        )
    return union_all(ranked_dfs).select("worklist", "position", *df.columns)
