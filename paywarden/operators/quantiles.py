"""Exact quantiles and percentile ranks for columns too large for a single task.

Spark's built-in `percentile` and `percent_rank` move every distinct value, or every row, into a single task. These
operators scan their input several times instead, so it should be materialised or checkpointed. Values must be
finite; nulls are ignored.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame

from paywarden.functions.expressions import (
    flag,
    literal,
    aliased_columns,
    numeric_array_literal,
)
from paywarden.operators.frames import with_pushdown_barrier

CELLS_PER_LOG_UNIT = 64
CELLS_PER_RANGE = 4096
MAX_BUCKETS = 10_000
SKETCH_ACCURACY = 10_000
SKETCH_POINTS = 1_000


@dataclass(frozen=True)
class QuantileBounds:
    """The two adjacent values that bracket a quantile, and the interpolation fraction between them."""

    lower: float
    upper: float
    fraction: float

    @property
    def value(self) -> float:
        """The linearly interpolated quantile."""
        return self.lower + (self.upper - self.lower) * self.fraction

    def reached_by(self, expression: str) -> str:
        """Return a SQL predicate for measured values at or above the quantile, free of interpolation error."""
        return f"({expression} >= {literal(self.upper)})"


@dataclass(frozen=True)
class _SearchRange:
    """A range of a measure from `low` to `high` that contains `size` values and is preceded by `below` smaller ones."""

    measure: str
    low: float = -math.inf
    high: float = math.inf
    below: int = 0
    size: int = 0

    def cell(self) -> str:
        """Return a SQL expression for a value's histogram bin, null if out of range. Unbounded ranges use log bins."""
        value = f"CAST({self.measure} AS DOUBLE)"
        if math.isinf(self.low):
            return (
                f"floor(signum({value}) * log1p(abs({value})) * {CELLS_PER_LOG_UNIT})"
            )
        low, high = literal(self.low), literal(self.high)
        bin_expr = f"floor(({value} - {low}) / ({high} - {low}) * {CELLS_PER_RANGE})"
        return f"IF({value} >= {low} AND {value} <= {high}, {bin_expr}, NULL)"

    def holds(self, rank: int) -> bool:
        return self.below <= rank < self.below + self.size


def exact_quantiles(
    df: DataFrame, measures: Sequence[str], probability: float
) -> dict[str, QuantileBounds]:
    """Compute the exact quantile of each measure (a SQL expression), or 0 for a measure with no values.

    Each scan builds a histogram of bounded size and narrows the search to the bins that contain the target
    ranks, until each contains one distinct value. No input rows are shuffled, ties add no cost, and two or three
    scans are typical.
    """
    bins = _split(df, [_SearchRange(measure) for measure in dict.fromkeys(measures)])
    counts = {bin_range.measure: bin_range.below + bin_range.size for bin_range in bins}
    target_ranks = {
        measure: (count - 1) * Fraction(str(probability))
        for measure, count in counts.items()
    }

    resolved = defaultdict(list)
    while bins:
        unresolved = []
        for bin_range in bins:
            target_rank = target_ranks[bin_range.measure]
            if bin_range.holds(math.floor(target_rank)) or bin_range.holds(
                math.ceil(target_rank)
            ):
                if bin_range.low == bin_range.high:
                    resolved[bin_range.measure].append(bin_range.low)
                else:
                    unresolved.append(bin_range)
        bins = _split(df, unresolved) if unresolved else []

    quantiles = dict.fromkeys(measures, QuantileBounds(0.0, 0.0, 0.0))
    for measure, values in resolved.items():
        quantiles[measure] = QuantileBounds(
            min(values), max(values), float(target_ranks[measure] % 1)
        )
    return quantiles


def _split(df: DataFrame, ranges: Sequence[_SearchRange]) -> list[_SearchRange]:
    """Split each range into its non-empty histogram bins, in ascending order, with a single scan."""
    stack_args = ", ".join(
        f"{index}, {search_range.cell()}, CAST({search_range.measure} AS DOUBLE)"
        for index, search_range in enumerate(ranges)
    )
    histogram = (
        df.selectExpr(f"stack({len(ranges)}, {stack_args}) AS (parent, cell, value)")
        .filter("cell IS NOT NULL")
        .groupBy("parent", "cell")
        .agg(*aliased_columns(low="min(value)", high="max(value)", size="count(*)"))
    )
    rank_offsets = [search_range.below for search_range in ranges]
    bins = []
    for parent, _, low, high, size in sorted(histogram.collect()):
        bins.append(
            _SearchRange(ranges[parent].measure, low, high, rank_offsets[parent], size)
        )
        rank_offsets[parent] += size
    return bins


@dataclass(frozen=True)
class PercentileRanks:
    """Percentile ranks (100 * average rank / count) of a column's values, exact to two decimals.

    There are only 10,000 such percentiles above zero, so `steps` describes the whole ranking with the smallest value
    that reaches each one. Rows are ranked by binary search over these thresholds, without a sort or shuffle.
    """

    steps: Sequence[float]

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> "PercentileRanks":
        """Compute the percentile thresholds by ranking the distinct values within roughly equal-sized buckets."""
        values = df.selectExpr(f"CAST({column} AS DOUBLE) AS value").filter(
            "value IS NOT NULL"
        )
        bucket_count = min(
            4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            MAX_BUCKETS,
        )
        boundaries = sorted(set(_approx_slice_midpoints(values, "value", bucket_count)))
        bucketed = with_bucket_index(values, "value", boundaries, "bucket")

        bucket_sizes = dict(bucketed.groupBy("bucket").count().collect())
        if not bucket_sizes:
            return cls([])
        *bucket_offsets, count = accumulate(
            (bucket_sizes.get(bucket, 0) for bucket in range(len(boundaries) + 1)),
            initial=0,
        )

        running_count = "sum(ties) OVER (PARTITION BY bucket ORDER BY value ROWS UNBOUNDED PRECEDING)"
        doubled_rank = f"2 * (get({numeric_array_literal(bucket_offsets, 'BIGINT')}, bucket) + {running_count}) - ties + 1"
        percentile_minima = (
            bucketed.groupBy("bucket", "value")
            .agg(*aliased_columns(ties="count(*)"))
            .selectExpr(
                f"(({doubled_rank}) * 10000 + {count}) DIV {2 * count} AS hundredths",
                "value",
            )
            .groupBy("hundredths")
            .min("value")
        )
        thresholds = []
        for hundredths, value in sorted(percentile_minima.collect()):
            thresholds.extend([value] * (hundredths - len(thresholds)))
        return cls(thresholds)

    def assign(self, df: DataFrame, column: str, name: str) -> DataFrame:
        """Add the column's percentile rank. A value not seen by `fit` gets the rank of the next smaller value."""
        bucketed = with_bucket_index(df, column, self.steps, "_steps")
        return bucketed.selectExpr("* EXCEPT (_steps)", f"_steps / 100D AS {name}")


def with_approximate_percentile(df: DataFrame, column: str, name: str) -> DataFrame:
    """Add the column's percentile rank, accurate to 0.1 points plus one row, using a single scan.

    The rank averages the number of sketch points below the value and the number at or below it, so a heavily
    tied value gets its midrank.
    """
    sketch_points = _approx_slice_midpoints(df, column, SKETCH_POINTS)
    bucketed = with_bucket_index(df, column, sketch_points, "_up_to")
    bucketed = with_bucket_index(
        bucketed,
        column,
        [math.nextafter(point, math.inf) for point in sketch_points],
        "_below",
    )
    return bucketed.selectExpr(
        *df.columns, f"(_below + _up_to) * 50D / {SKETCH_POINTS} AS {name}"
    )


def with_bucket_index(
    df: DataFrame, column: str, boundaries: Sequence[float], name: str
) -> DataFrame:
    """Add the number of `boundaries` (sorted ascending) that are less than or equal to the column's value.

    This is an unrolled binary search: each step determines one more bit of the count, and embeds only the boundaries
    it may compare against. The surrounding pushdown barriers stop the optimizer from inlining the steps into a
    filter, and from evaluating them on a local relation before constant folding.
    """
    bit_count = len(boundaries).bit_length()
    search_steps = {}
    for bit in reversed(range(bit_count)):
        pivot = f"get({numeric_array_literal(boundaries[2**bit - 1 :: 2 ** (bit + 1)])}, _bits_{bit + 1})"
        search_steps[f"_bits_{bit}"] = (
            f"2 * _bits_{bit + 1} + {flag(f'{pivot} <= {column}')}"
        )
    search_df = with_pushdown_barrier(df, f"_bits_{bit_count}", "0").select(
        "*", *aliased_columns(**search_steps)
    )
    return with_pushdown_barrier(search_df, name, "_bits_0").selectExpr(
        *df.columns, name
    )


def _approx_slice_midpoints(
    df: DataFrame, column: str, slice_count: int
) -> list[float]:
    """Return the approximate median of each of `slice_count` equal-sized slices of the sorted column."""
    probabilities = numeric_array_literal(
        [(index + 0.5) / slice_count for index in range(slice_count)]
    )
    return (
        df.selectExpr(
            f"percentile_approx({column}, {probabilities}, {SKETCH_ACCURACY})"
        ).first()[0]
        or []
    )
