"""Mergeable, incrementally updatable per-key aggregates, defined once for batch, streaming and refresh jobs."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from paywarden.functions.expressions import any_of, aliased_columns
from paywarden.operators.frames import union_all
from paywarden.operators.lineage import staged


@dataclass(frozen=True)
class AggregateSpec:
    """Sums and maxima of SQL expressions, by output column name, grouped by any `within` columns and `key`."""

    key: str
    sums: Mapping[str, str]
    maxima: Mapping[str, str] = field(default_factory=dict)
    within: Sequence[str] = ()

    @property
    def keys(self) -> list[str]:
        return [*self.within, self.key]

    def of(self, df: DataFrame) -> DataFrame:
        """Aggregate the DataFrame to one row per key."""
        sums = {name: f"sum({expr})" for name, expr in self.sums.items()}
        maxima = {name: f"max({expr})" for name, expr in self.maxima.items()}
        return df.groupBy(*self.keys).agg(*aliased_columns(**sums, **maxima))

    def merge(self, partial_aggregates: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per key."""
        sums, maxima = (
            {name: name for name in metrics} for metrics in (self.sums, self.maxima)
        )
        return replace(self, sums=sums, maxima=maxima).of(partial_aggregates)

    def revise(
        self,
        stored: DataFrame,
        changes: DataFrame,
        load_rows: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply `changes` to the `stored` aggregates. A `sign` of 1 marks an inserted row, and -1 a retracted one.

        Sums are updated from the changes alone, as is any maximum greater than all retracted values. Only keys whose
        maximum may have been retracted are passed to `load_rows`, which must return at least their current rows.
        Keys and summed values must not be null. A key with no remaining rows is returned with sums of 0 and null maxima.
        """
        retracted_maxima = {
            f"lost_{name}": f"IF(sign < 0, {expr}, NULL)"
            for name, expr in self.maxima.items()
        }
        delta_spec = replace(
            self,
            sums={name: f"BIGINT(sign) * ({expr})" for name, expr in self.sums.items()},
            maxima={
                name: f"IF(sign > 0, {expr}, NULL)"
                for name, expr in self.maxima.items()
            }
            | retracted_maxima,
        )
        output_columns = [*self.keys, *self.sums, *self.maxima]
        merged = staged(
            delta_spec.merge(
                union_all([stored.select(*output_columns), delta_spec.of(changes)])
            )
        )

        needs_recompute = any_of(
            ["false", *(f"lost_{name} >= {name}" for name in self.maxima)]
        )
        if merged.filter(needs_recompute).isEmpty():
            return merged.select(*output_columns)
        recompute_spec = replace(
            self,
            sums={},
            maxima={f"found_{name}": expr for name, expr in self.maxima.items()},
        )
        recomputed = recompute_spec.of(
            load_rows(merged.filter(needs_recompute).select(*self.keys))
        )
        maxima = aliased_columns(
            **{
                name: f"IF({needs_recompute}, found_{name}, {name})"
                for name in self.maxima
            }
        )
        return merged.join(recomputed, self.keys, "left").select(
            *self.keys, *self.sums, *maxima
        )
