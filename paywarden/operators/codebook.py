"""Dictionary encoding that bit-packs low-cardinality columns into one integer to reduce shuffle size.

Each column occupies an eight-byte slot in a shuffled row, in addition to any string data. A dozen code and flag
columns therefore take more space than all of the row's IDs combined.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywarden.functions.expressions import LiteralValue, literal, aliased_columns
from paywarden.operators.sizing import sample_columns

CODE_BITS = 63
MAX_VALUES_PER_COLUMN = 63
MAX_VALUE_BYTES = 200

_ENCODABLE_TYPES = {"string": str, "int": int}


@dataclass(frozen=True)
class Codebook:
    """Per-column dictionaries (`usual`, most frequent value first) and the `name` of the packed code column.

    Rows with an out-of-dictionary value keep their columns in a fallback struct, so the codebook only affects cost.
    """

    name: str
    usual: Mapping[str, Sequence[LiteralValue]]

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str], name: str) -> "Codebook":
        """Build a codebook from a sample of `df`, using only the string and integer columns among `columns`."""
        types = {
            column: _ENCODABLE_TYPES[dtype]
            for column, dtype in df.dtypes
            if column in columns and dtype in _ENCODABLE_TYPES
        }
        if not types:
            return cls(name, {})
        sample, _ = sample_columns(df, list(types))
        stack_args = ", ".join(f"'{column}', STRING({column})" for column in types)
        value_counts = (
            sample.selectExpr(f"stack({len(types)}, {stack_args}) AS (name, value)")
            .filter(f"octet_length(value) <= {MAX_VALUE_BYTES}")
            .groupBy("name", "value")
            .count()
            .orderBy(F.desc("count"), "name", "value")
        )
        dictionaries = {}
        for column, value, _ in value_counts.take(len(types) * MAX_VALUES_PER_COLUMN):
            candidate = dictionaries | {
                column: [*dictionaries.get(column, ()), types[column](value)]
            }
            if (
                len(candidate[column]) <= MAX_VALUES_PER_COLUMN
                and sum(map(_bit_width, candidate.values())) <= CODE_BITS
            ):
                dictionaries = candidate
        return cls(name, dictionaries)

    def encoded(self, df: DataFrame) -> DataFrame:
        """Replace the codebook's columns with the packed code. Index 0 marks a value missing from the dictionary."""
        if not self.usual:
            return df
        entries = self._entries()
        index_exprs = {
            f"_place_{column}": f"array_position({values}, {column})"
            for column, values, _ in entries
        }
        code_expr = " | ".join(
            f"shiftleft(coalesce(_place_{column}, 0L), {bit_offset})"
            for column, _, bit_offset in entries
        )
        fallback_expr = f"IF(least(1L, {', '.join(index_exprs)}) = 0, struct({', '.join(self.usual)}), NULL)"
        indexed = df.select("*", *aliased_columns(**index_exprs))
        return indexed.select(
            "*", *aliased_columns(**{self.name: code_expr, self._rest: fallback_expr})
        ).drop(*self.usual, *index_exprs)

    def decoded(self, df: DataFrame) -> DataFrame:
        """Restore the encoded columns at the end of the schema. They are null for unmatched rows of an outer join."""
        column_exprs = {}
        for column, values, bit_offset in self._entries():
            index_expr = f"INT(shiftright({self.name}, {bit_offset}) & {(1 << _bit_width(self.usual[column])) - 1})"
            column_exprs[column] = (
                f"coalesce(get({values}, {index_expr} - 1), {self._rest}.{column})"
            )
        return df.select("*", *aliased_columns(**column_exprs)).drop(
            self.name, self._rest
        )

    @property
    def _rest(self) -> str:
        return f"{self.name}_rest"

    def _entries(self) -> list[tuple[str, str, int]]:
        """Return each column's name, its dictionary as a SQL array, and its bit offset in the packed code."""
        array_exprs = (
            f"array({', '.join(map(literal, values))})"
            for values in self.usual.values()
        )
        return list(
            zip(
                self.usual,
                array_exprs,
                accumulate(map(_bit_width, self.usual.values()), initial=0),
            )
        )


def _bit_width(values: Sequence[LiteralValue]) -> int:
    return len(values).bit_length()
