"""Helpers for building SQL expressions: escaped literals, constant lookups and aliased columns."""

import json
import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

LiteralValue = str | int | float | datetime | None

_PLAIN_TEXT = re.compile(r"[\w .,:;|+/()-]*", re.ASCII)


def aliased_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for `select` or `agg`. An expression may reference earlier aliases."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def literal(value: LiteralValue) -> str:
    """Render a value as a SQL literal. None becomes a null string.

    Strings containing characters that the parser might interpret are hex-encoded, which prevents SQL
    injection from data values or user input.
    """
    if value is None:
        return "CAST(NULL AS STRING)"
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _PLAIN_TEXT.fullmatch(value)
            else f"CAST(X'{value.encode().hex()}' AS STRING)"
        )
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    return f"({value!r}D)" if isinstance(value, float) else f"({value:d})"


def numeric_array_literal(values: Sequence[float], element_type: str = "DOUBLE") -> str:
    """Build a constant array from a JSON string, so the parser sees a single token regardless of array length."""
    return f"from_json('{json.dumps(list(values))}', 'ARRAY<{element_type}>')"


def is_in(expression: str, values: Iterable[LiteralValue]) -> str:
    """Build an IN predicate that tests the expression against literal values."""
    return f"({expression} IN ({', '.join(map(literal, values))}))"


def flag(condition: str) -> str:
    """Build an indicator that is 1 if the condition is true and 0 if it is false or null."""
    return f"IF({condition}, 1, 0)"


def translate(
    expression: str,
    mapping: Mapping[str | int, LiteralValue],
    default_expr: str = "CAST(NULL AS STRING)",
) -> str:
    """Look up the expression's value in `mapping`, falling back to `default_expr`."""
    branches = " ".join(
        f"WHEN {literal(key)} THEN {literal(value)}" for key, value in mapping.items()
    )
    return (
        f"CASE {expression} {branches} ELSE {default_expr} END"
        if mapping
        else default_expr
    )


def ordinal_position(expression: str, values: Sequence[str]) -> str:
    """Map the expression to its 1-based position in `values`. Unlisted values sort last."""
    return translate(
        expression,
        {value: position for position, value in enumerate(values, 1)},
        str(len(values) + 1),
    )


def first_matching_label(
    conditions: Mapping[str, str], default: str | None = None
) -> str:
    """Build a CASE expression that returns the first label whose condition is true, or `default` if none is."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {branches} ELSE {literal(default)} END"


def any_of(conditions: Iterable[str]) -> str:
    """Combine the conditions with OR, treating null as false."""
    return f"(({' OR '.join(conditions)}) IS TRUE)"


def concat_matching_labels(
    conditions: Mapping[str, str], separator: str, default: str | None = None
) -> str:
    """Concatenate the labels whose conditions are true, in order, falling back to `default` or an empty string."""
    if default is not None:
        conditions = {**conditions, default: f"NOT {any_of(conditions.values())}"}
    labels = ", ".join(
        f"IF({condition}, {literal(label)}, NULL)"
        for label, condition in conditions.items()
    )
    return f"concat_ws({literal(separator)}, {labels})"


def contains_text(columns: Iterable[str], search_text: str) -> str:
    """Build a predicate that is true if any column contains the literal search text, ignoring case."""
    return (
        "("
        + " OR ".join(
            f"contains(lower({column}), lower({literal(search_text)}))"
            for column in columns
        )
        + ")"
    )
