"""Flatten JSON strings for consumers that only need the top-level scalar fields.

Spark's parser rejects very long keys, very long numbers and deep nesting, even in fields that it skips. When parsing
to a variant, it also silently drops values with duplicate keys. The few strings that could be affected are validated
and flattened here with built-in functions, in a fixed number of passes regardless of nesting depth.

A regex validates the token order against the grammar, leaving only bracket matching to check. A comma is treated as a
closing bracket followed by an opening one. If k opening brackets precede position p, then p - k closing brackets do
too, so depth can be computed without a running sum. Sorting by depth and position aligns each opening bracket with
its closing bracket.
"""

from paywarden.functions.expressions import literal

# Strings and tokens up to this length are within all of the parser's limits.
_MAX_TOKEN_LENGTH = 1_000

# RFC 8259 tokens. Possessive quantifiers keep matching linear and avoid stack overflows.
_WHITESPACE = r"[ \t\n\r]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
_MEMBER_NAME = f"{_WHITESPACE}{_STRING}{_WHITESPACE}:"
_LEAF = (
    rf"(?:{_STRING}|{_NUMBER}|true|false|null|\{{{_WHITESPACE}\}}|\[{_WHITESPACE}\])"
)

_LEAF_WITH_BRACKETS = rf"(?:{_WHITESPACE}(?:\{{{_MEMBER_NAME}|\[(?!{_WHITESPACE}\])))*+{_WHITESPACE}{_LEAF}(?:{_WHITESPACE}[\]}}])*+{_WHITESPACE}"
_VALID_TOKEN_SEQUENCE = (
    rf"\A{_LEAF_WITH_BRACKETS}(?:,(?:{_MEMBER_NAME})?+{_LEAF_WITH_BRACKETS})*+\z"
)
_SEGMENT = rf"\G{_WHITESPACE}([\]}}]|[\[{{,](?:{_MEMBER_NAME})?+{_WHITESPACE}{_LEAF}?+)"
_MEMBER = rf"\A[{{,]{_WHITESPACE}({_STRING}){_WHITESPACE}:{_WHITESPACE}({_LEAF}?+)"


def flatten_json_object(json_expr: str) -> str:
    """Replace nested arrays and objects with `true`, round oversized numbers, and drop fields with oversized keys.

    Short strings with no nested object pass through unchanged. Input that is not a single valid JSON object stays
    invalid or becomes null.
    """
    sort_by_depth_template = "sort_array(transform(filter(brackets, b -> {}), (b, k) -> struct({} AS depth, b AS bracket)))"
    opening = sort_by_depth_template.format("b.opens", "2 * k + 1 - b.place")
    closing = sort_by_depth_template.format("NOT b.opens", "b.place - 2 * k")
    is_balanced_object = """get(opening, 0).depth = 1 AND get(opening, 0).bracket.in_object
        AND opening.depth = closing.depth AND opening.bracket.in_object = closing.bracket.in_object"""
    members = f"transform(filter(opening, each -> each.depth = 1), each -> {_normalize_member('each.bracket.step')})"
    rebuilt_json = f"IF({is_balanced_object}, concat('{{', array_join({members}, ','), '}}'), NULL)"
    flattened = _with_bindings(
        rebuilt_json,
        closing=closing,
        opening=opening,
        brackets=_parse_brackets(json_expr),
    )
    return f"""CASE
        WHEN octet_length({json_expr}) <= {_MAX_TOKEN_LENGTH} AND locate('{{', {json_expr}, locate('{{', {json_expr}) + 1) = 0 THEN {json_expr}
        WHEN {json_expr} RLIKE {literal(_VALID_TOKEN_SEQUENCE)} THEN {flattened} END"""


def _parse_brackets(json_expr: str) -> str:
    """Parse the JSON into an array with one struct per bracket.

    Each struct holds the position (`place`), the `opens` and `in_object` flags, and the segment (`step`) made up of
    the bracket and any key and scalar that follow it.
    """
    in_object = f"step = '}}' OR step RLIKE {literal(_MEMBER)}"
    open_flags = (
        "IF(startswith(step, ','), array(false, true), array(step NOT IN ('}', ']')))"
    )
    segment_brackets = f"transform({open_flags}, opens -> struct(opens AS opens, {in_object} AS in_object, step AS step))"
    brackets = f"flatten(transform(regexp_extract_all({json_expr}, {literal(_SEGMENT)}), step -> {segment_brackets}))"
    fields = ", ".join(f"b.{name} AS {name}" for name in ("opens", "in_object", "step"))
    return f"transform({brackets}, (b, place) -> struct(place AS place, {fields}))"


def _normalize_member(segment: str) -> str:
    name, value = (
        f"regexp_extract({segment}, {literal(_MEMBER)}, {group})" for group in (1, 2)
    )
    normalized_value = f"""CASE
        WHEN left(value, 1) IN ('', '[', '{{') THEN 'true'
        WHEN left(value, 1) = '"' OR octet_length(value) < {_MAX_TOKEN_LENGTH} THEN value
        ELSE replace(STRING(DOUBLE(value)), 'Infinity', '1e999') END"""
    return _with_bindings(
        f"IF(octet_length(name) < {_MAX_TOKEN_LENGTH}, concat(name, ':', {normalized_value}), NULL)",
        name=name,
        value=value,
    )


def _with_bindings(expression: str, **bindings: str) -> str:
    """Wrap the expression in let-style bindings that are evaluated once. A binding may reference later ones."""
    for name, value in bindings.items():
        expression = f"transform(array({value}), {name} -> {expression})[0]"
    return expression
