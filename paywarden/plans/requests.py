"""Parse, validate and score ad-hoc JSON requests for a single payment, without master data."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from paywarden.functions.expressions import flag, literal, aliased_columns
from paywarden.functions.json_text import flatten_json_object
from paywarden.functions.wording import split_codes
from paywarden.operators.frames import with_pushdown_barrier
from paywarden.plans.flags import HIGH_AMOUNT_THRESHOLD
from paywarden.plans.rules import score_transactions
from paywarden.sources.schemas import RISK_FLAGS

# Optional string fields of a request and their default values.
TEXT_DEFAULTS = {
    "currency": "GBP",
    "channel": "E-Commerce",
    "transaction_type": "Purchase",
    "status": "Completed",
    "merchant_category": "Online Marketplace",
}
REQUEST_FLAGS = (*RISK_FLAGS, "watchlist_match_flag")
SCORE_RESULT_COLUMNS = (
    "rule_based_risk_score",
    "risk_band",
    "alert_priority",
    "should_create_alert",
    "reason_codes",
)

# VARIANT preserves a value's JSON type and distinguishes an explicit null from a missing key.
REQUEST_SCHEMA = ", ".join(
    f"{name}: VARIANT" for name in ("amount", *TEXT_DEFAULTS, *REQUEST_FLAGS)
)

_NUMBER_REGEX = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def answer_requests(requests_df: DataFrame) -> DataFrame:
    """Return one response per request (batch or streaming): `accepted`, the input values used and the scoring result.

    The amount must be finite, flags must be 0 or 1, and text fields must be JSON strings. Numbers may be
    quoted. A rejected request has nulls in every column after `accepted` and does not affect other requests.
    """
    response_exprs = {
        name: name
        for name in (
            "amount",
            *TEXT_DEFAULTS,
            "high_amount_flag",
            *SCORE_RESULT_COLUMNS,
        )
    }
    response_exprs["reason_codes"] = split_codes("reason_codes")
    return score_transactions(_validate(_parse(requests_df))).select(
        "request_id",
        "accepted",
        *aliased_columns(
            **{
                name: f"IF(accepted, {expr}, NULL)"
                for name, expr in response_exprs.items()
            }
        ),
    )


def _parse(requests_df: DataFrame) -> DataFrame:
    """Parse each body into a `request` struct, which is null unless the body is exactly one JSON object.

    Spark's parser ignores trailing content after the first value, so the body is parsed as the first of two array
    elements. The second is a sentinel containing the body's own hash, so the body cannot forge it. No request field
    accepts an array or object, so nested values are flattened first to keep them from breaking the parser.
    """
    wrapped_json = """concat('[', flat_body, ',{"seal":', xxhash64(body), '}]')"""
    elements_expr = f"from_json({wrapped_json}, 'ARRAY<STRUCT<{REQUEST_SCHEMA}, seal: STRING>>', {_STRICT_JSON_OPTIONS})"
    has_valid_sentinel = (
        "size(elements) = 2 AND get(elements, 1).seal = CAST(xxhash64(body) AS STRING)"
    )
    flattened_df = with_pushdown_barrier(
        requests_df.select("request_id", "body"),
        "flat_body",
        flatten_json_object("body"),
    )
    return flattened_df.selectExpr(
        "request_id", "body", f"{elements_expr} AS elements"
    ).selectExpr(
        "request_id", f"IF({has_valid_sentinel}, get(elements, 0), NULL) AS request"
    )


def _validate(parsed_df: DataFrame) -> DataFrame:
    """Cast the request fields and apply defaults. Invalid values become null, and any null rejects the request."""
    as_number = f"try_cast(regexp_extract(try_cast(value AS STRING), {literal(_NUMBER_REGEX)}, 0) AS DOUBLE)"
    as_text = "IF(schema_of_variant(value) = 'STRING', try_cast(value AS STRING), NULL)"
    extracted_columns = aliased_columns(
        amounts=_extract_fields_expr(["amount"], as_number),
        texts=_extract_fields_expr(TEXT_DEFAULTS, as_text),
        flags=_extract_fields_expr(
            REQUEST_FLAGS, f"try_element_at(map(0D, 0, 1D, 1), {as_number})"
        ),
    )

    field_exprs = {
        "amount": "IF(abs(get(amounts, 0)) < double('Infinity'), get(amounts, 0), NULL)"
    }
    for index, (name, default) in enumerate(TEXT_DEFAULTS.items()):
        field_exprs[name] = (
            f"IF(request.{name} IS NULL, {literal(default)}, get(texts, {index}))"
        )
    for index, name in enumerate(REQUEST_FLAGS):
        is_missing = f"request.{name} IS NULL"
        default = "0"
        if name == "high_amount_flag":
            is_missing = f"{is_missing} OR is_variant_null(request.{name})"
            default = flag(f"amount > {HIGH_AMOUNT_THRESHOLD}")
        field_exprs[name] = f"IF({is_missing}, {default}, get(flags, {index}))"
    all_valid = " AND ".join(f"{name} IS NOT NULL" for name in field_exprs)
    return parsed_df.select("*", *extracted_columns).select(
        "request_id", *aliased_columns(**field_exprs, accepted=all_valid)
    )


def _extract_fields_expr(field_names: Iterable[str], cast_expr: str) -> str:
    """Build an array expression applying `cast_expr` to each field, bound as `value`. Missing fields stay null."""
    field_refs = ", ".join(f"request.{name}" for name in field_names)
    return (
        f"transform(array({field_refs}), value -> IF(value IS NULL, NULL, {cast_expr}))"
    )
