"""Tests for JSON scoring requests, compared against a pure Python reference parser."""

import json
import math
import random
import time

from paywarden.operators.frames import create_small_df
from paywarden.plans.requests import REQUEST_FLAGS, TEXT_DEFAULTS, answer_requests
from paywarden.plans.rules import score_transactions
from paywarden.queries.rules import score_request_job
from paywarden.queries.streams import stream_score_requests
from paywarden.sources.inputs import InputFolder
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import write_inputs

# Synthetic request bodies; the invalid ones are intentionally malformed.
VALID_BODIES = [
    '{"amount": 5}',
    ' {\n "amount" : "12.5", "pep_flag": "1", "kyc_issue_flag": 1.0 }\n',
    '{"amount": 1e3, "high_amount_flag": null, "currency": ""}',
    '{"amount": "oops", "amount": -3}',
    '{"\\u0061mount": 5, "PEP_FLAG": 7, "extra": {"amount": null, "x": [1], "x": 2}, "seal": {}}',
    '{"amount": {"a": 1, "a": 2}, "amount": 5, "currency": ":[1], {}", "x": [[12], {"y": "]\\""}, []]}',
    f'{{"amount": 5, "{"k" * 60_000}": 1, "x": {{"{"k" * 60_000}": 1}}}}',
    f'{{"amount": 5, "x": {"7" * 1_200}, "y": [-0.{"7" * 1_200}e5]}}',
    f'{{"x": {"[" * 1_100}{"]" * 1_100}, "y": {'{"z":' * 1_100}1{"}" * 1_100}, "amount": 5}}',
    f'{{"amount": 5, "x": {"[" * 12_000}{"]" * 12_000}}}',
    f'{{"amount": 5.{"0" * 1_200}, "pep_flag": 1.{"0" * 1_200}, "kyc_issue_flag": "0.{"0" * 1_200}"}}',
    f'{{{" " * 1_200}"amount"{" " * 1_200}: 5, "x": [[ ], {{ }}]}}',
]
INVALID_BODIES = [
    *(
        f'{{"amount": {"7" * 1_200}}}',
        f'{{"amount": 5, "x": {"[" * 12_000}{"]" * 11_999}}}}}',
    ),
    *(
        '{"x": {}}, "amount": 5}',
        '{"x": {"y": 1}}, "amount": 5, "z": {"y": 1',
        '{"amount": 5, "x": {"y": 1, 2}}',
    ),
    *(
        '{"amount": 5, "x": [{}, "y": 1]}',
        '{"amount": 5, {}}',
        '[{"amount": 5}, {}]',
        '{"amount": 5, "x": {}}]',
    ),
    *(
        None,
        "",
        " ",
        "null",
        "5",
        '"text"',
        "{}",
        '[{"amount": 5}]',
        '{"amount": 5',
        "{'amount': 5}",
        '{"amount": 5,}',
    ),
    *(
        '{"amount": 5} x',
        '{"amount": 5}{"amount": 6}',
        '{"amount": 5},{"amount": 6}',
        '{"amount": 5},{"seal":1}]',
    ),
    *(f'{{"amount": {value}}}' for value in ("null", "true", '"5d"', "[5]", '""')),
    *(f'{{"amount": {value}}}' for value in ("NaN", '"NaN"', '"Infinity"', "1e999")),
    *(
        f'{{"amount": 5, "pep_flag": {value}}}'
        for value in ("null", "2", "-1", "0.5", "true", '"yes"')
    ),
    *(
        f'{{"amount": 5, "status": {value}}}'
        for value in ("null", "5", "true", '["Failed"]', "{}")
    ),
    *(
        '{"Amount": 5}',
        '{"amount": 5, "amount": null}',
        '{"amount": 5, "high_amount_flag": 2}',
    ),
    *(
        f'{{"amount": 5, "{key}": {{"a": 1, "a": 2}}}}'
        for key in ("pep_flag", "currency", "amount")
    ),
    *(
        f'{{"amount": 5, "x": {value}}}'
        for value in ("[1,]", "[1 2]", '{"a"}', "[[1]", "[1][2]", "[01]", "[1]5", "[}")
    ),
    *(
        f'{{"amount": 5, "status": {"7" * 1_200}}}',
        f'{{"amount": 5, "x": {"[" * 1_100}{"]" * 1_099}}}',
    ),
]


def collect_responses(spark, bodies):
    requests_df = create_small_df(
        spark, enumerate(bodies), "request_id BIGINT, body STRING"
    )
    return answer_requests(requests_df).orderBy("request_id").collect()


def reference_parse_body(body: str | None) -> tuple | None:
    try:
        payload = json.loads(body)
        amount = float(payload["amount"])
        if payload.get("high_amount_flag") is None:
            payload["high_amount_flag"] = int(amount > 1500)
        flags = [float(payload.get(name, 0)) for name in REQUEST_FLAGS]
    except (TypeError, ValueError, KeyError):
        return None
    text_values = [
        payload.get(name, default) for name, default in TEXT_DEFAULTS.items()
    ]
    is_valid = (
        math.isfinite(amount)
        and set(flags) <= {0, 1}
        and all(isinstance(text, str) for text in text_values)
    )
    return (amount, *text_values, *map(int, flags)) if is_valid else None


def test_accepts_only_a_single_valid_json_object(spark):
    bodies = VALID_BODIES + INVALID_BODIES
    responses = dict(zip(bodies, collect_responses(spark, bodies)))
    assert [
        body for body, response in responses.items() if response.accepted
    ] == VALID_BODIES
    assert all(
        responses[body].accepted is False and set(responses[body][2:]) == {None}
        for body in INVALID_BODIES
    )


def test_stream_accepts_only_valid_bodies(spark, tmp_path):
    requests = [
        {"request_id": index, "body": body}
        for index, body in enumerate(VALID_BODIES + INVALID_BODIES)
    ]
    streamed_df = stream_score_requests(
        spark, write_inputs(tmp_path, score_requests=requests)
    ).orderBy("request_id")
    assert [row.accepted for row in streamed_df.collect()] == [True] * len(
        VALID_BODIES
    ) + [False] * len(INVALID_BODIES)


def test_ignored_field_is_accepted_iff_it_is_valid_json(spark):
    rng, bodies = random.Random(0), []

    def generate_value(depth: int) -> object:
        if depth == 0 or rng.random() < 0.3:
            return rng.choice([0, -1.5e-9, True, None, "", 'a"[', "}:{,", "\\"])
        members = [generate_value(depth - 1) for _ in range(rng.randrange(3))]
        return rng.choice([members, dict(zip(["amount", "]"], members))])

    for _ in range(3_000):
        text = json.dumps([generate_value(3)])
        position = rng.randrange(len(text))
        # Intentionally corrupt most values by inserting, replacing or deleting one character.
        text = (
            text[:position]
            + rng.choice(["", *'[]{}:,"0 \\'])
            + text[position + rng.randrange(2) :]
        )
        bodies.append(f'{{"x": {text}, "amount": 5}}')
    assert [response.accepted for response in collect_responses(spark, bodies)] == [
        bool(reference_parse_body(body)) for body in bodies
    ]


def test_deeply_nested_body_is_scored_within_time_limit(spark):
    start_time = time.perf_counter()
    (response,) = collect_responses(
        spark,
        [
            f'{{"x": {'[{"y":' * 100_000}0{"}]" * 100_000}, "amount": 12.5{"0" * 100_000}1}}'
        ],
    )
    assert (response.accepted, response.amount) == (True, 12.5)
    assert time.perf_counter() - start_time < 60


def test_missing_fields_use_defaults(spark):
    amount_only, high_amount, overridden = collect_responses(
        spark,
        [
            '{"amount": 1500}',
            '{"amount": 1500.01, "pep_flag": 1}',
            '{"amount": 2000, "high_amount_flag": 0}',
        ],
    )
    assert amount_only[2:] == (
        1500,
        *TEXT_DEFAULTS.values(),
        0,
        0,
        "Low",
        "No Alert",
        0,
        ["NO_MAJOR_RULE_TRIGGERED"],
    )
    assert high_amount[-5:-1] == (50, "Medium", "P3", 1)
    assert high_amount.reason_codes == [
        "PEP_CUSTOMER",
        "HIGH_AMOUNT_TRANSACTION",
        "PEP_HIGH_AMOUNT_COMBINATION",
    ]
    assert overridden.rule_based_risk_score == 0


def test_batch_and_stream_match_reference_parser_on_logged_requests(spark, data_folder):
    requests = InputFolder(spark, data_folder)["score_requests"].collect()
    valid_rows = [
        (row.request_id, *values)
        for row in requests
        if (values := reference_parse_body(row.body))
    ]
    columns = [
        *(f"{name} STRING" for name in TEXT_DEFAULTS),
        *(f"{name} INT" for name in REQUEST_FLAGS),
    ]
    expected_df = score_transactions(
        create_small_df(
            spark, valid_rows, ", ".join(["request_id BIGINT, amount DOUBLE", *columns])
        )
    )

    batch_df = score_request_job(spark, data_folder)
    select_exprs = [
        "request_id",
        "true",
        *batch_df.columns[2:-1],
        "split(reason_codes, '; ')",
    ]
    assert batch_df.count() == len(requests) > len(valid_rows)
    assert_same_rows(
        collect_rows(batch_df.filter("accepted")),
        collect_rows(expected_df.selectExpr(*select_exprs)),
    )
    streamed_df = stream_score_requests(spark, data_folder)
    assert_same_rows(
        collect_rows(streamed_df), collect_rows(batch_df.select(*streamed_df.columns))
    )
