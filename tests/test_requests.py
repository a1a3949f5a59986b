"""Draft request validation against the ten-field schema. All payloads are synthetic, many intentionally malformed."""

import json
import random

from postlens.frames import create_small_frame
from postlens.operators.requests import (
    DRAFT_FIELDS,
    INTEGER_FIELDS,
    validate,
    validate_and_deduplicate,
)
from tests.support import VALID_DRAFT, make_draft_payload, collect_sorted_rows


def validate_payloads(spark, payloads):
    return validate(
        create_small_frame(
            spark, enumerate(payloads), "request_id bigint, payload string"
        )
    ).collect()


def get_expected_errors(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    def is_valid_field(name, value):
        if name in INTEGER_FIELDS:
            return (
                type(value) is int
                and INTEGER_FIELDS[name][0] <= value <= INTEGER_FIELDS[name][1]
            )
        return isinstance(value, str) and value != ""

    try:
        fields = json.loads(payload, parse_constant=reject_constant)
    except ValueError:
        return "payload"
    if not isinstance(fields, dict):
        return "payload"
    return (
        ",".join(
            name for name in DRAFT_FIELDS if not is_valid_field(name, fields.get(name))
        )
        or None
    )


def test_accepts_valid_draft_with_extra_fields(spark):
    payload = make_draft_payload(
        platform=" zòmbla",
        post_weekday=7,
        follower_count=2**63 - 1,
        app={"post_hour": 99},
        _seal="x",
    )
    [row] = validate_payloads(spark, [f"\n {payload} \n"])
    assert row[2:] == (
        True,
        None,
        " zòmbla",
        "Photo",
        19,
        7,
        1,
        0,
        0,
        20,
        2,
        2**63 - 1,
        1,
        1,
    )


def test_rejects_payload_that_is_not_a_single_valid_json_object(spark):
    valid_payload = make_draft_payload()
    invalid_payloads = [
        None,
        "",
        "null",
        "7",
        '"x"',
        f"[{valid_payload}]",
        valid_payload[:-1],
        str(VALID_DRAFT),
        make_draft_payload(extra=float("nan")),
    ]
    trailing_data_payloads = [
        valid_payload + suffix
        for suffix in (
            " x",
            valid_payload,
            f",{valid_payload}",
            "]",
            ",",
            ',{"_seal":"1"}]}',
            " // note",
        )
    ]
    trailing_data_payloads.append(f'{valid_payload}],"items":[{valid_payload}')
    rows = validate_payloads(spark, invalid_payloads + trailing_data_payloads)
    assert {row[2:] for row in rows} == {(False, "payload", *[None] * 12)}


def test_invalid_fields_are_null_and_reported_in_schema_order(spark):
    invalid_fields = {
        "platform": "",
        "post_type": 3,
        "post_hour": 24,
        "post_weekday": "5",
        "has_media": True,
        "is_video": None,
        "caption_length": 7.0,
        "hashtag_count": [1],
        "follower_count": 2**63,
    }
    invalid_row, exponent_row, wrong_case_row = validate_payloads(
        spark,
        [
            make_draft_payload(**invalid_fields),
            make_draft_payload().replace("4000", "4e3"),
            make_draft_payload().replace("post_hour", "Post_Hour"),
        ],
    )
    assert invalid_row[2:] == (
        False,
        ",".join(invalid_fields),
        *[None] * 6,
        0,
        *[None] * 5,
    )
    assert (exponent_row.errors, wrong_case_row.errors, wrong_case_row.is_weekend) == (
        "follower_count",
        "post_hour",
        0,
    )


def test_validation_of_fuzzed_payloads_matches_python_json_parser(spark):
    rng, payloads = random.Random(0), []
    for _ in range(4_000):
        characters = list(make_draft_payload(note=["a", {"b": 1.5}]))
        for _ in range(rng.choice([1, 1, 2, 3])):
            position = rng.randrange(len(characters) + 1)
            characters[position : position + rng.randrange(2)] = rng.choice(
                ["", *"{}[]\",:\\-0.e1 \n\t'u/"]
            )
        payloads.append("".join(characters))
    assert {row.payload: row.errors for row in validate_payloads(spark, payloads)} == {
        p: get_expected_errors(p) for p in payloads
    }


def test_deduplicates_redelivered_requests(spark):
    requests_df = create_small_frame(
        spark,
        [(1, make_draft_payload())] * 3 + [(2, None)] * 2,
        "request_id bigint, payload string",
    )
    assert collect_sorted_rows(
        validate_and_deduplicate(requests_df).select("request_id", "is_valid")
    ) == [(1, True), (2, False)]
