"""Test PII detection against reference regular expressions and known check digits.

All addresses and numbers are synthetic or taken from published examples.
"""

import hashlib
import random
import re

import pytest

from postlens.frames import create_small_frame
from postlens.llm import queries
from postlens.llm.personal_data import (
    find_personal_data,
    mask_personal_data,
    find_spans,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    read_table_rows,
)
from tests.support import assert_rows_equal


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_luhn_valid(text):
    reversed_digits = extract_digits(text)[::-1]
    return (
        sum(reversed_digits[::2])
        + sum(sum(extract_digits(str(2 * digit))) for digit in reversed_digits[1::2])
    ) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 13 <= len(extract_digits(text)) <= 19 and is_luhn_valid(text),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def find_pii_matches(text):
    return [(span.kind, text[span.start : span.end]) for span in find_spans(text)]


def test_core_pii_types_match_reference_regexes(spark):
    parts = ["a", "é😀", "@", "@b.c", ".", ".", " ", "-", "+", "+1", "(", ")", "_"]
    parts += ["1", "0025", ".256", ".7.9", "4111", "١"]
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices(parts + ["58309"] * 5, k=rng.randrange(70)))
            for _ in range(4_000)
        ),
    ]
    results = collect_by_id(
        make_documents_df(spark, texts).select("doc_id", find_personal_data())
    )
    expected = list(map(find_reference_spans, texts))
    assert [
        [span[:3] for span in results[i][1] if span.kind in REFERENCE_RULES]
        for i in range(len(texts))
    ] == expected
    assert {span[0] for spans in expected for span in spans} == set(REFERENCE_RULES)


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "pay GB82 WEST 1234 5698 7654 32 NOW",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("pay DE89370400440532013000.", [("iban", "DE89370400440532013000")]),
        ("pay DE88370400440532013000.", []),
        ("IBAN:DE89370400440532013000", [("iban", "DE89370400440532013000")]),
        ("BE68 5390 0754 7034 2024 paid", [("iban", "BE68 5390 0754 7034")]),
        ("AT61 1904 3002 3457 3201 100 EUR", [("iban", "AT61 1904 3002 3457 3201")]),
        (
            "MT84 MALT 0110 0001 2345 MTLC AST0 01S",
            [("iban", "MT84 MALT 0110 0001 2345 MTLC AST0 01S")],
        ),
        ("GB82-WEST-1234-5698-7654-32", [("iban", "GB82-WEST-1234-5698-7654-32")]),
        ("ssn:123-45-6789", [("ssn", "123-45-6789")]),
        ("tel:202-555-0143", [("tel", "202-555-0143")]),
        ("call 7.202-555-0143 or part A-202-555-0143", []),
        (
            "addr:2001:db8::1 but not fdab:2001:db8::1 or fe80::2001:db8:1",
            [("ipv6", "2001:db8::1")],
        ),
        ("4111 1111 1111 1112", []),
        ("card 4111 1111 1111 1111 12/27", [("pan", "4111 1111 1111 1111")]),
        ("SSN: 123-45-6789", [("ssn", "123-45-6789")]),
        ("SSN: 666-45-6789", []),
        ("part 123-45-6789", []),
        ("Call (202) 555-0143.", [("tel", "(202) 555-0143")]),
        ("Call about order 202-555-0143", []),
        (
            "from 2001:db8::8a2e:370:7334 at 12:30:45",
            [("ipv6", "2001:db8::8a2e:370:7334")],
        ),
        ("12345678Z but not 12345678A", [("dni", "12345678Z")]),
    ],
)
def test_other_pii_types_are_validated_by_checksum_and_context(text, expected):
    assert find_pii_matches(text) == expected


def test_context_words_adjust_score_without_dropping_core_pii_types():
    penalised, baseline, boosted = (
        find_spans(f"{word} 10.2.3.4")[0].score for word in ("Version", "see", "Server")
    )
    assert penalised < 0.5 < baseline < boosted
    assert find_spans(f"server {'x' * 60} 10.2.3.4")[0].score == baseline


def test_long_runs_take_linear_time():
    text = f"{'a' * 500_000} {'1' * 500_000} {'1 ' * 200_000} {'0' * 9_000}1.2.3.4 {'@b' * 100_000} x@example.org"
    assert [kind for kind, _ in find_pii_matches(text)] == ["email", "ip"]


def test_masking_replaces_only_detected_spans(spark):
    rows = [
        (1, "é a@example.org, +1 202 555 0143!"),
        (2, "1.2.3.4@example.org"),
        (3, None),
        (4, ""),
        (5, " clean\n"),
    ]
    masked_df = mask_personal_data(
        create_small_frame(spark, rows, "doc_id bigint, text string")
    )
    assert_rows_equal(
        masked_df, [(1, "é [EMAIL], [PHONE]!"), (2, "[EMAIL]"), *rows[2:]]
    )


def test_personal_data_report_matches_reference(spark, small_data):
    report = collect_by_id(queries.personal_data_report(spark, small_data))
    for doc in read_table_rows(small_data, "documents"):
        spans = find_reference_spans(doc["text"])
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        assert report[doc["doc_id"]][1:] == (
            *counts,
            hashlib.sha256(serialised_spans.encode()).hexdigest(),
            serialised_spans,
        )
