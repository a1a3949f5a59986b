"""Test secret detection rules against Python regexes, and the randomness tests on random and non-secret strings.

All credentials are synthetic test data.
"""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from postlens.frames import create_small_frame
from postlens.llm import queries, secret_scan
from postlens.llm.randomness import ENCODINGS, with_randomness_scores
from postlens.llm.secret_scan import find_secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    get_physical_plan,
    read_table_rows,
)

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
NON_SECRET_STRINGS = [
    "AbstractSingletonProxyFactoryBean",
    "getElementsByClassNameAndAttribute2",
    "international_conference_2024_proceedings",
    "com/articles/2024/internationalisation",
    "THE_QUICK_BROWN_FOX_JUMPS_OVER_13_DOGS",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "0123456789ABCDEF0123456789ABCDEF0123456789ABCDEF",
    "00000000000000000000000000000000000000FF",
    "Donaudampfschifffahrtsgesellschaft",
    "A1A1A1A1A1A1A1A1A1A1A1A1",
    "-" * 40,
]


def find_reference_spans(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def make_random_keys(rng, count):
    return [
        "".join(rng.choices(rng.choice(ENCODINGS)[1], k=rng.choice([24, 32, 40, 88])))
        for _ in range(count)
    ]


def test_rules_match_reference_regexes(spark):
    parts = [
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "ſecret",
        "=",
        ":",
        " ",
        "  ",
        '"',
        "'",
        "abc",
        "x",
        "😀é",
        "\n",
    ]
    parts += ["AKIA", "AKIAMADEUP", "TESTONLY", "0123456789ab", "deadbeef"]
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=rng.randrange(90))) for _ in range(600)),
    ]
    results = collect_by_id(find_secrets(make_documents_df(spark, texts)))
    expected = list(map(find_reference_spans, texts))
    assert [
        [span[:3] for span in results[i].spans if span.kind != "random"]
        for i in range(len(texts))
    ] == expected
    assert min(Counter(span[0] for spans in expected for span in spans).values()) > 20


def test_handles_long_text_with_many_matches(spark):
    text = "é token = made-up-1 " * 30_000 + "f" * 300_000
    [row] = find_secrets(make_documents_df(spark, [text])).collect()
    assert [span[:3] for span in row.spans] == find_reference_spans(text)


def test_detects_random_keys_and_ignores_non_secret_strings(spark):
    keys = make_random_keys(random.Random(1), 400)
    results = collect_by_id(
        find_secrets(
            make_documents_df(
                spark,
                [f"é {token}, it says" for token in keys + NON_SECRET_STRINGS * 40],
            )
        )
    )
    detected = [
        [span[:3] for span in results[i].spans if span.kind == "random"]
        for i in range(len(results))
    ]
    assert (
        np.mean(
            [
                spans == [("random", 2, 2 + len(key))]
                for key, spans in zip(keys, detected)
            ]
        )
        > 0.96
    )
    assert not any(detected[len(keys) :])


def test_p_values_of_random_strings_are_approximately_uniform(spark):
    keys_df = create_small_frame(
        spark,
        [(key,) for key in make_random_keys(random.Random(2), 3_000)],
        "token string",
    )
    scores = with_randomness_scores(keys_df, "token").toPandas()
    for column in ("z_symbols", "z_classes", "z_runs", "z_serial"):
        assert abs(scores[column].mean()) < 0.1 and abs(scores[column].std() - 1) < 0.1
    for alpha in (0.01, 0.1, 0.5):
        assert np.mean(np.exp(scores["log_p"]) < alpha) == pytest.approx(
            alpha, abs=0.01 + alpha / 8
        )


def test_randomness_statistics_match_reference_formulas(spark):
    token = "00112233aabbccdd0123456789abcdef"
    alphabet = "0123456789abcdef"
    rows = [(token,), (None,), ("ab",), ("no encoding",)]
    row, *unscored_rows = with_randomness_scores(
        create_small_frame(spark, rows, "token string"), "token"
    ).collect()
    chi_squared = sum((token.count(symbol) - 2) ** 2 / 2 for symbol in alphabet)
    centred = np.array([alphabet.index(symbol) - 7.5 for symbol in token])
    assert row.encoding == "hex"
    assert row.z_symbols == pytest.approx(
        ((chi_squared / 15) ** (1 / 3) - 1 + 2 / 135) / math.sqrt(2 / 135)
    )
    assert row.z_serial == pytest.approx(
        centred[1:] @ centred[:-1] / (255 / 12) / math.sqrt(31)
    )
    assert row.z_runs > 3.5 and all(
        set(unscored[1:]) == {None} for unscored in unscored_rows
    )


def test_computes_benjamini_hochberg_threshold_per_length_class(spark):
    steps_by_class = {
        8: [0, 5, 60, 80, 90],
        9: [90] + [0] * 99,
        10: [75, 75, 75],
        11: [None],
    }
    rows = [
        (length_class, step)
        for length_class, steps in steps_by_class.items()
        for step in steps
    ]
    thresholds_df = secret_scan._fdr_thresholds(
        create_small_frame(spark, rows, "length_class int, step int"), 0.01
    )
    assert dict(thresholds_df.collect()) == {10: 75}
    thresholds_df = secret_scan._fdr_thresholds(
        create_small_frame(spark, rows, "length_class int, step int"), 0.02
    )
    assert dict(thresholds_df.collect()) == {8: 80, 10: 75}


def test_physical_plan_has_no_python_udfs(spark):
    docs = make_documents_df(spark, ["text"])
    plans = get_physical_plan(
        secret_scan._scan_matches(docs, secret_scan.RULES, "doc_id", "text")
    ) + get_physical_plan(find_secrets(docs))
    assert not re.search("Python|Pandas|Arrow", plans)


def test_secrets_report_matches_reference(spark, small_data):
    report = collect_by_id(queries.secrets_report(spark, small_data))
    for doc in read_table_rows(small_data, "documents"):
        spans, row = find_reference_spans(doc["text"]), report[doc["doc_id"]]
        serialised_spans = [":".join(map(str, span)) for span in spans]
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        assert row[1:5] == (
            *counts,
            hashlib.sha256(",".join(serialised_spans).encode()).hexdigest(),
        )
        assert set(serialised_spans) <= set(row.spans.split(",")) and bool(
            row.spans
        ) == bool(spans)
