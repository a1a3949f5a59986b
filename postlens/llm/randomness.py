"""Test whether strings look like encoded random bytes, using only Spark SQL.

A string's encoding is inferred from its characters. The null hypothesis is that each character was drawn
independently and uniformly from that encoding's alphabet. The tests (Knuth, The Art of Computer Programming,
volume 2, section 3.3) detect patterns typical of words, names and counters:

- chi-squared: individual symbols, or character classes such as vowels and digits, are overrepresented;
- runs: runs of the same character class are too long;
- serial correlation: adjacent symbols are close together in the alphabet.

Fisher's method combines the tests into one p-value, with Brown's correction for dependence between them.
"""

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    cbrt,
    coalesce,
    col,
    concat,
    exp,
    get,
    instr,
    length,
    lit,
    log,
    log1p,
    octet_length,
    regexp_count,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from postlens.frames import constant

_DIGITS = string.digits
_LOWER = string.ascii_lowercase
_UPPER = string.ascii_uppercase

# Name and alphabet of each encoding. A string is assigned the first one that contains all its characters.
ENCODINGS = (
    ("hex", _DIGITS + _LOWER[:6]),
    ("hex", _DIGITS + _UPPER[:6]),
    ("base32", _UPPER + _DIGITS[2:8]),
    ("base36", _DIGITS + _LOWER),
    ("base36", _DIGITS + _UPPER),
    ("base62", _UPPER + _LOWER + _DIGITS),
    ("base64", _UPPER + _LOWER + _DIGITS + "+/"),
    ("base64", _UPPER + _LOWER + _DIGITS + "_-"),
)
_VOWELS = "aeiouAEIOU"

# Effective number of independent tests: the two chi-squared tests are correlated, as are the other two.
INDEPENDENT_TESTS = 3


def _encoding_profile(name: str, alphabet: str) -> dict:
    """Build an encoding's profile: its character classes, and the class used by the runs test (``sort``)."""
    groups = [
        _VOWELS,
        *("".join(sorted(set(letters) - set(_VOWELS))) for letters in (_LOWER, _UPPER)),
        _DIGITS + "+/_-",
    ]
    classes = [
        "".join(symbol for symbol in group if symbol in alphabet) for group in groups
    ]
    run_class = "".join(filter(str.islower, alphabet)) or "".join(
        filter(str.isupper, alphabet)
    )
    return {
        "name": name,
        "alphabet": alphabet,
        "classes": list(filter(None, classes)),
        "sort": run_class,
    }


def infer_encoding(token: Column) -> Column:
    """Return the index of a string's encoding in ``ENCODINGS``, or null if no alphabet matches."""
    return coalesce(
        *(
            when(token.rlike(rf"\A[{symbols}]+\z"), i)
            for i, (_, symbols) in enumerate(ENCODINGS)
        )
    )


def with_randomness_scores(df: DataFrame, token_column: str) -> DataFrame:
    """Add each string's ``encoding``, a z-score per test, and ``log_p``, the log of the combined p-value.

    All are null for a string that is null, has fewer than three characters or matches no encoding.
    """
    token = col(token_column)
    profiles = constant(
        [_encoding_profile(*encoding) for encoding in ENCODINGS],
        "array<struct<name: string, alphabet: string, classes: array<string>, sort: string>>",
    )
    with_encoding = df.withColumn(
        "encoding", when(length(token) >= 3, get(profiles, infer_encoding(token)))
    )
    profile = col("encoding")
    z_scores = {
        "z_symbols": _chi_squared(
            token, split(profile["alphabet"], ""), profile["alphabet"]
        ),
        "z_classes": _chi_squared(token, profile["classes"], profile["alphabet"]),
        "z_runs": _runs_test(token, profile["sort"], profile["alphabet"]),
        "z_serial": _serial_correlation(token, profile["alphabet"]),
    }
    scored = with_encoding.withColumns(
        {name: when(profile.isNotNull(), z) for name, z in z_scores.items()}
    )
    log_p_sum = sum(_log_upper_tail(col(name)) for name in z_scores)
    combined = scored.withColumn(
        "log_p", log_p_sum * (INDEPENDENT_TESTS / len(z_scores))
    )
    # -2 times that sum is chi-squared with two degrees of freedom per test; its survival function has this closed form.
    series = sum(
        F.pow(-col("log_p"), power) / math.factorial(power)
        for power in range(INDEPENDENT_TESTS)
    )
    return combined.withColumns(
        {"encoding": profile["name"], "log_p": col("log_p") + log(series)}
    )


def _count_symbols(token: Column, symbols: Column) -> Column:
    """Count the characters of ``token`` that are in ``symbols``."""
    return octet_length(token) - octet_length(
        call_function("translate", token, symbols, lit(""))
    )


def _chi_squared(token: Column, categories: Column, alphabet: Column) -> Column:
    """Return Pearson's statistic over categories that partition the alphabet, as a Wilson-Hilferty z-score."""

    def add_term(acc: Column, category: Column) -> Column:
        expected = octet_length(token) * (
            octet_length(category) / octet_length(alphabet)
        )
        return acc + F.pow(_count_symbols(token, category) - expected, 2) / expected

    dof = F.size(categories) - 1
    variance = 2 / (9 * dof)
    return (
        cbrt(aggregate(categories, lit(0.0), add_term) / dof) - 1 + variance
    ) / sqrt(variance)


def _runs_test(token: Column, run_class: Column, alphabet: Column) -> Column:
    """Return a z-score for transitions into and out of ``run_class``, positive when there are fewer than expected."""
    n_transitions = (
        regexp_count(
            token, concat(lit("["), run_class, lit("]+|[^"), run_class, lit("]+"))
        )
        - 1
    )
    p_class = octet_length(run_class) / octet_length(alphabet)
    p_transition = 2 * p_class * (1 - p_class)
    n_pairs = octet_length(token) - 1.0
    variance = n_pairs * p_transition * (1 - p_transition) + (
        n_pairs - 1
    ) * p_transition * (1 - 2 * p_transition)
    return (n_pairs * p_transition - n_transitions) / sqrt(variance)


def _serial_correlation(token: Column, alphabet: Column) -> Column:
    """Return the z-score of the correlation between the alphabet positions of adjacent characters."""
    size = octet_length(alphabet)
    centred = transform(
        split(token, ""), lambda symbol: instr(alphabet, symbol) - (size + 1) / 2
    )

    def make_state(last: Column, total: Column) -> Column:
        return struct(last.alias("last"), total.alias("total"))

    initial_state = make_state(lit(0.0), lit(0.0))
    products = aggregate(
        centred,
        initial_state,
        lambda acc, x: make_state(x, acc["total"] + acc["last"] * x),
    )
    return products["total"] / ((size * size - 1) / 12) / sqrt(octet_length(token) - 1)


def _log_upper_tail(z: Column) -> Column:
    """Approximate the log of the standard normal survival function at ``z``, following Lin (1989)."""
    log_tail = math.log(0.5) - 0.717 * F.abs(z) - 0.416 * z * z
    return when(z >= 0, log_tail).otherwise(log1p(-exp(log_tail)))
