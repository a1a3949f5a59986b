"""Find and mask personal data.

A regular expression proposes a span, a validator such as a checksum confirms it, and the words nearby raise or
lower its score. Email addresses, IPv4 addresses, card numbers and international phone numbers are always reported
once confirmed. The other kinds are easier to mistake, so they also need a high enough score.

Every pattern runs in time proportional to the text, however long its runs of letters or digits are.
"""

import ipaddress
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce

from postlens.llm.tasks import map_texts

MIN_SCORE = 0.5
CONTEXT_BEFORE, CONTEXT_AFTER = 48, 16
# Log-odds adjustments for positive and negative context keywords.
SUPPORT, DOUBT = 2.0, -2.0

# Context keywords for each kind of personal data, in English, German, French and Spanish.
_MAIL_WORDS = "email mail mailto contact kontakt courriel correo"
_IP_ADDRESS_WORDS = "ip ipv address addr host client server adresse dirección"
_CARD_WORDS = (
    "card credit debit visa mastercard amex cvv payment karte kreditkarte carte tarjeta"
)
_PHONE_WORDS = "phone tel telephone call mobile cell fax telefon handy téléphone portable teléfono móvil"
_BANK_WORDS = "iban account bank transfer konto compte virement cuenta"
# Context keywords that suggest a number is not personal data.
_NON_PII_WORDS = frozenset(
    "version build release order invoice serial sku isbn tracking ticket".split()
)

# Country codes by IBAN length (ISO 13616).
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

_WORD = regex.compile(r"\p{L}+")
_NON_DIGITS = regex.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A detected span. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recogniser:
    """One kind of personal data. ``prior`` is the score of a confirmed span without telling words nearby.

    Every match holds one of the characters in ``clues``, so a text without them need not be searched.
    """

    kind: str
    pattern: str
    clues: str
    is_valid: Callable[[str], bool]
    prior: float
    context: str
    always: bool = False

    def spans(self, text: str) -> Iterator[Span]:
        """Yield a scored span for each leftmost, non-overlapping match that passes validation."""
        if any(char in text for char in self.clues):
            for match in regex.finditer(self.pattern, text):
                if self.is_valid(match[0]):
                    yield Span(
                        self.kind, *match.span(), self._score(text, *match.span())
                    )

    def _score(self, text: str, start: int, end: int) -> float:
        context_text = f"{text[max(0, start - CONTEXT_BEFORE) : start]} {text[end : end + CONTEXT_AFTER]}"
        words = set(_WORD.findall(context_text.lower()))
        log_odds = math.log(self.prior / (1 - self.prior))
        log_odds += SUPPORT * bool(
            words.intersection(self.context.split())
        ) + DOUBT * bool(words & _NON_PII_WORDS)
        return 1 / (1 + math.exp(-log_odds))


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum."""
    weighted_digits = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted_digits) % 10 == 0


def is_iban(text: str) -> bool:
    """Return whether an account number is within the IBAN length range and passes the ISO 7064 mod-97 check."""
    compact = "".join(filter(str.isalnum, text))
    number = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _is_card(text: str) -> bool:
    digits = _NON_DIGITS.sub("", text)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 9 <= len(_NON_DIGITS.sub("", text)) <= 15


def _is_ipv4(text: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in text.split(".")
    )


def _is_ipv6(text: str) -> bool:
    try:
        return ipaddress.IPv6Address(text) in ipaddress.IPv6Network("2000::/3")
    except ValueError:
        return False


def _is_ssn(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_dni(text: str) -> bool:
    """Validate the check letter of a Spanish identity number (DNI), which is derived from the number modulo 23."""
    return text[-1] == "TRWAGMYFPDXBNJZSQVHLCKE"[int(text[:8]) % 23]


def _with_boundaries(pattern: str) -> str:
    """Wrap ``pattern`` so it cannot match inside a longer word or number. A prefix such as "tel:" is allowed."""
    return rf"(?<![\w+]|\d[.:]|\w-)(?:{pattern})(?!\w|[.:-]\d)"


def _iban_pattern() -> str:
    """Build an IBAN regex that tries the country's length first, to exclude trailing digits, and then any length."""
    country_patterns = (
        rf"(?:{'|'.join(countries.split())})[0-9]{{2}}(?:[ \xa0-]?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES.items()
    )
    fallback_pattern = (
        r"[A-Z0-9]{15,34}|[A-Z0-9]{4}(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?"
    )
    return (
        rf"(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(country_patterns)}|{fallback_pattern})"
    )


RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        bool,
        0.9,
        _MAIL_WORDS,
        always=True,
    ),
    Recogniser(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "0123456789",
        _is_ipv4,
        0.7,
        _IP_ADDRESS_WORDS,
        always=True,
    ),
    Recogniser(
        "card",
        r"[0-9](?:[ -]?[0-9]++)++",
        "0123456789",
        _is_card,
        0.7,
        _CARD_WORDS,
        always=True,
    ),
    Recogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "+",
        _is_phone,
        0.8,
        _PHONE_WORDS,
        always=True,
    ),
    # A grouped card number next to other digits, such as its expiry date, which "card" matches as one long number.
    Recogniser(
        "pan",
        _with_boundaries(
            r"(?<=[0-9] )[3-6][0-9]{3}(?:[ -]?[0-9]{4}){3}|[3-6][0-9]{3}(?:[ -]?[0-9]{4}){3}(?= [0-9])"
        ),
        "3456",
        _is_card,
        0.3,
        _CARD_WORDS,
    ),
    Recogniser(
        "iban",
        _with_boundaries(_iban_pattern()),
        "0123456789",
        is_iban,
        0.9,
        _BANK_WORDS,
    ),
    Recogniser(
        "tel",
        _with_boundaries(
            r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|0[0-9]{1,4}(?:[ ./-][0-9]{2,8}){1,4}"
        ),
        "0123456789",
        _is_phone,
        0.3,
        _PHONE_WORDS,
    ),
    Recogniser(
        "ipv6",
        _with_boundaries(
            r"(?<!(?:\b[0-9A-Fa-f]{1,4}|:):)[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}"
        ),
        ":",
        _is_ipv6,
        0.7,
        _IP_ADDRESS_WORDS,
    ),
    Recogniser(
        "ssn",
        _with_boundaries(r"[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        "-",
        _is_ssn,
        0.4,
        "ssn social security taxpayer",
    ),
    Recogniser(
        "dni",
        _with_boundaries(r"[0-9]{8}-?[A-Z]"),
        "0123456789",
        _is_dni,
        0.6,
        "dni nif documento identidad",
    ),
)


def find_spans(
    text: str,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> list[Span]:
    """Return the PII spans in a text, in ``recognisers`` order and then by start. Different kinds may overlap."""
    return [
        span
        for recogniser in recognisers
        for span in recogniser.spans(text)
        if recogniser.always or span.score >= min_score
    ]


def find_personal_data(
    text: Column | str = "text",
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Apply ``find_spans`` to each full text and return an array of structs, empty for null or empty texts."""
    span_type = pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "score": pa.float64(),
        }
    )

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_spans(value, recognisers, min_score) for value in texts.to_pylist()],
            pa.list_(span_type),
        )

    return map_texts(
        text,
        scan_batch,
        "array<struct<kind: string, start: int, end: int, score: double>>",
    )


def mask_personal_data(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
    text_column: str = "text",
) -> DataFrame:
    """Replace each PII span with its kind, e.g. "[EMAIL]". All rows are kept; nulls and other columns are unchanged.

    Overlapping spans are merged and labelled with the kind of the span that starts first.
    """

    def mask_batch(texts: pa.Array) -> pa.Array:
        findings = (
            (text, find_spans(text, recognisers, min_score))
            for text in texts.to_pylist()
        )
        return pa.array(
            [_mask_spans(text, spans) if spans else None for text, spans in findings],
            pa.string(),
        )

    return docs.withColumn(
        text_column, coalesce(map_texts(text_column, mask_batch, "string"), text_column)
    )


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
