"""Test that every operator handles empty input, nulls in any column, duplicate rows and arbitrary extra columns."""

from collections import Counter

import pytest

from postlens.frames import create_small_frame
from postlens.llm import pieces, queries
from postlens.llm.decontamination import find_contamination
from postlens.llm.fingerprints import fingerprint, fit_lexicon
from postlens.llm.jaccard import cluster_near_duplicates
from postlens.llm.language import fit_languages, identify_language
from postlens.llm.main_text import main_text
from postlens.llm.personal_data import find_personal_data
from postlens.llm.secret_scan import find_secrets
from postlens.llm.tasks import read_tokenizer_file
from postlens.llm.token_counts import TokenCounter, count_tokens
from postlens.llm.warc_reader import header_field, read_records
from postlens.llm.warc_writer import write_archives
from postlens.storage import new_scratch_path
from tests.llm.support import with_conflicting_columns

SCHEMA = "doc_id bigint, text binary, lang string"
# Synthetic rows; the last one is not valid UTF-8.
ROWS = [
    (1, b"token = made-up-1 for a@example.org", "en"),
    (1, b"token = made-up-1 for a@example.org", "en"),
    (1, b"the same id", None),
    (None, b"no id", "en"),
    (None, None, None),
    (2, b"", "de"),
    (3, b"bad \xff\xf0 bytes", "de"),
]


def round_trip_warc(docs):
    output_dir = new_scratch_path(docs.sparkSession, "archives")
    write_archives(
        docs, output_dir, id_column="doc_id", url_column="lang", html_column="text"
    )
    return read_records(docs.sparkSession, output_dir).select(
        header_field("header", "Page-ID").cast("bigint"), "payload"
    )


OPERATORS = {
    "language": lambda docs: docs.select(
        "doc_id", identify_language(docs.sparkSession, fit_languages(docs))
    ),
    "decontamination": lambda docs: find_contamination(
        docs, docs, item_id_column="doc_id"
    ),
    "pieces": lambda docs: pieces.encode(
        docs,
        pieces.SentencePieceModel(read_tokenizer_file(queries.SENTENCEPIECE_MODEL)),
    ),
    "main text": lambda docs: docs.select("doc_id", main_text("text")),
    "jaccard": cluster_near_duplicates,
    "tokens": lambda docs: count_tokens(
        docs, TokenCounter(read_tokenizer_file(queries.WORD_TOKENIZER)).learn(docs)
    ),
    "secrets": find_secrets,
    "personal data": lambda docs: docs.select("doc_id", find_personal_data()),
    "archives": round_trip_warc,
    "fingerprints": lambda docs: fingerprint(docs, fit_lexicon(docs)),
}


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("name", OPERATORS)
def test_returns_one_non_null_result_per_row(spark, name, rows):
    docs = create_small_frame(spark, rows, SCHEMA).selectExpr(
        "doc_id", "CAST(text AS string) AS text", "lang"
    )
    results = OPERATORS[name](with_conflicting_columns(docs)).collect()
    expected = set(rows) if name == "fingerprints" else rows
    assert Counter(result[0] for result in results) == Counter(
        row[0] for row in expected
    )
    assert all(
        result[-1] is not None and (result[0] is None or None not in result)
        for result in results
    )
