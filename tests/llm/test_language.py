"""Test language identification against a reference PPM coder and measure its accuracy on held-out documents."""

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from postlens.errors import InvalidInputError
from postlens.frames import create_small_frame
from postlens.llm import language, queries
from postlens.llm.language import (
    fit_languages,
    identify_language,
    filter_by_language_score,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    read_table_rows,
)

SCHEMA = "text string, lang string"
TRAINING_ROWS = [
    ("The cat sat on the mat, and then the other cat sat there too.", "en"),
    ("These things are neither here nor there; THAT is the thing.", "en"),
    ("Der Hund schläft unter dem Tisch und die Katze schläft auch.", "de"),
    ("Über den Dächern der Stadt scheint die Sonne nicht.", "de"),
    ("never learnt", None),
    (None, "xx"),
    ("1234", "yy"),
]


def get_byte_contexts(text, order):
    """Return (context, byte) pairs for the normalised text."""
    data = b"\xff" * order + re.sub(
        rb"[^a-z\x80-\xff]+", b" ", f" {text.lower()} ".encode()
    )
    return [(data[i - order : i], data[i]) for i in range(order + 1, len(data))]


def compute_reference_bits(training_texts, text, order):
    context_counts = defaultdict(Counter)
    for context, byte in (
        pair for sample in training_texts for pair in get_byte_contexts(sample, order)
    ):
        for skip in range(order + 1):
            context_counts[context[skip:]][byte] += 1
    bits = 0.0
    for context, byte in get_byte_contexts(text, order):
        excluded = set()
        for counts in filter(
            None, (context_counts.get(context[skip:]) for skip in range(order + 1))
        ):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / counts.get(byte, len(counts)))
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    return fit_languages(create_small_frame(spark, TRAINING_ROWS, SCHEMA))


def predict_languages(spark, model, texts):
    rows = collect_by_id(
        make_documents_df(spark, texts).select(
            "doc_id", identify_language(spark, model)
        )
    )
    return [rows[i][1] for i in range(len(texts))]


@pytest.mark.parametrize("order", [0, 2, 6])
def test_code_lengths_match_reference_coder(spark, order, monkeypatch):
    monkeypatch.setattr(language, "WINDOW_BYTES", 16)
    model = fit_languages(create_small_frame(spark, TRAINING_ROWS, SCHEMA), order=order)
    texts = [
        "the cat",
        "",
        "Katzen schlafen 12 Stunden!",
        "日本語 zzz",
        "...",
        TRAINING_ROWS[0][0],
    ]
    assert list(model.trees) == ["de", "en"]
    training_sets = [
        [text for text, lang in TRAINING_ROWS if lang == name] for name in model.trees
    ]
    expected = [
        [compute_reference_bits(samples, text, order) for samples in training_sets]
        for text in texts
    ]
    assert np.allclose(model.code_lengths(pa.array(texts))[0], expected, rtol=1e-12)


@pytest.mark.parametrize("min_share", [0, 0.02])
def test_byte_probabilities_sum_to_one_per_context(spark, min_share):
    tree = fit_languages(
        create_small_frame(spark, TRAINING_ROWS, SCHEMA), min_share=min_share
    ).trees["en"]
    assert not min_share or len(tree.keys) <= 5 / min_share
    for context in (b" the", b"e ca", b"zzat", b"qqqq"):
        ngrams = (int.from_bytes(context) << 8) + np.arange(256)
        assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_pruned_counts_are_added_to_escape_count(spark):
    training_rows = [("a" * 94 + "bbbcc", "en")]
    tree = fit_languages(
        create_small_frame(spark, training_rows, SCHEMA), order=0, min_share=0.1
    ).trees["en"]
    probabilities = np.exp2(-tree.code_lengths(np.array(list(b"ab"))))
    assert probabilities == pytest.approx([94 / 101, 7 / 101 / 255])


def test_filter_result_is_independent_of_corpus_size(spark):
    # Synthetic documents written partly or entirely in a script that is absent from the rest of the corpus.
    prose = f"{TRAINING_ROWS[0][0]} {TRAINING_ROWS[1][0]} " * 3
    russian = "Съешь же ещё этих мягких французских булок да выпей чаю"
    greek = "Η γάτα κάθεται πάνω στο χαλί "
    sample_rows = [
        (prose, "en"),
        (prose + russian * 2, "en"),
        (prose + greek * 4, None),
        ("猫が座った", "en"),
        (greek, None),
    ]

    def get_retained_rows(n_copies):
        background_df = create_small_frame(
            spark,
            [(f"{text} " * 100, lang) for text, lang in TRAINING_ROWS[:4]],
            SCHEMA,
        )
        docs = create_small_frame(spark, sample_rows, SCHEMA)
        model = fit_languages(
            docs.union(spark.range(n_copies).crossJoin(background_df).drop("id"))
        )
        return {tuple(row) for row in filter_by_language_score(docs, model).collect()}

    assert get_retained_rows(1) == get_retained_rows(1_000) == set(sample_rows[:4])


def test_texts_without_letters_are_undetermined(spark, model):
    for text, predicted in zip(
        EDGE_CASE_TEXTS, predict_languages(spark, model, EDGE_CASE_TEXTS)
    ):
        if any(map(str.isalpha, text or "")):
            assert predicted.lang_pred in model.trees and 0 <= predicted.score <= 1
        else:
            assert predicted == ("und", 0.0, None)


def test_long_text_is_scored_without_truncation(spark, model):
    [predicted] = predict_languages(
        spark,
        model,
        ["the cat sat there " * 100_000 + "die Katze schläft auch " * 300_000],
    )
    assert predicted.lang_pred == "de"


def test_ties_are_broken_alphabetically(spark):
    tied_model = fit_languages(
        create_small_frame(
            spark, [("same words " * 9, "b"), ("same words " * 9, "a")], SCHEMA
        )
    )
    [predicted] = predict_languages(spark, tied_model, ["same words"])
    assert predicted.lang_pred == "a" and predicted.score == pytest.approx(0.5)


def test_unknown_scripts_and_texts_without_letters_are_rejected(spark, model):
    docs = make_documents_df(
        spark, ["The other cat", "Это совсем другой язык", None, "42", "DIE KATZE!!"]
    )
    assert sorted(collect_by_id(filter_by_language_score(docs, model))) == [0, 4]


def test_empty_model_predicts_undetermined_and_invalid_order_raises(spark):
    assert predict_languages(
        spark, fit_languages(create_small_frame(spark, [], SCHEMA)), ["text"]
    ) == [("und", 0.0, None)]
    with pytest.raises(InvalidInputError, match="order"):
        fit_languages(create_small_frame(spark, [], SCHEMA), order=7)


def test_filter_on_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs = make_documents_df(
        spark, ["The other cat", "Это другой язык", None, "42", ""]
    ).selectExpr("*", "NULL AS lang")
    assert sorted(
        collect_by_id(filter_by_language_score(docs, fit_languages(docs)))
    ) == [0, 1]


def test_held_out_accuracy(spark, small_data):
    docs = read_table_rows(small_data, "documents")
    predicted = collect_by_id(queries.predicted_languages(spark, small_data))
    assert all(
        predicted[doc["doc_id"]].held_out
        == (zlib.crc32(b"%d" % doc["doc_id"]) % 5 == 0)
        for doc in docs
    )
    is_correct = [
        predicted[doc["doc_id"]].lang_pred == doc["lang"]
        for doc in docs
        if predicted[doc["doc_id"]].held_out
    ]
    assert len(is_correct) > 150 and np.mean(is_correct) > 0.98
