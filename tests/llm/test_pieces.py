"""Test that encoding via the distinct-word lookup table matches the sentencepiece library's output on full texts."""

import hashlib
import io
import random
import struct

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceTrainer

from postlens.errors import MissingInputError
from postlens.frames import create_small_frame
from postlens.llm import pieces, queries
from postlens.llm.tasks import read_tokenizer_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    collect_operator_row_counts,
    read_table_rows,
)
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def model():
    return pieces.SentencePieceModel(read_tokenizer_file(queries.SENTENCEPIECE_MODEL))


@pytest.mark.parametrize("max_frequent_words", [0, 5, pieces.MAX_FREQUENT_WORDS])
def test_encode_and_decode_match_reference_for_any_broadcast_size(
    spark, model, max_frequent_words
):
    rng = random.Random(1)
    parts = [
        "the",
        "The",
        "é",
        "😀",
        " ",
        " ",
        "   ",
        " " * 17,
        "\n",
        "\r\n",
        "\t",
        "▁",
        ";",
        "7",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(300)),
    ]
    encoded_df = pieces.encode(
        make_documents_df(spark, texts), model, max_frequent_words=max_frequent_words
    )
    rows = collect_by_id(encoded_df.withColumn("decoded", pieces.decode(spark, model)))
    for i, text in enumerate(texts):
        ids = model.processor.encode(text or "", add_bos=True, add_eos=True)
        assert rows[i][1:] == (ids, model.processor.decode(ids))


def test_frequent_words_next_to_punctuation_and_digits_skip_the_join(spark, model):
    texts = [
        f"({number}) item_{number}, page/{number}.html 第{number}章"
        for number in range(1_000)
    ]
    counts = collect_operator_row_counts(
        pieces.encode(make_documents_df(spark, [*texts, "unrepeated"]), model)
    )
    # The single rare word is extracted and tokenized; every text is partially encoded and then assembled.
    assert sorted(n_rows for name, n_rows in counts if name == "MapInArrow") == [
        1,
        1,
        1_001,
        1_001,
    ]


@pytest.mark.parametrize(
    "kind, byte_fallback",
    [("bpe", False), ("bpe", True), ("word", True), ("char", False)],
)
def test_word_boundaries_do_not_split_pieces_or_unknown_character_runs(
    spark, kind, byte_fallback
):
    rng, model_buffer = random.Random(2), io.BytesIO()
    parts = ["the", "cat", "é", "日本", " ", " ", " ", ",", "...", "42", "a.b", "<x-1>"]
    SentencePieceTrainer.train(
        sentence_iterator=("".join(rng.choices(parts, k=20)) for _ in range(300)),
        model_writer=model_buffer,
        model_type=kind,
        byte_fallback=byte_fallback,
        vocab_size=50 + 256 * byte_fallback,
        hard_vocab_limit=False,
        split_by_unicode_script=False,
        user_defined_symbols=["<x-1>"],
        minloglevel=2,
    )
    model = pieces.SentencePieceModel(model_buffer.getvalue())
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices([*parts, "q", "?", "😀", "\n"], k=30))
            for _ in range(300)
        ),
    ]
    expected = [
        model.processor.encode(text or "", add_bos=True, add_eos=True) for text in texts
    ]
    assert_rows_equal(
        pieces.encode(make_documents_df(spark, texts), model), enumerate(expected)
    )


def test_preserves_rare_word_order_in_long_text(spark, model):
    rng = random.Random(3)
    text = " ".join("".join(rng.choices("aeinorst", k=6)) for _ in range(200_000))
    [row] = pieces.encode(
        make_documents_df(spark, [text]), model, max_frequent_words=20_000
    ).collect()
    assert row.ids == model.processor.encode(text, add_bos=True, add_eos=True)


def test_preserves_token_order_in_long_text(spark, model):
    text = " ".join(f"w{number * number % 70_001}" for number in range(200_000))
    [row] = pieces.encode(
        make_documents_df(spark, [text]), model, max_frequent_words=20_000
    ).collect()
    assert row.ids == model.processor.encode(text, add_bos=True, add_eos=True)


@pytest.mark.parametrize("add_begin, add_end", [(False, False), (False, True)])
def test_rows_with_duplicate_ids_are_encoded_independently(
    spark, model, add_begin, add_end
):
    rows = [
        (1, "alpha beta"),
        (1, "alpha beta"),
        (1, "gamma"),
        (None, "delta"),
        (None, "epsilon zeta"),
        (2, None),
    ]
    docs = create_small_frame(spark, rows, "doc_id bigint, text string")
    expected = [
        (doc_id, model.processor.encode(text or "", add_bos=add_begin, add_eos=add_end))
        for doc_id, text in rows
    ]
    assert_rows_equal(
        pieces.encode(docs, model, add_begin, add_end, max_frequent_words=0), expected
    )


def test_rows_with_null_ids_and_colliding_32_bit_hashes_are_encoded_independently(
    spark, model
):
    texts = ["word70213", "word251767"]
    docs = create_small_frame(
        spark, [(None, text) for text in texts], "doc_id bigint, text string"
    )
    assert docs.select(F.hash("text")).distinct().count() == 1
    expected = [
        (None, model.processor.encode(text, add_bos=True, add_eos=True))
        for text in texts
    ]
    assert_rows_equal(pieces.encode(docs, model), expected)


def test_null_and_empty_ids_decode_to_empty_string(spark, model):
    ids_df = create_small_frame(spark, [(None,), ([],), ([1, 2],)], "ids array<int>")
    assert_rows_equal(ids_df.select(pieces.decode(spark, model)), [("",)] * 3)


def test_missing_model_error_includes_file_name(tmp_path):
    with pytest.raises(MissingInputError, match="absent.model"):
        read_tokenizer_file("absent.model", str(tmp_path))


def test_round_trip_report_matches_reference(spark, small_data, model):
    report = collect_by_id(queries.sentencepiece_round_trip(spark, small_data))
    for doc in read_table_rows(small_data, "documents"):
        ids = model.processor.encode(doc["text"], add_bos=True, add_eos=True)
        payloads = struct.pack(f"<{len(ids)}I", *ids), doc["text"].encode()
        assert report[doc["doc_id"]][1:] == (
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )
