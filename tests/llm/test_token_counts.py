"""Test that token counts from the two-tier cache match the tokenizers library's output on full texts."""

import json
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from tokenizers import Tokenizer

from postlens.errors import InvalidInputError
from postlens.llm import queries
from postlens.llm.tallies import aggregate_counts, frequent_strings
from postlens.llm.tasks import read_tokenizer_file
from postlens.llm.token_counts import LengthTable, TokenCounter, count_tokens
from postlens.sources.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    get_physical_plan,
    read_table_rows,
)


def count_reference_tokens(tokenizer_name, texts):
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file(tokenizer_name))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
@pytest.mark.parametrize("slots", [256, 1 << 16])
def test_counts_match_reference_for_any_cache_size(spark, name, slots):
    parts = [
        "the",
        "The",
        "é",
        "́",
        "😀",
        "12",
        "'s",
        "'",
        ".",
        "!?",
        "<|endoftext|>",
        "<|",
        "|>",
    ]
    parts += [" ", " ", "  ", "\n", "\r\n", "\t", " ", " ", "\x1c"]
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(2_000)),
    ]
    docs = make_documents_df(spark, texts)
    counts = collect_by_id(
        count_tokens(
            docs, TokenCounter(read_tokenizer_file(name), slots, slots).learn(docs)
        )
    )
    expected = zip(
        (len((text or "").encode()) for text in texts),
        count_reference_tokens(name, texts),
    )
    assert [counts[i][1:] for i in range(len(texts))] == list(expected)


def test_long_text_is_counted_without_truncation(spark):
    counter = TokenCounter(read_tokenizer_file(queries.WORD_TOKENIZER))
    sentence = "Count every single wordform. "
    [row] = count_tokens(
        make_documents_df(spark, [sentence * 200_000]), counter
    ).collect()
    assert [row.n_tokens / 200_000] == count_reference_tokens(
        queries.WORD_TOKENIZER, [sentence]
    )


def test_tokenizer_encodes_only_cache_misses(spark, monkeypatch):
    counter = TokenCounter(read_tokenizer_file(queries.WORD_TOKENIZER)).learn(
        make_documents_df(spark, [" often" * 3])
    )
    cache_misses, encode = [], counter._encode
    monkeypatch.setattr(
        counter,
        "_encode",
        lambda batch: cache_misses.extend(batch.to_pylist()) or encode(batch),
    )
    for _ in range(2):
        assert counter.count(pa.array([" often rare rare often"])).to_pylist() == [4]
    assert cache_misses == [" rare"]


def test_length_table_detects_slot_collisions():
    table = LengthTable(256)
    table.put(np.array([5, 5 + 256, -7, 9, 0]), np.array([1, 2, 3, 255, 0]))
    assert table.get(np.array([5, 5 + 256, -7, 9, 0, 1])).tolist() == [
        1,
        -1,
        3,
        -1,
        0,
        -1,
    ]


def test_rejects_tokenizer_without_pre_tokenizer():
    config = json.loads(read_tokenizer_file(queries.WORD_TOKENIZER)) | {
        "pre_tokenizer": None
    }
    with pytest.raises(InvalidInputError, match="do not add up"):
        TokenCounter(json.dumps(config).encode())


def test_frequent_strings_are_merged_across_partitions(spark):
    docs = make_documents_df(spark, ["a a a a b b b c c once"] * 40, partitions=20)
    frequent_df = frequent_strings(
        docs, "text", lambda texts: pc.split_pattern(texts, " ").flatten(), 2
    )
    assert sorted(frequent_df.collect()) == [(0, "a"), (1, "b")]


def test_aggregate_counts_flushes_at_max_rows_without_losing_counts():
    partial_counts = list(
        aggregate_counts(
            (pa.table({"key": [i % 7, i], "n": [1, 2]}) for i in range(50)), max_rows=8
        )
    )
    totals = sum(
        (Counter(dict(zip(*table.to_pydict().values()))) for table in partial_counts),
        Counter(),
    )
    assert len(partial_counts) > 3 and totals == Counter(
        [i % 7 for i in range(50)] + 2 * list(range(50))
    )


def test_count_tokens_does_not_shuffle(spark, tiny_data):
    counter = TokenCounter(read_tokenizer_file(queries.WORD_TOKENIZER))
    assert "Exchange" not in get_physical_plan(
        count_tokens(read_table(spark, tiny_data, "documents"), counter)
    )


def test_token_count_report_matches_reference(spark, small_data):
    docs = read_table_rows(small_data, "documents")
    report = collect_by_id(queries.document_token_counts(spark, small_data))
    for doc, n_tokens in zip(
        docs,
        count_reference_tokens(queries.WORD_TOKENIZER, [doc["text"] for doc in docs]),
    ):
        assert report[doc["doc_id"]][1:] == (
            len(doc["text"].encode()),
            n_tokens,
            n_tokens > 2048,
        )
