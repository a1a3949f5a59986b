"""Test winnowing-based decontamination against a brute-force sliding window search."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from postlens.frames import create_small_frame
from postlens.llm import queries
from postlens.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    read_table_rows,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def find_overlaps_brute_force(texts, items, window=10):
    """Yield each text's word count, matched word positions and matching benchmark item ids."""
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(1, len(words) - window + 1) if words else 0):
            items_by_ngram[tuple(words[start : start + window])].add(item_id)
    sizes = set(map(len, items_by_ngram))
    for words in map(tokenize, texts):
        spans = [
            (offset, size) for size in sizes for offset in range(len(words) - size + 1)
        ]
        spans = [
            (offset, size)
            for offset, size in spans
            if tuple(words[offset : offset + size]) in items_by_ngram
        ]
        hit_positions = {
            position
            for offset, size in spans
            for position in range(offset, offset + size)
        }
        yield len(words), hit_positions, {
            item
            for offset, size in spans
            for item in items_by_ngram[tuple(words[offset : offset + size])]
        } - {None}


def assert_matches_brute_force(spark, texts, items, **settings):
    actual = collect_by_id(
        find_contamination(
            make_documents_df(spark, texts),
            create_small_frame(spark, items, ITEMS_SCHEMA),
            **settings,
        )
    )
    assert len(actual) == len(texts)
    for doc_id, (n_words, hit_positions, item_ids) in enumerate(
        find_overlaps_brute_force(texts, items, settings.get("window", 10))
    ):
        row = actual[doc_id]
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(hit_positions),
            sorted(item_ids),
        )
        assert [position for span in row.spans for position in range(*span)] == sorted(
            hit_positions
        )
        assert row.contaminated == bool(hit_positions)


def make_random_text(rng, vocabulary, n_words):
    return "".join(
        rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "_"])
        for _ in range(n_words)
    )


@pytest.mark.parametrize("gram", [1, 6, 10])
def test_handles_overlaps_and_ties_with_two_word_vocabulary(spark, gram):
    rng = random.Random(gram)
    items = [
        (item_id, make_random_text(rng, ["a", "Bé"], rng.randrange(7, 16)))
        for item_id in range(12)
    ]
    texts = [make_random_text(rng, ["A", "bé"], rng.randrange(80)) for _ in range(120)]
    assert_matches_brute_force(
        spark, [*texts, "a " * 500], [*items, (99, "a " * 30)], gram=gram
    )


def test_salted_shuffle_join_handles_varying_item_lengths(spark, beyond_broadcast):
    rng = random.Random(0)
    vocabulary = [f"w{i}" for i in range(400)]
    items = [(size % 20, make_random_text(rng, vocabulary, size)) for size in range(26)]
    excerpts = (text[rng.choice([0, 0, 5]) :] for _, text in items)
    texts = [
        make_random_text(rng, vocabulary, 9)
        + excerpt
        + make_random_text(rng, vocabulary, 3)
        for excerpt in excerpts
    ]
    assert_matches_brute_force(spark, texts + [text for _, text in items], items)


def test_handles_edge_cases_in_documents_and_benchmark_items(spark):
    items = [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (3, "12345"), (3, "12345")]
    assert_matches_brute_force(
        spark, [*EDGE_CASE_TEXTS, "STRASSE É", "i̇stanbul"], items
    )


def test_matches_do_not_cross_document_boundaries(spark):
    docs = make_documents_df(
        spark, ["a b c d e", "f g h i j"], partitions=1
    ).sortWithinPartitions("doc_id")
    items = create_small_frame(spark, [(1, "a b c d e f g h i j")], ITEMS_SCHEMA)
    assert find_contamination(docs, items).filter("contaminated").isEmpty()


def test_contamination_at_end_of_long_text_drops_only_matching_rows(spark):
    passage = "one two three four five six seven eight nine ten"
    rows = [
        (1, "filler " * 400_000 + passage),
        (1, passage[:-4]),
        (None, passage.upper()),
        (None, None),
        (2, ""),
    ]
    docs = create_small_frame(spark, rows, "doc_id bigint, text string")
    assert set(
        drop_contaminated(
            docs, create_small_frame(spark, [(7, passage)], ITEMS_SCHEMA)
        ).collect()
    ) == {rows[1], *rows[3:]}
    assert (
        drop_contaminated(docs, create_small_frame(spark, [], ITEMS_SCHEMA)).count()
        == 5
    )


def test_benchmark_overlap_report_matches_brute_force(spark, small_data):
    docs = read_table_rows(small_data, "documents")
    report = collect_by_id(queries.benchmark_overlap(spark, small_data))
    items = [
        (item["item_id"], item["text"])
        for item in read_table_rows(small_data, "benchmark")
    ]
    for doc, (n_words, hit_positions, item_ids) in zip(
        docs, find_overlaps_brute_force([doc["text"] for doc in docs], items)
    ):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        assert report[doc["doc_id"]][1:] == (
            n_words,
            len(hit_positions),
            len(item_ids),
            digest,
            bool(hit_positions),
        )
    assert any(row.contaminated for row in report.values())
