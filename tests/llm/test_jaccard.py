"""Test the MinHash similarity join against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from postlens.errors import InvalidInputError
from postlens.frames import create_small_frame
from postlens.llm import jaccard, queries
from postlens.llm.components import connected_components
from postlens.llm.jaccard import (
    SimilaritySettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, read_table_rows
from tests.support import assert_rows_equal


def get_shingles(text):
    words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
    return (
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        if words
        else {text or ""}
    )


def label_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def cluster_brute_force(texts):
    shingle_sets = list(map(get_shingles, texts))
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(range(len(shingle_sets)), 2)
    )
    edges = [
        (a, b)
        for a, b, n_shared in overlaps
        if 5 * n_shared >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared)
    ]
    labels = label_connected_components(range(len(shingle_sets)), edges)
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (doc_id, labels[doc_id], degrees[doc_id]) for doc_id in range(len(shingle_sets))
    ]


def make_near_duplicate_texts(rng, group_sizes):
    """Yield groups of synthetic texts with up to three word edits each, so that similarities straddle the threshold."""
    for size in group_sizes:
        original = [f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(90, 140))]
        for _ in range(size):
            edits = {
                rng.randrange(len(original)): f"e{rng.randrange(9)}"
                for _ in range(rng.randrange(4))
            }
            yield " ".join(edits.get(i, word) for i, word in enumerate(original))


def test_banding_meets_recall_with_max_rows_per_band():
    assert SimilaritySettings().banding() == (31, 6)
    assert SimilaritySettings(threshold=0.5, recall=0.9, max_hashes=20).banding() == (
        9,
        2,
    )
    for infeasible_settings in (
        SimilaritySettings(threshold=0.1, max_hashes=4),
        SimilaritySettings(recall=1),
    ):
        with pytest.raises(InvalidInputError):
            infeasible_settings.banding()


def test_clusters_and_degrees_match_brute_force(spark):
    texts = [
        *make_near_duplicate_texts(random.Random(0), [1, 2, 2, 3, 5, 9, 40]),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:7],
        "X!",
        "?",
    ]
    assert_rows_equal(
        cluster_near_duplicates(make_documents_df(spark, texts)),
        cluster_brute_force(texts),
    )


def test_tiling_skewed_group_preserves_all_edges(spark, monkeypatch, beyond_broadcast):
    monkeypatch.setattr(jaccard, "MAX_BLOCK_ROWS", 12)
    monkeypatch.setattr(jaccard, "MAX_MATRIX_CELLS", 500)
    texts = list(make_near_duplicate_texts(random.Random(1), [130, 4, 4, 1]))
    texts += texts[:1] * 70
    assert_rows_equal(
        cluster_near_duplicates(make_documents_df(spark, texts)),
        cluster_brute_force(texts),
    )


def test_skewed_group_with_outliers_keeps_one_row_per_cluster(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "MAX_BLOCK_ROWS", 12)
    words = [f"w{i}" for i in range(160)]
    texts = [
        *make_near_duplicate_texts(random.Random(3), [90, 30]),
        *(" ".join(words[:size]) for size in [50, 70, *range(100, 160)]),
    ]
    expected = [
        (doc_id,)
        for doc_id, cluster_id, _ in cluster_brute_force(texts)
        if doc_id == cluster_id
    ]
    assert_rows_equal(
        drop_near_duplicates(make_documents_df(spark, texts)).select("doc_id"), expected
    )


@pytest.fixture
def dealt(monkeypatch):
    """Spy on ``jaccard._tiles`` and record the anchor and node of every tile assignment."""
    original_tiles, assignments = jaccard._tiles, []

    def tiles_spy(*args):
        tiles_df = original_tiles(*args)
        assignments.extend(tiles_df.select("anchor", "node").collect())
        return tiles_df

    monkeypatch.setattr(jaccard, "_tiles", tiles_spy)
    return assignments


def test_texts_that_share_only_a_template_are_not_compared(spark, monkeypatch, dealt):
    monkeypatch.setattr(jaccard, "MAX_BLOCK_ROWS", 12)
    monkeypatch.setattr(jaccard, "MAX_RIM_BLOCKS", 1)
    template = [f"w{i}" for i in range(84)]
    # With 20 extra words, a text's similarity to the unmodified template is exactly at the threshold.
    suffix_lengths = [0, 3, 10, 19, 20, 20, 21, *[30] * 600]
    texts = [
        " ".join([*template, *(f"t{doc_id}x{i}" for i in range(length))])
        for doc_id, length in enumerate(suffix_lengths)
    ]
    texts += [texts[7], *(f"{text} edited" for text in texts[-200:])]
    assert_rows_equal(
        cluster_near_duplicates(make_documents_df(spark, texts)),
        cluster_brute_force(texts),
    )
    assert len({assignment.node for assignment in dealt}) == 6 + 2 * 200
    # Only the four peripheral texts in the template's group need a second tile, for comparison with its core texts.
    assert len(dealt) == len(set(dealt)) + 4


def test_close_variants_are_counted_without_pairwise_comparison(spark, dealt):
    words = [f"w{i}" for i in range(104)]
    texts = [" ".join([*words, f"visit{i}"]) for i in range(20_000)] + [
        " ".join(words[:89]),
        "other",
    ]
    expected = [*((doc_id, 0, 20_000) for doc_id in range(20_001)), (20_001, 20_001, 0)]
    assert_rows_equal(
        cluster_near_duplicates(make_documents_df(spark, texts)), expected
    )
    assert len(dealt) < 21_000


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(words[: n_shingles + 4]) for n_shingles in (125, 100, 80, 63)]
    assert_rows_equal(
        cluster_near_duplicates(make_documents_df(spark, texts)),
        [(0, 0, 1), (1, 0, 2), (2, 0, 1), (3, 3, 0)],
    )


def test_long_texts_are_compared_without_truncation(spark):
    prefix, first_suffix, second_suffix = (
        " ".join(f"{letter}{i}" for i in range(150_000)) for letter in "abc"
    )
    texts = [
        f"{prefix} {first_suffix}",
        f"{prefix} {second_suffix}",
        f"edited {prefix} {first_suffix}",
    ]
    assert_rows_equal(
        cluster_near_duplicates(make_documents_df(spark, texts)),
        [(0, 0, 1), (1, 1, 0), (2, 0, 1)],
    )


def test_deduplication_keeps_exactly_one_row_per_cluster(spark):
    rows = [
        (5, "a b c"),
        (5, "a b c"),
        (7, "A, b c!"),
        (None, "a b c"),
        (5, "other"),
        (None, "lone"),
    ]
    docs = create_small_frame(
        spark, [*rows, (8, None), (9, "")], "doc_id bigint, text string"
    )
    assert_rows_equal(
        drop_near_duplicates(docs),
        [(5, "a b c"), (5, "other"), (None, "lone"), (8, None)],
    )


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(node, node + 1) for node in range(60)] + [
        (500, leaf) for leaf in range(400, 600)
    ]
    edges += [
        (rng.randrange(1_000, 1_100), rng.randrange(1_000, 1_100)) for _ in range(60)
    ]
    actual = dict(
        connected_components(
            create_small_frame(spark, edges, "a bigint, b bigint")
        ).collect()
    )
    expected = label_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual.keys() == {node for a, b in edges if a != b for node in (a, b)}
    assert len({(actual[node], expected[node]) for node in actual}) == len(
        set(actual.values())
    )
    assert len(set(actual.values())) == len({expected[node] for node in actual})


def test_cluster_report_matches_brute_force(spark, tiny_data):
    docs = sorted(
        read_table_rows(tiny_data, "documents"), key=lambda doc: doc["doc_id"]
    )
    assert_rows_equal(
        queries.near_duplicate_clusters(spark, tiny_data),
        cluster_brute_force([doc["text"] for doc in docs]),
    )
