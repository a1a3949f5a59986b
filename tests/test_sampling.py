"""Splits, folds and samples have exact sizes and are independent of partitioning and row order."""

import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import desc

from postlens.frames import create_small_frame
from postlens.operators.sampling import (
    assign_folds,
    draw_sample,
    compute_split_sizes,
    random_sort_key,
    with_content_keys,
)
from postlens.plans import features
from tests.support import collect_sorted_rows


def labelled(spark, n_low, n_high):
    return spark.range(n_low + n_high).selectExpr(
        "id AS post_id", f"int(id >= {n_low}) AS engagement_class"
    )


def assert_balanced(sizes):
    """Assert a stratified split and balanced folds. ``sizes`` has one row per class: test count, then per-fold counts."""
    n_posts = sizes.sum()
    n_test = sizes[:, 0].sum()
    fold_sizes = sizes[:, 1:]
    assert n_test == math.ceil(n_posts / 5)
    assert (np.abs(sizes[:, 0] - n_test * sizes.sum(axis=1) / n_posts) <= 0.5).all()
    assert np.ptp(fold_sizes, axis=1).max() <= 1 and np.ptp(fold_sizes.sum(axis=0)) <= 1


def get_split_sizes(assignments_df):
    sizes = np.zeros((2, 6), int)
    for label, split, fold, count in collect_sorted_rows(
        assignments_df.groupBy("engagement_class", "split", "fold").count()
    ):
        assert (split == "test") == (fold is None)
        sizes[label, 0 if fold is None else fold + 1] = count
    return sizes


def test_split_sizes_are_balanced_for_small_class_counts():
    for n_low, n_high in product(range(1, 40), range(40)):
        assert_balanced(
            np.array(list(compute_split_sizes({0: n_low, 1: n_high}, 5, 0.2).values()))
        )
    assert (
        sum(
            sizes[0]
            for sizes in compute_split_sizes({0: 400_389, 1: 400_564}, 5, 0.2).values()
        )
        == 160_191
    )


@pytest.mark.parametrize(
    "n_low, n_high", [(1, 0), (1, 1), (3, 4), (0, 15), (30_001, 7)]
)
def test_fold_sizes_are_exact(spark, n_low, n_high):
    assert_balanced(get_split_sizes(assign_folds(labelled(spark, n_low, n_high))))


def test_assign_folds_returns_no_rows_for_empty_input(spark):
    assert assign_folds(labelled(spark, 0, 0)).count() == 0


def test_folds_depend_on_seed_but_not_on_partitioning_or_id_order(spark):
    posts_df = labelled(spark, 3_000, 2_000)
    assignments = collect_sorted_rows(assign_folds(posts_df))
    assert assignments == collect_sorted_rows(
        assign_folds(posts_df.orderBy(desc("post_id")).repartition(5))
    )
    assert assignments != collect_sorted_rows(assign_folds(posts_df, seed=7))
    ids, folds = zip(
        *(
            (post_id, -1 if fold is None else fold)
            for post_id, _, _, fold in assignments
        )
    )
    assert abs(np.corrcoef(ids, folds)[0, 1]) < 0.05


def test_stratified_split_is_identical_with_or_without_folds(spark, small_data):
    assignments_df = features.stratified_folds(spark, small_data)
    assert_balanced(get_split_sizes(assignments_df))
    assert collect_sorted_rows(assignments_df.drop("fold")) == collect_sorted_rows(
        features.stratified_split(spark, small_data)
    )


@pytest.mark.parametrize("n_posts, size", [(0, 5), (4, 5), (50_000, 1), (50_000, 300)])
def test_sample_returns_first_rows_by_random_sort_key(spark, n_posts, size):
    posts_df = labelled(spark, n_posts, 0)
    expected = posts_df.orderBy(random_sort_key("sample")).take(size)
    sampled_rows = (
        draw_sample(posts_df.repartition(7), size).orderBy("draw_no").collect()
    )
    assert [tuple(row) for row in sampled_rows] == [
        (draw_no, *row) for draw_no, row in enumerate(expected, 1)
    ]


def test_sample_posts_flags_first_row_per_class_as_exemplar(spark, small_data):
    sample_pdf = features.sample_posts(spark, small_data).toPandas()
    assert (
        sorted(sample_pdf["draw_no"]) == list(range(1, 3_001))
        and sample_pdf["post_id"].is_unique
    )
    assert set(sample_pdf.loc[sample_pdf["is_exemplar"], "draw_no"]) == set(
        sample_pdf.groupby("engagement_class")["draw_no"].min()
    )


def test_duplicate_rows_get_unique_deterministic_keys(spark):
    df = create_small_frame(
        spark, [(1, 2)] * 25 + [(None, 5), (5, None), (None, None)], "a int, b int"
    )
    keyed_df = with_content_keys(df, copies_per_row=4)
    assert collect_sorted_rows(keyed_df.drop("post_id")) == collect_sorted_rows(df)
    assert keyed_df.select("post_id").distinct().count() == 28
    assert collect_sorted_rows(keyed_df) == collect_sorted_rows(
        with_content_keys(df.repartition(3))
    )
