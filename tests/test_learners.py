"""Tests comparing the learners with NumPy reference implementations."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array

from postlens.errors import InvalidInputError
from postlens.models import blocks
from postlens.models.model import fit_each
from postlens.models.training_set import TrainingSet
from postlens.operators.features import build_feature_table
from postlens.schema import FEATURES, LABEL_COLUMN
from tests.support import make_random_posts, compute_rank_auc


@pytest.fixture(scope="module")
def posts(spark):
    return build_feature_table(make_random_posts(spark, 3_000))


@pytest.fixture(scope="module")
def training(posts):
    return TrainingSet.of(posts)


@pytest.fixture(scope="module")
def unseen(spark, training):
    return training.preprocessor.transform(
        build_feature_table(make_random_posts(spark, 3_000, seed=1))
    )


def to_numpy_arrays(encoded_df):
    encoded_pdf = encoded_df.toPandas()
    return (
        np.ascontiguousarray(encoded_pdf[list(FEATURES)].to_numpy().T),
        encoded_pdf[LABEL_COLUMN].to_numpy(),
    )


def compute_gradients_and_hessians(margins, labels):
    p_high = 1 / (1 + np.exp(-margins))
    return p_high - labels, p_high * (1 - p_high)


def assert_trees_equal(actual, expected):
    for actual_tree, expected_tree in zip(actual.trees, expected.trees, strict=True):
        assert all(map(np.array_equal, actual_tree, expected_tree))


def grow_best_first_leaves(columns, bin_edges, gradients, hessians, params):
    """Grow one tree best-first, always taking the highest-gain split, and return the row mask of each leaf."""

    def score_node(mask):
        return gradients[mask].sum() ** 2 / (hessians[mask].sum() + 1)

    def find_best_split(mask, depth):
        candidate_splits = [
            (mask & (x <= edge), mask & (x > edge))
            for x, edges in zip(columns, bin_edges)
            for edge in edges
        ]
        valid_splits = [
            split
            for split in candidate_splits
            if depth < params.max_depth
            and min(hessians[child].sum() for child in split) >= 1
        ]
        scored_splits = [
            (score_node(left) + score_node(right) - score_node(mask), left, right)
            for left, right in valid_splits
        ]
        return (
            mask,
            depth,
            *max(scored_splits, key=lambda split: split[0], default=(0, None, None)),
        )

    leaves = [find_best_split(np.ones(len(gradients), bool), 0)]
    while len(leaves) < params.max_leaves and max(leaf[2] for leaf in leaves) > 0:
        leaves.sort(key=lambda leaf: leaf[2])
        _, depth, _, left, right = leaves.pop()
        leaves += [find_best_split(left, depth + 1), find_best_split(right, depth + 1)]
    return [leaf[0] for leaf in leaves]


def compute_mllib_auc(estimator, training, test_df):
    assemble = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform
    predictions_df = estimator.fit(assemble(training.encoded)).transform(
        assemble(test_df)
    )
    return compute_rank_auc(
        *zip(
            *predictions_df.select(
                LABEL_COLUMN, vector_to_array("probability")[1]
            ).collect()
        )
    )


@pytest.mark.parametrize("bins", [64, 255])
def test_bin_edges_preserve_rare_values_and_end_at_maximum(training, bins):
    for values, edges in zip(
        to_numpy_arrays(training.encoded)[0], training.bin_edges(bins)
    ):
        distinct = np.unique(values)
        assert (
            len(edges) <= bins
            and edges[-1] == distinct[-1]
            and set(edges) <= set(distinct)
        )
        assert len(edges) == len(distinct) or len(edges) > bins * 0.9


def test_batched_training_sets_match_individually_built_sets(posts):
    conditions = [posts.platform != "tiktok", posts.post_id % 3 > 0]
    for batched, condition in zip(TrainingSet.each_of(posts, conditions), conditions):
        expected = TrainingSet.of(posts.where(condition))
        assert (batched.n_rows, batched.n_high) == (expected.n_rows, expected.n_high)
        assert np.allclose(
            to_numpy_arrays(batched.encoded)[0],
            to_numpy_arrays(expected.encoded)[0],
            rtol=0,
            atol=1e-12,
        )
        assert all(map(np.allclose, batched.bin_edges(20), expected.bin_edges(20)))


def test_rejects_non_binary_labels(posts):
    with pytest.raises(InvalidInputError, match="neither 0 nor 1"):
        TrainingSet.of(posts.replace(1, 2, LABEL_COLUMN))
