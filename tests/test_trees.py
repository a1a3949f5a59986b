"""Tree evaluation and Shapley values, checked against brute-force reference implementations."""

import time
from itertools import combinations
from math import factorial

import numpy as np
import pytest

from postlens.errors import InvalidInputError
from postlens.models import classifiers, shapley
from postlens.models.node_tables import nodes_from_trees, trees_from_nodes
from postlens.models.shapley import compute_expected_value, compute_shapley_values
from postlens.models.trees import LEAF, Tree, flatten_breadth_first, sum_leaf_values


def make_random_tree(rng, n_features, max_depth, split_chance=0.8):
    levels, left = flatten_breadth_first(
        0,
        lambda level: [level + 1]
        * 2
        * (level < max_depth and rng.random() < split_chance),
    )
    n_nodes = len(levels)
    is_leaf = left == np.arange(n_nodes)
    cover = rng.integers(1, 1_000, n_nodes).astype(float)
    for node in np.flatnonzero(~is_leaf)[::-1]:
        cover[node] = cover[left[node]] + cover[left[node] + 1]
    feature = np.where(is_leaf, LEAF, rng.integers(n_features, size=n_nodes))
    return Tree(
        feature,
        rng.integers(5, size=n_nodes).astype(float),
        left,
        rng.normal(size=n_nodes) * is_leaf,
        cover,
    )


def compute_coalition_value(tree, row, coalition, node=0):
    feature = tree.feature[node]
    left = tree.left[node]
    if feature == LEAF:
        return tree.value[node]
    if feature in coalition:
        return compute_coalition_value(
            tree, row, coalition, left + (row[feature] > tree.threshold[node])
        )
    return (
        sum(
            compute_coalition_value(tree, row, coalition, child) * tree.cover[child]
            for child in (left, left + 1)
        )
        / tree.cover[node]
    )


def compute_shapley_brute_force(trees, row):
    feature_indices, n = range(len(row)), len(row)
    coalitions = [
        frozenset(subset)
        for size in range(n + 1)
        for subset in combinations(feature_indices, size)
    ]
    coalition_values = {
        coalition: sum(compute_coalition_value(tree, row, coalition) for tree in trees)
        for coalition in coalitions
    }
    weights = [
        factorial(size) * factorial(n - size - 1) / factorial(n)
        for size in feature_indices
    ]
    return [
        sum(
            weights[len(s)] * (coalition_values[s | {i}] - coalition_values[s])
            for s in coalitions
            if i not in s
        )
        for i in feature_indices
    ]


def test_tree_with_repeated_and_unused_features():
    tree = Tree(
        feature=np.array([0, 1, 0, LEAF, LEAF, LEAF, LEAF]),
        threshold=np.array([5, 0.5, 8, 0, 0, 0, 0]),
        left=np.array([1, 3, 5, 3, 4, 5, 6]),
        value=np.array([0, 0, 0, -1, 0.5, 1, 2]),
        cover=np.array([100.0, 60, 40, 40, 20, 30, 10]),
    )
    columns = np.array([[3.0, 5, 9], [0, 1, 0], [7, 0, 7]])
    assert compute_expected_value([tree]) == pytest.approx(0.2)
    assert sum_leaf_values([tree], columns).tolist() == [-1, 0.5, 2]
    assert np.allclose(
        compute_shapley_values([tree], columns).T,
        [[-0.8, -0.4, 0], [-0.5, 0.8, 0], [1.95, -0.15, 0]],
    )


@pytest.mark.parametrize("seed", range(8))
def test_shapley_values_match_brute_force_on_random_trees(seed):
    rng = np.random.default_rng(seed)
    trees = [make_random_tree(rng, 6, depth) for depth in (0, 1, 4, 7)]
    columns = rng.integers(6, size=(7, 5)).astype(float)
    expected = [compute_shapley_brute_force(trees, row) for row in columns.T]
    assert np.allclose(
        compute_shapley_values(trees, columns).T, expected, rtol=0, atol=1e-12
    )


def test_shapley_values_match_brute_force_on_deep_unbalanced_tree():
    rng = np.random.default_rng(0)
    nodes = np.arange(21)
    is_split = (nodes % 2 == 0) & (nodes < 20)
    tree = Tree(
        feature=np.where(is_split, nodes // 2, LEAF),
        threshold=np.zeros(21),
        left=nodes + is_split,
        value=rng.normal(size=21) * ~is_split,
        cover=np.where(nodes % 2 == 0, 11 - nodes // 2, 1.0),
    )
    columns = rng.integers(5, size=(10, 4)).astype(float)
    expected = [compute_shapley_brute_force([tree], row) for row in columns.T]
    assert np.allclose(
        compute_shapley_values([tree], columns).T, expected, rtol=0, atol=1e-12
    )


def test_large_trees_have_correct_margins_and_additive_shapley_values():
    rng = np.random.default_rng(1)
    trees = [make_random_tree(rng, 20, depth, split_chance=1) for depth in (7, 10)]
    columns = rng.integers(6, size=(20, 200)).astype(float)
    margins = sum_leaf_values(trees, columns)
    assert np.allclose(
        margins,
        [
            sum(compute_coalition_value(tree, row, range(20)) for tree in trees)
            for row in columns.T
        ],
    )
    assert np.allclose(
        compute_expected_value(trees)
        + compute_shapley_values(trees, columns).sum(axis=0),
        margins,
    )
    assert sum_leaf_values(trees, columns[:, :0]).shape == (
        0,
    ) and compute_shapley_values(trees, columns[:, :0]).shape == (20, 0)


@pytest.mark.parametrize("dtype", [np.uint8, np.float64])
def test_leaf_values_are_independent_of_batch_size(dtype):
    rng = np.random.default_rng(3)
    tree = make_random_tree(rng, 20, 10, split_chance=0.95)
    trees = [tree._replace(threshold=tree.threshold.astype(dtype))]
    columns = rng.integers(6, size=(20, 70_000)).astype(dtype)
    batched_margins = np.concatenate(
        [sum_leaf_values(trees, batch) for batch in np.hsplit(columns, 70)]
    )
    assert len(tree.left) > 256 and np.array_equal(
        sum_leaf_values(trees, columns), batched_margins
    )


@pytest.mark.parametrize(
    ("n_features", "n_values"), [(1, 6), (6, 6), (20, 6), (20, 5_000), (56, 6), (57, 6)]
)
def test_row_deduplication_preserves_shapley_values(monkeypatch, n_features, n_values):
    rng = np.random.default_rng(4)
    trees = [
        make_random_tree(rng, n_features, *tree_params)
        for tree_params in [(0, 1), (2, 1), (9, 1), (11, 0.85)]
    ]
    trees = [
        tree._replace(threshold=1.0 * rng.integers(n_values, size=len(tree.left)))
        for tree in trees
    ]
    columns = rng.integers(-1, n_values + 1, size=(n_features, 300)).astype(float)
    columns[1::3], columns[0, :3] = 2, [np.nan, np.inf, -np.inf]
    values_with_dedup = compute_shapley_values(trees, columns)
    assert np.array_equal(
        values_with_dedup[:, 7:8], compute_shapley_values(trees, columns[:, 7:8])
    )
    monkeypatch.setattr(shapley, "MAX_SMALL_TREE_NODES", np.inf)
    assert np.allclose(
        values_with_dedup, compute_shapley_values(trees, columns), rtol=0, atol=1e-12
    )


def test_large_tree_reuses_shapley_computation_for_equivalent_rows():
    rng = np.random.default_rng(5)
    trees = [make_random_tree(rng, 4, 11, split_chance=1)]
    columns = 6 * rng.random((4, 300_000))

    def measure_cpu_time(func):
        start_time = time.thread_time()
        func(trees, columns)
        return time.thread_time() - start_time

    assert min(
        measure_cpu_time(compute_shapley_values) for _ in range(3)
    ) < 30 * measure_cpu_time(sum_leaf_values)


def test_pooled_batches_preserve_per_row_attributions(spark, monkeypatch):
    monkeypatch.setattr(classifiers, "POOLED_ROWS", 15_000)
    model = classifiers.TreeClassifier(
        (make_random_tree(np.random.default_rng(6), 3, 8, split_chance=1),)
    )
    df = spark.range(0, 35_000, numPartitions=1)
    actual = (
        df.select(model.attributions([df.id % modulus for modulus in (5.0, 6.0, 7.0)]))
        .toArrow()[0]
        .to_pylist()
    )
    assert np.array_equal(
        actual,
        compute_shapley_values(
            model.trees, np.arange(35_000) % np.array([[5.0], [6], [7]])
        ).T,
    )


def test_node_tables_round_trip_in_any_row_order(spark):
    rng = np.random.default_rng(2)
    trees = [make_random_tree(rng, 5, depth, split_chance=1) for depth in (3, 0, 5)]
    nodes_df = nodes_from_trees(spark, trees)
    for tree, loaded in zip(
        trees, trees_from_nodes(nodes_df.orderBy("cover")).values(), strict=True
    ):
        assert all(map(np.array_equal, tree, loaded))
    with pytest.raises(InvalidInputError, match="Node 2 of tree 0 is absent"):
        trees_from_nodes(nodes_df.filter("node_id <> 2"))
