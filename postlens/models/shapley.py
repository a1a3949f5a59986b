"""Compute exact Shapley values of tree outputs for a batch of rows within a task.

Uses the value function of path-dependent TreeSHAP (Lundberg et al., "From local explanations to global understanding
with explainable AI for trees", 2020): a split on a known feature follows the row's branch, and a split on an unknown
feature takes the cover-weighted average of both branches.

Contributions are computed per leaf. For each feature j on a leaf's path, let z[j] be the fraction of cover that
satisfies the path's split conditions on j, and o[j] be 1 if the row satisfies them, else 0. The leaf's contribution
to feature i is

    value * (o[i] - z[i]) * integral over t from 0 to 1 of the product over j != i of (z[j] + t * (o[j] - z[j]))

The integrand is a polynomial, so Gauss-Legendre quadrature is exact. The contribution depends on the row only
through o, so it is precomputed in a lookup table indexed by o.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from postlens.models.shapley_merged import MAX_FEATURES, compute_merged_shapley_values
from postlens.models.trees import LEAF, Tree

# Above this node count, it is faster to deduplicate rows that are equivalent within a subtree.
MAX_SMALL_TREE_NODES = 256

# Maps each split feature on the path to a node to the cover fraction and row mask that satisfy its conditions.
Path = dict[int, tuple[float, np.ndarray]]


def compute_expected_value(trees: Sequence[Tree]) -> float:
    """Return the SHAP base value: the mean output over the training rows."""
    return float(
        sum(
            np.dot(tree.value * (tree.feature == LEAF), tree.cover) / tree.cover[0]
            for tree in trees
        )
    )


def has_large_trees(trees: Sequence[Tree]) -> bool:
    """Return whether any tree is large enough for row deduplication, which makes larger batches cheaper per row."""
    return any(len(tree.left) > MAX_SMALL_TREE_NODES for tree in trees)


def compute_shapley_values(trees: Sequence[Tree], columns: np.ndarray) -> np.ndarray:
    """Return one Shapley value per feature and row, in the same shape as ``columns``."""
    rules = [_build_quadrature_rule(size) for size in range(1, len(columns) // 2 + 2)]
    if has_large_trees(trees) and columns.size and len(columns) <= MAX_FEATURES:
        return compute_merged_shapley_values(
            [tree for tree in trees if len(tree.left) > 1], columns, rules
        )
    shap_values = np.zeros(columns.shape)
    for tree in trees:
        for leaf, path in _iter_leaf_paths(tree, columns, 0, {}):
            if path:
                _add_leaf_contribution(
                    shap_values, tree.value[leaf], path, rules[(len(path) - 1) // 2]
                )
    return shap_values


def _iter_leaf_paths(
    tree: Tree, columns: np.ndarray, node: int, path: Path
) -> Iterator[tuple[int, Path]]:
    feature = int(tree.feature[node])
    if feature == LEAF:
        yield node, path
        return
    goes_right = columns[feature] > tree.threshold[node]
    cover_fraction, path_mask = path.get(feature, (1.0, None))
    for child, mask in (
        (tree.left[node], ~goes_right),
        (tree.left[node] + 1, goes_right),
    ):
        entry = (
            cover_fraction * tree.cover[child] / tree.cover[node],
            mask if path_mask is None else path_mask & mask,
        )
        yield from _iter_leaf_paths(tree, columns, child, {**path, feature: entry})


def _add_leaf_contribution(
    shap_values: np.ndarray,
    leaf_value: float,
    path: Path,
    rule: tuple[np.ndarray, np.ndarray],
) -> None:
    n_bitmasks = 1 << len(path)
    row_bitmasks = np.zeros(shap_values.shape[1], np.min_scalar_type(n_bitmasks - 1))
    for _, path_mask in reversed(path.values()):
        row_bitmasks += row_bitmasks
        row_bitmasks += path_mask.view(np.uint8)
    if n_bitmasks <= max(256, len(row_bitmasks) // 16):
        bitmasks = np.arange(n_bitmasks)
        lookup_indices = row_bitmasks.astype(np.intp)
    else:
        bitmasks, lookup_indices = np.unique(
            row_bitmasks.astype(np.intp), return_inverse=True
        )

    points, weights = rule
    cover_fractions = np.array([fraction for fraction, _ in path.values()])[:, None]
    deltas = ((bitmasks >> np.arange(len(path))[:, None]) & 1) - cover_fractions
    factors = cover_fractions + points * deltas
    lookup_table = (
        leaf_value
        * deltas
        * (weights * factors.prod(axis=1, keepdims=True) / factors).sum(axis=0)
    )
    for feature, contributions in zip(path, lookup_table):
        shap_values[feature] += contributions.take(lookup_indices)


def _build_quadrature_rule(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return Gauss-Legendre points and weights on [0, 1], shaped to broadcast over features and bitmasks."""
    points, weights = np.polynomial.legendre.leggauss(size)
    return ((points + 1) / 2)[:, None, None], (weights / 2)[:, None, None]
