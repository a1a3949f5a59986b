"""Compute the same values as ``shapley`` for trees with thousands of leaves, without evaluating every row-leaf pair.

The leaves of a subtree depend on few features and thresholds, so most rows are equivalent within it. Rows with the
same split outcomes are deduplicated before recursing, and the results are mapped back to the original rows. The
summation order depends only on the tree, so a row's values are independent of the rest of its batch.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from postlens.models.trees import LEAF, Tree

# For subtrees with at most this many leaves, further deduplication costs more than it saves.
LEAF_BATCH_SIZE = 64

# One bit per feature plus the leaf index must fit in a single integer.
MAX_FEATURES = 56

QuadratureRules = Sequence[tuple[np.ndarray, np.ndarray]]


class _NodeBounds(NamedTuple):
    """Per-feature split conditions on the path to each node, and the leaves ``below`` each node.

    Bin indices in [``start``, ``end``) satisfy the conditions. ``share`` is the fraction of cover that satisfies them.
    """

    tree: Tree
    start: np.ndarray
    end: np.ndarray
    share: np.ndarray
    is_tested: np.ndarray
    below: list[list[int]]


def compute_merged_shapley_values(
    trees: Sequence[Tree], columns: np.ndarray, rules: QuadratureRules
) -> np.ndarray:
    """Return Shapley values in the same shape as ``columns``. ``rules`` holds the quadratures for 1, 2, ... points."""
    features, thresholds = (
        np.concatenate(parts) for parts in zip(*(tree[:2] for tree in trees))
    )
    bin_edges = [
        np.unique(thresholds[features == feature]) for feature in range(len(columns))
    ]
    n_bins = max(map(len, bin_edges)) + 1
    bins = np.empty(columns.shape, np.min_scalar_type(n_bins - 1))
    for feature, (edges, column) in enumerate(zip(bin_edges, columns)):
        bins[feature] = np.searchsorted(edges, column) * ~np.isnan(column)

    bins, inverse = _deduplicate_rows(
        bins, dict.fromkeys(range(len(columns)), np.arange(n_bins))
    )
    has_variance = bins.min(axis=1) < bins.max(axis=1)
    shap_values = np.zeros(bins.shape[::-1])
    for tree in trees:
        shap_values += _compute_subtree_contributions(
            _compute_node_bounds(tree, bin_edges, n_bins), 0, bins, has_variance, rules
        )
    return shap_values.take(inverse, axis=0).T


def _compute_node_bounds(
    tree: Tree, bin_edges: Sequence[np.ndarray], n_bins: int
) -> _NodeBounds:
    shape = (len(tree.left), len(bin_edges))
    first_right_bin = np.zeros(len(tree.left), np.intp)
    for feature, edges in enumerate(bin_edges):
        first_right_bin[tree.feature == feature] = (
            np.searchsorted(edges, tree.threshold[tree.feature == feature]) + 1
        )
    start = np.full(shape, 0)
    end = np.full(shape, n_bins)
    cover_fractions = np.ones(shape)
    is_tested = np.zeros(shape, bool)
    level = np.zeros(1, np.intp)
    while len(splits := level[tree.feature[level] != LEAF]):
        left = tree.left[splits]
        feature = tree.feature[splits]
        for children in (left, left + 1):
            for node_array in (start, end, cover_fractions, is_tested):
                node_array[children] = node_array[splits]
            cover_fractions[children, feature] *= (
                tree.cover[children] / tree.cover[splits]
            )
            is_tested[children, feature] = True
        end[left, feature] = np.minimum(end[splits, feature], first_right_bin[splits])
        start[left + 1, feature] = np.maximum(
            start[splits, feature], first_right_bin[splits]
        )
        level = np.concatenate([left, left + 1])

    subtree_leaves = [[node] for node in range(len(tree.left))]
    for node, left in reversed(list(enumerate(tree.left.tolist()))):
        if left != node:
            subtree_leaves[node] = subtree_leaves[left] + subtree_leaves[left + 1]
    return _NodeBounds(tree, start, end, cover_fractions, is_tested, subtree_leaves)


def _compute_subtree_contributions(
    bounds: _NodeBounds,
    node: int,
    bins: np.ndarray,
    has_variance: np.ndarray,
    rules: QuadratureRules,
) -> np.ndarray:
    """Return the total contribution of the leaves below ``node``, per row and feature."""
    leaves = np.array(bounds.below[node])
    is_tested = bounds.is_tested[leaves].any(axis=0)
    active_features = np.flatnonzero(is_tested & has_variance)
    is_boundary = np.zeros((len(bins), bounds.end[0, 0] + 1), bool)
    for endpoints in (bounds.start, bounds.end):
        is_boundary[np.arange(len(bins)), endpoints[leaves]] = True
    intervals = is_boundary[active_features].cumsum(axis=1)
    # Bins past the last boundary and bins before the first match no leaf, so they share an interval ID.
    intervals[intervals == intervals[:, -1:]] = 0
    bins, inverse = _deduplicate_rows(
        bins, dict(zip(active_features.tolist(), intervals))
    )

    if len(leaves) <= LEAF_BATCH_SIZE:
        shap_values = _compute_leaf_contributions(
            bounds, leaves, np.flatnonzero(is_tested), bins, has_variance, rules
        )
    else:
        shap_values = _compute_subtree_contributions(
            bounds, bounds.tree.left[node], bins, has_variance, rules
        )
        shap_values += _compute_subtree_contributions(
            bounds, bounds.tree.left[node] + 1, bins, has_variance, rules
        )
    return shap_values.take(inverse, axis=0)


def _deduplicate_rows(
    bins: np.ndarray, intervals: dict[int, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return one row per combination of interval IDs, and the inverse index of each input row.

    ``intervals`` holds each feature's mapping from bin index to interval ID.
    """
    keys = np.zeros(bins.shape[1], np.int64)
    n_keys = 1
    for feature, bin_to_interval in intervals.items():
        n_intervals = int(bin_to_interval.max()) + 1
        if n_keys * n_intervals >= 2**63:
            keys, n_keys = _factorize(keys)[1], len(keys)
        keys *= n_intervals
        keys += bin_to_interval.take(bins[feature])
        n_keys *= n_intervals
    unique_keys, inverse = _factorize(keys)
    unique_indices = np.empty(len(unique_keys), np.intp)
    unique_indices[inverse] = np.arange(len(inverse))
    return bins.take(unique_indices, axis=1), inverse


def _compute_leaf_contributions(
    bounds: _NodeBounds,
    leaves: np.ndarray,
    features: np.ndarray,
    bins: np.ndarray,
    has_variance: np.ndarray,
    rules: QuadratureRules,
) -> np.ndarray:
    """Return the total contribution of ``leaves`` per row and feature, using a lookup table of observed bitmasks."""
    start = bounds.start[leaves].T.astype(np.int32)[..., None]
    end = bounds.end[leaves].T.astype(np.int32)[..., None]
    dtype = np.min_scalar_type(len(leaves) << len(features))
    bitmasks = np.arange(len(leaves), dtype=dtype)[:, None] << len(features)
    for bit, feature in sorted(
        enumerate(features.tolist()), key=lambda pair: has_variance[pair[1]]
    ):
        feature_bins = bins[feature, : None if has_variance[feature] else 1].astype(
            np.int32
        )
        bitmasks = bitmasks + (
            (feature_bins >= start[feature]) & (feature_bins < end[feature])
        ) * dtype.type(1 << bit)
    unique_bitmasks, inverse = _factorize(bitmasks.ravel().astype(np.int64))

    leaf_ids, (points, weights) = (
        leaves[unique_bitmasks >> len(features)],
        rules[(bounds.is_tested[leaves].sum(axis=1).max() - 1) // 2],
    )
    cover_fractions = bounds.share[leaf_ids].T[features]
    deltas = (
        (unique_bitmasks >> np.arange(len(features))[:, None]) & 1
    ) - cover_fractions
    integrals = np.zeros(deltas.shape)
    for point, weight in zip(points.ravel(), weights.ravel()):
        factors = cover_fractions + point * deltas
        integrals += weight * factors.prod(axis=0) / factors
    lookup_table = np.ascontiguousarray(
        (bounds.tree.value[leaf_ids] * deltas * integrals).T
    )

    sums = np.zeros((bins.shape[1], len(features)))
    shap_values = np.zeros(bins.shape[::-1])
    for lookup_indices in inverse.reshape(len(leaves), -1):
        sums += lookup_table.take(lookup_indices, axis=0)
    shap_values[:, features] = sums
    return shap_values


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique keys and inverse indices. Hashing is several times faster than ``np.unique``."""
    encoded = pa.array(keys).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.intp)
