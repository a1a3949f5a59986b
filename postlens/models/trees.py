"""Decision trees stored as flat arrays, with vectorised evaluation over row batches inside a task."""

from collections.abc import Callable, Iterable
from typing import NamedTuple, TypeVar

import numpy as np

Node = TypeVar("Node")

LEAF = -1

# Applying each of a level's splits to all rows is faster than an indexed lookup when the level has at most
# MAX_SWEPT_SPLITS splits and the batch has at least ROWS_PER_SWEPT_SPLIT rows per split.
MAX_SWEPT_SPLITS = 32
ROWS_PER_SWEPT_SPLIT = 2_000


class Tree(NamedTuple):
    """Node arrays in breadth-first order, so a right child directly follows its left sibling.

    A row goes left when its value of ``feature`` is at most ``threshold``. For a leaf, ``feature`` is -1 and
    ``left`` is its own index. ``cover`` counts the training rows that reached a node.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    cover: np.ndarray


def flatten_breadth_first(
    root: Node, get_children: Callable[[Node], Iterable[Node]]
) -> tuple[list[Node], np.ndarray]:
    """Return ``root`` and its descendants in breadth-first order, with the matching ``Tree.left`` array."""
    nodes, left = [root], []
    for index, node in enumerate(nodes):
        children = list(get_children(node))
        left.append(len(nodes) if children else index)
        nodes.extend(children)
    return nodes, np.array(left)


def find_leaves(tree: Tree, columns: np.ndarray) -> np.ndarray:
    """Return the leaf index for each row. ``columns`` holds one contiguous array per feature."""
    if len(tree.left) <= 256:
        return _find_leaves_by_split(tree, columns)
    return _find_leaves_by_level(tree, columns)


def sum_leaf_values(
    trees: Iterable[Tree], columns: np.ndarray, start: np.ndarray | float = 0.0
) -> np.ndarray:
    """Sum each row's leaf values in tree order, with ``start`` as the initial value."""
    output = np.full(columns.shape[1], start)
    for tree in trees:
        output += tree.value.take(find_leaves(tree, columns))
    return output


def _find_leaves_by_split(tree: Tree, columns: np.ndarray) -> np.ndarray:
    """Apply every split to every row. This is faster than indexed lookups when node indices fit in one byte."""
    node_ids = np.zeros(columns.shape[1], np.uint8)
    for node, (feature, threshold, left) in enumerate(
        zip(*(array.tolist() for array in tree[:3]))
    ):
        if feature != LEAF:
            child_offset = (columns[feature] > threshold).view(np.uint8)
            child_offset += left - node
            child_offset *= (node_ids == node).view(np.uint8)
            node_ids += child_offset
    return node_ids.astype(np.intp)


def _find_leaves_by_level(tree: Tree, columns: np.ndarray) -> np.ndarray:
    """Evaluate the top levels split by split and the rest level by level, so cost scales with depth, not size."""
    rows = np.arange(columns.shape[1])
    levels = []
    level = np.zeros(1, np.intp)
    while len(splits := level[tree.feature[level] != LEAF]):
        levels.append(splits)
        level = np.concatenate([tree.left[splits], tree.left[splits] + 1])
    top_levels = levels[
        : min(MAX_SWEPT_SPLITS, len(rows) // ROWS_PER_SWEPT_SPLIT).bit_length()
    ]
    n_top_nodes = top_levels[-1].max() + 1 if top_levels else 0
    node_ids = _find_leaves_by_split(
        Tree(*(array[:n_top_nodes] for array in tree)), columns
    )

    offsets = tree.feature.astype(np.intp) * len(rows)
    left = tree.left.astype(np.intp)
    max_value = (
        np.iinfo(tree.threshold.dtype).max
        if tree.threshold.dtype == columns.dtype == np.uint8
        else np.inf
    )
    threshold = np.where(tree.feature == LEAF, max_value, tree.threshold)
    for _ in levels[len(top_levels) :]:
        node_ids = left.take(node_ids) + (
            columns.take(offsets.take(node_ids) + rows) > threshold.take(node_ids)
        )
    return node_ids
