"""Convert trees to and from their storage format, a table with one row per node."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from postlens.errors import InvalidInputError
from postlens.frames import collect_bounded, require_columns
from postlens.models.trees import LEAF, Tree, flatten_breadth_first

# Every task gets a copy of the trees, at 40 bytes per node. This limit allows 200 full trees of depth 12.
MAX_NODES = 2_000_000

NODE_SCHEMA = (
    "node_id bigint, tree_no int, root_id bigint, is_leaf boolean, feature_idx int, threshold double, "
    "left_id bigint, right_id bigint, leaf_value double, cover bigint"
)
NODE_COLUMNS = [field.split()[0] for field in NODE_SCHEMA.split(", ")]


def trees_from_nodes(nodes_df: DataFrame) -> dict[int, Tree]:
    """Return one model's trees keyed by ``tree_no``, in ascending order. Node IDs need only be unique within a tree."""
    require_columns(nodes_df, NODE_COLUMNS, "model's node table")
    nodes_pdf = collect_bounded(
        nodes_df.select(NODE_COLUMNS), MAX_NODES, "tree nodes"
    ).to_pandas()
    return {
        int(tree_no): _build_tree(
            {name: rows[name].to_numpy() for name in NODE_COLUMNS}
        )
        for tree_no, rows in nodes_pdf.groupby("tree_no")
    }


def nodes_from_trees(spark: SparkSession, trees: Sequence[Tree]) -> DataFrame:
    """Build the node table for ``trees``. Both child IDs of a leaf point to the leaf itself."""
    root_ids = np.cumsum([0, *(len(tree.left) for tree in trees)])
    tables = [
        pa.table(
            {
                "node_id": root_id + np.arange(len(tree.left)),
                "tree_no": np.full(len(tree.left), tree_no),
                "root_id": np.full(len(tree.left), root_id),
                "is_leaf": tree.feature == LEAF,
                "feature_idx": tree.feature,
                "threshold": tree.threshold,
                "left_id": root_id + tree.left,
                "right_id": root_id + tree.left + (tree.feature != LEAF),
                "leaf_value": tree.value,
                "cover": tree.cover,
            }
        )
        for tree_no, (root_id, tree) in enumerate(zip(root_ids, trees))
    ]
    return spark.createDataFrame(pa.concat_tables(tables).combine_chunks(), NODE_SCHEMA)


def _build_tree(nodes: dict[str, np.ndarray]) -> Tree:
    unvisited = {node_id: row for row, node_id in enumerate(nodes["node_id"].tolist())}

    def visit(node_id: int) -> int:
        if node_id not in unvisited:
            raise InvalidInputError(
                f"Node {node_id} of tree {nodes['tree_no'][0]} is absent or has two parents."
            )
        return unvisited.pop(node_id)

    def visit_children(row: int) -> list[int]:
        return (
            []
            if nodes["is_leaf"][row]
            else [visit(nodes["left_id"][row]), visit(nodes["right_id"][row])]
        )

    rows, left = flatten_breadth_first(visit(nodes["root_id"][0]), visit_children)
    is_leaf = nodes["is_leaf"][rows]
    return Tree(
        feature=np.where(is_leaf, LEAF, nodes["feature_idx"][rows]).astype(np.intp),
        threshold=nodes["threshold"][rows],
        left=left,
        value=np.where(is_leaf, nodes["leaf_value"][rows], 0.0),
        cover=nodes["cover"][rows].astype(np.float64),
    )
