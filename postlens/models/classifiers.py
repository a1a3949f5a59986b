"""Fitted classifiers as Spark expressions over encoded feature columns."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf, least, lit

from postlens.functions.scores import DECISION_THRESHOLD, sigmoid, sum_columns
from postlens.models.shapley import (
    compute_expected_value,
    has_large_trees,
    compute_shapley_values,
)
from postlens.models.trees import LEAF, Tree, sum_leaf_values

# Approximate number of rows per batch when computing Shapley values for large trees.
POOLED_ROWS = 120_000


@dataclass(frozen=True)
class LinearClassifier:
    """A classifier whose log-odds are linear in the encoded features. ``means`` is the attribution baseline."""

    weights: tuple[float, ...]
    intercept: float
    means: tuple[float, ...]

    decision_margin = 0.0

    @property
    def base_value(self) -> float:
        """The margin at the feature means."""
        return self.intercept + float(np.dot(self.weights, self.means))

    def margin(self, inputs: Sequence[Column]) -> Column:
        """Return the log-odds of HIGH."""
        return (
            sum_columns(
                value * weight
                for value, weight in zip(inputs, self.weights, strict=True)
            )
            + self.intercept
        )

    def probability(self, margin: Column) -> Column:
        """Convert a margin to the probability of HIGH."""
        return sigmoid(margin)

    def attributions(self, inputs: Sequence[Column]) -> Column:
        """Return an array of per-feature attributions, computed as ``(value - mean) * weight``."""
        terms = zip(inputs, self.weights, self.means, strict=True)
        return array(*((value - mean) * weight for value, weight, mean in terms))

    def predicts_high(self, columns: np.ndarray) -> np.ndarray:
        """Predict whether each post in a NumPy batch is HIGH, for use inside a task."""
        return (
            sum(map(np.multiply, self.weights, columns)) + self.intercept
            > self.decision_margin
        )


@dataclass(frozen=True, eq=False)
class TreeClassifier:
    """An additive tree ensemble whose margin is log-odds for boosted trees and a probability for a forest.

    Trees are evaluated on Arrow batches because, as nested CASE expressions, even a few dozen trees exceed the
    JVM's method size limit for compilation.
    """

    trees: tuple[Tree, ...]
    in_log_odds: bool = True

    @classmethod
    def constant(cls, p_high: float) -> "TreeClassifier":
        """Create a classifier that predicts the same probability for every post."""
        leaf = Tree(
            np.array([LEAF]), np.zeros(1), np.array([0]), np.array([p_high]), np.ones(1)
        )
        return cls((leaf,), in_log_odds=False)

    @property
    def decision_margin(self) -> float:
        """The margin above which a post is predicted HIGH."""
        return 0.0 if self.in_log_odds else DECISION_THRESHOLD

    @property
    def base_value(self) -> float:
        """The mean margin of the training posts."""
        return compute_expected_value(self.trees)

    def margin(self, inputs: Sequence[Column]) -> Column:
        """Return the sum of each row's leaf values across all trees."""
        trees = self.trees

        @arrow_udf("double")
        def tree_margin(*batch: pa.Array) -> pa.Array:
            return pa.array(sum_leaf_values(trees, to_feature_matrix(batch)))

        return tree_margin(*inputs)

    def probability(self, margin: Column) -> Column:
        """Convert a margin to the probability of HIGH."""
        return sigmoid(margin) if self.in_log_odds else least(margin, lit(1.0))

    def attributions(self, inputs: Sequence[Column]) -> Column:
        """Return an array of exact Shapley values for the margin, one per feature."""
        trees = self.trees

        @arrow_udf("array<double>")
        def tree_shapley(*batch: pa.Array) -> pa.Array:
            return _to_list_array(
                compute_shapley_values(trees, to_feature_matrix(batch))
            )

        @arrow_udf("array<double>")
        def coalesced_tree_shapley(
            batches: Iterator[tuple[pa.Array, ...]],
        ) -> Iterator[pa.Array]:
            for columns in _coalesce_batches(batches):
                yield _to_list_array(compute_shapley_values(trees, columns))

        should_coalesce = has_large_trees(trees) and len(inputs) > 1
        return (coalesced_tree_shapley if should_coalesce else tree_shapley)(*inputs)

    def staged_margins(self, inputs: Sequence[Column]) -> Column:
        """Return an array with the cumulative margin after each tree."""
        trees = self.trees

        @arrow_udf("array<double>")
        def tree_staged_margins(*batch: pa.Array) -> pa.Array:
            columns = to_feature_matrix(batch)
            return _to_list_array(
                np.cumsum([sum_leaf_values([tree], columns) for tree in trees], axis=0)
            )

        return tree_staged_margins(*inputs)

    def predicts_high(self, columns: np.ndarray) -> np.ndarray:
        """Predict whether each post in a NumPy batch is HIGH, for use inside a task."""
        return sum_leaf_values(self.trees, columns) > self.decision_margin


Classifier = LinearClassifier | TreeClassifier


def to_feature_matrix(batch: Sequence[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Stack Arrow columns into a matrix with one row per feature."""
    return np.stack([column.to_numpy(zero_copy_only=False) for column in batch])


def _coalesce_batches(batches: Iterator[Sequence[pa.Array]]) -> Iterator[np.ndarray]:
    buffer = []
    for batch in batches:
        buffer.append(to_feature_matrix(batch))
        if sum(matrix.shape[1] for matrix in buffer) >= POOLED_ROWS:
            columns, buffer = np.hstack(buffer), []
            yield columns
    if buffer:
        yield np.hstack(buffer)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert ``matrix`` to an Arrow list array with one list per column."""
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, len(matrix), dtype=np.int32), matrix.T.ravel()
    )
