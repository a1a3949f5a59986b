"""Logistic regression using Newton's method, fitting multiple models in shared passes over the data.

With 21 weights, each task can compute the full Hessian for its rows, and the solver converges in about ten passes.
MLlib fits one model at a time and needs several times as many passes.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    lit,
    log,
    posexplode,
    sort_array,
    struct,
)

from postlens.models.blocks import Block, aggregate_blocks, pack_training_sets
from postlens.models.classifiers import LinearClassifier, to_feature_matrix
from postlens.models.training_set import TrainingSet
from postlens.operators.lookups import GroupStats
from postlens.schema import LABEL_COLUMN
from postlens.storage import materialise, materialise_as_parquet

# The solver converges once a step's predicted relative decrease in the objective falls below this value.
TOLERANCE = 1e-10

_RUN_SCHEMA = "group string, size bigint, n_high double, cells array<double>"
_SOLVER_STATE_SCHEMA = "struct<weights: array<double>, best: array<double>, objective: double, is_done: boolean>"


class _SolverState(NamedTuple):
    """The next ``weights`` to evaluate (intercept last), and the ``best`` weights so far with their ``objective``."""

    weights: np.ndarray
    best: np.ndarray
    objective: float = math.inf
    is_done: bool = False


@dataclass(frozen=True)
class LogisticLearner:
    """Minimises the summed log loss plus ``l2_penalty`` times half the squared weights, excluding the intercept."""

    l2_penalty: float = 1.0
    max_iterations: int = 1_000

    def fit(self, training_sets: Sequence[TrainingSet]) -> list[LinearClassifier]:
        """Fit one classifier per training set, sharing each pass over the data."""
        initial_weights = (
            np.append(np.zeros(len(dataset.features)), dataset.prior_log_odds)
            for dataset in training_sets
        )
        states = [_SolverState(weights, weights) for weights in initial_weights]
        blocks = pack_training_sets(training_sets).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        try:
            feature_sums = aggregate_blocks(
                blocks, lambda fields: [Block(*fields).values().sum(axis=1)]
            )
            for _ in range(self.max_iterations):
                loss_stats = aggregate_blocks(
                    blocks,
                    partial(
                        _block_loss_and_derivatives, [state.weights for state in states]
                    ),
                )
                states = [
                    self._advance(state, stats)
                    for state, [stats] in zip(states, loss_stats)
                ]
                if all(state.is_done for state in states):
                    break
        finally:
            blocks.unpersist()
        means = (
            tuple((total / dataset.n_rows).tolist())
            for [total], dataset in zip(feature_sums, training_sets)
        )
        fitted = (state.weights.tolist() for state in states)
        return [
            LinearClassifier(tuple(weights), intercept, mean)
            for (*weights, intercept), mean in zip(fitted, means)
        ]

    def fit_groups(
        self, encoded_df: DataFrame, group: str, features: Sequence[str]
    ) -> DataFrame:
        """Fit one model per value of the string column ``group``, regardless of cardinality or skew.

        Returns each ``group`` with its ``n_rows``, ``high_share`` and ``weights`` (intercept last). Weights are only
        valid for groups with both classes. Input rows are not shuffled, and the sums and weights stay on the executors.
        """

        @arrow_udf("array<double>")
        def compute_loss_stats(weights: pa.Array, packed_blocks: pa.Array) -> pa.Array:
            matrices = (
                block.values.to_numpy().reshape(-1, len(features) + 1).T
                for block in packed_blocks
            )
            return pa.array(
                [
                    _loss_and_derivatives(w.values.to_numpy(), matrix[1:], matrix[0])
                    for w, matrix in zip(weights, matrices)
                ]
            )

        @arrow_udf(_SOLVER_STATE_SCHEMA)
        def newton_step(states: pa.Array, loss_stats: pa.Array) -> pa.Array:
            pairs = zip(states.to_pylist(), loss_stats.to_pylist())
            return pa.array(
                [
                    self._advance(_SolverState(**state), stats)._asdict()
                    for state, stats in pairs
                ]
            )

        training_df = encoded_df.select(
            col(group).alias("group"), col(LABEL_COLUMN).cast("double"), *features
        )
        blocks_df = materialise(
            training_df.sortWithinPartitions("group").mapInArrow(
                _pack_runs, _RUN_SCHEMA
            )
        )
        high_share = col("high_share")
        state = col("search")
        initial_weights = array(
            *[lit(0.0)] * len(features), log(high_share) - log(1 - high_share)
        )
        groups_df = blocks_df.groupBy("group").agg(
            F.sum("size").alias("n_rows"),
            (F.sum("n_high") / F.sum("size")).alias("high_share"),
        )
        models_df = groups_df.withColumn(
            "search",
            struct(
                initial_weights, initial_weights, lit(math.inf), high_share.isin(0, 1)
            ).cast(_SOLVER_STATE_SCHEMA),
        )
        for _ in range(self.max_iterations):
            unconverged = GroupStats(models_df.filter(~state["is_done"]), ["group"])
            if not unconverged.n_groups:
                break
            terms_df = unconverged.attach(blocks_df).select(
                "group", posexplode(compute_loss_stats(state["weights"], "cells"))
            )
            sums_df = terms_df.groupBy("group", "pos").agg(F.sum("col").alias("sum"))
            loss_stats_df = sums_df.groupBy("group").agg(
                sort_array(collect_list(struct("pos", "sum")))["sum"].alias("sums")
            )
            updated_df = models_df.join(loss_stats_df, "group", "left").withColumn(
                "search", newton_step(state, "sums")
            )
            models_df = materialise_as_parquet(updated_df.drop("sums"), "weights")
        return models_df.select(
            col("group").alias(group), "n_rows", high_share, "search.weights"
        )

    def _advance(
        self, state: _SolverState, loss_stats: Sequence[float] | None
    ) -> _SolverState:
        """Take a Newton step, or backtrack halfway to the best weights if the objective increased."""
        if state.is_done:
            return state
        weights = np.asarray(state.weights)
        n_weights = len(state.weights)
        [loss], gradient, hessian = np.split(np.asarray(loss_stats), [1, 1 + n_weights])
        penalties = np.append(np.full(n_weights - 1, self.l2_penalty), 0.0)
        objective = float(loss + penalties @ weights**2 / 2)
        if objective > state.objective * (1 + TOLERANCE):
            return state._replace(weights=(weights + state.best) / 2)
        gradient = gradient + penalties * weights
        step = np.linalg.lstsq(
            hessian.reshape(n_weights, n_weights) + np.diag(penalties), gradient
        )[0]
        return _SolverState(
            weights - step,
            weights,
            objective,
            bool(gradient @ step <= TOLERANCE * objective),
        )


def _loss_and_derivatives(
    weights: np.ndarray, columns: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return a batch's log loss, gradient and flattened Hessian, concatenated into one array."""
    design = np.vstack([columns, np.ones(len(labels))])
    margins = weights @ design
    p_high = 0.5 + 0.5 * np.tanh(margins / 2)
    loss = np.logaddexp(0, (1 - 2.0 * labels) * margins).sum()
    scaled = design * np.sqrt(p_high * (1 - p_high))
    return np.concatenate(
        [[loss], design @ (p_high - labels), (scaled @ scaled.T).ravel()]
    )


def _block_loss_and_derivatives(
    weights: Sequence[np.ndarray], fields: tuple
) -> list[np.ndarray]:
    block = Block(*fields)
    return [_loss_and_derivatives(weights[block.set_no], block.values(), block.labels)]


def _pack_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack consecutive rows of a group into one row. ``cells`` holds each label and its features in row-major order."""
    for batch in batches:
        runs = pc.run_end_encode(batch["group"])
        matrix = to_feature_matrix(batch.columns[1:])
        offsets = np.append(0, runs.run_ends)
        packed_blocks = pa.ListArray.from_arrays(
            pa.array(offsets * len(matrix), pa.int32()), matrix.T.ravel()
        )
        n_high = np.add.reduceat(matrix[0], offsets[:-1])
        yield pa.record_batch(
            {
                "group": runs.values,
                "size": np.diff(offsets),
                "n_high": n_high,
                "cells": packed_blocks,
            }
        )
