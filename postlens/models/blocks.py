"""Store training sets as NumPy blocks on the executors and aggregate arrays over them.

Blocks are kept in an RDD because fitting makes many short passes over them, and planning a DataFrame query for each
pass would take as long as the pass itself.
"""

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from postlens.frames import run_concurrently, union_all
from postlens.models.classifiers import to_feature_matrix
from postlens.models.training_set import TrainingSet
from postlens.operators.sampling import random_sort_key
from postlens.schema import KEY_COLUMN, LABEL_COLUMN, SEED
from postlens.storage import collect_and_clean_shuffles

BLOCK_ROWS = 70_000
# Unbinned values use eight times as much memory as bin indices during processing.
UNBINNED_BLOCK_ROWS = BLOCK_ROWS // 8
MIN_ROWS_PER_TASK = 15_000
MAX_ROWS_PER_TASK = 2_000_000
MAX_FAN_IN = 32

# Arrays summed over all blocks, keyed by training set index.
Sums = dict[int, list[np.ndarray]]


class Block(NamedTuple):
    """A batch of posts from one training set.

    ``columns`` has one row per feature. ``labels`` and ``lots`` hold each post's class and random bagging key. In
    unbinned blocks, each feature is dictionary-encoded as (distinct values, indices), using about 25% of the memory.

    RDDs store blocks as plain tuples so that executors can unpickle them without this package.
    """

    set_no: int
    columns: np.ndarray | list[tuple[np.ndarray, np.ndarray]]
    labels: np.ndarray
    lots: np.ndarray

    def values(self) -> np.ndarray:
        """Expand an unbinned block into a matrix of encoded values, with one row per feature."""
        return np.stack(
            [dictionary.take(indices) for dictionary, indices in self.columns]
        )


def pack_training_sets(
    training_sets: Sequence[TrainingSet], bins: int | None = None, seed: int = SEED
) -> RDD:
    """Pack all training sets into blocks of encoded values, or of one-byte bin indices if ``bins`` is set."""
    spark = training_sets[0].posts.sparkSession
    edges = [bins and training.bin_edges(bins) for training in training_sets]

    def pack_set(set_no: int) -> DataFrame:
        training = training_sets[set_no]
        df = training.encoded
        n_tasks = choose_partition_count(spark, training.n_rows)
        df = (
            df.repartition(n_tasks, KEY_COLUMN)
            if df.rdd.getNumPartitions() < n_tasks
            else df.coalesce(n_tasks)
        )
        projected = df.select(
            random_sort_key("bagging", seed), LABEL_COLUMN, *training.features
        )
        return projected.mapInArrow(
            partial(_pack_blocks, set_no, edges[set_no]), "block binary"
        )

    blocks = union_all(run_concurrently(spark, pack_set, range(len(training_sets))))
    n_tasks = max(
        len(training_sets),
        choose_partition_count(
            spark, sum(training.n_rows for training in training_sets)
        ),
    )
    return blocks.coalesce(n_tasks).rdd.map(lambda row: pickle.loads(row.block))


def aggregate_blocks(
    blocks: RDD, summarise: Callable[[tuple], list[np.ndarray]]
) -> list[list[np.ndarray]]:
    """Apply ``summarise`` to each block and sum the resulting arrays per training set with a tree reduction."""
    depth = max(1, math.ceil(math.log(blocks.getNumPartitions(), MAX_FAN_IN)))
    sums = blocks.map(lambda block: {block[0]: summarise(block)}).treeReduce(
        _add_sums, depth
    )
    return [sums[set_no] for set_no in sorted(sums)]


def find_set_partitions(blocks: RDD, n_sets: int) -> list[list[int]]:
    """Return the indices of the partitions that contain each training set's blocks."""
    sets_by_partition = blocks.mapPartitions(
        lambda partition: [{block[0] for block in partition}]
    ).collect()
    return [
        [index for index, set_nos in enumerate(sets_by_partition) if set_no in set_nos]
        for set_no in range(n_sets)
    ]


def aggregate_and_finalise(
    blocks: RDD,
    set_partitions: Sequence[Sequence[int]],
    summarise: Callable[[tuple], list[np.ndarray]],
    finalise: Callable[[int, list], list],
) -> list[list]:
    """Compute the same sums as ``aggregate_blocks`` and return ``finalise(set_no, sums)`` for each training set.

    Sums are always merged on the executors, and only the final results are collected. ``set_partitions``, from
    ``find_set_partitions``, determines the number of shuffles: none if each set is in a single partition.
    """

    def aggregate_partition(
        partition_id: int, partition: Iterator[tuple]
    ) -> list[tuple]:
        local_sums = reduce(
            _add_sums, ({block[0]: summarise(block)} for block in partition), {}
        )
        return [
            ((set_no, set_partitions[set_no].index(partition_id)), arrays)
            for set_no, arrays in local_sums.items()
        ]

    n_sets = len(set_partitions)
    n_partitions = max(map(len, set_partitions))
    sums = blocks.mapPartitionsWithIndex(aggregate_partition)
    while n_partitions > 1:
        n_partitions = math.ceil(n_partitions / MAX_FAN_IN)
        rekeyed = sums.map(
            lambda pair: ((pair[0][0], pair[0][1] // MAX_FAN_IN), pair[1])
        )
        sums = rekeyed.reduceByKey(
            _add_arrays, n_sets * n_partitions, lambda key: key[0] + n_sets * key[1]
        )
    results = dict(
        collect_and_clean_shuffles(
            sums.map(lambda pair: (pair[0][0], finalise(pair[0][0], pair[1])))
        )
    )
    return [results[set_no] for set_no in range(n_sets)]


def choose_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Choose enough partitions to use the whole cluster without letting task launch overhead dominate.

    Counts above the number of cores are rounded up to a multiple of it. The count does not affect fitted models.
    """
    cores = spark.sparkContext.defaultParallelism
    min_partitions = math.ceil(n_rows / MAX_ROWS_PER_TASK)
    if min_partitions > cores:
        return cores * math.ceil(min_partitions / cores)
    return max(2, min(cores, n_rows // MIN_ROWS_PER_TASK), min_partitions)


def _add_arrays(arrays: list[np.ndarray], more: list[np.ndarray]) -> list[np.ndarray]:
    return list(map(np.add, arrays, more))


def _add_sums(sums: Sums, more: Sums) -> Sums:
    merged = {
        set_no: _add_arrays(sums[set_no], more[set_no])
        for set_no in sums.keys() & more.keys()
    }
    return {**sums, **more, **merged}


def _pack_blocks(
    set_no: int, edges: Sequence[np.ndarray] | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in _rebatch(batches, BLOCK_ROWS if edges else UNBINNED_BLOCK_ROWS):
        bagging_keys, labels, *features = table.columns
        if edges:
            columns = np.stack(
                list(map(np.searchsorted, edges, to_feature_matrix(features)))
            ).astype(np.uint8)
        else:
            columns = list(map(_dictionary_encode, features))
        block = Block(
            set_no,
            columns,
            labels.to_numpy().astype(np.uint8),
            bagging_keys.to_numpy().astype(np.uint32),
        )
        yield pa.record_batch({"block": [pickle.dumps(tuple(block))]})


def _dictionary_encode(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    encoded = column.combine_chunks().dictionary_encode(null_encoding="encode")
    dictionary = encoded.dictionary.to_numpy(zero_copy_only=False)
    return dictionary, encoded.indices.to_numpy().astype(
        np.min_scalar_type(len(dictionary))
    )


def _rebatch(batches: Iterator[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= n_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)
