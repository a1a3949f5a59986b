"""Deterministic splits, folds and samples of exact size.

Rows are ordered by a seeded hash of their key. The order is pseudorandom, independent of how the table is
stored or partitioned, and stable across task retries.
"""

import math
from collections.abc import Mapping
from fractions import Fraction
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)

from postlens.frames import collect_bounded, create_small_frame
from postlens.operators.ranks import with_running_totals
from postlens.schema import KEY_COLUMN, LABEL_COLUMN, SEED

TEST_FRACTION = 0.2
NUM_FOLDS = 5

MAX_CLASSES = 100
BUCKET_BITS = 12
COPIES_PER_ROW = 10_000


def random_sort_key(
    salt: Column | str, seed: int = SEED, key_col: str = KEY_COLUMN
) -> Column:
    """Return a sort key that is uniform over the bigint range and independent across salts."""
    return xxhash64(lit(seed), lit(salt), key_col)


def assign_folds(
    posts: DataFrame,
    num_folds: int = NUM_FOLDS,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
    key_col: str = KEY_COLUMN,
    label_col: str = LABEL_COLUMN,
) -> DataFrame:
    """Add ``split`` ("train" or "test") and ``fold`` (null for test posts). ``key_col`` must be unique.

    The test set holds ``test_fraction`` of the posts, rounded up and stratified by class. Folds differ in size
    by at most one post, overall and within each class.

    Each class's hash order is divided into consecutive ranges: the test set, then the folds. Two narrow passes
    find the boundary hashes, and posts are assigned by comparing against them. The full table is never shuffled.
    """
    sort_key = random_sort_key("split", seed, key_col)
    hashes_df = posts.select(col(label_col).alias("label"), sort_key.alias("hash"))
    bounds_desc = sorted(
        _find_fold_boundaries(hashes_df, num_folds, test_fraction),
        key=lambda bound: -bound["fold"],
    )
    fold_cases = (
        when(
            (col(label_col) == bound["label"]) & (sort_key >= bound["hash"]),
            bound["fold"],
        )
        for bound in bounds_desc
    )
    split = when(col("fold").isNull(), "test").otherwise("train")
    return posts.withColumn(
        "fold", coalesce(*fold_cases, lit(None).cast("int"))
    ).select(*posts.columns, split.alias("split"), "fold")


def assign_split(
    posts: DataFrame,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
    key_col: str = KEY_COLUMN,
    label_col: str = LABEL_COLUMN,
) -> DataFrame:
    """Add only the ``split`` column, with the same assignment as ``assign_folds``."""
    return assign_folds(posts, 1, test_fraction, seed, key_col, label_col).drop("fold")


def select_train_split(posts: DataFrame) -> DataFrame:
    """Select the posts in the training split."""
    return posts.where(col("split") == "train")


def select_test_split(posts: DataFrame) -> DataFrame:
    """Select the posts in the test split."""
    return posts.where(col("split") == "test")


def compute_split_sizes(
    class_sizes: Mapping[int, int], num_folds: int, test_fraction: float
) -> dict[int, list[int]]:
    """Return each class's test set size followed by its fold sizes."""
    n_posts = sum(class_sizes.values())
    n_test = math.ceil(n_posts * Fraction(str(test_fraction)))
    quotas = {
        label: Fraction(n_test * size, n_posts)
        for label, size in sorted(class_sizes.items())
    }
    n_unallocated = n_test - sum(map(math.floor, quotas.values()))
    rounded_up_labels = sorted(
        quotas, key=lambda label: quotas[label] % 1, reverse=True
    )[:n_unallocated]

    sizes, fold_offset = {}, 0
    for label, quota in quotas.items():
        test_size = math.floor(quota) + (label in rounded_up_labels)
        base_size, remainder = divmod(class_sizes[label] - test_size, num_folds)
        # Distribute the remainder across folds round-robin, continuing where the previous class stopped.
        sizes[label] = [
            test_size,
            *(
                base_size + ((fold - fold_offset) % num_folds < remainder)
                for fold in range(num_folds)
            ),
        ]
        fold_offset += remainder
    return sizes


def draw_sample(
    posts: DataFrame, sample_size: int, seed: int = SEED, key_col: str = KEY_COLUMN
) -> DataFrame:
    """Draw a uniform sample of exactly ``sample_size`` rows (all rows if fewer), numbered from 1 in ``draw_no``."""
    sort_key = random_sort_key("sample", seed, key_col)
    # Prefilter so that only the lowest hashes are sorted. The probability of keeping too few rows is below e^-100.
    candidate_fraction = (2 * sample_size + 400) / max(posts.count(), 1)
    if candidate_fraction < 1:
        posts = posts.where(sort_key < int((candidate_fraction - 0.5) * 2**64))
    ranked_df = with_running_totals(posts, [], [sort_key, key_col], {"draw": lit(1)})
    draw_no = col("draw_through")
    return ranked_df.where(draw_no <= sample_size).select(
        draw_no.cast("int").alias("draw_no"), *posts.columns
    )


def is_first_of_class(
    posts: DataFrame, order_col: str = KEY_COLUMN, label_col: str = LABEL_COLUMN
) -> Column:
    """Return a predicate matching the post with the lowest ``order_col`` in each class. ``order_col`` must be unique."""
    class_minimums = collect_bounded(
        posts.groupBy(label_col).agg(F.min(order_col).alias(order_col)),
        MAX_CLASSES,
        "classes",
    )
    return col(order_col).isin(class_minimums[order_col].to_pylist())


def with_content_keys(
    df: DataFrame, key_col: str = KEY_COLUMN, copies_per_row: int = COPIES_PER_ROW
) -> DataFrame:
    """Add a surrogate key to rows without an ID: a 64-bit hash of the row's content and its index among duplicates.

    Duplicates are counted and then exploded again in bounded chunks, so that a heavily duplicated row is never
    numbered by a single task.
    """
    last_index = col("_copies") - 1
    chunks_df = (
        df.groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .withColumn(
            "_first", explode(sequence(lit(0), last_index, lit(copies_per_row)))
        )
        .repartition(*df.columns, "_first")
    )
    duplicate_indices = sequence(
        "_first", least(col("_first") + (copies_per_row - 1), last_index)
    )
    row_json = to_json(struct(*df.columns))
    return chunks_df.withColumn("_copy", explode(duplicate_indices)).select(
        xxhash64(row_json, "_copy").alias(key_col), *df.columns
    )


def _find_fold_boundaries(
    hashes_df: DataFrame, num_folds: int, test_fraction: float
) -> list[dict]:
    """Return the lowest ``hash`` of each ``fold`` for each ``label``."""
    bucketed_df = hashes_df.withColumn("bucket", shiftright("hash", 64 - BUCKET_BITS))
    bucket_counts = collect_bounded(
        bucketed_df.groupBy("label", "bucket").count(),
        MAX_CLASSES << BUCKET_BITS,
        "pairs of class and hash bucket",
    ).to_pandas()
    buckets_by_label = dict(list(bucket_counts.sort_values("bucket").groupby("label")))
    sizes = compute_split_sizes(
        {
            label: int(buckets["count"].sum())
            for label, buckets in buckets_by_label.items()
        },
        num_folds,
        test_fraction,
    )

    boundary_positions = []
    for label, buckets in buckets_by_label.items():
        bucket_starts = np.concatenate([[0], buckets["count"].cumsum()])
        for fold, fold_start in enumerate(accumulate(sizes[label])):
            if fold_start < bucket_starts[-1]:
                index = np.searchsorted(bucket_starts, fold_start, side="right") - 1
                boundary_positions.append(
                    (
                        label,
                        fold,
                        int(buckets["bucket"].iloc[index]),
                        fold_start - bucket_starts[index] + 1,
                    )
                )

    schema = (
        f"label {dict(hashes_df.dtypes)['label']}, fold int, bucket bigint, place int"
    )
    ranked_df = bucketed_df.where(
        col("bucket").isin([bucket for _, _, bucket, _ in boundary_positions])
    ).withColumn(
        "place",
        row_number().over(Window.partitionBy("label", "bucket").orderBy("hash")),
    )
    boundaries_df = ranked_df.join(
        create_small_frame(hashes_df.sparkSession, boundary_positions, schema),
        ["label", "bucket", "place"],
    )
    return collect_bounded(
        boundaries_df, len(boundary_positions), "fold boundaries"
    ).to_pylist()
