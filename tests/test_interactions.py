"""Tests that interaction strengths match a reference regardless of partitioning and that partition size stays bounded."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from postlens.frames import create_small_frame
from postlens.operators import attributions, ranks
from postlens.storage import materialise
from tests.support import assert_rows_equal

FEATURES = ("a", "b", "c")
COLUMNS = [f"{prefix}_{name}" for prefix in ("encoded", "shap") for name in FEATURES]
SCHEMA = ", ".join(["post_id bigint", *(f"{name} double" for name in COLUMNS)])


def make_shap_rows(n_posts):
    """Generate SHAP rows skewed on ``a``, with a null ID in the first row, some null values and some duplicates."""
    rng, rows = np.random.default_rng(n_posts), []
    for index, post_id in enumerate(rng.permutation(n_posts).tolist()):
        a = None if index % 41 == 5 else float(rng.choice(3, p=[0.1, 0.8, 0.1]))
        rows.append((post_id if index else None, a, *rng.normal(size=5).tolist()))
    return rows + rows[1::7]


def compute_interaction_strength(rows, feature, partner):
    """Sum absolute correlations over bins of sorted rows. Nulls sort first and are excluded separately per statistic."""
    feature_index = 1 + FEATURES.index(feature)
    partner_index = 1 + FEATURES.index(partner)
    matrix = np.array(rows, float)
    matrix = matrix[
        np.lexsort(np.nan_to_num(matrix[:, [0, feature_index]], nan=-1e9).T)
    ]
    bin_size = min(50, max(1, len(rows) // 10))
    total = 0.0
    for bin_rows in np.split(matrix, range(bin_size, len(rows), bin_size)):
        shap_values = bin_rows[:, feature_index + len(FEATURES)]
        is_not_null = ~np.isnan(bin_rows[:, partner_index])
        partner_values = bin_rows[is_not_null, partner_index]
        if (
            len(partner_values)
            and min(np.ptp(shap_values), np.ptp(partner_values)) >= 1e-9
        ):
            total += abs(
                np.cov(shap_values[is_not_null], partner_values, bias=True)[0, 1]
                / (shap_values.std() * partner_values.std())
            )
    return total


@pytest.mark.parametrize("size", [0, 1, 3, 60, 1_003])
def test_bins_span_partitions_with_nulls_and_duplicates(spark, monkeypatch, size):
    monkeypatch.setattr(attributions, "POINTS_PER_SLICE", 40, raising=False)
    rows = make_shap_rows(size)
    strengths_df = attributions.compute_interaction_strengths(
        create_small_frame(spark, rows, SCHEMA), ["a", "b"]
    )
    pairs = [
        (feature, partner)
        for feature in "ab"
        for partner in FEATURES
        if rows and partner != feature
    ]
    assert_rows_equal(
        strengths_df.drop("is_chosen"),
        [(*pair, compute_interaction_strength(rows, *pair)) for pair in pairs],
    )


@pytest.mark.parametrize("n_posts", [10_000, 40_000])
def test_partition_size_stays_bounded_as_input_grows(spark, monkeypatch, n_posts):
    max_partition_sizes = []

    def materialise_spy(df):
        materialised_df = materialise(df)
        max_partition_sizes.append(
            materialised_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        return materialised_df

    monkeypatch.setattr(attributions, "POINTS_PER_SLICE", 1_000, raising=False)
    for module in (attributions, ranks):
        monkeypatch.setattr(module, "materialise", materialise_spy)
    posts_df = spark.range(0, n_posts, numPartitions=n_posts // 1_000).toDF("post_id")
    constant_df = posts_df.withColumns({name: lit(1.0) for name in COLUMNS})
    assert attributions.find_strongest_interactions(constant_df, ["a"]) == {"a": "b"}
    assert max(max_partition_sizes) < 2_000
