"""Measure feature drift between new posts and a model's training data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, try_divide, when

from postlens.frames import stack_rows, union_all
from postlens.operators.ranks import with_running_totals
from postlens.schema import CATEGORICAL_FEATURES, FEATURES

COMPARED_FEATURES = tuple(name for name in FEATURES if name != "platform")


def feature_drift(
    train_df: DataFrame, populations: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare each population's available features with the training data for the same platform.

    ``distance`` is the Kolmogorov-Smirnov statistic for numeric features and the total variation distance for
    categorical features; it is null for a platform without training rows. ``n_outside`` counts rows with values
    outside the training range or with unseen categories. Rows are pre-aggregated by value before shuffling or ranking.
    """
    n, zero = col("n"), lit(0)
    baseline = _count_feature_values(train_df, COMPARED_FEATURES).withColumn(
        "population", explode(lit(list(populations)))
    )
    histograms = [baseline.withColumns({"old": n, "new": zero})]
    for name, df in populations.items():
        counts = _count_feature_values(
            df, [feature for feature in COMPARED_FEATURES if feature in df.columns]
        )
        histograms.append(
            counts.withColumns({"population": lit(name), "old": zero, "new": n})
        )

    keys = ["population", "platform", "feature"]
    value_cols = ["category", "whole", "real"]
    merged = (
        union_all(histograms)
        .groupBy(*keys, *value_cols)
        .agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    )
    ranked = with_running_totals(
        merged, keys, value_cols, {"old": col("old"), "new": col("new")}
    ).filter("new_total > 0")

    is_categorical = col("feature").isin(*CATEGORICAL_FEATURES)
    frequency_diff = F.abs(
        col("new") / col("new_total") - try_divide("old", "old_total")
    )
    cdf_diff = F.abs(
        col("new_through") / col("new_total") - try_divide("old_through", "old_total")
    )
    is_outside = (col("old") == 0) & (
        is_categorical | col("old_through").isin(0, col("old_total"))
    )
    return ranked.groupBy(*keys).agg(
        F.max("new_total").alias("n_rows"),
        F.max("old_total").alias("n_training"),
        when(is_categorical, F.sum(frequency_diff) / 2)
        .otherwise(F.max(cdf_diff))
        .alias("distance"),
        F.sum(when(is_outside, col("new")).otherwise(0)).alias("n_outside"),
    )


def _count_feature_values(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count rows per platform, feature and value.

    Each data type has its own value column, since casting to double could merge distinct large integers.
    """
    types = {"category": "string", "whole": "bigint", "real": "double"}
    dtypes = dict(df.dtypes)

    def build_feature_row(feature: str) -> dict:
        value_type = (
            dtypes[feature] if dtypes[feature] in ("string", "double") else "bigint"
        )
        values = {
            name: (col(feature) if dtype == value_type else lit(None)).cast(dtype)
            for name, dtype in types.items()
        }
        return {"feature": lit(feature), **values}

    unpivoted = df.select("platform", stack_rows(map(build_feature_row, features)))
    return unpivoted.groupBy(unpivoted.columns).agg(count("*").alias("n"))
