"""Distributed encoding tables that scale to any number of categories and groups.

They produce the same encodings as ``Preprocessor``, but use joins instead of a size-limited column expression.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    stddev_pop,
    struct,
    when,
)

from postlens.models.preprocessor import (
    UNSEEN_CODE,
    split_columns_by_type,
    fit_imputation_values,
)
from postlens.operators.lookups import GroupStats
from postlens.operators.ranks import with_running_totals, value_counts
from postlens.schema import FEATURES
from postlens.storage import materialise

GROUP_COLUMN = "fitted_for"
GLOBAL_GROUP = ""


def fit_encoding_table(
    df: DataFrame, features: Sequence[str] = FEATURES, group: str | None = None
) -> DataFrame:
    """Fit encodings per value of the string column ``group`` (stored in ``fitted_for``), or globally if omitted.

    A string ``feature`` gets one row per ``category`` with its ``code``. A numeric feature gets a single row with
    code 0, its ``center`` and its ``spread``. ``n_rows`` is the input row count for each entry.
    """
    string_cols, numeric_cols = split_columns_by_type(df, features)
    features_df = df.select(
        _group_key(group),
        *string_cols,
        *(col(name).cast("double") for name in numeric_cols)
    )
    keys = [GROUP_COLUMN, "feature"]
    counts_df = value_counts(
        features_df.unpivot(GROUP_COLUMN, string_cols, "feature", "category"),
        keys,
        "category",
    )
    codes_df = with_running_totals(
        counts_df, keys, ["category"], {"place": lit(1)}
    ).select(
        *keys,
        (col("place_through") - 1).cast("int").alias("code"),
        "category",
        col("n").alias("n_rows")
    )
    has_variance = F.min("value") < F.max("value")
    scalers_df = (
        features_df.unpivot(GROUP_COLUMN, numeric_cols, "feature", "value")
        .groupBy(*keys)
        .agg(
            lit(0).alias("code"),
            count("*").alias("n_rows"),
            when(has_variance, avg("value")).otherwise(F.min("value")).alias("center"),
            when(has_variance, stddev_pop("value")).otherwise(1.0).alias("spread"),
        )
    )
    return materialise(codes_df.unionByName(scalers_df, allowMissingColumns=True))


def with_fill_values(
    encodings_df: DataFrame, df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Add the imputation columns ``is_mode`` and ``median_value`` to an encoding table fitted on all of ``df``."""
    fill_values, (string_cols, numeric_cols) = fit_imputation_values(
        df, features
    ), split_columns_by_type(df, features)
    mode, median = (
        coalesce(*(when(col("feature") == c, fill_values[c]) for c in cols))
        for cols in (string_cols, numeric_cols)
    )
    return encodings_df.withColumns(
        {"is_mode": col("category") == mode, "median_value": median}
    )


def encode_with_table(
    df: DataFrame,
    encodings_df: DataFrame,
    features: Sequence[str] = FEATURES,
    group: str | None = None,
) -> DataFrame:
    """Encode each feature using the encodings for the row's group, and add the group key as ``fitted_for``.

    For groups with no fitted encodings, all categories are treated as unseen and numeric values are left unscaled.
    """
    string_cols, numeric_cols = split_columns_by_type(df, features)
    encoded_df = df.select("*", _group_key(group))
    for name in string_cols:
        codes_df = encodings_df.filter(col("feature") == name).select(
            GROUP_COLUMN, "category", "code", "n_rows"
        )
        joined_df = GroupStats(
            codes_df.toDF(GROUP_COLUMN, name, "_code", "n_rows"), [GROUP_COLUMN, name]
        ).attach(encoded_df, "left")
        encoded_df = joined_df.withColumn(
            name, coalesce("_code", lit(UNSEEN_CODE)).cast("double")
        ).drop("_code")

    scaler_map = map_from_entries(
        collect_list(struct("feature", struct("center", "spread")))
    )
    scalers = encodings_df.filter(col("feature").isin(numeric_cols)).groupBy(
        GROUP_COLUMN
    )
    scalers = scalers.agg(F.max("n_rows").alias("n_rows"), scaler_map.alias("_scales"))

    def standardise(name: str) -> Column:
        scaler = col("_scales")[name]
        return coalesce(
            (col(name) - scaler["center"]) / scaler["spread"], col(name).cast("double")
        )

    encoded_df = GroupStats(scalers, [GROUP_COLUMN]).attach(encoded_df, "left")
    return encoded_df.withColumns(
        {name: standardise(name) for name in numeric_cols}
    ).drop("_scales")


def _group_key(column: str | None) -> Column:
    return (col(column) if column else lit(GLOBAL_GROUP)).alias(GROUP_COLUMN)
