"""Summarise per-post attributions into feature importances and data for the standard SHAP plots.

Every operator takes the output of ``EngagementModel.explain``, which has a raw column, an ``encoded_<name>``
column and a ``shap_<name>`` column for each feature.
"""

import math
from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    spark_partition_id,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from postlens.frames import stack_rows, text_at
from postlens.functions.scores import rounded_key, sum_columns
from postlens.operators.lookups import join_group_stats
from postlens.operators.ranks import (
    compute_exact_quantiles,
    rank_features,
    with_running_totals,
)
from postlens.schema import (
    CATEGORICAL_FEATURES,
    KEY_COLUMN,
    LABEL_COLUMN,
    NUMERIC_FEATURES,
)
from postlens.storage import materialise

TOP_FEATURES = 15
WATERFALL_BARS = 12
COLOUR_RANGE = {"lowest": 0.05, "highest": 0.95}
MAX_WINDOW_ROWS = 50

# Target number of points sorted per task, regardless of input size. Each point carries all of its post's features.
POINTS_PER_SLICE = 100_000

# Maps each dependence plot feature to the interaction feature that colours its points.
DEPENDENCE_PARTNERS = {"post_hour": "is_peak_hour", "log_total_views": "is_video"}

# Features shown in the platform comparison, and features derived from the posting hour.
COMPARED_FEATURES = NUMERIC_FEATURES[:12]
HOUR_FEATURES = ("hour_bin", "post_hour", "is_peak_hour", "video_x_peak")


def shap(feature: str) -> Column:
    """Return the SHAP value column for ``feature``."""
    return col(f"shap_{feature}")


def encoded(feature: str) -> Column:
    """Return the encoded value column for ``feature``."""
    return col(f"encoded_{feature}")


def get_explained_features(shap_df: DataFrame) -> tuple[str, ...]:
    """Return the features that have SHAP columns, in the model's feature order."""
    return tuple(
        name.removeprefix("shap_")
        for name in shap_df.columns
        if name.startswith("shap_")
    )


@cache
def sort_attributions_by_magnitude(features: tuple[str, ...]) -> Column:
    """Build an array of structs with each row's ``feature``, ``encoded_value`` and ``shap_value``.

    Entries are sorted by descending absolute SHAP value, with ties broken by feature index.
    """
    entries = (
        struct(
            (-rounded_key(F.abs(shap(name)))).alias("weakness"),
            lit(index).alias("feature_idx"),
            lit(name).alias("feature"),
            encoded(name).alias("encoded_value"),
            shap(name).alias("shap_value"),
        )
        for index, name in enumerate(features)
    )
    return sort_array(array(*entries))


def compute_feature_importance(
    shap_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_posts``, ``mean_abs_shap``, its ``std_error``, ``mean_shap`` and rank per group and feature."""
    features = get_explained_features(shap_df)
    stats_template = "named_struct('size', avg(abs(`{0}`)), 'spread', stddev_pop(abs(`{0}`)), 'mean', avg(`{0}`))"
    stats = expr(
        f"array({', '.join(stats_template.format(f'shap_{name}') for name in features)})"
    )
    groups = (
        shap_df.groupBy(*group_cols)
        .agg(count("*").alias("n_posts"), stats.alias("each"))
        .filter("n_posts > 0")
    )
    means = groups.select("*", posexplode("each").alias("feature_idx", "one")).select(
        *group_cols,
        "feature_idx",
        text_at(features, col("feature_idx")).alias("feature"),
        "n_posts",
        col("one.size").alias("mean_abs_shap"),
        (col("one.spread") / sqrt("n_posts")).alias("std_error"),
        col("one.mean").alias("mean_shap"),
    )
    return rank_features(means, group_cols, rounded_key(col("mean_abs_shap")))


def platform_comparison(
    shap_df: DataFrame, features: Sequence[str] = COMPARED_FEATURES
) -> DataFrame:
    """Compute the mean absolute SHAP value of ``features`` per platform."""
    importance = compute_feature_importance(shap_df, ["platform"]).filter(
        col("feature").isin(*features)
    )
    return importance.select("platform", "feature", "n_posts", "mean_abs_shap")


def compute_hourly_profile(shap_df: DataFrame) -> DataFrame:
    """Compute the observed and predicted HIGH rates and the mean hour attribution per platform and hour."""
    return shap_df.groupBy("platform", "post_hour").agg(
        count("*").alias("n_posts"),
        avg(LABEL_COLUMN).alias("high_share"),
        avg("p_high").alias("mean_p_high"),
        avg(sum_columns(map(shap, HOUR_FEATURES))).alias("mean_hour_effect"),
    )


def build_beeswarm_points(
    shap_df: DataFrame, ranking: DataFrame, top_n: int = TOP_FEATURES
) -> DataFrame:
    """Build beeswarm points for the ``top_n`` features in ``ranking``, with values clipped to the colour range.

    ``shap_df`` is read more than once, so it should be materialised.
    """
    top_features = (
        ranking.filter(col("importance_rank") <= top_n)
        .select("feature", "importance_rank")
        .collect()
    )
    entries = (
        {
            "feature": lit(name),
            "importance_rank": lit(rank),
            "shap_value": shap(name),
            "encoded_value": encoded(name),
        }
        for name, rank in top_features or [(get_explained_features(shap_df)[0], 1)]
    )
    points = shap_df.select(KEY_COLUMN, stack_rows(entries))
    colour_bounds = compute_exact_quantiles(
        points, ["feature"], "encoded_value", COLOUR_RANGE
    )
    clipped = least(greatest("encoded_value", "lowest"), "highest")
    return join_group_stats(points, colour_bounds, ["feature"]).select(
        KEY_COLUMN,
        "feature",
        "importance_rank",
        "shap_value",
        "encoded_value",
        clipped.alias("clipped_value"),
    )


def build_waterfall_bars(shap_df: DataFrame, n_bars: int = WATERFALL_BARS) -> DataFrame:
    """Build ``n_bars`` waterfall rows per post, from base value to margin. The last sums the remaining effects."""
    effects = sort_attributions_by_magnitude(get_explained_features(shap_df))
    bars = (
        shap_df.select(KEY_COLUMN, LABEL_COLUMN, "base_value", effects.alias("effects"))
        .withColumn("sizes", col("effects.shap_value"))
        .select(
            "*", posexplode(F.slice("effects", 1, n_bars)).alias("position", "effect")
        )
        .withColumn("bar_no", col("position") + 1)
    )
    is_other = col("bar_no") == n_bars
    effect = col("effect")
    n_cumulative_effects = when(is_other, size("sizes")).otherwise(col("bar_no"))

    def sum_slice(initial: Column, start: int, length: Column) -> Column:
        return aggregate(
            F.slice("sizes", start, length), initial, lambda acc, x: acc + x
        )

    return bars.select(
        KEY_COLUMN,
        "bar_no",
        LABEL_COLUMN,
        when(is_other, "other").otherwise(effect["feature"]).alias("feature"),
        when(~is_other, effect["encoded_value"]).alias("encoded_value"),
        when(is_other, sum_slice(lit(0.0), n_bars, size("sizes")))
        .otherwise(effect["shap_value"])
        .alias("contribution"),
        sum_slice(col("base_value"), 1, n_cumulative_effects).alias("running_margin"),
    )


def dependence(
    shap_df: DataFrame, interaction_features: Mapping[str, str] = DEPENDENCE_PARTNERS
) -> DataFrame:
    """Build one dependence plot point per post and feature: its value, SHAP value and interaction feature value.

    Categorical features have only an encoded value; their raw value is null.
    """

    def raw_value(name: str) -> Column:
        return (lit(None) if name in CATEGORICAL_FEATURES else col(name)).cast("double")

    points = (
        {
            "feature": lit(feature),
            "partner": lit(interaction_feature),
            "raw_value": raw_value(feature),
            "encoded_value": encoded(feature),
            "shap_value": shap(feature),
            "partner_raw_value": raw_value(interaction_feature),
            "partner_encoded_value": encoded(interaction_feature),
        }
        for feature, interaction_feature in interaction_features.items()
    )
    return shap_df.select(KEY_COLUMN, stack_rows(points))


def compute_interaction_strengths(
    shap_df: DataFrame, features: Sequence[str] = tuple(DEPENDENCE_PARTNERS)
) -> DataFrame:
    """Estimate how strongly each of ``features`` interacts with every other feature; ``is_chosen`` marks the strongest.

    Posts are sorted by feature value and split into small windows in which the feature is nearly constant. Any
    remaining variation in its SHAP value comes from interactions, so the strength is the absolute correlation
    between that SHAP value and the other feature, summed over the windows.
    """
    candidates = get_explained_features(shap_df)
    points = shap_df.select(
        KEY_COLUMN,
        array(*map(encoded, candidates)).alias("others"),
        stack_rows(
            {"feature": lit(name), "value": encoded(name), "effect": shap(name)}
            for name in features
        ),
    )
    # Derive row numbers from partition sizes, since a window function would shuffle and buffer these wide rows again.
    partitioned = _range_partition_points(
        materialise(points), shap_df.count() * len(features)
    )
    sizes = partitioned.groupBy("feature", "slice").agg(
        count("*").alias("n"), F.max("place").alias("last_place")
    )
    end_offsets = with_running_totals(sizes, ["feature"], ["slice"], {"row": col("n")})
    row_number = col("row_through") - (col("last_place") - col("place"))
    ranked = partitioned.join(broadcast(end_offsets), ["feature", "slice"]).withColumn(
        "row_no", row_number
    )
    window_id = expr(
        f"(row_no - 1) div least({MAX_WINDOW_ROWS}, greatest(1, row_total div 10))"
    )
    pairs = ranked.select(
        "feature",
        window_id.alias("run"),
        "effect",
        posexplode("others").alias("partner_idx", "other"),
    )

    both_vary = (
        least(F.max("effect") - F.min("effect"), F.max("other") - F.min("other"))
        >= 1e-9
    )
    correlation = try_divide(
        covar_pop("effect", "other"), stddev_pop("effect") * stddev_pop("other")
    )
    rank_window = Window.partitionBy("feature").orderBy(
        rounded_key(col("strength"), 6).desc(), "partner_idx"
    )
    return (
        pairs.groupBy("feature", "partner_idx", "run")
        .agg(when(both_vary, F.abs(correlation)).otherwise(0.0).alias("strength"))
        .groupBy("feature", "partner_idx")
        .agg(
            text_at(candidates, col("partner_idx")).alias("partner"),
            F.sum("strength").alias("strength"),
        )
        .filter(col("partner") != col("feature"))
        .select(
            "feature",
            "partner",
            "strength",
            (F.row_number().over(rank_window) == 1).alias("is_chosen"),
        )
    )


def find_strongest_interactions(
    shap_df: DataFrame, features: Sequence[str] = tuple(DEPENDENCE_PARTNERS)
) -> dict[str, str]:
    """Map each of ``features`` to its strongest interaction feature, or to itself if there are no posts."""
    if not features:
        return {}
    strongest = (
        compute_interaction_strengths(shap_df, features)
        .filter("is_chosen")
        .select("feature", "partner")
    )
    return {name: name for name in features} | dict(strongest.collect())


def _range_partition_points(points: DataFrame, n_points: int) -> DataFrame:
    """Range-partition and sort the points by feature, value and key, then materialise them.

    ``slice`` is the partition ID, and ``place`` is a row ID that is consecutive within each partition.
    """
    sort_cols = ["feature", "value", KEY_COLUMN]
    n_partitions = max(
        points.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_points / POINTS_PER_SLICE),
    )
    sorted_points = points.repartitionByRange(
        n_partitions, *sort_cols
    ).sortWithinPartitions(*sort_cols)
    indexed = sorted_points.withColumns(
        {"slice": spark_partition_id(), "place": monotonically_increasing_id()}
    )
    return materialise(indexed.drop("value", KEY_COLUMN))
