"""Label posts HIGH or LOW relative to their platform's median engagement score.

Posts without engagement are dropped, followed by those above the platform's outlier cap. The median of the
remaining posts is the threshold for HIGH. Thresholds and counts are computed from a score histogram, so the posts
themselves are only scanned and never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, percentile_approx, when

from postlens.frames import create_small_frame
from postlens.operators.lookups import join_group_stats
from postlens.operators.ranks import (
    Quantile,
    compute_cumulative_counts,
    compute_exact_quantiles,
    value_counts,
)
from postlens.schema import LABEL_COLUMN, SCORE_COLUMN
from postlens.storage import materialise

CAP_QUANTILE = 0.999
SKETCH_ACCURACY = 50_000


def build_score_histogram(
    posts: DataFrame, group_cols: Sequence[str] = ("platform",)
) -> DataFrame:
    """Count posts per group and engagement score, as column ``n``."""
    return value_counts(posts, group_cols, SCORE_COLUMN)


def build_source_histogram(posts: DataFrame) -> DataFrame:
    """Materialise the score histogram by source and platform, for reuse by the thresholds and stage counts."""
    return materialise(build_score_histogram(posts, ["source_name", "platform"]))


def fit_thresholds(
    histogram: DataFrame,
    group_col: str = "platform",
    cap_quantile: float = CAP_QUANTILE,
) -> DataFrame:
    """Compute the exact ``score_cap``, ``median_score``, ``n_low`` and ``n_high`` for each group with engagement."""
    score = col(SCORE_COLUMN)
    ranked = compute_cumulative_counts(
        _filter_positive_scores(histogram), [group_col], SCORE_COLUMN, col("n")
    )
    cap = Quantile(cap_quantile)
    caps = ranked.groupBy(group_col).agg(
        count("*").alias("n_rows"),
        cap.of(score).alias("score_cap"),
        cap.below(col("n_through")).alias("n_kept"),
    )
    # The cap removes only the highest scores, so the ranks of the remaining posts are unchanged.
    median = Quantile(0.5, size="n_kept")
    n_low = median.above(col("n_through") - col("n"))
    return (
        join_group_stats(ranked, caps, [group_col])
        .groupBy(group_col)
        .agg(
            F.max("score_cap").alias("score_cap"),
            median.of(score).alias("median_score"),
            n_low.alias("n_low"),
            (F.max("n_kept") - n_low).alias("n_high"),
        )
    )


def with_thresholds(
    df: DataFrame, thresholds: DataFrame, group_col: str = "platform"
) -> DataFrame:
    """Join each group's ``score_cap`` and ``median_score``, dropping rows whose group has no thresholds."""
    group_size = (col("n_low") + col("n_high")).alias("n_rows")
    return join_group_stats(
        df,
        thresholds.select(group_col, "score_cap", "median_score", group_size),
        [group_col],
    )


def is_engaged_inlier(cap_col: str = "score_cap") -> Column:
    """Return whether the engagement score is positive and does not exceed the outlier cap."""
    return (col(SCORE_COLUMN) > 0) & (col(SCORE_COLUMN) <= col(cap_col))


def engagement_class(
    cap_col: str = "score_cap", median_col: str = "median_score"
) -> Column:
    """Return 1 at or above the median, 0 below it, and null for outliers and posts without engagement."""
    return when(
        is_engaged_inlier(cap_col), (col(SCORE_COLUMN) >= col(median_col)).cast("int")
    )


def label_posts(
    posts: DataFrame, thresholds: DataFrame | None = None, group_col: str = "platform"
) -> DataFrame:
    """Label posts, dropping outliers and posts without engagement.

    Thresholds are fitted on ``posts`` unless provided.
    """
    if thresholds is None:
        thresholds = fit_thresholds(
            build_score_histogram(posts, [group_col]), group_col
        )
    labelled = with_thresholds(posts, thresholds, group_col).select(
        *posts.columns, engagement_class().alias(LABEL_COLUMN)
    )
    return labelled.filter(col(LABEL_COLUMN).isNotNull())


def mark_outliers(
    posts: DataFrame, group_col: str = "platform", cap_quantile: float = CAP_QUANTILE
) -> DataFrame:
    """Filter to posts with engagement and add the group's ``score_cap`` and ``is_kept`` (false for outliers)."""
    histogram = _filter_positive_scores(build_score_histogram(posts, [group_col]))
    caps = compute_exact_quantiles(
        histogram, [group_col], SCORE_COLUMN, {"score_cap": cap_quantile}, col("n")
    )
    return join_group_stats(
        posts.filter(col(SCORE_COLUMN) > 0), caps, [group_col]
    ).withColumn("is_kept", is_engaged_inlier())


def label_by_group_median(posts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add each group's exact ``group_median`` and a ``group_class`` of 1 at or above it, otherwise 0."""
    medians = compute_exact_quantiles(
        posts, group_cols, SCORE_COLUMN, {"group_median": 0.5}
    )
    is_high = col(SCORE_COLUMN) >= col("group_median")
    return join_group_stats(posts, medians, group_cols).withColumn(
        "group_class", is_high.cast("int")
    )


def count_posts_by_stage(
    histogram: DataFrame, thresholds: DataFrame, sources: Sequence[str]
) -> DataFrame:
    """Count posts per source and overall ("all") after loading, engagement filtering and outlier removal.

    ``histogram`` comes from ``build_source_histogram``. Each of ``sources`` gets a row, even if it has no posts.
    """
    stages = ["n_loaded", "n_engaged", "n_kept"]
    loaded = histogram.select(
        "source_name",
        col("n").alias("n_loaded"),
        when(col(SCORE_COLUMN) > 0, col("n")).alias("n_engaged"),
    )
    inliers = (
        with_thresholds(histogram, thresholds)
        .filter(is_engaged_inlier())
        .select("source_name", col("n").alias("n_kept"))
    )
    sources_df = create_small_frame(
        histogram.sparkSession, [(source,) for source in sources], "source_name string"
    )
    return (
        loaded.unionByName(inliers, allowMissingColumns=True)
        .unionByName(sources_df, allowMissingColumns=True)
        .rollup("source_name")
        .agg(*(F.sum(stage).alias(stage) for stage in stages))
        .na.fill({"source_name": "all", **dict.fromkeys(stages, 0)})
    )


def compare_with_global_median(posts: DataFrame) -> DataFrame:
    """Count the posts per platform that would change class under a single global median."""
    histogram = materialise(build_score_histogram(posts))
    inliers = with_thresholds(histogram, fit_thresholds(histogram)).filter(
        is_engaged_inlier()
    )
    median_value = compute_exact_quantiles(
        inliers, [], SCORE_COLUMN, {"median": 0.5}, col("n")
    ).first()["median"]
    global_median = lit(median_value).cast("double")

    def count_high(median: Column) -> Column:
        return F.sum(when(col(SCORE_COLUMN) >= median, col("n")).otherwise(0))

    n_high_platform = count_high(col("median_score"))
    n_high_global = count_high(global_median)
    return inliers.groupBy("platform").agg(
        F.sum("n").alias("n_posts"),
        F.max("median_score").alias("platform_median"),
        global_median.alias("global_median"),
        n_high_platform.alias("n_high_platform"),
        n_high_global.alias("n_high_global"),
        F.abs(n_high_platform - n_high_global).alias("n_changed"),
    )


def estimate_thresholds(
    posts: DataFrame, group_col: str = "platform", cap_quantile: float = CAP_QUANTILE
) -> DataFrame:
    """Estimate each group's cap and median in one pass, using a bounded-size quantile sketch.

    Outlier removal keeps a fraction of posts between ``cap_quantile`` and 1, so the trimmed median lies between
    the ``cap_quantile / 2`` and 0.5 quantiles of the untrimmed scores. The midpoint is off by at most a quarter of
    the trimmed fraction, plus the sketch's rank error of 1 / ``SKETCH_ACCURACY``.
    """
    estimates = percentile_approx(
        SCORE_COLUMN, [cap_quantile, (1 + cap_quantile) / 4], SKETCH_ACCURACY
    )
    return (
        posts.filter(col(SCORE_COLUMN) > 0)
        .groupBy(group_col)
        .agg(
            count("*").alias("n_engaged"),
            estimates[0].alias("approx_cap"),
            estimates[1].alias("approx_median"),
        )
    )


def _filter_positive_scores(histogram: DataFrame) -> DataFrame:
    """Filter the histogram to positive scores.

    Referencing ``n`` prevents predicate pushdown below the aggregation, which would parse the input values twice.
    """
    return histogram.filter(least(SCORE_COLUMN, "n") > 0)
