"""Queries that explain the stored models' predictions for the archived posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from postlens.functions.scores import sum_columns
from postlens.jobs.explain import publish_dependence, explain_model, explain_posts
from postlens.models.store import load_linear_weights, load_model
from postlens.operators import attributions
from postlens.operators.attributions import shap
from postlens.operators.sampling import draw_sample, is_first_of_class
from postlens.plans.features import SAMPLE_SIZE, read_post_archive, engineer_features
from postlens.schema import FEATURES, KEY_COLUMN, LABEL_COLUMN
from postlens.storage import new_scratch_path, materialise_as_parquet

TOP_FEATURES_PER_GROUP = 5

# Maps each feature to its interaction feature. Covers each case: an explicit, a missing and an unknown
# interaction feature, and an unknown main feature.
CHOSEN_FEATURES = {
    "hashtag_count": "platform",
    "total_views": None,
    "platform": "total_likes",
    "total_likes": "is_video",
}


def explain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored model's feature importances and chart data, and return the importances."""
    importance_df = explain_model(
        read_post_archive(spark, data_dir), data_dir, new_scratch_path(spark, "explain")
    )
    return importance_df.select(
        "feature_idx", "feature", "n_posts", "mean_abs_shap", "importance_rank"
    )


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each post's margin into the base value and 20 exact SHAP values."""
    return _explain_archive(spark, data_dir).select(
        KEY_COLUMN, "base_value", "margin", *map(shap, FEATURES)
    )


def shap_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's SHAP value and feature value for the 15 most important features."""
    explained_df = materialise_as_parquet(
        _explain_archive(spark, data_dir), "explained"
    )
    return attributions.build_beeswarm_points(
        explained_df, attributions.compute_feature_importance(explained_df)
    )


def shap_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build twelve waterfall bars from the base value to each post's margin, flagging one example post per class."""
    is_exemplar = is_first_of_class(read_post_archive(spark, data_dir))
    return attributions.build_waterfall_bars(
        _explain_archive(spark, data_dir)
    ).withColumn("is_exemplar", is_exemplar)


def shap_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHAP dependence points for posting hour and view count, each paired with an interaction feature."""
    return attributions.dependence(_explain_archive(spark, data_dir))


def shap_auto_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure which features interact most strongly with posting hour and with view count."""
    return attributions.compute_interaction_strengths(_explain_archive(spark, data_dir))


def shap_auto_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``shap_dependence`` points, pairing each feature with its strongest interaction feature."""
    explained_df = materialise_as_parquet(
        _explain_archive(spark, data_dir), "explained"
    )
    return attributions.dependence(
        explained_df, attributions.find_strongest_interactions(explained_df)
    )


def chosen_dependence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish dependence points for ``CHOSEN_FEATURES``, auto-selecting any missing or unknown interaction feature."""
    return publish_dependence(
        read_post_archive(spark, data_dir),
        data_dir,
        CHOSEN_FEATURES,
        new_scratch_path(spark, "dependence"),
    )


def shap_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the SHAP importance of the first twelve numeric features across platforms."""
    return attributions.platform_comparison(_explain_archive(spark, data_dir))


def shap_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most important features per platform and true class, with their signed mean SHAP values."""
    importance_df = attributions.compute_feature_importance(
        _explain_archive(spark, data_dir), ["platform", LABEL_COLUMN]
    )
    top_features_df = importance_df.filter(
        col("importance_rank") <= TOP_FEATURES_PER_GROUP
    )
    return top_features_df.select(
        "platform",
        LABEL_COLUMN,
        "importance_rank",
        "feature",
        "mean_abs_shap",
        "mean_shap",
    )


def shap_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed HIGH rate and the SHAP attribution of the posting hour, per platform and hour."""
    return attributions.compute_hourly_profile(_explain_archive(spark, data_dir))


def sampled_shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate feature importances with standard errors from a sample of 3,000 posts."""
    sample_df = draw_sample(engineer_features(spark, data_dir), SAMPLE_SIZE)
    importance_df = attributions.compute_feature_importance(
        load_model(spark, data_dir).explain(sample_df)
    )
    return importance_df.select(
        "feature_idx",
        "feature",
        col("n_posts").alias("n_sampled"),
        "mean_abs_shap",
        "std_error",
    )


def linear_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each post's attributions under the stored linear model, using the feature means as the baseline."""
    posts = engineer_features(spark, data_dir)
    explained_df = load_linear_weights(spark, data_dir, posts).explain(posts)
    return explained_df.select(
        KEY_COLUMN,
        sum_columns(map(shap, FEATURES)).alias("margin_shift"),
        *map(shap, FEATURES)
    )


def _explain_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return explain_posts(
        read_post_archive(spark, data_dir), load_model(spark, data_dir)
    )
