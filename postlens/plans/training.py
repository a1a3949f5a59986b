"""Queries that fit models on the archive of labelled posts."""

from pyspark.sql import DataFrame, SparkSession

from postlens.frames import repartition_by_similarity, spread
from postlens.jobs.end_to_end import EndToEndRun
from postlens.jobs.explain import publish_importance
from postlens.jobs.train import save_fitted, train_best_model, train_draft_model
from postlens.models.by_platform import score_leave_one_platform_out, score_per_platform
from postlens.models.diagnostics import linear_weights
from postlens.models.model import EngagementModel, fit_model
from postlens.models.presets import LEARNERS, LOGISTIC
from postlens.models.selection import cross_validate
from postlens.models.store import load_model
from postlens.operators.attributions import compute_feature_importance, shap
from postlens.operators.sampling import assign_folds, assign_split, select_train_split
from postlens.plans.exports import unpack_exports
from postlens.plans.features import read_post_archive, engineer_features
from postlens.schema import KEY_COLUMN, LABEL_COLUMN
from postlens.storage import new_scratch_path, write_table


def training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate five classifiers, then refit, test and save the best. Return one row per classifier."""
    return train_best_model(
        read_post_archive(spark, data_dir), new_scratch_path(spark, "training")
    )


def prepublication_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the preferred model's test metrics with and without view counts, saving the latter model for drafts."""
    return train_draft_model(
        read_post_archive(spark, data_dir), new_scratch_path(spark, "prepublication")
    )


def end_to_end_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the archived CSV exports, train on them and explain the model. Return one row per platform."""
    return EndToEndRun(
        spark, unpack_exports(spark, data_dir), new_scratch_path(spark, "run")
    ).run()


def cross_validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation on five classifiers and return training and validation metrics per fold."""
    return cross_validate(assign_folds(engineer_features(spark, data_dir))).fold_metrics


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on the training set and score all posts."""
    return _fit_and_score(spark, data_dir, "logistic")


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on the training set and score all posts."""
    return _fit_and_score(spark, data_dir, "forest")


def train_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees on the training set and score all posts."""
    return _fit_and_score(spark, data_dir, "boosted")


def train_boosted_subsampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees with per-tree row and feature subsampling and score all posts."""
    return _fit_and_score(spark, data_dir, "boosted_subsampled")


def train_boosted_deep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit deep boosted trees with a maximum leaf count and score all posts."""
    return _fit_and_score(spark, data_dir, "boosted_deep")


def logistic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on the whole archive and return its weights and final objective value."""
    return linear_weights(engineer_features(spark, data_dir), LOGISTIC)


def train_per_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one logistic regression per platform and score each post with its platform's model."""
    scored = score_per_platform(
        assign_split(engineer_features(spark, data_dir)), LOGISTIC
    )
    return scored.select(
        KEY_COLUMN, "platform", LABEL_COLUMN, "split", "p_high", "prediction"
    )


def unseen_platform_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each known platform's posts using a logistic regression fitted with that platform held out."""
    scored = score_leave_one_platform_out(engineer_features(spark, data_dir), LOGISTIC)
    return scored.select(
        KEY_COLUMN, "platform", LABEL_COLUMN, "n_train", "p_high", "prediction"
    )


def model_save_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all posts with a logistic regression before and after a save/load round trip."""
    posts, fitted_model = _fit(spark, data_dir, "logistic")
    loaded_model = load_model(
        spark, save_fitted(spark, fitted_model, new_scratch_path(spark, "model"))
    )
    score_columns = fitted_model.p_high().alias(
        "p_high_fitted"
    ), loaded_model.p_high().alias("p_high_loaded")
    return posts.select(KEY_COLUMN, LABEL_COLUMN, "split", *score_columns)


def explain_trained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees and return each post's score and exact SHAP values."""
    posts, model = _fit(spark, data_dir, "boosted")
    attributions = model.explain(spread(posts))
    return attributions.select(
        KEY_COLUMN,
        LABEL_COLUMN,
        "split",
        "p_high",
        "margin",
        "base_value",
        *map(shap, model.features)
    )


def explain_trained_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a random forest, then return each post's probability and exact SHAP values.

    Also publishes the feature importances.
    """
    posts, fitted_model = _fit(spark, data_dir, "forest")
    output_path = new_scratch_path(spark, "forest")
    model = load_model(spark, save_fitted(spark, fitted_model, output_path))
    columns = (
        KEY_COLUMN,
        LABEL_COLUMN,
        "split",
        "p_high",
        "base_value",
        *map(shap, model.features),
    )
    attributions = model.explain(repartition_by_similarity(posts, model.features))
    saved_attributions = write_table(
        attributions.select(*columns), output_path, "attributions"
    )
    publish_importance(compute_feature_importance(saved_attributions), output_path)
    return saved_attributions


def _fit(
    spark: SparkSession, data_dir: str, learner: str
) -> tuple[DataFrame, EngagementModel]:
    posts = assign_split(engineer_features(spark, data_dir))
    return posts, fit_model(select_train_split(posts), LEARNERS[learner])


def _fit_and_score(spark: SparkSession, data_dir: str, learner: str) -> DataFrame:
    posts, model = _fit(spark, data_dir, learner)
    return model.score(spread(posts)).select(
        KEY_COLUMN, LABEL_COLUMN, "split", "p_high", "prediction"
    )
