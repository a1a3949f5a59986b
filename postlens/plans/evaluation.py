"""Queries that evaluate models, either from logged scores or by running the stored models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, to_date, trunc

from postlens.frames import spread, stack_rows
from postlens.jobs.drift import report_drift
from postlens.jobs.report import report_logged_run
from postlens.models import diagnostics, store
from postlens.models.permutation import permutation_importance
from postlens.models.selection import summarise_folds
from postlens.operators import metrics, score_log
from postlens.operators.adapters import union_exports
from postlens.operators.features import add_features, build_feature_table
from postlens.operators.labelling import label_posts
from postlens.operators.sampling import draw_sample
from postlens.plans.features import read_post_archive, engineer_features
from postlens.schema import KEY_COLUMN, LABEL_COLUMN
from postlens.sources.tables import read_exports, read_table
from postlens.storage import materialise, new_scratch_path

PERMUTATION_SAMPLE_SIZE = 5_000


def predict_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored model's margin, probability and predicted class for every archived post."""
    scored_df = store.load_model(spark, data_dir).score(
        engineer_features(spark, data_dir)
    )
    return scored_df.select(KEY_COLUMN, "margin", "p_high", "prediction")


def held_out_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute F1, accuracy and exact AUC from each model's logged test scores."""
    return metrics.compute_classification_metrics(
        _read_test_scores(spark, data_dir), ["model_name"]
    )


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix from each model's logged test scores."""
    return metrics.confusion_matrix(_read_test_scores(spark, data_dir), ["model_name"])


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, with averages, from each model's logged test scores."""
    return metrics.classification_report(
        _read_test_scores(spark, data_dir), ["model_name"]
    )


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve from each model's logged test scores."""
    return metrics.roc_curve(_read_test_scores(spark, data_dir), ["model_name"])


def f1_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's test F1 on each platform with more than ten scores."""
    return metrics.compute_group_f1(
        _read_test_scores(spark, data_dir), ["model_name", "platform"]
    )


def cv_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and validation metrics for each model and fold from logged scores."""
    return score_log.fold_metrics(
        _read_score_log(spark, data_dir), read_post_archive(spark, data_dir)
    )


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each logged model's cross-validation metrics and flag the best model."""
    return summarise_folds(cv_fold_metrics(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the AUC of each model and phase from quantile sketches of bounded size."""
    scores = score_log.with_true_class(
        score_log.select_valid_scores(_read_score_log(spark, data_dir)),
        read_post_archive(spark, data_dir),
    )
    return metrics.estimate_auc(scores, ["model_name", "phase"])


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with the observed HIGH rate for each stored and each logged model."""
    model_names = store.list_tree_models(spark, data_dir)
    score_rows = (
        {
            "model_name": lit(name),
            "p_high": store.load_model(spark, data_dir, name).p_high(),
        }
        for name in model_names
    )
    posts = build_feature_table(spread(read_post_archive(spark, data_dir)))
    stored_scores = posts.select(
        lit("stored").alias("origin"), LABEL_COLUMN, stack_rows(score_rows)
    )
    logged_scores = (
        _read_test_scores(spark, data_dir)
        .withColumn("origin", lit("logged"))
        .select(stored_scores.columns)
    )
    return metrics.compute_calibration(
        stored_scores.union(logged_scores), ["origin", "model_name"]
    )


def feature_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of new exports and incoming drafts from the training archive, per platform and feature."""
    exports = read_exports(spark, data_dir)
    requests = read_table(spark, data_dir, "draft_requests")
    return report_drift(
        read_post_archive(spark, data_dir),
        exports,
        requests,
        new_scratch_path(spark, "drift"),
    )


def results_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the JSON report and return it with the best logged model and its test metrics."""
    return report_logged_run(
        _read_score_log(spark, data_dir),
        read_post_archive(spark, data_dir),
        new_scratch_path(spark, "report"),
    )


def permutation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by permutation importance, measured as the drop in the stored model's F1."""
    return permutation_importance(
        engineer_features(spark, data_dir), store.load_model(spark, data_dir)
    )


def sampled_permutation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 features by permutation importance, estimated from a sample of 5,000 posts for speed."""
    sample_df = materialise(
        draw_sample(engineer_features(spark, data_dir), PERMUTATION_SAMPLE_SIZE)
    )
    return (
        permutation_importance(sample_df, store.load_model(spark, data_dir))
        .filter("is_top")
        .drop("is_top")
    )


def boosting_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored model's loss, accuracy and F1 on the archive by number of trees."""
    models = {
        name: store.load_trees(spark, data_dir, name)
        for name in store.list_tree_models(spark, data_dir)
    }
    posts = build_feature_table(spread(read_post_archive(spark, data_dir)))
    return diagnostics.loss_curves(
        posts, store.load_preprocessor(spark, data_dir), models
    )


def views_leakage_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored models trained with and without view counts, per platform."""
    models = {
        name: store.load_model(spark, data_dir, name)
        for name in (store.FULL_MODEL, store.DRAFT_MODEL)
    }
    return diagnostics.compare_models(
        build_feature_table(spread(read_post_archive(spark, data_dir))), models
    )


def backtest_on_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the stored model on newly labelled exports, per source and month."""
    posts = label_posts(union_exports(read_exports(spark, data_dir), ["fetched_at"]))
    features_df = add_features(posts).withColumn(
        "fetch_month", trunc(to_date("fetched_at"), "month")
    )
    return diagnostics.backtest(
        features_df, store.load_model(spark, data_dir), ["source_name", "fetch_month"]
    )


def _read_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_log")


def _read_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_log.get_labelled_test_scores(
        _read_score_log(spark, data_dir), read_post_archive(spark, data_dir)
    )
