"""Model persistence, cross-validation, explanations and the jobs that use them, tested with small learners."""

import json
import time

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, when
from postlens.jobs.explain import publish_dependence
from postlens.models import store
from postlens.models.by_platform import score_leave_one_platform_out, score_per_platform
from postlens.models.logistic import LogisticLearner
from postlens.models.model import fit_model
from postlens.operators.features import build_feature_table
from postlens.operators.metrics import compute_classification_metrics
from postlens.operators.sampling import assign_folds, assign_split
from postlens.plans import evaluation, explanations, features
from postlens.schema import FEATURES, KEY_COLUMN, LABEL_COLUMN
from postlens.sources.tables import read_labelled_posts, read_table, write_posts_csv
from tests.support import assert_rows_equal, make_random_posts, collect_sorted_rows


@pytest.fixture(scope="module")
def posts(spark):
    return make_random_posts(spark, 1_001)


def flip_labels(df, condition):
    return df.withColumn(
        LABEL_COLUMN,
        when(expr(condition), 1 - col(LABEL_COLUMN)).otherwise(col(LABEL_COLUMN)),
    )


def test_spark_job_count_does_not_grow_with_platform_count(spark, posts):
    def count_jobs(n_platforms):
        features_df = build_feature_table(posts).withColumns(
            {"platform": expr(f"string({KEY_COLUMN} % {n_platforms})")}
        )
        spark.sparkContext.setJobGroup(f"{n_platforms} platforms", "")
        scored_df = score_per_platform(
            features_df.withColumn("split", lit("train")),
            LogisticLearner(max_iterations=3),
        )
        assert scored_df.where("p_high BETWEEN 0 AND 1").count() == 1_001
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(
                f"{n_platforms} platforms"
            )
        )

    assert count_jobs(200) == pytest.approx(count_jobs(5), rel=0.1)


def test_each_platform_is_scored_by_its_own_model(posts):
    platform_col = expr(
        "CASE post_id WHEN 0 THEN 'only held out' WHEN 1 THEN 'one class' ELSE platform END"
    )
    split_col = when(col(KEY_COLUMN) % 5 == 0, "test").otherwise("train")
    split_df = build_feature_table(posts).withColumns(
        {"platform": platform_col, "split": split_col}
    )
    scored_df = score_per_platform(split_df, LogisticLearner())
    twitter_df = split_df.where("platform = 'twitter'")
    expected_df = fit_model(
        twitter_df.where("split = 'train'"), LogisticLearner()
    ).score(twitter_df)
    assert_rows_equal(
        scored_df.where("platform = 'twitter'").select(KEY_COLUMN, "p_high"),
        collect_sorted_rows(expected_df.select(KEY_COLUMN, "p_high")),
    )
    held_out_row, single_class_row = scored_df.orderBy(KEY_COLUMN).take(2)
    assert (held_out_row.p_high, single_class_row.p_high) == (
        0.5,
        single_class_row[LABEL_COLUMN],
    )


def test_leave_one_platform_out_does_not_leak_held_out_labels(posts):
    features_df = build_feature_table(posts)
    twitter_filter = "platform = 'twitter'"
    baseline_df, flipped_df = (
        score_leave_one_platform_out(df, LogisticLearner(), ["twitter"])
        for df in (features_df, flip_labels(features_df, twitter_filter))
    )
    assert_rows_equal(
        baseline_df.select(KEY_COLUMN, "p_high"),
        collect_sorted_rows(flipped_df.select(KEY_COLUMN, "p_high")),
    )
    assert (
        baseline_df.first().n_train + baseline_df.count() == 1_001
        and baseline_df.count() == features_df.where(twitter_filter).count()
    )


def compute_permutation_importance(model, features_df, n_repeats=60):
    encoded_pdf = model.preprocessor.transform(features_df).toPandas()
    rng = np.random.default_rng(0)
    columns = np.ascontiguousarray(encoded_pdf[list(FEATURES)].to_numpy().T)
    labels = encoded_pdf[LABEL_COLUMN].to_numpy()

    def compute_f1(permuted_index=None):
        permuted_columns = np.array(
            [
                rng.permutation(x) if index == permuted_index else x
                for index, x in enumerate(columns)
            ]
        )
        predicted = model.classifier.predicts_high(permuted_columns)
        return 2 * (predicted * labels).sum() / (predicted.sum() + labels.sum())

    return [
        compute_f1() - np.mean([compute_f1(index) for _ in range(n_repeats)])
        for index in range(len(FEATURES))
    ]


def test_permutation_ranking_of_stored_model_matches_reference(spark, small_data):
    ranking_pdf = (
        evaluation.permutation_ranking(spark, small_data)
        .toPandas()
        .sort_values("feature_idx")
    )
    expected = compute_permutation_importance(
        store.load_model(spark, small_data),
        features.engineer_features(spark, small_data),
        20,
    )
    assert ranking_pdf["mean_drop"].tolist() == pytest.approx(
        expected, abs=0.5 / 8_000**0.5
    )
    assert ranking_pdf.set_index("feature").loc[
        "is_paid", ["mean_drop", "std_drop"]
    ].tolist() == [0, 0]
    sorted_pdf = ranking_pdf.sort_values("importance_rank")
    assert (
        sorted_pdf["mean_drop"].is_monotonic_decreasing
        and sorted_pdf["is_top"].tolist() == [True] * 15 + [False] * 5
    )


def test_sampled_permutation_ranking_approximates_full_dataset(spark, small_data):
    ranking_pdf = evaluation.sampled_permutation_ranking(spark, small_data).toPandas()
    expected = compute_permutation_importance(
        store.load_model(spark, small_data),
        features.engineer_features(spark, small_data),
        5,
    )
    assert sorted(ranking_pdf["importance_rank"]) == list(range(1, 16))
    assert ranking_pdf["mean_drop"].tolist() == pytest.approx(
        np.take(expected, ranking_pdf["feature_idx"]), abs=5_000**-0.5
    )


def test_sampled_importance_matches_mean_absolute_shap_of_sample(spark, small_data):
    sample_keys_df = features.sample_posts(spark, small_data).select(KEY_COLUMN)
    abs_shap_pdf = (
        explanations.shap_values(spark, small_data)
        .join(sample_keys_df, KEY_COLUMN)
        .toPandas()
        .filter(like="shap_")
        .abs()
    )
    expected = zip(
        range(20),
        FEATURES,
        [3_000] * 20,
        abs_shap_pdf.mean(),
        abs_shap_pdf.std(ddof=0) / 3_000**0.5,
    )
    assert_rows_equal(explanations.sampled_shap_importance(spark, small_data), expected)


def test_publish_dependence_reports_unknown_features_and_overwrites_output(
    posts, tiny_data, tmp_path
):
    points_df = publish_dependence(
        posts, tiny_data, {"post_hour": None, "likes": None}, str(tmp_path)
    )
    assert (
        points_df.where("is_automatic AND partner <> feature").count()
        == points_df.count()
        == 1_001
    )
    assert (
        publish_dependence(
            posts, tiny_data, {"Platform": "post_hour"}, str(tmp_path)
        ).count()
        == 0
    )
    assert json.loads((tmp_path / "unknown_features.json").read_text()) == ["Platform"]


def test_csv_round_trip_preserves_posts_and_assigns_unique_keys(spark, posts, tmp_path):
    edge_cases_df = posts.union(posts.limit(5)).replace("Text", ' "Text", é ')
    written_df = write_posts_csv(edge_cases_df, str(tmp_path), "posts.csv")
    loaded_df = read_labelled_posts(spark, str(tmp_path / "posts.csv"))
    assert (
        collect_sorted_rows(written_df)
        == collect_sorted_rows(loaded_df.drop(KEY_COLUMN))
        == collect_sorted_rows(edge_cases_df.drop(KEY_COLUMN))
    )
    assert (
        loaded_df.dtypes == posts.dtypes
        and loaded_df.select(KEY_COLUMN).distinct().count() == 1_006
    )
