"""Tests that all models, at their default sizes, outperform a views-only ranking baseline on held-out posts."""

import math

import numpy as np
import pytest

from postlens.models.presets import LEARNERS
from postlens.models.trees import LEAF
from postlens.plans import features, labels, training
from postlens.schema import KEY_COLUMN, LABEL_COLUMN, PLATFORMS
from tests.support import compute_rank_auc

# Expected (number of trees, max depth, max leaves) per learner.
SHAPES = {
    "forest": (200, 12, None),
    "boosted": (150, 5, 32),
    "boosted_subsampled": (200, 6, None),
    "boosted_deep": (200, 8, 63),
}


@pytest.fixture(scope="module", autouse=True)
def fits():
    """Cache fitted classifiers by learner, training set counts and features so that queries reuse the same fit."""
    cache = {}

    def memoise(fit):
        def cached_fit(learner, training_sets):
            cache_key = learner, tuple(
                (dataset.n_rows, dataset.n_high, dataset.features)
                for dataset in training_sets
            )
            if cache_key not in cache:
                cache[cache_key] = fit(learner, training_sets)
            return cache[cache_key]

        return cached_fit

    with pytest.MonkeyPatch.context() as patch:
        for learner_cls in set(map(type, LEARNERS.values())):
            patch.setattr(learner_cls, "fit", memoise(learner_cls.fit))
        yield cache


def get_tree_depth(tree, node=0):
    return (
        0
        if tree.feature[node] == LEAF
        else 1
        + max(get_tree_depth(tree, tree.left[node] + offset) for offset in (0, 1))
    )


@pytest.fixture(scope="module")
def archive(spark, small_data):
    split_df = features.stratified_split(spark, small_data).drop(LABEL_COLUMN)
    return (
        features.engineer_features(spark, small_data)
        .join(split_df, KEY_COLUMN)
        .toPandas()
        .set_index(KEY_COLUMN)
        .sort_index()
    )


@pytest.fixture(scope="module")
def views_auc(archive):
    return compute_rank_auc(archive[LABEL_COLUMN], archive["total_views"])


@pytest.fixture
def checked_scores(spark, small_data, archive, views_auc):
    def run_and_check_scores(query, score_column="p_high"):
        scored_pdf = (
            query(spark, small_data).toPandas().set_index(KEY_COLUMN).sort_index()
        )
        assert (
            scored_pdf[[LABEL_COLUMN, "split"]].equals(archive[[LABEL_COLUMN, "split"]])
            and scored_pdf[score_column].between(0, 1).all()
        )
        test_pdf = scored_pdf[scored_pdf["split"] == "test"]
        assert (
            compute_rank_auc(test_pdf[LABEL_COLUMN], test_pdf[score_column]) > views_auc
        )
        return scored_pdf

    return run_and_check_scores


@pytest.mark.parametrize("name", [*LEARNERS, "per_platform"])
def test_model_beats_baseline_and_has_expected_size(checked_scores, fits, name):
    scored_pdf = checked_scores(getattr(training, f"train_{name}"))
    assert (scored_pdf["prediction"] == (scored_pdf["p_high"] > 0.5)).all()
    if name in SHAPES:
        n_trees, max_depth, max_leaves = SHAPES[name]
        trees = next(
            classifiers[0].trees
            for (learner, _), classifiers in fits.items()
            if learner is LEARNERS[name]
        )
        assert (len(trees), max(map(get_tree_depth, trees)), LEARNERS[name].bins) == (
            n_trees,
            max_depth,
            255,
        )
        assert max_leaves in (None, max((tree.feature == LEAF).sum() for tree in trees))


def test_save_and_load_preserves_scores(checked_scores):
    scored_pdf = checked_scores(training.model_save_and_load, "p_high_loaded")
    assert scored_pdf["p_high_loaded"].equals(scored_pdf["p_high_fitted"])


def test_trained_model_shap_values_are_additive(checked_scores):
    shap_pdf = checked_scores(training.explain_trained_model)
    assert np.allclose(
        shap_pdf["base_value"] + shap_pdf.filter(like="shap_").sum(axis=1),
        shap_pdf["margin"],
    )
    assert np.allclose(
        shap_pdf["base_value"],
        shap_pdf.loc[shap_pdf["split"] == "train", "margin"].mean(),
    )


def test_full_forest_shap_values_are_additive(checked_scores):
    shap_pdf = checked_scores(training.explain_trained_forest)
    reconstructed_p_high = shap_pdf["base_value"] + shap_pdf.filter(like="shap_").sum(
        axis=1
    )
    assert np.allclose(reconstructed_p_high, shap_pdf["p_high"], rtol=0, atol=1e-9)
    positive_rate = shap_pdf.loc[shap_pdf["split"] == "train", LABEL_COLUMN].mean()
    assert np.allclose(
        shap_pdf["base_value"], positive_rate, rtol=0, atol=0.5 / 6_400**0.5
    )


def test_logistic_objective_beats_chance_baseline(spark, small_data, archive):
    weights_pdf = training.logistic_weights(spark, small_data).toPandas()
    assert len(weights_pdf) == 21 and (weights_pdf["n_posts"] == len(archive)).all()
    assert (weights_pdf["objective"] < 0.7 * len(archive) * math.log(2)).all()


def test_leave_one_platform_out_covers_all_known_platforms(spark, small_data, archive):
    scored_pdf = training.unseen_platform_transfer(spark, small_data).toPandas()
    platform_counts = archive["platform"].value_counts()
    assert (
        scored_pdf["platform"].value_counts().to_dict()
        == platform_counts[list(PLATFORMS)].to_dict()
    )
    assert (
        scored_pdf["n_train"]
        == len(archive) - scored_pdf["platform"].map(platform_counts)
    ).all()
    assert scored_pdf["p_high"].between(0, 1).all()


def test_cross_validation(spark, small_data, views_auc):
    folds_pdf = training.cross_validate_models(spark, small_data).toPandas()
    assert len(folds_pdf) == 50 and (folds_pdf["auc"] > views_auc).all()
    assert set(folds_pdf.groupby(["model_name", "fold"])["n_posts"].sum()) == {6_400}


def test_training_job(spark, small_data, views_auc):
    metrics_pdf = training.training_job(spark, small_data).toPandas()
    assert (
        set(metrics_pdf["model_name"]) == set(LEARNERS)
        and (metrics_pdf["cv_roc_mean"] > views_auc).all()
    )
    assert metrics_pdf.loc[metrics_pdf["is_best"], "test_auc"].item() > views_auc


def test_prepublication_job(spark, small_data, views_auc):
    auc_by_feature_set = dict(
        training.prepublication_job(spark, small_data)
        .select("feature_set", "auc")
        .collect()
    )
    assert (
        auc_by_feature_set["full"] > views_auc
        and auc_by_feature_set["prepublication"] > 0.55
    )


def test_end_to_end_job(spark, small_data):
    summary_pdf = (
        training.end_to_end_job(spark, small_data)
        .toPandas()
        .set_index("platform")
        .sort_index()
    )
    labels_by_platform = (
        labels.normalise_files_job(spark, small_data)
        .toPandas()
        .groupby("platform")[LABEL_COLUMN]
    )
    assert summary_pdf["n_posts"].tolist() == labels_by_platform.size().tolist()
    assert summary_pdf["n_high"].tolist() == labels_by_platform.sum().tolist()
    assert summary_pdf["n_test"].sum() == math.ceil(summary_pdf["n_posts"].sum() / 5)
    assert (
        summary_pdf.loc["youtube", "test_f1"] > 0.75
        and "total_views" in summary_pdf.loc["youtube", "top_feature"]
    )
