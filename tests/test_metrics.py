"""Classification metrics on cases with known answers, and the published run report."""

import json

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from postlens.frames import create_small_frame
from postlens.operators import metrics
from postlens.operators.score_log import select_valid_scores, with_true_class
from postlens.plans import evaluation
from postlens.sources.tables import read_table
from tests.support import assert_rows_equal, compute_rank_auc, collect_sorted_rows

SCHEMA = "model string, engagement_class int, p_high double"


def make_predictions_df(spark, labels, scores):
    return create_small_frame(
        spark, [("m", *pair) for pair in zip(labels, scores)], SCHEMA
    )


def test_auc_ties_get_half_credit_and_score_at_threshold_predicts_low(
    spark, many_slices
):
    predictions_df = make_predictions_df(
        spark, [1, 1, 0, 1, 0, 0], [0.9, 0.8, 0.8, 0.5, 0.3, 0.1]
    )
    assert_rows_equal(
        metrics.compute_classification_metrics(predictions_df),
        [(6, 2 / 3, 2 / 3, 7.5 / 9)],
    )


def test_auc_matches_mllib(spark, many_slices):
    rng = np.random.default_rng(0)
    scores = rng.random(3_000).round(2)
    predictions_df = make_predictions_df(
        spark, (rng.random(3_000) < scores).astype(int), scores
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="p_high", labelCol="engagement_class", numBins=0
    )
    assert metrics.compute_classification_metrics(
        predictions_df
    ).first().auc == pytest.approx(evaluator.evaluate(predictions_df), abs=1e-12)


def test_metrics_handle_single_class_input(spark):
    predictions_df = make_predictions_df(spark, [0, 0], [0.1, 0.2])
    assert collect_sorted_rows(
        metrics.compute_classification_metrics(predictions_df)
    ) == [(2, 0.0, 1.0, None)]
    assert collect_sorted_rows(metrics.estimate_auc(predictions_df, ["model"])) == [
        ("m", 2, 0, None)
    ]
    assert collect_sorted_rows(metrics.confusion_matrix(predictions_df)) == [
        (0, 0, 2),
        (0, 1, 0),
        (1, 0, 0),
        (1, 1, 0),
    ]
    assert ("1", 0.0, 0.0, 0.0, 0) in collect_sorted_rows(
        metrics.classification_report(predictions_df)
    )
    assert {row.tpr for row in metrics.roc_curve(predictions_df).collect()} == {None}


def test_classification_report_for_known_confusion_matrix(spark):
    counts_df = create_small_frame(
        spark,
        [(0, 0.1, 60), (0, 0.9, 20), (1, 0.1, 10), (1, 0.9, 30)],
        "y int, p_high double, n int",
    )
    predictions_df = counts_df.selectExpr(
        "y AS engagement_class", "p_high", "explode(sequence(1, n))"
    )
    expected = [
        ("0", 6 / 7, 0.75, 0.8, 80),
        ("1", 0.6, 0.75, 2 / 3, 40),
        ("accuracy", None, None, 0.75, 120),
        ("macro avg", 51 / 70, 0.75, 11 / 15, 120),
        ("weighted avg", 27 / 35, 0.75, 34 / 45, 120),
    ]
    assert_rows_equal(metrics.classification_report(predictions_df), expected)


def test_group_f1_excludes_groups_of_ten_or_fewer_rows(spark):
    predictions_df = create_small_frame(
        spark, [("ten", 1, 0.9)] * 10 + [("eleven", 1, 0.9)] * 11, SCHEMA
    )
    assert collect_sorted_rows(metrics.compute_group_f1(predictions_df, ["model"])) == [
        ("eleven", 11, 1.0)
    ]


def test_roc_curve_drops_intermediate_collinear_points(spark, many_slices):
    roc_df = metrics.roc_curve(
        make_predictions_df(
            spark, [1, 1, 1, 0, 0, 1, 0, 0], [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2]
        )
    )
    points = [
        (0, None, 0, 0),
        (1, 0.9, 0, 1),
        (2, 0.7, 0, 3),
        (3, 0.5, 2, 3),
        (4, 0.4, 2, 4),
        (5, 0.2, 4, 4),
    ]
    assert_rows_equal(
        roc_df, [(*point, point[2] / 4, point[3] / 4) for point in points]
    )


@pytest.mark.parametrize("size", [7, 200_000])
@pytest.mark.parametrize(
    "squeeze",
    [np.asarray, lambda p: 0.5 + p * 1e-9, lambda p: p**40, lambda p: p.round(1)],
)
def test_approximate_auc_is_accurate_across_score_distributions(spark, size, squeeze):
    rng = np.random.default_rng(1)
    probabilities = rng.random(size)
    labels = (rng.random(size) < probabilities).astype(int)
    scores = squeeze(probabilities)
    [(_, n_low, n_high, auc)] = collect_sorted_rows(
        metrics.estimate_auc(
            make_predictions_df(spark, labels, scores).repartition(8), ["model"]
        )
    )
    assert (n_low, n_high) == (size - labels.sum(), labels.sum())
    assert auc == pytest.approx(compute_rank_auc(labels, scores), abs=0.0012)


def test_approximate_auc_is_close_to_exact_auc_on_score_log(spark, small_data):
    score_log_df, posts_df = (
        read_table(spark, small_data, name) for name in ("score_log", "labelled_posts")
    )
    exact_metrics = collect_sorted_rows(
        metrics.compute_classification_metrics(
            with_true_class(select_valid_scores(score_log_df), posts_df),
            ["model_name", "phase"],
        )
    )
    for (*_, n_low, n_high, auc), row in zip(
        collect_sorted_rows(evaluation.approx_roc_auc(spark, small_data)),
        exact_metrics,
        strict=True,
    ):
        assert n_low + n_high == row[2] and auc == pytest.approx(row[-1], abs=0.0012)
