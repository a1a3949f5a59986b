"""Derived features and the fitted preprocessor."""

import math

import numpy as np
import pytest

from postlens.errors import InvalidInputError
from postlens.frames import create_small_frame
from postlens.functions.posts import hour_bin, log_count
from postlens.models import preprocessor
from postlens.models.preprocessor import Preprocessor, fit_imputation_values
from postlens.models.store import load_preprocessor, save_preprocessor
from postlens.operators import lookups
from postlens.operators.features import build_feature_table
from postlens.plans import features
from postlens.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from tests.support import POSTS_SCHEMA, assert_rows_equal, evaluate, collect_sorted_rows

SCHEMA = "kind string, size double, same double"
TRAINING_ROWS = [
    ("b", 1.0, 0.1),
    ("a", 2.0, 0.1),
    ("b", 3.0, 0.1),
    ("a", 10.0, 0.1),
    (None, None, 0.1),
]


def test_hour_bins(spark):
    bins = evaluate(spark, hour_bin, [-1, 0, 5, 6, 11, 12, 17, 18, 23, 24, None], "int")
    bin_labels = [
        label
        for label in ("night", "morning", "afternoon", "evening", "unknown")
        for _ in range(2)
    ]
    assert bins == ["unknown", *bin_labels]


def test_log_count_returns_zero_for_null_and_negative_counts(spark):
    assert evaluate(spark, log_count, [None, -3, -1, 0, 9], "bigint") == [
        0,
        0,
        0,
        0,
        pytest.approx(math.log(10)),
    ]


def test_features_are_derived_before_nulls_are_filled(spark):
    nulls_df = create_small_frame(spark, [(1, *[None] * 16, 0)], POSTS_SCHEMA)
    assert collect_sorted_rows(build_feature_table(nulls_df)) == [
        (1, *["unknown"] * 3, *[0] * 17, 0)
    ]


def test_fit_imputation_values(spark):
    rows = [
        ("é", None, 1.0, None),
        ("z", None, math.nan, None),
        (None, None, 4.0, None),
    ]
    df = create_small_frame(
        spark, rows, "tied string, no_text string, number double, no_number int"
    )
    assert fit_imputation_values(df, df.columns) == {
        "tied": "z",
        "no_text": "unknown",
        "number": 2.5,
        "no_number": 0,
    }


def test_preprocessor_imputes_encodes_and_scales(spark, tmp_path):
    train_df = create_small_frame(spark, TRAINING_ROWS, SCHEMA)
    fitted = Preprocessor.fit(train_df, train_df.columns, impute=True)
    stddev = np.std([1, 2, 3, 10, 2.5])
    test_df = create_small_frame(
        spark, [("b", 3.7, 0.1), ("B", 10.0, 2.1), (None, None, None)], SCHEMA
    )
    assert_rows_equal(
        fitted.transform(test_df),
        [(1.0, 0.0, 0.0), (-1.0, 6.3 / stddev, 2.0), (0.0, -1.2 / stddev, 0.0)],
    )
    save_preprocessor(spark, fitted, str(tmp_path))
    assert load_preprocessor(spark, str(tmp_path)) == fitted


def test_fit_raises_when_category_limit_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(preprocessor, "MAX_CATEGORIES", 1)
    with pytest.raises(InvalidInputError, match="more than 1 distinct categories"):
        Preprocessor.fit(create_small_frame(spark, TRAINING_ROWS, SCHEMA), ["kind"])


def test_high_cardinality_lookup_fallback_returns_same_rows(
    spark, tiny_data, monkeypatch
):
    queries = features.fit_preprocessor, features.preprocess_train_test
    expected = [collect_sorted_rows(query(spark, tiny_data)) for query in queries]
    monkeypatch.setattr(preprocessor, "MAX_CATEGORIES", 1)
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 3)
    for query, rows in zip(queries, expected):
        assert_rows_equal(query(spark, tiny_data), rows)


def test_design_matrix_uses_only_training_set_statistics(spark, small_data):
    design_pdf = (
        features.preprocess_train_test(spark, small_data)
        .toPandas()
        .set_index("post_id")
    )
    raw_pdf = (
        features.engineer_features(spark, small_data)
        .toPandas()
        .set_index("post_id")
        .loc[design_pdf.index]
    )
    train_pdf = raw_pdf[design_pdf["split"] == "train"]
    for name in CATEGORICAL_FEATURES:
        codes = {
            category: code for code, category in enumerate(sorted(set(train_pdf[name])))
        }
        assert design_pdf[name].tolist() == [
            codes.get(category, -1) for category in raw_pdf[name]
        ]
    for name in NUMERIC_FEATURES:
        assert np.allclose(
            design_pdf[name],
            (raw_pdf[name] - train_pdf[name].mean()) / train_pdf[name].std(ddof=0),
        )
