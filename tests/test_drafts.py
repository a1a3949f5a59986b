"""Tests for draft scoring: predictions, response text and the predicted gain of suggested edits."""

import json
import re

import numpy as np
import pytest

from postlens.errors import MissingInputError
from postlens.frames import create_small_frame
from postlens.jobs.score import score_drafts
from postlens.models.classifiers import LinearClassifier
from postlens.models.drafts import (
    FEATURE_PHRASES,
    MIN_GAIN,
    recommend_edits,
    find_best_hours,
)
from postlens.models.model import EngagementModel
from postlens.models.preprocessor import Encoding, Preprocessor
from postlens.operators.requests import select_valid_drafts, validate
from postlens.plans import drafts, streams
from postlens.schema import DRAFT_FEATURES
from tests.support import assert_rows_equal, make_draft_payload, collect_sorted_rows


def make_requests_df(spark, *payloads):
    return create_small_frame(
        spark, enumerate(payloads), "request_id bigint, payload string"
    )


def make_drafts_df(spark, *payloads):
    return select_valid_drafts(validate(make_requests_df(spark, *payloads)))


def make_linear_model(**weights):
    classifier = LinearClassifier(tuple(weights.values()), 0.0, (0.0,) * len(weights))
    return EngagementModel(Preprocessor(tuple(map(Encoding, weights))), classifier)


def test_every_feature_has_unique_phrase():
    assert tuple(FEATURE_PHRASES) == DRAFT_FEATURES and len(
        set(FEATURE_PHRASES.values())
    ) == len(DRAFT_FEATURES)


def test_responses_match_margin_and_top_drivers(spark, small_data):
    responses_df = drafts.score_drafts_job(spark, small_data)
    drivers_df = drafts.draft_drivers(spark, small_data)
    for response, drivers in zip(
        sorted(responses_df.collect()), sorted(drivers_df.collect()), strict=True
    ):
        p_high = 1 / (1 + np.exp(-drivers.margin))
        assert response[:3] == (
            drivers.request_id,
            *((1, "HIGH") if p_high > 0.5 else (0, "LOW")),
        )
        assert response.confidence == pytest.approx(max(p_high, 1 - p_high))
        phrase_1 = FEATURE_PHRASES[drivers.driver_1]
        phrase_2 = FEATURE_PHRASES[drivers.driver_2]
        assert (
            f"{phrase_1} ({drivers.value_1:+.2f}) and {phrase_2} ({drivers.value_2:+.2f}). Consider "
            in response.reason
        )
    assert_rows_equal(
        streams.score_drafts_stream(spark, small_data),
        collect_sorted_rows(responses_df),
    )


def test_suggestions_vary_and_never_lower_predicted_probability(spark, small_data):
    advice_pdf = drafts.draft_advice_text(spark, small_data).toPandas()
    gain = advice_pdf["suggested_p_high"] - advice_pdf["p_high"]
    is_unchanged = advice_pdf["suggestion"].str.contains("as it is")
    assert (gain[is_unchanged] == 0).all() and (gain[~is_unchanged] >= MIN_GAIN).all()
    assert (
        advice_pdf["request_id"].is_unique
        and advice_pdf["suggestion"].str.split(",").str[0].nunique() > 5
    )


def test_recommends_edit_with_highest_gain(spark):
    model = make_linear_model(is_peak_hour=1.0, is_weekend=0.5, is_paid=-2.0)
    drafts_df = make_drafts_df(
        spark,
        make_draft_payload(post_hour=3, is_paid=1),
        make_draft_payload(),
        make_draft_payload(post_weekday=7, hashtag_count=2**63 - 1),
    )
    off_peak, weekday, optimal = sorted(recommend_edits(drafts_df, model).collect())
    assert re.match(
        r"Strong signs of LOW engagement, driven by whether it is paid for \(-2.00\)",
        off_peak.verdict,
    )
    assert re.fullmatch(
        r"Consider posting at 09:00, .* from 12% to 27%\.", off_peak.suggestion
    )
    assert (
        "Saturday" in weekday.suggestion and weekday.suggested_p_high == optimal.p_high
    )
    assert "as it is" in optimal.suggestion


def test_best_hour_tie_break_prefers_requested_hour_then_earliest(spark):
    best_hours_df = find_best_hours(
        make_drafts_df(
            spark, make_draft_payload(post_hour=19), make_draft_payload(post_hour=23)
        ),
        make_linear_model(is_peak_hour=1.0),
    )
    assert collect_sorted_rows(best_hours_df.select("post_hour", "best_hour")) == [
        (19, 19),
        (23, 8),
    ]


def test_scoring_job_quarantines_invalid_requests_and_is_idempotent(
    spark, tiny_data, tmp_path
):
    requests_df = make_requests_df(
        spark,
        make_draft_payload(platform="new"),
        make_draft_payload(platform="Twitter"),
        make_draft_payload(post_hour=99),
        None,
    )
    for _ in range(2):
        score_drafts(requests_df.union(requests_df), tiny_data, str(tmp_path))
    lines = [
        line
        for path in (tmp_path / "responses").glob("*.json")
        for line in path.read_text().splitlines()
    ]
    first_response, second_response = sorted(
        map(json.loads, lines), key=lambda response: response["request_id"]
    )
    assert first_response == {**second_response, "request_id": 0}
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert collect_sorted_rows(quarantine_df) == [
        (2, make_draft_payload(post_hour=99), "post_hour"),
        (3, None, "payload"),
    ]


def test_scoring_job_raises_when_model_is_missing(spark, tmp_path):
    with pytest.raises(MissingInputError, match="No saved model"):
        score_drafts(
            make_requests_df(spark, make_draft_payload()),
            str(tmp_path / "nowhere"),
            str(tmp_path),
        )
