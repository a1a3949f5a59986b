"""Score draft posts: predict their class, explain the prediction and recommend an edit.

Recommendations are evaluated up front: the model scores each candidate edit, and the best one is returned.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    floor,
    format_string,
    greatest,
    lit,
    max_by,
    sequence,
    struct,
    try_add,
    try_multiply,
    when,
)

from postlens.frames import constant, text_at
from postlens.functions.scores import rounded_key
from postlens.models.model import EngagementModel
from postlens.operators.attributions import sort_attributions_by_magnitude
from postlens.operators.features import add_features
from postlens.operators.requests import REQUEST_KEY, timing_flags
from postlens.schema import LABEL_COLUMN, VIEW_FEATURES

# Human-readable feature descriptions used in the response's reason text.
FEATURE_PHRASES = {
    "platform": "the platform",
    "post_type": "the post type",
    "hour_bin": "the time of day",
    "post_hour": "the posting hour",
    "post_weekday": "the weekday",
    "is_weekend": "whether it is the weekend",
    "is_peak_hour": "whether it is a peak hour",
    "has_media": "whether it has media",
    "is_video": "whether it is a video",
    "is_paid": "whether it is paid for",
    "caption_length": "the caption length",
    "hashtag_count": "the hashtag count",
    "follower_count": "the follower count",
    "log_follower_count": "the scale of the follower count",
    "log_caption_length": "the scale of the caption length",
    "video_x_peak": "whether it is a video at a peak hour",
    "paid_x_weekend": "whether it is a paid weekend post",
    "media_x_hashtag": "the use of hashtags with media",
}

# Minimum confidence for a strong or moderate verdict.
STRONG, MODERATE = 0.8, 0.6

# Minimum increase in the probability of HIGH required to recommend an edit.
MIN_GAIN = 0.01

RESPONSE_COLUMNS = (REQUEST_KEY, LABEL_COLUMN, "label", "confidence", "reason")

Edit = Mapping[str, Column | int | str]


def add_draft_features(drafts: DataFrame) -> DataFrame:
    """Add the features derived from a draft's ten fields. Views are set to 0 because drafts are unpublished."""
    return add_features(
        drafts.withColumns({**timing_flags(), "total_views": lit(0).cast("bigint")})
    )


def confidence() -> Column:
    """Return the probability of the predicted class."""
    return greatest("p_high", 1 - col("p_high"))


def add_top_features(drafts: DataFrame, model: EngagementModel) -> DataFrame:
    """Score drafts and add their top two features, ``driver_1`` and ``driver_2``, with their SHAP values."""
    attributions = sort_attributions_by_magnitude(
        tuple(name for name in model.features if name not in VIEW_FEATURES)
    )
    explained_df = model.explain(add_draft_features(drafts)).withColumn(
        "_effects", attributions
    )
    return explained_df.select(
        *drafts.columns,
        "margin",
        "p_high",
        "prediction",
        *(
            col("_effects")[rank - 1][field].alias(f"{prefix}_{rank}")
            for rank in (1, 2)
            for prefix, field in (("driver", "feature"), ("value", "shap_value"))
        ),
    )


def find_best_edit(
    drafts: DataFrame, model: EngagementModel, edits: Sequence[Edit]
) -> DataFrame:
    """Add ``sent_p_high``, ``best_p_high`` and ``edit_no``, the index of the highest-scoring edit in ``edits``.

    Each edit maps column names to new values. ``edit_no`` is -1 if no edit scores higher than the original draft.
    Ties are broken by the lowest index.
    """
    edit_idx = col("edit_no")
    edited_cols = {
        name: coalesce(
            *(
                when(edit_idx == i, edit[name])
                for i, edit in enumerate(edits)
                if name in edit
            ),
            name,
        )
        for name in drafts.columns
        if any(name in edit for edit in edits)
    }
    indices = explode(sequence(lit(-1), lit(len(edits) - 1)))
    variants_df = drafts.select(
        "*", struct(*edited_cols).alias("_sent"), indices.alias("edit_no")
    ).withColumns(edited_cols)
    scored_df = model.score(add_draft_features(variants_df)).withColumns(
        {name: col("_sent")[name] for name in edited_cols}
    )
    # Pack the margin and edit index into one ordering key so the variants can be aggregated without a sort.
    rank_key = rounded_key(col("margin")) * (len(edits) + 1) - edit_idx
    return scored_df.groupBy(*drafts.columns).agg(
        F.max(when(edit_idx == -1, col("p_high"))).alias("sent_p_high"),
        max_by("p_high", rank_key).alias("best_p_high"),
        max_by(edit_idx, rank_key).alias("edit_no"),
    )


def find_best_hours(drafts: DataFrame, model: EngagementModel) -> DataFrame:
    """Return each draft's probability of HIGH at its original posting hour and at the best of all 24 hours."""
    best_edit_df = find_best_edit(
        drafts, model, [{"post_hour": hour} for hour in range(24)]
    )
    best_hour = when(col("edit_no") >= 0, col("edit_no")).otherwise(col("post_hour"))
    return best_edit_df.select(
        REQUEST_KEY,
        "post_hour",
        col("sent_p_high").alias("p_high"),
        best_hour.alias("best_hour"),
        "best_p_high",
    )


def recommend_edits(drafts: DataFrame, model: EngagementModel) -> DataFrame:
    """Return each draft's class, label, confidence, ``verdict``, ``suggestion`` and resulting probability of HIGH."""
    edits = _candidate_edits()
    scored_df = add_top_features(
        find_best_edit(drafts, model, list(edits.values())), model
    )
    label = when(col("prediction") == 1, "HIGH").otherwise("LOW")
    strength = (
        when(confidence() >= STRONG, "Strong")
        .when(confidence() >= MODERATE, "Moderate")
        .otherwise("Weak")
    )
    phrases = constant(FEATURE_PHRASES, "map<string, string>")
    verdict = format_string(
        "%s signs of %s engagement, driven by %s (%+.2f) and %s (%+.2f).",
        strength,
        label,
        phrases[col("driver_1")],
        "value_1",
        phrases[col("driver_2")],
        "value_2",
    )
    meets_min_gain = col("best_p_high") - col("p_high") >= MIN_GAIN
    edit_message = format_string(
        "Consider %s, which would raise the chance of high engagement from %.0f%% to %.0f%%.",
        text_at(list(edits), col("edit_no")),
        col("p_high") * 100,
        col("best_p_high") * 100,
    )
    no_edit_message = "Consider publishing it as it is, since no single change would clearly improve its chances."
    return scored_df.select(
        REQUEST_KEY,
        col("prediction").alias(LABEL_COLUMN),
        label.alias("label"),
        confidence().alias("confidence"),
        verdict.alias("verdict"),
        when(meets_min_gain, edit_message)
        .otherwise(no_edit_message)
        .alias("suggestion"),
        "p_high",
        when(meets_min_gain, col("best_p_high"))
        .otherwise(col("p_high"))
        .alias("suggested_p_high"),
    )


def build_responses(drafts: DataFrame, model: EngagementModel) -> DataFrame:
    """Build one response per draft, concatenating the verdict and suggestion into ``reason``."""
    reason = concat_ws(" ", "verdict", "suggestion")
    return (
        recommend_edits(drafts, model)
        .withColumn("reason", reason)
        .select(*RESPONSE_COLUMNS)
    )


def _candidate_edits() -> dict[str, Edit]:
    """Return the edits an author can make before publishing, keyed by suggestion text, lowest cost first."""
    caption_length = col("caption_length")
    hashtag_count = col("hashtag_count")
    return {
        "posting at 09:00": {"post_hour": 9},
        "posting at 13:00": {"post_hour": 13},
        "posting at 19:00": {"post_hour": 19},
        "posting at 21:00": {"post_hour": 21},
        "posting on a Wednesday": {"post_weekday": 3},
        "posting on a Saturday": {"post_weekday": 6},
        "adding three hashtags": {"hashtag_count": try_add(hashtag_count, lit(3))},
        "using half as many hashtags": {"hashtag_count": floor(hashtag_count / 2)},
        "making it half as long": {"caption_length": ceil(caption_length / 2)},
        "making it twice as long": {
            "caption_length": try_multiply(caption_length, lit(2))
        },
        "making it a photo post": {"post_type": "Photo", "has_media": 1, "is_video": 0},
        "making it a video post": {"post_type": "Video", "has_media": 1, "is_video": 1},
        "paying to promote it": {"is_paid": 1},
    }
