"""Derive model features from the post columns. The transforms are stateless, so they also work on streams."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, try_multiply

from postlens.frames import require_columns
from postlens.functions.posts import hour_bin, log_count
from postlens.schema import FEATURES, KEY_COLUMN, LABEL_COLUMN, STORED_FEATURES, UNKNOWN

# Heavy-tailed counts that also get a log-transformed feature.
LOG_TRANSFORM_COLUMNS = ("total_views", "follower_count", "caption_length")

# Interaction features, each the product of two columns.
INTERACTIONS = {
    "video_x_peak": ("is_video", "is_peak_hour"),
    "paid_x_weekend": ("is_paid", "is_weekend"),
    "media_x_hashtag": ("has_media", "hashtag_count"),
}


def add_features(posts: DataFrame) -> DataFrame:
    """Add the seven derived features, then fill missing values in all 20 features. Other columns pass through."""
    require_columns(posts, STORED_FEATURES, "post table")
    return fill_nulls_by_type(posts.withColumns(_build_derived_features()), FEATURES)


def fill_nulls_by_type(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace null strings with "unknown" and null or NaN numbers with 0."""
    return df.na.fill(UNKNOWN, list(columns)).na.fill(0, list(columns))


def build_feature_table(posts: DataFrame) -> DataFrame:
    """Return the key, the 20 features and the label for each labelled post."""
    require_columns(posts, [KEY_COLUMN, LABEL_COLUMN], "post table")
    return add_features(posts).select(KEY_COLUMN, *FEATURES, LABEL_COLUMN)


@cache
def _build_derived_features() -> dict[str, Column]:
    return {
        "hour_bin": hour_bin(col("post_hour")),
        **{f"log_{name}": log_count(col(name)) for name in LOG_TRANSFORM_COLUMNS},
        **{name: try_multiply(*factors) for name, factors in INTERACTIONS.items()},
    }
