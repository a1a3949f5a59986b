"""Column names, types and roles shared by all pipeline stages."""

KEY_COLUMN = "post_id"
SCORE_COLUMN = "engagement_score"
LABEL_COLUMN = "engagement_class"

SEED = 42
UNKNOWN = "unknown"
PLATFORMS = ("facebook", "tiktok", "twitter", "youtube")

# The common post schema that every export is mapped to.
POST_COLUMN_TYPES = {
    "platform": "string",
    "post_type": "string",
    "post_hour": "int",
    "post_weekday": "int",
    "is_weekend": "int",
    "is_peak_hour": "int",
    "has_media": "int",
    "is_video": "int",
    "is_paid": "int",
    "caption_length": "bigint",
    "hashtag_count": "bigint",
    "follower_count": "bigint",
    "total_likes": "bigint",
    "total_comments": "bigint",
    "total_shares": "bigint",
    "total_views": "bigint",
}
LABELLED_POST_COLUMN_TYPES = {**POST_COLUMN_TYPES, LABEL_COLUMN: "int"}

# Model features, in feature index order. Likes, comments and shares define the label, so they are
# excluded to prevent target leakage.
CATEGORICAL_FEATURES = ("platform", "post_type", "hour_bin")
NUMERIC_FEATURES = (
    "post_hour",
    "post_weekday",
    "is_weekend",
    "is_peak_hour",
    "has_media",
    "is_video",
    "is_paid",
    "caption_length",
    "hashtag_count",
    "follower_count",
    "total_views",
    "log_total_views",
    "log_follower_count",
    "log_caption_length",
    "video_x_peak",
    "paid_x_weekend",
    "media_x_hashtag",
)
FEATURES = CATEGORICAL_FEATURES + NUMERIC_FEATURES
STORED_FEATURES = tuple(name for name in FEATURES if name in POST_COLUMN_TYPES)

# Views are unknown before a post is published.
VIEW_FEATURES = ("total_views", "log_total_views")
DRAFT_FEATURES = tuple(name for name in FEATURES if name not in VIEW_FEATURES)
