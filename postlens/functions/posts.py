"""Column expressions for post timing, content and engagement features."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    log1p,
    lower,
    octet_length,
    replace,
    when,
)

from postlens.functions.cells import is_missing
from postlens.schema import UNKNOWN

# The hours with the largest audience: morning commute, lunch and evening.
PEAK_HOURS = (8, 9, 10, 12, 13, 14, 18, 19, 20, 21, 22)

# Monday is day 1. Some exports encode Sunday as 0 instead of 7.
WEEKEND_DAYS = (0, 6, 7)

# Inclusive hour range for each time-of-day bin.
HOUR_BINS = {
    "night": (0, 5),
    "morning": (6, 11),
    "afternoon": (12, 17),
    "evening": (18, 23),
}

# Sentinel for an empty tag list in video exports.
NO_TAGS = "[none]"


def flag(condition: Column) -> Column:
    """Return 1 if ``condition`` is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def peak_hour_flag(hour: Column) -> Column:
    """Return 1 for a peak hour and 0 for any other value, including null."""
    return flag(hour.isin(*PEAK_HOURS))


def weekend_flag(weekday: Column) -> Column:
    """Return 1 for Saturday or Sunday and 0 for any other value, including null."""
    return flag(weekday.isin(*WEEKEND_DAYS))


def hour_bin(hour: Column) -> Column:
    """Return the time-of-day bin, or "unknown" if the hour is null or outside 0-23."""
    bins = (
        when(hour.between(start, end), name) for name, (start, end) in HOUR_BINS.items()
    )
    return coalesce(*bins, lit(UNKNOWN))


def timing_columns(
    hour: Column, weekday: Column, default_hour: int
) -> dict[str, Column]:
    """Build the four timing columns. Nulls default to ``default_hour`` or Monday, with the matching flag set to 0."""
    return {
        "post_hour": coalesce(hour, lit(default_hour)),
        "post_weekday": coalesce(weekday, lit(1)),
        "is_weekend": weekend_flag(weekday),
        "is_peak_hour": peak_hour_flag(hour),
    }


def calendar_parts(timestamp: Column) -> dict[str, Column]:
    """Derive the four timing columns from a timestamp, treating null as midnight on Monday."""
    return timing_columns(F.hour(timestamp), F.weekday(timestamp) + 1, default_hour=0)


def business_hours_proxy(label: Column) -> dict[str, Column]:
    """Impute hour 10 (peak) for a business-hours label, or hour 20 (off-peak) if it is negated or missing."""
    in_business_hours = ~is_missing(label) & ~_contains_word(label, "non")
    return {
        "post_hour": when(in_business_hours, 10).otherwise(20),
        "is_peak_hour": flag(in_business_hours),
    }


def day_label_proxy(label: Column) -> dict[str, Column]:
    """Impute Saturday if the label contains "weekend", otherwise Tuesday."""
    is_weekend = _contains_word(label, "weekend")
    return {
        "post_weekday": when(is_weekend, 6).otherwise(2),
        "is_weekend": flag(is_weekend),
    }


def exact_post_type(raw_type: Column) -> Column:
    """Return Photo, Video or Link on an exact match, otherwise Text."""
    return when(raw_type.isin("Photo", "Video", "Link"), raw_type).otherwise("Text")


def infer_post_type(label: Column) -> Column:
    """Infer the post type from a free-text label. Video takes precedence over Photo."""
    is_photo = _contains_word(label, "photo") | _contains_word(label, "image")
    return (
        when(_contains_word(label, "video"), "Video")
        .when(is_photo, "Photo")
        .otherwise("Text")
    )


def content_columns(post_type: Column) -> dict[str, Column]:
    """Return the post type and the derived ``has_media`` and ``is_video`` flags."""
    return {
        "post_type": post_type,
        "has_media": flag(post_type.isin("Photo", "Video")),
        "is_video": flag(post_type.isin("Video")),
    }


def verified_flag(status: Column) -> Column:
    """Return 1 if the status is "verified" (case-insensitive, without trimming), otherwise 0."""
    return flag(lower(status) == "verified")


def tag_count(tags: Column) -> Column:
    """Count pipe-delimited tags, including empty ones."""
    n_delimiters = octet_length(tags) - octet_length(replace(tags, lit("|")))
    return when(is_missing(tags) | (tags == NO_TAGS), 0).otherwise(n_delimiters + 1)


def engagement_score() -> Column:
    """Return the sum of likes, comments and shares."""
    return col("total_likes") + col("total_comments") + col("total_shares")


def log_count(count: Column) -> Column:
    """Apply ln(1 + count) to compress heavy-tailed counts. Null and negative counts map to 0."""
    return log1p(greatest(count, lit(0)))


def _contains_word(label: Column, word: str) -> Column:
    return lower(label).contains(word)
