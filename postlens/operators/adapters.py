"""Map the five export schemas to the common post schema. Each adapter is a projection with no shuffle."""

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from postlens.frames import require_columns, union_all
from postlens.functions.cells import coerce_int, parse_number, parse_time
from postlens.functions.posts import (
    business_hours_proxy,
    calendar_parts,
    content_columns,
    day_label_proxy,
    infer_post_type,
    engagement_score,
    exact_post_type,
    tag_count,
    timing_columns,
    verified_flag,
)
from postlens.schema import POST_COLUMN_TYPES, SCORE_COLUMN
from postlens.sources.layouts import LAYOUTS, Field


def adapt_export(
    export: DataFrame, source: str, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Convert each export row to a post with ``keep_cols``, the 16 post columns and the engagement score.

    Unreported, missing or malformed numbers default to 0. Post columns are never null.
    """
    layout = LAYOUTS[source]
    require_columns(
        export,
        [*keep_cols, *(field.name for field in layout.required)],
        f"{source} export",
    )
    defaults = {
        field.name: lit(field.stand_in)
        for field in layout.used
        if field.name not in export.columns
    }
    parsed = export.withColumns(defaults).select(
        *keep_cols, *_build_parsed_columns(source)
    )
    return parsed.select(*keep_cols, *_build_post_columns(source)).withColumn(
        SCORE_COLUMN, engagement_score()
    )


def union_exports(
    exports: Mapping[str, DataFrame], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Adapt and union the exports, tagging each post with its ``source_name``. Duplicates are kept."""
    return union_all(
        adapt_export(export, source, keep_cols).select(
            lit(source).alias("source_name"), "*"
        )
        for source, export in exports.items()
    )


def parse_cell(field: Field) -> Column:
    """Parse the field as its declared type (number, time or text). Unparseable values become null."""
    text = col(field.name).cast("string")
    return _PARSERS[field.kind](text) if field.kind in _PARSERS else text


@cache
def _build_parsed_columns(source: str) -> tuple[Column, ...]:
    return tuple(parse_cell(field).alias(field.name) for field in LAYOUTS[source].used)


@cache
def _build_post_columns(source: str) -> tuple[Column, ...]:
    columns = _COLUMN_MAPPERS[source]()
    default = lit(0)
    return tuple(
        columns.get(name, default).cast(dtype).alias(name)
        for name, dtype in POST_COLUMN_TYPES.items()
    )


def _build_count_columns(**source_cols: str) -> dict[str, Column]:
    return {
        name: coerce_int(col(src_col), dtype=POST_COLUMN_TYPES[name])
        for name, src_col in source_cols.items()
    }


def _map_facebook_columns() -> dict[str, Column]:
    hour = col("post_hour").try_cast("int")
    weekday = col("post_weekday").try_cast("int")
    return {
        "platform": lit("facebook"),
        **content_columns(exact_post_type(col("post_kind"))),
        **timing_columns(hour, weekday, default_hour=12),
        **_build_count_columns(
            is_paid="paid",
            follower_count="page_total_likes",
            total_likes="like_count",
            total_comments="comment_count",
            total_shares="share_count",
            total_views="total_reach",
        ),
    }


def _map_tiktok_columns() -> dict[str, Column]:
    """Map TikTok exports, which have no posting time.

    Video duration is a proxy for caption length, and verified status is a proxy for follower count.
    """
    return {
        "platform": lit("tiktok"),
        **content_columns(lit("Video")),
        "follower_count": verified_flag(col("verified_status")),
        **_build_count_columns(
            caption_length="video_duration_sec",
            total_likes="video_like_count",
            total_comments="video_comment_count",
            total_shares="video_share_count",
            total_views="video_view_count",
        ),
    }


def _map_twitter_columns() -> dict[str, Column]:
    return {
        "platform": lit("twitter"),
        **content_columns(infer_post_type(col("content_type"))),
        **business_hours_proxy(col("time_label")),
        **day_label_proxy(col("day_label")),
        **_build_count_columns(
            caption_length="word_count",
            follower_count="followers",
            total_likes="like_count",
            total_comments="reply_count",
            total_shares="retweet_count",
        ),
    }


def _map_youtube_columns() -> dict[str, Column]:
    return {
        "platform": lit("youtube"),
        **content_columns(lit("Video")),
        **calendar_parts(col("publish_time")),
        "hashtag_count": tag_count(col("tags")),
        **_build_count_columns(
            total_likes="like_count",
            total_comments="comment_count",
            total_views="view_count",
        ),
    }


_PARSERS = {"number": parse_number, "time": parse_time}
_COLUMN_MAPPERS = {
    "facebook": _map_facebook_columns,
    "tiktok": _map_tiktok_columns,
    "twitter": _map_twitter_columns,
    "youtube": _map_youtube_columns,
    "trending": _map_youtube_columns,
}
