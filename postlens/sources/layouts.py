"""CSV formats and staging table schemas for each platform's export."""

from dataclasses import dataclass
from typing import Literal


@dataclass(frozen=True)
class Field:
    """A string column of an export, with its staging table name and CSV header.

    If an optional field is missing, every record defaults to ``stand_in``.
    """

    name: str
    header: str
    kind: Literal["label", "number", "time", "free_text"] = "number"
    optional: bool = False
    stand_in: str | None = None


@dataclass(frozen=True)
class Layout:
    """The file format and fields of one source."""

    table: str
    fields: tuple[Field, ...]
    separator: str = ","
    encoding: Literal["UTF-8", "ISO-8859-1"] = "UTF-8"
    suffix: str = ".csv"

    @property
    def required(self) -> tuple[Field, ...]:
        """The fields that a valid export must contain."""
        return tuple(field for field in self.fields if not field.optional)

    @property
    def used(self) -> tuple[Field, ...]:
        """The fields used to build posts: all except the free-text fields."""
        return tuple(field for field in self.fields if field.kind != "free_text")


def _free_text_field(name: str) -> Field:
    return Field(name, name, "free_text", optional=True)


# Export layouts of the five sources, keyed by folder name.
LAYOUTS = {
    "facebook": Layout(
        table="facebook_posts",
        separator=";",
        fields=(
            Field("post_kind", "Type", "label"),
            Field("post_hour", "Post Hour"),
            Field("post_weekday", "Post Weekday"),
            Field("paid", "Paid"),
            Field("page_total_likes", "Page total likes"),
            Field("like_count", "like"),
            Field("comment_count", "comment"),
            Field("share_count", "share"),
            Field("total_reach", "Lifetime Post Total Reach"),
            _free_text_field("message"),
        ),
    ),
    "tiktok": Layout(
        table="tiktok_videos",
        fields=(
            Field("video_duration_sec", "video_duration_sec"),
            Field("verified_status", "verified_status", "label"),
            Field("video_like_count", "video_like_count"),
            Field("video_comment_count", "video_comment_count"),
            Field("video_share_count", "video_share_count"),
            Field("video_view_count", "video_view_count"),
            _free_text_field("transcript"),
        ),
    ),
    "twitter": Layout(
        table="twitter_tweets",
        encoding="ISO-8859-1",
        fields=(
            Field("content_type", "ContentType", "label"),
            Field("time_label", "Time", "label"),
            Field("day_label", "Day", "label"),
            Field("word_count", "WC"),
            Field("followers", "Followers"),
            Field("like_count", "like_count"),
            Field("reply_count", "reply_count"),
            Field("retweet_count", "retweet_count"),
            _free_text_field("tweet_text"),
        ),
    ),
    "youtube": Layout(
        table="youtube_videos",
        fields=(
            Field("publish_time", "publishedAt", "time"),
            # If the export lacks this column, every video counts as having one tag.
            Field("tags", "tags", "label", optional=True, stand_in="unlisted"),
            Field("like_count", "likes"),
            Field("comment_count", "comment_count"),
            Field("view_count", "view_count"),
            _free_text_field("title"),
        ),
    ),
    "trending": Layout(
        table="trending_videos",
        encoding="ISO-8859-1",
        suffix="videos.csv",
        fields=(
            Field("publish_time", "publish_time", "time"),
            Field("tags", "tags", "label"),
            Field("like_count", "likes"),
            Field("comment_count", "comment_count"),
            Field("view_count", "views"),
            _free_text_field("title"),
        ),
    ),
}
SOURCES = tuple(LAYOUTS)
