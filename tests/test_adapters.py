"""Tests for mapping each export layout to the common post schema. Expected rows list the post columns, then the score."""

import pytest
from pyspark.sql.functions import col

from postlens.errors import InvalidInputError
from postlens.operators.adapters import adapt_export, union_exports
from postlens.sources.layouts import LAYOUTS
from tests.support import make_export_df, collect_sorted_rows

VIDEOS = {
    (
        "2024-01-06T18:30:00Z",
        "a|b|c",
        "500",
        "20",
        "3000000000",
    ): "Video,18,6,1,1,1,1,0,0,3,0,500,20,0,3000000000,520",
    (
        "2024-01-07T23:30:00-02:00",
        "[none]",
        "5",
        None,
        "90",
    ): "Video,1,1,0,0,1,1,0,0,0,0,5,0,0,90,5",
    ("junk", "é|b|", "1", "1", "9"): "Video,0,1,0,0,1,1,0,0,3,0,1,1,0,9,2",
    (None, "NA", "1", "0", "9"): "Video,0,1,0,0,1,1,0,0,0,0,1,0,0,9,1",
}
CASES = {
    "facebook": {
        (
            "Photo",
            "9",
            "6",
            "1",
            "5000",
            "80",
            "4",
            "16",
            "2700",
        ): "Photo,9,6,1,1,1,0,1,0,0,5000,80,4,16,2700,100",
        (
            "Status",
            None,
            "",
            "NA",
            "5000",
            "12.7",
            "abc",
            None,
            "1e3",
        ): "Text,12,1,0,0,0,0,0,0,0,5000,12,0,0,1000,12",
        (
            "video",
            "11",
            "0",
            "0",
            "10",
            "0",
            "0",
            "0",
            "5",
        ): "Text,11,0,1,0,0,0,0,0,0,10,0,0,0,5,0",
        (
            "Video",
            "22.9",
            "5",
            "0",
            "10",
            "1d",
            "2",
            "-3.9",
            "5",
        ): "Video,22,5,0,1,1,1,0,0,0,10,0,2,-3,5,-1",
        (
            "Link",
            "3e9",
            "7",
            "3e9",
            "3e9",
            "1",
            "1",
            "1",
            "5",
        ): "Link,12,7,1,0,0,0,0,0,0,3000000000,1,1,1,5,3",
    },
    "tiktok": {
        (
            "45",
            "Verified",
            "200.0",
            "3.0",
            "7.0",
            "9000.0",
        ): "Video,0,0,0,0,1,1,0,45,0,1,200,3,7,9000,210",
        (
            "12",
            "verified ",
            None,
            None,
            None,
            None,
        ): "Video,0,0,0,0,1,1,0,12,0,0,0,0,0,0,0",
    },
    "twitter": {
        (
            "Photo, VIDEO",
            "Business",
            "Weekend",
            "30",
            "90",
            "10",
            "1",
            "2",
        ): "Video,10,6,1,1,1,1,0,30,0,90,10,1,2,0,13",
        (
            "café image",
            "Non-business",
            "weekday",
            "8",
            "50",
            "3",
            "0",
            "0",
        ): "Photo,20,2,0,0,1,0,0,8,0,50,3,0,0,0,3",
        (
            None,
            None,
            None,
            None,
            None,
            "1",
            "0",
            "0",
        ): "Text,20,2,0,0,0,0,0,0,0,0,1,0,0,0,1",
        (
            "vidéo",
            "NA",
            "week-end",
            "5",
            "5",
            "1",
            "0",
            "0",
        ): "Text,20,2,0,0,0,0,0,5,0,5,1,0,0,0,1",
    },
    "youtube": VIDEOS,
    "trending": VIDEOS,
}


def make_source_export_df(spark, source):
    field_names = [field.name for field in LAYOUTS[source].used]
    return make_export_df(
        spark,
        source,
        [dict(zip(field_names, values, strict=True)) for values in CASES[source]],
    )


@pytest.mark.parametrize("source", CASES)
def test_adapts_dirty_rows(spark, source):
    posts = adapt_export(make_source_export_df(spark, source), source).collect()
    assert {post.platform for post in posts} == {
        "youtube" if source == "trending" else source
    }
    assert [",".join(map(str, post[1:])) for post in posts] == list(
        CASES[source].values()
    )


def test_hashtag_count_defaults_to_one_without_tags_column(spark):
    posts_df = adapt_export(
        make_source_export_df(spark, "youtube").drop("tags"), "youtube"
    )
    assert set(collect_sorted_rows(posts_df.select("hashtag_count"))) == {(1,)}


def test_error_lists_missing_required_columns(spark):
    with pytest.raises(
        InvalidInputError,
        match="trending export lacks required columns: tags, view_count",
    ):
        adapt_export(
            make_source_export_df(spark, "trending").drop("tags", "view_count"),
            "trending",
        )


def test_accepts_already_typed_columns(spark):
    export_df = make_source_export_df(spark, "tiktok")
    typed_df = export_df.withColumn(
        "video_like_count", col("video_like_count").cast("double")
    )
    assert collect_sorted_rows(adapt_export(typed_df, "tiktok")) == collect_sorted_rows(
        adapt_export(export_df, "tiktok")
    )


def test_union_preserves_duplicates(spark):
    videos_df = make_source_export_df(spark, "youtube")
    posts_df = union_exports(
        {"youtube": videos_df, "trending": videos_df.union(videos_df)}
    )
    assert collect_sorted_rows(posts_df.groupBy("source_name").count()) == [
        ("trending", 8),
        ("youtube", 4),
    ]
