"""Update each trending video's engagement score and label as daily listings arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, to_date, when
from pyspark.sql.streaming import StreamingQuery

from postlens.operators.adapters import adapt_export
from postlens.schema import KEY_COLUMN, LABEL_COLUMN, SCORE_COLUMN
from postlens.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_landing_stream,
    start,
)
from postlens.streaming.tables import read_upserted, upsert_batch

LISTING_SCHEMA = (
    "post_id bigint, fetched_at timestamp_ntz, publish_time string, tags string, like_count string, "
    "comment_count string, view_count string"
)


def get_latest_engagement(listings: DataFrame, threshold: float | None) -> DataFrame:
    """Return each video's engagement from its most recently fetched listing, so late data never overwrites newer data.

    Ties go to the highest score. The label is null if the video has no engagement or ``threshold`` is None.
    """
    videos = (
        adapt_export(listings, "trending", [KEY_COLUMN, "fetched_at"])
        .groupBy(KEY_COLUMN)
        .agg(
            count("*").alias("n_listings"),
            F.max(struct("fetched_at", SCORE_COLUMN)).alias("latest"),
        )
    )
    score = col("latest")[SCORE_COLUMN]
    return videos.select(
        KEY_COLUMN,
        "n_listings",
        to_date("latest.fetched_at").alias("last_fetched_on"),
        score.alias(SCORE_COLUMN),
        when(score > 0, (score >= lit(threshold)).cast("int")).alias(LABEL_COLUMN),
    )


def start_trending_labels(
    spark: SparkSession,
    landing: str,
    threshold: float | None,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert the videos that appear in each batch of listings."""
    videos = get_latest_engagement(
        read_landing_stream(spark, landing, LISTING_SCHEMA, pace), threshold
    )
    return start(
        videos, partial(upsert_batch, f"{output}/videos", [KEY_COLUMN]), output, pace
    )


def read_videos(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest row for each video."""
    return read_upserted(spark, f"{output}/videos", [KEY_COLUMN])
