"""Score draft requests as they arrive and monitor hourly request traffic."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, hour, to_date, when
from pyspark.sql.streaming import StreamingQuery

from postlens.models.drafts import confidence, add_draft_features, build_responses
from postlens.models.model import EngagementModel
from postlens.operators.requests import (
    REQUEST_SCHEMA,
    select_rejected_requests,
    select_valid_drafts,
    validate_and_deduplicate,
)
from postlens.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_landing_stream,
    start,
)
from postlens.streaming.tables import (
    read_appended,
    read_upserted,
    upsert_batch,
    write_batch,
)

HOUR_KEYS = ("received_on", "received_hour")


def start_draft_scoring(
    spark: SparkSession,
    landing: str,
    model: EngagementModel,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append one response per valid request, and quarantine invalid requests with their errors."""

    def score_batch(validated_df: DataFrame, batch_id: int) -> None:
        validated_df.persist()
        try:
            write_batch(
                select_rejected_requests(validated_df), f"{output}/quarantine", batch_id
            )
            write_batch(
                build_responses(select_valid_drafts(validated_df), model),
                f"{output}/responses",
                batch_id,
            )
        finally:
            validated_df.unpersist()

    return start(
        validate_and_deduplicate(
            read_landing_stream(spark, landing, REQUEST_SCHEMA, pace)
        ),
        score_batch,
        output,
        pace,
    )


def read_responses(spark: SparkSession, output: str) -> DataFrame:
    """Read all responses written so far."""
    return read_appended(spark, f"{output}/responses")


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Read all requests rejected so far."""
    return read_appended(spark, f"{output}/quarantine")


def aggregate_hourly_traffic(requests: DataFrame, model: EngagementModel) -> DataFrame:
    """Compute request, rejection and predicted class counts, and the mean confidence, per hour of receipt."""
    is_valid = col("is_valid")
    prediction = col("prediction")
    hour_columns = (
        to_date("received_at").alias("received_on"),
        hour("received_at").alias("received_hour"),
    )
    return (
        model.score(add_draft_features(validate_and_deduplicate(requests)))
        .groupBy(*hour_columns)
        .agg(
            count("*").alias("n_requests"),
            count_if(~is_valid).alias("n_rejected"),
            count_if(is_valid & (prediction == 1)).alias("n_high"),
            count_if(is_valid & (prediction == 0)).alias("n_low"),
            avg(when(is_valid, confidence())).alias("mean_confidence"),
        )
    )


def start_traffic_monitor(
    spark: SparkSession,
    landing: str,
    model: EngagementModel,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert the hourly aggregates that each batch changes, so that late requests update the hour they belong to."""
    hourly_traffic = aggregate_hourly_traffic(
        read_landing_stream(spark, landing, REQUEST_SCHEMA, pace), model
    )
    return start(
        hourly_traffic,
        partial(upsert_batch, f"{output}/traffic", HOUR_KEYS),
        output,
        pace,
    )


def read_traffic(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest traffic aggregates for each hour."""
    return read_upserted(spark, f"{output}/traffic", HOUR_KEYS)
