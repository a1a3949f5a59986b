"""Incrementally update confusion counts and F1 per model and platform as test scores are logged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from postlens.functions.scores import predicted_class
from postlens.operators.lookups import broadcast_if_small
from postlens.operators.metrics import CONFUSION_CELLS, f1
from postlens.operators.score_log import (
    SCORE_LOG_SCHEMA,
    select_valid_scores,
    with_true_class,
)
from postlens.schema import KEY_COLUMN, LABEL_COLUMN
from postlens.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_landing_stream,
    start,
)
from postlens.streaming.tables import read_batch, read_upserted, upsert_batch

METRIC_KEYS = ("model_name", "platform")


def start_metrics_monitor(
    landing: str, posts: DataFrame, output: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Add each batch's confusion counts to the previous batch's running totals. ``posts`` provides the true labels."""
    spark = posts.sparkSession
    table = f"{output}/metrics"

    def update_metrics(scores: DataFrame, batch_id: int) -> None:
        counts = _compute_batch_confusion_counts(scores, posts)
        if batch_id:
            counts = counts.unionByName(
                read_batch(spark, table, batch_id - 1).drop("f1")
            )
        totals = counts.groupBy(*METRIC_KEYS).agg(
            *(F.sum(cell).alias(cell) for cell in CONFUSION_CELLS)
        )
        upsert_batch(table, METRIC_KEYS, totals.withColumn("f1", f1()), batch_id)

    return start(
        select_valid_scores(
            read_landing_stream(spark, landing, SCORE_LOG_SCHEMA, pace), "test"
        ),
        update_metrics,
        output,
        pace,
    )


def read_metrics(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest confusion counts and F1 for each model and platform."""
    return read_upserted(spark, f"{output}/metrics", METRIC_KEYS)


def _compute_batch_confusion_counts(scores: DataFrame, posts: DataFrame) -> DataFrame:
    """Compute confusion counts, reading only posts in the batch's id range and shuffling them only for large batches.

    Scores are pre-aggregated per post before the join, since Spark does not split skewed joins in a stateful stream.
    """
    prediction_counts = scores.groupBy(
        "model_name", KEY_COLUMN, predicted_class(col("p_high")).alias("prediction")
    ).count()
    counts_per_post = broadcast_if_small(prediction_counts)
    posts = posts.filter(
        col(KEY_COLUMN).between(
            *counts_per_post.agg(F.min(KEY_COLUMN), F.max(KEY_COLUMN)).first()
        )
    )
    confusion_columns = (
        when(
            (col(LABEL_COLUMN) == actual) & (col("prediction") == predicted),
            col("count"),
        )
        .otherwise(0)
        .alias(cell)
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    )
    return with_true_class(counts_per_post, posts).select(
        *METRIC_KEYS, *confusion_columns
    )
