"""Join logged model scores to the true labels of their posts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from postlens.operators.metrics import compute_classification_metrics
from postlens.schema import KEY_COLUMN, LABEL_COLUMN, UNKNOWN

SCORE_LOG_SCHEMA = "score_id bigint, model_name string, phase string, fold int, post_id bigint, p_high double, scored_at timestamp_ntz"


def select_valid_scores(score_log: DataFrame, *phases: str) -> DataFrame:
    """Select deduplicated scores with ``p_high`` in [0, 1], filtered to ``phases`` if any are given."""
    scores = score_log.filter(col("p_high").between(0, 1))
    if phases:
        scores = scores.filter(col("phase").isin(*phases))
    # Rows with the same ID are duplicates. Comparing whole rows lets Spark use a hash aggregate instead of a sort.
    return scores.select(
        "score_id", "model_name", "phase", "fold", KEY_COLUMN, "p_high"
    ).distinct()


def with_true_class(scores: DataFrame, posts: DataFrame) -> DataFrame:
    """Join each score to its post's label and platform, dropping the scores of deleted posts.

    Both tables grow, so neither is broadcast. No downstream step relies on the join's partitioning, which
    lets adaptive query execution split partitions skewed by a post with many scores.
    """
    return scores.join(
        posts.select(
            KEY_COLUMN,
            LABEL_COLUMN,
            coalesce("platform", lit(UNKNOWN)).alias("platform"),
        ),
        KEY_COLUMN,
    )


def get_labelled_test_scores(score_log: DataFrame, posts: DataFrame) -> DataFrame:
    """Return the valid test scores with their true labels."""
    return with_true_class(select_valid_scores(score_log, "test"), posts)


def fold_metrics(score_log: DataFrame, posts: DataFrame) -> DataFrame:
    """Compute training and validation metrics for each model and fold."""
    scores = select_valid_scores(score_log, "train", "valid").filter(
        col("fold").isNotNull()
    )
    return compute_classification_metrics(
        with_true_class(scores, posts), ["model_name", "fold", "phase"]
    )
