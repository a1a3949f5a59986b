"""Classification metrics over arbitrary grouping columns.

Every operator takes rows with the true ``engagement_class`` and a score, ``p_high`` unless stated otherwise.
Rows are pre-aggregated before the shuffle, and ranking metrics use range-partitioned running totals, so the
operators tolerate data skewed toward one model or platform.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from postlens.frames import constant, stack_rows
from postlens.functions.scores import (
    DECISION_THRESHOLD,
    f1_score,
    predicted_class,
    rounded_key,
    share,
)
from postlens.operators.ranks import with_running_totals, range_partition
from postlens.schema import LABEL_COLUMN

CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}

# F1 is unreliable for groups with this many rows or fewer.
SMALL_GROUP_THRESHOLD = 10

CALIBRATION_BINS = 10
SKETCH_POINTS = 1_000
SKETCH_ACCURACY = 10_000


def confusion_aggregates(prediction: Column | None = None) -> list[Column]:
    """Return aggregate expressions for ``tp``, ``fp``, ``fn`` and ``tn``, with class 1 as positive."""
    if prediction is None:
        prediction = predicted_class(col("p_high"))
    return [
        count_if((col(LABEL_COLUMN) == actual) & (prediction == predicted)).alias(cell)
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]


def compute_confusion_counts(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group with its four confusion counts."""
    return scored_df.groupBy(*by).agg(*confusion_aggregates())


def confusion_total() -> Column:
    """Return the total number of scored rows as the sum of the four confusion counts."""
    return col("tp") + col("fp") + col("fn") + col("tn")


def f1() -> Column:
    """Compute the F1 score of class 1 from the confusion count columns."""
    return f1_score(col("tp"), col("fp"), col("fn"))


def accuracy() -> Column:
    """Compute accuracy from the confusion count columns."""
    return share(col("tp") + col("tn"), confusion_total())


def confusion_matrix(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return four rows per group, one for each (actual, predicted) class pair, including zero counts."""
    cells = (
        {
            "actual_class": lit(actual),
            "predicted_class": lit(predicted),
            "n_scores": col(cell),
        }
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    )
    return compute_confusion_counts(scored_df, by).select(*by, stack_rows(cells))


def classification_report(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return five rows per group: one per class, accuracy, macro average and support-weighted average."""
    low = _build_class_metrics("tn", "fn", "fp")
    high = _build_class_metrics("tp", "fp", "fn")
    null_metric = lit(None).cast("double")

    def average_metrics(low_weight: Column, high_weight: Column) -> dict[str, Column]:
        averages = {
            name: share(
                low[name] * low_weight + high[name] * high_weight,
                low_weight + high_weight,
            )
            for name in ("precision_score", "recall_score", "f1")
        }
        return {**averages, "support": confusion_total()}

    report_lines = {
        "0": low,
        "1": high,
        "accuracy": {
            "precision_score": null_metric,
            "recall_score": null_metric,
            "f1": accuracy(),
            "support": confusion_total(),
        },
        "macro avg": average_metrics(lit(1), lit(1)),
        "weighted avg": average_metrics(low["support"], high["support"]),
    }
    rows = ({"report_line": lit(name), **line} for name, line in report_lines.items())
    return compute_confusion_counts(scored_df, by).select(*by, stack_rows(rows))


def compute_group_f1(
    scored_df: DataFrame, by: Sequence[str], size_threshold: int = SMALL_GROUP_THRESHOLD
) -> DataFrame:
    """Compute ``n_scores`` and ``f1`` for each group with more than ``size_threshold`` rows."""
    metrics_df = compute_confusion_counts(scored_df, by).select(
        *by, confusion_total().alias("n_scores"), f1().alias("f1")
    )
    return metrics_df.filter(col("n_scores") > size_threshold)


def compute_classification_metrics(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    score_col: str = "p_high",
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute ``n_scores``, ``f1``, ``accuracy`` and the exact ``auc`` per group in a single pass.

    Tied scores count half toward the AUC, which is null unless both classes occur. Concordant pairs are counted
    within each range partition, then across partitions from their totals, so the scores need not be materialised.
    """
    partitioned_df = range_partition(
        _count_classes_by_score(scored_df, by, score_col), [*by, score_col]
    )
    partition_window = (
        Window.partitionBy("_slice", *by)
        .orderBy(score_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prediction = (col(score_col) > threshold).cast("int")
    confusion_aggs = (
        F.sum(when(prediction == predicted, col("high" if actual else "low"))).alias(
            cell
        )
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    )
    partition_totals_df = (
        partitioned_df.withColumn("low_through", F.sum("low").over(partition_window))
        .groupBy("_slice", *by)
        .agg(
            *confusion_aggs,
            _count_concordant_pairs().alias("pairs"),
            F.sum("low").alias("low"),
            F.sum("high").alias("high"),
        )
    )
    preceding_negatives = F.sum("low").over(
        Window.partitionBy(*by).orderBy("_slice")
    ) - col("low")
    total_aggs = (coalesce(F.sum(cell), lit(0)).alias(cell) for cell in CONFUSION_CELLS)
    return (
        partition_totals_df.withColumn(
            "pairs", col("pairs") + col("high").cast("double") * preceding_negatives
        )
        .groupBy(*by)
        .agg(*total_aggs, _auc(F.sum("pairs")).alias("auc"))
        .select(
            *by,
            confusion_total().alias("n_scores"),
            f1().alias("f1"),
            accuracy().alias("accuracy"),
            "auc",
        )
    )


def compute_calibration(
    scored_df: DataFrame, by: Sequence[str], num_bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Compare the mean predicted probability with the observed HIGH rate per group and equal-width ``p_high`` bin.

    Each row also has its group's ``calibration_error`` (expected calibration error) and ``brier_score``.
    """
    bin_no = (
        least(floor(rounded_key(num_bins * col("p_high")) / 1e9), lit(num_bins - 1))
        .cast("int")
        .alias("bin_no")
    )
    binned_df = scored_df.groupBy(*by, bin_no).agg(
        count("*").alias("n_scores"),
        avg("p_high").alias("mean_p_high"),
        avg(LABEL_COLUMN).alias("high_share"),
        avg((col("p_high") - col(LABEL_COLUMN)) ** 2).alias("squared_error"),
    )

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * col("n_scores")).over(group_window) / F.sum(
            "n_scores"
        ).over(group_window)

    group_window = Window.partitionBy(*by)
    abs_error = F.abs(col("mean_p_high") - col("high_share"))
    group_metrics = {
        "calibration_error": weighted_mean(abs_error),
        "brier_score": weighted_mean(col("squared_error")),
    }
    return binned_df.withColumns(group_metrics).drop("squared_error")


def estimate_auc(
    scored_df: DataFrame, by: Sequence[str], num_quantiles: int = SKETCH_POINTS
) -> DataFrame:
    """Compute ``n_low``, ``n_high`` and ``approx_auc`` per group without sorting the scores.

    Each class is summarised by ``num_quantiles`` evenly spaced quantiles, and the AUC is computed from those. For
    any score distribution, the estimate is within ``1 / num_quantiles + 2 / SKETCH_ACCURACY`` of the exact value.
    """
    probabilities = constant(
        [(i + 0.5) / num_quantiles for i in range(num_quantiles)], "array<double>"
    )
    sketches_df = scored_df.groupBy(*by, LABEL_COLUMN).agg(
        count("*").alias("size"),
        percentile_approx("p_high", probabilities, SKETCH_ACCURACY).alias("quantiles"),
    )
    quantiles_df = sketches_df.select(
        *by, LABEL_COLUMN, "size", explode("quantiles").alias("p_high")
    )
    score_window = Window.partitionBy(*by).orderBy("p_high")
    return (
        _count_classes_by_score(quantiles_df, by, "p_high", weight=col("size"))
        .withColumn("low_through", F.sum("low").over(score_window))
        .groupBy(*by)
        .agg(
            expr(f"sum(low) div {num_quantiles}").alias("n_low"),
            expr(f"sum(high) div {num_quantiles}").alias("n_high"),
            _auc(_count_concordant_pairs()).alias("approx_auc"),
        )
    )


def roc_curve(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each group's exact ROC curve from the origin, dropping intermediate points between identical steps."""
    score_desc = [desc("p_high")]
    measures = {"step": lit(1), "low": col("low"), "high": col("high")}
    steps_df = with_running_totals(
        _count_classes_by_score(scored_df, by, "p_high"), by, score_desc, measures
    )
    step_no = col("step_through")
    step_size = struct("low", "high")
    next_steps_df = steps_df.select(
        struct(*by, (step_no - 1).alias("step_no")).alias("_at"),
        step_size.alias("_next"),
    )
    vertices_df = (
        steps_df.withColumn("_at", struct(*by, step_no.alias("step_no")))
        .join(next_steps_df, "_at", "left")
        .filter((step_no == 1) | ~step_size.eqNullSafe(col("_next")))
        .select(*by, "p_high", "low_through", "high_through", "low_total", "high_total")
    )
    points_df = with_running_totals(vertices_df, by, score_desc, {"point": lit(1)})
    origin_values = {
        **dict.fromkeys(["point_through", "low_through", "high_through"], lit(0)),
        "p_high": lit(None),
    }
    origins_df = points_df.filter(col("point_through") == 1).withColumns(origin_values)
    return points_df.unionByName(origins_df).select(
        *by,
        col("point_through").alias("point_no"),
        col("p_high").alias("threshold"),
        col("low_through").alias("false_positives"),
        col("high_through").alias("true_positives"),
        try_divide("low_through", "low_total").alias("fpr"),
        try_divide("high_through", "high_total").alias("tpr"),
    )


def _count_classes_by_score(
    scored_df: DataFrame, by: Sequence[str], score_col: str, weight: Column | int = 1
) -> DataFrame:
    """Count the rows of class 0 (``low``) and class 1 (``high``) at each distinct score."""
    return scored_df.groupBy(*by, score_col).agg(
        F.sum(when(col(LABEL_COLUMN) == 0, weight).otherwise(0)).alias("low"),
        F.sum(when(col(LABEL_COLUMN) == 1, weight).otherwise(0)).alias("high"),
    )


def _count_concordant_pairs() -> Column:
    """Aggregate class counts and the cumulative ``low_through`` into a concordant pair count. Ties count half."""
    return F.sum(col("high") * (col("low_through") - col("low") / 2))


def _auc(concordant_pairs: Column) -> Column:
    """Aggregate class counts into the AUC: the fraction of positive-negative pairs that are concordant."""
    return try_divide(concordant_pairs, F.sum("high").cast("double") * F.sum("low"))


def _build_class_metrics(tp_col: str, fp_col: str, fn_col: str) -> dict[str, Column]:
    tp = col(tp_col)
    fp = col(fp_col)
    fn = col(fn_col)
    return {
        "precision_score": share(tp, tp + fp),
        "recall_score": share(tp, tp + fn),
        "f1": f1_score(tp, fp, fn),
        "support": tp + fn,
    }
