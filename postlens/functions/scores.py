"""Column expressions for model scores and classification metrics."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    exp,
    greatest,
    lit,
    log1p,
    rint,
    try_divide,
    when,
)

DECISION_THRESHOLD = 0.5


def sigmoid(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-margin))


def predicted_class(p_high: Column) -> Column:
    """Return 1 if the probability of HIGH exceeds the decision threshold, otherwise 0."""
    return (p_high > DECISION_THRESHOLD).cast("int")


def log_loss(margin: Column, label: Column) -> Column:
    """Compute the per-row logistic loss in a numerically stable form that avoids overflow for large margins."""
    wrong_class_margin = when(label == 1, -margin).otherwise(margin)
    return greatest(wrong_class_margin, lit(0.0)) + log1p(exp(-F.abs(margin)))


def share(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def f1_score(
    true_positives: Column, false_positives: Column, false_negatives: Column
) -> Column:
    """Return the F1 score for one class, or 0 if it is undefined."""
    return share(
        2 * true_positives, 2 * true_positives + false_positives + false_negatives
    )


def rounded_key(value: Column, decimals: int = 9) -> Column:
    """Return a sort key for ``value`` rounded to ``decimals`` places, so floating-point error does not break ties."""
    return rint(value * 10.0**decimals)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of ``columns``."""
    return reduce(operator.add, columns)
