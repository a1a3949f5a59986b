"""Per-platform and leave-one-platform-out model fitting and scoring."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from postlens.functions.scores import predicted_class, sigmoid, sum_columns
from postlens.models.encoding_tables import (
    GROUP_COLUMN,
    encode_with_table,
    fit_encoding_table,
)
from postlens.models.logistic import LogisticLearner
from postlens.models.model import Learner, fit_each
from postlens.models.training_set import TrainingSet
from postlens.operators.lookups import GroupStats
from postlens.operators.sampling import select_train_split
from postlens.schema import FEATURES, PLATFORMS


def score_per_platform(posts: DataFrame, learner: LogisticLearner) -> DataFrame:
    """Add ``p_high`` and ``prediction`` using one model per platform, fitted on that platform's "train" split.

    If the split is missing a class, ``p_high`` falls back to its fraction of HIGH posts, or 0.5 if it is empty. All
    platforms are fitted in the same passes, and their preprocessors and weights are joined to the posts as tables.
    """
    encodings = fit_encoding_table(select_train_split(posts), group="platform")
    encoded = encode_with_table(
        posts.withColumn("_post", struct("*")), encodings, group="platform"
    )
    models = learner.fit_groups(select_train_split(encoded), GROUP_COLUMN, FEATURES)

    weights = col("weights")
    base_rate = coalesce("high_share", lit(0.5))
    margin = (
        sum_columns(col(name) * weights[index] for index, name in enumerate(FEATURES))
        + weights[len(FEATURES)]
    )
    p_high = when(weights.isNull() | base_rate.isin(0, 1), base_rate).otherwise(
        sigmoid(margin)
    )
    scored = (
        GroupStats(models, [GROUP_COLUMN])
        .attach(encoded, "left")
        .select("_post.*", p_high.alias("p_high"))
    )
    return scored.withColumn("prediction", predicted_class(col("p_high")))


def score_leave_one_platform_out(
    posts: DataFrame, learner: Learner, platforms: Sequence[str] = PLATFORMS
) -> DataFrame:
    """Score each post from ``platforms`` with a model fitted on the ``n_train`` posts from all other platforms."""
    training_sets = TrainingSet.each_of(
        posts, [col("platform") != held_out for held_out in platforms]
    )
    models = fit_each(training_sets, learner)
    n_train = _lookup_by_platform(
        {
            name: lit(training.n_rows)
            for name, training in zip(platforms, training_sets)
        },
        "bigint",
    )
    p_high = _lookup_by_platform(
        {name: model.p_high() for name, model in zip(platforms, models)}
    )
    scored = posts.filter(col("platform").isin(*platforms)).withColumns(
        {"n_train": n_train, "p_high": p_high}
    )
    return scored.withColumn("prediction", predicted_class(col("p_high")))


def _lookup_by_platform(values: Mapping[str, Column], dtype: str = "double") -> Column:
    """Select the value for each row's platform, so that all models are applied in a single scan."""
    cases = (
        when(col("platform") == platform, value) for platform, value in values.items()
    )
    return coalesce(*cases, lit(None).cast(dtype))
