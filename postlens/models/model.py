"""Combine a preprocessor and a classifier into one model for training, persistence, scoring and explanation."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from postlens.functions.scores import predicted_class
from postlens.models.classifiers import Classifier, TreeClassifier
from postlens.models.preprocessor import Preprocessor
from postlens.models.training_set import TrainingSet
from postlens.schema import FEATURES


class Learner(Protocol):
    """Fits one classifier per training set, such as a cross-validation fold. Each set must contain both classes."""

    def fit(self, training_sets: Sequence[TrainingSet]) -> Sequence[Classifier]: ...


@dataclass(frozen=True)
class EngagementModel:
    """Scores and explains batch or streaming output of ``add_features`` without a shuffle."""

    preprocessor: Preprocessor
    classifier: Classifier

    @property
    def features(self) -> tuple[str, ...]:
        """The model's input feature names, in order."""
        return self.preprocessor.features

    def margin(self) -> Column:
        """Return the classifier's raw output, which is in log-odds except for random forests."""
        return self.classifier.margin(list(self.preprocessor.columns.values()))

    def p_high(self) -> Column:
        """Return the probability of HIGH."""
        return self.classifier.probability(self.margin())

    def score(self, posts: DataFrame) -> DataFrame:
        """Add ``margin``, ``p_high`` and ``prediction``."""
        return self._decide(posts.withColumn("margin", self.margin()))

    def explain(self, posts: DataFrame) -> DataFrame:
        """Score posts and add ``base_value``, plus ``encoded_<name>`` and ``shap_<name>`` for each feature.

        The base value and the attributions sum to the margin.
        """
        encoded_cols = {
            f"encoded_{name}": value
            for name, value in self.preprocessor.columns.items()
        }
        input_cols = [col(name) for name in encoded_cols]
        output_cols = {
            "base_value": lit(self.classifier.base_value),
            "margin": self.classifier.margin(input_cols),
            "_attributions": self.classifier.attributions(input_cols),
        }
        shap_exprs = [
            f"_attributions[{index}] AS shap_{name}"
            for index, name in enumerate(self.features)
        ]
        explained_df = (
            posts.withColumns(encoded_cols)
            .withColumns(output_cols)
            .selectExpr("*", *shap_exprs)
        )
        return self._decide(explained_df.drop("_attributions"))

    def _decide(self, posts: DataFrame) -> DataFrame:
        scored_df = posts.withColumn(
            "p_high", self.classifier.probability(col("margin"))
        )
        return scored_df.withColumn("prediction", predicted_class(col("p_high")))


def fit_each(
    training_sets: Sequence[TrainingSet], learner: Learner
) -> list[EngagementModel]:
    """Fit ``learner`` on each set. Sets missing a class get a constant model: the share of HIGH, or 0.5."""
    trainable_sets = [dataset for dataset in training_sets if dataset.has_both_classes]
    classifiers = (
        dict(zip(trainable_sets, learner.fit(trainable_sets))) if trainable_sets else {}
    )
    return [
        EngagementModel(
            dataset.preprocessor,
            classifiers.get(dataset) or TreeClassifier.constant(dataset.high_share),
        )
        for dataset in training_sets
    ]


def fit_model(
    posts: DataFrame, learner: Learner, features: Sequence[str] = FEATURES
) -> EngagementModel:
    """Fit a preprocessor and ``learner`` on all of ``posts``."""
    return fit_each([TrainingSet.of(posts, features)], learner)[0]
